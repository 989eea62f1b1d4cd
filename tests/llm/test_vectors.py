"""Vector search against a comparison of all pairs, on made-up vectors."""

import numpy as np

from furlong.llm import multi_index


def test_nearest_vectors_with_odd_rows(spark):
    x = np.random.default_rng(3).normal(size=(300, 6)).round(1)
    x[200:260] = x[200]
    rows = [(i, v.tolist()) for i, v in enumerate(x)]
    odd = [(900, None), (901, [0.0] * 6), (902, [None] + [1.0] * 5), (903, [float("nan")] * 6), (904, [1.0]), (905, [])]
    df = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>").withColumn("score", multi_index.F.lit(1))
    full = {r: [] for r in range(0, 300, 10)}
    for r in multi_index.nearest(df, "vec_id % 10 = 0", k=5, centroids=4, share=1.0).orderBy("query_id", "rank").collect():
        full[r.query_id].append((r.vec_id, r.score))
    exact = x.astype(np.float32).astype(float)
    for q, found in full.items():
        scores = (exact[q] * exact).sum(axis=1)
        others = np.array([i for i in range(300) if i != q])
        wanted = others[np.lexsort((others, -scores[others]))[:5]]
        assert [v for v, _ in found] == wanted.tolist()
        assert np.allclose([s for _, s in found], scores[wanted])


def test_few_and_no_vectors(spark):
    few = spark.createDataFrame([(0, [1.0, 2.0]), (1, [1.0, 1.0]), (2, [1.0, 1.0])], "vec_id long, embedding array<float>")
    assert [(r.rank, r.vec_id) for r in multi_index.nearest(few, "vec_id = 0").orderBy("rank").collect()] == [(1, 1), (2, 2)]
    assert multi_index.nearest(few.where("vec_id > 5"), "vec_id = 0").count() == 0


def test_small_tables_give_all_candidates(spark):
    x = np.random.default_rng(4).normal(size=(10, 6))
    df = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id long, embedding array<float>")
    assert multi_index.nearest(df, "vec_id < 3", k=20).count() == 3 * 9
