"""Ratings of horses by whom they beat, allowing for the strength of their opponents.

A run scores the share of its opponents that it beat.  Every race has a level and every horse a strength,
and these are fitted to the scores by least squares, with a small penalty on strengths.  The levels follow
from the strengths, which leaves one linear equation per horse.  They are solved by conjugate gradients over
tables: one pass joins the strengths to the runs, averages them within races and adds these up per horse.
Only the sums that steer the next step reach the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import Window
from pyspark.sql import functions as F

from furlong.analysis.form import current_entries, finishes
from furlong.export.fs import delete_own
from furlong.session import run_folder
from furlong.sources.scan import Sources, growing

#: How far a strength may be from the exact one; ratings are 100 times as far off.
TOLERANCE = 2e-4


def scored_runs(src: Sources) -> DataFrame:
    """race, horse and score of every run in a race with at least two: the share of the others that finished
    behind it, equal ones counting half.

    Runners are counted per finish first; a race has as many rows then as it has different finishes.
    """
    runs = current_entries(src.den2, "ketto_toroku_bango").join(finishes(src.sei2), "race_code_uma_kol").select(
        F.col("race_code_kol").alias("race"), F.col("ketto_toroku_bango").alias("horse"), "finish")
    places = runs.groupBy("race", "finish").agg(F.count("*").alias("level"))
    race = Window.partitionBy("race")
    behind = F.sum("level").over(race) - F.sum("level").over(race.orderBy("finish"))
    scores = (places.withColumns({"n": F.sum("level").over(race), "behind": behind}).where("n > 1")
              .select("race", "finish", ((F.col("behind") + (F.col("level") - 1) / 2) / (F.col("n") - 1)).alias("score")))
    return runs.join(scores, ["race", "finish"]).select("race", "horse", "score")


def within_races(runs: DataFrame, value: str) -> DataFrame:
    """For each horse the sum over its runs of `value` less the mean of its race."""
    level = runs.groupBy("race").agg(F.avg(value).alias("level"))
    return runs.join(level, "race").groupBy("horse").agg(F.sum(F.col(value) - F.col("level")).alias("spread"))


def strengths(runs: DataFrame, tolerance: float = TOLERANCE) -> DataFrame:
    """horse, runs and strength from runs with race, horse and score.

    The strength s minimises the squares of score - level - s over all runs plus those of s over all horses.
    In each equation the weights of the other horses sum up to one less than the horse's own, so no strength is
    further from the exact one than the largest residual, at which the search stops.
    """
    spark = runs.sparkSession
    folder = run_folder(spark, "horse-strength")

    def stored(name: str, df: DataFrame) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return growing(spark.read.schema(df.schema).parquet(f"{folder}/{name}"))

    runs = stored("runs", runs)
    counts = runs.groupBy("horse").agg(F.count("*").alias("runs"))
    start = within_races(runs, "score").join(counts, "horse")
    # s: strengths so far, r: residuals, p: direction of the next step, q: what the equations make of p.
    state, steps = start.select("horse", "runs", F.lit(0.0).alias("s"), F.col("spread").alias("r"), F.col("spread").alias("p")), 0
    while True:
        moved = within_races(runs.join(state.select("horse", "p"), "horse"), "p")
        table = stored(f"step-{steps}", state.join(moved, "horse").withColumn("q", F.col("p") + F.col("spread")).drop("spread"))
        if steps:
            delete_own(spark, f"{folder}/step-{steps - 1}")
        now = table.agg(F.max(F.abs("r")).alias("worst"), F.sum(F.col("r") * F.col("r")).alias("rr"),
                        F.sum(F.col("p") * F.col("q")).alias("pq"), F.sum(F.col("r") * F.col("q")).alias("rq"),
                        F.sum(F.col("q") * F.col("q")).alias("qq")).first()
        if now.worst is None or now.worst <= tolerance:
            return table.select("horse", "runs", F.col("s").alias("strength"))
        step = now.rr / now.pq
        turn = max(0.0, now.rr - 2 * step * now.rq + step * step * now.qq) / now.rr
        residual = F.col("r") - step * F.col("q")
        state = table.select("horse", "runs", (F.col("s") + step * F.col("p")).alias("s"), residual.alias("r"),
                             (residual + turn * F.col("p")).alias("p"))
        steps += 1


def horse_strength(src: Sources) -> DataFrame:
    """Rating of every horse that ran against another: 100 is the mean, and beating half of the field more often
    than an average horse would is worth up to 50 points."""
    return strengths(scored_runs(src)).select(F.col("horse").alias("ketto_toroku_bango"), "runs",
                                              (100 * (1 + F.col("strength"))).alias("rating"))
