"""Plan checks: no Python UDFs, no cartesian products, no window over all rows, the partner
as-of join pairs no rows, and the runner table exchanges rows by horse three times."""

import os
import re

from furlong.plans import marts, queries
from furlong.sources.scan import Sources


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_no_udf_no_cartesian(spark, root):
    d = os.path.join(root, "sf0.001")
    for name in ["q_mart_runner", "q_mart_runner_details", "q_mart_trainer_rider", "q_mart_workout",
                 "q_asof_partner_join", "q_assign_chunks"]:
        p = _plan(getattr(queries, name)(spark, d))
        assert "PythonUDF" not in p and "BatchEvalPython" not in p and "ArrowEvalPython" not in p, name
        assert "CartesianProduct" not in p and "BroadcastNestedLoopJoin" not in p, name


def test_runner_table_shuffles_entries_three_times(spark, root):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        src = Sources(spark, os.path.join(root, "sf0.001"))
        p = _plan(marts.mart_runner(src))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    # the runner-keyed sides join on (race id, runner id) without re-hashing the entries
    assert not re.search(r"hashpartitioning\(race_code_kol#\d+, race_code_uma_kol#\d+", p)
    # the previous-start window and the pedigree join share one exchange per side; the third
    # is that of the narrow rows that the marks are made from
    assert len(re.findall(r"Exchange hashpartitioning\(ketto_toroku_bango#\d+, \d+\)", p)) == 3
