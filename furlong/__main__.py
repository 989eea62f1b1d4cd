"""Command line: build the marts, run a delta export, or follow the job log.

    python -m furlong marts   DATA_DIR OUT_DIR
    python -m furlong export  {schedule,race,details} DATA_DIR STATE_DIR OUT_DIR
    python -m furlong refresh LOG_DIR DATA_DIR WORK_DIR [--details]

Under `spark-submit` the submitted session settings are used; otherwise a local session.
"""

from __future__ import annotations

import argparse
import datetime as _dt

from furlong.export import jobs as X
from furlong.plans import marts
from furlong.plans.queries import details_export_rows, refresh_job
from furlong.plans.rebuild import rebuild_marts
from furlong.session import build_session
from furlong.sources.scan import Sources
from furlong.streaming import events


def main(argv: list[str] | None = None) -> None:
    p = argparse.ArgumentParser(prog="furlong")
    sub = p.add_subparsers(dest="cmd", required=True)
    m = sub.add_parser("marts")
    m.add_argument("data_dir")
    m.add_argument("out_dir")
    m.add_argument("--as-of", default=None, help="instant whose Tokyo year ends the 3-year record (default: now)")
    e = sub.add_parser("export")
    e.add_argument("table", choices=["schedule", "race", "details"])
    e.add_argument("data_dir")
    e.add_argument("state_dir")
    e.add_argument("out_dir")
    r = sub.add_parser("refresh")
    r.add_argument("log_dir")
    r.add_argument("data_dir")
    r.add_argument("work_dir")
    r.add_argument("--details", action="store_true")
    a = p.parse_args(argv)

    spark = build_session()
    if a.cmd == "marts":
        as_of = _dt.datetime.fromisoformat(a.as_of) if a.as_of else _dt.datetime.now(_dt.timezone.utc)
        rebuild_marts(Sources(spark, a.data_dir), a.out_dir, as_of)
    elif a.cmd == "export":
        src = Sources(spark, a.data_dir)
        if a.table == "schedule":
            spec, rows = X.SCHEDULE, X.schedule_rows(marts.mart_schedule(src.den1))
        elif a.table == "race":
            spec, rows = X.RACE, X.dated_rows(marts.mart_race(src.den1, src.sei1))
        else:
            spec = X.DETAILS
            rows = details_export_rows(spark, src, marts.mart_race(src.den1, src.sei1))
        res = X.run_export(spark, spec, rows, a.state_dir, a.out_dir)
        print(f"{len(res.files)} files in {res.folder}")
    else:
        job = refresh_job(spark, a.data_dir, a.work_dir, export_details=a.details)
        events.run_refresh_on_change(spark, a.log_dir, f"{a.work_dir}/checkpoint", job, f"{a.work_dir}/runs")


if __name__ == "__main__":
    main()
