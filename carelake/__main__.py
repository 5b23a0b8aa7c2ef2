"""Run one job over a data folder and write its result.

    python -m carelake JOB DATA_DIR OUTPUT [--format parquet|csv|json]
    spark-submit --py-files carelake.zip carelake/__main__.py JOB DATA_DIR OUTPUT

JOB is the name of a function in ``carelake.plans`` (for example
``dashboard.utilization_monthly`` or ``quality.data_quality_report``).
DATA_DIR holds ``members.parquet``, ``claims.parquet`` and
``score_requests.parquet``.  Job side outputs go under spark.checkpoint.dir.
The exit status is 1 when a stage of a whole run failed, or with
``--fail-on-checks`` when a data-quality check did; the result is written first.
"""

from __future__ import annotations

import argparse
import importlib

from carelake.session import get_session


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(prog="carelake", description=__doc__.splitlines()[0])
    parser.add_argument("job", help="module.function under carelake.plans, e.g. dashboard.cost_drivers")
    parser.add_argument("data_dir")
    parser.add_argument("output")
    parser.add_argument("--format", default="parquet", choices=("parquet", "csv", "json"))
    parser.add_argument("--fail-on-checks", action="store_true", help="exit with 1 when a row has passed = false")
    args = parser.parse_args(argv)
    module_name, func_name = args.job.rsplit(".", 1)
    job = getattr(importlib.import_module(f"carelake.plans.{module_name}"), func_name)
    spark = get_session(f"carelake-{func_name}")
    result = job(spark, args.data_dir)
    writer = result.write.mode("overwrite")
    if args.format == "csv":
        writer = writer.option("header", True)
    writer.format(args.format).save(args.output)
    failed = None
    if "status" in result.columns:
        failed = result.where("status = 'FAIL'")
    elif args.fail_on_checks and "passed" in result.columns:
        failed = result.where("NOT passed")
    if failed is not None and not failed.isEmpty():
        raise SystemExit(1)


if __name__ == "__main__":
    main()
