"""Run one job from the command line.

    python -m carelytics <job> <data_dir> [--output PATH] [--show N] [--as-of ISO]
        [--patient-id N] [--caregiver-id N] [--staff-id N] [--days N]
        [--alert-threshold N] [--battery-threshold N]

Without ``--output`` the first rows are printed; with it the result is
written as Parquet, replacing what is there. ``python -m carelytics --list``
names the jobs. A job takes the numbers that its function has as parameters.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from carelytics import jobs


PARAMETERS = {
    "patient_id": "resident to report on",
    "caregiver_id": "caregiver to report on",
    "staff_id": "clinician to report on",
    "days": "days to look back",
    "alert_threshold": "alerts above which a resident is at high risk",
    "battery_threshold": "battery percentage below which a report counts as low",
}


def job_names() -> list[str]:
    return sorted(
        name
        for name, fn in vars(jobs).items()
        if inspect.isfunction(fn)
        and not name.startswith("_")
        and fn.__module__ == jobs.__name__
        and list(inspect.signature(fn).parameters)[:2] == ["spark", "data_dir"]
    )


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="carelytics", description="Run a care analytics job.")
    parser.add_argument("job", nargs="?", help="job name, see --list")
    parser.add_argument("data_dir", nargs="?", help="folder holding the care tables")
    parser.add_argument("--output", help="write the result as Parquet to this path")
    parser.add_argument("--show", type=int, default=20, help="rows to print when not writing")
    parser.add_argument("--as-of", dest="as_of", help="reporting instant, ISO 8601")
    for name, meaning in PARAMETERS.items():
        parser.add_argument(f"--{name.replace('_', '-')}", type=int, help=meaning)
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    if args.list or not args.job:
        print("\n".join(job_names()))
        return 0
    if args.job not in job_names() or not args.data_dir:
        parser.error("give a job from --list and a data folder")
    job = getattr(jobs, args.job)
    chosen = {name: getattr(args, name) for name in PARAMETERS if getattr(args, name) is not None}
    unknown = sorted(chosen.keys() - inspect.signature(job).parameters.keys())
    if unknown:
        parser.error(f"{args.job} does not take {', '.join(unknown)}")

    from pyspark.sql import SparkSession

    spark = (
        SparkSession.builder.appName(f"carelytics-{args.job}").config("spark.ui.enabled", "false").getOrCreate()
    )
    if args.as_of:
        spark.conf.set("carelytics.as_of", args.as_of)
    result = job(spark, args.data_dir, **chosen)
    if isinstance(result, dict):
        for name, table in result.items():
            print(f"{name}: {table.count()} rows")
        return 0
    if args.output:
        result.write.mode("overwrite").parquet(args.output)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
