"""Run one job over a folder of tables and write its result as Parquet.

    python -m outage_claims <job> <tables_dir> <output_dir> [--master local[8]]
    python -m outage_claims lookup <tables_dir> <output_dir> --sr "SR1, SR2" --inc "INC1" [--updated]
    python -m outage_claims report <tables_dir> <output_dir> --start 2024-01-01 --end 2024-01-31
    python -m outage_claims correct <tables_dir> <output_dir> --page 17

``<job>`` is a job name such as ``search_original`` or ``apply_corrections``
(see ``outage_claims.jobs`` and ``outage_claims.streaming.jobs``) and covers
everything the clerks submitted.  ``lookup``, ``report`` and ``correct`` take one
clerk's own lists, dates or page.  Jobs that keep tables of their own put them
under ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from outage_claims import jobs
from outage_claims.plans.report import date_range_report
from outage_claims.plans.search import search
from outage_claims.session import build_session
from outage_claims.sources.tables import read_catalogue, read_tickets
from outage_claims.streaming import jobs as stream_jobs


def available_jobs() -> dict:
    found = {}
    for module in (jobs, stream_jobs):
        for name in dir(module):
            if name.endswith("_job") and callable(getattr(module, name)):
                found[name[: -len("_job")]] = getattr(module, name)
    return found


def lookup(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    tickets, catalogue = read_tickets(spark, args.tables_dir), read_catalogue(spark, args.tables_dir)
    return search(tickets, catalogue, args.sr, args.inc, args.updated)


def report(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    tickets, catalogue = read_tickets(spark, args.tables_dir), read_catalogue(spark, args.tables_dir)
    return date_range_report(tickets, catalogue, args.start, args.end)


def correct(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    return jobs.correct_and_requery_job(spark, args.tables_dir, args.page)


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="outage_claims", description="Run one job over a folder of tables.")
    commands = parser.add_subparsers(dest="job", required=True, metavar="job")

    def command(name: str, run) -> argparse.ArgumentParser:
        added = commands.add_parser(name)
        added.add_argument("tables_dir")
        added.add_argument("output_dir")
        added.add_argument("--master", default=None)
        added.set_defaults(run=run)
        return added

    for name, job in available_jobs().items():
        command(name, lambda spark, args, job=job: job(spark, args.tables_dir))
    typed = command("lookup", lookup)
    typed.add_argument("--sr", default="", help="SR numbers, as typed")
    typed.add_argument("--inc", default="", help="incident numbers, as typed")
    typed.add_argument("--updated", action="store_true", help="show the corrected values")
    dates = command("report", report)
    dates.add_argument("--start", required=True, help="first correction date, YYYY-MM-DD")
    dates.add_argument("--end", required=True, help="last correction date, YYYY-MM-DD")
    command("correct", correct).add_argument("--page", type=int, required=True, help="batch_id of the posted page")
    args = parser.parse_args(argv)
    args.run(build_session(args.master), args).write.parquet(args.output_dir)


if __name__ == "__main__":
    main()
