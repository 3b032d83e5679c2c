"""Run one job of the quote lake."""

import argparse
import importlib
import logging
from collections.abc import Callable, Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from quotelake import schemas
from quotelake.jobs.audit import audited, read_runs
from quotelake.jobs.extract import extract
from quotelake.jobs.gold import build_gold, refresh_changed_days
from quotelake.jobs.housekeeping import compact_bronze, quarantine, vacuum_silver
from quotelake.jobs.marts import publish_marts
from quotelake.jobs.refresh import refresh_lake
from quotelake.jobs.retraction import retract_files
from quotelake.jobs.silver import ingest, rebuild
from quotelake.jobs.takeover import import_ledger, take_over
from quotelake.session import build_session
from quotelake.sources.lake import Lake
from quotelake.streaming.uploads import ingest_folder


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command line and run the requested job. Job failures propagate, so the process exits non-zero."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("quotelake").setLevel(logging.INFO)
    run(build_session(), args)


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser, with one subcommand per job and ``query`` for the predefined queries."""
    parser = argparse.ArgumentParser(prog="quotelake", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_job_parser(name: str, description: str) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=description, description=description
        )
        subparser.add_argument("lake", help="path or URI of the lake root")
        subparser.add_argument(
            "--run-time",
            type=datetime.fromisoformat,
            default=datetime.now(UTC),
            help="default: now",
        )
        return subparser

    responses_help = f"Parquet table of {schemas.RESPONSES}"
    strict_help = "fail, merging nothing, if any pending file is broken"
    range_help = "also store open, high and low"

    refresh_parser = add_job_parser("refresh", "run every stage in order")
    refresh_parser.add_argument("--responses", help=responses_help)
    refresh_parser.add_argument("--strict", action="store_true", help=strict_help)
    refresh_parser.add_argument(
        "--full", action="store_true", help="rewrite all of Silver's days in Gold"
    )
    add_job_parser("extract", "flatten responses into Bronze").add_argument(
        "--responses", required=True, help=responses_help
    )
    ingest_parser = add_job_parser(
        "ingest", "upsert the pending Bronze files into Silver"
    )
    ingest_parser.add_argument("--strict", action="store_true", help=strict_help)
    ingest_parser.add_argument("--keep-range", action="store_true", help=range_help)
    rebuild_parser = add_job_parser(
        "rebuild", "replace Silver and the ledger from all of Bronze and its archive"
    )
    rebuild_parser.add_argument("--keep-range", action="store_true", help=range_help)
    rebuild_parser.add_argument(
        "--as-landed",
        action="store_true",
        help="let later landing days win, as daily runs would",
    )
    gold_parser = add_job_parser("gold", "write Silver's days to Gold")
    gold_parser.add_argument(
        "--changed-days",
        action="store_true",
        help="only the days that changed since the last run",
    )
    add_job_parser("marts", "publish the marts from Gold")
    add_job_parser(
        "watch", "upsert new Bronze files into Silver as a stream, then stop"
    )
    add_job_parser("compact", "copy Bronze into a columnar archive")
    add_job_parser("quarantine", "store the Bronze records that break a quality rule")
    withdraw_parser = add_job_parser(
        "withdraw", "take the quotes of faulty Bronze files out of every layer"
    )
    withdraw_parser.add_argument(
        "files",
        help="text file with one name per line, each a path below the lake root",
    )
    reclaim_parser = add_job_parser(
        "reclaim", "list the Silver folders that the latest versions do not need"
    )
    reclaim_parser.add_argument(
        "--keep", type=int, default=2, help="versions that stay readable; default: 2"
    )
    add_job_parser(
        "take-over",
        "convert the Silver, Gold and ledger that single-machine scripts wrote",
    )
    add_job_parser(
        "import-ledger", "add the file names of a JSON list to the ledger"
    ).add_argument("names", help="the JSON file")
    add_job_parser("runs", "show the latest audited runs").add_argument(
        "--job", default="ingest", help="default: ingest"
    )

    query_parser = subparsers.add_parser(
        "query", help="run a ready-made query on an export"
    )
    query_parser.add_argument(
        "query",
        type=_find_query,
        help="a function of quotelake.plans, like dashboard.market_average",
    )
    query_parser.add_argument("export", help="folder of the exported tables")
    query_parser.add_argument(
        "--output",
        help="new folder for the result as Parquet; by default the first rows are shown",
    )
    return parser


def run(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run the parsed command on ``spark``."""
    if args.command == "query":
        _run_query(spark, args)
    else:
        _run_job(Lake(spark, args.lake), args)


def _find_query(name: str) -> Callable[[SparkSession, str], DataFrame]:
    module_name, _, function_name = name.partition(".")
    try:
        return getattr(
            importlib.import_module(f"quotelake.plans.{module_name}"), function_name
        )
    except (ModuleNotFoundError, AttributeError) as error:
        raise argparse.ArgumentTypeError(f"no query {name}: {error}") from error


def _run_query(spark: SparkSession, args: argparse.Namespace) -> None:
    result = args.query(spark, args.export)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(truncate=False)


def _run_job(lake: Lake, args: argparse.Namespace) -> None:
    spark = lake.spark
    root = lake.root
    run_time = args.run_time
    match args.command:
        case "refresh":
            responses = _read_responses(spark, args)
            refresh_lake(
                spark,
                root,
                run_time,
                responses=responses,
                strict=args.strict,
                full=args.full,
            )
        case "ingest":
            ingest(
                spark, root, run_time, strict=args.strict, keep_range=args.keep_range
            )
        case "rebuild":
            rebuild(
                spark,
                root,
                run_time,
                as_landed=args.as_landed,
                keep_range=args.keep_range,
            )
        case "withdraw":
            retract_files(
                spark, root, spark.read.text(args.files).toDF("source_file"), run_time
            )
        case "take-over":
            take_over(spark, root, run_time)
        case "runs":
            read_runs(lake, args.job).orderBy("run_no", ascending=False).show(
                truncate=False, vertical=True
            )
        case stage:
            with audited(lake, stage, run_time) as audit_record:
                audit_record.counts |= _run_stage(lake, args)


def _run_stage(lake: Lake, args: argparse.Namespace) -> dict[str, int]:
    """Run a job that does not write its own audit record, and return its counts."""
    spark, root = lake.spark, lake.root
    match args.command:
        case "extract":
            return extract(spark, root, _read_responses(spark, args))
        case "gold" if args.changed_days:
            return {"gold_days_changed": refresh_changed_days(spark, root).count()}
        case "gold":
            return build_gold(spark, root)
        case "marts":
            return publish_marts(spark, root)
        case "watch":
            return {"files_seen": ingest_folder(spark, root).count()}
        case "compact":
            return {"records_archived": compact_bronze(spark, root).count()}
        case "quarantine":
            return {"records_quarantined": quarantine(spark, root).count()}
        case "reclaim":
            return {"folders_unneeded": vacuum_silver(spark, root, args.keep).count()}
        case "import-ledger":
            return {"ledger_entries": import_ledger(spark, root, args.names).count()}
    raise ValueError(f"unknown command: {args.command}")


def _read_responses(spark: SparkSession, args: argparse.Namespace) -> DataFrame | None:
    return (
        spark.read.schema(schemas.RESPONSES).parquet(args.responses)
        if args.responses
        else None
    )
