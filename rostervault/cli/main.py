"""Runs the warehouse's jobs. Locations are local paths or Hadoop URIs."""

import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import SparkSession

from rostervault.cli import commands
from rostervault.cli.registry import available_queries, parse_settings
from rostervault.errors import LoadError
from rostervault.functions.encoding import CP1251, LATIN1
from rostervault.lineage import Load
from rostervault.operators.parsing import DEFAULT_FORMAT
from rostervault.plans.staging.file_load import MAX_REJECTS
from rostervault.session import build_session
from rostervault.sources.scratch import scratch_scope

logger = logging.getLogger(__name__)

_LOCATION_HELP = {
    "manifest": "Parquet or .json list of files: object_key, filename, expected_size",
    "source": "folder of delivered files, or a .parquet table of packed files",
    "landing": "folder that receives the fetched files",
    "staging": "warehouse folder of the staging and reject tables",
    "vault": "warehouse folder of the hubs, links, satellite and reports",
    "warehouse": "warehouse folder",
    "data": "warehouse folder, or a folder of <table>.parquet",
    "output": "folder to write to",
    "feed": "folder in which the input keeps arriving",
    "checkpoint": "shared folder in which the stream keeps its progress",
}


def build_parser() -> ArgumentParser:
    parser = ArgumentParser("rostervault", description=__doc__)
    parser.add_argument(
        "--master", help="Spark master; by default that of spark-submit"
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    load = _build_load_options()
    rejects = _build_reject_options()
    gate = _build_quality_gate_options()
    csv = _build_csv_options()

    def command(
        job: Callable, locations: str, *options: ArgumentParser
    ) -> ArgumentParser:
        name = job.__name__.replace("_", "-")
        sub = subparsers.add_parser(name, help=job.__doc__, parents=options)
        sub.description = job.__doc__
        sub.set_defaults(run=job)
        for location in locations.split():
            sub.add_argument(
                f"--{location}", required=True, help=_LOCATION_HELP[location]
            )
        return sub

    command(commands.init, "data warehouse")
    command(commands.run, "manifest source staging vault", load, rejects, gate, csv)
    command(commands.fetch, "manifest source landing staging", load).add_argument(
        "--require-all",
        action="store_true",
        help="fail in the end if a file is missing or empty",
    )
    command(commands.repair_landing, "manifest source landing staging", load)
    command(commands.transcode, "source output staging", load).add_argument(
        "--legacy-encoding",
        choices=(CP1251, LATIN1),
        help="of the files that are not UTF-8",
    )
    command(commands.stage, "source staging", load, rejects, gate, csv).add_argument(
        "--manifest", help="stage only the files that this manifest lists"
    )
    command(commands.recover, "source staging", load)
    command(commands.bulk_load, "source staging", load, rejects)
    command(commands.export, "staging output")

    command(commands.load_hubs, "staging vault", load)
    load_vault = command(commands.load_vault, "staging vault", load)
    load_vault.add_argument(
        "--idempotent",
        action="store_true",
        help="store each event once, even if it has nulls",
    )
    load_vault.add_argument(
        "--check-collisions",
        action="store_true",
        help="load nothing if a new pair's key is taken",
    )
    command(commands.backfill, "staging vault").add_argument(
        "--max-steps",
        type=int,
        help="stop after so many appends; the next run carries on",
    )
    command(commands.rebuild, "staging vault", load)
    command(commands.merge_membership, "staging vault", load)
    command(commands.report, "vault", load)

    command(commands.check, "vault")
    command(commands.deduplicate, "vault", load)
    command(commands.roll_back, "vault", load).add_argument(
        "--load-date", type=date.fromisoformat, required=True, help="as in 2024-01-31"
    )
    command(commands.rekey, "vault output", load)
    command(commands.erase, "data output", load)
    command(commands.compact, "warehouse", load).add_argument(
        "table", choices=commands.STORED_TABLES
    )
    create_tables = command(commands.create_tables, "staging vault output")
    create_tables.add_argument("--staging-namespace", required=True)
    create_tables.add_argument("--vault-namespace", required=True)
    cluster = command(commands.cluster, "vault output")
    for bucketed in (
        cluster,
        command(commands.load_segmented, "staging vault output", load),
    ):
        bucketed.add_argument("--namespace", required=True)
        bucketed.add_argument(
            "--segments", type=int, help="by default, chosen by cores and rows"
        )

    stream = command(commands.stream, "feed warehouse checkpoint")
    jobs = [
        *commands.VAULT_STREAMING_JOBS,
        *commands.LOG_STREAMING_JOBS,
        *commands.LOG_AND_MESSAGE_STREAMING_JOBS,
    ]
    stream.add_argument("job", choices=["staging", *jobs])
    stream.add_argument(
        "--messages", help="folder in which Parquet files of messages arrive"
    )
    stream.add_argument(
        "--interval", help='such as "1 minute"; by default, stop once up to date'
    )
    stream.add_argument("--files-per-batch", type=int)

    query = command(commands.query, "data")
    query.add_argument(
        "name", choices=available_queries(), metavar="NAME", help="%(choices)s"
    )
    query.add_argument("--output", help="new folder for the result")
    query.add_argument(
        "--set", action="append", default=[], help="a setting, such as size=20"
    )
    return parser


def parse_arguments(argv: Sequence[str] | None) -> Namespace:
    parser = build_parser()
    args = parser.parse_args(argv)
    needs_messages = (
        args.run is commands.stream
        and args.job in commands.LOG_AND_MESSAGE_STREAMING_JOBS
    )
    if needs_messages and not args.messages:
        parser.error(f"the {args.job} stream needs --messages")
    if args.run is commands.query:
        try:
            args.settings = parse_settings(available_queries()[args.name], args.set)
        except ValueError as mistake:
            parser.error(str(mistake))
    return args


def main(argv: Sequence[str] | None = None) -> int:
    args = parse_arguments(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("rostervault").setLevel(logging.INFO)
    if "load_name" in args:
        logger.info(
            "if this run stops, resume it with --load-name '%s'", args.load_name
        )

    spark = SparkSession.getActiveSession() or build_session(args.master)
    try:
        with scratch_scope():
            result = args.run(spark, args)
            if result is not None:
                result.show(truncate=60)
    except (LoadError, FileNotFoundError) as failure:
        logger.error("%s", failure)
        return 1
    return 0


def _build_load_options() -> ArgumentParser:
    options = ArgumentParser(add_help=False)
    new_load = Load()
    add = options.add_argument_group("lineage").add_argument
    add(
        "--load-name",
        default=new_load.name,
        help="give the same name to resume a stopped run",
    )
    add(
        "--load-source",
        default=new_load.source,
        help="stored as load_src; default %(default)s",
    )
    return options


def _build_reject_options() -> ArgumentParser:
    options = ArgumentParser(add_help=False)
    options.add_argument(
        "--max-rejects", type=int, default=MAX_REJECTS, help="default %(default)s"
    )
    return options


def _build_quality_gate_options() -> ArgumentParser:
    options = ArgumentParser(add_help=False)
    options.add_argument(
        "--strict",
        action="store_true",
        help="stage nothing if a file is missing, empty or refused",
    )
    return options


def _build_csv_options() -> ArgumentParser:
    options = ArgumentParser(add_help=False)
    add = options.add_argument_group("CSV format").add_argument
    add(
        "--header",
        choices=("skip", "names", "none"),
        default=DEFAULT_FORMAT.header,
        help="line 1 is dropped (the default), names the columns, or is data",
    )
    add(
        "--delimiters",
        default=DEFAULT_FORMAT.delimiters,
        help="characters to try on each line, in order",
    )
    add(
        "--null-words",
        nargs="+",
        default=DEFAULT_FORMAT.null_words,
        help="what stands for no value",
    )
    add(
        "--time-patterns",
        nargs="+",
        default=(),
        help="further formats, as in dd.MM.yyyy HH:mm",
    )
    add(
        "--scrub-times",
        action="store_true",
        help="retry bad times without the junk around them",
    )
    return options
