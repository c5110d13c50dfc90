"""Command-line interface. See ``python -m tickloom --help``."""

import argparse
import logging
from collections.abc import Sequence

from tickloom.catalog import all_jobs
from tickloom.session import build_session
from tickloom.sinks.files import save_table
from tickloom.streaming.base import BATCH_INTERVAL
from tickloom.streaming.launcher import run_analysis


def main(argv: Sequence[str] | None = None) -> None:
    """Run the requested subcommand. Invalid arguments are rejected before Spark starts."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    logging.getLogger("tickloom").setLevel(logging.INFO)
    args.command(args)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tickloom", description="Analytics for price ticks."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    analysis_parser = subparsers.add_parser(
        "analysis", help="run analysis 1, 2 or 3 on a feed"
    )
    analysis_parser.set_defaults(command=_analyse)
    analysis_parser.add_argument(
        "source", help="Kafka servers as host:port,... or stored broker records"
    )
    analysis_parser.add_argument("topic")
    analysis_parser.add_argument("consumer_group")
    analysis_parser.add_argument(
        "checkpoint_folder", help="also gets the output and the quarantine"
    )
    analysis_parser.add_argument(
        "number", type=int, help="1: mean close, 2: top profit, 3: top volume"
    )
    analysis_parser.add_argument(
        "--batch-interval", default=BATCH_INTERVAL, help="default: %(default)s"
    )
    analysis_parser.add_argument(
        "--broker-option",
        type=_parse_option,
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="for Spark's Kafka source, such as startingOffsets=earliest; may be repeated",
    )
    analysis_parser.add_argument(
        "--producer-time",
        action="store_true",
        help="trust timestamps that the producer has set",
    )
    analysis_parser.add_argument(
        "--max-disorder",
        type=int,
        default=1,
        help="minutes a window stays open after its end",
    )
    analysis_parser.add_argument(
        "--follow", action="store_true", help="wait for new files under a path"
    )
    analysis_parser.add_argument(
        "--quiet", action="store_true", help="print no reports"
    )

    run_parser = subparsers.add_parser(
        "run", help="run a named job on a folder of tables"
    )
    run_parser.set_defaults(command=_run)
    run_parser.add_argument(
        "job", choices=all_jobs(), metavar="job", help="see the list command"
    )
    run_parser.add_argument("data_dir")
    run_parser.add_argument(
        "--output", help="write the result to this new Parquet folder"
    )
    run_parser.add_argument(
        "--rows", type=int, default=20, help="rows to show; default: %(default)s"
    )

    subparsers.add_parser("list", help="name and describe all jobs").set_defaults(
        command=_list_jobs
    )
    return parser


def _parse_option(option: str) -> tuple[str, str]:
    name, separator, value = option.partition("=")
    if not name or not separator:
        raise argparse.ArgumentTypeError(f"expected NAME=VALUE, got {option!r}")
    return name, value


def _analyse(args: argparse.Namespace) -> None:
    run_analysis(
        build_session(),
        source=args.source,
        topic=args.topic,
        consumer_group=args.consumer_group,
        checkpoint_folder=args.checkpoint_folder,
        analysis=args.number,
        batch_interval=args.batch_interval,
        broker_options=dict(args.broker_option),
        producer_time=args.producer_time,
        max_disorder=args.max_disorder,
        follow=args.follow,
        console=not args.quiet,
    )


def _run(args: argparse.Namespace) -> None:
    result = all_jobs()[args.job](build_session(), args.data_dir)
    if args.output:
        result = save_table(result, args.output)
    result.show(args.rows, truncate=40)


def _list_jobs(args: argparse.Namespace) -> None:
    for name, func in all_jobs().items():
        print(f"{name:33}{func.__doc__.splitlines()[0]}")
