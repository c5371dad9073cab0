"""Command-line interface: publish both reports from input files, or run one job on a directory of tables."""

import argparse
import inspect
import logging
from collections.abc import Collection, Sequence
from dataclasses import fields
from functools import partial

from tallysheet.jobs import JOBS
from tallysheet.plans.reports.publish import InputLayout, PublishLocations, publish
from tallysheet.schema import ASSIGNMENT_HEADERS, INDUSTRY_FIELD, LOG_HEADERS
from tallysheet.session import build_session


def _list_jobs(_: argparse.Namespace) -> None:
    for name, job in sorted(JOBS.items()):
        print(f"{name:30}{inspect.getdoc(job).splitlines()[0]}")


def _run_job(options: argparse.Namespace) -> None:
    result_df = JOBS[options.job](build_session(options.job), options.tables)
    if options.output:
        result_df.write.parquet(options.output)
    else:
        result_df.show()


def _publish_reports(options: argparse.Namespace) -> None:
    locations = PublishLocations(
        **{
            field.name: getattr(options, field.name)
            for field in fields(PublishLocations)
        }
    )
    layout = InputLayout(
        ASSIGNMENT_HEADERS | dict(options.assignment_header),
        LOG_HEADERS | dict(options.log_header),
        options.industry_field,
        options.json_lines,
        options.ragged,
    )
    publish(build_session("publish"), locations, layout, options.compression)


def _parse_header_arg(columns: Collection[str], argument: str) -> tuple[str, str]:
    column, _, title = argument.partition("=")
    if column not in columns or not title:
        raise argparse.ArgumentTypeError(
            f"expected COLUMN=TITLE with one of the columns {', '.join(columns)}"
        )
    return column, title


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tallysheet", description="Timesheet reporting on Spark."
    )
    parser.add_argument(
        "--log-level",
        default="INFO",
        type=str.upper,
        choices=["DEBUG", "INFO", "WARNING", "ERROR"],
    )
    subparsers = parser.add_subparsers(required=True)

    subparsers.add_parser("list", help="name and describe the jobs").set_defaults(
        command=_list_jobs
    )

    run_parser = subparsers.add_parser("run", help="run one job on a folder of tables")
    run_parser.add_argument(
        "job", choices=JOBS, metavar="job", help="a name from the list command"
    )
    run_parser.add_argument("tables", help="the folder of source tables")
    run_parser.add_argument(
        "--output",
        help="a new folder for the result as Parquet; without it the first rows are shown",
    )
    run_parser.set_defaults(command=_run_job)

    publish_parser = subparsers.add_parser(
        "publish",
        help="build both reports from CSV and JSON files, replacing earlier ones",
    )
    for field in fields(PublishLocations):
        publish_parser.add_argument(
            f"--{field.name.replace('_', '-')}", required=True, metavar="LOCATION"
        )
    for option, columns in (
        ("--assignment-header", ASSIGNMENT_HEADERS),
        ("--log-header", LOG_HEADERS),
    ):
        publish_parser.add_argument(
            option,
            action="append",
            default=[],
            type=partial(_parse_header_arg, columns),
            metavar="COLUMN=TITLE",
            help="a column's title in the input and in the merged report; may be repeated",
        )
    publish_parser.add_argument(
        "--industry-field",
        default=INDUSTRY_FIELD,
        help="the id of the tracker's industry dropdown",
    )
    publish_parser.add_argument(
        "--json-lines",
        action="store_true",
        help="task pages are one to a line, not one to a file",
    )
    publish_parser.add_argument(
        "--ragged",
        action="store_true",
        help="accept lines with more or fewer cells than their header",
    )
    publish_parser.add_argument(
        "--compression",
        default="none",
        choices=["none", "gzip"],
        help="of the reports' CSV files",
    )
    publish_parser.set_defaults(command=_publish_reports)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tallysheet").setLevel(options.log_level)
    options.command(options)


if __name__ == "__main__":
    main()
