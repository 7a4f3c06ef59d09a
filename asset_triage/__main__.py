"""Rank street lights for maintenance, from mobile light surveys and inventories."""

from __future__ import annotations

import argparse
import json
import logging
from collections.abc import Sequence

from pyspark.errors import AnalysisException

from asset_triage.errors import InputError
from asset_triage.plans.report_run import published_reports, run_from_folders
from asset_triage.plans.survey_archive import SurveyArchive
from asset_triage.queries.catalog import QUERIES
from asset_triage.session import build_session
from asset_triage.settings import DEFAULT_SETTINGS, Settings

_PATH_OPTIONS = {
    "readings": "a survey CSV file, or a folder of them",
    "streetlights": "a streetlight workbook, or a folder of them",
    "roadway_lights": "a roadway light workbook, or a folder of them",
    "output_dir": "the folder to publish the reports in",
}
_SETTING_OPTIONS = {
    "max_distance_ft": "how far a reading may lie from its light",
    "min_observations": "the matches that a light needs to be rated",
    "flag_threshold": "the share of low readings from which a light is flagged",
    "reference_map": "a printed map that goes with the run; it is only noted in the summary",
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run a CLI subcommand. On invalid input, exit with a one-line message and status 1."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("asset_triage").setLevel(logging.INFO)
    try:
        args.command(args)
    except InputError as exc:
        parser.exit(1, f"{parser.prog}: {exc}\n")
    except AnalysisException as exc:
        if exc.getCondition() not in ("PATH_NOT_FOUND", "PATH_ALREADY_EXISTS"):
            raise
        parser.exit(1, f"{parser.prog}: {exc.getMessage()}\n")


def _run_report(given: argparse.Namespace) -> None:
    paths = {name: getattr(given, name) for name in _PATH_OPTIONS}
    settings = Settings(**{name: getattr(given, name) for name in _SETTING_OPTIONS})
    published = run_from_folders(
        build_session(), **paths, settings=settings, strict=given.strict
    )
    print(json.dumps({"reports": given.output_dir, **published.counts}, indent=1))


def _show_status(given: argparse.Namespace) -> None:
    try:
        published = published_reports(build_session(), given.output_dir)
    except LookupError as exc:
        raise InputError(exc) from exc
    if given.verify and (errors := published.faults()):
        details = ", ".join(f"{name} ({error})" for name, error in errors.items())
        raise InputError(f"Not as published: {details}")
    print(
        json.dumps(
            {
                "reports": given.output_dir,
                "edition": published.edition.number,
                **published.counts,
            },
            indent=1,
        )
    )


def _archive(given: argparse.Namespace) -> None:
    archive = SurveyArchive(build_session(), given.archive_dir)
    archive.load_folder(given.readings)
    print(json.dumps({"archive": given.archive_dir, **archive.counts()}, indent=1))


def _run_query(given: argparse.Namespace) -> None:
    result = QUERIES[given.name](build_session(), given.data_dir)
    if given.output:
        result.write.parquet(given.output)
    else:
        result.show()


def _list_queries(given: argparse.Namespace) -> None:
    for name, query in QUERIES.items():
        print(f"{name:30}{query.__doc__}")


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="asset_triage", description=__doc__)
    subparsers = parser.add_subparsers(required=True)

    report = subparsers.add_parser(
        "report", help="publish all reports from CSV files and workbooks"
    )
    report.set_defaults(command=_run_report)
    for name, help_text in _PATH_OPTIONS.items():
        report.add_argument(
            _to_cli_flag(name), required=True, metavar="PATH", help=help_text
        )
    for name, help_text in _SETTING_OPTIONS.items():
        default = getattr(DEFAULT_SETTINGS, name)
        report.add_argument(
            _to_cli_flag(name),
            type=type(default),
            default=default,
            help=f"{help_text} ({default!r})",
        )
    report.add_argument(
        "--strict",
        action="store_true",
        help="fail if an inventory has no usable workbook",
    )

    status = subparsers.add_parser(
        "status", help="tell what is published, and finish the moves of a stopped run"
    )
    status.set_defaults(command=_show_status)
    status.add_argument(
        "--output-dir",
        required=True,
        metavar="PATH",
        help="the folder that holds the reports",
    )
    status.add_argument(
        "--verify",
        action="store_true",
        help="fail if a report is missing or has been changed",
    )

    archive = subparsers.add_parser(
        "archive", help="load new survey CSV files into a lasting typed table"
    )
    archive.set_defaults(command=_archive)
    archive.add_argument(
        "--readings", required=True, metavar="PATH", help=_PATH_OPTIONS["readings"]
    )
    archive.add_argument(
        "--archive-dir",
        required=True,
        metavar="PATH",
        help="the folder that holds the table",
    )

    query = subparsers.add_parser(
        "query", help="run one query on a folder of Parquet tables"
    )
    query.set_defaults(command=_run_query)
    query.add_argument(
        "name", choices=QUERIES, metavar="NAME", help="see the list command"
    )
    query.add_argument(
        "--data-dir",
        required=True,
        metavar="PATH",
        help="the folder that holds the tables",
    )
    query.add_argument(
        "--output",
        metavar="PATH",
        help="a new Parquet folder; without it, the first rows are shown",
    )

    subparsers.add_parser(
        "list", help="name every query and what it answers"
    ).set_defaults(command=_list_queries)
    return parser


def _to_cli_flag(name: str) -> str:
    return "--" + name.replace("_", "-")


if __name__ == "__main__":
    main()
