"""Command-line interface that exposes each function registered in `airward.commands` as a subcommand."""

import argparse
import inspect
import logging
from collections.abc import Sequence
from datetime import date, datetime, timezone
from typing import Literal, get_args, get_origin

from airward.commands import COMMANDS
from airward.session import get_session

MAX_DISPLAY_ROWS = 50

# Help text is shared because an option has the same meaning in every command that accepts it.
OPTION_HELP = {
    "cache_dir": "folder of the geocode cache",
    "city": "home city, as the town list spells it (default: all)",
    "cohort_dir": "cohort table, which build-features writes beside the feature table",
    "dashboard_url": "link to put at the end of the digest",
    "data_dir": "folder of <table>.parquet inputs",
    "drain": "stop once everything that has arrived is done",
    "dry_run": "show the messages and publish nothing",
    "features_dir": "feature table",
    "input_dir": "folder to read",
    "lenient": "forgive padding and any case in town names",
    "levels": "risk levels, separated by commas (default: %(default)s)",
    "location": "a location id",
    "lookback_days": "days before the reference date that count as recent (default: %(default)s)",
    "manifest_dir": "folder of the location manifest",
    "messages": "Parquet table of archived topic messages",
    "min_patients": "skip locations with fewer patients (default: %(default)s)",
    "model_dir": "folder of the saved model",
    "name": "a name that list-queries shows",
    "now": "ISO-8601 time to take as the present, in UTC unless it has an offset (default: the clock)",
    "output_dir": "folder to write",
    "pages_dir": "folder of the dashboard's pages",
    "patient": "a patient id",
    "payloads": "Parquet table of the weather provider's answers",
    "reference_date": "day from which the records are viewed (default: that of the latest encounter)",
    "responses": "Parquet table of the place search's answers",
    "restart_dir": "folder in which the stream records its progress",
    "root": "folder that holds everything the system stores",
    "run_date": "day on which ages are taken (default: today)",
    "scored_dir": "output folder of the scoring stream",
    "search": "a part of a patient id",
    "staged_features": "folder of a feature build",
    "staged_scores": "folder to which scored files are delivered",
    "start": 'where a new stream begins: earliest, latest (default) or offsets like {"0": 120, "1": 95}',
    "table": "which table to maintain",
    "table_dir": "Parquet table with a patient_id column",
    "topic": "kafka://host:port/name, or a folder of Parquet messages",
    "towns": "valid town names, one per line or in the town column of a .parquet table",
    "trend": "show the last week, numbered from its oldest score",
    "warehouse": "root folder of the warehouse",
}


def _instant(text: str) -> datetime:
    timestamp = datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=timezone.utc)


def _get_argparse_kwargs(parameter: inspect.Parameter) -> dict:
    """Build `add_argument` kwargs from a parameter's type annotation and default."""
    param_type = parameter.annotation
    if param_type is bool:
        return {"action": "store_true"}
    kwargs = (
        {"required": True}
        if parameter.default is parameter.empty
        else {"default": parameter.default}
    )
    if get_origin(param_type) is Literal:
        return kwargs | {"choices": get_args(param_type)}
    param_type = (get_args(param_type) or [param_type])[0]
    return kwargs | {
        "type": {date: date.fromisoformat, datetime: _instant}.get(
            param_type, param_type
        )
    }


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="airward", description="Respiratory risk scoring on Spark."
    )
    parser.add_argument(
        "--web-ui",
        action="store_true",
        help="serve Spark's web page while the command runs",
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for function in COMMANDS:
        summary = inspect.getdoc(function)
        subparser = subparsers.add_parser(
            function.__name__.replace("_", "-"), help=summary, description=summary
        )
        subparser.set_defaults(run=function)
        for name, parameter in inspect.signature(function).parameters.items():
            if parameter.kind is parameter.KEYWORD_ONLY:
                subparser.add_argument(
                    f"--{name.replace('_', '-')}",
                    help=OPTION_HELP[name],
                    **_get_argparse_kwargs(parameter),
                )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected command."""
    options = vars(_build_parser().parse_args(argv))
    run = options.pop("run")
    web_ui = options.pop("web_ui")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("airward").setLevel(logging.INFO)
    if "spark" in inspect.signature(run).parameters:
        options["spark"] = get_session(f"airward-{run.__name__}", web_ui)
    result_df = run(**options)
    if result_df is not None:
        result_df.show(MAX_DISPLAY_ROWS, truncate=False)
