"""Command-line interface for running any query or job by name, e.g. from a scheduler.

Options map to the query's keyword parameters. Pass dates in ISO format, lists and settings as JSON,
and null to disable a filter. The exit code is 0 on success and 1 on failure.
"""

import argparse
import dataclasses
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from datetime import date
from types import UnionType
from typing import get_args

from depotline.catalog import QUERIES
from depotline.plans.views import Query
from depotline.session import build_session
from depotline.sources.files import write_files

log = logging.getLogger(__name__)


def main(argv: Sequence[str] | None = None) -> int:
    options = vars(_build_parser().parse_args(argv))
    name, output, file_format, num_rows = (
        options.pop(key) for key in ("query", "output", "format", "rows")
    )
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("depotline").setLevel(logging.INFO)
    try:
        result_df = QUERIES[name](build_session(f"depotline {name}"), **options)
        if output:
            write_files(result_df, output, file_format)
        else:
            result_df.show(num_rows, truncate=False)
    except Exception:
        log.exception("%s failed", name)
        return 1
    return 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="depotline", description=__doc__)
    subparsers = parser.add_subparsers(dest="query", required=True, metavar="QUERY")
    for name, query in QUERIES.items():
        docstring = inspect.getdoc(query)
        subparser = subparsers.add_parser(
            name, help=docstring.splitlines()[0], description=docstring
        )
        subparser.add_argument("source", help="folder of Parquet tables, or a store")
        subparser.add_argument(
            "--output", help="new folder for the result; default: show it"
        )
        subparser.add_argument(
            "--format", choices=("parquet", "csv"), default="parquet"
        )
        subparser.add_argument(
            "--rows", type=int, default=20, help="how many rows to show"
        )
        _add_query_options(subparser, query)
    return parser


def _add_query_options(subparser: argparse.ArgumentParser, query: Query) -> None:
    for parameter in list(inspect.signature(query).parameters.values())[2:]:
        is_required = parameter.default is parameter.empty
        subparser.add_argument(
            f"--{parameter.name.replace('_', '-')}",
            type=_get_argument_converter(parameter.annotation),
            required=is_required,
            default=argparse.SUPPRESS,
            help=(
                None
                if is_required
                else f"default: {parameter.default}".replace("%", "%%")
            ),
        )


def _get_argument_converter(annotation: object) -> Callable[[str], object]:
    """Return a parser that reads ``null`` as None, strings as is, dates as ISO, others as JSON."""
    target_type = (
        get_args(annotation)[0] if isinstance(annotation, UnionType) else annotation
    )

    def convert(text: str) -> object:
        if text == "null":
            return None
        if target_type is str:
            return text
        if target_type is date:
            return date.fromisoformat(text)
        return (
            target_type(**json.loads(text))
            if dataclasses.is_dataclass(target_type)
            else json.loads(text)
        )

    return convert
