"""Command-line interface: one subcommand per job, with an option for each of its parameters."""

import argparse
import dataclasses
import inspect
import json
import typing
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime
from decimal import Decimal
from types import NoneType, UnionType

from haberdash.jobs import all_jobs
from haberdash.session import build_session
from haberdash.sources.shop import Shop
from haberdash.streaming.feed import StreamOptions


def main(argv: Sequence[str] | None = None) -> None:
    """Run one job, then print the first rows of its result and any summaries it published."""
    options = vars(build_parser().parse_args(argv))
    job = all_jobs()[options.pop("job")]
    num_rows = options.pop("show")
    result_dir = options.pop("result_dir")
    if "pace" in inspect.signature(job).parameters:
        options["pace"] = StreamOptions(
            *(options.pop(field.name) for field in dataclasses.fields(StreamOptions))
        )

    spark = build_session()
    input_shop = Shop.open(spark, options["data_dir"])
    result = job(spark, **options)
    if result_dir:
        result.write.parquet(result_dir)
        result = spark.read.parquet(result_dir)
    result.show(num_rows, truncate=60)
    if "output_dir" in options:
        output_shop = Shop.open(spark, options["output_dir"])
        for name, parts in output_shop.parts.items():
            if name.endswith("_summary") and parts != input_shop.parts.get(name):
                print(name)
                output_shop.table(name).show(num_rows, truncate=False)


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="haberdash",
        description="Run a job on a shop's tables. Give lists as JSON, and null for no value.",
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="job")
    for name, job in all_jobs().items():
        description = inspect.getdoc(job)
        summary = description.splitlines()[0]
        subparser = subparsers.add_parser(name, help=summary, description=description)
        subparser.add_argument("data_dir", help="folder holding the shop's tables")
        for parameter in list(inspect.signature(job).parameters.values())[2:]:
            if parameter.name == "output_dir":
                subparser.add_argument(
                    "output_dir", help="folder to publish the changed tables in"
                )
            elif parameter.name == "pace":
                for field in dataclasses.fields(StreamOptions):
                    _add_option(subparser, field.name, field.type, field.default)
            else:
                _add_option(
                    subparser, parameter.name, parameter.annotation, parameter.default
                )
        subparser.add_argument(
            "--result-dir", help="new folder to store the result in, as Parquet"
        )
        subparser.add_argument(
            "--show", type=int, default=20, help="result rows to print"
        )
    return parser


def _add_option(
    parser: argparse.ArgumentParser, name: str, arg_type: type, default: object
) -> None:
    flag = f"--{name.replace('_', '-')}"
    if arg_type is bool:
        parser.add_argument(
            flag, action=argparse.BooleanOptionalAction, default=default
        )
        return
    if arg_type in (datetime, date):
        now = datetime.now(UTC)
        default = now if arg_type is datetime else now.date()
        parser.add_argument(
            flag, type=_ARG_PARSERS[arg_type], default=default, help="default: now"
        )
        return
    is_optional = isinstance(arg_type, UnionType)
    if is_optional:
        (arg_type,) = set(typing.get_args(arg_type)) - {NoneType}

    def value(text: str) -> object:
        return (
            None
            if is_optional and text == "null"
            else _ARG_PARSERS.get(arg_type, json.loads)(text)
        )

    as_json = arg_type not in _ARG_PARSERS or default is None
    display_default = json.dumps(default, ensure_ascii=False) if as_json else default
    parser.add_argument(
        flag, type=value, default=default, help=f"default: {display_default}"
    )


def _parse_datetime(text: str) -> datetime:
    """Parse an ISO date or timestamp to UTC, assuming UTC if it has no time zone."""
    parsed = datetime.fromisoformat(text)
    return parsed.astimezone(UTC) if parsed.tzinfo else parsed.replace(tzinfo=UTC)


_ARG_PARSERS: dict[type, Callable[[str], object]] = {
    str: str,
    int: int,
    Decimal: Decimal,
    date: date.fromisoformat,
    datetime: _parse_datetime,
}
