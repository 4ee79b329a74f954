"""Column helpers for null-safe conditions, exact monetary arithmetic and UTC dates."""

import calendar
import json
from collections.abc import Iterable, Mapping, Sequence
from datetime import datetime
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    coalesce,
    col,
    date_from_unix_date,
    explode,
    floor,
    from_json,
    lit,
    timestamp_seconds,
    trunc,
    unix_seconds,
    when,
)

PRICE_TYPE = "decimal(10,2)"
TOTAL_TYPE = "decimal(20,2)"


def column(value: Column | str) -> Column:
    return col(value) if isinstance(value, str) else value


def constant_array(values: Iterable, element_type: str) -> Column:
    """Build a constant array as one plan node, whereas `lit` would create one per element."""
    return from_json(lit(json.dumps(list(values))), f"array<{element_type}>")


def compute_once(value: Column) -> Column:
    """Wrap an expensive expression so that downstream steps reuse it instead of recomputing it.

    Predicate pushdown inlines a projected expression at every reference in the filter. Spark
    cannot inline the output of a generator, so this uses one that yields exactly one row.
    """
    return explode(array(value))


def is_true(flag: Column | str) -> Column:
    """Return whether `flag` is true, treating null as false."""
    return column(flag).eqNullSafe(True)


def is_false(flag: Column | str) -> Column:
    return column(flag).eqNullSafe(False)


def or_zero(number: Column | str) -> Column:
    return coalesce(column(number), lit(0))


def non_empty(text: Column | str) -> Column:
    """Convert empty strings to null."""
    return when(column(text) != "", column(text))


def is_empty(text: Column | str) -> Column:
    return ~is_true(column(text) != "")


def first_match(*rules: tuple[Column, object], otherwise: object = None) -> Column:
    """Build a CASE WHEN expression from (condition, value) rules, evaluated in order."""
    cases = reduce(lambda acc, rule: acc.when(*rule), rules[1:], when(*rules[0]))
    return cases if otherwise is None else cases.otherwise(otherwise)


def translate(key: Column | str, mapping: Mapping) -> Column:
    """Look up `key` in a small constant mapping, returning null if it is missing."""
    return first_match(
        *((column(key) == map_key, value) for map_key, value in mapping.items())
    )


def index_in(key: Column | str, values: Sequence) -> Column:
    """Return the 0-based index of `key` in a constant list, or null if it is missing."""
    return translate(key, {value: index for index, value in enumerate(values)})


def null_unless(condition: Column, *names: str) -> list[Column]:
    """Return the named columns, set to null where `condition` is not true."""
    return [when(condition, col(name)).alias(name) for name in names]


def zero_unless(condition: Column, *names: str) -> list[Column]:
    """Return the named count columns, set to 0 where they are null or `condition` is not true."""
    return [
        or_zero(when(condition, col(name))).cast("bigint").alias(name) for name in names
    ]


def integer_divide(dividend: Column | str, divisor: Column | int) -> Column:
    """Perform integer division, avoiding the cast to double that `/` applies."""
    return call_function("div", column(dividend), lit(divisor))


def to_cents(euros: Column | str) -> Column:
    return (column(euros) * 100).cast("bigint")


def to_euros(cents: Column | str, data_type: str = PRICE_TYPE) -> Column:
    return (column(cents).cast("decimal(20,0)") / 100).cast(data_type)


def sum_money(amount: Column | str) -> Column:
    """Sum amounts as an exact decimal, returning 0 for empty input."""
    return or_zero(F.sum(amount)).cast(TOTAL_TYPE)


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp, regardless of the session time zone."""
    days = floor(unix_seconds(column(timestamp)) / 86_400)
    return date_from_unix_date(days.cast("int"))


def utc_month(timestamp: Column | str) -> Column:
    return trunc(utc_date(timestamp), "month")


def utc_hour(timestamp: Column | str) -> Column:
    return timestamp_seconds(floor(unix_seconds(column(timestamp)) / 3_600) * 3_600)


def months_before(timestamp: datetime, months: int) -> datetime:
    """Subtract `months` from a datetime, clamping the day to the end of the target month."""
    year, month = divmod(timestamp.year * 12 + timestamp.month - 1 - months, 12)
    last_day = calendar.monthrange(year, month + 1)[1]
    return timestamp.replace(
        year=year, month=month + 1, day=min(timestamp.day, last_day)
    )
