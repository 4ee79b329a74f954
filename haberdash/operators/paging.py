"""Sorting, top-k and pagination. Null sorts as the largest value, matching the shop's database."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, collect_list, lit, row_number, sort_array, struct

from haberdash.functions.values import column, integer_divide
from haberdash.operators.running import SortOrder, with_row_numbers

# Largest k for which a top-k is computed per task and then merged in a single task.
TOP_K_LIMIT = 1_000


def sort_key(value: Column | str, descending: bool = False) -> Column:
    return (
        column(value).desc_nulls_first()
        if descending
        else column(value).asc_nulls_last()
    )


def order_by_newest(timestamp_col: str, tiebreaker_col: str) -> list[Column]:
    return [sort_key(timestamp_col, descending=True), col(tiebreaker_col)]


def page_number_for(position: Column | str, page_size: Column | int) -> Column:
    """Return the 1-based page of a 1-based position. Given a row count, this is the page count."""
    return integer_divide(column(position) + page_size - 1, page_size)


def top_k_rows(
    rows: DataFrame, order_by: SortOrder, k: int, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Return the first `k` rows, overall or per group, with a 1-based `position` column."""
    if k > TOP_K_LIMIT:
        ranked = with_row_numbers(rows, order_by, partition_by)
    else:
        # With or without groups, each task keeps only k rows (per group) before the shuffle.
        candidates = rows if partition_by else rows.orderBy(*order_by).limit(k)
        window = Window.partitionBy(*partition_by).orderBy(*order_by)
        ranked = candidates.withColumn("position", row_number().over(window))
    return ranked.filter(col("position") <= k).select("position", *rows.columns)


def paginate(
    rows: DataFrame, order_by: SortOrder, page_size: int, page: int | None = None
) -> DataFrame:
    """Return one page of the sorted rows, or all pages if `page` is None, with pagination metadata.

    Adds position, page, total_items, total_pages, has_next and has_previous.
    """
    if page_size < 1 or (page is not None and page < 1):
        raise ValueError("page and page_size start at 1")
    if page is None:
        numbered = with_row_numbers(rows, order_by)
        row_count = numbered.count()
    else:
        top_rows = top_k_rows(rows, order_by, page * page_size)
        numbered = top_rows.filter(col("position") > (page - 1) * page_size)
        row_count = rows.count()
    position = col("position").cast("bigint")
    total_items = lit(row_count).cast("bigint")
    row_page = page_number_for(position, page_size)
    last_page = page_number_for(total_items, page_size)
    return numbered.select(
        *rows.columns,
        position.alias("position"),
        row_page.alias("page"),
        total_items.alias("total_items"),
        last_page.alias("total_pages"),
        (row_page < last_page).alias("has_next"),
        (row_page > 1).alias("has_previous"),
    )


def select_fields(
    rows: DataFrame, fields: str | None, required_cols: Sequence[str] = ()
) -> DataFrame:
    """Select `required_cols` and the comma-separated `fields`, or all columns if no fields are given."""
    requested_cols = [
        name.strip() for name in (fields or "").split(",") if name.strip()
    ]
    if unknown_cols := [name for name in requested_cols if name not in rows.columns]:
        raise ValueError(f"unknown fields: {', '.join(unknown_cols)}")
    return (
        rows.select(*dict.fromkeys([*required_cols, *requested_cols]))
        if requested_cols
        else rows
    )


def collect_ordered_list(value: Column | str, order_by: Column | str) -> Column:
    """Aggregate a group's values, including nulls, into a list sorted by `order_by`."""
    pairs = collect_list(
        struct(column(order_by).alias("place"), column(value).alias("value"))
    )
    return sort_array(pairs)["value"]
