"""Shared logic for carts and direct orders: catalog matching and building order rows."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat_ws, lit, struct, unix_millis

from haberdash.catalog.tables import select_main_products
from haberdash.functions.products import line_key_columns
from haberdash.functions.values import TOTAL_TYPE, first_match
from haberdash.inventory.stock import match_variants
from haberdash.operators.changes import conform_to_schema, assign_surrogate_ids
from haberdash.operators.requests import explode_entries, has_positive_quantities
from haberdash.vocabulary import MAIN


def match_entries(requests: DataFrame, products: DataFrame) -> DataFrame:
    """Return the entries of well-formed requests with their main product's name, price and variant.

    `problem` is 'no_product', 'no_variant' or null. Stock is looked up but not validated.
    """
    entries = explode_entries(requests.filter(has_positive_quantities())).select(
        "seq",
        "entry_no",
        lit(MAIN).alias("source_table"),
        "product_id",
        "size",
        "color",
        "quantity",
    )
    main_products = select_main_products(
        products, col("name").alias("product_name"), "price"
    )
    entry_error = first_match(
        (col("price").isNull(), "no_product"), (col("pos").isNull(), "no_variant")
    )
    matched = match_variants(entries, products, "any_case")
    return matched.join(main_products, "product_id", "left").withColumn(
        "problem", entry_error
    )


def draft_orders(accepted_requests: DataFrame, payment_status: str) -> DataFrame:
    """Convert accepted requests to pending orders by adding order number, statuses and created_at."""
    return accepted_requests.withColumns(
        {
            "order_number": concat_ws(
                "-", lit("ORD"), unix_millis("received_at"), "seq"
            ),
            "status": lit("pending"),
            "payment_status": lit(payment_status),
            "created_at": col("received_at"),
        }
    )


def to_order_rows(new_orders: DataFrame, orders: DataFrame) -> DataFrame:
    """Conform new orders to the `orders` schema, widening amounts so line totals cannot overflow."""
    amount_columns = ("total_amount", "discount_amount")
    widened = orders.withColumns(
        {name: col(name).cast(TOTAL_TYPE) for name in amount_columns}
    )
    return conform_to_schema(new_orders, widened.schema)


def assign_order_ids(
    drafts: DataFrame, entries: DataFrame, orders: DataFrame, lines: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Assign ids to draft orders and their entries (joined on `seq`), continuing from existing ids.

    Returns the drafts with their ids, and their entries as rows of the order lines table.
    """
    new_orders = assign_surrogate_ids(drafts, orders, ["seq"])
    return new_orders, build_order_lines(entries, new_orders, lines)


def build_order_lines(
    entries: DataFrame, new_orders: DataFrame, lines: DataFrame
) -> DataFrame:
    """Convert the entries of new orders to order lines, assigning ids by order_id and entry_no.

    An entry with a `problem` consumes an id but produces no row.
    """
    order_entries = entries.join(
        new_orders.select("seq", col("id").alias("order_id")), "seq"
    )
    new_lines = assign_surrogate_ids(
        order_entries, lines, ["order_id", "entry_no"]
    ).withColumns(
        line_key_columns()
        | {"variant_info": struct("size", "color"), "is_refunded": lit(False)}
    )
    return conform_to_schema(new_lines.filter(col("problem").isNull()), lines.schema)
