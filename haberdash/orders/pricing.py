"""Validate and price checkout carts. Carts do not reserve or decrement stock."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    create_map,
    explode,
    least,
    lit,
    struct,
    when,
)

from haberdash.functions.products import line_value
from haberdash.functions.values import (
    TOTAL_TYPE,
    first_match,
    is_true,
    null_unless,
    or_zero,
    to_cents,
    to_euros,
)
from haberdash.operators.changes import conform_to_schema
from haberdash.operators.requests import first_entry_error
from haberdash.orders.placing import (
    to_order_rows,
    draft_orders,
    match_entries,
    assign_order_ids,
)
from haberdash.sources.journal import Journal
from haberdash.sources.shop import Shop
from haberdash.sources.storage import materialize

# Shipping fees in cents, and the subtotal above which each is waived.
STANDARD_FEE, STANDARD_FREE_ABOVE = 800, 50
EXPRESS_FEE, EXPRESS_FREE_ABOVE = 1500, 100

# The production checkout compares these thresholds and fixed discounts with a subtotal in cents,
# although they appear to be euros. Carts are priced both ways, using these cents-per-unit factors.
UNIT_MULTIPLIERS = {"as_written": 1, "euros": 100}


def validate_carts(
    requests: DataFrame, entries: DataFrame, discount_codes: DataFrame
) -> DataFrame:
    """Return each cart with its outcome, subtotal in cents and applicable discount `code`.

    `entries` comes from `match_entries`; each is checked independently against current stock. A
    code applies to a priced cart if it is active and expires after the cart was received.
    """
    stock_error = when(or_zero("stock") < col("quantity"), "no_stock")
    totals = (
        entries.withColumn("problem", coalesce("problem", stock_error))
        .groupBy("seq")
        .agg(
            coalesce(first_entry_error(), lit("priced")).alias("outcome"),
            F.sum(line_value()).alias("value"),
        )
    )
    code_details = struct(
        "code", "discount_type", "discount_value", "expires_at"
    ).alias("code")
    active_codes = discount_codes.filter("active").select(
        col("code").alias("discount_code"), code_details
    )
    is_priced = col("outcome") == "priced"
    code_applies = is_priced & (col("code.expires_at") > col("received_at"))
    return (
        requests.select(
            "seq",
            "user_id",
            "received_at",
            "args.shipping_method",
            "args.discount_code",
        )
        .join(totals, "seq", "left")
        .fillna("invalid", "outcome")
        .join(active_codes, "discount_code", "left")
        .withColumns(
            {
                "subtotal": when(is_priced, to_cents("value")),
                "code": when(code_applies, col("code")),
            }
        )
        .drop("value")
    )


def price_carts(carts: DataFrame) -> DataFrame:
    """Add shipping, discount and total to validated carts, one row per `UNIT_MULTIPLIERS` key."""
    subtotal = col("subtotal")
    multiplier = col("unit")
    method = col("shipping_method")
    shipping = first_match(
        (method == "pickup", 0),
        ((method == "express") & (subtotal > EXPRESS_FREE_ABOVE * multiplier), 0),
        (method == "express", EXPRESS_FEE),
        (subtotal > STANDARD_FREE_ABOVE * multiplier, 0),
        otherwise=STANDARD_FEE,
    ).cast("bigint")
    discount_type = col("code.discount_type")
    discount_value = col("code.discount_value")
    unrounded_discount = first_match(
        (discount_type == "percentage", subtotal * discount_value / 100),
        (discount_type == "fixed", least(discount_value * multiplier, subtotal)),
        otherwise=0,
    )
    discount = F.round(unrounded_discount).cast("bigint")
    multiplier_map = create_map(
        *(lit(part) for pair in UNIT_MULTIPLIERS.items() for part in pair)
    )
    amounts = {
        "shipping": shipping,
        "discount": discount,
        "total": subtotal + shipping - discount,
    }
    return (
        carts.select("*", explode(multiplier_map).alias("units", "unit"))
        .withColumns(amounts)
        .select(
            *carts.columns, "units", *null_unless(col("outcome") == "priced", *amounts)
        )
    )


def count_code_uses(discount_codes: DataFrame, carts: DataFrame) -> DataFrame:
    """Add the carts' `new_uses` to each code's usage_count and set the `over_limit` flag."""
    new_uses = carts.groupBy(col("code.code").alias("code")).agg(
        count("*").alias("new_uses")
    )
    total_uses = col("usage_count") + col("new_uses")
    over_limit = is_true((col("max_uses") > 0) & (total_uses > col("max_uses")))
    code_usage = discount_codes.join(new_uses, "code", "left").fillna(0, "new_uses")
    return code_usage.withColumns({"usage_count": total_uses, "over_limit": over_limit})


def cart_pricing(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    charged_units: str = "as_written",
) -> DataFrame:
    """Validate carts against the catalog and price them with shipping and discount codes.

    Priced carts are stored as pending orders, using the total computed for `charged_units`.
    """
    if charged_units not in UNIT_MULTIPLIERS:
        raise ValueError(f"charged_units must be one of {', '.join(UNIT_MULTIPLIERS)}")
    shop = Shop.open(spark, data_dir)
    journal = Journal(shop, "cart_pricing")
    requests = journal.pending("cart")
    entries = materialize(match_entries(requests, shop.products))
    carts = price_carts(
        materialize(validate_carts(requests, entries, shop.discount_codes))
    )

    charged_carts = carts.filter(
        (col("outcome") == "priced") & (col("units") == charged_units)
    )
    amounts = {"total_amount": col("total").cast("decimal(20,0)") / 100}
    amounts["discount_amount"] = to_euros("discount", TOTAL_TYPE)
    orders = shop.table_or_empty("shop_orders")
    lines = shop.table_or_empty("order_items")
    drafts = draft_orders(charged_carts.withColumns(amounts), "pending")
    new_orders, new_lines = assign_order_ids(drafts, entries, orders, lines)
    new_rows = {
        "shop_orders": to_order_rows(new_orders, orders),
        "order_items": new_lines,
    }
    prices = carts.select(
        "seq", "units", "outcome", "subtotal", "shipping", "discount", "total"
    )
    return journal.publish(output_dir, prices, ["priced"], append=new_rows)


def discount_code_usage(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update discount code usage counts from accepted carts and flag codes over their limit."""
    shop = Shop.open(spark, data_dir)
    journal = Journal(shop, "counted_carts")
    requests = journal.pending("cart")
    discount_codes = shop.discount_codes
    carts = materialize(
        validate_carts(requests, match_entries(requests, shop.products), discount_codes)
    )
    code_usage = count_code_uses(discount_codes, carts)
    tables = {
        "discount_codes": conform_to_schema(code_usage, discount_codes.schema),
        "discount_code_usage": code_usage.select(
            "code", "new_uses", "usage_count", "over_limit"
        ),
    }
    outcomes = carts.select("seq", "outcome", "code.code")
    return journal.publish(
        output_dir, outcomes, ["priced"], tables, returning="discount_code_usage"
    )
