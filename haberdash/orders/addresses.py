"""Backfill missing order shipping details from other stored addresses or with placeholders."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, count, count_if, from_json, lit, when

from haberdash.functions.values import is_empty, is_false, is_true, non_empty
from haberdash.operators.joins import union_with_label
from haberdash.sources.shop import Shop

UNKNOWN_ADDRESS = "Non spécifiée"
DEFAULT_DELIVERY = "standard"
DEFAULT_MODES = ("script", "sql")

# Maps each shipping field to the stored address field it is backfilled from.
ADDRESS_FIELDS = {
    "address": "line1",
    "address_line2": "line2",
    "city": "city",
    "postal_code": "postal_code",
    "country": "country",
}
# Field values that mark shipping details as complete.
COMPLETE_ADDRESS_VALUES = {
    "has_address": True,
    "is_valid": True,
    "address_type": "shipping",
}


def repair_addresses(orders: DataFrame) -> DataFrame:
    """Backfill missing addresses from the customer details, falling back to the payment details.

    Returns all orders with the flags `candidate` and `repaired`. An address is used only if it
    has a street, a city and a postal code.
    """
    shipping_info = col("shipping_info")
    needs_repair = shipping_info["address"].isNull() | is_false(
        shipping_info["has_address"] & shipping_info["is_valid"]
    )
    source = coalesce("customer_info.address", "payment_data.customer_address")
    is_usable = (
        (source["line1"] != "") & (source["city"] != "") & (source["postal_code"] != "")
    )
    backfill_values = {
        **{
            field: source[source_field]
            for field, source_field in ADDRESS_FIELDS.items()
        },
        **COMPLETE_ADDRESS_VALUES,
        "delivery_type": coalesce(
            non_empty(shipping_info["delivery_type"]),
            non_empty("payment_data.delivery_type"),
            lit(DEFAULT_DELIVERY),
        ),
    }
    flagged_orders = orders.withColumns(
        {"candidate": needs_repair, "repaired": is_true(needs_repair & is_usable)}
    )
    repaired_info = when(
        col("repaired"), _update_shipping_info(orders, backfill_values)
    ).otherwise(shipping_info)
    return flagged_orders.withColumn("shipping_info", repaired_info)


def fill_default_addresses(orders: DataFrame, mode: str) -> DataFrame:
    """Fill incomplete shipping details with placeholders. Returns all orders with a `changed` flag.

    Mode 'script', the maintenance rule, fills any order with an empty or false field. Mode 'sql',
    the emergency rule, sets has_address on every order and fills only null addresses.
    """
    shipping_info = col("shipping_info")
    if mode == "script":
        is_marked_valid = is_true(
            shipping_info["has_address"] & shipping_info["is_valid"]
        )
        is_incomplete = (
            ~is_marked_valid
            | is_empty(shipping_info["address_type"])
            | is_empty(shipping_info["address"])
        )
        placeholders = {
            "address": coalesce(
                non_empty(shipping_info["address"]), lit(UNKNOWN_ADDRESS)
            ),
            "delivery_type": coalesce(
                non_empty(shipping_info["delivery_type"]), lit(DEFAULT_DELIVERY)
            ),
        }
        fallback_info = shipping_info
    elif mode == "sql":
        is_incomplete = shipping_info["address"].isNull()
        placeholders = {"address": UNKNOWN_ADDRESS}
        fallback_info = _update_shipping_info(orders, {"has_address": True})
    else:
        raise ValueError(f"mode must be one of {', '.join(DEFAULT_MODES)}")
    completed_info = _update_shipping_info(
        orders, {**placeholders, **COMPLETE_ADDRESS_VALUES}
    )
    updated_info = when(is_incomplete, completed_info).otherwise(fallback_info)
    return orders.withColumns(
        {
            "shipping_info": updated_info,
            "changed": ~updated_info.eqNullSafe(shipping_info),
        }
    )


def shipping_address_repair(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Backfill missing shipping addresses from each order's customer or payment details."""
    shop = Shop.open(spark, data_dir)
    orders = repair_addresses(shop.orders)
    report_cols = (
        f"shipping_info.{name}"
        for name in (*ADDRESS_FIELDS, *COMPLETE_ADDRESS_VALUES, "delivery_type")
    )
    order_id = col("id").alias("order_id")
    candidates = orders.filter("candidate").select(order_id, "repaired", *report_cols)
    tables = {
        "shop_orders": orders.drop("candidate", "repaired"),
        "address_repair": candidates,
        "address_repair_summary": candidates.agg(
            count("*").alias("candidates"), count_if("repaired").alias("repaired")
        ),
    }
    return shop.publish(output_dir, tables).table("address_repair")


def shipping_address_defaults(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fill incomplete shipping details with placeholders in both modes, for comparison.

    Each mode's orders are written to `shop_orders_<mode>`. Returns the changed orders.
    """
    shop = Shop.open(spark, data_dir)
    orders_by_mode = {
        mode: fill_default_addresses(shop.orders, mode) for mode in DEFAULT_MODES
    }
    report_fields = (
        "address",
        "address_type",
        "has_address",
        "is_valid",
        "delivery_type",
    )
    count_cols = (count("*").alias("checked"), count_if("changed").alias("changed"))
    changed_orders = union_with_label(orders_by_mode, "mode").filter("changed")
    tables = {
        **{
            f"shop_orders_{mode}": orders.drop("changed")
            for mode, orders in orders_by_mode.items()
        },
        "address_defaults": changed_orders.select(
            col("id").alias("order_id"),
            "mode",
            *(f"shipping_info.{name}" for name in report_fields),
        ),
        "address_defaults_summary": union_with_label(
            {mode: orders.agg(*count_cols) for mode, orders in orders_by_mode.items()},
            "mode",
        ),
    }
    return shop.publish(output_dir, tables).table("address_defaults")


def _update_shipping_info(orders: DataFrame, updates: Mapping[str, object]) -> Column:
    """Return shipping_info with `updates` applied. A null struct is treated as all-null fields."""
    empty_struct = from_json(lit("{}"), orders.schema["shipping_info"].dataType)
    return reduce(
        lambda acc, name: acc.withField(name, lit(updates[name])),
        updates,
        coalesce("shipping_info", empty_struct),
    )
