"""Diff the shop's catalog against a snapshot of the provider's catalog.

The jobs write action tables for a client to execute; they never call the provider directly.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    count_if,
    desc,
    explode,
    lit,
    nullifzero,
    struct,
    when,
)

from haberdash.catalog.tables import select_with_product_key
from haberdash.functions.products import in_table
from haberdash.functions.values import first_match, is_false, to_cents
from haberdash.operators.joins import (
    anti_join,
    flag_matching,
    semi_join,
    lookup_join,
    union_with_label,
    union_all,
)
from haberdash.operators.paging import page_number_for, top_k_rows
from haberdash.operators.running import with_row_numbers
from haberdash.provider.feed import get_sellable_products, sync_sort_columns
from haberdash.sources.shop import Output, Shop
from haberdash.sources.storage import materialize, new_scratch_path
from haberdash.vocabulary import DEFAULT_AS_OF, MAIN, PRODUCT_KEY

CURRENCY = "eur"
COUPON_DURATION = "forever"
BATCH_SIZE = 50


def plan_products(
    products: DataFrame, provider_objects: DataFrame, max_products: int | None = None
) -> DataFrame:
    """Plan an upsert for each sellable product, or for the first `max_products` in sync order."""
    display_columns = ["name", "collection", "images"]
    sellable = get_sellable_products(products).select(
        "source_table", "id", "product_key", *display_columns
    )
    if max_products is not None:
        sellable = top_k_rows(sellable, sync_sort_columns(), max_products)
    remote_products = _get_latest_objects(
        _filter_by_type(provider_objects, "product"), ["product_key"], "remote_id"
    )
    return sellable.join(remote_products, "product_key", "left").select(
        "product_key", _upsert_action(), "remote_id", *display_columns
    )


def plan_prices(
    products: DataFrame, variant_rows: DataFrame, provider_objects: DataFrame
) -> DataFrame:
    """Plan whether to create, replace or keep the price of each variant or variant-less product.

    Inactive variants of a corner product are treated as absent. Those of a main product are not:
    a main product with only inactive variants gets no price.
    """
    variants = variant_rows.filter(in_table(MAIN) | col("active")).select(
        *PRODUCT_KEY,
        col("id").alias("variant_id"),
        col("price").alias("own_price"),
        col("active").alias("offered"),
    )
    sellable = select_with_product_key(
        get_sellable_products(products), "product_key", "price"
    )
    # Use an inner join plus an anti join: a left join cannot split a skewed key on its right side.
    with_variants = variants.join(sellable, PRODUCT_KEY).filter(~is_false("offered"))
    target_prices = union_all(
        [with_variants, anti_join(sellable, variants, PRODUCT_KEY)]
    )
    target_prices = target_prices.withColumn(
        "wanted", to_cents(coalesce("own_price", "price"))
    )
    # A price matches its own variant and, via a null variant id, a product without variants.
    variant_ids = array_distinct(array("variant_id", lit(None)))
    active_prices = _filter_by_type(provider_objects, "price").filter("active")
    exploded_prices = active_prices.withColumn("variant_id", explode(variant_ids))
    join_key = ["parent_id", "variant"]
    current_prices = _get_latest_objects(
        exploded_prices.withColumn("variant", struct("variant_id")),
        join_key,
        "price_id",
        "unit_amount",
    )
    action = first_match(
        (col("price_id").isNull(), "create"),
        (col("unit_amount") == col("wanted"), "keep"),
        otherwise="replace",
    )
    parents = _get_latest_objects(
        _filter_by_type(provider_objects, "product"), ["product_key"], "parent_id"
    )
    keyed_prices = lookup_join(target_prices, parents, "product_key").withColumn(
        "variant", struct("variant_id")
    )
    return lookup_join(keyed_prices, current_prices, join_key).select(
        "product_key",
        "variant_id",
        col("wanted").alias("unit_amount"),
        "price_id",
        action.alias("action"),
    )


def plan_deactivation(
    provider_objects: DataFrame, product_keys: DataFrame | None = None
) -> DataFrame:
    """Plan to archive active products (phase 1) and deactivate active prices (phase 2).

    If `product_keys` is given, only those products and their prices are included.
    """
    remote_products = _filter_by_type(provider_objects, "product")
    prices = _filter_by_type(provider_objects, "price")
    if product_keys is not None:
        remote_products = semi_join(remote_products, product_keys, "product_key")
        prices = semi_join(
            prices, remote_products.select("object_id").toDF("parent_id"), "parent_id"
        )

    def build_actions(rows: DataFrame, action: str) -> DataFrame:
        targets = (
            rows.filter("active").select(col("object_id").alias("target")).distinct()
        )
        return targets.withColumn("action", lit(action))

    phases = {
        1: build_actions(remote_products, "archive_product"),
        2: build_actions(prices, "deactivate_price"),
    }
    return union_with_label(phases, "phase")


def plan_clean_resync(
    products: DataFrame, provider_objects: DataFrame, batch_size: int
) -> DataFrame:
    """Plan a full deactivation, then upsert all sellable products in numbered batches (phase 3)."""
    sellable = get_sellable_products(products).select(
        "source_table", "id", "product_key"
    )
    flagged = flag_matching(
        sellable, _filter_by_type(provider_objects, "product"), "product_key", "known"
    )
    upserts = with_row_numbers(flagged, sync_sort_columns()).select(
        lit(3).alias("phase"),
        col("product_key").alias("target"),
        when(col("known"), "update_product")
        .otherwise("create_product")
        .alias("action"),
        page_number_for("position", batch_size).alias("batch_no"),
    )
    return plan_deactivation(provider_objects).unionByName(
        upserts, allowMissingColumns=True
    )


def plan_coupons(discount_codes: DataFrame, provider_objects: DataFrame) -> DataFrame:
    """Plan a coupon upsert for each active discount code, including expired ones."""
    discount_type = col("discount_type")
    discount_value = col("discount_value")
    remote_coupons = _get_latest_objects(
        _filter_by_type(provider_objects, "coupon"), ["code"], "remote_id"
    )
    return (
        discount_codes.filter("active")
        .join(remote_coupons, "code", "left")
        .select(
            "code",
            _upsert_action(),
            "remote_id",
            when(discount_type == "percentage", discount_value).alias("percent_off"),
            when(discount_type == "fixed", to_cents(discount_value)).alias(
                "amount_off"
            ),
            nullifzero("max_uses").alias("max_redemptions"),
            lit(CURRENCY).alias("currency"),
            lit(COUPON_DURATION).alias("duration"),
        )
    )


def to_dated_output(plan: DataFrame, run_date: date) -> Output:
    """Wrap a plan as a `run_date` partition. Appending it replaces that date's previous plan."""
    dated_plan = plan.withColumn("run_date", lit(run_date))
    return Output(dated_plan, partition_by=["run_date"], edition=run_date.isoformat())


def provider_product_sync(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    run_date: date = DEFAULT_AS_OF.date(),
    max_products: int | None = None,
) -> DataFrame:
    """Plan the daily catalog sync: which products to create or update at the provider.

    The plan is written as one date partition of `provider_product_actions` in the output directory.
    """
    shop = Shop.open(spark, data_dir)
    plan = materialize(
        plan_products(shop.products, shop.provider_objects, max_products)
    )
    summary = {
        "provider_product_actions_summary": _count_actions(plan, "create", "update")
    }
    plan_store = Shop.open(spark, output_dir or new_scratch_path(spark))
    plan_store.publish(
        plan_store.root,
        summary,
        {"provider_product_actions": to_dated_output(plan, run_date)},
    )
    return plan


def provider_price_sync(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Plan which provider prices to create, replace or keep so that they match the shop's."""
    shop = Shop.open(spark, data_dir)
    plan = plan_prices(shop.products, shop.variant_rows, shop.provider_objects)
    # Provider prices are immutable: a replacement deactivates the old price and creates a new one.
    action_columns = {
        "deactivate_price_id": when(col("action") == "replace", col("price_id")),
        "new_unit_amount": when(col("action") != "keep", col("unit_amount")),
        "currency": lit(CURRENCY),
    }
    return shop.save(
        output_dir, "provider_price_actions", plan.withColumns(action_columns)
    ).drop(*action_columns)


def provider_clean_resync(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    batch_size: int = BATCH_SIZE,
) -> DataFrame:
    """Plan a full reset of the provider's catalog: archive everything, then resync all products."""
    shop = Shop.open(spark, data_dir)
    plan = plan_clean_resync(shop.products, shop.provider_objects, batch_size)
    counts = _count_actions(
        plan.filter(col("phase") < 3), "archive_product", "deactivate_price"
    )
    tables = {
        "provider_resync": Output(plan, partition_by=["phase"]),
        "provider_resync_summary": counts,
    }
    return (
        shop.publish(output_dir, tables).table("provider_resync").select(plan.columns)
    )


def provider_coupon_sync(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Plan which discount codes to create or update as coupons at the provider."""
    shop = Shop.open(spark, data_dir)
    plan = plan_coupons(shop.discount_codes, shop.provider_objects)
    return shop.save(output_dir, "provider_coupon_actions", plan)


def _filter_by_type(provider_objects: DataFrame, object_type: str) -> DataFrame:
    return provider_objects.filter(col("object_type") == object_type)


def _get_latest_objects(
    provider_objects: DataFrame, key: Sequence[str], id_alias: str, *fields: str
) -> DataFrame:
    """Return the id and `fields` of the last created object per key, breaking ties by lowest id."""
    latest = top_k_rows(provider_objects, [desc("created_at"), "object_id"], 1, key)
    return latest.select(*key, col("object_id").alias(id_alias), *fields)


def _upsert_action() -> Column:
    return when(col("remote_id").isNull(), "create").otherwise("update").alias("action")


def _count_actions(plan: DataFrame, *actions: str) -> DataFrame:
    return plan.agg(
        *(count_if(col("action") == action).alias(action) for action in actions)
    )
