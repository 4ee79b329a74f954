"""Replace a store's entire collection in one resumable run.

Each stage checkpoints to a working directory, so a failed run resumes at the stage where it
stopped. Nothing is published to the output directory until the last stage completes.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat, lit

from haberdash.catalog.images import repair_images
from haberdash.catalog.intake import import_products
from haberdash.catalog.removal import (
    mark_store_removals,
    count_removals,
    drop_marked_rows,
)
from haberdash.catalog.tables import select_with_product_key, with_store_type
from haberdash.functions.products import in_table
from haberdash.functions.values import column
from haberdash.inventory.variant_repair import (
    audit_variants,
    malformed_variants,
    repair_variants,
)
from haberdash.inventory.variant_tables import explode_variants
from haberdash.operators.changes import conform_to_schema, assign_surrogate_ids
from haberdash.operators.joins import anti_join, semi_join, union_all
from haberdash.provider.feed import product_key
from haberdash.provider.sync import plan_prices, plan_products, plan_deactivation
from haberdash.sources.journal import Journal
from haberdash.sources.shop import Shop, Tables
from haberdash.sources.storage import materialize, new_scratch_path
from haberdash.vocabulary import CATALOG_KEY, PRODUCT_KEY, STORE_TYPES

SUMMARY_TABLE = "changeover_summary"
SUMMARY_SCHEMA = "stage_no int, stage string, measure string, row_count bigint"


@dataclass(frozen=True)
class ChangeoverContext:
    """The target store and a snapshot of the shop from before the changeover."""

    store: str
    before: Shop

    @property
    def table(self) -> str:
        return next(
            table for table, store in STORE_TYPES.items() if store == self.store
        )

    def collection(self, shop: Shop) -> DataFrame:
        return with_store_type(shop.products).filter(col("store_type") == self.store)

    def submitted(self, shop: Shop) -> DataFrame:
        return (
            Journal(shop, "product_import")
            .pending("create")
            .filter(in_table(self.table))
        )

    def has_replacement(self) -> bool:
        """Return whether the import would accept any product once the old collection is purged."""
        other_products = anti_join(
            self.before.products, self.collection(self.before), CATALOG_KEY
        )
        return not import_products(self.submitted(self.before), other_products)[
            1
        ].isEmpty()


@dataclass(frozen=True)
class StageResult:
    """A stage's (measure, count) metrics and the tables that it overwrites or appends to."""

    figures: DataFrame
    replace: Tables | None = None
    append: Tables | None = None


def purge(run: ChangeoverContext, shop: Shop) -> StageResult:
    """Delete the old collection with its variants, order lines and feedback."""
    marked = mark_store_removals(shop, [run.store])
    counts = count_removals(marked, "store", [run.store])
    metrics = counts.select(concat("table_name", lit("_deleted")), "deleted")
    return StageResult(metrics, drop_marked_rows(marked))


def import_collection(run: ChangeoverContext, shop: Shop) -> StageResult:
    """Import the store's submitted products. The ids of purged products are not reused."""
    journal = Journal(shop, "product_import")
    requests = run.submitted(shop)
    outcomes, created = import_products(
        requests, shop.products, used_ids=run.before.products
    )
    append_tables = {"shop_products": created, **journal.entries(outcomes, ["created"])}
    return StageResult(_count_by_measure(outcomes, "outcome"), append=append_tables)


def repair(run: ChangeoverContext, shop: Shop) -> StageResult:
    """Repair the variant JSON and main images of the target store's products only."""
    collection = run.collection(shop)
    store_products = semi_join(shop.products, collection, CATALOG_KEY)
    other_products = anti_join(shop.products, collection, CATALOG_KEY)
    audit = materialize(audit_variants(store_products))
    products = repair_images(
        repair_variants(store_products, audit), source_table=run.table
    )
    metrics = [
        _count_by_measure(audit, concat(lit("variants_"), "action")),
        _count_by_measure(products.filter("repaired"), lit("images_repaired")),
    ]
    replace_tables = {
        "shop_products": other_products.unionByName(
            products.select(other_products.columns)
        ),
        "variant_json_audit": audit.drop("original", "repaired"),
    }
    append_tables = {"malformed_variants": malformed_variants(audit)}
    return StageResult(union_all(metrics), replace_tables, append_tables)


def rebuild_variants(run: ChangeoverContext, shop: Shop) -> StageResult:
    """Build flattened variant rows for the new products.

    Other products keep their variant ids, because the provider's prices reference them.
    """
    products = run.collection(shop)
    new_variants = assign_surrogate_ids(
        explode_variants(products, "active"),
        run.before.variant_rows,
        ["product_id", "pos"],
        ["source_table"],
    )
    other_variants = anti_join(
        shop.variant_rows, select_with_product_key(products), PRODUCT_KEY
    )
    rebuilt = other_variants.unionByName(
        conform_to_schema(new_variants, other_variants.schema)
    )
    return StageResult(
        _count_by_measure(new_variants, lit("variant_rows_written")),
        {"product_variants": rebuilt},
    )


def resync_provider(run: ChangeoverContext, shop: Shop) -> StageResult:
    """Plan the provider actions that deactivate the old collection and sync the current catalog."""
    provider_objects = shop.provider_objects
    old_keys = run.collection(run.before).select(product_key().alias("product_key"))
    plans = {
        "withdrawal": plan_deactivation(provider_objects, old_keys),
        "product": plan_products(shop.products, provider_objects),
        "price": plan_prices(shop.products, shop.variant_rows, provider_objects),
    }
    metrics = (
        _count_by_measure(plan, concat(lit(f"{name}_"), "action"))
        for name, plan in plans.items()
    )
    replace_tables = {
        f"changeover_{name}_actions": plan for name, plan in plans.items()
    }
    return StageResult(union_all(metrics), replace_tables)


STAGES: dict[str, Callable[[ChangeoverContext, Shop], StageResult]] = {
    "purge": purge,
    "import": import_collection,
    "repair": repair,
    "rebuild_variants": rebuild_variants,
    "resync_provider": resync_provider,
}


def collection_changeover(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    store: str = "adult",
) -> DataFrame:
    """Replace a store's collection: purge, import, repair, rebuild variants, resync the provider.

    Returns row counts for each stage. Nothing changes unless the import would accept at least one
    pending product, so a repeated or premature run cannot leave a store empty.
    """
    if store not in STORE_TYPES.values():
        raise ValueError(f"store must be one of {', '.join(STORE_TYPES.values())}")
    input_shop = Shop.open(spark, data_dir)
    run = ChangeoverContext(store, input_shop)
    if not run.has_replacement():
        unchanged_shop = input_shop.publish(output_dir)
        if input_shop.marks.get("changed_over") == store:
            return unchanged_shop.table(SUMMARY_TABLE)
        return spark.createDataFrame([], SUMMARY_SCHEMA)

    output_dir = output_dir or new_scratch_path(spark)
    work_dir = f"{output_dir}/changeover_work"
    run_id = f"{store} of {input_shop.root} at version {input_shop.version}"
    shop = Shop.open(spark, work_dir)
    stages_done = (
        shop.marks["stages_done"] if shop.marks.get("changeover") == run_id else 0
    )
    if not stages_done:
        shop = input_shop

    for stage_no, (name, stage) in list(enumerate(STAGES.items(), start=1))[
        stages_done:
    ]:
        result = stage(run, shop)
        metrics = result.figures.toDF("measure", "row_count").select(
            lit(stage_no).alias("stage_no"), lit(name).alias("stage"), "*"
        )
        replace_tables = dict(result.replace or {})
        append_tables = dict(result.append or {})
        (replace_tables if stage_no == 1 else append_tables)[SUMMARY_TABLE] = metrics
        checkpoint = {"changeover": run_id, "stages_done": stage_no}
        shop = shop.publish(work_dir, replace_tables, append_tables, checkpoint)

    output_shop = shop.publish(output_dir, marks={"changed_over": store})
    # Reset the checkpoint so the next run starts over, even if the input was overwritten in place.
    shop.publish(work_dir, marks={"stages_done": 0})
    return output_shop.table(SUMMARY_TABLE)


def _count_by_measure(df: DataFrame, measure: Column | str) -> DataFrame:
    return df.groupBy(column(measure).alias("measure")).count()
