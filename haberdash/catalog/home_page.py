"""CRUD request processing for the home page's collection carousel and photo galleries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    arrays_overlap,
    coalesce,
    col,
    lit,
    when,
)

from haberdash.functions.values import first_match, is_true, or_zero
from haberdash.operators.changes import patch_rows, update_where
from haberdash.operators.joins import flag_matching, lookup_join, union_all
from haberdash.operators.paging import order_by_newest, sort_key
from haberdash.operators.requests import flag_known_callers
from haberdash.operators.running import SortOrder, with_row_numbers
from haberdash.operators.upkeep import (
    CrudHistory,
    any_empty,
    is_create_request,
    is_delete_request,
    evaluate_crud_requests,
    open_crud_journal,
)
from haberdash.sources.shop import Shop

REQUIRED_TILE_FIELDS = ("name", "description", "image_url", "link_url")
TILE_FIELDS = (*REQUIRED_TILE_FIELDS, "badge", "sort_order", "is_active")
GALLERY_FIELDS = ("title", "description", "category", "date", "active", "image_paths")
GALLERY_CATEGORIES = ("store", "shooting", "event")


def apply_collection_requests(
    requests: DataFrame, collections: DataFrame, users: DataFrame, history: CrudHistory
) -> tuple[DataFrame, DataFrame]:
    """Apply collection requests in `seq` order and return the outcomes and updated collections."""
    assigned_fields = col("assigned")
    is_update = col("kind") == "collection_update"
    null_required_fields = array(
        *(when(col(name).isNull(), name) for name in REQUIRED_TILE_FIELDS)
    )
    assigns_no_fields = ~is_true(
        arrays_overlap(assigned_fields, lit(list(TILE_FIELDS)))
    )
    validation_error = first_match(
        (~col("known_caller"), "no_user"),
        (is_create_request() & any_empty(*REQUIRED_TILE_FIELDS), "invalid"),
        (
            is_update
            & (
                assigns_no_fields
                | arrays_overlap(assigned_fields, null_required_fields)
            ),
            "invalid",
        ),
    )
    crud_requests = flag_known_callers(requests, users).select(
        "seq",
        "kind",
        "known_caller",
        col("collection_id").alias("id"),
        col("received_at").alias("created_at"),
        when(is_update, col("fields")).alias("assigned"),
        "collection.*",
    )
    defaults = {"sort_order": or_zero("sort_order"), "is_active": True}
    crud_requests = update_where(
        crud_requests, is_create_request(), defaults
    ).withColumn("problem", validation_error)
    result = evaluate_crud_requests(crud_requests, collections, history)

    # Apply only the toggles that follow the last assignment of is_active. If it was never
    # assigned, apply all toggles except replayed ones.
    active_assignments = result.changes.filter(
        array_contains(assigned_fields, "is_active")
    )
    last_assignments = active_assignments.groupBy("id").agg(
        F.max("seq").alias("switched_seq")
    )
    toggles = (
        lookup_join(result.changes.filter(~is_update), last_assignments, "id")
        .filter(coalesce(col("seq") > col("switched_seq"), ~col("is_replayed")))
        .withColumn("is_active", lit(True))
    )
    updated = patch_rows(result.rows, result.changes, "id", TILE_FIELDS, "assign")
    return result.outcomes, patch_rows(updated, toggles, "id", ["is_active"], "toggle")


def apply_gallery_requests(
    requests: DataFrame, archives: DataFrame, users: DataFrame, history: CrudHistory
) -> tuple[DataFrame, DataFrame]:
    """Apply admin gallery requests in `seq` order and return the outcomes and updated galleries."""
    is_incomplete = any_empty("title", "description", "category")
    is_incomplete |= col("date").isNull() | col("image_paths").isNull()
    validation_error = first_match(
        (~col("by_admin"), "not_admin"),
        (is_create_request() & is_incomplete, "invalid"),
        (
            ~is_delete_request() & ~col("category").isin(*GALLERY_CATEGORIES),
            "bad_category",
        ),
    )
    admins = users.filter("is_admin").select(col("id").alias("user_id"))
    crud_requests = flag_matching(requests, admins, "user_id", "by_admin").select(
        "seq",
        "kind",
        "by_admin",
        col("archive_id").alias("id"),
        "archive.*",
        "image_paths",
    )
    result = evaluate_crud_requests(
        crud_requests.withColumn("problem", validation_error), archives, history
    )
    return result.outcomes, patch_rows(
        result.rows, result.changes, "id", GALLERY_FIELDS
    )


def carousel_upkeep(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Create, update, toggle and delete home page collections, and rank the active ones."""
    shop = Shop.open(spark, data_dir)
    update_kinds = ["collection_update", "collection_toggle"]
    kinds = ["collection_create", *update_kinds, "collection_delete"]
    journal = open_crud_journal(
        shop, "collection_requests", kinds, "collection_id", update_kinds
    )
    requests = journal.due()
    existing = shop.table("collections")
    outcomes, updated = apply_collection_requests(
        requests, existing, shop.users, journal.past(existing)
    )
    published = shop.publish(
        output_dir, {"collections": updated}, journal.entries(outcomes)
    )
    order = [sort_key("sort_order"), sort_key("created_at"), "id"]
    return _with_display_position(published.table("collections"), "is_active", order)


def gallery_upkeep(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Apply admin gallery requests and compute each gallery's public and admin list positions."""
    shop = Shop.open(spark, data_dir)
    kinds = [f"archive_{action}" for action in ("create", "update", "delete")]
    journal = open_crud_journal(
        shop, "archive_requests", kinds, "archive_id", ["archive_update"]
    )
    requests = journal.due()
    existing = shop.table("archives")
    outcomes, updated = apply_gallery_requests(
        requests, existing, shop.users, journal.past(existing)
    )
    published = shop.publish(
        output_dir, {"archives": updated}, journal.entries(outcomes)
    )
    order = order_by_newest("date", "id")
    ranked = with_row_numbers(published.table("archives"), order, name="admin_position")
    return _with_display_position(
        ranked.select("id", "admin_position", *GALLERY_FIELDS), "active", order
    )


def _with_display_position(
    df: DataFrame, flag_column: str, order: SortOrder
) -> DataFrame:
    """Add a `position` row number after `id`, left null where `flag_column` is not true."""
    ranked = union_all(
        [
            with_row_numbers(df.filter(flag_column), order),
            df.filter(~is_true(flag_column)),
        ]
    )
    return ranked.select("id", "position", *df.drop("id").columns)
