"""Create, rename and delete brands and categories. Those still referenced cannot be deleted."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, struct, when, xxhash64

from haberdash.functions.values import first_match, is_empty
from haberdash.operators.changes import (
    flag_duplicates,
    patch_rows,
    assign_surrogate_ids,
)
from haberdash.operators.components import connected_components
from haberdash.operators.joins import (
    flag_matching,
    have_same_rows,
    lookup_join,
    union_with_label,
    union_all,
)
from haberdash.operators.replay import RowIterator, replay
from haberdash.operators.requests import flag_known_callers
from haberdash.operators.running import with_row_numbers
from haberdash.operators.upkeep import (
    APPLIED,
    CrudHistory,
    apply_crud_requests,
    is_create_request,
    is_delete_request,
    evaluate_crud_requests,
    open_crud_journal,
)
from haberdash.sources.shop import Shop
from haberdash.sources.storage import materialize


def keep_categories(
    requests: DataFrame, shop: Shop, past: CrudHistory
) -> tuple[DataFrame, DataFrame]:
    """Apply category requests, which set only the name. Returns outcomes and the updated table."""
    validated = _prevalidate_requests(
        requests, shop.users, "category_id", [shop.products], is_empty("name")
    )
    result = evaluate_crud_requests(
        validated.drop("description"), shop.categories, past
    )
    return result.outcomes, patch_rows(result.rows, result.changes, "id", ["name"])


def keep_brands(
    requests: DataFrame, shop: Shop, past: CrudHistory
) -> tuple[DataFrame, DataFrame]:
    """Apply brand requests, enforcing unique names. Returns outcomes and the updated table.

    Name conflicts determine which creates succeed, successful creates determine the new ids, and
    ids determine which brand a later request renames. This circular dependency is resolved by
    fixed-point iteration: estimate the successful creates, replay each group of brands with
    conflicting names independently, and repeat until the estimate converges. Each iteration
    corrects at least the earliest wrong estimate.
    """
    referencing_dfs = [shop.products, shop.table_or_empty("collections")]
    is_missing_name = is_create_request() & col("name").isNull()
    validated = materialize(
        _prevalidate_requests(
            requests, shop.users, "brand_id", referencing_dfs, is_missing_name
        )
    )
    valid_requests = validated.filter(col("problem").isNull()).select(
        "seq", "kind", "id", "name"
    )
    flagged = flag_duplicates(valid_requests, shop.brands, "name", ~is_delete_request())
    created = flagged.filter(is_create_request() & ~col("duplicate")).select("seq")
    while True:
        new_ids = assign_surrogate_ids(created, past.ids, ["seq"], name="new_id")
        replay_results = _replay_conflicting_requests(
            shop.brands, valid_requests.join(new_ids, "seq", "left")
        )
        created = replay_results.filter(
            is_create_request() & (col("verdict") == APPLIED)
        ).select("seq")
        if have_same_rows(created, new_ids.select("seq")):
            break
    evaluated = validated.join(replay_results.drop("kind"), "seq", "left").join(
        new_ids, "seq", "left"
    )
    resolved_columns = {
        "id": coalesce("new_id", "id"),
        "outcome": coalesce("problem", "verdict"),
    }
    result = apply_crud_requests(evaluated.withColumns(resolved_columns), shop.brands)
    return result.outcomes, patch_rows(
        result.rows, result.changes, "id", ["name", "description"]
    )


def brand_category_upkeep(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Create, rename and delete brands and categories, and list both by name."""
    shop = Shop.open(spark, data_dir)
    entities = {
        "brand": ("brands", keep_brands),
        "category": ("categories", keep_categories),
    }
    tables, journal_entries = {}, {}
    for entity, (table, apply_requests) in entities.items():
        kinds = [f"{entity}_{action}" for action in ("create", "update", "delete")]
        journal = open_crud_journal(shop, f"{entity}_requests", kinds, f"{entity}_id")
        history = journal.past(shop.table(table))
        outcomes, tables[table] = apply_requests(journal.due(), shop, history)
        journal_entries |= journal.entries(outcomes)
    published = shop.publish(output_dir, tables, journal_entries)
    combined = union_with_label(
        {entity: published.table(table) for entity, (table, _) in entities.items()},
        "entity",
    )
    ranked = with_row_numbers(combined, ["name", "id"], ["entity"])
    return ranked.select("entity", "id", "position", "name", "description")


def _replay_conflicting_requests(brands: DataFrame, requests: DataFrame) -> DataFrame:
    """Return each request's `verdict`, assuming creates with a `new_id` are assigned that id."""
    requests_with_ids = requests.withColumn(
        "id", when(is_create_request(), col("new_id")).otherwise(col("id"))
    )
    combined = union_all([brands, requests_with_ids]).select(
        "seq", "kind", "id", "name"
    )
    # Hashes are used only for grouping, so a collision just merges two groups.
    brand_hash = xxhash64("id", when(col("id").isNull(), struct(lit(0), "seq")))
    nodes = materialize(combined.withColumn("node", brand_hash))
    components = connected_components(
        nodes.dropna(subset="name").select("node", xxhash64("name"))
    )
    grouped = lookup_join(nodes, components, "node").withColumn(
        "root", coalesce("root", "node")
    )
    output_schema = "seq bigint, kind string, verdict string"
    return replay(grouped, ["root"], _resolve_name_conflicts, output_schema)


def _resolve_name_conflicts(rows: RowIterator) -> RowIterator:
    name_by_brand, brand_by_name = {}, {}
    for row in rows:
        kind, name = row["kind"], row["name"]
        brand_key = ("unnumbered", row["seq"]) if row["id"] is None else row["id"]
        if kind in ("brand_update", "brand_delete") and brand_key not in name_by_brand:
            yield row | {"verdict": "not_found"}
        elif kind != "brand_delete" and brand_by_name.get(name, brand_key) != brand_key:
            yield row | {"verdict": "name_taken"}
        else:
            if kind == "brand_delete":
                del brand_by_name[name_by_brand.pop(brand_key)]
            elif name is not None:
                brand_by_name.pop(name_by_brand.get(brand_key), None)
                name_by_brand[brand_key], brand_by_name[name] = name, brand_key
            yield row | {"verdict": APPLIED}


def _prevalidate_requests(
    requests: DataFrame,
    users: DataFrame,
    key: str,
    referencing_dfs: list[DataFrame],
    is_invalid: Column,
) -> DataFrame:
    """Run the order-independent checks and add a `problem` error code, null if all pass."""
    validation_error = first_match(
        (~col("known_caller"), "no_user"),
        (is_delete_request(), when(col("in_use"), "in_use")),
        (is_invalid, "invalid"),
    )
    referenced_keys = union_all(df.select(key) for df in referencing_dfs)
    crud_requests = flag_known_callers(
        requests.select("seq", "kind", "user_id", key, "label.*"), users
    )
    validated = flag_matching(crud_requests, referenced_keys, key, "in_use").withColumn(
        "problem", validation_error
    )
    return validated.withColumnRenamed(key, "id")
