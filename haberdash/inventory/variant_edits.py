"""Apply admin edits to a product's variants, by position in its JSON list or as new flat rows."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    exists,
    lit,
    max_by,
    struct,
    when,
)

from haberdash.catalog.tables import select_with_product_key
from haberdash.functions.products import in_table
from haberdash.functions.values import first_match, is_true, or_zero
from haberdash.functions.variants import (
    entries_to_variants,
    is_incomplete,
    parse_variants,
)
from haberdash.inventory.variant_tables import set_variant_lists
from haberdash.operators.changes import (
    conform_to_schema,
    update_from,
    assign_surrogate_ids,
)
from haberdash.operators.joins import flag_matching, semi_join, lookup_join, union_all
from haberdash.operators.replay import RowIterator, replay
from haberdash.operators.requests import explode_entries
from haberdash.operators.running import last_before, with_running_aggregates
from haberdash.sources.journal import OrderedJournal
from haberdash.sources.shop import Shop
from haberdash.sources.storage import materialize
from haberdash.vocabulary import CATALOG_KEY, CORNER, PRODUCT_KEY

ADD = "variant_add"
REPLACE = "variant_replace"
CHANGE = "variant_change"
REMOVE = "variant_remove"

SEGMENT_KEY = [*PRODUCT_KEY, "stretch"]


def edit_variants(
    requests: DataFrame, products: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Apply edits in seq order and return their outcomes and the referenced products' final lists.

    Each edit depends on the result of the previous ones, but a replacement resets that state. A
    product's edits are therefore split into segments at each replacement, and the segments are
    streamed independently, in a single pass regardless of their length.
    """
    edits = requests.select("seq", *PRODUCT_KEY, "kind", "entries")
    validated = flag_matching(
        edits, select_with_product_key(products), PRODUCT_KEY, "found"
    )
    reset_seq = when((col("kind") == REPLACE) & col("problem").isNull(), col("seq"))
    validated = with_running_aggregates(
        validated.withColumn("problem", _edit_validation_error()),
        ["seq"],
        PRODUCT_KEY,
        last_reset=last_before(reset_seq),
    ).withColumn("stretch", coalesce(reset_seq, "last_reset"))

    referenced_products = semi_join(
        select_with_product_key(products, "variants"), validated, PRODUCT_KEY
    )
    initial_lists = referenced_products.withColumn("variants", parse_variants())
    replayed = _fold_segments(validated.filter(col("problem").isNull()), initial_lists)

    is_out_of_range = col("miss").isNotNull()
    position_errors = replayed.filter(is_out_of_range).select("seq", "miss")
    outcome = coalesce("problem", "miss", lit("applied")).alias("outcome")
    outcomes = validated.join(position_errors, "seq", "left").select(
        "seq", *PRODUCT_KEY, "kind", outcome
    )
    latest = max_by("variants", struct("seq")).alias("variants")
    variant_lists = replayed.filter(~is_out_of_range).groupBy(PRODUCT_KEY).agg(latest)
    return outcomes, materialize(variant_lists)


def replace_variant_rows(
    requests: DataFrame, variant_rows: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Replace corner products' flat rows, leaving only the latest replacement's rows active.

    Returns the existing table with the old rows deactivated, and the rows to insert with their
    added_seq.
    """
    latest = requests.groupBy(PRODUCT_KEY).agg(F.max("seq").alias("last_seq"))
    entries = explode_entries(requests, struct(*PRODUCT_KEY).alias("target")).select(
        "target.*",
        "seq",
        "entry_no",
        "size",
        "color",
        or_zero("quantity").alias("stock"),
    )
    is_latest = col("seq") == col("last_seq")
    added = lookup_join(entries, latest, PRODUCT_KEY).withColumn("active", is_latest)
    added_with_ids = assign_surrogate_ids(
        added, variant_rows.filter(in_table(CORNER)), ["seq", "entry_no"]
    )
    existing = update_from(variant_rows, latest, PRODUCT_KEY, {"active": False})
    return existing, added_with_ids.withColumnRenamed("seq", "added_seq").drop(
        "entry_no", "last_seq"
    )


def variant_edit_replay(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Apply ordered edits to products' variant lists: append, replace, change or remove.

    Returns each referenced product's final list with its counts of applied and rejected requests.
    """
    shop = Shop.open(spark, data_dir)
    kinds = (ADD, REPLACE, CHANGE, REMOVE)
    journal = OrderedJournal(
        shop, "variant_edits", kinds=kinds, target=PRODUCT_KEY, successes=["applied"]
    )
    outcomes, variant_lists = edit_variants(journal.timely(), shop.products)
    is_applied = col("outcome") == "applied"
    counts = outcomes.groupBy(PRODUCT_KEY).agg(
        count_if(is_applied).alias("applied"), count_if(~is_applied).alias("rejected")
    )
    edited = variant_lists.join(counts, PRODUCT_KEY)
    tables = {
        "shop_products": set_variant_lists(
            shop.products, edited.filter(col("applied") > 0)
        ),
        "edited_variants": edited,
    }
    return journal.publish(
        output_dir, outcomes, ["applied"], tables, returning="edited_variants"
    )


def variant_row_replacement(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Replace corner products' flat variant rows, soft-deleting the old ones.

    Returns all rows, old and new, of the products that changed.
    """
    shop = Shop.open(spark, data_dir)
    journal = OrderedJournal(
        shop,
        "variant_row_replacements",
        kinds=[REPLACE],
        target=PRODUCT_KEY,
        successes=["replaced"],
    )
    products = shop.products
    variant_rows = shop.variant_rows
    requests = journal.timely().filter(in_table(CORNER))
    outcome = first_match(
        (~col("found"), "not_found"),
        (col("entries").isNull(), "no_list"),
        otherwise="replaced",
    )
    validated = materialize(
        flag_matching(
            requests, select_with_product_key(products), PRODUCT_KEY, "found"
        ).select("seq", *PRODUCT_KEY, "entries", outcome.alias("outcome"))
    )
    replacements = validated.filter(col("outcome") == "replaced")
    existing, added = replace_variant_rows(replacements, variant_rows)
    affected_rows = union_all([semi_join(existing, replacements, PRODUCT_KEY), added])

    changed_keys = replacements.select(PRODUCT_KEY).distinct()
    flags = flag_matching(changed_keys, affected_rows, PRODUCT_KEY, "has_variants")
    if "has_variants" not in products.columns:
        products = products.withColumn("has_variants", lit(None).cast("boolean"))
    tables = {
        "product_variants": existing.unionByName(
            conform_to_schema(added, variant_rows.schema)
        ),
        "shop_products": update_from(
            products, flags.withColumnRenamed("product_id", "id"), CATALOG_KEY
        ),
        "replaced_variant_rows": affected_rows.withColumnRenamed(
            "id", "variant_id"
        ).select(
            "variant_id", "product_id", "size", "color", "stock", "active", "added_seq"
        ),
    }
    return journal.publish(
        output_dir,
        validated.drop("entries"),
        ["replaced"],
        tables,
        returning="replaced_variant_rows",
    )


def _edit_validation_error() -> Column:
    """Return an edit's error from the checks that do not depend on the current list, or null."""
    kind = col("kind")
    has_negative_stock = exists("entries", lambda entry: entry["quantity"] < 0)
    has_invalid_pos = exists("entries", lambda entry: ~is_true(entry["pos"] >= 0))
    return first_match(
        (~col("found"), "not_found"),
        (
            kind.isin(ADD, REPLACE) & exists(entries_to_variants(), is_incomplete),
            "bad_variant",
        ),
        ((kind == CHANGE) & has_negative_stock, "bad_variant"),
        (kind.isin(CHANGE, REMOVE) & has_invalid_pos, "bad_position"),
    )


def _fold_segments(edits: DataFrame, initial_lists: DataFrame) -> DataFrame:
    """Replay edits, emitting a `miss` row per out-of-range edit and a result row per segment.

    An initial list has a null `stretch` and `seq`, so it starts the segment that precedes the
    first replacement.
    """

    def apply_edits(rows: RowIterator) -> RowIterator:
        variants = []
        for row in rows:
            kind, entries = row["kind"], row["entries"] or []
            if kind in (None, REPLACE):
                variants = row["variants"]
            elif kind == ADD:
                variants += row["variants"]
            elif any(entry["pos"] >= len(variants) for entry in entries):
                yield {"seq": row["seq"], "miss": "bad_position"}
            elif kind == REMOVE:
                for pos in sorted({entry["pos"] for entry in entries}, reverse=True):
                    del variants[pos]
            else:
                for entry in entries:
                    fields = dict(
                        size=entry["size"],
                        color=entry["color"],
                        stock=entry["quantity"],
                    )
                    updates = {
                        name: value
                        for name, value in fields.items()
                        if value not in (None, "")
                    }
                    variants[entry["pos"]] |= updates
        yield row | {"variants": variants}

    edit_rows = edits.select(
        *SEGMENT_KEY, "seq", "kind", "entries", entries_to_variants().alias("variants")
    )
    schema = """
        source_table string, product_id bigint, seq bigint, miss string,
        variants array<struct<size string, color string, stock int>>
    """
    return replay(
        union_all([initial_lists, edit_rows]), SEGMENT_KEY, apply_edits, schema
    )
