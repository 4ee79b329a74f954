"""Free-text order search for admins, exposed as a SQL table function with a Python wrapper."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, struct

from haberdash.catalog.tables import select_main_products
from haberdash.operators.joins import union_with_label, union_all
from haberdash.operators.paging import TOP_K_LIMIT
from haberdash.sources.buckets import KEY_RANGE
from haberdash.sources.shop import Shop
from haberdash.sources.storage import generate_unique_name

SEARCHED_FIELDS = (
    "order_number",
    "user_email",
    "status",
    "payment_status",
    "shipping_method",
    "discount_code",
)
NUMERIC_FIELDS = ("id", "total_amount", "discount_amount")

# Default searches for the `order_search` job: text, page, sort field and direction.
SAVED_SEARCHES = (
    ("SALUT", 1, "created_at", "DESC"),
    ("12", 2, "total_amount", "ASC"),
    ("express", 3, "user_email", "ASC"),
)

# Deep pagination range-partitions the matches by sort key into at most 2 ** SLICE_BITS slices.
SLICE_BITS = 14
# For shallow pages, each of these hash buckets counts its matches and keeps only its top-k rows.
NUM_BUCKETS = 1024

# Search predicates are evaluated on orders and emails before the join, and details are fetched
# only for the requested page.
_SEARCH_FUNCTION_SQL = """
CREATE OR REPLACE TEMPORARY FUNCTION {name}(
    search_query STRING,
    page_number INT DEFAULT 1,
    page_size INT DEFAULT 10,
    sort_field STRING DEFAULT 'created_at',
    sort_direction STRING DEFAULT 'DESC',
    typed_sort BOOLEAN DEFAULT false)
RETURNS TABLE
RETURN
WITH tested AS (
    SELECT *, (startswith(string(id), coalesce(search_query, '')) OR {text_tests}) IS TRUE AS by_own
    FROM {name}_orders),
found AS (
    SELECT {fields} FROM tested LEFT JOIN {name}_emails USING (user_id) WHERE by_own
    UNION ALL
    SELECT {fields} FROM tested JOIN {name}_emails USING (user_id)
    WHERE NOT by_own AND contains(lower(user_email), lower(search_query))),
keyed AS (
    SELECT id, user_email,
        CASE WHEN typed_sort THEN CASE sort_field {number_keys} END END AS number_key,
        CASE sort_field {text_keys} END AS text_key,
        CASE WHEN NOT coalesce(sort_field IN {sort_fields}, false) THEN created_at END AS time_key,
        upper(sort_direction) <=> 'ASC' AS rising
    FROM found),
matches AS (
    SELECT id, user_email, rising, struct(
        text_key IS NULL AND time_key IS NULL, number_key, text_key, time_key, if(rising, id, ~id)
    ) AS sort_key
    FROM keyed),
laned AS (
    SELECT *, row_number() OVER (PARTITION BY lane ORDER BY {sort_order}) AS lane_place,
        count(*) OVER (PARTITION BY lane) AS lane_size
    FROM (SELECT *, pmod(hash(id), {lanes}) AS lane FROM matches)),
ranked AS (
    SELECT id, user_email, row_number() OVER (ORDER BY {sort_order}) AS place,
        sum(if(lane_place = 1, lane_size, 0)) OVER () AS total_count
    FROM laned WHERE lane_place <= {last}),
{numbering},
page AS (
    SELECT id, user_email, total_count, int(place - {before}) AS position
    FROM numbered WHERE place > {before} AND place <= {last}),
fetched AS (
    SELECT /*+ BROADCAST(page) */ position, user_email, total_count, stored, line
    FROM page JOIN {name}_details AS details ON details.id = page.id {same_range})
SELECT position, stored.*, user_email, if(size(items) > 0, items, NULL) AS items, total_count
FROM (
    SELECT position, user_email, total_count, any_value(stored, true) AS stored,
        sort_array(collect_list(struct(
            line.id, line.product_id, name AS product_name, image_url, line.quantity, line.price,
            line.variant_info
        )) FILTER (WHERE line IS NOT NULL)) AS items
    FROM fetched LEFT JOIN {name}_products AS products ON products.product_id = line.product_id
    GROUP BY position, user_email, total_count)
"""

_SHALLOW_PAGINATION_SQL = "numbered AS (SELECT * FROM ranked)"

# For deep pages, sampled keys split the matches into slices, and only slices overlapping the page
# are sorted. With constant arguments, Spark prunes one side of the union. Aliasing the sort key
# lets Spark inline `bounds` into the binary search instead of copying the array into every row.
_DEEP_PAGINATION_SQL = """
sampled AS (
    SELECT min_by(sort_key, xxhash64(id)) AS bound FROM matches GROUP BY pmod(hash(id), {bounds})),
sliced AS (
    SELECT id, user_email, rising, sort_key, if(rising, 1, -1) * aggregate(
        array({halvings}), 0,
        (below, step) -> if(get(bounds, below + step - 1) <= probe, below + step, below)
    ) AS slice
    FROM (
        SELECT *, sort_key AS probe, (SELECT sort_array(collect_list(bound)) FROM sampled) AS bounds
        FROM matches)),
slices AS (
    SELECT slice, count(*) AS size, sum(count(*)) OVER (ORDER BY slice) - count(*) AS skipped,
        sum(count(*)) OVER () AS total_count
    FROM sliced GROUP BY slice),
numbered AS (
    SELECT * FROM ranked WHERE {last} <= {top_k}
    UNION ALL
    SELECT id, user_email, skipped + row_number() OVER (PARTITION BY slice ORDER BY {sort_order}),
        total_count
    FROM sliced JOIN slices USING (slice)
    WHERE {last} > {top_k} AND skipped < {last} AND skipped + size > {before})
"""


def register_order_search(
    shop: Shop, name: str = "search_orders", deep_pages: bool = True
) -> None:
    """Make the search callable from the session's SQL: `SELECT * FROM search_orders('ORD-17')`.

    Further arguments are the page number and size, sort field, direction and `typed_sort`. An
    order matches if the text occurs, in any case, in one of `SEARCHED_FIELDS`, or begins its id.
    An unknown sort field means created_at. Numbers sort as text, '100.00' before '20.00', unless
    `typed_sort` is true. Rows hold the order, its position on the page, user_email, its lines as
    `items` (null if none) and the total_count of matches.

    Registering reads no rows. Without `deep_pages` a search is quicker to plan, but a page beyond
    rank `TOP_K_LIMIT` is then sorted in a single task.
    """
    sort_fields = (*NUMERIC_FIELDS, *SEARCHED_FIELDS)
    emails = shop.users.select(
        col("id").alias("user_id"), col("email").alias("user_email")
    )
    emails.createOrReplaceTempView(f"{name}_emails")
    shop.orders.createOrReplaceTempView(f"{name}_orders")
    select_main_products(shop.products, "name", "image_url").createOrReplaceTempView(
        f"{name}_products"
    )

    # Including the id range in the join key lets Spark prune partitions outside the page.
    layouts = [shop.buckets(table) for table in ("shop_orders", "order_items")]
    is_copartitioned = all(layouts) and layouts[0].span == layouts[1].span
    read_table, partition_columns = (
        (shop.ranged, [KEY_RANGE]) if is_copartitioned else (shop.table, [])
    )
    order_struct = struct(*shop.orders.columns).alias("stored")
    line_struct = struct("id", "product_id", "quantity", "price", "variant_info").alias(
        "line"
    )
    orders = read_table("shop_orders").select("id", *partition_columns, order_struct)
    lines = read_table("order_items").select(
        col("order_id").alias("id"), *partition_columns, line_struct
    )
    union_all([lines, orders]).createOrReplaceTempView(f"{name}_details")

    order_fields = (field for field in SEARCHED_FIELDS if field != "user_email")
    template_args = {
        "name": name,
        "fields": ", ".join([*sort_fields, "created_at"]),
        "sort_fields": sort_fields,
        "number_keys": " ".join(
            f"WHEN '{field}' THEN {field}" for field in NUMERIC_FIELDS
        ),
        "text_keys": " ".join(
            f"WHEN '{field}' THEN string({field})" for field in sort_fields
        ),
        "text_tests": " OR ".join(
            f"contains(lower({field}), lower(search_query))" for field in order_fields
        ),
        "sort_order": "if(rising, sort_key, NULL), if(rising, NULL, sort_key) DESC",
        "before": "(bigint(page_number) - 1) * page_size",
        "last": "bigint(page_number) * page_size",
        "same_range": (
            f"AND {KEY_RANGE} = page.id DIV {layouts[0].span}"
            if is_copartitioned
            else ""
        ),
        "lanes": NUM_BUCKETS,
        "top_k": TOP_K_LIMIT,
        "bounds": 2**SLICE_BITS - 1,
        "halvings": ", ".join(str(2**bit) for bit in reversed(range(SLICE_BITS))),
    }
    pagination_sql = (
        _DEEP_PAGINATION_SQL if deep_pages else _SHALLOW_PAGINATION_SQL
    ).format(**template_args)
    shop.spark.sql(
        _SEARCH_FUNCTION_SQL.format(numbering=pagination_sql, **template_args)
    )


def search_orders(
    spark: SparkSession,
    text: str | None,
    page: int = 1,
    page_size: int = 10,
    sort_field: str = "created_at",
    direction: str = "DESC",
    typed_sort: bool = False,
    name: str = "search_orders",
) -> DataFrame:
    """Call the SQL function registered by `register_order_search` using a parameterized query."""
    query_params = {
        "text": text,
        "page": page,
        "page_size": page_size,
        "sort_field": sort_field,
        "direction": direction,
        "typed_sort": typed_sort,
    }
    placeholders = ", ".join(f":{param}" for param in query_params)
    return spark.sql(f"SELECT * FROM {name}({placeholders})", query_params)


def order_search(
    spark: SparkSession,
    data_dir: str,
    *,
    searches: Sequence[tuple[str, int, str, str]] = SAVED_SEARCHES,
    page_size: int = 10,
) -> DataFrame:
    """Run order searches through the SQL function, returning one page and total count for each."""
    function_name = f"search_orders_{generate_unique_name()}"
    deep_pages = any(page * page_size > TOP_K_LIMIT for _, page, _, _ in searches)
    register_order_search(Shop.open(spark, data_dir), function_name, deep_pages)
    pages = {
        call_no: search_orders(
            spark, text, page, page_size, field, direction, name=function_name
        )
        for call_no, (text, page, field, direction) in enumerate(searches, start=1)
    }
    return union_with_label(pages, "call_no").select(
        "call_no",
        "position",
        col("id").alias("order_id"),
        "order_number",
        "user_email",
        "total_amount",
        "created_at",
        col("items.product_name").alias("product_names"),
        "total_count",
    )
