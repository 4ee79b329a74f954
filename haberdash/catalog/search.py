"""Run a batch of catalog searches without shuffling their full match sets.

Searches that differ only in pagination are deduplicated into one *listing*. Listings with a search
term are handled by `term_scan`. The others are decomposed into *buckets*: a bucket holds the
products that match one set of exact filters and one aligned price block. A listing's matches are
the disjoint union of a few buckets, which many listings share. Both paths materialize only counts
and top-k products; each listing then sums its partial counts and merges its top-k candidates.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    btrim,
    coalesce,
    col,
    collect_set,
    concat_ws,
    count_if,
    explode,
    greatest,
    inline,
    least,
    lit,
    lower,
    regexp_replace,
    replace,
    sequence,
    struct,
    when,
)

from haberdash.catalog.browse import PAGE_SIZE, filter_catalog
from haberdash.catalog.tables import filter_storefront_products
from haberdash.catalog.term_scan import RANKING_COLUMNS, scan_for_terms
from haberdash.functions.values import (
    constant_array,
    first_match,
    is_true,
    non_empty,
    or_zero,
    to_cents,
)
from haberdash.operators.joins import semi_join, lookup_join, union_all
from haberdash.operators.paging import (
    TOP_K_LIMIT,
    collect_ordered_list,
    page_number_for,
    top_k_rows,
)
from haberdash.operators.ranges import BlockHierarchy
from haberdash.sources.shop import Shop
from haberdash.sources.storage import materialize
from haberdash.vocabulary import CATALOG_KEY

EXACT_FILTERS = ("store_type", "category_id", "brand_id", "brand", "featured")

# Prices have at most ten digits, so cents plus this offset lie between 0 and PRICE_UPPER_BOUND.
PRICE_OFFSET = 1 << 35
PRICE_UPPER_BOUND = 1 << 36
# Products outnumber searches, so use few block sizes to limit the fan-out per product.
PRICE_BLOCKS = BlockHierarchy(bits=4)

BUCKET_KEY = ["filters", "level", "block"]
SORT_COLUMNS = ["by_price", "descending"]
SORTED_BUCKET_KEY = [*BUCKET_KEY, *SORT_COLUMNS, "is_deep"]
PAGE_KEY = ["listing", "page_size", "last_rank"]


def execute_searches(requests: DataFrame, products: DataFrame) -> DataFrame:
    """Return total_items, total_pages and the ordered page `hits` for each request's `criteria`."""
    searches = _normalize_criteria(requests)
    products = products.withColumn("price_point", _encode_price("price"))
    listings = materialize(_deduplicate_searches(searches))
    has_term = col("term") != ""
    filter_mask = array(*(col("filters")[name].isNotNull() for name in EXACT_FILTERS))
    # Rank deep listings separately so a few very deep pages don't disable cheap top-k for the rest.
    max_depth_exprs = (
        F.max(when(col("is_deep") == tier, col("depth"))) for tier in (False, True)
    )
    term_listing_count, filter_masks, *tier_depths = listings.agg(
        count_if(has_term), collect_set(when(~has_term, filter_mask)), *max_depth_exprs
    ).first()
    max_depth_by_tier = {
        bool(tier): depth for tier, depth in enumerate(tier_depths) if depth
    } or {False: 1}

    term_results = materialize(
        scan_for_terms(listings.filter(has_term), products, term_listing_count)
    )
    counts, candidates = _query_buckets(
        listings.filter(~has_term), products, filter_masks, max_depth_by_tier
    )
    counts = union_all([counts, term_results.dropna(subset="count")])
    candidates = union_all([candidates, term_results.join(listings, "listing")])

    totals = counts.groupBy("listing").agg(F.sum("count").alias("total_items"))
    selection = struct(*searches.select("selection.*").columns).alias("selection")
    listing_totals = listings.select(selection, *SORT_COLUMNS, "listing").join(
        totals, "listing", "left"
    )
    page_requests = lookup_join(
        searches, listing_totals.fillna(0, "total_items"), ["selection", *SORT_COLUMNS]
    )
    return lookup_join(
        page_requests,
        _paginate_hits(page_requests, _rank_listings(candidates, max_depth_by_tier)),
        PAGE_KEY,
    ).select(
        "seq",
        "total_items",
        page_number_for("total_items", col("page_size")).alias("total_pages"),
        coalesce("hits", array()).alias("hits"),
    )


def storefront_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all storefront search requests, with filtering, sorting and pagination."""
    shop = Shop.open(spark, data_dir)
    return execute_searches(
        shop.requests("search"),
        filter_catalog(filter_storefront_products(shop.products)),
    )


def _normalize_criteria(requests: DataFrame) -> DataFrame:
    """Normalize criteria and apply defaults so that equivalent searches compare equal."""
    criteria = col("criteria")
    filters = struct(
        non_empty(criteria["store_type"]).alias("store_type"),
        criteria["category_id"].alias("category_id"),
        criteria["brand_id"].alias("brand_id"),
        when(criteria["brand_id"].isNull(), non_empty(criteria["brand"])).alias(
            "brand"
        ),
        criteria["featured"].alias("featured"),
    )
    selection = struct(
        _normalize_term(coalesce(lower(criteria["term"]), lit(""))).alias("term"),
        filters.alias("filters"),
        or_zero(_encode_price(criteria["min_price"])).alias("price_from"),
        coalesce(
            _encode_price(criteria["max_price"]) + 1, lit(PRICE_UPPER_BOUND)
        ).alias("price_end"),
    )
    page_size = when(criteria["page_size"] >= 1, criteria["page_size"]).otherwise(
        PAGE_SIZE
    )
    return requests.select(
        "seq",
        selection.alias("selection"),
        is_true(criteria["sort_by"] == "price").alias("by_price"),
        is_true(criteria["direction"] == "desc").alias("descending"),
        page_size.alias("page_size"),
        (greatest(criteria["page"], lit(1)).cast("bigint") * page_size).alias(
            "last_rank"
        ),
    )


def _encode_price(price: Column | str) -> Column:
    return to_cents(price) + PRICE_OFFSET


def _normalize_term(term: Column) -> Column:
    """Strip redundant % wildcards. A lone % is kept because it still requires non-null text."""
    return first_match(
        (term.rlike(r"\A%+\z"), "%"),
        (term.rlike(r"\A[%_]+\z"), replace(term, lit("%"))),
        otherwise=btrim(regexp_replace(term, "%+", "%"), lit("%")),
    )


def _deduplicate_searches(searches: DataFrame) -> DataFrame:
    """Merge searches that differ only in pagination into one listing, keyed by their lowest seq."""
    is_deep = (col("depth") > TOP_K_LIMIT).alias("is_deep")
    return (
        searches.groupBy("selection", *SORT_COLUMNS)
        .agg(F.min("seq").alias("listing"), F.max("last_rank").alias("depth"))
        .select("listing", "selection.*", *SORT_COLUMNS, "depth", is_deep)
    )


def _query_buckets(
    listings: DataFrame,
    products: DataFrame,
    filter_masks: Sequence[Sequence[bool]],
    max_depth_by_tier: Mapping[bool, int],
) -> tuple[DataFrame, DataFrame]:
    """Return the listings joined to their buckets' `count`, and to their buckets' top products."""
    blocks = PRICE_BLOCKS.covering(col("price_from"), col("price_end"))
    listing_buckets = materialize(listings.select("*", inline(blocks)))
    bucket_summaries = materialize(
        _aggregate_buckets(
            listing_buckets,
            _assign_buckets(listing_buckets, products, filter_masks),
            max_depth_by_tier,
        )
    )
    bucket_counts = bucket_summaries.dropna(subset="count").select(*BUCKET_KEY, "count")
    top_products = lookup_join(
        listing_buckets,
        bucket_summaries.dropna(subset="position").drop("count"),
        SORTED_BUCKET_KEY,
        "inner",
    )
    candidates = top_products.filter(col("position") <= col("depth")).drop("position")
    return lookup_join(listing_buckets, bucket_counts, BUCKET_KEY, "inner"), candidates


def _assign_buckets(
    listing_buckets: DataFrame,
    products: DataFrame,
    filter_masks: Sequence[Sequence[bool]],
) -> DataFrame:
    """Return one row per (bucket, product) pair, for the buckets that some listing uses.

    Each product is exploded once per combination of exact filters in `filter_masks` (at most 2^5)
    and, if some search has those filter values, once per block size in use (at most 10).
    """
    exploded = products.withColumn(
        "choice", explode(constant_array(filter_masks, "array<boolean>"))
    )
    filter_values = []
    for index, name in enumerate(EXACT_FILTERS):
        is_filtered = col("choice")[index]
        exploded = exploded.filter(~is_filtered | col(name).isNotNull())
        filter_values.append(when(is_filtered, col(name)).alias(name))

    block_levels = listing_buckets.groupBy("filters").agg(
        collect_set("level").alias("levels")
    )
    bucketed_products = (
        lookup_join(
            exploded.withColumn("filters", struct(*filter_values)),
            block_levels,
            "filters",
            "inner",
        )
        .withColumn("level", explode("levels"))
        .withColumn("block", PRICE_BLOCKS.holding(col("price_point"), col("level")))
    )
    return semi_join(
        bucketed_products.select(*BUCKET_KEY, *RANKING_COLUMNS),
        listing_buckets,
        BUCKET_KEY,
    )


def _aggregate_buckets(
    listing_buckets: DataFrame,
    bucketed_products: DataFrame,
    max_depth_by_tier: Mapping[bool, int],
) -> DataFrame:
    """Return a `count` row per bucket, plus a row for its product at each required `position`.

    Both come from a single query that reduces the products map-side, before the shuffle.
    """
    summaries = [bucketed_products.groupBy(BUCKET_KEY).count()]
    for is_deep, limit in max_depth_by_tier.items():
        tier_buckets = listing_buckets.filter(col("is_deep") == is_deep)
        depths = tier_buckets.groupBy(SORTED_BUCKET_KEY).agg(
            F.max("depth").alias("depth")
        )
        summaries.append(
            _top_n_per_group(
                lookup_join(bucketed_products, depths, BUCKET_KEY, "inner"),
                SORTED_BUCKET_KEY,
                limit,
            )
        )
    return union_all(summaries).drop("depth")


def _rank_listings(
    candidates: DataFrame, max_depth_by_tier: Mapping[bool, int]
) -> DataFrame:
    """Rank each listing's candidates and return the `hit` at every `position` up to its depth."""
    projected = candidates.select(
        "listing", "depth", "is_deep", *SORT_COLUMNS, *RANKING_COLUMNS
    )
    ranked_tiers = (
        _top_n_per_group(
            projected.filter(col("is_deep") == is_deep), ["listing"], limit
        )
        for is_deep, limit in max_depth_by_tier.items()
    )
    hit = concat_ws(":", *CATALOG_KEY).alias("hit")
    return union_all(ranked_tiers).select("listing", "position", hit)


def _top_n_per_group(
    rows: DataFrame, partition_by: Sequence[str], limit: int
) -> DataFrame:
    """Return the top `depth` products of each group in its own sort order, with `position`."""
    by_price = col("by_price")
    descending = col("descending")
    order_by = [
        when(by_price, when(descending, -col("price")).otherwise(col("price"))),
        when(~by_price & ~descending, col("name")),
        when(~by_price & descending, col("name")).desc(),
        *CATALOG_KEY,
    ]
    return top_k_rows(rows, order_by, limit, partition_by).filter(
        col("position") <= col("depth")
    )


def _paginate_hits(page_requests: DataFrame, ranked_hits: DataFrame) -> DataFrame:
    """Collect the `hits` of each distinct requested page, omitting empty pages."""
    first_rank = col("last_rank") - col("page_size") + 1
    ranks = sequence(first_rank, least("last_rank", "total_items"))
    return (
        page_requests.filter(first_rank <= col("total_items"))
        .select(*PAGE_KEY, "total_items")
        .distinct()
        .select(*PAGE_KEY, explode(ranks).alias("position"))
        .join(ranked_hits, ["listing", "position"])
        .groupBy(PAGE_KEY)
        .agg(collect_ordered_list("hit", "position").alias("hits"))
    )
