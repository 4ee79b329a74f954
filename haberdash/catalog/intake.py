"""Product ingestion: validated imports, partial updates and generated product series."""

from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_remove,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    exists,
    explode,
    get,
    length,
    lit,
    raise_error,
    regexp_extract,
    regexp_replace,
    row_number,
    rpad,
    sequence,
    size,
    trim,
    try_element_at,
    upper,
    when,
)

from haberdash.functions.products import (
    filter_hosted_images,
    in_table,
    parse_image_list,
)
from haberdash.functions.values import (
    PRICE_TYPE,
    compute_once,
    first_match,
    is_empty,
    is_true,
    non_empty,
)
from haberdash.functions.variants import (
    entries_to_variants,
    is_incomplete,
    parse_variants,
    serialize_variants,
)
from haberdash.operators.changes import (
    conform_to_schema,
    flag_duplicates,
    patch_rows,
    assign_surrogate_ids,
)
from haberdash.operators.joins import flag_matching, union_all
from haberdash.sources.journal import Journal
from haberdash.sources.shop import Shop
from haberdash.sources.storage import materialize
from haberdash.vocabulary import (
    CATALOG_KEY,
    CORNER,
    IMAGE_HOST,
    MAIN,
    PRODUCT_KEY,
    PRODUCT_TABLES,
    STORE_TYPES,
)

PATCHED_FIELDS = ("name", "description", "price", "old_price", "active", "featured")
IMAGE_FIELDS = ("image_url", "images")

# A generated store reference concatenates a three-letter prefix, one of these numbers and
# the product's series_no.
SERIES_NUMBERS = range(1_000)


def product_validation_error(variants: Column) -> Column:
    """Return the error code of the first failed validation rule, or null for a valid product.

    Stricter rules apply to the corner store.
    """
    is_corner = in_table(CORNER)
    price = col("price")
    return first_match(
        (~is_true(in_table(*PRODUCT_TABLES)), "bad_store"),
        (is_empty(trim("name")), "no_name"),
        (~is_true(price >= 0) | (is_corner & (price == 0)), "bad_price"),
        (is_corner & (col("old_price") <= price), "bad_old_price"),
        (is_corner & exists(variants, is_incomplete), "bad_variant"),
    )


def import_products(
    requests: DataFrame, products: DataFrame, used_ids: DataFrame | None = None
) -> tuple[DataFrame, DataFrame]:
    """Validate and deduplicate 'create' requests in `seq` order.

    Returns the request outcomes and the catalog rows to insert. New ids continue each source
    table's sequence from `used_ids` (a catalog that includes deleted products) if given, and from
    `products` otherwise.
    """
    submitted = requests.select(
        "seq",
        "source_table",
        *(
            non_empty(trim(f"product.{name}")).alias(name)
            for name in ("name", "store_reference", "description")
        ),
        "product.price",
        "product.old_price",
        "product.featured",
        "product.images",
        "entries",
        "received_at",
    ).withColumn("problem", product_validation_error(entries_to_variants()))
    flagged = flag_duplicates(
        submitted,
        products,
        ["source_table", "store_reference"],
        col("problem").isNull(),
    )
    outcome = coalesce(
        "problem", when(col("duplicate"), "duplicate").otherwise("created")
    )
    evaluated = materialize(flagged.withColumn("outcome", outcome))
    accepted = evaluated.filter(col("outcome") == "created")
    created = assign_surrogate_ids(
        accepted, used_ids or products, ["seq"], ["source_table"]
    )

    images = array_remove(parse_image_list("images"), "")
    new_rows = created.withColumns(
        {
            "store_type": when(in_table(MAIN), STORE_TYPES[MAIN]),
            "active": lit(True),
            "featured": is_true("featured"),
            "images": images,
            "image_url": get(images, 0),
            "variants": serialize_variants(entries_to_variants(trimmed=True)),
            "created_at": col("received_at"),
            "updated_at": col("received_at"),
        }
    )
    new_ids = created.select("seq", col("id").alias("new_id"))
    outcomes = evaluated.select(
        "seq", "source_table", "name", "store_reference", "outcome"
    )
    return outcomes.join(new_ids, "seq", "left"), conform_to_schema(
        new_rows, products.schema
    )


def parse_patches(requests: DataFrame, host: str = IMAGE_HOST) -> DataFrame:
    """Extract the new field values from 'patch' requests.

    Only images on `host` are kept. If there are none, the image fields are null.
    """
    hosted_images = filter_hosted_images(parse_image_list("product.images"), host)
    return requests.select(
        "seq",
        "received_at",
        "source_table",
        col("product_id").alias("id"),
        *(f"product.{name}" for name in PATCHED_FIELDS),
        hosted_images.alias("images"),
    ).withColumns(
        {
            "image_url": get("images", 0),
            "images": when(size("images") > 0, col("images")),
        }
    )


def generate_product_series(
    brands: DataFrame, products: DataFrame, count: int, base_price: Decimal
) -> DataFrame:
    """Generate `count` main-table products per brand, with new ids and unused store references."""
    if count < 1:
        raise ValueError("a series has at least one product")
    main_products = products.filter(in_table(MAIN))
    letters = upper(regexp_replace("name", "[^A-Za-z]", ""))
    prefix = when(letters == "", "PRD").otherwise(rpad(letters, 3, "X"))
    series = (
        brands.select(col("id").alias("brand_id"), col("name"), prefix.alias("prefix"))
        .withColumn(
            "turn", row_number().over(Window.partitionBy("prefix").orderBy("brand_id"))
        )
        .withColumn("series_no", explode(sequence(lit(1), lit(count))))
    )

    # Generated references can collide only if their series_no values differ in length (e.g. 1+11
    # and 11+1), so assign them in one batch per length.
    batches = []
    for num_digits in range(len(str(count)), 0, -1):
        used_references = union_all(
            df.select("store_reference") for df in (main_products, *batches)
        )
        batches.append(
            materialize(_assign_unused_references(series, num_digits, used_references))
        )
    new_products = union_all(batches).select(
        "brand_id",
        "series_no",
        col("name").alias("brand"),
        concat_ws(" ", lit("Produit"), "name", "series_no").alias("name"),
        (col("series_no") + base_price).cast(PRICE_TYPE).alias("price"),
        "prefix",
        "store_reference",
        col("store_reference").alias("sku"),
        lit(MAIN).alias("source_table"),
        lit(STORE_TYPES[MAIN]).alias("store_type"),
        lit(True).alias("active"),
        lit("[]").alias("variants"),
    )
    return assign_surrogate_ids(new_products, main_products, ["brand_id", "series_no"])


def _assign_unused_references(
    series: DataFrame, num_digits: int, used_references: DataFrame
) -> DataFrame:
    """Return the rows whose series_no has `num_digits` digits, with an unused store_reference."""
    pattern = rf"\A([A-Z]{{3}})(0|[1-9][0-9]{{0,2}})([0-9]{{{num_digits}}})\z"
    prefix, number, series_no = (
        regexp_extract("store_reference", pattern, group) for group in (1, 2, 3)
    )
    used_numbers = used_references.groupBy(
        prefix.alias("prefix"), series_no.try_cast("int").alias("series_no")
    ).agg(collect_set(number.try_cast("int")).alias("taken"))
    # Brands that share a prefix are assigned the available numbers in brand_id order.
    all_numbers = sequence(lit(SERIES_NUMBERS[0]), lit(SERIES_NUMBERS[-1]))
    available_numbers = array_except(all_numbers, coalesce("taken", array()))
    exhausted_error = raise_error(
        concat(lit("no unused store reference is left for "), "prefix")
    )
    assigned_number = coalesce(
        try_element_at(available_numbers, "turn"), exhausted_error
    )
    return (
        series.filter(length(col("series_no").cast("string")) == num_digits)
        .join(used_numbers, ["prefix", "series_no"], "left")
        .withColumn(
            "store_reference", concat_ws("", "prefix", assigned_number, "series_no")
        )
        .drop("taken")
    )


def product_import(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate and insert submitted products, rejecting duplicate store references per table."""
    shop = Shop.open(spark, data_dir)
    journal = Journal(shop, "product_import")
    outcomes, created = import_products(journal.pending("create"), shop.products)
    return journal.publish(
        output_dir, outcomes, ["created"], append={"shop_products": created}
    )


def catalog_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """List existing products that fail the current import validation, with their error code."""
    products = Shop.open(spark, data_dir).products
    validated = products.withColumn(
        "problem", compute_once(product_validation_error(parse_variants()))
    )
    return validated.select(*CATALOG_KEY, "name", "problem").dropna(subset="problem")


def product_patch_merge(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    host: str = IMAGE_HOST,
) -> DataFrame:
    """Merge partial updates into the catalog, keeping the latest non-null value of each field.

    Returns the patched products with their patch counts.
    """
    shop = Shop.open(spark, data_dir)
    journal = Journal(shop, "product_patches")
    patches = parse_patches(
        journal.with_overtaking("patch", PRODUCT_KEY, "merged"), host
    )
    fields = [*PATCHED_FIELDS, *IMAGE_FIELDS]
    merged = patch_rows(shop.products, patches, CATALOG_KEY, fields)
    pending = journal.pending("patch").withColumnRenamed("product_id", "id")
    outcomes = flag_matching(pending, shop.products, CATALOG_KEY, "found").select(
        "seq",
        *CATALOG_KEY,
        when(col("found"), "merged").otherwise("not_found").alias("outcome"),
    )
    patch_counts = (
        journal.with_earlier(outcomes)
        .groupBy(CATALOG_KEY)
        .agg(F.count("*").alias("patches"))
    )
    tables = {
        "shop_products": merged,
        "patched_products": merged.select(*CATALOG_KEY, *fields, "updated_at").join(
            patch_counts, CATALOG_KEY
        ),
    }
    return journal.publish(
        output_dir, outcomes, ["merged"], tables, returning="patched_products"
    )


def product_series_creation(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    count: int = 20,
    base_price: Decimal = Decimal("49.00"),
) -> DataFrame:
    """Add a numbered series of products for each brand, priced in one-euro increments."""
    shop = Shop.open(spark, data_dir)
    products = shop.products
    series = generate_product_series(shop.brands, products, count, base_price)
    report = series.withColumnRenamed("id", "new_id").select(
        "brand_id",
        "series_no",
        "new_id",
        "name",
        "price",
        "prefix",
        "store_reference",
        "sku",
    )
    appends = {"shop_products": conform_to_schema(series, products.schema)}
    return shop.publish(output_dir, {"product_series": report}, appends).table(
        "product_series"
    )
