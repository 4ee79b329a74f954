"""Repair of externally hosted product images, and migration of gallery images."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    get,
    lit,
    size,
    substring_index,
    when,
)

from haberdash.functions.products import filter_hosted_images, in_table
from haberdash.functions.values import is_true
from haberdash.operators.changes import update_where
from haberdash.operators.running import with_row_numbers
from haberdash.sources.shop import Shop
from haberdash.vocabulary import IMAGE_HOST, MAIN


def repair_images(
    products: DataFrame,
    host: str = IMAGE_HOST,
    source_table: str = MAIN,
    fill_missing: bool = False,
) -> DataFrame:
    """Replace an external main image with the first image on `host`.

    Repaired products keep only their hosted images. Returns the full catalog with
    `old_image_url`, the `candidate` and `repaired` flags, and the host's `asset_id` for the new
    main image. If `fill_missing` is set, null main images are repaired too.
    """
    is_external = coalesce(~col("image_url").contains(host), lit(fill_missing))
    is_candidate = in_table(source_table) & is_external & col("images").isNotNull()
    hosted_images = filter_hosted_images("images", host)
    is_repairable = is_true(is_candidate & (size(hosted_images) > 0))
    new_image_url = get(hosted_images, 0)
    asset_id = substring_index(substring_index(new_image_url, "/", -1), ".", 1)
    flagged = products.withColumns(
        {
            "candidate": is_candidate,
            "repaired": is_repairable,
            "old_image_url": col("image_url"),
            "asset_id": when(is_repairable, asset_id),
        }
    )
    return update_where(
        flagged, col("repaired"), {"image_url": new_image_url, "images": hosted_images}
    )


def extract_gallery_images(galleries: DataFrame) -> DataFrame:
    """Return one image row with display_order 0 per gallery (archive_id) with an image_path."""
    images = galleries.select(
        "archive_id", col("image_path").alias("image_url")
    ).dropna()
    return with_row_numbers(images, ["archive_id"], name="image_id").select(
        "archive_id", "image_id", "image_url", lit(0).alias("display_order")
    )


def migrate_galleries(
    shop: Shop, galleries: DataFrame, output_dir: str | None = None
) -> DataFrame:
    """Move each gallery's single image to a child table to allow multiple images per gallery."""
    tables = {
        "archives": galleries.drop("image_path"),
        "archive_images": extract_gallery_images(galleries),
    }
    return shop.publish(output_dir, tables).table("archive_images")


def product_image_repair(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    host: str = IMAGE_HOST,
    fill_missing: bool = False,
) -> DataFrame:
    """Replace external main images in the main table with each product's first hosted image."""
    shop = Shop.open(spark, data_dir)
    products = shop.products
    repaired = repair_images(products, host, fill_missing=fill_missing)
    candidates = repaired.filter("candidate").select(
        "id", "repaired", "old_image_url", "image_url", "images", "asset_id"
    )
    tables = {
        "shop_products": repaired.select(products.columns),
        "product_image_repair": candidates,
        "product_image_repair_summary": candidates.agg(
            count("*").alias("candidates"), count_if("repaired").alias("repaired")
        ),
    }
    return shop.publish(output_dir, tables).table("product_image_repair")
