"""Customers' saved addresses. Only the owner of an address may modify it."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from haberdash.functions.values import first_match, or_zero
from haberdash.operators.changes import patch_rows
from haberdash.operators.paging import order_by_newest
from haberdash.operators.requests import flag_known_callers
from haberdash.operators.running import with_row_numbers
from haberdash.operators.upkeep import (
    CrudHistory,
    any_empty,
    is_applied,
    is_delete_request,
    evaluate_crud_requests,
    open_crud_journal,
)
from haberdash.sources.shop import Shop

REQUEST_KINDS = ("address_add", "address_change", "address_delete")
ADDRESS_FIELDS = ("street", "city", "postal_code", "country")


def apply_address_requests(
    requests: DataFrame, addresses: DataFrame, users: DataFrame, history: CrudHistory
) -> tuple[DataFrame, DataFrame]:
    """Apply address requests in `seq` order and return their outcomes and the updated addresses."""
    rejection_reason = first_match(
        (~col("known_caller"), "no_user"),
        (~is_delete_request() & any_empty(*ADDRESS_FIELDS), "invalid"),
    )
    prepared = flag_known_callers(requests, users).withColumnsRenamed(
        {"address_id": "id", "received_at": "created_at"}
    )
    prepared = prepared.select(
        "seq", "kind", "known_caller", "id", "user_id", "address.*", "created_at"
    )
    result = evaluate_crud_requests(
        prepared.withColumn("problem", rejection_reason), addresses, history, "user_id"
    )
    return result.outcomes, patch_rows(
        result.rows, result.changes, "id", ADDRESS_FIELDS
    )


def address_book_upkeep(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Apply owners' address inserts, updates and deletes, and list each user's addresses newest first."""
    shop = Shop.open(spark, data_dir)
    journal = open_crud_journal(
        shop, "address_requests", REQUEST_KINDS, "address_id", ["address_change"]
    )
    requests = journal.due()
    addresses = shop.table("addresses")
    outcomes, updated_addresses = apply_address_requests(
        requests, addresses, shop.users, journal.past(addresses)
    )
    published = shop.publish(
        output_dir, {"addresses": updated_addresses}, journal.entries(outcomes)
    )

    changes = published.table(journal.name).filter(
        is_applied() & (col("kind") == "address_change")
    )
    with_change_counts = published.table("addresses").join(
        changes.groupBy("id").count(), "id", "left"
    )
    return with_row_numbers(
        with_change_counts, order_by_newest("created_at", "id"), ["user_id"]
    ).select(
        "id",
        "user_id",
        "position",
        *ADDRESS_FIELDS,
        "created_at",
        or_zero("count").alias("changes")
    )
