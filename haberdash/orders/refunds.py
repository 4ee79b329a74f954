"""Mark orders as refunded. The payment provider issues the refund, so amounts are unchanged."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, max_by, when

from haberdash.functions.values import first_match, is_true, non_empty
from haberdash.operators.changes import update_from
from haberdash.orders.access import with_order
from haberdash.sources.journal import Journal
from haberdash.sources.shop import Shop
from haberdash.sources.storage import materialize


def refund_outcome() -> Column:
    """Return the outcome expression for 'refund' requests enriched by `with_order`."""
    return first_match(
        (~col("by_admin"), "forbidden"),
        (col("order").isNull(), "not_found"),
        otherwise="refunded",
    )


def summarize_refunds(requests: DataFrame) -> DataFrame:
    """Aggregate valid requests per order into the latest refund_id and latest non-empty note.

    refund_seq and note_seq identify the requests that these values came from.
    """
    note = non_empty("args.note")
    note_seq = when(note.isNotNull(), col("seq"))
    return (
        requests.filter(refund_outcome() == "refunded")
        .groupBy("order_id")
        .agg(
            max_by(non_empty("args.refund_id"), "seq").alias("refund_id"),
            F.max("seq").alias("refund_seq"),
            max_by(note, note_seq).alias("admin_comment"),
            F.max(note_seq).alias("note_seq"),
        )
        .withColumn("payment_status", lit("refunded"))
    )


def apply_refunds_to_lines(lines: DataFrame, refunds: DataFrame) -> DataFrame:
    """Flag the approved lines of refunded orders and copy the refund's note to them, if any.

    If `lines` has a decided_seq column, requests that precede a line's approval do not affect it.
    """

    def should_update(seq_field: str) -> Column:
        is_eligible = (col("return_status") == "approved") & col("change")[
            seq_field
        ].isNotNull()
        if "decided_seq" not in lines.columns:
            return is_eligible
        return is_eligible & ~is_true(col("decided_seq") > col("change")[seq_field])

    comment = when(should_update("note_seq"), col("change.admin_comment"))
    updates = {
        "is_refunded": when(should_update("refund_seq"), True).otherwise(
            col("is_refunded")
        ),
        "admin_comment": comment.otherwise(col("admin_comment")),
    }
    return update_from(lines, refunds, "order_id", updates)


def refund_marking(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Mark orders as refunded and flag their approved return lines. Returns one row per order."""
    shop = Shop.open(spark, data_dir)
    journal = Journal(shop, "refund_requests")
    requests = with_order(journal.pending("refund"), shop.orders, shop.users)
    effective_requests = journal.with_overtaking("refund", "order_id", "refunded")
    refunds = materialize(
        summarize_refunds(with_order(effective_requests, shop.orders, shop.users))
    )

    existing_orders = shop.orders.select(
        col("id").alias("order_id"),
        col("payment_status").alias("previous_payment_status"),
        "total_amount",
    )
    approved_by_order = shop.lines.filter(col("return_status") == "approved").groupBy(
        "order_id"
    )
    line_counts = approved_by_order.agg(
        count("*").alias("lines_refunded"),
        count_if(~is_true("is_refunded")).alias("newly_refunded"),
    )
    refund_report = (
        refunds.join(existing_orders, "order_id")
        .join(line_counts, "order_id", "left")
        .fillna(0, ["lines_refunded", "newly_refunded"])
        .select(
            "order_id",
            "previous_payment_status",
            "payment_status",
            "refund_id",
            "lines_refunded",
            "newly_refunded",
            "admin_comment",
            "total_amount",
        )
    )
    order_changes = refunds.select(
        col("order_id").alias("id"), "payment_status", "refund_id"
    )
    tables = {
        "shop_orders": update_from(shop.orders, order_changes, "id"),
        "order_items": apply_refunds_to_lines(shop.lines, refunds),
        "refund_marking": refund_report,
    }
    outcomes = requests.select("seq", "order_id", refund_outcome().alias("outcome"))
    return journal.publish(
        output_dir, outcomes, ["refunded"], tables, returning="refund_marking"
    )
