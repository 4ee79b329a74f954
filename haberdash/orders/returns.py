"""Process customer return requests and admin decisions for delivered orders, each atomically.

A line can be requested once and decided once, so conflicting requests are resolved in seq order.
"""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    concat,
    count_if,
    forall,
    lit,
    nullif,
    reverse,
    size,
    struct,
    when,
)

from haberdash.functions.values import first_match, is_true, or_zero, zero_unless
from haberdash.inventory.stock import add_stock, match_variants
from haberdash.operators.changes import update_from
from haberdash.operators.contention import assign_first_owners
from haberdash.operators.joins import lookup_join
from haberdash.operators.requests import (
    explode_entries,
    first_entry_error,
    has_positive_quantities,
)
from haberdash.orders.access import with_order
from haberdash.orders.notices import OUTBOX_TABLE, build_notifications
from haberdash.sources.journal import Journal
from haberdash.sources.shop import Shop
from haberdash.sources.storage import materialize
from haberdash.vocabulary import MAIN

NOT_RETURNED_STATUSES = ("", "none")


def request_returns(
    requests: DataFrame, lines: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Validate 'return' requests enriched by `with_order`.

    Returns their outcomes, and the new return values per line id with the seq that set them. If a
    request lists the same line more than once, its last entry is used.
    """
    request_error = first_match(
        (~has_positive_quantities(), "invalid"),
        (col("order").isNull(), "not_found"),
        (~col("authorized"), "forbidden"),
        (~col("order.status").eqNullSafe("delivered"), "not_delivered"),
    )

    def validate_entry(is_claimed: Column) -> Column:
        return first_match(
            (col("line").isNull(), "wrong_line"),
            (
                ~col("line.return_status").isin(*NOT_RETURNED_STATUSES) | is_claimed,
                "already_returned",
            ),
            (col("quantity") > col("line.quantity"), "too_many"),
        )

    metrics = {
        "lines_requested": count_if("is_last"),
        "units_requested": F.sum(when(col("is_last"), col("quantity"))),
    }
    line_details = lines.select("id", "order_id", "quantity", "return_status")
    outcomes, accepted_entries = _evaluate_requests(
        requests, line_details, request_error, validate_entry, metrics
    )
    changes = accepted_entries.filter("is_last").select(
        col("order_item_id").alias("id"),
        "seq",
        lit("requested").alias("return_status"),
        col("quantity").alias("return_quantity"),
        col("note").alias("return_reason"),
    )
    return outcomes, changes


def decide_returns(
    requests: DataFrame, lines: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Validate 'decide' requests enriched by `with_order`.

    Returns their outcomes and the accepted entries with their `line`. If `lines` has a
    requested_seq column, a decision that precedes a line's requested_seq is not accepted.
    """
    all_decided = forall("entries", lambda entry: entry["approved"].isNotNull())
    request_error = first_match(
        (~is_true((size("entries") > 0) & all_decided), "invalid"),
        (~col("by_admin"), "forbidden"),
        (col("order").isNull(), "not_found"),
        (~col("order.status").eqNullSafe("delivered"), "not_delivered"),
    )
    is_pending = col("line.return_status").eqNullSafe("requested") & col("is_first")
    fields = [
        "product_id",
        "variant_info",
        "quantity",
        "return_status",
        "return_quantity",
    ]
    if "requested_seq" in lines.columns:
        fields.append("requested_seq")
        is_pending &= ~is_true(col("line.requested_seq") > col("seq"))

    def validate_entry(is_claimed: Column) -> Column:
        return first_match(
            (col("line").isNull(), "wrong_line"),
            (~is_pending | is_claimed, "not_requested"),
            (col("line.return_quantity") > col("line.quantity"), "too_many"),
        )

    metrics = {
        "lines_approved": count_if("approved"),
        "lines_rejected": count_if(~col("approved")),
    }
    return _evaluate_requests(
        requests,
        lines.select("id", "order_id", *fields),
        request_error,
        validate_entry,
        metrics,
    )


def get_line_decisions(decisions: DataFrame) -> DataFrame:
    """Return the seq, return status and admin comment of the accepted decision for each line id."""
    return decisions.select(
        col("order_item_id").alias("id"),
        "seq",
        _decision_status().alias("return_status"),
        nullif("note", lit("")).alias("admin_comment"),
    )


def get_restock_quantities(decisions: DataFrame, products: DataFrame) -> DataFrame:
    """Return approved quantities matched to their variants. Only main products are restocked."""
    approved = decisions.filter("approved").select(
        "seq",
        lit(MAIN).alias("source_table"),
        "line.product_id",
        "line.variant_info.*",
        or_zero("line.return_quantity").alias("quantity"),
    )
    return match_variants(approved, products, "any_case").dropna(subset="pos")


def return_requests(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate customers' return requests for delivered orders and mark the lines as requested."""
    shop = Shop.open(spark, data_dir)
    journal = Journal(shop, "return_requests")
    requests = with_order(journal.pending("return"), shop.orders, shop.users)
    outcomes, changes = request_returns(requests, shop.lines)
    accepted = outcomes.filter(col("outcome") == "accepted")
    return journal.publish(
        output_dir,
        outcomes.drop("email"),
        ["accepted"],
        {"order_items": update_from(shop.lines, changes.drop("seq"), "id")},
        {
            OUTBOX_TABLE: build_notifications(
                accepted, "return_requested", recipient="email"
            )
        },
    )


def return_decisions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Approve or reject requested returns, and restock the approved quantities."""
    shop = Shop.open(spark, data_dir)
    journal = Journal(shop, "return_decisions")
    requests = with_order(journal.pending("decide"), shop.orders, shop.users)
    outcomes, decisions = decide_returns(requests, shop.lines)
    restocked = materialize(get_restock_quantities(decisions, shop.products))
    restock_totals = restocked.groupBy("seq").agg(
        F.sum("quantity").alias("units_restocked")
    )
    # Notify the customer once per request; the first decision determines the notification type.
    first_decisions = decisions.filter(col("entry_no") == 0).select("seq", "approved")
    notification_type = concat(lit("return_"), _decision_status())
    return journal.publish(
        output_dir,
        outcomes.drop("email")
        .join(restock_totals, "seq", "left")
        .fillna(0, "units_restocked"),
        ["accepted"],
        {
            "order_items": update_from(
                shop.lines, get_line_decisions(decisions).drop("seq"), "id"
            ),
            "shop_products": add_stock(shop.products, restocked),
        },
        {
            OUTBOX_TABLE: build_notifications(
                outcomes.join(first_decisions, "seq"),
                notification_type,
                recipient="email",
            )
        },
    )


def _decision_status() -> Column:
    return when(col("approved"), "approved").otherwise("rejected")


def _evaluate_requests(
    requests: DataFrame,
    lines: DataFrame,
    request_error: Column,
    validate_entry: Callable[[Column], Column],
    metrics: Mapping[str, Column],
) -> tuple[DataFrame, DataFrame]:
    """Evaluate all-or-nothing requests for order lines. Returns outcomes and accepted entries.

    `request_error` is the request-level validation error, or null. `validate_entry` returns an
    entry's error, given whether an earlier accepted request has claimed its line. `metrics` are
    aggregated over the entries of accepted requests.
    """
    checked_requests = materialize(
        requests.select(
            "seq", "order_id", "entries", "order.email", request_error.alias("refusal")
        )
    )
    line_ids = col("named")
    position = col("entry_no") + 1
    line_id = col("order_item_id")
    line_lookup = lines.select(
        col("id").alias("order_item_id"), "order_id", struct("*").alias("line")
    )
    entries = materialize(
        explode_entries(
            checked_requests.filter(col("refusal").isNull()),
            "order_id",
            col("entries.order_item_id").alias("named"),
        )
        .withColumn("is_first", array_position(line_ids, line_id) == position)
        .withColumn(
            "is_last",
            array_position(reverse(line_ids), line_id) > size(line_ids) - position,
        )
        .drop("named")
        .join(line_lookup, ["order_item_id", "order_id"], "left")
    )
    invalid_entries = entries.filter(validate_entry(lit(False)).isNotNull())
    owners = assign_first_owners(
        entries.join(invalid_entries, "seq", "left_anti"), ["order_item_id"]
    )
    entries_with_owner = materialize(lookup_join(entries, owners, "order_item_id"))

    request_results = (
        entries_with_owner.withColumn(
            "problem", validate_entry(col("owner_seq") < col("seq"))
        )
        .groupBy("seq")
        .agg(
            first_entry_error().alias("problem"),
            *(metrics[name].alias(name) for name in metrics),
        )
    )
    outcome = coalesce("refusal", "problem", lit("accepted"))
    outcomes = checked_requests.join(request_results, "seq", "left").select(
        "seq",
        "order_id",
        outcome.alias("outcome"),
        *zero_unless(outcome == "accepted", *metrics),
        "email",
    )
    return outcomes, entries_with_owner.filter(col("owner_seq") == col("seq"))
