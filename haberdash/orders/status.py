"""Admin updates to order status and tracking. Any transition is allowed; none restocks items."""

from collections.abc import Iterator
from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, max_by, struct, when

from haberdash.functions.values import first_match, is_true, non_empty, null_unless
from haberdash.operators.changes import update_from
from haberdash.operators.joins import union_all
from haberdash.operators.running import last_before, with_running_aggregates
from haberdash.orders.access import with_order
from haberdash.orders.notices import build_notifications
from haberdash.sources.journal import Journal
from haberdash.sources.shop import Shop

SETTABLE_STATUSES = ("pending", "processing", "shipped", "delivered", "cancelled")
TRACKING_FIELDS = ("tracking_number", "carrier")


def status_outcome() -> Column:
    """Return the outcome expression for 'status' requests enriched by `with_order`."""
    return first_match(
        (~is_true(col("args.status").isin(*SETTABLE_STATUSES)), "invalid"),
        (~col("by_admin"), "forbidden"),
        (col("order").isNull(), "not_found"),
        otherwise="applied",
    )


def compute_status_transitions(requests: DataFrame) -> DataFrame:
    """Return each 'status' request with the order's previous status and its resulting values.

    `requests` comes from `with_order` with `TRACKING_FIELDS`. A request with a tracking number also
    overwrites the carrier; a request without one leaves both unchanged.
    """
    is_applied = col("outcome") == "applied"
    requested_tracking_number = col("given_number")
    status_requests = requests.select(
        "seq",
        "order_id",
        "order",
        status_outcome().alias("outcome"),
        "args.status",
        non_empty("args.tracking_number").alias("given_number"),
        non_empty("args.carrier").alias("carrier"),
    )
    new_tracking = when(
        is_applied & requested_tracking_number.isNotNull(),
        struct(requested_tracking_number.alias("tracking_number"), "carrier"),
    )
    with_previous = with_running_aggregates(
        status_requests,
        ["seq"],
        ["order_id"],
        last_status=last_before(when(is_applied, col("status"))),
        last_shipment=last_before(new_tracking),
    )
    stored_tracking = struct(
        *(col("order")[name].alias(name) for name in TRACKING_FIELDS)
    )
    current_tracking = coalesce(new_tracking, "last_shipment", stored_tracking)
    transition_columns = {
        "previous_status": coalesce("last_status", "order.status"),
        "status": col("status"),
        **{name: current_tracking[name] for name in TRACKING_FIELDS},
    }
    return with_previous.withColumns(transition_columns).select(
        "seq",
        "order_id",
        "outcome",
        *null_unless(is_applied, *transition_columns, "given_number"),
        "order.email"
    )


def step_through_statuses(requests: list[dict]) -> Iterator[dict]:
    """Yield an order's applied requests, setting `previous_status` from the preceding one, if any."""
    yield from requests[:1]
    for previous, request in pairwise(requests):
        yield request | {"previous_status": previous["status"]}


def chain_statuses(requests: DataFrame) -> DataFrame:
    """Apply the logic of `step_through_statuses` to each order in a DataFrame."""
    with_previous = with_running_aggregates(
        requests, ["seq"], ["order_id"], met=last_before("status")
    )
    return with_previous.withColumn(
        "previous_status", coalesce("met", "previous_status")
    )


def get_final_statuses(transitions: DataFrame) -> DataFrame:
    """Return the seq, status and tracking fields of the latest applied transition per order id."""
    latest = max_by(struct("seq", "status", *TRACKING_FIELDS), "seq").alias("last")
    applied = transitions.filter(col("outcome") == "applied")
    return (
        applied.groupBy(col("order_id").alias("id")).agg(latest).select("id", "last.*")
    )


def build_status_notifications(transitions: DataFrame) -> DataFrame:
    """Build a notification for each actual status change and each shipment with a tracking number."""
    status = col("status")
    tracking_number = col("given_number")
    changed = transitions.filter(~status.eqNullSafe(col("previous_status")))
    shipped = transitions.filter((status == "shipped") & tracking_number.isNotNull())
    return union_all(
        [
            build_notifications(changed, "status_changed", status, "email"),
            build_notifications(shipped, "tracking", tracking_number, "email"),
        ]
    )


def order_status_updates(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Apply admins' status and tracking changes to orders, and record each transition."""
    shop = Shop.open(spark, data_dir)
    journal = Journal(shop, "order_status_updates")
    effective_requests = journal.with_overtaking("status", "order_id", "applied")
    requests = with_order(effective_requests, shop.orders, shop.users, *TRACKING_FIELDS)
    transitions = compute_status_transitions(requests).drop("given_number", "email")
    updated_orders = update_from(
        shop.orders, get_final_statuses(transitions).drop("seq"), "id"
    )
    outcomes = transitions.join(journal.pending("status"), "seq", "left_semi")
    return journal.publish(
        output_dir, outcomes, ["applied"], {"shop_orders": updated_orders}
    )
