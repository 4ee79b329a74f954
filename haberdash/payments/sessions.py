"""Point-in-time lookup of a checkout session's order, for the confirmation page."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, min_by, struct, when

from haberdash.functions.values import first_match, is_true, null_unless, translate
from haberdash.operators.joins import lookup_join, union_all
from haberdash.operators.running import last_before, with_running_aggregates
from haberdash.payments.events import (
    CHECKOUT,
    SUCCESS,
    is_kind,
    get_order_events,
    parse_deliveries,
)
from haberdash.payments.state import (
    PAYMENT_STATUS_BY_EVENT,
    STATE_FIELDS,
    ORDER_STATUS_BY_EVENT,
    assign_events,
    is_creation_event,
)
from haberdash.sources.shop import Shop
from haberdash.sources.storage import materialize
from haberdash.vocabulary import SERVICE_FEED


def find_sessions(
    requests: DataFrame, assigned_events: DataFrame, users: DataFrame
) -> DataFrame:
    """Resolve each 'find_session' request using the `assign_events` rows with a lower seq."""
    order_number = col("order.order_number").alias("order_number")
    applied_events = assigned_events.dropna(subset="order")
    payers = (
        applied_events.filter(is_kind(SUCCESS) & col("user_id").isNotNull())
        .groupBy(order_number)
        .agg(F.min(struct("seq", "user_id")).alias("payer"))
    )
    sessions = (
        applied_events.filter(is_kind(CHECKOUT) & is_creation_event())
        .groupBy(col("object_id").alias("session_id"))
        .agg(min_by("order", "seq").alias("order"))
        .select("*", order_number, "order.total_amount")
        .join(payers, "order_number", "left")
    )
    callers = users.select(
        col("id").alias("user_id"), is_true("is_admin").alias("by_admin")
    )
    enriched_requests = lookup_join(
        requests.select("seq", "user_id", "session_id"), callers, "user_id"
    )
    enriched_requests = lookup_join(enriched_requests, sessions, "session_id")

    # Requests have a null kind here, so they sort before an event with the same seq.
    timeline = union_all(
        [enriched_requests, applied_events.select("seq", order_number, "kind")]
    )
    with_last_event = with_running_aggregates(
        timeline, ["seq", "kind"], ["order_number"], last=last_before("kind")
    )
    payer_id = when(col("payer.seq") < col("seq"), col("payer.user_id"))
    is_owner = is_true(col("user_id") == coalesce("order.user_id", payer_id))
    response_cols = {
        "outcome": first_match(
            (col("by_admin").isNull(), "no_user"),
            (col("last").isNull(), "not_found"),
            (col("by_admin") | is_owner, "found"),
            otherwise="forbidden",
        ),
        "status": translate("last", ORDER_STATUS_BY_EVENT),
        "payment_status": translate("last", PAYMENT_STATUS_BY_EVENT),
    }
    order_fields = ("order_number", "total_amount", "status", "payment_status")
    responses = with_last_event.filter(col("kind").isNull()).withColumns(response_cols)
    return responses.select(
        "seq", "outcome", *null_unless(col("outcome") == "found", *order_fields)
    )


def checkout_session_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a session's order and payment state, as of the request, to its owner or an admin."""
    shop = Shop.open(spark, data_dir)
    required_cols = [
        "seq",
        "event_id",
        "kind",
        "order_number",
        "amount",
        "object_id",
        *STATE_FIELDS,
    ]
    events = materialize(
        get_order_events(parse_deliveries(shop.deliveries).select(required_cols))
    )
    assigned_events = materialize(assign_events(events, shop.orders))
    return find_sessions(
        shop.requests("find_session", feed=SERVICE_FEED), assigned_events, shop.users
    )
