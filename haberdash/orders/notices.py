"""Build rows for the customer notification outbox. A separate mailer sends them."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit

from haberdash.functions.values import column

OUTBOX_TABLE = "order_notices"


def build_notifications(
    df: DataFrame,
    notification_type: Column | str,
    detail: Column | None = None,
    recipient: Column | str = "order.email",
) -> DataFrame:
    """Build one notification per row with a recipient. `df` must have seq and order_id columns."""
    return df.filter(column(recipient) != "").select(
        "seq",
        lit(notification_type).alias("notice"),
        "order_id",
        column(recipient).alias("recipient"),
        lit(detail).cast("string").alias("detail"),
    )
