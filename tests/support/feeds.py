"""Helpers for building synthetic feed rows and appending them to a test dataset as new files."""

import json
from datetime import datetime
from pathlib import Path

from haberdash.jobs import all_jobs
from haberdash.payments.events import EVENT_KINDS
from haberdash.streaming import api_calls, webhooks
from tests.support.tables import write_table

FEEDS = {
    name: module.FEED
    for module in (webhooks, api_calls)
    for name, job in all_jobs().items()
    if job.__module__ == module.__name__
}


def append_feed_file(data_dir: str, table: str, rows: list[dict]) -> None:
    table_dir = Path(data_dir, f"{table}.parquet")
    write_table(table_dir / ".draft", table, rows)
    (table_dir / ".draft").rename(
        table_dir / f"{len(list(table_dir.glob('*')))}.parquet"
    )


def delivery(
    seq: int, kind: str, intent: str, order_no: str | None = None, event: int = 0
) -> dict:
    """Build a synthetic webhook delivery for 20 euros."""
    payload = {
        "id": intent,
        "payment_intent": intent,
        "amount": 2000,
        "amount_total": 2000,
    }
    payload |= {
        "metadata": {"order_number": order_no},
        "customer_email": "sam@example.com",
    }
    (event_type,) = (name for name in EVENT_KINDS if EVENT_KINDS[name] == kind)
    body = {"id": f"evt_{event or seq}", "type": event_type, "created": seq}
    body["data"] = {"object": payload}
    return {"seq": seq, "received_at": datetime(2025, 6, 15), "body": json.dumps(body)}
