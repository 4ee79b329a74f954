"""Row-by-row reference implementations giving expected results for jobs with no SQL statement."""

from collections import defaultdict
from collections.abc import Callable

from tests.support import service
from tests.support.one_by_one import (
    PlainShop,
    buyer_email,
    get_nested,
    get_entries,
    try_parse_int32,
    label,
    read_events,
    get_nested_string,
)


def variant_edit_replay(shop: PlainShop) -> list[dict]:
    results = {}
    kinds = ("variant_add", "variant_replace", "variant_change", "variant_remove")
    for request in shop.requests(*kinds):
        key = table, id = request["source_table"], request["product_id"]
        if key not in shop.products:
            continue
        stored_variants = [
            {name: label(get_nested(variant, name)) for name in ("size", "color")}
            | {"stock": try_parse_int32(get_nested(variant, "stock"))}
            for variant in shop.variants(*key)
        ]
        initial_row = {
            "source_table": table,
            "product_id": id,
            "applied": 0,
            "rejected": 0,
        }
        result = results.setdefault(key, initial_row | {"variants": stored_variants})
        edited = _edit_variants(
            result["variants"], request["kind"], get_entries(request)
        )
        result["rejected" if edited is None else "applied"] += 1
        result["variants"] = result["variants"] if edited is None else edited
    return list(results.values())


def _edit_variants(
    variants: list[dict], kind: str, entries: list[dict]
) -> list[dict] | None:
    updates = [
        {"size": e["size"], "color": e["color"], "stock": e["quantity"]}
        for e in entries
    ]
    if kind != "variant_remove" and any(
        (update["stock"] or 0) < 0 for update in updates
    ):
        return None
    if kind in ("variant_add", "variant_replace"):
        if any(value in (None, "") for update in updates for value in update.values()):
            return None
        return variants + updates if kind == "variant_add" else updates
    positions = [entry["pos"] for entry in entries]
    if any(pos not in range(len(variants)) for pos in positions):
        return None
    if kind == "variant_remove":
        return [variant for pos, variant in enumerate(variants) if pos not in positions]
    for pos, fields in zip(positions, updates, strict=True):
        variants[pos].update(
            (name, new) for name, new in fields.items() if new not in (None, "")
        )
    return variants


def stock_count_upsert(shop: PlainShop) -> list[dict]:
    rows = {}
    for count in shop.handle_all("set_stock"):
        if count["outcome"] == "counted":
            key = dict(
                zip(
                    ("source_table", "product_id", "pos"), count["variant"], strict=True
                )
            )
            initial_row = key | {"old_stock": count["old"], "requests": 0}
            row = rows.setdefault(count["variant"], initial_row)
            row.update(
                new_stock=count["new"],
                last_seq=count["seq"],
                requests=row["requests"] + 1,
            )
    return list(rows.values())


def order_notice_outbox(shop: PlainShop) -> list[dict]:
    rows = []
    for request in shop.requests("status", "refund"):
        result, notices = shop.handle(request), {}
        if result["outcome"] == "refunded":
            notices["refunded"] = None
        if (
            result["outcome"] == "applied"
            and result["status"] != result["previous_status"]
        ):
            notices["status_changed"] = result["status"]
        if result.get("status") == "shipped" and get_nested_string(
            request, "args.tracking_number"
        ):
            notices["tracking"] = request["args"]["tracking_number"]
        if recipient := get_nested_string(
            shop.order_of(request), "shipping_info.email"
        ):
            base = {
                "seq": request["seq"],
                "order_id": request["order_id"],
                "recipient": recipient,
            }
            rows += [
                base | {"notice": kind, "detail": detail}
                for kind, detail in notices.items()
            ]
    return rows


def customer_identity_clusters(shop: PlainShop) -> list[dict]:
    account_emails = {user["id"]: user["email"] for user in shop.tables["shop_users"]}
    paths = (
        "shipping_info.email",
        "payment_data.customer_email",
        "customer_info.email",
    )
    match_keys, ids_by_key = {}, defaultdict(list)
    for id, order in shop.orders.items():
        emails = [
            *(get_nested(order, path) for path in paths),
            account_emails.get(order["user_id"]),
        ]
        identifiers = {(email or "").strip(" ").lower() for email in emails} | {
            order["user_id"]
        }
        match_keys[id] = identifiers - {"", None}
        for match_key in match_keys[id]:
            ids_by_key[match_key].append(id)
    rows = []
    for min_order_id in (id for id in sorted(shop.orders) if id in match_keys):
        members, stack = set(), [min_order_id]
        while stack:
            members.add(id := stack.pop())
            stack += [
                other
                for key in match_keys.pop(id, ())
                for other in ids_by_key.pop(key, ())
            ]
        accounts = {shop.orders[id]["user_id"] for id in members} - {None}
        counts = {"cluster_orders": len(members), "cluster_accounts": len(accounts)}
        rows += [
            {"order_id": id, "cluster_id": min_order_id, **counts} for id in members
        ]
    return rows


def _apply_events(shop: PlainShop) -> list[tuple[dict, str, dict | None]]:
    return [
        (event, *shop.on_event(event))
        for event in read_events(shop.tables["payment_events"])
    ]


def _get_origin_checkouts(shop: PlainShop) -> list[dict]:
    creation_events = (
        event for event, outcome, _ in _apply_events(shop) if outcome == "created"
    )
    return [event for event in creation_events if event["kind"] == "checkout"]


def payment_webhook_processing(shop: PlainShop) -> list[dict]:
    columns = ("order_number", "user_id", "total_amount", "status", "payment_status")
    rows = {
        order["id"]: {name: order[name] for name in columns}
        | {
            "intent": order["payment_data"]["payment_intent_id"],
            "last_seq": event["seq"],
        }
        for event, _, order in _apply_events(shop)
        if order
    }
    return list(rows.values())


def payment_dead_letters(shop: PlainShop) -> list[dict]:
    columns = ("seq", "event_id", "object_id", "order_number", "amount")
    return [
        {name: event[name] for name in columns} | {"reason": outcome}
        for event, outcome, order in _apply_events(shop)
        if order is None
    ]


def payment_notice_outbox(shop: PlainShop) -> list[dict]:
    return [
        {
            "seq": event["seq"],
            "order_number": order["order_number"],
            "recipient": order["shipping_info"]["email"],
            "amount": event["amount"],
        }
        for event, _, order in _apply_events(shop)
        if event["kind"] != "failure"
        and get_nested_string(order, "shipping_info.email")
    ]


def checkout_orders(shop: PlainShop) -> list[dict]:
    rows = []
    for event in _get_origin_checkouts(shop):
        session = event["subject"]
        name = get_nested_string(session, "metadata.user_name") or get_nested_string(
            session, "customer_details.name"
        )
        first_name, _, last_name = (name or "").partition(" ")
        address_mapping = {
            "address": "line1",
            "city": "city",
            "postal_code": "postal_code",
        }
        address = {
            field: get_nested_string(
                session, f"shipping_details.address.{source_field}"
            )
            for field, source_field in address_mapping.items()
        }
        rate = get_nested_string(session, "shipping_rate.display_name")
        rows.append(
            {
                **{field: event[field] for field in ("order_number", "seq", "user_id")},
                "session_id": event["object_id"],
                "total_amount": event["amount"],
                "email": buyer_email(event),
                "first_name": first_name,
                "last_name": last_name,
                **address,
                "has_address": all(address.values()),
                "delivery_type": rate
                or get_nested_string(session, "metadata.shipping_method"),
            }
        )
    return rows


def checkout_items(shop: PlainShop) -> list[dict]:
    return [
        {"order_number": event["order_number"], **line}
        for event in _get_origin_checkouts(shop)
        for line in shop.checkout_lines(event)
    ]


REFERENCE_IMPLEMENTATIONS: dict[str, Callable[[PlainShop], list[dict]]] = {
    "order_allocation": lambda shop: shop.handle_all("order"),
    "order_cancellation": lambda shop: shop.handle_all("cancel"),
    "order_status_updates": lambda shop: shop.handle_all("status"),
    "return_requests": lambda shop: shop.handle_all("return"),
    "return_decisions": lambda shop: shop.handle_all("decide"),
    "user_signup_merge": lambda shop: shop.handle_all("signup"),
    "favorite_intake": lambda shop: shop.handle_all("favorite", "unfavorite"),
    "variant_edit_replay": variant_edit_replay,
    "stock_count_upsert": stock_count_upsert,
    "order_notice_outbox": order_notice_outbox,
    "customer_identity_clusters": customer_identity_clusters,
    "payment_webhook_processing": payment_webhook_processing,
    "payment_dead_letters": payment_dead_letters,
    "payment_notice_outbox": payment_notice_outbox,
    "checkout_orders": checkout_orders,
    "checkout_items": checkout_items,
    **{model.__name__: model for model in service.REFERENCE_MODELS},
}
