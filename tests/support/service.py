"""Row-by-row reference implementations of the account, maintenance and basket analysis jobs."""

import math
import re
from collections import Counter, defaultdict
from datetime import date, datetime, timedelta
from itertools import permutations
from operator import itemgetter

from haberdash.vocabulary import KEY_COLUMNS
from tests.support.one_by_one import (
    PlainShop,
    get_nested,
    try_parse_int32,
    label,
    read_events,
)

SNAPSHOT_TIME = datetime(2025, 6, 15)
DEFAULT_NOTIFICATION_FLAGS = {
    "email": True,
    "push": False,
    "marketing": False,
    "security": True,
}


def _index_by_id(rows) -> dict[int, dict]:
    return {row["id"]: row for row in rows}


def _get_payload(request: dict, name: str) -> dict:
    return defaultdict(lambda: None, request[name] or {})


def _drop_nulls(fields: dict) -> dict:
    return {name: value for name, value in fields.items() if value is not None}


def _number(
    rows, sort_key, output_col: str = "position", group=lambda row: None
) -> None:
    group_counts = Counter()
    for row in sorted(rows, key=sort_key):
        group_counts[group(row)] += 1
        row[output_col] = group_counts[group(row)]


def _recency_sort_key(timestamp: datetime | None, row_id: int) -> tuple:
    return timestamp is not None, datetime.min - (timestamp or datetime.min), row_id


def _apply_entity_requests(
    shop: PlainShop, initial_rows: list[dict], entity: str, handler
) -> list[dict]:
    """Apply an entity's requests in seq order and return the resulting rows.

    `handler(action, request, row, rows)` returns the values to set, or None to reject the request.
    """
    rows = _index_by_id(initial_rows)
    users = _index_by_id(shop.tables["shop_users"])
    last_id = max(rows, default=0)
    for request in sorted(shop.tables["service_requests"], key=lambda row: row["seq"]):
        request_entity, _, action = request["kind"].partition("_")
        if request_entity != entity or request["user_id"] not in users:
            continue
        is_insert = action in ("add", "create")
        row = {"id": last_id + 1} if is_insert else rows.get(request[f"{entity}_id"])
        if row and (values := handler(action, request, row, rows)) is not None:
            rows[row["id"]], last_id = row | values, max(last_id, row["id"])
            if action == "delete":
                del rows[row["id"]]
    return list(rows.values())


def user_profile_updates(shop: PlainShop) -> list[dict]:
    users = _index_by_id(shop.tables["shop_users"])
    results = []
    output_cols = (
        "username",
        "email",
        "first_name",
        "last_name",
        "is_admin",
        "notification_settings",
    )
    for request in shop.requests(
        "profile", "role", "settings", "toggle", feed="service_requests"
    ):
        kind, payload = request["kind"], _get_payload(request, "profile")
        account_id = request[
            "target_user_id" if kind in ("profile", "role") else "user_id"
        ]
        caller, account = users.get(request["user_id"]), users.get(account_id)
        valid_by_kind = {
            "profile": payload["username"]
            and re.fullmatch("[^@ ]+@[^@ ]+", payload["email"] or ""),
            "role": request["is_admin"] is not None,
            "toggle": request["setting"] in DEFAULT_NOTIFICATION_FLAGS,
        }
        rejection_rules = {
            "no_user": lambda: caller is None,
            "not_admin": lambda: kind == "role" and not caller["is_admin"],
            "invalid": lambda: not valid_by_kind.get(kind, True),
            "forbidden": lambda: not (caller["is_admin"] or caller is account),
            "not_found": lambda: account is None,
            "taken": lambda: kind == "profile"
            and any(
                other[name] == payload[name] and other is not account
                for other in users.values()
                for name in ("email", "username")
            ),
        }
        outcome = next(
            (name for name, applies in rejection_rules.items() if applies()), "applied"
        )
        if outcome != "applied":
            account = {}
        elif kind == "profile":
            account.update(_drop_nulls(payload))
        elif kind == "role":
            account["is_admin"] = request["is_admin"]
        elif kind == "settings":
            flags = _get_payload(request, "settings")
            account["notification_settings"] = {
                flag: bool(flags[flag]) for flag in DEFAULT_NOTIFICATION_FLAGS
            }
        else:
            flags, flag = (
                account["notification_settings"] or DEFAULT_NOTIFICATION_FLAGS,
                request["setting"],
            )
            account["notification_settings"] = flags | {flag: not flags[flag]}
        result = {"seq": request["seq"], "account_id": account_id, "outcome": outcome}
        results.append(result | {name: account.get(name) for name in output_cols})
    return results


def address_book_upkeep(shop: PlainShop) -> list[dict]:
    def handle_address(action, request, row, _):
        address = request["address"]
        caller_id = request["user_id"]
        if action != "delete" and not (address and all(address.values())):
            return None
        if action == "add":
            return address | {
                "user_id": caller_id,
                "created_at": request["received_at"],
                "changes": 0,
            }
        updates = (address or {}) | {"changes": row["changes"] + 1}
        return updates if row["user_id"] == caller_id else None

    initial_rows = [row | {"changes": 0} for row in shop.tables["addresses"]]
    rows = _apply_entity_requests(shop, initial_rows, "address", handle_address)
    _number(
        rows,
        lambda r: _recency_sort_key(r["created_at"], r["id"]),
        group=lambda row: row["user_id"],
    )
    return rows


def review_edits(shop: PlainShop) -> list[dict]:
    reviews = _index_by_id(
        row for row in shop.tables["product_feedback"] if row["kind"] == "review"
    )
    users = _index_by_id(shop.tables["shop_users"])
    results = []
    for request in shop.requests(
        "review_edit", "review_delete", feed="service_requests"
    ):
        review = reviews.get(request["review_id"])
        payload = _get_payload(request, "review")
        is_edit = request["kind"] == "review_edit"
        result = dict.fromkeys(
            "product_id product_name previous_rating rating review_text".split()
        )
        if request["user_id"] not in users:
            outcome = "no_user"
        elif is_edit and not (payload["rating"] in range(1, 6) and payload["text"]):
            outcome = "invalid"
        elif not review or review["user_id"] != request["user_id"]:
            outcome = "not_found"
        else:
            outcome = "edited" if is_edit else "deleted"
            product = shop.products.get(("products", review["product_id"]), {})
            result.update(
                product_id=review["product_id"], product_name=product.get("name")
            )
            result["previous_rating"], review["rating"] = (
                review["rating"],
                payload["rating"],
            )
            if is_edit:
                result.update(rating=payload["rating"], review_text=payload["text"])
            else:
                del reviews[review["id"]]
        request_keys = {name: request[name] for name in ("seq", "review_id")}
        results.append(result | request_keys | {"outcome": outcome})
    return results


def checkout_session_lookup(shop: PlainShop) -> list[dict]:
    users = _index_by_id(shop.tables["shop_users"])
    orders_by_session = {}
    results = []
    requests = shop.requests("find_session", feed="service_requests")
    events = read_events(shop.tables["payment_events"])
    for row in sorted(requests + events, key=lambda row: row["seq"]):
        if row["kind"] != "find_session":
            outcome, order = shop.on_event(row)
            if (outcome, row["kind"]) == ("created", "checkout") and row["object_id"]:
                orders_by_session.setdefault(row["object_id"], order)
            continue
        order = orders_by_session.get(row["session_id"])
        outcome = "not_found"
        if order:
            outcome = "found" if shop.may_touch(row, order) else "forbidden"
        outcome = outcome if row["user_id"] in users else "no_user"
        output_cols = ("order_number", "total_amount", "status", "payment_status")
        values = {
            name: order[name] if outcome == "found" else None for name in output_cols
        }
        results.append({"seq": row["seq"], "outcome": outcome, **values})
    return results


def variant_row_upkeep(shop: PlainShop) -> list[dict]:
    fields = ("size", "color", "stock", "price", "active")

    def handle_variant(action, request, *_):
        payload = {name: _get_payload(request, "variant")[name] for name in fields}
        if action != "delete" and (payload["stock"] is None or payload["stock"] < 0):
            return None
        if action in ("stock", "delete"):
            return {"stock": payload["stock"]}
        if not (payload["size"] and payload["color"]) or (payload["price"] or 0) < 0:
            return None
        if action == "update":
            return _drop_nulls(payload)
        product_exists = ("corner_products", request["product_id"]) in shop.products
        return (
            payload | {"active": True, "product_id": request["product_id"]}
            if product_exists
            else None
        )

    initial_rows = [
        r
        for r in shop.tables["product_variants"]
        if r["source_table"] == "corner_products"
    ]
    rows = _apply_entity_requests(shop, initial_rows, "variant", handle_variant)
    product_ids = {
        product_id for table, product_id in shop.products if table == "corner_products"
    }
    rows += [
        {"product_id": product_id}
        for product_id in product_ids - {row["product_id"] for row in rows}
    ]
    return [
        {name: row.get(name) for name in ("product_id", *fields)}
        | {"variant_id": row.get("id"), "has_variants": "id" in row}
        for row in rows
    ]


def brand_category_upkeep(shop: PlainShop) -> list[dict]:
    child_rows = shop.tables["shop_products"] + shop.tables["collections"]

    def handle_brand(action, request, row, rows):
        payload = _get_payload(request, "label")
        if action == "delete":
            return (
                None
                if any(child["brand_id"] == row["id"] for child in child_rows)
                else {}
            )
        name_taken = any(
            other["name"] == payload["name"] and other is not row
            for other in rows.values()
        )
        return (
            None
            if name_taken or (action == "create" and payload["name"] is None)
            else _drop_nulls(payload)
        )

    def handle_category(action, request, row, _):
        if action == "delete":
            return (
                None
                if any(child.get("category_id") == row["id"] for child in child_rows)
                else {}
            )
        return {"name": name} if (name := get_nested(request, "label.name")) else None

    entity_configs = {
        "brand": ("brands", handle_brand),
        "category": ("categories", handle_category),
    }
    rows = [
        {"entity": entity}
        | {name: row.get(name) for name in ("id", "name", "description")}
        for entity, (table, handler) in entity_configs.items()
        for row in _apply_entity_requests(shop, shop.tables[table], entity, handler)
    ]
    _number(rows, lambda row: (row["name"], row["id"]), group=lambda row: row["entity"])
    return rows


def carousel_upkeep(shop: PlainShop) -> list[dict]:
    required_fields = ("name", "description", "image_url", "link_url")

    def handle_collection(action, request, row, _):
        payload = _get_payload(request, "collection")
        if action == "create":
            overrides = {
                "is_active": True,
                "brand_id": None,
                "created_at": request["received_at"],
            }
            overrides |= {
                "sort_order": payload["sort_order"] or 0,
                "badge": payload["badge"],
            }
            return (
                dict(payload) | overrides
                if all(payload[name] for name in required_fields)
                else None
            )
        if action == "update":
            update_fields = {
                *required_fields,
                "badge",
                "sort_order",
                "is_active",
            } & set(request["fields"] or [])
            is_valid = update_fields and all(
                payload[name] is not None
                for name in update_fields & set(required_fields)
            )
            return {name: payload[name] for name in update_fields} if is_valid else None
        return {"is_active": None if row["is_active"] is None else not row["is_active"]}

    def sort_key(row: dict) -> list:
        return [
            (row[name] is None, row[name])
            for name in ("sort_order", "created_at", "id")
        ]

    rows = _apply_entity_requests(
        shop, shop.tables["collections"], "collection", handle_collection
    )
    _number([row for row in rows if row["is_active"]], sort_key)
    return [{"position": None} | row for row in rows]


def gallery_upkeep(shop: PlainShop) -> list[dict]:
    def handle_archive(action, request, *_):
        payload = _get_payload(request, "archive") | {
            "image_paths": request["image_paths"]
        }
        is_complete = all(
            payload[name] for name in ("title", "description", "category", "date")
        )
        if action == "create" and not (
            is_complete and payload["image_paths"] is not None
        ):
            return None
        is_valid = action == "delete" or payload["category"] in (
            None,
            "store",
            "shooting",
            "event",
        )
        return (
            _drop_nulls(payload)
            if is_valid and request["user_id"] in shop.admins
            else None
        )

    rows = _apply_entity_requests(
        shop, shop.tables["archives"], "archive", handle_archive
    )
    rows = [{"position": None, "active": None} | row for row in rows]
    _number(
        rows, lambda row: _recency_sort_key(row["date"], row["id"]), "admin_position"
    )
    _number([row for row in rows if row["active"]], lambda row: row["admin_position"])
    return rows


def _iter_active_lines(shop: PlainShop):
    for line in shop.lines.values():
        order = shop.orders.get(line["order_id"])
        keys = [
            (table, line[key])
            for table, key in KEY_COLUMNS.items()
            if line[key] is not None
        ]
        if (
            order
            and order["status"] != "cancelled"
            and keys
            and keys[0] in shop.products
        ):
            yield order, line, keys[0]


def stock_replenishment(shop: PlainShop) -> list[dict]:
    sales, rows = Counter(), []
    for order, line, key in _iter_active_lines(shop):
        if (
            SNAPSHOT_TIME - timedelta(90)
            <= (order["created_at"] or SNAPSHOT_TIME)
            < SNAPSHOT_TIME
        ):
            pos, _ = shop.find_variant(*key, line["variant_info"], str.lower)
            sales[key, pos] += max(line["quantity"], 0)
    for key in (key for key, product in shop.products.items() if product["active"]):
        for pos, variant in enumerate(shop.variants(*key)):
            stock = max(try_parse_int32(get_nested(variant, "stock")) or 0, 0)
            sold = sales[key, pos]
            row = dict(
                source_table=key[0], product_id=key[1], pos=pos, stock=stock, sold=sold
            )
            row |= {
                name: label(get_nested(variant, name)) for name in ("size", "color")
            }
            row["days_of_cover"] = stock * 90 / sold if sold else None
            rows.append(row | {"reorder": max(math.ceil(sold / 3) - stock, 0)})
    return rows


def products_bought_together(shop: PlainShop) -> list[dict]:
    baskets = defaultdict(set)
    for order, _, key in _iter_active_lines(shop):
        baskets[order["id"]].add(key)
    basket_counts = Counter(key for basket in baskets.values() for key in basket)
    pair_counts = Counter(
        pair for basket in baskets.values() for pair in permutations(basket, 2)
    )
    rows = [
        dict(
            zip(
                ("source_table", "product_id", "partner_table", "partner_id"),
                product + partner,
            )
        )
        | {"together": pair_count, "confidence": pair_count / basket_counts[product]}
        | {
            "lift": pair_count
            / basket_counts[product]
            / (basket_counts[partner] / len(baskets))
        }
        for (product, partner), pair_count in sorted(pair_counts.items())
        if pair_count >= 2
    ]
    _number(
        rows,
        lambda row: -row["together"],
        group=itemgetter("source_table", "product_id"),
    )
    return [row for row in rows if row["position"] <= 5]


def customer_cohort_retention(shop: PlainShop) -> list[dict]:
    spend_by_user = defaultdict(Counter)
    cohorts = defaultdict(list)
    rows = []
    for order in shop.orders.values():
        created_at = order["created_at"] or SNAPSHOT_TIME
        if (
            order["user_id"] is not None
            and created_at < SNAPSHOT_TIME
            and order["status"] != "cancelled"
        ):
            spend_by_user[order["user_id"]][
                created_at.year * 12 + created_at.month - 1
            ] += order["total_amount"]
    for monthly_spend in spend_by_user.values():
        cohorts[min(monthly_spend)].append(monthly_spend)
    for cohort_month, members in cohorts.items():
        running_total = 0
        for month in range(cohort_month, SNAPSHOT_TIME.year * 12 + SNAPSHOT_TIME.month):
            amounts = [member[month] for member in members if month in member]
            running_total += sum(amounts)
            row = dict(
                cohort=date(cohort_month // 12, cohort_month % 12 + 1, 1),
                age=month - cohort_month,
            )
            row.update(
                cohort_size=len(members), buyers=len(amounts), revenue=sum(amounts)
            )
            rows.append(
                row
                | dict(
                    retention=len(amounts) / len(members),
                    cumulative_revenue=running_total,
                )
            )
    return rows


REFERENCE_MODELS = [
    user_profile_updates,
    address_book_upkeep,
    review_edits,
    checkout_session_lookup,
    variant_row_upkeep,
    brand_category_upkeep,
    carousel_upkeep,
    gallery_upkeep,
    stock_replenishment,
    products_bought_together,
    customer_cohort_retention,
]
