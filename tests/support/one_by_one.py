"""Sequential pure-Python reference model of the shop's business rules, used to verify the jobs."""

import json
import re
from collections import defaultdict
from decimal import Decimal

from haberdash.payments.events import EVENT_KINDS
from haberdash.vocabulary import KEY_COLUMNS, STOCK_PRECEDENCE


def try_parse_json(text):
    try:
        return json.loads(text)
    except (TypeError, ValueError):
        return None


def get_nested(value, path: str):
    for key in path.split("."):
        value = value.get(key) if isinstance(value, dict) else None
    return value


def get_nested_string(value, path: str):
    nested = get_nested(value, path)
    return nested if isinstance(nested, str) and nested else None


def label(value):
    return str(value) if type(value) in (str, int, float) else None


def try_parse_int32(value):
    is_integer = type(value) in (str, int) and re.fullmatch("-?[0-9]+", str(value))
    return int(value) if is_integer and -(2**31) <= int(value) < 2**31 else None


def get_entries(request: dict) -> list[dict]:
    return [
        defaultdict(lambda: None, entry or {}) for entry in request["entries"] or []
    ]


def has_valid_quantities(entries: list[dict]) -> bool:
    return bool(entries) and all((entry["quantity"] or 0) >= 1 for entry in entries)


def get_stock(variant: dict) -> int:
    return try_parse_int32(variant.get("stock")) or 0


def read_events(deliveries: list[dict]) -> list[dict]:
    """Return checkout, success and failure events in seq order, deduplicated by event ID."""
    seen_ids, events = set(), []
    for delivery in sorted(deliveries, key=lambda row: row["seq"]):
        body = try_parse_json(delivery["body"])
        if (
            not get_nested_string(body, "id")
            or not get_nested_string(body, "type")
            or body["id"] in seen_ids
        ):
            continue
        seen_ids.add(body["id"])
        if kind := EVENT_KINDS.get(body["type"]):
            payload = get_nested(body, "data.object")
            cents = get_nested(
                payload, "amount_total" if kind == "checkout" else "amount"
            )
            raw_user_id = get_nested_string(payload, "metadata.user_id") or ""
            fields = {
                "event_id": body["id"],
                "kind": kind,
                "subject": payload,
                "object_id": get_nested_string(payload, "id"),
                "order_number": get_nested_string(payload, "metadata.order_number"),
                "amount": (
                    Decimal(cents) / 100
                    if type(cents) is int and cents < 10**10
                    else None
                ),
                "user_id": int(raw_user_id) if raw_user_id.isdigit() else None,
            }
            events.append(delivery | fields)
    return events


def buyer_email(event: dict):
    payload = event["subject"]
    if event["kind"] != "checkout":
        return get_nested_string(payload, "receipt_email")
    account_email = get_nested_string(payload, "metadata.account_email")
    customer_email = get_nested_string(
        payload, "customer_details.email"
    ) or get_nested_string(payload, "customer_email")
    return customer_email if account_email in (None, "null") else account_email


class PlainShop:
    """In-memory shop state. Each `on_<kind>` handler applies a request and returns its result."""

    def __init__(self, tables: dict[str, list[dict]]):
        self.tables = tables
        self.admins = {user["id"] for user in tables["shop_users"] if user["is_admin"]}
        self.products = {
            (row["source_table"], row["id"]): row for row in tables["shop_products"]
        }
        self.documents = {
            key: try_parse_json(row["variants"]) for key, row in self.products.items()
        }
        self.orders = {row["id"]: row for row in tables["shop_orders"]}
        self.lines = {row["id"]: row for row in tables["order_items"]}
        self.lines_of = defaultdict(dict)
        for line_id, line in self.lines.items():
            self.lines_of[line["order_id"]][line_id] = line
        self.last_order, self.last_line = max(self.orders, default=0), max(
            self.lines, default=0
        )
        orders_by_id_desc = sorted(self.orders.values(), key=lambda order: -order["id"])
        self.numbered = {order["order_number"]: order for order in orders_by_id_desc}
        self.numbered.pop(None, None)
        self.favorites = {
            (
                (row["user_id"], "corner_products", row["corner_product_id"])
                if row["is_corner_product"]
                else (row["user_id"], "products", row["product_id"])
            )
            for row in tables["product_feedback"]
            if row["kind"] == "favorite"
        }

    def requests(self, *kinds: str, feed: str = "shop_requests") -> list[dict]:
        matching = (row for row in self.tables[feed] if row["kind"] in kinds)
        return sorted(matching, key=lambda row: row["seq"])

    def handle(self, request: dict) -> dict:
        return {
            "seq": request["seq"],
            **getattr(self, f"on_{request['kind']}")(request),
        }

    def handle_all(self, *kinds: str) -> list[dict]:
        return [self.handle(request) for request in self.requests(*kinds)]

    def variants(self, table, product_id) -> list:
        document = self.documents.get((table, product_id))
        return document if isinstance(document, list) else []

    def find_variant(self, table, product_id, criteria, normalize=str, keys=("color",)):
        size = get_nested(criteria, "size")
        color = get_nested(criteria, "color")
        for pos, variant in enumerate(self.variants(table, product_id)):
            colors = [label(get_nested(variant, key)) for key in keys]
            if None not in (size, color) and label(get_nested(variant, "size")) == size:
                if normalize(color) in [normalize(c) for c in colors if c is not None]:
                    return pos, variant
        return None, None

    def restock(self, line: dict, quantity: int, normalize) -> int:
        _, variant = self.find_variant(
            "products", line["product_id"], line["variant_info"], normalize
        )
        if variant is None:
            return 0
        variant["stock"] = get_stock(variant) + quantity
        return quantity

    def order_of(self, request: dict):
        return self.orders.get(request["order_id"])

    def may_touch(self, request: dict, order: dict) -> bool:
        caller_id = request["user_id"]
        return caller_id is not None and (
            caller_id == order["user_id"] or caller_id in self.admins
        )

    def reserve_ids(self, line_count: int) -> tuple[int, int]:
        """Reserve IDs for an order and its lines. Return the order ID and the first line ID."""
        self.last_order, self.last_line = (
            self.last_order + 1,
            self.last_line + line_count,
        )
        return self.last_order, self.last_line - line_count + 1

    def add_order(
        self, order: dict, lines: list[dict], ids: tuple[int, int] | None = None
    ) -> dict:
        order_id, first_line_id = ids or self.reserve_ids(len(lines))
        defaults = dict.fromkeys(
            ["product_id", "return_status", "return_quantity", "admin_comment"]
        )
        order = order | {"id": order_id, "tracking_number": None, "carrier": None}
        self.orders[order_id] = order
        for line_id, line in enumerate(lines, start=first_line_id):
            self.lines[line_id] = self.lines_of[order_id][line_id] = {
                "id": line_id,
                "order_id": order_id,
                **defaults,
                KEY_COLUMNS[line["source_table"]]: line["product_id"],
                **{name: line[name] for name in ("product_name", "quantity", "price")},
                "variant_info": {"size": line["size"], "color": line["color"]},
            }
        return order

    def on_order(self, request: dict) -> dict:
        result = {"outcome": "invalid", "failed_entry": None, "total_amount": None}
        entries = get_entries(request)
        allocations = []
        lines = []
        if not has_valid_quantities(entries):
            return result
        for index, entry in enumerate(entries):
            product = self.products.get(("products", entry["product_id"]))
            _, variant = self.find_variant(
                "products", entry["product_id"], entry, str.lower
            )
            allocations.append((variant, entry["quantity"]))
            if variant is None:
                outcome = "no_variant" if product else "no_product"
                return result | {"outcome": outcome, "failed_entry": index}
            if get_stock(variant) < sum(
                units for v, units in allocations if v is variant
            ):
                return result | {"outcome": "no_stock", "failed_entry": index}
            product_fields = {
                "source_table": "products",
                "product_name": product["name"],
            }
            lines.append(entry | product_fields | {"price": product["price"]})
        for variant, units in allocations:
            variant["stock"] = get_stock(variant) - units
        total = sum(line["price"] * line["quantity"] for line in lines)
        state = {"status": "pending", "payment_status": "completed"}
        order = {"user_id": request["user_id"], "total_amount": total, **state}
        self.add_order(order, lines, request.get("reserved"))
        return result | {"outcome": "accepted", "total_amount": total}

    def on_cancel(self, request: dict) -> dict:
        result = {
            "order_id": request["order_id"],
            "lines_deleted": 0,
            "units_restocked": 0,
        }
        order = self.order_of(request)
        if order is None:
            return result | {"outcome": "not_found"}
        if not self.may_touch(request, order):
            return result | {"outcome": "forbidden"}
        if order["status"] != "pending":
            return result | {"outcome": "not_pending"}
        lines = self.lines_of[order["id"]]
        if any(
            ("products", line["product_id"]) not in self.products
            for line in lines.values()
        ):
            return result | {"outcome": "no_product"}
        for line_id, line in lines.items():
            result["units_restocked"] += self.restock(
                self.lines.pop(line_id), line["quantity"], str
            )
        del self.orders[order["id"]]
        return result | {"outcome": "cancelled", "lines_deleted": len(lines)}

    def on_status(self, request: dict) -> dict:
        output_cols = ("status", "tracking_number", "carrier")
        result = {
            "order_id": request["order_id"],
            **dict.fromkeys(["previous_status", *output_cols]),
        }
        order = self.order_of(request)
        status = get_nested(request, "args.status")
        if status not in ("pending", "processing", "shipped", "delivered", "cancelled"):
            return result | {"outcome": "invalid"}
        if request["user_id"] not in self.admins:
            return result | {"outcome": "forbidden"}
        if order is None:
            return result | {"outcome": "not_found"}
        result["previous_status"], order["status"] = order["status"], status
        if number := get_nested_string(request, "args.tracking_number"):
            order.update(
                tracking_number=number,
                carrier=get_nested_string(request, "args.carrier"),
            )
        return (
            result
            | {"outcome": "applied"}
            | {name: order[name] for name in output_cols}
        )

    def on_return(self, request: dict) -> dict:
        result = {
            "order_id": request["order_id"],
            "lines_requested": 0,
            "units_requested": 0,
        }
        order = self.order_of(request)
        entries = get_entries(request)
        if not has_valid_quantities(entries):
            return result | {"outcome": "invalid"}
        if order is None:
            return result | {"outcome": "not_found"}
        if not self.may_touch(request, order):
            return result | {"outcome": "forbidden"}
        if order["status"] != "delivered":
            return result | {"outcome": "not_delivered"}
        lines = self.lines_of[order["id"]]
        for entry in entries:
            line = lines.get(entry["order_item_id"])
            if line is None:
                return result | {"outcome": "wrong_line"}
            if line["return_status"] not in (None, "", "none"):
                return result | {"outcome": "already_returned"}
            if entry["quantity"] > line["quantity"]:
                return result | {"outcome": "too_many"}
        for line_id, entry in {
            entry["order_item_id"]: entry for entry in entries
        }.items():
            lines[line_id].update(
                return_status="requested", return_quantity=entry["quantity"]
            )
            lines[line_id].update(return_reason=entry["note"])
            result["lines_requested"] += 1
            result["units_requested"] += entry["quantity"]
        return result | {"outcome": "accepted"}

    def on_decide(self, request: dict) -> dict:
        counts = dict.fromkeys(
            ["lines_approved", "lines_rejected", "units_restocked"], 0
        )
        result = {"order_id": request["order_id"], **counts}
        order = self.order_of(request)
        entries = get_entries(request)
        if not entries or any(entry["approved"] is None for entry in entries):
            return result | {"outcome": "invalid"}
        if request["user_id"] not in self.admins:
            return result | {"outcome": "forbidden"}
        if order is None:
            return result | {"outcome": "not_found"}
        if order["status"] != "delivered":
            return result | {"outcome": "not_delivered"}
        lines = self.lines_of[order["id"]]
        seen_line_ids = set()
        for entry in entries:
            line = lines.get(entry["order_item_id"])
            if line is None:
                return result | {"outcome": "wrong_line"}
            if line["return_status"] != "requested" or line["id"] in seen_line_ids:
                return result | {"outcome": "not_requested"}
            if (line["return_quantity"] or 0) > line["quantity"]:
                return result | {"outcome": "too_many"}
            seen_line_ids.add(line["id"])
        for entry in entries:
            line = lines[entry["order_item_id"]]
            decision = "approved" if entry["approved"] else "rejected"
            line.update(return_status=decision, admin_comment=entry["note"] or None)
            result[f"lines_{decision}"] += 1
            if entry["approved"]:
                units = line["return_quantity"] or 0
                result["units_restocked"] += self.restock(line, units, str.lower)
        return result | {"outcome": "accepted"}

    def on_refund(self, request: dict) -> dict:
        order = self.order_of(request)
        if request["user_id"] not in self.admins:
            return {"outcome": "forbidden"}
        if order is None:
            return {"outcome": "not_found"}
        order.update(
            payment_status="refunded",
            refund_id=get_nested_string(request, "args.refund_id"),
        )
        for line in self.lines_of[order["id"]].values():
            if line["return_status"] == "approved":
                comment = (
                    get_nested_string(request, "args.note") or line["admin_comment"]
                )
                line.update(is_refunded=True, admin_comment=comment)
        return {"outcome": "refunded"}

    def on_deduct(self, request: dict) -> dict:
        outcomes = []
        for entry in get_entries(request):
            product_id, tables = entry["product_id"], [
                entry["source_table"],
                *STOCK_PRECEDENCE,
            ]
            table = next(
                (name for name in tables if (name, product_id) in self.products), None
            )
            _, variant = self.find_variant(
                table, product_id, entry, keys=("color", "colorLabel")
            )
            if not has_valid_quantities([entry]):
                outcomes.append("invalid")
            elif variant is None:
                outcomes.append("no_variant" if table else "no_product")
            else:
                variant["stock"] = max(0, get_stock(variant) - entry["quantity"])
                outcomes.append("updated")
        return {"outcome": min(outcomes, key="updated".__eq__, default="invalid")}

    def on_set_stock(self, request: dict) -> dict:
        key = request["source_table"], request["product_id"]
        quantity = get_nested(request, "args.quantity")
        pos, variant = self.find_variant(*key, request["args"])
        if quantity is None or quantity < 0:
            return {"outcome": "invalid"}
        if variant is None:
            return {"outcome": "no_variant" if key in self.products else "no_product"}
        old_stock, variant["stock"] = try_parse_int32(variant.get("stock")), quantity
        return {
            "outcome": "counted",
            "variant": (*key, pos),
            "old": old_stock,
            "new": quantity,
        }

    def on_signup(self, request: dict) -> dict:
        email = get_nested(request, "args.email") or ""
        username = get_nested(request, "args.username")
        users = self.tables["shop_users"]
        email_parts = email.split("@")
        if (
            not username
            or " " in email
            or len(email_parts) != 2
            or not all(email_parts)
        ):
            return {"outcome": "invalid", "new_id": None}
        for field, value in (("email", email), ("username", username)):
            if any(user[field] == value for user in users):
                return {"outcome": f"{field}_taken", "new_id": None}
        new_id = max((user["id"] for user in users), default=0) + 1
        users.append({"id": new_id, "email": email, "username": username})
        return {"outcome": "created", "new_id": new_id}

    def on_favorite(self, request: dict) -> dict:
        key = user_id, table, product_id = (
            request["user_id"],
            request["source_table"],
            request["product_id"],
        )
        if all(account["id"] != user_id for account in self.tables["shop_users"]):
            return {"outcome": "no_user"}
        if product_id is None or table not in ("products", "corner_products"):
            return {"outcome": "invalid"}
        was_favorite = key in self.favorites
        if request["kind"] == "unfavorite":
            self.favorites.discard(key)
            return {"outcome": "removed" if was_favorite else "not_found"}
        if (table, product_id) not in self.products:
            return {"outcome": "no_product"}
        self.favorites.add(key)
        return {"outcome": "duplicate" if was_favorite else "added"}

    on_unfavorite = on_favorite

    def checkout_lines(self, event: dict) -> list[dict]:
        items = try_parse_json(get_nested_string(event["subject"], "metadata.items"))
        lines = []
        if event["kind"] != "checkout" or not isinstance(items, list):
            return []
        for pos, item in enumerate(items):
            id_match = re.match("[0-9]+", label(get_nested(item, "id")) or "")
            product_id, quantity = id_match and int(id_match[0]), try_parse_int32(
                get_nested(item, "quantity")
            )
            source_tables = [
                table
                for table in STOCK_PRECEDENCE
                if (table, product_id) in self.products
            ]
            if not source_tables or quantity is None:
                continue
            product = self.products[source_tables[0], product_id]
            variant = get_nested(item, "variant")
            variant = try_parse_json(variant) if isinstance(variant, str) else variant
            line = {
                "pos": pos,
                "source_table": source_tables[0],
                "product_id": product_id,
                "quantity": quantity,
            }
            for key in ("size", "color"):
                line[key] = (
                    get_nested(variant, key)
                    if isinstance(get_nested(variant, key), str)
                    else None
                )
            lines.append(
                line | {"product_name": product["name"], "price": product["price"]}
            )
        return lines

    def on_event(self, event: dict) -> tuple[str, dict | None]:
        """Apply a payment event. Return ('created' or 'applied', order), or (skip reason, None)."""
        kind = event["kind"]
        order_number = event["order_number"]
        self.numbered = {
            n: row for n, row in self.numbered.items() if row["id"] in self.orders
        }
        if order_number is None:
            if kind != "success":
                return "no_number", None
            matching_numbers = [
                number
                for number, order in self.numbered.items()
                if get_nested(order, "payment_data.payment_intent_id")
                == (event["object_id"] or False)
            ]
            if not matching_numbers:
                return "unknown_intent", None
            order_number = min(matching_numbers)
        order, outcome = self.numbered.get(order_number), "applied"
        if order and kind == "checkout":
            return "duplicate", None
        if order is None:
            if kind == "failure" or event["amount"] is None:
                return ("unknown_order" if kind == "failure" else "no_amount"), None
            new_order = {"order_number": order_number, "user_id": event["user_id"]}
            new_order.update(
                total_amount=event["amount"],
                shipping_info={"email": buyer_email(event)},
            )
            order = self.add_order(
                new_order, self.checkout_lines(event), event.get("reserved")
            )
            self.numbered[order_number] = order
            outcome = "created"
        order["status"], order["payment_status"] = {
            "checkout": ("pending", "authorized"),
            "success": ("processing", "paid"),
            "failure": ("cancelled", "failed"),
        }[kind]
        intent_id = get_nested_string(
            event["subject"], "payment_intent" if kind == "checkout" else "id"
        )
        order["payment_data"] = (order.get("payment_data") or {}) | {
            "payment_intent_id": intent_id
        }
        if kind == "success" and order["user_id"] is None:
            order["user_id"] = event["user_id"]
        return outcome, order
