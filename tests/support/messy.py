"""Generate a small random shop dataset with frequent key collisions for fuzz testing.

Values are drawn from low-cardinality pools that include null, empty and padded strings, so that
requests contend for the same rows and most edge cases occur by chance. All data is synthetic,
including the emails and the deliberately malformed JSON.
"""

import json
import random
from datetime import datetime, timedelta
from decimal import Decimal

from haberdash.payments.events import EVENT_KINDS
from haberdash.vocabulary import (
    KEY_COLUMNS,
    ORDER_STATUSES,
    PAYMENT_STATUSES,
    PRODUCT_TABLES,
)

USERS, PRODUCTS, ORDERS, LINES = 14, 30, 70, 220

BRANDS = "Valdorne|VALDORNE|Brume Kessal|Orsk & Fael|Élvarin|D'Ambrecy|7043|Zq".split(
    "|"
)
CODES = ["SALUT10", "salut10", "FIXE8", "TOUT", "FINI", "RIEN"]
TEXTS = [
    "Veste en laine",
    "veste ÉCRUE",
    " Pull ",
    "T-shirt 100% coton\r\nbio",
    't_shirt "a, b"',
    "back\\slash (x) [y]*",
    "NULL",
    "🧦 ～",
    "～ 🧦",
    "",
]
SEARCH_TERMS = "veste|É|t_shirt|coton%bio|100%|%|__|k\\s|(x) [|e%e%e|🧦|zz".split("|")
QUANTITIES = [1] * 14 + [2] * 6 + [4, 7, 0, -1]
URLS = [
    "https://cdn.example.com/a/one.v2.jpg",
    "https://cdn.example.com/two",
    "https://CDN.example.com/three.jpg",
    "/uploads/four.jpg",
    "",
]
MALFORMED_VARIANTS = [
    "null",
    "[]",
    " [ ] ",
    '{"size": "M"}',
    '"[]"',
    '[{"size"',
    "[] x",
    "",
    "7",
]
MALFORMED_BODIES = [
    "",
    "ping",
    "[]",
    '{"id": "evt_1"',
    '{"id": 7, "type": "x"}',
    '{"id": ""}',
    None,
]


class FuzzShopGenerator:
    def __init__(self, seed: int):
        self.random = random.Random(seed)

    def tables(self) -> dict[str, list[dict]]:
        order_items = [self.line(id) for id in range(1, LINES)]
        provider_objects = [self.provider_object(index) for index in range(150)]
        deliveries = [
            self.delivery(seq) for seq in self.random.sample(range(10**9), 260)
        ]
        seqs = self.random.sample(range(10**11), 1_500)
        return {
            "brands": [
                {"id": id, "name": name, "logo_url": self.pick(*URLS)}
                for id, name in enumerate([*BRANDS, "Nord Sport"], start=1)
            ],
            "categories": [
                {"id": id, "name": name} for id, name in enumerate("ABAC", start=1)
            ],
            "shop_users": [self.user(id) for id in range(1, USERS)],
            "discount_codes": [
                self.code(id, code) for id, code in enumerate(CODES, start=1)
            ],
            "shop_products": [
                self.product(table, id)
                for table in PRODUCT_TABLES
                for id in range(1, PRODUCTS)
                if self.chance(0.9 if table == "products" else 0.6)
            ],
            "product_variants": [
                self.variant_row(table, id)
                for table in PRODUCT_TABLES
                for id in range(1, 40)
            ],
            "shop_orders": [
                self.order(id) for id in [*range(1, ORDERS), *range(120, 135), 10**9]
            ],
            "order_items": order_items,
            "product_feedback": [
                self.feedback(kind, id)
                for kind in ("review", "favorite")
                for id in range(1, 50)
            ],
            "provider_objects": provider_objects + provider_objects[:20],
            "payment_events": deliveries + deliveries[:15],
            "shop_requests": [self.request(seq, order_items) for seq in seqs],
        }

    def chance(self, probability: float) -> bool:
        return self.random.random() < probability

    def maybe(self, value, null_rate: float = 0.08):
        return None if self.chance(null_rate) else value

    def pick(self, *choices):
        return self.maybe(self.random.choice(choices))

    def some(self, factory, max_size: int = 3):
        count = 0 if self.chance(0.05) else self.random.randint(1, max_size)
        return self.maybe([factory() for _ in range(count)], 0.04)

    def id_below(self, limit: int) -> int:
        """Return a skewed id: 1 about a third of the time, occasionally with no matching row."""
        return 1 if self.chance(0.33) else self.random.randint(1, limit + 1)

    def flag(self):
        return self.pick(True, True, False)

    def money(self) -> Decimal:
        return Decimal(
            self.random.choice(["0", "0.30", "0.90", "20", "49.99", "100", "1234.50"])
        )

    def time(self) -> datetime:
        days = self.random.choice(
            [0, 0, -1, 7, 30, 182, 365, self.random.randint(0, 500)]
        )
        jitter = timedelta(
            microseconds=self.random.choice([0, 0, 1, -1, 4_000_000_000])
        )
        return datetime(2025, 6, 15) - timedelta(days=days) + jitter

    def email(self):
        email = f"user{self.random.randint(1, 300 if self.chance(0.7) else USERS)}@example.com"
        return self.pick(email, email, email, email.upper(), f" {email} ", "", None)

    def size(self):
        return self.maybe(self.random.choice(["M"] * 8 + ["38"] * 3 + ["m"]), 0.03)

    def color(self):
        return self.maybe(
            self.random.choice(["Noir"] * 7 + ["noir", "Écru", "écru", ""]), 0.03
        )

    def address(self):
        keys = ("line1", "line2", "city", "postal_code", "country")
        return self.pick(
            *[{key: self.pick(*[key] * 8, "", " ") for key in keys}] * 4, {}, None
        )

    def intent(self):
        return self.maybe(f"pay_{self.id_below(12)}")

    def user(self, id: int) -> dict:
        return {
            "id": id,
            "username": f"name{min(id, USERS - 2)}",
            "email": f"user{id}@example.com",
            "is_admin": id <= 2 or self.pick(False, None),
            "notification_settings": self.pick({"email": False}, {}, None),
            "created_at": self.maybe(self.time()),
        }

    def code(self, id: int, code: str) -> dict:
        return {
            "id": id,
            "code": code,
            "discount_type": ["other", "percentage", "fixed"][
                id % 3 if id > 3 else id % 2 + 1
            ],
            "discount_value": Decimal(
                self.random.choice(["8.50", "15", "33.33", "500"])
            ),
            "active": id <= 3 or self.flag(),
            "max_uses": self.pick(0, 1, 50),
            "usage_count": self.pick(0, 1, None),
            "expires_at": (
                datetime(2025, 6, 15) if id <= 3 else self.maybe(self.time(), 0.4)
            ),
        }

    def json_variant(self):
        stock = self.pick(0, 3, 5, 9, 25, "4", -2, "n/a", 2.5, 2**31, True)
        size = self.pick(*[self.size()] * 8, 38, False, {"eu": 38})
        base = {"size": size, "color": self.color(), "stock": stock}
        labelled = {
            **base,
            "color": "#000",
            "colorLabel": "Noir",
            "extra": {"kept": [1.5, None]},
        }
        return self.pick(*[base] * 9, labelled, "TU", {"Size": "M"}, [base])

    def product(self, table: str, id: int) -> dict:
        variants = [self.json_variant() for _ in range(self.random.randint(1, 6))]
        extra_fields = self.random.choice([{}, {"size": None}])
        french = [{"taille": " M ", "couleur": "Noir", "stock": 2, **extra_fields}]
        if id == 1:
            json_choices = [
                json.dumps([{"size": "M", "color": "Noir", "stock": 40}, *variants])
            ]
        else:
            edge_cases = [
                json.dumps(french),
                '[{"taille": "M"}]',
                self.pick(*MALFORMED_VARIANTS, None),
            ]
            json_choices = [json.dumps(variants)] * 7 + edge_cases
        return {
            "id": id,
            "source_table": table,
            "store_type": (
                self.pick(*["adult"] * 4, "kids", "sneakers", "deleted", " ")
                if table == "products"
                else None
            ),
            "name": self.random.choice(TEXTS),
            "description": self.pick(*TEXTS),
            "price": self.money(),
            "old_price": self.maybe(self.money(), 0.5),
            "category_id": self.maybe(self.id_below(4)),
            "brand_id": self.pick(1, 1, 2, 3, 4, 5, 99),
            "brand": self.pick(
                *BRANDS, "Valdorne", " kessal junior ", "ÉLVARIN", "elvarin", ""
            ),
            "image_url": self.pick(*URLS),
            "images": self.some(lambda: self.pick(*URLS), 10),
            "variants": self.random.choice(json_choices),
            "tags": self.some(lambda: self.pick(*TEXTS, "{x}", "null")),
            "details": self.some(lambda: self.pick(*TEXTS)),
            "featured": self.flag(),
            "active": self.pick(True, True, True, False),
            "is_new": self.pick(True, False, False),
            "sku": self.pick(*TEXTS),
            "store_reference": self.pick(
                "REF-1", "ref-1", "VAL1001", "VAL1011", f"R{id}"
            ),
            "weight": self.pick(0, 250),
            "action_type": self.pick("update", "update", "delete", "hardDelete", None),
            "stock_status": self.pick("in_stock", "archived", "seasonal"),
            "last_stock_update": self.maybe(self.time(), 0.3),
            "created_at": self.maybe(self.time()),
        }

    def variant_row(self, table: str, id: int) -> dict:
        return {
            "id": id,
            "source_table": table,
            "product_id": self.id_below(PRODUCTS),
            "size": self.size(),
            "color": self.color(),
            "stock": self.pick(0, 3, 5),
            "price": self.maybe(self.money(), 0.6),
            "active": self.flag(),
        }

    def order(self, id: int) -> dict:
        shipping = {
            "first_name": "Alex",
            "email": self.email(),
            "address": self.pick("1 rue Basse", "1 rue Basse", "", " ", None),
            "has_address": self.flag(),
            "is_valid": self.flag(),
            "address_type": self.pick("shipping", "home", ""),
            "delivery_type": self.pick("relay", ""),
        }
        payment = {
            "payment_intent_id": self.maybe(self.intent(), 0.6),
            "customer_email": self.email(),
            "customer_address": self.address(),
            "delivery_type": self.pick("express", ""),
        }
        return {
            "id": id,
            "user_id": self.maybe(self.id_below(USERS - 5), 0.4),
            "order_number": self.maybe(f"ORD-{self.random.randint(20, 90)}"),
            "total_amount": self.money(),
            "status": self.pick(
                *ORDER_STATUSES, *["delivered"] * 6, *["pending"] * 3, "Pending"
            ),
            "payment_status": self.pick(*PAYMENT_STATUSES, "lost"),
            "shipping_info": self.pick(*[shipping] * 9, {}),
            "payment_data": self.maybe(payment, 0.2),
            "customer_info": self.maybe(
                {"email": self.email(), "address": self.address()}, 0.3
            ),
            "shipping_method": self.pick("standard", "express", "express", "pickup"),
            "discount_code": self.pick(*CODES, None),
            "discount_amount": self.maybe(self.money(), 0.3),
            "tracking_number": self.pick("T0", None),
            "carrier": self.pick("post", None),
            "refund_id": self.pick("re_0", None),
            "created_at": self.maybe(self.time(), 0.04),
        }

    def line(self, id: int) -> dict:
        sampled_keys = self.random.sample([*KEY_COLUMNS.values()], 2)
        key_columns = self.random.choice([["product_id"]] * 8 + [sampled_keys])
        return {
            "id": id,
            "order_id": self.maybe(self.id_below(ORDERS), 0.02),
            **{
                key: self.maybe(self.id_below(PRODUCTS // 2), 0.03)
                for key in key_columns
            },
            "product_name": self.pick(*TEXTS),
            "quantity": self.random.choice([0, 1, 2, 3, 3, 3]),
            "price": self.money(),
            "variant_info": self.maybe({"size": self.size(), "color": self.color()}),
            "return_status": self.pick(
                None, "none", "", "requested", "requested", "approved"
            ),
            "return_quantity": self.pick(1, 1, 1, 2),
            "admin_comment": self.pick("seen", None),
            "is_refunded": self.flag(),
        }

    def feedback(self, kind: str, id: int) -> dict:
        return {
            "id": id,
            "kind": kind,
            "user_id": self.maybe(self.id_below(USERS)),
            "product_id": self.maybe(self.id_below(PRODUCTS)),
            "corner_product_id": self.maybe(self.id_below(PRODUCTS), 0.4),
            "is_corner_product": self.pick(True, False, False),
            "rating": self.pick(0, 1, 4, 5, 6),
            "review_text": self.pick(*TEXTS),
            "created_at": self.maybe(self.time()),
        }

    def provider_object(self, index: int) -> dict:
        return {
            "object_id": f"obj_{index}",
            "object_type": (
                "product" if index < 25 else "coupon" if index < 35 else "price"
            ),
            "active": self.chance(0.8),
            "product_key": self.pick(
                f"regular_{self.id_below(9)}", f"corner_{self.id_below(9)}"
            ),
            "parent_id": self.maybe(f"obj_{self.random.randrange(25)}"),
            "variant_id": self.maybe(self.random.randint(1, 12), 0.2),
            "unit_amount": self.maybe(int(self.money() * 100)),
            "code": self.pick(*CODES[1:]),
            "created_at": self.time(),
        }

    def delivery(self, seq: int) -> dict:
        def make_item():
            variant = {"size": self.pick("M", 38, ""), "color": self.color()}
            item_id = self.id_below(PRODUCTS)
            item = {
                "id": self.pick(
                    item_id, f"{item_id}-M-Noir", f"0{item_id}", "gift5", -3, "9" * 30
                ),
                "quantity": self.pick(1, 2, "3", 0, 1.5, "x"),
                "variant": self.pick(
                    variant, json.dumps(variant), "{broken", [variant]
                ),
            }
            return self.pick(*[item] * 9, [item])

        amount = self.pick(*[2000, 4999, 10000] * 3, "2000", 20.5, 10**10)
        payload = {
            "id": self.intent(),
            "payment_intent": self.intent(),
            "amount": amount,
            "amount_total": self.maybe(amount),
            "customer_email": self.email(),
            "receipt_email": self.email(),
            "customer_details": self.maybe(
                {"email": self.email(), "name": self.pick(*TEXTS)}
            ),
            "shipping_details": self.maybe({"address": self.address()}),
            "shipping_rate": self.pick(
                {"display_name": "Relais"}, {"display_name": ""}, "x"
            ),
            "metadata": {
                "order_number": self.pick(
                    *[f"ORD-{self.id_below(40)}"] * 5, "", None, 7
                ),
                "user_id": self.pick("3", "12", "null", "", 4),
                "account_email": self.pick(self.email(), "null"),
                "user_name": self.pick("Alex de la Rue", "Sam", "", None),
                "shipping_method": self.pick("express", ""),
                "items": self.pick(
                    *[json.dumps(self.some(make_item, 5))] * 6,
                    "[{",
                    "{}",
                    [make_item()],
                ),
            },
        }
        event = {
            "id": f"evt_{self.random.randint(1, 700)}",
            "type": self.random.choice(
                [*EVENT_KINDS, *list(EVENT_KINDS)[:2] * 2, "charge.updated"]
            ),
            "created": self.pick(
                *[1_750_000_000 + self.random.randint(0, 40_000)] * 9, "soon"
            ),
            "data": self.maybe({"object": payload}, 0.02),
        }
        body = (
            self.random.choice(MALFORMED_BODIES)
            if self.chance(0.06)
            else json.dumps(event)
        )
        return {"seq": seq, "received_at": self.arrival(seq / 10**9), "body": body}

    def arrival(self, progress: float) -> datetime:
        """Return an arrival timestamp based on feed progress, with up to an hour of jitter."""
        hours = int(progress * 200) + self.random.randint(-1, 1)
        return datetime(2025, 6, 10) + timedelta(hours=hours)

    def request(self, seq: int, order_items: list[dict]) -> dict:
        kinds = """cart cart order order order deduct cancel view_order status refund return return
            decide decide delete favorite unfavorite patch set_stock variant_add variant_replace
            variant_change variant_remove create review view_product signup close_account search
            search""".split()
        kind = self.random.choice(kinds)
        order_id = self.id_below(ORDERS)
        item_ids = [item["id"] for item in order_items if item["order_id"] == order_id][
            :12
        ] or [1]

        def make_entry():
            fields = {
                "product_id": self.maybe(self.id_below(PRODUCTS // 3), 0.02),
                "source_table": self.pick(
                    *PRODUCT_TABLES, "products", "products", "other"
                ),
                "order_item_id": self.maybe(self.random.choice(item_ids), 0.02),
                "pos": self.maybe(self.random.choice([0, 0, 0, 1, 1, 2, 4, -1]), 0.02),
                "size": self.size(),
                "color": self.color(),
                "quantity": self.maybe(self.random.choice(QUANTITIES), 0.02),
                "approved": self.maybe(self.chance(0.7), 0.02),
                "note": self.pick("too small", "torn", ""),
            }
            return self.maybe(fields, 0.01)

        needs_auth = kind in ("cancel", "status", "refund", "return", "decide")
        image_urls = self.some(lambda: self.random.choice(URLS)) or []
        return {
            "seq": seq,
            "received_at": self.arrival(seq / 10**11),
            "kind": kind,
            "user_id": (
                2
                if needs_auth and self.chance(0.6)
                else self.maybe(self.id_below(USERS))
            ),
            "order_id": self.maybe(order_id, 0.03),
            "source_table": self.pick(
                *PRODUCT_TABLES, *PRODUCT_TABLES[:2] * 2, "other"
            ),
            "product_id": self.maybe(self.id_below(PRODUCTS), 0.03),
            "entries": self.some(make_entry),
            "args": {
                "shipping_method": self.pick(
                    "pickup", "express", "standard", "Express"
                ),
                "discount_code": self.pick(*CODES, "unknown"),
                "status": self.pick(
                    *ORDER_STATUSES, "delivered", "pending", "shipped", "lost"
                ),
                "tracking_number": self.pick("T1", "T2", "", None),
                "carrier": self.pick("van", "", None),
                "refund_id": self.pick("re_1", "re_2", ""),
                "note": self.pick("fine", "late", " ", ""),
                "size": self.size(),
                "color": self.color(),
                "email": self.pick(
                    *[f"user{self.random.randint(10, 30)}@example.com"] * 9,
                    "a@b@c",
                    "a @b",
                ),
                "username": self.pick(*[f"name{self.random.randint(10, 30)}"] * 9, ""),
                "quantity": self.pick(0, 3, 8, 20, -1),
                "rating": self.pick(1, 3, 5, 5, 6),
            },
            "product": {
                "name": self.pick(*TEXTS),
                "description": self.maybe(self.pick(*TEXTS), 0.5),
                "store_reference": self.pick(
                    "REF-1", " NEW-1 ", "NEW-1", "new-1", " ", f"N{seq}"
                ),
                "images": self.pick(
                    json.dumps([*image_urls, 7, None]), " , ".join(image_urls)
                ),
                "price": self.pick(*[self.money()] * 9, Decimal(-1)),
                "old_price": self.maybe(self.money(), 0.7),
                "active": self.maybe(self.flag(), 0.5),
                "featured": self.maybe(self.flag(), 0.5),
            },
            "criteria": self.maybe(self.criteria(), 0.03),
        }

    def criteria(self) -> dict:
        filters = {
            "store_type": self.pick("adult", "kids", "cpcompany", ""),
            "brand": self.pick("Valdorne", ""),
            "category_id": self.id_below(4),
            "brand_id": self.id_below(3),
            "min_price": self.money(),
            "max_price": self.money(),
            "featured": self.flag(),
        }
        return {
            **{name: self.maybe(value, 0.8) for name, value in filters.items()},
            "term": self.maybe(self.pick(*SEARCH_TERMS, ""), 0.3),
            "sort_by": self.pick("price", "name", "rating"),
            "direction": self.pick("asc", "desc", "DESC"),
            "page": self.pick(1, 1, 1, 2, 0, 2**31 - 1),
            "page_size": self.pick(2, 5, 0, 100, 2**31 - 1),
        }
