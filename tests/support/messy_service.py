"""Extend the fuzz dataset with synthetic addresses, home page content and service requests."""

from tests.support.messy import (
    BRANDS,
    LINES,
    ORDERS,
    PRODUCTS,
    USERS,
    FuzzShopGenerator,
)
from tests.support.one_by_one import read_events

REQUEST_KINDS = """
    profile profile profile role role settings toggle toggle find_session find_session
    address_add address_change address_change address_delete review_edit review_edit review_delete
    brand_create brand_update brand_update brand_delete category_create category_update
    category_delete collection_create collection_update collection_update collection_toggle
    collection_toggle collection_delete archive_create archive_update archive_update archive_delete
    variant_create variant_update variant_stock variant_delete cancel status return decide refund
""".split()
TIME_OFFSET_RANGE = range(10**11)
NOTIFICATION_FLAGS = ("email", "push", "marketing", "security")
ADDRESS_FIELDS = ("street", "city", "postal_code", "country")
TILE_FIELDS = ("name", "description", "image_url", "link_url", "badge")


class FuzzShopGeneratorWithServices(FuzzShopGenerator):
    def tables(self) -> dict[str, list[dict]]:
        tables = super().tables()
        # All three feeds interleave in one seq range, and some requests share a seq with an event.
        deliveries = [
            row | {"seq": row["seq"] * 100} for row in tables["payment_events"]
        ]
        seqs = sorted(
            {
                *(row["seq"] for row in deliveries),
                *self.random.sample(TIME_OFFSET_RANGE, 900),
            }
        )
        session_ids = [event["object_id"] for event in read_events(deliveries)]
        return tables | {
            "payment_events": deliveries,
            "addresses": [
                dict.fromkeys(ADDRESS_FIELDS, "x")
                | {
                    "id": id,
                    "user_id": self.caller(),
                    "created_at": self.maybe(self.time()),
                }
                for id in range(1, 30)
            ],
            "collections": [
                dict.fromkeys(TILE_FIELDS, "x")
                | {
                    "id": id,
                    "brand_id": self.pick(9, 11),
                    "sort_order": self.pick(-1, 0, 1),
                }
                | {"is_active": self.flag(), "created_at": self.maybe(self.time())}
                for id in range(1, 30)
            ],
            "archives": [
                {"id": id, "title": "x", "category": "store"}
                | {"date": self.time(), "active": self.flag()}
                for id in range(1, 30)
            ],
            "service_requests": [
                self.service_request(seq, session_ids) for seq in reversed(seqs)
            ],
        }

    def caller(self):
        return self.maybe(self.id_below(USERS))

    def texts(self, *field_names: str) -> dict:
        return {name: self.pick(*"abcdefghijkl", " ", "") for name in field_names}

    def service_request(self, seq: int, session_ids: list[str]) -> dict:
        entities = ("address", "review", "category", "collection", "archive", "variant")
        structs = {
            "profile": self.texts("username", "first_name", "last_name")
            | {
                "email": self.pick(f"user{self.id_below(30)}@example.com", self.email())
            },
            "settings": {flag: self.flag() for flag in NOTIFICATION_FLAGS},
            "address": self.texts(*ADDRESS_FIELDS),
            "review": self.texts("text") | {"rating": self.pick(*range(7))},
            "label": self.texts("description")
            | {"name": self.pick(*BRANDS, *"abcdefghijkl", "")},
            "collection": self.texts(*TILE_FIELDS)
            | {"sort_order": self.pick(0, 2), "is_active": self.flag()},
            "archive": self.texts("title", "description")
            | {"category": self.pick("store", "event", "Store"), "active": self.flag()}
            | {"date": self.maybe(self.time())},
            "variant": {
                "size": self.size(),
                "color": self.color(),
                "active": self.flag(),
            }
            | {"stock": self.pick(-1, 0, 3, 8), "price": self.pick(-1, 0, 20, None)},
            "args": {"status": self.pick("pending", "delivered")},
        }
        return {
            "seq": seq,
            "received_at": self.time(),
            "kind": self.random.choice(REQUEST_KINDS),
            "user_id": self.caller(),
            "target_user_id": self.caller(),
            "order_id": self.pick(self.id_below(ORDERS), 10**9 + self.id_below(150)),
            "entries": [
                {"order_item_id": self.id_below(LINES), "quantity": 1, "approved": True}
            ],
            "product_id": self.maybe(self.id_below(PRODUCTS)),
            "brand_id": self.maybe(self.random.randint(1, 16)),
            "session_id": self.pick("", *session_ids),
            "is_admin": self.flag(),
            "setting": self.pick(*NOTIFICATION_FLAGS, "Email"),
            "fields": self.some(
                lambda: self.pick(*TILE_FIELDS, "sort_order", *["is_active"] * 3, "id")
            ),
            "image_paths": self.some(lambda: self.pick("a.jpg", "b.jpg")),
            **{
                f"{name}_id": self.maybe(self.random.randint(1, 48))
                for name in entities
            },
            **{name: self.maybe(value, 0.04) for name, value in structs.items()},
        }
