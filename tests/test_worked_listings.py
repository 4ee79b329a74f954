"""Test listing, lookup and audit jobs on a sample shop against hand-computed expected results."""

import json
from concurrent.futures import ThreadPoolExecutor
from datetime import date, datetime
from decimal import Decimal

import pytest

from haberdash.vocabulary import CORNER, MAIN, SNEAKERS
from tests.support.tables import table, values

ANN, BO = "ann@example.com", "bo@example.com"
LOGO_BASE_URL = "https://cdn.example.com/brands/"


def may_date(day: int) -> datetime:
    return datetime(2025, 5, day)


def variants(*rows: tuple) -> str:
    return json.dumps(table("color size stock", *rows))


def zip_tables(*tables: list[dict]) -> list[dict]:
    rows = zip(*tables, strict=True)
    return [
        {name: value for part in parts for name, value in part.items()}
        for parts in rows
    ]


PRODUCTS = zip_tables(
    table(
        "source_table id name price old_price store_type active is_new featured",
        (MAIN, 1, "Cap", Decimal(10), Decimal(15), "adult", True, True, None),
        (MAIN, 2, "Cap", Decimal(5), None, "kids", True, None, True),
        (MAIN, 3, "Veste", Decimal(0), None, None, False, True, None),
        (CORNER, 1, "Bag", Decimal(30), Decimal(40), None, True, None, None),
        (CORNER, 2, "Belt", Decimal(20), Decimal(20), None, True, None, None),
        (SNEAKERS, 2, "Runner", Decimal(50), None, None, False, None, None),
    ),
    table(
        "brand brand_id category_id stock_status action_type store_reference weight tags",
        ("Alder", 2, 1, "in_stock", None, None, 0, ["wool", None, "warm"]),
        ("alder", None, 2, None, "delete", None, None, []),
        (None, 1, 3, "in_stock", None, None, None, None),
        ("Alder", 2, 3, None, None, "VESTE-1", 250, None),
        (None, None, None, None, None, None, None, None),
        (None, None, None, "archived", None, None, None, None),
    ),
    table(
        "created_at variants",
        (datetime(2025, 3, 14), variants(("Noir", "M", 3), ("Noir", "L", 0))),
        (datetime(2020, 1, 1), variants(("NOIR", "S", 2), ("Bleu", "M", 0))),
        (datetime(2025, 3, 15), None),
        (None, "[]"),
        (None, variants(("Noir", "M", 0))),
        (None, "null"),
    ),
)

TABLES = {
    "shop_products": PRODUCTS,
    "brands": table(
        "id name logo_url",
        (1, "Alder", None),
        (2, "Côte Sud", f"{LOGO_BASE_URL}CÔTESUD/côtesud_b.png"),
        (3, "D'Ambrecy", "old.png"),
    ),
    "categories": table("id name", (1, "Hats"), (2, "Hats"), (3, "Tops")),
    "shop_users": table(
        "id username email is_admin created_at",
        (1, "ann", ANN, False, may_date(2)),
        (2, "bo", BO, True, datetime(2024, 6, 15)),
        (3, "cy", "cy@example.com", None, datetime(2024, 6, 14, 23, 59)),
    ),
    "product_variants": table(
        "id source_table product_id size color stock active",
        (1, MAIN, 1, "M", "Noir", 2, True),
        (2, MAIN, 1, "L", None, 1, True),
        (3, MAIN, 1, "L", "Noir", 0, False),
        (4, MAIN, 2, "S", "NOIR", 1, True),
        (5, MAIN, 2, "S", "NOIR", 1, None),
        (1, CORNER, 2, "M", "Noir", 0, True),
    ),
    "shop_orders": table(
        "id user_id order_number total_amount status created_at shipping_info payment_data",
        (1, 1, "A", Decimal(20), "pending", may_date(3), {"email": ANN}, None),
        (
            2,
            1,
            "B",
            Decimal(5),
            "cancelled",
            may_date(3),
            {"email": ANN.capitalize()},
            None,
        ),
        (
            3,
            None,
            "C",
            Decimal(30),
            "shipped",
            datetime(2025, 6, 1),
            None,
            {"customer_email": BO},
        ),
        (4, None, "D", Decimal(1), None, None, {"email": ""}, {"customer_email": BO}),
        (5, 9, "E", Decimal(2), "pending", may_date(20), None, None),
        (
            6,
            2,
            "F",
            Decimal(3),
            "delivered",
            datetime(2024, 6, 14),
            {"email": BO},
            None,
        ),
    ),
    "order_items": table(
        "id order_id product_id corner_product_id quantity price",
        (4, 1, None, None, 1, Decimal(1)),
        (1, 1, 1, None, 2, Decimal(10)),
        (2, 2, 2, 1, 1, Decimal(5)),
        (3, 3, None, 1, 1, Decimal(30)),
        (5, 99, 3, None, 7, Decimal(1)),
    ),
    "product_feedback": table(
        "id kind user_id product_id corner_product_id is_corner_product created_at",
        (1, "review", 1, 1, None, None, may_date(1)),
        (2, "review", 1, 3, None, None, None),
        (3, "review", None, 1, None, None, may_date(1)),
        (4, "review", 2, 9, None, None, may_date(1)),
        (1, "favorite", 1, 2, 1, True, may_date(1)),
        (2, "favorite", 1, 1, None, False, may_date(2)),
        (3, "favorite", 2, 1, None, None, may_date(1)),
        (4, "favorite", 2, None, 3, True, may_date(1)),
    ),
    "shop_requests": table(
        "seq kind user_id product_id order_id",
        (1, "view_product", 1, 1, None),
        (2, "view_product", 1, 2, None),
        (3, "view_product", 2, 3, None),
        (4, "view_product", None, 1, None),
        (5, "view_order", 1, None, 1),
        (6, "view_order", 3, None, 1),
        (7, "view_order", 2, None, 4),
        (8, "view_order", None, None, 4),
        (9, "view_order", 2, None, 99),
    ),
    "provider_objects": table(
        "object_id object_type active product_key created_at",
        ("p1", "product", True, "regular_1", may_date(1)),
        ("p1", "product", True, "regular_1", may_date(1)),
        ("p2", "product", False, "corner_2", may_date(1)),
        ("r1", "price", True, None, may_date(1)),
        ("r2", "price", False, None, may_date(1)),
        ("c1", "coupon", True, None, may_date(1)),
    ),
}

# Maps each job to the columns to compare, followed by all expected rows in output order.
EXPECTED_RESULTS = {
    "user_reviews": ["review_id position product_name", (1, 2, "Cap"), (2, 1, "Veste")],
    "favorites_feed": [
        "favorite_id position source_table name",
        (1, 2, CORNER, "Bag"),
        (2, 1, MAIN, "Cap"),
    ],
    "new_flag_expiry": ["source_table id", (MAIN, 1)],
    "brand_summary": [
        "position name total active new_count featured adult kids other",
        (1, "Alder", 2, 1, 2, 0, 1, 0, 1),
        (2, "Côte Sud", 1, 1, 1, 0, 1, 0, 0),
        (3, "D'Ambrecy", 0, 0, 0, 0, 0, 0, 0),
        (4, "alder", 1, 1, 0, 1, 0, 1, 0),
    ],
    "brand_logo_migration": [
        "id logo_url overridden changed",
        (1, f"{LOGO_BASE_URL}ALDER/alder_b.png", False, True),
        (2, f"{LOGO_BASE_URL}CÔTESUD/côtesud_b.png", False, False),
        (3, f"{LOGO_BASE_URL}DAMBRECY/dambrecy_b.png", True, True),
    ],
    "unused_brand_removal": [
        "id named_by linked_by deleted",
        (1, 2, 1, False),
        (2, 0, 2, False),
        (3, 0, 0, True),
    ],
    "store_catalog_pages": ["position page name", (1, 1, "Belt"), (2, 1, "Bag")],
    "product_finder": ["source_table id position", (CORNER, 1, 1), (MAIN, 3, 1)],
    "variant_filter": [
        "source_table id same_variant",
        (MAIN, 1, True),
        (MAIN, 2, False),
    ],
    "catalog_validation": ["source_table id problem", (CORNER, 2, "bad_old_price")],
    "product_lookup": [
        "seq source_table store_type is_favorite",
        (1, MAIN, "adult", True),
        (2, SNEAKERS, "sneakers", True),
        (3, None, None, False),
        (4, MAIN, "adult", False),
    ],
    "product_sheet_export": [
        "source_table id brand_name tags active stock_summary",
        (CORNER, 1, "Côte Sud", "Aucun tag", "OUI", "Stock épuisé"),
        (CORNER, 2, "-", "Aucun tag", "OUI", "Stock épuisé"),
        (MAIN, 1, "Côte Sud", "wool, warm", "OUI", "Noir(M):3"),
        (MAIN, 2, "-", "", "OUI", "NOIR(S):2"),
        (MAIN, 3, "Alder", "Aucun tag", "NON", "Aucun"),
        (SNEAKERS, 2, "-", "Aucun tag", "NON", "Stock épuisé"),
    ],
    "store_stats": [
        "report store_type total new_count",
        ("collections", "adult", 1, 1),
        ("collections", "cpcompany", 0, 0),
        ("collections", "kids", 0, 0),
        ("collections", "sneakers", 0, 0),
        ("stores", "adult", 1, 1),
        ("stores", "kids", 0, None),
        ("stores", "sneakers", 0, None),
    ],
    "catalog_health": [
        "level source_table store_type total active in_stock",
        ("all", None, None, 6, 4, 2),
        ("store_type", CORNER, None, 2, 2, 0),
        ("store_type", MAIN, None, 1, 0, 1),
        ("store_type", MAIN, "adult", 1, 1, 1),
        ("store_type", MAIN, "kids", 1, 1, 0),
        ("store_type", SNEAKERS, None, 1, 0, 0),
        ("table", CORNER, None, 2, 2, 0),
        ("table", MAIN, None, 3, 2, 2),
        ("table", SNEAKERS, None, 1, 0, 0),
    ],
    "variant_drift_audit": [
        "source_table product_id size color problem json_rows flat_rows json_stock flat_stock",
        (MAIN, 1, "L", None, "flat_only", 0, 1, 0, 1),
        (MAIN, 1, "L", "Noir", "json_only", 1, 0, 0, 0),
        (MAIN, 1, "M", "Noir", "stock_differs", 1, 1, 3, 2),
        (MAIN, 2, "M", "Bleu", "json_only", 1, 0, 0, 0),
        (MAIN, 2, "S", "NOIR", "repeated", 1, 2, 2, 2),
    ],
    "variant_stats": [
        "source_table product_count with_variants variant_rows per_product",
        (CORNER, 2, 1, 1, 1),
        (MAIN, 3, 2, 5, Decimal("2.50")),
        (SNEAKERS, 1, 0, 0, None),
    ],
    "variant_facets": [
        "source_table product_id colors sizes",
        (CORNER, 2, ["Noir"], ["M"]),
        (MAIN, 1, ["Noir", None], ["L", "M"]),
        (MAIN, 2, ["NOIR"], ["S"]),
    ],
    "variant_listing": [
        "source_table product_id position variant_id",
        (CORNER, 2, 1, 1),
        (MAIN, 1, 1, 2),
        (MAIN, 1, 2, 1),
        (MAIN, 2, 1, 4),
    ],
    "order_lookup": [
        "seq outcome order_number line_count",
        (5, "found", "A", 2),
        (6, "forbidden", None, None),
        (7, "found", "D", 0),
        (8, "forbidden", None, None),
        (9, "not_found", None, None),
    ],
    "order_line_details": [
        "line_id order_number product_table real_product_id",
        (1, "A", MAIN, 1),
        (2, "B", MAIN, 2),
        (3, "C", CORNER, 1),
        (4, "A", None, None),
    ],
    "order_history_export": ["position order_id", *enumerate([4, 3, 5, 1, 2, 6], 1)],
    "order_identity_audit": [
        "order_id identity email account_id",
        (1, "linked_match", ANN, 1),
        (2, "linked_other", "Ann@example.com", 1),
        (3, "linkable_guest", BO, 2),
        (4, "unmatched_guest", "", None),
        (5, "linked_other", None, 9),
        (6, "linked_match", BO, 2),
    ],
    "provider_product_metadata": [
        "db_product_id brand category collection weight store_type has_discount",
        ("corner_1", "Côte Sud", "Tops", "Promotions", "250", "", "true"),
        ("corner_2", "", "", "The Corner", "", "", "false"),
        ("regular_1", "Alder", "Hats", "Nouveautés", "", "adult", "false"),
        ("regular_2", "alder", "Hats", "Produits Vedettes", "", "kids", "false"),
    ],
    "provider_clean_resync": [
        "phase target action batch_no",
        (1, "p1", "archive_product", None),
        (2, "r1", "deactivate_price", None),
        (3, "corner_1", "create_product", 1),
        (3, "corner_2", "update_product", 1),
        (3, "regular_1", "update_product", 1),
        (3, "regular_2", "create_product", 1),
    ],
    "recent_orders": [
        "position order_id customer",
        (1, 4, None),
        (2, 3, None),
        (3, 5, None),
        (4, 1, "ann"),
        (5, 2, "ann"),
    ],
    "top_products_by_category": [
        "position category_name product_name total_sold revenue",
        (1, "Hats", "Cap", 2, 25),
        (2, "Tops", "Veste", 1, 7),
    ],
    "customer_activity": [
        "month new_users active_users",
        (date(2024, 6, 1), 1, 0),
        (date(2025, 5, 1), 1, 2),
    ],
}


@pytest.fixture(scope="module")
def results(run, make_shop) -> dict:
    data_dir = make_shop(**TABLES)
    with ThreadPoolExecutor(8) as pool:
        return {job: pool.submit(run, job, data_dir) for job in EXPECTED_RESULTS}


@pytest.mark.parametrize("job", EXPECTED_RESULTS)
def test_job_output_matches_expected_rows(results, job):
    columns, *expected_rows = EXPECTED_RESULTS[job]
    assert values(results[job].result().rows, *columns.split()) == expected_rows


def test_order_history_export_nests_items_sorted_by_id(results):
    items_by_order = {
        row["order_id"]: [(item["id"], item["product_table"]) for item in row["items"]]
        for row in results["order_history_export"].result().rows
    }
    expected_items = {1: [(1, MAIN), (4, None)], 2: [(2, MAIN)], 3: [(3, CORNER)]}
    assert items_by_order == expected_items | {4: [], 5: [], 6: []}


def test_variant_stats_sorts_top_products_by_variant_count_desc(results):
    top_products_by_table = {
        row["source_table"]: [
            (item["id"], item["nb_variants"]) for item in row["top_products"]
        ]
        for row in results["variant_stats"].result().rows
    }
    assert top_products_by_table == {
        MAIN: [(1, 3), (2, 2)],
        CORNER: [(2, 1)],
        SNEAKERS: [],
    }
