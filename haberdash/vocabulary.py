"""Shared table names, key columns and allowed values for the shop's tables."""

from datetime import UTC, datetime

# The four product tables. Each has its own id sequence, so a product's key is (source_table, id).
MAIN = "products"
CORNER = "corner_products"
SNEAKERS = "sneakers_products"
KIDS = "minots_products"
PRODUCT_TABLES = (MAIN, CORNER, SNEAKERS, KIDS)

# The two API request tables. Their seq values come from one shared sequence.
SHOP_FEED = "shop_requests"
SERVICE_FEED = "service_requests"

# Key columns for a product in the catalog, a product in other tables, and a JSON variant.
CATALOG_KEY = ["source_table", "id"]
PRODUCT_KEY = ["source_table", "product_id"]
VARIANT_KEY = ["source_table", "product_id", "pos"]

# The order-line foreign key column for each product table, in lookup order.
KEY_COLUMNS = {
    MAIN: "product_id",
    CORNER: "corner_product_id",
    SNEAKERS: "sneakers_product_id",
    KIDS: "minots_product_id",
}

# The store type under which each table's products are shown.
STORE_TYPES = {MAIN: "adult", KIDS: "kids", SNEAKERS: "sneakers", CORNER: "cpcompany"}

# Table lookup order for stock updates and payments when a product id has no source table.
STOCK_PRECEDENCE = (CORNER, SNEAKERS, KIDS, MAIN)

ORDER_STATUSES = (
    "pending",
    "processing",
    "completed",
    "shipped",
    "delivered",
    "cancelled",
)
PAYMENT_STATUSES = ("pending", "authorized", "paid", "completed", "failed", "refunded")

DEFAULT_NOTIFICATIONS = {
    "email": True,
    "push": False,
    "marketing": False,
    "security": True,
}

IMAGE_HOST = "cdn.example.com"

# Default as-of timestamp. Jobs never read the system clock, so reruns are deterministic.
DEFAULT_AS_OF = datetime(2025, 6, 15, tzinfo=UTC)
