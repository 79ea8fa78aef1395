"""Building blocks of the reference SQL (DuckDB dialect) used to state what
the cleaning jobs return."""

from __future__ import annotations

from lakeforge.functions.dates import ISO_DAY_PATTERN, ORDER_DAY_PATTERN


def latest_sql(source: str, keys: list[str], columns: list[str],
               version: str = "ingested_at") -> str:
    """Rows of ``source`` that are the latest version of their key."""
    rest = [c for c in columns if c not in keys]
    order = [version] + [c for c in rest if c != version] if version in rest else rest
    order_sql = ", ".join(f'"{c}" DESC NULLS LAST' for c in order)
    part = ", ".join(f'"{k}"' for k in keys)
    cols = ", ".join(f'"{c}"' for c in columns)
    return (f"SELECT {cols} FROM ({source}) src QUALIFY row_number() OVER "
            f"(PARTITION BY {part} ORDER BY {order_sql}) = 1")


def order_day_sql(expr: str) -> str:
    """DATE from YYYY-MM-DD text with an optional time, else NULL."""
    return (f"CASE WHEN regexp_full_match({expr}, '{ORDER_DAY_PATTERN[1:-1]}') "
            f"THEN try_strptime(substr({expr}, 1, 10), '%Y-%m-%d')::DATE END")


def iso_day_sql(expr: str) -> str:
    return (f"CASE WHEN regexp_full_match({expr}, '{ISO_DAY_PATTERN[1:-1]}') "
            f"THEN try_strptime({expr}, '%Y-%m-%d')::DATE END")


CUSTOMER_COLUMNS = ["customer_id", "first_name", "last_name", "email", "phone", "street", "city",
                    "state", "zip_code", "ingested_at"]
CLEAN_CUSTOMER_COLUMNS = ["customer_id", "email", "phone", "street", "city", "state", "zip_code",
                          "ingested_at", "email_domain", "full_name"]
ORDER_COLUMNS = ["order_id", "customer_id", "order_status", "order_date", "required_date",
                 "shipped_date", "store_id", "staff_id", "ingested_at"]
ITEM_COLUMNS = ["order_id", "item_id", "product_id", "quantity", "list_price", "discount",
                "ingested_at"]
PRODUCT_COLUMNS = ["product_id", "product_name", "brand_id", "category_id", "model_year",
                   "list_price", "ingested_at"]
STAFF_COLUMNS = ["staff_id", "email", "phone", "active", "store_id", "manager_id", "ingested_at",
                 "full_name"]
STORE_COLUMNS = ["store_id", "store_name", "phone", "email", "street", "city", "state",
                 "zip_code", "ingested_at"]

SILVER_CUSTOMERS_SQL = latest_sql(
    "SELECT customer_id, email, phone, street, city, state, zip_code, ingested_at, "
    "CASE WHEN strpos(email, '@') > 0 THEN split_part(email, '@', 2) END AS email_domain, "
    "concat_ws(' ', first_name, last_name) AS full_name FROM customers",
    ["customer_id"], CLEAN_CUSTOMER_COLUMNS)
SILVER_ORDERS_SQL = latest_sql(
    "SELECT order_id, customer_id, order_status, " + order_day_sql("order_date") +
    " AS order_date, required_date, shipped_date, store_id, staff_id, ingested_at FROM store_orders",
    ["order_id"], ORDER_COLUMNS)
SILVER_ITEMS_SQL = latest_sql("SELECT * FROM order_items", ["order_id", "product_id"], ITEM_COLUMNS)
SILVER_PRODUCTS_SQL = latest_sql(
    "SELECT product_id, product_name, brand_id, category_id, model_year, "
    "coalesce(list_price, 0.00::DECIMAL(12,2)) AS list_price, ingested_at FROM products",
    ["product_id"], PRODUCT_COLUMNS)
SILVER_BRANDS_SQL = latest_sql("SELECT * FROM brands", ["brand_id"],
                               ["brand_id", "brand_name", "ingested_at"])
SILVER_CATEGORIES_SQL = latest_sql("SELECT * FROM categories", ["category_id"],
                                   ["category_id", "category_name", "ingested_at"])
SILVER_STAFFS_SQL = latest_sql(
    'SELECT staff_id, "Email" AS email, "Phone" AS phone, active, store_id, manager_id, '
    'ingested_at, concat_ws(\' \', "First_Name", "Last_Name") AS full_name FROM staffs',
    ["staff_id"], STAFF_COLUMNS)
SILVER_STORES_SQL = latest_sql("SELECT * FROM stores", ["store_id"], STORE_COLUMNS)
SILVER_STOCKS_SQL = latest_sql("SELECT * FROM stocks", ["store_id", "product_id"],
                               ["store_id", "product_id", "quantity", "ingested_at"])

FACT_SALES_SQL = f"""
SELECT i.order_id, i.product_id, o.store_id, o.customer_id, o.staff_id, i.quantity,
       i.list_price * i.quantity AS gross_amount, i.discount,
       i.list_price * i.quantity * (1 - i.discount) AS net_amount,
       o.order_date, o.required_date, o.shipped_date, o.order_status AS status
FROM ({SILVER_ITEMS_SQL}) i
JOIN ({SILVER_ORDERS_SQL}) o ON i.order_id = o.order_id
WHERE i.product_id IN (SELECT product_id FROM ({SILVER_PRODUCTS_SQL}) p)
"""

DIM_PRODUCTS_SQL = f"""
SELECT p.product_id, p.product_name, p.brand_id, b.brand_name, p.category_id, c.category_name,
       p.model_year, p.list_price
FROM ({SILVER_PRODUCTS_SQL}) p
LEFT JOIN ({SILVER_BRANDS_SQL}) b ON p.brand_id = b.brand_id
LEFT JOIN ({SILVER_CATEGORIES_SQL}) c ON p.category_id = c.category_id
"""
