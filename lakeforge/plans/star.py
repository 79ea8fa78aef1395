"""Gold star schema: four dimensions and two facts, from silver tables."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeforge.operators.enrich import stamp

DIM_PRODUCTS_COLUMNS = ["product_id", "product_name", "brand_id", "brand_name", "category_id",
                        "category_name", "model_year", "list_price"]
DIM_CUSTOMERS_COLUMNS = ["customer_id", "full_name", "city", "state", "zip_code", "phone",
                         "email_domain"]
DIM_STORES_COLUMNS = ["store_id", "store_name", "city", "state", "street", "zip_code", "phone",
                      "email"]
DIM_STAFFS_COLUMNS = ["staff_id", "full_name", "manager_id", "store_id", "email"]
FACT_SALES_COLUMNS = ["order_id", "product_id", "store_id", "customer_id", "staff_id", "quantity",
                      "gross_amount", "discount", "net_amount", "order_date", "required_date",
                      "shipped_date", "status"]


def dim_products(products: DataFrame, brands: DataFrame, categories: DataFrame) -> DataFrame:
    """Each silver product with its brand and category names.

    Left joins on keys that are unique in silver brands and categories, so
    no product is dropped or repeated; unknown or NULL ids get NULL names.
    """
    return (products
            .join(brands.select("brand_id", "brand_name"), "brand_id", "left")
            .join(categories.select("category_id", "category_name"), "category_id", "left")
            .select(*DIM_PRODUCTS_COLUMNS))


def dim_customers(customers: DataFrame) -> DataFrame:
    """Customer projection; the raw email and the street stay out of gold."""
    return customers.select(*DIM_CUSTOMERS_COLUMNS)


def dim_stores(stores: DataFrame) -> DataFrame:
    return stores.select(*DIM_STORES_COLUMNS)


def dim_staffs(staffs: DataFrame) -> DataFrame:
    """Staff projection; inactive staff stay, phone and active are left out."""
    return staffs.select(*DIM_STAFFS_COLUMNS)


def fact_sales(order_items: DataFrame, orders: DataFrame, products: DataFrame,
               line_columns: Sequence[str] = (), products_repeat: bool = False) -> DataFrame:
    """One row per silver order line of a known order and a known product.

    Amounts use the line's own unit price, in exact decimals:
    ``gross_amount = list_price * quantity`` and
    ``net_amount = gross_amount * (1 - discount)``; a NULL input gives NULL.
    ``products`` is only asked whether an id exists.  With ``products_repeat``
    its ids may repeat, so that raw products serve: Spark can then split the
    lines of a best seller, which it can't do once a dedup has dealt the
    products.  Stored silver products have each id once; the join with them
    leaves order lines bucketed like their orders where they are.
    ``line_columns`` are further columns of the order lines to carry along.
    """
    order_cols = orders.select("order_id", "store_id", "customer_id", "staff_id", "order_date",
                               "required_date", "shipped_date",
                               F.col("order_status").alias("status"))
    gross = F.col("list_price") * F.col("quantity")
    return (order_items
            .join(order_cols, "order_id")
            .join(products.select("product_id"), "product_id",
                  "left_semi" if products_repeat else "inner")
            .select("order_id", "product_id", "store_id", "customer_id", "staff_id", "quantity",
                    gross.alias("gross_amount"), "discount",
                    (gross * (F.lit(1) - F.col("discount"))).alias("net_amount"),
                    "order_date", "required_date", "shipped_date", "status", *line_columns))


def fact_inventory(stocks: DataFrame, as_of: datetime | None = None) -> DataFrame:
    """Current stock per store and product, stamped with the refresh instant;
    zero, negative and NULL quantities stay."""
    return stamp(stocks.select("store_id", "product_id", "quantity"), "last_updated", as_of)
