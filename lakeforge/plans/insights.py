"""Reports on customers, stock, prices and returns that look across time.

Sales are reduced per store and product, or per customer, before they meet
another table, so no join receives the raw lines of a best seller.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakeforge.functions.dates import parse_order_day, utc_date
from lakeforge.operators.columns import lowercase_columns
from lakeforge.operators.dedup import latest_by_key
from lakeforge.operators.enrich import add_email_domain, replace_with_full_name
from lakeforge.plans.star import DIM_CUSTOMERS_COLUMNS

MONEY = "decimal(38,4)"


def _money(total: F.Column) -> F.Column:
    return F.coalesce(total, F.lit(0)).cast(MONEY)


def store_sell_through(fact: DataFrame, inventory: DataFrame, dim_products: DataFrame,
                       as_of: date = date(2025, 1, 1), days: int = 90) -> DataFrame:
    """Units sold in the ``days`` days before ``as_of`` against stock on hand,
    per store and category.

    ``sell_through`` is the sold share of sold and stocked units; NULL without
    either.  NULL and negative stock counts as none.
    """
    nothing = F.lit(0).cast("bigint")
    recent = F.col("order_date").between(F.lit(as_of - timedelta(days)), F.lit(as_of - timedelta(1)))
    sold = (fact.where(recent).groupBy("store_id", "product_id")
            .agg(F.sum("quantity").alias("sold"), nothing.alias("on_hand")))
    stocked = inventory.select("store_id", "product_id", nothing.alias("sold"),
                               F.greatest(F.coalesce("quantity", F.lit(0)), F.lit(0))
                               .cast("bigint").alias("on_hand"))
    categories = dim_products.select("product_id", "category_id", "category_name")
    units = F.col("units_sold") + F.col("units_on_hand")
    return (sold.unionByName(stocked).join(categories, "product_id", "left")
            .groupBy("store_id", "category_id", "category_name")
            .agg(F.coalesce(F.sum("sold"), F.lit(0)).alias("units_sold"),
                 F.sum("on_hand").alias("units_on_hand"))
            .withColumn("sell_through", F.when(units != 0, F.col("units_sold") / units)))


def sales_year_over_year(fact: DataFrame, as_of: date = date(2025, 1, 1), days: int = 90) -> DataFrame:
    """Net revenue per store in the ``days`` days before ``as_of`` and in the same days a year earlier.

    ``growth`` is NULL without revenue in the earlier days. Both windows are filters on
    ``order_date``, so a fact stored by that date is read only there.
    """
    first, last = as_of - timedelta(days), as_of - timedelta(1)
    now = F.col("order_date").between(F.lit(first), F.lit(last))
    year_before = F.col("order_date").between(*[F.lit(d.replace(year=d.year - 1, day=28 if (d.month, d.day) == (2, 29) else d.day))
                                                for d in (first, last)])
    revenue = [_money(F.sum(F.when(window, F.col("net_amount")))) for window in (now, year_before)]
    return (fact.where(now | year_before).groupBy("store_id")
            .agg(revenue[0].alias("revenue"), revenue[1].alias("revenue_year_before"))
            .withColumn("growth", F.when(F.col("revenue_year_before") != 0, F.col("revenue").cast("double")
                                         / F.col("revenue_year_before").cast("double") - 1)))


def customer_churn(fact: DataFrame, as_of: date = date(2025, 1, 1), days: int = 180) -> DataFrame:
    """Customers per month of first purchase, those without an order in the
    ``days`` days before ``as_of``, and all revenue these had brought."""
    bought = fact.where(F.col("customer_id").isNotNull() & (F.col("order_date") < F.lit(as_of)))
    customers = bought.groupBy("customer_id").agg(
        F.trunc(F.min("order_date"), "month").alias("cohort_month"),
        (F.max("order_date") < F.lit(as_of - timedelta(days))).alias("left"),
        F.sum("net_amount").alias("revenue"))
    return customers.groupBy("cohort_month").agg(
        F.count(F.lit(1)).alias("cohort_size"), F.count_if("left").alias("churned"),
        _money(F.sum(F.when(F.col("left"), F.col("revenue")))).alias("churned_revenue"))


def clean_returns(returns: DataFrame) -> DataFrame:
    """The latest version of each return, with its date as a DATE."""
    dated = lowercase_columns(returns).withColumn("return_date", parse_order_day("return_date"))
    return latest_by_key(dated, ["return_id"])


def net_revenue_after_returns(fact: DataFrame, returns: DataFrame) -> DataFrame:
    """Sales by order month, refunds by return month, and what is left, per store.

    ``returns`` are clean ones.  A return belongs to the store that sold its
    order line; without such a line its store is NULL.
    """
    month = lambda day: F.trunc(day, "month").alias("month")
    sales = (fact.groupBy("store_id", month("order_date"))
             .agg(F.sum("net_amount").alias("sales"), F.lit(None).cast("decimal(22,2)").alias("refunds")))
    lines = fact.select("order_id", "product_id", "store_id")
    refunds = (returns.join(lines, ["order_id", "product_id"], "left")
               .groupBy("store_id", month("return_date"))
               .agg(F.lit(None).cast(MONEY).alias("sales"), F.sum("refund").alias("refunds")))
    return (sales.unionByName(refunds).groupBy("store_id", "month")
            .agg(_money(F.sum("sales")).alias("sales"),
                 F.coalesce(F.sum("refunds"), F.lit(0)).cast("decimal(22,2)").alias("refunds"))
            .withColumn("net_after_returns", (F.col("sales") - F.col("refunds")).cast(MONEY)))


def stock_history(counts: DataFrame, first: date = date(2021, 1, 31),
                  last: date = date(2024, 12, 31)) -> DataFrame:
    """Stock per store at every month end from ``first`` to ``last``.

    A shelf count holds until the product's next count in that store.  It adds
    its stock at the first month end it holds for and takes it away at the
    next count's, so running totals per store replace a row per product and
    month.
    """
    dated = latest_by_key(counts.where(F.col("counted_on").isNotNull()),
                          ["store_id", "product_id", "counted_on"])
    following = F.lead("counted_on").over(
        Window.partitionBy("store_id", "product_id").orderBy("counted_on"))
    month_end = lambda day: F.greatest(F.last_day(day), F.lit(first))
    change = lambda day, sign: F.struct(month_end(day).alias("month_end"), F.lit(sign).alias("sign"))
    changes = (dated.withColumn("following", following)
               .select("store_id", "quantity", F.explode(F.array(
                   change(F.col("counted_on"), 1),
                   F.when(F.col("following").isNotNull(), change(F.col("following"), -1)))).alias("c"))
               .where(F.col("c.month_end") <= F.lit(last))
               .groupBy("store_id", "c.month_end")
               .agg(F.sum("c.sign").alias("products"),
                    F.sum(F.when(F.col("quantity").isNotNull(), F.col("c.sign")).otherwise(0)).alias("known"),
                    F.sum(F.coalesce("quantity", F.lit(0)).cast("bigint") * F.col("c.sign")).alias("units"),
                    F.sum(F.when(F.col("quantity") == 0, F.col("c.sign")).otherwise(0)).alias("out_of_stock")))
    # One row per store and month from here on.
    months = Window.partitionBy("store_id").orderBy("month_end")
    totals = [F.sum(c).over(months).alias(c) for c in ("products", "known", "units", "out_of_stock")]
    until = F.coalesce(F.date_sub(F.trunc(F.lead("month_end").over(months), "month"), 1), F.lit(last))
    return (changes.select("store_id", F.col("month_end").alias("since"), until.alias("until"), *totals)
            .select("store_id", F.explode(F.expr(
                "transform(sequence(trunc(since, 'MM'), trunc(until, 'MM'), interval 1 month), d -> last_day(d))"))
                    .alias("month_end"),
                    "products", F.when(F.col("known") > 0, F.col("units")).alias("units"), "out_of_stock"))


def catalog_price_check(sales: DataFrame, products: DataFrame, session_tz: str) -> DataFrame:
    """Sold lines priced below or above the catalog price of the order date, per store.

    ``sales`` are fact rows with the ``list_price`` of their order line, and
    ``products`` raw ones: a product's price is that of its latest version
    delivered by the end of the order date, in UTC.
    """
    lines = (sales.where(F.col("order_date").isNotNull())
             .groupBy("store_id", "product_id", "order_date", "list_price")
             .agg(F.count(F.lit(1)).alias("lines"), F.sum("quantity").alias("quantity")))
    versions = latest_by_key(products, ["product_id", "ingested_at"], None)
    daily = (versions.groupBy("product_id", utc_date("ingested_at", session_tz).alias("since"))
             .agg(F.max_by(F.struct("list_price"), "ingested_at")["list_price"].alias("catalog_price")))
    until = F.lead("since").over(Window.partitionBy("product_id").orderBy("since"))
    prices = daily.withColumn("until", until).withColumnRenamed("product_id", "priced_id")
    valid = ((F.col("product_id") == F.col("priced_id")) & (F.col("order_date") >= F.col("since"))
             & (F.col("until").isNull() | (F.col("order_date") < F.col("until"))))
    gap = F.col("list_price") - F.col("catalog_price")
    count = lambda condition: F.coalesce(F.sum(F.when(condition, F.col("lines"))), F.lit(0))
    return (lines.join(prices, valid, "left").groupBy("store_id")
            .agg(F.sum("lines").alias("lines"), count(gap.isNull()).alias("unpriced"),
                 count(gap < 0).alias("below"), count(gap > 0).alias("above"),
                 F.coalesce(F.sum(gap * F.col("quantity")), F.lit(0)).cast("decimal(34,2)")
                 .alias("difference")))


def products_bought_together(fact: DataFrame, least_orders: int = 10) -> DataFrame:
    """Pairs of products that at least ``least_orders`` orders hold, with their lift.

    A product in fewer orders can't be part of such a pair, so its lines stay
    out of the join.  Pairs are made within one order only.
    """
    baskets = fact.where(F.col("product_id").isNotNull()).select("order_id", "product_id").distinct()
    orders = fact.agg(F.count_distinct("order_id").alias("all_orders"))
    sold = (baskets.groupBy("product_id").agg(F.count(F.lit(1)).alias("orders"))
            .where(F.col("orders") >= least_orders))
    frequent = baskets.join(sold.select("product_id"), "product_id", "left_semi")
    a = frequent.select("order_id", F.col("product_id").alias("product_a"))
    b = frequent.select("order_id", F.col("product_id").alias("product_b"))
    pairs = (a.join(b, "order_id").where("product_a < product_b").groupBy("product_a", "product_b")
             .agg(F.count(F.lit(1)).alias("orders_both")).where(F.col("orders_both") >= least_orders))
    return (pairs.join(sold.toDF("product_a", "orders_a"), "product_a")
            .join(sold.toDF("product_b", "orders_b"), "product_b")
            .join(F.broadcast(orders))  # a single row
            .select("product_a", "product_b", "orders_a", "orders_b", "orders_both",
                    (F.col("orders_both").cast("double") * F.col("all_orders")
                     / (F.col("orders_a").cast("double") * F.col("orders_b"))).alias("lift")))


def dim_customers_history(customers: DataFrame) -> DataFrame:
    """Every version of a customer's dimension attributes, with the time it was valid.

    ``customers`` are raw rows.  Versions that change no attribute are merged
    into the one before; ``valid_to`` is NULL in the current version.
    """
    named = replace_with_full_name(add_email_domain(lowercase_columns(customers)))
    versions = latest_by_key(named, ["customer_id", "ingested_at"], None)
    order = Window.partitionBy("customer_id").orderBy("ingested_at")
    attributes = F.struct(*DIM_CUSTOMERS_COLUMNS)
    return (versions.withColumn("same", attributes.eqNullSafe(F.lag(attributes).over(order)))
            .where(~F.col("same"))
            .select(*DIM_CUSTOMERS_COLUMNS, F.col("ingested_at").alias("valid_from"),
                    F.lead("ingested_at").over(order).alias("valid_to")))
