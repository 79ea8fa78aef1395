"""Analytical reports over the star schema.

Where a report counts distinct orders, it first reduces the fact to one row
per order (``kpis.per_order``), so the count becomes a plain count and a hot
store, staff member or customer is pre-aggregated before any shuffle on it.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakeforge.functions.dates import iso_day
from lakeforge.operators.dedup import latest_by_key
from lakeforge.operators.hierarchy import walk_chains
from lakeforge.operators.ranking import competition_rank
from lakeforge.plans.kpis import per_order
from lakeforge.session import checkpoint_dir


def order_totals(fact: DataFrame) -> DataFrame:
    return per_order(fact).select("order_id", "store_id", "customer_id", "order_date", "status",
                                  "lines", "units", "gross_total", "net_total")


def store_daily_revenue(fact: DataFrame) -> DataFrame:
    return (per_order(fact).groupBy("store_id", "order_date")
            .agg(F.sum("net_total").alias("revenue"), F.count(F.lit(1)).alias("orders"),
                 F.sum("units").alias("units")))


def brand_category_revenue(fact: DataFrame, dim_products: DataFrame) -> DataFrame:
    """Revenue per brand and category; the fact is reduced to one row per
    product before it meets the product dimension."""
    per_product = (fact.groupBy("product_id")
                   .agg(F.sum("net_amount").alias("revenue"), F.sum("quantity").alias("units"),
                        F.count(F.lit(1)).alias("lines")))
    names = dim_products.select("product_id", "brand_id", "brand_name", "category_id",
                                "category_name")
    return (per_product.join(names, "product_id")
            .groupBy("brand_id", "brand_name", "category_id", "category_name")
            .agg(F.sum("revenue").alias("revenue"), F.sum("units").alias("units"),
                 F.sum("lines").alias("lines"))
            .select("brand_id", "brand_name", "category_id", "category_name", "revenue",
                    "units", "lines"))


def monthly_revenue_by_state(fact: DataFrame, dim_stores: DataFrame) -> DataFrame:
    states = dim_stores.select("store_id", "state")
    monthly = (fact.groupBy("store_id", F.trunc("order_date", "month").alias("month"),
                            "customer_id")
               .agg(F.sum("net_amount").alias("revenue")))
    return (monthly.join(states, "store_id", "left")
            .groupBy("state", "month")
            .agg(F.sum("revenue").alias("revenue"),
                 F.count_distinct("customer_id").alias("customers")))


def top_products_named(top_products: DataFrame, dim_products: DataFrame, k: int = 10) -> DataFrame:
    """The k best sellers by net revenue, ranked 1..k, ties by product id."""
    best = (top_products.where(F.col("total_sales").isNotNull())
            .orderBy(F.col("total_sales").desc(), F.col("product_id").asc()).limit(k))
    names = dim_products.select("product_id", "product_name", "brand_name", "category_name")
    # At most k rows: both the join side and the ranking window are bounded.
    ranked = best.join(names, "product_id", "left").withColumn(
        "rank", F.row_number().over(Window.orderBy(F.col("total_sales").desc(),
                                                   F.col("product_id").asc())))
    return ranked.select(F.col("rank").cast("int"), "product_id", "product_name", "brand_name",
                         "category_name", "total_sales")


def inventory_valuation(fact_inventory: DataFrame, dim_products: DataFrame) -> DataFrame:
    priced = fact_inventory.join(dim_products.select("product_id", "list_price"), "product_id")
    return (priced.groupBy("store_id")
            .agg(F.count(F.lit(1)).alias("products"), F.sum("quantity").alias("units"),
                 F.sum(F.col("quantity") * F.col("list_price")).alias("stock_value")))


def stock_outs(fact_inventory: DataFrame) -> DataFrame:
    q = F.col("quantity")
    return (fact_inventory.groupBy("store_id")
            .agg(F.count(F.lit(1)).alias("pairs"),
                 F.count_if(q == 0).alias("out_of_stock"),
                 F.count_if(q.isNull() | (q < 0)).alias("invalid"))
            .withColumn("out_of_stock_share",
                        F.col("out_of_stock").cast("double") / F.col("pairs")))


def late_shipments(orders: DataFrame) -> DataFrame:
    req, shp = iso_day("required_date"), iso_day("shipped_date")
    counted = (orders.where(F.upper(F.trim(F.col("order_status"))) == "COMPLETED")
               .select("store_id", req.alias("req"), shp.alias("shp"))
               .where(F.col("req").isNotNull() & F.col("shp").isNotNull()))
    late = F.col("shp") > F.col("req")
    return (counted.groupBy("store_id")
            .agg(F.count(F.lit(1)).alias("shipped"), F.count_if(late).alias("late"),
                 F.avg(F.when(late, F.datediff("shp", "req"))).cast("double")
                 .alias("avg_days_late")))


def staff_sales_performance(fact: DataFrame, dim_staffs: DataFrame) -> DataFrame:
    staff = dim_staffs.select("staff_id", "full_name", F.col("store_id").alias("home_store_id"))
    orders = (per_order(fact).groupBy("staff_id", "store_id")
              .agg(F.sum("net_total").alias("revenue"), F.count(F.lit(1)).alias("orders")))
    # An order booked at another store than the staff member's home store;
    # a NULL on either side is no evidence of that.
    away = F.col("store_id") != F.col("home_store_id")
    return (orders.join(staff, "staff_id", "left")
            .groupBy("staff_id", "full_name", "home_store_id")
            .agg(F.sum("revenue").alias("revenue"), F.sum("orders").alias("orders"),
                 F.coalesce(F.sum(F.when(away, F.col("orders"))), F.lit(0))
                 .alias("other_store_orders")))


def normalized_status(c) -> F.Column:
    return F.upper(F.trim(c))


def order_status_summary(orders: DataFrame, fact: DataFrame) -> DataFrame:
    counts = (orders.groupBy(normalized_status(F.col("order_status")).alias("status"))
              .agg(F.count(F.lit(1)).alias("orders")))
    revenue = (per_order(fact).groupBy(normalized_status(F.col("status")).alias("rstatus"))
               .agg(F.sum("net_total").alias("revenue")))
    return (counts.join(revenue, counts["status"].eqNullSafe(revenue["rstatus"]), "left")
            .select("status", "orders", "revenue"))


def customer_cohort_retention(fact: DataFrame) -> DataFrame:
    active = (fact.where(F.col("customer_id").isNotNull() & F.col("order_date").isNotNull())
              .select("customer_id", F.trunc("order_date", "month").alias("month"))
              .distinct())
    # A customer's window holds one row per active month, bounded by the calendar.
    first = F.min("month").over(Window.partitionBy("customer_id"))
    dated = (active.withColumn("cohort_month", first)
             .withColumn("months_since",
                         ((F.year("month") - F.year("cohort_month")) * 12
                          + F.month("month") - F.month("cohort_month")).cast("int")))
    cells = (dated.groupBy("cohort_month", "months_since")
             .agg(F.count(F.lit(1)).alias("active_customers")))
    sizes = cells.where(F.col("months_since") == 0).select(
        "cohort_month", F.col("active_customers").alias("cohort_size"))
    return cells.join(sizes, "cohort_month").select("cohort_month", "months_since",
                                                    "active_customers", "cohort_size")


def product_price_history(products: DataFrame) -> DataFrame:
    """Price changes between consecutive delivered versions of each product."""
    versions = latest_by_key(products, ["product_id", "ingested_at"], None)
    # A product's window holds its catalog versions only.
    w = Window.partitionBy("product_id").orderBy("ingested_at")
    prev = F.lag("list_price").over(w)
    return (versions.select("product_id", "ingested_at", "list_price",
                            prev.alias("old_price"), F.row_number().over(w).alias("n"))
            .where((F.col("n") > 1) & ~F.col("list_price").eqNullSafe(F.col("old_price")))
            .select("product_id", F.col("ingested_at").alias("changed_at"), "old_price",
                    F.col("list_price").alias("new_price")))


def email_domain_counts(dim_customers: DataFrame) -> DataFrame:
    return (dim_customers.groupBy(F.lower(F.trim(F.col("email_domain"))).alias("domain"))
            .agg(F.count(F.lit(1)).alias("customers")))


def discount_summary(fact: DataFrame) -> DataFrame:
    both = F.col("gross_amount").isNotNull() & F.col("net_amount").isNotNull()
    return (fact.groupBy("discount")
            .agg(F.count(F.lit(1)).alias("lines"), F.sum("gross_amount").alias("gross"),
                 F.sum("net_amount").alias("net"),
                 F.sum(F.when(both, F.col("gross_amount") - F.col("net_amount")))
                 .alias("discount_given")))


def orphan_order_lines(items: DataFrame, orders: DataFrame, products: DataFrame) -> DataFrame:
    """Silver order lines the sales fact drops, with the reason.

    ``products`` is only asked whether an id exists, so raw rows serve, and let Spark split the
    lines of a best seller.
    """
    known = products.select("product_id")
    has_order = orders.select("order_id", F.lit(True).alias("has_order"))
    no_product = (items.join(known, "product_id", "left_anti").join(has_order, "order_id", "left")
                  .withColumn("reason", F.when(F.col("has_order"), "unknown_product")
                              .otherwise("unknown_both")))
    no_order = (items.join(orders.select("order_id"), "order_id", "left_anti")
                .join(known, "product_id", "left_semi")
                .withColumn("reason", F.lit("unknown_order")))
    columns = ["order_id", "product_id", "quantity", "list_price", "discount", "reason"]
    return no_product.select(columns).unionByName(no_order.select(columns))


def rfm_segments(metrics: DataFrame, as_of: date = date(2025, 1, 1)) -> DataFrame:
    """Recency, frequency and monetary scores 1-5 and a segment code.

    A measure's rank is 1 + the number of customers strictly worse on it,
    computed with the distributed rank; the score is
    ``1 + floor(5 * (rank - 1) / n)``.
    """
    base = (metrics.where(F.col("customer_id").isNotNull()
                          & F.col("last_purchase_date").isNotNull()
                          & F.col("total_revenue").isNotNull())
            .select("customer_id",
                    F.datediff(F.lit(as_of), F.col("last_purchase_date")).alias("recency_days"),
                    "purchase_count", "total_revenue"))
    # The three ranks each read the base several times; a reliable checkpoint
    # computes the sales plan under it once.
    checkpoint_dir(base.sparkSession)
    base = base.checkpoint(eager=True)
    n = base.count()
    ranked = competition_rank(base, "recency_days", "r_rank", descending=True)
    ranked = competition_rank(ranked, "purchase_count", "f_rank", descending=False)
    ranked = competition_rank(ranked, "total_revenue", "m_rank", descending=False)

    def score(rank_col: str):
        return (F.floor(F.lit(5) * (F.col(rank_col) - 1) / F.lit(max(n, 1))) + 1).cast("int")

    return (ranked.select("customer_id", F.col("recency_days").cast("int"), "purchase_count",
                          "total_revenue", score("r_rank").alias("r_score"),
                          score("f_rank").alias("f_score"), score("m_rank").alias("m_score"))
            .withColumn("segment", F.concat(F.col("r_score").cast("string"),
                                            F.col("f_score").cast("string"),
                                            F.col("m_score").cast("string"))))


def staff_hierarchy(staffs: DataFrame) -> DataFrame:
    return walk_chains(staffs).drop("path")


def staff_team_revenue(staffs: DataFrame, fact: DataFrame) -> DataFrame:
    """Direct reports, team size and team revenue per staff member.

    A member belongs to the team of every member on its own chain (itself
    included), so exploding each chain yields (boss, member) pairs, one per
    link walked, never all pairs of a team.
    """
    chains = walk_chains(staffs)
    pairs = chains.select(F.col("staff_id").alias("member"), F.explode("path").alias("boss"))
    revenue = fact.groupBy("staff_id").agg(F.sum("net_amount").alias("revenue"))
    team = (pairs.join(revenue.withColumnRenamed("staff_id", "member"), "member", "left")
            .groupBy("boss").agg(F.count(F.lit(1)).alias("team_size"),
                                 F.sum("revenue").alias("team_revenue")))
    direct = (staffs.where(F.col("manager_id").isNotNull())
              .groupBy(F.col("manager_id").alias("boss"))
              .agg(F.count(F.lit(1)).alias("direct_reports")))
    return (staffs.select("staff_id")
            .join(team.withColumnRenamed("boss", "staff_id"), "staff_id", "left")
            .join(direct.withColumnRenamed("boss", "staff_id"), "staff_id", "left")
            .select("staff_id", F.coalesce("direct_reports", F.lit(0)).alias("direct_reports"),
                    "team_size", "team_revenue"))


def stock_cover_days(fact_inventory: DataFrame, fact: DataFrame, window_days: int = 90
                     ) -> DataFrame:
    """Days of stock on hand at the recent selling rate, per store and product.

    The rate is units sold in the ``window_days`` days ending on the latest
    order date (all stores), divided by ``window_days``.  Sales are reduced to
    one row per store and product before they meet the inventory.  Cover is
    NULL when nothing sold in the window or the quantity is unusable (NULL or
    negative).
    """
    latest = fact.agg(F.max("order_date").alias("d")).first()["d"]
    if latest is None:
        recent = fact.limit(0)
    else:
        recent = fact.where(F.col("order_date") > F.date_sub(F.lit(latest), window_days))
    sold = (recent.groupBy("store_id", "product_id")
            .agg(F.sum("quantity").alias("units_sold")))
    rate = F.col("units_sold") / F.lit(float(window_days))
    usable = F.col("quantity").isNotNull() & (F.col("quantity") >= 0)
    return (fact_inventory.join(sold, ["store_id", "product_id"], "left")
            .select("store_id", "product_id", F.col("quantity").alias("on_hand"),
                    F.coalesce(F.col("units_sold"), F.lit(0)).cast("bigint").alias("units_sold"),
                    F.when(usable & (F.col("units_sold") > 0),
                           F.col("quantity") / rate).alias("cover_days")))
