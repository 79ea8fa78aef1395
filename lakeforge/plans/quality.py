"""Data-quality reports: repeats and versions, dangling references, rule
checks with a quarantine of failing rows."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeforge.functions.text import WHOLE_ROW_JSON
from lakeforge.entities import INGESTED_AT
from lakeforge.functions.dates import parse_order_day
from lakeforge.operators.dedup import dealt_out


def _union_all(frames: Sequence[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def same_rows(left: DataFrame, right: DataFrame) -> bool:
    """Whether two tables with the same columns hold the same rows, each equally often; NULLs are equal.

    Both go through one shuffle, in which every distinct row of a side is at most once per task."""
    sides = left.withColumn("__side", F.lit(1)).unionByName(right.withColumn("__side", F.lit(-1)))
    return sides.groupBy(*left.columns).agg(F.sum("__side").alias("__more")).where("__more <> 0").isEmpty()


def duplicate_profile(name: str, df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One row: rows, distinct rows, distinct keys and keys delivered in
    more than one version (distinct rows once the ingestion stamp is
    ignored).  NULL key parts compare equal.

    The rows are dealt out by their key once.  Each task then counts equal rows,
    the versions among them and the keys of these, so no measure needs a shuffle
    of its own.
    """
    payload = [c for c in df.columns if c != INGESTED_AT]
    rows = dealt_out(df, keys).groupBy(*df.columns).agg(F.count(F.lit(1)).alias("copies"))
    versions = rows.groupBy(*payload).agg(F.sum("copies").alias("copies"), F.count(F.lit(1)).alias("deliveries"))
    per_key = versions.groupBy(*keys).agg(F.sum("copies").alias("copies"), F.sum("deliveries").alias("deliveries"),
                                          F.count(F.lit(1)).alias("versions"))
    return per_key.agg(F.coalesce(F.sum("copies"), F.lit(0)).alias("raw_rows"),
                       F.coalesce(F.sum("deliveries"), F.lit(0)).alias("distinct_rows"),
                       F.count(F.lit(1)).alias("distinct_keys"),
                       F.count_if(F.col("versions") >= 2).alias("versioned_keys")).select(F.lit(name).alias("table_name"), "*")


def duplicate_report(tables: Mapping[str, DataFrame],
                     keys: Mapping[str, Sequence[str]]) -> DataFrame:
    return _union_all([duplicate_profile(n, df, keys[n]) for n, df in tables.items()])


@dataclass(frozen=True)
class Reference:
    child: str
    column: str
    parent: str
    key: str

    @property
    def relation(self) -> str:
        return f"{self.child}.{self.column}"


# Foreign keys between the silver tables (child.column -> parent.key).
SILVER_REFERENCES = (
    Reference("products", "brand_id", "brands", "brand_id"),
    Reference("products", "category_id", "categories", "category_id"),
    Reference("staffs", "store_id", "stores", "store_id"),
    Reference("staffs", "manager_id", "staffs", "staff_id"),
    Reference("orders", "customer_id", "customers", "customer_id"),
    Reference("orders", "store_id", "stores", "store_id"),
    Reference("orders", "staff_id", "staffs", "staff_id"),
    Reference("order_items", "order_id", "orders", "order_id"),
    Reference("order_items", "product_id", "products", "product_id"),
    Reference("stocks", "store_id", "stores", "store_id"),
    Reference("stocks", "product_id", "products", "product_id"),
)


def reference_check(ref: Reference, child: DataFrame, parent: DataFrame) -> DataFrame:
    """Child rows, NULL references and dangling references of one relation.

    The child column is first reduced to its distinct values with counts, so
    a hot value (the flagship store, the best seller) is one row before it
    meets the parent keys.
    """
    values = child.groupBy(F.col(ref.column).alias("v")).agg(F.count(F.lit(1)).alias("n"))
    keys = parent.select(F.col(ref.key).alias("v")).distinct().withColumn("known", F.lit(True))
    checked = values.join(keys, "v", "left")
    return checked.agg(
        F.coalesce(F.sum("n"), F.lit(0)).alias("child_rows"),
        F.coalesce(F.sum(F.when(F.col("v").isNull(), F.col("n"))), F.lit(0)).alias("null_refs"),
        F.coalesce(F.sum(F.when(F.col("v").isNotNull() & F.col("known").isNull(), F.col("n"))),
                   F.lit(0)).alias("dangling_refs"),
    ).select(F.lit(ref.relation).alias("relation"), "child_rows", "null_refs", "dangling_refs")


def referential_integrity_report(silver: Mapping[str, DataFrame],
                                 references: Sequence[Reference] = SILVER_REFERENCES) -> DataFrame:
    return _union_all([reference_check(r, silver[r.child], silver[r.parent])
                       for r in references])


# ---------------------------------------------------------------------------
# Rule checks

Tables = Mapping[str, DataFrame]


@dataclass(frozen=True)
class Rule:
    """A named data rule on one table, as two functions of the table's rows and all tables:
    one keeps the rows that break the rule, the other the rows that meet it."""
    table: str
    name: str
    failing: Callable[[DataFrame, Tables], DataFrame]
    passing: Callable[[DataFrame, Tables], DataFrame]


def row_rule(table: str, name: str, breaks: Callable[[], F.Column]) -> Rule:
    """A rule that a row's own values decide; a NULL condition is no failure."""
    broken = lambda: F.coalesce(breaks(), F.lit(False))
    return Rule(table, name, lambda df, _: df.where(broken()), lambda df, _: df.where(~broken()))


def reference_rule(table: str, name: str, column: str, other: str) -> Rule:
    """A rule that ``column`` is a value of the same column of table ``other``; NULL fails.

    Semi and anti joins need no distinct ids of the other table, so Spark can split the rows
    of a value that very many rows refer to.
    """
    def joined(how: str) -> Callable[[DataFrame, Tables], DataFrame]:
        return lambda df, tables: df.join(tables[other].select(column), column, how).select(df.columns)
    return Rule(table, name, joined("left_anti"), joined("left_semi"))


# An email with exactly one @ and text on both sides.
VALID_EMAIL_PATTERN = r"^[^@]+@[^@]+$"

DEFAULT_RULES = (
    row_rule("products", "missing_price", lambda: F.col("list_price").isNull()),
    row_rule("customers", "bad_email",
             lambda: F.col("email").isNotNull() & ~F.col("email").rlike(VALID_EMAIL_PATTERN)),
    row_rule("store_orders", "bad_date", lambda: parse_order_day(F.col("order_date")).isNull()),
    reference_rule("order_items", "unknown_order", "order_id", "store_orders"),
    reference_rule("order_items", "unknown_product", "product_id", "products"),
    row_rule("order_items", "bad_line",
             lambda: F.col("quantity").isNull() | (F.col("quantity") < 1)
             | F.col("list_price").isNull()),
    row_rule("stocks", "bad_quantity",
             lambda: F.col("quantity").isNull() | (F.col("quantity") < 0)),
)


@dataclass
class Validation:
    quarantine: DataFrame            # table_name, rule, raw_row (JSON of the row)
    passing: dict[str, DataFrame]    # rows failing no rule, unchanged
    counts: DataFrame                # table_name, rule, failed_rows (zeros included)


def validate(tables: Mapping[str, DataFrame], rules: Sequence[Rule] = DEFAULT_RULES,
             spark: SparkSession | None = None) -> Validation:
    """Check raw rows against the rules; a row counts once per rule it fails."""
    spark = spark or next(iter(tables.values())).sparkSession
    quarantined = [
        rule.failing(tables[rule.table], tables)
        .select(F.lit(rule.table).alias("table_name"), F.lit(rule.name).alias("rule"),
                F.to_json(F.struct(*tables[rule.table].columns), WHOLE_ROW_JSON).alias("raw_row"))
        for rule in rules]
    passing: dict[str, DataFrame] = {}
    for rule in rules:
        passing[rule.table] = rule.passing(passing.get(rule.table, tables[rule.table]), tables)
    quarantine = _union_all(quarantined)
    listed = spark.createDataFrame([(r.table, r.name) for r in rules],
                                   "table_name string, rule string")
    found = quarantine.groupBy("table_name", "rule").agg(F.count(F.lit(1)).alias("failed_rows"))
    counts = (listed.join(found, ["table_name", "rule"], "left")
              .select("table_name", "rule",
                      F.coalesce(F.col("failed_rows"), F.lit(0)).alias("failed_rows")))
    return Validation(quarantine, passing, counts)


def quarantine_counts(quarantine: DataFrame, rules: Sequence[Rule] = DEFAULT_RULES) -> DataFrame:
    """Failure counts per listed rule from a stored quarantine table."""
    spark = quarantine.sparkSession
    listed = spark.createDataFrame([(r.table, r.name) for r in rules],
                                   "table_name string, rule string")
    found = quarantine.groupBy("table_name", "rule").agg(F.count(F.lit(1)).alias("failed_rows"))
    return (listed.join(found, ["table_name", "rule"], "left")
            .select("table_name", "rule",
                    F.coalesce(F.col("failed_rows"), F.lit(0)).alias("failed_rows")))
