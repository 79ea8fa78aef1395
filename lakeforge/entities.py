"""The nine retail entities as declarative specs.

A spec says how an entity arrives (its declared CSV schema), how its bronze
table is laid out, which columns form its business key, how it is cleaned
into silver and whether its size is fixed or grows with the business.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql.types import StructType, _parse_datatype_string


@dataclass(frozen=True)
class EntitySpec:
    name: str                         # folder / bronze table name
    silver_name: str                  # silver table name
    schema_ddl: str                   # declared schema of the delivered files
    key_candidates: tuple[str, ...]   # business key = the candidates present
    steps: tuple[str, ...] = ()       # cleaning steps between lower-casing and dedup
    defaults: dict = field(default_factory=dict)
    partition_by: str | None = None   # bronze layout column
    fixed_size: bool = False          # reference data that does not grow
    cluster_by: tuple[str, ...] = ()  # shuffle key for dedup, when a later join wants it
    silver_bucket_by: tuple[str, ...] = ()  # silver table bucketed on these columns

    @property
    def schema(self) -> StructType:
        return _parse_datatype_string(self.schema_ddl)

    @property
    def columns(self) -> list[str]:
        return self.schema.fieldNames()


ENTITIES: dict[str, EntitySpec] = {spec.name: spec for spec in [
    EntitySpec("brands", "brands", "brand_id BIGINT, brand_name STRING",
               ("brand_id",), fixed_size=True),
    EntitySpec("categories", "categories", "category_id BIGINT, category_name STRING",
               ("category_id",), fixed_size=True),
    EntitySpec("stores", "stores",
               "store_id BIGINT, store_name STRING, phone STRING, email STRING, street STRING, "
               "city STRING, state STRING, zip_code STRING",
               ("store_id",), fixed_size=True),
    EntitySpec("staffs", "staffs",
               "staff_id BIGINT, First_Name STRING, Last_Name STRING, Email STRING, Phone STRING, "
               "active INT, store_id BIGINT, manager_id BIGINT",
               ("staff_id",), steps=("full_name",), fixed_size=True),
    EntitySpec("products", "products",
               "product_id BIGINT, product_name STRING, brand_id BIGINT, category_id BIGINT, "
               "model_year INT, list_price DECIMAL(12,2)",
               ("product_id",), steps=("fill_defaults",), defaults={"list_price": 0},
               partition_by="category_id"),
    EntitySpec("customers", "customers",
               "customer_id BIGINT, first_name STRING, last_name STRING, email STRING, "
               "phone STRING, street STRING, city STRING, state STRING, zip_code STRING",
               ("customer_id",), steps=("email_domain", "full_name"),
               # The lifetime-value join meets per-customer metrics on customer_id.
               silver_bucket_by=("customer_id",)),
    EntitySpec("store_orders", "orders",
               "order_id BIGINT, customer_id BIGINT, order_status STRING, order_date STRING, "
               "required_date STRING, shipped_date STRING, store_id BIGINT, staff_id BIGINT",
               ("order_id",), steps=("order_date",), silver_bucket_by=("order_id",)),
    EntitySpec("order_items", "order_items",
               "order_id BIGINT, item_id INT, product_id BIGINT, quantity INT, "
               "list_price DECIMAL(12,2), discount DECIMAL(4,2)",
               # item_id is a line number, not a key candidate: several lines of
               # one product in one order collapse into one.
               ("order_id", "product_id", "order_item_id"),
               # Bucketed like silver orders, so the sales fact joins them in place.
               silver_bucket_by=("order_id",)),
    EntitySpec("stocks", "stocks", "store_id BIGINT, product_id BIGINT, quantity INT",
               ("store_id", "product_id", "stock_id"), partition_by="store_id"),
]}

SILVER_TO_ENTITY = {spec.silver_name: spec.name for spec in ENTITIES.values()}

# Column stamped on every bronze row by the batch that appended it.
INGESTED_AT = "ingested_at"
# Column stamped on every silver row by the run that cleaned it.
PROCESS_TIMESTAMP = "process_timestamp"


def entity(name: str) -> EntitySpec:
    if name in ENTITIES:
        return ENTITIES[name]
    if name in SILVER_TO_ENTITY:
        return ENTITIES[SILVER_TO_ENTITY[name]]
    raise KeyError(f"unknown entity: {name}")
