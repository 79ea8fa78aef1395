"""lakeforge: a layered (bronze, silver, gold) retail lakehouse on plain Apache Spark.

Raw CSV entity folders are ingested incrementally into append-only bronze
tables, cleaned and deduplicated into silver tables from declarative entity
specs, merged with timestamp-guarded upserts, and modelled into a gold star
schema with revenue, product and customer-value KPIs.  Every step is a
DataFrame transformation that Catalyst plans and Spark executes in parallel.
"""

__version__ = "0.1.0"
