"""Full batch run.

Lands events, products and users in bronze; builds batch silver events
(clean, dedup by business key, enrich) and sessions; then the hourly,
product and RFM segment marts.  Bronze days present in the input are
replaced and every other table is replaced whole, so a rerun on the same
input gives the same tables.  Each stage reads the previous one back from
storage, which also cuts the plan lineage between stages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clickmart.operators.enrich import ENRICH_BATCH_SQL, silver_batch
from clickmart.operators.ingest import land_events, read_bronze_events, snapshot
from clickmart.operators.marts import HOURLY_BATCH_SQL, PRODUCT_BATCH_SQL, hourly_batch, product_batch
from clickmart.operators.segments import RFM_NTILE_SQL, rfm_ntile
from clickmart.operators.sessions import SESSIONS_BATCH_SQL, sessions_batch
from clickmart.plans.storage import counts, store, table_at
from clickmart.session import scratch_path
from clickmart.sources.tables import shop_events, shop_products, shop_users


BATCH_TABLES = ["bronze_events", "bronze_products", "bronze_users", "silver_events", "silver_sessions",
                "gold_hourly", "gold_products", "gold_segments"]


def run_batch(spark: SparkSession, events: DataFrame, products: DataFrame, users: DataFrame, root: str) -> DataFrame:
    bronze_path = table_at(root, "bronze_events")
    land_events(events, bronze_path)
    products_b = store(snapshot(products), root, "bronze_products")
    users_b = store(snapshot(users), root, "bronze_users")
    silver = store(silver_batch(read_bronze_events(spark, bronze_path)), root, "silver_events",
                   ["year", "month", "day"])
    sessions = store(sessions_batch(silver), root, "silver_sessions", ["year", "month"])
    store(hourly_batch(silver), root, "gold_hourly", ["year", "month"])
    store(product_batch(silver, products_b), root, "gold_products")
    store(rfm_ntile(sessions, users_b), root, "gold_segments")
    return counts(spark, root, BATCH_TABLES)


def batch_etl_run_from_tables(spark: SparkSession, root: str) -> DataFrame:
    out = scratch_path(spark, "batch_run")
    return run_batch(spark, shop_events(spark, root), shop_products(spark, root), shop_users(spark, root),
                     out).drop("mark")


# DuckDB SQL stating the same result: the row count each stored table must hold.
def _batch_sql() -> str:
    sources = {"bronze_events": "shop_events", "bronze_products": "shop_products", "bronze_users": "shop_users",
               "silver_events": f"({ENRICH_BATCH_SQL})", "silver_sessions": f"({SESSIONS_BATCH_SQL})",
               "gold_hourly": f"({HOURLY_BATCH_SQL})", "gold_products": f"({PRODUCT_BATCH_SQL})",
               "gold_segments": f"({RFM_NTILE_SQL})"}
    return " UNION ALL ".join(f"SELECT '{n}' AS table_name, count(*) AS rows FROM {src} t" for n, src in sources.items())


BATCH_ETL_RUN_SQL = _batch_sql()
