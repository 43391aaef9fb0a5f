"""The recommendation job: related products, then what to show each user next."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clickmart.operators.enrich import ENRICH_RICH_SQL, silver_rich
from clickmart.operators.related import RELATED_PRODUCTS_SQL, recommend_products, related_products
from clickmart.plans.storage import store
from clickmart.session import scratch_path
from clickmart.sources.tables import shop_events, shop_products


def run_recommendations(events: DataFrame, products: DataFrame, root: str, k: int = 10) -> DataFrame:
    """Store ``gold_related_products`` and ``gold_recommendations`` under ``root``, each in place of its last version.

    ``events`` are rich silver events.  Returns the stored recommendations.
    """
    related = store(related_products(events, products, k), root, "gold_related_products")
    return store(recommend_products(events, related, products, k), root, "gold_recommendations")


def product_recommendations_from_tables(spark: SparkSession, root: str) -> DataFrame:
    return run_recommendations(silver_rich(shop_events(spark, root)), shop_products(spark, root), scratch_path(spark, "recommendations"))


# DuckDB SQL stating the same result.
PRODUCT_RECOMMENDATIONS_SQL = f"""
WITH related AS ({RELATED_PRODUCTS_SQL}),
touched AS (SELECT DISTINCT user_id, product_id FROM ({ENRICH_RICH_SQL}) e WHERE product_id IS NOT NULL AND NOT is_bot),
candidates AS (
  SELECT user_id, related_id AS product_id, count(*) AS reasons, max(similarity) AS best_similarity
  FROM touched JOIN related USING (product_id) GROUP BY ALL)
SELECT user_id, CAST(row_number() OVER (PARTITION BY user_id ORDER BY reasons DESC, best_similarity DESC, product_id) AS INTEGER) AS rank,
       product_id, product_name, reasons, best_similarity
FROM candidates ANTI JOIN touched USING (user_id, product_id) JOIN shop_products USING (product_id) QUALIFY rank <= 10
"""
