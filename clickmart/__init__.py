"""clickmart: e-commerce clickstream analytics on Spark.

Events, orders and broker messages are landed in bronze, cleaned and
deduplicated into silver, rolled up into sessions, and published as gold
marts (hourly traffic, products, users, RFM segments, geography, devices,
daily sessions and the conversion funnel).  Every transformation is a plain
``DataFrame -> DataFrame`` function, so the same code serves batch jobs,
incremental loads and Structured Streaming.
"""

__all__ = ["session", "schemas", "functions", "sources", "operators", "plans", "streaming"]
