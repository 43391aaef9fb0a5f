"""Gold marts over silver events and sessions.

Every mart is one ``groupBy().agg()``: counts, sums, min/max and exact
distinct counts, all combined map-side before the shuffle on the mart key,
then a projection of rounded ratios.  ``ratio`` and ``pct`` round to two
places and give NULL for a zero divisor.  Hours, days and groups without
rows have no row.  Columns named ``generated_at`` carry the run's clock.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickmart.functions.numbers import money_avg, money_avg_sql, money_sum, money_sum_sql, pct, pct_sql, ratio, ratio_sql, round2, round2_sql
from clickmart.operators.enrich import ENRICH_BATCH_SQL, ENRICH_LEAN_SQL, ENRICH_RICH_SQL, silver_batch, silver_lean, silver_rich
from clickmart.operators.sessions import SESSIONS_LEAN_SQL, SESSIONS_RICH_SQL, sessions_lean, sessions_rich
from clickmart.sources.tables import shop_events, shop_products


def _n() -> Column:
    return F.count(F.lit(1))


def _action(name: str) -> Column:
    return F.count_if(F.col("action") == name)


def _category(name: str) -> Column:
    return F.count_if(F.col("action_category") == name)


# Hourly traffic ------------------------------------------------------------

def hourly_lean(events: DataFrame) -> DataFrame:
    out = events.groupBy("event_year", "event_month", "event_date", "event_hour").agg(
        _n().alias("total_events"),
        F.count_distinct("user_id").alias("unique_users"),
        F.count_distinct("session_id").alias("unique_sessions"),
    )
    return out.withColumn("avg_events_per_user", ratio("total_events", "unique_users"))


def hourly_batch(events: DataFrame) -> DataFrame:
    out = events.groupBy("year", "month", "day", "event_hour").agg(
        _n().alias("total_events"),
        F.count_distinct("user_id").alias("unique_users"),
        F.count_distinct("session_id").alias("unique_sessions"),
        _action("purchase").alias("purchases"),
        _action("add_to_cart").alias("add_to_cart"),
        F.count_if("is_bot").alias("bot_events"),
        F.count_if("is_weekend").alias("weekend_events"),
    )
    return out.withColumns({
        "conversion_rate": pct("purchases", "unique_sessions"),
        "bot_percentage": pct("bot_events", "total_events"),
        "avg_events_per_user": ratio("total_events", "unique_users"),
    })


def hourly_rich(events: DataFrame) -> DataFrame:
    out = events.groupBy("event_year", "event_month", "event_date", "event_hour").agg(
        _n().alias("total_events"),
        F.count_distinct("user_id").alias("unique_users"),
        F.count_distinct("session_id").alias("unique_sessions"),
        _category("browsing").alias("browsing_events"),
        _category("cart").alias("cart_events"),
        _category("purchase").alias("purchase_events"),
        _category("search").alias("search_events"),
        _category("click").alias("click_events"),
        F.count_if("has_product").alias("product_interactions"),
        F.count_if("is_bot").alias("bot_events"),
        F.count_if("is_weekend").alias("weekend_events"),
        F.count_if("is_mobile").alias("mobile_events"),
        money_sum("price").alias("total_price_exposure"),
        money_avg("price").alias("avg_price"),
        F.count_distinct("country").alias("unique_countries"),
        F.avg("session_duration_sec").alias("avg_session_duration_sec"),
    )
    return out.select(
        "event_year", "event_month", "event_date", "event_hour", "total_events", "unique_users", "unique_sessions",
        ratio("total_events", "unique_users").alias("avg_events_per_user"),
        "browsing_events", "cart_events", "purchase_events", "search_events", "click_events",
        "product_interactions", "bot_events", "weekend_events", "mobile_events", "total_price_exposure",
        "avg_price", "unique_countries", "avg_session_duration_sec",
        pct("purchase_events", "unique_sessions").alias("conversion_rate"),
        ratio("total_events", "unique_sessions").alias("avg_events_per_session"),
        pct("bot_events", "total_events").alias("bot_percentage"),
        pct("mobile_events", "total_events").alias("mobile_percentage"),
        pct("product_interactions", "total_events").alias("product_interaction_rate"),
        F.current_timestamp().alias("generated_at"),
    )


# Products --------------------------------------------------------------------

def product_lean(events: DataFrame) -> DataFrame:
    return (events.filter(F.col("product_id").isNotNull())
            .groupBy("product_id", "product_name", "category")
            .agg(_n().alias("interactions"),
                 F.count_distinct("user_id").alias("unique_users"),
                 money_avg("price").alias("avg_price")))


def product_batch(events: DataFrame, products: DataFrame) -> DataFrame:
    out = (events.filter(F.col("product_id").isNotNull())
           .groupBy("product_id", "category")
           .agg(_n().alias("total_interactions"),
                _action("product_view").alias("views"),
                _action("add_to_cart").alias("add_to_cart"),
                _action("purchase").alias("purchases"),
                _action("remove_from_cart").alias("removed_from_cart"),
                F.count_distinct("user_id").alias("unique_users"),
                F.count_distinct("session_id").alias("unique_sessions")))
    out = out.withColumns({
        "view_to_cart_rate": pct("add_to_cart", "views"),
        "cart_to_purchase_rate": pct("purchases", "add_to_cart"),
        "view_to_purchase_rate": pct("purchases", "views"),
        "abandonment_rate": pct("removed_from_cart", "add_to_cart"),
        "popularity_score": F.col("views") + 3 * F.col("add_to_cart") + 5 * F.col("purchases")
        - 2 * F.col("removed_from_cart"),
    })
    # The aggregate is joined to the catalog after aggregation; Spark picks a
    # broadcast or a sort-merge join from the catalog's measured size.
    catalog = products.select("product_id", "product_name", "price")
    return out.join(catalog, "product_id", "left")


def product_rich(events: DataFrame) -> DataFrame:
    out = (events.filter(F.col("product_id").isNotNull())
           .groupBy("product_id", "product_name", "category")
           .agg(_n().alias("total_interactions"),
                _action("product_view").alias("views"),
                _action("add_to_cart").alias("cart_adds"),
                _action("remove_from_cart").alias("cart_removes"),
                _action("click").alias("clicks"),
                _action("purchase").alias("purchases"),
                F.count_distinct("user_id").alias("unique_users_interested"),
                F.count_distinct("session_id").alias("unique_sessions"),
                money_avg("price").alias("avg_price"),
                F.min("price").alias("min_price"),
                F.max("price").alias("max_price"),
                money_sum("price").alias("total_price_exposure"),
                F.avg("session_duration_sec").alias("avg_session_duration"),
                F.count_if("is_mobile").alias("mobile_views"),
                F.count_if("is_weekend").alias("weekend_views")))
    return out.withColumns({
        "view_to_cart_rate": pct("cart_adds", "views"),
        "cart_to_purchase_rate": pct("purchases", "cart_adds"),
        "view_to_purchase_rate": pct("purchases", "views"),
        "cart_abandonment_rate": pct("cart_removes", "cart_adds"),
        "mobile_view_rate": pct("mobile_views", "total_interactions"),
        "interest_score": (F.col("views") + 3 * F.col("cart_adds") + 0.5 * F.col("clicks")
                           + 5 * F.col("purchases") - 2 * F.col("cart_removes")).cast("double"),
        "generated_at": F.current_timestamp(),
    })


# Users -----------------------------------------------------------------------

def user_activity_lean(events: DataFrame) -> DataFrame:
    out = events.groupBy("user_id").agg(
        F.count_distinct("session_id").alias("sessions"),
        _n().alias("events"),
        F.min("event_timestamp").alias("first_seen"),
        F.max("event_timestamp").alias("last_seen"),
    )
    return out.withColumn("active_days", F.datediff(F.to_date("last_seen"), F.to_date("first_seen")))


def user_activity_rich(events: DataFrame) -> DataFrame:
    out = events.groupBy("user_id", "username", "country", "membership_level").agg(
        F.count_distinct("session_id").alias("total_sessions"),
        _n().alias("total_events"),
        F.min("event_timestamp").alias("first_activity"),
        F.max("event_timestamp").alias("last_activity"),
        F.count_distinct("event_date").alias("active_days"),
        _category("browsing").alias("browsing_events"),
        _category("cart").alias("cart_events"),
        _category("purchase").alias("purchase_events"),
        _category("search").alias("search_events"),
        _category("click").alias("click_events"),
        F.count_if("has_product").alias("product_interactions"),
        F.count_distinct("product_id").alias("unique_products_viewed"),
        money_sum("price").alias("__exposure"),
        money_avg("price").alias("__avg_price"),
        F.max("price").alias("max_price_viewed"),
        F.count_distinct("device_type").alias("device_diversity"),
        F.count_if("is_mobile").alias("mobile_events"),
        F.avg("session_duration_sec").alias("avg_session_duration_sec"),
        F.sum("session_duration_sec").alias("total_session_duration_sec"),
    )
    return out.select(
        "user_id", "username", "country", "membership_level", "total_sessions", "total_events",
        "first_activity", "last_activity", "active_days",
        F.datediff(F.to_date("last_activity"), F.to_date("first_activity")).alias("active_days_span"),
        "browsing_events", "cart_events", "purchase_events", "search_events", "click_events",
        "product_interactions", "unique_products_viewed",
        round2("__exposure").alias("total_price_exposure"),
        round2("__avg_price").alias("avg_price_viewed"),
        "max_price_viewed", "device_diversity", "mobile_events", "avg_session_duration_sec",
        F.col("total_session_duration_sec").cast("bigint").alias("total_session_duration_sec"),
        ratio("total_events", "active_days").alias("events_per_day"),
        pct("mobile_events", "total_events").alias("mobile_ratio"),
    )


# Geography and devices -----------------------------------------------------------

def geo(events: DataFrame) -> DataFrame:
    out = events.groupBy("country").agg(
        F.count_distinct("user_id").alias("unique_users"),
        F.count_distinct("session_id").alias("total_sessions"),
        _n().alias("total_events"),
        _category("purchase").alias("purchases"),
        _category("cart").alias("cart_interactions"),
        _category("browsing").alias("browsing"),
        F.count_if("has_product").alias("product_views"),
        money_sum("price").alias("total_price_exposure"),
        F.count_if("is_mobile").alias("mobile_events"),
        F.count_if("is_weekend").alias("weekend_events"),
        F.avg("session_duration_sec").alias("avg_session_sec"),
        F.count_distinct("device_type").alias("device_diversity"),
        F.count_distinct("browser").alias("browser_diversity"),
    )
    return out.withColumns({
        "events_per_user": ratio("total_events", "unique_users"),
        "avg_price_exposure_per_user": ratio("total_price_exposure", "unique_users"),
        "purchase_rate": pct("purchases", "total_events"),
        "mobile_ratio": pct("mobile_events", "total_events"),
        "weekend_ratio": pct("weekend_events", "total_events"),
        "generated_at": F.current_timestamp(),
    })


def device(events: DataFrame) -> DataFrame:
    out = events.groupBy("device_type", "browser").agg(
        F.count_distinct("user_id").alias("unique_users"),
        F.count_distinct("session_id").alias("total_sessions"),
        _n().alias("total_events"),
        _category("purchase").alias("purchases"),
        F.count_if("has_product").alias("product_views"),
        F.count_if("is_weekend").alias("weekend_events"),
        F.count_if("is_business_hours").alias("business_hours_events"),
        F.avg("session_duration_sec").alias("avg_session_duration"),
        money_sum("price").alias("total_price_exposure"),
        F.count_distinct("country").alias("unique_countries"),
    )
    return out.withColumns({
        "purchase_rate": pct("purchases", "total_events"),
        "product_view_rate": pct("product_views", "total_events"),
        "weekend_ratio": pct("weekend_events", "total_events"),
        "business_hours_ratio": pct("business_hours_events", "total_events"),
        "avg_price_per_event": ratio("total_price_exposure", "total_events"),
        "generated_at": F.current_timestamp(),
    })


# Sessions and funnel ---------------------------------------------------------------

def session_monthly(sessions: DataFrame) -> DataFrame:
    return sessions.groupBy("year", "month").agg(
        _n().alias("sessions"), F.avg("total_events").alias("avg_events_per_session"))


def session_daily(sessions: DataFrame) -> DataFrame:
    out = sessions.groupBy("session_date", "country", "primary_device").agg(
        F.count_distinct("session_id").alias("total_sessions"),
        F.count_distinct("user_id").alias("unique_users"),
        F.avg("total_events").alias("avg_events_per_session"),
        F.avg("session_duration_min").alias("avg_duration_min"),
        F.avg("engagement_score").alias("avg_engagement"),
        F.sum("page_views").alias("total_page_views"),
        F.sum("product_views").alias("total_product_views"),
        F.sum("cart_adds").alias("total_cart_adds"),
        F.sum("purchases").alias("total_purchases"),
        F.count_if("has_purchase").alias("sessions_with_purchase"),
        F.count_if("cart_abandoned").alias("abandoned_carts"),
        F.count_if("is_bot_session").alias("bot_sessions"),
    )
    return out.withColumns({
        "conversion_rate": pct("sessions_with_purchase", "total_sessions"),
        "bot_rate": pct("bot_sessions", "total_sessions"),
        "cart_abandonment_rate": pct("abandoned_carts", F.col("total_cart_adds") + 0.01),
        "year": F.year("session_date"),
        "month": F.month("session_date"),
        "generated_at": F.current_timestamp(),
    })


def conversion_funnel(events: DataFrame) -> DataFrame:
    out = events.groupBy("event_date").agg(
        F.count_distinct("user_id").alias("visitors"),
        F.count_distinct("session_id").alias("sessions"),
        _category("browsing").alias("browsing_events"),
        _action("product_view").alias("product_views"),
        _action("add_to_cart").alias("cart_adds"),
        _action("remove_from_cart").alias("cart_removes"),
        _action("purchase").alias("purchases"),
        F.count_distinct(F.when(F.col("action") == "purchase", F.col("session_id"))).alias("purchase_sessions"),
        money_sum("price").alias("total_revenue"),
        F.avg("session_duration_sec").alias("avg_session_sec"),
        F.count_if("is_weekend").alias("weekend_events"),
    )
    return out.withColumns({
        "visitor_to_session_rate": pct("sessions", "visitors"),
        "session_to_view_rate": pct("product_views", "sessions"),
        "view_to_cart_rate": pct("cart_adds", "product_views"),
        "cart_abandonment_rate": pct("cart_removes", "cart_adds"),
        "cart_to_purchase_rate": pct("purchases", "cart_adds"),
        "overall_conversion_rate": pct("purchase_sessions", "sessions"),
        "avg_revenue_per_visitor": ratio("total_revenue", "visitors"),
        "year": F.year("event_date"),
        "month": F.month("event_date"),
        "generated_at": F.current_timestamp(),
    })


# Jobs over the stored tables -----------------------------------------------------

def hourly_lean_from_tables(spark: SparkSession, root: str) -> DataFrame:
    return hourly_lean(silver_lean(shop_events(spark, root)))


def hourly_batch_from_tables(spark: SparkSession, root: str) -> DataFrame:
    return hourly_batch(silver_batch(shop_events(spark, root)))


def hourly_rich_from_tables(spark: SparkSession, root: str) -> DataFrame:
    return hourly_rich(silver_rich(shop_events(spark, root)))


def product_lean_from_tables(spark: SparkSession, root: str) -> DataFrame:
    return product_lean(silver_lean(shop_events(spark, root)))


def product_batch_from_tables(spark: SparkSession, root: str) -> DataFrame:
    return product_batch(silver_batch(shop_events(spark, root)), shop_products(spark, root))


def product_rich_from_tables(spark: SparkSession, root: str) -> DataFrame:
    return product_rich(silver_rich(shop_events(spark, root)))


def user_activity_lean_from_tables(spark: SparkSession, root: str) -> DataFrame:
    return user_activity_lean(silver_lean(shop_events(spark, root)))


def user_activity_rich_from_tables(spark: SparkSession, root: str) -> DataFrame:
    return user_activity_rich(silver_rich(shop_events(spark, root)))


def geo_from_tables(spark: SparkSession, root: str) -> DataFrame:
    return geo(silver_rich(shop_events(spark, root)))


def device_from_tables(spark: SparkSession, root: str) -> DataFrame:
    return device(silver_rich(shop_events(spark, root)))


def session_monthly_from_tables(spark: SparkSession, root: str) -> DataFrame:
    return session_monthly(sessions_lean(silver_lean(shop_events(spark, root))))


def session_daily_from_tables(spark: SparkSession, root: str) -> DataFrame:
    return session_daily(sessions_rich(silver_rich(shop_events(spark, root))))


def conversion_funnel_from_tables(spark: SparkSession, root: str) -> DataFrame:
    return conversion_funnel(silver_rich(shop_events(spark, root)))


# DuckDB SQL stating the same result -----------------------------------------------------------

def _a(action: str) -> str:
    return f"count(*) FILTER (WHERE action = '{action}')"


def _c(category: str) -> str:
    return f"count(*) FILTER (WHERE action_category = '{category}')"


def _f(flag: str) -> str:
    return f"count(*) FILTER (WHERE {flag})"


HOURLY_LEAN_SQL = f"""
SELECT event_year, event_month, event_date, event_hour, total_events, unique_users, unique_sessions,
       {ratio_sql('total_events', 'unique_users')} AS avg_events_per_user
FROM (SELECT event_year, event_month, event_date, event_hour, count(*) AS total_events,
             count(DISTINCT user_id) AS unique_users, count(DISTINCT session_id) AS unique_sessions
      FROM ({ENRICH_LEAN_SQL}) e GROUP BY ALL) h
"""

HOURLY_BATCH_SQL = f"""
SELECT *, {pct_sql('purchases', 'unique_sessions')} AS conversion_rate,
       {pct_sql('bot_events', 'total_events')} AS bot_percentage,
       {ratio_sql('total_events', 'unique_users')} AS avg_events_per_user
FROM (SELECT year, month, day, event_hour, count(*) AS total_events, count(DISTINCT user_id) AS unique_users,
             count(DISTINCT session_id) AS unique_sessions, {_a('purchase')} AS purchases,
             {_a('add_to_cart')} AS add_to_cart, {_f('is_bot')} AS bot_events, {_f('is_weekend')} AS weekend_events
      FROM ({ENRICH_BATCH_SQL}) e GROUP BY ALL) h
"""

HOURLY_RICH_SQL = f"""
SELECT event_year, event_month, event_date, event_hour, total_events, unique_users, unique_sessions,
       {ratio_sql('total_events', 'unique_users')} AS avg_events_per_user, browsing_events, cart_events,
       purchase_events, search_events, click_events, product_interactions, bot_events, weekend_events,
       mobile_events, total_price_exposure, avg_price, unique_countries, avg_session_duration_sec,
       {pct_sql('purchase_events', 'unique_sessions')} AS conversion_rate,
       {ratio_sql('total_events', 'unique_sessions')} AS avg_events_per_session,
       {pct_sql('bot_events', 'total_events')} AS bot_percentage,
       {pct_sql('mobile_events', 'total_events')} AS mobile_percentage,
       {pct_sql('product_interactions', 'total_events')} AS product_interaction_rate,
       now()::TIMESTAMP AS generated_at
FROM (SELECT event_year, event_month, event_date, event_hour, count(*) AS total_events,
             count(DISTINCT user_id) AS unique_users, count(DISTINCT session_id) AS unique_sessions,
             {_c('browsing')} AS browsing_events, {_c('cart')} AS cart_events, {_c('purchase')} AS purchase_events,
             {_c('search')} AS search_events, {_c('click')} AS click_events,
             {_f('has_product')} AS product_interactions, {_f('is_bot')} AS bot_events,
             {_f('is_weekend')} AS weekend_events, {_f('is_mobile')} AS mobile_events,
             {money_sum_sql("price")} AS total_price_exposure, {money_avg_sql("price")} AS avg_price,
             count(DISTINCT country) AS unique_countries, avg(session_duration_sec) AS avg_session_duration_sec
      FROM ({ENRICH_RICH_SQL}) e GROUP BY ALL) h
"""

PRODUCT_LEAN_SQL = f"""
SELECT product_id, product_name, category, count(*) AS interactions, count(DISTINCT user_id) AS unique_users,
       {money_avg_sql("price")} AS avg_price
FROM ({ENRICH_LEAN_SQL}) e WHERE product_id IS NOT NULL GROUP BY ALL
"""

PRODUCT_BATCH_SQL = f"""
SELECT p.*, {pct_sql('add_to_cart', 'views')} AS view_to_cart_rate,
       {pct_sql('purchases', 'add_to_cart')} AS cart_to_purchase_rate,
       {pct_sql('purchases', 'views')} AS view_to_purchase_rate,
       {pct_sql('removed_from_cart', 'add_to_cart')} AS abandonment_rate,
       views + 3 * add_to_cart + 5 * purchases - 2 * removed_from_cart AS popularity_score,
       c.product_name, c.price
FROM (SELECT product_id, category, count(*) AS total_interactions, {_a('product_view')} AS views,
             {_a('add_to_cart')} AS add_to_cart, {_a('purchase')} AS purchases,
             {_a('remove_from_cart')} AS removed_from_cart, count(DISTINCT user_id) AS unique_users,
             count(DISTINCT session_id) AS unique_sessions
      FROM ({ENRICH_BATCH_SQL}) e WHERE product_id IS NOT NULL GROUP BY ALL) p
LEFT JOIN shop_products c USING (product_id)
"""

PRODUCT_RICH_SQL = f"""
SELECT *, {pct_sql('cart_adds', 'views')} AS view_to_cart_rate,
       {pct_sql('purchases', 'cart_adds')} AS cart_to_purchase_rate,
       {pct_sql('purchases', 'views')} AS view_to_purchase_rate,
       {pct_sql('cart_removes', 'cart_adds')} AS cart_abandonment_rate,
       {pct_sql('mobile_views', 'total_interactions')} AS mobile_view_rate,
       CAST(views + 3 * cart_adds + 0.5 * clicks + 5 * purchases - 2 * cart_removes AS DOUBLE) AS interest_score,
       now()::TIMESTAMP AS generated_at
FROM (SELECT product_id, product_name, category, count(*) AS total_interactions, {_a('product_view')} AS views,
             {_a('add_to_cart')} AS cart_adds, {_a('remove_from_cart')} AS cart_removes, {_a('click')} AS clicks,
             {_a('purchase')} AS purchases, count(DISTINCT user_id) AS unique_users_interested,
             count(DISTINCT session_id) AS unique_sessions, {money_avg_sql("price")} AS avg_price, min(price) AS min_price,
             max(price) AS max_price, {money_sum_sql("price")} AS total_price_exposure,
             avg(session_duration_sec) AS avg_session_duration, {_f('is_mobile')} AS mobile_views,
             {_f('is_weekend')} AS weekend_views
      FROM ({ENRICH_RICH_SQL}) e WHERE product_id IS NOT NULL GROUP BY ALL) p
"""

USER_ACTIVITY_LEAN_SQL = f"""
SELECT user_id, count(DISTINCT session_id) AS sessions, count(*) AS events, min(event_timestamp) AS first_seen,
       max(event_timestamp) AS last_seen,
       CAST(date_diff('day', CAST(min(event_timestamp) AS DATE), CAST(max(event_timestamp) AS DATE)) AS INTEGER)
         AS active_days
FROM ({ENRICH_LEAN_SQL}) e GROUP BY user_id
"""

USER_ACTIVITY_RICH_SQL = f"""
SELECT user_id, username, country, membership_level, total_sessions, total_events, first_activity, last_activity,
       active_days, CAST(date_diff('day', CAST(first_activity AS DATE), CAST(last_activity AS DATE)) AS INTEGER)
         AS active_days_span,
       browsing_events, cart_events, purchase_events, search_events, click_events, product_interactions,
       unique_products_viewed, {round2_sql('exposure')} AS total_price_exposure,
       {round2_sql('avg_price')} AS avg_price_viewed, max_price_viewed, device_diversity, mobile_events,
       avg_session_duration_sec, total_session_duration_sec,
       {ratio_sql('total_events', 'active_days')} AS events_per_day,
       {pct_sql('mobile_events', 'total_events')} AS mobile_ratio
FROM (SELECT user_id, username, country, membership_level, count(DISTINCT session_id) AS total_sessions,
             count(*) AS total_events, min(event_timestamp) AS first_activity, max(event_timestamp) AS last_activity,
             count(DISTINCT event_date) AS active_days, {_c('browsing')} AS browsing_events,
             {_c('cart')} AS cart_events, {_c('purchase')} AS purchase_events, {_c('search')} AS search_events,
             {_c('click')} AS click_events, {_f('has_product')} AS product_interactions,
             count(DISTINCT product_id) AS unique_products_viewed, {money_sum_sql("price")} AS exposure, {money_avg_sql("price")} AS avg_price,
             max(price) AS max_price_viewed, count(DISTINCT device_type) AS device_diversity,
             {_f('is_mobile')} AS mobile_events, avg(session_duration_sec) AS avg_session_duration_sec,
             CAST(sum(session_duration_sec) AS BIGINT) AS total_session_duration_sec
      FROM ({ENRICH_RICH_SQL}) e GROUP BY ALL) u
"""

GEO_SQL = f"""
SELECT *, {ratio_sql('total_events', 'unique_users')} AS events_per_user,
       {ratio_sql('total_price_exposure', 'unique_users')} AS avg_price_exposure_per_user,
       {pct_sql('purchases', 'total_events')} AS purchase_rate,
       {pct_sql('mobile_events', 'total_events')} AS mobile_ratio,
       {pct_sql('weekend_events', 'total_events')} AS weekend_ratio, now()::TIMESTAMP AS generated_at
FROM (SELECT country, count(DISTINCT user_id) AS unique_users, count(DISTINCT session_id) AS total_sessions,
             count(*) AS total_events, {_c('purchase')} AS purchases, {_c('cart')} AS cart_interactions,
             {_c('browsing')} AS browsing, {_f('has_product')} AS product_views,
             {money_sum_sql("price")} AS total_price_exposure, {_f('is_mobile')} AS mobile_events,
             {_f('is_weekend')} AS weekend_events, avg(session_duration_sec) AS avg_session_sec,
             count(DISTINCT device_type) AS device_diversity, count(DISTINCT browser) AS browser_diversity
      FROM ({ENRICH_RICH_SQL}) e GROUP BY country) g
"""

DEVICE_SQL = f"""
SELECT *, {pct_sql('purchases', 'total_events')} AS purchase_rate,
       {pct_sql('product_views', 'total_events')} AS product_view_rate,
       {pct_sql('weekend_events', 'total_events')} AS weekend_ratio,
       {pct_sql('business_hours_events', 'total_events')} AS business_hours_ratio,
       {ratio_sql('total_price_exposure', 'total_events')} AS avg_price_per_event, now()::TIMESTAMP AS generated_at
FROM (SELECT device_type, browser, count(DISTINCT user_id) AS unique_users,
             count(DISTINCT session_id) AS total_sessions, count(*) AS total_events,
             {_c('purchase')} AS purchases, {_f('has_product')} AS product_views,
             {_f('is_weekend')} AS weekend_events, {_f('is_business_hours')} AS business_hours_events,
             avg(session_duration_sec) AS avg_session_duration, {money_sum_sql("price")} AS total_price_exposure,
             count(DISTINCT country) AS unique_countries
      FROM ({ENRICH_RICH_SQL}) e GROUP BY device_type, browser) d
"""

SESSION_MONTHLY_SQL = f"""
SELECT year, month, count(*) AS sessions, avg(total_events) AS avg_events_per_session
FROM ({SESSIONS_LEAN_SQL}) s GROUP BY year, month
"""

SESSION_DAILY_SQL = f"""
SELECT *, {pct_sql('sessions_with_purchase', 'total_sessions')} AS conversion_rate,
       {pct_sql('bot_sessions', 'total_sessions')} AS bot_rate,
       {pct_sql('abandoned_carts', 'total_cart_adds + 0.01')} AS cart_abandonment_rate,
       CAST(year(session_date) AS INTEGER) AS year, CAST(month(session_date) AS INTEGER) AS month,
       now()::TIMESTAMP AS generated_at
FROM (SELECT session_date, country, primary_device, count(DISTINCT session_id) AS total_sessions,
             count(DISTINCT user_id) AS unique_users, avg(total_events) AS avg_events_per_session,
             avg(session_duration_min) AS avg_duration_min, avg(engagement_score) AS avg_engagement,
             CAST(sum(page_views) AS BIGINT) AS total_page_views,
             CAST(sum(product_views) AS BIGINT) AS total_product_views,
             CAST(sum(cart_adds) AS BIGINT) AS total_cart_adds, CAST(sum(purchases) AS BIGINT) AS total_purchases,
             {_f('has_purchase')} AS sessions_with_purchase, {_f('cart_abandoned')} AS abandoned_carts,
             {_f('is_bot_session')} AS bot_sessions
      FROM ({SESSIONS_RICH_SQL}) s GROUP BY ALL) d
"""

CONVERSION_FUNNEL_SQL = f"""
SELECT *, {pct_sql('sessions', 'visitors')} AS visitor_to_session_rate,
       {pct_sql('product_views', 'sessions')} AS session_to_view_rate,
       {pct_sql('cart_adds', 'product_views')} AS view_to_cart_rate,
       {pct_sql('cart_removes', 'cart_adds')} AS cart_abandonment_rate,
       {pct_sql('purchases', 'cart_adds')} AS cart_to_purchase_rate,
       {pct_sql('purchase_sessions', 'sessions')} AS overall_conversion_rate,
       {ratio_sql('total_revenue', 'visitors')} AS avg_revenue_per_visitor,
       CAST(year(event_date) AS INTEGER) AS year, CAST(month(event_date) AS INTEGER) AS month,
       now()::TIMESTAMP AS generated_at
FROM (SELECT event_date, count(DISTINCT user_id) AS visitors, count(DISTINCT session_id) AS sessions,
             {_c('browsing')} AS browsing_events, {_a('product_view')} AS product_views,
             {_a('add_to_cart')} AS cart_adds, {_a('remove_from_cart')} AS cart_removes,
             {_a('purchase')} AS purchases,
             count(DISTINCT session_id) FILTER (WHERE action = 'purchase') AS purchase_sessions,
             {money_sum_sql("price")} AS total_revenue, avg(session_duration_sec) AS avg_session_sec,
             {_f('is_weekend')} AS weekend_events
      FROM ({ENRICH_RICH_SQL}) e GROUP BY event_date) f
"""
