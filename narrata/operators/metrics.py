"""KPIs and analytics over the silver order table.

All are grouped aggregations (partial aggregation before the shuffle, so a hot
group costs one row per task, not its size) or small joins of aggregates.
Means skip NULLs and are NULL when nothing remains; late percentages are 100
times late rows over rows with a known late flag.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from narrata.operators.clean import is_valid


def late_pct(flag: str = "is_late_delivery") -> Column:
    """100 * late / known, NULL when no row has a known flag."""
    return F.avg(F.col(flag).cast("int")) * F.lit(100.0)


def count_true(flag: str) -> Column:
    return F.count(F.when(F.col(flag), F.lit(1)))


def order_summary_kpis(silver: DataFrame) -> DataFrame:
    """Exactly one row: order count, late percentage, mean delay, mean rating."""
    return silver.agg(
        F.count(F.lit(1)).alias("total_orders"),
        late_pct().alias("late_delivery_pct"),
        F.avg("delay_days").alias("avg_delay_days"),
        F.avg("rating").alias("avg_customer_rating"),
    )


def brand_performance(silver: DataFrame) -> DataFrame:
    """Per brand ('' included): orders, mean rating, mean delay."""
    return silver.groupBy("vehicle_brand").agg(
        F.count(F.lit(1)).alias("total_orders"),
        F.avg("rating").alias("avg_rating"),
        F.avg("delay_days").alias("avg_delay"),
    )


def monthly_avg_delay(silver: DataFrame) -> DataFrame:
    """Mean delay per calendar month of order date."""
    return silver.groupBy(
        F.year("order_date").alias("year"), F.month("order_date").alias("month")
    ).agg(F.avg("delay_days").alias("avg_delay"))


def highest_delay_dates(silver: DataFrame, limit: int | None = None) -> DataFrame:
    """Distinct order dates at the largest delay, ties kept.

    The maximum is a one-row aggregate, so the semi-join broadcasts a single
    row. ``limit`` optionally keeps the earliest dates only.
    """
    top = silver.agg(F.max("delay_days").alias("delay_days")).where(F.col("delay_days").isNotNull())
    out = silver.join(F.broadcast(top), "delay_days", "left_semi").select(
        "order_date", "delay_days"
    ).distinct()
    if limit is not None:
        out = out.orderBy("order_date").limit(limit)
    return out


def brand_monthly_trend(silver: DataFrame) -> DataFrame:
    """Orders and mean delay per brand and month, with the previous month's orders.

    The previous month is found by an equi-join on (brand, month index - 1)
    between two small aggregates, not by a window over a brand's history.
    """
    monthly = silver.groupBy(
        "vehicle_brand", F.year("order_date").alias("year"), F.month("order_date").alias("month")
    ).agg(F.count(F.lit(1)).alias("orders"), F.avg("delay_days").alias("avg_delay"))
    monthly = monthly.withColumn("month_index", F.col("year") * 12 + F.col("month") - 1)
    prev = monthly.select(
        "vehicle_brand",
        (F.col("month_index") + 1).alias("month_index"),
        F.col("orders").alias("prev_orders"),
    )
    return monthly.join(prev, ["vehicle_brand", "month_index"], "left").select(
        "vehicle_brand", "year", "month", "orders", "avg_delay",
        F.coalesce("prev_orders", F.lit(0)).cast("long").alias("prev_orders"),
    )


def check_flag_rates(silver: DataFrame) -> DataFrame:
    """Orders and late percentage per (inventory, payment) flag combination."""
    return silver.groupBy("inventory_verified", "payment_confirmed").agg(
        F.count(F.lit(1)).alias("orders"), late_pct().alias("late_pct")
    )


def duration_distribution(silver: DataFrame) -> DataFrame:
    """Histogram of order-to-departure days with a cumulative count.

    The histogram has one row per distinct day count (a small set), so the
    running total is a window over that aggregate, not over orders.
    """
    hist = silver.groupBy("delivery_duration_days").agg(
        F.count(F.lit(1)).alias("orders"), count_true("is_late_delivery").alias("late_orders")
    )
    w = Window.orderBy("delivery_duration_days").rowsBetween(Window.unboundedPreceding, 0)
    return hist.withColumn("cumulative_orders", F.sum("orders").over(w))


def vehicle_mix_by_country(silver: DataFrame) -> DataFrame:
    """Share of each (brand, model) within each country's orders."""
    mix = silver.groupBy("country", "vehicle_brand", "vehicle_model").agg(
        F.count(F.lit(1)).alias("orders")
    )
    totals = mix.groupBy("country").agg(F.sum("orders").alias("country_orders"))
    return mix.join(totals, "country").select(
        "country", "vehicle_brand", "vehicle_model", "orders",
        (F.col("orders") / F.col("country_orders")).alias("country_share"),
    )


def brand_rank_by_rating(silver: DataFrame) -> DataFrame:
    """Brands with a known rating, ranked by mean rating (ties share a rank)."""
    rated = silver.where(F.col("rating").isNotNull()).groupBy("vehicle_brand").agg(
        F.count(F.lit(1)).alias("rated_orders"), F.avg("rating").alias("avg_rating")
    )
    w = Window.orderBy(F.col("avg_rating").desc())
    return rated.withColumn("rating_rank", F.rank().over(w).cast("int"))


def mode_share_by_year(silver: DataFrame) -> DataFrame:
    """Share of each transport mode among each year's orders."""
    by = silver.groupBy(F.year("order_date").alias("year"), "transport_mode").agg(
        F.count(F.lit(1)).alias("orders")
    )
    totals = by.groupBy("year").agg(F.sum("orders").alias("year_orders"))
    return by.join(totals, "year").select(
        "year", "transport_mode", "orders", (F.col("orders") / F.col("year_orders")).alias("share")
    )


def delay_rollup_country_city(silver: DataFrame) -> DataFrame:
    """Orders and mean delay per (country, city), per country, and overall.

    The levels are sums and counts of the per-city aggregate. The grand total
    is an aggregate without keys, so it is present also for empty input.
    """
    cities = silver.groupBy("country", "city").agg(
        F.count(F.lit(1)).alias("orders"), F.sum("delay_days").alias("days"), F.count("delay_days").alias("known")
    )
    parts = F.sum("orders").alias("orders"), F.sum("days").alias("days"), F.sum("known").alias("known")
    countries = cities.groupBy("country").agg(*parts)
    levels = (
        cities.select(F.lit("city").alias("level"), "country", "city", "orders", "days", "known"),
        countries.select(F.lit("country"), "country", F.lit(None).cast("string"), "orders", "days", "known"),
        countries.agg(*parts).select(
            F.lit("all"), F.lit(None).cast("string"), F.lit(None).cast("string"), F.coalesce("orders", F.lit(0)), "days", "known"
        ),
    )
    rows = levels[0].union(levels[1]).union(levels[2])
    return rows.select("level", "country", "city", "orders", F.try_divide("days", "known").alias("avg_delay"))


# Main transport modes, as title-cased in silver, and their pivot columns.
MAIN_MODES = (
    ("Truck", "truck_orders"),
    ("Rail", "rail_orders"),
    ("Sea Freight", "sea_freight_orders"),
    ("Air Cargo", "air_cargo_orders"),
)


def brand_mode_pivot(silver: DataFrame) -> DataFrame:
    """Orders per brand spread over the main modes, the rest in ``other_orders``.

    Conditional counts in one aggregate: the pivot values are fixed, so no
    extra job is needed to discover them.
    """
    main = [m for m, _ in MAIN_MODES]
    cols = [F.count(F.when(F.col("transport_mode") == m, 1)).alias(c) for m, c in MAIN_MODES]
    other = F.count(
        F.when(~F.coalesce(F.col("transport_mode").isin(*main), F.lit(False)), 1)
    ).alias("other_orders")
    return silver.groupBy("vehicle_brand").agg(*cols, other)


def delay_by_transport_mode(silver: DataFrame) -> DataFrame:
    """Per mode: orders, mean delay, late percentage, mean delivery duration."""
    return silver.groupBy("transport_mode").agg(
        F.count(F.lit(1)).alias("orders"),
        F.avg("delay_days").alias("avg_delay"),
        late_pct().alias("late_pct"),
        F.avg("delivery_duration_days").alias("avg_duration"),
    )


def late_rate_by_country(silver: DataFrame) -> DataFrame:
    """Per country: orders, known delays, late orders, late percentage."""
    return silver.groupBy("country").agg(
        F.count(F.lit(1)).alias("orders"),
        F.count("is_late_delivery").alias("known_delay"),
        count_true("is_late_delivery").alias("late_orders"),
        late_pct().alias("late_pct"),
    )


def top_cities_by_orders(silver: DataFrame, k: int = 10) -> DataFrame:
    """(city, country) pairs ranked by orders; every pair ranked <= k, ties kept.

    Ranking runs over the per-pair aggregate (one row per pair), not orders.
    """
    counts = silver.groupBy("city", "country").agg(F.count(F.lit(1)).alias("orders"))
    w = Window.orderBy(F.col("orders").desc())
    return counts.withColumn("order_rank", F.rank().over(w).cast("int")).where(
        F.col("order_rank") <= k
    )


def rating_distribution(silver: DataFrame) -> DataFrame:
    """Orders per (max_rating, rating), NULLs as their own groups, with share."""
    counts = silver.groupBy("max_rating", "rating").agg(F.count(F.lit(1)).alias("orders"))
    total = F.sum("orders").over(Window.partitionBy())
    return counts.select(
        "max_rating", "rating", "orders", (F.col("orders") / total).alias("share")
    )


def orders_over_delay(silver: DataFrame, threshold: int = 20) -> DataFrame:
    """Orders whose delay exceeds ``threshold`` (NULL delays never qualify)."""
    return silver.where(F.col("delay_days") > F.lit(threshold)).select(
        "order_key", "order_date", "city", "country", "vehicle_brand", "vehicle_model",
        "transport_mode", "delay_days",
    )


def mode_delay_by_year(silver: DataFrame) -> DataFrame:
    """Per (year, mode): orders, mean delay, late orders."""
    return silver.groupBy(F.year("order_date").alias("year"), "transport_mode").agg(
        F.count(F.lit(1)).alias("orders"),
        F.avg("delay_days").alias("avg_delay"),
        count_true("is_late_delivery").alias("late_orders"),
    )


def top_color_by_city(silver: DataFrame) -> DataFrame:
    """Most ordered colour per (city, country), ties kept.

    The per-place maximum is joined back to the per-colour counts; both are
    aggregates, so a hot city costs nothing extra.
    """
    counts = silver.groupBy("city", "country", "vehicle_color").agg(
        F.count(F.lit(1)).alias("orders")
    )
    best = counts.groupBy("city", "country").agg(F.max("orders").alias("orders"))
    return counts.join(best, ["city", "country", "orders"], "left_semi").select(
        "city", "country", "vehicle_color", "orders"
    )


def late_orders_by_year(silver: DataFrame) -> DataFrame:
    """Late, on-time and unknown-delay counts per order year."""
    flag = F.col("is_late_delivery")
    return silver.groupBy(F.year("order_date").alias("year")).agg(
        F.count(F.lit(1)).alias("orders"),
        F.count(F.when(flag, 1)).alias("late"),
        F.count(F.when(~flag, 1)).alias("on_time"),
        F.count(F.when(flag.isNull(), 1)).alias("unknown"),
    )


def duplicate_records(extracted: DataFrame) -> DataFrame:
    """Silver records occurring at least twice: copies, first key, files.

    Silver rows are the extracted rows that pass validation, with ``record``
    unchanged, so the validated extracted rows (which still carry
    ``file_path``) give the groups directly, without joining silver back to the
    assembled records. The distinct-file count is planned as a two-level
    aggregation, so a record copied into many rows is still reduced per task.
    """
    return (
        extracted.where(is_valid())
        .groupBy("record")
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.min("order_key").alias("first_order_key"),
            F.countDistinct("file_path").alias("files"),
        )
        .where(F.col("copies") >= 2)
    )


# Extracted fields whose miss is counted, in output order.
MISSABLE_FIELDS = (
    "order_date", "city", "country", "vehicle_color", "vehicle_brand", "vehicle_model",
    "transport_mode", "shipment_date", "delay_days", "rating", "max_rating",
)


def field_miss_counts(extracted: DataFrame, fields=MISSABLE_FIELDS) -> DataFrame:
    """Per field, records where it is NULL or ''; one pass, then unpivoted."""
    aggs = [
        F.count(F.when(F.col(f).isNull() | (F.col(f).cast("string") == ""), 1)).alias(f)
        for f in fields
    ]
    wide = extracted.agg(F.count(F.lit(1)).alias("records"), *aggs)
    stacked = F.explode(
        F.array(*[F.struct(F.lit(f).alias("field"), F.col(f).alias("misses")) for f in fields])
    )
    return wide.select(stacked.alias("m"), "records").select("m.field", "m.misses", "records")


def orders_by_quarter(fact: DataFrame, dates: DataFrame) -> DataFrame:
    """Orders, late orders and mean rating per (year, quarter) of order date,
    through the star: fact joined to the date dimension on its key."""
    cal = dates.select(F.col("date_key").alias("order_date_key"), "year", "quarter")
    return fact.join(cal, "order_date_key").groupBy("year", "quarter").agg(
        F.count(F.lit(1)).alias("orders"),
        count_true("is_late_delivery").alias("late_orders"),
        F.avg("rating").alias("avg_rating"),
    )


def delay_quantiles_by_brand(silver: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per brand with a known delay: exact count, approximate median and p90.

    ``percentile_approx`` merges per-task sketches, so a brand holding a third
    of all orders is still summarized in parallel; the returned values are
    delays of the brand with rank error at most ``1/accuracy`` of its count.
    """
    known = silver.where(F.col("delay_days").isNotNull())
    q = F.percentile_approx("delay_days", [0.5, 0.9], accuracy)
    return known.groupBy("vehicle_brand").agg(
        F.count(F.lit(1)).alias("known_delays"), q.alias("q")
    ).select(
        "vehicle_brand", "known_delays",
        F.col("q")[0].cast("int").alias("p50"), F.col("q")[1].cast("int").alias("p90"),
    )


def approx_distinct_vehicles_by_country(silver: DataFrame) -> DataFrame:
    """Distinct (brand, model, colour) triples per country.

    Counted exactly in two levels: triples first, which each task reduces
    before the shuffle and which spreads a large country over all tasks, then
    the triples of each country.
    """
    triples = silver.groupBy("country", "vehicle_brand", "vehicle_model", "vehicle_color").agg(F.count(F.lit(1)))
    return triples.groupBy("country").agg(F.count(F.lit(1)).alias("distinct_vehicles"))


def approx_top_models(silver: DataFrame, support: float = 0.01) -> DataFrame:
    """(brand, model) pairs holding at least ``support`` of all orders.

    Counts come from one partially aggregated group-by (one row per pair per
    task before the shuffle), so they are exact; the one-row total is joined to
    them, which leaves the pairs where they are.
    """
    pairs = silver.groupBy("vehicle_brand", "vehicle_model").agg(F.count(F.lit(1)).alias("est_orders"))
    total = pairs.agg(F.sum("est_orders").alias("__total"))
    return pairs.join(F.broadcast(total), F.col("est_orders") >= F.lit(support) * F.col("__total")).drop("__total")


def file_parse_quality(extracted: DataFrame, fields=MISSABLE_FIELDS) -> DataFrame:
    """Per landed file: records, valid orders, and records missing each field.

    A producer that changes its wording shows up as one file (or one source's
    files) with a jump in one field's misses. One grouped aggregation; a file
    holding a third of all records is reduced per task before the shuffle.
    """
    misses = [
        F.count(F.when(F.col(f).isNull() | (F.col(f).cast("string") == ""), 1)).alias(f"{f}_misses")
        for f in fields
    ]
    return extracted.groupBy("file_path").agg(
        F.count(F.lit(1)).alias("records"),
        F.count(F.when(is_valid(), 1)).alias("valid_orders"),
        *misses,
    )


def mode_delay_trend_by_quarter(fact: DataFrame, dates: DataFrame, transport: DataFrame) -> DataFrame:
    """Mean delay and orders per transport mode and quarter, through the star,
    with the same mode's mean delay in the quarter before (NULL when it had no
    known delay or no orders).

    The fact is joined to the date dimension on its key and to the transport
    dimension on its surrogate key; the previous quarter is an equi-join of the
    per-quarter aggregate on (mode, quarter index - 1).
    """
    cal = dates.select(F.col("date_key").alias("order_date_key"), "year", "quarter")
    per_q = (
        fact.join(cal, "order_date_key")
        .join(transport, "transport_key")
        .groupBy("transport_mode", "year", "quarter")
        .agg(F.count(F.lit(1)).alias("orders"), F.avg("delay_days").alias("avg_delay"))
        .withColumn("q_index", F.col("year") * 4 + F.col("quarter") - 1)
    )
    prev = per_q.select(
        "transport_mode", (F.col("q_index") + 1).alias("q_index"), F.col("avg_delay").alias("prev_avg_delay")
    )
    return per_q.join(prev, ["transport_mode", "q_index"], "left").select(
        "transport_mode", "year", "quarter", "orders", "avg_delay", "prev_avg_delay"
    )


def orders_awaiting_dispatch(silver: DataFrame) -> DataFrame:
    """Per day and transport mode, the orders placed by then that had not departed.

    An order waits from its order date to the day before its shipment date.
    Orders aren't repeated for each day: arrivals and departures are summed per
    day and mode, running sums give the backlog after each of these days, and
    it lasts until the next. Days without a waiting order have no row.
    """
    waiting = silver.where(F.col("shipment_date") > F.col("order_date"))
    change = F.explode(F.array(
        F.struct(F.col("order_date").alias("date"), F.lit(1).alias("by")),
        F.struct(F.col("shipment_date").alias("date"), F.lit(-1).alias("by")),
    ))
    changes = waiting.select("transport_mode", change.alias("change")).groupBy("transport_mode", "change.date").agg(
        F.sum("change.by").alias("by")
    )
    days = Window.partitionBy("transport_mode").orderBy("date")
    backlog = changes.select(
        "transport_mode", "date", F.sum("by").over(days).alias("waiting_orders"), F.lead("date").over(days).alias("until")
    ).where(F.col("waiting_orders") > 0)
    return backlog.select(
        F.explode(F.sequence("date", F.date_sub("until", 1))).alias("date"), "transport_mode", "waiting_orders"
    )
