"""Named jobs over a folder of landed inputs.

Every job is a function of ``(spark, folder)``: it reads the input tables from
``folder`` (``<folder>/<table>.parquet``), runs on Spark and returns a
DataFrame. Jobs whose purpose is a table refresh write their tables to the
session catalog and return what they wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from narrata import grammar as g
from narrata.operators import files, metrics, star
from narrata.operators.bronze import bronze_lines
from narrata.operators.extract import changed_values
from narrata.operators import questions as q
from narrata.plans import answers, refresh
from narrata.plans.silver import SilverParts, build_silver
from narrata.sources.catalog import create_layers, overwrite_table
from narrata.session import reliable_checkpoint
from narrata.sources.inputs import narrative_lines, read_input


def _parts(spark: SparkSession, folder: str) -> SilverParts:
    return build_silver(narrative_lines(spark, folder))


def _silver(spark: SparkSession, folder: str) -> DataFrame:
    return _parts(spark, folder).silver


def _silver_shared(spark: SparkSession, folder: str) -> DataFrame:
    """Silver without its text, for jobs that read it several times (dimensions
    and fact): extracted once and checkpointed, instead of re-running the field
    extraction for every consumer."""
    return reliable_checkpoint(_silver(spark, folder).drop("record"))


# --- bronze and silver -------------------------------------------------------


def bronze_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Replace the bronze table with the landed lines and return it."""
    refresh.refresh_bronze(spark, narrative_lines(spark, folder))
    return spark.table(g.BRONZE_TABLE)


def assemble_records(spark: SparkSession, folder: str) -> DataFrame:
    """Order records rebuilt from the landed lines, with reproducible keys."""
    return _parts(spark, folder).assembled


def extract_fields(spark: SparkSession, folder: str) -> DataFrame:
    """Typed fields of every assembled record, before validation."""
    return _parts(spark, folder).extracted


def silver_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Parse bronze lines into the silver table (and its quarantine); return silver."""
    create_layers(spark)
    bronze = bronze_lines(narrative_lines(spark, folder))
    refresh.refresh_silver(spark, bronze)
    return spark.table(g.SILVER_TABLE)


def rejected_records(spark: SparkSession, folder: str) -> DataFrame:
    """Write and return the quarantine of records that fail validation."""
    create_layers(spark)
    parts = _parts(spark, folder)
    overwrite_table(parts.rejected, g.REJECTED_TABLE)
    return spark.table(g.REJECTED_TABLE)


def file_lineage_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per landed file: lines, records, valid orders and lineage times."""
    lines = narrative_lines(spark, folder)
    return files.file_lineage_summary(lines, build_silver(lines).extracted)


def redelivered_files(spark: SparkSession, folder: str) -> DataFrame:
    """File names landed under several paths, and whether the copies agree."""
    return files.redelivered_files(narrative_lines(spark, folder))


def duplicate_records(spark: SparkSession, folder: str) -> DataFrame:
    """Silver records that occur more than once."""
    return metrics.duplicate_records(_parts(spark, folder).extracted)


def field_miss_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Per extracted field, records where it is missing."""
    return metrics.field_miss_counts(_parts(spark, folder).extracted)


def grammar_change_preview(spark: SparkSession, folder: str) -> DataFrame:
    """Field values that would change if names could hold letters of any script."""
    return changed_values(_parts(spark, folder).assembled, g.ANY_SCRIPT_FIELDS)


# --- gold and analytics ------------------------------------------------------


def order_summary_kpis(spark: SparkSession, folder: str) -> DataFrame:
    """Write and return the one-row KPI summary."""
    create_layers(spark)
    overwrite_table(metrics.order_summary_kpis(_silver(spark, folder)), g.KPI_TABLE)
    return spark.table(g.KPI_TABLE)


def brand_performance(spark: SparkSession, folder: str) -> DataFrame:
    """Write and return per-brand orders, mean rating and mean delay."""
    create_layers(spark)
    overwrite_table(metrics.brand_performance(_silver(spark, folder)), g.BRAND_TABLE)
    return spark.table(g.BRAND_TABLE)


def gold_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild both gold tables from the silver table."""
    silver = silver_orders(spark, folder)
    return refresh.table_counts(spark, refresh.refresh_gold(spark, silver))


def monthly_avg_delay(spark: SparkSession, folder: str) -> DataFrame:
    """Mean delay per calendar month of order date."""
    return metrics.monthly_avg_delay(_silver(spark, folder))


def highest_delay_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct order dates at the largest delay, ties kept."""
    return metrics.highest_delay_dates(_silver(spark, folder))


def brand_monthly_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Orders and mean delay per brand and month, with the previous month's orders."""
    return metrics.brand_monthly_trend(_silver(spark, folder))


def check_flag_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Orders and late percentage per (inventory, payment) flag combination."""
    return metrics.check_flag_rates(_silver(spark, folder))


def duration_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Histogram of order-to-departure days with a cumulative count."""
    return metrics.duration_distribution(_silver(spark, folder))


def vehicle_mix_by_country(spark: SparkSession, folder: str) -> DataFrame:
    """Share of each (brand, model) within each country's orders."""
    return metrics.vehicle_mix_by_country(_silver(spark, folder))


def brand_rank_by_rating(spark: SparkSession, folder: str) -> DataFrame:
    """Brands with a known rating, ranked by mean rating (ties share a rank)."""
    return metrics.brand_rank_by_rating(_silver(spark, folder))


def mode_share_by_year(spark: SparkSession, folder: str) -> DataFrame:
    """Share of each transport mode among each year's orders."""
    return metrics.mode_share_by_year(_silver(spark, folder))


def delay_rollup_country_city(spark: SparkSession, folder: str) -> DataFrame:
    """Orders and mean delay per (country, city), per country, and overall."""
    return metrics.delay_rollup_country_city(_silver(spark, folder))


def brand_mode_pivot(spark: SparkSession, folder: str) -> DataFrame:
    """Orders per brand spread over the main modes, the rest in ``other_orders``."""
    return metrics.brand_mode_pivot(_silver(spark, folder))


def delay_by_transport_mode(spark: SparkSession, folder: str) -> DataFrame:
    """Per mode: orders, mean delay, late percentage, mean delivery duration."""
    return metrics.delay_by_transport_mode(_silver(spark, folder))


def late_rate_by_country(spark: SparkSession, folder: str) -> DataFrame:
    """Per country: orders, known delays, late orders, late percentage."""
    return metrics.late_rate_by_country(_silver(spark, folder))


def top_cities_by_orders(spark: SparkSession, folder: str) -> DataFrame:
    """(city, country) pairs ranked by orders; every pair ranked <= k, ties kept."""
    return metrics.top_cities_by_orders(_silver(spark, folder))


def rating_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Orders per (max_rating, rating), NULLs as their own groups, with share."""
    return metrics.rating_distribution(_silver(spark, folder))


def orders_over_delay(spark: SparkSession, folder: str, threshold: int = 20) -> DataFrame:
    """Orders whose delay exceeds ``threshold`` (NULL delays never qualify)."""
    return metrics.orders_over_delay(_silver(spark, folder), threshold)


def mode_delay_by_year(spark: SparkSession, folder: str) -> DataFrame:
    """Per (year, mode): orders, mean delay, late orders."""
    return metrics.mode_delay_by_year(_silver(spark, folder))


def top_color_by_city(spark: SparkSession, folder: str) -> DataFrame:
    """Most ordered colour per (city, country), ties kept."""
    return metrics.top_color_by_city(_silver(spark, folder))


def late_orders_by_year(spark: SparkSession, folder: str) -> DataFrame:
    """Late, on-time and unknown-delay counts per order year."""
    return metrics.late_orders_by_year(_silver(spark, folder))


# --- star schema -------------------------------------------------------------


def _write_one(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    create_layers(spark)
    overwrite_table(df, name)
    return spark.table(name)


def dim_date(spark: SparkSession, folder: str) -> DataFrame:
    """Write and return the date dimension of observed order and shipment dates."""
    return _write_one(spark, star.dim_date(_silver(spark, folder)), g.DIM_DATE_TABLE)


def dim_location(spark: SparkSession, folder: str) -> DataFrame:
    """Write and return distinct (city, country) pairs with surrogate keys."""
    return _write_one(spark, star.dim_location(_silver(spark, folder)), g.DIM_LOCATION_TABLE)


def dim_vehicle(spark: SparkSession, folder: str) -> DataFrame:
    """Write and return distinct (brand, model, colour) with surrogate keys."""
    return _write_one(spark, star.dim_vehicle(_silver(spark, folder)), g.DIM_VEHICLE_TABLE)


def dim_transport(spark: SparkSession, folder: str) -> DataFrame:
    """Write and return distinct transport modes with surrogate keys."""
    return _write_one(spark, star.dim_transport(_silver(spark, folder)), g.DIM_TRANSPORT_TABLE)


def fact_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Write and return the fact table (its dimensions are written with it)."""
    refresh.refresh_star(spark, _silver_shared(spark, folder))
    return spark.table(g.FACT_TABLE)


def star_schema_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild the four dimensions and the fact from the silver table."""
    silver = silver_orders(spark, folder)
    return refresh.table_counts(spark, refresh.refresh_star(spark, silver))


def star_integrity_check(spark: SparkSession, folder: str) -> DataFrame:
    """Refresh the star schema, then check counts, key uniqueness and foreign keys."""
    star_schema_refresh(spark, folder)
    t = spark.table
    return star.star_integrity_checks(
        t(g.SILVER_TABLE), t(g.DIM_DATE_TABLE), t(g.DIM_LOCATION_TABLE),
        t(g.DIM_VEHICLE_TABLE), t(g.DIM_TRANSPORT_TABLE), t(g.FACT_TABLE),
    )


def kpis_from_star(spark: SparkSession, folder: str) -> DataFrame:
    """The summary KPIs computed from the fact table alone."""
    return metrics.order_summary_kpis(fact_orders(spark, folder))


def orders_by_quarter(spark: SparkSession, folder: str) -> DataFrame:
    """Orders, late orders and mean rating per (year, quarter), via the star."""
    return metrics.orders_by_quarter(fact_orders(spark, folder), spark.table(g.DIM_DATE_TABLE))


def full_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild bronze, silver, star and gold tables from the landed lines."""
    return refresh.refresh_all(spark, narrative_lines(spark, folder))


def refresh_without_redeliveries(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild silver and gold without files that were landed again unchanged; return silver."""
    refresh.refresh_without_redeliveries(spark, narrative_lines(spark, folder))
    return spark.table(g.SILVER_TABLE)


def text_folder_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild all tables from the order narratives in the text files of ``folder``; return silver."""
    refresh.refresh_from_text(spark, folder)
    return spark.table(g.SILVER_TABLE)


def delay_quantiles_by_brand(spark: SparkSession, folder: str) -> DataFrame:
    """Per brand with a known delay: exact count, approximate median and p90."""
    return metrics.delay_quantiles_by_brand(_silver(spark, folder))


def approx_distinct_vehicles_by_country(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct (brand, model, colour) triples per country."""
    return metrics.approx_distinct_vehicles_by_country(_silver(spark, folder))


def approx_top_models(spark: SparkSession, folder: str) -> DataFrame:
    """(brand, model) pairs holding at least ``support`` of all orders."""
    return metrics.approx_top_models(_silver(spark, folder))


# --- questions and model replies ---------------------------------------------


def _questions(spark: SparkSession, folder: str) -> DataFrame:
    return read_input(spark, folder, "chat_questions")


def _replies(spark: SparkSession, folder: str) -> DataFrame:
    return read_input(spark, folder, "model_replies")


def _targets(spark: SparkSession, folder: str) -> DataFrame:
    return read_input(spark, folder, "prompt_targets")


def _screened(spark: SparkSession, folder: str) -> DataFrame:
    sqls = q.extract_sql(q.extract_completion(_replies(spark, folder)))
    return q.screen_sql(sqls, _targets(spark, folder))


def _allowed(spark: SparkSession, folder: str) -> str:
    row = q.allowed_table(_targets(spark, folder)).first()
    return row["allowed_table"] if row else ""


def build_prompts(spark: SparkSession, folder: str) -> DataFrame:
    """One prompt and JSON model request per answerable question."""
    return q.build_prompts(_questions(spark, folder), _targets(spark, folder))


def extract_completion(spark: SparkSession, folder: str) -> DataFrame:
    """First choice's text of every distinct logged model reply."""
    return q.extract_completion(_replies(spark, folder))


def extract_sql(spark: SparkSession, folder: str) -> DataFrame:
    """The SQL statement in every distinct logged model reply."""
    return q.extract_sql(q.extract_completion(_replies(spark, folder)))


def screen_sql(spark: SparkSession, folder: str) -> DataFrame:
    """Text screen of every extracted statement."""
    return _screened(spark, folder)


def latest_reply_per_question(spark: SparkSession, folder: str) -> DataFrame:
    """The last attempt per question (largest attempt, then reply_id)."""
    return q.latest_reply_per_question(_replies(spark, folder))


def reply_outcomes_by_day(spark: SparkSession, folder: str) -> DataFrame:
    """Attempts and distinct questions per UTC day and call outcome."""
    return q.reply_outcomes_by_day(_replies(spark, folder))


def reply_latency_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Daily reply count and approximate median and 95th percentile latency (ms)."""
    return q.reply_latency_quantiles(_replies(spark, folder))


def unanswered_questions(spark: SparkSession, folder: str) -> DataFrame:
    """Questions with no accepted statement, with their number of replies."""
    return q.unanswered_questions(_questions(spark, folder), _replies(spark, folder), _screened(spark, folder))


def question_frequency(spark: SparkSession, folder: str) -> DataFrame:
    """Most asked questions after lower-casing and collapsing Unicode white space."""
    return q.question_frequency(_questions(spark, folder))


def statement_cache(spark: SparkSession, folder: str) -> DataFrame:
    """Write and return the most frequent accepted SQL for each wording of a question."""
    create_layers(spark)
    cache = q.statement_cache(_questions(spark, folder), _replies(spark, folder), _screened(spark, folder))
    overwrite_table(cache, g.STATEMENT_CACHE_TABLE)
    return spark.table(g.STATEMENT_CACHE_TABLE)


def run_screened_sql(spark: SparkSession, folder: str) -> DataFrame:
    """Refresh silver, then check and run every accepted logged statement on it."""
    silver_orders(spark, folder)
    return answers.run_screened(spark, _screened(spark, folder), _allowed(spark, folder))


def sql_relation_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Relations read by every accepted logged statement, flagged when not allowed."""
    return answers.relation_audit(spark, _screened(spark, folder), _allowed(spark, folder))


def file_parse_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Per landed file: records, valid orders and misses per extracted field."""
    return metrics.file_parse_quality(_parts(spark, folder).extracted)


def mode_delay_trend_by_quarter(spark: SparkSession, folder: str) -> DataFrame:
    """Mean delay per transport mode and quarter via the star, with the previous quarter's."""
    fact = fact_orders(spark, folder)
    return metrics.mode_delay_trend_by_quarter(fact, spark.table(g.DIM_DATE_TABLE), spark.table(g.DIM_TRANSPORT_TABLE))


def orders_awaiting_dispatch(spark: SparkSession, folder: str) -> DataFrame:
    """Backlog of orders that had not departed, per day and transport mode."""
    return metrics.orders_awaiting_dispatch(_silver(spark, folder))
