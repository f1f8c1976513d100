"""Every query with reference SQL returns exactly what DuckDB computes from the rules."""

import pytest

from narrata.plans import jobs
from narrata.plans import reference_sql as sql
from narrata.streaming import jobs as stream_jobs

from .compare import assert_same
from .conftest import duck

CASES = {
    "assemble_records": (jobs.assemble_records, sql.ASSEMBLED_RECORDS),
    "extract_fields": (jobs.extract_fields, sql.EXTRACTED_FIELDS),
    "rejected_records": (jobs.rejected_records, sql.REJECTED_RECORDS),
    "file_lineage_summary": (jobs.file_lineage_summary, sql.FILE_LINEAGE_SUMMARY),
    "redelivered_files": (jobs.redelivered_files, sql.REDELIVERED_FILES),
    "duplicate_records": (jobs.duplicate_records, sql.DUPLICATE_RECORDS),
    "field_miss_counts": (jobs.field_miss_counts, sql.FIELD_MISS_COUNTS),
    "file_parse_quality": (jobs.file_parse_quality, sql.FILE_PARSE_QUALITY),
    "order_summary_kpis": (jobs.order_summary_kpis, sql.ORDER_SUMMARY_KPIS),
    "brand_performance": (jobs.brand_performance, sql.BRAND_PERFORMANCE),
    "monthly_avg_delay": (jobs.monthly_avg_delay, sql.MONTHLY_AVG_DELAY),
    "highest_delay_dates": (jobs.highest_delay_dates, sql.HIGHEST_DELAY_DATES),
    "brand_monthly_trend": (jobs.brand_monthly_trend, sql.BRAND_MONTHLY_TREND),
    "check_flag_rates": (jobs.check_flag_rates, sql.CHECK_FLAG_RATES),
    "duration_distribution": (jobs.duration_distribution, sql.DURATION_DISTRIBUTION),
    "vehicle_mix_by_country": (jobs.vehicle_mix_by_country, sql.VEHICLE_MIX_BY_COUNTRY),
    "brand_rank_by_rating": (jobs.brand_rank_by_rating, sql.BRAND_RANK_BY_RATING),
    "mode_share_by_year": (jobs.mode_share_by_year, sql.MODE_SHARE_BY_YEAR),
    "delay_rollup_country_city": (jobs.delay_rollup_country_city, sql.DELAY_ROLLUP_COUNTRY_CITY),
    "brand_mode_pivot": (jobs.brand_mode_pivot, sql.BRAND_MODE_PIVOT),
    "delay_by_transport_mode": (jobs.delay_by_transport_mode, sql.DELAY_BY_TRANSPORT_MODE),
    "late_rate_by_country": (jobs.late_rate_by_country, sql.LATE_RATE_BY_COUNTRY),
    "top_cities_by_orders": (jobs.top_cities_by_orders, sql.TOP_CITIES_BY_ORDERS),
    "rating_distribution": (jobs.rating_distribution, sql.RATING_DISTRIBUTION),
    "orders_over_delay": (jobs.orders_over_delay, sql.ORDERS_OVER_DELAY),
    "mode_delay_by_year": (jobs.mode_delay_by_year, sql.MODE_DELAY_BY_YEAR),
    "top_color_by_city": (jobs.top_color_by_city, sql.TOP_COLOR_BY_CITY),
    "late_orders_by_year": (jobs.late_orders_by_year, sql.LATE_ORDERS_BY_YEAR),
    "dim_date": (jobs.dim_date, sql.DIM_DATE),
    "kpis_from_star": (jobs.kpis_from_star, sql.KPIS_FROM_STAR),
    "orders_by_quarter": (jobs.orders_by_quarter, sql.ORDERS_BY_QUARTER),
    "mode_delay_trend_by_quarter": (jobs.mode_delay_trend_by_quarter, sql.MODE_DELAY_TREND_BY_QUARTER),
    "extract_completion": (jobs.extract_completion, sql.EXTRACT_COMPLETION),
    "extract_sql": (jobs.extract_sql, sql.EXTRACT_SQL),
    "screen_sql": (jobs.screen_sql, sql.SCREEN_SQL),
    "latest_reply_per_question": (jobs.latest_reply_per_question, sql.LATEST_REPLY_PER_QUESTION),
    "reply_outcomes_by_day": (jobs.reply_outcomes_by_day, sql.REPLY_OUTCOMES_BY_DAY),
    "unanswered_questions": (jobs.unanswered_questions, sql.UNANSWERED_QUESTIONS),
    "question_frequency": (jobs.question_frequency, sql.QUESTION_FREQUENCY),
    "grammar_change_preview": (jobs.grammar_change_preview, sql.GRAMMAR_CHANGE_PREVIEW),
    "statement_cache": (jobs.statement_cache, sql.STATEMENT_CACHE),
    "orders_awaiting_dispatch": (jobs.orders_awaiting_dispatch, sql.ORDERS_AWAITING_DISPATCH),
    "lines_ingested_per_hour_stream": (stream_jobs.lines_ingested_per_hour_stream, sql.LINES_INGESTED_PER_HOUR_STREAM),
    "question_volume_stream": (stream_jobs.question_volume_stream, sql.QUESTION_VOLUME_STREAM),
    "reply_screening_stream": (stream_jobs.reply_screening_stream, sql.REPLY_SCREENING_STREAM),
}


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_query_matches_reference_sql(spark, data_dir, scale, name):
    folder = f"{data_dir}/{scale}"
    job, reference = CASES[name]
    assert_same(job(spark, folder), duck(folder).execute(reference).df())


def test_silver_without_load_time_matches(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    silver = jobs.silver_orders(spark, folder).drop("record_created_at")
    assert_same(silver, duck(folder).execute(sql.SILVER_ORDERS_WITHOUT_LOAD_TIME).df())
