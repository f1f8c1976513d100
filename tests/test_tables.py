"""Table-writing jobs: contents against DuckDB, keys, and row counts."""

import json

import pytest

from narrata import grammar as g
from narrata.operators import questions as q
from narrata.plans import answers, jobs
from narrata.plans import reference_sql as sql

from .compare import normalized
from .conftest import duck

BRONZE_WITHOUT_LOAD_TIME = """
SELECT DISTINCT value, file_path AS source_file, file_name, line_seq
FROM narrative_lines WHERE value <> ''
"""


def test_bronze_ingest_keeps_each_line_once(spark, data_dir):
    folder = f"{data_dir}/odd"
    got = jobs.bronze_ingest(spark, folder)
    assert got.select("ingestion_ts").distinct().count() == 1
    want = duck(folder).execute(BRONZE_WITHOUT_LOAD_TIME).df()
    assert normalized(got.drop("ingestion_ts").toPandas()) == normalized(want)


def test_dimensions_hold_distinct_members_with_dense_keys(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    con = duck(folder)
    for job, natural, key in (
        (jobs.dim_location, ["city", "country"], "location_key"),
        (jobs.dim_vehicle, ["vehicle_brand", "vehicle_model", "vehicle_color"], "vehicle_key"),
        (jobs.dim_transport, ["transport_mode"], "transport_key"),
    ):
        dim = job(spark, folder).toPandas()
        members = con.execute(sql.SILVER_ORDERS_WITHOUT_LOAD_TIME).df()[natural].drop_duplicates()
        assert normalized(dim[natural]) == normalized(members)
        assert sorted(dim[key]) == list(range(len(dim)))


def test_refresh_row_counts_match_the_tables(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    star = {r.table_name: r.row_count for r in jobs.star_schema_refresh(spark, folder).collect()}
    gold = {r.table_name: r.row_count for r in jobs.gold_refresh(spark, folder).collect()}
    assert set(star) == {g.DIM_DATE_TABLE, g.DIM_LOCATION_TABLE, g.DIM_VEHICLE_TABLE, g.DIM_TRANSPORT_TABLE, g.FACT_TABLE}
    assert gold[g.KPI_TABLE] == 1
    for name, n in {**star, **gold}.items():
        assert spark.table(name).count() == n
    assert star[g.FACT_TABLE] == spark.table(g.SILVER_TABLE).count()


def test_relation_audit_flags_other_relations(spark):
    t = "orders_silver.car_orders_clean"
    # Made-up model replies for the test.
    bodies = [
        f"SELECT city FROM {t} WHERE delay_days IN (SELECT id FROM secret.ids)",
        f"SELECT * FROM other_orders -- {t}",
        f"SELECT 1 FROM {t}; DROP TABLE {t}",
        f"SELECT count(*) FROM {t}",
    ]
    rows = [(i, i, 200, json.dumps({"choices": [{"message": {"content": b}}]})) for i, b in enumerate(bodies)]
    replies = spark.createDataFrame(rows, "reply_id bigint, question_id bigint, http_status int, body string")
    targets = spark.createDataFrame([("web", t)], "front_end string, target_table string")
    screened = q.screen_sql(q.extract_sql(q.extract_completion(replies)), targets)
    audit = {(r.reply_id, r.relation): (r.parses, r.flagged) for r in answers.relation_audit(spark, screened, t).collect()}
    assert audit == {
        (0, t): (True, False),
        (0, "secret.ids"): (True, True),
        (1, "other_orders"): (True, True),
        (2, None): (False, True),
        (3, t): (True, False),
    }


def test_a_result_outlives_the_table_it_was_built_from(spark):
    from narrata.sources import catalog

    catalog.create_layers(spark)
    name = "orders_gold.replaced"
    catalog.overwrite_table(spark.range(3).withColumnRenamed("id", "x"), name)
    before = spark.table(name)
    catalog.overwrite_table(before.selectExpr("x + 10 as y"), name)  # another schema, from the table itself
    catalog.fresh_table(spark, "orders_gold.emptied", "x BIGINT")
    assert sorted(r.x for r in before.collect()) == [0, 1, 2]
    assert sorted(r.y for r in spark.table(name).collect()) == [10, 11, 12]
    assert spark.table("orders_gold.emptied").count() == 0


def test_a_failed_refresh_leaves_all_tables_and_no_files(spark):
    from pyspark.sql import functions as F

    from narrata.sources import catalog

    catalog.create_layers(spark)
    names = ["orders_gold.pair_a", "orders_gold.pair_b"]
    catalog.overwrite_tables({n: spark.range(2) for n in names})
    versions = [f"{catalog.table_folder(spark, n)}-versions" for n in names]
    before = [catalog.folders_in(spark, v) for v in versions]
    broken = spark.range(1).select(F.raise_error(F.lit("made to fail")).cast("long").alias("id"))
    with pytest.raises(Exception, match="made to fail"):
        catalog.overwrite_tables({names[0]: spark.range(9), names[1]: broken})
    assert [spark.table(n).count() for n in names] == [2, 2]
    assert [catalog.folders_in(spark, v) for v in versions] == before


def test_star_check_is_readable_after_another_refresh(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    checks = jobs.star_integrity_check(spark, folder)
    jobs.dim_vehicle(spark, folder)
    jobs.star_schema_refresh(spark, folder)
    assert checks.count() > 0


def test_statements_run_with_null_columns_kept(spark, data_dir):
    jobs.silver_orders(spark, f"{data_dir}/sf0.001")
    t = g.SILVER_TABLE
    # Made-up statements for the test.
    statements = [f"SELECT city, NULL AS delay FROM {t} LIMIT 1", f"SELECT missing FROM {t}", f"SELECT * FROM secret.ids -- {t}"]
    rows = [(i, i, s, "accepted") for i, s in enumerate(statements)] + [(9, 9, statements[0], "accepted")]
    screened = spark.createDataFrame(rows, "reply_id bigint, question_id bigint, sql string, status string")
    got = {r.reply_id: r for r in answers.run_screened(spark, screened, t).collect()}
    assert {i: r.verdict for i, r in got.items()} == {0: "ran", 1: "failed", 2: "refused", 9: "ran"}
    stored = [json.loads(r.row_json) for r in spark.table(answers.ANSWERS_TABLE).collect()]
    assert len(stored) == 1 and "delay" in stored[0] and stored[0]["delay"] is None
