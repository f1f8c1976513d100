"""Star schema invariants and key stability."""

from narrata import grammar as g
from narrata.operators import metrics, star
from narrata.plans import jobs, refresh
from narrata.plans.silver import build_silver


def test_integrity_checks_are_all_zero(spark, data_dir):
    out = {r.check_name: r.violations for r in jobs.star_integrity_check(spark, f"{data_dir}/sf0.001").collect()}
    assert len(out) == 8 and set(out.values()) == {0}


def test_keys_do_not_depend_on_partitioning(spark, data_dir):
    silver = build_silver(spark.read.parquet(f"{data_dir}/sf0.001/narrative_lines.parquet")).silver
    a = {tuple(r[:-1]): r[-1] for r in star.dim_vehicle(silver).collect()}
    b = {tuple(r[:-1]): r[-1] for r in star.dim_vehicle(silver.repartition(7, "record")).collect()}
    assert a == b
    assert sorted(a.values()) == list(range(len(a)))


def test_kpis_from_star_equal_kpis_from_silver(spark, data_dir):
    silver = build_silver(spark.read.parquet(f"{data_dir}/sf0.001/narrative_lines.parquet")).silver
    fact = refresh.star_tables(silver)[g.FACT_TABLE]
    assert metrics.order_summary_kpis(fact).collect() == metrics.order_summary_kpis(silver).collect()


def test_full_refresh_twice_gives_same_tables(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    first = {r.table_name: r.row_count for r in jobs.full_refresh(spark, folder).collect()}
    snap = spark.table(g.FACT_TABLE).collect()
    second = {r.table_name: r.row_count for r in jobs.full_refresh(spark, folder).collect()}
    assert first == second and len(first) == 10
    assert sorted(snap) == sorted(spark.table(g.FACT_TABLE).collect())


def test_dimension_lookups_become_broadcast_joins(spark, data_dir):
    from narrata.session import reliable_checkpoint

    # Cut silver's own lineage so the plan holds only the star joins.
    silver = reliable_checkpoint(build_silver(spark.read.parquet(f"{data_dir}/sf0.001/narrative_lines.parquet")).silver)
    fact = refresh.star_tables(silver)[g.FACT_TABLE]
    fact.write.format("noop").mode("overwrite").save()
    fact.collect()
    plan = fact._jdf.queryExecution().executedPlan().toString()
    assert "isFinalPlan=true" in plan
    assert plan.count("BroadcastHashJoin") >= 3 and "SortMergeJoin" not in plan, plan
