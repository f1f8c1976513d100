"""Tables that belong together are replaced together or not at all."""

import pytest

from narrata import grammar as g
from narrata.operators import star
from narrata.plans import jobs, refresh
from narrata.sources import catalog

STAR = [g.DIM_DATE_TABLE, g.DIM_LOCATION_TABLE, g.DIM_VEHICLE_TABLE, g.DIM_TRANSPORT_TABLE, g.FACT_TABLE]


def contents(spark):
    return {name: sorted(spark.table(name).collect(), key=repr) for name in STAR}


def test_a_failed_fact_leaves_the_whole_old_star(spark, data_dir, monkeypatch):
    silver = jobs.silver_orders(spark, f"{data_dir}/sf0.001")
    refresh.refresh_star(spark, silver.where("order_key % 3 = 0"))
    before = contents(spark)

    def broken(orders, *dimensions):
        return fact(orders, *dimensions).selectExpr("*", "raise_error('made to fail') as broken")

    fact = star.fact_orders
    monkeypatch.setattr(star, "fact_orders", broken)
    with pytest.raises(Exception, match="made to fail"):
        refresh.refresh_star(spark, silver)
    assert contents(spark) == before


def test_tables_shown_before_a_failed_one_are_taken_back(spark, monkeypatch):
    catalog.create_layers(spark)
    names = ["orders_gold.shown_first", "orders_gold.shown_new", "orders_gold.shown_last"]
    catalog.overwrite_tables({names[0]: spark.range(2), names[2]: spark.range(2)})
    point = catalog.point_table

    def failing(spark, name, path, *more):
        if name == names[2] and "made-to-fail" not in failed:
            failed.append("made-to-fail")
            raise RuntimeError("catalog unavailable")
        point(spark, name, path, *more)

    failed = []
    monkeypatch.setattr(catalog, "point_table", failing)
    with pytest.raises(RuntimeError, match="catalog unavailable"):
        catalog.overwrite_tables({names[0]: spark.range(5), names[1]: spark.range(5), names[2]: spark.range(5)})
    assert [spark.table(names[i]).count() for i in (0, 2)] == [2, 2]
    assert not spark.catalog.tableExists(names[1])
