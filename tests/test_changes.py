"""Grammar changes, cached statements and order backlogs on small made-up rows."""

from datetime import date, datetime

from narrata import grammar as g
from narrata.operators import metrics, questions
from narrata.operators.extract import changed_values

ORDER = "On March 3, 2021, a customer from {city}, {country} placed an order for a red {brand} K7. It left by dispatch via rail. It departed on March 9, 2021."


def test_only_changed_values_are_listed(spark):
    rows = [
        (0, ORDER.format(city="Leeds", country="Wales", brand="Orvane")),
        (1, ORDER.format(city="Łódź", country="Polska", brand="Škava")),
        (2, ORDER.format(city="Saint-Malo", country="France", brand="Orvane")),
        (3, ""),
        (4, None),
    ]
    records = spark.createDataFrame(rows, "order_key long, record string")
    found = {(r.order_key, r.field): tuple(r)[2:] for r in changed_values(records, g.ANY_SCRIPT_FIELDS).collect()}
    assert found == {
        (1, "city"): ("", "Łódź", False, True),
        (1, "country"): ("", "Polska", False, True),
        (1, "vehicle_brand"): ("", "Škava", False, True),
        (1, "vehicle_model"): ("", "K7", False, True),
    }
    assert changed_values(records, g.ORDER_FIELDS).count() == 0


def test_most_frequent_statement_wins_then_latest_then_smaller(spark):
    asked = [(1, "Average  delay?"), (2, "average delay? "), (3, "Cities"), (4, "Modes"), (5, " "), (6, None), (7, "Unanswered")]
    replies = [
        (10, 1, "a", 1), (11, 2, "b", 2), (12, 2, "b", 3), (12, 2, "b", 3),
        (20, 3, "x", 1), (21, 3, "y", 2), (30, 4, "n", 5), (31, 4, "m", 5), (40, 5, "z", 1), (50, 99, "z", 1),
    ]
    logged = spark.createDataFrame([(r, datetime(2024, 1, t)) for r, _, _, t in replies], "reply_id long, requested_at timestamp")
    screened = spark.createDataFrame(
        [(r, i, s, "accepted") for r, i, s, _ in sorted(set(replies))] + [(60, 7, "", "empty")],
        "reply_id long, question_id long, sql string, status string",
    )
    cache = questions.statement_cache(spark.createDataFrame(asked, "question_id long, question string"), logged, screened)
    assert {tuple(r) for r in cache.collect()} == {("average delay?", "b", 2, 3, 2), ("cities", "y", 1, 2, 1), ("modes", "m", 1, 2, 1)}


def test_orders_wait_until_the_day_before_departure(spark):
    days = [("Rail", 1, 4), ("Rail", 3, 5), ("Rail", 9, 10), ("Rail", 6, 6), ("Sea", 8, 2), ("", 2, 3)]
    silver = spark.createDataFrame(
        [(m, date(2024, 1, a), date(2024, 1, b)) for m, a, b in days], "transport_mode string, order_date date, shipment_date date"
    )
    found = {(r.transport_mode, r.date.day): r.waiting_orders for r in metrics.orders_awaiting_dispatch(silver).collect()}
    assert found == {("Rail", 1): 1, ("Rail", 2): 1, ("Rail", 3): 2, ("Rail", 4): 1, ("Rail", 9): 1, ("", 2): 1}
