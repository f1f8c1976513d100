"""Field extraction and silver rules on hand-written records (made up for the test)."""

from narrata.operators.clean import clean_orders, rejected_orders
from narrata.operators.extract import extract_fields

BASE = (
    "On March 3, 2021, a customer from Leeds, United Kingdom placed an order for a red Orvane K7. "
    "It cleared inventory verification and payment confirmation before dispatch via rail. "
    "The shipment departed on March 9, 2021 with a delay of 4 days. "
    "The buyer gave a rating of 3 out of 5. The file closed after final release."
)


def extracted(spark, records):
    df = spark.createDataFrame([(i, "/f.txt", r) for i, r in enumerate(records)], "order_key bigint, file_path string, record string")
    return extract_fields(df)


def one(spark, record):
    return extracted(spark, [record]).collect()[0]


def test_base_record(spark):
    r = one(spark, BASE)
    assert (r.city, r.country, r.vehicle_color, r.vehicle_brand, r.vehicle_model) == ("Leeds", "United Kingdom", "red", "Orvane", "K7")
    assert (r.transport_mode, r.delay_days, r.rating, r.max_rating) == ("rail", 4, 3, 5)
    assert r.inventory_verified and r.payment_confirmed
    assert str(r.order_date) == "2021-03-03" and str(r.shipment_date) == "2021-03-09"


def test_dates_numbers_and_flags_edge_cases(spark):
    cases = {
        BASE.replace("On March 3, 2021", "On Mar 5, 2024"): ("order_date", None),
        BASE.replace("March 9, 2021", "February 30, 2022"): ("shipment_date", None),
        BASE.replace("delay of 4 days", "delay of 99999999999 days"): ("delay_days", None),
        BASE.replace("delay of 4 days", "delay of 1 day"): ("delay_days", None),
        BASE.replace("rating of 3 out of 5", "rating of 4.5 out of 5"): ("rating", None),
        BASE.replace("rating of 3 out of 5", "rating of 7 out of 10"): ("max_rating", 10),
        BASE.replace("customer from Leeds, United Kingdom", "customer from Bissau, Guinea-Bissau"): ("country", ""),
        BASE.replace("dispatch via rail.", "dispatch via truck from the plant."): ("transport_mode", "truck from the plant"),
        BASE.replace("dispatch via rail.", "dispatch via truck, then rail."): ("transport_mode", ""),
        BASE.replace("a red Orvane K7", "a Red Land Rover Defender"): ("vehicle_model", "Rover"),
        BASE.replace("a red Orvane K7", "a Red Mercedes-Benz C300"): ("vehicle_brand", "Mercedes"),
        BASE.replace("a red Orvane K7", "an Orange Audi A4"): ("vehicle_color", ""),
        BASE.replace("inventory verification", "failed inventory verification"): ("inventory_verified", True),
        BASE.replace("inventory verification", "Inventory verification"): ("inventory_verified", False),
    }
    rows = extracted(spark, list(cases)).orderBy("order_key").collect()
    for row, (field, expected) in zip(rows, cases.values()):
        assert row[field] == expected, (field, row.record)


def test_silver_validation_casing_and_derived_columns(spark):
    records = [
        BASE,
        BASE.replace("customer from Leeds", "customer from São Paulo"),  # non-ASCII city is a miss
        BASE.replace("On March 3, 2021", "On an unknown date"),
        BASE.replace("March 9, 2021", "March 1, 2021").replace("delay of 4 days", "delay of 0 days"),
        BASE.replace(" with a delay of 4 days", ""),
        BASE.replace("a red Orvane K7", "a BLACK bMW x5").replace("dispatch via rail", "dispatch via AIR CARGO"),
    ]
    ex = extracted(spark, records)
    silver = {r.order_key: r for r in clean_orders(ex).collect()}
    assert sorted(silver) == [0, 3, 4, 5]
    assert silver[0].country == "UNITED KINGDOM" and silver[0].delivery_duration_days == 6
    assert silver[0].is_late_delivery is True
    assert silver[3].delivery_duration_days == -2 and silver[3].is_late_delivery is False
    assert silver[4].delay_days is None and silver[4].is_late_delivery is None
    assert (silver[5].vehicle_color, silver[5].vehicle_brand, silver[5].vehicle_model) == ("Black", "Bmw", "x5")
    assert silver[5].transport_mode == "Air Cargo"
    reasons = {r.order_key: r.reject_reason for r in rejected_orders(ex).collect()}
    assert reasons == {1: "city", 2: "order_date"}


def test_empty_input_gives_one_kpi_row(spark):
    from narrata.operators.metrics import brand_performance, order_summary_kpis

    ex = extracted(spark, [BASE]).limit(0)
    kpi = order_summary_kpis(clean_orders(ex)).collect()
    assert len(kpi) == 1 and kpi[0].total_orders == 0 and kpi[0].late_delivery_pct is None
    assert brand_performance(clean_orders(ex)).count() == 0


def test_duplicate_records_count_copies_and_files(spark):
    from narrata.operators.metrics import duplicate_records

    other = BASE.replace("Leeds", "Osaka")
    rows = [(0, "/a.txt", BASE), (1, "/a.txt", other), (2, "/b.txt", BASE), (3, "/b.txt", BASE),
            (4, "/c.txt", other.replace("On March 3", "On Mar 3")), (5, "/c.txt", other)]
    df = spark.createDataFrame(rows, "order_key bigint, file_path string, record string")
    got = {r.record: (r.copies, r.first_order_key, r.files) for r in duplicate_records(extract_fields(df)).collect()}
    # The Mar-dated copy of ``other`` is rejected by silver, so it is not counted.
    assert got == {BASE: (3, 0, 2), other: (2, 1, 2)}
