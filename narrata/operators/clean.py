"""Validation and cleansing of extracted orders: the silver table and its quarantine."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from narrata.functions.text import title_case
from narrata.grammar import TITLE_CASED, UPPER_CASED

SILVER_COLUMNS = (
    "record", "order_date", "city", "country", "vehicle_color", "vehicle_brand",
    "vehicle_model", "transport_mode", "shipment_date", "delay_days", "rating",
    "max_rating", "inventory_verified", "payment_confirmed", "delivery_duration_days",
    "is_late_delivery", "order_key", "record_created_at",
)


def reject_reason() -> Column:
    """First failed check of a silver row, NULL when it passes."""
    return (
        F.when(F.col("order_date").isNull(), F.lit("order_date"))
        .when(F.col("shipment_date").isNull(), F.lit("shipment_date"))
        .when(F.coalesce(F.col("city"), F.lit("")) == "", F.lit("city"))
    )


def is_valid(field: Callable[[str], Column] = F.col) -> Column:
    """Both dates parsed and a non-empty city; nothing else is checked.

    ``field`` gives the value of a field by its name.
    """
    return field("order_date").isNotNull() & field("shipment_date").isNotNull() & (field("city") != "")


def clean_orders(extracted: DataFrame, load_time: Column | None = None) -> DataFrame:
    """Silver rows: valid records with standardized case and derived columns.

    City, brand, colour and mode are title-cased, country upper-cased; record
    and model are left alone. ``delivery_duration_days`` is departure minus
    order date (it can be negative), ``is_late_delivery`` is ``delay_days > 0``
    (NULL for an unknown delay). ``order_key`` keeps its assembly value, so
    rejected records leave gaps. ``record_created_at`` is one load time per run.
    """
    stamp = load_time if load_time is not None else F.current_timestamp()
    cased = {c: title_case(F.col(c)) for c in TITLE_CASED}
    cased.update({c: F.upper(F.col(c)) for c in UPPER_CASED})
    derived = {
        "delivery_duration_days": F.datediff("shipment_date", "order_date"),
        "is_late_delivery": F.col("delay_days") > 0,
        "record_created_at": stamp,
    }
    out = extracted.where(is_valid())
    out = out.select(*[cased.get(c, F.col(c)).alias(c) for c in out.columns], *[v.alias(k) for k, v in derived.items()])
    return out.select(*SILVER_COLUMNS)


def rejected_orders(extracted: DataFrame) -> DataFrame:
    """Quarantine: records silver drops, with the first reason."""
    return extracted.select(
        "order_key", "file_path", "record", reject_reason().alias("reject_reason")
    ).where(F.col("reject_reason").isNotNull())
