"""Typed field extraction expressions built from ``FieldSpec`` lists."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from narrata.grammar import DATE_FORMAT, ORDER_FIELDS, ORDER_FLAGS, FieldSpec


def field_expr(record: Column, spec: FieldSpec, date_format: str = DATE_FORMAT) -> Column:
    """Group 1 of the first match of ``spec.pattern`` in ``record``, typed.

    A miss is ``''`` for strings and NULL for numbers and dates; numbers beyond
    the int range and impossible dates are NULL too (never an error, also under
    ANSI mode).
    """
    raw = F.regexp_extract(record, spec.pattern, 1)
    if spec.kind == "int":
        return raw.try_cast("int").alias(spec.name)
    if spec.kind == "date":
        return F.try_to_date(raw, date_format).alias(spec.name)
    return raw.alias(spec.name)


def extraction_columns(
    record: Column,
    fields: Iterable[FieldSpec] = ORDER_FIELDS,
    flags: Iterable[tuple[str, str]] = ORDER_FLAGS,
    date_format: str = DATE_FORMAT,
) -> list[Column]:
    """All field and flag columns, in spec order, for one ``select``."""
    cols = [field_expr(record, spec, date_format) for spec in fields]
    cols += [record.contains(phrase).alias(name) for name, phrase in flags]
    return cols
