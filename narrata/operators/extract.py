"""Typed order fields from assembled records (no validation)."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from narrata.functions.fields import extraction_columns, field_expr
from narrata.grammar import DATE_FORMAT, ORDER_FIELDS, ORDER_FLAGS, FieldSpec
from narrata.operators.clean import is_valid


def extract_fields(
    records: DataFrame,
    fields: Iterable[FieldSpec] = ORDER_FIELDS,
    flags: Iterable[tuple[str, str]] = ORDER_FLAGS,
    date_format: str = DATE_FORMAT,
    keep: tuple[str, ...] = ("order_key", "file_path", "record"),
) -> DataFrame:
    """One row per record with every field of ``fields`` and ``flags``.

    Each field is group 1 of the first case-sensitive match of its pattern
    anywhere in ``record``; fields are independent, so clause order is free.
    One projection, so Catalyst keeps it in a single codegen stage.
    """
    present = [c for c in keep if c in records.columns]
    return records.select(*present, *extraction_columns(F.col("record"), fields, flags, date_format))


def changed_values(records: DataFrame, new: Iterable[FieldSpec], old: Iterable[FieldSpec] = ORDER_FIELDS) -> DataFrame:
    """Every field value that differs between two grammars, one row each.

    Gives ``order_key, field, old_value, new_value, valid_before, valid_after``
    for ``records(order_key, record)``. Values are the matched texts as they
    stand in the record, ``''`` for a miss; validity is that of the whole
    record. Both grammars are applied in one pass, and only to the fields whose
    patterns differ. Fields are matched by name; a null record has no values.
    """
    before, after = {s.name: s for s in old}, {s.name: s for s in new}
    record = F.col("record")

    def text(spec: FieldSpec):
        return F.regexp_extract(record, spec.pattern, 1)

    values = [
        F.struct(F.lit(name).alias("field"), text(before[name]).alias("old_value"), text(after[name]).alias("new_value"))
        for name in before
        if name in after and before[name].pattern != after[name].pattern
    ]
    if not values:
        values = [F.lit(None).cast("struct<field:string,old_value:string,new_value:string>")]
    valid = [
        F.coalesce(is_valid(lambda name, specs=specs: field_expr(record, specs[name])), F.lit(False)).alias(column)
        for specs, column in ((before, "valid_before"), (after, "valid_after"))
    ]
    differing = F.filter(F.array(*values), lambda v: v["old_value"] != v["new_value"])
    return records.select("order_key", F.explode(differing).alias("value"), *valid).select(
        "order_key", "value.field", "value.old_value", "value.new_value", "valid_before", "valid_after"
    )
