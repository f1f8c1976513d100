"""Composition of the silver layer: lines -> records -> fields -> silver rows."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from narrata.grammar import RECORD_TERMINATOR
from narrata.operators.assemble import assemble_records
from narrata.operators.clean import clean_orders, rejected_orders
from narrata.operators.extract import extract_fields


@dataclass
class SilverParts:
    """The DataFrames of one silver build, sharing one assembly."""

    assembled: DataFrame
    extracted: DataFrame
    silver: DataFrame
    rejected: DataFrame


def build_silver(
    lines: DataFrame,
    load_time: Column | None = None,
    terminator: str = RECORD_TERMINATOR,
    block_lines: int = 1024,
) -> SilverParts:
    """Assemble, extract and validate ``lines`` (``file_path, line_seq, value``)."""
    assembled = assemble_records(lines.select("file_path", "line_seq", "value"), terminator, block_lines)
    extracted = extract_fields(assembled)
    stamp = load_time if load_time is not None else F.current_timestamp()
    return SilverParts(
        assembled=assembled,
        extracted=extracted,
        silver=clean_orders(extracted, stamp),
        rejected=rejected_orders(extracted),
    )
