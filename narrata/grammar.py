"""The order-narrative grammar: patterns and constants the parser is built from.

A landed file holds numbered English narratives such as::

    12. On March 3, 2021, a customer from Leeds, United Kingdom placed an order
    for a red Orvane K7. It cleared inventory verification and payment
    confirmation before dispatch via rail. The shipment departed on March 9, 2021
    with a delay of 4 days. The buyer gave a rating of 3 out of 5. The file
    closed after final release.

Every value below is part of the data contract with the files' producer: the
extracted fields are group 1 of the first, case-sensitive match of these
patterns anywhere in a record. They are kept as plain data so that a different
producer can be parsed by passing other specs.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

# Text that closes every record; a record ends after it when whitespace follows.
RECORD_TERMINATOR = "final release."

# A leading record number such as "12. " (spaces, digits, a full stop, spaces).
LEADING_NUMBER = r"^\s*\d+\.\s*"

# How order and shipment dates are written: full English month name, day, year.
DATE_FORMAT = "MMMM d, yyyy"

# Phrases whose mere mention sets the two check flags.
INVENTORY_PHRASE = "inventory verification"
PAYMENT_PHRASE = "payment confirmation"


@dataclass(frozen=True)
class FieldSpec:
    """One extracted column: a Java regex whose group 1 is the value.

    ``kind`` is ``string`` (a miss stays ``''``), ``int`` (``''`` or out of range
    gives NULL) or ``date`` (parsed with ``DATE_FORMAT``; impossible dates NULL).
    """

    name: str
    pattern: str
    kind: str = "string"


# The field patterns, in output column order.
ORDER_FIELDS: tuple[FieldSpec, ...] = (
    FieldSpec("order_date", r"On ([A-Za-z]+ \d{1,2}, \d{4})", "date"),
    FieldSpec("city", r"customer from ([A-Za-z\s]+),"),
    FieldSpec("country", r"customer from [A-Za-z\s]+, ([A-Za-z\s]+) placed"),
    FieldSpec("vehicle_color", r"order for a ([A-Za-z]+)"),
    FieldSpec("vehicle_brand", r"order for a [A-Za-z]+ ([A-Za-z]+)"),
    FieldSpec("vehicle_model", r"order for a [A-Za-z]+ [A-Za-z]+ ([A-Za-z0-9]+)"),
    FieldSpec("transport_mode", r"dispatch via ([A-Za-z\s]+)\."),
    FieldSpec("shipment_date", r"departed on ([A-Za-z]+ \d{1,2}, \d{4})", "date"),
    FieldSpec("delay_days", r"delay of (\d+) days", "int"),
    FieldSpec("rating", r"rating of (\d+) out of", "int"),
    FieldSpec("max_rating", r"out of (\d+)", "int"),
)

# Fields whose values are names, which producers may write in any script.
NAME_FIELDS = ("city", "country", "vehicle_color", "vehicle_brand", "vehicle_model", "transport_mode")

# The field patterns for names with letters of any script, in the same order.
ANY_SCRIPT_FIELDS: tuple[FieldSpec, ...] = tuple(
    replace(spec, pattern=spec.pattern.replace("A-Za-z", r"\p{L}")) if spec.name in NAME_FIELDS else spec
    for spec in ORDER_FIELDS
)

# Mention flags: output column and the phrase it looks for.
ORDER_FLAGS: tuple[tuple[str, str], ...] = (
    ("inventory_verified", INVENTORY_PHRASE),
    ("payment_confirmed", PAYMENT_PHRASE),
)

# Columns silver title-cases, and the one it upper-cases.
TITLE_CASED = ("city", "vehicle_brand", "vehicle_color", "transport_mode")
UPPER_CASED = ("country",)

# Namespaces of the three layers and the table names inside them.
BRONZE_DB = "orders_bronze"
SILVER_DB = "orders_silver"
GOLD_DB = "orders_gold"

BRONZE_TABLE = f"{BRONZE_DB}.car_orders_raw"
SILVER_TABLE = f"{SILVER_DB}.car_orders_clean"
REDELIVERED_TABLE = f"{SILVER_DB}.redelivered_files"
REJECTED_TABLE = f"{SILVER_DB}.car_orders_rejected"
DIM_DATE_TABLE = f"{SILVER_DB}.dim_date"
DIM_LOCATION_TABLE = f"{SILVER_DB}.dim_location"
DIM_VEHICLE_TABLE = f"{SILVER_DB}.dim_vehicle"
DIM_TRANSPORT_TABLE = f"{SILVER_DB}.dim_transport"
FACT_TABLE = f"{SILVER_DB}.fact_orders"
KPI_TABLE = f"{GOLD_DB}.order_summary_kpis"
BRAND_TABLE = f"{GOLD_DB}.brand_performance"
STATEMENT_CACHE_TABLE = f"{GOLD_DB}.statement_cache"
