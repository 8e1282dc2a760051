"""Decoding and parsing of order payloads."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from platewise.schemas import MONEY, ORDER_LINES, ORDER_PAYLOAD

# Accepted order time text: yyyy-MM-dd, then 'T' or a space and HH:mm with
# optional :ss and fraction, then an optional 'Z' or +hh:mm / -hh:mm offset.
ORDER_TIME_PATTERN = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}(:\d{2}(\.\d+)?)?(Z|[+-]\d{2}:\d{2})?\z"


def decode_text(col: Column | str) -> Column:
    """Binary message bytes as UTF-8 text."""
    return F.col(col).cast("string") if isinstance(col, str) else col.cast("string")


def parse_order_payload(text: Column) -> Column:
    """Parse JSON order text with the declared nine-field schema.

    Non-JSON, empty or NULL text gives NULL fields; a wrongly typed field is
    NULL on its own, except that numbers, arrays and objects read into a text
    field keep their JSON text (and so do booleans, see ``without_boolean``).
    Quoted amounts, "NaN" included, are NULL.
    """
    return F.from_json(text, ORDER_PAYLOAD, {"mode": "PERMISSIVE", "allowNonNumericNumbers": "false"})


def without_boolean(payload: Column, name: str) -> Column:
    """The parsed text field ``name``, or NULL if ``payload`` has a JSON boolean
    there.  Only where the field reads true or false is the payload looked at again."""
    kind = F.schema_of_variant(F.variant_get(F.try_parse_json(payload), f"$.{name}", "variant"))
    doubtful = F.col(name).isin("true", "false")
    return F.when(~F.coalesce(doubtful & (kind == "BOOLEAN"), F.lit(False)), F.col(name)).alias(name)


def parse_order_lines(items_text: Column) -> Column:
    """Read the ``items`` JSON text as an array of order lines.

    A bare object counts as a one-element array; unreadable text is NULL.
    """
    return F.from_json(items_text, ORDER_LINES)


def parse_order_time(text: Column) -> Column:
    """Order time text to a timestamp; text without a zone is read as UTC
    (the session zone), any other form gives NULL."""
    # Spark's cast needs seconds when a zone follows the time: 10:05Z -> 10:05:00Z.
    with_seconds = F.regexp_replace(text, r"^(.{10}[T ]\d{2}:\d{2})(Z|[+-]\d{2}:\d{2})?$", "$1:00$2")
    return F.when(text.rlike(ORDER_TIME_PATTERN), with_seconds.try_cast("timestamp"))


def to_money(amount: Column) -> Column:
    """Round a double half up to two decimals; NULL if it does not fit."""
    return amount.try_cast(MONEY)
