"""Bronze layer: decoded order messages and history backfill."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from platewise.functions.parsing import decode_text, parse_order_payload, without_boolean
from platewise.schemas import BRONZE_ORDER_COLUMNS, ORDER_PAYLOAD


def bronze_orders(messages: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """One flat row per order message; nothing is filtered.

    The value bytes are decoded as UTF-8 and parsed with the declared
    nine-field schema.  Of the message's own columns only those in ``keep`` stay.
    Works on a batch read of the topic and on a stream alike.
    """
    text = decode_text(F.col("value"))
    # The payload's fields are generator output, so filters on them never
    # re-run the JSON parse.
    parsed = messages.select(*keep, text.alias("_payload"), F.inline(F.array(parse_order_payload(text))))
    fields = [
        without_boolean(F.col("_payload"), field.name) if isinstance(field.dataType, StringType) else field.name
        for field in ORDER_PAYLOAD.fields
    ]
    return parsed.select(*keep, *fields)


def backfill_historical_orders(bronze: DataFrame, history: DataFrame) -> DataFrame:
    """Live bronze orders followed by every historical order, matched by name.

    A multiset union: nothing is deduplicated, so history rows landed twice
    and orders present in both sources appear once per occurrence.
    """
    return bronze.select(*BRONZE_ORDER_COLUMNS).unionByName(history.select(*BRONZE_ORDER_COLUMNS))
