"""Which fields order payloads really carry, against those that are declared."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from platewise.functions.parsing import decode_text
from platewise.schemas import ORDER_LINE, ORDER_PAYLOAD

DECLARED_FIELDS = {"order": ORDER_PAYLOAD.fieldNames(), "line": ORDER_LINE.fieldNames()}


def _single_json(text: Column) -> Column:
    """The JSON value that makes up the whole text, or NULL.

    The parser ignores what follows a value, so the text is read as the first of
    two elements, which fails or gives another number of them if more follows.
    """
    listed = F.try_parse_json(F.when(F.is_valid_utf8(text), F.concat(F.lit("["), text, F.lit(',"end"]'))))
    parts = F.try_variant_get(listed, "$", "array<variant>")
    return F.when(F.size(parts) == 2, F.get(parts, F.lit(0)))


def _json_type(value: Column) -> Column:
    kind = F.regexp_extract(F.schema_of_variant(value), "^[A-Z]+", 0)
    named = F.when(kind == "VOID", "null").when(kind.isin("STRING", "BOOLEAN", "ARRAY", "OBJECT"), F.lower(kind))
    return named.otherwise("number")


def _fields(json_object: Column, level: str) -> Column:
    """Level, name and JSON type of an object's fields; NULL for other values."""
    entries = F.map_entries(F.try_variant_get(json_object, "$", "map<string,variant>"))
    return F.transform(
        entries,
        lambda one: F.struct(
            F.lit(level).alias("level"), one["key"].alias("field"), _json_type(one["value"]).alias("json_type")
        ),
    )


def payload_schema_drift(messages: DataFrame) -> DataFrame:
    """Per field and JSON type of orders and of their lines: the messages that
    hold it, the first and last of them by broker time, and whether the field is
    declared.

    Payloads that are not one JSON object count nowhere, and a field counts once
    per message.  Fields are reduced to such triples inside each row, so only
    counts are shuffled.
    """
    parsed = messages.select("timestamp", _single_json(decode_text("value")).alias("payload"))
    items = F.try_variant_get("payload", "$.items", "variant")
    lines = F.coalesce(F.try_variant_get(items, "$", "array<variant>"), F.array(items))
    line_fields = F.flatten(F.filter(F.transform(lines, lambda one: _fields(one, "line")), lambda one: one.isNotNull()))
    found = F.array_distinct(F.concat(_fields(F.col("payload"), "order"), line_fields))
    declared = [(F.col("level") == level) & F.col("field").isin(names) for level, names in DECLARED_FIELDS.items()]
    return (
        parsed.select("timestamp", F.inline(found))
        .groupBy("level", "field", "json_type")
        .agg(
            F.count("*").alias("messages"),
            F.min("timestamp").alias("first_seen"),
            F.max("timestamp").alias("last_seen"),
        )
        .withColumn("is_declared", declared[0] | declared[1])
    )
