"""The order-time parser against a Python reference on generated text:
accepted forms, offsets and impossible dates."""

from __future__ import annotations

import datetime as dt
import random
import re

from pyspark.sql import functions as F

from platewise.functions.parsing import parse_order_time

FORM = re.compile(r"\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}(:\d{2}(\.\d+)?)?(Z|[+-]\d{2}:\d{2})?")


def reference(text):
    """Accepted text read as an instant (no zone means UTC), else None."""
    if text is None or not FORM.fullmatch(text):
        return None
    try:
        parsed = dt.datetime.fromisoformat(text.replace("Z", "+00:00"))
    except ValueError:
        return None
    if parsed.tzinfo is None:
        parsed = parsed.replace(tzinfo=dt.timezone.utc)
    return parsed.astimezone(dt.timezone.utc).replace(tzinfo=None)


def generated(n=400, seed=11):
    rnd = random.Random(seed)
    out = []
    for _ in range(n):
        year, month, day = rnd.choice([2023, 2024]), rnd.randint(1, 13), rnd.randint(1, 31)
        hour, minute, second = rnd.randint(0, 24), rnd.randint(0, 59), rnd.randint(0, 59)
        text = f"{year:04d}-{month:02d}-{day:02d}{rnd.choice(['T', ' '])}{hour:02d}:{minute:02d}"
        if rnd.random() < 0.8:
            text += f":{second:02d}"
            if rnd.random() < 0.4:
                text += "." + "".join(rnd.choice("0123456789") for _ in range(rnd.randint(1, 6)))
        zone = rnd.random()
        if zone < 0.2:
            text += "Z"
        elif zone < 0.4:
            text += f"{rnd.choice('+-')}{rnd.randint(0, 14):02d}:{rnd.choice([0, 30, 45]):02d}"
        out.append(text)
    # Forms that must be rejected, made up for the test.
    out += ["2024-03-02", "02/03/2024 19:15", "1709406900000", "not-a-time", "", " 2024-03-02T10:00:00", None]
    return out


def test_order_time_parser_matches_reference(spark):
    texts = generated()
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = {r.t: r.ts for r in df.select("t", parse_order_time(F.col("t")).alias("ts")).collect()}
    for text in texts:
        assert got[text] == reference(text), text
