"""The filter audit against a plain DuckDB statement, on stored and on odd rows."""

from __future__ import annotations

import os
from itertools import permutations

import duckdb
import pytest

import compare
from platewise.llm import queries
from platewise.llm.duckdb_sql import FILTER_AUDIT_SQL
from platewise.llm.filter_audit import audit_filters, removal_intervals


def test_intervals_hold_the_orders_that_remove_a_mask():
    orders = list(permutations(range(4)))
    expected = {}
    for rank, order in enumerate(orders):
        for mask in range(1, 16):
            step = next(k for k, one in enumerate(order, 1) if mask >> one & 1)
            expected.setdefault((mask, step), set()).add(rank)
    found = {}
    for mask, step, first, end in removal_intervals(4):
        ranks = found.setdefault((mask, step), set())
        assert not ranks & set(range(first - 1, end + 1)), "neighbouring intervals are one"
        ranks.update(range(first, end))
    assert found == expected


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
def test_audit_of_stored_tables(spark, data_root, folder):
    base = os.path.join(data_root, folder)
    con = duckdb.connect()
    for name in ("documents", "labels"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{base}/{name}.parquet')")
    found = con.execute(FILTER_AUDIT_SQL)
    expected = [one[0] for one in found.description], found.fetchall()
    assert compare.diff(compare.spark_rows(queries.filter_interactions(spark, base)), expected) == ""


def test_audit_of_odd_rows(spark):
    """Null and empty texts, sources, ids and labels, repeated rows, a very long
    text, and extra columns with the operator's own names."""
    long = " ".join(f"w{k}" for k in range(200_000))
    rows = [(1, None, None), (2, "", ""), (2, "", ""), (None, "", "s"), (3, "A#", "s"), (4, long, "s"), (5, long, "s"), (None, "only", "s")]
    docs = spark.createDataFrame([(*one, "x", 1, "y") for one in rows], "doc_id long, text string, source string, part string, mask int, words string")
    labels = spark.createDataFrame([(4, 1, 0), (4, 0, None), (5, None, 1), (None, 1, 1)], "doc_id long, quality int, toxic int")
    found = {(r.part, r.filter_order, r.step): r for r in audit_filters(docs, labels).collect()}
    assert len(found) == 2 * 120 * 5
    first = found["", "ABCDE", 1]
    assert (first.kept, first.removed, first.redundant, first.unique_fails) == (0, 3, 0, 1)
    # In source s, one empty text and one long text are repeats; both others are short.
    last = found["s", "ECDBA", 1]
    assert (last.kept, last.removed, last.unique_fails, last.good_lost, last.toxic_lost) == (3, 2, 1, 0, 1)
    assert found["s", "ABCDE", 5].removed == 1 and found["s", "ABCDE", 5].redundant == 1
    assert audit_filters(docs.limit(0), labels).count() == 0
    assert found["s", "ABCDE", 5].kept == 1
