"""Evaluate expensive derived columns once per row.

Catalyst pushes filters below projections by substituting each referenced
column with its defining expression.  For cheap expressions that is what lets
filters reach the scan; for a JSON parse or a set of regular expressions it
means re-evaluating the expression once per filter reference (eight quality
rules over a parsed payload would parse it eight more times).  Producing the
columns from a one-row generator (``inline`` of a one-element array) makes
them generator output, which filters cannot be pushed below.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def computed_once(df: DataFrame, *columns: Column) -> DataFrame:
    """``df.select(*columns)``, with each column evaluated exactly once per row.

    Every column must carry a name (``alias``) or be a plain column reference.
    """
    return df.select(F.inline(F.array(F.struct(*columns))))
