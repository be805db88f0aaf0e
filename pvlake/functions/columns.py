"""Column helpers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def evaluate_once(df: DataFrame, **cols: Column) -> DataFrame:
    """Add columns that are evaluated exactly once per row.

    The optimizer pushes a filter below the projection that defines the columns it
    reads, substituting their definitions, so a filter on a value derived from a
    parsed body would parse the body again for every reference.  Producing the
    columns through a generator (``inline`` of a one-element array) keeps later
    filters above it: the expensive expressions run once, in one pass.
    """
    packed = F.array(F.struct(*[c.alias(n) for n, c in cols.items()]))
    keep = [c for c in df.columns if c not in cols]
    return df.select(*keep, F.inline(packed))
