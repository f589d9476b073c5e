"""Conversion between the wide log and raw cell writes ``(row_key, family, qualifier, cell_ts, value)``.

A cell can have several versions; the one with the largest ``cell_ts`` wins, ties going to the
greatest value by code point (Spark compares strings by their UTF-8 bytes, which orders code points).
The newest version of every column of a key is found in a single aggregation hashed on ``row_key``,
with partial aggregation before the shuffle, instead of one shuffle per column.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# The only column family the log's columns live in.
LOG_FAMILY = "br"


def cells_to_rows(
    cells: DataFrame, qualifiers: Sequence[str], family: str = LOG_FAMILY, key: str = "row_key"
) -> DataFrame:
    """One wide row per key having a counted cell; each column holds its newest version, else NULL."""
    counted = cells.where((F.col("family") == F.lit(family)) & F.col("qualifier").isin(list(qualifiers)))
    newest = [
        F.max(
            F.when(F.col("qualifier") == F.lit(q), F.struct(F.col("cell_ts"), F.col("value")))
        ).getField("value").alias(q)
        for q in qualifiers
    ]
    return counted.groupBy(key).agg(*newest)


def rows_to_cells(
    df: DataFrame, columns: Sequence[str], family: str = LOG_FAMILY, key: str = "row_key"
) -> DataFrame:
    """One ``(row_key, family, qualifier, value)`` row per present cell (``''`` is present)."""
    long_form = df.unpivot(key, list(columns), "qualifier", "value")
    return long_form.where(F.col("value").isNotNull()).select(
        key, F.lit(family).alias("family"), "qualifier", "value"
    )

