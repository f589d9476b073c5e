"""Bulk table maintenance: upserts, deletes by key and purges by key prefix.

Each operator returns the new table contents as a DataFrame; the jobs in ``bidmetrics.plans`` store
them in a new location, because plain Parquet tables cannot be changed in place while being read.
Deletes are anti joins and upserts full outer joins on the key, both shuffled on the key with
adaptive skew handling; nothing is collected to the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bidmetrics.operators.filters import _require_prefix
from bidmetrics.sources.cells import LOG_FAMILY, cells_to_rows


def upsert_rows(base: DataFrame, updates: DataFrame, key: str = "row_key") -> DataFrame:
    """Add new keys; a non-NULL cell in ``updates`` replaces the old one, other cells survive.

    Keys of ``updates`` must be unique. Columns only in ``updates`` are added; re-applying the same
    updates changes nothing.

    Written as a left outer join of ``base`` with ``updates`` plus the update rows whose key is new,
    rather than one full outer join: when the updates are small, adaptive execution broadcasts them
    at run time and the large base table is never shuffled, not even its key column.
    """
    columns = [c for c in base.columns if c != key]
    extra = [c for c in updates.columns if c != key and c not in columns]
    u = updates.select(key, *[F.col(c).alias(f"_new_{c}") for c in updates.columns if c != key])
    merged_cols = [F.col(key)]
    for c in columns:
        if c in updates.columns:
            merged_cols.append(F.coalesce(F.col(f"_new_{c}"), F.col(c)).alias(c))
        else:
            merged_cols.append(F.col(c))
    merged_cols += [F.col(f"_new_{c}").alias(c) for c in extra]
    touched = base.join(u, on=key, how="left").select(*merged_cols)
    # Keys of ``updates`` found in ``base``, found with a semi join whose build side is ``updates``:
    # the base table streams past once and only the matches meet ``updates`` again.
    matched = base.select(key).join(updates.select(key), on=key, how="left_semi")
    added = updates.join(matched, on=key, how="left_anti").select(
        key,
        *[(F.col(c) if c in updates.columns else F.lit(None).cast(dict(base.dtypes)[c])).alias(c) for c in columns],
        *[F.col(c) for c in extra],
    )
    return touched.unionByName(added)


def replace_rows(base: DataFrame, updates: DataFrame, key: str = "row_key") -> DataFrame:
    """Rows of ``updates`` replace whole rows of ``base`` with the same key; new keys are added."""
    kept = base.join(updates.select(key), on=key, how="left_anti")
    return kept.unionByName(updates.select(*base.columns))


def delete_by_keys(df: DataFrame, keys: DataFrame, key: str = "row_key") -> DataFrame:
    """Remove whole rows whose key occurs in ``keys``; unknown and repeated keys are harmless."""
    return df.join(keys.select(key), on=key, how="left_anti")


def delete_by_prefix(df: DataFrame, prefix: str, key: str = "row_key") -> DataFrame:
    """Remove the rows whose key starts with the non-empty ``prefix``."""
    return df.where(~F.col(key).startswith(_require_prefix(prefix)))


def merge_cells(
    base: DataFrame, cells: DataFrame, qualifiers: Sequence[str], family: str = LOG_FAMILY, key: str = "row_key"
) -> DataFrame:
    """Upsert raw cell writes into a wide table: the newest version per column replaces the stored
    value (even ``''``), untouched cells survive and new keys are added."""
    return upsert_rows(base, cells_to_rows(cells, qualifiers, family, key), key)
