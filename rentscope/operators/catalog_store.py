"""A flat catalog table kept current by merging one extract at a time.

The table is a sequence of snapshots ``<root>/merged=<number>_<month>``, each the
catalog over every extract merged so far, with the two fields a merge
needs to compare records (whether the record is a subject record and its
time).  A merge reduces the new extract to its preferred record per flat,
unions it with the latest snapshot and keeps the preferred record per flat
again: the same rule as building the catalog in one go, so merging month
by month ends at the same table.  A snapshot is visible only once Spark has
committed it (``_SUCCESS``); a stopped run resumes after the last committed
snapshot, and an extract that is already merged is skipped.  Extracts may
arrive in any order: a late month is merged like any other.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentscope.operators.catalog import IS_SUBJECT, RECORD_TIME, best_candidates, catalog_candidates
from rentscope.schema import CATALOG_COLUMNS
from rentscope.session import list_names, path_exists

SNAPSHOT_PREFIX = "merged="


def committed_snapshots(spark: SparkSession, root: str) -> list[tuple[int, dt.date]]:
    """Number and merged month of the committed snapshots under ``root``, in the order of merging."""
    done = []
    for name in list_names(spark, root):
        if name.startswith(SNAPSHOT_PREFIX) and path_exists(spark, f"{root}/{name}/_SUCCESS"):
            number, month = name[len(SNAPSHOT_PREFIX):].split("_")
            done.append((int(number), dt.date.fromisoformat(month)))
    return sorted(done)


def _snapshot_path(root: str, snapshot: tuple[int, dt.date]) -> str:
    number, month = snapshot
    return f"{root}/{SNAPSHOT_PREFIX}{number:06d}_{month.isoformat()}"


def read_snapshot(spark: SparkSession, root: str, snapshot: tuple[int, dt.date]) -> DataFrame:
    return spark.read.parquet(_snapshot_path(root, snapshot))


def merge_extract(spark: SparkSession, root: str, extract: DataFrame, month: dt.date) -> bool:
    """Merge one extract's rows into the catalog; False when it was merged already."""
    done = committed_snapshots(spark, root)
    if month in [merged for _, merged in done]:
        return False
    new = best_candidates(catalog_candidates(extract))
    if done:
        new = new.unionByName(read_snapshot(spark, root, done[-1]))
        new = best_candidates(new)
    new.write.mode("overwrite").parquet(_snapshot_path(root, (len(done) + 1, month)))
    return True


def upsert_catalog(spark: SparkSession, pairs: DataFrame, root: str, stop_after: int | None = None) -> DataFrame:
    """Merge every extract month of ``pairs`` in month order, skipping those merged already.

    ``stop_after`` merges at most that many extracts in this call (to stage a
    stop part way).  Returns the current catalog (35 attributes).
    """
    months = sorted(r[0] for r in pairs.select("extract_month").distinct().collect() if r[0] is not None)
    merged = 0
    for month in months:
        if stop_after is not None and merged >= stop_after:
            break
        if merge_extract(spark, root, pairs.where(F.col("extract_month") == F.lit(month)), month):
            merged += 1
    return current_catalog(spark, root)


def current_catalog(spark: SparkSession, root: str) -> DataFrame:
    done = committed_snapshots(spark, root)
    if not done:
        raise ValueError(f"no committed catalog snapshot under {root}")
    return read_snapshot(spark, root, done[-1]).select("record.*").select(*CATALOG_COLUMNS)


__all__ = ["IS_SUBJECT", "RECORD_TIME", "upsert_catalog", "merge_extract", "current_catalog",
           "committed_snapshots"]
