"""Exact quantiles of columns with any number of distinct values."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rentscope.operators.splits import place_in_order


def exact_quantiles(frequencies: DataFrame, probabilities: Sequence[float], by: str = "measure", value: str = "value",
                    n: str = "n") -> DataFrame:
    """``(by, quantiles)``: each group's interpolated quantiles, as an array in the order of ``probabilities``.

    ``frequencies`` holds how often (``n``) each value occurs in its group.  The values are sorted in ranges over all tasks,
    and the running count at each range tells which few rows hold the wanted ranks.
    """
    placed = place_in_order(frequencies.where(F.col(value).isNotNull()).orderBy(by, value), F.col(n))
    groups = placed.groupBy(F.col(by).alias("_by")).agg(F.min("position").alias("_start"), F.sum(n).alias("_total"))
    # One row per group, that is per measured column.
    rows = placed.join(F.broadcast(groups), F.col(by) == F.col("_by"))
    before = F.col("position") - F.col("_start")

    def at(rank: Column) -> Column:
        return F.max(F.when((before <= rank) & (rank < before + F.col(n)), F.col(value).cast("double")))

    ranks = [F.lit(float(p)) * (F.col("_total") - 1) for p in probabilities]
    found = rows.groupBy(by, "_total").agg(*[x for i, r in enumerate(ranks) for x in (
        at(F.floor(r)).alias(f"low{i}"), at(F.ceil(r)).alias(f"high{i}"))])
    between = [F.when(F.floor(r) == F.ceil(r), F.col(f"low{i}")).otherwise(
        (F.ceil(r) - r) * F.col(f"low{i}") + (r - F.floor(r)) * F.col(f"high{i}")) for i, r in enumerate(ranks)]
    return found.select(by, F.array(*between).alias("quantiles"))
