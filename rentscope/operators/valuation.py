"""Valuing subjects from their comparables, and scoring the valuations.

Per-subject top-k uses ``row_number`` over a window partitioned by subject
and filtered by ``rank <= k``; Spark turns that into a window group limit
that keeps only k rows per subject in each map partition before the
shuffle, so a subject with a huge number of comparables never arrives
whole in one task.  Sweeps rank once, then reduce each grid point to
per-group changes instead of re-running the valuation per grid value.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rentscope.functions.columns import percentage_error

# Rows tied on the gaps go by comparable id, validity start and observation time; the prices
# settle what is left, so the ranking never depends on row order.
TIE_BREAK = ("b_offer_id", "b_valid_from", "a_actual_dt", "b_price", "a_price")
GROUP_KEYS = ("a_offer_id", "a_price")


def order_keys(sort_by: Sequence[str | Column] = (), tie_break: Sequence[str] = TIE_BREAK) -> list[Column]:
    """Ascending, nulls-last ordering on the gap columns, then the tie-break columns."""
    keys = []
    for c in list(sort_by) + list(tie_break):
        c = F.col(c) if isinstance(c, str) else c
        keys.append(c.asc_nulls_last())
    return keys


def rank_comparables(pairs: DataFrame, sort_by: Sequence[str | Column] = (), max_rank: int | None = None,
                     subject: str = "a_offer_id", rank_col: str = "rank") -> DataFrame:
    """Number each subject's rows from 1 in the given order; keep ranks up to ``max_rank``."""
    w = Window.partitionBy(subject).orderBy(*order_keys(sort_by))
    ranked = pairs.withColumn(rank_col, F.row_number().over(w))
    if max_rank is not None:
        ranked = ranked.where(F.col(rank_col) <= max_rank)
    return ranked


AggFn = str | Callable[[Column], Column]


def _agg(fn: AggFn, c: Column) -> Column:
    if callable(fn):
        return fn(c)
    if fn == "mean":
        return F.avg(c)
    if fn == "median":
        return F.median(c)
    if fn == "min":
        return F.min(c)
    if fn == "max":
        return F.max(c)
    raise ValueError(f"unknown aggregate {fn!r}")


def aggregate_comparables(pairs: DataFrame, agg: AggFn = "mean", value: str = "b_price",
                          target: str = "target_price", keys: Sequence[str] = GROUP_KEYS) -> DataFrame:
    """``target_price`` per (subject, subject price); rows with a null key form no group."""
    cond = F.lit(True)
    for k in keys:
        cond &= F.col(k).isNotNull()
    return pairs.where(cond).groupBy(*keys).agg(_agg(agg, F.col(value)).alias(target))


def baseline_predict(pairs: DataFrame, agg: AggFn = "mean", k: int | None = None,
                     max_area_gap: float | None = None, sort_by: Sequence[str | Column] = (),
                     value: str = "b_price", area_gap: str | Column = "area_total_diff") -> DataFrame:
    """Value each subject from all comparables, its first ``k``, or those within an area tolerance.

    A tolerance overrides ``k``.
    """
    rows = pairs
    if max_area_gap is not None:
        gap = F.col(area_gap) if isinstance(area_gap, str) else area_gap
        rows = rows.where(gap <= max_area_gap)
    elif k is not None:
        rows = rank_comparables(rows, sort_by, k)
    return aggregate_comparables(rows, agg, value)


def for_every_price(pairs: DataFrame, predictions: DataFrame, keys: Sequence[str] = GROUP_KEYS) -> DataFrame:
    """``predictions`` for every subject and price in ``pairs``, null where none of its rows was among those kept."""
    cond = F.lit(True)
    for k in keys:
        cond &= F.col(k).isNotNull()
    return pairs.where(cond).select(*keys).distinct().join(predictions, list(keys), "left")


def error_by_segment(valuations: DataFrame, catalog: DataFrame, band: int = 16_000) -> DataFrame:
    """``(dimension, segment, subjects, baseline_mape, corrected_mape)``: where each valuation fails.

    ``valuations`` has ``a_offer_id``, ``a_price``, ``baseline`` and ``corrected``.  Every row with a price other than 0 falls
    into one segment by district, one by rooms (both from the catalog, null being a segment too) and one by price band, which
    is named by its lower end.  A valuation's error is the mean over the rows that it values.
    """
    flats = catalog.select(F.col("offer_id").alias("a_offer_id"), F.trim("region").alias("region"), F.col("rooms").cast("string").alias("rooms"))
    low = (F.floor(F.col("a_price") / band) * band).cast("bigint").cast("string")
    segments = {"region": F.col("region"), "rooms": F.col("rooms"), "price_band": low}
    rows = valuations.where("a_price != 0").join(flats, "a_offer_id", "left")
    dealt = rows.select(percentage_error("a_price", "baseline").alias("b"), percentage_error("a_price", "corrected").alias("c"),
                        F.inline(F.array(*[F.struct(F.lit(name).alias("dimension"), s.alias("segment")) for name, s in segments.items()])))
    return dealt.groupBy("dimension", "segment").agg(
        F.count("*").alias("subjects"), F.avg("b").alias("baseline_mape"), F.avg("c").alias("corrected_mape"))


def with_ape(predictions: DataFrame, actual: str = "a_price", target: str = "target_price") -> DataFrame:
    return predictions.withColumn("ape", percentage_error(actual, target))


def mape(predictions: DataFrame, by: Sequence[str] = (), actual: str = "a_price",
         target: str = "target_price", subject: str = "a_offer_id") -> DataFrame:
    """Mean absolute percentage error over distinct (subject, price, prediction) rows.

    ``subjects`` counts the rows averaged; rows with a zero price are left out
    and counted in ``skipped``.
    """
    distinct = predictions.select(*by, subject, actual, target).distinct()
    ape = percentage_error(actual, target)
    return distinct.groupBy(*by).agg(
        F.avg(ape).alias("mape"),
        F.count(ape).alias("subjects"),
        F.count_if(F.col(actual) == 0).alias("skipped"),
    )


def _running_median(prices: Column) -> Column:
    """Median of a sorted, null-free price array (mean of the two middle values)."""
    n = F.size(prices)
    mid = F.floor((n - 1) / 2).cast("int")
    lo = F.element_at(prices, mid + 1)
    hi = F.element_at(prices, (F.floor(n / 2)).cast("int") + 1)
    return F.when(n == 0, None).when(n % 2 == 1, lo).otherwise((lo + hi) / 2)


def sweep_top_k(pairs: DataFrame, ks: Sequence[int] = tuple(range(1, 21)), aggs: Sequence[str] = ("mean", "median"),
                sort_by: Sequence[str | Column] = ("area_total_diff",), value: str = "b_price") -> DataFrame:
    """MAPE for each (agg, k): the valuation from each subject's first k comparables.

    Ranks once (up to the largest k).  Within a (subject, price) group the
    valuation only changes at the ranks the group holds, so each ranked row
    contributes the change it makes to the error sum and count from its rank
    onwards; a running total over k then gives every grid point.
    """
    spark = pairs.sparkSession
    ks = sorted(set(int(k) for k in ks))
    k_max = ks[-1]
    needed = list(dict.fromkeys(["a_offer_id", "a_price", value, *sort_by, *TIE_BREAK]))
    ranked = rank_comparables(pairs.select(*needed), sort_by, k_max)
    ranked = ranked.where(F.col("a_offer_id").isNotNull() & F.col("a_price").isNotNull())
    g = Window.partitionBy(*GROUP_KEYS).orderBy("rank")
    upto = g.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    prices_so_far = F.array_sort(F.filter(F.collect_list(F.col(value)).over(upto), lambda x: x.isNotNull()))
    steps = ranked.select(
        *GROUP_KEYS, "rank",
        F.avg(value).over(upto).alias("mean"),
        _running_median(prices_so_far).alias("median"),
    )
    frames = []
    for agg in aggs:
        ape = percentage_error("a_price", agg)
        step = steps.select(*GROUP_KEYS, "rank", F.coalesce(ape, F.lit(0.0)).alias("s"),
                            ape.isNotNull().cast("long").alias("c"))
        prev = Window.partitionBy(*GROUP_KEYS).orderBy("rank")
        delta = step.select(
            F.lit(agg).alias("agg"), "rank",
            (F.col("s") - F.coalesce(F.lag("s").over(prev), F.lit(0.0))).alias("ds"),
            (F.col("c") - F.coalesce(F.lag("c").over(prev), F.lit(0))).alias("dc"),
        )
        frames.append(delta)
    deltas = frames[0]
    for f in frames[1:]:
        deltas = deltas.unionByName(f)
    per_rank = deltas.groupBy("agg", "rank").agg(F.sum("ds").alias("ds"), F.sum("dc").alias("dc"))
    grid = spark.createDataFrame([(a, k) for a in aggs for k in ks], "agg string, k int")
    # The grid is a fixed list of parameters; the running total runs on grid x rank,
    # both bounded by the grid size.
    per_rank = per_rank.withColumnRenamed("agg", "_agg")
    totals = (grid.join(per_rank, (grid["agg"] == per_rank["_agg"]) & (per_rank["rank"] <= grid["k"]), "left")
              .groupBy("agg", "k").agg(F.sum("ds").alias("s"), F.sum("dc").alias("c")))
    return totals.select("agg", "k", F.when(F.col("c") > 0, F.col("s") / F.col("c")).alias("mape"))


def sweep_area_tolerance(pairs: DataFrame, tolerances: Sequence[float] = tuple(range(0, 100, 2)),
                         gap: str = "area_total_diff", value: str = "b_price") -> DataFrame:
    """For each tolerance t: MAPE over subjects with a comparable within t, and their coverage.

    Each row falls in the first grid step that admits it; per (subject,
    price) group the valuation changes only at the steps the group has rows
    in, so the group contributes the change of its error at those steps
    and running totals over the grid give every point.  Coverage counts
    subjects by the first step that admits one of their rows.
    """
    spark = pairs.sparkSession
    grid_values = sorted(set(float(t) for t in tolerances))
    grid = spark.createDataFrame(list(enumerate(grid_values)), "step int, tolerance double")
    # First grid step whose tolerance admits the gap: the count of grid values below it.
    below = F.lit(0)
    for t in grid_values:
        below = below + (F.col(gap) > F.lit(t)).cast("int")
    rows = (pairs.select("a_offer_id", "a_price", value, gap)
            .where(F.col(gap).isNotNull() & F.col("a_offer_id").isNotNull())
            .withColumn("step", below)
            .where(F.col("step") < len(grid_values)))
    total_subjects = pairs.select("a_offer_id").where(F.col("a_offer_id").isNotNull()).distinct() \
        .agg(F.count(F.lit(1)).alias("n"))
    first_step = rows.groupBy("a_offer_id").agg(F.min("step").alias("step")) \
        .groupBy("step").agg(F.count(F.lit(1)).alias("new_subjects"))
    per_step = (rows.where(F.col("a_price").isNotNull())
                .groupBy(*GROUP_KEYS, "step")
                .agg(F.sum(value).alias("sum_v"), F.count(value).alias("cnt_v")))
    g = Window.partitionBy(*GROUP_KEYS).orderBy("step")
    upto = g.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    running = per_step.select(*GROUP_KEYS, "step",
                              F.try_divide(F.sum("sum_v").over(upto), F.sum("cnt_v").over(upto)).alias("target"))
    ape = percentage_error("a_price", "target")
    step_err = running.select(*GROUP_KEYS, "step", F.coalesce(ape, F.lit(0.0)).alias("s"),
                              ape.isNotNull().cast("long").alias("c"))
    deltas = step_err.select(
        "step",
        (F.col("s") - F.coalesce(F.lag("s").over(g), F.lit(0.0))).alias("ds"),
        (F.col("c") - F.coalesce(F.lag("c").over(g), F.lit(0))).alias("dc"),
    ).groupBy("step").agg(F.sum("ds").alias("ds"), F.sum("dc").alias("dc"))
    changes = deltas.join(first_step, "step", "full")
    totals = (grid.join(changes.withColumnRenamed("step", "_s"), F.col("_s") <= grid["step"], "left")
              .groupBy("step", "tolerance")
              .agg(F.sum("ds").alias("s"), F.sum("dc").alias("c"), F.sum("new_subjects").alias("covered")))
    out = totals
    n_subjects = total_subjects.collect()[0]["n"]
    covered = F.coalesce(F.col("covered"), F.lit(0)).cast("bigint")
    return out.select(
        F.col("tolerance"),
        F.when(F.col("c") > 0, F.col("s") / F.col("c")).alias("mape"),
        covered.alias("covered"),
        (F.try_divide(covered * F.lit(100.0), F.lit(float(n_subjects))) if n_subjects else F.lit(0.0))
        .alias("coverage_pct"),
    )


def tolerance_for_coverage(curve: DataFrame, target_pct: float = 99.0) -> DataFrame:
    """The smallest tolerance whose coverage reaches ``target_pct`` (null when none does)."""
    best = curve.where(F.col("coverage_pct") >= target_pct).agg(
        F.min_by(F.struct("tolerance", "coverage_pct"), F.col("tolerance")).alias("best"))
    return best.select(F.lit(float(target_pct)).alias("target_pct"),
                       F.col("best.tolerance").alias("tolerance"),
                       F.col("best.coverage_pct").alias("coverage_pct"))


def best_grid_point(curve: DataFrame, by: str = "agg", x: str = "k", metric: str = "mape") -> DataFrame:
    """Per ``by`` value, the grid point with the lowest metric; a tie goes to the smallest x."""
    return (curve.where(F.col(metric).isNotNull()).groupBy(by)
            .agg(F.min_by(F.struct(x, metric), F.struct(metric, x)).alias("best"))
            .select(by, F.col(f"best.{x}").alias(x), F.col(f"best.{metric}").alias(metric)))
