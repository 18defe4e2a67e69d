"""Profiling the pairs and the catalog: counts, statistics, fences, histograms.

Each measure is computed at its own grain (distinct flat-price records for
prices, pair rows for gaps, flats for attributes).  Wide profiles are a
single aggregation over all columns, unpivoted afterwards.  Exact medians,
quartiles and modes are taken from per-value counts, which Spark reduces
map-side; ranks are then found over ranges of the sorted values, so no task
holds all of them.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rentscope.functions.columns import abs_gap, equal_width_bin, round_half_even, safe_ratio, text_value
from rentscope.operators.quantiles import exact_quantiles

NUMERIC_TYPES = (T.IntegerType, T.LongType, T.DoubleType, T.FloatType, T.ShortType, T.ByteType)


# ---------------------------------------------------------------- measures

def price_measures(pairs: DataFrame) -> DataFrame:
    """``(measure, value)`` rows: subject and comparable prices per distinct (id, price), gaps per pair row."""
    a = F.struct(F.lit("subject_price").alias("measure"), F.col("a_offer_id").alias("id"),
                 F.col("a_price").alias("value"))
    b = F.struct(F.lit("comparable_price").alias("measure"), F.col("b_offer_id").alias("id"),
                 F.col("b_price").alias("value"))
    prices = pairs.select(F.inline(F.array(a, b))).distinct().select("measure", "value")
    gaps = pairs.select(F.lit("price_gap").alias("measure"), abs_gap("a_price", "b_price").alias("value"))
    return prices.unionByName(gaps).where(F.col("value").isNotNull())


def value_frequencies(values: DataFrame, by: str = "measure", value: str = "value") -> DataFrame:
    """``(by, value, n)``: how often each value occurs."""
    return values.groupBy(by, value).agg(F.count(F.lit(1)).alias("n"))


def summary_stats(values: DataFrame, by: str = "measure", value: str = "value") -> DataFrame:
    """Count, mean, interpolated median, sample standard deviation and mode (smallest on a tie)."""
    moments = values.groupBy(by).agg(F.count(value).alias("n"), F.avg(value).alias("mean"),
                                     F.stddev_samp(value).alias("stddev"))
    freq = value_frequencies(values, by, value)
    modes = freq.groupBy(by).agg(F.min_by(value, F.struct(-F.col("n"), F.col(value))).alias("mode"))
    medians = exact_quantiles(freq, [0.5], by, value).select(by, F.col("quantiles")[0].alias("median"))
    return moments.join(modes, by, "left").join(medians, by, "left").select(by, "n", "mean", "median", "stddev", "mode")


def _fences(q1: Column, q3: Column) -> tuple[Column, Column]:
    iqr = q3 - q1
    return q1 - F.lit(1.5) * iqr, q3 + F.lit(1.5) * iqr


def iqr_fences(values: DataFrame, by: str = "measure", value: str = "value") -> DataFrame:
    """Interpolated quartiles, 1.5 IQR fences and the count of values strictly outside them."""
    freq = value_frequencies(values, by, value)
    q = exact_quantiles(freq, [0.25, 0.75], by, value) \
        .select(by, F.col("quantiles")[0].alias("q1"), F.col("quantiles")[1].alias("q3"))
    lower, upper = _fences(F.col("q1"), F.col("q3"))
    fences = q.select(by, "q1", "q3", lower.alias("lower_fence"), upper.alias("upper_fence"))
    return _count_outliers(freq, fences, by, value)


def _count_outliers(freq: DataFrame, fences: DataFrame, by: str, value: str) -> DataFrame:
    # ``fences`` has one row per measure: a bounded side of the join.
    joined = freq.join(F.broadcast(fences), by)
    outside = (F.col(value) < F.col("lower_fence")) | (F.col(value) > F.col("upper_fence"))
    counts = joined.groupBy(by).agg(F.sum(F.when(outside, F.col("n")).otherwise(0)).alias("outliers"))
    return fences.join(counts, by, "left").select(
        by, "q1", "q3", "lower_fence", "upper_fence", F.coalesce("outliers", F.lit(0)).cast("bigint").alias("outliers"))


def approx_iqr_fences(values: DataFrame, by: str = "measure", value: str = "value", accuracy: int = 100_000) -> DataFrame:
    """Fences from approximate quartiles (rank error ``1/accuracy``), for very large columns.

    A quartile lies between two neighbouring ranks; both are approximated and interpolated as for exact quartiles.
    """
    sizes = [(r[by], r["n"]) for r in values.groupBy(by).agg(F.count(value).alias("n")).collect()]
    places = [[share * max(n - 1, 0) for share in (0.25, 0.75)] for _, n in sizes]
    near = [F.percentile_approx(F.when(F.col(by) == measure, F.col(value).cast("double")),
                                [min(1.0, (int(p) + step + 0.5) / max(n, 1)) for p in own for step in (0, 1)], accuracy)
            for (measure, n), own in zip(sizes, places)]
    found = values.agg(*near).first() if near else []
    rows = [(measure, *[q[2 * i] + (p - int(p)) * (q[2 * i + 1] - q[2 * i]) if q else None for i, p in enumerate(own)])
            for (measure, _), own, q in zip(sizes, places, found)]
    lower, upper = _fences(F.col("q1"), F.col("q3"))
    fences = values.sparkSession.createDataFrame(rows, f"{by} string, q1 double, q3 double") \
        .select(by, "q1", "q3", lower.alias("lower_fence"), upper.alias("upper_fence"))
    return _count_outliers(value_frequencies(values, by, value), fences, by, value)


def outside_fences(df: DataFrame, value: Column, fences_row) -> Column:
    """Predicate: ``value`` strictly outside the fences of one measure (a collected row)."""
    return (value < F.lit(fences_row["lower_fence"])) | (value > F.lit(fences_row["upper_fence"]))


# ---------------------------------------------------------------- counts

def distinct_counts(pairs: DataFrame, approximate: bool = False) -> DataFrame:
    """Rows, distinct pairs, subjects, comparables and flats in either role.

    Exact: distinct pairs (with their row counts) are exploded into one
    row per id and role, reduced per id, then counted.  Approximate: one
    pass of HyperLogLog sketches; the flat count merges the two id sketches.
    """
    if approximate:
        sketches = pairs.agg(
            F.count(F.lit(1)).alias("rows"),
            F.hll_sketch_agg(F.xxhash64("a_offer_id", "b_offer_id"), 14).alias("p"),
            F.hll_sketch_agg("a_offer_id", 14).alias("a"),
            F.hll_sketch_agg("b_offer_id", 14).alias("b"),
        )
        return sketches.select(
            F.col("rows").cast("bigint").alias("rows"),
            F.hll_sketch_estimate("p").alias("pairs"),
            F.hll_sketch_estimate("a").alias("subjects"),
            F.hll_sketch_estimate("b").alias("comparables"),
            F.hll_sketch_estimate(F.hll_union("a", "b")).alias("flats"),
        )
    pair_counts = pairs.groupBy("a_offer_id", "b_offer_id").agg(F.count(F.lit(1)).alias("n"))
    ids = pair_counts.select(F.inline(F.array(
        F.struct(F.col("a_offer_id").alias("id"), F.lit(1).alias("role"), F.lit(1).alias("pairs"),
                 F.col("n").alias("rows")),
        F.struct(F.col("b_offer_id").alias("id"), F.lit(2).alias("role"), F.lit(0).alias("pairs"),
                 F.lit(0).cast("bigint").alias("rows")),
    )))
    per_id = ids.groupBy("id").agg(F.bit_or("role").alias("roles"), F.sum("pairs").alias("pairs"),
                                   F.sum("rows").alias("rows"))
    return per_id.agg(
        F.sum("rows").cast("bigint").alias("rows"),
        F.sum("pairs").cast("bigint").alias("pairs"),
        F.count_if((F.col("id").isNotNull()) & (F.col("roles").bitwiseAND(1) == 1)).alias("subjects"),
        F.count_if((F.col("id").isNotNull()) & (F.col("roles").bitwiseAND(2) == 2)).alias("comparables"),
        F.count_if(F.col("id").isNotNull()).alias("flats"),
    )


def multi_price_offers(pairs: DataFrame) -> DataFrame:
    """Ids recorded with more than one distinct non-null price, per role."""
    out = None
    for role, prefix in (("subject", "a_"), ("comparable", "b_")):
        part = (pairs.where(F.col(prefix + "price").isNotNull())
                .groupBy(F.col(prefix + "offer_id").alias("offer_id"))
                .agg(F.count_distinct(prefix + "price").alias("prices"))
                .where(F.col("prices") > 1)
                .select(F.lit(role).alias("role"), "offer_id", "prices"))
        out = part if out is None else out.unionByName(part)
    return out


def comparables_per_subject(pairs: DataFrame) -> DataFrame:
    return pairs.groupBy("a_offer_id").agg(F.count_distinct("b_offer_id").alias("comparables"))


def date_range(pairs: DataFrame, ts: str = "a_actual_dt") -> DataFrame:
    d = F.to_date(F.col(ts))
    return pairs.agg(F.min(d).alias("min_date"), F.max(d).alias("max_date"))


# ---------------------------------------------------------------- column profiles

def null_profile(df: DataFrame) -> DataFrame:
    """Columns holding at least one null (NaN counted as null), with count and percentage."""
    def is_missing(field):
        c = F.col(f"`{field.name}`")
        if isinstance(field.dataType, (T.DoubleType, T.FloatType)):
            return c.isNull() | F.isnan(c)
        return c.isNull()
    fields = df.schema.fields
    totals = df.agg(F.count(F.lit(1)).alias("_rows"),
                    *[F.count_if(is_missing(f)).alias(f"n{i}") for i, f in enumerate(fields)])
    stacked = totals.select("_rows", F.inline(F.array(*[
        F.struct(F.lit(f.name).alias("column"), F.col(f"n{i}").alias("nulls")) for i, f in enumerate(fields)])))
    return stacked.where(F.col("nulls") > 0).select(
        "column", F.col("nulls").cast("bigint").alias("nulls"),
        (F.col("nulls") * F.lit(100.0) / F.col("_rows")).alias("pct"))


def column_profile(df: DataFrame) -> DataFrame:
    """Every column: type name, non-null count (NaN counted as null) and row count."""
    def present(field):
        c = F.col(f"`{field.name}`")
        if isinstance(field.dataType, (T.DoubleType, T.FloatType)):
            return F.count_if(c.isNotNull() & ~F.isnan(c))
        return F.count(c)
    fields = df.schema.fields
    totals = df.agg(F.count(F.lit(1)).alias("_rows"), *[present(f).alias(f"n{i}") for i, f in enumerate(fields)])
    return totals.select(F.inline(F.array(*[
        F.struct(F.lit(f.name).alias("column"), F.lit(f.dataType.simpleString()).alias("type"),
                 F.col(f"n{i}").cast("bigint").alias("non_null"), F.col("_rows").cast("bigint").alias("rows"))
        for i, f in enumerate(fields)])))


def value_counts(df: DataFrame, columns: Sequence[str], count_name: str = "flats") -> DataFrame:
    """Frequency of each value (text form) per column; null is a value of its own."""
    types = dict(df.dtypes)
    stacked = df.select(F.inline(F.array(*[
        F.struct(F.lit(c).alias("column"), text_value(c, types[c]).alias("value")) for c in columns])))
    return stacked.groupBy("column", "value").agg(F.count(F.lit(1)).alias(count_name))


def crosstab(df: DataFrame, columns: Sequence[str | Column], count_name: str = "pairs") -> DataFrame:
    """Counts per distinct combination; nulls are values."""
    return df.groupBy(*columns).agg(F.count(F.lit(1)).alias(count_name))


def numeric_columns(df: DataFrame, exclude: Sequence[str] = ()) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, NUMERIC_TYPES) and f.name not in exclude]


def _pair_moments(columns: list[str], centres: list[float]):
    """Adds up, batch by batch, the moments of all column pairs at once; each task hands on one row per pair."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        size = len(columns)
        sums = np.zeros((4, size, size))
        low, high = np.full((size, size), np.inf), np.full((size, size), -np.inf)
        for batch in batches:
            values = np.stack([batch[c].to_numpy(zero_copy_only=False).astype(float) for c in columns], axis=1) - centres
            known = ~np.isnan(values)
            filled, there = np.where(known, values, 0.0), known.astype(float)
            sums += [there.T @ there, filled.T @ there, (filled ** 2).T @ there, filled.T @ filled]
            for j in range(size):
                both = values[known[:, j]]
                low[:, j], high[:, j] = np.fmin(low[:, j], np.fmin.reduce(both, axis=0, initial=np.inf)), \
                    np.fmax(high[:, j], np.fmax.reduce(both, axis=0, initial=-np.inf))
        x, y = np.divmod(np.arange(size * size), size)
        yield pa.RecordBatch.from_arrays([pa.array(np.array(columns)[x]), pa.array(np.array(columns)[y]), *map(pa.array, sums.reshape(4, -1)),
                                          pa.array(low.ravel()), pa.array(high.ravel())], ["x", "y", "n", "sx", "sxx", "sxy", "low", "high"])
    return add


def correlation_matrix(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Pearson r for every ordered pair of columns, dropping nulls pair by pair.

    Each task keeps the sums of all pairs together, as matrices, so its output doesn't grow with its rows.  Values are
    taken relative to their column's mean, which keeps the sums exact enough.  r is null for fewer than two rows or where
    a column is constant; r(x, y) and r(y, x) are the same number.
    """
    columns = list(columns)
    values = df.select(*[F.col(c).cast("double").alias(c) for c in columns])
    means = values.agg(*[F.avg(c) for c in columns]).first()
    moments = values.mapInArrow(_pair_moments(columns, [m or 0.0 for m in means]),
                                "x string, y string, n double, sx double, sxx double, sxy double, low double, high double")
    total = moments.groupBy("x", "y").agg(*[F.sum(c).alias(c) for c in ("n", "sx", "sxx", "sxy")], F.min("low").alias("low"), F.max("high").alias("high"))
    spread = (F.col("sxx") - F.try_divide(F.col("sx") * F.col("sx"), F.col("n"))).alias("spread")
    varies = (F.col("low") < F.col("high")).alias("varies")
    other = total.select(F.col("x").alias("y"), F.col("y").alias("x"), F.col("sx").alias("sy"), spread.alias("spread_y"), varies.alias("y_varies"))
    together = F.col("sxy") - F.try_divide(F.col("sx") * F.col("sy"), F.col("n"))
    r = F.when(F.col("varies") & F.col("y_varies"), F.greatest(F.lit(-1.0), F.least(F.lit(1.0), together / F.sqrt(F.col("spread") * F.col("spread_y")))))
    return total.select("*", spread, varies).join(other, ["x", "y"]).select("x", "y", r.alias("r"))


def _all_bins(df: DataFrame, bins: int, low: float, width: float) -> DataFrame:
    spark = df.sparkSession
    return spark.range(1, bins + 1).select(
        F.col("id").cast("int").alias("bin"),
        (F.lit(float(low)) + (F.col("id") - 1).cast("double") * F.lit(float(width))).alias("lower"),
        (F.lit(float(low)) + F.col("id").cast("double") * F.lit(float(width))).alias("upper"))


def histogram(df: DataFrame, column: str | Column, low: float, high: float, bins: int,
              count_name: str = "count") -> DataFrame:
    """Equal-width counts over [low, high]: half-open bins, the last one closed; every bin appears."""
    width = (high - low) / bins
    binned = df.select(equal_width_bin(column, low, width, bins, high).alias("bin")).where(F.col("bin").isNotNull())
    counts = binned.groupBy("bin").agg(F.count(F.lit(1)).alias(count_name))
    return (_all_bins(df, bins, low, width).join(counts, "bin", "left")
            .select("bin", "lower", "upper", F.coalesce(F.col(count_name), F.lit(0)).cast("bigint").alias(count_name)))


def date_histogram(df: DataFrame, ts: str = "a_actual_dt", bins: int = 30, count_name: str = "pairs") -> DataFrame:
    """Counts in equal-width bins of the calendar date (days since 1970-01-01)."""
    d = F.unix_date(F.to_date(F.col(ts))).cast("double")
    bounds = df.agg(F.min(d).alias("lo"), F.max(d).alias("hi")).collect()[0]
    lo, hi = bounds["lo"], bounds["hi"]
    spark = df.sparkSession
    if lo is None:
        return spark.range(1, bins + 1).select(F.col("id").cast("int").alias("bin"),
                                              F.lit(None).cast("double").alias("lower"),
                                              F.lit(0).cast("bigint").alias(count_name))
    width = (hi - lo) / bins
    binned = df.select(equal_width_bin(d, lo, width, bins, hi).alias("bin")).where(F.col("bin").isNotNull())
    counts = binned.groupBy("bin").agg(F.count(F.lit(1)).alias(count_name))
    grid = spark.range(1, bins + 1).select(
        F.col("id").cast("int").alias("bin"),
        (F.lit(lo) + (F.col("id") - 1).cast("double") * F.lit(width)).alias("lower"))
    return grid.join(counts, "bin", "left").select(
        "bin", "lower", F.coalesce(F.col(count_name), F.lit(0)).cast("bigint").alias(count_name))


def density_curve(df: DataFrame, column: str, points: int = 200, low: float | None = None,
                  high: float | None = None) -> DataFrame:
    """Gaussian kernel density on an even grid over [min, max] (or [low, high]), bandwidth ``s * n^(-1/5)``.

    Each distinct value (with its count) spreads its kernel over the grid;
    the per-point sums are reduced map-side.  The grid is a fixed number of
    points, generated per value rather than joined.
    """
    values = df.select(F.col(column).cast("double").alias("v")).where(F.col("v").isNotNull())
    stats = values.agg(F.count("v").alias("n"), F.stddev_samp("v").alias("s"),
                       F.min("v").alias("lo"), F.max("v").alias("hi")).collect()[0]
    n, s, lo, hi = stats["n"], stats["s"], stats["lo"], stats["hi"]
    lo = lo if low is None else float(low)
    hi = hi if high is None else float(high)
    spark = df.sparkSession
    step = (hi - lo) / (points - 1) if lo is not None else None
    grid = spark.range(1, points + 1).select(
        F.col("id").cast("int").alias("point"),
        (F.lit(lo).cast("double") + (F.col("id") - 1).cast("double") * F.lit(step).cast("double")).alias("x"))
    if n is None or n < 2 or s is None or s == 0:
        return grid.select("point", "x", F.lit(None).cast("double").alias("density"))
    h = s * n ** (-1 / 5)
    norm = n * h * math.sqrt(2 * math.pi)
    freq = values.groupBy("v").agg(F.count(F.lit(1)).alias("c"))
    xs = F.transform(F.sequence(F.lit(1), F.lit(points)),
                     lambda j: F.struct(j.alias("point"), (F.lit(lo) + (j - 1).cast("double") * F.lit(step)).alias("x")))
    spread = freq.select("v", "c", F.inline(xs)).select(
        "point", (F.col("c") * F.exp(-F.pow((F.col("x") - F.col("v")) / F.lit(h), 2) / 2)).alias("k"))
    sums = spread.groupBy("point").agg(F.sum("k").alias("k"))
    return grid.join(sums, "point", "left").select(
        "point", "x", (F.coalesce(F.col("k"), F.lit(0.0)) / F.lit(norm)).alias("density"))


def daily_mean_ci(pairs: DataFrame, measures: dict[str, str] | None = None, ts: str = "a_actual_dt",
                  z: float = 2.5758) -> DataFrame:
    """Per day and measure: non-null count, mean and a ``z`` standard-error band (null below 2 values)."""
    measures = measures or {"subject_price": "a_price", "comparable_price": "b_price"}
    day = F.to_date(F.col(ts)).alias("day")
    aggs = []
    for name, c in measures.items():
        aggs += [F.count(c).alias(f"{name}:n"), F.avg(c).alias(f"{name}:mean"), F.stddev_samp(c).alias(f"{name}:sd")]
    daily = pairs.where(F.col(ts).isNotNull()).groupBy(day).agg(*aggs)
    stacked = daily.select("day", F.inline(F.array(*[
        F.struct(F.lit(name).alias("measure"), F.col(f"`{name}:n`").alias("n"), F.col(f"`{name}:mean`").alias("mean"),
                 F.col(f"`{name}:sd`").alias("sd")) for name in measures])))
    half = F.lit(z) * F.col("sd") / F.sqrt(F.col("n").cast("double"))
    ok = F.col("n") >= 2
    return stacked.select("measure", "day", F.col("n").cast("bigint").alias("n"), "mean",
                          F.when(ok, F.col("mean") - half).alias("lower"), F.when(ok, F.col("mean") + half).alias("upper"))


def area_shares(catalog: DataFrame) -> DataFrame:
    """Living and kitchen area as shares of total area, rounded to 2 decimals (half to even)."""
    return catalog.select("offer_id",
                          round_half_even(safe_ratio("living_area", "area_total"), 2).alias("living_share"),
                          round_half_even(safe_ratio("kitchen_area", "area_total"), 2).alias("kitchen_share"))


def negative_prices(pairs: DataFrame) -> DataFrame:
    return pairs.where((F.col("a_price") < 0) | (F.col("b_price") < 0))
