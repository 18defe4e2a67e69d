"""Drift between extracts, told from small stored summaries.

Every extract month leaves one summary per numeric column: how many values it has, and a quantile sketch of bounded size.
Summaries can be merged, so that months and longer spans are compared without reading their pairs again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rentscope.session import list_names

#: Size of a sketch; any share read from it is off by about 0.0025.
SKETCH_SIZE = 2_000

#: Points at which two distributions are compared; between them lies 1/400 of the values.
POINTS = 400

SUMMARY = "column_name string, n long, sketch binary"


def summarize(pairs: DataFrame, period: str = "extract_month") -> DataFrame:
    """``(period, column_name, n, sketch)`` for every int and double column, in one pass."""
    columns = [f.name for f in pairs.schema.fields if isinstance(f.dataType, (T.IntegerType, T.DoubleType))]
    values = [F.col(c).cast("double") for c in columns]
    sums = pairs.groupBy(period).agg(*[x for i, v in enumerate(values) for x in (
        F.count(v).alias(f"n{i}"), F.kll_sketch_agg_double(v, F.lit(SKETCH_SIZE)).alias(f"s{i}"))])
    return sums.select(period, F.inline(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(f"n{i}").alias("n"), F.col(f"s{i}").alias("sketch")) for i, c in enumerate(columns)])))


def store_summaries(pairs: DataFrame, folder: str, period: str = "extract_month") -> DataFrame:
    """The summaries in ``folder``, after adding those of months that it lacks; only the pairs of these are read."""
    spark = pairs.sparkSession
    stored = [name.split("=")[1] for name in list_names(spark, folder) if name.startswith(f"{period}=")]
    new = pairs.where(~F.col(period).cast("string").isin(stored)) if stored else pairs
    if not new.isEmpty():
        summarize(new, period).write.mode("append").partitionBy(period).parquet(folder)
    return spark.read.schema(f"{SUMMARY}, {period} date").parquet(folder)


def merge_summaries(summaries: DataFrame, span: Column) -> DataFrame:
    """Summaries of longer spans: ``span`` names the one that each summary belongs to."""
    return summaries.groupBy(span.alias("span"), "column_name").agg(
        F.sum("n").alias("n"), F.kll_merge_agg_double("sketch", F.lit(SKETCH_SIZE)).alias("sketch"))


def distances(summaries: DataFrame, period: str = "extract_month") -> DataFrame:
    """``(column_name, earlier, later, distance, earlier_values, later_values)`` for every two periods.

    ``distance`` is the largest difference between the two periods' shares of values up to any value, within 0.02; null if
    either has none.
    """
    levels = F.array(*[F.lit(i / POINTS) for i in range(1, POINTS + 1)])
    points = summaries.where("n > 0").select("column_name", F.col(period).alias("period"),
                                             F.explode(F.kll_sketch_get_quantile_double("sketch", levels)).alias("value"))
    one = summaries.select("column_name", F.col(period).alias("earlier"), F.col("n").alias("earlier_values"))
    other = summaries.select("column_name", F.col(period).alias("later"), F.col("n").alias("later_values"))
    both = one.join(other, "column_name").where("earlier < later")
    compared = ["column_name", "earlier", "later"]
    # Each point stands for an equal share of its period's values: the running sum of both signs is the difference of shares.
    sides = both.where("earlier_values > 0 and later_values > 0").select(*compared, F.inline(F.array(
        F.struct(F.col("earlier").alias("period"), F.lit(1).alias("sign")), F.struct(F.col("later").alias("period"), F.lit(-1).alias("sign")))))
    steps = sides.join(points, ["column_name", "period"]).groupBy(*compared, "value").agg(F.sum("sign").alias("step"))
    running = F.sum("step").over(Window.partitionBy(*compared).orderBy("value"))
    largest = steps.select(*compared, F.abs(running).alias("gap")).groupBy(*compared).agg((F.max("gap") / POINTS).alias("distance"))
    return both.join(largest, compared, "left").select(*compared, "distance", "earlier_values", "later_values")
