"""Baseline valuation jobs: value flats from their closest comparables and score them.

Each job takes the Spark session and the folder holding the input tables
and returns a DataFrame; the shared stages come from :mod:`rentscope.plans.pipeline`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentscope.functions.columns import abs_gap, equal_width_bin, percentage_error
from rentscope.operators import valuation as V
from rentscope.operators.splits import SPLITS, split_sizes as split_size_report
from rentscope.plans.output import publish
from rentscope.plans.pipeline import pipeline_for
from rentscope.plans.sql import APE_SQL, LOADED_PAIRS_CTE, PREPARED_PREFIX, TIE_BREAK_SQL
from rentscope.session import new_work_dir

PREDICTION_VIEW = "a_offer_id bigint, a_price double, target_price double"
AREA_GAP = "area_total_diff"


def _split_view(spark: SparkSession, root: str) -> DataFrame:
    return pipeline_for(spark, root).split_prepared


def _train(spark, root):
    return _split_view(spark, root).where(F.col("split") == "train")


def _test(spark, root):
    return _split_view(spark, root).where(F.col("split") == "test")


def baseline_predict(spark: SparkSession, root: str) -> DataFrame:
    """Each flat valued by the mean price of its three comparables closest in total area."""
    pairs = pipeline_for(spark, root).pairs.withColumn("area_gap", abs_gap("a_area_total", "b_area_total"))
    return publish(V.baseline_predict(pairs, "mean", k=3, sort_by=["area_gap"]), PREDICTION_VIEW)


def baseline_predict_tolerance(spark: SparkSession, root: str) -> DataFrame:
    """Each flat valued by the mean price of all comparables within 6 square metres of its area."""
    pairs = pipeline_for(spark, root).pairs
    preds = V.baseline_predict(pairs, "mean", max_area_gap=6.0, area_gap=abs_gap("a_area_total", "b_area_total"))
    return publish(preds, PREDICTION_VIEW)


def baseline_predict_median(spark: SparkSession, root: str) -> DataFrame:
    """Test flats valued by the median of their eight comparables closest in quality class, then area."""
    preds = V.baseline_predict(_test(spark, root), "median", k=8, sort_by=["quality_class_id_diff", AREA_GAP])
    return publish(preds, PREDICTION_VIEW)


def top_k_comparables(spark: SparkSession, root: str) -> DataFrame:
    """Each subject's three comparables closest in total area, with their rank."""
    pairs = pipeline_for(spark, root).pairs.withColumn("area_gap", abs_gap("a_area_total", "b_area_total"))
    ranked = V.rank_comparables(pairs, ["area_gap"], 3)
    return publish(ranked, "a_offer_id bigint, rank int, a_price double, a_actual_dt timestamp_ntz, "
                           "b_offer_id bigint, b_valid_from timestamp_ntz, b_price double, area_gap double")


def _split_predictions(split_pairs: DataFrame, k: int = 3) -> DataFrame:
    ranked = V.rank_comparables(split_pairs, [AREA_GAP], k)
    return V.aggregate_comparables(ranked, "mean", keys=("split", "a_offer_id", "a_price"))


def baseline_mape(spark: SparkSession, root: str) -> DataFrame:
    """MAPE of the three-closest-by-area valuation in each split."""
    return _mape_by_split(spark, _split_view(spark, root))


def _mape_by_split(spark: SparkSession, split_pairs: DataFrame) -> DataFrame:
    scores = V.mape(_split_predictions(split_pairs), by=["split"])
    names = spark.createDataFrame([(s,) for s in SPLITS], "split string")
    out = names.join(scores, "split", "left").select(
        "split", "mape", F.coalesce("subjects", F.lit(0)).alias("subjects"),
        F.coalesce("skipped", F.lit(0)).alias("skipped"))
    return publish(out, "split string, mape double, subjects bigint, skipped bigint")


def baseline_valuation(spark: SparkSession, root: str) -> DataFrame:
    """The baseline job end to end, writing its intermediate tables: one row per test subject and price.

    Load, clean under the baseline policy, add gaps, split by time, value
    test flats from their three closest comparables and score.  The cleaned
    pairs (with their split), the test predictions and the MAPE of each split
    are written as Parquet tables under the session's shared folder.
    """
    out_dir = new_work_dir(spark, "baseline_valuation")
    split_pairs = _split_view(spark, root)
    split_pairs.write.mode("overwrite").partitionBy("split").parquet(f"{out_dir}/split_pairs")
    written = spark.read.parquet(f"{out_dir}/split_pairs")
    test = written.where(F.col("split") == "test")
    preds = V.for_every_price(test, V.baseline_predict(test, "mean", k=3, sort_by=[AREA_GAP]))
    preds = preds.withColumn("ape", percentage_error("a_price", "target_price"))
    preds.write.mode("overwrite").parquet(f"{out_dir}/test_predictions")
    _mape_by_split(spark, written).write.parquet(f"{out_dir}/mape")
    result = spark.read.parquet(f"{out_dir}/test_predictions")
    return publish(result, PREDICTION_VIEW + ", ape double")


def error_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Histogram of per-subject percentage errors of the test valuation, 50 bins over [0, 300]."""
    preds = V.baseline_predict(_test(spark, root), "mean", k=3, sort_by=[AREA_GAP])
    ape = percentage_error("a_price", "target_price")
    binned = preds.select(equal_width_bin(ape, 0.0, 6.0, 50, 300.0).alias("bin")).where(F.col("bin").isNotNull())
    counts = binned.groupBy("bin").agg(F.count(F.lit(1)).alias("subjects"))
    bins = spark.range(1, 51).select(F.col("id").cast("int").alias("bin"),
                                     ((F.col("id") - 1) * 6).cast("double").alias("lower"),
                                     (F.col("id") * 6).cast("double").alias("upper"))
    out = bins.join(counts, "bin", "left").select("bin", "lower", "upper",
                                                  F.coalesce("subjects", F.lit(0)).alias("subjects"))
    return publish(out, "bin int, lower double, upper double, subjects bigint")


def sweep_top_k(spark: SparkSession, root: str) -> DataFrame:
    """Training MAPE against the number of closest-by-area comparables, for mean and median."""
    curve = V.sweep_top_k(_train(spark, root), ks=range(1, 21), aggs=("mean", "median"), sort_by=(AREA_GAP,))
    return publish(curve, "agg string, k int, mape double")


def best_grid_point(spark: SparkSession, root: str) -> DataFrame:
    """The number of comparables with the lowest training MAPE, per aggregate."""
    return publish(V.best_grid_point(sweep_top_k(spark, root)), "agg string, k int, mape double")


def sweep_area_tolerance(spark: SparkSession, root: str) -> DataFrame:
    """Training MAPE and subject coverage against the allowed area gap, 0 to 98 by 2."""
    curve = V.sweep_area_tolerance(_train(spark, root), tolerances=range(0, 100, 2), gap=AREA_GAP)
    return publish(curve, "tolerance int, mape double, covered bigint, coverage_pct double")


def tolerance_for_coverage(spark: SparkSession, root: str) -> DataFrame:
    """The smallest area tolerance whose training coverage reaches 99 percent of subjects."""
    best = V.tolerance_for_coverage(sweep_area_tolerance(spark, root), 99.0)
    return publish(best, "target_pct double, tolerance int, coverage_pct double")


def worst_matched_subjects(spark: SparkSession, root: str) -> DataFrame:
    """The 15 training subjects whose closest comparable is farthest away in total area."""
    gaps = (_train(spark, root).where(F.col(AREA_GAP).isNotNull())
            .groupBy("a_offer_id").agg(F.min(AREA_GAP).alias("min_area_gap")))
    top = gaps.orderBy(F.col("min_area_gap").desc(), F.col("a_offer_id").asc()).limit(15)
    return publish(top, "a_offer_id bigint, min_area_gap double")


# Baseline variants compared on the test split: (name, sort keys, k, aggregate, area tolerance).
BASELINE_VARIANTS = [
    ("area_k3_mean", [AREA_GAP], 3, "mean", None),
    ("repair_area_k3_mean", ["repair_class_id_diff", AREA_GAP], 3, "mean", None),
    ("quality_area_k3_mean", ["quality_class_id_diff", AREA_GAP], 3, "mean", None),
    ("quality_area_k8_median", ["quality_class_id_diff", AREA_GAP], 8, "median", None),
    ("all_mean", [], None, "mean", None),
    ("tolerance6_mean", [], None, "mean", 6.0),
]


def compare_baseline_variants(spark: SparkSession, root: str) -> DataFrame:
    """Test MAPE of baseline variants: sort keys, number of comparables, aggregate, tolerance."""
    test = _test(spark, root)
    out = None
    for name, sort_by, k, agg, tol in BASELINE_VARIANTS:
        preds = V.baseline_predict(test, agg, k=k, max_area_gap=tol, sort_by=sort_by)
        scored = V.mape(preds.withColumn("variant", F.lit(name)), by=["variant"])
        out = scored if out is None else out.unionByName(scored)
    return publish(out, "variant string, mape double, subjects bigint")


def split_sizes(spark: SparkSession, root: str) -> DataFrame:
    """Pair and subject counts in each split."""
    return publish(split_size_report(_split_view(spark, root)), "split string, pairs bigint, subjects bigint")


def chronological_split(spark: SparkSession, root: str) -> DataFrame:
    """Prepared pairs with the chronological 80/10/10 split of their subject.

    Writes the three splits as partitions of one table, and their sizes beside it.
    """
    out_dir = new_work_dir(spark, "chronological_split")
    _split_view(spark, root).write.partitionBy("split").parquet(f"{out_dir}/pairs")
    written = spark.read.parquet(f"{out_dir}/pairs")
    split_size_report(written).write.parquet(f"{out_dir}/sizes")
    return publish(written,
                   "a_offer_id bigint, b_offer_id bigint, a_actual_dt timestamp_ntz, b_valid_from timestamp_ntz, "
                   "b_valid_to timestamp_ntz, a_price double, b_price double, price_diff double, split string")


# ---------------------------------------------------------------- reference SQL

_AREA_GAP = "abs(a_area_total - b_area_total)"

BASELINE_PREDICT_SQL = LOADED_PAIRS_CTE + f""",
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY a_offer_id ORDER BY {_AREA_GAP} ASC NULLS LAST, {TIE_BREAK_SQL}) AS rk
  FROM loaded
)
SELECT a_offer_id, a_price, avg(b_price) AS target_price FROM ranked
WHERE rk <= 3 AND a_price IS NOT NULL GROUP BY a_offer_id, a_price"""

BASELINE_PREDICT_TOLERANCE_SQL = LOADED_PAIRS_CTE + f"""
SELECT a_offer_id, a_price, avg(b_price) AS target_price FROM loaded
WHERE {_AREA_GAP} <= 6 AND a_price IS NOT NULL GROUP BY a_offer_id, a_price"""

TOP_K_COMPARABLES_SQL = LOADED_PAIRS_CTE + f""",
ranked AS (
  SELECT *, {_AREA_GAP} AS area_gap,
         row_number() OVER (PARTITION BY a_offer_id ORDER BY {_AREA_GAP} ASC NULLS LAST, {TIE_BREAK_SQL}) AS rank
  FROM loaded
)
SELECT a_offer_id, rank::INTEGER AS rank, a_price, a_actual_dt, b_offer_id, b_valid_from, b_price, area_gap
FROM ranked WHERE rank <= 3"""


def _top_k_sql(where: str, order: str, k: int, agg: str = "avg") -> str:
    return f"""
  SELECT a_offer_id, a_price, {agg}(b_price) AS target_price FROM (
    SELECT *, row_number() OVER (PARTITION BY a_offer_id ORDER BY {order}, {TIE_BREAK_SQL}) AS rk
    FROM split_gaps WHERE {where}
  ) WHERE rk <= {k} AND a_price IS NOT NULL GROUP BY a_offer_id, a_price"""


BASELINE_PREDICT_MEDIAN_SQL = PREPARED_PREFIX + _top_k_sql(
    "split = 'test'", "quality_class_id_diff ASC NULLS LAST, area_total_diff ASC NULLS LAST", 8, "median")

BASELINE_MAPE_SQL = PREPARED_PREFIX + f""",
preds AS (
  SELECT split, a_offer_id, a_price, avg(b_price) AS target_price FROM (
    SELECT *, row_number() OVER (PARTITION BY a_offer_id ORDER BY area_total_diff ASC NULLS LAST,
                                 {TIE_BREAK_SQL}) AS rk FROM split_gaps
  ) WHERE rk <= 3 AND a_price IS NOT NULL GROUP BY split, a_offer_id, a_price
),
names AS (SELECT unnest(['train', 'validation', 'test']) AS split)
SELECT n.split, avg({APE_SQL}) AS mape, count({APE_SQL}) AS subjects,
       count(*) FILTER (WHERE a_price = 0) AS skipped
FROM names n LEFT JOIN preds p USING (split) GROUP BY n.split"""

BASELINE_VALUATION_SQL = PREPARED_PREFIX + """,
preds AS (""" + _top_k_sql("split = 'test'", "area_total_diff ASC NULLS LAST", 3) + f"""
)
SELECT a_offer_id, a_price, target_price, {APE_SQL} AS ape
FROM (SELECT DISTINCT a_offer_id, a_price FROM split_gaps WHERE split = 'test' AND a_price IS NOT NULL)
LEFT JOIN preds USING (a_offer_id, a_price)"""

ERROR_DISTRIBUTION_SQL = PREPARED_PREFIX + """,
preds AS (""" + _top_k_sql("split = 'test'", "area_total_diff ASC NULLS LAST", 3) + f"""
),
apes AS (SELECT {APE_SQL} AS ape FROM preds),
binned AS (
  SELECT CASE WHEN ape = 300 THEN 50 ELSE CAST(floor(ape / 6) AS INTEGER) + 1 END AS bin
  FROM apes WHERE ape >= 0 AND ape <= 300
),
bins AS (SELECT range::INTEGER AS bin FROM range(1, 51))
SELECT b.bin, (b.bin - 1) * 6.0 AS lower, b.bin * 6.0 AS upper, count(x.bin) AS subjects
FROM bins b LEFT JOIN binned x USING (bin) GROUP BY b.bin"""

SPLIT_SIZES_SQL = PREPARED_PREFIX + """,
names AS (SELECT unnest(['train', 'validation', 'test']) AS split)
SELECT n.split, count(g.a_offer_id) AS pairs, count(DISTINCT g.a_offer_id) AS subjects
FROM names n LEFT JOIN split_gaps g USING (split) GROUP BY n.split"""

SWEEP_TOP_K_SQL = PREPARED_PREFIX + f""",
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY a_offer_id ORDER BY area_total_diff ASC NULLS LAST,
                               {TIE_BREAK_SQL}) AS rk
  FROM split_gaps WHERE split = 'train'
),
grid AS (SELECT range AS k FROM range(1, 21)),
preds AS (
  SELECT g.k, r.a_offer_id, r.a_price, avg(r.b_price) AS mean_price, median(r.b_price) AS median_price
  FROM grid g JOIN ranked r ON r.rk <= g.k WHERE r.a_price IS NOT NULL
  GROUP BY g.k, r.a_offer_id, r.a_price
)
SELECT 'mean' AS agg, k::INTEGER AS k,
       avg(CASE WHEN a_price <> 0 THEN 100 * abs(a_price - mean_price) / abs(a_price) END) AS mape
FROM preds GROUP BY k
UNION ALL
SELECT 'median', k::INTEGER,
       avg(CASE WHEN a_price <> 0 THEN 100 * abs(a_price - median_price) / abs(a_price) END)
FROM preds GROUP BY k"""

BEST_GRID_POINT_SQL = "WITH curve AS (" + SWEEP_TOP_K_SQL.replace("\n", "\n  ") + """
)
SELECT agg, arg_min(k, (mape, k)) AS k, min(mape) AS mape FROM curve WHERE mape IS NOT NULL GROUP BY agg"""

SWEEP_AREA_TOLERANCE_SQL = PREPARED_PREFIX + f""",
train AS (SELECT * FROM split_gaps WHERE split = 'train'),
grid AS (SELECT range AS t FROM range(0, 100, 2)),
preds AS (
  SELECT g.t, r.a_offer_id, r.a_price, avg(r.b_price) AS target_price
  FROM grid g JOIN train r ON r.area_total_diff <= g.t WHERE r.a_price IS NOT NULL
  GROUP BY g.t, r.a_offer_id, r.a_price
),
covered AS (
  SELECT g.t, count(DISTINCT r.a_offer_id) AS covered
  FROM grid g LEFT JOIN train r ON r.area_total_diff <= g.t GROUP BY g.t
),
scores AS (SELECT t, avg({APE_SQL}) AS mape FROM preds GROUP BY t)
SELECT c.t::INTEGER AS tolerance, s.mape, c.covered,
       100.0 * c.covered / (SELECT count(DISTINCT a_offer_id) FROM train) AS coverage_pct
FROM covered c LEFT JOIN scores s USING (t)"""

TOLERANCE_FOR_COVERAGE_SQL = "WITH curve AS (" + SWEEP_AREA_TOLERANCE_SQL.replace("\n", "\n  ") + """
)
SELECT 99.0 AS target_pct, min(tolerance) AS tolerance, arg_min(coverage_pct, tolerance) AS coverage_pct
FROM curve WHERE coverage_pct >= 99"""

WORST_MATCHED_SUBJECTS_SQL = PREPARED_PREFIX + """
SELECT a_offer_id, min(area_total_diff) AS min_area_gap FROM split_gaps
WHERE split = 'train' AND area_total_diff IS NOT NULL
GROUP BY a_offer_id ORDER BY min_area_gap DESC, a_offer_id ASC LIMIT 15"""


def _variant_sql(name: str, where: str, order: str | None, k: int | None, agg: str = "avg") -> str:
    if k is None:
        body = f"""SELECT a_offer_id, a_price, {agg}(b_price) AS target_price FROM split_gaps
    WHERE split = 'test' AND a_price IS NOT NULL AND {where} GROUP BY a_offer_id, a_price"""
    else:
        body = _top_k_sql(f"split = 'test' AND {where}", order, k, agg)
    return f"""SELECT '{name}' AS variant, avg({APE_SQL}) AS mape, count({APE_SQL}) AS subjects FROM (
    {body}
  )"""


COMPARE_BASELINE_VARIANTS_SQL = PREPARED_PREFIX + "\n" + "\nUNION ALL\n".join([
    _variant_sql("area_k3_mean", "TRUE", "area_total_diff ASC NULLS LAST", 3),
    _variant_sql("repair_area_k3_mean", "TRUE", "repair_class_id_diff ASC NULLS LAST, area_total_diff ASC NULLS LAST",
                 3),
    _variant_sql("quality_area_k3_mean", "TRUE",
                 "quality_class_id_diff ASC NULLS LAST, area_total_diff ASC NULLS LAST", 3),
    _variant_sql("quality_area_k8_median", "TRUE",
                 "quality_class_id_diff ASC NULLS LAST, area_total_diff ASC NULLS LAST", 8, "median"),
    _variant_sql("all_mean", "TRUE", None, None),
    _variant_sql("tolerance6_mean", "area_total_diff <= 6", None, None),
])

ORACLE_SQL = {
    "baseline_predict": BASELINE_PREDICT_SQL,
    "baseline_predict_tolerance": BASELINE_PREDICT_TOLERANCE_SQL,
    "top_k_comparables": TOP_K_COMPARABLES_SQL,
    "baseline_predict_median": BASELINE_PREDICT_MEDIAN_SQL,
    "baseline_mape": BASELINE_MAPE_SQL,
    "baseline_valuation": BASELINE_VALUATION_SQL,
    "error_distribution": ERROR_DISTRIBUTION_SQL,
    "split_sizes": SPLIT_SIZES_SQL,
    "sweep_top_k": SWEEP_TOP_K_SQL,
    "best_grid_point": BEST_GRID_POINT_SQL,
    "sweep_area_tolerance": SWEEP_AREA_TOLERANCE_SQL,
    "tolerance_for_coverage": TOLERANCE_FOR_COVERAGE_SQL,
    "worst_matched_subjects": WORST_MATCHED_SUBJECTS_SQL,
    "compare_baseline_variants": COMPARE_BASELINE_VARIANTS_SQL,
}
