"""Profiling jobs: counts, statistics, fences, histograms and drift of the pair data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentscope.functions.columns import abs_gap, equal_width_bin, keyword_flag, round_half_even
from rentscope.operators import drift as D
from rentscope.operators import profiling as P
from rentscope.operators.drift_store import distances, store_summaries
from rentscope.plans.output import publish
from rentscope.plans.pipeline import BASELINE, pipeline_for
from rentscope.plans.sql import CATALOG_PREFIX, LOADED_PAIRS_CTE, PREPARED_PREFIX
from rentscope.schema import LOADED_PAIR_SCHEMA
from rentscope.session import new_work_dir

FENCES_VIEW = "measure string, q1 double, q3 double, lower_fence double, upper_fence double, outliers bigint"
PROFILE_VIEW = "column string, nulls bigint, pct double"


def _pairs(spark, root):
    return pipeline_for(spark, root).pairs


def _catalog(spark, root):
    return pipeline_for(spark, root).catalog


def distinct_counts(spark: SparkSession, root: str) -> DataFrame:
    """Rows, distinct pairs, subjects, comparables and flats in either role."""
    return publish(P.distinct_counts(_pairs(spark, root)),
                   "rows bigint, pairs bigint, subjects bigint, comparables bigint, flats bigint")


def approx_distinct_counts(spark: SparkSession, root: str) -> DataFrame:
    """The same distinct counts from HyperLogLog sketches (relative error about 1 %)."""
    return publish(P.distinct_counts(_pairs(spark, root), approximate=True),
                   "rows bigint, pairs bigint, subjects bigint, comparables bigint, flats bigint")


def date_range(spark: SparkSession, root: str) -> DataFrame:
    """First and last observation date of the subjects."""
    return publish(P.date_range(_pairs(spark, root)), "min_date date, max_date date")


def summary_stats(spark: SparkSession, root: str) -> DataFrame:
    """Count, mean, median, standard deviation and mode of subject prices, comparable prices and gaps."""
    return publish(P.summary_stats(P.price_measures(_pairs(spark, root))),
                   "measure string, n bigint, mean double, median double, stddev double, mode double")


def iqr_fences(spark: SparkSession, root: str) -> DataFrame:
    """Quartiles, 1.5 IQR fences and outlier counts of prices and price gaps."""
    return publish(P.iqr_fences(P.price_measures(_pairs(spark, root))), FENCES_VIEW)


def approx_iqr_fences(spark: SparkSession, root: str) -> DataFrame:
    """The same fences from approximate quartiles for very large columns."""
    return publish(P.approx_iqr_fences(P.price_measures(_pairs(spark, root))), FENCES_VIEW)


def _fences_of(spark, root, measure: str):
    fences = P.iqr_fences(P.price_measures(_pairs(spark, root)))
    return fences.where(F.col("measure") == measure).collect()[0]


def filter_iqr_outliers(spark: SparkSession, root: str) -> DataFrame:
    """Distinct comparable price records outside the 1.5 IQR fences."""
    pairs = _pairs(spark, root)
    f = _fences_of(spark, root, "comparable_price")
    records = pairs.select("b_offer_id", "b_price").where(F.col("b_price").isNotNull()).distinct()
    out = records.where(P.outside_fences(records, F.col("b_price"), f))
    return publish(out, "b_offer_id bigint, b_price double")


def _gap_outside(spark, root):
    f = _fences_of(spark, root, "price_gap")
    return P.outside_fences(None, abs_gap("a_price", "b_price"), f)


def exclude_outlier_values(spark: SparkSession, root: str) -> DataFrame:
    """Pairs whose price gap is not an outlier value (null gaps kept).

    The outlier values are exactly the gaps outside the fences, so a row's
    gap is one of them iff it lies outside the fences: a filter, no join.
    How many subjects there are before and after is written to the shared folder.
    """
    pairs = _pairs(spark, root)
    kept = pairs.where(abs_gap("a_price", "b_price").isNull() | ~_gap_outside(spark, root))
    subjects_before_after_outliers(spark, root).write.parquet(f"{new_work_dir(spark, 'exclude_outlier_values')}/subjects")
    return publish(kept, "a_offer_id bigint, b_offer_id bigint, a_actual_dt timestamp_ntz, "
                         "b_valid_from timestamp_ntz, b_valid_to timestamp_ntz, extract_month date, a_price double, "
                         "b_price double, price_coeff double")


def subjects_before_after_outliers(spark: SparkSession, root: str) -> DataFrame:
    """Distinct subjects before and after dropping outlier price gaps."""
    pairs = _pairs(spark, root)
    keep = abs_gap("a_price", "b_price").isNull() | ~_gap_outside(spark, root)
    return pairs.groupBy("a_offer_id").agg(F.max(keep).alias("kept")).agg(
        F.count("a_offer_id").alias("subjects_before"), F.count(F.when(F.col("kept"), F.col("a_offer_id"))).alias("subjects_after"))


def outlier_mean_gap(spark: SparkSession, root: str) -> DataFrame:
    """Count of pairs with an outlier price gap and the absolute value of their mean signed gap."""
    pairs = _pairs(spark, root)
    out = pairs.where(_gap_outside(spark, root)).agg(
        F.count(F.lit(1)).alias("pairs"), F.abs(F.avg(F.col("a_price") - F.col("b_price"))).alias("mean_gap"))
    return publish(out, "pairs bigint, mean_gap double")


def multi_price_offers(spark: SparkSession, root: str) -> DataFrame:
    """Subjects and comparables recorded with more than one distinct price."""
    return publish(P.multi_price_offers(_pairs(spark, root)), "role string, offer_id bigint, prices bigint")


def comparables_per_subject(spark: SparkSession, root: str) -> DataFrame:
    """Distinct comparables offered for each subject."""
    return publish(P.comparables_per_subject(_pairs(spark, root)), "a_offer_id bigint, comparables bigint")


def null_profile(spark: SparkSession, root: str) -> DataFrame:
    """Columns of the loaded pairs that have missing values."""
    return publish(P.null_profile(_pairs(spark, root)), PROFILE_VIEW)


def nulls_after_cleaning(spark: SparkSession, root: str) -> DataFrame:
    """Columns still holding missing values after baseline cleaning."""
    return publish(P.null_profile(pipeline_for(spark, root).clean(BASELINE)), PROFILE_VIEW)


def column_profile(spark: SparkSession, root: str) -> DataFrame:
    """Every column of the loaded pairs: type, non-null count and row count."""
    return publish(P.column_profile(_pairs(spark, root)), "column string, type string, non_null bigint, rows bigint")


def value_counts(spark: SparkSession, root: str) -> DataFrame:
    """Flats per value of rooms, balconies, haggle, district and renovation."""
    out = P.value_counts(_catalog(spark, root), ["rooms", "balconies", "haggle", "region", "renovation"], "flats")
    return publish(out, "column string, value string, flats bigint")


def repair_quality_crosstab(spark: SparkSession, root: str) -> DataFrame:
    """Pairs per subject repair class, quality class and quality score rounded half to even."""
    pairs = _pairs(spark, root)
    out = P.crosstab(pairs, [F.col("a_repair_class_id").alias("repair_class_id"),
                             F.col("a_quality_class_id").alias("quality_class_id"),
                             round_half_even("a_quality", 0).alias("quality_round")], "pairs")
    return publish(out, "repair_class_id double, quality_class_id double, quality_round double, pairs bigint")


def histogram(spark: SparkSession, root: str) -> DataFrame:
    """Flats per 10 square metres of total area from 0 to 300."""
    return publish(P.histogram(_catalog(spark, root), "area_total", 0.0, 300.0, 30, "flats"),
                   "bin int, lower double, upper double, flats bigint")


def histogram_2d(spark: SparkSession, root: str) -> DataFrame:
    """Flats per total-area bin and number of rooms."""
    cat = _catalog(spark, root)
    binned = cat.select(equal_width_bin("area_total", 0.0, 10.0, 30, 300.0).alias("area_bin"), "rooms") \
        .where(F.col("area_bin").isNotNull())
    return publish(P.crosstab(binned, ["area_bin", "rooms"], "flats"), "area_bin int, rooms int, flats bigint")


def date_histogram(spark: SparkSession, root: str) -> DataFrame:
    """Pairs in 30 equal-width bins of the subject observation date."""
    return publish(P.date_histogram(_pairs(spark, root), "a_actual_dt", 30, "pairs"),
                   "bin int, lower double, pairs bigint")


def density_curve(spark: SparkSession, root: str) -> DataFrame:
    """Gaussian kernel density of flat total area on a 200-point grid."""
    return publish(P.density_curve(_catalog(spark, root), "area_total", 200), "point int, x double, density double")


def daily_mean_ci(spark: SparkSession, root: str) -> DataFrame:
    """Daily mean subject and comparable prices with a 99 % confidence band."""
    return publish(P.daily_mean_ci(_pairs(spark, root)),
                   "measure string, day date, n bigint, mean double, lower double, upper double")


def correlation_matrix(spark: SparkSession, root: str) -> DataFrame:
    """Pearson correlation of every two numeric catalog attributes, nulls dropped pair by pair."""
    cat = _catalog(spark, root)
    return publish(P.correlation_matrix(cat, P.numeric_columns(cat, exclude=["offer_id"])), "x string, y string, r double")


def flag_totals(spark: SparkSession, root: str) -> DataFrame:
    """Catalog flats having each keyword flag."""
    p = pipeline_for(spark, root)
    sums = p.catalog.agg(*[F.sum(keyword_flag(f.source_column, f.terms)).alias(f"f{i}") for i, f in enumerate(p.flags)])
    out = sums.select(F.inline(F.array(*[
        F.struct(F.lit(f.name).alias("flag"), F.coalesce(F.col(f"f{i}"), F.lit(0)).cast("bigint").alias("flats"))
        for i, f in enumerate(p.flags)])))
    return publish(out, "flag string, flats bigint")


def area_shares(spark: SparkSession, root: str) -> DataFrame:
    """Living and kitchen area shares of total area per flat."""
    return publish(P.area_shares(_catalog(spark, root)), "offer_id bigint, living_share double, kitchen_share double")


def psi_drift(spark: SparkSession, root: str) -> DataFrame:
    """PSI of the subject apartment share between training and test pairs, ten bins of [0, 1]."""
    samples = D.feature_samples(pipeline_for(spark, root).split_prepared, ["a_is_apartment_mean"])
    return publish(D.psi_fixed_bins(samples, "value", "sample"), "psi double")


PSI_FEATURES = ["a_n_photos", "a_source", "a_floor", "a_rooms"]
PSI_QUANTILE_FEATURES = PSI_FEATURES + ["a_area_total", "a_price"]


def psi_feature_screen(spark: SparkSession, root: str) -> DataFrame:
    """Subject features screened for train-to-test drift: PSI and whether it is below 0.2."""
    samples = D.feature_samples(pipeline_for(spark, root).split_prepared, PSI_FEATURES)
    psi = D.psi_fixed_bins(samples, "value", "sample", feature="feature")
    return publish(psi.withColumn("stable", F.col("psi") < 0.2), "feature string, psi double, stable boolean")


def psi_quantile_edges(spark: SparkSession, root: str) -> DataFrame:
    """Train-to-test drift of subject features with bins at the training deciles."""
    samples = D.feature_samples(pipeline_for(spark, root).split_prepared, PSI_QUANTILE_FEATURES)
    return publish(D.psi_quantile_bins(samples, "value", "sample", feature="feature"), "feature string, psi double")


def drift_between_months(spark: SparkSession, root: str) -> DataFrame:
    """How far apart every two extracts' values lie, column by column, told from stored summaries alone."""
    store = f"{new_work_dir(spark, 'drift_between_months')}/summaries"
    found = distances(store_summaries(_pairs(spark, root), store))
    return publish(found.withColumnsRenamed({"earlier": "earlier_month", "later": "later_month"}),
                   "column_name string, earlier_month date, later_month date, distance double, earlier_values bigint, "
                   "later_values bigint")


# ---------------------------------------------------------------- reference SQL

_MEASURES_CTE = """,
measures AS (
  SELECT DISTINCT 'subject_price' AS measure, a_offer_id AS id, a_price AS value FROM loaded WHERE a_price IS NOT NULL
  UNION ALL
  SELECT DISTINCT 'comparable_price', b_offer_id, b_price FROM loaded WHERE b_price IS NOT NULL
  UNION ALL
  SELECT 'price_gap', NULL, abs(a_price - b_price) FROM loaded WHERE abs(a_price - b_price) IS NOT NULL
),
fences AS (
  SELECT measure, quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.75) AS q3 FROM measures GROUP BY measure
),
fence_bounds AS (
  SELECT measure, q1, q3, q1 - 1.5 * (q3 - q1) AS lower_fence, q3 + 1.5 * (q3 - q1) AS upper_fence FROM fences
)"""

DISTINCT_COUNTS_SQL = LOADED_PAIRS_CTE + """
SELECT count(*) AS rows, count(DISTINCT (a_offer_id, b_offer_id)) AS pairs,
       count(DISTINCT a_offer_id) AS subjects, count(DISTINCT b_offer_id) AS comparables,
       (SELECT count(*) FROM (SELECT a_offer_id FROM loaded WHERE a_offer_id IS NOT NULL
                              UNION SELECT b_offer_id FROM loaded WHERE b_offer_id IS NOT NULL)) AS flats
FROM loaded"""

DATE_RANGE_SQL = LOADED_PAIRS_CTE + """
SELECT min(CAST(a_actual_dt AS DATE)) AS min_date, max(CAST(a_actual_dt AS DATE)) AS max_date FROM loaded"""

SUMMARY_STATS_SQL = LOADED_PAIRS_CTE + _MEASURES_CTE + """,
modes AS (
  SELECT measure, arg_min(value, (-n, value)) AS mode FROM (
    SELECT measure, value, count(*) AS n FROM measures GROUP BY measure, value) GROUP BY measure
)
SELECT m.measure, count(value) AS n, avg(value) AS mean, median(value) AS median,
       stddev_samp(value) AS stddev, any_value(o.mode) AS mode
FROM measures m JOIN modes o USING (measure) GROUP BY m.measure"""

IQR_FENCES_SQL = LOADED_PAIRS_CTE + _MEASURES_CTE + """
SELECT f.measure, f.q1, f.q3, f.lower_fence, f.upper_fence,
       count(*) FILTER (WHERE m.value < f.lower_fence OR m.value > f.upper_fence) AS outliers
FROM fence_bounds f JOIN measures m USING (measure)
GROUP BY f.measure, f.q1, f.q3, f.lower_fence, f.upper_fence"""

FILTER_IQR_OUTLIERS_SQL = LOADED_PAIRS_CTE + _MEASURES_CTE + """
SELECT DISTINCT b_offer_id, b_price FROM loaded, fence_bounds f
WHERE f.measure = 'comparable_price' AND (b_price < f.lower_fence OR b_price > f.upper_fence)"""

EXCLUDE_OUTLIER_VALUES_SQL = LOADED_PAIRS_CTE + _MEASURES_CTE + """,
outlier_values AS (
  SELECT DISTINCT value FROM measures m JOIN fence_bounds f USING (measure)
  WHERE measure = 'price_gap' AND (value < f.lower_fence OR value > f.upper_fence)
)
SELECT * FROM loaded WHERE abs(a_price - b_price) IS NULL
   OR abs(a_price - b_price) NOT IN (SELECT value FROM outlier_values)"""

OUTLIER_MEAN_GAP_SQL = LOADED_PAIRS_CTE + _MEASURES_CTE + """
SELECT count(*) AS pairs, abs(avg(a_price - b_price)) AS mean_gap FROM loaded, fence_bounds f
WHERE f.measure = 'price_gap'
  AND (abs(a_price - b_price) < f.lower_fence OR abs(a_price - b_price) > f.upper_fence)"""

MULTI_PRICE_OFFERS_SQL = LOADED_PAIRS_CTE + """
SELECT 'subject' AS role, a_offer_id AS offer_id, count(DISTINCT a_price) AS prices FROM loaded
WHERE a_price IS NOT NULL GROUP BY a_offer_id HAVING count(DISTINCT a_price) > 1
UNION ALL
SELECT 'comparable', b_offer_id, count(DISTINCT b_price) FROM loaded
WHERE b_price IS NOT NULL GROUP BY b_offer_id HAVING count(DISTINCT b_price) > 1"""

COMPARABLES_PER_SUBJECT_SQL = LOADED_PAIRS_CTE + """
SELECT a_offer_id, count(DISTINCT b_offer_id) AS comparables FROM loaded GROUP BY a_offer_id"""

VALUE_COUNTS_SQL = CATALOG_PREFIX + """
SELECT 'rooms' AS column, CAST(rooms AS VARCHAR) AS value, count(*) AS flats FROM catalog GROUP BY 2
UNION ALL
SELECT 'balconies', CASE WHEN balconies = floor(balconies) THEN CAST(CAST(balconies AS BIGINT) AS VARCHAR)
                         ELSE CAST(balconies AS VARCHAR) END, count(*) FROM catalog GROUP BY 2
UNION ALL
SELECT 'haggle', CASE WHEN haggle THEN 'true' WHEN NOT haggle THEN 'false' END, count(*) FROM catalog GROUP BY 2
UNION ALL
SELECT 'region', region, count(*) FROM catalog GROUP BY 2
UNION ALL
SELECT 'renovation', renovation, count(*) FROM catalog GROUP BY 2"""

REPAIR_QUALITY_CROSSTAB_SQL = LOADED_PAIRS_CTE + """
SELECT a_repair_class_id AS repair_class_id, a_quality_class_id AS quality_class_id,
       round_even(a_quality, 0) AS quality_round, count(*) AS pairs
FROM loaded GROUP BY 1, 2, 3"""

HISTOGRAM_SQL = CATALOG_PREFIX + """,
bins AS (SELECT range::INTEGER AS bin FROM range(1, 31)),
binned AS (
  SELECT CASE WHEN area_total = 300 THEN 30 ELSE CAST(floor(area_total / 10) AS INTEGER) + 1 END AS bin
  FROM catalog WHERE area_total >= 0 AND area_total <= 300
)
SELECT b.bin, (b.bin - 1) * 10.0 AS lower, b.bin * 10.0 AS upper, count(x.bin) AS flats
FROM bins b LEFT JOIN binned x USING (bin) GROUP BY b.bin"""

HISTOGRAM_2D_SQL = CATALOG_PREFIX + """
SELECT CASE WHEN area_total = 300 THEN 30 ELSE CAST(floor(area_total / 10) AS INTEGER) + 1 END AS area_bin,
       rooms, count(*) AS flats
FROM catalog WHERE area_total >= 0 AND area_total <= 300 GROUP BY 1, 2"""

DATE_HISTOGRAM_SQL = LOADED_PAIRS_CTE + """,
days AS (SELECT CAST(CAST(a_actual_dt AS DATE) - DATE '1970-01-01' AS DOUBLE) AS d FROM loaded
         WHERE a_actual_dt IS NOT NULL),
bounds AS (SELECT min(d) AS lo, max(d) AS hi, (max(d) - min(d)) / 30 AS w FROM days),
bins AS (SELECT range::INTEGER AS bin FROM range(1, 31)),
binned AS (
  SELECT CASE WHEN d = hi OR w = 0 THEN CASE WHEN w = 0 THEN 1 ELSE 30 END
              ELSE (SELECT max(bin) FROM bins WHERE lo + (bin - 1) * w <= d) END AS bin
  FROM days, bounds
)
SELECT b.bin, lo + (b.bin - 1) * w AS lower, count(x.bin) AS pairs
FROM bins b CROSS JOIN bounds LEFT JOIN binned x ON x.bin = b.bin GROUP BY b.bin, lo, w"""

DAILY_MEAN_CI_SQL = LOADED_PAIRS_CTE + """,
stacked AS (
  SELECT 'subject_price' AS measure, CAST(a_actual_dt AS DATE) AS day, a_price AS v FROM loaded
  UNION ALL SELECT 'comparable_price', CAST(a_actual_dt AS DATE), b_price FROM loaded
)
SELECT measure, day, count(v) AS n, avg(v) AS mean,
       CASE WHEN count(v) >= 2 THEN avg(v) - 2.5758 * stddev_samp(v) / sqrt(count(v)) END AS lower,
       CASE WHEN count(v) >= 2 THEN avg(v) + 2.5758 * stddev_samp(v) / sqrt(count(v)) END AS upper
FROM stacked WHERE day IS NOT NULL GROUP BY measure, day"""

AREA_SHARES_SQL = CATALOG_PREFIX + """
SELECT offer_id,
       round_even(CASE WHEN area_total <> 0 THEN living_area / area_total END, 2) AS living_share,
       round_even(CASE WHEN area_total <> 0 THEN kitchen_area / area_total END, 2) AS kitchen_share
FROM catalog"""

ORACLE_SQL = {
    "distinct_counts": DISTINCT_COUNTS_SQL,
    "date_range": DATE_RANGE_SQL,
    "summary_stats": SUMMARY_STATS_SQL,
    "iqr_fences": IQR_FENCES_SQL,
    "filter_iqr_outliers": FILTER_IQR_OUTLIERS_SQL,
    "exclude_outlier_values": EXCLUDE_OUTLIER_VALUES_SQL,
    "outlier_mean_gap": OUTLIER_MEAN_GAP_SQL,
    "multi_price_offers": MULTI_PRICE_OFFERS_SQL,
    "comparables_per_subject": COMPARABLES_PER_SUBJECT_SQL,
    "value_counts": VALUE_COUNTS_SQL,
    "repair_quality_crosstab": REPAIR_QUALITY_CROSSTAB_SQL,
    "histogram": HISTOGRAM_SQL,
    "histogram_2d": HISTOGRAM_2D_SQL,
    "date_histogram": DATE_HISTOGRAM_SQL,
    "daily_mean_ci": DAILY_MEAN_CI_SQL,
    "area_shares": AREA_SHARES_SQL,
}


def _profile_sql() -> tuple[str, str]:
    fields = LOADED_PAIR_SCHEMA.fields
    nulls = " UNION ALL ".join(
        f"SELECT '{f.name}' AS column, count(*) FILTER (WHERE {f.name} IS NULL) AS nulls, count(*) AS n FROM loaded"
        for f in fields)
    present = " UNION ALL ".join(
        f"SELECT '{f.name}' AS column, '{f.dataType.simpleString()}' AS type, count({f.name}) AS non_null, "
        f"count(*) AS rows FROM loaded" for f in fields)
    return (LOADED_PAIRS_CTE + f'\nSELECT "column", nulls, 100.0 * nulls / n AS pct FROM ({nulls}) WHERE nulls > 0',
            LOADED_PAIRS_CTE + f"\n{present}")


NULL_PROFILE_SQL, COLUMN_PROFILE_SQL = _profile_sql()
ORACLE_SQL["null_profile"] = NULL_PROFILE_SQL
ORACLE_SQL["column_profile"] = COLUMN_PROFILE_SQL


def _psi_screen_sql() -> str:
    edges = [i * 0.1 for i in range(1, 10)]
    bin_expr = " + ".join(f"CAST(value >= {e!r} AS INTEGER)" for e in edges)
    samples = " UNION ALL ".join(
        f"SELECT '{f}' AS feature, split, CAST({f} AS DOUBLE) AS value FROM split_gaps "
        f"WHERE split IN ('train', 'test')" for f in PSI_FEATURES)
    return PREPARED_PREFIX + f""",
samples AS ({samples}),
binned AS (
  SELECT feature, split, CASE WHEN value >= 0 AND value <= 1 THEN 1 + {bin_expr} END AS bin FROM samples
),
totals AS (SELECT feature, split, count(*) AS total FROM binned GROUP BY feature, split),
bins AS (SELECT range::INTEGER AS bin FROM range(1, 11)),
features AS (SELECT DISTINCT feature FROM totals),
counts AS (
  SELECT f.feature, b.bin,
         (SELECT count(*) FROM binned x WHERE x.feature = f.feature AND x.bin = b.bin AND x.split = 'train') AS e,
         (SELECT count(*) FROM binned x WHERE x.feature = f.feature AND x.bin = b.bin AND x.split = 'test') AS a
  FROM features f, bins b
),
shares AS (
  SELECT c.feature,
         (CASE WHEN c.e = 0 THEN 0.0001 ELSE c.e END) / te.total AS es,
         (CASE WHEN c.a = 0 THEN 0.0001 ELSE c.a END) / ta.total AS as_
  FROM counts c
  JOIN totals te ON te.feature = c.feature AND te.split = 'train'
  JOIN totals ta ON ta.feature = c.feature AND ta.split = 'test'
)
SELECT feature, sum((as_ - es) * ln(as_ / es)) AS psi, sum((as_ - es) * ln(as_ / es)) < 0.2 AS stable
FROM shares GROUP BY feature"""


PSI_FEATURE_SCREEN_SQL = _psi_screen_sql()
ORACLE_SQL["psi_feature_screen"] = PSI_FEATURE_SCREEN_SQL
