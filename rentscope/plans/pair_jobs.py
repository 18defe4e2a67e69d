"""Jobs over the loaded pairs and the flat catalog: loading, catalog, cleaning, audits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentscope.operators import catalog as C
from rentscope.operators import cleaning as K
from rentscope.operators.imputation import backfill_from_catalog as backfill
from rentscope.operators.imputation import fit_policy
from rentscope.operators.profiling import negative_prices
from rentscope.plans.output import CATALOG_VIEW, LOADED_VIEW, publish
from rentscope.plans.pipeline import BASELINE, CORRECTIONS, pipeline_for
from rentscope.plans.sql import CATALOG_PREFIX, LOADED_PAIRS_CTE
from rentscope.schema import LOADED_COLUMNS

CLEAN_BASELINE_VIEW = (
    "a_offer_id bigint, b_offer_id bigint, a_actual_dt timestamp_ntz, b_valid_from timestamp_ntz, "
    "b_valid_to timestamp_ntz, a_price double, b_price double, a_quality double, b_quality double, "
    "a_living_area double, b_living_area double, a_balconies double, b_balconies double, a_loggias double, "
    "b_loggias double, a_deposit double, b_deposit double, a_haggle boolean, b_haggle boolean, "
    "a_repair_class_id double, b_repair_class_id double, a_washing_machine int, b_washing_machine int, a_TV int, "
    "b_TV int, a_internet int, b_internet int, a_park int, b_park int, a_school int, b_school int"
)
CLEAN_CORRECTIONS_VIEW = CLEAN_BASELINE_VIEW.replace(
    "a_repair_class_id double, b_repair_class_id double",
    "a_wall_material_fillna_sim_low double, b_wall_material_fillna_sim_low double")


def load_pairs(spark: SparkSession, root: str) -> DataFrame:
    """The canonical pair table: declared schema, NaN as null, ``a_price``, ``price_coeff``."""
    return publish(pipeline_for(spark, root).pairs, LOADED_VIEW)


def dedupe_pairs(spark: SparkSession, root: str) -> DataFrame:
    """Repeated pair rows removed, keeping the earliest extract's copy."""
    return publish(K.dedupe_pairs(pipeline_for(spark, root).pairs), LOADED_VIEW)


def validate_pairs(spark: SparkSession, root: str) -> DataFrame:
    """Violation counts of the source's data rules, one row per rule."""
    return publish(K.validate_pairs(pipeline_for(spark, root).pairs), "rule string, violations bigint")


def build_catalog(spark: SparkSession, root: str) -> DataFrame:
    """One record per flat: its latest subject record, else its latest comparable version."""
    return publish(pipeline_for(spark, root).catalog, CATALOG_VIEW)


def latest_version(spark: SparkSession, root: str) -> DataFrame:
    """Each comparable's whole pair row with the latest validity start."""
    view = LOADED_VIEW.replace("a_offer_id bigint, b_offer_id bigint", "b_offer_id bigint, a_offer_id bigint")
    return publish(C.latest_version(pipeline_for(spark, root).pairs), view)


def comparable_only_offers(spark: SparkSession, root: str) -> DataFrame:
    """Flats that appear only as comparables."""
    return publish(C.comparable_only_offers(pipeline_for(spark, root).pairs), "offer_id bigint")


def stack_roles(spark: SparkSession, root: str) -> DataFrame:
    """Distinct (flat, price) records from both roles."""
    return publish(C.stack_roles(pipeline_for(spark, root).pairs), "offer_id bigint, price double")


def fill_statistics(spark: SparkSession, root: str) -> DataFrame:
    """Fill value of every statistic-based baseline rule, computed on the catalog."""
    fitted, _ = pipeline_for(spark, root).fitted(BASELINE)
    return publish(fitted.statistics(spark), "attribute string, rule string, group_value double, statistic double")


def impute_catalog(spark: SparkSession, root: str) -> DataFrame:
    """The catalog with missing values filled by the baseline policy."""
    _, filled = pipeline_for(spark, root).fitted(BASELINE)
    return publish(filled, CATALOG_VIEW)


def backfill_from_catalog(spark: SparkSession, root: str) -> DataFrame:
    """Pair rows whose null cells took the filled catalog value of the same flat."""
    p = pipeline_for(spark, root)
    _, filled = p.fitted(BASELINE)
    out = backfill(p.pairs, filled, p.policy(BASELINE))
    return publish(out, "a_offer_id bigint, b_offer_id bigint, a_actual_dt timestamp_ntz, b_valid_from timestamp_ntz, "
                        "b_valid_to timestamp_ntz, extract_month date, a_quality double, b_quality double, "
                        "a_living_area double, b_living_area double, a_balconies double, b_balconies double, "
                        "a_loggias double, b_loggias double, a_deposit double, b_deposit double, a_haggle boolean, "
                        "b_haggle boolean, a_repair_class_id double, b_repair_class_id double, "
                        "a_quality_class_id double, b_quality_class_id double, "
                        "a_wall_material_fillna_sim_low double, b_wall_material_fillna_sim_low double, "
                        "a_kitchen_area double, b_kitchen_area double, a_commission double, b_renovation string")


def keyword_flags(spark: SparkSession, root: str) -> DataFrame:
    """Each role's amenity and infrastructure text turned into 15 keyword flags."""
    p = pipeline_for(spark, root)
    flagged = K.keyword_flags(p.pairs, p.flags)
    names = ["a_offer_id", "b_offer_id", "b_valid_from", "a_actual_dt"]
    names += [prefix + f.name for prefix in ("a_", "b_") for f in p.flags]
    return flagged.select(*names)


def clean_pairs_baseline(spark: SparkSession, root: str) -> DataFrame:
    """Pairs cleaned under the baseline column policy (89 columns)."""
    return publish(pipeline_for(spark, root).clean(BASELINE), CLEAN_BASELINE_VIEW)


def clean_pairs_corrections(spark: SparkSession, root: str) -> DataFrame:
    """Pairs cleaned under the corrections column policy (85 columns)."""
    return publish(pipeline_for(spark, root).clean(CORRECTIONS), CLEAN_CORRECTIONS_VIEW)


def pair_differences(spark: SparkSession, root: str) -> DataFrame:
    """Baseline-cleaned pairs with the absolute price, area, class and quality gaps."""
    return publish(pipeline_for(spark, root).prepared,
                   "a_offer_id bigint, b_offer_id bigint, a_actual_dt timestamp_ntz, b_valid_from timestamp_ntz, "
                   "b_valid_to timestamp_ntz, a_price double, b_price double, a_area_total double, "
                   "b_area_total double, a_repair_class_id double, b_repair_class_id double, "
                   "a_quality_class_id double, b_quality_class_id double, a_quality double, b_quality double, "
                   "price_diff double, area_total_diff double, repair_class_id_diff double, "
                   "quality_class_id_diff double, quality_diff double")


def cap_outliers(spark: SparkSession, root: str) -> DataFrame:
    """Loaded pairs within the suggested caps on prices, price gap, rooms and ceiling height."""
    kept = K.filter_caps(pipeline_for(spark, root).pairs, **K.SUGGESTED_CAPS)
    return publish(kept, "a_offer_id bigint, b_offer_id bigint, a_actual_dt timestamp_ntz, b_valid_from timestamp_ntz, "
                         "b_valid_to timestamp_ntz, extract_month date, a_price double, b_price double, "
                         "price_coeff double, a_rooms int, b_rooms int, a_ceiling_height_fillna_own double, "
                         "b_ceiling_height_fillna_own double")


def filter_attribute_caps(spark: SparkSession, root: str) -> DataFrame:
    """Corrections-cleaned pairs with at most 10 rooms and ceilings of at most 9 metres."""
    kept = K.filter_caps(pipeline_for(spark, root).clean(CORRECTIONS), max_rooms=10, max_ceiling_height=9.0)
    return publish(kept, "a_offer_id bigint, b_offer_id bigint, a_actual_dt timestamp_ntz, b_valid_from timestamp_ntz, "
                         "b_valid_to timestamp_ntz, a_price double, b_price double, a_rooms int, b_rooms int, "
                         "a_ceiling_height_fillna_own double, b_ceiling_height_fillna_own double")


def token_vocabulary(spark: SparkSession, root: str) -> DataFrame:
    """Distinct pieces of the catalog's list texts split on the quote character."""
    return publish(K.token_vocabulary(pipeline_for(spark, root).catalog), "source_column string, token string")


def parse_dates(spark: SparkSession, root: str) -> DataFrame:
    """The subject's observation timestamp kept, plus its calendar date."""
    pairs = pipeline_for(spark, root).pairs
    out = pairs.select("a_offer_id", "b_offer_id", "b_valid_from", F.col("a_actual_dt").alias("a_actual_dttm"),
                       F.to_date("a_actual_dt").alias("a_actual_dt"))
    return publish(out, "a_offer_id bigint, b_offer_id bigint, b_valid_from timestamp_ntz, "
                        "a_actual_dttm timestamp_ntz, a_actual_dt date")


def negative_price_audit(spark: SparkSession, root: str) -> DataFrame:
    """Pair rows with a negative subject or comparable price."""
    return publish(negative_prices(pipeline_for(spark, root).pairs),
                   "a_offer_id bigint, b_offer_id bigint, b_valid_from timestamp_ntz, a_actual_dt timestamp_ntz, "
                   "a_price double, b_price double")


def fitted_policy_statistics(spark: SparkSession, root: str, policy: str = BASELINE) -> DataFrame:
    """Fill statistics of any policy (the corrections policy shares most of them)."""
    p = pipeline_for(spark, root)
    fitted, _ = fit_policy(p.catalog, p.policy(policy))
    return fitted.statistics(spark)


# ---------------------------------------------------------------- reference SQL

LOAD_PAIRS_SQL = LOADED_PAIRS_CTE + "\nSELECT * FROM loaded"

DEDUPE_PAIRS_SQL = LOADED_PAIRS_CTE + """
SELECT * EXCLUDE (extract_month), min(extract_month) AS extract_month
FROM loaded GROUP BY ALL"""

VALIDATE_PAIRS_SQL = LOADED_PAIRS_CTE + """,
totals AS (
  SELECT count(*) FILTER (WHERE a_price IS NULL) AS null_subject_price,
         count(*) FILTER (WHERE b_price IS NULL OR b_price <= 0) AS nonpositive_comparable_price,
         count(*) FILTER (WHERE a_price < 0 OR b_price < 0) AS negative_price,
         count(*) FILTER (WHERE price_coeff IS NULL) AS undefined_price_coeff,
         count(*) AS n
  FROM loaded
),
multi AS (
  SELECT count(*) AS subject_multi_price FROM (
    SELECT a_offer_id FROM loaded WHERE a_price IS NOT NULL GROUP BY a_offer_id HAVING count(DISTINCT a_price) > 1)
),
uniq AS (SELECT count(*) AS d FROM (SELECT DISTINCT * FROM loaded))
SELECT rule, violations::BIGINT AS violations FROM (
  SELECT 'null_subject_price' AS rule, null_subject_price AS violations FROM totals
  UNION ALL SELECT 'nonpositive_comparable_price', nonpositive_comparable_price FROM totals
  UNION ALL SELECT 'negative_price', negative_price FROM totals
  UNION ALL SELECT 'undefined_price_coeff', undefined_price_coeff FROM totals
  UNION ALL SELECT 'subject_multi_price', subject_multi_price FROM multi
  UNION ALL SELECT 'repeated_rows', n - d FROM totals, uniq
)"""

BUILD_CATALOG_SQL = CATALOG_PREFIX + "\nSELECT * FROM catalog"

LATEST_VERSION_SQL = LOADED_PAIRS_CTE + f"""
SELECT * EXCLUDE (rk) FROM (
  SELECT *, row_number() OVER (PARTITION BY b_offer_id ORDER BY b_valid_from DESC NULLS LAST,
         a_offer_id ASC NULLS LAST, a_actual_dt ASC NULLS LAST, extract_month ASC NULLS LAST,
         {", ".join(c + " ASC NULLS LAST" for c in LOADED_COLUMNS)}) AS rk
  FROM loaded WHERE b_offer_id IS NOT NULL
) WHERE rk = 1"""

COMPARABLE_ONLY_OFFERS_SQL = LOADED_PAIRS_CTE + """
SELECT DISTINCT b_offer_id AS offer_id FROM loaded
WHERE b_offer_id IS NOT NULL AND b_offer_id NOT IN (SELECT a_offer_id FROM loaded WHERE a_offer_id IS NOT NULL)"""

STACK_ROLES_SQL = LOADED_PAIRS_CTE + """
SELECT a_offer_id AS offer_id, a_price AS price FROM loaded
UNION
SELECT b_offer_id, b_price FROM loaded"""

TOKEN_VOCABULARY_SQL = CATALOG_PREFIX + """
SELECT DISTINCT 'amenities' AS source_column, unnest(string_split(amenities, '''')) AS token
FROM catalog WHERE amenities IS NOT NULL
UNION
SELECT DISTINCT 'infrastructure', unnest(string_split(infrastructure, '''')) FROM catalog
WHERE infrastructure IS NOT NULL"""

PARSE_DATES_SQL = LOADED_PAIRS_CTE + """
SELECT a_offer_id, b_offer_id, b_valid_from, a_actual_dt AS a_actual_dttm, CAST(a_actual_dt AS DATE) AS a_actual_dt
FROM loaded"""

NEGATIVE_PRICE_AUDIT_SQL = LOADED_PAIRS_CTE + """
SELECT a_offer_id, b_offer_id, b_valid_from, a_actual_dt, a_price, b_price FROM loaded
WHERE a_price < 0 OR b_price < 0"""

CAP_OUTLIERS_SQL = LOADED_PAIRS_CTE + """
SELECT * FROM loaded
WHERE a_price <= 172500 AND b_price <= 232000 AND abs(a_price - b_price) <= 220100
  AND a_rooms <= 10 AND b_rooms <= 10
  AND a_ceiling_height_fillna_own <= 7 AND b_ceiling_height_fillna_own <= 7"""

ORACLE_SQL = {
    "load_pairs": LOAD_PAIRS_SQL,
    "dedupe_pairs": DEDUPE_PAIRS_SQL,
    "validate_pairs": VALIDATE_PAIRS_SQL,
    "build_catalog": BUILD_CATALOG_SQL,
    "latest_version": LATEST_VERSION_SQL,
    "comparable_only_offers": COMPARABLE_ONLY_OFFERS_SQL,
    "stack_roles": STACK_ROLES_SQL,
    "token_vocabulary": TOKEN_VOCABULARY_SQL,
    "parse_dates": PARSE_DATES_SQL,
    "negative_price_audit": NEGATIVE_PRICE_AUDIT_SQL,
    "cap_outliers": CAP_OUTLIERS_SQL,
    "ingest_pair_extracts": LOAD_PAIRS_SQL,
    "upsert_catalog": BUILD_CATALOG_SQL,
}
