"""Market jobs: price histories, comparables matched among all known listings, and facts of houses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rentscope.operators import houses as H
from rentscope.operators import market as K
from rentscope.plans.output import publish
from rentscope.plans.pipeline import pipeline_for
from rentscope.plans.sql import CATALOG_PREFIX, LOADED_PAIRS_CTE


def comparable_price_history(spark: SparkSession, root: str) -> DataFrame:
    """Each comparable's price periods, with the change from the price before."""
    return publish(K.price_history(pipeline_for(spark, root).pairs),
                   "b_offer_id bigint, valid_from timestamp_ntz, valid_to timestamp_ntz, price double, "
                   "previous_price double, change_pct double")


def match_comparables(spark: SparkSession, root: str) -> DataFrame:
    """Every subject's eight nearest listings at its latest date, whether or not an extract pairs them."""
    p = pipeline_for(spark, root)
    matched = K.match_comparables(K.latest_dates(p.pairs), p.catalog, K.price_history(p.pairs))
    return publish(matched, "a_offer_id bigint, rank int, b_offer_id bigint, area_total_diff double, b_price double")


def rent_index(spark: SparkSession, root: str) -> DataFrame:
    """Rents by district and month, followed on the same flats."""
    p = pipeline_for(spark, root)
    return publish(K.rent_index(p.pairs, p.catalog, K.price_history(p.pairs)), "region string, month date, flats bigint, rent_index double")


def fill_from_houses(spark: SparkSession, root: str) -> DataFrame:
    """House facts of every known flat, filled from its house or the nearest house that knows them."""
    return publish(H.fill_from_houses(pipeline_for(spark, root).catalog), "offer_id bigint, from_house int, from_nearest int, "
                   + ", ".join(f"{c} double" for c in H.HOUSE_FACTS))


# ---------------------------------------------------------------- reference SQL

_HISTORY_CTE = """versions AS (
  SELECT b_offer_id, b_valid_from, b_price FROM loaded WHERE b_valid_from IS NOT NULL AND b_price > 0
  QUALIFY row_number() OVER (PARTITION BY b_offer_id, b_valid_from ORDER BY extract_month DESC, b_price) = 1
),
changes AS (
  SELECT *, lag(b_price) OVER (PARTITION BY b_offer_id ORDER BY b_valid_from) AS previous_price FROM versions
),
history AS (
  SELECT b_offer_id, b_valid_from AS valid_from,
         lead(b_valid_from) OVER (PARTITION BY b_offer_id ORDER BY b_valid_from) AS valid_to, b_price AS price,
         previous_price, 100 * (b_price - previous_price) / previous_price AS change_pct
  FROM changes WHERE previous_price IS DISTINCT FROM b_price
)"""

COMPARABLE_PRICE_HISTORY_SQL = LOADED_PAIRS_CTE + ",\n" + _HISTORY_CTE + "\nSELECT * FROM history"

MATCH_COMPARABLES_SQL = CATALOG_PREFIX + ",\n" + _HISTORY_CTE + """,
subjects AS (
  SELECT a_offer_id, max(a_actual_dt) AS t FROM loaded WHERE a_actual_dt IS NOT NULL GROUP BY a_offer_id
),
near AS (
  SELECT s.a_offer_id, h.b_offer_id, abs(a.area_total - b.area_total) AS area_total_diff, h.price AS b_price
  FROM subjects s JOIN catalog a ON a.offer_id = s.a_offer_id
  JOIN catalog b ON b.rooms = a.rooms AND trim(b.region) = trim(a.region) AND b.offer_id <> a.offer_id
       AND abs(a.area_total - b.area_total) <= 6
  JOIN history h ON h.b_offer_id = b.offer_id AND h.valid_from <= s.t AND (h.valid_to IS NULL OR s.t < h.valid_to)
)
SELECT *, (row_number() OVER (PARTITION BY a_offer_id ORDER BY area_total_diff, b_offer_id))::INTEGER AS rank
FROM near QUALIFY rank <= 8"""

RENT_INDEX_SQL = CATALOG_PREFIX + ",\n" + _HISTORY_CTE + """,
months AS (
  SELECT unnest(generate_series(min(extract_month), max(extract_month), INTERVAL 1 MONTH))::DATE AS month FROM loaded
),
listed AS (SELECT b_offer_id, max(b_valid_to) AS until, bool_or(b_valid_to IS NULL) AS still FROM loaded GROUP BY b_offer_id),
rents AS (
  SELECT h.b_offer_id, trim(c.region) AS region, m.month, h.price
  FROM history h JOIN listed l USING (b_offer_id) LEFT JOIN catalog c ON c.offer_id = h.b_offer_id
  JOIN months m ON h.valid_from <= m.month AND (h.valid_to IS NULL OR m.month < h.valid_to) AND (l.still OR m.month < l.until)
),
steps AS (
  SELECT n.region, n.month, count(*) AS flats, exp(avg(ln(n.price / o.price))) AS step
  FROM rents n JOIN rents o ON o.b_offer_id = n.b_offer_id AND o.month + INTERVAL 1 MONTH = n.month GROUP BY ALL
),
regions AS (SELECT DISTINCT trim(c.region) AS region FROM history h LEFT JOIN catalog c ON c.offer_id = h.b_offer_id)
SELECT r.region, m.month, coalesce(s.flats, 0) AS flats,
       100 * product(coalesce(s.step, 1)) OVER (PARTITION BY r.region ORDER BY m.month) AS rent_index
FROM regions r CROSS JOIN months m LEFT JOIN steps s ON s.region IS NOT DISTINCT FROM r.region AND s.month = m.month"""

ORACLE_SQL = {
    "rent_index": RENT_INDEX_SQL,
    "comparable_price_history": COMPARABLE_PRICE_HISTORY_SQL,
    "match_comparables": MATCH_COMPARABLES_SQL,
}
