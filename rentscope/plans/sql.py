"""Reference SQL (DuckDB dialect) for checking the jobs on small tables.

The statements read the input tables as views named ``analog_pairs``,
``fill_rules`` and ``flag_terms``.  These shared common table expressions
state the loaded pairs, the catalog, the cleaned gap columns and the
chronological split plainly, one row-at-a-time definition each, so the
Spark plans can be compared with them.
"""

from __future__ import annotations

from pyspark.sql import types as T

from rentscope.schema import ATTRIBUTE_NAMES, ATTRIBUTE_TYPES, LOADED_PAIR_SCHEMA, raw_name


def _loaded_select() -> str:
    cols = []
    for field in LOADED_PAIR_SCHEMA.fields:
        if field.name == "price_coeff":
            continue
        src = "a_target" if field.name == "a_price" else field.name
        if isinstance(field.dataType, T.DoubleType):
            cols.append(f"CASE WHEN isnan({src}) THEN NULL ELSE {src} END AS {field.name}")
        else:
            cols.append(f"{src} AS {field.name}")
    return ",\n    ".join(cols)


# ``loaded``: the loaded pair table.
LOADED_PAIRS_CTE = f"""WITH loaded_raw AS (
  SELECT
    {_loaded_select()}
  FROM analog_pairs
),
loaded AS (
  SELECT *, CASE WHEN b_price = 0 THEN NULL ELSE a_price / b_price END AS price_coeff FROM loaded_raw
)"""


def _role_cols(prefix: str) -> str:
    return ", ".join(f"{prefix}{a} AS {a}" for a in ATTRIBUTE_NAMES)


_CATALOG_ORDER = ", ".join(f"{a} ASC NULLS LAST" for a in ATTRIBUTE_NAMES[1:])

# ``catalog``: one record per flat (latest subject record, else latest comparable version).
CATALOG_CTE = f"""catalog_candidates AS (
  SELECT TRUE AS is_subject, a_actual_dt AS t, {_role_cols("a_")} FROM loaded
  UNION ALL
  SELECT FALSE AS is_subject, b_valid_from AS t, {_role_cols("b_")} FROM loaded
),
catalog_ranked AS (
  SELECT *, row_number() OVER (PARTITION BY offer_id ORDER BY is_subject DESC, t DESC NULLS LAST,
                               {_CATALOG_ORDER}) AS catalog_rank
  FROM catalog_candidates WHERE offer_id IS NOT NULL
),
catalog AS (
  SELECT {", ".join(ATTRIBUTE_NAMES)} FROM catalog_ranked WHERE catalog_rank = 1
)"""

# ``gaps``: loaded pairs with the baseline-cleaned price, area and class columns and their gaps.
# Price and area are kept attributes (only backfilled from the catalog); the two class ids are
# filled with their catalog mean, then backfilled.
GAPS_CTE = """class_means AS (
  SELECT avg(repair_class_id) AS repair_mean, avg(quality_class_id) AS quality_mean FROM catalog
),
filled_catalog AS (
  SELECT c.offer_id, c.price, c.area_total, c.n_photos, c.source, c.floor, c.rooms,
         coalesce(c.repair_class_id, m.repair_mean) AS repair_class_id,
         coalesce(c.quality_class_id, m.quality_mean) AS quality_class_id
  FROM catalog c, class_means m
),
gaps AS (
  SELECT l.a_offer_id, l.b_offer_id, l.a_actual_dt, l.b_valid_from, l.b_valid_to,
         coalesce(l.a_price, ca.price) AS a_price, coalesce(l.b_price, cb.price) AS b_price,
         coalesce(l.a_area_total, ca.area_total) AS a_area_total, coalesce(l.b_area_total, cb.area_total) AS b_area_total,
         coalesce(l.a_n_photos, ca.n_photos) AS a_n_photos, coalesce(l.a_source, ca.source) AS a_source,
         coalesce(l.a_floor, ca.floor) AS a_floor, coalesce(l.a_rooms, ca.rooms) AS a_rooms,
         abs(coalesce(l.a_area_total, ca.area_total) - coalesce(l.b_area_total, cb.area_total)) AS area_total_diff,
         abs(coalesce(l.a_repair_class_id, ca.repair_class_id)
             - coalesce(l.b_repair_class_id, cb.repair_class_id)) AS repair_class_id_diff,
         abs(coalesce(l.a_quality_class_id, ca.quality_class_id)
             - coalesce(l.b_quality_class_id, cb.quality_class_id)) AS quality_class_id_diff
  FROM loaded l
  LEFT JOIN filled_catalog ca ON ca.offer_id = l.a_offer_id
  LEFT JOIN filled_catalog cb ON cb.offer_id = l.b_offer_id
)"""

# ``subject_split``: subjects in order of first date (nulls last), then id; 80/10/10.
SPLIT_CTE = """subject_first AS (
  SELECT a_offer_id, min(a_actual_dt) AS first_dt FROM loaded GROUP BY a_offer_id
),
subject_pos AS (
  SELECT a_offer_id, row_number() OVER (ORDER BY first_dt ASC NULLS LAST, a_offer_id) - 1 AS pos,
         count(*) OVER () AS n
  FROM subject_first
),
subject_split AS (
  SELECT a_offer_id,
         CASE WHEN pos < floor(0.8 * n) THEN 'train'
              WHEN pos < floor(0.8 * n) + floor(0.1 * n) THEN 'validation'
              ELSE 'test' END AS split
  FROM subject_pos
)"""

# ``split_gaps``: ``gaps`` with each subject's split.
SPLIT_GAPS_CTE = """split_gaps AS (
  SELECT g.*, s.split FROM gaps g JOIN subject_split s USING (a_offer_id)
)"""

TIE_BREAK_SQL = ("b_offer_id ASC NULLS LAST, b_valid_from ASC NULLS LAST, a_actual_dt ASC NULLS LAST, "
                 "b_price ASC NULLS LAST, a_price ASC NULLS LAST")

PREPARED_PREFIX = ",\n".join([LOADED_PAIRS_CTE, CATALOG_CTE, GAPS_CTE, SPLIT_CTE, SPLIT_GAPS_CTE])
CATALOG_PREFIX = ",\n".join([LOADED_PAIRS_CTE, CATALOG_CTE])

APE_SQL = "CASE WHEN a_price <> 0 THEN 100 * abs(a_price - target_price) / abs(a_price) END"

__all__ = ["LOADED_PAIRS_CTE", "CATALOG_CTE", "GAPS_CTE", "SPLIT_CTE", "SPLIT_GAPS_CTE", "PREPARED_PREFIX",
           "CATALOG_PREFIX", "APE_SQL", "TIE_BREAK_SQL", "ATTRIBUTE_TYPES", "raw_name"]
