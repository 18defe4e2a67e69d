"""The flat catalog: one record per flat, taken from either role of the pairs.

A flat that is ever a subject takes its latest subject record; a flat seen
only as a comparable takes its latest listing version.  Every choice here is
an aggregate (the smallest struct sort key) rather than a window, so a
flat that occurs in a huge share of the rows is reduced map-side before the
shuffle and never lands whole in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rentscope.functions.columns import asc_key, desc_time_key, sort_key
from rentscope.schema import ATTRIBUTE_NAMES, CATALOG_COLUMNS, COMPARABLE, LOADED_COLUMNS, SUBJECT

# Helper columns carried by catalog candidates so a later merge can compare them.
IS_SUBJECT = "_is_subject"
RECORD_TIME = "_record_time"


def select_role(pairs: DataFrame, prefix: str, attributes: list[str] | None = None) -> DataFrame:
    """One role's attribute columns with the prefix removed."""
    attributes = attributes or ATTRIBUTE_NAMES
    return pairs.select(*[F.col(prefix + a).alias(a) for a in attributes])


def _role_record(prefix: str) -> Column:
    return F.struct(*[F.col(prefix + a).alias(a) for a in ATTRIBUTE_NAMES])


def catalog_candidates(pairs: DataFrame) -> DataFrame:
    """Every role occurrence as a candidate catalog record.

    Columns: ``offer_id``, ``_is_subject``, ``_record_time`` (subject
    observation time or comparable validity start) and ``record``.
    """
    # Each role is read on its own, so that a task sorts the records of one role at a time.
    roles = [pairs.select(F.col(f"{prefix}offer_id").alias("offer_id"), F.lit(prefix == SUBJECT).alias(IS_SUBJECT),
                          F.col(time).alias(RECORD_TIME), _role_record(prefix).alias("record"))
             for prefix, time in ((SUBJECT, "a_actual_dt"), (COMPARABLE, "b_valid_from"))]
    return roles[0].union(roles[1]).where(F.col("offer_id").isNotNull())


def best_candidates(candidates: DataFrame) -> DataFrame:
    """Reduce candidates to the preferred one per flat (keeps the helper columns).

    Subjects come first, then the latest time (nulls last), then the smallest attributes (nulls last).  The record is read
    back from its sort key, so that each candidate is carried once.
    """
    order = sort_key([~F.col(IS_SUBJECT)] + desc_time_key(RECORD_TIME))
    attributes = sort_key([x for a in ATTRIBUTE_NAMES[1:] for x in asc_key(F.col(f"record.{a}"))])
    best = candidates.groupBy("offer_id").agg(F.min(F.struct(
        order.alias("order"), attributes.alias("attributes"), F.col(RECORD_TIME).alias("time"))).alias("best"))
    record = [F.col(f"best.attributes.k{2 * i + 1}").alias(a) for i, a in enumerate(ATTRIBUTE_NAMES[1:])]
    return best.select("offer_id", (~F.col("best.order.k0")).alias(IS_SUBJECT), F.col("best.time").alias(RECORD_TIME),
                       F.struct("offer_id", *record).alias("record"))


def build_catalog(pairs: DataFrame) -> DataFrame:
    """Distinct flats from both roles, 35 unprefixed attributes, one row per ``offer_id``."""
    return best_candidates(catalog_candidates(pairs)).select("record.*").select(*CATALOG_COLUMNS)


def latest_version(pairs: DataFrame) -> DataFrame:
    """Each comparable's most recent version: its whole pair row with the latest ``b_valid_from``.

    Ties go to the smallest ``a_offer_id``, then the earliest ``a_actual_dt``
    and ``extract_month``; of rows still tied, the smallest is taken, column by column.  Nulls come last throughout.
    """
    key = sort_key(desc_time_key("b_valid_from") + asc_key("a_offer_id") + asc_key("a_actual_dt")
                   + asc_key("extract_month"))
    best = (pairs.where(F.col("b_offer_id").isNotNull())
            .groupBy("b_offer_id")
            .agg(F.min(F.struct(key.alias("key"), sort_key([x for c in pairs.columns for x in asc_key(c)]).alias("row"))).alias("best")))
    return best.select(*[F.col(f"best.row.k{2 * i + 1}").alias(c) for i, c in enumerate(pairs.columns)])


def comparable_only_offers(pairs: DataFrame) -> DataFrame:
    """Flats that occur as comparables and never as subjects."""
    comparables = pairs.select(F.col("b_offer_id").alias("offer_id")).where("offer_id is not null").distinct()
    subjects = pairs.select(F.col("a_offer_id").alias("offer_id")).distinct()
    return comparables.join(subjects, "offer_id", "left_anti")


def stack_roles(pairs: DataFrame) -> DataFrame:
    """Distinct ``(offer_id, price)`` records from both roles, every price version kept."""
    a = F.struct(F.col("a_offer_id").alias("offer_id"), F.col("a_price").alias("price"))
    b = F.struct(F.col("b_offer_id").alias("offer_id"), F.col("b_price").alias("price"))
    return pairs.select(F.inline(F.array(a, b))).distinct()


def loaded_columns(pairs: DataFrame) -> list[str]:
    return [c for c in LOADED_COLUMNS if c in pairs.columns]
