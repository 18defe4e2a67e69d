"""Cleaning the pair table: keyword flags, policy projection, caps, gaps, audits."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rentscope.functions.columns import abs_gap, keyword_flag
from rentscope.operators.catalog import build_catalog
from rentscope.operators.imputation import FittedPolicy, backfill_from_catalog, fit_policy
from rentscope.schema import LIST_TEXT_COLUMNS, PAIR_DATES, ROLES
from rentscope.sources.config import ColumnPolicy, Flag

# The gaps the valuation ranks comparables by.
GAP_ATTRIBUTES = ["price", "area_total", "repair_class_id", "quality_class_id", "quality"]

# Suggested caps that drop obviously mistyped listings: prices, price gap, rooms, ceiling height.
SUGGESTED_CAPS = {
    "max_subject_price": 172500.0,
    "max_comparable_price": 232000.0,
    "max_price_gap": 220100.0,
    "max_rooms": 10,
    "max_ceiling_height": 7.0,
}


def flag_columns(flags: Sequence[Flag], prefix: str = "") -> dict[str, object]:
    """``{prefix+flag: Column}`` for each keyword flag read from ``prefix+source_column``."""
    return {prefix + f.name: keyword_flag(prefix + f.source_column, f.terms) for f in flags}


def keyword_flags(pairs: DataFrame, flags: Sequence[Flag]) -> DataFrame:
    """Add ``a_<flag>`` and ``b_<flag>`` integer flags for every keyword flag."""
    cols = {}
    for prefix in ROLES:
        cols.update(flag_columns(flags, prefix))
    return pairs.withColumns(cols)


def _with_marks(rows: DataFrame, flags: Sequence[Flag], prefixes: Sequence[str]) -> DataFrame:
    """Replace each list text by the array of its flags, which is all that cleaned pairs keep of it; null stays null."""
    return rows.withColumns({p + c: F.when(F.col(p + c).isNotNull(), F.array(*[
        keyword_flag(p + c, f.terms).cast("tinyint") for f in flags if f.source_column == c]).cast("array<tinyint>"))
        for p in prefixes for c in LIST_TEXT_COLUMNS})


def _marked_flags(flags: Sequence[Flag]) -> dict[str, object]:
    """:func:`flag_columns` of both roles, read from the arrays of :func:`_with_marks`."""
    out = {}
    for p in ROLES:
        out.update(flag_columns([f for f in flags if f.source_column not in LIST_TEXT_COLUMNS], p))
        for c in LIST_TEXT_COLUMNS:
            names = [f.name for f in flags if f.source_column == c]
            out.update({p + name: F.coalesce(F.get(p + c, F.lit(i)).cast("int"), F.lit(0)) for i, name in enumerate(names)})
    return out


def clean_columns(policy: ColumnPolicy, flags: Sequence[Flag]) -> list[str]:
    """Column order of cleaned pairs: dates, both roles of each kept attribute, then the flags."""
    out = list(PAIR_DATES)
    for attr in policy.kept_attributes:
        if attr in LIST_TEXT_COLUMNS:
            continue
        out += [p + attr for p in ROLES]
    for prefix in ROLES:
        out += [prefix + f.name for f in flags]
    return out


def clean_pairs(pairs: DataFrame, policy: ColumnPolicy, flags: Sequence[Flag],
                catalog: DataFrame | None = None, prefilled: bool = False, unknown: FittedPolicy | None = None) -> DataFrame:
    """Loaded pairs cleaned by ``policy``.

    Fills the catalog (statistics from the whole input, each flat once),
    backfills null cells of kept attributes from the same flat's filled
    record, adds the keyword flags and projects the policy's columns.
    ``prefilled`` says that ``catalog`` is already filled by this policy;
    ``unknown`` fills flats that the catalog doesn't hold.
    """
    catalog = catalog if catalog is not None else build_catalog(pairs)
    filled = catalog if prefilled else fit_policy(catalog, policy)[1]
    if unknown is None:
        marked = backfill_from_catalog(_with_marks(pairs, flags, ROLES), _with_marks(filled, flags, [""]), policy)
        flagged = marked.withColumns(_marked_flags(flags))
    else:  # its rules may fill in texts
        flagged = keyword_flags(backfill_from_catalog(pairs, filled, policy, unknown), flags)
    return flagged.select(*clean_columns(policy, flags))


def pair_differences(pairs: DataFrame, attributes: Sequence[str] = GAP_ATTRIBUTES) -> DataFrame:
    """Add ``<attr>_diff = |a_attr - b_attr|`` for each attribute present in both roles."""
    return pairs.withColumns({f"{a}_diff": abs_gap("a_" + a, "b_" + a) for a in attributes
                              if "a_" + a in pairs.columns and "b_" + a in pairs.columns})


def filter_caps(pairs: DataFrame, max_subject_price: float | None = None, max_comparable_price: float | None = None,
                max_price_gap: float | None = None, max_rooms: int | None = None,
                max_ceiling_height: float | None = None) -> DataFrame:
    """Keep pairs within every given cap (inclusive); a null value fails any cap that reads it."""
    cond = F.lit(True)
    if max_subject_price is not None:
        cond &= F.col("a_price") <= max_subject_price
    if max_comparable_price is not None:
        cond &= F.col("b_price") <= max_comparable_price
    if max_price_gap is not None:
        cond &= abs_gap("a_price", "b_price") <= max_price_gap
    if max_rooms is not None:
        cond &= (F.col("a_rooms") <= max_rooms) & (F.col("b_rooms") <= max_rooms)
    if max_ceiling_height is not None:
        cond &= (F.col("a_ceiling_height_fillna_own") <= max_ceiling_height) & \
                (F.col("b_ceiling_height_fillna_own") <= max_ceiling_height)
    # A null comparison is unknown, and ``where`` drops unknown rows.
    return pairs.where(cond)


def filter_area_tolerance(pairs: DataFrame, max_gap: float, gap_col: str = "area_total_diff") -> DataFrame:
    """Keep comparables within an inclusive area gap; null gaps are dropped."""
    return pairs.where(F.col(gap_col) <= max_gap)


def token_vocabulary(catalog: DataFrame, columns: Sequence[str] = LIST_TEXT_COLUMNS) -> DataFrame:
    """Distinct pieces of list texts split on the single quote, kept exactly as they fall."""
    pieces = F.array(*[F.struct(F.lit(c).alias("source_column"), F.col(c).alias("text")) for c in columns])
    stacked = catalog.select(F.inline(pieces)).where(F.col("text").isNotNull())
    return (stacked.select("source_column", F.explode(F.split(F.col("text"), "'", -1)).alias("token"))
            .distinct())


def dedupe_pairs(pairs: DataFrame, keep_min: str = "extract_month") -> DataFrame:
    """One row per set of rows equal in every column but ``keep_min``, with its smallest value."""
    keys = [c for c in pairs.columns if c != keep_min]
    return pairs.groupBy(*keys).agg(F.min(keep_min).alias(keep_min)).select(*pairs.columns)


def validate_pairs(pairs: DataFrame) -> DataFrame:
    """Violations of the source's data rules, one row per rule (0 when none)."""
    totals = pairs.agg(
        F.count_if(F.col("a_price").isNull()).alias("null_subject_price"),
        F.count_if(F.col("b_price").isNull() | (F.col("b_price") <= 0)).alias("nonpositive_comparable_price"),
        F.count_if((F.col("a_price") < 0) | (F.col("b_price") < 0)).alias("negative_price"),
        F.count_if(F.col("price_coeff").isNull()).alias("undefined_price_coeff"),
        F.count(F.lit(1)).alias("_rows"),
    )
    multi = (pairs.where(F.col("a_price").isNotNull()).groupBy("a_offer_id")
             .agg(F.count_distinct("a_price").alias("n")).agg(F.count_if(F.col("n") > 1).alias("subject_multi_price")))
    distinct_rows = pairs.distinct().agg(F.count(F.lit(1)).alias("_distinct"))
    rules = ["null_subject_price", "nonpositive_comparable_price", "negative_price", "undefined_price_coeff",
             "subject_multi_price", "repeated_rows"]
    combined = (totals.withColumn("_k", F.lit(1))
                .join(multi.withColumn("_k", F.lit(1)), "_k")
                .join(distinct_rows.withColumn("_k", F.lit(1)), "_k")
                .withColumn("repeated_rows", F.col("_rows") - F.col("_distinct")))
    return combined.select(F.inline(F.array(*[
        F.struct(F.lit(r).alias("rule"), F.col(r).cast("bigint").alias("violations")) for r in rules])))
