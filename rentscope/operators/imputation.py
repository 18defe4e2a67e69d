"""Filling missing values of the flat catalog by a column policy.

Statistics come from the catalog, so a flat that appears in many pairs
counts once.  Rules run in position order and each rule sees the fills of
earlier rules.  Global statistics of consecutive independent rules are
computed together in one aggregation pass; modes and medians are taken from
per-value counts, which Spark reduces map-side before shuffling; group means
are sent to every task, since a shuffle by a few group values would put most
flats into a few tasks.
"""

from __future__ import annotations

import json
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rentscope.functions.columns import safe_ratio
from rentscope.operators.quantiles import exact_quantiles
from rentscope.schema import ATTRIBUTE_TYPES, COMPARABLE, ROLES, SUBJECT
from rentscope.sources.config import ColumnPolicy, FillRule

GLOBAL_RULES = ("mean", "median", "mode", "ratio")
STAT_SCHEMA = T.StructType([
    T.StructField("attribute", T.StringType()),
    T.StructField("rule", T.StringType()),
    T.StructField("group_value", T.DoubleType()),
    T.StructField("statistic", T.DoubleType()),
])


@dataclass
class FittedPolicy:
    """Fill statistics of one policy, ready to apply to any catalog."""

    policy: ColumnPolicy
    scalars: dict[str, float | None]          # attribute -> fill value or mean ratio
    group_tables: dict[str, DataFrame]        # attribute -> (group_value, statistic)

    def statistics(self, spark: SparkSession) -> DataFrame:
        """One row per statistic: global ones, then one row per group of a grouped rule."""
        rows = [(r.attribute, r.rule, None, self.scalars.get(r.attribute))
                for r in self.policy.rules if r.rule in GLOBAL_RULES]
        out = spark.createDataFrame(rows, STAT_SCHEMA)
        for rule in self.policy.rules:
            if rule.rule == "group_mean":
                g = self.group_tables[rule.attribute].select(
                    F.lit(rule.attribute).alias("attribute"), F.lit(rule.rule).alias("rule"),
                    F.col("group_value").cast("double"), F.col("statistic").cast("double"))
                out = out.unionByName(g)
        return out

    def save(self, spark: SparkSession, folder: str) -> None:
        """Write rules and statistics under ``folder``, for :func:`load_policy`."""
        about = {"name": self.policy.name, "rules": [asdict(r) for r in self.policy.rules], "scalars": self.scalars}
        spark.createDataFrame([(json.dumps(about),)], "about string").write.text(f"{folder}/about")
        for attribute, table in self.group_tables.items():
            table.write.parquet(f"{folder}/groups/{attribute}")

    def fill(self, rows: DataFrame, prefix: str, where: Column) -> DataFrame:
        """Fill null cells of one role by the rules, in their order, in the rows where ``where`` holds.

        The statistics are those that the policy was fitted with: ``rows`` add nothing to them.
        """
        for rule in self.policy.rules:
            if rule.rule in ("keep", "delete"):
                continue
            current, kind = F.col(prefix + rule.attribute), ATTRIBUTE_TYPES[rule.attribute]
            if rule.rule == "group_mean":
                table = F.broadcast(self.group_tables[rule.attribute].toDF("_group_value", "_group_stat"))
                joined = rows.join(table, F.col(prefix + rule.group_column).cast("double") == F.col("_group_value"), "left")
                value = F.coalesce(current, F.col("_group_stat").cast(kind))
            else:
                joined = rows
                base = {rule.base_column: F.col(prefix + rule.base_column)} if rule.base_column else {}
                value = _fill_expr(rule, current, self.scalars, base)
            rows = joined.withColumn(prefix + rule.attribute, F.when(where, value).otherwise(current)).select(*rows.columns)
        return rows


def load_policy(spark: SparkSession, folder: str) -> FittedPolicy:
    """The statistics that :meth:`FittedPolicy.save` wrote under ``folder``."""
    about = json.loads(spark.read.text(f"{folder}/about").first()[0])
    policy = ColumnPolicy(about["name"], tuple(FillRule(**r) for r in about["rules"]))
    tables = {r.attribute: spark.read.parquet(f"{folder}/groups/{r.attribute}") for r in policy.rules if r.rule == "group_mean"}
    return FittedPolicy(policy, about["scalars"], tables)


def _mode_and_median(catalog: DataFrame, mode_cols: list[str], median_cols: list[str]) -> dict[str, float]:
    """Exact mode (smallest on a tie) and interpolated median from per-value counts."""
    wanted = mode_cols + median_cols
    if not wanted:
        return {}
    stacked = catalog.select(F.inline(F.array(*[
        F.struct(F.lit(c).alias("attribute"), F.col(c).cast("double").alias("value")) for c in wanted
    ]))).where(F.col("value").isNotNull())
    counts = stacked.groupBy("attribute", "value").agg(F.count(F.lit(1)).alias("n"))
    mode = F.min_by("value", F.struct(-F.col("n"), F.col("value")))
    modes = dict(map(tuple, counts.where(F.col("attribute").isin(mode_cols)).groupBy("attribute").agg(mode).collect()))
    of_medians = counts.where(F.col("attribute").isin(median_cols))
    medians = {r[0]: r[1][0] for r in exact_quantiles(of_medians, [0.5], "attribute").collect()} if median_cols else {}
    return {c: modes.get(c) for c in mode_cols} | {c: medians.get(c) for c in median_cols}


def _fill_expr(rule: FillRule, current: Column, scalars: dict, catalog_cols: dict[str, Column]) -> Column:
    dtype = ATTRIBUTE_TYPES.get(rule.attribute, T.DoubleType())
    if rule.rule in ("mean", "median", "mode"):
        value = scalars.get(rule.attribute)
        return F.coalesce(current, F.lit(value).cast(dtype)) if value is not None else current
    if rule.rule == "ratio":
        value = scalars.get(rule.attribute)
        if value is None:
            return current
        return F.coalesce(current, (catalog_cols[rule.base_column] * F.lit(value)).cast(dtype))
    if rule.rule == "constant":
        return F.coalesce(current, F.lit(rule.fill_value).cast(dtype))
    return current


def fit_policy(catalog: DataFrame, policy: ColumnPolicy) -> tuple[FittedPolicy, DataFrame]:
    """Compute the policy's fill statistics on ``catalog`` and return them with the filled catalog.

    Rules are processed in order.  A batch of global rules is flushed (one
    aggregation job) as soon as a rule needs a column that a pending rule
    of the batch is about to fill.
    """
    scalars: dict[str, float | None] = {}
    group_tables: dict[str, DataFrame] = {}
    filled = catalog
    pending: list[FillRule] = []

    def flush():
        nonlocal filled
        if not pending:
            return
        means = [r for r in pending if r.rule == "mean"]
        ratios = [r for r in pending if r.rule == "ratio"]
        aggs = [F.avg(F.col(r.attribute)).alias(f"mean:{r.attribute}") for r in means]
        aggs += [F.avg(safe_ratio(r.attribute, r.base_column)).alias(f"ratio:{r.attribute}") for r in ratios]
        if aggs:
            row = filled.agg(*aggs).collect()[0]
            for r in means:
                scalars[r.attribute] = row[f"mean:{r.attribute}"]
            for r in ratios:
                scalars[r.attribute] = row[f"ratio:{r.attribute}"]
        scalars.update(_mode_and_median(filled, [r.attribute for r in pending if r.rule == "mode"],
                                        [r.attribute for r in pending if r.rule == "median"]))
        current = {c: F.col(c) for c in filled.columns}
        filled = filled.withColumns({r.attribute: _fill_expr(r, current[r.attribute], scalars, current)
                                     for r in pending})
        pending.clear()

    for rule in policy.rules:
        if rule.rule in ("keep", "delete"):
            continue
        needs = {rule.attribute, rule.base_column, rule.group_column} - {None}
        if any(p.attribute in needs for p in pending) or rule.rule == "group_mean":
            flush()
        if rule.rule in GLOBAL_RULES:
            pending.append(rule)
        elif rule.rule == "constant":
            filled = filled.withColumn(rule.attribute, _fill_expr(rule, F.col(rule.attribute), scalars, {}))
        elif rule.rule == "group_mean":
            key, attr = rule.group_column, rule.attribute
            table = (filled.where(F.col(key).isNotNull())
                     .groupBy(F.col(key).cast("double").alias("group_value"))
                     .agg(F.avg(attr).alias("statistic")))
            group_tables[attr] = table
            joined = filled.join(
                F.broadcast(table.withColumnRenamed("group_value", "_group_value").withColumnRenamed("statistic", "_group_stat")),
                F.col(key).cast("double") == F.col("_group_value"), "left")
            filled = joined.withColumn(attr, F.coalesce(F.col(attr), F.col("_group_stat").cast(
                ATTRIBUTE_TYPES.get(attr, T.DoubleType())))).drop("_group_value", "_group_stat")
        else:
            raise ValueError(f"unknown rule {rule.rule!r} for {rule.attribute}")
    flush()
    return FittedPolicy(policy, scalars, group_tables), filled.select(*catalog.columns)


def impute_catalog(catalog: DataFrame, policy: ColumnPolicy) -> DataFrame:
    """The catalog with missing values filled by ``policy``; present values never change."""
    return fit_policy(catalog, policy)[1]


def fill_statistics(catalog: DataFrame, policy: ColumnPolicy) -> DataFrame:
    """The fill value of every statistic-based rule of ``policy``."""
    fitted, _ = fit_policy(catalog, policy)
    return fitted.statistics(catalog.sparkSession)


def backfill_from_catalog(pairs: DataFrame, filled_catalog: DataFrame, policy: ColumnPolicy,
                          unknown: FittedPolicy | None = None) -> DataFrame:
    """Fill null cells of non-deleted attributes, per role, from the same flat's catalog record.

    Flats that the catalog doesn't know, as in pairs that came after it, are filled by the rules of ``unknown``, if given.

    Present values never change and the row count is kept: the catalog has
    exactly one row per ``offer_id``, so each left join matches at most once.
    Subjects are joined last: that leaves the pairs dealt out by subject, as
    splits and valuations need them.
    """
    attrs = [a for a in policy.kept_attributes if a != "offer_id" and a in ATTRIBUTE_TYPES]
    out = pairs
    for prefix in reversed(ROLES):
        side = filled_catalog.select(F.col("offer_id").alias(f"_{prefix}id"),
                                     *[F.col(a).alias(f"_{prefix}{a}") for a in attrs])
        out = out.join(side, F.col(prefix + "offer_id") == F.col(f"_{prefix}id"), "left")
        out = out.withColumns({prefix + a: F.coalesce(F.col(prefix + a), F.col(f"_{prefix}{a}")) for a in attrs})
        if unknown is not None:
            out = unknown.fill(out, prefix, F.col(f"_{prefix}id").isNull())
        out = out.drop(f"_{prefix}id", *[f"_{prefix}{a}" for a in attrs])
    return out.select(*pairs.columns)


__all__ = ["FittedPolicy", "fit_policy", "impute_catalog", "fill_statistics", "backfill_from_catalog",
           "SUBJECT", "COMPARABLE"]
