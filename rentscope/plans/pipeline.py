"""Shared stages of the valuation jobs over one folder of input tables.

The stages form one lazy plan each; the ones many jobs reuse (the catalog,
the cleaned pairs, the subject split) are persisted or checkpointed once
per session and input folder.
"""

from __future__ import annotations

from functools import cached_property

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentscope.operators.catalog import build_catalog
from rentscope.operators.cleaning import clean_pairs, pair_differences
from rentscope.operators.imputation import fit_policy
from rentscope.operators.splits import assign_chronological, subject_first_dates
from rentscope.plans.tables import Tables
from rentscope.session import written

BASELINE = "baseline"
CORRECTIONS = "corrections"

_PIPELINES: dict[tuple[int, str], "Pipeline"] = {}


class Pipeline:
    """Stages of the baseline and corrections jobs for one input folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.tables = Tables(spark, root)

    @cached_property
    def pairs(self) -> DataFrame:
        return self.tables.pairs()

    @cached_property
    def flags(self):
        return self.tables.flags()

    def policy(self, name: str):
        return self.tables.policy(name)

    @cached_property
    def catalog(self) -> DataFrame:
        return build_catalog(self.pairs).persist(StorageLevel.MEMORY_AND_DISK)

    def fitted(self, policy_name: str):
        """(fitted statistics, filled catalog) for a policy; statistics from the whole catalog."""
        key = f"_fitted_{policy_name}"
        if key not in self.__dict__:
            fitted, filled = fit_policy(self.catalog, self.policy(policy_name))
            self.__dict__[key] = (fitted, filled.persist(StorageLevel.MEMORY_AND_DISK))
        return self.__dict__[key]

    def clean(self, policy_name: str) -> DataFrame:
        key = f"_clean_{policy_name}"
        if key not in self.__dict__:
            _, filled = self.fitted(policy_name)
            self.__dict__[key] = clean_pairs(self.pairs, self.policy(policy_name), self.flags, catalog=filled,
                                             prefilled=True)
        return self.__dict__[key]

    @cached_property
    def prepared(self) -> DataFrame:
        """Baseline-cleaned pairs with the five gap columns."""
        return pair_differences(self.clean(BASELINE))

    @cached_property
    def assignment(self) -> DataFrame:
        """``(a_offer_id, first_dt, split)``: the chronological split of subjects (checkpointed)."""
        return assign_chronological(subject_first_dates(self.pairs))

    def with_split(self, df: DataFrame) -> DataFrame:
        return df.join(self.assignment.select("a_offer_id", "split"), "a_offer_id", "inner") \
            .select(*df.columns, "split")

    @cached_property
    def split_prepared(self) -> DataFrame:
        return self.with_split(self.prepared)

    @cached_property
    def corrections_split(self) -> DataFrame:
        return self.with_split(self.clean(CORRECTIONS))

    @cached_property
    def model_pairs(self) -> DataFrame:
        """The corrections split as a written table: fitting and scoring read it many times."""
        return written(self.corrections_split, "model_pairs", by="split")

    def split_rows(self, df: DataFrame, split: str) -> DataFrame:
        return df.where(F.col("split") == split)


def pipeline_for(spark: SparkSession, root: str) -> Pipeline:
    """The session's pipeline for ``root``, reusing persisted stages across jobs."""
    key = (id(spark), root.rstrip("/"))
    if key not in _PIPELINES:
        _PIPELINES[key] = Pipeline(spark, root)
    return _PIPELINES[key]
