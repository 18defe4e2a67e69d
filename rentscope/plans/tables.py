"""Input tables of a valuation run, read from one folder of Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rentscope.session import divide_work
from rentscope.sources.config import read_flags, read_policy, read_search_space
from rentscope.sources.pairs import load_pairs, read_pair_extracts

PAIRS_TABLE = "analog_pairs"
FILL_RULES_TABLE = "fill_rules"
FLAG_TERMS_TABLE = "flag_terms"
TUNING_SPACE_TABLE = "tuning_space"


class Tables:
    """Named tables under ``root``: ``<root>/<name>.parquet``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.root}/{name}.parquet"

    def table(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.path(name))

    def raw_pairs(self) -> DataFrame:
        divide_work(self.spark, self.path(PAIRS_TABLE))
        return read_pair_extracts(self.spark, self.path(PAIRS_TABLE))

    def pairs(self) -> DataFrame:
        """The loaded pair table (declared schema, NaN as null, ``a_price``, ``price_coeff``)."""
        return load_pairs(self.raw_pairs())

    def policy(self, name: str):
        return read_policy(self.table(FILL_RULES_TABLE), name)

    def flags(self):
        return read_flags(self.table(FLAG_TERMS_TABLE))

    def search_space(self):
        return read_search_space(self.table(TUNING_SPACE_TABLE))
