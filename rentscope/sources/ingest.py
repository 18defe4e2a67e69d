"""Ingesting monthly pair extracts into the loaded pair table.

Every extract is checked against the declared schema from its file footers
before any row is read; an extract with a missing column or a column of
another type is rejected whole.  Accepted extracts are loaded and written
partitioned by ``extract_month`` with dynamic partition overwrite, so a
rerun (or a resumed run after a stop) replaces an extract's partition
instead of appending it twice, and a failed run leaves no partial partition
behind (Spark's commit protocol publishes a partition only when the job
commits).
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rentscope.schema import EXTRACT_COLUMN, LOADED_PAIR_SCHEMA, RAW_PAIR_SCHEMA
from rentscope.sources.pairs import load_pairs, read_pair_extracts


@dataclass
class IngestReport:
    accepted: list[str]
    rejected: dict[str, str]          # path -> reason
    undefined_ratio_rows: int         # among the accepted extracts of this run


def schema_problems(found: T.StructType, declared: T.StructType = RAW_PAIR_SCHEMA) -> list[str]:
    """Differences that make an extract unreadable under the declared schema."""
    have = {f.name: f.dataType for f in found.fields}
    problems = []
    for f in declared.fields:
        if f.name not in have:
            problems.append(f"missing column {f.name}")
        elif have[f.name] != f.dataType:
            problems.append(f"{f.name} is {have[f.name].simpleString()}, expected {f.dataType.simpleString()}")
    return problems


def check_extracts(spark: SparkSession, paths: Sequence[str], fmt: str = "parquet") -> tuple[list[str], dict]:
    """Split extract paths into accepted and rejected (with the reason)."""
    accepted, rejected = [], {}
    for path in paths:
        try:
            if fmt == "parquet":
                found = spark.read.parquet(path).schema
                problems = schema_problems(found)
            else:
                header = spark.read.option("header", "true").csv(path).columns
                problems = [f"missing column {c}" for c in RAW_PAIR_SCHEMA.fieldNames() if c not in header]
        except Exception as exc:  # an unreadable file is a rejected extract
            problems = [f"unreadable: {type(exc).__name__}"]
        if problems:
            rejected[path] = "; ".join(problems)
        else:
            accepted.append(path)
    return accepted, rejected


def read_loaded_table(spark: SparkSession, table_path: str) -> DataFrame:
    """The written pair table, read with its declared schema."""
    df = spark.read.schema(LOADED_PAIR_SCHEMA).parquet(table_path)
    return df.select(*LOADED_PAIR_SCHEMA.fieldNames())


def ingest_pair_extracts(spark: SparkSession, paths: Sequence[str], table_path: str,
                         fmt: str = "parquet") -> IngestReport:
    """Write the loaded rows of every acceptable extract, one partition per extract month."""
    accepted, rejected = check_extracts(spark, paths, fmt)
    undefined = 0
    if accepted:
        loaded = load_pairs(read_pair_extracts(spark, accepted, fmt))
        cols = [c for c in LOADED_PAIR_SCHEMA.fieldNames() if c != EXTRACT_COLUMN] + [EXTRACT_COLUMN]
        (loaded.select(*cols).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy(EXTRACT_COLUMN).parquet(table_path))
        undefined = loaded.where(F.col("price_coeff").isNull()).count()
    return IngestReport(accepted, rejected, undefined)
