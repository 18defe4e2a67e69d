"""Reading the corpus tables, splitting rows into folds, and keeping intermediate results."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rentscope.session import new_work_dir


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def in_fold(row_id: str, folds: int, fold: int) -> Column:
    """Whether crc32 of the id's text leaves ``fold`` when divided by ``folds``; a null id counts as empty text."""
    return F.crc32(F.coalesce(F.col(row_id).cast("string"), F.lit("")).cast("binary")) % folds == fold


def text_key(text: str) -> Column:
    """A 64-bit key of a text, to tell apart rows that share an id."""
    return F.xxhash64(F.coalesce(F.col(text), F.lit("")))


def written(df: DataFrame, path: str) -> DataFrame:
    """``df`` written to the new folder ``path`` and read back."""
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def stored(df: DataFrame, job: str) -> DataFrame:
    """``df`` written once to the shared work folder and read back, so that later steps neither repeat
    its work nor depend on executors that may be lost."""
    return written(df, f"{new_work_dir(df.sparkSession, job)}/table")


@contextmanager
def scratch_folder(spark: SparkSession, job: str) -> Iterator[str]:
    """A new shared folder for tables that only the ``with`` block needs; it is removed after the block."""
    folder = new_work_dir(spark, job)
    try:
        yield folder
    finally:
        path = spark._jvm.org.apache.hadoop.fs.Path(folder)
        path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)
