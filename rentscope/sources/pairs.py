"""Reading the monthly pair extracts and building the loaded pair table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rentscope.functions.columns import nan_to_null, safe_ratio
from rentscope.schema import LOADED_COLUMNS, PRICE_RATIO, RAW_PAIR_SCHEMA

#: How CSV extracts write times.
CSV_TIME = "yyyy-MM-dd HH:mm:ss[.SSSSSS]"
DAMAGED = "_damaged_line"


def read_pair_extracts(spark: SparkSession, paths: str | Sequence[str], fmt: str = "parquet",
                       schema: T.StructType = RAW_PAIR_SCHEMA) -> DataFrame:
    """Read extracts with the declared schema (never inferred); ``fmt`` is ``parquet`` or ``csv``."""
    paths = [paths] if isinstance(paths, str) else list(paths)
    if fmt == "csv":
        return read_csv_extracts(spark, paths, schema)[0]
    return spark.read.schema(schema).format(fmt).load(paths)


def read_csv_extracts(spark: SparkSession, paths: Sequence[str],
                      schema: T.StructType = RAW_PAIR_SCHEMA) -> tuple[DataFrame, DataFrame]:
    """The rows of CSV extracts, and their damaged lines (``file``, ``fields`` that could be read, ``line``).

    Columns are matched by header name, so each extract may order them its own way; one that an extract lacks is
    null in its rows.  The files of one extract share a header.  Text may hold commas, line breaks and doubled
    quotes, which is why a file is read by one task: large extracts should come as several files.
    """
    declared = {f.name: f.dataType for f in schema.fields}
    options = {"header": "true", "escape": '"', "multiLine": "true", "timestampNTZFormat": CSV_TIME,
               "columnNameOfCorruptRecord": DAMAGED, "columnPruning": "false"}
    rows, damaged = [], []
    for path in paths:
        header = spark.read.options(**options).csv(path).columns
        own = T.StructType([T.StructField(c, declared.get(c, T.StringType())) for c in header])
        whole = spark.read.options(**options, mode="DROPMALFORMED").schema(own).csv(path)
        rows.append(whole.select(*[F.col(c) if c in header else F.lit(None).cast(kind).alias(c) for c, kind in declared.items()]))
        lines = spark.read.options(**options).schema(T.StructType([*own.fields, T.StructField(DAMAGED, T.StringType())])).csv(path)
        fields = sum(F.col(c).isNotNull().cast("int") for c in header)
        damaged.append(lines.where(F.col(DAMAGED).isNotNull()).select(F.input_file_name().alias("file"), fields.alias("fields"), F.col(DAMAGED).alias("line")))
    return union_batches(rows), union_batches(damaged)


def union_batches(frames: Sequence[DataFrame]) -> DataFrame:
    """Append extracts by column name, keeping repeats; absent columns become null."""
    out = frames[0]
    for frame in frames[1:]:
        out = out.unionByName(frame, allowMissingColumns=True)
    return out


def load_pairs(raw: DataFrame) -> DataFrame:
    """The canonical pair table.

    ``a_target`` becomes ``a_price``, every NaN in a double column becomes
    null, and ``price_coeff = a_price / b_price`` is added (null when either
    price is null or ``b_price`` is 0).  Nothing else changes.
    """
    cols = []
    for field in raw.schema.fields:
        c = F.col(field.name)
        if isinstance(field.dataType, (T.DoubleType, T.FloatType)):
            c = nan_to_null(c)
        name = "a_price" if field.name == "a_target" else field.name
        cols.append(c.alias(name))
    out = raw.select(*cols)
    out = out.withColumn(PRICE_RATIO, safe_ratio("a_price", "b_price"))
    ordered = [c for c in LOADED_COLUMNS if c in out.columns]
    extra = [c for c in out.columns if c not in ordered]
    return out.select(*ordered, *extra)


def read_loaded_pairs(spark: SparkSession, paths: str | Sequence[str], fmt: str = "parquet") -> DataFrame:
    """Read extracts and load them in one lazy plan."""
    return load_pairs(read_pair_extracts(spark, paths, fmt))
