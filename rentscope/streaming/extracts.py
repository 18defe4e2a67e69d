"""Loading pair extracts as a stream as they land.

Extract files arriving in a landing folder are read with the declared
schema, one file per micro-batch in arrival order, loaded exactly as the
batch loader does, and appended to a Parquet table partitioned by extract
month.  The file sink records each committed batch in its own log and the
query keeps its offsets in a checkpoint folder, so a restarted query
resumes where it stopped and every batch lands in the table exactly once;
rows already written are never rewritten.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from rentscope.schema import EXTRACT_COLUMN, LOADED_PAIR_SCHEMA, RAW_PAIR_SCHEMA
from rentscope.sources.pairs import load_pairs


def pair_stream(spark: SparkSession, landing_dir: str, files_per_batch: int = 1) -> DataFrame:
    """The loaded pair rows of extract files landing in ``landing_dir``."""
    raw = (spark.readStream.schema(RAW_PAIR_SCHEMA)
           .option("maxFilesPerTrigger", files_per_batch)
           .option("recursiveFileLookup", "true")
           .parquet(landing_dir))
    return load_pairs(raw)


def start_pair_stream(spark: SparkSession, landing_dir: str, table_path: str, checkpoint_dir: str,
                      available_now: bool = True, files_per_batch: int = 1) -> StreamingQuery:
    """Start the stream into ``table_path``; ``available_now`` processes what has landed, then stops."""
    writer = (pair_stream(spark, landing_dir, files_per_batch).writeStream
              .format("parquet")
              .option("path", table_path)
              .option("checkpointLocation", checkpoint_dir)
              .partitionBy(EXTRACT_COLUMN)
              .outputMode("append"))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def run_pair_stream(spark: SparkSession, landing_dir: str, table_path: str, checkpoint_dir: str,
                    files_per_batch: int = 1) -> DataFrame:
    """Process every landed extract not yet loaded, then return the table."""
    query = start_pair_stream(spark, landing_dir, table_path, checkpoint_dir, True, files_per_batch)
    query.awaitTermination()
    return read_stream_table(spark, table_path)


def read_stream_table(spark: SparkSession, table_path: str) -> DataFrame:
    """The streamed table (only committed batches), with its declared schema."""
    return spark.read.schema(LOADED_PAIR_SCHEMA).parquet(table_path).select(*LOADED_PAIR_SCHEMA.fieldNames())
