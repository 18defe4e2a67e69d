"""Jobs that maintain tables: ingest extracts, keep the catalog current."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rentscope.operators.catalog_store import upsert_catalog as merge_months
from rentscope.plans.output import CATALOG_VIEW, LOADED_VIEW, publish
from rentscope.plans.pipeline import pipeline_for
from rentscope.plans.tables import PAIRS_TABLE, Tables
from rentscope.session import new_work_dir
from rentscope.sources.ingest import ingest_pair_extracts as ingest, read_loaded_table


def ingest_pair_extracts(spark: SparkSession, root: str) -> DataFrame:
    """Ingest the pair extracts into a table partitioned by extract month and return its rows.

    The report (each extract, why it was rejected if it was, and the run's rows without a price ratio) is written
    beside the table.
    """
    tables = Tables(spark, root)
    work = new_work_dir(spark, "ingest_pair_extracts")
    table_path = f"{work}/pairs"
    report = ingest(spark, [tables.path(PAIRS_TABLE)], table_path)
    rows = [(path, None, report.undefined_ratio_rows) for path in report.accepted] + \
        [(path, reason, None) for path, reason in report.rejected.items()]
    spark.createDataFrame(rows, "extract string, rejected string, undefined_ratio_rows long").write.parquet(f"{work}/report")
    return publish(read_loaded_table(spark, table_path), LOADED_VIEW)


def upsert_catalog(spark: SparkSession, root: str) -> DataFrame:
    """Merge the extracts into a catalog table month by month and return the final table."""
    pairs = pipeline_for(spark, root).pairs
    catalog_root = f"{new_work_dir(spark, 'upsert_catalog')}/catalog"
    final = merge_months(spark, pairs, catalog_root)
    return publish(final, CATALOG_VIEW)
