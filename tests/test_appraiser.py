"""Valuing later extracts with a saved model, and testing valuations month by month."""

import datetime as dt

import pytest
from pyspark.sql import functions as F
from rentscope.operators.imputation import fit_policy, load_policy
from rentscope.operators.valuation import mape
from rentscope.plans import corrections_jobs
from rentscope.plans.pipeline import CORRECTIONS, pipeline_for
from rentscope.session import new_work_dir

PARAMS = {"iterations": 4, "depth": 3, "learning_rate": 0.3}


@pytest.fixture(scope="module")
def tables(spark, small_tables):
    return pipeline_for(spark, small_tables)


def rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_statistics_survive_saving(spark, tables):
    fitted, _ = fit_policy(tables.catalog, tables.policy(CORRECTIONS))
    folder = new_work_dir(spark, "test-fills") + "/saved"
    fitted.save(spark, folder)
    assert rows(load_policy(spark, folder).statistics(spark)) == rows(fitted.statistics(spark))


def test_no_history_gives_no_rows(spark, tables, tmp_path):
    one_month = tables.tables.raw_pairs().withColumn("extract_month", F.lit(dt.date(2024, 2, 1)))
    one_month.limit(50).write.parquet(f"{tmp_path}/analog_pairs.parquet")
    assert corrections_jobs.value_new_extract(spark, str(tmp_path)).count() == 0
