"""How much one task gets of a large table."""

import pytest

from rentscope.plans.pipeline import Pipeline

SETTINGS = {"spark.sql.shuffle.partitions": "2", "spark.sql.adaptive.enabled": "false"}


@pytest.fixture
def few_parts(spark):
    """A session that shuffles in two parts, whatever the size of a table."""
    before = {k: spark.conf.get(k) for k in SETTINGS}
    for k, v in SETTINGS.items():
        spark.conf.set(k, v)
    yield
    for k, v in before.items():
        spark.conf.set(k, v)
    spark.conf.unset("spark.sql.files.minPartitionNum")


@pytest.mark.parametrize("share", [20, 40])
def test_parts_grow_in_number_with_the_stored_pairs(spark, small_tables, few_parts, monkeypatch, share):
    size = spark.read.format("binaryFile").load(f"{small_tables}/analog_pairs.parquet").selectExpr("sum(length)").first()[0]
    monkeypatch.setattr("rentscope.session.PART_BYTES", size // share)
    counted = Pipeline(spark, small_tables).pairs.groupBy("a_offer_id").count()
    assert counted.rdd.getNumPartitions() >= share


def test_small_tables_leave_the_settings_alone(spark, small_tables, few_parts):
    Pipeline(spark, small_tables).pairs.count()
    assert spark.conf.get("spark.sql.shuffle.partitions") == "2"
    assert spark.conf.get("spark.sql.files.minPartitionNum", None) is None
