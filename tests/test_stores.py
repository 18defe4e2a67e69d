"""CSV extracts, catalogs merged in any order, and histograms and fences at their edges."""

import datetime as dt

from rentscope.operators.catalog_store import current_catalog, merge_extract
from rentscope.operators.profiling import approx_iqr_fences, date_histogram, iqr_fences
from rentscope.plans.tables import Tables
from rentscope.session import new_work_dir
from rentscope.sources.pairs import CSV_TIME, read_csv_extracts


def test_csv_columns_are_matched_by_name(spark, small_tables):
    raw = Tables(spark, small_tables).raw_pairs().where("a_offer_id % 7 = 0")
    folder = new_work_dir(spark, "test-csv")
    paths = []
    for part, columns in enumerate([raw.columns, raw.columns[::-1]]):
        paths.append(f"{folder}/{part}")
        raw.where(f"pmod(b_offer_id, 2) = {part}").select(*columns).write.option("header", "true").option("escape", '"') \
            .option("timestampNTZFormat", CSV_TIME).option("ignoreLeadingWhiteSpace", "false") \
            .option("ignoreTrailingWhiteSpace", "false").csv(paths[-1])
    # A line that breaks off, made up for the test.
    spark.createDataFrame([(",".join(raw.columns) + "\n1,2,3",)], "value string").coalesce(1).write.mode("append").text(paths[0])
    rows, damaged = read_csv_extracts(spark, paths)
    assert rows.dtypes == raw.dtypes
    assert rows.exceptAll(raw).count() == 0 and raw.exceptAll(rows).count() == 0
    assert [r.line for r in damaged.collect()] == ["1,2,3"]


def test_late_months_are_merged(spark, small_tables):
    pairs = Tables(spark, small_tables).pairs()
    months = [dt.date(2024, m, 1) for m in (3, 5, 4)]
    catalogs = []
    for order in (months, sorted(months)):
        root = new_work_dir(spark, "test-catalog")
        assert all(merge_extract(spark, root, pairs.where(pairs["extract_month"] == m), m) for m in order)
        assert not merge_extract(spark, root, pairs, months[0])
        catalogs.append(current_catalog(spark, root))
    assert catalogs[0].count() == catalogs[1].count() > 0
    assert catalogs[0].exceptAll(catalogs[1]).count() == 0


def test_fences_of_few_and_many_values(spark):
    values = spark.createDataFrame([("few", float(x)) for x in (1, 2, 4, 8, 16, 90)] + [("none", None)], "measure string, value double") \
        .union(spark.range(200_000).selectExpr("'many'", "cast(id * id % 99991 as double)"))
    near = {r.measure: r for r in approx_iqr_fences(values).collect()}
    exact = {r.measure: r for r in iqr_fences(values).collect()}
    assert near["few"] == exact["few"]
    assert abs(near["many"].q1 - exact["many"].q1) < 100 and abs(near["many"].q3 - exact["many"].q3) < 100


def test_one_date_falls_into_the_first_bin(spark):
    day = spark.createDataFrame([(dt.datetime(2024, 5, 1, h),) for h in (1, 2, 3)], "a_actual_dt timestamp_ntz")
    assert {r.bin: r.pairs for r in date_histogram(day).collect() if r.pairs} == {1: 3}
