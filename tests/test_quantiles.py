"""Exact quantiles over many tasks, and drift told from stored summaries."""

import datetime as dt
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from rentscope.operators.drift_store import distances, merge_summaries, store_summaries
from rentscope.operators.quantiles import exact_quantiles
from rentscope.session import new_work_dir

MONTHS = [dt.date(2024, m, 1) for m in (2, 3, 4)]


def test_quantiles_equal_those_of_all_values(spark):
    draw = random.Random(2)
    values = {"wide": [draw.gauss(0, 50) for _ in range(3001)], "few": [draw.choice([1.0, 2.0, 7.0]) for _ in range(1000)], "one": [4.0]}
    rows = spark.createDataFrame([(m, v) for m, vs in values.items() for v in vs] + [("none", None)], "measure string, value double") \
        .repartition(5).groupBy("measure", "value").agg(F.count("*").alias("n"))
    wanted = [0.0, 0.1, 0.25, 0.5, 0.75, 1.0]
    got = {r["measure"]: r["quantiles"] for r in exact_quantiles(rows, wanted).collect()}
    assert got == {m: pytest.approx(np.quantile(vs, wanted).tolist()) for m, vs in values.items()}
    assert exact_quantiles(rows.limit(0), wanted).count() == 0


def exact_distance(a, b):
    points = np.unique(np.concatenate([a, b]))
    share = lambda x: np.searchsorted(np.sort(x), points, "right") / len(x)
    return np.abs(share(a) - share(b)).max()


@pytest.fixture(scope="module")
def months():
    draw = np.random.default_rng(3)
    return {m: {"price": draw.lognormal(0.2 * i, 1, 20_000), "rooms": draw.choice(5, 20_000, p=np.roll([0.5, 0.3, 0.1, 0.06, 0.04], i))}
            for i, m in enumerate(MONTHS)}


def table(spark, months):
    rows = [(m, float(p), int(r)) for m, c in months.items() for p, r in zip(c["price"], c["rooms"])]
    return spark.createDataFrame(rows, "extract_month date, price double, rooms int") \
        .withColumns({"empty": F.lit(None).cast("double"), "name": F.lit("x"), "price": F.when(F.col("rooms") < 4, F.col("price"))})


def test_distances_are_close_and_new_months_add_to_the_store(spark, months):
    store = new_work_dir(spark, "test-drift") + "/summaries"
    pairs = table(spark, months)
    early = sorted(map(tuple, distances(store_summaries(pairs.where("extract_month < '2024-04-01'"), store)).collect()), key=str)
    unread = F.when(F.col("extract_month") < "2024-04-01", F.raise_error("a stored month was read").cast("double")).otherwise(F.col("price"))
    summaries = store_summaries(pairs.withColumn("price", unread), store)
    found = distances(summaries).collect()
    assert len(found) == 9 and set(early) <= set(map(tuple, found))
    for name, a, b, distance, n, m in found:
        if name == "empty":
            assert (distance, n, m) == (None, 0, 0)
            continue
        one, other = (months[x][name][months[x]["rooms"] < 4] if name == "price" else months[x][name] for x in (a, b))
        assert (n, m) == (len(one), len(other)) and abs(distance - exact_distance(one, other)) < 0.02
    spans = merge_summaries(summaries, F.when(F.col("extract_month") == MONTHS[2], "later").otherwise("earlier"))
    merged = {r["column_name"]: r for r in distances(spans, "span").collect()}["rooms"]
    both = np.concatenate([months[m]["rooms"] for m in MONTHS[:2]])
    assert merged["earlier_values"] == 40_000 and abs(merged["distance"] - exact_distance(both, months[MONTHS[2]]["rooms"])) < 0.02
