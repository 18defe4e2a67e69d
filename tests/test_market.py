"""Price histories, matched comparables and valuations by segment on made-up listings."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F
from rentscope.operators.catalog import latest_version
from rentscope.operators.corrections import interval_margin, with_intervals
from rentscope.operators.valuation import baseline_predict, error_by_segment, for_every_price


def day(n):
    return dt.datetime(2024, 1, 1) + dt.timedelta(days=n)


def brute_force(flats, periods, subjects, k=8):
    known = {i: (r.strip(" ") if r else r, n, a) for i, r, n, a in flats}
    out = []
    for s, at in subjects:
        region, rooms, area = known[s]
        near = []
        for i, (r, n, a) in known.items():
            price = [p for o, start, p in sorted(periods) if o == i and start <= at][-1:]
            if i != s and price and None not in (region, rooms, area, r, n, a) and (r, n) == (region, rooms) and abs(area - a) <= 6:
                near.append((abs(area - a), i, price[0]))
        out += [(s, at, rank, i, gap, price) for rank, (gap, i, price) in enumerate(sorted(near)[:k], 1)]
    return sorted(out)


def test_every_price_is_valued_and_segments_add_up(spark):
    pairs = spark.createDataFrame([(1, 50.0, 40.0), (1, 50.0, 60.0), (1, 70.0, 900.0), (2, None, 1.0), (3, 0.0, 1.0), (4, 33_000.0, 32_000.0)],
                                  "a_offer_id long, a_price double, b_price double")
    kept = baseline_predict(pairs.where("b_price != 900"))
    valued = for_every_price(pairs, kept)
    assert sorted(map(tuple, valued.collect()), key=str) == [(1, 50.0, 50.0), (1, 70.0, None), (3, 0.0, 1.0), (4, 33_000.0, 32_000.0)]
    catalog = spark.createDataFrame([(1, " North", 2), (4, "North ", None)], "offer_id long, region string, rooms int")
    both = valued.withColumnRenamed("target_price", "baseline").withColumn("corrected", F.col("a_price") * 1.5)
    got = {r[:2]: r[2:] for r in map(tuple, error_by_segment(both, catalog).collect())}
    error = pytest.approx(100 / 33)
    assert got == {("region", "North"): (3, pytest.approx(50 / 33), 50.0), ("rooms", "2"): (2, 0.0, 50.0), ("rooms", None): (1, error, 50.0),
                   ("price_band", "0"): (2, 0.0, 50.0), ("price_band", "32000"): (1, error, 50.0)}


def test_nulls_lose_among_tied_versions(spark):
    rows = [(1, day(1), 7, None, None, None, 5), (1, day(1), 7, None, None, 3.0, None), (1, day(0), 7, None, None, 1.0, 1)]
    pairs = spark.createDataFrame(rows, "b_offer_id long, b_valid_from timestamp_ntz, a_offer_id long, a_actual_dt timestamp_ntz, "
                                        "extract_month date, b_quality double, b_floor int")
    assert list(map(tuple, latest_version(pairs).collect())) == [rows[1]]


def test_intervals_hold_the_wanted_share(spark):
    validated = spark.createDataFrame([(i, 100.0 + i, 100.0) for i in range(1, 20)] + [(50, 5.0, None), (51, 5.0, 0.0)], "a_offer_id long, a_price double, target_price double")
    assert interval_margin(validated) == pytest.approx(0.18)  # place 18 of 19
    assert interval_margin(validated.where("a_offer_id < 9")) is None
    got = sorted(map(tuple, with_intervals(validated, 0.18).where("a_offer_id >= 18").collect()))
    assert got == [(18, 118.0, 100.0, 0.18, pytest.approx(82), 118.0, True), (19, 119.0, 100.0, 0.18, pytest.approx(82), 118.0, False),
                   (50, 5.0, None, 0.18, None, None, None), (51, 5.0, 0.0, 0.18, None, None, None)]
