"""Hand cases for the operators: small tables built here, with expected values worked out by hand."""

import datetime as dt
import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from rentscope.operators import cleaning as K
from rentscope.operators import corrections as M
from rentscope.operators import profiling as P
from rentscope.operators import splits as S
from rentscope.operators import valuation as V
from rentscope.operators.imputation import fit_policy
from rentscope.sources.config import ColumnPolicy, Flag, FillRule

T0 = dt.datetime(2024, 3, 1, 12, 0, 0)

# (a_offer_id, a_price, a_area_total, b_offer_id, b_price, b_area_total, coefficient)
HAND_PAIRS = [
    (1, 100.0, 50.0, 11, 90.0, 48.0, 1.10),
    (1, 100.0, 50.0, 12, 120.0, 55.0, 0.95),
    (1, 100.0, 50.0, 13, 150.0, 70.0, 0.70),
    (2, 200.0, 80.0, 11, 90.0, 48.0, 2.00),
    (2, 200.0, 80.0, 14, 220.0, 84.0, 0.90),
    (3, 50.0, 30.0, 12, 120.0, 55.0, 0.50),
]


@pytest.fixture
def hand(spark):
    df = spark.createDataFrame(
        HAND_PAIRS, "a_offer_id long, a_price double, a_area_total double, b_offer_id long, b_price double, "
                    "b_area_total double, correction_coeff double")
    return (df.withColumn("area_total_diff", F.abs(F.col("a_area_total") - F.col("b_area_total")))
            .withColumn("b_valid_from", F.lit(T0).cast("timestamp_ntz"))
            .withColumn("a_actual_dt", F.lit(T0).cast("timestamp_ntz")))


def _preds(df):
    return {r["a_offer_id"]: r["target_price"] for r in df.collect()}


def _mape(df):
    return V.mape(df).collect()[0]["mape"]


def test_valuation_hand_cases(hand):
    assert _preds(V.baseline_predict(hand)) == {1: 120.0, 2: 155.0, 3: 120.0}
    assert _mape(V.baseline_predict(hand)) == pytest.approx(60.8333, abs=1e-4)
    k1 = V.baseline_predict(hand, k=1, sort_by=["area_total_diff"])
    assert _preds(k1) == {1: 90.0, 2: 220.0, 3: 120.0}
    assert _mape(k1) == pytest.approx(53.3333, abs=1e-4)
    k2 = V.baseline_predict(hand, k=2, sort_by=["area_total_diff"])
    assert _preds(k2) == {1: 105.0, 2: 155.0, 3: 120.0}
    assert _mape(k2) == pytest.approx(55.8333, abs=1e-4)
    tol = V.baseline_predict(hand, k=2, max_area_gap=5.0)
    assert _preds(tol) == {1: 105.0, 2: 220.0}
    assert _mape(tol) == pytest.approx(7.5)
    assert V.baseline_predict(hand, max_area_gap=0.0).count() == 0


def test_corrected_hand_case(hand):
    scored = hand.withColumn("price_corrected", F.col("correction_coeff") * F.col("b_price"))
    preds = M.least_corrected_value(scored, 2)
    got = {r["a_offer_id"]: (r["target_price"], r["mean_correction_coeff"]) for r in preds.collect()}
    assert got[1] == (pytest.approx(106.5), pytest.approx(1.025))
    assert got[2] == (pytest.approx(189.0), pytest.approx(1.45))
    assert got[3] == (pytest.approx(60.0), pytest.approx(0.5))
    assert _mape(preds) == pytest.approx(10.6667, abs=1e-4)


def test_tolerance_sweep_coverage(hand):
    curve = {r["tolerance"]: r for r in V.sweep_area_tolerance(hand, tolerances=[0, 5, 30]).collect()}
    assert curve[0.0]["mape"] is None and curve[0.0]["coverage_pct"] == 0.0
    assert curve[5.0]["mape"] == pytest.approx(7.5)
    assert curve[5.0]["coverage_pct"] == pytest.approx(200 / 3)
    assert curve[30.0]["coverage_pct"] == pytest.approx(100.0)


def test_sweep_points_equal_single_predictions(hand):
    curve = {(r["agg"], r["k"]): r["mape"] for r in V.sweep_top_k(hand, ks=[1, 2, 3]).collect()}
    for k in (1, 2, 3):
        for agg in ("mean", "median"):
            single = _mape(V.baseline_predict(hand, agg, k=k, sort_by=["area_total_diff"]))
            assert curve[(agg, k)] == pytest.approx(single)


def test_sweep_tolerance_points_equal_single_predictions(spark, hand):
    curve = {r["tolerance"]: r["mape"] for r in V.sweep_area_tolerance(hand, tolerances=[2, 5, 7, 22]).collect()}
    for t in (2, 5, 7, 22):
        assert curve[float(t)] == pytest.approx(_mape(V.baseline_predict(hand, max_area_gap=float(t))))


def _policy(*rules):
    return ColumnPolicy("test", tuple(FillRule(position=i, **r) for i, r in enumerate(rules, 1)))


def test_mean_median_mode_fills(spark):
    cat = spark.createDataFrame([(i, v) for i, v in enumerate([1.0, 1.0, 3.0, 3.0, 12.0, None])],
                                "offer_id long, quality double")
    for rule, want in (("mean", 4.0), ("median", 3.0), ("mode", 1.0)):
        fitted, filled = fit_policy(cat, _policy({"attribute": "quality", "rule": rule}))
        assert fitted.scalars["quality"] == pytest.approx(want)
        assert filled.where("offer_id = 5").collect()[0]["quality"] == pytest.approx(want)


def test_ratio_fill_is_mean_of_ratios(spark):
    cat = spark.createDataFrame([(1, 20.0, 40.0), (2, 60.0, 80.0), (3, None, 100.0), (4, None, None)],
                                "offer_id long, living_area double, area_total double")
    _, filled = fit_policy(cat, _policy({"attribute": "living_area", "rule": "ratio", "base_column": "area_total"}))
    got = {r["offer_id"]: r["living_area"] for r in filled.collect()}
    assert got[3] == pytest.approx(62.5)
    assert got[4] is None


def test_rules_see_earlier_fills(spark):
    cat = spark.createDataFrame([(1, 1.0, 0.2), (2, 1.0, 0.4), (3, 2.0, 0.9), (4, None, None)],
                                "offer_id long, wall_material_fillna_sim_low double, is_apartment_mean double")
    policy = _policy({"attribute": "wall_material_fillna_sim_low", "rule": "mode"},
                     {"attribute": "is_apartment_mean", "rule": "group_mean",
                      "group_column": "wall_material_fillna_sim_low"})
    _, filled = fit_policy(cat, policy)
    row = filled.where("offer_id = 4").collect()[0]
    assert row["wall_material_fillna_sim_low"] == 1.0
    assert row["is_apartment_mean"] == pytest.approx(0.3)


def test_keyword_flags(spark):
    flags = [Flag("washing_machine", 1, "amenities", ("Стиральная машина", "Стиральнаямашина")),
             Flag("park", 2, "infrastructure", ("Парк",))]
    # Made-up list texts for the test.
    df = spark.createDataFrame([("['Стиральнаямашина']", "['Парковка']"), (None, None),
                                ("['стиральная машина']", "[]")], "a_amenities string, a_infrastructure string")
    got = df.withColumns(K.flag_columns(flags, "a_")).collect()
    assert (got[0]["a_washing_machine"], got[0]["a_park"]) == (1, 1)
    assert (got[1]["a_washing_machine"], got[1]["a_park"]) == (0, 0)
    assert got[2]["a_washing_machine"] == 0


def test_caps_drop_nulls(spark):
    df = spark.createDataFrame([(10, 10), (11, 1), (None, 1)], "a_rooms int, b_rooms int")
    assert [r["a_rooms"] for r in K.filter_caps(df, max_rooms=10).collect()] == [10]


@pytest.mark.parametrize("n,sizes", [(19, (15, 1, 3)), (9, (7, 0, 2))])
def test_chronological_split_sizes(spark, n, sizes):
    subjects = spark.createDataFrame([(i, T0 + dt.timedelta(days=n - i)) for i in range(n)],
                                     "a_offer_id long, first_dt timestamp_ntz")
    assigned = S.assign_chronological(subjects)
    counts = {r["split"]: r["count"] for r in assigned.groupBy("split").count().collect()}
    assert tuple(counts.get(s, 0) for s in S.SPLITS) == sizes
    # Later subjects never land in an earlier split.
    order = {"train": 0, "validation": 1, "test": 2}
    rows = sorted(assigned.collect(), key=lambda r: r["first_dt"])
    assert [order[r["split"]] for r in rows] == sorted(order[r["split"]] for r in rows)


def test_split_does_not_depend_on_partitioning(spark):
    subjects = spark.createDataFrame([(i, T0 + dt.timedelta(hours=(i * 7) % 50)) for i in range(200)],
                                     "a_offer_id long, first_dt timestamp_ntz")
    a = {r[0]: r[2] for r in S.assign_chronological(subjects.repartition(1)).collect()}
    b = {r[0]: r[2] for r in S.assign_chronological(subjects.repartition(7)).collect()}
    assert a == b


def test_iqr_fences_hand_case(spark):
    values = spark.createDataFrame([("m", float(v)) for v in (10, 20, 30, 40, 50, 200)], "measure string, value double")
    row = P.iqr_fences(values).collect()[0]
    assert (row["q1"], row["q3"], row["lower_fence"], row["upper_fence"], row["outliers"]) == (22.5, 47.5, -15.0, 85.0, 1)


def test_equal_width_bin_edges(spark):
    from rentscope.functions.columns import equal_width_bin
    df = spark.createDataFrame([(0.0,), (10.0,), (299.99,), (300.0,), (300.5,), (-1.0,), (None,)], "v double")
    got = [r[0] for r in df.select(equal_width_bin("v", 0.0, 10.0, 30, 300.0)).collect()]
    assert got == [1, 2, 30, 30, None, None, None]


def test_correlation_nulls_and_constants(spark):
    df = spark.createDataFrame([(1.0, 2.0, 5.0), (2.0, 2.0, None), (3.0, 2.0, 7.0), (4.0, None, 1.0)],
                               "a double, b double, c double")
    r = {(row["x"], row["y"]): row["r"] for row in P.correlation_matrix(df, ["a", "b", "c"]).collect()}
    assert r[("a", "b")] is None            # b is constant where both are present
    assert r[("a", "a")] == pytest.approx(1.0)
    assert r[("a", "c")] == r[("c", "a")]
    assert -1.0 <= r[("a", "c")] <= 1.0


def test_distinct_counts_exact(spark):
    df = spark.createDataFrame([(1, 2), (1, 2), (1, 3), (2, 3), (4, 1)], "a_offer_id long, b_offer_id long")
    row = P.distinct_counts(df).collect()[0]
    assert (row["rows"], row["pairs"], row["subjects"], row["comparables"], row["flats"]) == (5, 4, 3, 3, 4)
    approx = P.distinct_counts(df, approximate=True).collect()[0]
    assert approx["rows"] == 5 and approx["flats"] == 4


def test_density_integrates_to_one(spark):
    df = spark.createDataFrame([(float(v),) for v in (1, 2, 2, 3, 5, 8, 13)], "x double")
    pts = P.density_curve(df, "x", 200, low=-30.0, high=50.0).orderBy("point").collect()
    step = pts[1]["x"] - pts[0]["x"]
    area = sum(p["density"] for p in pts) * step
    assert area == pytest.approx(1.0, abs=1e-3) and math.isfinite(area)


def test_correlations_equal_those_of_pandas(spark):
    draw = np.random.default_rng(6)
    values = draw.normal(1e6, 3, (2000, 5)) @ draw.normal(size=(5, 5))
    values[draw.random(values.shape) < 0.2] = np.nan
    table = pd.DataFrame(values, columns=list("abcde"))
    df = spark.createDataFrame(table).select(*[F.nanvl(c, F.lit(None)).alias(c) for c in table]).repartition(4)
    got = {(r["x"], r["y"]): r["r"] for r in P.correlation_matrix(df, list(table)).collect()}
    assert got == {(x, y): pytest.approx(table[x].corr(table[y])) for x in table for y in table}
