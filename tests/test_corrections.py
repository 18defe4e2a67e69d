"""The corrections model: what it learns, how it stops, and that it can be saved and searched."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from rentscope.operators import corrections as M
from rentscope.operators.valuation import mape
from rentscope.plans.pipeline import pipeline_for
from rentscope.session import new_work_dir, written

PARAMS = {"iterations": 6, "depth": 2, "learning_rate": 0.3}


@pytest.fixture(scope="module")
def pairs(spark):
    """Made-up pairs whose price ratio follows the ratio of areas and the kind of house."""
    rows = spark.range(1200).select(
        (F.col("id") % 150).alias("a_offer_id"), F.col("id").alias("b_offer_id"),
        F.lit(None).cast("timestamp_ntz").alias("a_actual_dt"), F.lit(None).cast("timestamp_ntz").alias("b_valid_from"),
        (30 + F.col("id") % 150 % 40).cast("double").alias("a_area_total"),
        (30 + F.col("id") * 7 % 41).cast("double").alias("b_area_total"),
        F.when(F.col("id") % 5 > 0, F.element_at(F.array(F.lit("brick"), F.lit("panel")), (F.col("id") % 2 + 1).cast("int")))
        .alias("b_wall"))
    price = F.col("b_area_total") * F.when(F.col("b_wall") == "brick", 1.5).otherwise(1.0)
    split = F.when(F.col("a_offer_id") % 5 == 0, "validation").otherwise("train")
    return rows.withColumns({"a_price": F.col("a_area_total"), "b_price": price, "split": split}).cache()


@pytest.fixture(scope="module")
def model(pairs):
    return M.fit_corrections(pairs.where("split = 'train'"), pairs.where("split = 'validation'"), PARAMS)


def coefficients(model, pairs):
    return [r[0] for r in model.score(pairs).orderBy("b_offer_id").select("correction_coeff").collect()]


def test_model_beats_the_median_ratio(pairs, model):
    val = M.label_column(model.score(pairs.where("split = 'validation'")))
    middle = val.agg(F.median("label")).first()[0]
    errors = val.agg(F.avg(F.abs(F.col("label") - F.col("correction_coeff"))), F.avg(F.abs(F.col("label") - middle))).first()
    assert errors[0] < 0.7 * errors[1]
    assert errors[0] == pytest.approx(model.curve[model.best_round - 1])
    assert model.importance().agg(F.sum("Importance")).first()[0] == pytest.approx(100)


def test_first_trees_equal_a_shorter_fit(pairs, model):
    short = M.fit_corrections(pairs.where("split = 'train'"), None, {**PARAMS, "iterations": 3})
    model = M.CorrectionModel(**{**vars(model), "best_round": 3})
    assert coefficients(model, pairs) == pytest.approx(coefficients(short, pairs))


def test_saved_model_gives_the_same_coefficients(spark, pairs, model):
    folder = new_work_dir(spark, "test-model") + "/model"
    model.save(folder)
    assert coefficients(M.load_corrections(spark, folder), pairs) == coefficients(model, pairs)


def test_patience_rule():
    assert M.patience_stop([3.0, 2.0, 2.0, 2.5, 2.5, 1.0], patience=3) == (2, 5)
    assert M.patience_stop([3.0, 2.0, 1.0], patience=3) == (3, 3)


def test_growing_fits_end_by_the_patience_rule(monkeypatch, spark):
    losses = [9.0, 8.0, 8.5, *[7.0 - i / 100 for i in range(50)], *[7.5] * 400]
    fitted = []

    class Rounds:
        def __init__(self, n):
            self.n = n

        def fit(self, train):
            fitted.append(self.n)
            return self

        def evaluateEachIteration(self, rows, loss):
            return losses[:self.n]

    monkeypatch.setattr(M, "_regressor", lambda params, rounds, *_: Rounds(rounds))
    inputs, rows = M.PairFeatures([], None, {}), spark.range(1)
    grown = M.fit_vectors(inputs, rows, rows, {"iterations": 400}, "growing")
    whole = M.fit_vectors(inputs, rows, rows, {"iterations": 400}, "patience")
    assert (grown.best_round, grown.last_round) == (whole.best_round, whole.last_round) == (53, 83)
    assert fitted == [60, 120, 400]


def test_tasks_of_a_fit_grow_with_the_pairs_instead_of_in_number(spark, monkeypatch):
    monkeypatch.setattr(M, "TASK_ROWS", 10)
    monkeypatch.setattr(M, "MOST_TASK_ROWS", 50)
    tasks = lambda rows: M.in_large_tasks(spark.range(0, rows, 1, 40)).rdd.getNumPartitions()
    assert [tasks(rows) for rows in (0, 25, 200, 1000)] == [1, 3, spark.sparkContext.defaultParallelism, 20]


def test_rows_do_not_see_their_own_label(spark):
    rows = spark.createDataFrame([(1, "a", 5.0), (2, "b", 1.0), (3, "b", 1.0)], "a_offer_id long, wall string, label double")
    encoding = M.fit_category_encoding(rows, ["wall"])
    own = encoding.transform(rows, out_of_fold=True).where("a_offer_id = 1").first()
    assert own["_enc_wall"] == pytest.approx(encoding.prior)


@pytest.mark.parametrize("sent_bytes", [M.SENT_BYTES, 0])
def test_encoding_joins_each_text_column_once(spark, monkeypatch, sent_bytes):
    monkeypatch.setattr(M, "SENT_BYTES", sent_bytes)
    rows = spark.createDataFrame([(i, "ab"[i % 2], None if i % 3 else "x", float(i)) for i in range(40)],
                                 "a_offer_id long, wall string, region string, label double")
    encoding = M.fit_category_encoding(rows, ["wall", "region"])
    encoded = encoding.transform(rows, out_of_fold=True)
    assert encoded._jdf.queryExecution().optimizedPlan().toString().count("Join LeftOuter") == 2
    folds = {r[0]: r[1] for r in rows.select("a_offer_id", M._fold("a_offer_id", encoding.folds)).collect()}
    found = encoded.collect()
    for column in ["wall", "region"]:
        for r in found:
            others = [o.label for o in found if o[column] == r[column] and folds[o.a_offer_id] != folds[r.a_offer_id]]
            mean = (sum(others) + encoding.prior * encoding.smoothing) / (len(others) + encoding.smoothing)
            assert r[f"_enc_{column}"] == pytest.approx(mean)
        assert encoding.smallest()[column] == pytest.approx(min(r[f"_enc_{column}"] for r in found))


@pytest.fixture(scope="module")
def with_floor(pairs):
    """The pairs with a feature that says nothing."""
    return pairs.withColumn("a_floor", F.lit(1))


@pytest.fixture(scope="module")
def floor_model(with_floor):
    return M.fit_corrections(with_floor.where("split = 'train'"), None, PARAMS)


def test_model_jobs_read_cleaned_pairs_that_are_written_once(spark, small_tables):
    stages = pipeline_for(spark, small_tables)
    assert "Join" not in stages.model_pairs._jdf.queryExecution().optimizedPlan().toString()
    assert stages.model_pairs.columns == stages.corrections_split.columns
    assert stages.model_pairs.exceptAll(stages.corrections_split).isEmpty()
    assert stages.corrections_split.exceptAll(stages.model_pairs).isEmpty()


def test_written_tables_may_be_empty(spark):
    none = spark.createDataFrame([], "id long, split string")
    assert written(none, "empty", by="split").collect() == []
