"""The corrections model: boosted trees that predict the subject-to-comparable price ratio.

A comparable's price times the predicted ratio is its *corrected* price; a
subject is then valued from the comparables that need the smallest
correction.  Training uses MLlib's gradient-boosted trees with absolute
loss.  Text features are target-encoded (smoothed label means per value,
computed out of fold by subject for the training rows so a row never sees
its own label), and missing numbers are set below the training minimum,
since MLlib trees take no missing values.
"""

from __future__ import annotations

import json
import math
from collections.abc import Sequence
from dataclasses import dataclass, field
from functools import cached_property

import numpy as np

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GBTRegressionModel, GBTRegressor
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rentscope.functions.columns import safe_ratio
from rentscope.session import checkpoint_root
from rentscope.operators.splits import place_in_order
from rentscope.operators.valuation import TIE_BREAK, sweep_top_k

ID_COLUMNS = ("a_offer_id", "b_offer_id")
PRICE_COLUMNS = ("a_price", "b_price")
DATE_COLUMNS = ("a_actual_dt", "b_valid_from", "b_valid_to")
NON_FEATURES = set(ID_COLUMNS) | set(PRICE_COLUMNS) | set(DATE_COLUMNS) | {
    "split", "label", "price_coeff", "price_diff", "extract_month"}

# Defaults of the ratio model: absolute loss, seed 42, up to 100 rounds,
# stopping after 30 rounds without a better validation loss.
DEFAULT_PARAMS = {"iterations": 100, "learning_rate": 0.1, "depth": 6, "subsample": 1.0,
                  "colsample_bylevel": 1.0, "min_data_in_leaf": 1}
SEED = 42
PATIENCE = 30

# Training pairs per task, at least and at most.  Every tree level is a job of its own, in which each task writes statistics
# of all features and nodes: tasks beyond the number of cores cost more time and disk than they save.
TASK_ROWS, MOST_TASK_ROWS = 100_000, 500_000


def label_column(df: DataFrame) -> DataFrame:
    """Add ``label = a_price / b_price`` (null when undefined)."""
    return df.withColumn("label", safe_ratio("a_price", "b_price"))


def feature_columns(df: DataFrame, subset: list[str] | None = None) -> list[str]:
    """Every column except ids, prices, dates and price-derived columns, in column order."""
    cols = [c for c in df.columns if c not in NON_FEATURES]
    if subset is not None:
        keep = set(subset)
        cols = [c for c in cols if c in keep]
    return cols


def training_frame(split_pairs: DataFrame, subset: list[str] | None = None) -> DataFrame:
    """Training rows with a defined label: ids, label and the features."""
    rows = label_column(split_pairs).where(F.col("label").isNotNull())
    return rows.select(*ID_COLUMNS, "label", *feature_columns(split_pairs, subset))


# ------------------------------------------------------------------ encoding

NULL_CATEGORY = "\u0000"

# Statistics of a text column up to this size are sent to every task, so that the pairs stay where they are.  A value
# takes about so many bytes beside its text, and as many again for each fold.
SENT_BYTES, STATISTIC_BYTES = 64 << 20, 48


@dataclass
class CategoryEncoding:
    """Smoothed target means per text value; unseen values get the prior."""

    columns: list[str]
    stats: DataFrame            # (column, value, fold, s, n)
    prior: float
    smoothing: float
    folds: int

    def _value(self, c: str):
        return F.coalesce(F.col(c).cast("string"), F.lit(NULL_CATEGORY))

    @cached_property
    def _small(self) -> set[str]:
        """The text columns whose statistics every task can hold."""
        values = self.stats.groupBy("column", "value").agg(F.count("*").alias("folds"))
        size = F.sum(F.octet_length("value") + (F.col("folds") + 1) * STATISTIC_BYTES)
        return {r["column"] for r in values.groupBy("column").agg(size.alias("size")).collect() if r["size"] <= SENT_BYTES}

    def _mean(self, s: Column, n: Column) -> Column:
        return (s + F.lit(self.prior * self.smoothing)) / (n.cast("double") + F.lit(self.smoothing))

    def transform(self, df: DataFrame, out_of_fold: bool = False, fold_key: str = "a_offer_id") -> DataFrame:
        """Add ``_enc_<column>`` for each text column; training rows use out-of-fold means."""
        out = df
        for c in self.columns:
            known = self.stats.where(F.col("column") == c).groupBy(F.col("value").alias("_value")).agg(
                F.sum("s").alias("_s"), F.sum("n").alias("_n"),
                F.map_from_entries(F.collect_list(F.struct("fold", F.struct("s", "n")))).alias("_folds"))
            known = known.hint("broadcast") if c in self._small else known
            out = out.join(known, self._value(c) == F.col("_value"), "left")
            s, n = F.coalesce("_s", F.lit(0.0)), F.coalesce("_n", F.lit(0))
            if out_of_fold:
                own = F.element_at("_folds", _fold(fold_key, self.folds))
                s, n = s - F.coalesce(own["s"], F.lit(0.0)), n - F.coalesce(own["n"], F.lit(0))
            out = out.withColumn(f"_enc_{c}", self._mean(s, n)).drop("_value", "_s", "_n", "_folds")
        return out

    def smallest(self) -> dict[str, float]:
        """Each text column's smallest out-of-fold mean among the training rows."""
        others = Window.partitionBy("column", "value")
        mean = self._mean(F.sum("s").over(others) - F.col("s"), F.sum("n").over(others) - F.col("n"))
        return {r["column"]: r["mean"] for r in self.stats.select("column", mean.alias("mean"))
                .groupBy("column").agg(F.min("mean").alias("mean")).collect()}


def _fold(key: str, folds: int):
    return F.pmod(F.xxhash64(F.col(key), F.lit(SEED)), F.lit(folds)).cast("int")


def fit_category_encoding(train: DataFrame, columns: list[str], label: str = "label", folds: int = 5,
                          smoothing: float = 20.0, fold_key: str = "a_offer_id") -> CategoryEncoding:
    prior = train.agg(F.avg(label)).collect()[0][0]
    prior = float(prior) if prior is not None else 1.0
    if columns:
        stacked = train.select(_fold(fold_key, folds).alias("fold"), F.col(label).alias("y"), F.inline(F.array(*[
            F.struct(F.lit(c).alias("column"), F.coalesce(F.col(c).cast("string"), F.lit(NULL_CATEGORY)).alias("value"))
            for c in columns])))
        stats = stacked.groupBy("column", "value", "fold").agg(F.sum("y").alias("s"), F.count(F.lit(1)).alias("n"))
    else:
        stats = train.sparkSession.createDataFrame(
            [], "column string, value string, fold int, s double, n bigint")
    checkpoint_root(train.sparkSession)
    return CategoryEncoding(columns, stats.checkpoint(), prior, smoothing, folds)


# ------------------------------------------------------------------ model


def numeric_features(features: list[str], text: list[str], fill: dict[str, float]) -> dict:
    """``{_x<i>: double}`` for each feature, text features taken from their encodings, nulls filled."""
    out = {}
    for i, c in enumerate(features):
        src = F.col(f"_enc_{c}") if c in text else F.col(c).cast("double")
        out[f"_x{i}"] = F.coalesce(src, F.lit(fill[c])) if fill else src
    return out


@dataclass
class PairFeatures:
    """How pairs become feature vectors, as learned from the training pairs."""

    features: list[str]
    encoding: CategoryEncoding
    fill_values: dict[str, float]

    def prepare(self, df: DataFrame, out_of_fold: bool = False) -> DataFrame:
        """``df`` plus the assembled ``features`` vector; the input columns are untouched."""
        encoded = self.encoding.transform(df, out_of_fold=out_of_fold)
        with_x = encoded.withColumns(numeric_features(self.features, self.encoding.columns, self.fill_values))
        assembler = VectorAssembler(inputCols=[f"_x{i}" for i in range(len(self.features))], outputCol="features")
        return assembler.transform(with_x).select(*df.columns, "features")


def fit_features(train: DataFrame, subset: list[str] | None = None) -> PairFeatures:
    """Encodings and fill values from the training pairs with defined labels."""
    rows = label_column(train).where(F.col("label").isNotNull())
    features = feature_columns(train, subset)
    types = dict(train.dtypes)
    text = [c for c in features if types[c] == "string"]
    encoding = fit_category_encoding(rows, text)
    numbers = [c for c in features if c not in text]
    found = rows.agg(F.count("*"), *[F.min(F.col(c).cast("double")) for c in numbers]).first()
    mins = encoding.smallest() | dict(zip(numbers, found[1:]))
    fill = {c: (float(mins[c]) - 1.0 if mins.get(c) is not None else -1.0) for c in features}
    return PairFeatures(features, encoding, fill)


def labelled_vectors(inputs: PairFeatures, pairs: DataFrame, out_of_fold: bool = False) -> DataFrame:
    """``(features, label)`` of the pairs with a defined label, cached in partitions of even size."""
    rows = label_column(pairs).where(F.col("label").isNotNull())
    return inputs.prepare(rows, out_of_fold).select("features", "label").hint("rebalance").cache()


def in_large_tasks(vectors: DataFrame) -> DataFrame:
    """Cached vectors in one partition per core, in fewer if they are few, and in more only where tasks would grow too large."""
    rows, cores = vectors.count(), vectors.sparkSession.sparkContext.defaultParallelism
    return vectors.coalesce(max(1, min(-(-rows // TASK_ROWS), max(cores, -(-rows // MOST_TASK_ROWS)))))


def first_trees(model: GBTRegressionModel, n: int) -> GBTRegressionModel:
    """The model of the first ``n`` trees: boosting builds each tree from those before it, so this is the shorter fit."""
    if n >= model.getNumTrees:
        return model
    gateway = SparkSession.active().sparkContext._gateway
    regression, whole = gateway.jvm.org.apache.spark.ml.regression, model._java_obj
    trees, weights = gateway.new_array(regression.DecisionTreeRegressionModel, n), gateway.new_array(gateway.jvm.double, n)
    all_trees, all_weights = whole.trees(), whole.treeWeights()
    for i in range(n):
        trees[i], weights[i] = all_trees[i], all_weights[i]
    return GBTRegressionModel(regression.GBTRegressionModel(whole.uid(), trees, weights))


@dataclass
class CorrectionModel(PairFeatures):
    """A fitted ratio model with everything needed to score new pairs the same way."""

    model: GBTRegressionModel
    params: dict
    curve: list[float] = field(default_factory=list)   # validation MAE per round of the full fit
    best_round: int | None = None
    last_round: int | None = None

    @property
    def rounds(self) -> int:
        """Trees in use: the best round under early stopping, else every tree."""
        return self.best_round or self.model.getNumTrees

    def score(self, pairs: DataFrame) -> DataFrame:
        """Add ``correction_coeff`` (the predicted ratio) and ``price_corrected``; the input is unchanged."""
        return self.score_prepared(self.prepare(pairs)).select(*pairs.columns, "correction_coeff", "price_corrected")

    def score_prepared(self, prepared: DataFrame) -> DataFrame:
        """As :meth:`score`, for pairs that :meth:`prepare` gave their vectors."""
        scored = first_trees(self.model, self.rounds).transform(prepared)
        return (scored.withColumnRenamed("prediction", "correction_coeff")
                .withColumn("price_corrected", F.col("correction_coeff") * F.col("b_price")))

    def save(self, folder: str) -> None:
        """Write trees, encodings and settings under ``folder``, for :func:`load_corrections`."""
        enc = self.encoding
        about = {"features": self.features, "fill_values": self.fill_values, "params": self.params, "curve": self.curve,
                 "best_round": self.best_round, "last_round": self.last_round,
                 "encoding": {"columns": enc.columns, "prior": enc.prior, "smoothing": enc.smoothing, "folds": enc.folds}}
        self.model.write().save(f"{folder}/trees")
        enc.stats.write.parquet(f"{folder}/encoding")
        enc.stats.sparkSession.createDataFrame([(json.dumps(about),)], "about string").write.text(f"{folder}/about")

    def importance(self) -> DataFrame:
        """``(Feature, Importance)``: impurity-based share of each feature, in percent, descending."""
        spark = self.encoding.stats.sparkSession
        vec = np.zeros(len(self.features))
        for tree in self.model.trees[: self.rounds]:
            imp = tree.featureImportances.toArray()
            if imp.sum() > 0:
                vec += imp / imp.sum()
        total = float(vec.sum())
        rows = [(f, float(vec[i]) * 100.0 / total if total > 0 else 100.0 / len(self.features))
                for i, f in enumerate(self.features)]
        return spark.createDataFrame(rows, "Feature string, Importance double").orderBy(F.col("Importance").desc())


def _regressor(params: dict, rounds: int, validation_col: str | None = None) -> GBTRegressor:
    p = {**DEFAULT_PARAMS, **(params or {})}
    colsample = float(p["colsample_bylevel"])
    strategy = "all" if colsample >= 1.0 else str(colsample)
    reg = GBTRegressor(featuresCol="features", labelCol="label", lossType="absolute", maxIter=int(rounds),
                       stepSize=float(p["learning_rate"]), maxDepth=int(p["depth"]),
                       subsamplingRate=float(p["subsample"]), featureSubsetStrategy=strategy,
                       minInstancesPerNode=int(p["min_data_in_leaf"]), seed=SEED, maxBins=32,
                       checkpointInterval=10, validationTol=0.0)
    if validation_col:
        reg = reg.setValidationIndicatorCol(validation_col)
    return reg


def patience_stop(curve: list[float], patience: int = PATIENCE) -> tuple[int, int]:
    """(best round, last round evaluated) under the patience rule, rounds counted from 1."""
    best, best_err = 1, float("inf")
    last = len(curve)
    for i, err in enumerate(curve, start=1):
        if err < best_err:
            best, best_err = i, err
        if i - best >= patience:
            last = i
            break
    return best, last


def load_corrections(spark: SparkSession, folder: str) -> CorrectionModel:
    """The model that :meth:`CorrectionModel.save` wrote under ``folder``."""
    about = json.loads(spark.read.text(f"{folder}/about").first()[0])
    encoding = CategoryEncoding(stats=spark.read.parquet(f"{folder}/encoding"), **about.pop("encoding"))
    return CorrectionModel(encoding=encoding, model=GBTRegressionModel.load(f"{folder}/trees"), **about)


def fit_corrections(train: DataFrame, validation: DataFrame | None = None, params: dict | None = None,
                    subset: list[str] | None = None, early_stopping: str = "patience") -> CorrectionModel:
    """Fit the ratio model on ``train`` (pairs with defined labels are used); see :func:`fit_vectors`."""
    inputs = fit_features(train, subset)
    train_vec = labelled_vectors(inputs, train, out_of_fold=True)
    val_vec = labelled_vectors(inputs, validation) if validation is not None else None
    try:
        return fit_vectors(inputs, train_vec, val_vec, params, early_stopping)
    finally:
        train_vec.unpersist()
        if val_vec is not None:
            val_vec.unpersist()


def fit_vectors(inputs: PairFeatures, train: DataFrame, validation: DataFrame | None = None, params: dict | None = None,
                early_stopping: str = "patience") -> CorrectionModel:
    """Fit the ratio model on labelled vectors.

    ``early_stopping``: ``patience`` fits all rounds, applies the 30-round
    rule to the validation curve and keeps the trees up to the best round;
    ``growing`` does the same on fits of doubling length, up to the first in
    which the rule ends the fit (cheaper where that is early);
    ``builtin`` uses MLlib's validation indicator (ends the fit at the first
    round that makes the validation loss worse; cheaper); ``none`` keeps every
    round.
    """
    checkpoint_root(train.sparkSession)
    p = {**DEFAULT_PARAMS, **(params or {})}
    rounds = int(p["iterations"])
    train, validation = in_large_tasks(train), in_large_tasks(validation) if validation is not None else None
    curve: list[float] = []
    best = last = None
    if early_stopping == "builtin" and validation is not None:
        both = train.withColumn("_val", F.lit(False)).unionByName(validation.withColumn("_val", F.lit(True)))
        model = _regressor(p, rounds, "_val").fit(both)
        best = last = model.getNumTrees
    else:
        growing = early_stopping == "growing" and validation is not None
        length = min(rounds, 2 * PATIENCE) if growing else rounds
        while True:
            model = _regressor(p, length).fit(train)
            if validation is not None:
                curve = list(model.evaluateEachIteration(validation, "absolute"))
                if early_stopping in ("patience", "growing") and curve:
                    best, last = patience_stop(curve)
            if length == rounds or (best is not None and last - best >= PATIENCE):
                break
            length = min(rounds, 2 * length)
    return CorrectionModel(inputs.features, inputs.encoding, inputs.fill_values, model, p, curve, best, last)


def early_stopping_curve(model: CorrectionModel) -> DataFrame:
    """``(round, validation_mae, best)`` up to the last round the patience rule evaluates."""
    spark = model.encoding.stats.sparkSession
    last = model.last_round or len(model.curve)
    rows = [(i, float(model.curve[i - 1]), i == model.best_round) for i in range(1, last + 1)]
    return spark.createDataFrame(rows, "round int, validation_mae double, best boolean")


def least_corrected(scored: DataFrame, k: int, coeff: str = "correction_coeff", by: Sequence[str] = ()) -> DataFrame:
    """Each subject's ``k`` comparables whose coefficient is nearest 1, numbered from 1 in ``_rank``.

    Null coefficients come last; ties go by the usual tie-break.  ``by`` ranks each of several valuations on its own.
    """
    order = [F.abs(F.col(coeff) - 1).asc_nulls_last()] + [F.col(c).asc_nulls_last() for c in TIE_BREAK]
    w = Window.partitionBy(*by, "a_offer_id").orderBy(*order)
    return scored.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") <= k)


def least_corrected_value(scored: DataFrame, k: int | None = 8, coeff: str = "correction_coeff",
                          price: str = "price_corrected", by: Sequence[str] = ()) -> DataFrame:
    """Value each subject from its :func:`least_corrected` comparables, or from all without ``k``.

    Groups are (subject, subject price) with null prices left out;
    ``target_price`` is the mean corrected price and
    ``mean_correction_coeff`` the mean coefficient.
    """
    rows = scored if k is None else least_corrected(scored, k, coeff, by)
    grouped = rows.where(F.col("a_offer_id").isNotNull() & F.col("a_price").isNotNull()) \
        .groupBy(*by, "a_offer_id", "a_price")
    return grouped.agg(F.avg(price).alias("target_price"), F.avg(coeff).alias("mean_correction_coeff"))


def interval_margin(validated: DataFrame, coverage: float = 0.9) -> float | None:
    """The relative error that ``coverage`` of new predictions should stay within, from those of ``validated``.

    It is the validation error at place ``coverage * (n + 1)``, rounded up; None if there are too few.
    """
    errors = prediction_errors(validated).where("error is not null").select("error")
    placed = place_in_order(errors.orderBy("error"))
    place = math.ceil(round(coverage * (placed.count() + 1), 9))
    found = placed.where(F.col("position") == place - 1).first()
    return found["error"] if found else None


def prediction_errors(predictions: DataFrame) -> DataFrame:
    """Add ``error``, the distance of price and prediction relative to the prediction; null without a positive one."""
    target = F.col("target_price")
    return predictions.withColumn("error", F.when(target > 0, F.abs(F.col("a_price") - target) / target))


def with_intervals(predictions: DataFrame, margin: float | None) -> DataFrame:
    """Add ``margin`` and the range ``low`` to ``high`` around each prediction, and whether it ``covered`` the price."""
    known = F.col("error").isNotNull() & F.col("margin").isNotNull()
    low, high = F.col("target_price") * (1 - F.col("margin")), F.col("target_price") * (1 + F.col("margin"))
    return prediction_errors(predictions).withColumn("margin", F.lit(margin).cast("double")) \
        .withColumns({"low": F.when(known, low), "high": F.when(known, high)}) \
        .withColumn("covered", (F.col("low") <= F.col("a_price")) & (F.col("a_price") <= F.col("high"))).drop("error")


def sweep_corrected_k(scored: DataFrame, ks, coeff: str = "correction_coeff",
                      price: str = "price_corrected") -> DataFrame:
    """``(k, mape)`` of the corrected valuation for each k, ranking once up to the largest k."""
    ranked_input = scored.withColumn("_gap", F.abs(F.col(coeff) - 1))
    curve = sweep_top_k(ranked_input, ks=ks, aggs=("mean",), sort_by=("_gap",), value=price)
    return curve.select(F.col("k"), F.col("mape"))
