"""Corrections jobs: train the price-ratio model, score comparables, value flats, tune.

The fitted model of a session and input folder is kept (and saved under the
shared folder, ready to be loaded again), so the jobs that explain, score or
value with it reuse one fit.
"""

from __future__ import annotations

import json
from concurrent.futures import ThreadPoolExecutor
from hashlib import sha256

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentscope.operators import corrections as M
from rentscope.operators import explanations as E
from rentscope.operators import valuation as V
from rentscope.operators.appraiser import fit_appraiser, load_appraiser
from rentscope.operators.backtest import rolling_backtest as backtest
from rentscope.operators.cleaning import filter_caps
from rentscope.operators.market import match_comparables, pairs_from_catalog, price_history
from rentscope.operators.splits import random_holdout as holdout
from rentscope.operators.tuning import draw_trials, tune
from rentscope.plans.baseline_jobs import baseline_valuation
from rentscope.plans.output import publish
from rentscope.plans.pipeline import CORRECTIONS, pipeline_for
from rentscope.session import checkpoint_root, new_work_dir

VALUATION_VIEW = "a_offer_id bigint, a_price double, target_price double, mean_correction_coeff double"

_MODELS: dict[tuple, M.CorrectionModel] = {}

# The reduced model input: ids, prices and 20 attributes per role.
REDUCED_ATTRIBUTES = ["n_photos", "source", "house_guid", "floor", "rooms", "quality", "balconies", "loggias",
                      "area_total", "living_area", "kitchen_area", "built_year_fillna_sim_low", "elevators_count",
                      "floors_fillna_own", "wall_material_fillna_sim_low", "ceiling_height_fillna_own",
                      "flat_class_mean", "is_apartment_mean", "deposit", "haggle"]
REDUCED_FEATURES = [p + a for a in REDUCED_ATTRIBUTES for p in ("a_", "b_")]


def _splits(spark: SparkSession, root: str) -> DataFrame:
    return pipeline_for(spark, root).corrections_split


def _model_pairs(spark: SparkSession, root: str) -> DataFrame:
    return pipeline_for(spark, root).model_pairs


def _part(df: DataFrame, name: str) -> DataFrame:
    return df.where(F.col("split") == name)


def fitted_model(spark: SparkSession, root: str, params: dict | None = None, subset: list[str] | None = None,
                 train_caps: dict | None = None) -> M.CorrectionModel:
    """The ratio model fitted on 'train' and stopped early on 'validation' (kept per session)."""
    key = (id(spark), root, json.dumps(params or {}, sort_keys=True), tuple(subset or ()),
           json.dumps(train_caps or {}, sort_keys=True))
    if key not in _MODELS:
        splits = _model_pairs(spark, root)
        train = _part(splits, "train")
        if train_caps:
            train = filter_caps(train, **train_caps)
        model = M.fit_corrections(train, _part(splits, "validation"), params, subset)
        model.save(new_work_dir(spark, "correction_model"))
        _MODELS[key] = model
    return _MODELS[key]


def corrections_split(spark: SparkSession, root: str) -> DataFrame:
    """Corrections-cleaned pairs with the chronological split of their subject."""
    return publish(_splits(spark, root), "a_offer_id bigint, b_offer_id bigint, a_actual_dt timestamp_ntz, "
                                         "b_valid_from timestamp_ntz, b_valid_to timestamp_ntz, a_price double, "
                                         "b_price double, split string")


def training_frame(spark: SparkSession, root: str) -> DataFrame:
    """Training rows of the ratio model: label and every feature column."""
    frame = M.training_frame(_part(_splits(spark, root), "train"))
    return publish(frame, "a_offer_id bigint, b_offer_id bigint, label double, a_area_total double, "
                          "b_area_total double, a_quality double, b_quality double, a_rooms int, b_rooms int, "
                          "a_floor int, b_floor int, a_washing_machine int, b_washing_machine int, a_park int, "
                          "b_park int")


def reduced_model_input(spark: SparkSession, root: str) -> DataFrame:
    """The corrections splits projected onto the 44-column reduced model input."""
    cols = REDUCED_FEATURES + ["a_price", "b_price", "a_offer_id", "b_offer_id", "split"]
    return _splits(spark, root).select(*cols)


def encode_categories(spark: SparkSession, root: str) -> DataFrame:
    """Text features as model inputs: smoothed training means per value, as applied at scoring.

    One row per (feature, value) seen in training, with its row count and
    encoding; unseen values at scoring get ``prior``.
    """
    enc = fitted_model(spark, root).encoding
    full = enc.stats.groupBy("column", "value").agg(F.sum("s").alias("s"), F.sum("n").alias("n"))
    return full.select(F.col("column").alias("feature"),
                       F.when(F.col("value") != M.NULL_CATEGORY, F.col("value")).alias("value"),
                       F.col("n").alias("rows"),
                       ((F.col("s") + F.lit(enc.prior * enc.smoothing)) / (F.col("n") + F.lit(enc.smoothing)))
                       .alias("encoding"),
                       F.lit(enc.prior).alias("prior"))


def fit_corrections(spark: SparkSession, root: str) -> DataFrame:
    """The fitted ratio model summarised per tree: round, weight, depth, node count and whether
    early stopping keeps the tree."""
    model = fitted_model(spark, root)
    rows = [(i + 1, float(w), int(t.depth), int(t.numNodes), i < model.rounds)
            for i, (t, w) in enumerate(zip(model.model.trees, model.model.treeWeights))]
    return spark.createDataFrame(rows, "round int, weight double, depth int, nodes int, kept boolean")


def early_stopping(spark: SparkSession, root: str) -> DataFrame:
    """Validation MAE per boosting round, up to the round where 30 rounds brought no gain."""
    return publish(M.early_stopping_curve(fitted_model(spark, root)), "round int, validation_mae double, best boolean")


def feature_importance(spark: SparkSession, root: str) -> DataFrame:
    """Each feature's share of the model's effect on predictions, in percent."""
    return publish(fitted_model(spark, root).importance(), "Feature string, Importance double")


def score_corrections(spark: SparkSession, root: str) -> DataFrame:
    """Test pairs with the predicted price ratio and the comparable price it implies."""
    scored = fitted_model(spark, root).score(_part(_model_pairs(spark, root), "test"))
    return publish(scored, "a_offer_id bigint, b_offer_id bigint, b_valid_from timestamp_ntz, "
                           "a_actual_dt timestamp_ntz, a_price double, b_price double, correction_coeff double, "
                           "price_corrected double")


def _valued(model: M.CorrectionModel, pairs: DataFrame) -> DataFrame:
    """Every subject and price of ``pairs``, valued from the subject's eight least corrected comparables."""
    return V.for_every_price(pairs, M.least_corrected_value(model.score(pairs), 8))


def corrected_valuation(spark: SparkSession, root: str) -> DataFrame:
    """The corrected valuation end to end: eight least-corrected test comparables per flat.

    Writes the importance table, the test predictions and their MAPE under the shared
    folder (the model is saved with its feature list when fitted).
    """
    model = fitted_model(spark, root)
    out_dir = new_work_dir(spark, "corrected_valuation")
    model.importance().write.mode("overwrite").parquet(f"{out_dir}/importance")
    preds = _valued(model, _part(_model_pairs(spark, root), "test"))
    preds.write.mode("overwrite").parquet(f"{out_dir}/test_predictions")
    result = spark.read.parquet(f"{out_dir}/test_predictions")
    V.mape(result).write.parquet(f"{out_dir}/test_mape")
    return publish(result, VALUATION_VIEW)


def corrected_test_mape(spark: SparkSession, root: str) -> DataFrame:
    """Test MAPE of the corrected valuation, computed as for the baseline."""
    return V.mape(corrected_valuation(spark, root))


def subject_mape_by_split_corrected(spark: SparkSession, root: str) -> DataFrame:
    """MAPE of the corrected valuation in each split, with the model fitted on train only."""
    splits, model = _model_pairs(spark, root), fitted_model(spark, root)
    scored = None
    for split in ["train", "validation", "test"]:
        row = V.mape(_valued(model, _part(splits, split))).select(F.lit(split).alias("split"), "mape", "subjects", "skipped")
        scored = row if scored is None else scored.unionByName(row)
    return scored


def error_by_segment(spark: SparkSession, root: str) -> DataFrame:
    """Test errors of the baseline and the corrected valuation by district, rooms and price band."""
    keys = ["a_offer_id", "a_price"]
    both = baseline_valuation(spark, root).select(*keys, F.col("target_price").alias("baseline")) \
        .join(corrected_valuation(spark, root).select(*keys, F.col("target_price").alias("corrected")), keys)
    return publish(V.error_by_segment(both, pipeline_for(spark, root).catalog),
                   "dimension string, segment string, subjects bigint, baseline_mape double, corrected_mape double")


def value_new_extract(spark: SparkSession, root: str) -> DataFrame:
    """The flats of the latest extract, valued by a model that was fitted on all earlier ones, saved and loaded again."""
    p = pipeline_for(spark, root)
    latest = p.pairs.agg(F.max("extract_month")).first()[0]
    past, new = p.pairs.where(F.col("extract_month") < F.lit(latest)), p.pairs.where(F.col("extract_month") == F.lit(latest))
    if past.isEmpty():
        return spark.createDataFrame([], VALUATION_VIEW)
    folder = f"{new_work_dir(spark, 'appraiser')}/saved"
    fit_appraiser(past, p.policy(CORRECTIONS), p.flags).save(folder)
    return publish(load_appraiser(spark, folder).value(new), VALUATION_VIEW)


def rolling_backtest(spark: SparkSession, root: str) -> DataFrame:
    """Baseline and corrected errors month by month, each model knowing only earlier months."""
    return publish(backtest(pipeline_for(spark, root).clean(CORRECTIONS)),
                   "month date, subjects bigint, baseline_mape double, corrected_mape double")


def valuation_intervals(spark: SparkSession, root: str) -> DataFrame:
    """A rent range around each test valuation that should hold the asking price nine times out of ten.

    The share of prices that the ranges held is written to the shared folder.
    """
    splits, model = _model_pairs(spark, root), fitted_model(spark, root)
    out_dir = new_work_dir(spark, "valuation_intervals")
    M.with_intervals(_valued(model, _part(splits, "test")), M.interval_margin(_valued(model, _part(splits, "validation")))) \
        .write.parquet(f"{out_dir}/intervals")
    intervals = spark.read.parquet(f"{out_dir}/intervals")
    intervals.agg(F.count("covered").alias("ranges"), F.avg(F.col("covered").cast("double")).alias("share_covered")).write.parquet(f"{out_dir}/coverage")
    return publish(intervals, "a_offer_id bigint, a_price double, target_price double, margin double, low double, high double, covered boolean")


def explain_corrections(spark: SparkSession, root: str) -> DataFrame:
    """How much area, floor, quality and every other attribute add to the corrections behind each test valuation."""
    explained = E.explain_corrections(fitted_model(spark, root), _part(_model_pairs(spark, root), "test"))
    return publish(explained, "a_offer_id bigint, rank int, b_offer_id bigint, attribute string, contribution double, "
                              "base_coeff double, correction_coeff double")


def permutation_importance(spark: SparkSession, root: str) -> DataFrame:
    """How much the test error rises when one feature's values are shuffled among the pairs."""
    return publish(E.permutation_importance(fitted_model(spark, root), _part(_model_pairs(spark, root), "test")),
                   "feature string, base_mape double, shuffled_mape double, mape_increase double")


def value_catalog(spark: SparkSession, root: str) -> DataFrame:
    """Every known flat valued at the latest date, from comparables matched among all listings and corrected by the model."""
    p, model = pipeline_for(spark, root), fitted_model(spark, root)
    latest = p.pairs.agg(F.max("a_actual_dt")).first()[0]
    flats = p.catalog.select("offer_id", F.lit(latest).cast("timestamp_ntz").alias("at"))
    matched = match_comparables(flats, p.catalog, price_history(p.pairs))
    _, filled = p.fitted(CORRECTIONS)
    scored = model.score(pairs_from_catalog(matched, filled, p.policy(CORRECTIONS), p.flags))
    values = scored.groupBy(F.col("a_offer_id").alias("offer_id")).agg(
        F.count("*").alias("comparables"), F.avg("price_corrected").alias("target_price"), F.avg("correction_coeff").alias("mean_correction_coeff"))
    return publish(p.catalog.select("offer_id", "price").join(values, "offer_id", "left").fillna(0, ["comparables"]),
                   "offer_id bigint, price double, comparables int, target_price double, mean_correction_coeff double")


def random_holdout(spark: SparkSession, root: str) -> DataFrame:
    """Subjects assigned at random (seed 42) to train, validation and test, about 80/10/10."""
    return publish(holdout(pipeline_for(spark, root).clean(CORRECTIONS), seed=42), "a_offer_id bigint, split string")


def _search_folder(spark: SparkSession, root: str, trials: list[dict]) -> str:
    p = pipeline_for(spark, root)
    content = p.pairs.agg(F.count("*"), F.sum(F.xxhash64(*p.pairs.columns).cast("decimal(38,0)"))).first()
    about = repr((tuple(content), p.policy(CORRECTIONS), p.flags, trials))
    return f"{checkpoint_root(spark)}/rentscope-work/tune_corrections/{sha256(about.encode()).hexdigest()}"


def tune_corrections(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """30 seeded random trials over the tuning space, each scored by validation MAPE at k = 12.

    Trials are written to ``folder``, by default one that belongs to the data and the search space: a search of the same
    data goes on where an earlier one stopped.
    """
    p = pipeline_for(spark, root)
    clean = p.clean(CORRECTIONS)
    split = clean.join(holdout(clean, seed=42), "a_offer_id", "inner")
    trials = draw_trials(p.tables.search_space(), n_trials=30, seed=42)
    return publish(tune(split, trials, folder or _search_folder(spark, root, trials), k=12),
                   "trial int, iterations int, learning_rate double, depth int, subsample double, "
                   "colsample_bylevel double, min_data_in_leaf int, mape double, best boolean")


# Parameters that earlier searches found best, on all and on the reduced features.
FIRST_TUNED = {"iterations": 199, "learning_rate": 0.0170, "depth": 8, "subsample": 0.423, "colsample_bylevel": 0.933, "min_data_in_leaf": 20}
FINAL_TUNED = {"iterations": 243, "learning_rate": 0.0908, "depth": 9, "subsample": 0.211, "colsample_bylevel": 0.970, "min_data_in_leaf": 56}
APPLIED_CAPS = {"max_rooms": 10, "max_ceiling_height": 9.0}

# Variants of the corrected valuation: name, model parameters, feature subset, training-only caps and k.
CORRECTED_VARIANTS = [
    ("all_features_k8", None, None, None, 8),
    ("all_features_k12", None, None, None, 12),
    ("reduced_features_k12", None, REDUCED_FEATURES, None, 12),
    ("train_caps_k12", None, None, APPLIED_CAPS, 12),
    ("first_tuned_k12", FIRST_TUNED, None, None, 12),
    ("final_tuned_reduced_caps_k12", FINAL_TUNED, REDUCED_FEATURES, APPLIED_CAPS, 12),
]


def compare_corrected_variants(spark: SparkSession, root: str) -> DataFrame:
    """Test MAPE of corrected valuations across parameter sets, feature subsets, k and training-only caps."""
    test = _part(_model_pairs(spark, root), "test")
    # Models are fitted side by side; variants that differ in k alone share one.
    fits = {repr(v[1:4]): v[1:4] for v in CORRECTED_VARIANTS}
    with ThreadPoolExecutor(max_workers=len(fits)) as pool:
        models = dict(zip(fits, pool.map(lambda f: fitted_model(spark, root, *f), fits.values())))
    out = None
    for name, *fit, k in CORRECTED_VARIANTS:
        model = models[repr(tuple(fit))]
        preds = M.least_corrected_value(model.score(test), k)
        scored = V.mape(preds.withColumn("variant", F.lit(name)), by=["variant"]) \
            .withColumn("k", F.lit(k)).withColumn("rounds", F.lit(model.rounds))
        out = scored if out is None else out.unionByName(scored)
    return out.select("variant", "k", "rounds", "mape", "subjects")
