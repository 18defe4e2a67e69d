"""What the shared stages move between tasks."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from rentscope.operators.catalog import build_catalog
from rentscope.operators.cleaning import clean_pairs
from rentscope.operators.imputation import fit_policy
from rentscope.operators.splits import chronological_split
from rentscope.schema import ATTRIBUTES, LOADED_PAIR_SCHEMA
from rentscope.sources.config import ColumnPolicy, FillRule, Flag

FLAGS = [Flag(name="stove", position=1, source_column="amenities", terms=("Stove",)),
         Flag(name="park", position=2, source_column="infrastructure", terms=("Park", "Garden"))]
POLICY = ColumnPolicy("keep_all", tuple(FillRule(name, "keep", i) for i, (name, _) in enumerate(ATTRIBUTES)))


@pytest.fixture
def pairs(spark):
    day = dt.datetime(2024, 1, 1)
    known = {"a_actual_dt": day, "b_valid_from": day, "a_price": 100.0, "b_price": 90.0}
    rows = [{"a_offer_id": 1, "b_offer_id": 2, "a_amenities": "Stove, TV", "b_infrastructure": "Garden"},
            {"a_offer_id": 1, "b_offer_id": 3, "b_amenities": "TV"},
            {"a_offer_id": 2, "b_offer_id": 1, "a_actual_dt": day + dt.timedelta(1), "a_infrastructure": "Park"}]
    return spark.createDataFrame([tuple((known | r).get(c) for c in LOADED_PAIR_SCHEMA.names) for r in rows], LOADED_PAIR_SCHEMA)


@pytest.fixture
def shuffles(spark):
    """The columns of each shuffle in a table's plan, with their types, when every join shuffles."""
    conf = {"spark.sql.adaptive.enabled": "false", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    before = {k: spark.conf.get(k) for k in conf}

    def found(df):
        def walk(node):
            inner = [node.children().apply(i) for i in range(node.children().size())]
            own = [node.output().apply(i) for i in range(node.output().size())] if node.nodeName() == "Exchange" else None
            return ([{c.name(): c.dataType() for c in own}] if own else []) + [x for n in inner for x in walk(n)]
        return walk(df._jdf.queryExecution().executedPlan())

    for k, v in conf.items():
        spark.conf.set(k, v)
    yield found
    for k, v in before.items():
        spark.conf.set(k, v)


def test_catalog_carries_each_record_once(pairs, shuffles):
    catalog = build_catalog(pairs)
    record = sum(f.dataType().defaultSize() for f in catalog._jdf.schema().fields())
    [moved] = shuffles(catalog)
    assert sum(kind.defaultSize() for kind in moved.values()) < 2 * record


def test_group_means_leave_flats_where_they_are(pairs, shuffles):
    policy = ColumnPolicy("grouped", (FillRule("is_apartment_mean", "group_mean", 1, group_column="wall_material_fillna_sim_low"),))
    fitted, filled = fit_policy(build_catalog(pairs).localCheckpoint(), policy)
    moved = shuffles(filled) + shuffles(fitted.fill(pairs, "a_", F.lit(True)))
    assert moved and not [columns for columns in moved if {"offer_id", "a_offer_id"} & set(columns)]


def test_splitting_cleaned_pairs_moves_them_twice_without_their_texts(pairs, shuffles):
    catalog = build_catalog(pairs).localCheckpoint()
    assignment = pairs.selectExpr("a_offer_id", "'train' AS split").distinct().localCheckpoint()
    split = chronological_split(clean_pairs(pairs, POLICY, FLAGS, catalog, prefilled=True), assignment=assignment)
    moved = [columns for columns in shuffles(split) if {"a_price", "b_price"} <= set(columns)]
    assert len(moved) == 2
    assert not [c for columns in moved for c, kind in columns.items() if "amenities" in c and kind.typeName() == "string"]


def test_flags_come_from_own_texts_else_from_the_catalog(pairs):
    cleaned = clean_pairs(pairs, POLICY, FLAGS, build_catalog(pairs), prefilled=True)
    found = {(r["a_offer_id"], r["b_offer_id"]): (r["a_stove"], r["a_park"], r["b_stove"], r["b_park"]) for r in cleaned.collect()}
    assert found == {(1, 2): (1, 0, 0, 1), (1, 3): (1, 0, 0, 0), (2, 1): (0, 1, 1, 0)}
