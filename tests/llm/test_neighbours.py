import numpy as np

from rentscope.llm.neighbours import index_vectors, nearest_neighbours, neighbour_report


def brute_force(rows, queries, k):
    out = []
    for q, x in queries:
        scored = sorted((-float((np.float64(x) * np.float64(y)).sum()), i) for i, y in rows if i != q and len(y) == len(x))
        out += [(q, r, i, -s) for r, (s, i) in enumerate(scored[:k], 1)]
    return sorted(out)


def test_odd_vectors_ties_and_few_candidates(spark):
    rows = [(0, [1.0, 2.0, 0.5]), (20, [0.3, -1.0, 2.0]), (3, [1.0, 1.0, 1.0]), (2, [1.0, 1.0, 1.0]), (5, [-4.0, 0.0, 0.0]), (40, [2.0, 1.0])]
    odd = [(60, None), (7, [0.0, 0.0, 0.0]), (8, [1.0, None, 0.0]), (80, [float("nan"), 1.0, 1.0]), (9, [float("inf"), 1.0, 1.0]), (100, [])]
    table = spark.createDataFrame([(*r, 1.5) for r in rows + odd + rows[:2]], "vec_id long, embedding array<float>, score double")
    index = index_vectors(table)
    found = sorted(map(tuple, nearest_neighbours(index, index.where("vec_id % 20 = 0"), 3).collect()))
    rows = [(i, np.float32(x)) for i, x in rows]
    expected = brute_force(rows, [r for r in rows if r[0] % 20 == 0], 3)
    assert [f[:3] for f in found] == [e[:3] for e in expected]
    assert np.allclose([f[3] for f in found], [e[3] for e in expected], atol=1e-12)


def test_empty_table(spark):
    index = index_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>"))
    assert nearest_neighbours(index, index).count() == 0


def test_recall_against_brute_force(spark, data_dir):
    folder = f"{data_dir}/sf0.1"
    found = {(r.query_id, r.vec_id) for r in neighbour_report(spark, folder).collect()}
    table = spark.read.parquet(f"{folder}/embeddings.parquet").toPandas()
    rows = list(zip(table["vec_id"], table["embedding"]))
    expected = {(q, i) for q, _, i, _ in brute_force(rows, [r for r in rows if r[0] % 20 == 0][:40], 20)}
    assert len(expected & found) >= 0.98 * len(expected)
