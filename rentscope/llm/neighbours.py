"""Finding each query vector's nearest neighbours by inner product.

Every vector is turned by one random rotation and kept as the signs of its coordinates, one bit each, with two numbers:
its length and how well the signs match its direction.  From these a query's inner product with a vector is estimated by
table look-ups on the packed bits, together with a bound on the error.  Only vectors whose upper bound reaches the
lower bounds of the best ones are compared exactly, in double precision.

Vectors that are null, empty, zero or hold null or non-finite values take no part.  Rows that repeat an id and a vector
count once; an id with several vectors asks with each, and the best answers of all are kept.  A row is no neighbour of rows with its own id, and vectors of different length are not compared.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from rentscope.llm.tables import read_table, stored

#: Vectors and queries compared in one task call.
BLOCK, QUERY_BLOCK = 16_384, 2_048

#: Width of the error bounds in standard deviations; at 3 about one neighbour in a thousand is passed over.
BOUND = 3.0


def rotation(size: int, seed: int = 5) -> np.ndarray:
    """A random rotation of ``size`` dimensions."""
    turned, upper = np.linalg.qr(np.random.default_rng(seed).normal(size=(size, size)))
    return turned * np.sign(np.diag(upper))


def encode(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Packed signs of the rotated vectors, their lengths, and the cosine between each and its signs."""
    lengths = np.linalg.norm(vectors, axis=1)
    turned = (vectors / lengths[:, None]) @ rotation(vectors.shape[1])
    return np.packbits(turned > 0, axis=1), lengths, np.abs(turned).sum(axis=1) / np.sqrt(vectors.shape[1])


def index_vectors(rows: DataFrame) -> DataFrame:
    """``vec_id``, ``embedding`` (as doubles), its ``size``, ``code``, ``length`` and ``fit``, for every usable vector."""
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    vector = F.col("embedding").cast("array<double>")
    usable = rows.select("vec_id", vector.alias("embedding")).where(F.forall("embedding", finite) & F.exists("embedding", lambda x: x != 0)) \
        .distinct().withColumn("size", F.size("embedding"))

    def coded(vectors: pd.Series) -> pd.DataFrame:
        out = pd.DataFrame({"code": None, "length": 0.0, "fit": 0.0}, index=vectors.index)
        for _, alike in vectors.groupby(vectors.map(len)):
            code, length, fit = encode(np.stack(alike.to_list()))
            out.loc[alike.index, "code"] = pd.Series([c.tobytes() for c in code], alike.index, dtype=object)
            out.loc[alike.index, "length"], out.loc[alike.index, "fit"] = length, fit
        return out

    code = F.pandas_udf(coded, "code binary, length double, fit double")
    return usable.withColumn("coded", code("embedding")).select("vec_id", "embedding", "size", "coded.*")


def nearest_in_block(queries: pd.DataFrame, block: pd.DataFrame, k: int) -> pd.DataFrame:
    """Each query's ``k`` nearest vectors of a block."""
    columns = ["query_id", "vec_id", "score"]
    if queries.empty or block.empty:
        return pd.DataFrame({c: pd.Series(dtype=t) for c, t in zip(columns, ["int64", "int64", "float64"])})
    vectors, ids = np.stack(block["embedding"].to_list()), block["vec_id"].to_numpy()
    size = vectors.shape[1]
    codes = np.frombuffer(b"".join(block["code"]), np.uint8).reshape(len(block), -1)
    fit, length = block["fit"].to_numpy(), block["length"].to_numpy()
    bytes_, turn = np.arange(codes.shape[1]), rotation(size)
    signs = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1) * 2.0 - 1
    slack = BOUND * length * np.sqrt(np.maximum(1 - fit**2, 0)) / (fit * np.sqrt(max(size - 1, 1)))
    columns_of_codes = np.ascontiguousarray(codes.T)
    found = []
    for query_id, query in zip(queries["vec_id"], queries["embedding"]):
        turned = np.zeros(8 * codes.shape[1])
        turned[:size] = query @ turn
        # What each value of each packed byte adds to the product of the query and the signs.
        tables = turned.reshape(-1, 8) @ signs.T
        product = sum(tables[b][columns_of_codes[b]] for b in bytes_)
        guess = product / np.sqrt(size) / fit * length
        error = slack * np.linalg.norm(query)
        others = ids != query_id
        if (n := np.count_nonzero(others)) > k:
            bar = np.partition((guess - error)[others], n - k)[n - k]
            others &= guess + error >= bar
        close = np.flatnonzero(others)
        scores = (vectors[close] * query).sum(axis=1)
        best = np.lexsort((ids[close], -scores))[:k]
        found.append(pd.DataFrame({"query_id": query_id, "vec_id": ids[close][best], "score": scores[best]}))
    return pd.concat(found)


def nearest_neighbours(index: DataFrame, queries: DataFrame, k: int = 20) -> DataFrame:
    """``query_id``, ``rank`` (from 1), ``vec_id`` and ``score`` of the ``k`` nearest vectors of ``index`` to every row of
    ``queries``, which come from an index too.  Ties go to the smaller id."""
    blocks = lambda rows, size: max(1, -(-rows.count() // size))
    n_blocks, n_query_blocks = blocks(index, BLOCK), blocks(queries, QUERY_BLOCK)
    place = lambda n: F.pmod(F.xxhash64("vec_id", "embedding"), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    dealt = index.withColumn("block", place(n_blocks)).withColumn("query_block", every(n_query_blocks))
    asked = queries.select("vec_id", "embedding", "size").withColumn("query_block", place(n_query_blocks)).withColumn("block", every(n_blocks))
    keys = ["size", "block", "query_block"]
    near = asked.groupBy(keys).cogroup(dealt.groupBy(keys)).applyInPandas(
        lambda a, b: nearest_in_block(a, b, k), "query_id long, vec_id long, score double")
    order = W.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return near.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def neighbour_report(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest neighbours of every twentieth embedding among all the others."""
    index = stored(index_vectors(read_table(spark, folder, "embeddings")), "neighbours")
    return nearest_neighbours(index, index.where("vec_id % 20 = 0"))
