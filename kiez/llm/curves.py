"""Nearest neighbours by inner product, along several shifted Hilbert curves.

Each curve projects the vectors to a few random directions, shifts them and orders them
along a Hilbert curve, which keeps most near vectors close in its order.  Spark
ranks the vectors of each curve by range and cuts the order into blocks.  Queries
are compared with the blocks in a window around their own, and the best of all
windows are merged.

Recall depends on the share of the vectors that a window covers, on the number
of curves and on the data.  For vectors without any clusters a window of fixed length would lose
recall as the table grows, so ``window`` is a share, and the work for such data
grows with queries times vectors.  Clustered data do with much smaller windows.
"""

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kiez.operators.ranking import global_rank
from kiez.session import cut_lineage, ship_package

NEIGHBOURS = 20
CURVES = 8
WINDOW = 0.2
BLOCK_ROWS = 8192
QUERIES_AT_ONCE = 256
DIRECTIONS = 8
BITS = 4
SAMPLE_ROWS = 10_000
SEED = 7


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """Place along the Hilbert curve of each row of cell numbers below ``2 ** bits``.

    The cells' bits are read from coarse to fine.  At each step the remaining axes are
    mirrored or swapped to the orientation of the sub-cube, after Skilling (2004).
    """
    x = cells.astype(np.int64).T.copy()
    n = len(x)
    for bit in range(bits - 1, 0, -1):
        low = (1 << bit) - 1
        for axis in range(n):
            high = (x[axis] >> bit & 1).astype(bool)
            swap = np.where(high, 0, (x[0] ^ x[axis]) & low)
            x[0] ^= np.where(high, low, swap)
            x[axis] ^= swap
    for axis in range(1, n):
        x[axis] ^= x[axis - 1]
    turn = np.zeros(x.shape[1], np.int64)
    for bit in range(bits - 1, 0, -1):
        turn ^= np.where(x[-1] >> bit & 1, (1 << bit) - 1, 0)
    x ^= turn
    keys = np.zeros(x.shape[1], np.int64)
    for bit in range(bits - 1, -1, -1):
        for axis in range(n):
            keys = keys << 1 | x[axis] >> bit & 1
    return keys


class Curves:
    """Directions and cell limits of every curve, fitted on a sample."""

    def __init__(self, sample: np.ndarray, curves: int):
        rng = np.random.default_rng(SEED)
        width = sample.shape[1]
        self.directions = rng.standard_normal((curves, width, min(DIRECTIONS, width)))
        # Cells hold equal shares of the sample; a random shift moves their limits from curve to curve.
        self.limits = []
        for way in self.directions:
            shares = (np.arange(1, 2**BITS)[None] - rng.random((way.shape[1], 1))) / (2**BITS - 0.5)
            self.limits.append([np.quantile(v, q) for v, q in zip((sample @ way).T, shares, strict=True)])

    def keys(self, vectors: np.ndarray) -> np.ndarray:
        """A column of keys for each curve."""
        return np.column_stack([
            hilbert_keys(np.column_stack([np.searchsorted(q, v) for q, v in zip(limits, (vectors @ way).T, strict=True)]), BITS)
            for way, limits in zip(self.directions, self.limits, strict=True)])


def usable_vectors(rows: DataFrame, id_name: str) -> DataFrame:
    """``id_name, vector`` of rows whose vector can be compared: not null or zero, with finite numbers only."""
    finite = "forall(embedding, x -> x IS NOT NULL AND NOT isnan(x) AND abs(x) < double('infinity'))"
    return (rows.where(f"vec_id IS NOT NULL AND {finite} AND exists(embedding, x -> x != 0)")
            .select(F.col("vec_id").cast("long").alias(id_name), F.col("embedding").alias("vector")).distinct())


def smallest_ids(vectors: DataFrame, count: int) -> DataFrame:
    """``vector, ids``: each vector once, with its ``count`` smallest ids in order.

    Ids are cut down in parts first, so that no task holds all copies of a vector.
    """
    part = F.pmod(F.xxhash64("vec_id"), F.lit(256))
    ranked = vectors.withColumn("r", F.row_number().over(
        Window.partitionBy("vector", part).orderBy("vec_id"))).where(F.col("r") <= count)
    return ranked.groupBy("vector").agg(F.slice(F.sort_array(F.collect_list("vec_id")), 1, count).alias("ids"))


def best_in_block(count: int):
    """For one block of a curve, the ``count`` best of its vectors for each query nearby."""

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        asked = rows["asked"].to_numpy(bool)
        block, queries = rows[~asked].sort_values("first_id"), rows[asked]
        found = []
        if len(block) and len(queries):
            items, keep = block["item"].to_numpy(), min(count, len(block))
            vectors = np.stack(block["vector"].to_list()).astype(float).T
            for at in range(0, len(queries), QUERIES_AT_ONCE):
                part = queries[at:at + QUERIES_AT_ONCE]
                scores = np.stack(part["vector"].to_list()).astype(float) @ vectors
                least = np.partition(scores, -keep, axis=1)[:, -keep]
                for query, row, limit in zip(part["item"], scores, least, strict=True):
                    near = np.flatnonzero(row >= limit)  # in the order of ids, which settles ties
                    near = near[np.argsort(-row[near], kind="stable")[:keep]]
                    found.append(pd.DataFrame({"query": query, "item": items[near], "score": row[near]}))
        return pd.concat(found) if found else pd.DataFrame({"query": [], "item": [], "score": []})

    return compare


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, count: int = NEIGHBOURS, curves: int = CURVES,
                       window: float = WINDOW, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """``query_id, rank, vec_id, score``: the ``count`` nearest of ``vectors`` to each of ``queries``.

    Both have ``vec_id`` and ``embedding``.  Rows with the query's own id aren't among
    its neighbours.  Score is the inner product in double precision; ties go to the
    smaller ``vec_id``.  Vectors that are null or zero, that hold null or non-finite
    numbers, or that aren't as wide as most take no part.  The curves' cells are fitted on
    at most ``SAMPLE_ROWS`` vectors; all are indexed.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    # A vector's copies are compared once; of those, only the smallest ids can be among the nearest.
    known = smallest_ids(usable_vectors(vectors, "vec_id"), count + 1)
    asked = usable_vectors(queries, "query_id")
    items = cut_lineage(known.join(asked.select("vector", F.lit(True).alias("asked")).distinct(), "vector", "full")
                        .withColumn("item", F.monotonically_increasing_id()))
    width = items.groupBy(F.size("vector").alias("width")).count().orderBy(F.desc("count"), "width").first()
    if not width:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    items = items.where(F.size("vector") == width["width"])
    n = width["count"]
    sample = items.orderBy(F.xxhash64("vector")).limit(SAMPLE_ROWS).select("vector").toPandas()["vector"]
    model = spark.sparkContext.broadcast(Curves(np.stack(sample.to_list()).astype(float), curves))

    @F.pandas_udf("array<long>")
    def keys(batch: pd.Series) -> pd.Series:
        return pd.Series(list(model.value.keys(np.stack(batch.to_list()).astype(float))))

    placed = global_rank(items.select("item", F.posexplode(keys("vector")).alias("curve", "key")), ["curve", "key", "item"], "place")
    blocks = math.ceil(n / block_rows)
    reach = math.ceil(window * blocks / 2) if blocks > 1 else 0
    block = F.floor((F.col("place") - 1 - F.col("curve") * F.lit(n).cast("long")) * blocks / n).cast("int")
    placed = placed.select("item", "curve", block.alias("block")).join(items, "item")
    near = F.sequence(F.greatest(F.lit(0), F.col("block") - reach), F.least(F.lit(blocks - 1), F.col("block") + reach))
    columns = ["curve", "block", "item", "vector", "first_id", "asked"]
    held = placed.where("ids IS NOT NULL").withColumns({"first_id": F.col("ids")[0], "asked": F.lit(False)}).select(columns)
    sought = placed.where("asked").withColumns({"block": F.explode(near), "first_id": F.lit(None).cast("long")}).select(columns)
    pairs = (held.unionByName(sought).groupBy("curve", "block")
             .applyInPandas(best_in_block(count + 1), "query long, item long, score double"))
    # A pair that several curves find has one score but for rounding.
    order = Window.partitionBy("query").orderBy(F.desc("score"), "first_id")
    best = (pairs.groupBy("query", "item").agg(F.max("score").alias("score"))
            .join(items.select("item", "ids", F.col("ids")[0].alias("first_id")), "item")
            .withColumn("r", F.row_number().over(order)).where(F.col("r") <= count + 1))
    ids = asked.join(items.where("asked").select("vector", F.col("item").alias("query")), "vector").select("query_id", "query")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return (ids.join(best, "query").select("query_id", F.explode("ids").alias("vec_id"), "score").where("vec_id != query_id")
            .withColumn("rank", rank).where(F.col("rank") <= count).select("query_id", "rank", "vec_id", "score"))
