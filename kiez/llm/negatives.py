"""Hard negatives for contrastive training, searched in a tree of split points after GNAT (Brin, 1995).

Vectors get one more coordinate that makes them all equally long, so the inner product
with an anchor falls as the distance from it grows, and a range of scores is a ring around
the anchor.  Each node of the tree has several split points, and every vector goes down to the nearest.
A node knows, for each split point, how near and how far the vectors below each of its
siblings lie.  If a ring can't meet that range for some split point, the sibling is
passed over.  What is left is compared exactly, leaf by leaf.

The split points come from a sample; the ranges and the leaves hold all vectors.
"""

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kiez.session import cut_lineage, ship_package

NEIGHBOURS = 5
LEAST_PERCENT = 80
SAMPLE_ROWS = 10_000
SPLITS = 8
DEPTH = 2
LEAF_ROWS = 8192
ANCHORS_AT_ONCE = 256
SEED = 11
EXACT = 2.0**53  # up to here, sums of whole numbers are exact in double precision
FAR = 2**62


def products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact inner products of rows of whole numbers."""
    if not len(a) or not len(b) or np.abs(a).max() * np.abs(b).max() * a.shape[1] < EXACT:
        return (a @ b.T).astype(np.int64)
    whole = [np.array([[int(x) for x in row] for row in rows], object) for rows in (a, b)]
    return (whole[0] @ whole[1].T).astype(np.int64)


class Tree:
    """Split points of every node, level by level; node ``i`` has the children ``i * SPLITS + 1`` and on."""

    def __init__(self, sample: np.ndarray, longest: float):
        self.longest, self.points, rng = longest, {}, np.random.default_rng(SEED)
        self._split(0, np.unique(sample, axis=0), DEPTH, rng)

    def lift(self, vectors: np.ndarray) -> np.ndarray:
        return np.column_stack([vectors, np.sqrt(np.maximum(0, self.longest - (vectors**2).sum(axis=1)))])

    def _split(self, node: int, rows: np.ndarray, depth: int, rng: np.random.Generator) -> None:
        if not depth or len(rows) < SPLITS:
            return
        # Each split point is the candidate farthest from those before.
        some = self.lift(rows[rng.choice(len(rows), min(len(rows), 3 * SPLITS), replace=False)])
        chosen = [0]
        for _ in range(SPLITS - 1):
            chosen.append(int(np.argmax(self.distances(some, some[chosen]).min(axis=1))))
        self.points[node] = some[chosen]
        nearest = self.distances(self.lift(rows), self.points[node]).argmin(axis=1)
        for k in range(SPLITS):
            self._split(node * SPLITS + 1 + k, rows[nearest == k], depth - 1, rng)

    @staticmethod
    def distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        return np.sqrt(np.maximum(0, (a**2).sum(axis=1)[:, None] + (b**2).sum(axis=1) - 2 * a @ b.T))

    def descend(self, vectors: np.ndarray) -> tuple[np.ndarray, list[tuple[int, int, np.ndarray, np.ndarray]]]:
        """Leaf of each vector, and for each child on the way its least and largest distance from all split points of its node."""
        lifted, at, ranges = self.lift(vectors), np.zeros(len(vectors), np.int64), []
        for node in sorted(self.points):
            here = np.flatnonzero(at == node)
            if len(here):
                away = self.distances(lifted[here], self.points[node])
                nearest = away.argmin(axis=1)
                at[here] = node * SPLITS + 1 + nearest
                ranges += [(node, int(k), away[nearest == k].min(axis=0), away[nearest == k].max(axis=0)) for k in np.unique(nearest)]
        return at, ranges

    def leaves(self, anchors: np.ndarray, low: np.ndarray, high: np.ndarray, ranges: dict) -> Iterator[tuple[int, np.ndarray]]:
        """Each leaf, and which anchors may find a score from ``low`` to ``high`` in it; both have a column for each window."""
        flat = np.column_stack([anchors, np.zeros(len(anchors))])
        square = (anchors**2).sum(axis=1)[:, None] + self.longest
        slack = 1e-6 * np.sqrt(square)
        near, far = np.sqrt(np.maximum(0, square - 2 * high)) - slack, np.sqrt(np.maximum(0, square - 2 * low)) + slack
        stack = [(0, np.arange(len(anchors)))]
        while stack:
            node, who = stack.pop()
            if node not in self.points:
                yield node, who
                continue
            away = self.distances(flat[who], self.points[node])[:, None]
            n, f = near[who][:, :, None], far[who][:, :, None]
            for k in range(SPLITS):
                if (node, k) in ranges:
                    least, most = ranges[node, k]
                    # By the triangle inequality, a vector on the ring is this near to and this far from each split point.
                    meets = (np.maximum(away - f, n - away) <= most) & (away + f >= least)
                    some = who[(meets.all(axis=2) & (near <= far)[who]).any(axis=1)]
                    if len(some):
                        stack.append((node * SPLITS + 1 + k, some))


def best(scores: np.ndarray, ids: np.ndarray, count: int) -> np.ndarray:
    """Indexes of the ``count`` highest scores, ties by smaller id."""
    if len(scores) > count:
        some = np.flatnonzero(scores >= np.partition(scores, -count)[-count])
        return some[np.lexsort((ids[some], -scores[some]))[:count]]
    return np.lexsort((ids, -scores))


def matrix(column: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    return column.combine_chunks().flatten().to_numpy().reshape(-1, width) if len(column) else np.zeros((0, width))


class Index:
    """All vectors, dealt over the leaves of a tree and, within a leaf, over parts of about ``LEAF_ROWS``."""

    def __init__(self, rows: DataFrame):
        """``rows``: ``vec_id, label, vector`` of whole numbers, all of one width."""
        self.spark = rows.sparkSession
        self.width, longest = rows.agg(F.max(F.size("vector")), F.max(F.expr("aggregate(vector, 0D, (s, x) -> s + x * x)"))).first()
        self.sample = rows.orderBy(F.xxhash64("vec_id", "vector")).limit(SAMPLE_ROWS).toPandas()
        tree, width = Tree(np.stack(self.sample["vector"].to_list()), longest), self.width

        def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                leaf, _ = tree.descend(matrix(pa.chunked_array([batch.column("vector")]), width))
                yield batch.append_column("leaf", pa.array(leaf))

        def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                _, ranges = tree.descend(matrix(pa.chunked_array([batch.column("vector")]), width))
                found = [(node, k, i, a, b) for node, k, least, most in ranges for i, (a, b) in enumerate(zip(least, most, strict=True))]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*found, strict=True)] if found else [pa.array([], t) for t in (pa.int64(),) * 3 + (pa.float64(),) * 2],
                                                 names=["node", "child", "point", "least", "most"])

        self.tree = tree
        spread = rows.mapInArrow(measure, "node long, child long, point long, least double, most double")
        found = spread.groupBy("node", "child", "point").agg(F.min("least").alias("least"), F.max("most").alias("most")).orderBy("point").collect()
        self.ranges: dict = {}
        for r in found:
            least, most = self.ranges.setdefault((r["node"], r["child"]), ([], []))
            least.append(r["least"])
            most.append(r["most"])
        self.ranges = {k: (np.array(a), np.array(b)) for k, (a, b) in self.ranges.items()}
        placed = cut_lineage(rows.mapInArrow(place, "vec_id long, label string, vector array<double>, leaf long"))
        self.parts = {r["leaf"]: -(-r["count"] // LEAF_ROWS) for r in placed.groupBy("leaf").count().collect()}
        parts = F.create_map(*[F.lit(x) for pair in self.parts.items() for x in pair])
        self.rows = placed.withColumn("part", F.pmod(F.xxhash64("vec_id"), parts[F.col("leaf")]).cast("int"))

    def search(self, asked: DataFrame, same: bool, count: int) -> DataFrame:
        """``anchor_id, high, rank, vec_id, score``: for each window of each anchor, the ``count`` best rows in it.

        ``asked``: ``vec_id, label, vector`` and ``low`` and ``high``, arrays with the ends of the anchor's windows.
        Only rows of the anchor's own label count if ``same``, else only those of others; never the anchor itself.
        """
        tree, ranges, parts, width = self.tree, self.ranges, self.parts, self.width
        known = (matrix(pa.chunked_array([pa.array(self.sample["vector"].to_list(), pa.list_(pa.float64()))]), width),
                 self.sample["vec_id"].to_numpy(), self.sample["label"].to_numpy())
        known = self.spark.sparkContext.broadcast(known)

        def usable(label, labels, ids, anchor):
            return ((labels == label) == same) & (ids != anchor)

        def visits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            """The leaves where each anchor may find better rows than the sample holds."""
            vectors, ids, labels = known.value
            for whole in batches:
                for at in range(0, len(whole), ANCHORS_AT_ONCE):
                    batch = whole.slice(at, ANCHORS_AT_ONCE)
                    anchors = matrix(pa.chunked_array([batch.column("vector")]), width)
                    lows, highs = batch.column("low").to_pylist(), batch.column("high").to_pylist()
                    most = max(map(len, lows))
                    low, high = np.full((len(batch), most), 1.0), np.full((len(batch), most), -1.0)
                    for i, (scores, anchor, label) in enumerate(zip(products(anchors, vectors), batch.column("vec_id").to_pylist(), batch.column("label").to_pylist(), strict=True)):
                        fit = np.sort(scores[usable(label, labels, ids, anchor)])
                        for k, (a, b) in enumerate(zip(lows[i], highs[i], strict=True)):
                            inside = fit[np.searchsorted(fit, a):np.searchsorted(fit, b, "right")]
                            low[i, k], high[i, k] = inside[-count] if len(inside) >= count else a, b
                    table = pa.Table.from_batches([batch])
                    for leaf, who in tree.leaves(anchors, low, high, ranges):
                        for part in range(parts.get(leaf, 0)):
                            some = table.take(pa.array(who))
                            some = some.append_column("leaf", pa.array(np.full(len(who), leaf))).append_column("part", pa.array(np.full(len(who), part, np.int32)))
                            yield from some.to_batches()

        def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            """Rows of a part come first and are held; its anchors follow and are compared with them."""
            place, held, block = None, [], None
            for whole in batches:
                keys = np.column_stack([whole.column("leaf").to_numpy(), whole.column("part").to_numpy(), whole.column("low").is_valid().to_numpy(zero_copy_only=False)])
                cuts = [0, *(np.flatnonzero(np.any(keys[1:] != keys[:-1], axis=1)) + 1), len(keys)]
                for start, end in zip(cuts[:-1], cuts[1:], strict=True):
                    if start == end:
                        continue
                    leaf, part, asks = keys[start].tolist()
                    if (leaf, part) != place:
                        place, held, block = (leaf, part), [], None
                    batch = whole.slice(start, end - start)
                    if not asks:
                        held.append((matrix(pa.chunked_array([batch.column("vector")]), width), batch.column("vec_id").to_numpy(), np.array(batch.column("label").to_pylist(), object)))
                        continue
                    block = block or (tuple(np.concatenate(c) for c in zip(*held, strict=True)) if held else None)
                    if block is None:
                        continue
                    vectors, ids, labels = block
                    found = []
                    for at in range(0, len(batch), ANCHORS_AT_ONCE):
                        some = batch.slice(at, ANCHORS_AT_ONCE)
                        table = products(matrix(pa.chunked_array([some.column("vector")]), width), vectors)
                        for scores, anchor, label, lows, highs in zip(table, *(some.column(c).to_pylist() for c in ("vec_id", "label", "low", "high")), strict=True):
                            fit = usable(label, labels, ids, anchor)
                            for low, high in zip(lows, highs, strict=True):
                                inside = np.flatnonzero(fit & (scores >= low) & (scores <= high))
                                top = inside[best(scores[inside], ids[inside], count)]
                                found += [(anchor, high, int(i), int(s)) for i, s in zip(ids[top], scores[top], strict=True)]
                    if found:
                        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*found, strict=True)], names=["anchor_id", "high", "vec_id", "score"])

        columns = "vec_id long, label string, vector array<double>, low array<long>, high array<long>, leaf long, part int"
        visiting = asked.select("vec_id", "label", "vector", "low", "high").mapInArrow(visits, columns)
        pairs = (self.rows.unionByName(visiting, allowMissingColumns=True).repartition("leaf", "part")
                 .sortWithinPartitions("leaf", "part", F.col("low").isNotNull()).select("vec_id", "label", "vector", "low", "high", "leaf", "part")
                 .mapInArrow(compare, "anchor_id long, high long, vec_id long, score long"))
        rank = F.row_number().over(Window.partitionBy("anchor_id", "high").orderBy(F.desc("score"), "vec_id"))
        return pairs.withColumn("rank", rank).where(F.col("rank") <= count)


def hard_negatives(vectors: DataFrame, anchors: DataFrame, count: int = NEIGHBOURS, least_percent: int = LEAST_PERCENT) -> DataFrame:
    """``anchor_id, positive_id, rank, negative_id, positive_score, negative_score`` for each of ``anchors``.

    Both have ``vec_id, label`` and ``vector``, an array of whole numbers.  An anchor's positives are the ``count``
    rows of its label with the highest inner products.  A positive's negatives are the ``count`` best
    rows of other labels that score no more than it, and at least ``least_percent`` of it.  Ties go
    to the smaller ``vec_id``.  Rows with a null column or another width than most take no part, and
    repeated rows count once.  Scores must fit 64 bits.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    cast = [F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("string").alias("label"), F.col("vector").cast("array<double>").alias("vector")]
    whole = "vec_id IS NOT NULL AND label IS NOT NULL AND size(vector) > 0 AND forall(vector, x -> x IS NOT NULL)"
    rows = cut_lineage(vectors.select(cast).where(whole).distinct())
    width = rows.groupBy(F.size("vector").alias("width")).count().orderBy(F.desc("count"), "width").first()
    if not width:
        return spark.createDataFrame([], "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long")
    fits = F.size("vector") == width["width"]
    index = Index(rows.where(fits))
    asked = cut_lineage(anchors.select(cast).where(whole).where(fits).distinct())
    ends = {"low": F.array(F.lit(-FAR)), "high": F.array(F.lit(FAR))}
    positives = cut_lineage(index.search(asked.withColumns(ends), True, count)
                            .select("anchor_id", F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score")))
    scores = positives.groupBy(F.col("anchor_id").alias("vec_id")).agg(F.sort_array(F.collect_set("positive_score")).alias("high"))
    least = F.transform("high", lambda s: F.ceil(s.cast("decimal(20,0)") * least_percent / 100).cast("long"))
    negatives = index.search(asked.join(scores, "vec_id").withColumn("low", least), False, count)
    return (positives.join(negatives.withColumnRenamed("high", "positive_score"), ["anchor_id", "positive_score"])
            .select("anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")))
