"""Best-fit packing of tokenised documents into sequences of fixed length.

The plan depends only on how many pieces there are of each length, and there
are at most ``capacity`` lengths.  Spark counts them, the plan is made once for
whole groups of equal bins, and every piece then finds its place from its
length and its rank among pieces of that length.

The plan matches large items first.  At most two pieces above a third of the
capacity fit together in most bins, so each is paired greedily with the longest
partner that fits.  Smaller pieces then go, longest first, where the least room
stays free.
"""

import zlib
from bisect import bisect_left, insort
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kiez.llm.bpe import SPLIT, MergeTable, default_vocabulary
from kiez.session import cut_lineage, ship_package

SEQUENCE = 2048
PIECES_AT_ONCE = 1000
BROADCAST_ROWS = 500_000  # of three numbers each


def plan_bins(counts: dict[int, int], capacity: int = SEQUENCE) -> list[tuple[int, int, int, int, int, int]]:
    """Where pieces go, as rows ``(length, first rank, pieces, first bin, pieces a bin, offset)``.

    Pieces ``first rank`` and on of this length fill bins ``first bin`` and on,
    ``pieces a bin`` in each, from ``offset``.  Bins are filled without gaps.
    """
    rows: list[tuple[int, int, int, int, int, int]] = []
    ranks = dict.fromkeys(counts, 0)
    left = {s: n for s, n in counts.items() if n}
    room: dict[int, list[tuple[int, int]]] = {}  # free space: groups of (first bin, bins)
    gaps: list[int] = []
    bins = 0

    def free(gap: int, first: int, n: int) -> None:
        if gap and n:
            if gap not in room:
                insort(gaps, gap)
            room.setdefault(gap, []).append((first, n))

    def put(size: int, n: int, first: int, each: int, offset: int) -> None:
        rows.append((size, ranks[size], n, first, each, offset))
        ranks[size] += n
        left[size] -= n

    large = sorted(s for s in left if 3 * s > capacity)
    for size in reversed(large):
        while left[size]:
            k = bisect_left(large, capacity - size + 1) - 1
            while k >= 0 and (large[k] > size or left[large[k]] < 1 + (large[k] == size)):
                k -= 1
            if k < 0:
                n = left[size]
                put(size, n, bins, 1, 0)
                free(capacity - size, bins, n)
            else:
                mate = large[k]
                n = left[size] // 2 if mate == size else min(left[size], left[mate])
                put(size, n, bins, 1, 0)
                put(mate, n, bins, 1, size)
                free(capacity - size - mate, bins, n)
            bins += n
    for size in sorted((s for s in left if 3 * s <= capacity), reverse=True):
        while left[size]:
            k = bisect_left(gaps, size)
            if k == len(gaps):
                gap, first, n = capacity, bins, -(-left[size] // (capacity // size))
                bins += n
            else:
                gap = gaps[k]
                first, n = room[gap].pop()
                if not room[gap]:
                    del room[gap], gaps[k]
            each = gap // size
            full = min(n, left[size] // each)
            if full:
                put(size, full * each, first, each, capacity - gap)
                free(gap - each * size, first, full)
            if full < n and left[size]:
                rest = left[size]
                put(size, rest, first + full, rest, capacity - gap)
                free(gap - rest * size, first + full, 1)
                full += 1
            free(gap, first + full, n - full)
    return rows


def tokenised_pieces(docs: DataFrame, capacity: int, vocabulary: str, end_id: int, keep_ids: bool) -> DataFrame:
    """A row for each piece, with its rank among the task's pieces of that length."""
    spark = docs.sparkSession
    merges = MergeTable(vocabulary)
    table = spark.sparkContext.broadcast((
        {b: i for i, b in enumerate(merges.token_bytes) if i not in merges.added.values()}, merges.added))
    fields = [("doc_id", pa.int64()), ("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int64()),
              ("ids_crc32", pa.int64()), ("task", pa.int32()), ("local_rank", pa.int64())]
    fields += [("token_ids", pa.list_(pa.int32()))] * keep_ids
    schema = pa.schema(fields)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import tiktoken
        from pyspark import TaskContext

        ranks, added = table.value
        encoding = tiktoken.Encoding("pieces", pat_str=SPLIT.pattern, mergeable_ranks=ranks, special_tokens=added)
        task, seen = TaskContext.get().partitionId(), np.zeros(capacity + 1, np.int64)
        rows: list[tuple] = []

        def stored() -> pa.RecordBatch:
            columns = zip(*rows, strict=True) if rows else [()] * len(schema)
            batch = pa.RecordBatch.from_arrays([pa.array(list(c), f.type) for c, f in zip(columns, schema, strict=True)], schema=schema)
            rows.clear()
            return batch

        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                ids = np.append(encoding.encode_to_numpy(text.as_py() or "", allowed_special="all"), end_id).astype("<u4")
                start, length, piece = 0, len(ids) % capacity or capacity, 0
                while start < len(ids):
                    part = ids[start:start + length]
                    row = (doc_id, piece, start, length, zlib.crc32(part.tobytes()), task, int(seen[length]))
                    rows.append((*row, part.astype(np.int32)) if keep_ids else row)
                    seen[length] += 1
                    start, length, piece = start + length, capacity, piece + 1
                    if len(rows) == PIECES_AT_ONCE:
                        yield stored()
        yield stored()
        pa.default_memory_pool().release_unused()  # the worker lives on

    ddl = "doc_id long, piece int, start long, length long, ids_crc32 long, task int, local_rank long"
    return docs.mapInArrow(cut, ddl + ", token_ids array<int>" * keep_ids)


def pack_documents(docs: DataFrame, capacity: int = SEQUENCE, vocabulary: str | None = None, end_id: int = 0,
                   keep_ids: bool = False) -> DataFrame:
    """Place every document in sequences of at most ``capacity`` tokens.

    A document is its text's ids and then ``end_id``; a null or empty text is
    ``end_id`` alone.  Only documents longer than a sequence are cut: the first
    piece takes the remainder, the others are full.  One row for each piece:
    ``doc_id, piece, start, length, ids_crc32, sequence_id, offset``, and
    ``token_ids`` if ``keep_ids``.  Repeated rows are packed each; an empty
    table gives no rows.
    """
    spark = docs.sparkSession
    ship_package(spark)
    pieces = cut_lineage(tokenised_pieces(docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")),
                                          capacity, vocabulary or default_vocabulary(), end_id, keep_ids))
    # One small row for each task and length; the table above has fixed both.
    held = pieces.groupBy("length", "task").agg(F.count(F.lit(1)).alias("n"))
    before = F.sum("n").over(Window.partitionBy("length").orderBy("task")) - F.col("n")
    held = cut_lineage(held.select("length", "task", "n", before.alias("before")))
    counts = {r["length"]: r["n"] for r in held.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    plan = np.array(plan_bins(counts, capacity), np.int64).reshape(-1, 6)
    plan = spark.sparkContext.broadcast(plan[np.lexsort((plan[:, 1], plan[:, 0]))])

    @F.pandas_udf("struct<sequence_id long, offset long>")
    def place(length: pd.Series, rank: pd.Series) -> pd.DataFrame:
        rows = plan.value
        size, rank = length.to_numpy(), rank.to_numpy()
        # Rows are ordered by length, then rank: one number orders them alike.
        step = int(max(rows[:, 1].max(initial=0), rank.max(initial=0))) + 1
        row = rows[np.searchsorted(rows[:, 0] * step + rows[:, 1], size * step + rank, "right") - 1]
        along = rank - row[:, 1]
        return pd.DataFrame({"sequence_id": row[:, 3] + along // row[:, 4],
                             "offset": row[:, 5] + along % row[:, 4] * size})

    columns = [c for c in pieces.columns if c not in ("task", "local_rank")]
    before_rank = held.drop("n")
    if held.count() <= BROADCAST_ROWS:  # else both sides are shuffled, tokens included
        before_rank = F.broadcast(before_rank)
    return (pieces.join(before_rank, ["length", "task"])
            .withColumn("at", place("length", F.col("before") + F.col("local_rank")))
            .select(*columns[:5], "at.sequence_id", "at.offset", *columns[5:]))
