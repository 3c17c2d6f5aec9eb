"""Removal of passages that stand in earlier documents, by hashes of runs of words.

A text is cut after clauses and, where none ends within ``CUT_WORDS`` words, after the
word with the smallest hash.  A cut depends only on the words close by, so a copied
passage is cut alike whatever surrounds it.  From each cut to the next one that is
``min_words`` words away, and back from the ends of clauses, the words are hashed as one run, and each hash
keeps only its earliest place by document id and position.  Later runs are removed,
and their places in the original text returned.  So all that goes stood together
earlier, and any copy of ``min_words + 2 * CUT_WORDS`` words is found.  Of a copy that begins or
ends inside a clause, up to ``2 * CUT_WORDS`` words stay there.

In scripts without spaces each character counts as a word.
"""

import unicodedata
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kiez.session import cut_lineage, ship_package

MIN_WORDS = 25
CUT_WORDS = 8  # a power of two
RUNS_AT_ONCE = 50_000
PIECE = 1_000_000
LONGEST_WORD = 1000
CLAUSE_ENDS = "\n.!?,;:\u3002\uff01\uff1f\uff0c\uff1b\uff1a\u3001\uff0e\uff61\uff64\u0964\u060c\u061f"
# Thai to Tibetan, Burmese, Khmer, kana and Chinese characters.
UNSPACED = ((0xE00, 0xFFF), (0x1000, 0x109F), (0x1780, 0x17FF), (0x3040, 0x30FF), (0x3400, 0x4DBF), (0x4E00, 0x9FFF),
            (0xF900, 0xFAFF), (0x20000, 0x323AF))
LETTER, ALONE, ENDS = 1, 2, 4
LAST_LETTER = 0x323AF
BASE = 0x9E3779B97F4A7C15
SLOTS = 2**28  # bits of the filter for hashes that occur again


def mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ x >> np.uint64(30)) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ x >> np.uint64(27)) * np.uint64(0x94D049BB133111EB)
    return x ^ x >> np.uint64(31)


@cache
def characters() -> tuple[np.ndarray, np.ndarray]:
    """Kind and hash of each character; upper and lower case have one hash, and all but letters, digits and marks 0."""
    kinds, lower = np.zeros(LAST_LETTER + 2, np.uint8), np.zeros(LAST_LETTER + 2, np.uint64)
    for code in range(LAST_LETTER + 1):
        c = chr(code)
        if c == "_" or unicodedata.category(c)[0] in "LNM":
            kinds[code], lower[code] = LETTER, ord(c.lower()[0])
    for first, last in UNSPACED:
        kinds[first:last + 1] |= (kinds[first:last + 1] & LETTER) * ALONE
    kinds[[ord(c) for c in CLAUSE_ENDS]] = ENDS
    return kinds, np.where(kinds & LETTER, mixed(lower + np.uint64(BASE)), np.uint64(0))


@cache
def powers(bits: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``2 ** bits`` powers of ``BASE`` and of its inverse, modulo ``2 ** 64``."""
    steps = np.full((2, 2**bits), BASE, np.uint64)
    steps[1] = pow(BASE, -1, 2**64)
    steps[:, 0] = 1
    return tuple(np.cumprod(steps, axis=1, dtype=np.uint64))


def text_words(text: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and hash of each word, and whether a clause ends after it."""
    kinds, values = characters()
    found, at = [], 0
    while at < len(text):
        end = at + PIECE
        while end < min(len(text), at + PIECE + LONGEST_WORD) and text[end].isalnum():
            end += 1
        codes = np.minimum(np.frombuffer(text[at:end].encode("utf-32-le", "replace"), np.uint32), LAST_LETTER + 1)
        kind = kinds[codes]
        letter, alone = kind & LETTER > 0, kind & ALONE > 0
        begins = letter.copy()
        begins[1:] &= ~letter[:-1] | alone[1:] | alone[:-1]
        if len(starts := np.flatnonzero(begins)):
            up, down = powers(max(12, len(codes).bit_length()))
            hashes = mixed(np.add.reduceat(values[codes] * up[:len(codes)], starts) * down[starts])
            found.append((starts + at, hashes, np.maximum.reduceat(kind, starts) >= ENDS))
        at = end
    if not found:
        return np.empty(0, np.int64), np.empty(0, np.uint64), np.empty(0, bool)
    return tuple(np.concatenate(c) for c in zip(*found, strict=True))


def smallest_nearby(values: np.ndarray) -> np.ndarray:
    """Whether each value is the smallest of any ``CUT_WORDS`` in a row."""
    least, step = values, 1
    while step < CUT_WORDS:
        least = np.minimum(least[:-step], least[step:])
        step *= 2
    edge = np.zeros(CUT_WORDS - 1, np.uint64)
    most, step = np.concatenate([edge, least, edge]), 1
    while step < CUT_WORDS:
        most = np.maximum(most[:-step], most[step:])
        step *= 2
    return most == values


def text_runs(text: str, min_words: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and hash of each run of words, in an order that depends on the text alone."""
    starts, hashes, ends = text_words(text)
    n = len(starts)
    if n < max(min_words, 1):
        return np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, np.int64)
    inner = ends if n < CUT_WORDS else ends | smallest_nearby(np.where(ends, np.uint64(0), hashes))
    cuts = np.concatenate([[0], np.flatnonzero(inner[:-1]) + 1, [n]])
    # The nearest cut far enough ahead of each, and behind each clause's end; a run found both ways counts once.
    ahead = np.searchsorted(cuts, cuts + max(min_words, 1))
    behind = np.searchsorted(cuts, cuts - max(min_words, 1), "right") - 1
    first, last = np.flatnonzero(ahead < len(cuts)), np.flatnonzero((behind >= 0) & np.append(ends[cuts[:-1] - 1], True))
    last = last[ahead[behind[last]] != last]
    begin, end = cuts[np.append(first, behind[last])], cuts[np.append(ahead[first], last)]
    up, down = powers(max(12, n.bit_length()))
    sums = np.append(np.uint64(0), np.cumsum(hashes * up[:n], dtype=np.uint64))
    places = np.concatenate([[0], starts[1:], [len(text)]])
    return places[begin], places[end], mixed((sums[end] - sums[begin]) * down[begin]).view(np.int64)


def repeated_spans(text: str, later: np.ndarray, min_words: int) -> list[tuple[int, int]]:
    """Spans of the text that its runs in ``later`` cover, each given as its place and half of its hash."""
    starts, ends, hashes = text_runs(text, min_words)
    spans: list[tuple[int, int]] = []
    known = np.isin(np.arange(len(hashes)) << 32 | hashes & 2**32 - 1, later)
    for start, end in sorted(zip(starts[known].tolist(), ends[known].tolist(), strict=True)):
        if spans and start <= spans[-1][1]:
            spans[-1] = spans[-1][0], max(end, spans[-1][1])
        else:
            spans.append((start, end))
    return spans


def run_hashes(docs: DataFrame, min_words: int) -> DataFrame:
    """``doc_id, place, run`` for each run of ``docs`` (``doc_id, text``) whose hash may occur again.

    Hashes are counted first, and a bit is set for each that occurs again.  So few others are
    sorted together with their places.
    """
    schema = pa.schema([("doc_id", pa.int64()), ("place", pa.int32()), ("run", pa.int64())])

    def cut(batches: Iterator[pa.RecordBatch], again: np.ndarray | None) -> Iterator[pa.RecordBatch]:
        held: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []

        def stored() -> pa.RecordBatch:
            columns = [np.concatenate(c) for c in zip(*held, strict=True)] if held else [[]] * 3
            held.clear()
            batch = pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema, strict=True)], schema=schema)
            return batch if again is not None else batch.select(["run"])

        size = 0
        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                runs = text_runs(text.as_py(), min_words)[2]
                places = np.arange(len(runs), dtype=np.int32)
                if again is not None:
                    slots = runs & SLOTS - 1
                    places = np.flatnonzero(again[slots >> 3] >> (slots & 7).astype(np.uint8) & 1).astype(np.int32)
                held.append((np.full(len(places), doc_id, np.int64), places, runs[places]))
                size += len(places)
                if size >= RUNS_AT_ONCE:
                    yield stored()
                    size = 0
        yield stored()

    counted = docs.mapInArrow(lambda batches: cut(batches, None), "run long").groupBy("run").count().where("count > 1")
    slot = F.pmod("run", F.lit(SLOTS))
    bits = (counted.select(F.floor(slot / 2**15).alias("part"), F.pmod(slot, F.lit(2**15)).alias("bit"))
            .groupBy("part").agg(F.bitmap_construct_agg("bit").alias("bits")))
    again = np.zeros(SLOTS // 8, np.uint8)
    for r in bits.collect():
        again[r["part"] * 4096:(r["part"] + 1) * 4096] = np.frombuffer(r["bits"], np.uint8)
    shared = docs.sparkSession.sparkContext.broadcast(again)
    return docs.mapInArrow(lambda batches: cut(batches, shared.value), "doc_id long, place int, run long")


def drop_repeated_passages(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """Remove passages of ``min_words`` words or more that stand earlier, in a smaller ``doc_id`` or further up.

    Adds ``removed``, the spans taken out (``start`` and ``end`` in code points of the
    original text), and replaces ``text`` by what is left.  Null texts stay null.
    Rows that share a ``doc_id`` are one document; rows without one come last,
    as one document.  A column called ``removed`` is replaced.
    """
    ship_package(docs.sparkSession)
    rank = F.coalesce(F.col("doc_id").cast("long"), F.lit(2**63 - 1))
    docs = docs.withColumn("text", F.col("text").cast("string")).withColumn("_rank", rank)
    runs = cut_lineage(run_hashes(docs.where("text IS NOT NULL").select("_rank", "text"), min_words))
    first = (runs.groupBy("run").agg(F.min(F.struct("doc_id", "place")).alias("first"), F.count(F.lit(1)).alias("n"))
             .where("n > 1").select("run", "first"))
    later = (runs.join(first, "run").where("doc_id != first.doc_id OR place != first.place")
             .groupBy(F.col("doc_id").alias("_rank")).agg(F.collect_set(F.expr("shiftleft(CAST(place AS long), 32) | (run & 4294967295)")).alias("_later")))

    @F.udf("array<struct<start int, end int>>", useArrow=True)
    def spans(text, later):
        return repeated_spans(text, np.array(later, np.int64), min_words) if text is not None else []

    cut = docs.join(later, "_rank", "left")
    # Only texts with repeats go to Python; all are shuffled once.
    cut = cut.withColumn("removed", spans(F.when(F.col("_later").isNotNull(), F.col("text")), "_later"))
    # What stays lies between the end of one span and the start of the next.
    left = F.expr("""array_join(transform(sequence(0, size(removed)), i -> substring(text,
        if(i = 0, 1, get(removed, i - 1).end + 1),
        coalesce(get(removed, i).start, length(text)) - if(i = 0, 0, get(removed, i - 1).end))), '')""")
    return cut.withColumn("text", F.when(F.size("removed") == 0, F.col("text")).otherwise(left)).drop("_rank", "_later")
