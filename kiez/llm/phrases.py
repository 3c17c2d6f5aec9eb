"""Phrases whose words keep together, mined exactly after Toivonen (1996).

A sample of the texts proposes frequent phrases.  One pass over all texts then counts the
proposed ones and their negative border: phrases that weren't proposed although both of
their parts without the last or the first word were.  A phrase can't be more frequent than its parts, so if
the border holds no frequent phrase, none is missing.  If it does, another pass counts
everything that these may be part of.

Tasks know the proposed phrases by the bits of a filter of fixed size.  A wrong bit makes a
phrase be counted in vain; it never changes a count.
"""

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kiez.session import cut_lineage, ship_package

MAX_WORDS = 4
MIN_COUNT = 30
MOST_SHARE = 80  # percent of a phrase's places that a longer one may cover
TOP = 2000
SAMPLE_PERCENT = 10
SLICE_BYTES = 2**21
SLOTS = 2**27  # bits of a filter
PART_BITS = 2**15
TOP_PARTS = 64

WORD, GAP, END = 0, 1, 2
KINDS = np.zeros(256, np.uint8)
KINDS[[0x20, 0x09]] = GAP
KINDS[list(b".,;:!?\x0a\x0b\x0c\x0d")] = END
LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A"):ord("Z") + 1] += 32

KEY = ["lang", "phrase", "size", "slot"]


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ x >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ x >> np.uint64(32)


def _slots(hashes: np.ndarray, bits: np.ndarray) -> np.ndarray:
    return (hashes & np.uint64(8 * len(bits) - 1)).astype(np.int64)


def _in(bits: np.ndarray, slots: np.ndarray) -> np.ndarray:
    return bits[slots >> 3] >> (slots & 7).astype(np.uint8) & 1 > 0


class Words:
    """The words of a stretch of text, numbered, with the piece and the language that each stands in."""

    def __init__(self, text: np.ndarray, lang: np.ndarray):
        """``text``: bytes; ``lang``: number of the language at each start of a word, as a function of its place."""
        kinds = KINDS[text]
        inside = np.concatenate([[False], kinds == WORD, [False]])
        starts = np.flatnonzero(inside[1:-1] & ~inside[:-2])
        lengths = np.flatnonzero(inside[1:-1] & ~inside[2:]) + 1 - starts
        data = LOWER[text[inside[1:-1]]]
        offsets = np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32)
        words = pa.Array.from_buffers(pa.binary(), len(starts), [None, pa.py_buffer(offsets), pa.py_buffer(data)]).dictionary_encode()
        self.number = words.indices.to_numpy().astype(np.int64)
        self.texts = words.dictionary
        self.hashes = pd.util.hash_array(self.texts.to_numpy(zero_copy_only=False), categorize=False)
        self.piece = np.cumsum(kinds == END, dtype=np.int32)[starts]
        self.lang = lang(starts)


def count_slice(words: Words, langs: list[str], known: np.ndarray, fresh: np.ndarray | None, often: np.ndarray | None,
                slots_only: bool, deep: bool) -> Iterator[pa.RecordBatch]:
    """Counts of the phrases whose parts are in ``known`` and, if given, at least one of them in ``fresh``.

    Without ``fresh`` every word is counted, too, and the empty phrase, which stands at each word.
    With ``deep``, whatever holds a phrase of ``fresh`` may be a part of longer ones, too.
    Phrases outside ``often`` are passed over.  With ``slots_only`` the phrases' texts are left out.
    """
    count = len(words.number)
    if not count:
        return
    names = pa.array(langs, pa.string())
    seeds = pd.util.hash_array(np.array(langs, object), categorize=False)

    def counted(size: int, at: np.ndarray, ids: np.ndarray, slots: np.ndarray) -> pa.RecordBatch:
        n = np.bincount(ids)
        first = np.zeros(len(n), np.int64)
        first[ids[::-1]] = np.arange(len(ids))[::-1]
        held = np.flatnonzero(n)
        n, place = n[held], first[held]
        if slots_only:
            return pa.RecordBatch.from_arrays([pa.array(slots[place], pa.int32()), pa.array(n)], names=["slot", "n"])
        parts = [words.texts.take(pa.array(words.number[at[place] + k])) for k in range(size)]
        phrase = pc.binary_join_element_wise(*parts, b" ") if size else pa.array([b""] * len(n), pa.binary())
        columns = [names.take(pa.array(words.lang[at[place]])), phrase.view(pa.string()),
                   *(pa.array(c, pa.int32()) for c in (np.full(len(n), size), slots[place])), pa.array(n)]
        return pa.RecordBatch.from_arrays(columns, names=[*KEY, "n"])

    if fresh is None and not slots_only:
        yield counted(0, np.arange(count), words.lang, np.zeros(count, np.int64))
    usable, new = np.ones(count, bool), None
    ids, hashes = words.lang.copy(), seeds[words.lang]
    for size in range(1, min(MAX_WORDS, count) + 1):
        last = count - size + 1
        if size == 1:
            at = np.arange(count)
        else:
            at = np.flatnonzero(usable[:last] & usable[1:last + 1] & (words.piece[:last] == words.piece[size - 1:]))
        ending = words.number[at + size - 1]
        hashes[at] = _mixed(hashes[at] + words.hashes[ending])
        slots = _slots(hashes[at], known)
        wanted = _in(often, slots) if often is not None else np.ones(len(at), bool)
        if fresh is None:  # parts of what is often met are so, too
            at, ending, slots = at[wanted], ending[wanted], slots[wanted]
        if not len(at):
            return
        ids[at] = pd.factorize(ids[at] * len(words.texts) + ending)[0]
        usable = np.zeros(count, bool)
        usable[at] = _in(known, slots)
        if fresh is None:
            yield counted(size, at, ids[at], slots)
            continue
        holds = new[at] | new[at + 1] if new is not None else np.zeros(len(at), bool)
        if len(some := np.flatnonzero(holds & wanted)):
            yield counted(size, at[some], ids[at[some]], slots[some])
        new = np.zeros(count, bool)
        new[at] = _in(fresh, slots) | holds & deep
        usable |= new & deep


def _slices(text: np.ndarray, size: int) -> Iterator[tuple[int, int]]:
    """Stretches of about ``size`` bytes that end where a piece does."""
    at = 0
    while at < len(text):
        end = min(len(text), at + size)
        while end < len(text):
            ends = np.flatnonzero(KINDS[text[end:end + size]] == END)
            if len(ends):
                end += int(ends[0]) + 1
                break
            end = min(len(text), end + size)
        yield at, end
        at = end


def filter_bits(phrases: DataFrame | None) -> bytes:
    """The filter that holds these phrases, compressed; its size doesn't depend on their number."""
    bits = np.zeros(SLOTS // 8, np.uint8)
    if phrases is None:
        return zlib.compress(bits, 1)
    rows = (phrases.select(F.floor(F.col("slot") / PART_BITS).alias("part"), F.pmod("slot", F.lit(PART_BITS)).cast("long").alias("bit"))
            .groupBy("part").agg(F.bitmap_construct_agg("bit").alias("bits")))
    for r in rows.collect():
        held = np.frombuffer(r["bits"], np.uint8)
        bits[r["part"] * PART_BITS // 8:][:len(held)] = held
    return zlib.compress(bits, 1)


def count_phrases(docs: DataFrame, known: DataFrame | None, fresh: DataFrame | None, min_count: int, many: bool, deep: bool) -> DataFrame:
    """Stored table of the phrases found ``min_count`` times, as ``count_slice`` chooses them.

    Columns: ``KEY``, ``n``, and ``is_new``, whether ``known`` lacks the phrase.  If ``many`` phrases
    are to be counted, they are counted by their slots first, and only those whose slot is met ``min_count``
    times by their texts.
    """
    context, slice_bytes = docs.sparkSession.sparkContext, SLICE_BYTES
    chosen = [filter_bits(known), filter_bits(fresh) if fresh is not None else None]

    def count(often: bytes | None, slots_only: bool, store):
        filters = context.broadcast([*chosen, often])

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            bits = [np.frombuffer(zlib.decompress(f), np.uint8) if f else None for f in filters.value]
            for batch in batches:
                texts = batch.column("text")
                offsets = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset:texts.offset + len(texts) + 1]
                if not len(texts) or offsets[0] == offsets[-1]:
                    continue
                text = np.frombuffer(texts.buffers()[2], np.uint8)[offsets[0]:offsets[-1]]
                starts = offsets - offsets[0]
                lang = batch.column("lang").dictionary_encode()
                of_text, langs = lang.indices.to_numpy().astype(np.int64), lang.dictionary.to_pylist()
                for at, end in _slices(text, slice_bytes):
                    words = Words(text[at:end], lambda places, at=at: of_text[np.searchsorted(starts, places + at, "right") - 1])
                    yield from count_slice(words, langs, *bits, slots_only, deep)

        key = ["slot"] if slots_only else KEY
        schema = "slot int, n long" if slots_only else "lang string, phrase string, size int, slot int, n long"
        found = store(docs.mapInArrow(run, schema).groupBy(key).agg(F.sum("n").alias("n")).where(F.col("n") >= min_count))
        filters.destroy()
        return found

    def marked(found: DataFrame) -> DataFrame:
        if known is None:
            return cut_lineage(found.withColumn("is_new", F.lit(True)))
        old = known.select("lang", "phrase", F.lit(False).alias("is_new"))
        return cut_lineage(found.join(old, ["lang", "phrase"], "left").fillna(True, "is_new"))

    return count(count(None, True, filter_bits) if many else None, False, marked)


def frequent_phrases(docs: DataFrame, min_count: int, proposed: DataFrame | None = None) -> DataFrame:
    """``KEY`` and ``n`` of every phrase of up to ``MAX_WORDS`` words found ``min_count`` times in its language.

    ``docs`` has ``lang`` and ``text``, which ends a piece.  Whatever was proposed, the result is exact.
    """
    deep = proposed is not None
    found = counted = count_phrases(docs, proposed, None, min_count, many=deep, deep=deep)
    while not (fresh := counted.where("is_new")).where(F.col("size").between(1, MAX_WORDS - 1)).isEmpty():
        counted = count_phrases(docs, found, fresh, min_count, many=not deep, deep=deep)
        found = found.unionByName(counted.where("is_new"))
        if deep:  # Any phrase still missing would hold one that the border lacked; all of those have been counted now.
            break
    return cut_lineage(found.drop("is_new"))


def _decimal(column: str | Column) -> Column:
    return (F.col(column) if isinstance(column, str) else column).cast("decimal(20,0)")


def mine_phrases(docs: DataFrame, min_count: int = MIN_COUNT, most_share: int = MOST_SHARE, top: int = TOP) -> DataFrame:
    """``lang, rank, phrase, a, l, r, n, score``: the phrases of each language whose words keep together most.

    ``docs`` has ``text`` and ``lang``; a null text is empty and a null language ``und``.  ``a`` counts the
    phrase, ``l`` and ``r`` its two parts at the weakest cut, ``n`` all words.  The score is
    ``2000000 * a / (l + r)``, rounded down.  A phrase is left out if a longer one that
    holds it stands at ``most_share`` percent of its places or more.
    """
    ship_package(docs.sparkSession)
    rows = docs.select(F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang"),
                       F.concat(F.coalesce(F.col("text").cast("string"), F.lit("")), F.lit("\n")).alias("text"))
    sample = rows.where(F.pmod(F.xxhash64("text"), F.lit(100)) < SAMPLE_PERCENT)
    proposed = frequent_phrases(sample, max(2, min_count * SAMPLE_PERCENT // 100))
    counts = frequent_phrases(rows, min_count, proposed)

    words = F.split("phrase", " ", -1)
    several = counts.where("size > 1").select("lang", "phrase", "size", "n", words.alias("w"))
    part = counts.where("size > 0").select("lang", F.col("phrase").alias("part"), F.col("n").alias("of_part"))
    cuts = several.select("lang", "phrase", F.col("n").alias("a"), "w", F.explode(F.expr("sequence(1, size - 1)")).alias("k"))
    joined = lambda first, length: F.array_join(F.slice("w", first, length), " ")
    cuts = (cuts.withColumn("part", joined(F.lit(1), F.col("k"))).join(part, ["lang", "part"]).withColumnRenamed("of_part", "l")
            .withColumn("part", joined(F.col("k") + 1, F.size("w") - F.col("k"))).join(part, ["lang", "part"]).withColumnRenamed("of_part", "r"))
    cuts = cuts.withColumn("score", F.expr("CAST(2000000 AS decimal(7,0)) * CAST(a AS decimal(20,0)) div (CAST(l AS decimal(20,0)) + CAST(r AS decimal(20,0)))"))
    weakest = cuts.groupBy("lang", "phrase").agg(F.min(F.struct("score", "k", "a", "l", "r")).alias("c")).select("lang", "phrase", "c.*")

    inner = several.where("size > 2").select("lang", "n", "w", F.expr("explode(sequence(2, size - 1))").alias("length"))
    inner = inner.select("lang", "n", F.explode(F.expr("transform(sequence(1, size(w) - length + 1), i -> array_join(slice(w, i, length), ' '))")).alias("phrase"))
    longer = inner.groupBy("lang", "phrase").agg(F.max("n").alias("longer"))
    kept = weakest.join(longer, ["lang", "phrase"], "left").where(
        F.col("longer").isNull() | (_decimal("longer") * 100 < _decimal("a") * most_share))

    # Each language is cut down in parts first, so that no task sorts all of its phrases.
    order = [F.desc("score"), F.desc("a"), "phrase"]
    best = kept.withColumn("part", F.pmod(F.xxhash64("phrase"), F.lit(TOP_PARTS)))
    best = best.withColumn("rank", F.row_number().over(Window.partitionBy("lang", "part").orderBy(*order))).where(F.col("rank") <= top)
    best = best.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order))).where(F.col("rank") <= top)
    total = counts.where("size = 0").select("lang", F.col("n").alias("n"))
    return best.join(total, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
