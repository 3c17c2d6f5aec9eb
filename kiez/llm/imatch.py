"""I-Match fingerprints from randomised lexicon subsets.

The lexicon holds the terms whose inverse document frequency lies in a band:
neither so common that every text has them nor so rare that one edit changes
them all.  Subsets of the lexicon are drawn by hash at several densities.  For each
subset, the text's distinct terms in it are sorted and hashed together.  Sparse
subsets survive edits of long texts and dense ones tell short texts apart.

A band that starts at a document share of ``s`` holds at most ``m / s`` terms,
where ``m`` is the mean number of distinct terms in a text, however many
documents there are.  So the lexicon can be sent to every executor.
"""

import hashlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kiez.session import ship_package

RAREST, MOST_COMMON = 0.002, 0.2  # shares of documents; the band in terms of document frequency
SUBSETS = 16
DENSITIES = (16, 64, 256, 1024)  # a subset holds one term in so many
COUNTED_TERMS = 1_000_000
KNOWN_TERMS = 1_000_000
RUNS_PER_PARTITION = 8
# Lower-cases A-Z and blanks all other ASCII characters but digits and letters.
TERM_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 else 32 for b in range(256))


def text_terms(text: str) -> set[bytes]:
    return set(text.encode().translate(TERM_BYTES).split())


def fit_lexicon(docs: DataFrame, rarest: float = RAREST, most_common: float = MOST_COMMON) -> np.ndarray:
    """Sorted hashes of the terms that between ``rarest`` and ``most_common`` of all documents hold."""
    ship_package(docs.sparkSession)
    schema = pa.schema([("term", pa.int64()), ("documents", pa.int64())])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: Counter = Counter()

        def rows() -> pa.RecordBatch:
            terms = np.fromiter(map(xxhash.xxh64_intdigest, held), np.uint64, len(held)).view(np.int64)
            return pa.RecordBatch.from_arrays([pa.array(terms), pa.array(list(held.values()), pa.int64())], schema=schema)

        total = 0
        for batch in batches:
            total += len(batch)
            for text in batch.column(0):
                held.update(text_terms(text.as_py() or ""))
                if len(held) > COUNTED_TERMS:
                    yield rows()
                    held.clear()
        yield rows()
        yield pa.RecordBatch.from_arrays([pa.array([None], pa.int64()), pa.array([total], pa.int64())], schema=schema)

    counts = docs.select(F.col("text").cast("string")).mapInArrow(count, "term long, documents long")
    counts = counts.groupBy("term").agg(F.sum("documents").alias("documents")).persist()
    total = counts.where("term IS NULL").first()
    n = total["documents"] if total else 0
    band = counts.where("term IS NOT NULL").where(F.col("documents").between(rarest * n, most_common * n))
    terms = np.sort(band.select("term").toPandas()["term"].to_numpy(np.int64).view(np.uint64))
    counts.unpersist()
    return terms


class Fingerprinter:
    """Writes a text's fingerprint: four hex digits for each subset, 0000 if no term of it occurs.

    A text without any term of the lexicon is told apart by all its terms, hashed anew for each subset.
    """

    def __init__(self, lexicon: np.ndarray):
        self.lexicon = lexicon
        self.subsets: dict[bytes, tuple[int, ...]] = {}

    def _learn(self, terms: list[bytes]) -> None:
        if len(self.subsets) + len(terms) > KNOWN_TERMS:
            self.subsets.clear()
        hashes = np.fromiter(map(xxhash.xxh64_intdigest, terms), np.uint64, len(terms))
        at = np.searchsorted(self.lexicon, hashes)
        known = np.append(self.lexicon, np.uint64(0))[at] == hashes
        for term, inside in zip(terms, (known & (at < len(self.lexicon))).tolist(), strict=True):
            drawn = []
            for level, one_in in enumerate(DENSITIES if inside else ()):
                if (subset := xxhash.xxh64_intdigest(term, level + 1) % one_in) < SUBSETS:
                    drawn.append(level * SUBSETS + subset)
            self.subsets[term] = tuple(drawn)

    def __call__(self, text: str) -> str:
        terms = text_terms(text)
        if unknown := [t for t in terms if t not in self.subsets]:
            self._learn(unknown if len(self.subsets) + len(unknown) <= KNOWN_TERMS else list(terms))
        drawn: dict[int, list[bytes]] = {}
        for term in sorted(t for t in terms if self.subsets[t]):
            for subset in self.subsets[term]:
                drawn.setdefault(subset, []).append(term)
        marks = ["0000"] * (SUBSETS * len(DENSITIES))
        if terms and not drawn:
            own = b" ".join(sorted(terms))
            return "".join(f"{xxhash.xxh32_intdigest(own, k) % 65_535 + 1:04x}" for k in range(len(marks)))
        for subset, held in drawn.items():
            marks[subset] = f"{xxhash.xxh32_intdigest(b' '.join(held)) % 65_535 + 1:04x}"
        return "".join(marks)


def likeness(a: str, b: str) -> float:
    """Share of subsets with equal hashes, at the density that shows most; 1 for equal fingerprints.

    Only subsets that a term of either text is in count, and only densities with a
    quarter of such subsets.
    """
    if a == b:
        return 1.0
    best = 0.0
    for level in range(0, len(a), 4 * SUBSETS):
        pairs = [(a[k:k + 4], b[k:k + 4]) for k in range(level, level + 4 * SUBSETS, 4)]
        used = [x == y for x, y in pairs if x != "0000" or y != "0000"]
        if 4 * len(used) >= SUBSETS:
            best = max(best, sum(used) / len(used))
    return best


def with_fingerprint(docs: DataFrame, lexicon: np.ndarray, text: str = "text", name: str = "fingerprint") -> DataFrame:
    """Add each text's fingerprint; null counts as empty.  Equal texts have equal fingerprints."""
    ship_package(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(lexicon)

    @F.pandas_udf("string")
    def fingerprint(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        mark = Fingerprinter(shared.value)
        for batch in batches:
            yield batch.map(lambda t: mark(t or ""))

    return docs.withColumn(name, fingerprint(F.col(text).cast("string")))


def _with_followers(docs: DataFrame) -> DataFrame:
    """``docs`` in runs by descending ``doc_id``: columns ``run, guest, doc_id, text``.

    Each run ends with a guest row, the document that follows its last one.
    After the very last comes the first.
    """
    spark = docs.sparkSession
    runs = RUNS_PER_PARTITION * int(spark.conf.get("spark.sql.shuffle.partitions"))
    docs = docs.withColumn("rank", F.coalesce(F.col("doc_id"), F.lit(-2**63)))
    limits = np.unique(docs.select("doc_id").approxQuantile("doc_id", [i / runs for i in range(1, runs)], 0.1 / runs)).astype(np.int64)

    @F.pandas_udf("int")
    def run_of(rank: pd.Series) -> pd.Series:
        return pd.Series((len(limits) - np.searchsorted(limits, rank.to_numpy(), "left")).astype(np.int32))

    docs = docs.withColumn("run", run_of("rank"))
    heads = [(r["run"], r["head"]) for r in docs.select("run", "rank").groupBy("run").agg(F.max("rank").alias("head")).orderBy("run").collect()]
    before = {head: heads[k - 1][0] for k, (_, head) in enumerate(heads)}

    @F.pandas_udf("array<int>")
    def places(rank: pd.Series, run: pd.Series) -> pd.Series:
        return pd.Series([[r, before[k]] if k in before else [r] for k, r in zip(rank.tolist(), run.tolist(), strict=True)])

    return docs.select("doc_id", "text", "rank", F.posexplode(places("rank", "run")).alias("guest", "run"))


def compare_with_next(docs: DataFrame, lexicon: np.ndarray) -> DataFrame:
    """Fingerprints of ``docs`` (``doc_id, text``, no null texts), of their edited texts, and how alike they are.

    The edited text has, in place of its last third, as many characters from the start of the next
    document by descending id.  Rows that share an id follow each other in the order of their texts;
    a single document follows itself.
    """
    ship_package(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(lexicon)
    schema = pa.schema([("doc_id", pa.int64()), ("n_chars", pa.int64()), ("edited_sha256", pa.string()), ("fingerprint", pa.string()),
                        ("edited_fingerprint", pa.string()), ("near_edited", pa.float64()), ("near_next", pa.float64())])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        mark = Fingerprinter(shared.value)
        held = None  # run, id, text and fingerprint of the document before
        for batch in batches:
            rows: list[tuple] = []
            ids, guests, runs = (batch.column(k).to_pylist() for k in (0, 2, 3))
            for doc_id, text, guest, run in zip(ids, batch.column(1), guests, runs, strict=True):
                text = text.as_py()
                if guest and (held is None or held[0] != run):
                    continue
                own = mark(text)
                if held and held[0] == run:
                    _, before_id, before, fingerprint = held
                    third = len(before) // 3
                    edited = before[:len(before) - third] + text[:third]
                    changed = mark(edited)
                    rows.append((before_id, len(before), hashlib.sha256(edited.encode()).hexdigest(), fingerprint, changed,
                                 likeness(fingerprint, changed), likeness(fingerprint, own)))
                held = None if guest else (run, doc_id, text, own)
            columns = zip(*rows, strict=True) if rows else [()] * len(schema)
            yield pa.RecordBatch.from_arrays([pa.array(list(c), f.type) for c, f in zip(columns, schema, strict=True)],
                                             schema=schema)

    ordered = (_with_followers(docs).repartition("run").sortWithinPartitions("run", "guest", F.desc("rank"), "text")
               .select("doc_id", "text", "guest", "run"))
    return ordered.mapInArrow(compare, "doc_id long, n_chars long, edited_sha256 string, fingerprint string, "
                                       "edited_fingerprint string, near_edited double, near_next double")
