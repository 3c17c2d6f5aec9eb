"""SimHash near-duplicates, found through a covering code.

A fingerprint has 64 bits, each set if more than half of the text's shingle
hashes have it set.  Fingerprints that differ in few bits are linked.

For a distance of ``d`` bits the fingerprint is cut into ``d // 2 + 1`` blocks,
so two near fingerprints differ in at most one bit of some block.  The anchors of a
block are the words of a Hamming code: each word of the block is at most one
bit away from exactly one anchor (the covering radius).  Every fingerprint has
its home at that anchor and is copied to all anchors within the radius and one
bit more.  So of two near fingerprints, one is sure to be copied to the other's home,
and fingerprints are compared at one anchor at a time.
"""

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kiez.operators.components import connected_components
from kiez.session import cut_lineage, ship_package

SEED = 42
SHINGLE_WORDS = 3
MAX_BITS = 2
HASHES_AT_ONCE = 65_536


def text_fingerprint(text: bytes | None, width: int = SHINGLE_WORDS) -> int:
    """SimHash of a UTF-8 text over shingles of ``width`` words, repeats
    included, as a signed 64-bit number.

    Only A-Z is lower-cased and only ASCII white space parts words.  A text with
    fewer words is one shingle; one without words has the fingerprint 0.
    """
    words = (text or b"").lower().split()
    if not words:
        return 0
    n = max(1, len(words) - width + 1)
    set_bits = np.zeros(64, np.int64)
    for at in range(0, n, HASHES_AT_ONCE):
        part = words[at:at + HASHES_AT_ONCE + width - 1]
        shingles = zip(*(part[i:] for i in range(width)), strict=False) if len(words) >= width else [words]
        hashes = np.array([xxhash.xxh64_intdigest(b" ".join(s), SEED) for s in shingles], "<u8")
        set_bits += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, np.int64)
    return int(np.packbits(2 * set_bits > n, bitorder="little").view("<i8")[0])


def with_fingerprint(docs: DataFrame, width: int = SHINGLE_WORDS, text: str = "text") -> DataFrame:
    """Add ``fingerprint`` (long) to every row."""
    ship_package(docs.sparkSession)

    @F.pandas_udf("long")
    def fingerprint(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series([text_fingerprint(t, width) for t in batch], dtype="int64")

    return docs.withColumn("fingerprint", fingerprint(F.col(text).cast("string").cast("binary")))


def linked_fingerprints(fingerprints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """``(src, dst)``: distinct fingerprints that differ in at most ``max_bits`` bits."""
    blocks = max_bits // 2 + 1
    width = 64 // blocks
    code = (1 << (width + 1).bit_length() - 1) - 1  # length of the longest Hamming code that fits
    index_bits = (blocks - 1).bit_length()

    # The syndrome names the bit in which the block differs from its anchor.
    masks = [sum(1 << p - 1 for p in range(1, code + 1) if p >> j & 1) for j in range(code.bit_length())]
    syndrome = " | ".join(f"shiftleft(bit_count(word & {m}L) & 1, {j})" for j, m in enumerate(masks))
    flip = "shiftrightunsigned(shiftleft(1L, {0}), 1)"  # 0 flips nothing
    words = ", ".join(f"struct({b}L AS block, shiftright(fingerprint, {b * width}) & {(1 << code) - 1}L AS word)"
                      for b in range(blocks))
    parts = (fingerprints.select("fingerprint").distinct()
             .select("fingerprint", F.expr(f"inline(array({words}))"))
             .select("fingerprint", "block", "word", F.expr(syndrome).alias("off")))

    def key(anchor: str) -> Column:
        return F.expr(f"shiftleft({anchor}, {index_bits}) | block").alias("anchor")

    homes = parts.select(F.col("fingerprint").alias("src"), key(f"(word ^ {flip.format('off')})"))
    # Two flips lead to an anchor if their positions combine to the syndrome.
    pairs = f"filter(sequence(0, {code}), i -> i < (i ^ off) OR (off = 0 AND i = 0))"
    copies = (parts.withColumn("i", F.explode(F.expr(pairs)))
              .select(F.col("fingerprint").alias("dst"), key(f"(word ^ {flip.format('i')} ^ {flip.format('(i ^ off)')})")))
    # Spark takes the copies for as small as the fingerprints they come from and would send them all to the driver.
    return (homes.join(copies.hint("merge"), "anchor")
            .where(F.expr(f"src < dst AND bit_count(src ^ dst) <= {max_bits}")).select("src", "dst"))


def _classes(docs: DataFrame, max_bits: int, width: int) -> tuple[DataFrame, DataFrame]:
    """``doc_id, fingerprint, component_id`` of every row, and ``_id, _text`` of each group's first row."""
    marked = cut_lineage(with_fingerprint(docs.select("doc_id", "text").withColumns(_row_key()), width).drop("text"))
    groups = cut_lineage(marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"), F.min(F.struct("_id", "_text")).alias("first")))
    roots = connected_components(linked_fingerprints(groups, max_bits))
    classes = (groups.join(roots.withColumnRenamed("vertex", "fingerprint"), "fingerprint", "left")
               .withColumn("component", F.coalesce("component", "fingerprint")))
    smallest = classes.groupBy("component").agg(F.min("first_id").alias("component_id"), F.min("first").alias("first"))
    labels = classes.select("fingerprint", "component").join(smallest.hint("merge"), "component").select("fingerprint", "component_id")
    rows = marked.join(labels, "fingerprint").select("doc_id", "fingerprint", "component_id")
    return rows, smallest.select("first.*")


def _row_key() -> dict[str, Column]:
    """Columns that tell rows apart by id and text; rows without an id come last."""
    return {"_id": F.coalesce("doc_id", F.lit(2**63 - 1)), "_text": F.xxhash64(F.col("text").cast("string"))}


def near_duplicate_classes(docs: DataFrame, max_bits: int = MAX_BITS, width: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id, fingerprint, component_id`` for every row of ``docs``.

    ``component_id`` is the smallest ``doc_id`` that links lead to, the row's own
    included; it is null only if no document there has an id.  Documents
    without words share the fingerprint 0 and are linked like any others.
    """
    return _classes(docs, max_bits, width)[0]


def drop_near_duplicates(docs: DataFrame, max_bits: int = MAX_BITS, width: int = SHINGLE_WORDS) -> DataFrame:
    """One row of each group of near-duplicates: that with the smallest ``doc_id``.

    Different texts may share a ``doc_id``; each is judged by itself.  A row without
    a ``doc_id`` stays only if no row of its group has one.
    """
    key = _row_key()
    first = _classes(docs, max_bits, width)[1]
    return docs.withColumns(key).join(first, [*key], "left_semi").dropDuplicates([*key]).select(docs.columns)
