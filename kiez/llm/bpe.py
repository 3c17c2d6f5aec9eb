"""Byte-pair encoding and decoding with a compiled word lexicon.

Texts are cut at single spaces into chunks.  The most frequent chunks of the
corpus are compiled, with their token ids as outputs, into a minimal acyclic
transducer: words share prefixes and suffixes, and the number of words that
sort before a path gives the position of its output.  Every worker memory-maps
the transducer.  Chunks that it does not hold are split by the tokenizer's
pattern and merged exactly, pair by pair in rank order, many words at a time.

The ids equal those of the ``tokenizers`` library for a byte-level BPE file
without a prefix space.  Added tokens written out in a text become their ids,
as they do there.
"""

import hashlib
import heapq
import json
import os
import re
import tempfile
from collections.abc import Iterator
from itertools import filterfalse

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kiez.session import ship_package

SPLIT = regex.compile(r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")
# A space inside longer white space: there the text can't be cut at spaces.
WIDE_GAP = re.compile(r" (?=\s|\Z)(?<=\s )")
NO_RANK = np.iinfo(np.int32).max
WIDEST = 32  # longer pieces are merged one by one with a heap
CACHED_CHUNKS = 400_000
LEAST_SHARE = 1 / 100_000
LEXICON_WORD_BYTES = 64


def default_vocabulary() -> str:
    """The byte-level BPE file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def _byte_alphabet() -> dict[str, int]:
    """The visible character that stands for each byte in the vocabulary file."""
    visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in set(visible)]
    return {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(hidden)}


class MergeTable:
    """Vocabulary and merge ranks of one tokenizer file, as arrays."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        to_byte = _byte_alphabet()
        vocab = spec["model"]["vocab"]
        self.added = {t["content"]: t["id"] for t in spec["added_tokens"]}
        size = max([*vocab.values(), *self.added.values()]) + 1
        self.token_bytes = [b""] * size
        for token, i in vocab.items():
            self.token_bytes[i] = bytes(to_byte[c] for c in token)
        for token, i in self.added.items():
            self.token_bytes[i] = token.encode()
        self.byte_ids = np.zeros(256, np.int32)
        for char, b in to_byte.items():
            self.byte_ids[b] = vocab[char]
        pairs = [m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"]]
        keys = np.array([vocab[a] * size + vocab[b] for a, b in pairs], np.int64)
        self.made = np.array([vocab[a + b] for a, b in pairs], np.int32)
        self.order = np.argsort(keys, kind="stable").astype(np.int32)
        self.keys = keys[self.order]
        self.size = size

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        key = left.astype(np.int64) * self.size + right
        at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
        return np.where(self.keys[at] == key, self.order[at], NO_RANK)

    def _merge_one(self, piece: bytes) -> bytes:
        """A heap of neighbouring pairs over a linked list of tokens."""
        ids = self.byte_ids[np.frombuffer(piece, np.uint8)].tolist()
        n = len(ids)
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        first = self.ranks(np.array(ids[:-1]), np.array(ids[1:]))
        heap = [(r, i, ids[i], ids[i + 1]) for i, r in enumerate(first.tolist()) if r < NO_RANK]
        heapq.heapify(heap)
        rank_of: dict[tuple[int, int], int] = {}
        while heap:
            r, i, a, b = heapq.heappop(heap)
            j = after[i]
            if ids[i] != a or j >= n or ids[j] != b:
                continue
            ids[i], ids[j] = int(self.made[r]), -1
            after[i] = after[j]
            if after[j] < n:
                before[after[j]] = i
            for x, y in ((before[i], i), (i, after[i])):
                if x >= 0 and y < n:
                    pair = (ids[x], ids[y])
                    if pair not in rank_of:
                        rank_of[pair] = int(self.ranks(np.array(pair[:1]), np.array(pair[1:]))[0])
                    if rank_of[pair] < NO_RANK:
                        heapq.heappush(heap, (rank_of[pair], x, *pair))
        return np.array([t for t in ids if t >= 0], "<u4").tobytes()

    def _merge_equal(self, raw: np.ndarray, width: int) -> list[bytes]:
        """Merge words of ``width`` bytes side by side, one pair of each word at a time."""
        n = len(raw)
        tokens = self.byte_ids[raw]
        rank = np.full((n, width), NO_RANK, np.int32)
        rank[:, :-1] = self.ranks(tokens[:, :-1], tokens[:, 1:])
        out: list = [None] * n
        rows, left, columns = np.arange(n), width, np.arange(width)
        while len(rows):
            at = rank.argmin(1)
            best = rank[np.arange(len(rows)), at]
            done = best == NO_RANK
            block, step = tokens[done, :left].astype("<u4").tobytes(), 4 * left
            for k, i in enumerate(rows[done].tolist()):
                out[i] = block[k * step:(k + 1) * step]
            rows, tokens, rank, at, best = rows[~done], tokens[~done], rank[~done], at[~done], best[~done]
            if not len(rows):
                break
            every = np.arange(len(rows))
            tokens[every, at] = self.made[best]
            shift = np.minimum(columns + (columns > at[:, None]), width - 1)
            tokens = np.take_along_axis(tokens, shift, 1)
            shift = np.minimum(columns + (columns >= at[:, None]), width - 1)
            rank = np.take_along_axis(rank, shift, 1)
            left -= 1  # every remaining word has lost one token in every turn
            rank[:, max(left - 1, 0):] = NO_RANK
            inner = at > 0
            rank[every[inner], at[inner] - 1] = self.ranks(tokens[every[inner], at[inner] - 1],
                                                           tokens[every[inner], at[inner]])
            inner = at < left - 1
            rank[every[inner], at[inner]] = self.ranks(tokens[every[inner], at[inner]],
                                                       tokens[every[inner], at[inner] + 1])
        return out

    def merge(self, pieces: list[bytes]) -> list[bytes]:
        """Token ids of each piece, as little-endian unsigned 32-bit numbers."""
        out: list = [None] * len(pieces)
        by_width: dict[int, list[int]] = {}
        for i, p in enumerate(pieces):
            by_width.setdefault(len(p), []).append(i)
        for width, at in by_width.items():
            if width == 0:
                merged = [b""] * len(at)
            elif width > WIDEST:
                merged = [self._merge_one(pieces[i]) for i in at]
            else:
                raw = np.frombuffer(b"".join(pieces[i] for i in at), np.uint8).reshape(-1, width)
                merged = self._merge_equal(raw, width)
            for i, ids in zip(at, merged, strict=True):
                out[i] = ids
        return out


class WordTransducer:
    """Minimal acyclic automaton over byte strings with id lists as outputs.

    All of it lies in one array of 64-bit numbers, which ``mapped`` opens as a
    memory-mapped file.
    """

    def __init__(self, store: np.ndarray):
        n_edges, n_states, n_words = (int(x) for x in store[:3])
        sizes = [n_edges, n_edges, n_edges, n_states, n_words + 1]
        ends = np.cumsum([3, *sizes]).tolist()
        self.edges, self.to, self.skipped, self.final, self.starts = (
            store[a:b] for a, b in zip(ends, ends[1:], strict=False))
        self.outputs = store[ends[-1]:].astype("<u4").tobytes()
        self.store = store

    @classmethod
    def compile(cls, lexicon: dict[bytes, bytes]) -> "WordTransducer":
        """States with the same continuations are one state: words are added in
        order, and what can't change any more is looked up among known states."""
        known: dict[tuple, int] = {}
        states: list[tuple[bool, tuple]] = []
        words = sorted(lexicon)

        def settle(node: list) -> int:
            key = (node[0], tuple(node[1]))
            if key not in known:
                known[key] = len(states)
                states.append(key)
            return known[key]

        path: list[list] = [[False, []]]
        last = b""
        for word in words:
            common = len(os.path.commonprefix([last, word]))
            while len(path) > common + 1:
                done = path.pop()
                path[-1][1].append((last[len(path) - 1], settle(done)))
            path += [[False, []] for _ in word[common:]]
            path[-1][0] = True
            last = word
        while len(path) > 1:
            done = path.pop()
            path[-1][1].append((last[len(path) - 1], settle(done)))
        start = settle(path[0])
        below = []  # words that can be finished from each state; targets come first
        for final, edges in states:
            below.append(final + sum(below[t] for _, t in edges))
        keys, to, skipped = [], [], []
        for s, (final, edges) in enumerate(states):
            before = int(final)
            for byte, target in edges:
                keys.append((len(states) - 1 - s) * 256 + byte)
                to.append(len(states) - 1 - target)
                skipped.append(before)
                before += below[target]
        assert start == len(states) - 1  # so that it becomes state 0
        order = np.argsort(keys, kind="stable") if keys else np.zeros(0, np.int64)
        outputs = [np.frombuffer(lexicon[w], "<u4") for w in words]
        return cls(np.concatenate([
            np.array([len(keys), len(states), len(words)], np.int64),
            *(np.array(x, np.int64)[order] for x in (keys, to, skipped)),
            np.array([f for f, _ in states[::-1]], np.int64),
            np.cumsum([0, *map(len, outputs)]).astype(np.int64),
            *(o.astype(np.int64) for o in outputs)]))

    @classmethod
    def mapped(cls, raw: bytes) -> "WordTransducer":
        """Open the array from a temporary file that vanishes with the process."""
        with tempfile.TemporaryFile() as f:
            f.write(raw)
            f.flush()
            return cls(np.memmap(f, np.int64, "r"))

    def find(self, words: list[bytes]) -> list[bytes | None]:
        """The ids of each word, or None."""
        out: list = [None] * len(words)
        by_width: dict[int, list[int]] = {}
        for i, w in enumerate(words):
            by_width.setdefault(len(w), []).append(i)
        for width, at in by_width.items():
            if not len(self.edges) or not 0 < width <= LEXICON_WORD_BYTES:
                continue
            raw = np.frombuffer(b"".join(words[i] for i in at), np.uint8).reshape(-1, width)
            rows = np.arange(len(at))
            state, rank = np.zeros(len(at), np.int64), np.zeros(len(at), np.int64)
            for k in range(width):
                key = state * 256 + raw[rows, k]
                edge = np.minimum(np.searchsorted(self.edges, key), len(self.edges) - 1)
                go = self.edges[edge] == key
                rows, edge = rows[go], edge[go]
                state, rank = self.to[edge], rank[go] + self.skipped[edge]
            final = self.final[state] == 1
            found = rank[final]
            for r, a, b in zip(rows[final].tolist(), (4 * self.starts[found]).tolist(),
                               (4 * self.starts[found + 1]).tolist(), strict=True):
                out[at[r]] = self.outputs[a:b]
        return out


def split_chunk(chunk: str, lead: str = "") -> list[bytes]:
    """The tokenizer's pieces of a chunk and what stands before it."""
    core = chunk.rstrip(".,;:!?")
    if core.isalpha():
        return [(lead + core).encode(), chunk[len(core):].encode()] if len(core) < len(chunk) else [(lead + core).encode()]
    return [p.encode() for p in SPLIT.findall(lead + chunk)]


class Encoder:
    """Encodes texts by chunks; ``view`` turns chunks' ids into what is kept of them.

    Known chunks stay in two dictionaries, which are emptied when full.
    """

    SLICE = 2_000_000  # characters whose unknown chunks are learned together

    def __init__(self, merges: MergeTable, lexicon: WordTransducer | None = None,
                 view=lambda ids: ids):
        self.merges, self.lexicon, self.view = merges, lexicon, view
        self.known: dict[str, dict[str, object]] = {"": {}, " ": {}}  # by what stands before the chunk
        self.added = re.compile("(" + "|".join(map(re.escape, merges.added)) + ")") if merges.added else None

    def _plan(self, text: str) -> list[tuple[str, list[str]]]:
        """The text's chunks in order, as (what stands before each, chunks)."""
        if self.added and self.added.search(text):
            parts = self.added.split(text)
            return [x for i, p in enumerate(parts) for x in ([("added", [p])] if i % 2 else self._cut(p))]
        return self._cut(text)

    @staticmethod
    def _cut(text: str) -> list[tuple[str, list[str]]]:
        if not text:
            return []
        if WIDE_GAP.search(text):
            return [("", SPLIT.findall(text))]
        head, *rest = text.split(" ")
        return [("", [head]), (" ", rest)]

    def _learn(self, lead: str, chunks: set[str]) -> None:
        names = list(chunks)
        found: list = [None] * len(names)
        if self.lexicon:
            found = self.lexicon.find([(lead + c).encode() for c in names])
        rest = [i for i, ids in enumerate(found) if ids is None]
        split = [split_chunk(names[i], lead) for i in rest]
        pieces = list({p for ps in split for p in ps})
        merged = dict(zip(pieces, self.merges.merge(pieces), strict=True))
        for i, ps in zip(rest, split, strict=True):
            found[i] = merged[ps[0]] if len(ps) == 1 else b"".join([merged[p] for p in ps])
        self.known[lead].update(zip(names, self.view(found), strict=True))

    def encode(self, texts):
        """Yield, for each text, the views of its chunks in order."""
        held, size = [], 0
        for t in texts:
            held.append(t or "")
            size += len(held[-1])
            if size >= self.SLICE:
                yield from self._encode(held)
                held, size = [], 0
        yield from self._encode(held)

    def _encode(self, texts: list[str]):
        plans = [self._plan(t) for t in texts]
        for lead, known in self.known.items():
            if len(known) > CACHED_CHUNKS:
                known.clear()
            parts = [(part, chunks) for plan in plans for part in plan if part[0] == lead for chunks in [part[1]]]
            unknown: set[str] = set()
            for _, chunks in parts:
                unknown.update(filterfalse(known.__contains__, chunks))
            if unknown:
                self._learn(lead, unknown)
        for plan in plans:
            out: list = []
            for lead, chunks in plan:
                if lead == "added":
                    out += self.view([np.array([self.merges.added[chunks[0]]], "<u4").tobytes()])
                else:
                    out += map(self.known[lead].__getitem__, chunks)
            yield out


def frequent_chunks(docs: DataFrame, text: str = "text", least_share: float = LEAST_SHARE) -> DataFrame:
    """Chunks after a space that make up at least ``least_share`` of all such chunks.

    There are at most ``1 / least_share``, however large the corpus is.
    """
    chunks = F.slice(F.split(text, " "), 2, 2**31 - 1)
    total = docs.select(F.sum(F.size(chunks))).first()[0] or 0
    return (docs.select(F.explode(chunks).alias("chunk")).where(F.octet_length("chunk") < LEXICON_WORD_BYTES)
            .groupBy("chunk").count().where(F.col("count") >= least_share * total).select("chunk"))


def compile_lexicon(docs: DataFrame, merges: MergeTable, text: str = "text",
                    least_share: float = LEAST_SHARE) -> "WordTransducer":
    """Transducer over the corpus's frequent chunks; at most ``1 / least_share`` short words reach the driver."""
    chunks = [r["chunk"] for r in frequent_chunks(docs, text, least_share).collect()]
    ids = Encoder(merges).encode(" " + c for c in chunks)
    return WordTransducer.compile({(" " + c).encode(): b"".join(x) for c, x in zip(chunks, ids, strict=True)})


def _shared_model(docs: DataFrame, vocabulary: str | None, text: str):
    """Merge table and lexicon for the executors, as a broadcast variable of a few megabytes."""
    ship_package(docs.sparkSession)
    merges = MergeTable(vocabulary or default_vocabulary())
    return docs.sparkSession.sparkContext.broadcast((merges, compile_lexicon(docs, merges, text).store.tobytes()))


def encode_documents(docs: DataFrame, vocabulary: str | None = None, text: str = "text") -> DataFrame:
    """Add ``token_ids`` (array of int) to every row; a null or empty text has none.

    A column that is called ``token_ids`` already is replaced.
    """
    model = _shared_model(docs, vocabulary, text)

    @F.pandas_udf("array<int>")
    def ids(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        table, raw = model.value
        encoder = Encoder(table, WordTransducer.mapped(raw))
        for batch in batches:
            yield pd.Series([np.frombuffer(b"".join(x), "<i4") for x in encoder.encode(batch)], dtype=object)

    return docs.withColumn("token_ids", ids(F.col(text)))


def decode_ids(tokens: list[bytes], ids: list[int]) -> str:
    return b"".join(map(tokens.__getitem__, ids)).decode("utf-8", "replace")


def decode_documents(docs: DataFrame, vocabulary: str | None = None, ids: str = "token_ids",
                     text: str = "decoded") -> DataFrame:
    """Add the text that each row's ids stand for; bytes that are no UTF-8 become U+FFFD."""
    spark = docs.sparkSession
    ship_package(spark)
    tokens = spark.sparkContext.broadcast(MergeTable(vocabulary or default_vocabulary()).token_bytes)

    @F.pandas_udf("string")
    def decoded(batch: pd.Series) -> pd.Series:
        return pd.Series([decode_ids(tokens.value, x.tolist()) for x in batch], dtype=object)

    return docs.withColumn(text, decoded(F.coalesce(ids, F.expr("array()"))))


def round_trip_digests(docs: DataFrame, vocabulary: str | None = None, text: str = "text") -> DataFrame:
    """Encode and decode every text, and add ``n_tokens``, ``ids_sha256`` and ``decoded_sha256``.

    The digests are of the ids, written in decimal with commas between, and of the decoded text.
    """
    model = _shared_model(docs, vocabulary, text)

    @F.pandas_udf("struct<n_tokens long, ids_sha256 string, decoded_sha256 string>")
    def digests(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        table, raw = model.value
        encoder = Encoder(table, WordTransducer.mapped(raw))
        decimal = [str(i) for i in range(table.size)]
        for batch in batches:
            rows = []
            for views in encoder.encode(batch):
                ids = np.frombuffer(b"".join(views), "<u4").tolist()
                written = ",".join(map(decimal.__getitem__, ids))
                decoded = decode_ids(table.token_bytes, ids)
                rows.append((len(ids), hashlib.sha256(written.encode()).hexdigest(), hashlib.sha256(decoded.encode()).hexdigest()))
            yield pd.DataFrame(rows, columns=["n_tokens", "ids_sha256", "decoded_sha256"])

    return docs.withColumn("_digests", digests(F.col(text))).select("*", "_digests.*").drop("_digests")
