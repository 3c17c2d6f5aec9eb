"""Language identification by unigram pieces, summed over all segmentations.

Each language has a probability for every piece of a fixed public vocabulary.  A
word's probability is the sum over all ways to cut it into pieces, found with the
forward algorithm; a text's is the product over its words.  The piece
probabilities are learned by expectation maximisation from labelled rows.

The model is fitted on a sample of about ``SAMPLE_ROWS`` labelled rows per
language, chosen by hash.  That is the only bound: every text is scored whole.
"""

import os
import re
from collections.abc import Iterator
from itertools import filterfalse

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kiez.session import ship_package

SAMPLE_ROWS = 500
ROUNDS = 4
UNDETERMINED = "und"
LONGEST_PIECE = 8
LONGEST_WORD = 24  # longer words are scored in parts
SMOOTHING = 0.1
KNOWN_TOKENS = 150_000
SLICE = 1_000_000
LETTERS = re.compile(r"[^\W\d_]+")
BASE = np.uint64(1_000_003)


def has_letter(word: str) -> bool:
    """False for number signs such as fractions, which a pattern can't tell from letters."""
    return any(map(str.isalpha, word))


def default_vocabulary() -> str:
    """The piece vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def read_pieces(path: str) -> list[str]:
    """Lower-cased pieces of letters; the mark of a word's start is kept."""
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=path)
    pieces = {model.id_to_piece(i).lower() for i in range(model.get_piece_size())}
    return sorted(p for p in pieces if len(p) <= LONGEST_PIECE and (p.strip("▁").isalpha() or p == "▁"))


def _piece_hashes(points: np.ndarray, length: int) -> np.ndarray:
    """Hashes of all runs of ``length`` code points in each row."""
    n = points.shape[1] - length + 1
    h = np.full((len(points), n), length, np.uint64)
    for k in range(length):
        h = h * BASE + points[:, k:k + n]
    return h


class PieceModel:
    """Piece probabilities by language; column ``j`` belongs to ``languages[j]``."""

    def __init__(self, pieces: list[str], languages: list[str]):
        hashes = [int(_piece_hashes(np.array([[*map(ord, p)]], np.uint64), len(p))[0, 0]) for p in pieces]
        self.hashes = np.unique(np.array(hashes, np.uint64))
        self.languages = languages
        # The last row stands for single letters that the vocabulary lacks.
        self.share = np.full((len(self.hashes) + 1, len(languages)), 1 / (len(self.hashes) + 1))

    def _cuts(self, points: np.ndarray) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
        """``(start, end, words, pieces)`` of every span that is a piece in some word, by end."""
        width = points.shape[1]
        found = {}
        for length in range(1, min(LONGEST_PIECE, width) + 1):
            h = _piece_hashes(points, length)
            at = np.minimum(np.searchsorted(self.hashes, h), len(self.hashes) - 1)
            hit = self.hashes[at] == h
            if length == 1:
                at[~hit], hit[:] = len(self.hashes), True
            found[length] = at, hit
        for end in range(1, width + 1):
            for length in range(1, min(LONGEST_PIECE, end) + 1):
                at, hit = found[length]
                rows = np.flatnonzero(hit[:, end - length])
                if len(rows):
                    yield end - length, end, rows, at[rows, end - length]

    def _forward(self, points: np.ndarray, cuts: list) -> np.ndarray:
        reach = np.zeros((points.shape[1] + 1, len(points), len(self.languages)))
        reach[0] = 1
        for start, end, rows, pieces in cuts:
            reach[end, rows] += reach[start, rows] * self.share[pieces]
        return reach

    @staticmethod
    def _by_width(words: list[str]) -> Iterator[tuple[list[int], np.ndarray]]:
        """Word parts of equal length as code points, with the index of their words."""
        parts: dict[int, tuple[list[int], list[str]]] = {}
        for i, w in enumerate(words):
            w = "▁" + w
            for k in range(0, len(w), LONGEST_WORD):
                part = w[k:k + LONGEST_WORD]
                held = parts.setdefault(len(part), ([], []))
                held[0].append(i)
                held[1].append(part)
        for width, (at, texts) in parts.items():
            raw = "".join(texts).encode("utf-32-le", "surrogatepass")
            yield at, np.frombuffer(raw, "<u4").reshape(-1, width).astype(np.uint64)

    def score(self, words: list[str]) -> np.ndarray:
        """Log probability of each word in each language."""
        out = np.zeros((len(words), len(self.languages)))
        for at, points in self._by_width(words):
            np.add.at(out, at, np.log(self._forward(points, list(self._cuts(points)))[-1]))
        return out

    def fit(self, words: list[str], counts: np.ndarray, rounds: int = ROUNDS) -> None:
        """Expectation maximisation; ``counts`` has a row for each word and a column for each language."""
        groups = [(np.array(at), points, list(self._cuts(points))) for at, points in self._by_width(words)]
        for _ in range(rounds):
            uses = np.zeros_like(self.share)
            for at, points, cuts in groups:
                forward = self._forward(points, cuts)
                back = np.zeros_like(forward)
                back[-1] = counts[at] / forward[-1]
                for start, end, rows, pieces in reversed(cuts):
                    onward = back[end, rows] * self.share[pieces]
                    back[start, rows] += onward
                    onward *= forward[start, rows]
                    for j in range(len(self.languages)):
                        uses[:, j] += np.bincount(pieces, onward[:, j], len(uses))
            uses += SMOOTHING
            self.share = uses / uses.sum(0)


def fit_model(labelled: DataFrame, vocabulary: str | None = None, sample_rows: int = SAMPLE_ROWS) -> PieceModel:
    """Learn from ``text`` and ``lang`` of rows that have both.

    About ``sample_rows`` rows of each language are used, chosen by a hash of the
    text, so the word counts that reach the driver don't grow with the table.
    """
    labelled = labelled.where("text IS NOT NULL AND lang IS NOT NULL")
    sizes = labelled.groupBy("lang").agg(F.count(F.lit(1)).alias("rows"))
    share = F.pmod(F.xxhash64("text"), F.lit(1_000_003)) / 1_000_003
    sample = labelled.select("lang", "text").join(F.broadcast(sizes), "lang").where(share < sample_rows / F.col("rows"))
    tokens = sample.select("lang", F.explode(F.split(F.lower("text"), r"[^\p{L}]+")).alias("word")).where("word != ''")
    counted = tokens.groupBy("lang", "word").count().toPandas()
    table = counted.pivot(index="word", columns="lang", values="count").fillna(0)
    model = PieceModel(read_pieces(vocabulary or default_vocabulary()), [str(c) for c in table.columns])
    if len(table):
        model.fit([str(w) for w in table.index], table.to_numpy(float))
    return model


class TextScorer:
    """Sums word scores over texts; tokens between white space are scored once while they're known."""

    def __init__(self, model: PieceModel):
        self.model = model
        self.rows: dict[str, int] = {}
        self.scores = np.zeros((0, len(model.languages) + 1))  # the last column counts letters

    def _learn(self, tokens: set[str]) -> None:
        if len(self.rows) > KNOWN_TOKENS:
            self.rows, self.scores = {}, self.scores[:0]
        names = list(tokens)
        words, of = [], []
        for i, t in enumerate(names):
            for w in [t] if t.isalpha() else filter(has_letter, LETTERS.findall(t)):
                words.append(w)
                of.append(i)
        scores = np.zeros((len(names), self.scores.shape[1]))
        if words:
            np.add.at(scores, of, np.column_stack([self.model.score(words), [*map(len, words)]]))
        self.rows.update(zip(names, range(len(self.scores), len(self.scores) + len(names)), strict=True))
        self.scores = np.concatenate([self.scores, scores])

    def predict(self, texts: list[str | None]) -> tuple[list[str], list[float]]:
        labels, sure = [], []
        at = 0
        while at < len(texts):
            split, size = [], 0
            while at < len(texts) and size < SLICE:
                split.append((texts[at] or "").lower().split())
                size += len(texts[at] or "")
                at += 1
            unknown: set[str] = set()
            for tokens in split:
                unknown.update(filterfalse(self.rows.__contains__, tokens))
            if unknown:
                if len(self.rows) > KNOWN_TOKENS:
                    unknown.update(*split)
                self._learn(unknown)
            for tokens in split:
                total = self.scores[np.fromiter(map(self.rows.__getitem__, tokens), np.int64, len(tokens))].sum(0)
                if total[-1] == 0 or not self.model.languages:
                    labels.append(UNDETERMINED)
                    sure.append(0.0)
                else:
                    best = int(total[:-1].argmax())
                    labels.append(self.model.languages[best])
                    sure.append(float(1 / np.exp(np.maximum(total[:-1] - total[best], -700)).sum()))
        return labels, sure


def with_language(docs: DataFrame, model: PieceModel) -> DataFrame:
    """Add ``lang_pred`` and ``score``, the share of the predicted language among all, from 0 to 1.

    A text that is null or has no letter, and any text for a model without languages, is
    ``und`` with score 0.  Columns of these names are replaced.
    """
    spark = docs.sparkSession
    ship_package(spark)
    shared = spark.sparkContext.broadcast(model)

    @F.pandas_udf("struct<lang_pred string, score double>")
    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        scorer = TextScorer(shared.value)
        for batch in batches:
            labels, sure = scorer.predict(batch.tolist())
            yield pd.DataFrame({"lang_pred": labels, "score": sure})
        pa.default_memory_pool().release_unused()  # the worker lives on

    return (docs.withColumn("_language", predict(F.col("text").cast("string")))
            .withColumns({"lang_pred": F.col("_language.lang_pred"), "score": F.col("_language.score")})
            .drop("_language"))


def is_held_out(doc_id: Column) -> Column:
    """One document in three, chosen by its id, is kept from the model to test it; one without id is not."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1, F.lit(False))
