"""Removal of lines that many documents share, with levelled sorted runs.

How many documents hold each line is kept in runs: tables of line hashes and
counts, sorted by hash.  Each batch of documents is counted, leaves out the lines
that the runs already know as frequent (an anti-join) and adds the rest as a run of
the lowest level.  When a level is full, its runs are merged into one run
of the next, so few runs have to be read however many batches there were.

Lines are compared by 64-bit hashes of their keys.  Among 10^10 different lines,
one in 10^9 may share its hash with another.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kiez.session import cut_lineage

MIN_DOCUMENTS = 10
LEVEL_RUNS = 4
BATCHES = 4
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
STRIPPED = " \t\n\x0b\x0c\r"


def line_key(line: Column) -> Column:
    """The line without ASCII white space at its ends and with A-Z lower-cased."""
    return F.trim(F.translate(line, UPPER, LOWER), F.lit(STRIPPED))


def line_hashes(text: Column) -> Column:
    """Hashes of the text's distinct lines that aren't blank."""
    keys = F.transform(F.split(F.translate(text, UPPER, LOWER), "\n", -1), lambda x: F.trim(x, F.lit(STRIPPED)))
    return F.transform(F.array_distinct(F.filter(keys, lambda k: k != "")), lambda k: F.xxhash64(k))


class LineRuns:
    """Counts of lines over all batches so far, as sorted runs in shared storage."""

    def __init__(self, spark: SparkSession, min_documents: int = MIN_DOCUMENTS, level_runs: int = LEVEL_RUNS):
        self.spark, self.min_documents, self.level_runs = spark, min_documents, level_runs
        self.levels: list[list[DataFrame]] = []

    def _merged(self, runs: list[DataFrame]) -> DataFrame:
        rows = self.spark.createDataFrame([], "line long, documents long")
        for run in runs:
            rows = rows.unionByName(run)
        return rows.groupBy("line").agg(F.sum("documents").alias("documents"))

    def frequent(self) -> DataFrame:
        """``line``: hashes of lines that at least ``min_documents`` documents hold."""
        runs = [run for level in self.levels for run in level]
        return self._merged(runs).where(F.col("documents") >= self.min_documents).select("line")

    def add(self, lines: DataFrame) -> None:
        """Count a batch: ``line`` (hash) and ``documents`` (how many hold it); lines may repeat."""
        counts = lines.groupBy("line").agg(F.sum("documents").alias("documents"))
        if self.levels:
            counts = counts.join(self.frequent(), "line", "left_anti")
        self._store(0, counts)

    def _store(self, level: int, counts: DataFrame) -> None:
        if level == len(self.levels):
            self.levels.append([])
        self.levels[level].append(cut_lineage(counts.sortWithinPartitions("line")))
        if len(self.levels[level]) == self.level_runs:
            full, self.levels[level] = self.levels[level], []
            self._store(level + 1, self._merged(full))


def drop_frequent_lines(docs: DataFrame, min_documents: int = MIN_DOCUMENTS, batches: int = BATCHES) -> DataFrame:
    """Remove every line whose key stands in at least ``min_documents`` documents.

    Adds ``n_lines`` (before) and ``n_dropped`` and replaces ``text``; columns of
    these names are replaced too.  A null or empty text is one empty line, and blank
    lines stay.  Each row counts as a document, repeated rows too.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    # Equal texts have equal lines: they are counted together and share one answer.
    same = {"_text_hash": F.xxhash64(text), "_text_size": F.length(text), "_text_check": F.hash(text)}
    names = list(same)
    docs = docs.withColumns({**same, "text": text})
    texts = cut_lineage(docs.select(*names, line_hashes(F.col("text")).alias("lines"))
                        .groupBy(*names).agg(F.count(F.lit(1)).alias("documents"), F.first("lines").alias("lines")))
    runs = LineRuns(docs.sparkSession, min_documents)
    for batch in range(batches):
        part = texts.where(F.pmod("_text_hash", F.lit(batches)) == batch)
        runs.add(part.select(F.explode("lines").alias("line"), "documents"))
    frequent = cut_lineage(runs.frequent())
    dropped = (texts.select(*names, F.explode("lines").alias("line")).join(frequent, "line")
               .groupBy(*names).agg(F.collect_list("line").alias("_dropped")))
    lines = F.split("text", "\n", -1)
    kept = F.when(F.col("_dropped").isNull(), lines).otherwise(
        F.filter(lines, lambda x: ~F.array_contains("_dropped", F.xxhash64(line_key(x))) | (line_key(x) == "")))
    return (docs.join(dropped, names, "left").withColumns({"n_lines": F.size(lines).cast("long"), "_kept": kept})
            .withColumns({"n_dropped": F.col("n_lines") - F.size("_kept"), "text": F.array_join("_kept", "\n")})
            .drop(*names, "_dropped", "_kept"))
