"""Cleans a document table into packed training sequences, stage by stage.

Each stage takes what its predecessor kept and is stored before the next one starts.
"""

from kiez.llm import language, line_runs, packing, repeats, simhash
from kiez.session import cut_lineage
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

LEAST_SHARE = 0.5  # a language must be likelier than all others together


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without letters and those in no language more than in others."""
    model = language.fit_model(docs)
    found = language.with_language(docs.withColumn("_row", F.struct(*docs.columns)), model)
    return found.where((F.col("lang_pred") != language.UNDETERMINED) & (F.col("score") > LEAST_SHARE)).select("_row.*")


def _same_columns(docs: DataFrame, changed: DataFrame) -> DataFrame:
    """The columns of ``docs``, with ``n_chars`` counted anew where the text has changed."""
    if "n_chars" in docs.columns:
        changed = changed.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return changed.select(docs.columns)


def without_shared_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop lines that ten or more documents share."""
    return _same_columns(docs, line_runs.drop_frequent_lines(docs))


def without_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return simhash.drop_near_duplicates(docs)


def without_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages that stand in an earlier document."""
    return _same_columns(docs, repeats.drop_repeated_passages(docs))


def packed_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokens of every document and their place in the training sequences."""
    return packing.pack_documents(docs, keep_ids=True)


STAGES = [
    ("language", known_language),
    ("lines", without_shared_lines),
    ("near_duplicates", without_near_duplicates),
    ("passages", without_repeated_passages),
    ("packing", packed_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the folder's documents."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = cut_lineage(stage(spark, docs, sf_dir))
    return docs
