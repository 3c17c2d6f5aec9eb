"""Corpus jobs over stored tables: each takes ``(spark, folder)`` and returns a result for every row."""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kiez.llm import bpe, curves, imatch, language, licenses, line_runs, negatives, packing, page_templates, phrases, repeats, simhash, warc
from kiez.session import storage_root


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def page_articles(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every page."""
    return page_templates.extract_articles(_table(spark, folder, "pages")).select("page_id", "url", "text", "n_chars")


def fingerprint_robustness(spark: SparkSession, folder: str) -> DataFrame:
    """I-Match fingerprints of all documents, and how alike they stay after an edit.

    The edit replaces the last third of a text by the start of the next document's, by
    descending id; the fingerprint is also compared with the next document's own.
    """
    docs = _table(spark, folder, "documents").select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    return imatch.compare_with_next(docs, imatch.fit_lexicon(docs))


def documents_without_shared_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Number of lines that each document has and loses, and a digest of the text that stays."""
    kept = line_runs.drop_frequent_lines(_table(spark, folder, "documents").select("doc_id", "text"))
    return kept.select("doc_id", "n_lines", F.col("n_dropped").cast("long").alias("n_dropped"), F.sha2("text", 256).alias("kept_sha256"))


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Licence phrases and notices in every document."""
    return licenses.scan_licenses(_table(spark, folder, "documents").select("doc_id", "text")).drop("text")


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Place of every document's tokens in sequences of 2048."""
    return packing.pack_documents(_table(spark, folder, "documents"))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    classes = simhash.near_duplicate_classes(_table(spark, folder, "documents"))
    return classes.withColumn("fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document, by a model that hasn't seen the held-out third."""
    docs = _table(spark, folder, "documents").select("doc_id", "text", "lang")
    docs = docs.withColumn("held_out", language.is_held_out(F.col("doc_id")))
    model = language.fit_model(docs.where("NOT held_out"))
    return language.with_language(docs, model).select("doc_id", "held_out", "lang_pred", "score")


def token_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's token ids and of the text decoded from them."""
    return bpe.round_trip_digests(_table(spark, folder, "documents").select("doc_id", "text")).drop("text")


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without passages of earlier ones, and the spans taken out."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    return repeats.drop_repeated_passages(docs).select("doc_id", "text", "removed")


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors to one in twenty, among all others."""
    vectors = _table(spark, folder, "embeddings")
    return curves.nearest_neighbours(vectors, vectors.where("vec_id % 20 = 0"))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to web archives, and tell what reading those back finds for each."""
    archives = f"{storage_root(spark)}/archives/{uuid.uuid4().hex}"
    warc.write_archives(warc.page_records(_table(spark, folder, "pages")), archives)
    return warc.read_archives(spark, archives, payload=False).select(
        warc.page_number("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        warc.page_number("refers_to").alias("refers_to"), "intact", "archive", "offset")


def collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The phrases of each language whose words keep together most."""
    return phrases.mine_phrases(_table(spark, folder, "documents"))


def hard_negatives(spark: SparkSession, folder: str) -> DataFrame:
    """Hard negatives for one vector in a hundred, compared as whole 256ths.

    Every seventh vector gets the next label, so that some near neighbours are labelled otherwise.
    """
    finite = "forall(embedding, x -> x IS NOT NULL AND NOT isnan(x) AND abs(x) < double('infinity'))"
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    vector = F.expr("transform(embedding, x -> rint(floor(CAST(x AS double) * 256)))")
    vectors = _table(spark, folder, "embeddings").where(finite).select("vec_id", label.alias("label"), vector.alias("vector"))
    return negatives.hard_negatives(vectors, vectors.where("vec_id % 100 = 0"))
