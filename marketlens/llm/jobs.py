"""The operators applied to the tables of a folder; each job takes (spark, location) and returns a DataFrame."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm import (alignment, decontamination, html_text, labelled, line_dedup, ngram_join, packing, quality, quality_rules,
                            scoring, sequence_files, simhash, token_counts, toxicity)
from marketlens.llm.encoding import tokenizer_file
from marketlens.llm.shared import new_folder

#: Labelled texts of either class that a classifier is fitted on at most.
FITTING_TEXTS = 3000


def _table(spark: SparkSession, location: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{location}/{name}.parquet")


def _remainder(n: int) -> Column:
    """The fold of a document, from its key alone."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % n


def token_sequence_files(spark: SparkSession, location: str) -> DataFrame:
    """Write all documents as Arrow files of 2048-token sequences, and list each document's place and checksum as read back."""
    folder = new_folder(spark, "sequences")
    sequence_files.write_sequences(_table(spark, location, "documents"), folder, tokenizer_file("byte_bpe_50k.json"), end_id=2)
    return sequence_files.read_documents(spark, folder)


def page_text(spark: SparkSession, location: str) -> DataFrame:
    """The article of every web page."""
    return html_text.extract_text(_table(spark, location, "pages"))


def quality_scores(spark: SparkSession, location: str) -> DataFrame:
    """Quality of every document by a classifier that has seen labels of four folds in five."""
    docs, labels = _table(spark, location, "documents"), _table(spark, location, "labels")
    sample = labelled.sample_texts(docs, labels.where(_remainder(5) != 0), label="quality", limit=FITTING_TEXTS)
    scored = scoring.score_texts(docs, quality.fit_quality(*sample))
    return scored.select("doc_id", (_remainder(5) == 0).alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def deduplicated_lines(spark: SparkSession, location: str) -> DataFrame:
    """Every document without the lines that an earlier one, or itself, already has."""
    return line_dedup.without_repeated_lines(_table(spark, location, "documents")).select("doc_id", "text", "n_removed")


def packed_sequences(spark: SparkSession, location: str) -> DataFrame:
    """A place in a 2048-token sequence for every document or piece of one."""
    return packing.pack_documents(_table(spark, location, "documents"), tokenizer_file("word_bpe_49k.json"), end_id=0)


def benchmark_leaks(spark: SparkSession, location: str) -> DataFrame:
    """Documents that contain test items of the benchmark, and which."""
    return decontamination.find_test_items(_table(spark, location, "documents"), _table(spark, location, "benchmark"))


def _toxicity_model(docs: DataFrame, labels: DataFrame) -> toxicity.ToxicityModel:
    return toxicity.fit_toxicity(*labelled.sample_texts(docs, labels.where(_remainder(3) != 1), label="toxic", limit=FITTING_TEXTS))


def toxicity_scores(spark: SparkSession, location: str) -> DataFrame:
    """Toxicity of every document by a classifier that has seen labels of two folds in three."""
    docs = _table(spark, location, "documents")
    scored = scoring.score_texts(docs, _toxicity_model(docs, _table(spark, location, "labels")))
    return scored.select("doc_id", (_remainder(3) == 1).alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))


def document_token_counts(spark: SparkSession, location: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds 1024 tokens."""
    return token_counts.count_tokens(_table(spark, location, "documents"), tokenizer_file("byte_bpe_50k.json"))


def rule_verdicts(spark: SparkSession, location: str) -> DataFrame:
    """Every document's counts and whether the quality rules keep it."""
    return quality_rules.apply_rules(_table(spark, location, "documents"), _table(spark, location, "labels"))


def similar_document_groups(spark: SparkSession, location: str) -> DataFrame:
    """Groups of documents that share at least 85% of their four-word shingles, directly or over others."""
    return ngram_join.similar_documents(_table(spark, location, "documents"))


def without_toxic_documents(docs: DataFrame, labelled_docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` without those that score 0.7 or more, by a model fitted on ``labelled_docs``; all columns stay as they are."""
    return scoring.rows_below(docs, _toxicity_model(labelled_docs, labels), 0.7)


def token_alignment(spark: SparkSession, location: str) -> DataFrame:
    """How the tokens of a byte-level and a SentencePiece tokenizer line up in every document, to carry token labels or distillation targets over."""
    found = alignment.link_tokens(_table(spark, location, "documents"), tokenizer_file("byte_bpe_50k.json"), tokenizer_file("piece_bpe_32k.model"))
    return found.withColumnRenamed("key", "doc_id")


def near_duplicate_documents(spark: SparkSession, location: str) -> DataFrame:
    """Documents whose SimHash fingerprints differ in at most two bits, directly or over others, in one group."""
    return simhash.near_duplicates(_table(spark, location, "documents"))
