"""Jobs over a folder of tables, each ``job(spark, folder)`` returning a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recordflow.llm import exact_duplicates as exact
from recordflow.llm import near_duplicates as near
from recordflow.llm import source_mixing as mixing
from recordflow.llm import decontamination, languages, main_text, repeated_passages, token_files, toxicity, word_pieces
from recordflow.llm.tokens import default_tokenizer


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def simhash_components(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate component of every document."""
    return near.near_duplicates(_table(spark, folder, "documents"))


def exact_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """For every document the copy that stays of its group of equal texts."""
    return exact.exact_duplicates(_table(spark, folder, "documents"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Words that a mix of all sources at weights 1, 2, 3 takes from every document."""
    docs = _table(spark, folder, "documents").select("doc_id", "source", mixing.word_count("text").alias("words"))
    mixed = mixing.mix_sources(docs, F.col("words"))
    return mixed.select("doc.doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """All documents written as token files in ascending doc_id order, and read back."""
    read = token_files.encode_to_files(_table(spark, folder, "documents"), default_tokenizer())
    return read.withColumnRenamed("id", "doc_id")


def word_piece_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Words and word pieces of every document."""
    return word_pieces.count_word_pieces(_table(spark, folder, "documents"), default_tokenizer())


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Every benchmark text found in a document, up to a few edits."""
    return decontamination.benchmark_matches(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The main language of every document, learned from three quarters of the labelled ones."""
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(4)) == 2
    docs = _table(spark, folder, "documents").select("doc_id", "text", "lang", held_out.alias("held_out"))
    model = languages.learn_languages(docs.where(~F.col("held_out")), "text", "lang")
    found = languages.predict_languages(docs, model, keep=["doc_id", "held_out"])
    return found.select("doc.doc_id", "doc.held_out", "lang_pred", "score")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every web page."""
    found = main_text.extract_main_text(_table(spark, folder, "pages"), keep=["page_id", "url"])
    return found.select("page.page_id", "page.url", "text", F.length("text").cast("long").alias("n_chars"))


def passages_removed(spark: SparkSession, folder: str) -> DataFrame:
    """What removing every repeated string of 400 bytes takes from each document."""
    return repeated_passages.remove_repeated_passages(_table(spark, folder, "documents")).drop("kept")


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """How toxic every document is, learned from four fifths of the labelled ones."""
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(5)) == 0
    docs = _table(spark, folder, "documents").select("doc_id", "text", held_out.alias("held_out"))
    model = toxicity.learn_toxicity(docs.where(~F.col("held_out")), _table(spark, folder, "labels"))
    found = toxicity.score_toxicity(docs, model, keep=["doc_id", "held_out"])
    return found.select("doc.doc_id", "doc.held_out", "score", "predicted")
