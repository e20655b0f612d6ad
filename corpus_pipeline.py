"""A training corpus from raw documents: stages that each read what the one before wrote.

Languages are identified and texts without letters dropped, one document of each
group of near duplicates stays, documents with benchmark texts go, the sources
are mixed to their weights, and the result is written as token files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recordflow.llm import decontamination, languages, near_duplicates, source_mixing, token_files
from recordflow.llm.storage import stored
from recordflow.llm.tokens import default_tokenizer


def identify_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with letters, with the language found where none was given: null if no document has one to learn from."""
    model = languages.learn_languages(docs, "text", "lang")
    found = languages.predict_languages(docs.where(languages.has_letters("text")), model)
    language = F.coalesce("doc.lang", F.nullif("lang_pred", F.lit("und")))
    columns = [language.alias(c) if c == "lang" else F.col(f"doc.`{c}`") for c in docs.columns]
    return found.select(*columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return near_duplicates.drop_near_duplicates(docs)


def drop_benchmark_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no benchmark text."""
    return decontamination.drop_contaminated(docs, spark.read.parquet(f"{sf_dir.rstrip('/')}/benchmark.parquet"))


def mix_by_weight(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Every document as often as the mix takes it."""
    mixed = source_mixing.mix_sources(docs, source_mixing.word_count("text")).where("copies > 0")
    return mixed.withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int")))).select("doc.*")


def write_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place, number and checksum of each document's ids, read back from the token files."""
    return token_files.encode_to_files(docs, default_tokenizer()).withColumnRenamed("id", "doc_id")


STAGES = [
    ("language ID", identify_languages),
    ("SimHash near-dedup", drop_near_copies),
    ("benchmark decontamination", drop_benchmark_texts),
    ("mixing sources to target weights", mix_by_weight),
    ("token-ID / binary output", write_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents table, each result written before the next stage reads it."""
    docs = spark.read.parquet(f"{sf_dir.rstrip('/')}/documents.parquet")
    for _, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, sf_dir), "corpus-stage")
    return STAGES[-1][1](spark, docs, sf_dir)
