"""Preparing a corpus for training: five stages from raw documents to token ids."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vigil.llm.byte_bpe import encode_texts
from vigil.llm.decontaminate import find_benchmark_text, is_contaminated
from vigil.llm.jobs import tokenizer_file
from vigil.llm.near_duplicates import near_duplicates
from vigil.llm.repeated_passages import remove_repeated_passages
from vigil.llm.scratch import written
from vigil.llm.toxicity import fit_toxicity, score_toxicity
from vigil.sources.tables import read_table


def _keep(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """The rows of `docs` whose doc_id is not among `ids`."""
    return docs.join(ids, "doc_id", "left_anti")


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the toxicity model gives less than even odds."""
    model = fit_toxicity(docs, read_table(spark, sf_dir, "labels"))
    return _keep(docs, score_toxicity(docs, model).where("score >= 0.5").select("doc_id"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group whose five-word shingles are at least 0.8 alike."""
    return _keep(docs, near_duplicates(docs).where("doc_id <> component_id").select("doc_id"))


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, less the passages that an earlier one has too."""
    cut = remove_repeated_passages(docs)
    n_chars = F.when(F.col("removed_bytes") > 0, F.length("text").cast("long")).otherwise(F.col("n_chars"))
    return cut.withColumn("n_chars", n_chars).select(*docs.columns)


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents of which less than a twentieth is benchmark text."""
    found = find_benchmark_text(docs, read_table(spark, sf_dir, "benchmark"))
    return _keep(docs, found.where(is_contaminated(F.col("n_hit"), F.col("n_words"))).select("doc_id"))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of each document, and the bytes that they decode to."""
    return encode_texts(docs, tokenizer_file("byte_bpe_50k.tiktoken"), decode=True)


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("benchmark decontamination", drop_benchmark_text),
    ("token encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents in `sf_dir`; each starts from the written result of the one before."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
