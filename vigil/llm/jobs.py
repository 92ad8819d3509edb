"""Ready-made jobs over the tables documents, benchmark, labels, embeddings: (spark, folder) -> DataFrame."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vigil.llm import shards
from vigil.llm.byte_bpe import encode_texts
from vigil.llm.centroid_clusters import cluster_vectors
from vigil.llm.decontaminate import find_benchmark_text, is_contaminated
from vigil.llm.near_duplicates import near_duplicates
from vigil.llm.near_vectors import near_vectors
from vigil.llm.repeated_passages import remove_repeated_passages
from vigil.llm.scratch import written
from vigil.llm.token_counts import count_tokens
from vigil.llm.top_k import top_inner_products, whole_components
from vigil.llm.toxicity import fit_toxicity, held_out, score_toxicity
from vigil.session import scratch_path
from vigil.sources.tables import read_table

MOST_TOKENS = 512
SHARDS = 24


def tokenizer_file(name: str) -> str:
    """A file in the folder of tokenizers that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document are benchmark text, from which items, and whether it is too much."""
    found = find_benchmark_text(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
                        is_contaminated(F.col("n_hit"), F.col("n_words")).alias("contaminated"))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate group of each document, by word pairs, and whether it is the one to keep."""
    found = near_duplicates(read_table(spark, folder, "documents"), shingle_words=2)
    return found.withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))


def shard_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Shard and place of each document, shards holding nearly equal bytes.

    The slot map is stored in the shared scratch folder and read back.
    """
    docs = read_table(spark, folder, "documents").select(
        "doc_id", (F.coalesce(F.octet_length("text"), F.lit(0)) + 8).cast("long").alias("size"), F.crc32(F.col("text").cast("binary")).alias("text_crc32"))
    records = docs.withColumn("virtual_slot", shards.virtual_slot(F.col("doc_id")))
    maps = scratch_path(spark, f"slot-maps-{uuid.uuid4().hex}")
    shards.save_map(shards.edit_map(shards.slot_sizes(records), SHARDS), maps)
    placed = shards.place_records(records, shards.load_map(spark, maps), ["doc_id", "text_crc32", "size"])
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"), "virtual_slot")


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of each document, by a model that is fitted on four fifths of the labels."""
    docs = read_table(spark, folder, "documents")
    scores = score_toxicity(docs, fit_toxicity(docs, read_table(spark, folder, "labels")))
    return scores.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 embeddings with the largest inner product for every twentieth one."""
    vectors = read_table(spark, folder, "embeddings").select("vec_id", whole_components(F.col("embedding")).alias("vector"))
    return top_inner_products(vectors, F.col("vec_id") % 20 == 0)


def embedding_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """The cluster of each embedding of 64 components after three rounds, with 16 centroids, and how far off its vectors lie."""
    vectors = read_table(spark, folder, "embeddings").where(F.size("embedding") == 64).select("vec_id", whole_components(F.col("embedding")).alias("vector"))
    found = written(cluster_vectors(vectors), "clusters")
    # One row for each of the 16 centroids.
    sums = found.groupBy("cluster").agg(F.sum("distance").alias("cluster_inertia")).withColumn("inertia", F.sum("cluster_inertia").over(Window.partitionBy()))
    return found.join(F.broadcast(sums), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia",
        F.sha2(F.array_join(F.col("centroid").cast("array<string>"), ","), 256).alias("centroid_sha256"))


def near_duplicate_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Links between embeddings of one label at a cosine of 0.93 or more, their groups, and the one of each group to keep."""
    return near_vectors(read_table(spark, folder, "embeddings")).withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """All documents, less the passages that an earlier document or place has too."""
    return remove_repeated_passages(read_table(spark, folder, "documents"))


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of each document, and whether it is too long for one row of 512 tokens."""
    counts = count_tokens(read_table(spark, folder, "documents"), tokenizer_file("byte_bpe_50k.json"))
    return counts.withColumn("over_limit", F.col("n_tokens") > MOST_TOKENS)


def token_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of each document's token ids and of the bytes that they decode to."""
    encoded = encode_texts(read_table(spark, folder, "documents"), tokenizer_file("byte_bpe_50k.tiktoken"), decode=True)
    return encoded.select("doc_id", "n_tokens", F.sha2("token_ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))
