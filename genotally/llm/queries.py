"""Predefined queries over a directory with `documents`, `embeddings` and `conversations` tables.

Each query applies one operator to an entire table. Text and token ID outputs are reported as sizes
and checksums, so that runs are easy to compare.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    crc32,
    lit,
    octet_length,
    sha2,
    size,
)

from genotally.llm.chat import render_perspectives
from genotally.llm.language import identify_languages, fit_language_model
from genotally.llm.mixing import mix_sources, assign_cyclic_weights
from genotally.llm.near_duplicates import SimilarityConfig, group_near_duplicates
from genotally.llm.packing import tokenize_and_split, pack_pieces
from genotally.llm.quality import score_quality
from genotally.llm.repeats import remove_repeats
from genotally.llm.search import quantize, top_k
from genotally.llm.sharding import assign_shards, document_bytes
from genotally.llm.token_counts import compute_length_histogram, compute_length_profile
from genotally.llm.tokenizing import Encoder
from genotally.llm.words import word_count
from genotally.llm.workspace import store
from genotally.runtime import storage
from genotally.sources.tables import table_path

TOKENIZER_FILE = "word_bpe_49k.json"
SEQUENCE_TOKENS = 2048
END_OF_DOCUMENT_ID = 0
SOURCE_WEIGHTS = 5, 2, 1
MIX_BUDGET = 1.5
MAX_EPOCHS = 2


def read_corpus_table(
    spark: SparkSession, corpus_dir: str, table_name: str = "documents"
) -> DataFrame:
    """Read a Parquet table from the corpus directory."""
    return spark.read.parquet(storage.escape_glob(table_path(corpus_dir, table_name)))


def nearest_embeddings(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Find the top 5 neighbors of every 50th ID by inner product of vectors quantized to 1/256."""
    embeddings = read_corpus_table(spark, corpus_dir, "embeddings")
    vectors = embeddings.select("vec_id", quantize("embedding", 256).alias("vector"))
    return top_k(vectors.where(col("vec_id") % 50 == 0), vectors, k=5)


def source_mix(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Count the words sampled per document, including repeats, for a mix 1.5x the corpus size."""
    documents = read_corpus_table(spark, corpus_dir)
    doc_sizes = store(
        documents.select("doc_id", "source", word_count("text").alias("size"))
    )
    mix = mix_sources(
        doc_sizes,
        assign_cyclic_weights(doc_sizes, SOURCE_WEIGHTS),
        [MIX_BUDGET],
        MAX_EPOCHS,
    )
    return mix.select(
        "doc_id",
        "size",
        "source_size",
        col("targets")[0].alias("target"),
        (col("copies")[0] * col("size")).alias("taken"),
    )


def token_length_profile(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document length in tokens, with its quantile and truncation loss."""
    documents = read_corpus_table(spark, corpus_dir)
    return compute_length_profile(
        compute_length_histogram(documents, Encoder(TOKENIZER_FILE))
    )


def chat_perspectives(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Render and mask each conversation once per participant."""
    return render_perspectives(read_corpus_table(spark, corpus_dir, "conversations"))


def predicted_languages(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Predict each document's language, excluding the `held_out` third from model training."""
    held_out = (crc32(col("doc_id").cast("string")) % 3).eqNullSafe(1)
    documents = read_corpus_table(spark, corpus_dir).withColumn("held_out", held_out)
    model = fit_language_model(documents.where(~col("held_out")))
    return identify_languages(documents, model).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def packed_pieces(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Pack document pieces into 2,048-token sequences and return each piece's position."""
    documents = read_corpus_table(spark, corpus_dir)
    pieces = tokenize_and_split(
        documents, Encoder(TOKENIZER_FILE), SEQUENCE_TOKENS, END_OF_DOCUMENT_ID
    )
    checksummed = pieces.withColumn("ids_crc32", crc32("token_ids")).drop("token_ids")
    return pack_pieces(checksummed, SEQUENCE_TOKENS)


def balanced_shards(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Assign each document a slot in one of eight shards balanced by byte size."""
    return assign_shards(read_corpus_table(spark, corpus_dir), n_shards=8).select(
        "doc_id",
        document_bytes().alias("size"),
        crc32(coalesce("text", lit(""))).alias("text_crc32"),
        lit("bytes").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def near_duplicate_groups(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Group documents into connected components by word-bigram Jaccard similarity >= 0.8."""
    groups = group_near_duplicates(
        read_corpus_table(spark, corpus_dir), SimilarityConfig(shingle_words=2)
    )
    return groups.select("doc_id", "n_shingles", "component_id", "kept")


def quality_verdicts(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's basic counts, filter result and probability of being high quality."""
    scored, _ = score_quality(read_corpus_table(spark, corpus_dir))
    count_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    return scored.select("doc_id", *count_columns, "base_failed", "kept", "p_good")


def repeated_passages(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Remove repeated 200-byte substrings and summarize each document's removed and kept bytes."""
    zero = lit(0).cast("long")
    return remove_repeats(read_corpus_table(spark, corpus_dir), min_bytes=200).select(
        "doc_id",
        coalesce(octet_length("text"), zero).alias("n_bytes"),
        aggregate("removed", zero, lambda acc, span: acc + span.end - span.start).alias(
            "n_removed"
        ),
        size("removed").cast("long").alias("n_spans"),
        sha2("kept_bytes", 256).alias("kept_sha256"),
    )
