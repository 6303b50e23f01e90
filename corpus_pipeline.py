"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output, and the table directory. Every
stage except the last returns the `documents` schema.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, length, size, when

from genotally.llm import queries
from genotally.llm.language import identify_languages, fit_language_model
from genotally.llm.mixing import mix_sources, repeat_rows, assign_cyclic_weights
from genotally.llm.near_duplicates import group_near_duplicates
from genotally.llm.packing import tokenize_and_split, pack_pieces
from genotally.llm.repeats import remove_repeats
from genotally.llm.tokenizing import Encoder
from genotally.llm.words import word_count
from genotally.llm.workspace import Workspace, store

COLUMNS = "doc_id", "text", "lang", "source", "n_chars"
MIN_LANGUAGE_SCORE = 0.5


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit a language classifier on the labelled rows and keep confidently classified documents.

    The top language must score higher than all others combined. This drops null texts, texts with
    no letters, and texts that match several languages equally (e.g. an unknown script). Unlabelled
    rows are classified like any other; if no row has a label, the result is empty.
    """
    predictions = identify_languages(docs, fit_language_model(docs))
    return predictions.where(col("score") > MIN_LANGUAGE_SCORE).select(*COLUMNS)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping the smallest ID in each near-duplicate cluster.

    Clusters use a similarity threshold of 0.8 on five-word shingles. Texts with no words are not
    clustered and are retained, as are duplicate rows of a retained document.
    """
    return group_near_duplicates(docs).where("kept").select(*COLUMNS)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove all duplicated 200-byte substrings and drop documents that become empty.

    Duplicate rows count as separate occurrences. Documents with no such substrings, including null
    texts, pass through unchanged.
    """
    has_removals = size("removed") > 0
    n_chars = when(has_removals, length("text")).otherwise(col("n_chars"))
    deduplicated = remove_repeats(docs, min_bytes=200).withColumn(
        "text", col("kept_text")
    )
    remaining_docs = deduplicated.where(~has_removals | (col("text") != ""))
    return remaining_docs.withColumn("n_chars", n_chars).select(*COLUMNS)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents to source weights 5, 2, 1, ... with a budget of 1.5x the word count.

    A document sampled twice yields two identical rows. The null source is assigned its weight last,
    and a null text has a word count of zero.
    """
    docs_with_size = docs.withColumn("size", word_count("text"))
    weights = assign_cyclic_weights(docs, queries.SOURCE_WEIGHTS)
    mix = mix_sources(docs_with_size, weights, [queries.MIX_BUDGET], queries.MAX_EPOCHS)
    return repeat_rows(mix, col("copies")[0]).select(*COLUMNS)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and split each row, returning pieces with their `token_ids` and sequence position.

    Null texts are treated as empty. Use `packing.assemble_sequences` to concatenate the pieces.
    """
    encoder = Encoder(queries.TOKENIZER_FILE)
    pieces = tokenize_and_split(
        docs, encoder, queries.SEQUENCE_TOKENS, queries.END_OF_DOCUMENT_ID
    )
    packed = pack_pieces(pieces, queries.SEQUENCE_TOKENS)
    return packed.withColumn("ids_crc32", crc32("token_ids"))


PIPELINE_STAGES = [
    ("language_id", keep_known_languages),
    ("near_dedup", drop_near_duplicates),
    ("suffix_array_dedup", cut_repeated_passages),
    ("source_mixing", mix_to_weights),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the pipeline on `documents`, materializing each stage's output as Parquet."""
    *cleaning_stages, (_, final_stage) = PIPELINE_STAGES
    docs = raw_docs = queries.read_corpus_table(spark, sf_dir)
    with Workspace(spark) as workspace:
        for _, stage in cleaning_stages:
            previous_docs, docs = docs, workspace.store(stage(spark, docs, sf_dir))
            if previous_docs is not raw_docs:
                workspace.release(previous_docs)
        return store(final_stage(spark, docs, sf_dir))
