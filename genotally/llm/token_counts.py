"""Exact corpus token statistics, derived from a single histogram of document lengths.

The corpus is tokenized once, and each task shuffles only one count per length. Suffix sums over
the histogram then give totals, quantiles and the tokens lost to truncation at any context limit.
"""

import math
from collections.abc import Sequence
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when, zeroifnull

from genotally.errors import InputError
from genotally.llm.tokenizing import Encoder
from genotally.llm.words import map_text_batches
from genotally.operators.ordering import (
    reverse_running_sum,
    running_sum,
    with_running_aggregates,
)


def compute_length_histogram(documents: DataFrame, encoder: Encoder) -> DataFrame:
    """Count documents (`n_documents`) by `length` in tokens.

    The full `text` of every row is counted, including duplicates. Null and empty texts have length
    0, and an empty input gives an empty histogram. Other columns are ignored.
    """
    broadcast_encoder = documents.sparkSession.sparkContext.broadcast(encoder)

    def count_tokens(texts: pa.Array) -> pa.Array:
        return pa.array(
            np.diff(broadcast_encoder.value.encode(texts).bounds), pa.int64()
        )

    lengths = documents.select(
        map_text_batches(count_tokens, "long", "text").alias("length")
    )
    return lengths.groupBy("length").agg(count("*").alias("n_documents"))


def compute_length_profile(histogram: DataFrame) -> DataFrame:
    """Add truncation statistics to the histogram, treating each length as a context limit.

    `n_longer` counts the documents that exceed the length, and `quantile` is the fraction that do
    not. Truncating at that length keeps `tokens_kept` and drops `tokens_lost`; each extra token of
    context, up to the next length, keeps `n_longer` more. Every row also includes
    `total_documents` and `total_tokens`.
    """
    length = col("length")
    n_documents = col("n_documents")
    cumulative = with_running_aggregates(
        histogram.select(length, n_documents),
        [],
        ["length"],
        documents_from=reverse_running_sum(n_documents),
        tokens_from=reverse_running_sum(n_documents * length),
        documents_to=running_sum(n_documents),
        tokens_to=running_sum(n_documents * length),
    )
    n_longer = col("documents_from") - n_documents
    tokens_kept = col("tokens_to") + n_longer * length
    tokens_lost = col("tokens_from") - col("documents_from") * length
    total_documents = col("documents_to") + n_longer
    return cumulative.select(
        length,
        n_documents,
        n_longer.alias("n_longer"),
        (col("documents_to") / total_documents).alias("quantile"),
        tokens_kept.alias("tokens_kept"),
        tokens_lost.alias("tokens_lost"),
        total_documents.alias("total_documents"),
        (tokens_kept + tokens_lost).alias("total_tokens"),
    )


def compute_truncated_totals(profile: DataFrame, limits: Sequence[int]) -> list[int]:
    """Return the total token count after truncating every document to each context limit."""
    if not limits or min(limits) < 0:
        raise InputError("Give at least one context limit, and no negative one")
    length = col("length")
    n_longer = col("n_longer")
    totals = []
    for limit in limits:
        # The total is concave and piecewise linear in the limit, so it is the minimum of the
        # lines through its breakpoints.
        slope = when(length <= limit, n_longer).otherwise(n_longer + col("n_documents"))
        totals.append(zeroifnull(F.min(col("tokens_kept") + (limit - length) * slope)))
    return list(profile.agg(*totals).first())


def compute_length_quantiles(
    profile: DataFrame, probabilities: Sequence[float]
) -> list[int | None]:
    """Return the exact length quantile for each probability, or None if there are no documents.

    The quantile is the smallest length that at least that fraction of documents do not exceed.
    """
    if not probabilities or not all(0 <= p <= 1 for p in probabilities):
        raise InputError("Give at least one share, and all between 0 and 1")
    total = profile.agg(zeroifnull(F.max("total_documents"))).first()[0]
    max_longer_counts = [
        total - math.ceil(Fraction(str(p)) * total) for p in probabilities
    ]
    lengths = [
        F.min(when(col("n_longer") <= n, col("length"))) for n in max_longer_counts
    ]
    return list(profile.agg(*lengths).first())
