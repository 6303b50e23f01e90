"""Polygenic scores: the per-person sum of beta times the effect allele count.

Weights are matched to rows as described in `matching`. The count is the call if the effect allele
is ALT, and 2 minus the call if it is REF. A missing count is imputed with its row's mean count,
which is twice the allele frequency in the cohort, or with 1 if the row has no calls at all.
"""

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, collect_list, struct, try_divide, when

from genotally.operators.cohorts import sample_list_keys, distinct_persons
from genotally.operators.matching import extract_variant_metadata, filter_scorable
from genotally.operators.person_sums import SumSpec, sample_values, sum_by_person
from genotally.operators.records import (
    drop_duplicate_records,
    find_duplicate_keys,
    join_to_genotypes,
)
from genotally.operators.weights import usable_weights
from genotally.runtime.batches import BLOCK_CELLS, factorize_keys
from genotally.runtime.broadcasts import Weighed
from genotally.runtime.cells import row_means

SCORE_KEY = ("cohort", "list_name", "fid", "iid")
SCORE_COLUMNS = (
    "allele_ct",
    "denom",
    "named_allele_dosage_sum",
    "score_avg",
    "score_sum",
)


def polygenic_scores(
    genotypes: DataFrame,
    samples: DataFrame,
    weights: DataFrame,
    mean_impute: bool = True,
    use_dosages: bool = False,
) -> DataFrame:
    """Compute `SCORE_COLUMNS` for each person and each list with a matched weight in their cohort.

    All cohorts and lists are scored in one pass. Without `mean_impute`, missing calls add nothing
    and `denom` counts only the alleles that were called. With `use_dosages`, dosages replace calls
    where available.
    """
    rows = with_terms(genotypes, usable_weights(weights))
    allele_ct = 2 * col("n_observed")
    denom = 2 * col("n_weights") if mean_impute else allele_ct
    score_sum = col("score_sum" if mean_impute else "observed_sum")
    dosage_sum = col("effect_copies").cast("double" if use_dosages else "long")
    return weighted_sums(rows, samples, ["list_name"], use_dosages).select(
        "cohort",
        "list_name",
        *distinct_persons(samples).drop("cohort").columns,
        allele_ct.alias("allele_ct"),
        denom.alias("denom"),
        dosage_sum.alias("named_allele_dosage_sum"),
        try_divide(score_sum, denom).alias("score_avg"),
        score_sum.alias("score_sum"),
    )


def terms_by_variant(
    weights: DataFrame, labels: Sequence[str] = ("list_name",)
) -> DataFrame:
    """Group usable weights by variant ID into a `terms` array of `labels`, effect allele and beta.

    Usable weights are deduplicated, so an array has at most one entry per list and allele.
    """
    term = struct(*labels, "effect_allele", col("beta").cast("double").alias("beta"))
    return weights.groupBy("variant_id").agg(collect_list(term).alias("terms"))


def with_terms(
    genotypes: DataFrame, weights: DataFrame, labels: Sequence[str] = ("list_name",)
) -> DataFrame:
    """Return the genotype rows matching the usable `weights`, joined to their `terms_by_variant`.

    No calls are shuffled as long as the terms are small enough to broadcast.
    """
    terms = Weighed.of(terms_by_variant(weights, labels))
    scorable = filter_scorable(genotypes)
    # With many weights, prefiltering with a join costs more than checking all IDs for duplicates.
    candidates = (
        extract_variant_metadata(genotypes, broadcast(terms.rows))
        if terms.is_small
        else scorable
    )
    deduplicated = drop_duplicate_records(
        scorable, find_duplicate_keys(candidates, ["cohort", "variant_id"])
    )
    return join_to_genotypes(deduplicated, terms, ["variant_id"], sieve=["variant_id"])


def weighted_sums(
    rows: DataFrame, samples: DataFrame, by: Sequence[str], use_dosages: bool = False
) -> DataFrame:
    """Sum the matched `terms` of genotype rows per person and group.

    `by` names string columns of the rows or labels of the terms. `n_weights` and `score_sum` cover
    all weights of a group; `n_observed`, `observed_sum` and `effect_copies` cover those for which
    the person's count is not missing.
    """
    input_columns = {
        *sample_list_keys(samples),
        *by,
        "ref_allele",
        "alt_allele",
        "terms",
        "gt",
    }
    input_columns |= {"ds"} if use_dosages else set()
    spec = SumSpec(
        keys=[f"key_{name}" for name in by],
        sums=["n_weights", "n_missing", "filled_sum", "effect_copies", "observed_sum"],
        measure=partial(_block_weighted_sums, by),
    )
    sums = sum_by_person(
        rows.select(sorted(input_columns & set(rows.columns))), samples, spec
    )
    return sums.select(
        *distinct_persons(samples).columns,
        *(col(key).alias(name) for key, name in zip(spec.keys, by)),
        col("n_weights").cast("long"),
        (col("n_weights") - col("n_missing")).cast("long").alias("n_observed"),
        "effect_copies",
        "observed_sum",
        (col("observed_sum") + col("filled_sum")).alias("score_sum"),
    )


def score_deltas(rows: DataFrame, samples: DataFrame) -> DataFrame:
    """Compute signed score deltas from rows with `terms`, for `apply_score_deltas`.

    The column or label `change` is `added` or `withdrawn`.
    """
    sign = when(col("change") == "added", 1).otherwise(-1)
    return weighted_sums(rows, samples, ["list_name", "change"]).select(
        *SCORE_KEY,
        (sign * 2 * col("n_observed")).alias("allele_ct"),
        (sign * 2 * col("n_weights")).alias("denom"),
        (sign * col("effect_copies").cast("long")).alias("named_allele_dosage_sum"),
        (sign * col("score_sum")).alias("score_sum"),
    )


def apply_score_deltas(scores: DataFrame, deltas: DataFrame) -> DataFrame:
    """Apply `score_deltas`. A score whose weights are all withdrawn remains with a `denom` of 0."""
    sums = [F.sum(name).alias(name) for name in deltas.columns if name not in SCORE_KEY]
    return (
        scores.select(deltas.columns)
        .union(deltas)
        .groupBy(*SCORE_KEY)
        .agg(*sums)
        .withColumn("score_avg", try_divide("score_sum", "denom"))
        .select(*SCORE_KEY, *SCORE_COLUMNS)
    )


def used_terms(block: pa.RecordBatch) -> pa.RecordBatch:
    """Return the terms whose effect allele matches ALT or REF. Runs inside a task.

    Each term gets its `row` index and a `sign` of 1 for ALT or -1 for REF.
    """
    row_idx = pc.list_parent_indices(block["terms"])
    terms = pa.RecordBatch.from_struct_array(block["terms"].flatten())
    is_alt = pc.equal(terms["effect_allele"], block["alt_allele"].take(row_idx))
    is_ref = pc.equal(terms["effect_allele"], block["ref_allele"].take(row_idx))
    signed = terms.append_column("row", row_idx).append_column(
        "sign", pc.if_else(is_alt, 1, -1)
    )
    return signed.filter(pc.or_(is_alt, is_ref))


def _block_weighted_sums(
    by: Sequence[str], block: pa.RecordBatch
) -> Iterator[tuple[tuple, np.ndarray]]:
    """Compute one block's `weighted_sums` as products of coefficient and call matrices.

    Missing calls, ALT counts and REF counts use separate matrices. This avoids catastrophic
    cancellation, so a huge beta cannot reduce score precision for persons who lack its allele.
    """
    terms = used_terms(block)
    row_idx, sign, beta = (terms[name].to_numpy() for name in ("row", "sign", "beta"))
    labels = [
        terms[name] if name in terms.schema.names else block[name].take(row_idx)
        for name in by
    ]
    keys, group_idx = factorize_keys(pa.record_batch(labels, list(by)))

    values, is_observed = sample_values(block)
    n_rows, n_columns = values.shape
    imputed_term = beta * (1 - sign + sign * row_means(values, is_observed)[row_idx, 0])
    is_alt, is_ref = sign > 0, sign < 0
    factors = [
        np.ones(len(row_idx)),
        imputed_term,
        is_alt,
        beta * is_alt,
        is_ref,
        beta * is_ref,
    ]
    missing = (~is_observed).astype(np.float64)
    alt = values.astype(np.float64)
    ref = (2 - alt) * is_observed

    chunk_size = max(1, BLOCK_CELLS // (len(factors) * max(n_rows, n_columns)))
    for start in range(0, len(keys), chunk_size):
        n_keys = min(chunk_size, len(keys) - start)
        in_chunk = (group_idx >= start) & (group_idx < start + n_keys)
        flat_idx = (group_idx[in_chunk] - start) * n_rows + row_idx[in_chunk]
        missing_coefs, alt_coefs, ref_coefs = np.stack(
            [
                np.bincount(flat_idx, factor[in_chunk], n_keys * n_rows)
                for factor in factors
            ]
        ).reshape(3, 2 * n_keys, n_rows)
        n_weights = np.outer(missing_coefs[:n_keys].sum(axis=1), np.ones(n_columns))
        sums = np.vstack(
            [n_weights, missing_coefs @ missing, alt_coefs @ alt + ref_coefs @ ref]
        )
        for offset in range(n_keys):
            yield keys[start + offset], sums[offset::n_keys]
