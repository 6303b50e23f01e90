"""Subject groups: case/control status, the holdout split and per-group allele counts."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_join, coalesce, col, lit, when

from genotally.functions.packed import CALLED_GENOTYPES, count_where, cross_counts
from genotally.operators.cohorts import sample_list_keys, sample_arrays
from genotally.runtime.broadcasts import lookup_table

_CONTROL = 1
_CASE = 2
_HOLDOUT_MODULUS = 5


def is_case() -> Column:
    """Return whether the subject has the disease."""
    return col("phenotype") == _CASE


def is_control() -> Column:
    """Return whether the subject is known not to have the disease."""
    return col("phenotype") == _CONTROL


def is_held_out() -> Column:
    """Return whether the subject is in the 20% holdout set, which is excluded from training."""
    return col("subject_id") % _HOLDOUT_MODULUS == 0


def with_group_counts(
    genotypes: DataFrame, samples: DataFrame, **groups: Column
) -> DataFrame:
    """Replace `gt` with per-group call counts (`<group>_called`) and ALT counts (`<group>_alt`).

    `groups` holds up to three mutually exclusive conditions on the rows of `samples`.
    """
    codes = dict(zip(groups, CALLED_GENOTYPES))
    group_code = coalesce(
        *(when(groups[name], str(code)) for name, code in codes.items()), lit(".")
    )
    membership = sample_arrays(samples, group=group_code).withColumn(
        "group", array_join("group", "")
    )
    counts = {}
    for name, code in codes.items():
        hom_ref, het, hom_alt = (
            count_where("by_group", [code], [copies]) for copies in CALLED_GENOTYPES
        )
        counts |= {
            f"{name}_called": hom_ref + het + hom_alt,
            f"{name}_alt": het + 2 * hom_alt,
        }
    return (
        genotypes.join(lookup_table(membership), sample_list_keys(samples))
        .withColumn("by_group", cross_counts("group", "gt"))
        .withColumns(counts)
        .drop("gt", "group", "by_group")
    )
