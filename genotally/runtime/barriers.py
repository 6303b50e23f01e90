"""Optimizer barriers that prevent repeated evaluation of expensive expressions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, exists, inline, lit, struct


def compute_once(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add columns that downstream filters can reference without recomputing them.

    Spark inlines a regular column's expression into every predicate that references it, so a line
    would be split once per predicate on its fields. Generator output is not inlined.
    """
    projected_df = rows.withColumns(
        {f"_{name}": expr for name, expr in columns.items()}
    )
    struct_array = array(struct(*(col(f"_{name}").alias(name) for name in columns)))
    return projected_df.select(*rows.columns, inline(struct_array))


def filter_in_separate_stage(
    rows: DataFrame, condition: Column, input_col: str
) -> DataFrame:
    """Apply a very large filter condition on `input_col` outside whole-stage codegen.

    Spark fuses a filter and adjacent operators into one method, which the JVM interprets if it is
    too large to JIT-compile. A higher-order function, here with an always-true lambda, prevents
    the fusion. The condition can still be pushed down to a scan.
    """
    return rows.where(condition & exists(array(input_col), lambda _: lit(True)))
