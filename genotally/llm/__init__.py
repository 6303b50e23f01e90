"""Text corpus preparation for language-model training: filtering, deduplication, mixing, packing.

Operators take and return DataFrames. Those that annotate rows preserve every input column, except
that an output column overwrites an input column of the same name.
"""
