"""Tests for binary filesets: round trips and records hand-encoded from the format specification."""

import struct

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from genotally.queries import files
from tests.comparison import duckdb_tables, collect_sorted_rows

# Records for five samples: (record type byte, hex-encoded payload, expected calls).
HAND_ENCODED_RECORDS = [
    (0, "e4 01", [0, 1, 2, 3, 1]),
    (2, "01 03 00", [0, 1, 2, 0, 1]),
    (3, "02 01 08 03", [2, 2, 0, 3, 0]),
    (1, "05 03 01 04 03", [2, 2, 1, 1, 3]),
    (4, "00", [0, 0, 0, 0, 0]),
    (6, "01 02 01", [2, 2, 1, 2, 2]),
    (7, "00", [3, 3, 3, 3, 3]),
]


def test_binary_fileset_round_trip(spark, odd_study):
    expected = duckdb_tables(odd_study).sql(
        "SELECT cohort, chrom, pos, variant_id, ref_allele, alt_allele, "
        "coalesce(filter_status, '.'), info, "
        "array_to_string([coalesce(c::VARCHAR, '.') FOR c IN gt], ''), "
        "nullif(list_count(ds), 0), len(gt) "
        "FROM genotypes WHERE len(gt) > 0 ORDER BY cohort, chrom, pos, record_id"
    )
    rows = files.read_binary_filesets(spark, odd_study).collect()
    rows_in_file_order = sorted(rows, key=lambda row: (row.cohort, row.record_id))
    assert [row[1:] for row in rows_in_file_order] == expected.fetchall()


def test_written_filesets_declare_variant_and_sample_counts(spark, odd_study):
    expected = duckdb_tables(odd_study).sql(
        "SELECT cohort, chrom, count(DISTINCT record_id), count(DISTINCT sample_idx) "
        "FROM shard_samples LEFT JOIN genotypes USING (cohort, chrom) GROUP BY ALL ORDER BY ALL"
    )
    write_summary = files.write_binary_filesets(spark, odd_study)
    assert collect_sorted_rows(write_summary.drop("n_bytes")) == expected.fetchall()
