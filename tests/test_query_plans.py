"""Tests for the physical plan properties needed to scale to large inputs."""

import re

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from genotally.operators.conflicts import exclusion_list
from genotally.operators.regions import extract_regions
from genotally.operators.scoring import with_terms
from genotally.operators.weights import usable_weights
from genotally.queries import scores
from genotally.sources.tables import read_tables
from tests.comparison import collect_sorted_rows


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.fixture
def tables(spark, odd_study):
    return read_tables(spark, odd_study, "genotypes", "target_regions", "weight_lists")


def shuffles_genotype_calls(plan):
    return bool(re.search(r"\) Exchange\nInput .*\bgt#", plan))


def with_read_count(df):
    """Return the wrapped DataFrame and an accumulator that counts every row read from it."""
    rows_read = df.sparkSession.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(batch.num_rows)
            yield batch

    return df.mapInArrow(count_rows, df.schema), rows_read


@pytest.mark.parametrize("n_regions", [2, 5000])
def test_region_filter_pushdown_skips_row_groups(spark, table, tmp_path, n_regions):
    path = tmp_path / "rows.parquet"
    data = {"chrom": ["1"] * 20, "pos": range(20), "gt": ["0120"] * 20}
    pq.write_table(pa.table(data), path, row_group_size=10)
    # Corrupt the gt column chunk of the second row group so the scan fails unless it is skipped.
    gt_chunk = pq.read_metadata(path).row_group(1).column(2)
    with path.open("r+b") as file:
        file.seek(gt_chunk.dictionary_page_offset)
        file.write(bytes(gt_chunk.total_compressed_size))

    out_of_range_regions = [
        ("1", 10 + 20 * n, 20 + 20 * n) for n in range(1, n_regions)
    ]
    regions = table(
        "chrom string, start_pos long, end_pos long",
        [("1", 3, 3), *out_of_range_regions],
    )
    assert collect_sorted_rows(
        extract_regions(spark.read.parquet(str(path)), regions)
    ) == [("1", 3, "0120")]


def test_codegen_for_many_regions_stays_below_jit_limit(table, tables, capsys):
    intervals = [(str(1 + n % 22), 100 * n, 100 * n + 10) for n in range(1000)]
    filtered = extract_regions(
        tables[0], table("chrom string, start_pos long, end_pos long", intervals)
    )
    filtered.collect()
    filtered.explain("codegen")
    method_sizes = re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)
    # The JVM does not JIT-compile methods larger than 8000 bytes.
    assert max(map(int, method_sizes)) < 8000


def test_scores_are_partially_aggregated_before_shuffle(
    spark, odd_study, capsys, like_a_cluster
):
    scores.score_without_imputation(spark, odd_study).explain()
    operators = re.findall(
        r"Exchange|Join|partial_sum|Generate posexplode", capsys.readouterr().out
    )
    assert operators[operators.index("Generate posexplode") - 1] == "partial_sum"


def test_joining_score_terms_scans_weights_once(tables):
    genotypes, _, weights = tables
    tracked_weights, rows_read = with_read_count(weights)
    assert with_terms(genotypes, usable_weights(tracked_weights)).count() > 0
    assert rows_read.value == weights.count()


def test_variant_metadata_queries_prune_call_columns(spark, odd_study, tables, plan_of):
    for result in (exclusion_list(tables[0]), scores.match_report(spark, odd_study)):
        plan = plan_of(result)
        assert not re.search(r"ReadSchema: .*\b(gt|ds):", plan)
        assert not re.search("NestedLoop|Cartesian", plan)
