"""Tests for tables updated incrementally from streams or weight corrections."""

import os
import time

import pytest
from pyspark.errors import StreamingQueryException

from genotally import schemas
from genotally.plans.score_table import ScoreTable
from genotally.streaming.genotypes import ExclusionStream, ScoreStream, SliceStream
from genotally.streaming.tables import BatchTable
from genotally.streaming.vcf import VcfImportStream
from genotally.streaming.weights import RevisionStream
from tests.comparison import collect_sorted_rows
from tests.odd_tables import START_TIME

SAMPLES = [("A", "1", 0, "f", "i")]


@pytest.fixture
def deliver(spark, table, tmp_path):
    """Return a helper that appends rows to a source directory and runs a streaming job on it."""

    def append_and_process(job, rows, schema=schemas.GENOTYPES):
        source_dir = str(tmp_path / "watched")
        if rows:
            table(schema, rows).write.mode("append").parquet(source_dir)
        job.start(
            spark.readStream.schema(schema).parquet(source_dir)
        ).awaitTermination()
        return job.result()

    return append_and_process


def record(record_id, alt="C", gt=2, variant_id="v", info=None):
    return (record_id, "A", "1", 5, variant_id, "A", alt, None, info, [gt])


def test_exclusions_are_retracted_when_conflict_winner_changes(
    spark, deliver, tmp_path
):
    job = ExclusionStream(spark, tmp_path / "job")
    tied_records = [
        record(1, variant_id="t", info="TYPED"),
        record(2, variant_id="i", info="IMPUTED"),
    ]
    assert collect_sorted_rows(deliver(job, tied_records)) == [("A", "i", 1)]
    assert collect_sorted_rows(
        deliver(job, [record(3, variant_id="j", info="IMPUTED")])
    ) == [("A", "t", 1)]


def test_score_stream_handles_out_of_order_records_and_crash_recovery(
    spark, table, deliver, tmp_path
):
    class FailAfterWriteStream(ScoreStream):
        def apply(self, batch, batch_id):
            super().apply(batch, batch_id)
            raise OSError("lost before the batch was acknowledged")

    weights = table(schemas.WEIGHT_LISTS, [(1, "w", "v", "C", 0.5)])
    stream_args = (
        spark,
        tmp_path / "job",
        table(schemas.SHARD_SAMPLES, SAMPLES),
        weights,
    )
    job = ScoreStream(*stream_args)
    assert collect_sorted_rows(deliver(job, [record(5)]), "denom", "score_sum") == [
        (2, 1.0)
    ]
    with pytest.raises(StreamingQueryException, match="lost before"):
        deliver(FailAfterWriteStream(*stream_args), [record(3, gt=1), record(9, gt=0)])
    assert collect_sorted_rows(deliver(job, []), "denom", "score_sum") == [(2, 0.5)]
    assert collect_sorted_rows(deliver(job, [record(1, alt="G")])) == []


def test_retracting_large_contribution_preserves_precision(
    spark, table, deliver, tmp_path
):
    weights = table(
        schemas.WEIGHT_LISTS, [(1, "w", "v", "C", 1e12), (2, "w", "u", "C", 0.1234)]
    )
    job = ScoreStream(
        spark, tmp_path / "job", table(schemas.SHARD_SAMPLES, SAMPLES), weights
    )
    deliver(job, [record(5), record(6, gt=1, variant_id="u")])
    ((denom, score),) = (
        deliver(job, [record(3, gt=0)]).select("denom", "score_sum").collect()
    )
    assert (denom, score) == (4, pytest.approx(0.1234, abs=1e-12))


def test_late_set_revision_does_not_restore_dropped_weight(
    spark, table, deliver, tmp_path
):
    weights = table(
        schemas.WEIGHT_LISTS, [(1, "w", "v", "C", 0.5), (2, "w", "u", "C", 1.0)]
    )
    drop_revision = (1, "w", "v", "C", None, "drop", START_TIME.replace(day=9))
    deliver(
        RevisionStream(spark, tmp_path / "job", weights),
        [drop_revision],
        schemas.WEIGHT_REVISIONS,
    )

    restarted_job = RevisionStream(spark, tmp_path / "job", weights)
    late_revisions = [
        (2, "w", "v", "C", 3.0, "set", START_TIME),
        (3, "w", "u", "C", None, "set", START_TIME),
    ]
    current_weights = deliver(restarted_job, late_revisions, schemas.WEIGHT_REVISIONS)
    assert collect_sorted_rows(current_weights) == [("w", "u", "C", 1.0, None)]
    assert collect_sorted_rows(restarted_job.rejected(), "revision_id", "reason") == [
        (3, "bad_beta")
    ]


def test_each_vcf_file_is_imported_once(spark, tmp_path):
    vcf_text = "#CHROM POS ID REF ALT QUAL FILTER INFO FORMAT f^i\n1 5 . A C . . . GT 0/1\nbroken\n"
    (tmp_path / "in").mkdir()
    for name in ("a.vcf", "b.vcf", "a.vcf"):
        (tmp_path / "in" / name).write_text(vcf_text.replace(" ", "\t"))
        job = VcfImportStream(spark, tmp_path / "job", tmp_path / "in")
        job.start(job.arrivals()).awaitTermination()
    assert collect_sorted_rows(job.variants.read(), "file_path", "gt") == [
        ("a.vcf", "1"),
        ("b.vcf", "1"),
    ]
    assert collect_sorted_rows(job.rejected.read(), "reason") == [("bad_fields",)] * 2


def test_file_with_old_mtime_is_imported_after_newer_file(spark, tmp_path):
    (tmp_path / "in").mkdir()
    job = VcfImportStream(spark, tmp_path / "job", tmp_path / "in")
    for name, age_days in ("fresh.vcf", 0), ("old, moved.vcf", 30):
        (tmp_path / "in" / name).write_text("#CHROM\n")
        os.utime(tmp_path / "in" / name, (time.time() - age_days * 86_400,) * 2)
        job.start(job.arrivals()).awaitTermination()
    assert collect_sorted_rows(job.result(), "file_path") == [
        ("fresh.vcf",),
        ("old, moved.vcf",),
    ]


def test_stream_reads_bounded_number_of_directories(spark, table, deliver, tmp_path):
    regions = table("chrom string, start_pos long, end_pos long", [("1", 1, 9)])

    class FrequentSnapshotStream(SliceStream):
        batches_per_snapshot = 2

    job = FrequentSnapshotStream(spark, tmp_path / "job", regions)
    for n in range(5):
        result = deliver(job, [record(n, variant_id=f"v{n}")])
        assert len({path.split("/")[-3] for path in result.inputFiles()}) <= 2
    assert result.count() == 5


def test_lookup_pushes_down_shard_filters(spark, table, tmp_path, capsys):
    schema = "cohort string, chrom string"
    batch_table = BatchTable(spark, str(tmp_path), schema, schemas.SHARD)
    batch_table.commit(0, table(schema, [("A", "1"), ("A", "2"), ("B", "1")]))
    result = batch_table.read(matching=table(schema, [("A", "2")]))
    result.explain("formatted")
    assert "EqualTo(cohort,A), EqualTo(chrom,2)" in capsys.readouterr().out
    assert collect_sorted_rows(result) == [("A", "2")]


def test_correcting_large_beta_preserves_precision(table, tmp_path):
    genotypes = table(schemas.GENOTYPES, [record(1), record(2, gt=1, variant_id="u")])
    score_table = ScoreTable(
        str(tmp_path), genotypes, table(schemas.SHARD_SAMPLES, SAMPLES)
    )
    unchanged_weights = [
        (2, "w", "u", "C", 0.1234),
        (3, "x", "u", "C", 0.1234),
        (4, "x", "v", "A", 1e12),
    ]
    score_table.create(
        table(schemas.WEIGHT_LISTS, [(1, "w", "v", "C", 1e12), *unchanged_weights])
    )
    score_table.update(
        table(schemas.WEIGHT_LISTS, [(1, "w", "v", "C", 0.05), *unchanged_weights])
    )
    actual = dict(collect_sorted_rows(score_table.scores(), "list_name", "score_sum"))
    assert actual == pytest.approx({"w": 0.2234, "x": 0.1234}, abs=1e-12)


def test_batch_table_reads_from_latest_snapshot(spark, table, tmp_path):
    schema = "key int, value int"
    batch_table = BatchTable(spark, str(tmp_path), schema, ["key"], snapshot_every=2)
    for batch_id in (0, 1, 2, 3):
        batch_table.commit(batch_id, table(schema, [(batch_id % 3, batch_id)]))
    batch_table.commit(3, table(schema, [(0, 99)]))
    assert collect_sorted_rows(batch_table.read()) == [(0, 3), (1, 1), (2, 2)]
    assert collect_sorted_rows(batch_table.read(before=2)) == [(0, 0), (1, 1)]
    scanned_dirs = {path.split("/")[-3] for path in batch_table.read().inputFiles()}
    assert scanned_dirs == {"snapshot_2", "changes_3"}


def test_score_table_update_is_idempotent(table, tmp_path):
    genotypes = table(schemas.GENOTYPES, [record(1)])
    samples = table(schemas.SHARD_SAMPLES, SAMPLES)
    score_table = ScoreTable(str(tmp_path), genotypes, samples)
    score_table.create(
        table(
            schemas.WEIGHT_LISTS, [(1, "old", "v", "C", 1.0), (2, "w", "v", "C", 1.0)]
        )
    )
    revised_weights = table(schemas.WEIGHT_LISTS, [(2, "w", "v", "C", 3.0)])
    score_changes = collect_sorted_rows(
        score_table.update(revised_weights),
        "list_name",
        "old_score_sum",
        "new_score_sum",
    )
    assert score_changes == [("old", 2.0, None), ("w", 2.0, 6.0)]

    files_before = sorted(tmp_path.rglob("*"))
    score_table.update(revised_weights)
    assert sorted(tmp_path.rglob("*")) == files_before
    assert collect_sorted_rows(score_table.scores(), "list_name", "score_sum") == [
        ("w", 6.0)
    ]
