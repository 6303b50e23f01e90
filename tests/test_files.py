"""Tests for reading and writing text files and replacing published output.

All file contents, including the malformed lines, are synthetic.
"""

import gzip
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, explode, lit, when

from genotally import cli
from genotally.errors import InputError
from genotally.parameters import require_parameters, split_names
from genotally.plans.deliveries import import_deliveries
from genotally.plans.detect import detect_conflicts
from genotally.runtime import storage
from genotally.runtime.scratch import checkpoint
from genotally.sinks.files import tsv_files
from genotally.sinks.publishing import OutputFolder, publish
from genotally.sources.text import read_text
from tests.comparison import collect_sorted_rows


def write(directory, files):
    for name, text in files.items():
        (directory / name).parent.mkdir(parents=True, exist_ok=True)
        (directory / name).write_text(text)


def list_visible_files(directory):
    return sorted(
        path.name for path in directory.iterdir() if not path.name.startswith("_")
    )


def test_parameter_parsing_and_validation():
    assert (
        split_names(" a, b,,a ")
        == split_names(["a ", None, "", "b", "a"])
        == ["a", "b"]
    )
    assert split_names(["a, b", Path("c,d")]) == ["a", "b", "c,d"]
    with pytest.raises(InputError, match="blank: one, two, three$"):
        require_parameters(one=None, two=" ", three=["", None], four="x")


def test_preserves_line_order_across_partitions_and_splits(
    spark, tmp_path, like_a_cluster
):
    lines = spark.range(3000).select(
        "id",
        explode(lit(["big.txt", "big.txt.gz"])).alias("name"),
        when(col("id").isin(1700, 2900), "#head").otherwise(F.hex("id")).alias("text"),
    )
    file_names = lines.select("name").distinct()
    publish(
        tmp_path, tsv_files(lines, col("name"), ["id"], ["text"], file_names, ["first"])
    )

    expected = [
        "first",
        *("#head" if n in (1700, 2900) else f"{n:X}" for n in range(3000)),
    ]
    assert (tmp_path / "big.txt").read_text().splitlines() == expected
    assert (
        gzip.decompress((tmp_path / "big.txt.gz").read_bytes()).decode().splitlines()
        == expected
    )
    text = read_text(spark, tmp_path, tmp_path, header_starts=["#"])
    assert collect_sorted_rows(text.files) == [
        ("big.txt", 1702, "#head"),
        ("big.txt.gz", 1702, "#head"),
    ]
    assert collect_sorted_rows(text.lines) == [
        (name, *line)
        for name in ("big.txt", "big.txt.gz")
        for line in enumerate(expected, start=1)
    ]


def test_retried_tasks_write_each_line_exactly_once(spark, tmp_path, like_a_cluster):
    @arrow_udf("long")
    def fail_on_first_attempt(ids: pa.Array) -> pa.Array:
        if TaskContext.get().attemptNumber() == 0 and 29_900 in ids.to_pylist():
            raise OSError("executor lost")
        return ids

    publish(
        tmp_path,
        tsv_files(
            spark.range(30_000), lit("ids"), ["id"], [fail_on_first_attempt("id")]
        ),
    )
    assert (tmp_path / "ids").read_text().split() == [str(n) for n in range(30_000)]
    assert sorted(path.name for path in tmp_path.iterdir()) == [
        "_published.json",
        "ids",
    ]


def test_moves_directory_without_rename_support():
    # "mock" is PyArrow's in-memory file system.
    storage.create_file("mock:///bucket/staged/part=1/rows").close()
    storage.move("mock:///bucket/staged", "mock:///bucket/out")
    assert storage.list_files_recursive("mock:///bucket") == ["out/part=1/rows"]


def test_publish_moves_files_on_executors_without_rename_support(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(storage, "_RENAMING_SYSTEMS", ())
    driver_moves, original_move = [], storage.move
    monkeypatch.setattr(
        storage,
        "move",
        lambda *paths: driver_moves.append(paths[1]) or original_move(*paths),
    )
    output = OutputFolder(f"file://{tmp_path}/out")
    part_files = [f"part=1/{n}" for n in range(9)]
    for name in ("old", "new"):
        write(tmp_path / name, dict.fromkeys(part_files, "rows"))
        output.replace({name: f"file://{tmp_path}/{name}"}, {"holds": name})
    assert output.record() == {"holds": "new"}
    (superseded,) = tmp_path.glob("out/_superseded/*")
    assert storage.list_files_recursive(output.path) == [
        "_published.json",
        *(f"_superseded/{superseded.name}/old/{part}" for part in part_files),
        *(f"new/{part}" for part in part_files),
    ]
    assert set(driver_moves) == {f"{output.path}/_published.json"}


def test_interrupted_publish_is_not_marked_complete(tmp_path):
    output = OutputFolder(f"file://{tmp_path}/out")
    write(tmp_path, {"a": "1", "b": "2", "c": "3"})
    output.replace({"a": f"file://{tmp_path}/a"})
    with pytest.raises(FileNotFoundError):
        output.replace({"b": f"file://{tmp_path}/b", "lost": f"file://{tmp_path}/lost"})
    assert output.record() is None
    output.replace({"c": f"file://{tmp_path}/c"})
    assert list_visible_files(tmp_path / "out") == ["c"]


def test_publish_archives_previous_output_and_preserves_unrelated_files(
    table, tmp_path
):
    write(tmp_path, {"notes.txt": "mine"})
    for names in (["a", "b"], ["b", "../c"]):
        df = table("name string", [(name,) for name in names])
        publish(tmp_path, tsv_files(df, col("name"), [], [lit(names[0])]))
    assert list_visible_files(tmp_path) == ["%2E.", "b", "notes.txt"]
    assert (tmp_path / "b").read_text() == "b\n"
    assert sorted(path.name for path in tmp_path.glob("_superseded/*/*")) == ["a", "b"]


def test_vcf_import_quarantines_invalid_lines_and_files(spark, tmp_path):
    lines = [
        "#CHROM POS ID REF ALT QUAL FILTER INFO FORMAT F_1^I_1 solo",
        "chr1 5 . A C . . . DS:GT 1:0|1 2:1",
        "1 6 . A C,G . . . GT 0/2 0/0",
        "1 x . A C . . . GT 0/1 0/0",
        "1 7 . A C",
    ]
    write(
        tmp_path / "in", {"a.vcf": "\n".join(lines).replace(" ", "\t"), "b.vcf": "text"}
    )
    tables = import_deliveries(
        spark, tmp_path / "in", tmp_path / "out", tmp_path / "in"
    )
    assert collect_sorted_rows(tables["variants"], "chrom", "pos", "gt") == [
        ("1", 5, "12")
    ]
    assert collect_sorted_rows(tables["samples"]) == [
        ("a.vcf", 0, "F_1", "I_1"),
        ("a.vcf", 1, "0", "solo"),
    ]
    reasons = collect_sorted_rows(tables["rejected_lines"], "line_no", "reason")
    assert reasons == [(3, "multiallelic"), (4, "bad_pos"), (5, "bad_fields")]
    assert collect_sorted_rows(tables["failed_files"]) == [("b.vcf", "no_header")]


def test_prepare_with_explicit_columns_and_colliding_score_set_names(
    spark, tmp_path, caplog, capsys
):
    studies = {f"{n}/s.tsv": f"logOR\tA1\tSNP\n{n}\tC\tchr1:{n}:A:C\n" for n in (1, 2)}
    write(tmp_path / "in", studies | {"broken.tsv": "A1\n"})
    column_args = ["--id-column=SNP", "--allele-column=A1", "--beta-columns=logOR"]
    with pytest.raises(SystemExit, match="2"):
        cli.main(
            [
                "prepare",
                f"--tables={tmp_path}/in",
                f"--output={tmp_path}/out",
                *column_args,
            ]
        )
    assert "1 of the files could not be used" in capsys.readouterr().err
    assert "broken.tsv cannot be used: no_id_or_allele_column" in caplog.text
    assert "2/s.tsv shares the score set name s_logOR" in caplog.text
    assert {path.name: path.read_text() for path in tmp_path.glob("out/scores/*")} == {
        f"s_logOR~{n}.score": f"chr1:{n}:A:C\tC\t{n}.0\n" for n in (1, 2)
    }


def test_exclusion_files(spark, tmp_path):
    header = "#CHROM POS ID REF ALT INFO\n"
    conflicting_lines = "".join(
        f"{n} 5 chr{n}:i A C IMPUTED\n{n} 5 chr{n}:t C A TYPED\n" for n in (2, 10)
    )
    files = {
        "a.pvar": header + conflicting_lines,
        "b.pvar": header,
        "c.pvar": "#CHROM POS\n",
        "d.pvar": "x",
    }
    write(tmp_path / "in", files)
    result = detect_conflicts(
        spark, [tmp_path / "in" / name for name in files], tmp_path / "out"
    )
    assert (tmp_path / "out/a_exclude.txt").read_text() == "chr10:i\nchr2:i\n"
    assert (tmp_path / "out/b_exclude.txt").read_text() == ""
    assert collect_sorted_rows(result.summary, "file_path", "n_excluded") == [
        ("a.pvar", 2),
        ("b.pvar", 0),
    ]
    assert collect_sorted_rows(result.failed_files) == [
        ("c.pvar", "no_info_column"),
        ("d.pvar", "no_header"),
    ]
