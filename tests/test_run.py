"""End-to-end tests of file-based runs: published outputs, input validation and output reuse."""

import gzip
import shutil
from dataclasses import replace

import pytest

from genotally import cli

# Synthetic release data. Chromosome 2 lists the two samples in reverse order.
GENOTYPE_ROWS = [
    ("1", 2, "typed", "C", "T", "PASS", "TYPED", [1, None], [0.75, 0.25]),
    ("1", 2, "imputed", "C", "G", "PASS", "IMPUTED", [2, 2]),
    ("1", 3, "unlisted", "G", "A", "PASS", "TYPED", [1, 1]),
    ("1", 5, "padded", "GAA", "GA", "PASS", "IMPUTED", [0, 2]),
    ("2", 1, "reversed", "T", "A", "PASS", "TYPED", [2, 0]),
    ("2", 2, "wrong_ref", "G", "A", "PASS", "TYPED", [1, 1]),
    ("2", 2, "swapped", "C", "T", "PASS", "TYPED", [1, 2]),
]
WEIGHTS = (
    "chr1:2:C:T\tT\t0.5\nchr1:5:GA:G\tGA\t-0.25\nchr2:1:T:A\tA\t2\nchr2:2:G:A\tA\t9\n"
)
EXPECTED_SCORES = (
    "#FID\tIID\tALLELE_CT\tDENOM\tNAMED_ALLELE_DOSAGE_SUM\tSCORE1_AVG\tSCORE1_SUM\n"
    "f\tp_1\t6\t6\t3\t0.0\t0.0\n"
    "f\tp_2\t4\t6\t2\t0.75\t4.5\n"
)


def get_modification_times(directory):
    """Return the modification time of each published file under the directory."""
    files = [
        path
        for path in directory.rglob("*")
        if path.is_file() and "_superseded" not in path.parts
    ]
    return {
        path: path.stat().st_mtime_ns
        for path in files
        if path.name != "_published.json"
    }


def test_error_lists_all_blank_parameters(spark, capsys):
    with pytest.raises(SystemExit, match="2"):
        cli.main(
            [
                "run",
                "--run-name",
                " ",
                "--cohorts",
                ",",
                "--regions",
                "r",
                "--genome",
                "g",
            ]
        )
    assert (
        "blank: output_root, run_name, cohorts, input_pattern\n"
        in capsys.readouterr().err
    )
