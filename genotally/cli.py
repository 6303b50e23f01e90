"""Command-line interface. Run `python -m genotally <command> --help` for usage."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import SparkSession

from genotally.errors import InputError
from genotally.functions.chromosomes import chrom_rank
from genotally.plans.check import check_inputs
from genotally.plans.deliveries import import_deliveries
from genotally.plans.detect import detect_conflicts
from genotally.plans.prepare import prepare_weight_files
from genotally.plans.run import run
from genotally.plans.settings import RunSettings
from genotally.queries import all_jobs
from genotally.session import build_session
from genotally.sinks.publishing import publish


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command. On invalid input, print the error and exit with status 2."""
    parser = _build_parser()
    options = vars(parser.parse_args(argv))
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("genotally").setLevel(logging.INFO)
    command = options.pop("command")
    try:
        command(build_session(), **options)
    except InputError as error:
        parser.exit(2, f"{error}\n")


def _prepare_command(spark: SparkSession, **options) -> None:
    n_failed = prepare_weight_files(spark, **options).n_failed_files
    if n_failed:
        raise InputError(
            f"{n_failed} of the files could not be used; the others were prepared"
        )


def _check_command(spark: SparkSession, **options) -> None:
    inventory = check_inputs(spark, **options).orderBy("cohort", chrom_rank())
    for fields in [inventory.columns, *inventory.collect()]:
        print(*fields, sep="\t")


def _run_command(spark: SparkSession, **options) -> None:
    run(spark, RunSettings(**options))


def _job_command(spark: SparkSession, name: str, tables: str, folder: str) -> None:
    job = all_jobs()[name]
    options = (
        {"output": folder} if "output" in inspect.signature(job).parameters else {}
    )
    publish(folder, result=job(spark, tables, **options))


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "genotally", description="Polygenic scoring on Apache Spark."
    )
    subparsers = parser.add_subparsers(required=True)

    def add_subcommand(name: str, command: Callable, summary: str) -> Callable:
        subparser = subparsers.add_parser(
            name, help=summary, description=summary, argument_default=argparse.SUPPRESS
        )
        subparser.set_defaults(command=command)
        return subparser.add_argument

    add = add_subcommand(
        "prepare", _prepare_command, "Turn weight lists into scores and regions."
    )
    add(
        "--lists", help="comma-separated headerless files of ID, effect allele and beta"
    )
    add("--tables", help="comma-separated tables with a header and Beta_* columns")
    add("--id-column", help="the tables' column of variant IDs, if it is not the first")
    add(
        "--allele-column",
        help="their column of effect alleles, if it is not the second",
    )
    add(
        "--beta-columns",
        help="their comma-separated beta columns, if not those named Beta_*",
    )
    add("--output", dest="folder", required=True, help="the folder to publish in")

    add = add_subcommand(
        "check",
        _check_command,
        "List each requested shard with its samples and variants.",
    )
    _add_release_options(add)
    add("--strict", action="store_true", help="fail on a missing shard")

    add = add_subcommand(
        "run", _run_command, "Slice, merge, clean, normalize and score cohorts."
    )
    _add_release_options(add)
    add("--output-root", help="the folder that holds runs")
    add("--run-name", help="this run's folder in it")
    add("--regions", help="a region file or table")
    add("--score-files", help="comma-separated score files, folders or tables")
    add(
        "--subjects",
        help="a table of parents, sex and phenotype for the count matrices",
    )
    add("--region-sets", help="use only these sets of a region table")
    add("--score-sets", help="use only these score sets")
    add("--products", help="scores, counts or, by default, scores,counts")
    add("--padding", type=int, help="widen each region by this many bases")
    add("--strict", action="store_true", help="fail on rows that would be quarantined")
    add(
        "--repair-swaps",
        action="store_true",
        help="turn around rows with REF and ALT exchanged",
    )
    add(
        "--use-dosages", action="store_true", help="score from dosages where they exist"
    )
    add("--keep-dosages", action="store_true", help="keep dosages up to normalization")
    add(
        "--no-mean-impute",
        dest="mean_impute",
        action="store_false",
        help="skip missing calls",
    )
    add(
        "--write-filesets",
        action="store_true",
        help="also publish stages as .pgen file sets",
    )
    add(
        "--resume",
        action="store_true",
        help="reuse finished stages with unchanged inputs",
    )

    add = add_subcommand(
        "detect", detect_conflicts, "Write exclusion lists for variant tables."
    )
    add("paths", nargs="+", help=".pvar files or folders of them")
    add("--output", dest="folder", required=True, help="the folder to publish in")

    add = add_subcommand(
        "import-vcf", import_deliveries, "Import VCF files as Parquet tables."
    )
    add("paths", nargs="+", help="VCF files or folders of them")
    add("--with-dosages", action="store_true", help="also import the DS entries")
    add("--output", dest="folder", required=True, help="the folder to publish in")

    add = add_subcommand(
        "job",
        _job_command,
        "Run a ready-made job and keep its result and side products.",
    )
    add("name", choices=all_jobs(), metavar="name", help="one of: %(choices)s")
    add("--tables", required=True, help="the folder that holds the input tables")
    add("--output", dest="folder", required=True, help="the folder to publish in")
    return parser


def _add_release_options(add: Callable) -> None:
    add("--cohorts", help="comma-separated cohorts")
    add("--input-pattern", help="the path of a shard, with {ancestry} and {chr}")
    add("--genome", help="an indexed FASTA file, or a folder with the genome's tables")
