"""A small study dataset of edge cases. All samples, variants and files are synthetic."""

import random
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from genotally import schemas
from genotally.functions.chromosomes import AUTOSOMES

START_TIME = datetime(2024, 3, 1, tzinfo=UTC)
COHORT_SIZES = {"ALD": 23, "DUN": 9, "KEL": 4, "_Zü:rich=1%": 6, "ONE": 1}
LIST_NAMES = [
    "lead_hits",
    "_hidden",
    "a b.score",
    "x:y=1",
    "100%25+",
    "größe",
    "a,b",
    "[x]*",
]
FILTER_VALUES = ["PASS"] * 8 + [".", None, "pass", "PASS;q10"]
INFO_VALUES = [
    *["IMPUTED;MAF=0.2;R2=0.95", "R2=8e-1;IMPUTED;MAF=.01", "ER2=0.1;TYPED"] * 3,
    *[
        "IMPUTED;R2=0.3;R2=0.9;MAF=0.001",
        "TYPED;IMPUTED;R2=NaN;MAF=0.05",
        "IMPUTED;R2=1e999",
    ],
    *[
        "IMPUTED;R2=0.5d;MAF=",
        "R2=0x1p-2;IMPUTED",
        "imputed",
        "NOT_IMPUTED;R2=+1.",
        ".",
        None,
    ],
]
EDGE_CASE_IDS = [
    *[
        None,
        "",
        ".",
        "rs1",
        "chr1:5:A",
        "chr1:5:A:C:G",
        "chr01:5:A:C",
        "CHR1:5:A:C",
        " chr1:5:A:C",
    ],
    *[
        "chr1:0:A:C",
        "chr1:007::",
        "chr1:٣:A:C",
        "chr23:5:A:C",
        "chrMT:5:A:C",
        'chr1:9:"A":\\',
    ],
    *[
        "chr1:999999999999999999:A:C",
        "chr1:1000000000000000000:A:C",
        "1:12:é:C",
        "chrchr1:5:A:C",
    ],
]
EDGE_CASE_BETAS = [None, 0.0, -0.0, float("nan"), float("inf"), float("-inf"), 1.25e-12]

TEXT_FILES = {
    "a/one.score": [
        *[
            "chr1:5:A:C\tC\t0.5\r",
            "",
            "chr1:5:A:G\tG\tNA",
            "x\tA\t",
            "x\tA\t1,5",
            "x\tA\t−1",
            "\r",
        ],
        *[
            "x\tA\t1e999",
            "x\tA\t 1",
            "x\tA\t1f",
            "x\tA\t+.5E-3",
            "\tA\t1",
            "x\tA",
            "x\tA\t1\t",
        ],
        *["a\rb\tA\t5.", '"q\tA\t1\r\r', "chr2:7:A:C\tC\t1"],
    ],
    "a/_two [v2] 5%.score.score": ["chr1:5:A:C\tA\t-1"],
    "a/same.score": ["chr3:1:A:C\tC\t1"],
    "b/same.score": [""],
    "a/wide.tsv": [
        *[
            "Beta_id\tA1\tBeta_x\tP\tBeta_x\tBeta_\tbeta_y\r",
            "chr1:5:A:C\tC\t1\t2\t3\t4\t5",
            "",
        ],
        *[
            "\t\tNA\t\t1\t-2e2\t",
            "chr1:5:A:C\tC\t1",
            "chr4:6:A:C\t \tInfinity\t\t\t.\t\r",
        ],
    ],
    "b/wide.tsv": ["ID\tA1\tBeta_x\tBeta_z", "chr4:6:A:T\tT\t1\t2"],
    "a/no beta.tsv": ["ID\tA1\tOR", "chr1:5:A:C\tC\t1"],
    "a/late header.tsv": ["", "ID\tA1\tBeta_x", "chr1:5:A:C\tC\t1"],
    "r:1/.panel.bed": [
        *[
            "track x",
            "browser",
            " # note",
            "",
            " \t",
            "chr1 5\t 9 name\r",
            "1 0 4",
            "1 5 4",
            "1 5",
        ],
        *[
            "1 -5 9",
            "1 5 1e3",
            "chr 1 1",
            "chrchrX 007 999999999999999999",
            "tracks 1 2",
        ],
    ],
    "v/one.pvar": [
        *[
            "##x #CHROM",
            "1 1 early A C TYPED",
            "#CHROM  ID\tPOS ALT REF INFO\r",
            "",
            " ",
        ],
        *[
            "chr1 a 5 C A IMPUTED",
            "1 b 5 G A TYPED",
            "1 . 6 G A IMPUTED",
            "1 . 6 T A IMPUTED",
        ],
        *[
            "1 ü 6 C A TYPED",
            "1 short 7 C A",
            "1 c 8 C",
            "1 d x C A .",
            "1 e 9 C A . extra",
        ],
        *[
            "#CHROM  ID\tPOS ALT REF INFO",
            "#1 f 9 C A .",
            "2 Z 5 C A IMPUTED",
            "2 a 5 C A .",
        ],
    ],
    "w/one.pvar": ["#CHROM POS ID REF ALT FILTER INFO", "1 5 a A C PASS TYPED"],
    "v/no_info.pvar": ["#CHROM POS ID REF ALT", "1 5 a A C"],
    "v/no_header.pvar": [" #CHROM POS ID REF ALT INFO", "1 5 a A C ."],
    "s/one.psam": [
        *[
            "##x",
            "#FID IID SEX PHENO1 MAT\r",
            "f i M 2 m",
            "",
            "f i f 1 0 extra",
            "f",
            "f",
        ],
        *["#FID IID", "g ü 0 -9 0", "g I 01 1.0 0"],
    ],
    "s/two.psam": ["#IID\tSEX", "a\t1", "a\t2"],
    "s/no_header.psam": ["FID IID", "f i"],
    "g/one.fa": [
        *[
            "ACGT",
            ">a first\r",
            "acgtn" * 150 + "\r",
            "",
            "ßé-*" * 400,
            ">empty",
            ">a\tagain",
        ],
        *["TTTT", ">", "GG", ">exact", "C" * 2000, ">split", "A" * 999, "c", "g"],
    ],
    "g/unindexed.fa": [">b", "A"],
    "g/one.fa.fai": [
        "chr broken",
        "1\t5\t3\t60\t61\r",
        "",
        "\t1\t2\t3\t4",
        "1\t5\t3\t60\t61",
    ],
    "g/two.fa.fai": [
        "1\t5\t3\t60\t99999999999",
        "chr2\t5\t3\t60\t61\t7",
        "chr3\t5\t3\t60\t 61",
    ],
}


def write_table(directory: Path, name: str, rows: list[dict]) -> None:
    """Write rows to Parquet using the named table's schema. Missing columns are set to null."""
    schema = to_arrow_schema(StructType.fromDDL(schemas.TABLES[name]))
    pq.write_table(pa.Table.from_pylist(rows, schema), directory / f"{name}.parquet")


def write_edge_case_tables(directory: Path) -> None:
    """Write all tables of the edge-case study to a directory."""
    rng = random.Random(7)
    genome = _generate_genome(rng)
    variants = _generate_variants(rng, genome)
    sample_lists = _generate_sample_lists(rng)
    weights = _generate_weights(rng, variants)
    tables = {
        "genome_tiles": _build_reference_tiles(genome),
        "contig_index": [
            {"contig": contig, "n_bases": 3000, "line_no": line_no}
            for line_no, contig in enumerate(
                ["chr1", "chr2", "chr10", "chrX", "chr4", "5"], start=1
            )
        ],
        "shard_samples": [
            {
                "cohort": cohort,
                "chrom": chrom,
                "sample_idx": sample_idx,
                "fid": fid,
                "iid": iid,
            }
            for (cohort, chrom), samples in sample_lists.items()
            for sample_idx, (fid, iid) in enumerate(samples)
        ],
        "genotypes": _generate_genotypes(rng, variants, sample_lists),
        "subjects": _generate_subjects(rng),
        "weight_lists": weights,
        "wide_weights": _generate_summary_stats(rng, variants),
        "weight_revisions": _generate_revisions(rng, weights),
        "target_regions": _regions(rng, variants),
        "text_lines": _build_line_rows(TEXT_FILES),
        "vcf_lines": _build_line_rows(_generate_vcf_files(rng, variants)),
    }
    for name, rows in tables.items():
        write_table(directory, name, rng.sample(rows, len(rows)))


def _generate_genome(rng: random.Random) -> dict[str, str]:
    def generate_bases(count: int) -> str:
        return "".join(rng.choices("AAACGT", k=count))

    return {
        "1": "GGGG"
        + generate_bases(150)
        + "CA" * 1400
        + generate_bases(60).lower()
        + "N" * 9
        + "TTTT"
        + generate_bases(50),
        "2": generate_bases(480) + "A" * 300 + generate_bases(20),
        "3": generate_bases(100),
        "10": "T" * 1300 + generate_bases(100),
        "X": generate_bases(100),
    }


def _build_reference_tiles(genome: dict[str, str]) -> list[dict]:
    return [
        {
            "contig": f"chr{chrom}",
            "start_pos": start + 1,
            "bases": sequence[start : start + 240],
        }
        for chrom, sequence in genome.items()
        for start in range(0, len(sequence), 240)
        if (chrom, start) != ("2", 240)
    ]


def _generate_variants(rng: random.Random, genome: dict[str, str]) -> list[tuple]:
    variants = [
        *[
            ("1", 1, "GG", "G"),
            ("1", 3, "GG", "G"),
            ("1", 2950, "ACA", "A"),
            ("1", 2, "G", "G"),
        ],
        *[("1", 2900, "A", "ACACA"), ("1", 3026, "TT", "T"), ("2", 700, "AA", "A")],
        *[
            ("10", 1290, "T", "TT"),
            ("1", 4, "G", "<del>"),
            ("1", 4, "*", "A"),
            ("4", 9, "A", "C"),
        ],
        *[
            ("1", 10**18 - 1, "A", "C"),
            ("5", 9, "A", "C"),
            ("Y", 5, "A", "C"),
            ("MT", 5, "A", "C"),
        ],
        ("1", 100, genome["1"][99:700], genome["1"][99]),
    ]
    for _ in range(70):
        chrom = rng.choice(list(genome))
        pos = rng.randrange(1, len(genome[chrom]))
        ref = genome[chrom][pos - 1 : pos + rng.choice([0, 0, 0, 0, 1, 3])].upper()
        alt_base = rng.choice([base for base in "ACGT" if base != ref[0]])
        alt = (
            alt_base
            if len(ref) == 1
            else rng.choice([ref[0], ref[0] + alt_base + ref[2:], ref + ref])
        )
        variants.append((chrom, pos, ref, alt))
    return variants


def _get_sample_ids(cohort: str) -> list[tuple[str, str]]:
    sample_ids = [
        (f"{'F0fé'[n % 4]}", f"I_{n // 2}{'^' * (n == 5)}") for n in range(30)
    ]
    return sample_ids[: COHORT_SIZES[cohort]]


def _generate_sample_lists(
    rng: random.Random,
) -> dict[tuple[str, str], list[tuple[str, str]]]:
    sample_lists = {}
    for cohort, size in COHORT_SIZES.items():
        for chrom in AUTOSOMES:
            n_samples = size - 1 if size > 1 and chrom in ("2", "7") else size
            sample_lists[cohort, chrom] = rng.sample(_get_sample_ids(cohort), n_samples)
    return sample_lists | {
        ("ALD", "X"): [*_get_sample_ids("ALD")[:5], ("only", "on_X")]
    }


def _format_variant_id(variant: tuple) -> str:
    return "chr{}:{}:{}:{}".format(*variant)


def _generate_genotypes(
    rng: random.Random, variants: list[tuple], sample_lists: dict
) -> list[dict]:
    rows = []
    for cohort in COHORT_SIZES:
        true_calls = {}
        # The last variant is a skewed key: it accounts for about a third of the first cohort's rows.
        for variant in sorted(variants) + [variants[-1]] * (
            70 if cohort == "ALD" else 0
        ):
            chrom, pos, ref, alt = variant
            if rng.random() < 0.4 or not true_calls:
                # Pairs of samples share the same calls to simulate duplicate samples.
                true_calls = {
                    iid: rng.choice([0, 0, 1, 1, 2])
                    for _, iid in _get_sample_ids(cohort)
                }
            for copy_idx in range(rng.choice([0] + [1] * 14 + [2, 2, 3])):
                missing_rate = rng.choice([0] * 8 + [0.2, 0.2, 1])
                gt = [
                    None if rng.random() < missing_rate else true_calls.get(iid, 1)
                    for _, iid in sample_lists.get((cohort, chrom), [])
                ]
                gt = [rng.randrange(3) if rng.random() < 0.04 else call for call in gt]
                dosages = [
                    rng.choice([None, 0, 0.1, 0.05, 0.5, 0.9, 1.1, 1.9, 2]) for _ in gt
                ]
                representations = [(ref, alt), (alt, ref), (ref.lower(), alt)]
                alleles = rng.choice(representations) if copy_idx else (ref, alt)
                rows.append(
                    {
                        "cohort": cohort,
                        "chrom": chrom,
                        "pos": pos,
                        "variant_id": rng.choice(
                            [_format_variant_id(variant)] * 12 + [".", "rs1"]
                        ),
                        "ref_allele": alleles[0],
                        "alt_allele": alleles[1],
                        "filter_status": rng.choice(
                            FILTER_VALUES if copy_idx else FILTER_VALUES[:-1]
                        ),
                        "info": rng.choice(INFO_VALUES),
                        "gt": gt,
                        "ds": rng.choice([dosages, None]),
                        "called_at": START_TIME
                        + timedelta(minutes=30 * rng.randrange(-9, 9)),
                    }
                )
    record_ids = rng.sample(range(-(2**61), 2**61), len(rows))
    return [row | {"record_id": record_id} for row, record_id in zip(rows, record_ids)]


def _generate_subjects(rng: random.Random) -> list[dict]:
    samples = [
        (cohort, *sample_id)
        for cohort in COHORT_SIZES
        for sample_id in _get_sample_ids(cohort)
    ]
    return [
        {
            "subject_id": idx - 7,
            "cohort": cohort,
            "fid": fid,
            "iid": iid,
            "sex": rng.choice([1, 2, 0, None]),
            "phenotype": rng.choice([1, 2] * 4 + [-9, None]),
            "age_years": rng.choice([45, 60, 81, -9, None]),
        }
        for idx, (cohort, fid, iid) in enumerate(
            samples[2:] + [("NEW", "f", "never_typed")]
        )
    ]


def _generate_beta(rng: random.Random) -> float | None:
    return (
        rng.choice(EDGE_CASE_BETAS)
        if rng.random() < 0.1
        else round(rng.gauss(0, 0.3), 2)
    )


def _generate_weights(rng: random.Random, variants: list[tuple]) -> list[dict]:
    id_allele_pairs = [
        (
            _format_variant_id(variant),
            rng.choice([variant[3]] * 9 + [variant[2]] * 4 + ["", " A", None]),
        )
        for variant in rng.choices(variants, k=400)
    ]
    id_allele_pairs += [(variant_id, "C") for variant_id in EDGE_CASE_IDS]
    return [
        {
            "line_id": 3 * idx - 100,
            "list_name": rng.choice(LIST_NAMES),
            "variant_id": variant_id,
            "effect_allele": allele,
            "beta": _generate_beta(rng),
        }
        for idx, (variant_id, allele) in enumerate(id_allele_pairs)
    ] + [{"line_id": 2**62, "list_name": "all invalid"}]


def _generate_summary_stats(rng: random.Random, variants: list[tuple]) -> list[dict]:
    return [
        {
            "line_id": weight["line_id"],
            "snp": weight.get("variant_id"),
            "effect_allele": weight.get("effect_allele"),
            "beta_all_studies": _generate_beta(rng),
            "beta_case_control": _generate_beta(rng),
            "beta_biobank": None,
            "p_value": rng.choice(
                [5e-8, 1e-5, 0.02, 0.02, 1.0, 1.5, None, float("nan")]
            ),
        }
        for weight in _generate_weights(rng, variants)[250:]
    ]


def _generate_revisions(rng: random.Random, weights: list[dict]) -> list[dict]:
    revisions = [
        {
            "revision_id": idx,
            "list_name": rng.choice([weight["list_name"]] * 5 + ["new list"]),
            "variant_id": weight.get("variant_id"),
            "effect_allele": weight.get("effect_allele"),
            "beta": _generate_beta(rng),
            "change_kind": rng.choice(["set"] * 5 + ["drop"] * 3 + ["SET", None]),
            "revised_at": START_TIME + timedelta(days=rng.randrange(3)),
        }
        for idx, weight in enumerate(rng.choices(weights[-80:], k=200))
    ]
    weights_to_drop = [weight for weight in weights if weight["list_name"] == "größe"]
    revisions += [
        weight
        | {
            "revision_id": -idx,
            "change_kind": "drop",
            "revised_at": START_TIME + timedelta(9),
        }
        for idx, weight in enumerate(weights_to_drop, start=1)
    ]
    return revisions + revisions[:20]


def _regions(rng: random.Random, variants: list[tuple]) -> list[dict]:
    intervals = [
        (
            rng.choice(["", "chr"]) + chrom,
            pos + rng.choice([0, -30, 50, 51]),
            pos + rng.choice([0, 60]),
        )
        for chrom, pos, _, _ in rng.choices(variants, k=90)
    ]
    intervals += [
        ("2", -(2**63), 2**63 - 1),
        ("3", 0, 50),
        ("3", 51, 60),
        ("3", 60, 70),
        ("3", 0, 50),
    ]
    intervals += [
        (None, 1, 9),
        ("1", None, 9),
        ("chrchr1", 1, 9),
        ("", 1, 2),
        ("M", 1, 2),
        ("é", -9, -2),
    ]
    return [
        {
            "region_id": region_id,
            "region_set": rng.choice(["gene_panel", "exons", "a/b"]),
            "chrom": chrom,
            "start_pos": start,
            "end_pos": end,
        }
        for region_id, (chrom, start, end) in enumerate(intervals)
    ]


def _generate_vcf_files(
    rng: random.Random, variants: list[tuple]
) -> dict[str, list[str]]:
    header = "#CHROM\tPOS\tID\tREF\tALT\tQUAL\tFILTER\tINFO\tFORMAT"
    sample_names = ["f^i", "f^i", "no_delimiter", "a^b^c", "^", "é^ü"]
    genotypes = ["0/0", "0|1", "1/0", "1|1"] * 4 + [
        "0",
        "1",
        "./.",
        "./1",
        "",
        "0/2",
        "2|2",
        "2",
    ]
    genotypes += ["0/1/1", "01/1", "0-1", "3/1", "99999999999/0", "é"]
    dosages = [
        "0.02",
        "1",
        "1.98",
        "2.",
        "5e-1",
        ".",
        "",
        "2.01",
        "-0.1",
        "0,5",
        "nan",
        "1e99",
    ]

    def generate_sample_fields(format_keys: list[str]) -> list[str]:
        fields = [
            rng.choice(genotypes if "GT" in key else dosages) for key in format_keys
        ]
        return fields[: rng.choice([1, 3, 3, 3])]

    def generate_record(variant: tuple) -> str:
        chrom, pos, ref, alt = variant
        format_keys = rng.choice(
            ["GT", "GT", "GT:DS", "DS:GT", "DS", "XGT:GT:GT"]
        ).split(":")
        sample_fields = [generate_sample_fields(format_keys) for _ in sample_names]
        alts = alt + rng.choice([""] * 5 + [",T", ",,G"])
        fixed_fields = [
            f"chr{chrom}",
            str(pos),
            ".",
            ref,
            alts,
            ".",
            rng.choice(["PASS", ".", "q10"]),
            ".",
        ]
        return "\t".join(
            [*fixed_fields, ":".join(format_keys), *map(":".join, sample_fields)]
        ) + rng.choice(["", "\r"])

    full_header = "\t".join([header, *sample_names])
    first_record = generate_record(variants[20])
    malformed_lines = [
        "",
        " ",
        full_header,
        first_record + "\t0/0",
        first_record.replace("\t", "\tx", 1),
        first_record[:9],
    ]
    return {
        "in/one.vcf": [
            "##fileformat=VCFv4.2",
            first_record,
            full_header,
            *map(generate_record, variants),
            *malformed_lines,
        ],
        "in/_two {1}.vcf.gz": [
            full_header + "\r",
            *map(generate_record, rng.choices(variants, k=60)),
        ],
        "one.vcf": [header[:-7], "1\t5\t.\tA\tC\t.\tPASS\t."],
        "in/no_header.vcf": [first_record],
    }


def _build_line_rows(files: dict[str, list[str]]) -> list[dict]:
    return [
        {"file_path": path, "line_no": line_no, "line_text": text}
        for path, lines in files.items()
        for line_no, text in enumerate(lines, start=1)
    ]
