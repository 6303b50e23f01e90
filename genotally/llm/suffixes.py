"""Distributed suffix sorting across multiple strings using the difference-cover algorithm.

This is DC3 (Kärkkäinen, Sanders and Burkhardt, "Linear Work Suffix Array Construction", 2006), with
every sort distributed across the cluster:

1. Sort and rank the symbol triples at the sample positions (those not divisible by 3).
2. Recurse on the reduced string of triple ranks to rank the sample suffixes.
3. Merge in the remaining suffixes. Any two positions both land in the sample at a common offset
   of 0, 1 or 2, so comparing them takes only a few symbols and one rank.

Only the first `length` symbols of a suffix are compared. Each level therefore ranks by a prefix a
third as long as the level above, which bounds the recursion depth at log3(length) regardless of
input size. Ranks are exact: two suffixes share a rank if and only if their prefixes are equal.

Each string is a block with `symbols`, a byte matrix with one symbol per row, and `wanted`, a mask
selecting the suffixes to sort. Selected suffixes must have at least `length` symbols, and each
block must select at least one.
"""

from collections.abc import Callable

import numpy as np
from pyspark.sql import DataFrame

from genotally.llm.blocks import Block, map_blocks
from genotally.llm.record_sort import (
    REQUEST_SCHEMA,
    RecordSorter,
    SortedRange,
    byte_order,
)
from genotally.llm.workspace import Workspace

_MAX_DIRECT_SORT_LENGTH = 6
_RANK_BYTES = 3


def find_repeated_prefixes(
    strings: DataFrame, length: int, sorter: RecordSorter, workspace: Workspace
) -> DataFrame:
    """Flag repeated prefixes in blocks of single-byte symbols. `answers` is 1 for a selected suffix
    that shares its first `length` bytes with another selected suffix in any block, otherwise 0.
    """
    return _sort_suffixes(
        strings, length, _equals_neighbour, sorter, workspace, of_bytes=True
    )


def rank_prefixes(
    strings: DataFrame, length: int, sorter: RecordSorter, workspace: Workspace
) -> DataFrame:
    """Rank the selected suffixes by prefix, returning byte-comparable ranks in `answers`."""
    return _sort_suffixes(
        strings, length, _encode_ranks, sorter, workspace, of_bytes=False
    )


def _sort_suffixes(
    strings: DataFrame,
    length: int,
    result_fn: Callable[[SortedRange], np.ndarray],
    sorter: RecordSorter,
    workspace: Workspace,
    of_bytes: bool,
) -> DataFrame:
    def build_prefix_request(block: Block) -> Block:
        return sorter.request(
            _extract_substrings(
                block["symbols"], np.flatnonzero(block["wanted"]), length
            )
        )

    def build_triple_request(block: Block) -> Block:
        sample = _build_sample_triples(block)
        return {"wanted": sample["wanted"], **sorter.request(sample["symbols"])}

    def build_merge_request(block: Block) -> Block:
        return sorter.request(_build_merge_records(block, length))

    if length <= _MAX_DIRECT_SORT_LENGTH:
        return sorter.run(
            map_blocks(strings, build_prefix_request, REQUEST_SCHEMA),
            result_fn,
            workspace,
        )
    with Workspace(strings.sparkSession) as level_workspace:
        if of_bytes:
            # Skip ranking: a byte triple is no wider than a rank and already sorts correctly.
            reduced = level_workspace.store(
                map_blocks(
                    strings, _build_sample_triples, "wanted binary, symbols binary"
                )
            )
        else:
            requests = map_blocks(
                strings, build_triple_request, f"wanted binary, {REQUEST_SCHEMA}"
            )
            reduced = sorter.run(
                requests, _encode_ranks, level_workspace
            ).withColumnRenamed("answers", "symbols")
        ranks = rank_prefixes(reduced, _reduced_length(length), sorter, workspace)
    requests = map_blocks(
        strings.join(ranks, "block"), build_merge_request, REQUEST_SCHEMA
    )
    merged = sorter.run(requests, result_fn, workspace, _suffix_order)
    workspace.release(ranks)
    return merged


def _reduced_length(length: int) -> int:
    """Return the number of whole triples in a prefix after the maximum sample offset of 2."""
    return (length - 2) // 3


def _extract_substrings(
    symbols: np.ndarray, starts: np.ndarray, length: int
) -> np.ndarray:
    """Return the bytes of `length` symbols from each start position, one substring per row."""
    substrings = symbols.take(starts[:, None] + np.arange(length), axis=0, mode="clip")
    return substrings.reshape(len(starts), length * symbols.shape[1])


def _get_sample_positions(suffix_mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sample positions in reduced-string order and a mask of those that need a rank."""
    positions = np.concatenate(
        [np.arange(residue, len(suffix_mask), 3) for residue in (1, 2)]
    )
    needs_rank = suffix_mask.copy()
    for offset in 1, 2:
        needs_rank[offset:] |= suffix_mask[:-offset]
    return positions, needs_rank[positions]


def _build_sample_triples(block: Block) -> Block:
    positions, needs_rank = _get_sample_positions(block["wanted"])
    return {
        "wanted": needs_rank,
        "symbols": _extract_substrings(block["symbols"], positions, 3),
    }


def _build_merge_records(block: Block, length: int) -> np.ndarray:
    """Encode each selected suffix as its position modulo 3 and two sort keys for its prefix.

    The first key uses the next position that is 1 modulo 3, and the second the next that is 2.
    Each key holds the symbols before that position, its rank, and the remaining symbols.
    """
    symbols = block["symbols"]
    ranks = block["answers"]
    positions, is_ranked = _get_sample_positions(block["wanted"])
    rank_indices = np.zeros(len(symbols), dtype=np.int32)
    rank_indices[positions[is_ranked]] = np.arange(len(ranks))
    n_ranked = 3 * _reduced_length(length)
    suffixes = np.flatnonzero(block["wanted"])
    key_width = (length - n_ranked) * symbols.shape[1] + ranks.shape[1]
    records = np.empty((len(suffixes), 1 + 2 * key_width), dtype=np.uint8)
    records[:, 0] = suffixes % 3
    for residue in range(3):
        rows = np.flatnonzero(records[:, 0] == residue)
        starts, fields = suffixes[rows], []
        for offset in (1 - residue) % 3, (2 - residue) % 3:
            fields += [
                _extract_substrings(symbols, starts, offset),
                ranks.take(rank_indices[starts + offset], axis=0),
                _extract_substrings(
                    symbols, starts + offset + n_ranked, length - offset - n_ranked
                ),
            ]
        records[rows, 1:] = np.hstack(fields)
    return records


def _suffix_order(among: np.ndarray, records: np.ndarray) -> np.ndarray:
    """Rank `records` against `among` with a three-way merge of sorted runs, one per residue.

    A residue's first key has the same offset as the next residue's second key, so the two are
    directly comparable.
    """
    middle = 1 + records.shape[1] // 2
    first_key = np.s_[:, 1:middle]
    second_key = np.s_[:, middle:]
    reference_runs = _split_by_residue(among)
    runs = reference_runs if among is records else _split_by_residue(records)
    return np.concatenate(
        [
            byte_order(reference_runs[residue], run)
            + byte_order(reference_runs[(residue + 1) % 3][second_key], run[first_key])
            + byte_order(reference_runs[residue - 1][first_key], run[second_key])
            for residue, run in enumerate(runs)
        ]
    )


def _split_by_residue(records: np.ndarray) -> list[np.ndarray]:
    return np.split(records, np.searchsorted(records[:, 0], [1, 2]))


def _encode_ranks(part: SortedRange) -> np.ndarray:
    """Encode each rank as big-endian bytes: the range number, then the rank within that range."""
    if len(part.records) > 256**_RANK_BYTES:
        raise OverflowError(
            f"A range of {len(part.records)} distinct records is too large to name"
        )
    width = _RANK_BYTES + ((part.n_ranges - 1).bit_length() + 7) // 8
    global_ranks = (part.number << 8 * _RANK_BYTES | part.ranks).astype(">u8")
    return (
        global_ranks.view(np.uint8).reshape(-1, 8)[:, -width:].take(part.places, axis=0)
    )


def _equals_neighbour(part: SortedRange) -> np.ndarray:
    """Flag suffixes that share their prefix with an adjacent entry in the suffix array."""
    ranks = part.ranks[part.places]
    suffix_array = np.argsort(ranks, kind="stable")
    same_as_next = np.flatnonzero(np.diff(ranks[suffix_array]) == 0)
    is_repeated = part.is_multiple.astype(np.uint8)[:, None]
    is_repeated[suffix_array[same_as_next]] = is_repeated[
        suffix_array[same_as_next + 1]
    ] = 1
    return is_repeated
