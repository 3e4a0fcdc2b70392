"""Greedy string tiling with running Karp-Rabin matching (Wise, 1993)."""

from collections import defaultdict
from collections.abc import Iterator, Sequence
from typing import NamedTuple

HASH_MODULUS = (1 << 61) - 1
HASH_BASE = 1_000_003
INITIAL_SEARCH_LENGTH = 32

Tokens = Sequence[int | None]


class Tile(NamedTuple):
    """A run of tokens that a test item and a document share."""

    item_start: int
    doc_start: int
    length: int


def greedy_string_tiling(item: Tokens, doc: Tokens, min_match: int) -> list[Tile]:
    """Find tiles by repeatedly marking the longest common run of unmarked tokens, down to ``min_match`` tokens.

    Tiles never overlap and may appear in a different order in the item and the document. Ties are broken by the
    earliest position in the item, then in the document. ``None`` never matches.
    """
    item, doc, tiles = [*item, None], [*doc, None], []
    search_length = max(min_match, INITIAL_SEARCH_LENGTH)
    while (
        matches := list(_find_maximal_matches(item, doc, search_length))
    ) or search_length > min_match:
        max_length = max((match.length for match in matches), default=0)
        for match in matches:
            item_slice, doc_slice = (
                slice(start, start + max_length)
                for start in (match.item_start, match.doc_start)
            )
            if (
                match.length == max_length
                and None not in item[item_slice]
                and None not in doc[doc_slice]
            ):
                item[item_slice] = doc[doc_slice] = [None] * max_length
                tiles.append(match)
        if not matches:
            search_length = max(min_match, search_length // 2)
    return tiles


def _find_maximal_matches(
    item: Tokens, doc: Tokens, search_length: int
) -> Iterator[Tile]:
    starts_by_hash = defaultdict(list)
    for start, hash_value in _rolling_hashes(doc, search_length):
        starts_by_hash[hash_value].append(start)
    for item_start, hash_value in _rolling_hashes(item, search_length):
        for doc_start in starts_by_hash.get(hash_value, ()):
            # Both sequences end with a None sentinel, which also precedes the first token via index -1.
            if (
                item[item_start - 1] is None
                or item[item_start - 1] != doc[doc_start - 1]
            ):
                length = 0
                while (
                    item[item_start + length] is not None
                    and item[item_start + length] == doc[doc_start + length]
                ):
                    length += 1
                if length >= search_length:
                    yield Tile(item_start, doc_start, length)


def _rolling_hashes(tokens: Tokens, window_size: int) -> Iterator[tuple[int, int]]:
    outgoing_weight = pow(HASH_BASE, window_size, HASH_MODULUS)
    hash_value = run_length = 0
    for position, token in enumerate(tokens):
        if token is None:
            hash_value = run_length = 0
            continue
        run_length += 1
        outgoing_token = (
            tokens[position - window_size] if run_length > window_size else 0
        )
        hash_value = (
            hash_value * HASH_BASE + token - outgoing_token * outgoing_weight
        ) % HASH_MODULUS
        if run_length >= window_size:
            yield position - window_size + 1, hash_value
