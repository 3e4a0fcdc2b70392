"""Distributed suffix sorting by prefix doubling, with discarding (Dementiev et al., 2008).

Each position starts with the rank of its first 14 bytes. Each round pairs a position's rank with the rank at a
later offset and sorts the pairs: they are range-partitioned on sampled splitters, then sorted within each range.
The sorted order gives the ranks of prefixes twice as long. A window is discarded once any part of it is known to be
unique to one document, a suffix is dropped from the sort once no window needs its rank, and iteration stops when
the prefix length reaches the threshold.

Ranks are stored as arrays, in blocks of whole strings; the initial ranks are stored as the raw text. Pairs are
deduplicated per block before the shuffle, so even the most frequent prefix has at most one sort entry per block.
"""

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, monotonically_increasing_id

from ledgerfold.llm.arrays import (
    TextBlock,
    factorize,
    sliding_uint64,
    is_first_occurrence,
    sizes_to_offsets,
    is_group_start,
    iter_text_blocks,
)
from ledgerfold.llm.grouping import (
    Entries,
    batch_entries,
    pack_by_bucket,
    collect_sum,
    unpack_column,
)
from ledgerfold.session import shuffle_partitions
from ledgerfold.storage.scratch import materialize, release

WORD_BYTES = 7
INITIAL_WIDTH = 2 * WORD_BYTES
DISCARDED = -1
POSITIONS_PER_BLOCK = 1 << 17
BLOCKS_PER_TASK = 16
WORDS_PER_RANGE = 5 << 20
SAMPLES_PER_RANGE = 32
MAX_SAMPLE_WORDS = 1 << 23
BLOCK_SCHEMA = "strings BINARY, ranks BINARY, n_live BIGINT"
SPAN_SCHEMA = "id BIGINT, start BIGINT, stop BIGINT"
STRING_TYPE = np.dtype([(name, np.int64) for name in ("id", "start", "doc_id", "size")])


def find_duplicate_spans(strings: DataFrame, length: int) -> DataFrame:
    """Find the spans covered by ``length``-byte windows that also occur in a string with a smaller ``doc_id``.

    ``strings`` has ``id``, ``doc_id``, ``text`` as bytes, and the position ``start`` of its first byte. The result
    has ``id``, ``start`` and ``stop``. Keeping similar strings adjacent reduces the number of pairs to sort.
    """
    initial_blocks = strings.mapInArrow(_build_initial_blocks, BLOCK_SCHEMA).withColumn(
        "block", monotonically_increasing_id()
    )
    state = materialize(initial_blocks)
    # Ranks compress well, so if Spark sized partitions by shuffle bytes, each task would get too many blocks.
    n_partitions = max(
        shuffle_partitions(strings.sparkSession), state.count() // BLOCKS_PER_TASK
    )
    for step in _plan_rounds(
        INITIAL_WIDTH if length > INITIAL_WIDTH else WORD_BYTES, length
    ):
        results = materialize(_sort_and_rerank(state, step))
        block_fn, schema = (
            (_extract_spans, SPAN_SCHEMA)
            if step.is_last
            else (_update_ranks, f"{BLOCK_SCHEMA}, block BIGINT")
        )
        blocks = state.repartition(n_partitions, "block").groupBy("block")
        by_block = blocks.cogroup(
            results.repartition(n_partitions, "bucket").groupBy("bucket")
        )
        previous = state
        state = materialize(by_block.applyInArrow(partial(block_fn, step), schema))
        release(previous, results)
    return state


class _DoublingRound(NamedTuple):
    """A round that pairs ``width``-byte ranks with those ``offset`` bytes later, at the window offsets ``places``."""

    width: int
    offset: int
    places: set[int]

    @property
    def is_last(self) -> bool:
        return len(self.places) == 1

    @property
    def length(self) -> int:
        return max(self.places) + self.offset + self.width

    @property
    def words(self) -> dict[str, int]:
        """A pair's sort key fields, in order, mapped to their byte offsets. An initial rank takes two fields."""
        if self.width != INITIAL_WIDTH:
            return {"head": 0, "tail": self.offset}
        return {
            "head": 0,
            "head_rest": WORD_BYTES,
            "tail": self.offset,
            "tail_rest": self.offset + WORD_BYTES,
        }

    @property
    def entry_fields(self) -> list[str]:
        """The fields to shuffle. Only the last round needs ``doc_id``, to find each full window's first document."""
        return [*self.words, "block", "ticket", *(["doc_id"] if self.is_last else [])]


def _plan_rounds(width: int, length: int) -> list[_DoublingRound]:
    """Plan the rounds that extend ranks from ``width`` bytes to the full window length."""
    if width >= length:
        return []
    offset = min(width, length - width)
    later_rounds, window_offsets = _plan_rounds(width + offset, length), {0}
    for step in later_rounds:
        window_offsets |= {
            window_offset + step.offset for window_offset in window_offsets
        }
    return [_DoublingRound(width, offset, window_offsets), *later_rounds]


class _Block:
    """A deserialized block, with the ``positions`` whose rank pairs the remaining candidate windows need this round."""

    def __init__(self, row: dict, step: _DoublingRound) -> None:
        self.number, self.words = row["block"], step.words
        self.strings = np.frombuffer(row["strings"], STRING_TYPE)
        if step.width <= INITIAL_WIDTH:
            text = np.frombuffer(row["ranks"], np.uint8)
            self.ranks = (sliding_uint64(text) >> np.uint64(64 - 8 * WORD_BYTES)).view(
                np.int64
            )
        else:
            self.ranks = np.frombuffer(row["ranks"], np.int64)
        sizes = self.strings["size"]
        is_live = self.ranks != DISCARDED
        windows = np.flatnonzero(
            np.repeat(np.cumsum(sizes), sizes) - np.arange(len(is_live)) >= step.length
        )
        for window_offset in step.places:
            windows = windows[
                is_live[windows + window_offset]
                & is_live[windows + window_offset + step.offset]
            ]
        is_needed = np.zeros(len(is_live), bool)
        for window_offset in step.places:
            is_needed[windows + window_offset] = True
        self.positions = np.flatnonzero(is_needed)

    def slots(self) -> np.ndarray:
        """Return each position's slot: the index of its pair among the block's distinct pairs."""
        codes = factorize(self.ranks)
        slots, *other_words = (
            codes[self.positions + offset] for offset in self.words.values()
        )
        for word in other_words:
            slots = factorize(slots * len(codes) + word)
        return slots

    def docs(self) -> np.ndarray:
        return np.repeat(self.strings["doc_id"], self.strings["size"])[self.positions]

    def pairs_at(self, positions: np.ndarray) -> dict[str, np.ndarray]:
        return {
            name: self.ranks[positions + offset] for name, offset in self.words.items()
        }

    def entries(self) -> Entries:
        """Return the distinct pairs, each with its minimum ``doc_id``.

        ``ticket`` is twice the slot, plus 1 if the pair occurs in more than one document in this block.
        """
        slots, doc_ids = self.slots(), self.docs()
        first_idx = np.flatnonzero(is_first_occurrence(slots))
        min_doc_ids = doc_ids[first_idx]
        tickets = 2 * np.arange(len(first_idx))
        np.minimum.at(min_doc_ids, slots, doc_ids)
        tickets[slots[doc_ids > min_doc_ids[slots]]] |= 1
        metadata = {
            "doc_id": min_doc_ids,
            "block": np.full(len(first_idx), self.number),
            "ticket": tickets,
        }
        return self.pairs_at(self.positions[first_idx]) | metadata

    def answered(self, answers: pa.Table, default: int) -> np.ndarray:
        """Return the ``answer`` values indexed by slot, with ``default`` for missing slots."""
        by_slot = np.full(len(self.positions), default)
        by_slot[unpack_column(answers["slot"])] = unpack_column(answers["answer"])
        return by_slot


def _build_initial_blocks(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block in iter_text_blocks(batch["text"], POSITIONS_PER_BLOCK):
            columns = [
                batch[name].to_numpy()[block.rows] for name in STRING_TYPE.names[:-1]
            ]
            strings = np.rec.fromarrays(
                [*columns, block.lengths], dtype=STRING_TYPE
            ).tobytes()
            yield pa.record_batch(
                {
                    "strings": [strings],
                    "ranks": [block.data.tobytes()],
                    "n_live": [len(block.data)],
                }
            )


def _sort_and_rerank(blocks: DataFrame, step: _DoublingRound) -> DataFrame:
    """Sort the pairs of all blocks and return the output of ``_rerank_range``, with the block id as ``bucket``."""
    n_live = collect_sum(blocks, col("n_live"))
    n_ranges = max(
        shuffle_partitions(blocks.sparkSession),
        n_live * len(step.entry_fields) // WORDS_PER_RANGE,
    )
    sample_fraction = min(
        SAMPLES_PER_RANGE * n_ranges, MAX_SAMPLE_WORDS // len(step.words)
    ) / max(n_live, 1)

    def iter_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[_Block]:
        return (
            _Block(batch.slice(row, 1).to_pylist()[0], step)
            for batch in batches
            for row in range(len(batch))
        )

    def sample_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in iter_blocks(batches):
            is_sampled = (
                np.random.default_rng(block.number).random(len(block.positions))
                < sample_fraction
            )
            yield pa.record_batch(block.pairs_at(block.positions[is_sampled]))

    sample = blocks.mapInArrow(
        sample_pairs, ", ".join(f"{name} BIGINT" for name in step.words)
    ).toArrow()
    splitters = np.unique(
        np.rec.fromarrays([column.to_numpy() for column in sample.columns])
    )
    splitters = splitters[:: max(1, len(splitters) // n_ranges)].copy()

    def partition_by_range(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for entries in batch_entries(block.entries() for block in iter_blocks(batches)):
            payload = {name: entries[name] for name in step.entry_fields}
            yield pack_by_bucket(
                _assign_ranges([entries[name] for name in step.words], splitters),
                payload,
            )

    def sort_range(key: tuple, packed: pa.Table) -> pa.Table:
        return _rerank_range(step, key[0].as_py(), packed)

    bucketed = blocks.mapInArrow(
        partition_by_range,
        "bucket BIGINT, " + ", ".join(f"{name} BINARY" for name in step.entry_fields),
    )
    return bucketed.groupBy("bucket").applyInArrow(
        sort_range, "bucket BIGINT, slot BINARY, answer BINARY"
    )


def _assign_ranges(words: list[np.ndarray], splitters: np.ndarray) -> np.ndarray:
    range_ids = np.searchsorted(splitters["f0"], words[0])
    # Comparing full pairs is slow, so do it only where the first word ties with a splitter's.
    tied = np.flatnonzero(np.append(splitters["f0"], DISCARDED)[range_ids] == words[0])
    range_ids[tied] = np.searchsorted(
        splitters, np.rec.fromarrays([word[tied] for word in words])
    )
    return range_ids.astype(np.min_scalar_type(len(splitters)))


def _rerank_range(step: _DoublingRound, number: int, packed: pa.Table) -> pa.Table:
    """Sort one range and return, per block, the new rank of each pair that occurs in multiple blocks or documents.

    The last round returns each window's minimum ``doc_id`` instead, and only for blocks that reported a larger one.
    """
    order = np.lexsort([unpack_column(packed[name]) for name in reversed(step.words)])
    *words, block_ids, tickets = (
        unpack_column(packed[name])[order] for name in (*step.words, "block", "ticket")
    )
    is_start = is_group_start(*words)
    group_starts = np.flatnonzero(is_start)
    group_ids = np.cumsum(is_start) - 1
    if step.is_last:
        doc_ids = unpack_column(packed["doc_id"])[order]
        results = np.minimum.reduceat(doc_ids, group_starts)[group_ids]
        mask = results < doc_ids
    else:
        results = (number << 36) + group_ids
        mask = np.logical_or.reduceat(~is_start | (tickets & 1 == 1), group_starts)[
            group_ids
        ]
    return pa.table(
        pack_by_bucket(
            block_ids[mask], {"slot": tickets[mask] >> 1, "answer": results[mask]}
        )
    )


def _update_ranks(
    step: _DoublingRound, stored: pa.Table, answers: pa.Table
) -> pa.Table:
    [row] = stored.to_pylist()
    block = _Block(row, step)
    ranks = np.full(len(block.ranks), DISCARDED)
    ranks[block.positions] = block.answered(answers, DISCARDED)[block.slots()]
    return pa.Table.from_pylist(
        [
            row
            | {"ranks": ranks.tobytes(), "n_live": np.count_nonzero(ranks != DISCARDED)}
        ]
    )


def _extract_spans(
    step: _DoublingRound, stored: pa.Table, answers: pa.Table
) -> pa.Table:
    block = _Block(stored.to_pylist()[0], step)
    slots, doc_ids = block.slots(), block.docs()
    min_doc_ids = block.answered(answers, np.iinfo(np.int64).max)
    np.minimum.at(min_doc_ids, slots, doc_ids)
    is_duplicate = np.zeros(len(block.ranks), bool)
    is_duplicate[block.positions] = min_doc_ids[slots] < doc_ids
    layout = TextBlock(
        slice(None), is_duplicate, sizes_to_offsets(block.strings["size"])
    )
    starts, ends = layout.runs(is_duplicate)
    string_idx = layout.owners(starts)
    shift = (block.strings["start"] - layout.offsets[:-1])[string_idx]
    stops = ends - 1 + step.width + step.offset
    return pa.table(
        {
            "id": block.strings["id"][string_idx],
            "start": starts + shift,
            "stop": stops + shift,
        }
    )
