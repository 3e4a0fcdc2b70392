"""Tests for suffix-based and chunk-based substring deduplication against brute-force reference implementations."""

import re
from collections import defaultdict
from hashlib import sha256
from itertools import pairwise
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from ledgerfold.llm import prefix_doubling, queries, suffix_dedup
from ledgerfold.llm.arrays import iter_text_blocks
from ledgerfold.llm.chunk_dedup import (
    GEAR_TABLE,
    find_chunk_boundaries,
    dedup_chunks,
    gear_hashes,
)
from ledgerfold.llm.corpus import read_corpus_table
from ledgerfold.llm.grouping import unpack_column
from ledgerfold.llm.suffix_dedup import dedup_suffixes
from ledgerfold.storage.scratch import materialize
from tests.helpers import row_multiset, create_df, physical_plan
from tests.llm.corpora import (
    assert_extra_columns_preserved,
    create_documents_df,
    apply_random_edits,
    merge_overlapping_spans,
    edge_case_rows,
    prose,
    delete_spans,
)


def repetitive_rows():
    rng = Random(4)
    sources = [prose(rng, 150, lang) for lang in ("en", "de", "es")]
    texts = [
        apply_random_edits(rng, rng.choice(sources), rng.randrange(25))
        for _ in range(40)
    ]
    texts += [f"{prose(rng, 9)}<{sources[0][:size]}>" for size in range(44, 56)]
    texts += ["".join(rng.choices("ab", [9, 1], k=400)) for _ in range(10)]
    texts += [prose(rng, 40) * 3, sources[1][:30], sources[1][30:60]]
    return [
        (doc_id, text, None)
        for doc_id, text in zip(rng.sample(range(999), len(texts)), texts)
    ] + edge_case_rows()


def encode_texts(rows):
    return [(doc_id, (text or "").encode()) for doc_id, text, *_ in rows]


def find_repeated_spans(texts, get_spans, sort_key):
    """Return each text's merged spans whose content also occurs earlier, as ordered by `sort_key`."""
    occurrences_by_content = defaultdict(list)
    for doc_id, data in texts:
        for start, stop in get_spans(data) if doc_id is not None else ():
            occurrences_by_content[data[start:stop]].append(
                (sort_key(doc_id, start), doc_id, data, start, stop)
            )
    spans = defaultdict(list)
    for occurrences in occurrences_by_content.values():
        first_position = min(occurrence[0] for occurrence in occurrences)
        for position, doc_id, data, *span in occurrences:
            if position > first_position:
                spans[doc_id, data].append(tuple(span))
    return [merge_overlapping_spans(spans[text]) for text in texts]


def find_repeated_windows(texts, length):
    return find_repeated_spans(
        texts,
        lambda data: enumerate(range(length, len(data) + 1)),
        lambda doc_id, _: doc_id,
    )


def chunks(data):
    return list(
        pairwise(
            find_chunk_boundaries(
                next(iter_text_blocks(pa.array([data]))), 20, 256
            ).tolist()
        )
    )


def assert_spans_removed(result_df, texts, spans):
    actual = result_df.select(
        "doc_id", "n_bytes", "n_removed", "removed_spans", "kept_bytes"
    ).collect()
    expected = [
        (
            doc_id,
            len(data),
            sum(stop - start for start, stop in doc_spans),
            tuple(doc_spans),
            delete_spans(data, doc_spans),
        )
        for (doc_id, data), doc_spans in zip(texts, spans)
    ]
    assert row_multiset(
        [(*row[:3], tuple(map(tuple, row[3])), bytes(row[4])) for row in actual]
    ) == row_multiset(expected)
    assert_extra_columns_preserved(result_df, ["n_bytes"])


@pytest.mark.parametrize("length", [16, 50])
def test_suffix_dedup_removes_only_windows_seen_in_earlier_documents(spark, length):
    rows = repetitive_rows()
    assert_spans_removed(
        dedup_suffixes(create_documents_df(spark, rows), length),
        encode_texts(rows),
        find_repeated_windows(encode_texts(rows), length),
    )


def test_suffix_dedup_query_matches_reference(split_spark, medium_dir):
    texts = encode_texts(
        read_corpus_table(split_spark, medium_dir, "documents").collect()
    )
    expected = []
    for (doc_id, data), spans in zip(texts, find_repeated_windows(texts, 50)):
        kept_bytes = delete_spans(data, spans)
        expected.append(
            (
                doc_id,
                len(data),
                len(data) - len(kept_bytes),
                len(spans),
                sha256(kept_bytes).hexdigest(),
            )
        )
    assert row_multiset(
        queries.suffix_array_dedup(split_spark, medium_dir)
    ) == row_multiset(expected)


@pytest.fixture(scope="module")
def suffix_plans(split_spark):
    """Capture the physical plan of each DataFrame that suffix dedup materializes."""
    plans = []

    def spy_materialize(df):
        plans.append(physical_plan(df))
        return materialize(df)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(suffix_dedup, "materialize", spy_materialize)
        dedup_suffixes(
            create_df(
                split_spark,
                [(1, "x" * 60), (2, "x" * 70)],
                "doc_id BIGINT, text STRING",
            )
        )
    return plans


def test_shared_minimisers_are_grouped_and_joined_in_one_shuffle(suffix_plans):
    join_plans = [plan for plan in suffix_plans if "narrowed" in plan]
    assert [
        ("collect_list" in plan, plan.count("Exchange")) for plan in join_plans
    ] == [(True, 2)] * 2


def test_digests_are_shuffled_once_per_side_with_doc_id_in_partition_key(suffix_plans):
    partition_keys = re.findall(
        r"Exchange hashpartitioning\((.*digest.*)\)", "".join(suffix_plans)
    )
    assert len(partition_keys) == 2 and all("doc_id" in key for key in partition_keys)


def test_suffix_dedup_checks_every_occurrence_in_all_rows_of_first_document(
    split_spark,
):
    rng = Random(8)
    passage = prose(rng, 120)
    repeated = f"{passage} {prose(rng, 20)} {passage}"
    texts = [
        (1, passage[200:270]),
        (2, repeated),
        (2, repeated),
        (2, f"> {passage}"),
        (2, None),
        (3, repeated),
        (None, repeated),
    ]
    rows = [(*text, None) for text in texts]
    assert_spans_removed(
        dedup_suffixes(create_documents_df(split_spark, rows)),
        encode_texts(rows),
        find_repeated_windows(encode_texts(rows), 50),
    )


def create_strings_df(spark, texts):
    df = create_df(
        spark,
        [(row_id, *text) for row_id, text in enumerate(texts)],
        "id BIGINT, doc_id BIGINT, text STRING",
    )
    return df.selectExpr(
        "id", "doc_id", "0L AS start", "binary(text) AS text"
    ).coalesce(1)


@pytest.fixture(scope="module")
def answers_by_round(spark):
    """Count the `answer` entries per prefix-doubling round for a block of two identical single-window documents."""
    counts = []

    def spy_materialize(df):
        materialized_df = materialize(df)
        if "answer" in materialized_df.columns:
            counts.append(len(unpack_column(materialized_df.toArrow()["answer"])))
        return materialized_df

    window = prose(Random(9), 50)[:50]
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(prefix_doubling, "materialize", spy_materialize)
        duplicates_df = prefix_doubling.find_duplicate_spans(
            create_strings_df(spark, [(1, window), (2, window)]), 50
        )
    assert row_multiset(duplicates_df) == row_multiset([(1, 0, 50)])
    return counts


def test_block_receives_only_results_required_by_its_windows(answers_by_round):
    assert answers_by_round[-2:] == [2, 0]


def test_50_byte_windows_take_two_rounds(answers_by_round):
    assert len(answers_by_round) == 2


@pytest.mark.parametrize("length", [14, 15, 28, 29, 130])
def test_finds_duplicate_windows_within_and_across_blocks(spark, monkeypatch, length):
    monkeypatch.setattr(prefix_doubling, "POSITIONS_PER_BLOCK", 3000)
    texts = [
        (doc_id % 20, (text or "")[:1000])
        for doc_id, text, _ in repetitive_rows()
        if doc_id is not None
    ]
    spans = defaultdict(list)
    for row_id, *span in prefix_doubling.find_duplicate_spans(
        create_strings_df(spark, texts), length
    ).collect():
        spans[row_id].append(tuple(span))
    assert [
        merge_overlapping_spans(spans[row_id]) for row_id in range(len(texts))
    ] == find_repeated_windows(encode_texts(texts), length)


def test_gear_hashes_match_reference_rolling_hash():
    data = Random(1).randbytes(200)
    rolling_hash = 0
    expected = []
    for byte in data:
        rolling_hash = (rolling_hash * 2 + int(GEAR_TABLE[byte])) % 2**16
        expected.append(rolling_hash)
    assert gear_hashes(np.frombuffer(data, np.uint8)).tolist() == expected


def test_insertion_changes_only_nearby_chunks():
    data = prose(Random(2), 2000).encode()
    shifted = data[:500] + b"inserted" + data[500:]
    before, after = (
        {text[start:stop] for start, stop in chunks(text)} for text in (data, shifted)
    )
    assert len(before) > 200 and len(before - after) <= 3


def test_chunk_dedup_removes_only_long_runs_of_duplicate_chunks(split_spark):
    rows = repetitive_rows()
    texts = encode_texts(rows)
    spans = [
        [
            (start, stop)
            for start, stop in doc_spans
            if stop - start >= min(100, len(data))
        ]
        for (_, data), doc_spans in zip(
            texts, find_repeated_spans(texts, chunks, lambda *position: position)
        )
    ]
    result_df = dedup_chunks(create_documents_df(split_spark, rows))
    assert_spans_removed(result_df, texts, spans)
    assert result_df.where("NOT is_valid_utf8(kept_text)").isEmpty()


def test_chunk_dedup_detects_50_word_duplicates_at_any_offset(spark):
    rng = Random(6)
    passages = [prose(rng, 50) for _ in range(100)]
    texts = [
        f"{prose(rng, rng.randrange(90))} {passage} {prose(rng, 30)}"
        for passage in passages * 2
    ]
    result_df = dedup_chunks(
        create_documents_df(
            spark, [(doc_id, text, None) for doc_id, text in enumerate(texts)]
        )
    )
    assert {row.doc_id for row in result_df.where("n_removed > 0").collect()} == set(
        range(100, 200)
    )


@pytest.mark.parametrize("period", [b"x", b"ab ", b"seventeen letters"])
def test_periodic_text_yields_few_distinct_chunks_of_typical_size(period):
    data = period * (9000 // len(period))
    assert (
        len({data[start:stop] for start, stop in chunks(data)}) <= 4
        and 200 < len(chunks(data)) < 250
    )


@pytest.mark.parametrize("dedup", [dedup_chunks, dedup_suffixes])
def test_empty_input(spark, dedup):
    assert dedup(create_documents_df(spark, [])).isEmpty()
