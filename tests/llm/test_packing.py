"""Tests for sequence packing: token preservation, packing efficiency and cost-based length selection."""

from collections import defaultdict
from random import Random

import pytest
import tiktoken

from ledgerfold.llm import queries
from ledgerfold.llm.corpus import read_corpus_table
from ledgerfold.llm.packing import (
    SEQUENCE_COSTS,
    assemble_sequences,
    pack_best_fit,
    pack_documents,
)
from ledgerfold.llm.tokens import SPLIT_PATTERN, read_vocabulary
from tests.helpers import row_multiset
from tests.llm.corpora import create_documents_df, edge_case_rows, prose

COSTS = {4: 6, 8: 10, 16: 18}


@pytest.fixture(scope="module")
def encoding():
    ranks = read_vocabulary()
    return tiktoken.Encoding(
        "test",
        pat_str=SPLIT_PATTERN,
        mergeable_ranks=ranks,
        special_tokens={"<end>": len(ranks)},
    )


def test_best_fit_minimizes_remaining_capacity():
    assert pack_best_fit([12, 10, 5, 4, 1], COSTS) == (
        [0, 1, 1, 0, 1],
        [0, 0, 10, 12, 15],
        [16, 16],
    )


def test_bin_capacity_is_chosen_by_cost():
    assert pack_best_fit([4] * 4, COSTS)[2] == [16]
    assert pack_best_fit([4] * 4, {4: 4, 8: 7, 16: 40})[2] == [8, 8]


def test_underfilled_bins_are_downsized():
    assert pack_best_fit([9, 9, 9], {10: 12, 16: 17})[2] == [10, 10, 10]


def test_sample_documents_match_tokenizer_counts_and_pack_efficiently(
    spark, medium_dir, encoding
):
    token_counts = defaultdict(int)
    sequences = defaultdict(list)
    for chunk in (
        queries.best_fit_packing(spark, medium_dir).orderBy("sequence_offset").collect()
    ):
        preceding_sizes = sequences[chunk.sequence_id, chunk.sequence_length]
        assert (
            chunk.sequence_offset == sum(preceding_sizes)
            and chunk.token_start % max(SEQUENCE_COSTS) == 0
        )
        preceding_sizes.append(chunk.n_tokens)
        token_counts[chunk.doc_id] += chunk.n_tokens

    docs = read_corpus_table(spark, medium_dir, "documents").collect()
    assert token_counts == {
        doc.doc_id: len(encoding.encode_ordinary(doc.text)) + 1 for doc in docs
    }
    for (_, length), sizes in sequences.items():
        assert length == min(
            capacity for capacity in SEQUENCE_COSTS if capacity >= sum(sizes)
        )
    assert sum(token_counts.values()) > 0.99 * sum(length for _, length in sequences)


def test_sequences_decode_to_original_texts(spark, encoding):
    random = Random(3)
    rows = [
        (doc_id, prose(random, random.randrange(900), "de"), None)
        for doc_id in range(40)
    ] + edge_case_rows()
    docs = create_documents_df(spark, rows)
    placements = pack_documents(docs, {256: 300, 1024: 1100}, pieces_per_shard=100)
    sequences = {
        row.sequence_id: row for row in assemble_sequences(docs, placements).collect()
    }
    assert all(len(row.token_ids) <= row.sequence_length for row in sequences.values())

    chunks_by_doc, doc_keys = defaultdict(dict), []
    for chunk in placements.orderBy("token_start").collect():
        token_ids = sequences[chunk.sequence_id].token_ids[chunk.sequence_offset :][
            : chunk.n_tokens
        ]
        chunks_by_doc[chunk.doc_id, chunk.version][chunk.token_start] = (
            encoding.decode_bytes(token_ids)
        )
        doc_keys += [(chunk.doc_id, chunk.version)] * (chunk.token_start == 0)
    decoded = [
        (doc_key[0], b"".join(chunks_by_doc[doc_key].values()).decode())
        for doc_key in doc_keys
    ]
    assert row_multiset(decoded) == row_multiset(
        [(doc_id, f"{text or ''}<end>") for doc_id, text, _ in rows]
    )
    assert row_multiset(
        pack_documents(
            docs.repartition(5), {256: 300, 1024: 1100}, pieces_per_shard=100
        )
    ) == row_multiset(placements)


def test_empty_corpus(spark):
    assert pack_documents(create_documents_df(spark, [])).isEmpty()
