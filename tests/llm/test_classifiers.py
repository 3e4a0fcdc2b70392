"""Tests for the byte-level language and quality classifiers: gradients, held-out accuracy and input windowing."""

from random import Random
from statistics import mean
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest

from ledgerfold.llm import queries
from ledgerfold.llm.arrays import iter_text_blocks
from ledgerfold.llm.convnet import PADDING, ByteFilters, split_into_windows
from ledgerfold.llm.corpus import read_corpus_table
from ledgerfold.llm.language_id import identify_language, train_language_net
from ledgerfold.llm.quality_classifier import classify_quality, train_quality_net
from tests.helpers import row_multiset, create_df, collect_rows
from tests.llm.corpora import (
    SYLLABLES,
    assert_extra_columns_preserved,
    create_documents_df,
    edge_case_rows,
    prose,
)

RATINGS_SCHEMA = "doc_id BIGINT, quality BIGINT"


def junk(random, words):
    return " ".join(
        word + random.choice(["###", "$$$", " |"])
        for word in prose(random, words).split()
    )


def test_filters_match_naive_convolution_and_numerical_gradient():
    rng = np.random.default_rng(1)
    initial_filters = ByteFilters.random(rng, (1, 3), per_width=2, dims=4)
    filters = ByteFilters(
        initial_filters.embedding.astype(float),
        [bank.astype(float) for bank in initial_filters.kernels],
    )
    windows = rng.integers(0, 256, (5, 12), np.uint8)
    upstream_grad = rng.normal(size=(5, 4))

    def max_activation(embedded, kernel):
        return max(
            (embedded[i : i + len(kernel)] * kernel).sum()
            for i in range(13 - len(kernel))
        )

    kernels = [kernel for bank in filters.kernels for kernel in bank]
    expected = [
        [max_activation(filters.embedding[window], kernel) for kernel in kernels]
        for window in windows
    ]
    features, backward = filters.pooled_with_gradient(windows)
    assert np.allclose(features, expected) and np.allclose(
        filters.pooled(windows), expected
    )

    for parameter, gradient in zip(
        filters.parameters, backward(upstream_grad), strict=True
    ):
        delta = 1e-7 * rng.normal(size=parameter.shape)
        parameter += delta
        assert (
            (filters.pooled(windows) - features) * upstream_grad
        ).sum() == pytest.approx((gradient * delta).sum(), 1e-4)
        parameter -= delta


def test_windows_cover_every_byte_without_crossing_document_boundaries():
    [block] = iter_text_blocks(pa.array([b"", b"ab", b"0123456789a"]))
    windows, counts = split_into_windows(block, length=4, stride=3)
    assert counts.tolist() == [1, 1, 4]
    unpadded = [bytes(window).rstrip(bytes([PADDING])) for window in windows]
    assert unpadded == [b"", b"ab", b"0123", b"3456", b"6789", b"789a"]


def test_language_id_held_out_accuracy(spark, medium_dir):
    docs = read_corpus_table(spark, medium_dir, "documents")
    rows = (
        queries.language_id(spark, medium_dir)
        .join(docs.drop("text"), "doc_id")
        .collect()
    )
    assert len(rows) == docs.count()
    assert all(
        row.held_out == (crc32(str(row.doc_id).encode()) % 5 == 0) for row in rows
    )
    assert mean(row.lang_pred == row.lang for row in rows if row.held_out) > 0.95


def test_language_id_handles_edge_cases_and_mixed_language_text(spark):
    random = Random(2)
    train_rows = [
        (doc_id, prose(random, 60, lang), lang)
        for doc_id, lang in enumerate([*SYLLABLES] * 30)
    ]
    mixed_row = (100, f"{prose(random, 2000, 'es')} {prose(random, 6000, 'de')}", None)
    docs = create_documents_df(spark, [*train_rows, mixed_row, *edge_case_rows()])
    result = identify_language(docs, train_language_net(docs, steps=150))
    rows = result.collect()
    predictions = {row.doc_id: (row.lang_pred, row.score) for row in rows}

    assert_extra_columns_preserved(result, ["score"])
    assert len(rows) == docs.count() and all(0 <= row.score <= 1 for row in rows)
    assert all(predictions[doc_id][0] == lang for doc_id, _, lang in train_rows)
    assert predictions[100] == ("de", pytest.approx(0.8, abs=0.06))
    assert [predictions[doc_id] for doc_id in (-1, -2, -3, -4)] == [("und", 0.0)] * 4
    assert predictions[-5][0] == predictions[2**63 - 1][0] == "en"


def test_held_out_labels_do_not_leak_into_training(spark, tmp_path):
    rows = [
        (doc_id, "some text", "en" if crc32(str(doc_id).encode()) % 5 else "leaked")
        for doc_id in range(40)
    ]
    create_documents_df(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    assert collect_rows(
        queries.language_id(spark, str(tmp_path)).select("lang_pred").distinct()
    ) == [("en",)]


def test_quality_classifier_held_out_recall(spark, medium_dir):
    labels = read_corpus_table(spark, medium_dir, "labels")
    rows = (
        queries.quality_classifier(spark, medium_dir).join(labels, "doc_id").collect()
    )
    assert all(
        row.held_out == (crc32(str(row.doc_id).encode()) % 3 == 1) for row in rows
    )
    for quality in (0, 1):
        assert (
            mean(
                row.predicted == quality
                for row in rows
                if row.held_out and row.quality == quality
            )
            > 0.8
        )


def test_quality_classifier_handles_edge_cases_and_mixed_quality_text(spark):
    random = Random(3)
    train_rows = [
        (doc_id, (junk, prose)[doc_id % 2](random, 70), None) for doc_id in range(80)
    ]
    clean_prefix = prose(random, 3000)
    rows = [
        *train_rows,
        (100, clean_prefix, None),
        (101, f"{clean_prefix} {junk(random, 9000)}", None),
        *edge_case_rows(),
    ]
    ratings = [
        *((doc_id, doc_id % 2) for doc_id in range(80)),
        (1, 1),
        (None, 0),
        (2, None),
        (3, 7),
        (999, 0),
    ]
    docs = create_documents_df(spark, rows)
    result = classify_quality(
        docs,
        train_quality_net(docs, create_df(spark, ratings, RATINGS_SCHEMA), steps=120),
    )
    scored_rows = result.collect()
    predictions = {row.doc_id: row.predicted for row in scored_rows}

    assert_extra_columns_preserved(result, ["score"])
    assert len(scored_rows) == len(rows)
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.5)
        for row in scored_rows
    )
    assert [predictions[doc_id] for doc_id in (*range(80), 100, 101)] == [0, 1] * 40 + [
        1,
        0,
    ]


def test_classifiers_handle_empty_training_data(spark):
    empty_df = create_documents_df(spark, [])
    single_doc_df = create_documents_df(spark, [(1, "some text", "en")])
    language_net = train_language_net(empty_df)
    quality_net = train_quality_net(empty_df, create_df(spark, [], RATINGS_SCHEMA))
    assert (
        identify_language(empty_df, language_net).isEmpty()
        and classify_quality(empty_df, quality_net).isEmpty()
    )
    assert identify_language(single_doc_df, language_net).first().lang_pred == "und"
    assert row_multiset(
        classify_quality(single_doc_df, quality_net).select("score")
    ) == row_multiset([(0.5,)])
