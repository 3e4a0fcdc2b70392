"""Tests for heuristic quality rules, Kneser-Ney scoring and perplexity bands."""

import re
from collections import Counter, defaultdict
from math import log
from random import Random
from statistics import mean

import pytest

from ledgerfold.llm import queries
from ledgerfold.llm.corpus import read_corpus_table
from ledgerfold.llm.kneser_ney import train_ngram_model
from ledgerfold.llm.quality_rules import STATISTIC_COLUMNS, apply_quality_rules
from tests.llm.corpora import (
    assert_extra_columns_preserved,
    create_documents_df,
    edge_case_rows,
    prose,
)


def reference_statistics(text):
    words = re.findall(r"[^ \t-\r]+", text or "")
    lines = (text or "").split("\n")
    non_blank_lines = [line for line in lines if re.search(r"[^ \t-\r]", line)]
    windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    counts = Counter(windows)
    n_repeated = len(
        {
            i + offset
            for i, window in enumerate(windows)
            if counts[window] > 1
            for offset in range(5)
        }
    )
    n_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    failed = len(words) < 10 or 100 * n_repeated > 20 * len(words)
    return [
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(non_blank_lines) - len(set(non_blank_lines)),
        n_repeated,
        failed,
    ]


def ngrams(text, order):
    padded = b"\xff" * (order - 1) + (text or "").encode() + b"\xfe"
    return [padded[i : i + order] for i in range(len(padded) - order + 1)]


def reference_kneser_ney(counts, discount_counts=None):
    """Return a function giving P(last byte | context). Discounts are estimated from `discount_counts` if given."""
    if b"" in counts:
        return lambda ngram: 1 / 256
    discount_counts = discount_counts or counts
    lower_order = reference_kneser_ney(
        *(
            Counter(ngram[1:] for ngram in counter)
            for counter in (counts, discount_counts)
        )
    )
    count_freqs, discounts, counts_by_context = (
        Counter(discount_counts.values()),
        [0, 0.5, 1, 1.5],
        defaultdict(list),
    )
    if all(count_freqs[count] for count in (1, 2, 3, 4)):
        base = count_freqs[1] / (count_freqs[1] + 2 * count_freqs[2])
        estimates = [
            count - (count + 1) * base * count_freqs[count + 1] / count_freqs[count]
            for count in (1, 2, 3)
        ]
        discounts = [0, *estimates] if min(estimates) > 0 else discounts
    for ngram, count in counts.items():
        counts_by_context[ngram[:-1]].append(count)

    def probability(ngram):
        if not (context_counts := counts_by_context.get(ngram[:-1])):
            return lower_order(ngram[1:])
        backoff_mass = sum(discounts[min(count, 3)] for count in context_counts)
        return (
            counts[ngram]
            - discounts[min(counts[ngram], 3)]
            + backoff_mass * lower_order(ngram[1:])
        ) / sum(context_counts)

    return probability


@pytest.mark.parametrize(("order", "max_cached"), [(3, 0), (5, 1000)])
def test_scores_match_reference_for_seen_and_unseen_texts(spark, order, max_cached):
    rng = Random(1)
    train_rows = [
        (doc_id, prose(rng, 40, lang or "es"), lang)
        for doc_id, lang in enumerate(["en", "de", None] * 15)
    ]
    train_rows += [(50, None, "en"), (51, "a", "en"), (52, "abc", "rare")]
    eval_rows = [
        *train_rows,
        (60, prose(rng, 30, "de"), "en"),
        (61, "\0\U00020bb7 zq", "de"),
        (62, "", "rare"),
    ]
    model = train_ngram_model(create_documents_df(spark, train_rows), order)
    docs_df = create_documents_df(
        spark, [*eval_rows, (70, "text", "unheard of")]
    ).select("doc_id", "text", "lang")
    actual = {
        row.doc_id: row.log_p
        for row in model.score(docs_df, max_cached=max_cached).collect()
    }

    expected = {70: None}
    for lang in ("en", "de", None, "rare"):
        train_ngrams = [
            ngram
            for _, text, doc_lang in train_rows
            if doc_lang == lang
            for ngram in ngrams(text, order)
        ]
        probability = reference_kneser_ney(Counter(train_ngrams))
        assert sum(
            probability(b"ther"[: order - 1] + bytes([byte])) for byte in range(256)
        ) == pytest.approx(1)
        for doc_id, text, doc_lang in eval_rows:
            if doc_lang == lang:
                expected[doc_id] = pytest.approx(
                    sum(log(probability(ngram)) for ngram in ngrams(text, order)), 1e-5
                )
    assert actual == expected


def test_leave_one_out_matches_reference_with_occurrence_removed(spark):
    rng = Random(3)
    rows = [
        (0, "the end, zq9", "en"),
        *((doc_id, prose(rng, 40), "en") for doc_id in range(1, 12)),
    ]
    docs_df = create_documents_df(spark, rows).select("doc_id", "text", "lang")
    actual = (
        train_ngram_model(docs_df, 4)
        .score(docs_df, leave_one_out=True, max_cached=200)
        .where("doc_id = 0")
        .first()
    )
    counts = Counter(ngram for _, text, _ in rows for ngram in ngrams(text, 4))
    expected = [
        reference_kneser_ney(counts - Counter([ngram]), counts)(ngram)
        for ngram in ngrams(rows[0][1], 4)
    ]
    assert actual.log_p == pytest.approx(sum(map(log, expected)), 1e-5)


def test_rejects_documents_outside_per_language_perplexity_bands(spark):
    rng = Random(2)
    typical_rows = [
        (doc_id, prose(rng, rng.randrange(15, 400)), "en") for doc_id in range(150)
    ]

    def generate_terse_text():
        return " ".join(
            rng.choices(["th", "er", "on", "an", "re", "he", "in", "ed"], k=200)
        )

    typical_rows += [
        (doc_id, generate_terse_text(), "terse") for doc_id in range(150, 200)
    ]
    noise = " ".join(rng.randbytes(4).hex() for _ in range(200))
    repetitive = "a b c d e\n \n \n<a> b c d e\na b c d e\n" + prose(rng, 30)
    rows = [
        *typical_rows,
        (900, noise, "en"),
        (901, generate_terse_text(), "en"),
        (902, repetitive, "en"),
        *edge_case_rows(),
    ]
    docs_df = create_documents_df(spark, rows)
    result_df = apply_quality_rules(docs_df)
    result_rows = result_df.collect()
    by_id = {row.doc_id: row for row in result_rows}

    assert_extra_columns_preserved(result_df, ["n_words", "kept"])
    assert len(result_rows) == len(rows)
    for row in result_rows:
        assert [
            row[name] for name in (*STATISTIC_COLUMNS, "base_failed")
        ] == reference_statistics(row.text)
        assert row.kept is False or not row.base_failed
    assert mean(by_id[doc_id].kept for doc_id, *_ in typical_rows) > 0.98
    assert (
        by_id[900].log_perplexity > by_id[900].upper_band
        and by_id[901].log_perplexity < by_id[901].lower_band
    )
    assert not any(
        by_id[doc_id].kept or by_id[doc_id].base_failed for doc_id in (900, 901)
    )


def test_perplexity_bands_agree_with_quality_labels(spark, medium_dir):
    labels_df = read_corpus_table(spark, medium_dir, "labels")
    rows = (
        queries.quality_rules(spark, medium_dir)
        .join(labels_df, "doc_id")
        .where("NOT base_failed")
        .collect()
    )
    assert mean(row.kept for row in rows if row.quality == 1) > 0.98
    assert mean(row.kept for row in rows if row.quality == 0) < 0.6


def test_empty_input_and_empty_model(spark):
    model = train_ngram_model(create_documents_df(spark, []))
    assert apply_quality_rules(create_documents_df(spark, []), model).isEmpty()
    row = apply_quality_rules(
        create_documents_df(spark, [(1, prose(Random(1), 20), "en")]), model
    ).first()
    assert row.kept and row.log_perplexity is None
