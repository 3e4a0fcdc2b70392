"""Tests for the Jaccard similarity join against an all-pairs reference, and for its sketch and blocking guarantees."""

from fractions import Fraction
from itertools import combinations, pairwise
from random import Random

import numpy as np
import pytest

from ledgerfold.llm import jaccard_join, queries
from ledgerfold.llm.components import connected_components
from ledgerfold.llm.corpus import read_corpus_table
from ledgerfold.llm.jaccard_join import cluster_near_duplicates
from ledgerfold.llm.parity_sketch import SimilarityRule, build_parity_sketches
from tests.helpers import row_multiset, create_df
from tests.llm.corpora import (
    assert_extra_columns_preserved,
    create_documents_df,
    apply_random_edits,
    edge_case_rows,
    prose,
)


def reference_roots(nodes, edges):
    roots = {node: node for node in nodes}
    for edge in edges:
        low, high = sorted(roots[node] for node in edge)
        if low != high:
            roots = {
                node: low if root == high else root for node, root in roots.items()
            }
    return roots


def reference_groups(rows, width, threshold_pct):
    def get_shingles(text):
        words = (text or "").encode().lower().split()
        return {
            b" ".join(words[i : i + width])
            for i in range(max(len(words) - width + 1, bool(words)))
        }

    doc_shingles = [(doc_id, get_shingles(text)) for doc_id, text, *_ in rows]
    largest_sets = {
        doc_id: shingles
        for doc_id, shingles in sorted(doc_shingles, key=lambda entry: len(entry[1]))
        if doc_id is not None
    }
    overlaps = (
        (a, b, len(largest_sets[a] & largest_sets[b]))
        for a, b in combinations(largest_sets, 2)
    )
    edges = [
        (a, b)
        for a, b, n in overlaps
        if n
        and 100 * n >= threshold_pct * (len(largest_sets[a]) + len(largest_sets[b]) - n)
    ]
    roots = reference_roots(largest_sets, edges)
    return row_multiset(
        [
            (doc_id, len(shingles), roots.get(doc_id))
            for doc_id, shingles in doc_shingles
        ]
    )


def near_duplicate_rows():
    """Generate groups of text variants on both sides of any similarity threshold, some linked only by long chains."""
    random, texts = Random(9), []
    for n_words in (1, 3, 4, 5, 9, 12, 24, 40, 70, 150, 400):
        variants = [prose(random, n_words)]
        for _ in range(25):
            variants.append(
                apply_random_edits(
                    random,
                    random.choice([variants[0], variants[-1]]),
                    random.randint(0, 1 + n_words // 30),
                )
            )
        texts += variants
    numbers = [str(number) for number in range(103)]
    # With four-word shingles, the first pair has a Jaccard similarity of exactly 0.85 and the second just below.
    texts += [
        " ".join(words)
        for words in (numbers, numbers[:88], numbers[::-1], numbers[:15:-1])
    ]
    return [
        (doc_id, text, None)
        for doc_id, text in zip(random.sample(range(999), len(texts)), texts)
    ] + edge_case_rows()


@pytest.mark.parametrize(
    ("width", "percent", "cell_docs"), [(4, 85, jaccard_join.CELL_DOCS), (5, 80, 4)]
)
def test_clusters_match_all_pairs_reference(
    spark, monkeypatch, width, percent, cell_docs
):
    monkeypatch.setattr(jaccard_join, "CELL_DOCS", cell_docs)
    rows = near_duplicate_rows()
    result = cluster_near_duplicates(
        create_documents_df(spark, rows), width, percent / 100
    )
    assert row_multiset(
        result.select("doc_id", "n_shingles", "component_id")
    ) == reference_groups(rows, width, percent)
    assert_extra_columns_preserved(result, ["component_id"])


def test_sample_document_clusters_match_reference(split_spark, medium_dir):
    rows = read_corpus_table(split_spark, medium_dir, "documents").collect()
    assert row_multiset(
        queries.ngram_jaccard_join(split_spark, medium_dir)
    ) == reference_groups(rows, 4, 85)


def test_empty_corpus(spark):
    assert cluster_near_duplicates(create_documents_df(spark, [])).isEmpty()


@pytest.mark.parametrize(
    "threshold", [Fraction(1, 2), Fraction(4, 5), Fraction(17, 20)]
)
def test_sets_at_threshold_have_bounded_hamming_distance_and_share_blocking_keys(
    threshold,
):
    rng = np.random.default_rng(0)
    rule = SimilarityRule(5, threshold)
    for union_size in range(7, 700):
        hashes = rng.integers(0, 2**64, union_size, np.uint64)
        n_differing = int(union_size * (1 - threshold))
        n_first_only = rng.choice([0, n_differing, rng.integers(n_differing + 1)])
        pair = [
            hashes[: union_size - n_differing + n_first_only],
            hashes[n_first_only:],
        ]
        flat_hashes, sizes = np.concatenate(pair), np.array(
            [len(hash_set) for hash_set in pair]
        )
        first_sketch, second_sketch = build_parity_sketches(
            flat_hashes, sizes, np.array([3, 3])
        ).reshape(2, 3)
        assert np.bitwise_count(first_sketch ^ second_sketch).sum() <= n_differing

        bands = [rule.block_keys(flat_hashes, sizes, parity) for parity in (0, 1)]
        assert any(
            len(np.intersect1d(*np.split(keys, counts[:1]))) > max(slack)
            for keys, counts, slack in bands
        )


def test_connected_components_on_path_star_and_random_graphs(spark):
    random = Random(1)
    edges = [
        *pairwise(random.sample(range(300), 300)),
        *((999, leaf) for leaf in range(300, 600)),
        (5, 5),
    ]
    edges += [
        (random.randrange(600, 900), random.randrange(600, 900)) for _ in range(200)
    ]
    expected = [
        (node, root)
        for node, root in reference_roots(range(1000), edges).items()
        if node != root
    ]
    assert row_multiset(
        connected_components(
            create_df(spark, edges * 2, "a BIGINT, b BIGINT").repartition(8)
        )
    ) == row_multiset(expected)
