"""Tests for greedy string tiling and benchmark decontamination against a brute-force reference."""

import re
from itertools import product
from random import Random

from ledgerfold.llm import queries
from ledgerfold.llm.corpus import read_corpus_table
from ledgerfold.llm.decontamination import find_benchmark_overlaps, flag_contaminated
from ledgerfold.llm.tiling import greedy_string_tiling
from tests.helpers import row_multiset, create_df
from tests.llm.corpora import (
    assert_extra_columns_preserved,
    create_documents_df,
    apply_random_edits,
    edge_case_rows,
    prose,
)

BENCHMARK_SCHEMA = "item_id BIGINT, text STRING"


def reference_tiles(item, doc, min_match):
    item, doc, tiles = [*item, None], [*doc, None], []
    while True:
        longest_match = (0, 0, 0)
        for item_start, doc_start in product(range(len(item)), range(len(doc))):
            length = 0
            while (
                item[item_start + length] is not None
                and item[item_start + length] == doc[doc_start + length]
            ):
                length += 1
            if length > longest_match[2]:
                longest_match = (item_start, doc_start, length)
        item_start, doc_start, length = longest_match
        if length < min_match:
            return tiles
        item[item_start : item_start + length] = doc[doc_start : doc_start + length] = [
            None
        ] * length
        tiles.append(longest_match)


def test_karp_rabin_tiling_matches_brute_force():
    random = Random(1)
    for _ in range(300):
        item = random.choices(range(random.choice([1, 2, 5])), k=random.randrange(70))
        split_index = random.randrange(70)
        min_match = random.randint(1, 5)
        doc = [
            *item[split_index:],
            *random.choices([0, 1, None], k=random.randrange(20)),
            *item[: split_index // 2],
        ]
        assert greedy_string_tiling(item, doc, min_match) == reference_tiles(
            item, doc, min_match
        )


def test_overlaps_match_all_pairs_tiling(shuffling_spark):
    random = Random(2)
    items = [prose(random, 30) for _ in range(6)] + [
        " ".join(random.choices("ab", k=20)) for _ in range(2)
    ]
    template = prose(random, 22).split()
    items += [" ".join([*template[: 8 + i], prose(random, 16)]) for i in range(14)]

    def generate_leaked_text():
        words = apply_random_edits(
            random, random.choice(items), random.randrange(14)
        ).split()
        split_index = random.randrange(len(words))
        return " ".join([*words[split_index:], prose(random, 3), *words[:split_index]])

    texts = [f"{generate_leaked_text()} {generate_leaked_text()}" for _ in range(40)]
    expected = []
    for (doc_id, text), (item_id, item) in product(enumerate(texts), enumerate(items)):
        tiles = reference_tiles(item.split(), text.split(), 4)
        if (coverage := sum(tile[2] for tile in tiles) / len(item.split())) >= 0.5:
            expected.append((doc_id, item_id, coverage, tuple(tiles)))
    docs = create_documents_df(
        shuffling_spark, [(i, text, None) for i, text in enumerate(texts)]
    )
    overlap_rows = find_benchmark_overlaps(
        docs,
        create_df(shuffling_spark, list(enumerate(items)), BENCHMARK_SCHEMA),
        4,
        0.5,
    ).collect()
    assert len(expected) > 30
    actual = [
        (row.doc_id, row.item_id, row.coverage, tuple(map(tuple, row.tiles)))
        for row in overlap_rows
    ]
    assert row_multiset(actual) == row_multiset(expected)


def test_flags_obfuscated_items_among_edge_case_rows(spark):
    random = Random(3)
    first, second, third = (prose(random, 10, "de").replace("ß", "s") for _ in range(3))
    item = f"{first} {second} {third}"
    edge_cases = edge_case_rows()
    rows = [
        (
            1,
            f"{third}. {prose(random, 500)}\n“{first.upper()}” {second.replace(' ', ', ')}",
            None,
        ),
        (2, f"{prose(random, 50)} {' '.join(first.split()[:6])}", None),
        (None, item, None),
    ]
    items = [
        (7, item),
        (7, item),
        (8, item),
        (9, None),
        (10, ""),
        (11, "one"),
        (None, edge_cases[8][1]),
    ]
    result = flag_contaminated(
        create_documents_df(spark, rows + edge_cases),
        create_df(spark, items, BENCHMARK_SCHEMA),
    )
    actual = result.select("doc_id", "contaminated", "n_items", "item_id", "coverage")

    expected = [(1, True, 2, 7, 1.0), (2, False, 0, None, 0.0), (None, True, 2, 7, 1.0)]
    for doc_id, text, _ in edge_cases:
        is_contaminated = edge_cases[8][1] in (text or "").lower()
        expected.append(
            (
                doc_id,
                is_contaminated,
                int(is_contaminated),
                None,
                float(is_contaminated),
            )
        )
    assert row_multiset(actual) == row_multiset(expected)
    assert_extra_columns_preserved(result, ["coverage"])


def test_sample_documents_are_flagged_iff_they_overlap_benchmark(spark, medium_dir):
    def get_ngrams(text, n):
        words = re.findall(r"\w+", text.lower())
        return {tuple(words[i : i + n]) for i in range(len(words) - n + 1)}

    def find_overlapping_doc_ids(n):
        benchmark_ngrams = set().union(*(get_ngrams(item.text, n) for item in items))
        return {
            doc.doc_id for doc in docs if get_ngrams(doc.text, n) & benchmark_ngrams
        }

    docs, items = (
        read_corpus_table(spark, medium_dir, name).collect()
        for name in ("documents", "benchmark")
    )
    flagged = (
        queries.benchmark_decontamination(spark, medium_dir)
        .where("contaminated")
        .collect()
    )
    assert (
        set()
        < find_overlapping_doc_ids(20)
        <= {row.doc_id for row in flagged}
        <= find_overlapping_doc_ids(8)
    )


def test_empty_corpus_or_benchmark(spark):
    assert flag_contaminated(
        create_documents_df(spark, []),
        create_df(spark, [(1, "a b c d")], BENCHMARK_SCHEMA),
    ).isEmpty()
    assert (
        not flag_contaminated(
            create_documents_df(spark, [(1, "a b c d", None)]),
            create_df(spark, [], BENCHMARK_SCHEMA),
        )
        .first()
        .n_items
    )
