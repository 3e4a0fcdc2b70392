"""Helpers for building small test corpora. All text is synthetic."""

from random import Random

from pyspark.sql.functions import lit

from tests.helpers import create_df

SYLLABLES = {
    "en": "th er on an re he in ed nd ha at ou st wh ing ble".split(),
    "de": "sch ung keit ver be ge ä ü ß pf tz ich ach zu ein lich".split(),
    "es": "ción ado ña que rr ll os as ó í ue ja ez mi co ra".split(),
}
# Column names that collide with the operators' intermediate and output columns.
CONFLICTING_COLUMNS = (
    "version",
    "key",
    "start",
    "count",
    "label",
    "id",
    "row",
    "_slice",
    "shard",
    "language",
    "day",
    "pattern",
    "score",
    "n_bytes",
    "n_words",
    "n_tokens",
    "kept",
    "kept_text",
    "component_id",
    "coverage",
    "blocked",
)


def prose(random, words, lang="en"):
    return " ".join(
        "".join(random.choices(SYLLABLES[lang], k=random.randint(1, 4)))
        for _ in range(words)
    )


def apply_random_edits(random, text, n_edits):
    """Return the text with random word substitutions, insertions and deletions."""
    words = text.split(" ")
    for _ in range(n_edits):
        pos = random.randrange(len(words) + 1)
        words[pos : pos + random.randint(0, 1)] = prose(
            random, random.randint(0, 1)
        ).split()
    return " ".join(words)


def edge_case_rows():
    """Return rows with nulls in every column, empty and very long texts, duplicate rows and IDs, and special characters."""
    random = Random(5)
    shared_text = prose(random, 80)
    german_text = prose(random, 60, "de")
    long_text = "\n".join(prose(random, 100) for _ in range(1000))
    return [
        (-1, None, "en"),
        (-2, "", None),
        (-3, " \t\n\r\v\f\n", "de"),
        (-4, "12 345 !?", "en"),
        (-5, f"{long_text}\n{shared_text}", "en"),
        (-6, "x" * 20_000, "en"),
        (-7, "x" * 300 + "\0" * 60, None),
        (-8, "\U00020bb7é\N{NO-BREAK SPACE}\N{LINE SEPARATOR}" * 200, "es"),
        (-9, shared_text, "en"),
        (-9, shared_text, "en"),
        (-10, german_text, "de"),
        (-10, f"{german_text} {prose(random, 40, 'de')}", "de"),
        (None, shared_text, "en"),
        (None, None, None),
        (2**63 - 1, shared_text.upper(), "en"),
        (-(2**63), "one", "en"),
    ]


def create_documents_df(spark, rows):
    """Create a multi-partition DataFrame of ``doc_id``, ``text`` and ``lang``, plus ``CONFLICTING_COLUMNS``."""
    docs = create_df(
        spark, rows, "doc_id BIGINT, text STRING, lang STRING"
    ).repartition(3)
    return docs.withColumns(dict.fromkeys(CONFLICTING_COLUMNS, lit("mine")))


def assert_extra_columns_preserved(df, output_columns):
    """Assert that column names are unique and that extra columns not in ``output_columns`` are still strings."""
    assert len(set(df.columns)) == len(df.columns)
    dtypes = dict(df.dtypes)
    assert all(
        dtypes[name] == "string"
        for name in CONFLICTING_COLUMNS
        if name not in output_columns
    )


def delete_spans(data, spans):
    boundaries = [0, *(offset for span in spans for offset in span), len(data)]
    return b"".join(
        data[start:stop] for start, stop in zip(boundaries[::2], boundaries[1::2])
    )


def merge_overlapping_spans(spans):
    merged = []
    for start, stop in sorted(spans):
        if merged and start <= merged[-1][1]:
            merged[-1] = (merged[-1][0], max(stop, merged[-1][1]))
        else:
            merged.append((start, stop))
    return merged
