"""Tests that each corpus pipeline stage removes exactly the documents it is expected to."""

from random import Random

from pyspark.sql.functions import length, lit

import corpus_pipeline
from ledgerfold.llm.corpus import DOCUMENT_COLUMNS, read_corpus_table
from ledgerfold.storage.scratch import materialize
from tests.helpers import row_multiset, create_df
from tests.llm.corpora import (
    SYLLABLES,
    create_documents_df,
    apply_random_edits,
    edge_case_rows,
    prose,
)


def write_corpus(spark, folder, rows, benchmark_items):
    docs = create_documents_df(spark, rows).withColumns(
        {"source": lit("test"), "n_chars": length("text").cast("long")}
    )
    docs.write.parquet(f"{folder}/documents.parquet")
    create_df(spark, benchmark_items, "item_id BIGINT, text STRING").write.parquet(
        f"{folder}/benchmark.parquet"
    )
    return str(folder)


def test_each_stage_removes_expected_documents(spark, tmp_path):
    random = Random(1)
    clean_rows = [
        (doc_id, prose(random, 200, lang), lang)
        for doc_id, lang in enumerate([*SYLLABLES] * 10)
    ]
    benchmark_item = prose(random, 40)
    footer = "the end"
    edge_cases = [
        row for row in edge_case_rows() if row[0] in (-1, -2, -4, -5, -9, None)
    ]
    rows = [
        (doc_id, f"{text}\n{footer}", lang) for doc_id, text, lang in clean_rows
    ] + edge_cases
    rows += [
        (50, footer, "en"),
        (51, clean_rows[0][1], "en"),
        (52, apply_random_edits(random, clean_rows[3][1], 2), None),
    ]
    rows += [(53, f"{prose(random, 100)} {benchmark_item}", "en")]
    folder = write_corpus(spark, tmp_path, rows, [(1, benchmark_item)])

    docs = read_corpus_table(spark, folder, "documents")
    *filter_stages, (_, pack) = corpus_pipeline.STAGES
    for (_, stage), removed_ids in zip(
        filter_stages, [[-1, -2, -4, None], [50], [51, 52, -9], [53]], strict=True
    ):
        filtered_df = materialize(stage(spark, docs, folder))
        assert filtered_df.dtypes == docs.select(*DOCUMENT_COLUMNS).dtypes
        assert row_multiset(filtered_df.select("doc_id")) + row_multiset(
            [(doc_id,) for doc_id in removed_ids]
        ) == row_multiset(docs.select("doc_id"))
        docs = filtered_df

    remaining_df = docs.where("doc_id >= 0").select("doc_id", "text", "lang", "n_chars")
    assert row_multiset(remaining_df) == row_multiset(
        [(*row, len(row[1])) for row in clean_rows]
    )
    assert row_multiset(
        pack(spark, docs, folder).where("token_start = 0").select("doc_id")
    ) == row_multiset(docs.select("doc_id"))


def test_empty_corpus(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(spark, tmp_path, [], [])).isEmpty()
