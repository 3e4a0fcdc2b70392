"""Pipeline that turns raw documents into packed training sequences.

Each stage consumes the full output of the previous stage. All stages except the last preserve the input columns.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, length, struct

from ledgerfold.llm.corpus import DOCUMENT_COLUMNS, read_corpus_table
from ledgerfold.llm.decontamination import flag_contaminated
from ledgerfold.llm.jaccard_join import cluster_near_duplicates
from ledgerfold.llm.language_id import identify_language, train_language_net
from ledgerfold.llm.line_dedup import dedup_lines
from ledgerfold.llm.packing import pack_documents
from ledgerfold.storage.scratch import materialize, release

MIN_LANGUAGE_SCORE = 0.5


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep documents written mostly in one language that the model was trained on.

    Null texts, empty texts and texts without letters are dropped. If there are no ``lang`` labels to train on,
    every document that contains a letter is kept.
    """
    scored_df = identify_language(docs, train_language_net(docs))
    return scored_df.where(col("score") >= MIN_LANGUAGE_SCORE).select(*DOCUMENT_COLUMNS)


def drop_shared_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines that occur in at least ten documents, then drop documents that are left blank."""
    cleaned_df = dedup_lines(docs, min_docs=10).where(col("kept_text").rlike(r"\S"))
    n_chars = length("kept_text").cast(docs.schema["n_chars"].dataType)
    return cleaned_df.withColumns(
        {"text": col("kept_text"), "n_chars": n_chars}
    ).select(*DOCUMENT_COLUMNS)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest ``doc_id`` per near-duplicate cluster and rows with a null id. Deduplicate repeated rows."""
    canonical_df = cluster_near_duplicates(docs, shingle_words=5, threshold=0.8).where(
        "doc_id <=> component_id"
    )
    unique_df, duplicates_df = (
        canonical_df.where(condition).select(*DOCUMENT_COLUMNS)
        for condition in ("n_rows = 1", "n_rows > 1")
    )
    deduped_df = duplicates_df.groupBy("doc_id", "text").agg(
        F.min(struct(*DOCUMENT_COLUMNS)).alias("row")
    )
    return unique_df.union(deduped_df.select("row.*"))


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a test item from the ``benchmark`` table in ``sf_dir``."""
    flagged_df = flag_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))
    return flagged_df.where("NOT contaminated").select(*DOCUMENT_COLUMNS)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each document, or each chunk of an oversized document, a position in a training sequence."""
    return pack_documents(docs)


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", drop_shared_lines),
    ("ngram_jaccard_join", drop_near_duplicates),
    ("benchmark_decontamination", drop_contaminated),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each stage's output as Parquet for the next."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        previous_docs = docs
        docs = materialize(stage(spark, docs, sf_dir))
        release(previous_docs)
    return docs
