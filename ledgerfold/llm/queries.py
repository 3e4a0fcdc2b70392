"""Predefined queries that run each corpus operator on a data directory with production settings."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, sha2, size

from ledgerfold.llm.chunk_dedup import dedup_chunks
from ledgerfold.llm.corpus import read_corpus_table
from ledgerfold.llm.decontamination import flag_contaminated
from ledgerfold.llm.jaccard_join import cluster_near_duplicates
from ledgerfold.llm.language_id import identify_language, train_language_net
from ledgerfold.llm.line_dedup import dedup_lines
from ledgerfold.llm.packing import pack_documents
from ledgerfold.llm.quality_classifier import classify_quality, train_quality_net
from ledgerfold.llm.quality_rules import RESULT_COLUMNS, apply_quality_rules
from ledgerfold.llm.suffix_dedup import dedup_suffixes


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a fifth of the documents from training to measure accuracy."""
    docs = read_corpus_table(spark, data_dir, "documents").withColumn(
        "held_out", _fold_id(5) == 0
    )
    model = train_language_net(docs.where("NOT held_out"))
    return identify_language(docs, model).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the spans each document duplicates from earlier documents, and a hash of the remaining text."""
    deduped = dedup_chunks(read_corpus_table(spark, data_dir, "documents"))
    return deduped.select(*_removal_summary(), "removed_spans")


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop lines found in at least ten documents, and return line counts and a hash of each remaining text."""
    deduped = dedup_lines(read_corpus_table(spark, data_dir, "documents"), min_docs=10)
    return deduped.select(
        "doc_id", "n_lines", "n_dropped", sha2("kept_text", 256).alias("kept_sha256")
    )


LINE_DEDUP_SQL = r"""
WITH split AS (SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS parts FROM documents),
lines AS (SELECT doc_id, unnest(parts) AS line, generate_subscripts(parts, 1) AS number FROM split),
keyed AS (
    SELECT *, translate(regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g'),
        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS key
    FROM lines),
judged AS (SELECT *, key <> '' AND count(DISTINCT doc_id) OVER (PARTITION BY key) >= 10 AS dropped FROM keyed)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (dropped) AS n_dropped,
    sha256(coalesce(string_agg(line, chr(10) ORDER BY number) FILTER (NOT dropped), '')) AS kept_sha256
FROM judged GROUP BY doc_id
"""


def best_fit_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into training sequences of five lengths, splitting very long ones, and return the placements."""
    return pack_documents(read_corpus_table(spark, data_dir, "documents")).drop(
        "version"
    )


def suffix_array_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-byte substrings found in earlier documents, and return counts and a hash of each remaining text."""
    return dedup_suffixes(
        read_corpus_table(spark, data_dir, "documents"), length=50
    ).select(*_removal_summary())


def ngram_jaccard_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents by Jaccard similarity of their four-word shingles, with a 0.85 threshold."""
    clustered = cluster_near_duplicates(
        read_corpus_table(spark, data_dir, "documents"), shingle_words=4, threshold=0.85
    )
    return clustered.select("doc_id", "n_shingles", "component_id")


def benchmark_decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark test item, and report the item with the highest coverage."""
    docs, benchmark = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return flag_contaminated(docs, benchmark).select(
        "doc_id", "contaminated", "n_items", "item_id", "coverage"
    )


def quality_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each document is high quality, holding out a third of them from training."""
    docs = read_corpus_table(spark, data_dir, "documents").select(
        "doc_id", "text", (_fold_id(3) == 1).alias("held_out")
    )
    labels = read_corpus_table(spark, data_dir, "labels").where(_fold_id(3) != 1)
    model = train_quality_net(docs.where("NOT held_out"), labels)
    return classify_quality(docs, model).select(
        "doc_id", "held_out", "score", "predicted"
    )


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each document against heuristic quality rules and for outlier perplexity under a corpus-wide model."""
    return apply_quality_rules(read_corpus_table(spark, data_dir, "documents")).select(
        "doc_id", *RESULT_COLUMNS
    )


def _fold_id(num_folds: int) -> Column:
    return crc32(col("doc_id").cast("string")) % num_folds


def _removal_summary() -> list[Column | str]:
    digest = sha2("kept_bytes", 256).alias("kept_sha256")
    return [
        "doc_id",
        "n_bytes",
        "n_removed",
        size("removed_spans").cast("long").alias("n_spans"),
        digest,
    ]
