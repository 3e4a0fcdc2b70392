"""An exact similarity join of names within a Damerau-Levenshtein distance of 1.

Each candidate is indexed by the hash of its text, plus one hash per character with that position masked. Each
name probes the index with the hashes of its single-edit variants. Because the hash encodes the masked position,
only matching strings share a join key, no matter how many others have the same prefix or suffix.

A string's hash is the XOR of its (character, position) hashes. An edit only replaces or shifts these terms, so all
variants of a string can be hashed in linear time. The search shuffles only hashes, and the resulting pairs are
verified against the actual strings.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerfold.functions.text import trim_and_upper
from ledgerfold.session import shuffle_partitions
from ledgerfold.storage.scratch import materialize

GAP_HASH_SQL = "IF(letter = '', whole, whole ^ xxhash64(letter, place))"


def find_near_matches(names: DataFrame, candidates: DataFrame) -> DataFrame:
    """Return all (``name``, ``candidate``) pairs at ``distance`` 0 or 1, ignoring ASCII case and surrounding spaces.

    Each input must have a single string column. Distance 1 is one character insertion, deletion or substitution,
    or a transposition of two adjacent characters.
    """
    names = materialize(_normalize_texts(names, "name"))
    candidates = _normalize_texts(candidates, "candidate")
    candidate_index = _explode_characters(candidates, "candidate").selectExpr(
        "candidate_id", f"{GAP_HASH_SQL} AS probe"
    )
    # Spark's size estimates ignore explode, so force a sort-merge join to keep it from broadcasting either side.
    hash_matches = candidate_index.hint("merge").join(
        _build_edit_probes(_explode_characters(names, "name")), "probe"
    )
    pairs = hash_matches.groupBy("name_id", "candidate_id").agg(
        F.max("place").alias("place")
    )
    return (
        pairs.join(names, "name_id")
        .join(candidates, "candidate_id")
        .where(_is_single_edit_at("place", "name_text", "candidate_text"))
        .selectExpr(
            "name", "candidate", "IF(name_text = candidate_text, 0, 1) AS distance"
        )
    )


def _normalize_texts(df: DataFrame, side: str) -> DataFrame:
    distinct_texts = df.toDF(side).where(f"{side} IS NOT NULL").distinct()
    return distinct_texts.selectExpr(
        side,
        f"{trim_and_upper(side)} AS {side}_text",
        f"xxhash64({side}_text) AS {side}_id",
    )


def _explode_characters(normalized: DataFrame, side: str) -> DataFrame:
    """Explode each distinct string into one row per character, plus a trailing empty-string sentinel.

    Each row has the character (``letter``), its position (``place``) and the hash of the full string (``whole``).
    """
    chars_sql = f"array_append(array_remove(split({side}_text, ''), ''), '')"
    char_hashes_sql = "transform(letters, (letter, place) -> xxhash64(letter, place))"
    # Use a fixed partition count, because this step is far more expensive than its input size suggests.
    texts = (
        normalized.drop(side)
        .repartition(shuffle_partitions(normalized.sparkSession), f"{side}_id")
        .distinct()
    )
    return (
        texts.selectExpr(f"{side}_id", f"{chars_sql} AS letters")
        .selectExpr(
            "*",
            f"reduce({char_hashes_sql}, 0L, (so_far, mark) -> so_far ^ mark) AS whole",
        )
        .selectExpr(
            f"{side}_id", "whole", "posexplode_outer(letters) AS (place, letter)"
        )
    )


def _build_edit_probes(characters: DataFrame) -> DataFrame:
    """Build a ``probe`` hash for each of the four edit types at each position of a name."""
    suffix_window = "OVER (PARTITION BY name_id ORDER BY place DESC)"
    partial_hashes = characters.selectExpr(
        "*",
        f"whole ^ bit_xor(xxhash64(letter, place)) {suffix_window} AS front",
        f"bit_xor(xxhash64(letter, place + 1)) {suffix_window} AS rest_moved_right",
        f"bit_xor(xxhash64(letter, place - 1)) {suffix_window} AS rest_moved_left",
        f"lag(letter) {suffix_window} AS next",
    )
    insertion = "front ^ rest_moved_right"
    substitution = GAP_HASH_SQL
    deletion = "front ^ rest_moved_left ^ xxhash64(letter, place - 1)"
    transposition = """whole ^ xxhash64(letter, place) ^ xxhash64(next, place + 1)
                       ^ xxhash64(next, place) ^ xxhash64(letter, place + 1)"""
    return partial_hashes.selectExpr(
        "name_id",
        "place",
        f"explode(array({insertion}, {substitution}, {deletion}, {transposition})) AS probe",
    )


def _is_single_edit_at(position: str, source: str, target: str) -> str:
    """Return a SQL predicate that checks whether two strings differ by at most one edit at a zero-based position."""

    def suffix_sql(text: str, offset: int) -> str:
        return f"substr({text}, {position} + {offset + 1})"

    return f"""left({source}, {position}) = left({target}, {position}) AND (
        {suffix_sql(source, 0)} = {suffix_sql(target, 1)} OR {suffix_sql(source, 1)} = {suffix_sql(target, 1)} OR {suffix_sql(source, 1)} = {suffix_sql(target, 0)}
        OR reverse(left({suffix_sql(source, 0)}, 2)) || {suffix_sql(source, 2)} = {suffix_sql(target, 0)})"""
