"""Point-in-time URL filtering: captures are checked against the blocklist and allowlist entries active at fetch time.

A list entry has ``list_name``, ``pattern``, ``action``, ``effective_at`` and ``expires_at``. The pattern is a host,
which also matches its subdomains, optionally followed by leading path segments. The action is ``block``, ``allow`` or
``remove``. An entry is valid from ``effective_at`` until it expires or a later entry for the same list and pattern
supersedes it. Matching ignores case, scheme, credentials, port, percent-encoding, query and fragment.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_position,
    array_remove,
    coalesce,
    col,
    concat_ws,
    explode,
    expr,
    lead,
    least,
    lit,
    lower,
    regexp_extract,
    replace,
    sequence,
    size,
    split,
    struct,
    to_date,
    try_url_decode,
    xxhash64,
)

from ledgerfold.llm.corpus import join_results_as_struct, with_struct_fields
from ledgerfold.llm.grouping import SALT_COLUMN, with_salt, salted_join
from ledgerfold.operators.shape import union_by_name
from ledgerfold.storage.scratch import materialize

# In ascending priority, to break ties between entries with the same effective time.
ACTIONS = ("remove", "allow", "block")
HOST_AND_PATH_PATTERN = r"(?i)^\s*(?:(?:[a-z][a-z0-9+.-]*:)?//)?(?:[^/?#]*@)?(\[[^\]/]*\]|[^/?#:\s]*)(?::\d*)?([^?#\s]*)"


def build_validity_intervals(entries: DataFrame) -> DataFrame:
    """Return the half-open intervals ``[valid_from, valid_to)`` during which a list blocks or allows a pattern.

    ``valid_to`` is null for open-ended intervals. Entries without a host, an effective time or a known action are
    ignored, repeated entries are deduplicated, and a null list name is treated as its own list.
    """
    never_expires = col("expires_at").isNull().alias("forever")
    priority = array_position(lit(list(ACTIONS)), col("action")).alias("strength")
    changes = (
        entries.where(
            (priority > 0)
            & col("effective_at").isNotNull()
            & (size(_host_labels("pattern")) > 0)
        )
        .groupBy(
            "list_name",
            _build_pattern(_host_labels("pattern"), _path_segments("pattern")).alias(
                "pattern"
            ),
            "effective_at",
        )
        .agg(
            F.max(struct(priority, never_expires, "expires_at", "action")).alias(
                "change"
            )
        )
        .withColumn("day", to_date("effective_at"))
    )
    # Look up the next change within the day, then across days, so no task has to sort a pattern's full history.
    day_key = struct("list_name", "pattern", "day").alias("list_day")
    daily_window = Window.partitionBy("list_day.list_name", "list_day.pattern").orderBy(
        "first"
    )
    daily_first_changes = changes.groupBy(day_key).agg(
        F.min("effective_at").alias("first")
    )
    next_day_changes = daily_first_changes.select(
        "list_day", lead("first").over(daily_window).alias("next_day")
    )
    next_in_day = lead("effective_at").over(
        Window.partitionBy("list_day").orderBy("effective_at")
    )
    joined = changes.select("*", day_key).join(next_day_changes, "list_day")
    intervals = joined.select(
        "list_name",
        "pattern",
        "change.action",
        col("effective_at").alias("valid_from"),
        least(coalesce(next_in_day, "next_day"), "change.expires_at").alias("valid_to"),
    )
    return intervals.where(
        "action <> 'remove' AND (valid_to IS NULL OR valid_to > valid_from)"
    )


def filter_captures(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """Check each capture (``page_id``, ``url``, ``fetched_at``) against the entries active at its fetch time.

    Adds ``blocked``, and the matching entry as ``matched_list``, ``matched_pattern`` and ``listed_since``.
    Precedence goes to the longest host, then the longest path, then block over allow, then the latest entry.
    Captures with no match, a null URL or a null fetch time are not blocked. Ids may be null or duplicated.
    """
    intervals = materialize(build_validity_intervals(entries))
    pattern_parts = split("pattern", "/")
    specificity = size(split(pattern_parts[0], r"\.")), size(pattern_parts) - 1
    max_labels, max_segments = (
        max_depth or 0 for max_depth in intervals.agg(*map(F.max, specificity)).first()
    )
    version = xxhash64("page_id", "url", "fetched_at")
    parsed = captures.where("fetched_at IS NOT NULL").select(
        "page_id",
        version.alias("version"),
        "fetched_at",
        _host_labels("url").alias("labels"),
        _path_segments("url").alias("segments"),
    )
    host_suffix = expr("slice(labels, -n_labels, n_labels)")
    path_prefix = expr("slice(segments, 1, n_segments)")
    candidates = (
        parsed.withColumn(
            "n_labels",
            explode(sequence(lit(0), least(size("labels"), lit(max_labels)))),
        )
        .where("n_labels > 0")
        .withColumn(
            "n_segments",
            explode(sequence(lit(0), least(size("segments"), lit(max_segments)))),
        )
        .select(
            "page_id",
            "version",
            "fetched_at",
            _build_pattern(host_suffix, path_prefix).alias("pattern"),
        )
    )
    matches = salted_join(
        candidates,
        intervals.select("list_name", "pattern").distinct(),
        ["pattern"],
        "version",
    )
    active = _as_of_join(materialize(matches), intervals).where(
        "valid_to IS NULL OR fetched_at < valid_to"
    )
    precedence = struct(
        *specificity,
        (col("action") == "block").alias("blocks"),
        "valid_from",
        "list_name",
        "pattern"
    )
    best_matches = active.groupBy("page_id", "version").agg(
        F.max(precedence).alias("entry")
    )

    joined, result_col = join_results_as_struct(
        captures, best_matches, "page_id", version
    )
    entry = col(result_col)["entry"]
    filter_result = struct(
        entry["blocks"].eqNullSafe(True),
        entry["list_name"],
        entry["pattern"],
        entry["valid_from"],
    )
    return with_struct_fields(
        joined,
        filter_result,
        ["blocked", "matched_list", "matched_pattern", "listed_since"],
    ).drop(result_col)


def _as_of_join(captures: DataFrame, intervals: DataFrame) -> DataFrame:
    """Inner join each capture to the latest interval of its list and pattern starting at or before its fetch time.

    To avoid a range join, both inputs are unioned and sorted in daily partitions, each seeded with the latest
    interval from earlier days. Captures are also salted to spread a hot host across many tasks.
    """
    rule = struct("list_name", "pattern").alias("rule")
    partition_cols = ["rule", "day", SALT_COLUMN]
    salted_captures = with_salt(captures, "version").select(
        "*", rule, to_date("fetched_at").alias("day")
    )
    interval = struct("valid_from", "valid_to", "action").alias("interval")
    interval_starts = intervals.select(
        rule, to_date("valid_from").alias("day"), interval
    )
    partitions = salted_captures.select(*partition_cols).distinct()

    daily_latest = (
        union_by_name([interval_starts, partitions])
        .groupBy("rule", "day")
        .agg(F.max("interval").alias("interval"))
    )
    prior_days_window = (
        Window.partitionBy("rule")
        .orderBy("day")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    initial_intervals = daily_latest.withColumn(
        "interval", F.max("interval").over(prior_days_window)
    )
    salted_intervals = interval_starts.union(initial_intervals).join(
        partitions.hint("merge"), ["rule", "day"]
    )

    # Interval rows have a null fetch time, so they sort before captures with the same timestamp.
    time_window = Window.partitionBy(*partition_cols).orderBy(
        coalesce("fetched_at", "interval.valid_from"), "fetched_at"
    )
    latest_interval = F.max("interval").over(
        time_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    joined = union_by_name([salted_intervals, salted_captures]).withColumn(
        "interval", latest_interval
    )
    return joined.where("fetched_at IS NOT NULL AND `interval` IS NOT NULL").select(
        *captures.columns, "interval.*"
    )


def _host_labels(url_col: str) -> Column:
    return _split_url_component(url_col, 1, r"\.")


def _path_segments(url_col: str) -> Column:
    return _split_url_component(url_col, 2, "/")


def _split_url_component(url_col: str, group_index: int, separator: str) -> Column:
    component = regexp_extract(url_col, HOST_AND_PATH_PATTERN, group_index)
    decoded = coalesce(
        try_url_decode(replace(component, lit("+"), lit("%2B"))), component
    )
    return array_remove(split(lower(decoded), separator), "")


def _build_pattern(labels: Column, segments: Column) -> Column:
    return concat_ws("/", array_join(labels, "."), segments)
