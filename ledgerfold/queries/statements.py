"""DuckDB SQL fragments shared by the ``_SQL`` reference queries. They join and group rows without pre-aggregation."""

STATUS_SUMS = """
    coalesce(sum(value) FILTER (WHERE status = 'ARAP'), 0)::BIGINT AS sum_arap,
    coalesce(sum(value) FILTER (WHERE status = 'ACCR'), 0)::BIGINT AS sum_accr"""
MEASURES = f"coalesce(max(rating), 0) AS max_rating, {STATUS_SUMS}"
AMOUNT = "coalesce(sum(value) FILTER (WHERE status IN ('ARAP', 'ACCR')), 0)::BIGINT AS amount"
SUMMARY_LEVEL_ID = (
    "(4 * grouping(legal_entity) + 2 + grouping(tier))::INTEGER AS level_id"
)
INVOICE_SELECT_LIST = "invoice_id, legal_entity, counter_party, rating, status, value"
FILE_ROLE = "CASE n_fields WHEN 6 THEN 'invoices' WHEN 2 THEN 'tiers' ELSE 'ignored' END AS file_role"

LOWEST_TIERS = (
    "(SELECT counter_party, min(tier) AS tier FROM tiers GROUP BY counter_party)"
)
LATEST_MESSAGES = """(
    SELECT * FROM invoice_feed WHERE invoice_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY invoice_id ORDER BY changed_at DESC NULLS LAST, message_id DESC) = 1)"""
LIVE_MESSAGES = f"(SELECT {INVOICE_SELECT_LIST}, message_id FROM {LATEST_MESSAGES} WHERE change_kind IS DISTINCT FROM 'void')"
MERGED_INVOICES = f"""(
    SELECT {INVOICE_SELECT_LIST}, NULL::BIGINT AS message_id FROM invoices i
    WHERE NOT EXISTS (SELECT 1 FROM invoice_feed f WHERE f.invoice_id = i.invoice_id)
    UNION ALL SELECT * FROM {LIVE_MESSAGES})"""
NEW_MESSAGES = "(SELECT DISTINCT * FROM invoice_feed WHERE change_kind = 'new')"
LATEST_DECISIONS = """(
    SELECT * FROM tier_changes
    QUALIFY row_number() OVER (PARTITION BY counter_party ORDER BY effective_at DESC NULLS LAST, change_id DESC) = 1)"""


def join_invoice_tiers(
    invoices: str = "invoices",
    tiers: str = "tiers",
    how: str = "LEFT",
    also: str = "true",
) -> str:
    """Return a subquery that joins invoices to tiers on counterparty, using null-safe equality."""
    return f"""(
    SELECT i.* REPLACE (coalesce(i.counter_party, t.counter_party) AS counter_party), t.tier
    FROM {invoices} i {how} JOIN {tiers} t ON i.counter_party IS NOT DISTINCT FROM t.counter_party AND {also})"""


def subtotal_levels(source: str, within: str = "") -> str:
    """Return a subquery that aggregates joined rows into the seven typed subtotal levels.

    ``within`` is either empty or an extra grouping column followed by a comma.
    """
    return f"""(
    SELECT {within} grouping(legal_entity, counter_party, tier)::INTEGER AS level_id,
           legal_entity, counter_party, tier, {MEASURES}
    FROM {source} GROUP BY {within} CUBE (legal_entity, counter_party, tier)
    HAVING grouping(legal_entity, counter_party, tier) < 7)"""


def labelled_report(source: str, within: str = "") -> str:
    """Return a subquery that builds the labelled report from joined rows, keeping ``level_id``."""
    return f"""(
    SELECT {within} level_id,
           CASE WHEN level_id & 4 > 0 THEN 'Total' ELSE legal_entity END AS legal_entity,
           CASE WHEN level_id & 2 > 0 THEN 'Total' ELSE coalesce(counter_party, '0') END AS counterparty,
           CASE WHEN level_id & 1 > 0 THEN 'Total' ELSE coalesce(tier, 0)::VARCHAR END AS tier,
           max_rating, sum_arap, sum_accr
    FROM {subtotal_levels(source, within)})"""


def report(source: str, within: str = "") -> str:
    """Return a query that builds the final report from joined rows."""
    return f"SELECT * EXCLUDE (level_id) FROM {labelled_report(source, within)}"


def normalize_text(expr: str, trim_chars: str = "' '") -> str:
    """Return an expression that strips ``trim_chars`` from both ends of a string and uppercases ASCII letters."""
    return f"translate(trim({expr}, {trim_chars}), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ')"


def parse_integer(expr: str) -> str:
    """Return an expression that parses a field as an integer, yielding null if it is invalid."""
    return rf"try_cast(regexp_extract({expr}, '^[\t-\r ]*([+-]?[0-9]+)[\t-\r ]*$', 1) AS BIGINT)"


def parse_csv_values(record: str) -> str:
    """Return an expression that parses a CSV record into a list, handling double quotes. Empty values become null."""
    quoted_pattern = '"((?:[^"]|"")*)"?'
    return f"""list_transform(
        regexp_extract_all(',' || {record}, ',((?:{quoted_pattern})?[^,]*)', 1),
        lambda f: nullif(replace(regexp_extract(f, '^{quoted_pattern}', 1), '""', '"')
                         || regexp_replace(f, '^{quoted_pattern}', ''), ''))"""


def split_files(table: str) -> str:
    """Return a subquery with one row per file, containing its lines, header and header field count."""
    return rf"""(
    SELECT *, pieces[1] AS header, len(string_split(pieces[1], ','))::INTEGER AS n_fields
    FROM (SELECT * EXCLUDE (file_text),
                 IF(line_term <> '', string_split(file_text, line_term),
                    string_split_regex(file_text, '\r\n|\r|\n')) AS pieces
          FROM {table}))"""


def records(table: str) -> str:
    """Return a subquery with one row per non-header record and its comma-separated fields in ``f``."""
    return f"""(
    SELECT *, string_split(record_text, ',') AS f
    FROM (SELECT * EXCLUDE (pieces), len(pieces) AS last_no,
                 unnest(range(1, len(pieces) + 1)) AS record_no, unnest(pieces) AS record_text
          FROM {split_files(table)})
    WHERE record_no > 1 AND NOT (record_no = last_no AND record_text = ''))"""


def plain_invoices(table: str) -> str:
    """Return a subquery of invoice records with the expected field count, mapped to columns by position."""
    return f"""(
    SELECT * EXCLUDE (f), {parse_integer("f[1]")} AS invoice_id, f[2] AS legal_entity, f[3] AS counter_party,
           {parse_integer("f[4]")} AS rating, f[5] AS status, {parse_integer("f[6]")} AS value
    FROM {records(table)} WHERE n_fields = 6 AND len(f) = 6)"""


def plain_tiers(table: str) -> str:
    """Return a subquery of tier records with the expected field count, mapped to columns by position."""
    return f"""(
    SELECT * EXCLUDE (f), f[1] AS counter_party, {parse_integer("f[2]")} AS tier
    FROM {records(table)} WHERE n_fields = 2 AND len(f) = 2)"""


def csv_records(table: str) -> str:
    """Return a subquery of non-blank records, with parsed CSV values in ``v`` and header names in ``h``."""
    header = parse_csv_values(r"regexp_replace(header, '^\x{FEFF}', '')")
    return rf"""(
    SELECT *, {parse_csv_values("record_text")} AS v, {header} AS h
    FROM {records(table)} WHERE NOT regexp_full_match(record_text, '[\t-\r ]*'))"""


CSV_INVOICES = f"""(
    SELECT file_id, {parse_integer("v[list_position(h, 'invoice_id')]")} AS invoice_id,
           v[list_position(h, 'legal_entity')] AS legal_entity, v[list_position(h, 'counter_party')] AS counter_party,
           {parse_integer("v[list_position(h, 'rating')]")} AS rating, v[list_position(h, 'status')] AS status,
           {parse_integer("v[list_position(h, 'value')]")} AS value
    FROM {csv_records("input_files")} WHERE n_fields = 6)"""
CSV_TIERS = f"""(
    SELECT v[list_position(h, 'counter_party')] AS counter_party, {parse_integer("v[list_position(h, 'tier')]")} AS tier
    FROM {csv_records("input_files")} WHERE n_fields = 2)"""
