"""Text parsing and cleaning.

Each function takes a SQL expression, usually just a column name, and returns a SQL expression made of
built-in functions, for use in ``selectExpr``, ``where`` or ``expr``.
"""

from string import ascii_lowercase, ascii_uppercase

from ledgerfold.functions.sql import quote_text

# In Java regexes, \s matches U+0009 to U+000D and U+0020, and \d matches only ASCII digits.
BLANK_PATTERN = r"^\s*+\z"
INTEGER_PATTERN = r"^\s*+[+-]?\d++\s*+\z"
DECIMAL_PATTERN = r"^\s*+[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?\s*+\z"
# Matches an opening quote, content with quotes escaped by doubling, and a closing quote unless the record ends first.
QUOTED_FIELD_PATTERN = r'"((?:[^"]++|"")*+)"?'

NAME_PADDING = " \t\N{NO-BREAK SPACE}"


def is_blank(text: str) -> str:
    """Check whether the text is empty or contains only whitespace."""
    return f"({text} RLIKE r'{BLANK_PATTERN}')"


def is_decimal(text: str) -> str:
    """Check whether the text is a number in decimal or scientific notation."""
    return f"({text} RLIKE r'{DECIMAL_PATTERN}')"


def to_integer(text: str) -> str:
    """Parse a 64-bit integer, allowing a sign and surrounding whitespace. Return null if invalid or out of range."""
    return f"CASE WHEN {text} RLIKE r'{INTEGER_PATTERN}' THEN try_cast({text} AS BIGINT) END"


def to_finite_number(text: str) -> str:
    """Parse decimal or scientific notation as a double. Return null on invalid input or overflow."""
    return f"CASE WHEN {is_decimal(text)} AND abs(double({text})) < double('inf') THEN double({text}) END"


def format_plain_number(number: str) -> str:
    """Format a double without trailing zeros, using scientific notation only for extremely large or small values."""
    decimal = f"try_cast({number} AS DECIMAL(38, 18))"
    trimmed = f"IF({number} = 0, '0', trim(TRAILING '.' FROM trim(TRAILING '0' FROM string({decimal}))))"
    # Decimal casts are slow, so skip them for integers and for fractions that already print without an exponent.
    return f"""CASE WHEN abs({number}) < 1e15 AND {number} = rint({number}) THEN string(bigint({number}))
                    WHEN abs({number}) BETWEEN 1 AND 1e7 THEN string({number})
                    WHEN double({decimal}) = {number} THEN {trimmed} ELSE string({number}) END"""


def split_at_terminators(text: str, terminator: str) -> str:
    """Split text into records on a literal terminator, or on CRLF, CR and LF if none is given."""
    # Splitting on a single character is several times faster than regex alternation, and most files use only one.
    pattern = rf"""CASE WHEN {terminator} <> '' THEN regexp_replace({terminator}, r'\W', r'\\$0')
                        WHEN NOT contains({text}, '\r') THEN '\n'
                        WHEN NOT contains({text}, '\n') THEN '\r'
                        ELSE r'\r\n|\r|\n' END"""
    return f"split({text}, {pattern}, -1)"


def first_record(text: str, terminator: str) -> str:
    """Return the first record that ``split_at_terminators`` would produce, without splitting the rest."""
    first_line = rf"substring_index(substring_index({text}, '\n', 1), '\r', 1)"
    return f"IF({terminator} <> '', substring_index({text}, {terminator}, 1), {first_line})"


def split_plain_fields(record: str) -> str:
    """Split a record on every comma, keeping empty fields. Quotes are treated as literal characters."""
    return f"split({record}, ',', -1)"


def parse_csv_fields(record: str) -> str:
    """Parse a CSV record, unquoting double-quoted fields. Most records have no quotes and use a plain split."""
    raw_fields = f"regexp_extract_all(',' || {record}, r',((?:{QUOTED_FIELD_PATTERN})?[^,]*+)', 1)"
    content = f"regexp_extract(field, r'^{QUOTED_FIELD_PATTERN}', 1)"
    suffix = f"regexp_replace(field, r'^{QUOTED_FIELD_PATTERN}', '')"
    unquote = f"""field -> IF(startswith(field, '"'), replace({content}, '""', '"') || {suffix}, field)"""
    return f"""IF(contains({record}, '"'), transform({raw_fields}, {unquote}), {split_plain_fields(record)})"""


def split_outside_quotes(text: str) -> str:
    """Split CSV text into records on CRLF, CR or LF, ignoring line breaks inside quoted fields."""
    field_pattern = rf"(?:{QUOTED_FIELD_PATTERN})?[^,\r\n]*+"
    return rf"regexp_extract_all('\n' || {text}, r'(?:\r\n|\r|\n)({field_pattern}(?:,{field_pattern})*+)', 1)"


def has_unclosed_quote(text: str) -> str:
    """Check whether CSV text contains an unterminated quoted field."""
    valid_field_pattern = r'(?:"(?:[^"]++|"")*+"|(?!"))[^,\r\n]*+'
    return rf"""(contains({text}, '"') AND NOT {text} RLIKE r'^{valid_field_pattern}(?:[,\r\n]{valid_field_pattern})*+\z')"""


def strip_bom(text: str) -> str:
    """Remove a leading byte order mark (U+FEFF)."""
    return rf"regexp_replace({text}, r'^\x{{FEFF}}', '')"


def trim_and_upper(text: str, trim_chars: str = " ") -> str:
    """Trim ``trim_chars`` from both ends and uppercase ASCII letters. Non-ASCII letters are unchanged."""
    return f"translate(btrim({text}, {quote_text(trim_chars)}), '{ascii_lowercase}', '{ascii_uppercase}')"


def clean_name(text: str) -> str:
    """Normalize a manually entered name or code. Return null if the result is empty."""
    return f"nullif({trim_and_upper(text, NAME_PADDING)}, '')"
