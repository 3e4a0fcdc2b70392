"""Schemas and readers for the ledger tables, each stored as a Parquet file or folder named ``<table>.parquet``.

- ``invoices``: the ledger export. ``rating`` is a risk grade, and ``value`` is an amount in cents.
- ``tiers``: the classification of each counterparty.
- ``input_files``: the report's input folder, one row per file, with its declared record terminator.
- ``uploads``: manually prepared files, grouped by ``upload_id`` into separate report runs.
- ``invoice_feed``: new, amended and voided invoices since the export, delivered at least once.
- ``tier_changes``: tier updates since the export. A null tier removes the previous assignment.
- ``rating_overrides``: overrides for the booked ratings of an entity and counterparty.
- ``counterparties`` and ``legal_entities``: reference tables that map each name to its parent.

The jobs assume only a few constraints. File ids, change ids and names in the reference tables are unique and
non-null. File contents, upload ids, message ids and arrival times are non-null, and messages with the same id are
exact duplicates. Any other column may contain nulls or duplicates.
"""

from pyspark.sql import DataFrame, SparkSession

INVOICE_COLUMNS = (
    "invoice_id",
    "legal_entity",
    "counter_party",
    "rating",
    "status",
    "value",
)
TIER_COLUMNS = ("counter_party", "tier")

INVOICE_SCHEMA = "invoice_id BIGINT, legal_entity STRING, counter_party STRING, rating BIGINT, status STRING, value BIGINT"
TIER_SCHEMA = "counter_party STRING, tier BIGINT"

SCHEMAS = {
    "invoices": INVOICE_SCHEMA,
    "tiers": TIER_SCHEMA,
    "input_files": "file_id BIGINT, line_term STRING, file_text STRING",
    "uploads": "file_id BIGINT, upload_id BIGINT, line_term STRING, file_text STRING",
    "invoice_feed": (
        "message_id BIGINT, received_at TIMESTAMP_NTZ, changed_at TIMESTAMP_NTZ, change_kind STRING, "
        + INVOICE_SCHEMA
    ),
    "tier_changes": "change_id BIGINT, counter_party STRING, tier BIGINT, effective_at TIMESTAMP_NTZ",
    "rating_overrides": "entity STRING, party STRING, rating BIGINT, reason STRING",
    "counterparties": "counter_party STRING, parent_party STRING, sector STRING",
    "legal_entities": "legal_entity STRING, parent_entity STRING, division STRING",
}


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a table in ``data_dir``."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table from ``data_dir`` using its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read the named tables from ``data_dir`` and return them in the given order."""
    return [read_table(spark, data_dir, name) for name in names]
