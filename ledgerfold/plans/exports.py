"""Export the report partitioned by legal entity."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when

from ledgerfold.functions.measures import REPORT_MEASURES
from ledgerfold.operators.aggregate import (
    LEVEL_COLUMN,
    all_grouping_levels,
    compute_subtotals,
)
from ledgerfold.operators.shape import rename
from ledgerfold.plans.report import DIMENSIONS, label_report, aggregate_pairs_with_tiers
from ledgerfold.storage.commits import publish
from ledgerfold.storage.report_files import CSV_DIALECT, DISPLAY_HEADERS, sort_report
from ledgerfold.storage.scratch import materialize, release

# A sanitized prefix plus a hash of the full name. This gives distinct folders to names that differ only in
# case, empty and null names, and names that are too long or invalid for a file system.
ENTITY_FOLDER_SQL = """coalesce(
    left(regexp_replace(legal_entity, '[^A-Za-z0-9]+', '_'), 40) || '-' || left(sha2(legal_entity, 256), 32),
    'unnamed')"""


def export_entity_slices(
    invoices: DataFrame, tiers: DataFrame, folder: str
) -> DataFrame:
    """Publish each entity's report rows as sorted CSV in ``slices/entity=<entity_folder>``, plus a ``manifest``.

    Return the manifest, which has one row per entity with its ``entity_folder``, ``report_rows`` count and
    totals. The sort distributes a large entity across multiple tasks and files.
    """
    spark = invoices.sparkSession
    levels = all_grouping_levels(DIMENSIONS)
    entity_levels = [level for level in levels if "legal_entity" in level]
    totals = compute_subtotals(
        aggregate_pairs_with_tiers(invoices, tiers),
        DIMENSIONS,
        REPORT_MEASURES,
        entity_levels,
    )
    slices = materialize(
        label_report(totals).selectExpr("*", f"{ENTITY_FOLDER_SQL} AS entity")
    )

    export_rows = rename(
        sort_report(slices, within=["entity"]).drop(LEVEL_COLUMN), DISPLAY_HEADERS
    )
    is_entity_total = col(LEVEL_COLUMN) == levels.index(("legal_entity",))
    manifest = slices.groupBy("legal_entity", col("entity").alias("entity_folder")).agg(
        count("*").alias("report_rows"),
        *(
            F.max(when(is_entity_total, col(measure.name))).alias(measure.name)
            for measure in REPORT_MEASURES
        ),
    )
    with publish(spark, folder) as path:
        export_rows.write.options(**CSV_DIALECT).partitionBy("entity").csv(
            f"{path}/slices"
        )
        manifest.write.parquet(f"{path}/manifest")
    release(slices)
    return spark.read.schema(manifest.schema).parquet(f"{folder}/manifest")
