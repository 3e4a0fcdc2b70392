"""Sketches, samples and models. Results are approximate within error bounds, so there is no reference SQL."""

from pyspark.sql import DataFrame, SparkSession

from ledgerfold.plans import estimates
from ledgerfold.plans.profiles import estimate_ratings, flag_outliers
from ledgerfold.plans.tier_model import estimate_tiers
from ledgerfold.sources.tables import read_table, read_tables


def approx_report_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the row count of each level of the outer-join report."""
    return estimates.estimate_report_size(
        *read_tables(spark, data_dir, "invoices", "tiers")
    )


def approx_distinct_subtotals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct counterparty and invoice counts for each entity and tier subtotal."""
    return estimates.estimate_distinct_counts(
        *read_tables(spark, data_dir, "invoices", "tiers")
    )


def approx_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and tail quantiles of ARAP and ACCR values for each entity and tier subtotal."""
    return estimates.estimate_value_quantiles(
        *read_tables(spark, data_dir, "invoices", "tiers")
    )


def approx_heavy_counterparties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters: counterparties that account for about 2% or more of an entity's invoices."""
    return estimates.find_frequent_counterparties(
        read_table(spark, data_dir, "invoices")
    )


def sampled_report_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each entity's ARAP and ACCR sums from all large invoices and a 10% sample of the rest."""
    return estimates.estimate_sums_from_sample(read_table(spark, data_dir, "invoices"))


def predict_missing_tier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the predicted and known tier for every invoiced counterparty."""
    return estimate_tiers(*read_tables(spark, data_dir, "invoices", "tiers"))


def predict_missing_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the predicted and booked rating for every invoice."""
    return estimate_ratings(*read_tables(spark, data_dir, "invoices", "tiers"))


def unusual_invoices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find invoices whose value or rating is a high outlier for their counterparty."""
    return flag_outliers(*read_tables(spark, data_dir, "invoices", "tiers"))
