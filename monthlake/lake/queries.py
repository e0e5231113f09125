"""Entry points for audits that read the ``lake_listing`` table at ``source``."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from monthlake.defaults import AS_OF
from monthlake.export.cutoff import with_daily_cutoffs
from monthlake.lake import listing
from monthlake.periods import lookback_start_date, run_day
from monthlake.plans import DAILY_PLAN
from monthlake.sources import read_table
from monthlake.storage.scratch import work_folder


def lake_month_inventory(spark: SparkSession, source: str) -> DataFrame:
    """List the billing months under each export root with file count, size and manifest presence."""
    return listing.build_month_inventory(read_table(spark, source, "lake_listing"))


def lake_table_coverage(spark: SparkSession, source: str) -> DataFrame:
    """Report which daily export tables are missing or stale under each root."""
    required_by_table = {table.name: table.required for table in DAILY_PLAN}
    return listing.check_table_coverage(
        read_table(spark, source, "lake_listing"), required_by_table
    )


def lake_billing_cutoffs(
    spark: SparkSession, source: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return the cutoff from which each export root's next daily billing run must start."""
    watermarks_df = listing.get_watermarks(read_table(spark, source, "lake_listing"))
    return with_daily_cutoffs(watermarks_df, run_day(as_of))


def lake_month_gaps(
    spark: SparkSession, source: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Report gaps in each export root's billing history and the backfill needed to fill them."""
    return listing.find_month_gaps(
        read_table(spark, source, "lake_listing"), run_day(as_of)
    )


def lake_manifest_catalog(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Write and return a catalog table of all listed manifests, quarantining corrupt ones."""
    listing_df = read_table(spark, source, "lake_listing")
    catalog_df = listing.write_manifest_catalog(
        listing_df, target or work_folder(spark, "manifests")
    )
    return catalog_df.drop("content", "outcome")


def lake_file_audit(spark: SparkSession, source: str) -> DataFrame:
    """Report billing files that are missing from storage or not referenced by any manifest."""
    return listing.find_missing_and_orphaned_files(
        read_table(spark, source, "lake_listing")
    )


def lake_marker_freshness(
    spark: SparkSession, source: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Report whether each export root completed a run since yesterday, with table and row counts."""
    listing_df = read_table(spark, source, "lake_listing")
    return listing.check_marker_freshness(
        listing_df, fresh_from=lookback_start_date(as_of, 1)
    )
