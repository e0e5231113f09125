"""Audit exports from multiple organisations using a storage listing, without reading data files.

A listing has one row per object: ``path``, ``size_bytes``, ``modified_time`` and, for manifests and
markers, their ``content``.
"""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    aggregate,
    array,
    array_compact,
    array_size,
    bool_or,
    col,
    concat,
    count,
    count_if,
    explode,
    explode_outer,
    flatten,
    inline,
    instr,
    lead,
    least,
    left,
    length,
    lit,
    make_date,
    months_between,
    regexp_extract,
    size,
    split,
    struct,
    substr,
    substring_index,
    transform,
    try_variant_get,
    when,
    zeroifnull,
)

from monthlake.functions import documents
from monthlake.functions.amounts import sum_or_zero
from monthlake.functions.dates import (
    DAY,
    MICROS_PER_SECOND,
    billing_period,
    date_literal,
    micros_between,
    midnight_literal,
)
from monthlake.functions.maps import constant_map
from monthlake.periods import month_of
from monthlake.storage.layout import (
    BILLING_TABLE,
    MANIFEST_FILE,
    MARKER_FILE,
    SOURCE_FOLDER,
    TABLE_LEVEL,
)
from monthlake.storage.writes import rebuild_table

CATALOG_TABLE = "manifest_catalog"

_ROOT_END = f"/{SOURCE_FOLDER}/"
_MONTH_FOLDER_PATTERN = (
    rf"^table={BILLING_TABLE}/year=[1-9][0-9]{{3}}/month=(0?[1-9]|1[0-2])/"
)
_DATA_FILE_PATTERN = rf"^{TABLE_LEVEL}=([^/]+)/.*\.parquet$"
_MARKER_HEADER_PATTERN = r"^(\d{4}-\d\d-\d\dT\d\d:\d\d:\d\dZ)\n"
_MANIFEST_KEYS = (
    "assemblyId",
    "billing_period",
    "run_ts",
    "row_count",
    "date_range",
    "dataFiles",
)


def parse_listing_paths(listing_df: DataFrame) -> DataFrame:
    """Return the entries under an export ``root``, with their relative path in ``below_root``.

    Entries in a valid billing month folder also get a ``month`` and a relative path ``in_month``.
    """
    root = concat(substring_index("path", _ROOT_END, 1), lit(_ROOT_END))
    entries_df = (
        listing_df.filter(col("path").contains(_ROOT_END))
        .withColumn("root", root)
        .withColumn("below_root", substr("path", length("root") + 1))
    )
    relative_path = col("below_root")
    parts = col("parts")
    split_df = entries_df.withColumn(
        "parts",
        when(relative_path.rlike(_MONTH_FOLDER_PATTERN), split(relative_path, "/", 4)),
    )
    year, month = (
        substring_index(parts[level], "=", -1).cast("int") for level in (1, 2)
    )
    parsed_df = split_df.withColumns(
        {"month": make_date(year, month, lit(1)), "in_month": parts[3]}
    )
    return parsed_df.drop("parts")


def build_month_inventory(listing_df: DataFrame) -> DataFrame:
    """Return the file count, total size and manifest presence for each exported billing month."""
    file_name = col("in_month")
    is_data_file = file_name.endswith(".parquet") & ~file_name.contains("/")
    return (
        parse_listing_paths(listing_df)
        .filter(col("below_root").rlike(_MONTH_FOLDER_PATTERN))
        .groupBy("root", "month")
        .agg(
            count_if(is_data_file).alias("data_files"),
            sum_or_zero(when(is_data_file, col("size_bytes"))).alias("data_bytes"),
            bool_or(file_name == MANIFEST_FILE).alias("has_manifest"),
            F.max("modified_time").alias("last_modified"),
        )
        .withColumn("month", billing_period("month"))
        .withColumnRenamed("month", "billing_period")
    )


def check_table_coverage(
    listing_df: DataFrame, required_by_table: Mapping[str, bool]
) -> DataFrame:
    """Summarise the data files per root for each table in ``required_by_table``, required or not.

    A table is ``missing`` if it has no data files, and ``behind`` if its latest file lags the root's
    latest by more than a day, e.g. because its export keeps failing while the others succeed.
    """
    table_folder = regexp_extract("below_root", _DATA_FILE_PATTERN, 1)
    table_name = when(table_folder.isin(*required_by_table), table_folder).alias(
        "table_name"
    )
    table_stats_df = (
        parse_listing_paths(listing_df)
        .groupBy("root", table_name)
        .agg(
            count("*").alias("data_files"),
            F.sum("size_bytes").alias("data_bytes"),
            F.max("modified_time").alias("last_written"),
        )
    )
    last_written = col("last_written")
    root_last_written = F.max(when(col("table_name").isNotNull(), last_written)).alias(
        "newest"
    )
    expected_tables = explode(constant_map(required_by_table)).alias(
        "table_name", "required"
    )
    expected_df = (
        table_stats_df.groupBy("root")
        .agg(root_last_written)
        .select("*", expected_tables)
    )
    lag = micros_between(last_written, "newest")
    state = when(last_written.isNull(), "missing").when(
        lag > DAY * MICROS_PER_SECOND, "behind"
    )
    return (
        expected_df.join(table_stats_df, ["root", "table_name"], "left")
        .fillna(0, ["data_files", "data_bytes"])
        .withColumn("state", state.otherwise("current"))
        .drop("newest")
    )


def get_watermarks(listing_df: DataFrame) -> DataFrame:
    """Return the latest month partition for each root, or null if it has none."""
    return (
        parse_listing_paths(listing_df)
        .groupBy("root")
        .agg(F.max("month").alias("watermark"))
    )


def find_month_gaps(listing_df: DataFrame, run_day: date) -> DataFrame:
    """Find ranges of months with no manifest between two that have one, up to the current month.

    Daily runs start from the latest month and never look further back, so filling a gap requires an
    export with the reported ``backfill_months``. The month after a gap may be future-dated.
    """
    current_month = date_literal(month_of(run_day))
    published_df = parse_listing_paths(
        listing_df.filter(col("path").endswith(f"/{MANIFEST_FILE}"))
    ).select(
        "root", when(col("in_month") == MANIFEST_FILE, col("month")).alias("month")
    )
    month_window = Window.partitionBy("root").orderBy("month")
    next_month = lead(least("month", add_months(current_month, 1))).over(month_window)
    month_pairs_df = published_df.distinct().withColumn("next_month", next_month)
    missing_months = months_between("next_month", "month").cast("int") - 1
    return month_pairs_df.filter(missing_months > 0).select(
        "root",
        billing_period(add_months("month", 1)).alias("first_missing"),
        billing_period(add_months("next_month", -1)).alias("last_missing"),
        missing_months.alias("missing_months"),
        months_between(current_month, "month").cast("int").alias("backfill_months"),
    )


def parse_manifests(listing_df: DataFrame) -> DataFrame:
    """Parse each listed manifest into a ``state`` and its fields, which are null if ``corrupt``."""
    document = col("document")
    is_valid = (
        documents.is_valid_object(document)
        & documents.has_string(document, "assemblyId")
        & documents.has_integer(document, "row_count")
        & documents.has_array(document, "dataFiles")
    )
    entries = documents.get_field(document, "dataFiles", "array<variant>")
    paths = transform(
        entries, lambda entry: try_variant_get(entry, "$.paths", "array<string>")
    )
    fields = struct(
        when(size(entries) == 0, "retracted").otherwise("published").alias("state"),
        documents.get_field(document, "assemblyId", "string").alias("assembly_id"),
        documents.get_field(document, "billing_period", "string").alias(
            "billing_period"
        ),
        documents.get_field(document, "run_ts", "string").alias("run_ts"),
        documents.get_field(document, "row_count", "bigint").alias("row_count"),
        documents.get_field(document, "date_range.from", "string").alias("date_from"),
        documents.get_field(document, "date_range.to", "string").alias("date_to"),
        flatten(array_compact(paths)).alias("named_paths"),
    )
    return (
        listing_df.filter(col("path").endswith(f"/{MANIFEST_FILE}"))
        .withColumn(
            "document", documents.parse_document(col("content"), _MANIFEST_KEYS)
        )
        .select("path", "content", inline(array(when(is_valid, fields))))
        .fillna({"state": "corrupt"})
    )


def write_manifest_catalog(listing_df: DataFrame, target: str) -> DataFrame:
    """Write the manifests to a catalog table, quarantining corrupt ones, and return the table.

    Both partitions, ``outcome=accepted`` and ``outcome=quarantined``, are written under ``target``
    in a single pass. Only quarantined rows retain the raw ``content``.
    """
    is_corrupt = col("state") == "corrupt"
    catalog_df = (
        parse_manifests(listing_df)
        .withColumns(
            {
                "file_count": array_size("named_paths"),
                "content": when(is_corrupt, col("content")),
                "outcome": when(is_corrupt, "quarantined").otherwise("accepted"),
            }
        )
        .drop("named_paths")
    )
    return rebuild_table(catalog_df, target, CATALOG_TABLE, ["outcome"])


def find_missing_and_orphaned_files(listing_df: DataFrame) -> DataFrame:
    """Find billing files that are in a manifest but not in storage, or vice versa."""
    is_billing = col("path").contains(f"/table={BILLING_TABLE}/")
    manifests_df = parse_manifests(listing_df.filter(is_billing))
    referenced_df = manifests_df.select(
        explode_outer("named_paths").alias("path"), lit(1).alias("named")
    )
    paths_df = (
        listing_df.select("path", "size_bytes")
        .unionByName(referenced_df.dropna(), allowMissingColumns=True)
        .groupBy("path")
        .agg(
            F.max("size_bytes").alias("size_bytes"), (count("named") > 0).alias("named")
        )
    )
    is_missing = col("size_bytes").isNull()
    is_orphaned = ~col("named") & is_billing & col("path").endswith(".parquet")
    state = col("state")
    finding = (
        when(is_missing, "missing")
        .when(state.isNull(), "no_manifest")
        .when(state == "corrupt", "corrupt_manifest")
        .when(state == "retracted", "retracted")
        .otherwise("unlisted")
    )
    return (
        paths_df.filter(is_missing | is_orphaned)
        .withColumn("folder", _parent_folder("path"))
        .join(
            manifests_df.select(_parent_folder("path").alias("folder"), "state"),
            "folder",
            "left",
        )
        .select("path", finding.alias("finding"), "size_bytes")
    )


def check_marker_freshness(listing_df: DataFrame, fresh_from: date) -> DataFrame:
    """Classify each root's last successful run: ``stale`` if before ``fresh_from``, else ``fresh``.

    The state is ``never`` if the root has no marker, and ``corrupt`` if its marker is invalid.
    """
    entries_df = parse_listing_paths(listing_df)
    markers_df = _parse_markers(entries_df.filter(col("below_root") == MARKER_FILE))
    state = (
        when(col("has_marker").isNull(), "never")
        .when(col("run").isNull(), "corrupt")
        .when(col("run.last_run") < midnight_literal(fresh_from), "stale")
        .otherwise("fresh")
    )
    roots_df = entries_df.select("root").distinct()
    return roots_df.join(markers_df, "root", "left").select(
        "root", state.alias("state"), "run.*"
    )


def _parse_markers(markers_df: DataFrame) -> DataFrame:
    """Parse each marker into a ``run`` struct, which is null if the marker is invalid."""
    body = substr("content", instr("content", "\n") + 1)
    parsed_df = markers_df.select(
        "root",
        regexp_extract("content", _MARKER_HEADER_PATTERN, 1)
        .try_cast("timestamp")
        .alias("last_run"),
        documents.parse_document(body, ["exported", "skipped"]).alias("summary"),
    )
    summary = col("summary")
    exported = documents.get_field(summary, "exported", "array<variant>")
    skipped = documents.get_field(summary, "skipped", "array<variant>")
    is_valid = (
        col("last_run").isNotNull()
        & documents.is_valid_object(summary)
        & exported.isNotNull()
        & skipped.isNotNull()
    )
    exported_rows = aggregate(
        exported,
        lit(0).cast("long"),
        lambda total, table: total
        + zeroifnull(try_variant_get(table, "$.rows", "bigint")),
    )
    run = struct(
        "last_run",
        size(exported).alias("exported_tables"),
        size(skipped).alias("skipped_tables"),
        exported_rows.alias("exported_rows"),
    )
    return parsed_df.select(
        "root", lit(True).alias("has_marker"), when(is_valid, run).alias("run")
    )


def _parent_folder(path_col: str) -> Column:
    return left(path_col, length(path_col) - length(substring_index(path_col, "/", -1)))
