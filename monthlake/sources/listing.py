"""List exported files on storage systems that do not provide inventory reports."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat, lit, substring_index

from monthlake.schemas import LAKE_LISTING
from monthlake.session import create_small_dataframe
from monthlake.storage.folders import Folder
from monthlake.storage.layout import MANIFEST_FILE, MARKER_FILE, SOURCE_FOLDER


def list_export_files(spark: SparkSession, root: str) -> DataFrame:
    """List the data files, manifests and success marker under an export root as ``lake_listing`` rows.

    Content is read only for manifests and the marker. Paths are prefixed with ``root`` verbatim to
    match the paths in manifests. Spark's file listing skips the marker, so its ``modified_time`` is null.
    """

    def list_files(pattern: str, content: Column) -> DataFrame:
        reader = spark.read.format("binaryFile").option("recursiveFileLookup", True)
        relative_path = substring_index("path", f"/{SOURCE_FOLDER}/", -1)
        return reader.load(root, pathGlobFilter=pattern).select(
            concat(lit(f"{root}/"), relative_path).alias("path"),
            col("length").alias("size_bytes"),
            col("modificationTime").alias("modified_time"),
            content.cast("string").alias("content"),
        )

    text = Folder(spark, root).read_text(MARKER_FILE)
    marker_rows = (
        []
        if text is None
        else [(f"{root}/{MARKER_FILE}", len(text.encode()), None, text)]
    )
    return (
        list_files("*.parquet", lit(None))
        .unionByName(list_files(MANIFEST_FILE, col("content")))
        .unionByName(create_small_dataframe(spark, marker_rows, LAKE_LISTING))
    )
