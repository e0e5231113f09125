"""Enrich usage with a region column, which the billing table does not provide."""

from __future__ import annotations

import json
import logging
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, raise_error, when

from monthlake.functions.maps import constant_map
from monthlake.operators.joins import broadcast_if_small
from monthlake.sources import Source

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Regions:
    """The account's default region, with overrides keyed by workspace URL."""

    default: str | None
    by_url: Mapping[str, str] = field(default_factory=dict)

    @classmethod
    def parse(cls, metastore_id: str, region_map: str = "") -> Regions:
        """Parse a ``cloud:region:id`` metastore ID and a JSON object mapping URLs to regions.

        A map that is not a JSON object is treated as empty, so a typo cannot fail the billing export.
        """
        id_parts = metastore_id.split(":")
        return cls(
            id_parts[1] if len(id_parts) > 1 else None, _parse_region_map(region_map)
        )

    def workspaces_for(self, usage_df: DataFrame, source: Source) -> DataFrame | None:
        """Read the workspaces table if ``attach`` needs it for ``usage_df``; otherwise return None."""
        return source("workspaces") if self._applies_map(usage_df) else None

    def attach(
        self, usage_df: DataFrame, workspaces_df: DataFrame | None = None
    ) -> DataFrame:
        """Add or replace the ``region`` column, preserving all rows and other columns."""
        default_region = lit(self.default).cast("string")
        if not self._applies_map(usage_df):
            return usage_df.withColumn("region", default_region)
        if workspaces_df is None:
            raise ValueError(
                "a region map needs the workspaces table to resolve its URLs"
            )
        join_condition = col("workspace_id") == col("_mapped_workspace")
        lookup_df = broadcast_if_small(
            self._mapped_workspaces(workspaces_df), origin=workspaces_df
        )
        joined_df = usage_df.join(lookup_df, join_condition, "left")
        enriched_df = joined_df.withColumn(
            "region", coalesce("_mapped_region", default_region)
        )
        return enriched_df.drop("_mapped_workspace", "_mapped_region")

    def fill_in(self, usage_df: DataFrame, workspaces_df: DataFrame) -> DataFrame:
        """Add ``region`` only if the column is missing, so reports preserve exported regions."""
        return (
            usage_df
            if "region" in usage_df.columns
            else self.attach(usage_df, workspaces_df)
        )

    def _applies_map(self, usage_df: DataFrame) -> bool:
        return bool(self.by_url) and "workspace_id" in usage_df.columns

    def _mapped_workspaces(self, workspaces_df: DataFrame) -> DataFrame:
        """Build a region lookup with one row per mapped workspace to prevent join fan-out."""
        region = constant_map(self.by_url)[col("workspace_url")]
        unique_region = when(F.min(region) == F.max(region), F.min(region)).otherwise(
            raise_error("a workspace is listed under URLs of different regions")
        )
        return (
            workspaces_df.filter(col("workspace_url").isin(*self.by_url))
            .groupBy(col("workspace_id").alias("_mapped_workspace"))
            .agg(unique_region.alias("_mapped_region"))
        )


def _parse_region_map(raw_json: str) -> dict[str, str]:
    if not raw_json.strip():
        return {}
    try:
        return {
            url: str(region)
            for url, region in json.loads(raw_json).items()
            if region is not None
        }
    except (ValueError, AttributeError):
        log.warning(
            "the region map is not a JSON object, so all usage gets the default region"
        )
        return {}
