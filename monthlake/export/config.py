"""Export run configuration, validated before any data is written."""

from dataclasses import dataclass, field
from datetime import date, datetime, timezone
from functools import cached_property
from typing import Any
from urllib.parse import urlsplit

from pyspark.sql import SparkSession

from monthlake import defaults, periods
from monthlake.operators.regions import Regions
from monthlake.storage.layout import export_root
from monthlake.storage.retry import RetryPolicy
from monthlake.storage.scratch import work_folder

CLOUDS = ("aws", "azure", "gcp")

# Object store URIs require a bucket or container; file system URIs only need an absolute path.
OBJECT_STORES = ("s3", "s3a", "gs", "abfs", "abfss", "wasbs")
FILE_SYSTEMS = ("", "file", "hdfs", "viewfs")


@dataclass(frozen=True)
class ExportConfig:
    """Destination and lookback settings for an export run.

    Attributes:
        target: Base location of the lake, as a bucket URI or absolute path.
        metastore_id: ``cloud:region:id``; its region is the default for unmapped usage.
        org: The organisation that owns the tables.
        cloud: The account's cloud provider.
        lookback: Lookback days recorded in manifests and summaries. Not used to filter rows.
        metric_lookback: Days of metrics and events to include in snapshots.
        backfill_months: Number of calendar months of billing to export, including the current one.
            0 selects the daily incremental mode, which resumes from the lake's watermark.
        correction_lookback: Re-export an older month if it received a record within this many days.
            0 disables correction detection.
        region_map: JSON object mapping workspace URLs to regions, for multi-region accounts.
        retained_from: The first month the source fully retains, if it has a retention limit.
            Earlier months are never overwritten; a repair appends their corrections instead.
        run_time: The run timestamp. All cutoffs are derived from its UTC date.
        retry: Retry policy for each write.
    """

    target: str
    metastore_id: str
    org: str = "1"
    cloud: str = "aws"
    lookback: int = 3
    metric_lookback: int = defaults.METRIC_LOOKBACK_DAYS
    backfill_months: int = 0
    correction_lookback: int = defaults.CORRECTION_LOOKBACK_DAYS
    region_map: str = "{}"
    retained_from: date | None = None
    run_time: datetime = field(default_factory=lambda: datetime.now(timezone.utc))
    retry: RetryPolicy = field(default_factory=RetryPolicy)

    def __post_init__(self) -> None:
        object.__setattr__(self, "target", self.target.strip().rstrip("/"))
        object.__setattr__(self, "org", self.org.strip())
        object.__setattr__(self, "cloud", self.cloud.strip().lower())
        if errors := self._problems():
            raise ValueError("; ".join(errors))

    @property
    def root(self) -> str:
        """The root folder containing the table folders and the success marker."""
        return export_root(self.target, self.org, self.cloud)

    @property
    def run_day(self) -> date:
        """The UTC date of the run."""
        return periods.run_day(self.run_time)

    @property
    def metric_cutoff(self) -> date:
        """The earliest date included in metric and event snapshots."""
        return periods.lookback_start_date(self.run_time, self.metric_lookback)

    @property
    def correction_cutoff(self) -> date | None:
        """The earliest ingestion date checked for corrections, or None if detection is disabled."""
        if not self.correction_lookback:
            return None
        return periods.lookback_start_date(self.run_time, self.correction_lookback)

    @cached_property
    def regions(self) -> Regions:
        """The default region and the parsed region map."""
        return Regions.parse(self.metastore_id, self.region_map)

    def _problems(self) -> list[str]:
        rules = [
            (
                "target",
                _is_supported_target(self.target),
                "a bucket URI or an absolute path",
            ),
            (
                "metastore_id",
                bool(self.metastore_id),
                "the account's own, as cloud:region:id",
            ),
            (
                "org",
                self.org != "" and "/" not in self.org,
                "non-empty and free of slashes",
            ),
            ("cloud", self.cloud in CLOUDS, f"one of {', '.join(CLOUDS)}"),
            ("lookback", self.lookback >= 1, "at least 1"),
            ("metric_lookback", self.metric_lookback >= 1, "at least 1"),
            ("backfill_months", self.backfill_months >= 0, "at least 0"),
            ("correction_lookback", self.correction_lookback >= 0, "at least 0"),
            (
                "retained_from",
                (self.retained_from or date.min).day == 1,
                "the first of a month",
            ),
            ("run_time", self.run_time.tzinfo is not None, "given with a time zone"),
        ]
        return [
            f"{name} must be {requirement}, but is {getattr(self, name)!r}"
            for name, is_valid, requirement in rules
            if not is_valid
        ]


def build_export_config(
    spark: SparkSession,
    target: str | None = None,
    as_of: datetime | None = None,
    **parameters: Any,
) -> ExportConfig:
    """Build the config for an export to ``target``, or for a trial run in a work folder if omitted.

    A real run requires ``metastore_id`` and defaults to the current time. Only a trial run falls
    back to the sample account. Parameters set to None are ignored.
    """
    overrides = {name: value for name, value in parameters.items() if value is not None}
    if target is None:
        overrides = {"metastore_id": defaults.METASTORE_ID} | overrides
        return ExportConfig(
            work_folder(spark, "lake"), run_time=as_of or defaults.AS_OF, **overrides
        )
    run_time = as_of or datetime.now(timezone.utc)
    return ExportConfig(
        target, overrides.pop("metastore_id", ""), run_time=run_time, **overrides
    )


def _is_supported_target(target: str) -> bool:
    uri = urlsplit(target)
    if uri.scheme in OBJECT_STORES:
        return bool(uri.netloc)
    return uri.scheme in FILE_SYSTEMS and uri.path.startswith("/")
