"""Default values for query parameters."""

from datetime import datetime, timezone

# Default as-of timestamp, fixed so that calls without arguments are reproducible. The CLI and any
# export with an explicit target use the current time instead.
AS_OF = datetime(2025, 6, 15, 18, tzinfo=timezone.utc)

# Lookback window for metric and event snapshots and the reports built on them.
METRIC_LOOKBACK_DAYS = 30

# A month is re-exported if any of its records were ingested within this many days.
CORRECTION_LOOKBACK_DAYS = 7

# Sample metastore ID for previews and trial runs. Never used as a fallback for real exports.
METASTORE_ID = "aws:us-east-1:m1"
