"""Storage layout shared by exporters and readers.

TARGET/org=ORG/cloud=CLOUD/source=system_tables/      export root for one organisation
    _SUCCESS                                          marker for the last successful run
    table=NAME/*.parquet                              table snapshot
    table=billing_usage/year=YYYY/month=MM/*.parquet  monthly partition, with its manifest.json
"""

from datetime import date

SOURCE_FOLDER = "source=system_tables"
TABLE_LEVEL = "table"
BILLING_TABLE = "billing_usage"
MANIFEST_FILE = "manifest.json"
MARKER_FILE = "_SUCCESS"


def export_root(target: str, org: str, cloud: str) -> str:
    """Return the export root path for an organisation and cloud."""
    return f"{target}/org={org}/cloud={cloud}/{SOURCE_FOLDER}"


def table_path(root: str, table: str) -> str:
    """Return the path of an exported table."""
    return f"{root.rstrip('/')}/{TABLE_LEVEL}={table}"


def month_path(month: date) -> str:
    """Return a month's partition path, relative to its table."""
    return f"year={month.year:04d}/month={month.month:02d}"
