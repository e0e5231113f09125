"""Daily export orchestration: table selection, failure handling and run summaries."""

from monthlake.plans.daily import DAILY_PLAN, TableExport
from monthlake.plans.run import ExportFailed, run_export
from monthlake.plans.summary import Outcome, RunSummary

__all__ = [
    "DAILY_PLAN",
    "ExportFailed",
    "Outcome",
    "RunSummary",
    "TableExport",
    "run_export",
]
