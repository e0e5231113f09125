"""Single-table exports: monthly partition overwrites for billing, snapshots for other tables."""

from monthlake.export.billing import BillingExport, export_billing, export_live_billing
from monthlake.export.config import ExportConfig
from monthlake.export.cutoff import NO_WINDOW, WHOLE_HISTORY, Cutoff
from monthlake.export.snapshot import export_snapshot

__all__ = [
    "NO_WINDOW",
    "WHOLE_HISTORY",
    "BillingExport",
    "Cutoff",
    "ExportConfig",
    "export_billing",
    "export_live_billing",
    "export_snapshot",
]
