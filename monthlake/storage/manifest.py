"""Manifest describing the published data files of a billing month."""

from __future__ import annotations

import json
from dataclasses import dataclass
from datetime import date

from pyspark.sql.types import ArrayType

from monthlake.periods import parse_period, period_name
from monthlake.schemas import INT, LONG, STRING, struct

# Schema of manifest.json. Downstream readers depend on these keys.
MANIFEST_SCHEMA = struct(
    assemblyId=STRING,
    billing_period=STRING,
    table=STRING,
    run_ts=STRING,
    lookback_days=INT,
    date_range=struct(**{"from": STRING, "to": STRING}),
    row_count=LONG,
    dataFiles=ArrayType(struct(month=STRING, paths=ArrayType(STRING), row_count=LONG)),
)


@dataclass(frozen=True)
class MonthContents:
    """A set of data files for one month, with their row count and date range."""

    month: date
    paths: tuple[str, ...]
    row_count: int
    date_from: date
    date_to: date

    @classmethod
    def empty(cls, month: date) -> MonthContents:
        """Return contents with no files or rows, which tells readers to clear the month."""
        return cls(month, (), 0, month, month)

    def plus(self, other: MonthContents) -> MonthContents:
        """Return these contents combined with the additional files in ``other``."""
        if not self.paths:
            return other
        return MonthContents(
            self.month,
            self.paths + other.paths,
            self.row_count + other.row_count,
            min(self.date_from, other.date_from),
            max(self.date_to, other.date_to),
        )


@dataclass(frozen=True)
class Manifest:
    """A published version of a month. Readers reload the month when ``assembly_id`` changes."""

    assembly_id: str
    table: str
    run_ts: str
    lookback_days: int
    contents: MonthContents

    @property
    def period(self) -> str:
        """The billing period, formatted as yyyy-MM."""
        return period_name(self.contents.month)

    @property
    def retracted(self) -> bool:
        """Whether all of the month's rows have been removed."""
        return not self.contents.paths

    def to_json(self) -> str:
        """The text of manifest.json."""
        contents = self.contents
        files = {
            "month": self.period,
            "paths": contents.paths,
            "row_count": contents.row_count,
        }
        return json.dumps(
            {
                "assemblyId": self.assembly_id,
                "billing_period": self.period,
                "table": self.table,
                "run_ts": self.run_ts,
                "lookback_days": self.lookback_days,
                "date_range": {
                    "from": contents.date_from.isoformat(),
                    "to": contents.date_to.isoformat(),
                },
                "row_count": contents.row_count,
                "dataFiles": [] if self.retracted else [files],
            }
        )

    @classmethod
    def from_json(cls, text: str) -> Manifest | None:
        """Parse a manifest from JSON, or return None if it is malformed."""
        try:
            payload = json.loads(text)
            contents = MonthContents(
                parse_period(payload["billing_period"]),
                tuple(
                    path for entry in payload["dataFiles"] for path in entry["paths"]
                ),
                int(payload["row_count"]),
                date.fromisoformat(payload["date_range"]["from"]),
                date.fromisoformat(payload["date_range"]["to"]),
            )
            return cls(
                payload["assemblyId"],
                payload["table"],
                payload["run_ts"],
                payload["lookback_days"],
                contents,
            )
        except (ValueError, KeyError, TypeError):
            return None
