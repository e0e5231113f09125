"""Detect partition folders left missing by an interrupted overwrite.

Spark overwrites a partition by deleting its folder and then moving the new one into place. A read
between those steps, or after a crash at that point, would silently return incomplete data.
"""

from collections.abc import Iterable, Iterator
from contextlib import contextmanager

from monthlake.storage.folders import Folder

_EXPECTED_FILE = "_expected.json"


class IncompleteTableError(RuntimeError):
    """Raised when a table is incomplete because a write is in progress or was interrupted."""


@contextmanager
def swapping(table: Folder, subfolders: Iterable[str]) -> Iterator[None]:
    """Record the ``subfolders`` that must still exist after the overwrite run in this context."""
    table.write_json(
        _EXPECTED_FILE, {"folders": sorted({*subfolders, *find_missing_folders(table)})}
    )
    yield
    table.write_json(_EXPECTED_FILE, {"folders": find_missing_folders(table)})


def find_missing_folders(table: Folder) -> list[str]:
    """Return the subfolders that an overwrite deleted and that have not been recreated yet."""
    expected = table.read_json(_EXPECTED_FILE).get("folders", [])
    return [name for name in expected if not table.has(name)]
