"""Versioned output folders that isolate readers from in-progress writes.

Each write goes to a new folder (`v000001`, `v000002`, ...) and is committed by a marker file next
to it, such as `v000002.json`. An interrupted write leaves no marker and is ignored.
"""

import json
import re
from collections.abc import Iterable
from typing import Any

from pyspark.sql import SparkSession

from epiloom.sources.files import Folder

# A version's `name`, plus any metadata that its writer recorded for readers.
CommitMarker = dict[str, Any]

_VERSION_ENTRY_PATTERN = re.compile(r"v([0-9]+)(\.json)?")


class VersionStore:
    """Tracks the versions of one table or fitted model. Assumes a single writer at a time."""

    def __init__(self, spark: SparkSession, path: str):
        self._folder = Folder(spark, path)
        self.path = self._folder.path

    def next_name(self) -> str:
        """Return the next version's folder name, skipping any left by uncommitted writes."""
        return _format_version(
            max((number for number, _ in self._entries()), default=0) + 1
        )

    def folder(self, name: str) -> str:
        """Return the path of a version's data folder."""
        return f"{self.path}/{name}"

    def publish(self, name: str, **metadata: Any) -> None:
        """Commit a fully written version as the current one, storing `metadata` in its marker."""
        self._folder.create_text(f"{name}.json", json.dumps({"name": name, **metadata}))

    def marker(self, name: str) -> CommitMarker | None:
        """Return a version's commit marker, or None if it was not committed."""
        file_name = f"{name}.json"
        return (
            json.loads(self._folder.read_text(file_name))
            if self._folder.has(file_name)
            else None
        )

    def current(self) -> CommitMarker | None:
        """Return the marker of the latest committed version, if any."""
        latest = max(
            (number for number, is_marker in self._entries() if is_marker), default=None
        )
        return self.marker(_format_version(latest)) if latest else None

    def older_than(self, name: str) -> list[str]:
        """Return the names of the version folders older than `name`, committed or not."""
        numbers = {number for number, is_marker in self._entries() if not is_marker}
        return [
            _format_version(number)
            for number in sorted(numbers)
            if number < int(name[1:])
        ]

    def _entries(self) -> Iterable[tuple[int, bool]]:
        matches = filter(
            None, map(_VERSION_ENTRY_PATTERN.fullmatch, self._folder.names())
        )
        return [(int(match[1]), bool(match[2])) for match in matches]


def _format_version(number: int) -> str:
    return f"v{number:06d}"
