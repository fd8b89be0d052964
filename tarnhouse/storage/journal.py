"""A durable, append-only commit log of small JSON entries.

Jobs write their data first, then commit it by appending one entry. A job that stops before
committing has no visible effect. Concurrency is optimistic: if two jobs start from the same entry,
only one can commit.
"""

from __future__ import annotations

import json
from datetime import datetime, timezone

from tarnhouse.storage.files import Folder


class ConcurrentWriteError(RuntimeError):
    """Another writer committed first. Nothing was changed, so the job is safe to retry."""


class Journal:
    def __init__(self, folder: Folder):
        self._folder = folder
        self._known: dict[int, dict] = {}
        self._seen_length = 0

    def length(self) -> int:
        """Count the entries by exponential search, which relies on contiguous sequence numbers."""
        length, step = self._seen_length, 1
        while step:
            if self._folder.has(_file_name(length + step)):
                length, step = length + step, 2 * step
            else:
                step //= 2
        self._seen_length = length
        return length

    def entry(self, sequence_no: int) -> dict:
        """Return the entry at a 1-based position, including `sequence_no` and `written_at` (UTC)."""
        if sequence_no not in self._known:
            self._known[sequence_no] = json.loads(
                self._folder.read_text(_file_name(sequence_no))
            )
        return self._known[sequence_no]

    def entries(self, after: int = 0) -> list[dict]:
        return [self.entry(index + 1) for index in range(after, self.length())]

    def latest(self) -> dict | None:
        length = self.length()
        return self.entry(length) if length else None

    def append(self, entry: dict, after: int) -> dict:
        """Append an entry, provided that `after` is still the latest sequence number."""
        now = datetime.now(timezone.utc).replace(tzinfo=None)
        payload = json.dumps(
            {**entry, "sequence_no": after + 1, "written_at": now.isoformat()}
        )
        if not self._folder.create_text(_file_name(after + 1), payload):
            raise ConcurrentWriteError(
                f"{self._folder.path} was changed by another writer"
            )
        self._known[after + 1] = json.loads(payload)
        return self._known[after + 1]


def _file_name(sequence_no: int) -> str:
    return f"{sequence_no:010d}.json"
