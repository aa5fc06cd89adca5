"""Retention cleanup for table versions superseded by a running job."""

from __future__ import annotations

from collections import deque

from brocante.sources import files
from brocante.sources.store import Batch


class RetentionCleaner:
    """Deletes paths written by the current job run ``grace`` batches after they are superseded.

    The grace period lets in-flight reads finish. Data from earlier runs or other tools is never deleted.
    """

    def __init__(self, grace: int) -> None:
        self._grace = grace
        self._made: set[str] = set()
        self._superseded: deque[list[str]] = deque()

    def after(self, batch: Batch) -> None:
        """Record a committed batch and delete paths whose grace period has expired."""
        self._made.update(batch.made)
        self._superseded.append(
            [
                new_path
                for old_path, new_path in batch.superseded.items()
                if old_path in self._made
            ]
        )
        self._made.difference_update(batch.superseded)
        while len(self._superseded) > self._grace:
            for path in self._superseded.popleft():
                files.remove(batch.store.spark, path)
