"""Simulate a job crash at commit time, after its data files have been written."""

import itertools
from contextlib import contextmanager
from unittest import mock

import pytest

from shelfgauge.sources.files import Location
from shelfgauge.sources.store import Store


@contextmanager
def stopping_at_publish(commit_number=1, published=False):
    """Crash the block just before commit ``commit_number``, or just after it if ``published``."""
    original_rename = Location.rename_to
    attempts = itertools.count(1)

    def rename_or_fail(self, target):
        if next(attempts) != commit_number:
            return original_rename(self, target)
        if published:
            original_rename(self, target)
        raise OSError("simulated stop")

    with mock.patch.object(Location, "rename_to", rename_or_fail):
        with pytest.raises(Exception, match="simulated stop"):
            yield


def reopen_store(store):
    """Return a new ``Store`` at the same root to simulate a process restart."""
    return Store(store.spark, store.root)
