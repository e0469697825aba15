"""Fault injection for failing a job at a chosen write."""

from collections.abc import Iterator
from contextlib import contextmanager
from itertools import count
from unittest.mock import patch

from shelfspark.sources.versions import Version, VersionLog


class Stopped(Exception):
    """Raised to simulate a job failure."""


@contextmanager
def stop_at_write(number: int) -> Iterator[None]:
    """Fail the given write (1-based) after its files are written but before it is published."""
    write_counter = count(1)
    original_publish = VersionLog.publish

    def publish_or_fail(log: VersionLog, version: Version) -> None:
        if next(write_counter) == number:
            raise Stopped
        original_publish(log, version)

    with patch.object(VersionLog, "publish", publish_or_fail):
        yield
