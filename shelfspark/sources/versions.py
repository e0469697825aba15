"""Transaction log that records the data folders in each version of a table or report."""

import json
from bisect import bisect_left
from dataclasses import asdict, dataclass, field

from pyspark.sql import SparkSession

from shelfspark.sources.files import Folder


class ConcurrentWriteError(RuntimeError):
    """Another job committed a version while this one was writing."""


@dataclass(frozen=True)
class Version:
    """A committed snapshot: data folders, a note and each idempotent writer's last transaction."""

    number: int = -1
    folders: list[str] = field(default_factory=list)
    note: str | None = None
    progress: dict[str, int] = field(default_factory=dict)


class VersionLog:
    """A log of numbered JSON files under ``<path>/_log``, on any Hadoop-compatible file system.

    Data is written to a new folder before its log entry is committed. If a job fails in between,
    the previous version remains current.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.folder = Folder(spark, path)

    def numbers(self) -> range:
        """Return the committed version numbers, which are contiguous from 0.

        The latest is found by binary search, as a stream creates too many entries to list each time.
        """
        upper_bound = 1
        while self.folder.has(_log_entry_path(upper_bound - 1)):
            upper_bound *= 2
        candidates = range(upper_bound // 2, upper_bound - 1)
        num_committed = bisect_left(
            candidates, True, key=lambda n: not self.folder.has(_log_entry_path(n))
        )
        return range(candidates.start + num_committed)

    def version(self, number: int) -> Version:
        """Read the log entry for a committed version."""
        if not self.folder.has(_log_entry_path(number)):
            raise LookupError(f"{self.folder.path} has no version {number}")
        return Version(**json.loads(self.folder.read_text(_log_entry_path(number))))

    def latest(self) -> Version:
        """Return the latest version, or an empty one numbered -1 if there is none yet."""
        numbers = self.numbers()
        return self.version(numbers[-1]) if numbers else Version()

    def publish(self, version: Version) -> None:
        """Commit a version atomically."""
        try:
            self.folder.create_text(
                _log_entry_path(version.number), json.dumps(asdict(version), indent=1)
            )
        except FileExistsError as error:
            raise ConcurrentWriteError(str(error)) from error


def _log_entry_path(number: int) -> str:
    return f"_log/{number:08d}.json"
