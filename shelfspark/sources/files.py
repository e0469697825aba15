"""Read and write small text files on any Hadoop-compatible file system.

PySpark has no public file API, so this is the only module that uses the JVM gateway.
"""

from uuid import uuid4

from py4j.java_gateway import get_java_class
from pyspark.sql import SparkSession


class Folder:
    """A directory that may not exist yet. File names are resolved relative to it."""

    def __init__(self, spark: SparkSession, path: str):
        self._hadoop = spark._jvm.org.apache.hadoop.fs
        self._hadoop_path = self._hadoop.Path
        root_path = self._hadoop_path(path)
        self._files = root_path.getFileSystem(spark._jsc.hadoopConfiguration())
        # Jobs identify their earlier writes by path, so normalise it to its fully qualified form.
        self.path = self._files.makeQualified(root_path).toString()

    def _locate(self, name: str):
        return self._hadoop_path(f"{self.path}/{name}")

    def has(self, name: str) -> bool:
        """Return whether a file or directory exists."""
        return self._files.exists(self._locate(name))

    def names_in(self, folder: str = "") -> list[str]:
        """Return the sorted entry names in a directory, or an empty list if it does not exist."""
        entries = (
            self._files.listStatus(self._locate(folder)) if self.has(folder) else []
        )
        return sorted(entry.getPath().getName() for entry in entries)

    def bytes_in(self, folder: str) -> int:
        """Return the total size in bytes of all files in a directory."""
        return self._files.getContentSummary(self._locate(folder)).getLength()

    def read_text(self, name: str) -> str:
        """Read a file as UTF-8 text."""
        stream = self._files.open(self._locate(name))
        try:
            return stream.readAllBytes().decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Create a text file atomically. Raise ``FileExistsError`` if it already exists."""
        temp_path = None if self.has(name) else self._draft(self._files, name, text)
        if self.has(name) or not self._files.rename(temp_path, self._locate(name)):
            raise FileExistsError(f"{self.path}/{name} already exists")

    def switch_text(self, name: str, text: str) -> None:
        """Replace a text file atomically, so readers never see a partial write."""
        # Bypass checksums: a local checksum sidecar cannot be replaced atomically with its file.
        has_checksums = get_java_class(self._hadoop.ChecksumFileSystem).isInstance(
            self._files
        )
        fs = self._files.getRawFileSystem() if has_checksums else self._files
        temp_path = self._draft(fs, name, text)
        target_path = self._locate(name)
        if not fs.rename(temp_path, target_path):
            context = self._hadoop.FileContext.getFileContext(fs.getUri(), fs.getConf())
            # Some file systems require Rename.OVERWRITE to rename onto an existing file.
            context.rename(
                temp_path, target_path, self._hadoop.Options.Rename.values()[1:2]
            )

    def _draft(self, fs, name: str, text: str):
        temp_path = self._locate(f"{name}.{uuid4().hex}.draft")
        stream = fs.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        return temp_path
