"""File system helpers for any Hadoop-compatible storage."""

import re
import uuid

from pyspark.sql import DataFrameWriter, SparkSession

SUCCESS_MARKER = "_SUCCESS"

_SEPARATOR = "\0"


class FileStore:
    """Manages small state files and output directories committed with a success marker."""

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._settings = spark._jsc.hadoopConfiguration()
        self._path = self._java("org.apache.hadoop.fs.Path")

    def exists(self, path: str) -> bool:
        """Return whether a file or directory exists."""
        fs, hadoop_path = self._locate(path)
        return fs.exists(hadoop_path)

    def absolute(self, path: str) -> str:
        """Return a fully qualified URI that the catalog and all processes resolve identically."""
        fs, hadoop_path = self._locate(path)
        return fs.makeQualified(hadoop_path).toString()

    def glob(self, pattern: str) -> list[str]:
        """List the paths that match a glob pattern, in lexicographic order."""
        fs, hadoop_path = self._locate(pattern)
        if not (statuses := fs.globStatus(hadoop_path)):
            return []
        # Join the paths in the JVM to avoid three Py4J calls per path.
        paths = self._java("org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
        joined = self._java("scala.Predef").genericWrapArray(paths).mkString(_SEPARATOR)
        return sorted(joined.split(_SEPARATOR))

    def extent(self, path: str) -> tuple[int, int]:
        """Return the total size in bytes and the file count of a file or directory tree."""
        fs, hadoop_path = self._locate(path)
        summary = fs.getContentSummary(hadoop_path)
        return summary.getLength(), summary.getFileCount()

    def last_number(self, prefix: str) -> int:
        """Return the greatest n for which the path ``<prefix><n>`` exists, or 0 if none does."""
        suffixes = (
            re.search(r"\d+$", path)[0] for path in self.glob(f"{prefix}*[0-9]")
        )
        return max(map(int, suffixes), default=0)

    def make_folder(self, path: str) -> None:
        """Create a directory and its parents if they do not exist."""
        fs, hadoop_path = self._locate(path)
        fs.mkdirs(hadoop_path)

    def create_new(self, path: str) -> bool:
        """Create an empty file; return False if it already exists."""
        fs, hadoop_path = self._locate(path)
        return fs.createNewFile(hadoop_path)

    def modified_at(self, path: str) -> float:
        """Return a file's modification time, in seconds since the epoch."""
        fs, hadoop_path = self._locate(path)
        return fs.getFileStatus(hadoop_path).getModificationTime() / 1000

    def read_text(self, path: str) -> str | None:
        """Return the content of a small file, or None if it does not exist."""
        fs, hadoop_path = self._locate(path)
        if not fs.exists(hadoop_path):
            return None
        stream = fs.open(hadoop_path)
        try:
            return bytes(stream.readAllBytes()).decode(errors="replace")
        finally:
            stream.close()

    def write_text(self, path: str, text: str) -> None:
        """Write a small file atomically, so that readers never see partial content."""
        fs, hadoop_path = self._locate(path)
        temp_path = self._path(hadoop_path.getParent(), f".draft-{uuid.uuid4().hex}")
        stream = fs.create(temp_path)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        rename_enum = self._java("org.apache.hadoop.fs.Options$Rename")
        options = self._spark.sparkContext._gateway.new_array(rename_enum, 1)
        options[0] = rename_enum.OVERWRITE
        context = self._java("org.apache.hadoop.fs.FileContext")
        context.getFileContext(fs.getUri(), self._settings).rename(
            temp_path, hadoop_path, options
        )

    def is_complete(self, directory: str) -> bool:
        """Return whether the directory has a success marker."""
        return self.exists(f"{directory}/{SUCCESS_MARKER}")

    def complete_folders(self, pattern: str) -> list[str]:
        """List the matching directories that have a success marker."""
        return [
            marker.rpartition("/")[0]
            for marker in self.glob(f"{pattern}/{SUCCESS_MARKER}")
        ]

    def mark_complete(self, directory: str) -> None:
        """Create the success marker, which a cluster's committer may be configured not to write."""
        self.create_new(f"{directory}/{SUCCESS_MARKER}")

    def write_once(self, writer: DataFrameWriter, directory: str) -> None:
        """Write a directory unless it is already committed, replacing any partial output."""
        if not self.is_complete(directory):
            self.set_aside(directory)
            writer.save(directory)
            self.mark_complete(directory)

    def publish(self, staging_dir: str, target_dir: str) -> None:
        """Replace the target with a fully written staging directory, or clear it if none exists."""
        self.set_aside(target_dir)
        if self.exists(staging_dir):
            self._move(staging_dir, target_dir)

    def set_aside(self, directory: str) -> None:
        """Move a directory, if it exists, into the sibling '_superseded', which Spark ignores."""
        if self.exists(directory):
            parent, _, name = directory.rpartition("/")
            self._move(directory, f"{parent}/_superseded/{name}-{uuid.uuid4().hex}")

    def _move(self, path: str, new_path: str) -> None:
        fs, target_path = self._locate(new_path)
        fs.mkdirs(target_path.getParent())
        if not fs.rename(self._path(path), target_path):
            raise OSError(f"Could not rename {path} to {new_path}.")

    def _java(self, class_name: str):
        return getattr(self._spark._jvm, class_name)

    def _locate(self, path: str):
        hadoop_path = self._path(path)
        return hadoop_path.getFileSystem(self._settings), hadoop_path
