"""File and directory operations on any file system Spark is configured to access."""

import re
import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager

from pyspark.sql import SparkSession


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that the path matches literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


class Storage:
    """A wrapper around the Hadoop FileSystem API that takes string paths.

    Deleting arbitrary paths is deliberately unsupported. Only the uniquely named directories created by this class
    are ever removed.
    """

    def __init__(self, spark: SparkSession) -> None:
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        self._configuration = spark._jsparkSession.sessionState().newHadoopConf()

    def qualify(self, path: str) -> str:
        """Return the fully qualified path, including its scheme, for use in executor tasks."""
        return self._resolve(path)[1].toString()

    def exists(self, path: str) -> bool:
        fs, fs_path = self._resolve(path)
        return fs.exists(fs_path)

    def is_file(self, path: str) -> bool:
        fs, fs_path = self._resolve(path)
        return fs.isFile(fs_path)

    def size(self, path: str) -> int:
        """Return the size in bytes of a file, or of all files under a directory."""
        fs, fs_path = self._resolve(path)
        return fs.getContentSummary(fs_path).getLength()

    def glob(self, pattern: str) -> list[str]:
        """Return the sorted, fully qualified paths that match a glob pattern."""
        fs, fs_path = self._resolve(pattern)
        return sorted(
            status.getPath().toString() for status in fs.globStatus(fs_path) or []
        )

    def data_files(self, pattern: str) -> list[str]:
        """Return the full paths of matching files and files directly in matching directories, skipping hidden files."""
        fs, fs_path = self._resolve(pattern)
        statuses = []
        for match in fs.globStatus(fs_path) or []:
            statuses.extend(
                [match] if match.isFile() else fs.listStatus(match.getPath())
            )
        files = [status.getPath().toString() for status in statuses if status.isFile()]
        return [
            file for file in files if not file.rpartition("/")[2].startswith(("_", "."))
        ]

    def names(self, directory: str, pattern: str = "*") -> list[str]:
        """Return the sorted names of a directory's matching entries, or an empty list if it doesn't exist."""
        return [
            path.rpartition("/")[2]
            for path in self.glob(f"{escape_glob(directory)}/{pattern}")
        ]

    def make_folder(self, path: str) -> None:
        fs, fs_path = self._resolve(path)
        if not fs.mkdirs(fs_path):
            raise OSError(f"Cannot create {path}")

    def move(self, source: str, target: str) -> None:
        """Rename a file or directory, failing if the target already exists."""
        fs, fs_path = self._resolve(target)
        if fs.exists(fs_path):
            raise FileExistsError(target)
        fs.mkdirs(fs_path.getParent())
        if not fs.rename(self._hadoop_path(source), fs_path):
            raise OSError(f"Cannot move {source} to {target}")

    def read_text(self, path: str) -> str:
        fs, fs_path = self._resolve(path)
        with closing(fs.open(fs_path)) as stream:
            return stream.readAllBytes().decode()

    def write_text(self, path: str, text: str) -> None:
        """Write a small text file, failing if it already exists."""
        fs, fs_path = self._resolve(path)
        with closing(fs.create(fs_path, False)) as stream:
            stream.write(text.encode())

    @contextmanager
    def temporary_folder(self, prefix: str) -> Iterator[str]:
        """Create a directory named ``prefix`` plus a random suffix, and delete it when the context exits."""
        directory = self._new_folder(prefix)
        fs, fs_path = self._resolve(directory)
        try:
            yield directory
        finally:
            fs.delete(fs_path, True)

    def session_folder(self, prefix: str) -> str:
        """Create a directory named ``prefix`` plus a random suffix, and delete it when the application exits."""
        directory = self._new_folder(prefix)
        fs, fs_path = self._resolve(directory)
        fs.deleteOnExit(fs_path)
        return directory

    def _new_folder(self, prefix: str) -> str:
        directory = prefix + uuid.uuid4().hex
        self.make_folder(directory)
        return directory

    def _resolve(self, path: str):
        fs_path = self._hadoop_path(path)
        fs = fs_path.getFileSystem(self._configuration)
        return fs, fs.makeQualified(fs_path)
