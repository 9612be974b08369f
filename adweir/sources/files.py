"""File operations on any Hadoop-compatible file system accessible to Spark."""

import json
import logging
from collections.abc import Callable
from typing import Any
from uuid import uuid4

from py4j.java_gateway import JavaObject, is_instance_of
from pyspark.sql import SparkSession

# By default, the file stream source silently skips files over a week older than the newest file.
UNLIMITED_FILE_AGE_OPTIONS = {"maxFileAge": "365000d"}

_log = logging.getLogger(__name__)
_STAGING_PREFIX = "_draft-"
_METADATA_FILE = "_note.json"


class HadoopFileSystem:
    """Wrapper around the Hadoop FileSystem API that uses the session's config and credentials."""

    def __init__(self, spark: SparkSession):
        self._hadoop = spark._jvm.org.apache.hadoop.fs
        self._gateway = spark.sparkContext._gateway
        self._settings = spark._jsc.hadoopConfiguration()

    def exists(self, path: str) -> bool:
        """Return whether a file or directory exists at the path."""
        fs, hadoop_path = self._locate(path)
        return fs.exists(hadoop_path)

    def uri(self, path: str) -> str:
        """Return the fully qualified URI of a path, for non-Hadoop readers."""
        fs, hadoop_path = self._locate(path)
        return fs.makeQualified(hadoop_path).toUri().toString()

    def make_folder(self, path: str) -> None:
        """Create a directory and its parents if they don't exist."""
        fs, hadoop_path = self._locate(path)
        fs.mkdirs(hadoop_path)

    def file_names(self, directory: str) -> list[str]:
        """Return sorted file names (non-recursive), or an empty list if the directory is missing."""
        return sorted(
            e.getPath().getName() for e in self._entries(directory) if e.isFile()
        )

    def has_match(self, pattern: str) -> bool:
        """Return whether any path matches the glob pattern."""
        fs, hadoop_path = self._locate(pattern)
        return bool(fs.globStatus(hadoop_path))

    def folder_names(self, directory: str) -> list[str]:
        """Return sorted non-staging subdirectory names, or an empty list if the directory is missing."""
        names = [
            e.getPath().getName() for e in self._entries(directory) if e.isDirectory()
        ]
        return sorted(name for name in names if not name.startswith(_STAGING_PREFIX))

    def move(self, source: str, target: str) -> None:
        """Rename a file or directory within one file system, failing if the target exists."""
        fs, source_path = self._locate(source)
        target_path = self._hadoop.Path(target)
        if fs.exists(target_path):
            raise FileExistsError(target)
        if not self._for_names(fs, source, target).rename(source_path, target_path):
            raise OSError(f"could not move {source} to {target}")

    def copy(self, source: str, target: str) -> None:
        """Copy a file via a staging path so that readers never see a partial copy."""
        staging_path = _new_staging_path(target)
        fs, source_path = self._locate(source)
        source_fs_and_path = self._for_names(fs, source), source_path
        self._hadoop.FileUtil.copy(
            *source_fs_and_path, *self._locate(staging_path), False, self._settings
        )
        self.move(staging_path, target)

    def write_bytes(self, path: str, content: bytes) -> None:
        """Write a small file, failing if it already exists."""
        fs, hadoop_path = self._locate(path)
        stream = fs.create(hadoop_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()

    def write_once(self, directory: str, write_fn: Callable[[str], None]) -> bool:
        """Run ``write_fn`` on a staging path and rename it; return False if ``directory`` exists.

        On file systems with atomic renames, readers never see partial output, and retrying after
        a failure neither duplicates nor deletes data.
        """
        if self.exists(directory):
            _log.warning("keeping %s, which an earlier attempt wrote", directory)
            return False
        staging_path = _new_staging_path(directory)
        write_fn(staging_path)
        self.move(staging_path, directory)
        return True

    def write_note(self, directory: str, metadata: Any) -> bool:
        """Create a directory containing a small JSON metadata file, using :meth:`write_once`."""
        content = json.dumps(metadata).encode()
        return self.write_once(
            directory,
            lambda staging_path: self.write_bytes(
                f"{staging_path}/{_METADATA_FILE}", content
            ),
        )

    def read_note(self, directory: str) -> Any:
        """Read the JSON metadata that :meth:`write_note` stored in a directory."""
        fs, hadoop_path = self._locate(f"{directory}/{_METADATA_FILE}")
        stream = fs.open(hadoop_path)
        try:
            return json.loads(stream.readAllBytes())
        finally:
            stream.close()

    def remove(self, path: str) -> None:
        """Delete a directory recursively. Use only on scratch directories the caller just created."""
        fs, hadoop_path = self._locate(path)
        fs.delete(hadoop_path, True)

    def remove_at_exit(self, path: str) -> None:
        """Like :meth:`remove`, but deferred until the application exits."""
        fs, hadoop_path = self._locate(path)
        fs.deleteOnExit(hadoop_path)

    def _entries(self, directory: str) -> list:
        fs, hadoop_path = self._locate(directory)
        return list(fs.listStatus(hadoop_path)) if fs.exists(hadoop_path) else []

    def _locate(self, path: str) -> tuple:
        hadoop_path = self._hadoop.Path(path)
        return hadoop_path.getFileSystem(self._settings), hadoop_path

    def _for_names(self, fs: JavaObject, *paths: str) -> JavaObject:
        """Use the raw file system for names with a colon, as Hadoop can't build their checksum paths."""
        has_colon = any(":" in path.rpartition("/")[2] for path in paths)
        if has_colon and is_instance_of(
            self._gateway, fs, self._hadoop.ChecksumFileSystem
        ):
            return fs.getRawFileSystem()
        return fs


def _new_staging_path(path: str) -> str:
    return f"{path.rpartition('/')[0]}/{_STAGING_PREFIX}{uuid4().hex}"
