"""Versioned directories on any Hadoop-compatible file system.

Each write creates a new version that is committed only once its completion marker exists, so interrupted
writes are invisible to readers and a rerun supersedes the earlier output. A hint file points to a recent
version, so the cost of finding the current one does not grow with the number of versions.
"""

import json
import logging
import re
import uuid
from contextlib import closing, suppress

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession

COMPLETION_MARKER = "_COMPLETE"
LATEST_VERSION_HINT = "_LATEST"
_VERSION_PATTERN = re.compile(r"v\d{8}")
_log = logging.getLogger(__name__)


class Folder:
    """A directory on HDFS, an object store or the local disk."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self._location = spark._jvm.org.apache.hadoop.fs.Path(self.path)
        self._files = self._location.getFileSystem(spark._jsc.hadoopConfiguration())
        self._own_names: set[str] = set()

    def exists(self) -> bool:
        """Return whether the path is an existing directory."""
        return self._files.isDirectory(self._location)

    def versions(self) -> list[str]:
        """List all version names, committed or not, newest first."""
        entries = self._files.listStatus(self._location) if self.exists() else []
        return sorted(
            filter(
                _VERSION_PATTERN.fullmatch, (e.getPath().getName() for e in entries)
            ),
            reverse=True,
        )

    def next_version(self) -> str:
        """Return the version name that follows all existing versions, committed or not."""
        versions = self._recent_versions()
        return _next_version(versions[0] if versions else "v0")

    def latest_version(self) -> str | None:
        """Return the name of the latest committed version, or None if there is none."""
        return next(
            (
                name
                for name in self._recent_versions()
                if self._files.exists(self._marker(name))
            ),
            None,
        )

    def finish(self, version: str, metadata: dict) -> None:
        """Atomically commit a written version, storing a small metadata record in its completion marker."""
        marker = self._marker(version)
        temp_marker = marker.suffix(".draft")
        self._write(temp_marker, json.dumps(metadata))
        if not self._files.rename(temp_marker, marker):
            raise OSError(f"Could not finish {self.path}/{version}")
        self._announce(version)

    def commit_after(self, base_version: str | None, metadata: dict) -> str | None:
        """Commit metadata as the version after ``base_version``; return None if another writer committed first.

        A staging directory is renamed to the version, which cannot overwrite a directory containing a marker.
        This requires atomic directory renames, which HDFS and POSIX provide but plain S3 does not.
        """
        version = _next_version(base_version or "v0")
        writer_id = uuid.uuid4().hex
        while self._files.exists(self._child(version)) and not self._files.exists(
            self._marker(version)
        ):
            version = _next_version(version)
        staging_dir = self.own_name(f"_draft-{writer_id}")
        self._write(
            self._marker(staging_dir), json.dumps(metadata | {"writer": writer_id})
        )
        self._files.rename(self._child(staging_dir), self._child(version))
        if self.notes(version).get("writer") != writer_id:
            # If the rename target exists, the staging directory either stays in place or is moved inside it.
            for leftover_dir in (
                staging_dir,
                self.own_name(f"{version}/{staging_dir}"),
            ):
                self.remove_own(leftover_dir)
            return None
        self._announce(version)
        return self.own_name(version)

    def notes(self, version: str) -> dict:
        """Return the commit metadata of a version."""
        return json.loads(self._read(self._marker(version)))

    def own_name(self, name: str) -> str:
        """Register a new subdirectory as owned by this instance, which allows the instance to delete it."""
        self._own_names.add(name)
        return name

    def remove_own(self, name: str) -> None:
        """Delete a subdirectory registered with ``own_name``."""
        self._own_names.remove(name)
        self._files.delete(self._child(name), True)

    def clear_notes(self, version: str) -> None:
        """Clear the metadata of an owned, superseded commit. Its name stays reserved so slow writers can't claim it."""
        self._own_names.remove(version)
        self._write(self._marker(version), "{}")

    def _recent_versions(self) -> list[str]:
        """Return the hinted and later versions, newest first. Fall back to a full listing without a valid hint."""
        hint_path = self._child(LATEST_VERSION_HINT)
        hinted_version = ""
        if self._files.exists(hint_path):
            with suppress(Py4JJavaError):
                hinted_version = self._read(hint_path)
        if not (
            _VERSION_PATTERN.fullmatch(hinted_version)
            and self._files.exists(self._marker(hinted_version))
        ):
            return self.versions()
        versions = [hinted_version]
        while self._files.exists(self._child(_next_version(versions[0]))):
            versions.insert(0, _next_version(versions[0]))
        return versions

    def _announce(self, version: str) -> None:
        # Best effort: a concurrent writer may have the hint file open, and a stale hint is harmless.
        with suppress(Py4JJavaError):
            self._write(self._child(LATEST_VERSION_HINT), version)
        _log.info("Published %s/%s", self.path, version)

    def _child(self, name: str):
        return self._location.suffix(f"/{name}")

    def _marker(self, version: str):
        return self._child(f"{version}/{COMPLETION_MARKER}")

    def _read(self, file_path) -> str:
        with closing(self._files.open(file_path)) as stream:
            return bytes(stream.readAllBytes()).decode()

    def _write(self, file_path, text: str) -> None:
        with closing(self._files.create(file_path, True)) as stream:
            stream.write(text.encode())


def _next_version(version: str) -> str:
    return f"v{int(version[1:]) + 1:08d}"
