"""Helpers for folders and small control files on any file system that Spark is configured to access."""

import copy
import json
import re
import threading
import uuid

from pyspark.sql import SparkSession

_RENAME_LOCK = threading.Lock()


def escape_glob(path: str) -> str:
    """Escape glob metacharacters, since Spark's readers treat every path as a glob pattern."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


class Location:
    """A path on a Hadoop file system. ``path`` is fully qualified, as in ``hdfs://name/lake``."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self._new_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        hadoop_path = self._new_path(str(path))
        self._files = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self._path = self._files.makeQualified(hadoop_path)
        self.path = self._path.toString()

    def __truediv__(self, name: str) -> "Location":
        child = copy.copy(self)
        child.path = f"{self.path}/{name}"
        child._path = self._new_path(child.path)
        return child

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def is_folder(self) -> bool:
        return self._files.isDirectory(self._path)

    def names(self) -> list[str]:
        """Return the sorted names of this folder's direct children, or an empty list if it does not exist."""
        if not self.exists():
            return []
        return sorted(
            entry.getPath().getName() for entry in self._files.listStatus(self._path)
        )

    def create_folder(self) -> None:
        self._files.mkdirs(self._path)

    def move_to(self, target: "Location") -> None:
        """Rename this folder to ``target``. Do nothing if the source is missing or the target already exists."""
        if self.exists() and not target.exists():
            self._files.mkdirs(target._path.getParent())
            if not self._files.rename(self._path, target._path):
                raise OSError(f"Could not move {self.path} to {target.path}")

    def new_folder(self, prefix: str) -> "OwnFolder":
        return OwnFolder(self, prefix)

    def read_json(self) -> dict:
        stream = self._files.open(self._path)
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def create_json(self, document: dict) -> bool:
        return self.create_file(json.dumps(document).encode())

    def create_file(self, content: bytes) -> bool:
        """Create the file atomically. Return False if it already exists."""
        temp_path = self._new_path(self._path.getParent(), f".{uuid.uuid4().hex}.draft")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        with _RENAME_LOCK:
            created = not self.exists() and self._files.rename(temp_path, self._path)
        if not created:
            self._files.delete(temp_path, False)
            if not self.exists():
                raise OSError(f"Could not create {self.path}")
        return created


class OwnFolder:
    """A folder with a unique random name. Only these folders can be deleted, as they hold no pre-existing data."""

    def __init__(self, parent: Location, prefix: str):
        # Keep the UUID's dashes so that Spark never infers a numeric type when reading it as a partition value.
        self.name = f"{prefix}{uuid.uuid4()}"
        self.location = parent / self.name

    def remove(self, subfolder: str | None = None) -> None:
        target = self.location / subfolder if subfolder else self.location
        target._files.delete(target._path, True)

    def create_until_exit(self) -> None:
        """Create the folder and mark it for deletion when the application exits."""
        self.location.create_folder()
        self.location._files.deleteOnExit(self.location._path)
