"""File listing and small marker file I/O on any file system Spark supports. Table data is never loaded into Python."""

import hashlib
import posixpath
import re
import uuid
from contextlib import closing
from typing import NamedTuple

from pyspark.sql import SparkSession

_GLOB_ESCAPES = str.maketrans({character: "\\" + character for character in "\\*?[]{}"})
_QUALIFIED_PATH_PATTERN = re.compile(
    r"(?P<scheme>\w+):(?://(?P<authority>[^/]*))?(?P<path>/.*)", re.DOTALL
)


class StoredFile(NamedTuple):
    """A file's path relative to the listed directory, and its size in bytes."""

    path: str
    bytes: int


class SmallFile(NamedTuple):
    """The path and contents of a small file, such as a policy file."""

    path: str
    content: bytes

    @property
    def text(self) -> str:
        """The contents decoded as UTF-8, with any byte-order mark stripped."""
        return self.content.decode("utf-8-sig")

    def fingerprint(self) -> tuple[str, str, int]:
        """Return the file's path, SHA-256 digest and size in bytes."""
        return self.path, hashlib.sha256(self.content).hexdigest(), len(self.content)


def is_hidden(name: str) -> bool:
    """Return True if Spark's readers skip files with this name."""
    return name.startswith(("_", "."))


def literal_path(path: str) -> str:
    """Escape a path so that Spark's readers don't interpret it as a glob pattern."""
    return path.translate(_GLOB_ESCAPES)


class Folder:
    """A directory on local disk, HDFS or an object store, accessed through the Hadoop FileSystem API."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._new_path = spark._jvm.org.apache.hadoop.fs.Path
        hadoop_path = self._new_path(str(path))
        self.settings = spark._jsparkSession.sessionState().newHadoopConf()
        self._fs = hadoop_path.getFileSystem(self.settings)
        self.path: str = self._fs.makeQualified(hadoop_path).toString().rstrip("/")

    def _child(self, name: str):
        return self._new_path(
            name if _QUALIFIED_PATH_PATTERN.match(name) else f"{self.path}/{name}"
        )

    def relative(self, qualified_path: str) -> str:
        """Make a fully qualified path relative to this directory. Paths on other file systems are unchanged."""
        base_uri = _QUALIFIED_PATH_PATTERN.match(f"{self.path}/")
        target_uri = _QUALIFIED_PATH_PATTERN.match(qualified_path)
        same_filesystem = base_uri.groups("")[:2] == target_uri.groups("")[:2]
        return (
            posixpath.relpath(target_uri["path"], base_uri["path"])
            if same_filesystem
            else qualified_path
        )

    def exists(self, name: str) -> bool:
        """Return True if a file or directory exists at the given relative path."""
        return self._fs.exists(self._child(name))

    def _glob(self, pattern: str):
        return (
            self._fs.globStatus(self._new_path(f"{literal_path(self.path)}/{pattern}"))
            or []
        )

    def matches(self, pattern: str) -> bool:
        """Return True if any file or directory matches the glob pattern."""
        return len(self._glob(pattern)) > 0

    def own_files(self) -> list[StoredFile]:
        """List the top-level files in the directory, including hidden ones."""
        file_statuses = [
            status
            for status in self._fs.listStatus(self._new_path(self.path))
            if status.isFile()
        ]
        return sorted(
            StoredFile(status.getPath().getName(), status.getLen())
            for status in file_statuses
        )

    def files(self, pattern: str = "*") -> list[StoredFile]:
        """Recursively list files that match a glob pattern or are under a matching directory, sorted by path.

        Names that start with ``_`` or ``.`` are skipped, as in Spark's readers.
        """
        matched_files = []
        pending = list(self._glob(pattern))
        while pending:
            status = pending.pop()
            hadoop_path = status.getPath()
            relative_path = hadoop_path.toString()[len(self.path) + 1 :]
            if is_hidden(relative_path.rpartition("/")[2]):
                continue
            if status.isDirectory():
                pending.extend(self._fs.listStatus(hadoop_path))
            else:
                matched_files.append(StoredFile(relative_path, status.getLen()))
        return sorted(matched_files)

    def read_bytes(self, name: str) -> bytes:
        """Read a small file as bytes."""
        with closing(self._fs.open(self._child(name))) as stream:
            return bytes(stream.readAllBytes())

    def read_text(self, name: str) -> str:
        """Read a small UTF-8 file as text, stripping any byte-order mark."""
        return SmallFile(name, self.read_bytes(name)).text

    def create_text(self, name: str, text: str = "") -> None:
        """Create a small text file atomically, so readers never see a partial write."""
        target_path = self._child(name)
        if self._fs.exists(target_path):
            raise FileExistsError(f"{self.path}/{name}")
        temp_path = self._new_path(
            target_path.getParent(), f".{uuid.uuid4().hex}.draft"
        )
        with closing(self._fs.create(temp_path, False)) as stream:
            stream.write(bytearray(text.encode()))
        if not self._fs.rename(temp_path, target_path):
            raise OSError(f"could not create {self.path}/{name}")

    def concatenate(self, name: str, source: "Folder") -> None:
        """Concatenate the files in ``source`` into a single file, in filename order."""
        with closing(self._fs.create(self._child(name), True)) as output_stream:
            for file in source.files():
                with closing(source._fs.open(source._child(file.path))) as input_stream:
                    input_stream.transferTo(output_stream)

    def temporary_child(self) -> str:
        """Create a uniquely named subdirectory that is deleted when the application exits."""
        temp_dir = self._child(f"scratch-{uuid.uuid4().hex}")
        self._fs.mkdirs(temp_dir)
        self._fs.deleteOnExit(temp_dir)
        return temp_dir.toString()


def read_small_file(spark: SparkSession, path: str) -> SmallFile:
    """Read a small file and return its fully qualified path and contents."""
    parent, name = posixpath.split(path)
    folder = Folder(spark, parent or ".")
    if not folder.exists(name):
        raise FileNotFoundError(f"{path} does not exist")
    return SmallFile(f"{folder.path}/{name}", folder.read_bytes(name))
