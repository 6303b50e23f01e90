"""File operations on the shared storage that Spark reads and writes.

These use Arrow's file systems (local mounts, HDFS, S3, GCS, Azure), which, unlike Hadoop's, are
also available in Python tasks. Call `qualify` on a path before sending it to a task.
"""

import hashlib
import os
import posixpath
import re
import uuid
from collections.abc import Iterable

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import SparkSession

from genotally.errors import InputError

_URI = re.compile(r"([A-Za-z][A-Za-z0-9+.-]*):(?://([^/]*))?(/.*)?", re.DOTALL)
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}
_RENAMING_SYSTEMS = ("local", "hdfs")
_GLOB_CHARACTER = re.compile(r"[*?\[\]{}\\]")


class _FileSystemCache(dict):
    """File systems cached by root URI. Pickles as an empty dict, so each task opens its own."""

    def __reduce__(self) -> tuple:
        return dict, ()


_filesystem_cache = _FileSystemCache()


def qualify(path: str | os.PathLike) -> str:
    """Return a fully qualified `scheme://authority/path` URI, resolved the way Spark would."""
    path = os.fspath(path)
    if not _URI.fullmatch(path):
        sc = SparkSession.active().sparkContext
        hadoop_path = sc._jvm.org.apache.hadoop.fs.Path(path)
        default_fs = hadoop_path.getFileSystem(sc._jsc.hadoopConfiguration())
        path = default_fs.makeQualified(hadoop_path).toString()
    scheme, authority, fs_path = _URI.fullmatch(path).groups("")
    return f"{scheme}://{authority}{fs_path.rstrip('/')}"


def escape_glob(path: str) -> str:
    """Escape glob characters so that Spark's readers treat the path literally."""
    return _GLOB_CHARACTER.sub(r"\\\g<0>", path)


def unique_name(prefix: str) -> str:
    """Generate a unique file or folder name with the given prefix."""
    return f"{prefix}-{uuid.uuid4().hex}"


def exists(path: str) -> bool:
    """Return whether a file or folder exists at the path."""
    return _file_info(path).type != fs.FileType.NotFound


def is_folder(path: str) -> bool:
    """Return whether the path is a folder."""
    return _file_info(path).type == fs.FileType.Directory


def require_paths(paths: Iterable[str], description: str) -> None:
    """Raise a single `InputError` listing all missing paths, if there are any."""
    missing = [path for path in paths if not exists(path)]
    if missing:
        raise InputError(f"Missing {description}: {', '.join(missing)}")


def list_children(folder: str) -> dict[str, str]:
    """Map the names of a folder's direct children to their paths. Empty for a missing folder."""
    filesystem, fs_path = _resolve_filesystem(folder)
    entries = filesystem.get_file_info(fs.FileSelector(fs_path, allow_not_found=True))
    return {
        name: f"{folder}/{name}"
        for name in sorted(entry.base_name for entry in entries)
    }


def list_files_recursive(folder: str) -> list[str]:
    """Recursively list the files in a folder as relative paths."""
    _, fs_path = _resolve_filesystem(folder)
    return sorted(
        file.path.removeprefix(f"{fs_path}/") for file in _list_file_infos(folder)
    )


def common_folder(paths: Iterable[str]) -> str | None:
    """Return the deepest folder containing all paths, or None if they span file systems."""
    folders = [
        path if is_folder(path) else path.rsplit("/", 1)[0]
        for path in map(qualify, paths)
    ]
    common_parts = os.path.commonprefix([folder.split("/") for folder in folders])
    return "/".join(common_parts) if len(common_parts) >= 3 else None


def fingerprint(paths: Iterable[str]) -> str:
    """Hash the path, size and modification time of every file at or under `paths`."""
    files = [
        (file.path, file.size, file.mtime_ns)
        for path in paths
        for file in _list_file_infos(path)
    ]
    return hashlib.sha256(repr(sorted(files)).encode()).hexdigest()


def data_bytes(path: str) -> int:
    """Return the size of a file or folder in bytes, excluding hidden files such as checksums."""
    return sum(
        file.size
        for file in _list_file_infos(path)
        if not file.base_name.startswith(("_", "."))
    )


def open_file(path: str) -> pa.NativeFile:
    """Open a file for random-access binary reads."""
    filesystem, fs_path = _resolve_filesystem(path)
    return filesystem.open_input_file(fs_path)


def create_file(path: str, compression: str | None = None) -> pa.NativeFile:
    """Open a new file for writing, creating its parent folder if needed."""
    filesystem, fs_path = _resolve_filesystem(path)
    filesystem.create_dir(posixpath.dirname(fs_path))
    return filesystem.open_output_stream(fs_path, compression=compression)


def renames_folders(path: str) -> bool:
    """Return whether the file system can rename a folder in one operation. Object stores cannot."""
    return _resolve_filesystem(path)[0].type_name in _RENAMING_SYSTEMS


def move(source: str, target: str) -> None:
    """Rename a file or folder within one file system."""
    filesystem, source_path = _resolve_filesystem(source)
    _, target_path = _resolve_filesystem(target)
    if renames_folders(source):
        filesystem.create_dir(posixpath.dirname(target_path))
        filesystem.move(source_path, target_path)
        return
    # Object stores have no real folders to rename, so move each file under the prefix.
    for file in _list_file_infos(source):
        destination = target_path + file.path.removeprefix(source_path)
        filesystem.create_dir(posixpath.dirname(destination))
        filesystem.move(file.path, destination)


class WorkFolder:
    """A uniquely named temporary folder. This is the only kind of path that the library deletes."""

    def __init__(self, parent: str, prefix: str):
        self._path = f"{qualify(parent)}/{unique_name(prefix)}"
        self._system, self._inner = _resolve_filesystem(self._path)
        self._system.create_dir(self._inner)

    @property
    def path(self) -> str:
        """The fully qualified path of the folder."""
        return self._path

    def discard(self) -> None:
        """Delete the folder and any remaining contents."""
        if exists(self._path):
            self._system.delete_dir(self._inner)


def _resolve_filesystem(path: str) -> tuple[fs.FileSystem, str]:
    scheme, authority, fs_path = _URI.fullmatch(qualify(path)).groups("")
    if scheme == "file":
        return fs.LocalFileSystem(), fs_path or "/"
    root = f"{_ARROW_SCHEMES.get(scheme, scheme)}://{authority}/"
    if root not in _filesystem_cache:
        _filesystem_cache[root] = fs.FileSystem.from_uri(root)
    filesystem, prefix = _filesystem_cache[root]
    return filesystem, prefix.rstrip("/") + fs_path


def _file_info(path: str) -> fs.FileInfo:
    filesystem, fs_path = _resolve_filesystem(path)
    return filesystem.get_file_info(fs_path)


def _list_file_infos(path: str) -> list[fs.FileInfo]:
    filesystem, fs_path = _resolve_filesystem(path)
    entries = [filesystem.get_file_info(fs_path)]
    if entries[0].type == fs.FileType.Directory:
        entries = filesystem.get_file_info(fs.FileSelector(fs_path, recursive=True))
    return [entry for entry in entries if entry.is_file]
