"""Thin helpers over the FileSystem API of the running session.

These run on the Spark driver and only touch metadata (exists, list, rename,
marker files), the same work an output committer does. File bodies never
pass through here. JVM classes and FileSystem handles are resolved once and
reused, since every call into the JVM is a round trip; ``parallel`` runs many
independent metadata calls at once. Paths on the local filesystem (``file:``)
take plain operating-system calls instead, which matters when thousands of
archive folders are assembled.
"""

from __future__ import annotations

import os
import shutil
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from urllib.parse import urlsplit

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class FileInfo:
    path: str
    length: int
    modification_time_ms: int
    is_dir: bool


def _info(st) -> FileInfo:
    return FileInfo(str(st.getPath().toString()), int(st.getLen()),
                    int(st.getModificationTime()), bool(st.isDirectory()))


def _local(uri: str) -> str | None:
    """The operating-system path of a ``file:`` URI, else None."""
    if uri.startswith("file://"):
        return uri[len("file://"):] or "/"
    if uri.startswith("file:"):
        return uri[len("file:"):]
    return None


class SessionFs:
    """Filesystem operations for URIs of any scheme the session supports."""

    def __init__(self, spark: SparkSession):
        self._spark = spark
        jvm = spark.sparkContext._jvm
        self._Path = jvm.org.apache.hadoop.fs.Path
        self._conf = spark.sparkContext._jsc.hadoopConfiguration()
        self._filesystems: dict = {}

    def _path(self, uri: str):
        return self._Path(uri)

    def _fs(self, uri: str):
        parts = urlsplit(uri)
        key = (parts.scheme, parts.netloc)
        fs = self._filesystems.get(key)
        if fs is None:
            fs = self._Path(uri).getFileSystem(self._conf)
            self._filesystems[key] = fs
        return fs

    def qualify(self, uri: str) -> str:
        """Fully qualified form of a path, as Spark prints it (``file:/x``)."""
        local = _local(uri)
        if local is not None:
            return "file:" + os.path.normpath(local)
        path = self._path(uri)
        return str(self._fs(uri).makeQualified(path).toString())

    def exists(self, uri: str) -> bool:
        local = _local(uri)
        if local is not None:
            return os.path.lexists(local)
        return bool(self._fs(uri).exists(self._path(uri)))

    def mkdirs(self, uri: str) -> None:
        local = _local(uri)
        if local is not None:
            os.makedirs(local, exist_ok=True)
            return
        if not self._fs(uri).mkdirs(self._path(uri)):
            raise IOError(f"cannot create folder {uri}")

    def touch(self, uri: str) -> None:
        """Create an empty marker file such as ``_SUCCESS``."""
        local = _local(uri)
        if local is not None:
            with open(local, "xb"):
                return
        self._fs(uri).create(self._path(uri), False).close()

    def write_file(self, uri: str, data: bytes) -> None:
        """Write one file, and the folders it needs."""
        out = self._fs(uri).create(self._path(uri), True)
        try:
            out.write(data)
        finally:
            out.close()

    def read_file(self, uri: str) -> bytes:
        found = self._fs(uri).open(self._path(uri))
        try:
            return bytes(self._spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toByteArray(found))
        finally:
            found.close()

    def rename(self, src: str, dst: str) -> None:
        """Move ``src`` to ``dst``; refuses to replace or merge into an existing ``dst``."""
        if self.exists(dst):
            raise FileExistsError(f"target already exists: {dst}")
        self.move(src, dst)

    def move(self, src: str, dst: str) -> None:
        """Move ``src`` to ``dst`` where the caller knows ``dst`` is free (a fresh folder)."""
        a, b = _local(src), _local(dst)
        if a is not None and b is not None:
            os.rename(a, b)
            return
        if not self._fs(src).rename(self._path(src), self._path(dst)):
            raise IOError(f"cannot rename {src} to {dst}")

    def set_mtime(self, uri: str, mtime_ms: int) -> None:
        """Set a file's modification time (milliseconds since the epoch)."""
        local = _local(uri)
        if local is not None:
            os.utime(local, ns=(int(mtime_ms) * 1_000_000, int(mtime_ms) * 1_000_000))
            return
        self._fs(uri).setTimes(self._path(uri), int(mtime_ms), -1)

    def status(self, uri: str) -> FileInfo:
        local = _local(uri)
        if local is not None:
            st = os.stat(local)
            return FileInfo(uri, st.st_size, int(st.st_mtime * 1000), os.path.isdir(local))
        return _info(self._fs(uri).getFileStatus(self._path(uri)))

    def list_dir(self, uri: str) -> list[FileInfo]:
        return [_info(st) for st in self._fs(uri).listStatus(self._path(uri))]

    def list_names(self, uri: str) -> list[str]:
        """Base names in a folder (one round trip per entry fewer than ``list_dir``)."""
        local = _local(uri)
        if local is not None:
            return sorted(os.listdir(local))
        return [str(st.getPath().getName()) for st in self._fs(uri).listStatus(self._path(uri))]

    def list_files(self, uri: str) -> list[FileInfo]:
        """All files below ``uri``, recursively (hidden names included)."""
        it = self._fs(uri).listFiles(self._path(uri), True)
        out = []
        while it.hasNext():
            out.append(_info(it.next()))
        return out

    def glob(self, pattern: str) -> list[FileInfo]:
        """Expand a glob; an empty list when nothing matches."""
        found = self._fs(pattern).globStatus(self._path(pattern))
        if found is None:
            return []
        return [_info(st) for st in found]

    def delete_own(self, uri: str) -> None:
        """Delete a folder this process created in the same run (staging only)."""
        local = _local(uri)
        if local is not None:
            shutil.rmtree(local)
            return
        self._fs(uri).delete(self._path(uri), True)


def parallel(fn: Callable, items: Iterable, threads: int = 16) -> list:
    """Run independent metadata calls concurrently (JVM round trips overlap)."""
    items = list(items)
    if len(items) < 4:
        return [fn(x) for x in items]
    with ThreadPoolExecutor(max_workers=threads) as pool:
        return list(pool.map(fn, items))


def parent_of(uri: str) -> str:
    return uri.rstrip("/").rsplit("/", 1)[0]


def base_name(uri: str) -> str:
    return uri.rstrip("/").rsplit("/", 1)[1]


def glob_escape(uri: str) -> str:
    """Escape glob characters so a literal path is not expanded."""
    out = []
    for ch in uri:
        if ch in "[]{}*?\\":
            out.append("\\")
        out.append(ch)
    return "".join(out)
