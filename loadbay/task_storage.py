"""Listing, reading and writing files from inside a task, through Arrow's storage clients."""

import hashlib
import posixpath
import uuid
from typing import BinaryIO, NamedTuple

from pyarrow import NativeFile
from pyarrow.fs import FileInfo, FileSelector, FileSystem, FileType

_CHUNK_BYTES = 4 * 1024 * 1024

# Schemes that Hadoop and Arrow name differently.
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}


class FileEntry(NamedTuple):
    """A file with its size and its time of modification in microseconds, or a folder without."""

    path: str
    size: int | None = None
    modified: int | None = None


class TaskFolder:
    """A folder as a task sees it. Paths are relative and cannot lead out of it."""

    def __init__(self, uri: str):
        scheme, _, rest = uri.partition(":")
        scheme = _ARROW_SCHEMES.get(scheme, scheme)
        self._files, self._root = FileSystem.from_uri(f"{scheme}:{rest}")

    def _locate(self, path: str) -> str:
        if path.startswith("/") or ".." in path.split("/"):
            raise ValueError(f"{path!r} is not a path inside the folder")
        return posixpath.join(self._root, path)

    def open(self, path: str) -> BinaryIO:
        return self._files.open_input_stream(self._locate(path), compression=None)

    def open_seekable(self, path: str) -> NativeFile:
        return self._files.open_input_file(self._locate(path))

    def create(self, path: str) -> BinaryIO:
        """Open a file for writing, and make its folders."""
        self._files.create_dir(posixpath.dirname(self._locate(path)))
        return self._files.open_output_stream(self._locate(path), compression=None)

    def rename(self, path: str, new_path: str) -> None:
        self._files.move(self._locate(path), self._locate(new_path))

    def entries(self, path: str) -> list[FileEntry]:
        """The files and folders directly inside a folder. A file stands for itself."""
        found = self._files.get_file_info(self._locate(path))
        if found.is_file:
            return [_to_file_entry(path, found)]
        inside = self._files.get_file_info(FileSelector(self._locate(path)))
        known = (
            item for item in inside if item.type in (FileType.File, FileType.Directory)
        )
        return [
            _to_file_entry(posixpath.join(path, item.base_name), item) for item in known
        ]

    def size(self, path: str) -> int | None:
        """The length of a file in bytes, or None if there is no such file."""
        found = self._files.get_file_info(self._locate(path))
        return found.size if found.is_file else None

    def fingerprint(self, path: str) -> dict:
        """The ``bytes`` and ``sha256`` of a file, read in constant memory."""
        with self.open(path) as stream:
            return _compute_checksum(stream)

    def store(self, path: str, source: BinaryIO) -> dict:
        """Write a stream to ``path``, and return the ``bytes`` and ``sha256`` of the copy.

        The copy is made under a hidden name and verified before it gets its own, so a lost or
        repeated task never leaves half a file there.
        """
        draft = new_staging_path(posixpath.dirname(path))
        with self.create(draft) as sink:
            expected = _compute_checksum(source, copy_to=sink)
        found = self.fingerprint(draft)
        if found != expected:
            raise OSError(f"the copy of {path} differs from its source")
        self.rename(draft, path)
        return found


def new_staging_path(folder: str) -> str:
    """An unused hidden name in a folder, for a file that is still being written."""
    return posixpath.join(folder, f".{uuid.uuid4().hex}.draft")


def _to_file_entry(path: str, found: FileInfo) -> FileEntry:
    modified = found.mtime_ns and found.mtime_ns // 1000
    return FileEntry(path, found.size, modified) if found.is_file else FileEntry(path)


def _compute_checksum(stream: BinaryIO, copy_to: BinaryIO | None = None) -> dict:
    digest, length = hashlib.sha256(), 0
    while chunk := stream.read(_CHUNK_BYTES):
        digest.update(chunk)
        length += len(chunk)
        if copy_to is not None:
            copy_to.write(chunk)
    return {"bytes": length, "sha256": digest.hexdigest()}
