"""Files of concatenated gzip members, written and range-read by tasks on any file system of Arrow's."""

from __future__ import annotations

import hashlib
import uuid
import zlib
from typing import Self

from pyarrow import NativeFile
from pyarrow.fs import FileSystem

_GZIP_WBITS = 16 + zlib.MAX_WBITS
_COMPRESSION_LEVEL = 4
_MAX_OPEN_FILES = 8


class GzipMemberWriter:
    """Writes one file, which appears only when finished and is named after its content.

    A task that is repeated or run twice at once therefore never damages a file that is in use.
    """

    def __init__(self, folder_uri: str, subfolder: str, suffix: str):
        self._files, self._root = FileSystem.from_uri(folder_uri)
        self._subfolder, self._suffix = subfolder, suffix
        self._files.create_dir(f"{self._root}/{subfolder}")
        self._unfinished = f"{self._root}/{subfolder}/.{uuid.uuid4().hex}.unfinished"
        self._stream = self._files.open_output_stream(
            self._unfinished, compression=None, buffer_size=2**20
        )
        self._digest = hashlib.sha256()
        self.size = 0

    def add(self, content: bytes) -> tuple[int, int]:
        """Append a member, and return its offset and length."""
        member = zlib.compress(content, _COMPRESSION_LEVEL, _GZIP_WBITS)
        self._stream.write(member)
        self._digest.update(member)
        self.size += len(member)
        return self.size - len(member), len(member)

    def finish(self) -> str:
        """Close the file, and return its name within the folder."""
        self._stream.close()
        name = f"{self._subfolder}/{self._digest.hexdigest()[:32]}{self._suffix}"
        self._files.move(self._unfinished, f"{self._root}/{name}")
        return name


class GzipMemberReader:
    """Reads single members by their byte range, and keeps the last few files open."""

    def __init__(self, folder_uri: str):
        self._files, self._root = FileSystem.from_uri(folder_uri)
        self._open: dict[str, NativeFile] = {}

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_: object) -> None:
        for file in self._open.values():
            file.close()

    def read(self, name: str, offset: int, length: int) -> bytes:
        """The content of one member."""
        self._open[name] = self._open.pop(name, None) or self._files.open_input_file(
            f"{self._root}/{name}"
        )
        if len(self._open) > _MAX_OPEN_FILES:
            self._open.pop(next(iter(self._open))).close()
        return zlib.decompress(self._open[name].read_at(length, offset), _GZIP_WBITS)
