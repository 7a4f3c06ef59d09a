"""Task functions to extract ZIP, tar and XZ files, which Spark cannot read as text, and verify those it can."""

from __future__ import annotations

import bz2
import gzip
import io
import lzma
import re
import tarfile
import zipfile
import zlib
from codecs import BOM_UTF8
from collections.abc import Iterator
from pathlib import PurePosixPath
from typing import IO

import pyarrow as pa

_TAR_PATTERN = r"(?i)\.(tgz|tar(\.(gz|bz2|xz))?)$"
ARCHIVE_PATTERN = rf"{_TAR_PATTERN}|\.(zip|xz)$"
# Files that Spark decompresses natively.
COMPRESSED_PATTERN = r"(?i)(?<!\.tar)\.(gz|bz2)$|\.zstd?$"

# Text is decompressed in blocks of this size, each extended to the end of its last line.
BLOCK_BYTES = 1 << 20

LINES_SCHEMA = pa.schema({"file_path": pa.string(), "lines": pa.list_(pa.binary())})

_OPENERS = {"gz": gzip.open, "bz2": bz2.open, "xz": lzma.open}

_FORMAT_ERRORS = (zipfile.BadZipFile, tarfile.TarError, lzma.LZMAError, zlib.error)
# `zipfile` raises RuntimeError for encryption or an unknown compression method, and ValueError for an invalid offset.
_CORRUPT_FILE_ERRORS = (*_FORMAT_ERRORS, EOFError, OSError, RuntimeError, ValueError)


def unpack_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Extract the lines of each file's `content` in order, yielding one `LINES_SCHEMA` row per block.

    Archives that are corrupt anywhere or do not contain exactly one file are skipped entirely.
    """
    for batch in batches:
        for path, content in zip(
            batch["file_path"].to_pylist(), batch["content"].to_pylist(), strict=True
        ):
            if _is_intact(path, content):
                for block_index, block in enumerate(_read_blocks(path, content)):
                    text = block if block_index else block.removeprefix(BOM_UTF8)
                    yield pa.record_batch(
                        [[path], [text.removesuffix(b"\n").split(b"\n")]], LINES_SCHEMA
                    )


def find_damaged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield each `file_path` whose `content` is truncated, fails its checksum or does not match its extension."""
    for batch in batches:
        files = zip(
            batch["file_path"].to_pylist(), batch["content"].to_pylist(), strict=True
        )
        corrupt_paths = [
            path for path, content in files if not _is_intact(path, content)
        ]
        yield pa.record_batch({"file_path": pa.array(corrupt_paths, pa.string())})


def _is_intact(path: str, content: bytes) -> bool:
    """Check that a file decompresses to non-empty data. Checksums come last, so the whole file must be read."""
    try:
        return sum(map(len, _read_blocks(path, content))) > 0
    except _CORRUPT_FILE_ERRORS:
        return False


def _read_blocks(path: str, content: bytes) -> Iterator[bytes]:
    buffer = io.BytesIO(content)
    if re.search(_TAR_PATTERN, path):
        with tarfile.open(fileobj=buffer) as archive:
            members = [
                member
                for member in archive
                if member.isfile() and _is_visible(member.name)
            ]
            if len(members) == 1:
                yield from _read_line_aligned_blocks(archive.extractfile(members[0]))
            # Read to EOF: a compressed tar's checksum comes after the padding that follows its members.
            while archive.fileobj.read(BLOCK_BYTES):
                pass
    elif path.lower().endswith(".zip"):
        with zipfile.ZipFile(buffer) as archive:
            members = [
                member
                for member in archive.infolist()
                if not member.is_dir() and _is_visible(member.filename)
            ]
            if len(members) == 1:
                yield from _read_line_aligned_blocks(archive.open(members[0]))
    elif opener := _OPENERS.get(path.lower().rpartition(".")[-1]):
        yield from _read_line_aligned_blocks(opener(buffer))
    else:
        yield from _read_line_aligned_blocks(
            io.BufferedReader(pa.input_stream(buffer, compression="zstd"))
        )


def _read_line_aligned_blocks(text: IO[bytes]) -> Iterator[bytes]:
    while block := text.read(BLOCK_BYTES):
        yield block + text.readline()


def _is_visible(name: str) -> bool:
    """Return False for hidden files, such as `._survey.csv`, which desktop tools add to archives."""
    return not PurePosixPath(name).name.startswith(".")
