"""Exclude corrupt gzip, bzip2 and Zstandard files from a text scan so one bad upload does not block the rest.

Spark either fails the job on a corrupt file or, if configured to ignore it, keeps the lines before the
corruption. Tasks therefore first decompress, in parallel, every file that fits in memory. Larger files
are only streamed by Spark: if the codec fails on one, the pass is retried without that file.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Collection
from typing import TypeVar

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame

from asset_triage.functions.sql import string
from asset_triage.sources import unpacking
from asset_triage.sources.file_scan import literal_path, normalize_uri

# Maximum compressed file size that a task loads into memory for an integrity check.
HELD_BYTES = 64 * 1024 * 1024

# Java codec packages. Errors originating elsewhere, such as a lost connection, do not indicate corruption.
_CODEC_PACKAGES = (
    "org.apache.hadoop.io.compress.",
    "com.github.luben.zstd.",
    "java.util.zip.",
)

Result = TypeVar("Result")


def run_skipping_corrupt_files(
    text: DataFrame, first_pass: Callable[[DataFrame], Result]
) -> Result:
    """Run `first_pass` on the `text` scan, excluding corrupt files. `first_pass` must read every line."""
    corrupt_uris = _find_small_corrupt_files(text)
    while True:
        try:
            return first_pass(_exclude_files(text, corrupt_uris))
        except Py4JJavaError as exc:
            uri = _get_corrupt_file_uri(exc)
            if uri is None or uri in corrupt_uris:
                raise
            corrupt_uris.add(uri)


def _find_small_corrupt_files(text: DataFrame) -> set[str]:
    """Collect the URIs of corrupt files of up to `HELD_BYTES`. Spark already keeps all file URIs in memory."""
    paths = [
        literal_path(uri)
        for uri in text.inputFiles()
        if re.search(unpacking.COMPRESSED_PATTERN, uri)
    ]
    if not paths:
        return set()
    small_files_df = (
        text.sparkSession.read.format("binaryFile")
        .load(paths)
        .filter(f"length <= {HELD_BYTES}")
    )
    corrupt_df = small_files_df.select("_metadata.file_path", "content").mapInArrow(
        unpacking.find_damaged, "file_path string"
    )
    return {row.file_path for row in corrupt_df.collect()}


def _exclude_files(text: DataFrame, uris: Collection[str]) -> DataFrame:
    """Filter out `uris`. Spark pushes path filters down to the file listing, so excluded files are never opened."""
    uris_sql = ", ".join(normalize_uri(string(uri)) for uri in sorted(uris))
    return (
        text.filter(f"{normalize_uri('_metadata.file_path')} NOT IN ({uris_sql})")
        if uris
        else text
    )


def _get_corrupt_file_uri(exc: Py4JJavaError) -> str | None:
    """Return the URI of the corrupt file if a codec error failed the job, otherwise None."""
    uri, error = None, exc.java_exception
    while cause := error.getCause():
        is_spark_error = error.getClass().getName() == "org.apache.spark.SparkException"
        if is_spark_error and (error.getCondition() or "").startswith(
            "FAILED_READ_FILE"
        ):
            uri = error.getMessageParameters()["path"]
        error = cause
    frames = error.getStackTrace()
    return (
        uri
        if len(frames) and frames[0].getClassName().startswith(_CODEC_PACKAGES)
        else None
    )
