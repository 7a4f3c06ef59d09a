"""Write pages as an indexed web archive, and read them back by URL or by domain.

    <folder>/records/<digest>.warc.gz    one gzip member per record
    <folder>/index/<digest>.cdx.gz       capture index shards
    <folder>/archive.json                shard manifest; written last as the commit marker

Tasks open the folder through Arrow, so it must be a shared mount, HDFS or an object store that Arrow
supports. The index never references orphaned files left by failed tasks.
"""

from __future__ import annotations

import json
from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema

from asset_triage.functions.sql import string
from asset_triage.llm.expressions import valid_utf8_or_empty
from asset_triage.llm.warc.index import host_key, search_index, url_key, write_index
from asset_triage.llm.warc.records import (
    READ_RESULT_SCHEMA,
    WRITE_RESULT_SCHEMA,
    read_records,
    write_records,
)
from asset_triage.scaling.checkpoints import checkpoint, measure
from asset_triage.scaling.columns import summarize
from asset_triage.scaling.joins import lookup_join, get_shuffle_partitions
from asset_triage.sinks.files import Folder

_MANIFEST_FILE = "archive.json"
_MAX_UNICODE_CHAR = chr(0x10FFFF)
# Records in the same file chunk of this size are read sequentially by one task.
_CHUNK_BYTES = 2**18


class Archive:
    """Reader for an archive committed by `write_archive`."""

    def __init__(self, spark: SparkSession, folder: str):
        root = Folder(spark, folder)
        self._uri = root.uri()
        self._shards = json.loads(root.read(_MANIFEST_FILE))["shards"]

    def captures_of(self, urls_df: DataFrame, url_col: str = "url") -> DataFrame:
        """Look up captures by URL key. Each matching capture is returned once, even if the input has duplicates."""
        keys_df = urls_df.selectExpr(
            f"{url_key(valid_utf8_or_empty(url_col))} AS low"
        ).distinct()
        return search_index(
            keys_df.selectExpr("low", "low AS high"), self._uri, self._shards
        )

    def captures_under(
        self, domains_df: DataFrame, domain_col: str = "domain"
    ) -> DataFrame:
        """Look up the distinct captures of the given hosts and their subdomains."""
        hosts_df = domains_df.selectExpr(
            f"{host_key(valid_utf8_or_empty(domain_col))} AS host"
        ).distinct()
        prefixes_df = hosts_df.selectExpr(
            "explode(array(host || ')', host || ',', host || ':')) AS low"
        )
        ranges_df = prefixes_df.selectExpr(
            "low", f"low || {string(_MAX_UNICODE_CHAR)} AS high"
        )
        return search_index(ranges_df, self._uri, self._shards).distinct()

    def read(self, captures_df: DataFrame) -> DataFrame:
        """Read the records for the given captures, using one range read each and a second for a revisit.

        Returns `page_id`, `url`, `date`, `record_type`, `refers_to` (the page that a revisit duplicates),
        the full `payload` and its base32 SHA-1 `payload_digest`. A corrupt record fails the job.
        """
        chunk_expr = f"location.offset DIV {_CHUNK_BYTES} AS stretch"
        # Without an explicit count, Spark would coalesce partitions by the size of the small location rows, not the records.
        num_partitions = get_shuffle_partitions(captures_df.sparkSession)
        partitioned_df = captures_df.selectExpr(
            "location", "original", chunk_expr
        ).repartition(num_partitions, "location.file", "stretch")
        sorted_df = partitioned_df.drop("stretch").sortWithinPartitions("location")
        return sorted_df.mapInArrow(
            partial(read_records, folder_uri=self._uri),
            from_arrow_schema(READ_RESULT_SCHEMA),
        )


def write_archive(
    pages_df: DataFrame,
    folder: str,
    min_revisit_bytes: int = 0,
    date: datetime | None = None,
    file_bytes: int = 10**9,
    block_lines: int = 256,
) -> Archive:
    """Write and index one WARC record for each row of `page_id`, `url` and `html`.

    Among pages with the same payload, the one with the largest ID is written as the response and the rest
    as revisits of it. Null IDs sort lowest, and rows tied for the largest ID are all responses.
    Null HTML becomes an empty payload, and a null or empty URL is recorded as `about:blank`. Duplicate rows
    produce duplicate records, other columns are ignored, and empty input produces an empty archive. A page
    is never split across records, even if its file then exceeds `file_bytes`.

    Args:
        min_revisit_bytes: Minimum payload size to deduplicate. Smaller payloads are always written in full.
        date: Capture timestamp. Defaults to the current time.
        file_bytes: Size at which a task rolls over to a new file.
        block_lines: Number of captures per index block.

    Raises:
        FileExistsError: The folder already contains an archive.
    """
    spark = pages_df.sparkSession
    root = Folder(spark, folder)
    if root.exists(_MANIFEST_FILE):
        raise FileExistsError(f"{folder} already holds an archive")
    timestamp = (
        (date or datetime.now(UTC)).astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    )

    write_partition = partial(
        write_records, folder_uri=root.uri(), date=timestamp, file_bytes=file_bytes
    )
    written_df = checkpoint(
        _plan_records(pages_df, min_revisit_bytes).mapInArrow(
            write_partition, from_arrow_schema(WRITE_RESULT_SCHEMA)
        )
    )
    shards = write_index(_resolve_revisits(written_df), root.uri(), block_lines)
    root.create(_MANIFEST_FILE, json.dumps({"shards": shards}))
    return Archive(spark, folder)


def _plan_records(pages_df: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Flag the pages to write as revisits. Aggregates digests rather than payloads, and joins back only duplicates."""
    hashed_df = pages_df.selectExpr(
        "bigint(page_id) AS page_id",
        f"{valid_utf8_or_empty('url')} AS url",
        f"binary({valid_utf8_or_empty('html')}) AS payload",
    ).selectExpr("*", "unhex(sha2(payload, 256)) AS content")
    digest_counts_df = summarize(
        hashed_df.where(f"length(payload) >= {min_revisit_bytes}"),
        ["content"],
        original="max(struct(page_id, url))",
        copies="count(1)",
    )
    return lookup_join(
        hashed_df,
        measure(digest_counts_df.where("copies > 1").drop("copies")),
        ["content"],
        "left",
    ).selectExpr(
        "page_id",
        "url",
        "payload",
        "original",
        f"{url_key('url')} AS key",
        "if(original IS NOT NULL, content, NULL) AS shared_content",
        "original IS NOT NULL AND NOT page_id <=> original.page_id AS is_revisit",
    )


def _resolve_revisits(written_df: DataFrame) -> DataFrame:
    """Join each revisit to the location of its response, so reading it needs no second index lookup."""
    locations_df = written_df.selectExpr(
        "key",
        "shared_content",
        "is_revisit",
        "struct(file, offset, length) AS location",
    )
    responses_df = locations_df.where("NOT is_revisit")
    originals_df = summarize(
        responses_df.where("shared_content IS NOT NULL"),
        ["shared_content"],
        original="min(location)",
    )
    revisits_df = lookup_join(
        locations_df.where("is_revisit"), measure(originals_df), ["shared_content"]
    )
    return responses_df.unionByName(revisits_df, allowMissingColumns=True)
