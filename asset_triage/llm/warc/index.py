"""Write and search the capture index: sorted lines in compressed blocks, with a sparse block index.

Keys start with the reversed host (`com,example,blog)/page`), so a site's captures are contiguous.
Spark range-partitions and sorts the lines, and each task writes one shard: gzip blocks with a fixed number
of lines, followed by a block index with the first and last key of each block. A lookup binary-searches the
shards and then a block index, and reads only the blocks that can contain its keys. A task holds at most
one block index and one block in memory, and a hot key is spread across many shards and blocks.
"""

from __future__ import annotations

import json
from bisect import bisect_left, bisect_right
from collections.abc import Iterator, Sequence
from functools import lru_cache, partial
from itertools import islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame

from asset_triage.functions.sql import string
from asset_triage.llm.expressions import ascii_lower, let
from asset_triage.llm.warc.storage import GzipMemberReader, GzipMemberWriter

# Key range and location of a block or shard: first key, last key, file, offset, length. Shards point to their block index.
Extent = Sequence

_EXTENT_SCHEMA = (
    "first_key string, last_key string, file string, offset bigint, length bigint"
)
_LOCATION_COLUMNS = ("file", "offset", "length")
_URL_PATTERN = r"(?s)\A(?:[A-Za-z][A-Za-z0-9+.-]*+://)?(?:[^/?#@]*+@)?(\[[^/?#\]]*+\]|[^/?#:]*+)([^/?#]*+)([^?#]*+)\??([^#]*+)"
_CONTROL_OR_SPACE_PATTERN = r"[\x00-\x20]"
_WWW_PREFIX_PATTERN = r"\Awww\d*\."
_TAB = string("\t")
_BATCH_ROWS = 10_000


def url_key(url_expr: str) -> str:
    """Return a SQL expression for a URL's sort key. A null URL is treated as empty.

    Scheme, user, `www.`, default port and fragment are dropped, the host is lower-cased and
    reversed, and query parameters are sorted.
    """
    host, port, path, query = (
        f"regexp_extract(address, {string(_URL_PATTERN)}, {group})"
        for group in range(1, 5)
    )
    key_expr = f"""concat({host_key(host)}, if({port} IN (':80', ':443'), '', {port}), ')', coalesce(nullif({path}, ''), '/'),
        coalesce('?' || array_join(sort_array(split(nullif({query}, ''), '&')), '&'), ''))"""
    return let(
        "address",
        f"regexp_replace(trim(coalesce({url_expr}, '')), {string(_CONTROL_OR_SPACE_PATTERN)}, '%20')",
        key_expr,
    )


def host_key(host_expr: str) -> str:
    """Return a SQL expression for the host component of a sort key."""
    return f"array_join(reverse(split(regexp_replace({ascii_lower(host_expr)}, {string(_WWW_PREFIX_PATTERN)}, ''), '[.]')), ',')"


def write_index(
    captures_df: DataFrame, folder_uri: str, block_lines: int
) -> list[Extent]:
    """Index rows of `key`, `location` and `original`, and return the shard extents, at most one per partition."""
    fields = [
        f"{struct_col}.{field}"
        for struct_col in ("location", "original")
        for field in _LOCATION_COLUMNS
    ]
    lines_df = captures_df.selectExpr(
        f"concat_ws({_TAB}, key, {', '.join(fields)}) AS line"
    )
    # A tab sorts before every key character, so lines sort by key. The other fields spread hot keys across partitions.
    sorted_df = lines_df.repartitionByRange("line").sortWithinPartitions("line")
    shards_df = sorted_df.mapInArrow(
        partial(_write_index_shard, folder_uri=folder_uri, block_lines=block_lines),
        _EXTENT_SCHEMA,
    )
    return sorted(map(list, shards_df.collect()))


def search_index(
    ranges_df: DataFrame, folder_uri: str, shards: list[Extent]
) -> DataFrame:
    """Return the `key`, `location` and `original` of the captures in each inclusive key range from `low` to `high`."""
    broadcast_shards = ranges_df.sparkSession.sparkContext.broadcast(shards)
    blocks_df = (
        ranges_df.repartitionByRange("low")
        .sortWithinPartitions("low")
        .mapInArrow(
            lambda batches: _find_blocks(batches, folder_uri, broadcast_shards.value),
            _EXTENT_SCHEMA,
        )
    )
    lines_df = (
        blocks_df.repartition("file", "offset")
        .sortWithinPartitions("file", "offset")
        .mapInArrow(partial(_read_blocks, folder_uri=folder_uri), "line string")
    )

    def build_location_expr(start: int) -> str:
        return f"struct(field[{start}] AS file, bigint(field[{start + 1}]) AS offset, bigint(field[{start + 2}]) AS length)"

    return lines_df.selectExpr(f"split(line, {_TAB}) AS field").selectExpr(
        "field[0] AS key",
        f"{build_location_expr(1)} AS location",
        f"if(size(field) > 4, {build_location_expr(4)}, NULL) AS original",
    )


def _write_index_shard(
    batches: Iterator[pa.RecordBatch], folder_uri: str, block_lines: int
) -> Iterator[pa.RecordBatch]:
    lines = (line for (line,) in _iter_rows(batches))
    writer, block_index = None, []
    while block := list(islice(lines, block_lines)):
        writer = writer or GzipMemberWriter(folder_uri, "index", ".cdx.gz")
        byte_range = writer.add("".join(f"{line}\n" for line in block).encode())
        block_index.append((_parse_key(block[0]), _parse_key(block[-1]), *byte_range))
    if writer:
        byte_range = writer.add(json.dumps(block_index).encode())
        yield from _extents_to_batches(
            iter(
                [(block_index[0][0], block_index[-1][1], writer.finish(), *byte_range)]
            )
        )


def _find_blocks(
    batches: Iterator[pa.RecordBatch], folder_uri: str, shards: list[Extent]
) -> Iterator[pa.RecordBatch]:
    with GzipMemberReader(folder_uri) as reader:
        read_block_index = lru_cache(maxsize=1)(
            lambda *location: json.loads(reader.read(*location))
        )
        yield from _extents_to_batches(
            (low, high, file, *block[2:])
            for low, high in _iter_rows(batches)
            for _, _, file, *byte_range in _find_overlapping_extents(shards, low, high)
            for block in _find_overlapping_extents(
                read_block_index(file, *byte_range), low, high
            )
        )


def _read_blocks(
    batches: Iterator[pa.RecordBatch], folder_uri: str
) -> Iterator[pa.RecordBatch]:
    with GzipMemberReader(folder_uri) as reader:
        read_block = lru_cache(maxsize=1)(
            lambda *location: reader.read(*location).decode().split("\n")[:-1]
        )

        def find_lines_in_range(low: str, high: str, *location: object) -> list[str]:
            block = read_block(*location)
            return block[
                bisect_left(block, low, key=_parse_key) : bisect_right(
                    block, high, key=_parse_key
                )
            ]

        matching_lines = (
            line
            for request in _iter_rows(batches)
            for line in find_lines_in_range(*request)
        )
        while lines := list(islice(matching_lines, _BATCH_ROWS)):
            yield pa.record_batch({"line": lines})


def _find_overlapping_extents(
    extents: list[Extent], low: str, high: str
) -> list[Extent]:
    return extents[
        bisect_left(extents, low, key=itemgetter(1)) : bisect_right(
            extents, high, key=itemgetter(0)
        )
    ]


def _parse_key(line: str) -> str:
    return line[: line.index("\t")]


def _iter_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*batch.to_pydict().values(), strict=True)


def _extents_to_batches(extents: Iterator[Extent]) -> Iterator[pa.RecordBatch]:
    while chunk := list(islice(extents, _BATCH_ROWS)):
        yield pa.record_batch(
            list(map(pa.array, zip(*chunk, strict=True))),
            ["first_key", "last_key", *_LOCATION_COLUMNS],
        )
