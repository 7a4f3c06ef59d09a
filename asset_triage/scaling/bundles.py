"""Columnar shuffle for large volumes of narrow rows."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, StructField, StructType

from asset_triage.functions.sql import identifier

# Approximate number of rows a task sorts at a time, which avoids spills regardless of input size.
BLOCK_ROWS = 250_000
# Maximum number of rows packed into one shuffle record.
BUNDLE_ROWS = 4096


def repartition_packed(
    df: DataFrame, num_partitions: int, partition_col: str, order: Sequence[str] = ()
) -> DataFrame:
    """Shuffle narrow numeric rows with `repartitionById` on the non-null integer column `partition_col`.

    Rows with the same partition ID are packed into one array per column. This avoids per-row headers
    and padding, and groups similar values for better compression. Unused columns are not pruned.

    Args:
        order: Columns to sort by within each packed record, to create runs of equal values.
    """
    payload_fields = [field for field in df.schema if field.name != partition_col]
    payload_cols = [field.name for field in payload_fields]
    sort_keys = [(name, "ascending") for name in (partition_col, *order)]
    block_rows, bundle_rows = BLOCK_ROWS, BUNDLE_ROWS

    def pack_block(block: list[pa.RecordBatch]) -> pa.RecordBatch:
        sorted_table = pa.Table.from_batches(block).combine_chunks().sort_by(sort_keys)
        partition_ids = sorted_table[partition_col].to_numpy()
        starts = np.union1d(
            np.flatnonzero(np.diff(partition_ids)) + 1,
            np.arange(0, len(sorted_table), bundle_rows),
        )
        offsets = pa.array(np.append(starts, len(sorted_table)), pa.int32())
        columns = [
            pa.ListArray.from_arrays(offsets, sorted_table[name].combine_chunks())
            for name in payload_cols
        ]
        return pa.RecordBatch.from_arrays(
            [pa.array(partition_ids[starts]), *columns], [partition_col, *payload_cols]
        )

    def pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, buffered_rows = [], 0
        for batch in batches:
            block.append(batch)
            buffered_rows += len(batch)
            if buffered_rows >= block_rows:
                yield pack_block(block)
                block, buffered_rows = [], 0
        if buffered_rows:
            yield pack_block(block)

    schema = StructType(
        [
            df.schema[partition_col],
            *(
                StructField(field.name, ArrayType(field.dataType))
                for field in payload_fields
            ),
        ]
    )
    shuffled_df = df.mapInArrow(pack_batches, schema).repartitionById(
        num_partitions, partition_col
    )
    unpacked_df = shuffled_df.selectExpr(
        identifier(partition_col),
        f"inline(arrays_zip({', '.join(map(identifier, payload_cols))}))",
    )
    return unpacked_df.selectExpr(*map(identifier, df.columns))
