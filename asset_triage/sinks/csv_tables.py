"""CSV reader and writer that round-trip values losslessly."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

# RFC 4180 quoting. By default Spark escapes with a backslash and trims whitespace on write.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Null is written as an empty field and an empty string as `""`. The reader distinguishes them only if
# `nullValue` is some other string, so use a pair of Unicode noncharacters.
_NULL_SENTINEL = "\ufdd0\ufdd1"


def write_csv(df: DataFrame, path: str) -> None:
    """Write CSV part files, each with a header, to a new folder. File names follow the order of `df`."""
    df.write.options(**_CSV_OPTIONS).csv(path)


def read_csv(
    spark: SparkSession, path: str, schema: StructType | None = None
) -> DataFrame:
    """Read the output of `write_csv`. Headers must match `schema`; without one, all columns are strings."""
    reader = spark.read.options(
        **_CSV_OPTIONS, multiLine=True, enforceSchema=False, nullValue=_NULL_SENTINEL
    )
    return reader.csv(path, schema)
