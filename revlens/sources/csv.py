"""CSV export of results.

A report is written as one CSV file with a header, in a fixed row order,
replacing anything already at the path. The writing task sorts its rows itself,
spilling to disk where they do not fit its memory: Spark promises no order for
partitions that are merged after a sort.
Quoting follows RFC 4180 (a quote inside a field is doubled), so fields with
commas, quotes or newlines come back unchanged when read with
``read_csv``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

#: Null is written as ``\\N``, so that it differs from an empty text; padding stays.
#: A text that could be taken for it, backslashes and ``N``, gets one more backslash.
_CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "nullValue": "\\N",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def write_csv(
    df: DataFrame,
    path: str,
    order_by: Sequence[str | Column] | None = None,
    partitions: int = 1,
) -> None:
    """Write ``df`` as CSV with a header at ``path``, overwriting.

    With ``order_by`` the rows are sorted first; with ``partitions=1`` (the
    default) the folder holds a single data file in that order.
    """
    out = df.repartition(partitions)
    if order_by:
        out = out.sortWithinPartitions(*order_by)
    out = _with_texts(out, r"^\\+N\z", lambda text: F.concat(F.lit("\\"), text))
    out.write.mode("overwrite").options(**_CSV_OPTIONS).csv(path)


def read_csv(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read a folder written by ``write_csv`` back with the given schema."""
    rows = spark.read.schema(schema).options(multiLine="true", **_CSV_OPTIONS).csv(path)
    return _with_texts(rows, r"^\\{2,}N\z", lambda text: F.substring(text, 2, 2**31 - 1))


def _with_texts(frame: DataFrame, pattern: str, change) -> DataFrame:
    """Change the texts that match ``pattern`` in all string columns."""
    texts = {name: frame[f"`{name}`"] for name, kind in frame.dtypes if kind == "string"}
    return frame.withColumns({name: F.when(text.rlike(pattern), change(text)).otherwise(text) for name, text in texts.items()})
