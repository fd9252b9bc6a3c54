"""Landed incident deliveries: Latin-1 CSV objects held in a table of raw objects.

Objects are cut into pieces of whole records and the pieces are spread over tasks, so one large
object is parsed by many and no task expands more than a piece.  A piece is parsed by pandas' C
reader, every field kept as exact text; NULL tokens and types are then applied by Spark
expressions.  Columns are matched by header name, so files that add or reorder columns parse
the same.
"""

from __future__ import annotations

import io
import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskhouse.functions.tasks import ship_with_tasks
from riskhouse.schemas import INCIDENT_COLUMNS

# Field texts that mean "missing" in delivered CSV files.
NULL_TOKENS = [
    "",
    "NA",
    "N/A",
    "n/a",
    "NULL",
    "null",
    "nan",
    "NaN",
    "-nan",
    "-NaN",
    "None",
    "<NA>",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "1.#IND",
    "1.#QNAN",
]

DELIVERY_COLUMNS = [
    ("eventid", T.LongType()),
    ("iyear", T.LongType()),
    ("imonth", T.LongType()),
    ("iday", T.LongType()),
    ("extended", T.LongType()),
] + [c for c in INCIDENT_COLUMNS if c[0] not in ("eventid", "iyear", "imonth", "iday", "ingested_at")]

PIECE_BYTES = 4_000_000
HEADER_BYTES = 1_000_000  # more than any header line has

_PIECES = "object_key string, _arrived_micros long, header binary, records binary"

_TEXT_SCHEMA = T.StructType(
    [T.StructField("source_key", T.StringType()), T.StructField("_arrived_micros", T.LongType())]
    + [T.StructField(name, T.StringType()) for name, _ in DELIVERY_COLUMNS]
)


ship_with_tasks(sys.modules[__name__])


def incident_objects(objects: DataFrame, prefix: str = "incidents/", suffix: str = ".csv") -> DataFrame:
    """The landed objects that are incident CSV batches."""
    return objects.where(F.col("object_key").startswith(prefix) & F.col("object_key").endswith(suffix))


def record_cuts(content: memoryview, piece_bytes: int) -> Iterator[tuple[int, int]]:
    """Start and end of pieces of whole CSV records, each of ``piece_bytes`` or, if longer, one record more.

    A line break between quotes is part of a field.  A doubled quote opens and closes at once.
    """
    start, at, quoted = 0, 0, False
    while at < len(content):
        block = np.frombuffer(content[at : at + piece_bytes], np.uint8)
        inside = np.logical_xor.accumulate(block == ord('"')) ^ quoted
        ends = np.flatnonzero((block == ord("\n")) & ~inside)
        if len(ends):
            end = at + int(ends[-1]) + 1
            yield start, end
            start = end
        at, quoted = at + len(block), bool(inside[-1])
    if start < len(content):
        yield start, len(content)


def _cut_objects(batches: Iterator[pa.RecordBatch], piece_bytes: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for i, value in enumerate(batch.column("content")):
            content = memoryview(value.as_buffer()) if value.is_valid else memoryview(b"")
            header, line_end, _ = bytes(content[:HEADER_BYTES]).partition(b"\n")
            header += line_end
            for start, end in record_cuts(content[len(header) :], piece_bytes):
                records = bytes(content[len(header) + start : len(header) + end])
                columns = [*(batch.column(c).slice(i, 1) for c in ("object_key", "_arrived_micros")), pa.array([header]), pa.array([records])]
                yield pa.RecordBatch.from_arrays(columns, names=["object_key", "_arrived_micros", "header", "records"])


def _parse_pieces(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    names = [name for name, _ in DELIVERY_COLUMNS]
    for frame in frames:
        for piece in frame.itertuples(index=False, name=None):
            key, micros, header, records = piece
            table = pd.read_csv(
                io.BytesIO(header + records), encoding="latin-1", dtype=str, keep_default_na=False, na_filter=False, index_col=False
            )
            if table.empty:
                continue
            out = pd.DataFrame({name: table[name] if name in table.columns else None for name in names}, index=table.index)
            out.insert(0, "_arrived_micros", int(micros))
            out.insert(0, "source_key", key)
            yield out[[f.name for f in _TEXT_SCHEMA.fields]]


def _typed(name: str, dtype: T.DataType) -> F.Column:
    text = F.when(~F.col(name).isin(NULL_TOKENS), F.col(name))
    if isinstance(dtype, T.LongType):
        whole = text.rlike(r"^[+-]?[0-9]+$")
        return F.when(whole, text.cast("bigint")).otherwise(text.cast("double").cast("bigint")).alias(name)
    if isinstance(dtype, T.DoubleType):
        return text.cast("double").alias(name)
    return text.alias(name)


def parse_deliveries(objects: DataFrame, piece_bytes: int = PIECE_BYTES) -> DataFrame:
    """One typed raw incident row per data line of every incident CSV object.

    ``ingested_at`` is the object's upload time and ``source_key`` its key; a
    batch delivered under two keys yields its rows twice.
    """
    csv_objects = incident_objects(objects).select(
        "object_key", F.unix_micros("last_modified").alias("_arrived_micros"), "content"
    )
    pieces = csv_objects.mapInArrow(lambda batches: _cut_objects(batches, piece_bytes), _PIECES)
    text = pieces.hint("rebalance").mapInPandas(_parse_pieces, _TEXT_SCHEMA)
    return text.select(
        *[_typed(name, dtype) for name, dtype in DELIVERY_COLUMNS],
        F.timestamp_micros("_arrived_micros").alias("ingested_at"),
        "source_key",
    )
