"""Helpers shared by the corpus operators: batches of whole texts as bytes.

The operators that need Python work on Arrow batches inside Spark tasks. Texts
are handled as UTF-8 bytes, in slices of a few megabytes, so a task's memory
follows its longest text and not its partition.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyho.sources.tables import table_path

SLICE_BYTES = 8 << 20

_KEPT = bytes(range(0x30, 0x3A)) + bytes(range(0x61, 0x7B)) + bytes(range(0x80, 0x100))
# Lower-cases A-Z and turns every other ASCII character that is no letter or digit into a space.
WORD_TABLE = bytes(
    b + 32 if 0x41 <= b <= 0x5A else b if b in _KEPT else 0x20 for b in range(256)
)
LOWER_TABLE = bytes(b + 32 if 0x41 <= b <= 0x5A else b for b in range(256))


def read_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, "documents"))


def text_key() -> F.Column:
    """A hash of the text, which tells apart rows that share a doc_id."""
    return F.xxhash64("text")


def as_bytes(column: pa.Array) -> list[bytes]:
    """Texts as UTF-8 bytes; null is the empty text."""
    return pc.fill_null(column.cast(pa.large_binary()), b"").to_pylist()


def text_slices(batch: pa.RecordBatch, column: int, size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Consecutive slices of a batch with about ``size`` bytes of text each."""
    if not batch.num_rows:
        return
    lengths = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    starts = np.flatnonzero(np.diff(np.cumsum(lengths.astype(np.int64)) // size, prepend=-1))
    for a, b in zip(starts.tolist(), [*starts[1:].tolist(), batch.num_rows], strict=True):
        yield batch.slice(a, b - a)


def map_texts(
    docs: DataFrame, columns: list[str], compute: Callable[[list[bytes]], list[pa.Array]], added: str, size: int = SLICE_BYTES
) -> DataFrame:
    """One row per document: the chosen columns, then what ``compute`` returns.

    ``compute`` gets a list of texts and returns one array for each column of
    the ``added`` schema; the list has about ``size`` bytes, or one longer text. Other columns of ``docs`` are never read.
    """
    source = docs.select(*columns, "text")
    schema = StructType([*source.schema.fields[:-1], *StructType.fromDDL(added).fields])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, len(columns), size):
                arrays = [*part.columns[:-1], *compute(as_bytes(part.column(len(columns))))]
                yield pa.RecordBatch.from_arrays(arrays, names=schema.names)

    return source.mapInArrow(run, schema)
