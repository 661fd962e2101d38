"""Arrow-based helpers for applying Python functions to texts, partitions and bounded groups."""

from collections.abc import Callable, Iterable, Iterator
from itertools import groupby
from operator import itemgetter
from typing import Any

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

# Maximum number of per-word results, such as tokens, that a task caches.
WORD_CACHE_SIZE = 500_000
# An output batch is flushed to Spark at this many rows, or at roughly this many bytes.
BATCH_ROWS = 10_000
BATCH_BYTES = 8 << 20
_ITEM_BYTES = {bytes: 1, list: 40}


def ddl_to_arrow_type(ddl: str) -> pa.DataType:
    """Convert a Spark DDL string to an Arrow type. Needs a session, so call it on the driver."""
    return to_arrow_type(DataType.fromDDL(ddl))


def map_texts(
    text: Column | str, make_function: Callable[[], Callable[[str], Any]], result: str
) -> Column:
    """Map each text to a value of type ``result``. Nulls are passed as empty strings.

    Each task calls ``make_function`` once and applies the returned function to its texts.
    """
    result_type = ddl_to_arrow_type(result)

    @arrow_udf(result)
    def map_texts_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        function = make_function()
        for texts in batches:
            yield pa.array(
                [function(value.as_py() or "") for value in texts], result_type
            )

    return map_texts_udf(text)


def map_rows(
    rows: DataFrame, function: Callable[[Iterator[tuple]], Iterable[tuple]], result: str
) -> DataFrame:
    """Stream each partition's rows through ``function``, using Arrow batches of bounded size."""
    return map_batches(rows, lambda batches: function(_iter_rows(batches)), result)


def map_batches(
    rows: DataFrame,
    function: Callable[[Iterator[pa.RecordBatch]], Iterable[tuple]],
    result: str,
) -> DataFrame:
    """Like :func:`map_rows`, but ``function`` receives Arrow record batches."""
    row_type = ddl_to_arrow_type(result)

    def process_partition(batches):
        buffer, buffer_bytes = [], 0
        for row in function(batches):
            buffer.append(row)
            buffer_bytes += sum(
                len(v) * _ITEM_BYTES[type(v)] for v in row if type(v) in _ITEM_BYTES
            )
            if len(buffer) >= BATCH_ROWS or buffer_bytes >= BATCH_BYTES:
                yield pa.RecordBatch.from_struct_array(pa.array(buffer, row_type))
                buffer, buffer_bytes = [], 0
        if buffer:
            yield pa.RecordBatch.from_struct_array(pa.array(buffer, row_type))

    return rows.mapInArrow(process_partition, result)


def map_groups(
    rows: DataFrame, function: Callable[..., Iterable[tuple]], result: str
) -> DataFrame:
    """Group by the first column and call ``function`` with one tuple per remaining column.

    Groups share Arrow batches, so small groups are cheap. The caller must bound the group size.
    """

    def process_partition(sorted_rows):
        for _, group in groupby(sorted_rows, itemgetter(0)):
            _, *columns = zip(*group)
            yield from function(*columns)

    key = rows.columns[0]
    return map_rows(
        rows.repartition(key).sortWithinPartitions(key), process_partition, result
    )


def _iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns))


def hash_all(values: Iterable[bytes]) -> np.ndarray:
    """Return an unsigned 64-bit hash of each value, stable across machines."""
    return np.fromiter(map(xxhash.xxh3_64_intdigest, values), np.uint64)
