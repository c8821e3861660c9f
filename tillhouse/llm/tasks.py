"""Memory-efficient helpers for processing text with Python in Spark tasks.

Spark's Arrow batches hold up to 64 MB by default, and each executor keeps several copies in memory. These
helpers lower the limit unless the session sets it explicitly. Batch size does not affect results.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillhouse.llm.arrays import iter_text_chunks

_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_SIZE = "4m"

Batches = Iterator[pa.RecordBatch]


def make_text_udf(
    func: Callable[[pa.Array], pa.Array], return_type: str, chunk_bytes: int = 2**18
) -> Callable:
    """Wrap ``func`` as an Arrow UDF over text chunks of about ``chunk_bytes``, replacing nulls with empty strings."""

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in _iter_with_memory_release(batches):
            for rows in iter_text_chunks(texts, chunk_bytes):
                yield func(texts[rows].fill_null(""))

    def apply_udf(text: Column) -> Column:
        _use_small_batches(SparkSession.active())
        return F.arrow_udf(process_batches, return_type)(text.cast("string"))

    return apply_udf


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: StructType | str
) -> DataFrame:
    """Apply ``mapInArrow`` with small batches, for rows that contain full document texts."""
    _use_small_batches(df.sparkSession)
    return df.mapInArrow(
        lambda batches: func(_iter_with_memory_release(batches)), schema
    )


def _use_small_batches(spark: SparkSession) -> None:
    if spark.conf.get(_BATCH_SETTING, None) is None:
        spark.conf.set(_BATCH_SETTING, _BATCH_SIZE)


def _iter_with_memory_release(batches: Iterator) -> Iterator:
    """Release unused Arrow memory after each batch so that reused workers do not retain their peak allocation."""
    for batch in batches:
        yield batch
        pa.default_memory_pool().release_unused()
