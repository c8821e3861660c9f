"""Tests for the Arrow batch size limit, which bounds how much text a task holds in memory."""

import pyarrow as pa
from pyspark.sql import functions as F

from tillhouse.llm.tasks import map_batches


def get_max_batch_size(spark):
    df = spark.range(0, 40, 1, 1).select(F.repeat(F.lit("x"), 2**19).alias("text"))
    sizes_df = map_batches(
        df,
        lambda batches: (pa.record_batch({"rows": [len(b)]}) for b in batches),
        "rows bigint",
    )
    return max(num_rows for (num_rows,) in sizes_df.collect())


def test_batch_size_is_capped_unless_overridden_by_session_config(spark):
    assert get_max_batch_size(spark.newSession()) <= 9
    (configured_session := spark.newSession()).conf.set(
        "spark.sql.execution.arrow.maxBytesPerBatch", "64m"
    )
    assert get_max_batch_size(configured_session) == 40
