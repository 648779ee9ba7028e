import pyarrow as pa
from pyspark.sql import functions as F

from reviewmill.llm.frames import BATCH_BYTES, BATCH_BYTES_SETTING, configure_workers


def test_configure_workers_limits_batch_size_without_truncating_text(spark):
    session, text_bytes = spark.newSession(), 100_000
    configure_workers(session)

    def measure_batch_sizes(batches):
        for batch in batches:
            yield pa.record_batch({"size": [sum(map(len, batch["text"].to_pylist()))]})

    texts_df = session.range(0, 300, numPartitions=1).select(
        F.repeat(F.lit("a"), text_bytes).alias("text")
    )
    batch_sizes = [
        row.size
        for row in texts_df.mapInArrow(measure_batch_sizes, "size long").collect()
    ]
    assert (
        sum(batch_sizes) == 300 * text_bytes
        and max(batch_sizes) <= BATCH_BYTES + text_bytes
    )


def test_configure_workers_preserves_explicit_batch_size(spark):
    session = spark.newSession()
    session.conf.set(BATCH_BYTES_SETTING, "32m")
    configure_workers(session)
    assert session.conf.get(BATCH_BYTES_SETTING) == "32m"
