"""Yield service answers parsed as they arrive, upserted per micro-batch."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from solargrid.session import new_run_dir
from solargrid.sources.files import BATCH_BYTES, stream_source
from solargrid.sources.tables import YIELD_PAYLOADS_DDL, table_path
from solargrid.sources.yield_store import YieldStore, load_yield_payloads


def run_yield_stream(
    spark: SparkSession, source: str, store: YieldStore, checkpoint: str, max_bytes_per_trigger: int = BATCH_BYTES
) -> None:
    """Upserts good answers into the store's summary; quarantines the others."""
    stream = (
        spark.readStream.schema(YIELD_PAYLOADS_DDL).option("maxBytesPerTrigger", max_bytes_per_trigger).parquet(source)
    )
    query = (
        stream.writeStream.foreachBatch(lambda batch, _batch_id: load_yield_payloads(batch.sparkSession, batch, store))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def stream_yield_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    root = new_run_dir(spark, "stream_yield_ingest")
    store = YieldStore(f"{root}/store")
    run_yield_stream(spark, stream_source(spark, table_path(tables_dir, "yield_payloads")), store, f"{root}/checkpoint")
    return store.read_summary(spark)
