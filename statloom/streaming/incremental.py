"""Read file streams and merge each micro-batch into a stored table exactly once."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from statloom.sources.store import MergedTable, TableStore


def read_parquet_stream(
    spark: SparkSession, input_dir: str, schema: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream Parquet files from ``input_dir``. By default, a micro-batch reads all new files."""
    reader = spark.readStream.schema(schema)
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(str(input_dir))


def run_available_now(writer: DataStreamWriter, store: TableStore, name: str) -> None:
    """Run a streaming query until all available data is processed, checkpointing in ``store``."""
    checkpoint_dir = f"{store.root}/{name}_progress"
    query = (
        writer.option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()


def merge_stream(changes: DataFrame, table: MergedTable) -> DataFrame:
    """Merge every micro-batch of ``changes`` into ``table`` and return the table's rows.

    The query runs in update mode: aggregations emit changed groups and other streams emit new rows.
    """

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        if not table.merge(batch_df, batch_id):
            # The batch is already merged, but it must be evaluated for streaming state to advance.
            batch_df.write.format("noop").mode("append").save()

    writer = changes.writeStream.outputMode("update").foreachBatch(merge_batch)
    run_available_now(writer, table.store, table.name)
    return table.read()
