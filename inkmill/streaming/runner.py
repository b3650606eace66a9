"""Write a stream to stored tables with exactly-once semantics.

Records are processed however late they arrive, so no watermark could ever evict state. State therefore lives in the
stored tables rather than on the executors, and each micro-batch is aggregated before it is merged into them. Streams
that also use Spark's state store use the RocksDB provider, which isn't limited by executor heap size.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame

from inkmill.session import by_default
from inkmill.sources.store import Table

_STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@dataclass(frozen=True)
class TriggerConfig:
    """Trigger and batch size settings. With an `interval` such as '1 minute', the stream runs until stopped.

    Without one, it processes all available data and terminates, which suits scheduled runs.
    """

    files_per_batch: int = 10_000
    interval: str | None = None


AVAILABLE_NOW = TriggerConfig()


def run_stream(
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame, str], object],
    result_table: Table,
    pace: TriggerConfig,
) -> DataFrame:
    """Call `process_batch(batch_df, batch_label)` for each micro-batch, then return the contents of `result_table`.

    The checkpoint is stored under `result_table`'s path. A batch replayed after a restart keeps its label, so writes
    using that label are idempotent. If the checkpoint is lost, the stream reprocesses its input with new labels.
    """

    def process_with_label(batch_df: DataFrame, batch_id: int) -> None:
        query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        process_batch(batch_df, f"batch{batch_id}-{query_id}")

    trigger = (
        {"processingTime": pace.interval} if pace.interval else {"availableNow": True}
    )
    writer = stream_df.writeStream.foreachBatch(process_with_label).option(
        "checkpointLocation", f"{result_table.path}/progress"
    )
    # State timeouts always request another batch, so an available-now stream must disable no-data batches to terminate.
    no_data_settings = {
        "spark.sql.streaming.noDataMicroBatches.enabled": (
            "true" if pace.interval else "false"
        )
    }
    with by_default(result_table.spark, _STATE_STORE_SETTINGS | no_data_settings):
        query = writer.trigger(**trigger).start()
    query.awaitTermination()
    if not result_table.exists():
        process_batch(result_table.spark.createDataFrame([], stream_df.schema), "")
    return result_table.read()
