"""Write a stream to the warehouse with exactly-once semantics."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from epiloom.operators.reuse import working_tables
from epiloom.session import default_settings
from epiloom.sources.files import Folder
from epiloom.sources.warehouse import Warehouse

# Without a watermark, state is never evicted, so store it on disk rather than on the JVM heap.
_ROCKSDB_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def run_available_now(
    warehouse: Warehouse,
    stream_name: str,
    stream_df: DataFrame,
    write_batch: Callable[[DataFrame, int], object],
    output_mode: str = "append",
) -> None:
    """Pass all unprocessed input of the named stream to `write_batch` and block until done.

    On restart, Spark replays the uncommitted batch with the same rows and batch ID, so
    `write_batch` must be idempotent. Anything it materializes is released after each batch.
    """
    spark = warehouse.spark
    checkpoint_dir = f"{warehouse.root}/checkpoints/{stream_name}"

    def write_batch_with_cleanup(batch_df: DataFrame, batch_id: int) -> None:
        with working_tables(spark):
            write_batch(batch_df, batch_id)

    writer = (
        stream_df.writeStream.foreachBatch(write_batch_with_cleanup)
        .outputMode(output_mode)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
    )
    # The state partition count is fixed on the first run. In local mode, match the core count,
    # which is also fixed. A cluster may scale out, so keep the session's shuffle partitions there.
    sc = spark.sparkContext
    settings = dict(_ROCKSDB_STATE_STORE_CONF)
    if sc.master.startswith("local"):
        settings["spark.sql.shuffle.partitions"] = str(sc.defaultParallelism)
    with default_settings(spark, settings):
        query = writer.start()
    try:
        query.awaitTermination()
    finally:
        query.stop()
    if not Folder(spark, f"{checkpoint_dir}/commits").names():
        # No input files have arrived yet. Write an empty first batch to create the tables.
        write_batch(spark.createDataFrame([], stream_df.schema).limit(0), 0)
