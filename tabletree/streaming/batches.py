"""Exactly-once micro-batch writers shared by all streaming jobs.

Each micro-batch is published with its batch ID as the version number. After a restart, Spark replays the
uncommitted batch with the same ID, and it is written only if that version does not already exist.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tabletree.sources.storage import scratch_scope
from tabletree.sources.versions import UpsertTable, VersionStore


def start_batch_writer(
    stream_df: DataFrame,
    version_store: VersionStore,
    publish_batch: Callable[[DataFrame, int], None],
    interval: str | None = None,
    mode: str = "append",
) -> StreamingQuery:
    """Call `publish_batch(batch_df, batch_id)` for each batch not yet in `version_store`; it must add that version.

    With a trigger `interval`, such as "1 minute", the query runs until stopped. Otherwise it processes all available
    data and terminates. The checkpoint is stored with the versions because their numbers are its batch IDs.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if batch_id in version_store:
            # A replayed batch must still be computed so that the streaming state advances.
            batch_df.write.format("noop").mode("append").save()
        else:
            with scratch_scope(version_store.spark):
                publish_batch(batch_df, batch_id)

    writer = stream_df.writeStream.outputMode(mode).option(
        "checkpointLocation", f"{version_store.path}/_checkpoint"
    )
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return writer.foreachBatch(process_batch).trigger(**trigger).start()


def start_upserts(
    aggregate_df: DataFrame, table: UpsertTable, interval: str | None = None
) -> StreamingQuery:
    """Upsert a streaming aggregate into `table`, writing only the keys that changed in each batch."""
    return start_batch_writer(
        aggregate_df, table.versions, table.upsert, interval, mode="update"
    )
