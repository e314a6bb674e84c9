"""Write a stream to the store with exactly-once semantics."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from shelfgauge.sources.files import Location
from shelfgauge.sources.scratch import short_lived_scratch
from shelfgauge.sources.store import Store

BatchStep = Callable[[DataFrame], None]


def run_available_now(
    store: Store, stream_name: str, stream: DataFrame, process_batch: BatchStep
) -> None:
    """Apply ``process_batch`` to each unprocessed micro-batch of the stream, then stop.

    The checkpoint is kept under the store's root, because neither is valid without the other.
    """
    checkpoint = Location(store.spark, f"{store.root}/_streams/{stream_name}")
    if store.mark(_mark(stream_name)) is not None and not checkpoint.exists():
        raise RuntimeError(
            f"{checkpoint.path} is missing, so new files cannot be told from old"
        )
    query = (
        stream.writeStream.foreachBatch(
            make_idempotent(store, stream_name, process_batch)
        )
        .option("checkpointLocation", checkpoint.path)
        .trigger(availableNow=True)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()


def make_idempotent(
    store: Store, stream_name: str, process_batch: BatchStep
) -> Callable[[DataFrame, int], None]:
    """Wrap ``process_batch`` for ``foreachBatch``, which may replay a batch after a restart.

    The batch ID is committed atomically with the batch's writes, so replays are skipped.
    """

    def process_once(batch: DataFrame, batch_id: int) -> None:
        with short_lived_scratch(), store.transaction():
            last_batch_id = store.mark(_mark(stream_name))
            if last_batch_id is None or batch_id > last_batch_id:
                process_batch(batch)
                store.set_mark(_mark(stream_name), batch_id)

    return process_once


def _mark(stream_name: str) -> str:
    return f"stream/{stream_name}"
