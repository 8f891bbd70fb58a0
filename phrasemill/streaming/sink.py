"""Exactly-once streaming sink for a ``TableStore``.

Streams in this package never drop late data, so they set no watermark and their state grows with
the number of distinct keys. State is kept on disk in RocksDB unless the session overrides this.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from phrasemill.operators.relational import create_empty_df
from phrasemill.session import STREAM_DEFAULTS, temporary_defaults
from phrasemill.sources.store import TableStore
from phrasemill.workspace import cached

BatchWriter = Callable[[DataFrame, str], object]


def write_stream(
    stream: DataFrame,
    store: TableStore,
    write_batch: BatchWriter,
    interval: str | None = None,
) -> StreamingQuery:
    """Start a query that calls ``write_batch(batch, batch_label)`` for each micro-batch.

    The callback must update ``store`` under that label, so that a batch replayed after a restart
    is detected and skipped. The checkpoint is kept in the store's directory. With a trigger
    ``interval`` such as ``"1 minute"`` the query keeps running; otherwise it stops once caught up.
    """

    def write_idempotently(batch: DataFrame, batch_id: int) -> None:
        batch_label = f"batch{batch_id}"
        with cached(batch):
            # Run the stateful operators to completion, which is required even for a replayed batch.
            batch.count()
            if not store.has(batch_label):
                # A stateful query's session disables AQE, and with it skew handling. A union uses
                # the session of its left side, so this rebinds the batch to the store's session.
                write_batch(
                    create_empty_df(store.spark, batch.schema).union(batch), batch_label
                )

    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    writer = (
        stream.writeStream.outputMode("update")
        .foreachBatch(write_idempotently)
        .trigger(**trigger)
    )
    with temporary_defaults(stream.sparkSession, STREAM_DEFAULTS):
        return writer.option("checkpointLocation", f"{store.path}/_stream").start()
