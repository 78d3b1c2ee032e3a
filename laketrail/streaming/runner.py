"""Start ``foreachBatch`` streaming queries and await their termination."""

from collections.abc import Callable, Iterable
from concurrent.futures import Future

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from laketrail.sources import scratch

# Number of output versions a running stream retains, so that in-flight reads can finish.
RETAINED_VERSIONS = 8


def start(
    stream_df: DataFrame,
    checkpoint: str,
    write_batch: Callable[[str, DataFrame], None],
    trigger_interval: str | None = None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a query that calls ``write_batch(batch_label, batch_df)`` for each micro-batch.

    By default, the query processes the available data and stops. With a trigger interval such as
    ``"10 minutes"``, it keeps running. A batch replayed after a crash has the same rows and the
    same label, and labels are unique across checkpoints.
    """
    query_id: Future[str] = Future()

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with scratch.scope():
            write_batch(f"{query_id.result()}-{batch_id}", batch_df)

    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    query = (
        stream_df.writeStream.foreachBatch(process_batch)
        .outputMode(output_mode)
        .option("checkpointLocation", checkpoint)
        .trigger(**trigger)
        .start()
    )
    query_id.set_result(query.id)
    return query


def finish(queries: Iterable[StreamingQuery]) -> None:
    """Wait for concurrent queries to terminate. If one fails, stop the others and raise."""
    started_queries = []
    try:
        for query in queries:
            started_queries.append(query)
        for query in started_queries:
            query.awaitTermination()
    finally:
        for query in started_queries:
            query.stop()
