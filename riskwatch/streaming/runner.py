"""Run streaming queries that write to idempotent sinks."""

from collections.abc import Callable, Sequence
from contextlib import ExitStack
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from riskwatch.session import materialize
from riskwatch.sources.storage import Location


class Stream(NamedTuple):
    """A streaming DataFrame (``rows``), its batch writer (``store``) and sink reader (``result``).

    ``store`` receives each micro-batch and a batch name that is stable across replays.
    Checkpoints are stored under the stream's name.
    """

    name: str
    rows: DataFrame
    store: Callable[[DataFrame, str], object]
    result: Callable[[], DataFrame]
    mode: str = "append"

    def run(self, root: Location, trigger_every: str | None = None) -> DataFrame:
        """Run this stream with :func:`run_streams` and return its result."""
        run_streams([self], root, trigger_every)
        return self.result()

    def start(self, root: Location, trigger_every: str | None) -> StreamingQuery:
        """Start the query, resuming from its checkpoint in the workspace ``root`` if one exists."""

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            # A stateful batch must be computed exactly once, even if ``store`` then skips it.
            self.store(
                batch_df if self.mode == "append" else materialize(batch_df),
                f"batch-{batch_id}",
            )

        trigger = (
            {"processingTime": trigger_every}
            if trigger_every
            else {"availableNow": True}
        )
        return (
            self.rows.writeStream.foreachBatch(process_batch)
            .outputMode(self.mode)
            .option(
                "checkpointLocation", (root / "stream_checkpoints" / self.name).path
            )
            .trigger(**trigger)
            .start()
        )


def run_streams(
    streams: Sequence[Stream], root: Location, trigger_every: str | None
) -> None:
    """Run streams concurrently until all terminate; if one fails, stop the others.

    Without ``trigger_every`` (an interval such as '5 minutes'), each stream terminates after
    processing all available data.
    """
    with ExitStack() as stack:
        queries = []
        for stream in streams:
            queries.append(stream.start(root, trigger_every))
            stack.callback(queries[-1].stop)
        while queries:
            queries = [query for query in queries if not query.awaitTermination(1)]
