"""Write streams to a store with exactly-once semantics."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql.streaming import StreamingQuery

from ordermill.shop import Change
from ordermill.sources.scratch import materialize, scratch_scope
from ordermill.sources.store import Changes, Rewrite, Store, Version

BatchHandler = Callable[[Version, DataFrame], Changes]


@dataclass(frozen=True)
class StreamJob:
    """A streaming DataFrame and the handler that converts each micro-batch into store changes.

    Each micro-batch is committed as one version, which also records the stream's progress. Spark may
    replay the last batch after a restart, and the recorded progress makes that idempotent. The
    checkpoint is kept inside the store so that the two stay together.

    Attributes:
        stream: the rows to write. An aggregation emits new values for updated keys only.
        initial: tables to write once, before the first batch.
    """

    name: str
    stream: DataFrame
    changes: BatchHandler
    initial: Mapping[str, DataFrame] = field(default_factory=dict)

    def start(
        self, store: Store, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Start the query with a trigger interval such as '1 minute', or with `availableNow` if none is given."""
        if self.name not in store.latest().progress:
            initial_changes = {name: Rewrite(df) for name, df in self.initial.items()}
            store.advance(
                lambda version: version.commit(initial_changes, {self.name: 0})
            )
        return (
            self.stream.writeStream.outputMode("update")
            .option("checkpointLocation", f"{store.root}/_streams/{self.name}")
            .trigger(
                **(
                    {"availableNow": True}
                    if trigger_interval is None
                    else {"processingTime": trigger_interval}
                )
            )
            .foreachBatch(
                lambda batch_df, batch_id: self.write_batch(store, batch_df, batch_id)
            )
            .start()
        )

    def catch_up(self, store: Store) -> Version:
        """Process all currently available input and return the resulting version."""
        self.start(store).awaitTermination()
        return store.latest()

    def write_batch(self, store: Store, batch_df: DataFrame, batch_id: int) -> None:
        """Commit a micro-batch unless its zero-based `batch_id` has already been committed."""
        with scratch_scope(store.spark):
            # Even a replayed batch must be fully evaluated, since that is what restores the streaming state.
            materialized_df = materialize(batch_df, store.spark)
            if batch_id >= store.latest().progress[self.name]:
                store.advance(
                    lambda version: version.commit(
                        self.changes(version, materialized_df),
                        {self.name: batch_id + 1},
                    )
                )


def upsert_into(
    table: str,
    key_columns: Sequence[str],
    among: DataFrame | None = None,
    keep: Column | None = None,
) -> BatchHandler:
    """Return a batch handler that upserts each micro-batch into `table` by `key_columns`.

    Args:
        among: distinct allowed values for some columns; batch rows that do not match are not inserted. The
            join runs after the streaming aggregation, so a hot key has already been reduced to one row.
        keep: a predicate; rows that do not satisfy it are deleted from the table.
    """

    def build_changes(_: Version, batch_df: DataFrame) -> Changes:
        matched_df = (
            batch_df
            if among is None
            else batch_df.join(among, among.columns).select(batch_df.columns)
        )
        return {
            table: Change(
                added=matched_df if keep is None else matched_df.filter(keep),
                removed=batch_df.select(*key_columns),
            )
        }

    return build_changes
