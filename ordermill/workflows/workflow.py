"""Apply a request feed to a store with exactly-once semantics."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, when

from ordermill.operators.keyed import (
    deduplicate_requests,
    filter_by_batch_keys,
    union_by_name,
)
from ordermill.operators.writes import WriteResult
from ordermill.schema import Table
from ordermill.shop import Change, Shop
from ordermill.sources.scratch import materialize
from ordermill.sources.store import Store, Version


@dataclass(frozen=True)
class Workflow:
    """An idempotent write operation over the matching requests of a feed.

    A workflow appends to three tables of its own in the same commit as its changes: `<name>_handled`
    tracks processed requests, `<name>_results` stores their results, and `<name>_rejected` is the
    quarantine table. Rerunning it on the same feed, or on one with appended rows, applies only new requests.

    Attributes:
        write: Computes the write result for a batch that is deduplicated on `seq`.
        takes: Column equality filters that select this workflow's requests.
        last_wins_per: Optional key column for last-write-wins conflict resolution.
        decided_per: Key columns, present in both requests and results, of a group that is processed atomically.
            A request that arrives after its group was processed is rejected as 'already_decided'.
        validate: Optional final validation of the written tables. Raises to prevent them from being published.
    """

    name: str
    feed: Table
    write: Callable[[Shop, DataFrame], WriteResult]
    takes: Mapping[str, str] = field(default_factory=dict)
    last_wins_per: str | None = None
    decided_per: tuple[str, ...] = ()
    validate: Callable[[Shop], None] | None = None

    def run(self, store: Store, feed: DataFrame) -> Version:
        """Apply any new requests in the feed and return the store's latest version."""

        def commit_changes(version: Version) -> Version:
            changes = self.changes(version, feed)
            return (
                version.commit(changes, validate=self.validate) if changes else version
            )

        return store.advance(commit_changes)

    def changes(self, version: Version, feed: DataFrame) -> dict[str, Change]:
        """Compute the per-table changes that `run` commits on top of `version`."""
        handled_table = self._table("handled")
        pending_df = self.requests_in(feed)
        late_rejections = []
        if handled_table in version.tables:
            # Only requests at or above the batch's minimum seq matter. Collect it as a literal for predicate pushdown.
            (min_seq,) = pending_df.agg(F.min("seq")).first()
            handled_df = version.read(handled_table).filter(col("seq") >= min_seq)
            pending_df = materialize(pending_df.join(handled_df, "seq", "left_anti"))
            if pending_df.isEmpty():
                return {}
            batch_df = self._with_rivals(version, pending_df, handled_df)
            if self.decided_per:
                late_df, batch_df = (
                    batch_df.join(self.results(version), [*self.decided_per], how)
                    for how in ("semi", "anti")
                )
                late_rejections.append(
                    late_df.withColumn("reason", lit("already_decided"))
                )
        else:
            batch_df = pending_df = materialize(pending_df)
        write_result = self.write(version.shop, batch_df)
        return {
            **write_result.changes,
            handled_table: Change(
                added=pending_df if self.last_wins_per else pending_df.select("seq")
            ),
            self._table("results"): Change(added=write_result.returned),
            self._table("rejected"): Change(
                added=union_by_name([write_result.rejected, *late_rejections])
            ),
        }

    def requests_in(self, feed: DataFrame) -> DataFrame:
        """Filter the feed to this workflow's requests and deduplicate them."""
        for column, value in self.takes.items():
            feed = feed.filter(col(column) == value)
        return deduplicate_requests(feed)

    def results(self, version: Version) -> DataFrame:
        """Return the results of all requests processed as of `version`."""
        return version.read(self._table("results"))

    def quarantine(self, version: Version) -> DataFrame:
        """Return all rows rejected as of `version`, each with a `reason`."""
        return version.read(self._table("rejected"))

    def _with_rivals(
        self, version: Version, pending_df: DataFrame, handled_df: DataFrame
    ) -> DataFrame:
        """Add previously accepted requests for the same keys, so a late request cannot overwrite a newer one."""
        if self.last_wins_per is None:
            return pending_df
        previous_df = filter_by_batch_keys(handled_df, pending_df, self.last_wins_per)
        return pending_df.unionByName(
            previous_df.join(self.quarantine(version), "seq", "left_anti")
        )

    def _table(self, suffix: str) -> str:
        return f"{self.name}_{suffix}"


def build_outcomes(
    validated_df: DataFrame, success_outcome: str, columns: Sequence[str] = ()
) -> DataFrame:
    """Return each request's `seq`, `outcome` (its `fault` or `success_outcome`) and `columns` (null on failure)."""
    succeeded = col("fault").isNull()
    return validated_df.select(
        "seq",
        coalesce("fault", lit(success_outcome)).alias("outcome"),
        *[when(succeeded, col(column)).alias(column) for column in columns],
    )
