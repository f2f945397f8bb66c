"""Run a sequence of write stages and publish them atomically as one version."""

from collections.abc import Callable, Sequence

from ordermill.sources.scratch import scratch_scope
from ordermill.sources.store import Changes, Store, Version

Stage = Callable[[Version], Changes]


def run_stages(store: Store, run_id: str, stages: Sequence[Stage]) -> Version:
    """Run each stage on the previous stage's result and return the version containing all their changes.

    Stages commit to a draft that is not visible to readers of the store. Given the same `run_id`, an
    interrupted run resumes after its last completed stage and a completed run is a no-op. If another writer
    has committed between attempts, the draft is stale and the run restarts from the latest version.
    """
    base = store.latest()
    if run_id in base.progress:
        return store.version(base.progress[run_id])
    draft = Store(
        store.spark, f"{store.root}/_runs/{run_id}/from-{base.number}"
    ).latest()
    if draft.number == 0:
        draft = draft.publish(base.tables)
    for stage in stages[draft.number - 1 :]:
        with scratch_scope(store.spark):
            draft = draft.commit(stage(draft))
    return base.publish(draft.tables, {run_id: base.number + 1})
