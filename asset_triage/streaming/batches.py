"""Apply micro-batches to published tables with exactly-once semantics."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from asset_triage.errors import InputError
from asset_triage.operators.matching import Matcher
from asset_triage.plans.counter_table import require_compatible_matcher
from asset_triage.sinks.editions import Draft, load_current_snapshot

_PROGRESS = "_stream"


def build_batch_writer(
    stream: DataFrame,
    matcher: Matcher,
    folder: str,
    process_batch: Callable[[DataFrame, Draft], None],
) -> DataStreamWriter:
    """Return a writer that runs `process_batch` on each micro-batch and publishes a snapshot to `folder`.

    Each snapshot records its batch ID. Spark replays the last batch after a restart; if that batch
    was already published, it is skipped. The caller sets the trigger and starts the writer.

    Raises:
        InputError: The tables were built with an incompatible matcher, or their stream checkpoint is missing.
    """
    snapshot = load_current_snapshot(stream.sparkSession, folder)
    require_compatible_matcher(snapshot, matcher)
    if snapshot.number and not snapshot.root.exists(_PROGRESS):
        raise InputError(
            f"{folder} holds tables but no record of what a stream has read into them"
        )

    def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
        nonlocal snapshot
        if batch_id > snapshot.facts.get("batch_id", -1):
            with snapshot.draft() as pending:
                process_batch(batch_df, pending)
                snapshot = pending.publish(batch_id=batch_id, basis=matcher.basis)
        else:
            # A replayed batch must still be executed so that upstream stateful operators update their state.
            batch_df.write.format("noop").mode("append").save()

    return stream.writeStream.foreachBatch(commit_batch).option(
        "checkpointLocation", snapshot.root.path(_PROGRESS)
    )
