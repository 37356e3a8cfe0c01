"""Continuous merge of the passenger change feed into the manifest.

Per passenger the stream keeps two commutative aggregates in its state: the greatest update
by ``(recorded_at, update_id)`` and the smallest delete.  Arrival order therefore cannot
matter: an older update arriving after a newer one changes neither, and a redelivered update
is a no-op.  Each micro-batch merges the passengers it touched into the manifest in place; a
batch that is repeated after a restart leaves the table as it is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from tablestats.operators.changes import KeyedTable, latest_changes
from tablestats.streaming.common import run_to_completion


def merge_manifest_stream(manifest: KeyedTable, updates: DataFrame, checkpoint: str, values):
    """Merge all updates that have arrived into the table."""
    state = latest_changes(updates, manifest.key, list(manifest.order), values)

    def sink(batch: DataFrame, batch_id: int) -> None:
        manifest.merge(batch, values)

    return run_to_completion(state.writeStream.outputMode("update").foreachBatch(sink), checkpoint)
