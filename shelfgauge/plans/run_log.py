"""Upsert run events and outcomes into the run log."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit

from shelfgauge.operators.runs import (
    changed_runs,
    events_to_states,
    merge_run_states,
    outcome_columns,
)
from shelfgauge.sources.scratch import materialize
from shelfgauge.sources.store import Store
from shelfgauge.sources.tables import RUN_LOG


def merge_run_events(store: Store, events: DataFrame) -> DataFrame:
    """Merge start and finish events into the run log, and return the runs that changed."""
    return _upsert_run_states(store, merge_run_states(events_to_states(events)))


def close_runs(
    store: Store, outcomes: DataFrame, source: str | Column, endpoint: str | Column
) -> DataFrame:
    """Upsert the outcomes of loaded runs into the run log.

    ``outcomes`` has one row per ``api_call_id`` with ``started_at``, ``finished_at``, ``status``,
    ``total_records`` and ``error_message``.
    """
    outcome_cols = outcome_columns(
        col("status"), col("total_records"), http_status=lit(None)
    )
    identity_cols = {
        "id": col("api_call_id"),
        "source": lit(source),
        "endpoint": lit(endpoint),
    }
    return _upsert_run_states(
        store, RUN_LOG.conform(outcomes.withColumns({**identity_cols, **outcome_cols}))
    )


def _upsert_run_states(store: Store, states: DataFrame) -> DataFrame:
    """Upsert run states with one scan of the log, rewriting only the affected month partitions."""
    with store.transaction():
        changes = materialize(changed_runs(store.read(RUN_LOG), states))
        old_start_times = changes.filter(col("old_start").isNotNull()).select(
            "old_start.started_at"
        )
        store.replace(RUN_LOG, changes, RUN_LOG.months_in(old_start_times))
    return changes.drop("old_start")
