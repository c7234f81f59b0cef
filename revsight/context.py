"""Run context: identifiers and clock values stamped on outputs.

Jobs never read the wall clock.  A run id and a set of timestamps are passed
in, so a rerun with the same context produces the same rows.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, replace


def utc(text: str) -> dt.datetime:
    """Parse ``yyyy-MM-dd HH:mm:ss`` as an aware UTC datetime."""
    return dt.datetime.strptime(text, "%Y-%m-%d %H:%M:%S").replace(tzinfo=dt.timezone.utc)


@dataclass(frozen=True)
class RunContext:
    """Identifiers and instants of one pass through the lakehouse."""

    pipeline_name: str = "review_integrity_lakehouse"
    pipeline_version: str = "4.0.0"
    bronze_execution_id: str = "brz-2022-03-22-a"
    silver_execution_id: str = "slv-2022-03-22-a"
    feature_execution_id: str = "feat-2022-03-22-a"
    evaluation_run_id: str = "run-2022-03-22-a"
    quality_execution_id: str = "dq-2022-03-22-a"
    ingest_time: dt.datetime = utc("2022-03-22 01:00:00")
    processed_at: dt.datetime = utc("2022-03-22 02:00:00")
    features_at: dt.datetime = utc("2022-03-22 03:00:00")
    evaluated_at: dt.datetime = utc("2022-03-22 04:00:00")
    published_at: dt.datetime = utc("2022-03-22 05:00:00")

    def with_run(self, evaluation_run_id: str, **changes) -> "RunContext":
        return replace(self, evaluation_run_id=evaluation_run_id, **changes)


DEFAULT_CONTEXT = RunContext()
