"""Run metadata, attached to every row and audit entry that a pipeline run writes."""

from __future__ import annotations

import time
from dataclasses import dataclass
from datetime import UTC, datetime

from pyspark.sql import Column
from pyspark.sql.functions import lit

# A run id is the run's UTC start time at second precision, such as 20260105T220500Z.
RUN_ID_FORMAT = "%Y%m%dT%H%M%SZ"


@dataclass(frozen=True)
class Run:
    """A run's id and timestamp, captured once so that task retries and later steps write the same values."""

    id: str
    processed_at: datetime

    @classmethod
    def start(cls, after: Run | None = None) -> Run:
        """Start a new run. Pass the previous run as ``after`` to guarantee a different id."""
        while True:
            now = datetime.now(UTC)
            run = cls(now.strftime(RUN_ID_FORMAT), now)
            if after is None or run.id != after.id:
                return run
            time.sleep(1 - now.microsecond / 1e6)

    @classmethod
    def resume(cls, run_id: str) -> Run:
        """Resume with an existing run id, from an interrupted run or a scheduler."""
        if datetime.strptime(run_id, RUN_ID_FORMAT).strftime(RUN_ID_FORMAT) != run_id:
            raise ValueError(f"A run id looks like 20260105T220500Z, not {run_id!r}")
        return cls(run_id, datetime.now(UTC))

    def stamp(self, id_column: str, time_column: str) -> dict[str, Column]:
        """Return the run id and timestamp as literal columns with the given names, for ``withColumns``."""
        return {id_column: lit(self.id), time_column: lit(self.processed_at)}
