"""Persisted quality gate state: whether the gate is enabled and which files it excludes from silver."""

from __future__ import annotations

import json
from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import Column

from flagfall.operators.joins import isin_null_safe
from flagfall.plans.lake import Lake
from flagfall.trips import SOURCE_FILE

_STATE_FILE = "state/gate.json"


@dataclass(frozen=True)
class GateState:
    """The gate's threshold and held files. ``max_invalid_share`` is None when the gate is disabled."""

    max_invalid_share: Decimal | None = None
    files: frozenset[str] = frozenset()

    @classmethod
    def of(cls, lake: Lake) -> GateState:
        state_file = lake.root / _STATE_FILE
        state = json.loads(state_file.read_text()) if state_file.exists() else None
        return (
            cls(Decimal(state["max_invalid_share"]), frozenset(state["files"]))
            if state
            else cls()
        )

    def store(self, lake: Lake) -> None:
        state_file = lake.root / _STATE_FILE
        if self.max_invalid_share is not None:
            state_file.write_text(
                json.dumps(
                    {
                        "max_invalid_share": str(self.max_invalid_share),
                        "files": sorted(self.files),
                    }
                )
            )
        elif state_file.exists():
            state_file.write_text("null")

    def is_held(self) -> Column:
        return isin_null_safe(SOURCE_FILE, self.files)
