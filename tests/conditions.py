"""Config overrides that simulate large inputs or a different time zone on small test data."""

from __future__ import annotations

import pytest

from martforge.operators import expand, joins, overlaps
from martforge.sources import store
from martforge.telemetry import comparisons

NO_AUTOMATIC_BROADCAST = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
# This time zone has a fractional-hour UTC offset and a DST gap on 2024-03-10.
OTHER_TIME_ZONE = {"spark.sql.session.timeZone": "America/St_Johns"}


def shrink_limits(monkeypatch: pytest.MonkeyPatch) -> None:
    """Lower every size threshold so that small inputs exercise the code paths for large data."""
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 0)
    monkeypatch.setattr(joins, "ROWS_PER_SALT", 4)
    monkeypatch.setattr(joins, "HOT_KEYS_PER_TASK", 5 / 8)
    monkeypatch.setattr(overlaps, "LARGE_GROUP", 3)
    monkeypatch.setattr(expand, "ROWS_PER_BLOCK", 2)
    monkeypatch.setattr(store, "MAX_UPSERTS", 2)
    monkeypatch.setattr(comparisons, "RUNS_PER_BLOCK", 12)
