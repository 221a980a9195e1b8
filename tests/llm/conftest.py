import pytest

from gridmart.llm import joins
from gridmart.operators import skew


@pytest.fixture
def no_broadcasts(monkeypatch, configure):
    """Disable broadcast joins so that every lookup uses the large-table code path."""
    monkeypatch.setattr(joins, "BROADCAST_LIMIT_ROWS", -1)
    monkeypatch.setattr(skew, "SCOUTED_SHARE", 0.5)
    configure({"spark.sql.autoBroadcastJoinThreshold": -1})
