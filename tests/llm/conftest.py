import pytest

from bonusgrid.llm import lookups


@pytest.fixture(params=[lookups.FEWEST_ROWS_PER_PART, 2], ids=["quiet", "busy"])
def quiet_and_busy_keys(request, monkeypatch):
    """Run a test with default settings, then with almost all repeated join keys deemed skewed."""
    monkeypatch.setattr(lookups, "FEWEST_ROWS_PER_PART", request.param)
