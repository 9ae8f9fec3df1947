import pytest

from footfall.llm import exchange


@pytest.fixture
def many_parts(monkeypatch):
    """Deal even small tables into many parts and buckets."""
    monkeypatch.setattr(exchange, "CELL_BYTES", 100)
