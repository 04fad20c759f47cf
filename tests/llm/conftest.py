import pytest

from wardloom.llm import blocks


@pytest.fixture
def relayed(monkeypatch):
    """Force a small corpus to use the relayed lookups meant for hundreds of gigabytes."""
    monkeypatch.setattr(blocks, "RELAYS_FROM_BYTES", 1)
    monkeypatch.setattr(blocks, "REGION_BYTES", 30_000)
