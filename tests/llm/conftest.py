"""Fixtures for the corpus tests."""

import pytest

from skillboard.llm import linking


@pytest.fixture
def small_tiles(monkeypatch, as_if_large) -> None:
    """Lower the thresholds so that a few rows trigger hot-key handling and bucket splitting."""
    monkeypatch.setattr(linking, "TILE_SIZE", 6)
    monkeypatch.setattr(linking, "GUIDES_PER_BUCKET", 2)
