"""Fixtures for the corpus operators."""

import pytest


@pytest.fixture
def tiny_blocks(monkeypatch):
    """Reduce the block size so that even a small corpus is split into many blocks and shards."""
    monkeypatch.setattr("tabletree.llm.blocks.BLOCK_BYTES", 2_000)
