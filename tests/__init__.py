"""Tests for tabletree."""
