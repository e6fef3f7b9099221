"""Tests for the cataloom package."""
