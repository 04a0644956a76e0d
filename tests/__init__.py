"""Tests for skyledger."""
