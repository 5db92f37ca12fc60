"""Tests for the tallyfold library."""
