"""Tests of the carelytics library."""
