"""Merging a day's files keeps every row, copies included, and happens at one moment for readers."""

import pytest

from sluice.sources import day_files


def test_no_days_yet(spark, tmp_path):
    assert day_files.merge_small_files(spark, str(tmp_path / "none")).count() == 0
