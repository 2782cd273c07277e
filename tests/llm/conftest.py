"""Small helpers for the corpus operators' tests."""

from __future__ import annotations

import os

import pytest


@pytest.fixture(scope="session")
def documents(spark):
    """Builds a documents table from (doc_id, text) pairs, with the other columns filled in."""
    def build(rows, source="src"):
        data = [(i, t, "en", source, len(t) if t is not None else None) for i, t in rows]
        return spark.createDataFrame(data, "doc_id long, text string, lang string, source string, n_chars long")

    return build


@pytest.fixture(scope="session")
def small_data(data_root) -> str:
    return os.path.join(data_root, "sf0.001")
