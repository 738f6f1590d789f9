"""Shared helpers: tables of texts built by a test."""

from __future__ import annotations

import os
from collections.abc import Callable

import pytest
from pyspark.sql import DataFrame

CLASHING = (
    "id", "size", "component", "block", "spans", "n_words", "hits", "learn", "fit", "half", "label_id", "own_id",
    "language", "host", "declared", "dropped_id", "text_searched", "spans_fixed", "spans_found",
)


@pytest.fixture
def texts(spark) -> Callable[..., DataFrame]:
    """Rows of ``doc_id`` and ``text``, with further columns that clash with names the operators use inside."""

    def build(rows: list[tuple[int | None, str | None]]) -> DataFrame:
        schema = "doc_id long, text string, " + ", ".join(f"{name} string" for name in CLASHING)
        return spark.createDataFrame([(*r, *["x"] * len(CLASHING)) for r in rows], schema)

    return build


@pytest.fixture
def tokenizer_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
