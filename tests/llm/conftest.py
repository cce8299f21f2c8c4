"""Rows that every operator must take: nulls, odd texts, repeated rows and columns with common names."""

from __future__ import annotations

import pytest

SCHEMA = ("doc_id long, text string, lang string, source string, n_chars long, id long, size string, key string, "
          "shard string, score string, draw long, text_group long, component_id long")


def prose(start: int, count: int) -> str:
    return " ".join(f"word{start * 7919 + k * k % 977}" for k in range(count))


def rows_of(texts: list) -> list[tuple]:
    return [(k, text, "en", f"s{k % 3}", None, 9, "x", "x", "x", "x", 9, 9, 9) for k, text in enumerate(texts)]


@pytest.fixture(scope="session")
def odd_documents(spark):
    texts = [None, "", "   ", "one", "one two", prose(1, 60), prose(1, 60), prose(2, 30_000), "\U0001f9ea 123 !?",
             "x" * 200_000]
    rows = rows_of(texts)
    unnamed = [(None, prose(4, 50), None, None, *[None] * 9), (None, None, None, None, *[None] * 9)]
    return spark.createDataFrame([*rows, rows[5], rows[5], *unnamed], SCHEMA)


@pytest.fixture(scope="session")
def no_documents(spark):
    return spark.createDataFrame([], SCHEMA)
