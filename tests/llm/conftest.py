"""Helpers for the text operator tests: small document tables built in place."""

from __future__ import annotations

import pytest

DOCUMENTS = "doc_id bigint, text string, lang string, source string, n_chars bigint"


@pytest.fixture(scope="session")
def documents(spark):
    def build(texts, lang="en", source="web"):
        """A documents table from texts, (doc_id, text) pairs or whole rows."""
        rows = []
        for i, x in enumerate(texts):
            if isinstance(x, tuple) and len(x) == 5:
                rows.append(x)
            else:
                doc_id, text = x if isinstance(x, tuple) else (i, x)
                rows.append((doc_id, text, lang, source, len(text or "")))
        return spark.createDataFrame(rows, DOCUMENTS)

    return build
