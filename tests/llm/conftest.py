"""Shared fixtures for the corpus tests."""

from __future__ import annotations

import pytest

from carbonframe import workspace
from carbonframe.sources.tables import create_local_df
from tests.llm import corpora


@pytest.fixture(scope="session")
def odd_corpus(spark, tmp_path_factory) -> str:
    label_rows = [
        (3, 1, 0),
        (3, 1, 0),
        (4, None, None),
        (9, 0, 1),
        (12, 1, 0),
        (None, 1, 1),
        (77, 0, 1),
    ]
    return corpora.write_folder(
        tmp_path_factory.mktemp("odd_corpus"),
        documents=corpora.create_documents_df(spark, corpora.edge_case_rows()),
        labels=corpora.create_labels_df(spark, label_rows),
    )


@pytest.fixture(scope="session")
def empty_corpus(spark, tmp_path_factory) -> str:
    return corpora.write_folder(
        tmp_path_factory.mktemp("empty_corpus"),
        documents=corpora.create_documents_df(spark, []),
        labels=corpora.create_labels_df(spark, []),
        pages=create_local_df(spark, [], "page_id bigint, url string, html string"),
    )


@pytest.fixture
def without_broadcasts(monkeypatch, configure) -> None:
    """Disable broadcast joins to simulate a corpus whose lookup tables are too large for them."""
    monkeypatch.setattr(workspace, "MAX_BROADCAST_ROWS", 0)
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
