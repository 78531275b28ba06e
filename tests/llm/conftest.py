"""Input directory fixtures for the corpus report tests."""

from __future__ import annotations

from pathlib import Path

import pytest

from tests.llm.corpora import make_edge_case_documents, read_documents, write_documents


@pytest.fixture(scope="session")
def documents_dir(data_dir: Path, tmp_path_factory: pytest.TempPathFactory) -> str:
    """Return a directory containing the sample documents and the edge-case documents."""
    return write_documents(
        tmp_path_factory.mktemp("documents"),
        read_documents(data_dir / "sf0.01") + make_edge_case_documents(),
    )


@pytest.fixture(scope="session")
def no_documents_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_documents(tmp_path_factory.mktemp("no-documents"), [])
