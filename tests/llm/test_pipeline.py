"""Check that each pipeline stage takes effect, and that stages and reports handle edge cases and empty tables."""

from __future__ import annotations

import os
import subprocess
import sys
from collections import Counter

import pytest

import corpus_pipeline
from tests.comparing import collect_sorted_rows
from tests.llm.corpora import (
    apply_random_edits,
    make_edge_case_documents,
    generate_text,
    write_documents,
)
from tillroll.llm import queries
from tillroll.llm.__main__ import main
from tillroll.llm.frames import checkpoint_to_parquet
from tillroll.session import run_concurrently


def test_each_stage_outputs_expected_documents(spark, tmp_path):
    clean_rows = [(i, generate_text(i, 150 + i)) for i in range(30)]
    menu = "Home | News | Shop | Help"
    bad_rows = [
        (40, "\n".join(f"{menu} | {generate_text(i, 1)}" for i in range(2))),
        (41, f"{menu}\n{clean_rows[1][1]}"),
        (42, apply_random_edits(clean_rows[2][1], seed=1, edits=2) + " Thanks."),
    ]
    folder = write_documents(tmp_path, clean_rows + bad_rows)
    docs, id_counts = queries.read_table(spark, folder), {}
    input_dtypes = docs.dtypes
    for name, stage in corpus_pipeline.STAGES:
        docs = checkpoint_to_parquet(stage(spark, docs, folder), name)
        id_counts[name] = Counter(
            doc_id for (doc_id,) in collect_sorted_rows(docs, "doc_id")
        )
        assert name == "packing" or (
            docs.dtypes == input_dtypes
            and docs.filter("n_chars != length(text)").isEmpty()
        )

    assert id_counts["quality_rules"] == Counter([*range(30), 41, 42])
    assert id_counts["exact_dedup"] == Counter([*range(30), 42])
    assert id_counts["near_dedup"] == Counter(range(30))
    assert (
        id_counts["source_mixing"].total() == pytest.approx(45, abs=2)
        and max(id_counts["source_mixing"].values()) == 2
    )
    assert id_counts["packing"] == id_counts["source_mixing"]


def test_each_stage_handles_edge_case_rows(spark, tmp_path):
    folder = write_documents(tmp_path, make_edge_case_documents())
    docs = queries.read_table(spark, folder)
    counts = run_concurrently(
        spark,
        lambda stage: stage[1](spark, docs, folder).count(),
        corpus_pipeline.STAGES,
    )
    assert counts[:3] == [8, 9, 12] and min(counts) > 0


def test_empty_corpus_returns_empty_results(spark, no_documents_dir):
    reports = [
        corpus_pipeline.run,
        queries.document_licenses,
        queries.passages_removed,
        queries.personal_data_spans,
        queries.shard_assignment,
    ]
    assert not any(
        run_concurrently(
            spark, lambda report: report(spark, no_documents_dir).collect(), reports
        )
    )


def test_script_runs_without_library_on_worker_pythonpath(spark, tmp_path):
    folder = write_documents(
        tmp_path,
        [
            (1, generate_text(1, 100)),
            (2, generate_text(1, 100) + " Thanks."),
            (3, generate_text(1, 100)),
        ],
    )
    environment = {
        name: value for name, value in os.environ.items() if name != "PYTHONPATH"
    }
    command = [sys.executable, corpus_pipeline.__file__, folder, f"{folder}/layout"]
    subprocess.run(command, cwd=tmp_path, env=environment, check=True, timeout=600)
    assert set(
        collect_sorted_rows(
            spark.read.parquet(f"{folder}/layout"), "doc_id", "sequence_id"
        )
    ) == {(1, 0)}


def test_cli_writes_report(spark, tmp_path):
    main(
        [
            "exact_copy_groups",
            write_documents(tmp_path, [(1, "a"), (2, "a ")]),
            f"{tmp_path}/report",
        ]
    )
    assert collect_sorted_rows(
        spark.read.parquet(f"{tmp_path}/report"), "doc_id", "keep_id"
    ) == [(1, 2), (2, 2)]
