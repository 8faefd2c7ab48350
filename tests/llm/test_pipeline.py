"""Test the pipeline end to end and all queries on empty tables. Insults and credentials are fake."""

from __future__ import annotations

from functools import partial
from random import Random

import corpus_pipeline
from carbonframe.llm.__main__ import available_queries, main
from carbonframe.session import run_concurrently
from carbonframe.sources.tables import table_path
from tests.comparison import assert_rows, collect_rows
from tests.llm import corpora


def test_each_stage_changes_expected_rows_and_preserves_schema(spark, tmp_path):
    random = Random(15)
    clean_rows = [
        (doc_id, corpora.generate_text(random, 40)) for doc_id in range(100, 300)
    ]
    toxic_rows = [
        (doc_id, corpora.generate_text(random, 40) + " grumpledorf" * 2)
        for doc_id in range(300, 340)
    ]
    injected_rows = [
        (400, clean_rows[0][1]),
        (401, f"A line of its own stays.\n{clean_rows[1][1]}!"),
        (402, clean_rows[2][1].replace(" ", "  ")),
        (403, "Log in with password=not-a-real-one today."),
    ]
    documents = corpora.create_documents_df(
        spark, [*corpora.edge_case_rows(), *clean_rows, *toxic_rows, *injected_rows]
    )
    label_rows = [(doc_id, 1, int(doc_id >= 300)) for doc_id in range(120, 330)]
    data_dir = corpora.write_folder(
        tmp_path / "tables",
        documents=documents,
        labels=corpora.create_labels_df(spark, label_rows),
    )
    packed_df = corpus_pipeline.run(spark, data_dir, str(tmp_path / "stages"))

    snapshots = [set(collect_rows(documents.select("doc_id", "text")))]
    for name, _ in corpus_pipeline.STAGES[:-1]:
        stage_df = spark.read.parquet(table_path(str(tmp_path / "stages"), name))
        assert stage_df.dtypes == documents.dtypes
        assert stage_df.filter(
            "NOT n_chars <=> length(text) OR doc != 'extra'"
        ).isEmpty()
        snapshots.append(set(collect_rows(stage_df.select("doc_id", "text"))))
    removed = [before - after for before, after in zip(snapshots, snapshots[1:])]
    added = [after - before for before, after in zip(snapshots, snapshots[1:])]

    near_duplicates = {
        (1, ""),
        (2, " \t\r\n\x0b\x0c"),
        (None, None),
        (2**63 - 1, "ONE"),
    }
    duplicate_line_rows = {*injected_rows[:2], corpora.edge_case_rows()[9]}
    assert removed == [
        set(toxic_rows),
        duplicate_line_rows,
        {injected_rows[2], *near_duplicates},
        {injected_rows[3]},
    ]
    deduplicated_row = (9, "a b c d e a b c d e a b c d e f\n\n \nsame\n \nsame ")
    redacted_row = (403, "Log in with password=[REDACTED] today.")
    assert added == [
        set(),
        {(401, "A line of its own stays."), deduplicated_row},
        set(),
        {redacted_row},
    ]
    assert packed_df.filter("piece = 0").count() == len(snapshots[-1])


def test_private_keys_are_redacted_despite_line_deduplication(
    spark, tmp_path, without_broadcasts
):
    random = Random(16)
    intros = {
        key: corpora.generate_text(random, 30)
        for key in corpora.generate_private_keys(random)
    }
    rows = enumerate(f"{intro}\n{key}" for key, intro in intros.items())
    tables = {
        "documents": corpora.create_documents_df(spark, rows),
        "labels": corpora.create_labels_df(spark, []),
    }
    corpus_pipeline.run(spark, corpora.write_folder(tmp_path, **tables), str(tmp_path))
    redacted_df = spark.read.parquet(table_path(str(tmp_path), "secret_scan")).select(
        "text"
    )
    assert_rows(redacted_df, [(f"{intro}\n[REDACTED]",) for intro in intros.values()])


def test_empty_tables_give_empty_results(spark, empty_corpus):
    jobs = available_queries() | {"pipeline": corpus_pipeline.run}

    def run_job(job) -> list[tuple]:
        return collect_rows(job(spark, empty_corpus))

    results = run_concurrently(spark, [partial(run_job, job) for job in jobs.values()])
    assert dict(zip(jobs, results)) == {name: [] for name in jobs}
    assert len(jobs) == 14


def test_cli_saves_query_result(spark, odd_corpus, tmp_path):
    main(["secret_spans", odd_corpus, "--save", str(tmp_path / "spans")])
    assert spark.read.parquet(str(tmp_path / "spans")).count() == len(
        corpora.edge_case_rows()
    )
