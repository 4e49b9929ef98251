from collections import Counter

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tests.builders import make_arrow_table, make_df
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    apply_random_edits,
    sort_rows,
    generate_text,
    collect_sorted_rows,
    with_colliding_columns,
    words_of,
)

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"
STAGES = dict(corpus_pipeline.STAGES)
LONG = generate_text("long", 100_000)
GOOD = generate_text("good", 60)
WELL_FORMED = [(20, LONG), (21, GOOD), (21, GOOD), (None, generate_text("no id", 60))]
EDGE_CASE_ROWS = [*enumerate(EDGE_CASE_TEXTS), *WELL_FORMED]


def apply_stage(spark, stage_name, rows):
    docs_df = with_colliding_columns(make_df(spark, SCHEMA, rows))
    result_df = STAGES[stage_name](spark, docs_df, "unused")
    assert stage_name == "sequence_packing" or result_df.dtypes == docs_df.dtypes
    return result_df


def test_pipeline_applies_all_stages(spark, tmp_path):
    texts = {n: f"{generate_text(n, 200)}\nAll rights reserved." for n in range(12)}
    texts |= {
        20: apply_random_edits(generate_text(3, 200), 0, 1),
        21: texts[4],
        22: "too short",
        23: "buy now " * 99,
    }
    rows = [
        (n, text, "en", "a" if n < 3 else "b", len(text)) for n, text in texts.items()
    ]
    pq.write_table(make_arrow_table(SCHEMA, rows), tmp_path / "documents.parquet")
    pieces_df = corpus_pipeline.run(spark, str(tmp_path))

    # The 2,400-word budget allocates 800 to source a (3 docs) and 1,600 to source b (9 docs).
    copy_counts = Counter(
        doc_id for (doc_id,) in collect_sorted_rows(pieces_df, "doc_id")
    )
    assert sorted(copy_counts[n] for n in range(3)) == [1, 1, 2]
    assert sorted(copy_counts[n] for n in range(3, 12)) == [0] + [1] * 8
    expected_df = apply_stage(
        spark,
        "sequence_packing",
        [(n, generate_text(n, 200)) for n in copy_counts.elements()],
    )
    assert collect_sorted_rows(pieces_df, "doc_id", "ids_crc32") == collect_sorted_rows(
        expected_df, "doc_id", "ids_crc32"
    )
    assert copy_counts.total() == 12


def test_failed_run_resumes_from_last_checkpoint(spark, tmp_path, monkeypatch):
    stage_calls = []

    def add_one(spark, docs_df, sf_dir):
        stage_calls.append("add_one")
        return docs_df.selectExpr("doc_id + 1 AS doc_id")

    def double(spark, docs_df, sf_dir):
        factor = 2 if "double" in stage_calls else "int(raise_error('stopped'))"
        stage_calls.append("double")
        return docs_df.selectExpr(f"doc_id * {factor} AS doc_id")

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [("add_one", add_one), ("double", double)]
    )
    input_dir, other_input_dir, checkpoint_dir = (
        tmp_path / name for name in ("tables", "others", "results")
    )
    for directory in (input_dir, other_input_dir):
        directory.mkdir()
        pq.write_table(
            make_arrow_table(SCHEMA, [(4, GOOD)]), directory / "documents.parquet"
        )
    with pytest.raises(Exception, match="stopped"):
        corpus_pipeline.run_with_checkpoints(spark, str(input_dir), str(checkpoint_dir))
    assert collect_sorted_rows(
        corpus_pipeline.run_with_checkpoints(spark, str(input_dir), str(checkpoint_dir))
    ) == [(10,)]
    assert stage_calls == ["add_one", "double", "double"]
    with pytest.raises(ValueError, match="holds the results for"):
        corpus_pipeline.run_with_checkpoints(
            spark, str(other_input_dir), str(checkpoint_dir)
        )


def test_n_chars_is_recomputed_when_text_changes(spark):
    rows = [(n, f"é{n}\nmenu", "en", "a", 7) for n in range(10)] + [
        (10, "same", "en", "a", None)
    ]
    assert collect_sorted_rows(apply_stage(spark, "line_dedup", rows), "n_chars") == [
        (2,)
    ] * 10 + [(None,)]


@pytest.mark.parametrize(
    ("name", "expected"),
    [
        ("quality_rules", WELL_FORMED),
        ("line_dedup", [(doc_id, text or "") for doc_id, text in EDGE_CASE_ROWS]),
        ("minhash_dedup", set(EDGE_CASE_ROWS)),
        ("source_mixing", [row for row in EDGE_CASE_ROWS if words_of(row[1])]),
    ],
)
def test_stage_handles_edge_case_rows(spark, name, expected):
    assert collect_sorted_rows(
        apply_stage(spark, name, EDGE_CASE_ROWS), "doc_id", "text"
    ) == sort_rows(expected)


def test_packing_retains_all_edge_case_rows(spark):
    first_pieces_df = apply_stage(spark, "sequence_packing", EDGE_CASE_ROWS).filter(
        "piece = 0"
    )
    assert collect_sorted_rows(first_pieces_df, "doc_id") == sort_rows(
        row[:1] for row in EDGE_CASE_ROWS
    )


def test_empty_input_returns_no_rows(spark, tmp_path):
    pq.write_table(make_arrow_table(SCHEMA, []), tmp_path / "documents.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
