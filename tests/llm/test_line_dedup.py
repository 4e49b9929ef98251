import random
import re
from collections import Counter
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from meterlab.llm.line_dedup import LineIndex, drop_frequent_lines
from meterlab.sources import storage
from tests.builders import make_df
from tests.faults import stopped_at
from tests.llm.corpora import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    make_documents,
    sort_rows,
    lower,
    collect_sorted_rows,
)

RESULT_COLUMNS = ("row.doc_id", "text", "n_lines", "n_dropped")


def reference_line_dedup(rows, min_docs):
    def normalize(line):
        return lower(line.strip(" \t\n\v\f\r"))

    doc_lines = [(doc_id, (text or "").split("\n")) for doc_id, text in rows]
    doc_counts = Counter(
        key for _, lines in doc_lines for key in set(map(normalize, lines)) if key
    )
    for doc_id, lines in doc_lines:
        retained_lines = [
            line for line in lines if doc_counts[normalize(line)] < min_docs
        ]
        yield doc_id, "\n".join(retained_lines), len(lines), len(lines) - len(
            retained_lines
        )


def random_rows(seed, doc_ids):
    rng = random.Random(seed)
    templates = ["line {}", "LINE {}", " \tLine {}\r", "É {}", "é {}", ""]
    return [
        (
            doc_id,
            "\n".join(
                rng.choice(templates).format(rng.randrange(60)) for _ in range(6)
            ),
        )
        for doc_id in doc_ids
    ]


def test_line_dedup_matches_reference(spark, configure):
    configure("spark.meterlab.maxBroadcastRows", 0)
    configure("spark.meterlab.rowsPerSalt", 1000)
    long_text = "\n".join(f"own {n}" if n % 2 else "line 1" for n in range(40_000))
    rows = [
        *random_rows(1, range(100, 160)),
        *enumerate(EDGE_CASE_TEXTS),
        (50, long_text),
        (51, "only here\n" * 5),
        *[(52, "in a repeated row\nline 2")] * 3,
        (53, "one text\nline 1"),
        (53, "line 1\nanother text"),
        (None, "line 1\nwithout an id"),
    ]
    result_df = drop_frequent_lines(make_documents(spark, rows), min_docs=3)
    assert collect_sorted_rows(result_df, *RESULT_COLUMNS) == sort_rows(
        reference_line_dedup(rows, min_docs=3)
    )


def test_empty_input_returns_no_rows(spark):
    assert drop_frequent_lines(make_documents(spark, []), n_batches=1).count() == 0


def test_batches_are_stored_as_sorted_runs_and_compacted_by_level(
    spark, tmp_path, capsys
):
    def open_index():
        return LineIndex(
            spark, str(tmp_path), n_buckets=2, min_docs=3, runs_per_level=2
        )

    batches = [random_rows(n, range(20 * n, 20 * n + 20)) for n in range(5)]
    with stopped_at(storage, "create_json"):
        open_index().add("0", make_documents(spark, batches[0]))
    for batch_id in [0, 1, 1, 2, 3, 4]:
        open_index().add(str(batch_id), make_documents(spark, batches[batch_id]))

    index, rows = open_index(), sum(batches, [])
    assert sorted(index.levels.values()) == [0, 2]
    assert len(index.merged_runs()) == 7
    for run in index.levels:
        files = list(Path(tmp_path, "runs", run).glob("*.parquet"))
        hashes_per_file = [
            pq.read_table(file)["line_hash"].to_pylist() for file in files
        ]
        assert len(files) == 2 and all(
            hashes == sorted(hashes) for hashes in hashes_per_file
        )
    deduped_df = index.strip(make_documents(spark, rows))
    assert collect_sorted_rows(deduped_df, *RESULT_COLUMNS) == sort_rows(
        reference_line_dedup(rows, min_docs=3)
    )

    deduped_df.explain()
    assert not re.search("Python|Arrow", capsys.readouterr().out)
    index.undecided_keys(
        index.hash_lines(make_df(spark, DOCUMENTS_SCHEMA, rows))
    ).explain()
    plan = capsys.readouterr().out
    assert (
        len(re.findall("SortMergeJoin .* LeftAnti", plan))
        == plan.count("Bucketed: true")
        == 2
    )
    assert "Exchange" not in plan.partition("Generate")[2]


def test_add_skips_already_frequent_keys(spark, tmp_path):
    index = LineIndex(spark, str(tmp_path), n_buckets=1, min_docs=2, min_length=3)
    assert collect_sorted_rows(
        index.strip(make_documents(spark, [(1, "menu")])), "text"
    ) == [("menu",)]
    index.add("first", make_documents(spark, [(1, "menu\nab"), (2, "menu\nab")]))
    second_batch_df = make_documents(spark, [(3, "menu\nab\nnews")])
    index.add("second", second_batch_df)
    assert pq.read_table(tmp_path / "runs" / list(index.levels)[-1]).num_rows == 1
    assert collect_sorted_rows(index.strip(second_batch_df), "text") == [("ab\nnews",)]
    with pytest.raises(ValueError, match="was built with"):
        LineIndex(spark, str(tmp_path), n_buckets=1, min_docs=5)


def test_small_input_uses_shuffled_hash_join_without_broadcast_or_sort(spark, capsys):
    docs_df = make_documents(spark, [(1, "a"), (2, "a")])
    drop_frequent_lines(docs_df, min_docs=2, n_batches=1).explain()
    plan = capsys.readouterr().out
    assert "ShuffledHashJoin" in plan and "Broadcast" not in plan and "Sort" not in plan
