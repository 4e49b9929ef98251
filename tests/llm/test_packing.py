import os
import random
from collections import defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from meterlab.llm import batches
from meterlab.llm.packing import (
    Piece,
    pack_best_fit,
    sort_longest_first,
    pack_documents,
    unpack,
)
from meterlab.llm.queries import build_packed_pieces
from meterlab.llm.tokenization import TextEncoder
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents,
    sort_rows,
    generate_text,
    collect_sorted_rows,
)

FRAGMENTS = [*"aZ7 #@,.\n\t'é漢🙂 \u0085 ", "  ", "'s", "'ll", "the", "<|endoftext|>"]


def tokenizer_path(filename="byte_bpe_50k.json"):
    return os.path.join(os.environ["TOKENIZER_DIR"], filename)


@pytest.fixture(scope="module", params=["byte_bpe_50k.json", "word_bpe_49k.json"])
def encoders(request):
    path = tokenizer_path(request.param)
    return TextEncoder(Path(path).read_text("utf-8")), Tokenizer.from_file(path)


@settings(deadline=None, database=None, max_examples=300)
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS)).map("".join) | st.text(), min_size=1)
)
def test_chunked_encoding_matches_full_text_encoding(encoders, texts):
    chunked_encoder, tokenizer = encoders
    token_ids, offsets = chunked_encoder.encode(pa.array(texts, pa.string()))
    actual = [ids.tolist() for ids in np.split(token_ids, offsets[1:-1])]
    assert actual == [
        tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]


def make_pieces(lengths):
    return [Piece(doc_id, 0, 0, length, b"") for doc_id, length in enumerate(lengths)]


def sorted_sequence_lengths(sequences):
    return sorted(sum(piece.length for piece in sequence) for sequence in sequences)


@settings(deadline=None, database=None)
@given(st.lists(st.integers(1, 20)), st.integers(1, 4))
def test_bitset_best_fit_matches_linear_search(lengths, n_open):
    open_bins, closed_bins = [], []
    for length in lengths:
        load = max((load for load in open_bins if load + length <= 20), default=0)
        if load:
            open_bins.remove(load)
        elif length < 20 and len(open_bins) == n_open:
            closed_bins.append(max(open_bins))
            open_bins.remove(closed_bins[-1])
        (closed_bins if load + length == 20 else open_bins).append(load + length)
    assert sorted_sequence_lengths(
        pack_best_fit(make_pieces(lengths), 20, n_open)
    ) == sorted(closed_bins + open_bins)


def test_packing_efficiency_is_near_optimal():
    rng = random.Random(0)
    lengths = [int(rng.lognormvariate(6, 1)) % 1024 + 1 for _ in range(30_000)]
    sequences = list(
        pack_best_fit(sort_longest_first(make_pieces(lengths), 4096), 1024, 4096)
    )
    assert len(sequences) <= 1.005 * sum(lengths) / 1024


def test_pack_unpack_round_trip_preserves_all_documents(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        *(" a" * n for n in (62, 63, 64, 127)),
        *(generate_text(n, n) for n in range(80)),
    ]
    rows = [*enumerate(texts), (None, "no id"), (-1, "twice"), (-1, "twice")]
    packed_df = pack_documents(
        make_documents(spark, rows), tokenizer_path(), 2, capacity=64, n_open=8
    )
    pieces = unpack(packed_df).collect()

    tokenizer = Tokenizer.from_file(tokenizer_path())
    expected = []
    for doc_id, text in rows:
        token_ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        for piece_index, end in enumerate(reversed(range(len(token_ids), 0, -64))):
            start = max(end - 64, 0)
            expected.append(
                (
                    doc_id,
                    piece_index,
                    start,
                    np.array(token_ids[start:end], "<u4").tobytes(),
                )
            )
    actual = (
        (piece.doc_id, piece.piece, piece.start, bytes(piece.ids)) for piece in pieces
    )
    assert sort_rows(actual) == sort_rows(expected)

    sequence_lengths = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == sequence_lengths[
            piece.sequence_id
        ] and 4 * piece.length == len(piece.ids)
        sequence_lengths[piece.sequence_id] += piece.length
    assert max(sequence_lengths.values()) == 64
    assert sorted(sequence_lengths.values()) == [
        n_tokens for (n_tokens,) in collect_sorted_rows(packed_df, "n_tokens")
    ]


def test_empty_input_returns_no_rows(spark):
    assert (
        unpack(pack_documents(make_documents(spark, []), tokenizer_path(), 2)).count()
        == 0
    )


def test_worker_input_batch_size_is_bounded(spark, monkeypatch):
    map_partitions = batches.map_partitions

    def map_partitions_with_size_check(rows, compute, schema):
        def check_batch_size(batch):
            if batch.nbytes > 4 * 2**20:
                raise ValueError(f"A batch has {batch.nbytes} bytes.")
            return batch

        return map_partitions(
            rows, lambda batch_iter: compute(map(check_batch_size, batch_iter)), schema
        )

    monkeypatch.setattr(batches, "map_partitions", map_partitions_with_size_check)
    text_expr = "repeat(' information', 500) AS text"
    docs_df = spark.range(1000, numPartitions=1).selectExpr("id AS doc_id", text_expr)
    assert build_packed_pieces(docs_df).select("doc_id").distinct().count() == 1000
