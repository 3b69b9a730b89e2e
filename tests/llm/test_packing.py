"""Tests for sequence packing: parity with sequential best-fit decreasing and token round trips."""

import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from barledger.llm.packing import (
    assemble_sequences,
    split_into_pieces,
    pack_pieces,
    plan_best_fit,
)
from barledger.llm.queries import (
    default_tokenizer,
    pack_documents,
    compute_packing_layout,
    read_table,
)
from barledger.llm.tokens import ID_TYPE, with_token_ids
from tests.llm.prose import collect_multiset, table, with_conflicting_columns

PIECE_SCHEMA = "doc_id long, piece int, length long"


def reference_packing(lengths, capacity):
    sizes = []
    for length in sorted(lengths, reverse=True):
        candidates = [i for i, size in enumerate(sizes) if size + length <= capacity]
        if candidates:
            sizes[max(candidates, key=sizes.__getitem__)] += length
        else:
            sizes.append(length)
    return sorted(sizes)


def get_contiguous_sequence_sizes(placements):
    """Return sorted sequence sizes from ``(sequence, offset, length)``, asserting contiguity."""
    sizes = defaultdict(int)
    for sequence, offset, length in sorted(placements):
        assert offset == sizes[sequence]
        sizes[sequence] += length
    return sorted(sizes.values())


@settings(max_examples=300)
@given(st.dictionaries(st.integers(1, 24), st.integers(1, 30)))
def test_plan_matches_reference_best_fit(histogram):
    placements = [
        (
            first_sequence + n // pieces_per_sequence,
            offset + n % pieces_per_sequence * length,
            length,
        )
        for length, start, end, first_sequence, pieces_per_sequence, offset in plan_best_fit(
            histogram, 24
        )
        for n in range(end - start)
    ]
    assert Counter(length for _, _, length in placements) == histogram
    assert get_contiguous_sequence_sizes(placements) == reference_packing(
        Counter(histogram).elements(), 24
    )


def test_plan_size_does_not_grow_with_corpus_size():
    histogram = {length: 10**12 // length for length in range(1, 2049)}
    assert len(list(plan_best_fit(histogram, 2048))) < 10 * 2048


def test_packed_sequences_preserve_all_tokens(spark, writer, plain_ids, any_scale):
    rows = [(n, writer.text(n % 20)) for n in range(60)] + [
        (n, " a" * n) for n in (31, 32, 63)
    ]
    rows += [(70, None), (None, "no id"), (71, writer.text(3000)), rows[9], rows[9]]
    docs = with_conflicting_columns(
        table(spark, rows), "ids", "length", "rank", "total", "offset", "turn"
    )
    packed = pack_pieces(
        split_into_pieces(with_token_ids(docs, default_tokenizer()), 32), 32
    )
    pieces = packed.collect()
    sequences = {row.sequence_id: row for row in assemble_sequences(packed).collect()}

    ids_by_text = {text: plain_ids(text) for _, text in rows}
    for piece in pieces:
        ids = ids_by_text[piece.text]
        sequence = sequences[piece.sequence_id]
        packed_ids = np.frombuffer(sequence.ids, ID_TYPE)[piece.offset :][
            : piece.length
        ]
        assert packed_ids.tolist() == ids[piece.start :][: piece.length]
        assert piece.length == (32 if piece.piece else (len(ids) - 1) % 32 + 1)
        assert piece.offset in sequence.offsets and piece.rank == "clutter"
    assert sum(piece.length for piece in pieces) == sum(
        len(ids_by_text[text]) for _, text in rows
    )
    sizes = get_contiguous_sequence_sizes(
        (piece.sequence_id, piece.offset, piece.length) for piece in pieces
    )
    assert sizes == reference_packing([piece.length for piece in pieces], 32)


def test_leaves_empty_pieces_unassigned_and_rejects_oversized_pieces(spark):
    pieces = table(spark, [(1, 0, None), (2, 0, 0), (3, None, 9)], PIECE_SCHEMA)
    assignments = pack_pieces(pieces, 9).select("doc_id", "sequence_id")
    assert collect_multiset(assignments) == Counter([(1, None), (2, None), (3, 0)])
    with pytest.raises(ValueError, match="longer than 8"):
        pack_pieces(pieces, 8)


def test_empty_table(spark):
    assert compute_packing_layout(table(spark, [])).count() == 0


def test_query_packing_is_near_optimal(spark, data_root, plain_ids):
    dataset_dir = str(data_root / "sf0.001")
    docs = read_table(spark, dataset_dir, "documents").collect()
    ids = {row.doc_id: np.array(plain_ids(row.text), ID_TYPE) for row in docs}
    pieces = pack_documents(spark, dataset_dir).collect()
    for piece in pieces:
        assert piece.ids_crc32 == zlib.crc32(
            ids[piece.doc_id][piece.start :][: piece.length]
        )
    sizes = get_contiguous_sequence_sizes(
        (piece.sequence_id, piece.offset, piece.length) for piece in pieces
    )
    assert sum(sizes) == sum(map(len, ids.values()))
    assert max(sizes) <= 2048 and len(sizes) <= sum(sizes) // 2048 + 2
