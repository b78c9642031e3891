"""Test that sequence packing preserves every document's token ids and adds little padding."""

import random
import zlib
from collections import Counter, defaultdict
from itertools import pairwise

import numpy as np
import pytest
from tokenizers import Tokenizer

from civicpanel.llm import jobs
from civicpanel.llm.packing import (
    Piece,
    piece_boundaries,
    pack_harmonic_bins,
    pack_documents,
)
from tests.llm import corpus


@pytest.fixture(scope="module")
def ids_of(tokenizer_dir):
    tokenizer = Tokenizer.from_file(f"{tokenizer_dir}/{jobs.PACKING_TOKENIZER}")
    return lambda text: np.array(
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], "<u4"
    )


def test_every_token_is_in_exactly_one_piece(spark, corpus_dir, ids_of):
    pieces = jobs.packed_pieces(spark, corpus_dir).collect()
    piece_lengths = {
        (piece.doc_id, piece.doc_tokens, piece.start): piece.length for piece in pieces
    }
    expected = Counter()
    for row in corpus.read_rows(corpus_dir):
        token_ids, start = ids_of(row["text"]), 0
        while start < len(token_ids):
            length = piece_lengths[row["doc_id"], len(token_ids), start]
            expected[
                row["doc_id"],
                start,
                length,
                zlib.crc32(token_ids[start : start + length]),
                len(token_ids),
            ] += 1
            start += length
        assert start == len(token_ids)
    assert Counter(piece[:5] for piece in pieces) == expected

    sequence_lengths = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == sequence_lengths[piece.sequence_id]
        sequence_lengths[piece.sequence_id] += piece.length
    assert all(num_tokens <= 4096 for num_tokens in sequence_lengths.values())
    assert (len(sequence_lengths) - 1) * 4096 * 0.98 <= sum(sequence_lengths.values())


def test_full_harmonic_bin_holds_k_pieces_of_size_class_k():
    rng = random.Random(3)
    pieces = [Piece(n, 0, rng.randint(1, 120), 0, b"") for n in range(5_000)]
    bins = list(pack_harmonic_bins(pieces, 120))
    num_full_bins = sum(
        count // k
        for k, count in Counter(120 // piece.length for piece in pieces).items()
    )
    assert all(
        {120 // piece.length for piece in bin_pieces} == {len(bin_pieces)}
        for bin_pieces in bins[:num_full_bins]
    )
    assert all(sum(piece.length for piece in bin_pieces) <= 120 for bin_pieces in bins)
    assert sorted(piece for bin_pieces in bins for piece in bin_pieces) == pieces


@pytest.mark.parametrize(
    "length, max_waste, expected",
    [
        (1, 0, [1]),
        (4096, 0, [4096]),
        (4097, 32, [4096, 1]),
        (2016, 32, [2016]),
        (2015, 32, [1365, 650]),
        (9000, 4096, [4096, 4096, 808]),
    ],
)
def test_documents_are_split_only_to_fit_capacity_or_limit_padding(
    length, max_waste, expected
):
    assert [
        end - start
        for start, end in pairwise(piece_boundaries(length, 4096, max_waste))
    ] == expected


@pytest.mark.parametrize(
    "documents, stored", [(3, [2, 2, 2] + [9] * 13), (4, [2, 2, 2, 2])]
)
def test_sequences_are_padded_unless_length_is_power_of_two(
    spark, documents, stored, capsys
):
    null_text_df = corpus.with_conflicting_columns(
        corpus.make_documents_df(spark, [None] * documents), "token_ids", "sequence_id"
    ).coalesce(1)
    packed_df = pack_documents(
        null_text_df, jobs.PACKING_TOKENIZER, end_id=2, capacity=16, pad_id=9
    )
    (sequence,) = packed_df.collect()
    assert (sequence.n_tokens, np.frombuffer(sequence.token_ids, "<u4").tolist()) == (
        documents,
        stored,
    )
    packed_df.explain()
    assert "Exchange" not in capsys.readouterr().out
