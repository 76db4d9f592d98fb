"""Tests for sequence packing: best-fit decreasing versus a linear search, and lossless token ID round trips."""

import random
import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from marketgrain.llm import packing, queries, tokens
from marketgrain.llm.packing import (
    assemble_sequences,
    best_fit_decreasing,
    pack_documents,
)
from tests.compare import assert_rows_equal, sample_dir
from tests.llm import corpora
from tests.llm.corpora import EDGE_CASE_TEXTS, corpus, generate_text, tokenizer_file


def reference_token_ids(texts, name="word_bpe_49k.json"):
    encodings = Tokenizer.from_file(tokenizer_file(name)).encode_batch(
        texts, add_special_tokens=False
    )
    return [encoding.ids for encoding in encodings]


def sequence_lengths(pieces):
    lengths = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == lengths[piece.sequence_id]
        lengths[piece.sequence_id] += piece.length
    return list(lengths.values())


@pytest.mark.parametrize("window", [1, 7, 64, 100])
def test_best_fit_decreasing_matches_linear_search(window):
    rng = random.Random(window)
    lengths, capacities = [rng.randint(1, window) for _ in range(400)], []
    placements = list(best_fit_decreasing(lengths, window))
    assert [position for _, _, position in placements] == sorted(
        range(400), key=lambda position: -lengths[position]
    )
    for window_index, offset, position in placements:
        candidates = [
            capacity for capacity in capacities if capacity >= lengths[position]
        ]
        capacities += [] if candidates else [window]
        assert (
            capacities[window_index]
            == window - offset
            == min(candidates, default=window)
        )
        capacities[window_index] -= lengths[position]


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_encoder_matches_reference_tokenizer(monkeypatch, name):
    monkeypatch.setattr(tokens, "REMEMBERED_WORDS", 50)
    monkeypatch.setattr(tokens, "_SLICE_BYTES", 5_000)
    rng = random.Random(1)
    fragments = [
        *"aΣİß😀1.' \t\n\x0b\x0c\r\x1c\x85\u00a0\u2003\u0301\x00",
        "'s",
        "the",
        "<|endoftext|>",
        "x" * 40,
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(25))) for _ in range(2_000)]
    texts += [
        f"{char} Ab{char} {char}ab, ab.{char} ÀB{char}s!"
        for char in map(chr, range(0x180))
    ]
    with open(tokenizer_file(name), encoding="utf-8") as definition_file:
        encoder = tokens.Encoder(definition_file.read())
    assert encoder.by_word == name.startswith("word")
    assert list(encoder.encode(pa.array(texts))) == list(
        map(tokens.id_bytes, reference_token_ids(texts, name))
    )


def test_packing_covers_each_token_once_with_low_padding(spark):
    texts = corpora.read_texts(sample_dir("sf0.01"))
    ids_by_doc = {
        doc_id: [*ids, 2]
        for doc_id, ids in zip(texts, reference_token_ids(list(texts.values())))
    }
    pieces = queries.packed_sequences(spark, sample_dir("sf0.01")).collect()
    expected = [
        (
            doc_id,
            start,
            len(chunk),
            zlib.crc32(np.array(chunk, "<u4").tobytes()),
            len(ids),
        )
        for doc_id, ids in ids_by_doc.items()
        for start in range(0, len(ids), 4096)
        for chunk in [ids[start : start + 4096]]
    ]
    assert_rows_equal([piece[:5] for piece in pieces], expected)
    lengths = sequence_lengths(pieces)
    assert max(lengths) <= 4096 and sum(lengths) > 0.99 * 4096 * len(lengths)


def test_edge_case_texts_round_trip_across_tasks_and_blocks(spark, monkeypatch):
    monkeypatch.setattr(packing, "MIN_BYTES_PER_TASK", 1)
    rng = random.Random(2)
    texts = [
        *EDGE_CASE_TEXTS,
        *[generate_text(rng, rng.randrange(60)) for _ in range(150)],
        "the " * 63,
        "long " * 300_000,
    ]
    pieces_df = pack_documents(
        corpus(spark, enumerate(texts), 4), tokenizer_file(), 64, 2, windows_per_block=9
    ).cache()
    assert max(sequence_lengths(pieces_df.collect())) == 64
    sequences = {
        row.sequence_id: row
        for row in assemble_sequences(pieces_df, 64, pad_id=70_000).collect()
    }
    for row in sequences.values():
        token_count = sum(row.piece_lengths)
        assert np.frombuffer(row.ids, "<u4")[token_count:].tolist() == [70_000] * (
            64 - token_count
        )
    restored_ids = [[] for _ in texts]
    for piece in pieces_df.orderBy("start").collect():
        window = np.frombuffer(sequences[piece.sequence_id].ids, "<u4")
        restored_ids[piece.doc_id] += window[
            piece.offset : piece.offset + piece.length
        ].tolist()
    pieces_df.unpersist()
    assert restored_ids == [
        [*ids, 2] for ids in reference_token_ids([text or "" for text in texts])
    ]


def test_handles_duplicate_rows_null_ids_clashing_columns_and_empty_input(spark):
    documents_df = corpora.with_clashing_columns(
        corpus(spark, [(1, "the"), (1, "the"), (None, None)])
    )
    pieces_df = queries.pack_training_pieces(documents_df).select(
        "doc_id", "length", "sequence_id", "offset"
    )
    assert_rows_equal(pieces_df, [(1, 2, 0, 0), (1, 2, 0, 2), (None, 1, 0, 4)])
    assert queries.pack_training_pieces(corpus(spark)).collect() == []


def test_packing_reads_text_lazily(spark):
    unreadable_df = spark.range(3).selectExpr(
        "id AS doc_id", "string(raise_error('text was read')) AS text"
    )
    pieces_df = queries.pack_training_pieces(unreadable_df)
    with pytest.raises(Exception, match="text was read"):
        pieces_df.collect()


def test_packs_input_of_unknown_size(spark):
    documents_df = spark.createDataFrame(
        [(1, "the"), (2, None)], "doc_id long, text string"
    )
    assert_rows_equal(
        queries.pack_training_pieces(documents_df).select("doc_id", "length"),
        [(1, 2), (2, 1)],
    )


def test_tokens_are_not_shuffled(spark):
    assert "Exchange" not in corpora.get_physical_plan(
        queries.packed_sequences(spark, sample_dir("sf0.001"))
    )
