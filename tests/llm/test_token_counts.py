"""Tests for token counts against SentencePiece and the unigram tokenizer of the ``tokenizers`` library."""

from __future__ import annotations

import os
import random
from pathlib import Path

import pyarrow.parquet as pq
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers.models import Unigram

from cellmart.llm import recipe
from cellmart.llm.token_counts import SPACE, TokenCounter, count_tokens
from tests.llm.made_up import EDGE_CASE_TEXTS, table, with_conflicting_columns
from tests.support.compare import collect_sorted_values

# Appending this protobuf field to a SentencePiece model sets its type to unigram and changes nothing else.
UNIGRAM_MODEL_TYPE_PROTO = b"\x12\x02\x18\x01"

SMALL_VOCABULARIES = st.dictionaries(
    st.text("ab." + SPACE, min_size=1, max_size=3),
    st.integers(-4, -1).map(float),
    min_size=1,
)
SHORT_TEXTS = st.text("aabbé.7" + SPACE, max_size=20)


@pytest.fixture(scope="module")
def model_file():
    return Path(os.environ["TOKENIZER_DIR"]) / recipe.VOCABULARY_FILE


@pytest.fixture(scope="module")
def rows(data_root):
    texts = pq.read_table(data_root / "sf0.001" / "documents.parquet")[
        "text"
    ].to_pylist()
    texts += [
        *EDGE_CASE_TEXTS,
        "<s> two  spaces   </s>",
        "unbroken" * 30_000,
        " ".join(texts) * 2,
    ]
    return [(0, texts[0]), *enumerate(texts)]


def build_reference_tokenizer(scores, byte_fallback):
    """Build a reference unigram tokenizer whose unknown and byte token names never occur in the test texts."""
    special_pieces = [
        "\U000f0000",
        *(f"<0x{byte:02X}>" for byte in range(256) if byte_fallback),
    ]
    return Unigram(
        [*((piece, 0.0) for piece in special_pieces), *scores.items()], 0, byte_fallback
    )


def test_score_ties_prefer_longer_last_piece():
    scores = {"a": -1.0, "b": -1.0, "c": -9.0, "d": -1.0, "abc": -3.0, "cd": -2.0}
    # Both abc|d and a|b|cd score -4.
    assert TokenCounter(scores, byte_fallback=False).count("abcd") == 3
    assert TokenCounter(scores | {"cd": -2.5}, byte_fallback=False).count("abcd") == 2


@settings(deadline=None, max_examples=1000)
@given(SMALL_VOCABULARIES, SHORT_TEXTS, st.booleans())
def test_unigram_counts_match_reference_with_ties_and_unknown_characters(
    scores, text, byte_fallback
):
    expected = len(build_reference_tokenizer(scores, byte_fallback).tokenize(text))
    assert TokenCounter(scores, byte_fallback).count(text) == expected


@settings(deadline=None, max_examples=1000)
@given(SMALL_VOCABULARIES, SHORT_TEXTS)
def test_bpe_counts_match_naive_whole_text_merging(scores, text):
    tokens = list(text)
    while merge_positions := [
        i for i in range(len(tokens) - 1) if tokens[i] + tokens[i + 1] in scores
    ]:
        best = max(merge_positions, key=lambda i: scores[tokens[i] + tokens[i + 1]])
        tokens[best : best + 2] = [tokens[best] + tokens[best + 1]]
    expected = sum(1 if token in scores else len(token.encode()) for token in tokens)
    assert (
        TokenCounter(scores, byte_fallback=True, trained_by_merges=True).count(text)
        == expected
    )


def test_unigram_model_matches_reference_on_sample_edge_case_and_long_texts(
    spark, model_file, rows, tmp_path
):
    unigram_file = tmp_path / "unigram.model"
    unigram_file.write_bytes(model_file.read_bytes() + UNIGRAM_MODEL_TYPE_PROTO)
    processor = sentencepiece.SentencePieceProcessor(model_file=str(unigram_file))
    regular_ids = range(processor.piece_to_id("<0xFF>") + 1, processor.get_piece_size())
    tokenizer = build_reference_tokenizer(
        {processor.id_to_piece(n): processor.get_score(n) for n in regular_ids}, True
    )

    counts_df = count_tokens(
        with_conflicting_columns(table(spark, rows)), str(unigram_file)
    )
    expected = [
        (doc_id, len(tokenizer.tokenize(processor.normalize(text or ""))))
        for doc_id, text in rows
    ]
    assert collect_sorted_values(counts_df, "doc_id", "n_tokens") == expected


def test_bpe_model_matches_sentencepiece_encoder(spark, model_file, rows):
    rng = random.Random(0)
    processor = sentencepiece.SentencePieceProcessor(model_file=str(model_file))
    # Synthetic texts: concatenations covering every vocabulary piece, and single-character runs whose merges all tie.
    pieces = [
        processor.id_to_piece(piece_id).replace(SPACE, " ")
        for piece_id in range(processor.get_piece_size())
    ]
    rng.shuffle(pieces)
    texts = ["".join(pieces[start : start + 20]) for start in range(0, len(pieces), 20)]
    texts += [character * length + "x" for character in " =-a." for length in range(70)]
    rows = [*rows, *enumerate(texts, len(rows))]

    counts_df = count_tokens(
        with_conflicting_columns(table(spark, rows)), str(model_file)
    )
    assert collect_sorted_values(counts_df, "doc_id", "n_tokens") == [
        (n, len(processor.encode(text or ""))) for n, text in rows
    ]


def test_empty_input_returns_no_rows(spark, model_file):
    assert count_tokens(table(spark, []), str(model_file)).count() == 0
