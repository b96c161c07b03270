"""Tests that token counts match the SentencePiece unigram tokenizer."""

import random
from itertools import product

import pytest
from sentencepiece import SentencePieceProcessor

from sendscope.llm.corpus import read_table
from sendscope.llm.token_counts import count_tokens, run_token_counts
from tests.comparing import assert_rows
from tests.llm.texts import documents
from tests.llm.vocabularies import write_vocabulary


@pytest.mark.parametrize(
    "byte_fallback, letters", [(True, "ab"), (False, "ab"), (False, "ab▁")]
)
def test_counts_match_sentencepiece_for_ties_and_unknown_characters(
    spark, tmp_path, byte_fallback, letters
):
    rng = random.Random(7)
    pieces = [
        "".join(chars) for size in (2, 3, 4) for chars in product(letters, repeat=size)
    ]
    pieces = ["▁", "a", "b", "▁a", "▁ab", "éa", *rng.sample(pieces, 14)]
    scores = {piece: -len(piece) - rng.choice([0, 0, 0, 1]) for piece in pieces}
    vocabulary = write_vocabulary(tmp_path, scores, byte_fallback)
    texts = [
        "".join(rng.choices("aaaaabbbb  é😀?", k=rng.randint(1, 40)))
        for _ in range(500)
    ]
    expected_tokens = SentencePieceProcessor(model_proto=vocabulary.model).encode(texts)
    counts_df = count_tokens(documents(spark, enumerate(texts)), vocabulary)
    assert_rows(counts_df, enumerate(map(len, expected_tokens)))
