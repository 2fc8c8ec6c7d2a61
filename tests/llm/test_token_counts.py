"""Token counts against those of the tokenizer library for whole texts. The texts are made up for the tests."""

from __future__ import annotations

import random

from sentencepiece import SentencePieceProcessor

from starmart.llm import token_counts
from starmart.llm.queries import piece_model

PARTS = ("a", "the", "Straße", "漢字", "word", "x" * 50, "▁", "▁▁in", "<s>", "</s>", "<unk>", "\n", "\t", " ", "　", "é", "é", "🙂", "123", "...", "ﬁ", "​", "\x00")


def texts(seed, n):
    rng = random.Random(seed)
    return ["".join(rng.choice(PARTS) + rng.choice(["", " ", " ", "  "]) for _ in range(rng.randrange(1, 40))) for _ in range(n)]


def test_counts_by_word_equal_those_of_whole_texts():
    library = SentencePieceProcessor(model_file=piece_model())
    with open(piece_model(), "rb") as f:
        counter = token_counts.TokenCounter(f.read())
    rows = [*texts(1, 2000), " ", "   ", " a", "a ", "a  b", "\n\n"]
    wrong = [t for t, n, ids in zip(rows, counter.count(rows), library.encode(rows), strict=True) if n != len(ids)]
    assert wrong == []


def test_every_row_is_counted(spark):
    library = SentencePieceProcessor(model_file=piece_model())
    held = [*texts(2, 60), None, "", "word " * 5000]
    rows = spark.createDataFrame([*enumerate(held), (0, held[0])], "doc_id long, text string")
    found = sorted(tuple(r) for r in token_counts.count_tokens(rows, piece_model()).collect())
    expected = [(i, len((t or "").encode()), n := len(library.encode(t or "")), n > 4096) for i, t in [*enumerate(held), (0, held[0])]]
    assert found == sorted(expected)
    assert token_counts.count_tokens(rows.limit(0), piece_model()).collect() == []
