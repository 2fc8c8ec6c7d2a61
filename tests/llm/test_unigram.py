"""Piece encoding against the library's own for a small unigram model. Its pieces and the texts are made up for the tests."""

import math
import os
import random
import struct
import time

from sentencepiece import SentencePieceProcessor

from starmart.llm import unigram

LETTERS = "abcdeé漢"


def field(number, value):
    """One field of a protocol buffer: bytes, a float or a whole number."""
    if isinstance(value, bytes):
        return bytes([number << 3 & 127 | 2]) + size(len(value)) + value
    return bytes([number << 3 | 5]) + struct.pack("<f", value) if isinstance(value, float) else size(number << 3) + size(value)


def size(n):
    return bytes([n & 127 | 128]) + size(n >> 7) if n > 127 else bytes([n])


def small_model(path, seed):
    rng = random.Random(seed)
    words = {"▁", *LETTERS[:-1]} | {rng.choice(["", "▁"]) + "".join(rng.choices(LETTERS[:-1], k=rng.randrange(1, 5))) for _ in range(150)}
    pieces = [("<unk>", 0.0, 2), ("<s>", 0.0, 3), ("</s>", 0.0, 3), *[(f"<0x{b:02X}>", 0.0, 6) for b in range(256)], *[(w, -rng.uniform(2, 12), 1) for w in sorted(words)]]
    proto = b"".join(field(1, field(1, p.encode()) + field(2, s) + field(3, kind)) for p, s, kind in pieces)
    proto += field(2, field(3, 1) + field(35, 1)) + field(3, field(1, b"identity") + field(3, 1) + field(4, 0) + field(5, 1))
    path.write_bytes(proto)
    return str(path)


def test_pieces_equal_those_of_the_library(tmp_path):
    rng = random.Random(1)
    for seed in range(3):
        file = small_model(tmp_path / f"{seed}.model", seed)
        model, library = unigram.Unigram.from_file(file), SentencePieceProcessor(model_file=file)
        assert not model.has_merge_order()
        texts = ["".join(rng.choices(LETTERS + "  ", k=rng.randrange(1, 60))) for _ in range(300)]
        ids, sizes = model.encode(texts)
        ends = sizes.cumsum()
        got = [ids[e - n:e].tolist() for e, n in zip(ends, sizes, strict=True)]
        theirs = library.encode(texts)
        # The library adds scores in single precision, which can turn a near tie.
        total = lambda found: sum(model.scores[i] for i in found)
        assert all(a == b or abs(total(a) - total(b)) < 1e-4 for a, b in zip(got, theirs, strict=True))
        assert sum(a == b for a, b in zip(got, theirs, strict=True)) > 290


def test_words_solved_alone_or_together_are_split_alike(tmp_path, monkeypatch):
    model = unigram.Unigram.from_file(small_model(tmp_path / "m.model", 5))
    rng = random.Random(2)
    words = ["▁" + "".join(rng.choices(LETTERS + "🙂", k=rng.randrange(1, 80))) for _ in range(400)]
    split = []
    for few in (0, 10_000):
        monkeypatch.setattr(unigram, "FEW_WORDS", few)
        split.append([x.tolist() for x in model.split_words(words)])
    assert split[0] == split[1]


def test_long_text_without_spaces_takes_seconds():
    model = unigram.Unigram.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    _ = model._tables
    text = "".join(random.Random(3).choices("abcdefghij漢", k=200_000))
    start = time.monotonic()
    ids, _ = model.encode([text])
    assert time.monotonic() - start < 20 and model.decode(ids) == text


def test_frequent_pieces_score_higher(spark):
    file = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    documents = spark.createDataFrame([("the river and the sea",)] * 9 + [(None,), ("",)], "text string")
    model = unigram.learn_scores(documents, file)
    score = dict(zip(model.pieces, model.scores, strict=True))
    assert score["▁the"] > score["▁river"] > score["▁mountain"] and not model.has_merge_order()


def test_scores_come_from_every_text(spark, monkeypatch):
    file = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    rng = random.Random(4)
    texts = ["".join(rng.choices(["the", "river", "Sea", " ", "  ", "▁", "\n", "漢", "🙂", "."], k=rng.randrange(9))) for _ in range(25_000)]
    monkeypatch.setattr(unigram, "COUNTED_CHARS", 5_000)
    model = unigram.learn_scores(spark.createDataFrame([(t,) for t in texts], "text string"), file)
    seen = [0.5] * len(model.pieces)
    for ids in SentencePieceProcessor(model_file=file).encode(texts):
        for i in ids:
            seen[i] += 1
    total = sum(seen)
    learned = [(score, math.log(n / total)) for score, n in zip(model.scores, seen, strict=True) if score > unigram.USER_DEFINED]
    assert len(learned) > 30_000 and all(abs(score - share) < 1e-9 for score, share in learned)
