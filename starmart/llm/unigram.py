"""SentencePiece encoding by the unigram model, and decoding.

A text is split into the pieces whose log scores have the largest sum, found with the Viterbi algorithm
over a double-array trie. Spaces are written as the marker U+2581, with one more in front of the text.
Characters that no piece covers fall back to one piece per UTF-8 byte.

Models trained by byte-pair encoding hold the order of their merges in place of scores. For these the scores are learned from
all documents: the logarithm of each piece's share of all pieces when the texts are split by merges.

No piece holds a marker after another character, so the best split of a text is that of its words, each
with its leading markers. The distinct words of a batch are solved together, position by position.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import chain
from math import inf

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from starmart.llm.double_array import DoubleArrayTrie
from starmart.llm.text import chunks
from starmart.llm.token_counts import WORD

MARKER = "▁"
_WORDS = re.compile(f"{MARKER}*[^{MARKER}]+|{MARKER}+")
# An unknown character scores so much less than the worst piece; a user-defined piece beats its letters.
UNKNOWN_PENALTY = 10.0
# A score that marks pieces as user-defined in models trained by byte-pair encoding.
USER_DEFINED = -1e8
# Texts encoded in one step hold about this many characters.
STEP_CHARS = 2_000_000
# Characters whose words a task counts before it splits each different word once.
COUNTED_CHARS = 8_000_000
# Fewer words of like length than this are solved one by one.
FEW_WORDS = 24


@dataclass
class Unigram:
    """Pieces with their log scores; ``bytes_at[b]`` is the piece of byte ``b``."""

    pieces: list[str]
    scores: list[float]
    bytes_at: list[int]
    special: list[int]

    @classmethod
    def from_file(cls, model_file: str) -> Unigram:
        p = SentencePieceProcessor(model_file=model_file)
        n = p.vocab_size()
        special = [i for i in range(n) if p.is_control(i) or p.is_unknown(i) or p.is_unused(i)]
        return cls([p.id_to_piece(i) for i in range(n)], [p.get_score(i) for i in range(n)],
                   [p.piece_to_id(f"<0x{b:02X}>") for b in range(256)], special)

    def __post_init__(self) -> None:
        if any(MARKER in p.lstrip(MARKER) for p in self.pieces):
            raise ValueError("a piece holds a space after another character")

    def has_merge_order(self) -> bool:
        """Whether the scores are the places of merges, which are whole numbers, and not logarithms."""
        hidden = {*self.special, *self.bytes_at}
        return all(float(s).is_integer() for i, s in enumerate(self.scores) if i not in hidden)

    @cached_property
    def _tables(self) -> tuple[DoubleArrayTrie, np.ndarray, np.ndarray, float]:
        hidden = {*self.special, *self.bytes_at}
        ids = [i for i in range(len(self.pieces)) if i not in hidden]
        scores = np.array([self.scores[i] for i in ids])
        normal = scores[scores > USER_DEFINED]
        sizes = np.array([len(self.pieces[i].encode()) for i in ids])
        scores = np.where(scores > USER_DEFINED, scores, sizes * normal.max() - 0.1)
        return DoubleArrayTrie([self.pieces[i].encode() for i in ids]), np.array(ids), scores, normal.min() - UNKNOWN_PENALTY

    def split_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The piece ids of all words one after the other, and the number of ids of each."""
        raw = [w.encode() for w in words]
        sizes = np.array([len(r) for r in raw], np.int64)
        counts, parts, order = np.zeros(len(raw), np.int64), [], []
        # Words of like length share a table, so one long word does not widen the others'.
        group = np.ceil(np.log2(np.maximum(sizes, 8))).astype(int)
        for g in np.unique(group):
            of = np.flatnonzero(group == g)
            if len(of) < FEW_WORDS:
                found = [self._split_one(raw[i]) for i in of]
                ids, counts[of] = np.concatenate(found), [len(f) for f in found]
            else:
                ids, counts[of] = self._viterbi([raw[i] for i in of], sizes[of])
            parts.append(ids)
            order.append(of)
        if not parts:
            return np.zeros(0, np.int32), counts
        of = np.concatenate(order)
        flat, begin = np.concatenate(parts), np.zeros(len(raw), np.int64)
        begin[of] = np.cumsum(counts[of]) - counts[of]
        return flat[ragged(begin, counts)], counts

    @cached_property
    def _lists(self) -> tuple:
        trie, ids, scores, unknown = self._tables
        return trie.base.tolist(), trie.check.tolist(), trie.value.tolist(), ids.tolist(), scores.tolist(), unknown

    def _split_one(self, raw: bytes) -> np.ndarray:
        """The piece ids of one word, byte by byte: for a long word much faster than a table as wide as the word."""
        base, check, value, ids, scores, unknown = self._lists
        n = len(raw)
        best, back, piece = [0.0] + [-inf] * n, [0] * (n + 1), [0] * (n + 1)
        for i in range(n):
            here = best[i]
            if here == -inf:
                continue
            lead = raw[i]
            size = 1 + (lead >= 0xC0) + (lead >= 0xE0) + (lead >= 0xF0)
            state, alone = 0, False
            for j in range(i, n):
                to = base[state] + raw[j]
                if base[state] <= 0 or check[to] != state:
                    break
                state = to
                if (v := value[state]) >= 0:
                    alone |= j + 1 == i + size
                    if here + scores[v] > best[j + 1]:
                        best[j + 1], back[j + 1], piece[j + 1] = here + scores[v], i, ids[v]
            if not alone and here + unknown > best[i + size]:
                best[i + size] = here + unknown
                for k in range(i, i + size):
                    back[k + 1], piece[k + 1] = k, self.bytes_at[raw[k]]
        found = []
        while n:
            found.append(piece[n])
            n = back[n]
        return np.array(found[::-1], np.int32)

    def _viterbi(self, raw: list[bytes], sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        trie, ids, scores, unknown = self._tables
        n, width = len(raw), int(sizes.max())
        text = np.zeros((width + 4, n), np.uint8)
        text[:width] = np.frombuffer(b"".join(r.ljust(width, b"\0") for r in raw), np.uint8).reshape(n, width).T
        best = np.full((width + 5, n), -np.inf)
        back, piece = np.zeros((width + 5, n), np.int32), np.zeros((width + 5, n), np.int32)
        best[0], bytes_at = 0.0, np.array(self.bytes_at)
        for i in range(width):
            at = np.flatnonzero((best[i] > -np.inf) & (i < sizes))
            state, word, j, alone = np.zeros(len(at), np.int64), at, i, np.zeros(n, bool)
            lead = text[i]
            chars = 1 + (lead >= 0xC0).astype(np.int64) + (lead >= 0xE0) + (lead >= 0xF0)
            while len(word):
                state = trie.step(state, text[j, word].astype(np.int64))
                inside = (state >= 0) & (j < sizes[word])
                state, word, j = state[inside], word[inside], j + 1
                ends = trie.value[state] >= 0
                w, v = word[ends], trie.value[state[ends]]
                alone[w[chars[w] == j - i]] = True
                score = best[i, w] + scores[v]
                better = score > best[j, w]
                w, v = w[better], v[better]
                best[j, w], back[j, w], piece[j, w] = score[better], i, ids[v]
            # Characters without a piece of their own: one piece per byte, the score of one unknown.
            w = at[~alone[at]]
            better = best[i, w] + unknown > best[i + chars[w], w]
            w = w[better]
            best[i + chars[w], w] = best[i, w] + unknown
            for k in range(1, 5):
                x = w[chars[w] >= k]
                back[i + k, x], piece[i + k, x] = i + k - 1, bytes_at[text[i + k - 1, x]]
        found, at, word = [], sizes.copy(), np.arange(n)
        while len(word):
            found.append((word, piece[at[word], word]))
            at[word] = back[at[word], word]
            word = word[at[word] > 0]
        words, flat = (np.concatenate(x[::-1]) for x in zip(*found, strict=True))
        order = np.argsort(words, kind="stable")
        return flat[order], np.bincount(words, minlength=n)

    def encode(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """The piece ids of all texts one after the other, and the number of ids of each text."""
        words: list[str] = []
        n_words = np.zeros(len(texts), np.int64)
        for i, t in enumerate(texts):
            if t:
                found = _WORDS.findall(MARKER + t.replace(" ", MARKER))
                n_words[i] = len(found)
                words += found
        if not words:
            return np.zeros(0, np.int32), n_words
        codes, distinct = pd.factorize(np.array(words, dtype=object))
        ids, counts = self.split_words(distinct.tolist())
        begin = np.cumsum(counts) - counts
        of = np.repeat(np.arange(len(texts)), n_words)
        sizes = np.bincount(of, weights=counts[codes], minlength=len(texts)).astype(np.int64)
        return ids[ragged(begin[codes], counts[codes])], sizes

    @cached_property
    def _surfaces(self) -> list[bytes]:
        out = [p.replace(MARKER, " ").encode() for p in self.pieces]
        for i in self.special:
            out[i] = b""
        for b, i in enumerate(self.bytes_at):
            out[i] = bytes([b])
        return out

    def decode(self, ids) -> str:
        """The text of piece ids: markers become spaces, the one in front goes, byte pieces join up to
        characters, and bytes that form none become U+FFFD."""
        surfaces = self._surfaces
        return b"".join([surfaces[i] for i in ids]).decode(errors="replace").removeprefix(" ")


def ragged(begin: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The positions ``begin[i] ... begin[i] + counts[i] - 1`` of every ``i`` in turn."""
    ends = np.cumsum(counts)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(begin - ends + counts, counts)


def encoder(model: Broadcast[Unigram]):
    """A column function from a text to its piece ids and whether they decode to it; missing and empty
    texts have no pieces."""

    @F.arrow_udf("struct<pieces: array<int>, restored: boolean>")
    def encode(texts: pa.Array) -> pa.Array:
        held, parts, restored = texts.to_pylist(), [], []
        for part in chunks(held, STEP_CHARS):
            ids, sizes = model.value.encode(held[part])
            parts.append((ids, sizes))
            each = np.split(ids, np.cumsum(sizes)[:-1])
            restored += [model.value.decode(x) == (t or "") for x, t in zip(each, held[part], strict=True)]
        ids, sizes = (np.concatenate([p[k] for p in parts]) if parts else np.zeros(0, np.int64) for k in (0, 1))
        offsets = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)
        pieces = pa.ListArray.from_arrays(pa.array(offsets), pa.array(ids.astype(np.int32)))
        return pa.StructArray.from_arrays([pieces, pa.array(restored, pa.bool_())], ["pieces", "restored"])

    return encode


def decoder(model: Broadcast[Unigram]):
    """A column function from piece ids to their text."""

    @F.arrow_udf("string")
    def decode(ids: pa.Array) -> pa.Array:
        return pa.array([model.value.decode(x.values.to_numpy()) if x.is_valid else None for x in ids], pa.string())

    return decode


def _separate_words(text: str) -> list[str]:
    """Words that the library splits on their own as within ``text``. It puts a space before each, so that one is left out here."""
    if "  " in text or MARKER in text or text[0] == " " or text[-1] == " ":
        return [w[1:] for w in WORD.findall(f" {text}")]
    return text.split(" ")


def learn_scores(documents: DataFrame, model_file: str) -> Unigram:
    """The pieces of a model trained by byte-pair encoding, with log scores learned from every text of ``documents``.
    Every piece counts half a time more than it was seen, so none is impossible."""
    spark = documents.sparkSession
    with open(model_file, "rb") as f:
        held = spark.sparkContext.broadcast(f.read())

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        processor = SentencePieceProcessor(model_proto=held.value)
        words: Counter[str] = Counter()

        def pieces() -> pd.DataFrame:
            found = processor.encode(list(words), num_threads=1)
            times = np.repeat(np.fromiter(words.values(), np.int64, len(words)), [len(f) for f in found])
            n = np.zeros(processor.vocab_size(), np.int64)
            np.add.at(n, np.fromiter(chain.from_iterable(found), np.int64, len(times)), times)
            words.clear()
            return pd.DataFrame({"piece": np.flatnonzero(n), "n": n[n > 0]})

        n_chars = 0
        for batch in batches:
            for text in batch["text"]:
                if text:
                    words.update(_separate_words(text))
                    n_chars += len(text)
                if n_chars >= COUNTED_CHARS:
                    yield pieces()
                    n_chars = 0
        yield pieces()

    counts = documents.select("text").mapInPandas(count, "piece int, n long").groupBy("piece").agg(F.sum("n").alias("n")).toArrow()
    model = Unigram.from_file(model_file)
    seen = np.full(len(model.pieces), 0.5)
    seen[counts["piece"].to_numpy()] += counts["n"].to_numpy()
    scores = np.where(np.array(model.scores) > USER_DEFINED, np.log(seen / seen.sum()), model.scores)
    return Unigram(model.pieces, scores.tolist(), model.bytes_at, model.special)


def encode_documents(documents: DataFrame, model_file: str) -> DataFrame:
    """Add ``pieces``, the piece ids of ``text``, and ``restored``, whether decoding them gives the text.

    All rows and other columns stay (columns of these names are replaced). Missing and empty texts have no
    pieces and are restored as empty texts. A text that holds the marker character itself comes back with
    spaces in its place and is not restored.
    """
    model = Unigram.from_file(model_file)
    if model.has_merge_order():
        model = learn_scores(documents, model_file)
    # Built here, the trie travels with the model and no task builds it again.
    _ = model._tables
    held = documents.sparkSession.sparkContext.broadcast(model)
    encoded = encoder(held)("text")
    return documents.withColumns({"pieces": encoded["pieces"], "restored": encoded["restored"]})
