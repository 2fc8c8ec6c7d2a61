"""Token counts of whole texts, exactly as a SentencePiece model gives them, in bounded memory.

Most texts are encoded word by word, each distinct word once. A huge one is encoded in chunks that overlap, with the offsets of their
tokens, and the encodings are spliced inside the overlap. The place must be a token boundary in both
encodings that no piece of the vocabulary can span: a space after another character, in a vocabulary
whose pieces hold spaces only at their start. What lies left and right of such a boundary never
merges, so the spliced tokens are those of the whole text. An overlap without one is widened.
"""

from __future__ import annotations

import re
from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from starmart.llm.text import chunks

CHUNK_CHARS = 65_536
OVERLAP_CHARS = 256
_BOUNDARY = re.compile(r"(?<=[^ ▁]) ")
# A word with the spaces before it, and for the last one those after it.
WORD = re.compile(r"[ ▁]*[^ ▁]+(?:[ ▁]+\Z)?|[ ▁]+")
# Words whose counts a task keeps for later texts, and the characters of the longest such word.
KNOWN_WORDS = 500_000
KNOWN_CHARS = 32


class TokenCounter:
    def __init__(self, model: bytes, chunk: int = CHUNK_CHARS, overlap: int = OVERLAP_CHARS):
        self.processor, self.chunk, self.overlap = SentencePieceProcessor(model_proto=model), chunk, overlap
        self.known: dict[str, int] = {}
        pieces = (self.processor.id_to_piece(i) for i in range(self.processor.vocab_size()))
        self.splits_at_spaces = not any("▁" in p.lstrip("▁") for p in pieces)

    def count(self, texts: list[str | None]) -> list[int]:
        """Tokens of each text; a missing text counts as an empty one."""
        if not self.splits_at_spaces:
            return [len(ids) for ids in self.processor.encode([t or "" for t in texts], num_threads=1)]
        return [self.count_chunked(t) if self._is_huge(t) else self.count_words(t) for t in (t or "" for t in texts)]

    def count_words(self, text: str) -> int:
        """The tokens of ``text``, from those of its words. The model puts a space before each word that
        it encodes, which stands for the one left out here."""
        if not text:
            return 0
        words, known = WORD.findall(f" {text}"), self.known
        new = list({w for w in words if w not in known})
        if not new:
            return sum(map(known.__getitem__, words))
        counts = dict(zip(new, map(len, self.processor.encode([w[1:] for w in new], num_threads=1)), strict=True))
        total = sum(known[w] if w in known else counts[w] for w in words)
        if len(known) > KNOWN_WORDS:
            known.clear()
        known.update((w, n) for w, n in counts.items() if len(w) <= KNOWN_CHARS)
        return total

    def _is_huge(self, text: str) -> bool:
        return len(text) > self.chunk

    def _starts(self, text: str, begin: int, end: int) -> np.ndarray:
        """Where the tokens of ``text[begin:end]`` start in ``text``."""
        offsets = self.processor.encode(text[begin:end], return_type="offset_mapping")["offsets"]
        return np.array([a for a, _ in offsets], np.int64) + begin

    def count_chunked(self, text: str) -> int:
        """The tokens of ``text``, from overlapping chunks."""
        begin, end, total, counted_to = 0, min(self.chunk, len(text)), 0, 0
        starts = self._starts(text, begin, end)
        while end < len(text):
            overlap = self.overlap
            while True:
                next_begin = max(counted_to, end - overlap)
                next_end = min(len(text), next_begin + overlap + self.chunk)
                following = self._starts(text, next_begin, next_end)
                # The first token of a chunk also stands for the start of a text, so it proves nothing.
                common = np.intersect1d(starts[starts > next_begin], following)
                stable = [m.start() for m in _BOUNDARY.finditer(text, next_begin + 1, end)]
                splice = np.intersect1d(common, stable)
                if len(splice):
                    break
                if next_begin == counted_to:  # nothing to hold on to in this chunk: take a longer one
                    splice = None
                    break
                overlap *= 2
            if splice is None:
                end = min(len(text), begin + 2 * (end - begin))
                starts = self._starts(text, begin, end)
                continue
            at = int(splice[len(splice) // 2])
            total += int(((starts >= counted_to) & (starts < at)).sum())
            begin, end, starts, counted_to = next_begin, next_end, following, at
        return total + int((starts >= counted_to).sum())


@cache
def _counter(model: bytes) -> TokenCounter:
    return TokenCounter(model)


def count_tokens(documents: DataFrame, model_file: str, limit: int = 4096) -> DataFrame:
    """``doc_id, n_bytes, n_tokens, over_limit`` of every row of ``documents``.

    ``model_file`` is a SentencePiece model, read by the driver. No begin, end or special tokens are
    added. Missing and empty texts have no bytes and no tokens; repeated rows are counted each.
    """
    with open(model_file, "rb") as f:
        held = documents.sparkSession.sparkContext.broadcast(f.read())

    @F.pandas_udf("long")
    def tokens(texts: pd.Series) -> pd.Series:
        counter = _counter(held.value)
        return pd.Series([n for part in chunks(texts) for n in counter.count(texts.iloc[part].tolist())], dtype="int64")

    text = F.coalesce("text", F.lit(""))
    counted = documents.select("doc_id", F.octet_length(text).cast("long").alias("n_bytes"), tokens(text).alias("n_tokens"))
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
