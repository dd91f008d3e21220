"""Token counts of whole texts, as a SentencePiece BPE model gives them.

**Whole-token shortcut.** A BPE model merges symbols only into strings of its
vocabulary. When no vocabulary string holds a space mark after another
character, no merge ever crosses the start of a space-led word, so a text's
token count is the sum over its space-led words. Most frequent words are one
token: :func:`whole_tokens` proves which vocabulary strings encode alone as a
single token by encoding each of them once. Those words are counted by a
dictionary lookup; only the others go through the merge procedure, and their
counts are remembered in a bounded table. A model whose vocabulary breaks the
condition, or that rewrites spaces, is used on whole texts instead.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SPACE_MARK = "▁"

#: Remembered words per Python worker, and the longest word that is remembered.
MEMO_WORDS = 300_000
MEMO_CHARS = 48

_counters: dict[int, WordCounter] = {}


def load_model(model: bytes):
    from sentencepiece import SentencePieceProcessor

    return SentencePieceProcessor(model_proto=model)


def splits_at_spaces(sp) -> bool:
    """Whether a text's tokens are those of its space-led words, one after the other."""
    pieces = (sp.id_to_piece(i) for i in range(sp.get_piece_size()))
    crossing = any(re.search(f"[^{SPACE_MARK}]{SPACE_MARK}", p) for p in pieces)
    # The normaliser must keep spaces as they are and put one before the text.
    probe = sp.encode(" a  b ", out_type=str)
    return not crossing and "".join(probe) == f"{SPACE_MARK}{SPACE_MARK}a{SPACE_MARK * 2}b{SPACE_MARK}"


def whole_tokens(sp) -> set[str]:
    """Words that, led by one space, are proven to encode as a single token."""
    words = [p[1:] for p in (sp.id_to_piece(i) for i in range(sp.get_piece_size())) if p[:1] == SPACE_MARK]
    words = [w for w in words if w and SPACE_MARK not in w]
    return {w for w, ids in zip(words, sp.encode(words, num_threads=1), strict=True) if len(ids) == 1}


class WordCounter(dict):
    """Token count by space-led word; absent words are encoded, and remembered within a bound."""

    def __init__(self, model: bytes):
        self.sp = load_model(model)
        self.by_word = splits_at_spaces(self.sp)
        self.proven = dict.fromkeys(whole_tokens(self.sp), 1) if self.by_word else {}
        # A space that leads no word, at the end of a text.
        self.proven[""] = len(self.sp.encode("a ")) - len(self.sp.encode("a"))
        super().__init__(self.proven)

    def __missing__(self, word: str) -> int:
        n = len(self.sp.encode(word))
        if len(word) <= MEMO_CHARS:
            if len(self) >= MEMO_WORDS + len(self.proven):
                self.clear()
                self.update(self.proven)
            self[word] = n
        return n

    def count(self, text: str | None) -> int:
        if not text:
            return 0
        if not self.by_word:
            return len(self.sp.encode(text))
        words = text.replace(SPACE_MARK, " ").split(" ")
        if "" not in words:
            return sum(map(self.__getitem__, words))
        # A run of spaces leads the word after it. The model puts one more space before
        # whatever it encodes, so each space-led word is looked up without its first.
        return sum(self[led[1:]] for led in re.findall(" +[^ ]*", " " + " ".join(words)))


def count_tokens(docs: DataFrame, model: bytes, limit: int = 4096, text: str = "text") -> DataFrame:
    """Add ``n_bytes``, ``n_tokens`` and ``over_limit`` (more than ``limit`` tokens) to ``docs``.

    ``model`` holds the model file's bytes, sent once to each executor. No
    begin, end or other special tokens are added, and strings such as ``<s>``
    inside a text are ordinary text. A null text counts as empty: 0 bytes, 0
    tokens. Each row is counted on its own, so repeated rows give equal counts.
    Columns of ``docs`` with the three new names are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def counts(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        key = hash(shared.value)
        counter = _counters.get(key) or _counters.setdefault(key, WordCounter(shared.value))
        for texts in batches:
            yield pd.Series([counter.count(t) for t in texts], dtype="int64")

    n_tokens = F.pandas_udf(counts, "long")
    out = docs.withColumns(
        {"n_bytes": F.coalesce(F.octet_length(text), F.lit(0)).cast("long"), "n_tokens": n_tokens(F.col(text))}
    )
    return out.withColumn("over_limit", F.col("n_tokens") > limit)
