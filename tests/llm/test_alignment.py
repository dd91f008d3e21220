"""Token alignment against a brute-force version with both tokenizers' own libraries."""

from __future__ import annotations

import hashlib
import random

import numpy as np
import pytest

from barforge.llm import alignment
from barforge.llm.packing import byte_alphabet
from barforge.llm.queries import tokenizer_file


def library_tokens(text: str | None) -> tuple[list, list]:
    """Ids and bytes of the tokens of both sides; none where either does not spell the text."""
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer

    if not text:
        return [], []
    if not hasattr(library_tokens, "loaded"):
        first = Tokenizer.from_str(tokenizer_file("byte_bpe_50k.json").decode())
        first.encode_special_tokens = True
        library_tokens.loaded = first, SentencePieceProcessor(model_proto=tokenizer_file("piece_bpe_32k.model"))
    first, second = library_tokens.loaded
    byte_of = byte_alphabet()
    a = [(i, bytes(byte_of[c] for c in first.id_to_token(i))) for i in first.encode(" " + text, add_special_tokens=False).ids]
    b = []
    for i in second.encode(text):
        piece = second.id_to_piece(i)
        b.append((i, bytes([int(piece[3:-1], 16)]) if second.is_byte(i) else piece.replace("▁", " ").encode()))
    whole = (" " + text).encode()
    same = b"".join(s for _, s in a) == whole == b"".join(s for _, s in b)
    return (a, b) if same else ([], [])


def plain_alignment(text: str | None) -> tuple[int, int, list[str], list[tuple[int, int]]]:
    a, b = library_tokens(text)
    spans = []
    for side in (a, b):
        at, own = 0, []
        for i, s in side:
            own.append((at, at + len(s), i))
            at += len(s)
        spans.append(own)
    cuts = sorted({e for _, e, _ in spans[0]} & {e for _, e, _ in spans[1]})
    groups, before = [], 0
    for cut in cuts:
        groups.append("|".join(",".join(str(i) for s, e, i in side if before <= s and e <= cut) for side in spans))
        before = cut
    links = [(x, y) for s, e, x in spans[0] for t, f, y in spans[1] if s < f and t < e]
    return len(a), len(b), groups, links


def test_stretches_end_at_the_first_difference():
    rng = np.random.default_rng(3)
    ends = rng.integers(1, 9, 5000).cumsum()
    for at in (1, 2, 3, 7, 64, 1000, 4998, 4999):
        other = ends.copy()
        other[at] += 100_000
        assert alignment.stretch(ends.tobytes(), other.tobytes(), 0, 0) == at
        assert alignment.stretch(ends.tobytes(), ends[at:].tobytes(), 8 * at, 0) == 5000 - at


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    found = alignment.align_tokens(docs, tokenizer_file("byte_bpe_50k.json"), tokenizer_file("piece_bpe_32k.model"))
    assert found.collect() == []
