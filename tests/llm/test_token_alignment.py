"""Token alignment against a walk over both token rows, byte by byte."""

from __future__ import annotations

import os
from collections import Counter

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from equiscore.llm.token_alignment import ByteLevelTokens, align_tokenizers

FILES = [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]


def align(docs):
    return align_tokenizers(docs, *[f"file://{f}" for f in FILES])


def walked_groups(text: str | None, a: Tokenizer, b: SentencePieceProcessor) -> list[tuple[list[int], list[int]]]:
    """Groups of ids between the bytes where tokens of both sides end."""
    if not text or "▁" in text:
        return []
    whole = a.encode(" " + text, add_special_tokens=False)
    # A byte-level token has one character for each of its bytes.
    left = [(i, len(token)) for i, token in zip(whole.ids, whole.tokens)]
    right = [(i, 1 if b.is_byte(i) else len(b.id_to_piece(i).replace("▁", " ").encode())) for i in b.encode(text)]
    groups, ends = [([], [])], [0, 0]
    while left or right:
        side = 0 if left and (ends[0] <= ends[1] or not right) else 1
        token, size = (left, right)[side].pop(0)
        groups[-1][side].append(token)
        ends[side] += size
        if ends[0] == ends[1]:
            groups.append(([], []))
    return groups[:-1]


def test_groups_and_counts_equal_a_walk_over_all_bytes(docs, rows):
    a, b = Tokenizer.from_file(FILES[0]), SentencePieceProcessor(model_file=FILES[1])
    a.encode_special_tokens = True
    groups = {r[0]: walked_groups(r[1], a, b) for r in rows}
    links = {i: [(x, y) for own, other in g for x in own for y in other] for i, g in groups.items()}
    held = Counter(pair for found in links.values() for pair in set(found))
    most: Counter = Counter()
    for (x, _), n in held.items():
        most[x] = max(most[x], n)
    for row in align(docs).collect():
        own, pairs = groups[row.doc_id], links[row.doc_id]
        assert row.groups == ";".join(f"{','.join(map(str, x))}|{','.join(map(str, y))}" for x, y in own)
        assert (row.n_a, row.n_b, row.n_groups) == (sum(len(x) for x, _ in own), sum(len(y) for _, y in own), len(own))
        assert (row.n_links, row.n_best, row.count_sum) == (
            len(pairs), sum(held[p] == most[p[0]] for p in pairs), sum(held[p] for p in pairs))


@pytest.mark.parametrize("text", ["x<|endoftext|>y", " " * 5000 + "x", "\n" * 3000, "   á ½ 😀 'S it's", "=" * 999])
def test_fast_and_slow_encoders_agree(text):
    with open(FILES[0], "rb") as file:
        tokens = ByteLevelTokens(file.read())
    assert tokens.fast is not None
    fast = tokens.encode(text).tolist()
    tokens.fast = None
    assert tokens.encode(text).tolist() == fast


def test_odd_rows_and_an_empty_table(odd, nothing):
    assert align(odd).count() == odd.count() and align(nothing).count() == 0
    assert align(odd).where("doc_id is null").count() == 1
