"""Chat formatting as an exact round trip, and the conversation trie against plain sets of prefixes. All turns are made up."""

from __future__ import annotations

import random
import re
from collections import defaultdict
from hashlib import sha256

import pytest

from equiscore.llm.chat_format import Template, escaped, format_conversations, read_back, unescaped
from equiscore.llm.conversation_trie import build_trie, shared_beginnings

SCHEMA = "conv_id bigint, turn bigint, role string, text string, place int, node string"
MARKS = ["<|im_end|>", "<|im_start|>assistant\n", "<\\|im_end|>", "<\\\\|", "<", "|", "\\", "\n", "é 😀", "<<||"]


@pytest.fixture(scope="module")
def talks() -> dict[int | None, list[tuple[str | None, str | None]]]:
    rng = random.Random(8)
    talk = {}
    for c in range(120):
        roles = ["system"] * (c % 3 == 0) + ["user", "assistant"] * rng.randint(1, 5)
        # Few different texts, so that conversations share their beginnings.
        talk[c] = [(r, f"{r} says {rng.choice('ab')}\x0bthen") for r in roles]
    for c in range(200, 240):
        talk[c] = talk[7]
    talk[300] = [("user", "one " * k) for k in range(150)]
    talk[301] = [("assistant", "".join(MARKS)), (None, None), ("tool\n<|im_end|>\\n", "<|im_end|>\n"), ("user", "")]
    talk[None] = [("user", "without an id")]
    return talk


@pytest.fixture(scope="module")
def turns(spark, talks):
    rows = [(c, None if i == 0 else i, role, text, 1, "clash") for c, own in talks.items() for i, (role, text) in enumerate(own)]
    random.Random(1).shuffle(rows)
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def test_escaping_is_reversible_and_leaves_no_mark():
    rng = random.Random(2)
    for _ in range(2000):
        text = "".join(rng.choice([*MARKS, "a"]) for _ in range(rng.randint(0, 8)))
        assert unescaped(escaped(text)) == text and "<|" not in escaped(text)


def test_formatted_conversations_read_back_as_they_were(turns, talks):
    segments = format_conversations(turns)
    found = {r.conv_id: r for r in read_back(segments).collect()}
    assert found.keys() == talks.keys()
    for c, own in talks.items():
        whole = "".join(f"{role or ''}\n{text or ''}\n" for role, text in own)
        learned = "".join(text or "" for role, text in own if role == "assistant")
        assert (found[c].n_turns, found[c].turns_sha256) == (len(own), sha256(whole.encode()).hexdigest())
        assert (found[c].loss_chars, found[c].loss_sha256) == (len(learned), sha256(learned.encode()).hexdigest())
    assert found[0].in_order and not found[300].in_order and not found[301].in_order
    assert sum(len(r.segment) for r in segments.collect()) == sum(r.formatted_chars for r in found.values())


def test_a_template_declares_marks_order_and_learned_roles(spark):
    template = Template(head="<|turn|>", end="<|done|>", follows={"start": frozenset({"q"}), "q": frozenset({"a"})}, learned=frozenset({"a"}))
    turns = spark.createDataFrame([(1, 0, "q", "x"), (1, 1, "a", "y"), (1, 2, "a", "z")], "conv_id int, turn int, role string, text string")
    rows = format_conversations(turns, template).collect()
    assert "".join(r.segment for r in rows) == "<|turn|>q\nx<|done|>\n<|turn|>a\ny<|done|>\n<|turn|>a\nz<|done|>\n"
    assert [r.segment for r in rows if r.loss] == ["y", "z"] and [r.in_order for r in rows if r.kind == "body"] == [True, True, False]
    with pytest.raises(ValueError, match="marks"):
        Template(end="</s>")


def expected_nodes(talks) -> list[tuple]:
    last = max(c for c in talks if c is not None) + 1
    paths = {last if c is None else c: [(r or "", t or "") for r, t in own] for c, own in talks.items()}
    members, ends = defaultdict(list), defaultdict(list)
    for c, own in paths.items():
        for d in range(len(own) + 1):
            members[tuple(own[:d])].append(c)
        if c != last:
            ends[tuple(own)].append(c)
    children, leaves, saved = defaultdict(int), defaultdict(int), defaultdict(int)
    for node in members:
        children[node[:-1]] += bool(node)
    for node, own in members.items():
        words = len(re.findall(r"[^\x20\x09-\x0D]+", node[-1][1])) if node else 0
        for d in range(len(node) + 1):
            leaves[node[:d]] += not children[node]
            saved[node[:d]] += (len(own) - 1) * words

    def name(ids: list[int]) -> int | None:
        return min(ids) if min(ids) != last else None

    return sorted((
        (name(own), len(node), name(members[node[:-1]]) if node else None, len(own), children[node], leaves[node], saved[node],
         sha256(",".join(map(str, sorted(ends[node]))).encode()).hexdigest()) for node, own in members.items()), key=str)


@pytest.mark.parametrize("limit", [1, 40, 100_000])
def test_trie_equals_sets_of_prefixes_for_any_container_size(turns, talks, limit):
    nodes, ends = build_trie(turns, container_turns=limit)
    want = expected_nodes(talks)
    assert sorted((tuple(r)[1:] for r in nodes.collect()), key=str) == sorted((w[:-1] for w in want), key=str)
    assert ends.count() == len(talks)
    if limit == 40:
        assert sorted(map(tuple, shared_beginnings(turns, container_turns=limit).collect()), key=str) == want


def test_conversations_without_turns_end_at_the_root(spark, turns):
    ids = spark.createDataFrame([(1,), (900,), (901,)], "conv_id bigint")
    root = shared_beginnings(turns, ids).where("depth = 0").first()
    assert root.ends_sha256 == sha256(b"900,901").hexdigest()
    nothing = turns.limit(0)
    assert shared_beginnings(nothing).count() == 0 and read_back(format_conversations(nothing)).count() == 0
