"""The trie of conversation beginnings against one built turn by turn in Python."""

from __future__ import annotations

import hashlib
import random
import re
from collections import defaultdict

import pytest

from eventscope.llm import prefix_trie as trie

SCHEMA = "conv_id long, turn long, role string, text string, depth string"
COLUMNS = (
    "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256",
)


def brute_force(conversations: dict[int, list[tuple[str, str]]]) -> set[tuple]:
    members = defaultdict(list)
    for conv_id, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv_id)
    rows = set()
    for node, of in members.items():
        below = [n for n in members if n[: len(node)] == node]
        children = lambda n: [m for m in members if len(m) == len(n) + 1 and m[: len(n)] == n]
        words = lambda n: len(re.findall(r"[^\x20\x09-\x0D]+", n[-1][1])) if n else 0
        ends = ",".join(str(c) for c in sorted(of) if len(conversations[c]) == len(node))
        rows.add((
            min(of), len(node), min(members[node[:-1]]) if node else None, len(of), len(children(node)),
            sum(not children(n) for n in below), sum((len(members[n]) - 1) * words(n) for n in below),
            hashlib.sha256(ends.encode()).hexdigest(),
        ))
    return rows


def found(df) -> list[tuple]:
    return [tuple(row) for row in df.select(*COLUMNS).collect()]


def check(spark, conversations: dict[int, list[tuple[str | None, str | None]]]) -> None:
    rows = [(c, i, *turn, "other column") for c, turns in conversations.items() for i, turn in enumerate(turns)]
    random.Random(3).shuffle(rows)
    got = found(trie.prefix_trie(trie.turn_digests(spark.createDataFrame(rows, SCHEMA))))
    plain = {c: [(role or "", text or "") for role, text in turns] for c, turns in conversations.items()}
    assert len(got) == len(set(got)) and set(got) == brute_force(plain)


def made_up_chats(n: int) -> dict[int, list[tuple[str, str]]]:
    """Invented turns from a small vocabulary, so that many beginnings are shared."""
    rng = random.Random(n)
    texts = ["hello", "two words", "", " spaced out \n text ", "été"]
    return {
        rng.randrange(10**6): [(rng.choice(["user", "bot"]), rng.choice(texts)) for _ in range(rng.randrange(1, 7))]
        for _ in range(n)
    }


def test_equals_brute_force(spark):
    check(spark, made_up_chats(300))


def test_screening_changes_nothing(spark, monkeypatch):
    """With a tiny sketch nearly every beginning looks shared."""
    monkeypatch.setattr(trie, "SKETCH_BITS", (4, 4))
    check(spark, made_up_chats(120))


def test_many_equal_conversations_and_spans(spark, monkeypatch):
    monkeypatch.setattr(trie, "ID_SPAN_BITS", 3)
    same = [("user", "made-up question"), ("bot", "made-up answer")]
    check(spark, {**{c: same for c in range(5, 90)}, 3: same[:1], 200: [*same, ("user", "more")], -7: same})


def test_nulls_ties_and_long_turns(spark):
    check(spark, {1: [(None, None), ("user", "x " * 50_000)], 2: [("", "")], 3: [(None, "a")], 4: [("a", None)]})
    rows = [(1, None, "u", "first", ""), (1, 0, "u", "b", ""), (1, 0, "u", "a", ""), (2, None, "u", "first", "")]
    rows += [(None, 1, "u", "no conversation", "")]
    twice = [found(trie.prefix_trie(trie.turn_digests(spark.createDataFrame(r, SCHEMA)))) for r in (rows, rows[::-1])]
    assert set(twice[0]) == set(twice[1])
    assert sorted(row[:4] for row in twice[0]) == [(1, 0, None, 2), (1, 1, 1, 2), (1, 2, 1, 1), (1, 3, 1, 1)]


def test_conversations_without_turns(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert found(trie.prefix_trie(trie.turn_digests(empty))) == []
    turns = trie.turn_digests(spark.createDataFrame([(4, 0, "u", "one", ""), (9, 0, "u", "two", "")], SCHEMA))
    bare = turns.selectExpr("conv_id", "slice(turns, 1, if(conv_id = 4, 0, 1)) turns")
    assert sorted(row[:4] for row in found(trie.prefix_trie(bare))) == [(4, 0, None, 2), (9, 1, 4, 1)]


@pytest.mark.parametrize("bits", [4, 18])
def test_sketch_never_counts_too_few(spark, bits):
    rows = spark.range(4000).selectExpr("id", "array(unhex(md5(string(id % 3000)))) prefixes").repartition(5)
    sketch = trie.prefix_sketch(rows, bits)
    assert len(sketch) == trie.SKETCH_ROWS << bits
    digests = [row.prefixes[0] for row in rows.collect()]
    import pyarrow as pa

    counted = sketch[trie._cells(pa.array(digests), bits)].min(axis=1)
    twice = {d for d in digests if digests.count(d) > 1}
    assert all(n == 2 for d, n in zip(digests, counted) if d in twice) and counted.min() >= 1
