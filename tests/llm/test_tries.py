"""The conversation trie against one that is built turn by turn."""

import hashlib
import random

import pytest

from parcelspark.llm.trie import conversation_trie, digest_conversations


def trie_by_force(conversations):
    """{path: (conv, depth, parent_conv, n_convs, n_children, n_leaves, saved, ended)}"""
    members = {}
    for conv, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members.setdefault(tuple(turns[:depth]), []).append(conv)
    found = {}
    for path in members:
        below = [other for other in members if other[: len(path)] == path]
        found[path] = (
            min(members[path]), len(path), min(members[path[:-1]]) if path else None, len(members[path]),
            sum(len(other) == len(path) + 1 for other in below),
            sum(not any(longer[:-1] == other for longer in members) for other in below),
            sum((len(members[other]) - 1) * len(other[-1][1].encode()) for other in below if other),
            hashlib.sha256(",".join(map(str, sorted(c for c in members[path] if len(conversations[c]) == len(path)))).encode()).hexdigest(),
        )
    return sorted(found.values(), key=str)


@pytest.mark.parametrize("together", [2, 5, 1_000])
def test_trie_equals_one_built_turn_by_turn(spark, together):
    choose = random.Random(together)
    # Made-up chat turns with few different texts, so that many conversations begin alike.
    said = [("user", "hello"), ("assistant", "grüße"), ("", ""), ("user", "")]
    conversations = {conv: [choose.choice(said) for _ in range(choose.choice([0, 1, 2, 3, 5]))] for conv in range(60)}
    conversations[70] = conversations[71] = [said[0]] * 40
    conversations[72] = [said[0]] * 39 + [said[1]]
    rows = [
        (conv, None if i == 0 else i, role or None, text or None) for conv, turns in conversations.items() for i, (role, text) in enumerate(turns)
    ]
    choose.shuffle(rows)
    turns = spark.createDataFrame([*rows, (None, 1, "user", "no conversation")], "conv_id long, turn int, role string, text string")
    keys = spark.createDataFrame([(conv,) for conv in conversations], "conv_id long")
    nodes, ends = conversation_trie(turns, keys, together=together)
    found = nodes.join(digest_conversations(ends), "node", "left").drop("node").collect()
    nothing = hashlib.sha256().hexdigest()
    found = sorted(
        ((r.conv, r.depth, r.parent_conv, r.n_convs, r.n_children, r.n_leaves, r.saved_bytes, r.ends_sha256 or nothing) for r in found), key=str,
    )
    assert found == trie_by_force(conversations)


def test_trie_without_conversations_is_empty(spark):
    turns = spark.createDataFrame([], "conv_id long, turn int, role string, text string")
    nodes, ends = conversation_trie(turns)
    assert nodes.count() == 0 and ends.count() == 0
    assert digest_conversations(ends).count() == 0


def test_digest_joins_texts_of_many_conversations(spark, monkeypatch):
    monkeypatch.setattr("parcelspark.llm.trie.IDS_A_TEXT", 7)
    ends = spark.range(100).selectExpr("id as conv", "if(id % 3 = 0, 'a', 'b') as node")
    expected = hashlib.sha256(",".join(map(str, range(0, 100, 3))).encode()).hexdigest()
    assert {r.node: r.ends_sha256 for r in digest_conversations(ends).collect()}["a"] == expected
