"""The prefix trie against a brute-force one, over small made-up conversations."""

import random
from collections import Counter, defaultdict
from hashlib import sha256

import numpy as np
import pytest

from dormancy.llm.prefix_trie import Parentheses, conversation_paths, prefix_digests, prefix_trie

TURNS = "conv_id long, turn long, role string, text string, path string, shard int"


def brute_force(conversations):
    """All prefixes of ``{conv_id: [(role, text), ...]}``, as the trie returns them."""
    members, children, leaves, saved = defaultdict(list), Counter(), Counter(), Counter()
    for conv, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv)
    for prefix in members:
        children[prefix[:-1]] += bool(prefix)
    for prefix, convs in members.items():
        for depth in range(len(prefix) + 1):
            leaves[prefix[:depth]] += not children[prefix]
            saved[prefix[:depth]] += (len(convs) - 1) * len(prefix[-1][1]) if prefix else 0
    for prefix, convs in members.items():
        parent = min(members[prefix[:-1]]) if prefix else None
        ends = ",".join(str(c) for c in sorted(convs) if len(conversations[c]) == len(prefix))
        digest = sha256(ends.encode()).hexdigest()
        yield min(convs), len(prefix), parent, len(convs), children[prefix], leaves[prefix], saved[prefix], digest


def made_up(rng, n):
    """Made-up conversations: many copies of one, common openings, a very long one and one without turns."""
    said = [("user", "a"), ("assistant", "bb"), ("user", ""), ("assistant", "ccc"), ("", "é😀")]
    found = {c: [rng.choice(said) for _ in range(rng.randrange(1, 7))] for c in range(n)}
    found |= {c: said[:3] for c in range(n, 2 * n)}
    return found | {2 * n: said * 60, 2 * n + 1: []}


def as_rows(spark, conversations):
    rows = [(c, i, role or None, text or None, "x", 1) for c, turns in conversations.items() for i, (role, text) in enumerate(turns)]
    random.Random(0).shuffle(rows)
    return spark.createDataFrame(rows, TURNS), spark.createDataFrame([(c,) for c in conversations], "conv_id long")


def test_digests_equal_brute_force(spark):
    conversations = made_up(random.Random(1), 150)
    found = [tuple(row) for row in prefix_digests(*as_rows(spark, conversations)).collect()]
    assert sorted(found, key=str) == sorted(brute_force(conversations), key=str)


@pytest.mark.parametrize("shard_paths", [1, 3, 40])
def test_prefixes_over_the_borders_of_shards_are_added_up(spark, shard_paths):
    conversations = made_up(random.Random(2), 60)
    found = prefix_trie(conversation_paths(*as_rows(spark, conversations)), shard_paths)
    assert sorted((tuple(row)[:7] for row in found.collect()), key=str) == sorted((x[:7] for x in brute_force(conversations)), key=str)


def test_no_conversations_have_no_prefixes(spark):
    assert prefix_digests(spark.createDataFrame([], TURNS)).count() == 0


def test_turns_without_a_number_come_first(spark):
    rows = spark.createDataFrame([(1, 0, "b", "2", "", 0), (1, None, "a", "1", "", 0), (2, 0, "a", "1", "", 0)], TURNS)
    found = prefix_trie(conversation_paths(rows)).where("depth = 1").select("n_convs")
    assert [row[0] for row in found.collect()] == [2]


def test_closing_parentheses_match():
    rng, opens, depth = random.Random(3), [], 0
    while len(opens) < 5000 or depth:
        up = not depth or (len(opens) < 5000 and rng.random() < 0.6)
        opens.append(up)
        depth += 1 if up else -1
    stack, want = [], {}
    for i, up in enumerate(opens):
        if up:
            stack.append(i)
        else:
            want[stack.pop()] = i
    places = np.flatnonzero(opens)
    assert Parentheses(np.array(opens)).closing(places).tolist() == [want[i] for i in places.tolist()]
