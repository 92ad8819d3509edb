"""The trie of conversations and running sums along lists, against plain versions of themselves."""

import hashlib
import random

from vigil.llm.conversation_trie import conversation_trie
from vigil.llm.list_ranking import sums_to_end


def plain_trie(turns, without_turns=()):
    conversations = {conv: [] for conv in without_turns}
    for conv, turn, role, text in turns:
        if conv is not None:
            conversations.setdefault(conv, []).append((turn is not None, turn or 0, role or "", text or ""))
    told = {conv: tuple(turn[2:] for turn in sorted(own)) for conv, own in conversations.items()}
    members = {}
    for conv in sorted(told):
        for depth in range(len(told[conv]) + 1):
            members.setdefault(told[conv][:depth], []).append(conv)
    rows = set()
    for node, own in members.items():
        below = [other for other in members if other[:len(node)] == node]
        leaves = [other for other in below if not any(len(more) == len(other) + 1 and more[:-1] == other for more in members)]
        saved = sum((len(members[other]) - 1) * len(other[-1][1].split()) for other in below if other)
        ends = ",".join(str(conv) for conv in own if told[conv] == node)
        rows.add((own[0], len(node), members[node[:-1]][0] if node else None, len(own), sum(len(other) == len(node) + 1 for other in below),
                  len(leaves), saved, hashlib.sha256(ends.encode()).hexdigest()))
    return rows


def test_trie_equals_a_plain_version(spark):
    # Conversations are made up for the test: few different turns, so that many beginnings are shared.
    rng = random.Random(3)
    turns = []
    for conv in range(-5, 120):
        turns += [(conv, turn, rng.choice(["user", "assistant"]), rng.choice(["yes", "no thanks", "tell me more"])) for turn in range(rng.randint(1, 4))]
    turns += [(conv, turn, "user", "the same every time") for conv in range(5000, 5080) for turn in range(3)]
    turns += [(200, turn, "user", f"step {turn // 2}") for turn in range(300)] + [(201, turn, "user", f"step {turn // 2}") for turn in range(150)]
    turns += [(300, None, None, None), (300, None, "user", "first"), (300, 1, "user", "a b"), (300, 1, "user", "a b"), (301, 2**40, "", ""), (None, 1, "user", "lost")]
    table = spark.createDataFrame([(*turn, 9) for turn in turns], "conv_id bigint, turn bigint, role string, text string, depth int")
    found = conversation_trie(table).collect()
    assert len(found) == len(set(found)) and {tuple(row) for row in found} == plain_trie(turns)
    silent = spark.createDataFrame([(-9,), (301,)], "conv_id bigint")
    assert {tuple(row) for row in conversation_trie(table.where("conv_id > 299"), silent).collect()} == plain_trie([t for t in turns if (t[0] or 0) > 299], [-9, 301])
    assert conversation_trie(table.limit(0)).collect() == []


def test_sums_along_lists_in_any_order(spark):
    # Far-apart neighbours leave most links to be doubled.
    order = list(range(500))
    random.Random(5).shuffle(order)
    lists = [order[:350], order[350:351], order[351:]]
    rows = [((own, 0), (after, 0) if after is not None else None, own) for chain in lists for own, after in zip(chain, [*chain[1:], None])]
    kind = "struct<a: bigint, b: bigint>"
    table = spark.createDataFrame(rows, f"id {kind}, next {kind}, n bigint").repartition(7)
    want = {own: sum(chain[i:]) for chain in lists for i, own in enumerate(chain)}
    assert {row.id.a: row.n for row in sums_to_end(table, ["n"]).collect()} == want
