"""Conversations: least-cost repair and the prefix trie, against brute force. All turns are made up for the tests."""

import hashlib
import itertools
import random
import re

import pytest

from basketry.llm import prefixes, turn_repair

SCHEMA = "conv_id long, turn long, role string, text string, cost int"


def _fault(rows):
    seen, found = set(), []
    for role, text in rows:
        last = re.findall(r"[^\x20\x09-\x0D]", text)[-1:]
        found.append("blank" if not last else "duplicate" if (role, text) in seen else "" if last[0] in ".!?" else "truncated")
        seen.add((role, text))
    return found


def _cheapest(rows):
    """Try every sequence of edits with up to two insertions before each row and at the end."""
    faults, best = _fault(rows), None
    for letters in itertools.product("DKR", repeat=len(rows)):
        if any(e != "D" and f in ("blank", "duplicate") for e, f in zip(letters, faults)):
            continue
        for inserts in itertools.product(range(3), repeat=len(rows) + 1):
            audit = "".join("I" * n + e for n, e in zip(inserts, [*letters, ""]))
            cost = sum({"D": 4, "K": 0, "R": 3, "I": 3}[e] for e in audit) \
                + sum(3 for e, f in zip(letters, faults) if e != "D" and f == "truncated")
            if best and (cost, audit) >= best[:2]:
                continue
            left, out = iter(rows), []
            for e in audit:
                role, text = ("?", "") if e == "I" else next(left)
                if e != "D":
                    out.append(("?" if e in "IR" else role, text))
            lead = out[:1] and out[0][0].startswith("s")
            roles = [r if r != "?" else ("user", "assistant")[(i - lead) % 2] for i, (r, _) in enumerate(out)]
            if re.fullmatch("(s?(ua)+)?", "".join(r[:1] or "-" for r in roles)):
                best = (cost, audit, "\n".join(f"{r}:{t}" for r, (_, t) in zip(roles, out)))
    return best


def test_repair_is_the_cheapest_of_all(spark):
    r = random.Random(1)
    talks = {}
    for c in range(120):
        talks[c] = [(t, r.choice(["system", "user", "assistant", "user", "assistant", "tool", ""]),
                     r.choice(["Yes.", "No!", "so", " ", "", "a b \n", "Well?  "])) for t in sorted(r.choices(range(9), k=r.randint(0, 4)))]
    rows = [(c, t, role, text, 1) for c, own in talks.items() for t, role, text in own]
    r.shuffle(rows)
    turns = spark.createDataFrame(rows, SCHEMA).repartition(5)
    got = {x.conv_id: x for x in turn_repair.repair_report(turns, spark.range(120).selectExpr("id conv_id")).collect()}
    assert len(got) == 120
    for c, own in talks.items():
        own = sorted(own)
        said = [x[1:] for x in own]
        faults, roles, at = _fault(said), [x[1][:1] for x in own], [x[0] for x in own]
        cost, audit, repaired = _cheapest(said)
        x = got[c]
        assert (x.cost, x.audit) == (cost, audit)
        assert x.repaired_sha256 == hashlib.sha256(repaired.encode()).hexdigest()
        assert [x.blank, x.duplicate, x.truncated] == [faults.count(f) for f in ("blank", "duplicate", "truncated")]
        assert x.illegal == sum(a + b not in ("su", "ua", "au") for a, b in zip(roles, roles[1:]))
        assert x.gaps == (max(at) - min(at) + 1 - len(set(at)) if at else 0)


def test_repaired_turns_follow_the_pattern_and_long_conversations_are_spilled(spark):
    rows = [(None, None, None, None, 1), (7, None, "user", "Hi.", 1), (7, 2, "user", None, 1)]
    rows += [(5, t, ("user", "assistant")[t % 3 % 2], f"Turn {t}.", 1) for t in range(3000)]
    turns = spark.createDataFrame(rows, SCHEMA)
    whole = turn_repair.repaired_turns(turns).orderBy("conv_id", "position").collect()
    roles = "".join(x.role[0] for x in whole if x.conv_id == 5)
    assert re.fullmatch("(ua)+", roles) and [x.position for x in whole if x.conv_id == 5] == list(range(len(roles)))
    assert [(x.edit, x.role, x.text) for x in whole if x.conv_id == 7] == [("K", "user", "Hi."), ("I", "assistant", "")]
    assert not [x for x in whole if x.conv_id is None]
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 100)
    try:
        assert turn_repair.repaired_turns(turns, held=1000).orderBy("conv_id", "position").collect() == whole
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")


def test_no_conversations(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert turn_repair.repair_report(none).count() == 0 and turn_repair.repaired_turns(none).count() == 0
    alone = turn_repair.repair_report(none, spark.createDataFrame([(1,), (None,)], "conv_id long")).collect()
    assert {x.conv_id for x in alone} == {1, None}
    assert {(x.cost, x.audit, x.repaired_sha256) for x in alone} == {(0, "", hashlib.sha256(b"").hexdigest())}


def _trie(talks):
    """Nodes by plain loops over all conversations: (conv_id, depth) and the other columns."""
    members = {}
    for c, said in talks.items():
        for d in range(len(said) + 1):
            members.setdefault(said[:d], []).append(c)
    out = {}
    for node, own in members.items():
        below = [x for x in members if x[:len(node)] == node]
        children = [x for x in below if len(x) == len(node) + 1]
        leaves = [x for x in below if not any(y[:len(x)] == x and y != x for y in below)]
        saved = sum((len(members[x]) - 1) * len(x[-1][1]) for x in below if x)
        ends = ",".join(map(str, sorted(c for c in own if len(talks[c]) == len(node))))
        out[min(own), len(node)] = (min(members[node[:-1]]) if node else None, len(own), len(children), len(leaves), saved,
                                    hashlib.sha256(ends.encode()).hexdigest())
    return out


@pytest.mark.parametrize(("partitions", "shard"), [(1, 1 << 19), (8, 1 << 19), (5, 1), (3, 40)])
def test_prefix_nodes_equal_brute_force(spark, partitions, shard):
    r = random.Random(6)
    pool = [(role, text) for role in ("user", "assistant", "") for text in ("", "é", "Yes.", "A longer text.")]
    talks = {c: tuple(r.choice(pool[:r.choice([2, 12])]) for _ in range(r.choice([0, 1, 2, 3, 6]))) for c in range(5, 300)}
    talks |= {c: (pool[0], pool[3], pool[2]) for c in range(1000, 1300)} | {2000: tuple(pool[i % 3] for i in range(200))}
    rows = [(c, t or None, *[x or None for x in said], 1) for c, own in talks.items() for t, said in enumerate(own)]
    r.shuffle(rows)
    turns = spark.createDataFrame([*rows, (None, 1, "user", "Lost.", 1)], SCHEMA)
    ids = spark.createDataFrame([(c,) for c in talks], "conv_id long")
    spark.conf.set("spark.sql.shuffle.partitions", partitions)
    try:
        nodes = prefixes.prefix_nodes(turns, ids, shard_turns=shard).collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", 8)
    got = {(x.conv_id, x.depth): tuple(x)[2:] for x in nodes}
    assert len(got) == len(nodes)
    assert got == _trie(talks)


def test_no_conversations_have_no_prefix(spark):
    assert prefixes.prefix_nodes(spark.createDataFrame([], SCHEMA)).count() == 0
