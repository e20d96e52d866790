"""The trie of conversations against a brute-force one; the turns are made up for the tests."""
import hashlib
import random

import pytest

from termlens.llm import conversations
from termlens.llm.conversations import prefix_trie

TURNS = "conv_id long, turn int, role string, text string, depth string"


def brute_force(rows, ids):
    talks = {i: [] for i in ids}
    for i, turn, role, text, _ in rows:
        if i is not None:
            talks.setdefault(i, []).append((turn is not None, turn or 0, role or "", text or ""))
    talks = {i: tuple(t[2:] for t in sorted(turns)) for i, turns in talks.items()}
    nodes = {}
    for i, talk in talks.items():
        for d in range(len(talk) + 1):
            nodes.setdefault(talk[:d], []).append(i)
    out = []
    for prefix, members in nodes.items():
        under = [p for p in nodes if p[:len(prefix)] == prefix]
        childless = [p for p in under if not any(len(q) == len(p) + 1 and q[:-1] == p for q in under)]
        saved = sum((len(nodes[p]) - 1) * len(p[-1][1]) for p in under if p)
        ends = ",".join(str(i) for i in sorted(members) if talks[i] == prefix)
        out.append((min(members), len(prefix), min(nodes[prefix[:-1]]) if prefix else None, len(members),
                    sum(len(p) == len(prefix) + 1 for p in under), len(childless), saved, hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(out, key=str)


@pytest.mark.parametrize("width", [None, 32_768, 0])
def test_equal_to_brute_force(spark, monkeypatch, width):
    """Also with a sketch that is narrow, or so narrow that it proves nothing."""
    if width is not None:
        monkeypatch.setattr(conversations, "SKETCH_WIDTH", width or 32_768)
    if width == 0:
        monkeypatch.setattr(conversations, "holds", lambda bits, at: at >= 0)
    monkeypatch.setattr(conversations, "IDS_PER_BLOCK", 7)
    draw = random.Random(2)
    rows = []
    for i in range(120):
        opening = draw.choice([["hi"], ["hi", "hello 😀"], ["hi", "hello 😀", "bye"], ["good day"], []])
        said = opening + [draw.choice(["yes", "no", f"own {i}"]) for _ in range(draw.randrange(4))]
        rows += [(i, t, draw.choice(["user", "user", None]) if t > 2 else "user", text, "x") for t, text in enumerate(said)]
    rows += [(200 + i, t, "user", text, "x") for i in range(40) for t, text in enumerate(["same", "thing"])]
    rows += [(300, None, "user", "first", "x"), (300, 0, None, None, "x"), (300, 0, None, None, "x"), (None, 0, "user", "lost", "x"),
             (301, 0, "user", "long " * 50_000, "x"), (-5, 0, "user", "hi", "x")]
    rows += [(302, t, "user", f"turn {t % 7}", "x") for t in range(300)]
    draw.shuffle(rows)
    ids = [*range(120), 400, 401]
    turns = spark.createDataFrame(rows, TURNS)
    named = spark.createDataFrame([(i,) for i in [*ids, *{r[0] for r in rows}]], "conv_id long")
    got = prefix_trie(turns, named).collect()
    assert sorted((tuple(r) for r in got), key=str) == brute_force(rows, ids)
    if width is None:
        assert sorted((tuple(r) for r in prefix_trie(turns).collect()), key=str) == brute_force(rows, [])


def test_no_conversations(spark):
    assert prefix_trie(spark.createDataFrame([], TURNS)).collect() == []
