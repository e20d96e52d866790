"""Shared lines, near duplicates and benchmark passages against brute force on small tables."""
import random
import re

from termlens.llm.benchmarks import contamination, drop_contaminated
from termlens.llm.lines import drop_shared_lines
from termlens.llm.near_duplicates import keep_one_of_each, near_duplicates

DOCS = "doc_id long, text string, key string"


def test_shared_lines(spark):
    long_text = "\n".join(f"line number {i} of many" for i in range(3000))
    rows = [(3, "Shared Notice here \nown line of three\nshort"), (1, " shared notice HERE\nshared notice here\nshort"),
            (2, None), (4, ""), (5, long_text), (6, long_text + "\nlast line"), (None, "shared notice here"), (7, "a\n\nb\n")]
    got = {r.doc_id: r for r in drop_shared_lines(spark.createDataFrame([(*r, "x") for r in rows], DOCS)).collect()}
    assert got[1].text == rows[1][1] and got[1].n_dropped == 0
    assert got[3].text == "own line of three\nshort" and (got[3].n_lines, got[3].n_dropped) == (3, 1)
    assert got[2].text is None and got[2].n_lines == 1 and got[4].text == ""
    assert got[5].n_dropped == 0 and got[6].text == "last line" and got[6].n_dropped == 3000
    assert got[None].text == "shared notice here" and got[7].text == "a\n\nb\n" and got[7].n_lines == 4
    assert got[1].key == "x"


def test_lines_in_more_documents_than_a_limit(spark):
    df = spark.createDataFrame([(i, "in every document\n" + ("in two documents" if i < 2 else ""), "") for i in range(4)], DOCS)
    got = {r.doc_id: r.text for r in drop_shared_lines(df, min_docs=3).collect()}
    assert got == {0: "in every document\nin two documents", 1: "in two documents", 2: "", 3: ""}


def brute_force_groups(rows):
    sets = {}
    for i, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        sets[i] = {tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
    root = {i: i for i in sets}
    changed = True
    links = [(a, b) for a in sets for b in sets if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])]
    while changed:
        changed = False
        for a, b in links:
            low = min(root[a], root[b])
            changed |= root[a] != low or root[b] != low
            root[a] = root[b] = low
    return {i: (len(sets[i]), root[i]) for i in sets}


def test_near_duplicates_equal_brute_force(spark):
    draw = random.Random(1)
    words = [f"w{i}" for i in range(400)]
    rows, passage = [(0, None), (1, ""), (2, " \n "), (3, "one two"), (4, "ONE  two"), (5, "one two three")], draw.choices(words, k=60)
    for size in (5, 9, 30, 62, 70, 140, 300, 900):
        base = draw.choices(words, k=size)
        for edits in (0, 0, 1, 2, 3, size // 60, size // 35, size // 28, size // 22, size // 16):
            text = list(base)
            for _ in range(edits):
                text[draw.randrange(len(text))] = draw.choice(words)
            rows.append((len(rows), " ".join(text[:len(text) - draw.choice([0, 0, size // 5])])))
    rows += [(len(rows) + i, " ".join(draw.choices(words, k=80) + passage)) for i in range(30)]
    df = spark.createDataFrame([(*r, "k") for r in rows] + [(None, "one two", "k")], DOCS)
    got = {r.id: (r.n_shingles, r.component) for r in near_duplicates(df).collect()}
    want = brute_force_groups(rows)
    assert got == want
    kept = {r.doc_id for r in keep_one_of_each(df).collect()}
    assert kept == {None} | {i for i, (_, c) in want.items() if c == i}
    assert near_duplicates(df.limit(0)).count() == 0


def test_edited_copies_in_several_groups_equal_brute_force(spark):
    """Copies of one text that share its signatures, but mostly differ too much from each other to link."""
    draw = random.Random(2)
    base, rows = [f"w{i}" for i in range(120)], [(0, " ".join(f"w{i}" for i in range(120)))]
    for i in range(1, 120):
        text = list(base)
        for at in draw.sample(range(120), draw.choice([2, 4, 5, 6, 7, 8])):
            text[at] = f"new{draw.randrange(4)}"
        rows.append((i, " ".join(text)))
    want = brute_force_groups(rows)
    assert len({c for _, c in want.values()}) > 10
    got = near_duplicates(spark.createDataFrame([(*r, "k") for r in rows], DOCS)).collect()
    assert {r.id: (r.n_shingles, r.component) for r in got} == want


def test_benchmark_passages(spark):
    item = "alpha beta gamma delta epsilon zeta eta theta iota kappa lambda"
    items = spark.createDataFrame([(7, item), (12, "Short, item!"), (12, "Short, item!"), (13, None), (14, "..."), (None, "no id here")],
                                  "item_id long, text string")
    rows = [(1, "x ALPHA beta; gamma delta epsilon zeta eta theta iota kappa y"), (2, item + " and short ITEM"), (3, None), (4, ""),
            (5, "alpha beta gamma delta epsilon zeta eta theta iota"), (6, "short-item short item"), (8, "the word no id here"), (9, "x " * 9000 + item)]
    df = spark.createDataFrame([(*r, "k") for r in rows], DOCS)
    got = {r.id: (r.n_hit, r["items"]) for r in contamination(df, items).collect()}
    assert got == {1: (10, ["7"]), 2: (13, ["12", "7"]), 6: (4, ["12"]), 8: (3, []), 9: (11, ["7"])}
    assert {r.doc_id for r in drop_contaminated(df, items).collect()} == {3, 4, 5}
    assert drop_contaminated(df, items.limit(0)).count() == len(rows)
