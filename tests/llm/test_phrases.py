"""Collocations against a brute-force count on made-up texts and against plain SQL on the sample tables."""
import os
import random
import re
from collections import Counter

import duckdb
import pytest

from termlens.llm.phrases import COLLOCATIONS_SQL, collocation_report, collocations


def brute_force(rows, min_count, max_words, top):
    langs, out = {}, []
    for lang, text in rows:
        counts, total = langs.setdefault(lang or "und", (Counter(), []))
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\n-\r]", lower):
            words = re.findall(r"[^ \t]+", piece)
            total.append(len(words))
            counts.update(tuple(words[i:i + k]) for k in range(1, max_words + 1) for i in range(len(words) - k + 1))
    for lang, (f, total) in langs.items():
        n, found = sum(total), []
        for p, a in f.items():
            longer = (q for q, b in f.items() if len(q) > len(p) and b >= a)
            if len(p) > 1 and a >= min_count and not any(
                    q[i:i + len(p)] == p for q in longer for i in range(len(q) - len(p) + 1)):
                score, _, l, r = min((1000 * a * n // (f[p[:c]] * f[p[c:]]), c, f[p[:c]], f[p[c:]]) for c in range(1, len(p)))
                found.append((-score, -a, " ".join(p).encode(), l, r))
        out += [(lang, i + 1, p.decode(), -a, l, r, n, -s) for i, (s, a, p, l, r) in enumerate(sorted(found)[:top])]
    return sorted(out)


@pytest.mark.parametrize("min_count,top", [(2, 1000), (4, 7)])
def test_equal_to_brute_force(spark, min_count, top):
    draw = random.Random(5)
    words = ["a", "B", "b", "ça", "Ça", " x", "word-1", "1", "日本", "e"]
    rows = [(draw.choice(["en", "de", None, "und"]), "".join(
        draw.choice(words) + draw.choice([" ", " ", " ", "  ", "\t", ". ", ",", "\r\n", " ; "])
        for _ in range(draw.randrange(40)))) for _ in range(60)]
    rows += [("en", None), ("en", ""), ("fr", " . "), ("de", "e " * 3000)] + rows[:5]
    # Further columns, also of names that the result uses, do no harm.
    docs = spark.createDataFrame([(*r, 1, "x") for r in rows], "lang string, text string, n int, phrase string")
    got = sorted(tuple(r) for r in collocations(docs, min_count=min_count, top=top).collect())
    assert got == brute_force(rows, min_count, 5, top) and len(got) > 10


def test_no_documents(spark):
    assert collocations(spark.createDataFrame([], "lang string, text string")).collect() == []


@pytest.mark.parametrize("sample", ["sf0.01", "odd"])
def test_equal_to_sql(spark, data_root, sample, tmp_path):
    folder = os.path.join(data_root, sample)
    db = duckdb.connect(config={"temp_directory": str(tmp_path)})
    db.sql(f"CREATE VIEW documents AS SELECT * FROM '{folder}/documents.parquet'")
    got = sorted(tuple(r) for r in collocation_report(spark, folder).collect())
    assert got == sorted(db.sql(COLLOCATIONS_SQL).fetchall()) and got
