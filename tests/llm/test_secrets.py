"""Secret finds against a brute-force scan. All credentials here are made up for the tests."""
import hashlib
import os
import re
import string

import random

from termlens.llm.secrets import find_secrets, secret_report

KEYWORDS = "password|passwd|secret|token|api_key|apikey"
DOCS = "doc_id long, text string, source string, kind string"


def base_finds(text):
    """The base rules spelled out, without the library's patterns."""
    out, low, at = [], "".join(c.lower() if c in string.ascii_uppercase else c for c in text), 0
    value = set(string.ascii_letters + string.digits + "+/_.=-")
    while at < len(text):
        word = next((w for w in sorted(KEYWORDS.split("|")) if low.startswith(w, at)), None)
        end = at + len(word or "")
        if word:
            end += text[end:end + 1] in ('"', "'") and text[end:end + 1] != ""
            end += len(text[end:]) - len(text[end:].lstrip(" "))
        if not word or text[end:end + 1] not in (":", "="):
            at += 1
            continue
        end += 1
        end += len(text[end:]) - len(text[end:].lstrip(" "))
        end += text[end:end + 1] in ('"', "'") and text[end:end + 1] != ""
        size = next((i for i, c in enumerate(text[end:]) if c not in value), len(text) - end)
        if size >= 12:
            out.append(("assign", at, end + size))
        at = end + size if size else at + 1
    out += [("access", *m.span()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 18]
    out += [("hex", *m.span()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 16]
    return sorted(out, key=lambda f: (f[1], ["assign", "access", "hex"].index(f[0])))


def test_base_rules_equal_a_plain_scan(spark):
    draw = random.Random(3)
    parts = ["password", "PassWD", "tokeN", "api_key", "APIKEY", "secret", "ſecret", "to\u212aen", " ", "  ", ":", "=", "'", '"', "\n",
             "AKIA", "ABCD1234EFGH", "0123456789abcdef", "abcdefghijkl", "short", "é", "😀", "a.b-c/d+e=f_g"]
    texts = ["".join(draw.choices(parts, k=draw.randrange(30))) for _ in range(400)] + ["", "f" * 200_000]
    docs = spark.createDataFrame([(i, t, f"o{i}", "k") for i, t in enumerate(texts)] + [(-1, None, None, "k")], DOCS)
    got = {r.doc_id: [(s.kind, s.start, s.end) for s in r.secrets if s.kind in ("assign", "access", "hex")]
           for r in find_secrets(docs).collect()}
    assert got == {-1: []} | {i: base_finds(t) for i, t in enumerate(texts)}


def test_copied_examples_and_owned_secrets(spark):
    copied, owned, login = "ghp_Ab1Cd2Ef3Gh4Ij5Kl6Mn7", "ghp_Zz9Yy8Xx7Ww6Vv5Uu4Tt3", "db://me:hunter2secret@host"
    rows = [(i, f"use {copied} here", f"owner{i % 5}", "k") for i in range(20)]
    rows += [(30, f"é {owned}", "owner1", "k"), (31, f"again {owned}", "owner1", "k"), (32, login, None, "k"),
             (33, "token = " + "ab12" * 5, "owner1", "k"), (34, "token = " + "ab12" * 5, "owner2", "k")]
    rows += rows[:1]  # a repeated row
    got = {r.doc_id: [tuple(s) for s in r.secrets] for r in find_secrets(spark.createDataFrame(rows, DOCS)).collect()}
    assert all(got[i] == [] for i in range(20))
    assert got[30] == [("key", 2, 2 + len(owned), True)] and got[31] == [("key", 6, 6 + len(owned), True)]
    assert [s[0] for s in got[32]] == ["login"]
    # Base finds stay, marked as not their owner's alone.
    assert {s[0]: s[3] for s in got[33]} == {"assign": False, "hex": False}


def test_values_in_many_repositories_of_one_owner_are_copies(spark):
    rows = [(i, "ghp_Ab1Cd2Ef3Gh4Ij5Kl6Mn7", "one", f"repo{i % 4}") for i in range(8)]
    docs = spark.createDataFrame(rows, DOCS)
    assert all(len(r.secrets) == 1 for r in find_secrets(docs, repo_col="kind", max_repos=4).collect())
    assert all(r.secrets == [] for r in find_secrets(docs, repo_col="kind", max_repos=3).collect())
    assert find_secrets(docs.limit(0)).collect() == []


def test_report_lists_every_document(spark, data_root):
    for sample in ("sf0.001", "odd"):
        folder = os.path.join(data_root, sample)
        texts = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
        got = secret_report(spark, folder).collect()
        assert sorted(r.doc_id for r in got) == sorted(texts)
        for r in got:
            finds = base_finds(texts[r.doc_id])
            line = ",".join(f"{k}:{s}:{e}" for k, s, e in finds)
            assert r.base_sha256 == hashlib.sha256(line.encode()).hexdigest()
            assert r.n_assign + r.n_access + r.n_hex == len(finds) and set(line.split(",")) <= set(r.spans.split(","))
