"""Fingerprints, licenses, pseudonyms, languages, severity and page texts on small made-up tables."""
import os
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from termlens.llm.fingerprints import fingerprint, likeness, with_next
from termlens.llm.languages import identify_language, language_prototypes, letter_codes, text_vectors
from termlens.llm.licenses import scan_licenses, signature_rules
from termlens.llm.pages import (PATH_SIZE, WORD_SIZE, Blocks, Labeller, article_blocks, block_vectors, fit_labeller,
                                hashed_vectors, main_text)
from termlens.llm.pseudonyms import pseudonymize
from termlens.llm.toxicity import fit_severity, severity


def test_fingerprints_follow_edits_and_order(spark):
    words = [f"w{i}" for i in range(300)]
    texts = [" ".join(words), " ".join(words), " ".join(words[:280] + ["new"] * 20), " ".join(words[150:] + words[:150]),
             " ".join(reversed(words)), "", "a " * 400, "a " * 800]
    df = spark.createDataFrame(list(enumerate(texts)), "i int, text string").select("i", fingerprint(F.col("text")).alias("f"))
    f = {r.i: r.f for r in df.collect()}
    pairs = spark.createDataFrame([(i, f[0], f[i]) for i in f] + [(9, f[5], f[5])], "i int, a string, b string")
    near = {r.i: r.n for r in pairs.select("i", likeness(F.col("a"), F.col("b")).alias("n")).collect()}
    assert f[0] == f[1] and near[0] == 1 and near[9] == 1 and near[5] == 0
    assert near[2] > 0.6 and near[4] < 0.1 and near[2] > near[3] > near[4]
    assert f[6] != f[7]


def test_fingerprints_of_texts_without_spaces(spark):
    draw = np.random.default_rng(6)
    text, other = ("".join(map(chr, draw.integers(0x4E00, 0x5E00, 3000))) for _ in range(2))
    words = [f"w{i}" for i in range(300)]
    rows = [(text, text[:2800] + other[:200]), (text, text[:2000] + other[:1000]), (text, other),
            (" ".join(words), "\n".join(words)), ("\n".join(words), "\n".join(words[:280] + ["new"] * 20))]
    df = spark.createDataFrame([(i, *r) for i, r in enumerate(rows)], "i int, a string, b string")
    near = [r.n for r in df.select("i", likeness(fingerprint(F.col("a")), fingerprint(F.col("b"))).alias("n")).orderBy("i").collect()]
    assert near[0] > 0.6 and near[0] > near[1] > 0.1 and near[2] < 0.1
    assert near[3] == 1 and near[4] > 0.6


def test_next_in_falling_order(spark):
    ids = [5, 9, 1, 7, 30, 2, 11]
    df = spark.createDataFrame([(i, f"t{i}") for i in ids] + [(None, "x")], "doc_id long, text string")
    for size in (1, 3, 100):
        got = {r.doc_id: r.next_text for r in with_next(df, ["text"], size).collect()}
        falling = sorted(ids, reverse=True)
        assert got == {a: f"t{b}" for a, b in zip(falling, falling[1:] + falling[:1])}


def test_licenses(spark):
    rows = [(1, "Released under the MIT License."), (2, "GNU  general, public license v3; cc-by-nc 4.0 and cc by"), (3, None), (4, "summit licenses"),
            (5, "SPDX-License-Identifier: Apache-2.0"), (6, "x " * 50_000 + "Apache License, Version 2.0")]
    got = {r.doc_id: r for r in scan_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert (got[1].n_words, got[1].n_base, got[1].first_word, got[1].labels) == (5, 1, 3, "mit")
    assert (got[2].n_base, got[2].base_labels, got[2].first_word, got[2].last_word) == (3, "cc-by,gpl", 0, 11)
    assert (got[3].n_words, got[3].labels, got[3].score, got[3].first_word) == (0, "", 0.0, None) and got[4].labels == ""
    assert got[5].base_labels == "" and got[5].labels == "apache-2.0" and got[5].score == 1.0
    assert got[6].first_word == 50_000 and got[6].labels == "apache,apache-2.0"
    assert len(signature_rules()) > 200


def test_license_names_over_several_lines(spark):
    names = {"bsl-1.1": "Business Source License 1.1", "cddl-1.0": "Common Development and Distribution License 1.0",
             "cpl-1.0": "Common Public License 1.0", "ecl-2.0": "Educational Community License 2.0",
             "eupl-1.2": "European Union Public License 1.2", "gfdl-1.3": "GNU Free Documentation License 1.3",
             "gpl-2.0": "GNU General Public License version 2", "gpl-3.0": "GNU General Public License version 3",
             "lgpl-2.1": "GNU Lesser General Public License 2.1", "lgpl-3.0": "GNU Lesser General Public License 3",
             "ms-pl": "Microsoft Public License", "ms-rl": "Microsoft Reciprocal License", "odbl-1.0": "Open Database License 1.0",
             "ofl-1.1": "SIL Open Font License 1.1", "osl-3.0": "Open Software License 3.0",
             "psf-2.0": "Python Software Foundation License 2", "sspl-1.0": "Server Side Public License 1",
             "upl-1.0": "Universal Permissive License 1.0", "bsd-3-clause": "BSD 3 Clause License", "cc-by-nc-4.0": "CC BY NC 4.0"}
    rows = [(label + gap, "see " + name.replace(" ", gap) + " here") for label, name in names.items() for gap in (" ", "  ", "\n", "\r\n")]
    got = scan_licenses(spark.createDataFrame(rows, "doc_id string, text string")).collect()
    assert len(got) == 80
    for r in got:
        assert set(r.labels.split(",")) - {"gpl", "cc-by"} == {r.doc_id.rstrip()}


def test_short_names_and_license_texts(spark):
    rows = {"Permission is hereby granted, free of charge, to any person obtaining a copy of this": "mit",
            "# Redistribution and use in source and\n# binary forms, with or without modification, are": "bsd",
            "licensed under GPLv3": "gpl-3.0", "released under GPL-3.0": "gpl-3.0", "Apache 2.0": "apache-2.0",
            "GNU GPL version 2": "gpl-2.0", "BSD license": "bsd", "the new BSD license": "bsd-3-clause", "Apache 2.4 server": "", "GPL 2.1": ""}
    got = scan_licenses(spark.createDataFrame(list(rows.items()), "text string, doc_id string"), "text").collect()
    assert {r.text: r.labels for r in got} == rows


def test_texts_under_two_licenses(spark):
    rows = [(1, "Released under the ISC license or under the Mozilla Public License 2.0"),
            (2, "Licensed by us under the zlib license, and its tests under the GNU Lesser General Public License v3")]
    got = {r.doc_id: (r.labels, r.score) for r in scan_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == {1: ("isc,mpl-2.0", 0.9), 2: ("lgpl-3.0,zlib", 0.9)}


def luhn(number):
    digits = [int(c) for c in number if c.isdigit()][::-1]
    return sum(d if i % 2 == 0 else d * 2 // 10 + d * 2 % 10 for i, d in enumerate(digits)) % 10 == 0


def test_pseudonyms_keep_format_and_links(spark):
    # Made-up personal data for the test.
    text = ("card 4111 1111 1111 1111, again 4111111111111111; not a card 4111111111111112. Call +1 (619) 555-0053 "
            "or 10.1.255.3 on 2024-02-29, 31.12.1999 or 2024-13-45 mail jo.doe@mail.example.com password=abcdef123456")
    df = spark.createDataFrame([(1, text, 0), (2, "x 10.1.255.3 y", 0), (3, None, 0), (4, "", 0), (5, "no data: here", 0)], "doc_id int, text string, n int")
    got = {r.doc_id: r for r in pseudonymize(df, "k").collect()}
    new = got[1].text
    first, second = re.search(r"card (\d{4} \d{4} \d{4} \d{4}), again (\d{16});", new).groups()
    assert first.replace(" ", "") == second != "4111111111111111" and luhn(second)
    assert "not a card 4111111111111112." in new and "2024-13-45" in new and "@mail.example.com" in new
    assert re.search(r"Call \+1 \(\d{3}\) \d{3}-\d{4} or", new) and "555-0053" not in new
    assert re.search(r"on \d{4}-\d\d-\d\d, \d\d\.\d\d\.\d{4} or", new) and "2024-02-29" not in new
    for hidden in ("jo.doe", "abcdef123456", "10.1.255.3"):
        assert hidden not in new
    assert got[2].text.split()[1] in new and got[1].n_replaced == 8
    assert got[3].text is None and got[3].n_replaced == 0 and got[4].text == "" and got[5].text == "no data: here"
    assert pseudonymize(df, "other").where("doc_id = 2").first().text != got[2].text


def test_plain_phone_numbers_and_day_first_dates(spark):
    # Made-up personal data for the test.
    values = ["555-123-4567", "555.123.4567", "555 123 4567", "1-555-123-4567", "+1 (555) 123-4567", "0171 2345678", "030/1234567",
              "01 23 45 67 89", "020 7946 0958", "31/12/2024", "12/31/2024"]
    kept = ["32/12/2024", "31/13/2024", "1234-555-123-4567-8", "3.14159", "100 200 300"]
    df = spark.createDataFrame([(v, f"at {v}, or {v}.") for v in values + kept], "v string, text string")
    got = {r.v: r for r in pseudonymize(df, "k").collect()}
    new = {}
    for v in values:
        first, second = re.fullmatch(r"at (.*), or (.*)\.", got[v].text).groups()
        assert first == second != v and re.sub(r"\d", "0", first) == re.sub(r"\d", "0", v) and got[v].n_replaced == 2
        new[v] = first
    assert len({re.sub(r"\D", "", new[v])[-10:] for v in values[:5]}) == 1
    day, month, year = new["31/12/2024"].split("/")
    assert new["12/31/2024"] == f"{month}/{day}/{year}"
    assert all(got[v].n_replaced == 0 for v in kept)


def test_short_dates_social_security_numbers_and_long_addresses(spark):
    # Made-up personal data for the test.
    values = ["123-45-6789", "3/4/1984", "12/4/1984", "2001:db8::ff00:42:8329", "2001:0DB8:0:0:0:ff00:0042:8329", "fe80::1"]
    kept = ["version 1.2.3.4", "v1.2.3.4", "Release: 1.2.3.4", "part 100 200 3000", "std::string", "12:30:45", "a::b", "1::", "99/99/1999"]
    df = spark.createDataFrame([(v, f"at {v}, or {v}.") for v in values + kept], "v string, text string")
    got = {r.v: r for r in pseudonymize(df, "k").collect()}
    new = {}
    for v in values:
        first, second = re.fullmatch(r"at (.*), or (.*)\.", got[v].text).groups()
        assert first == second != v and got[v].n_replaced == 2
        new[v] = first
    assert re.fullmatch(r"\d{3}-\d\d-\d{4}", new["123-45-6789"]) and re.fullmatch(r"\d\d?/\d\d?/\d{4}", new["3/4/1984"])
    assert new[values[3]] == new[values[4]] and re.fullmatch("(?:[0-9a-f]{1,4}:){7}[0-9a-f]{1,4}", new["fe80::1"])
    assert {v: got[v].text for v in kept} == {v: f"at {v}, or {v}." for v in kept}


def test_dates_are_permuted_without_collisions(spark):
    days = spark.range(3000).select(F.date_format(F.date_add(F.to_date(F.lit("1999-01-01")), F.col("id").cast("int")), "yyyy-MM-dd").alias("text"))
    assert pseudonymize(days, "k").select("text").distinct().count() == 3000


def test_languages_on_held_out_documents(spark):
    if not os.environ.get("TEST_DATA_DIR"):
        pytest.skip("TEST_DATA_DIR is not set")
    docs = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01", "documents.parquet"))
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    prototypes = language_prototypes(docs.where(~held_out))
    rows = identify_language(docs.where(held_out), prototypes).select("lang", "lang_pred").collect()
    assert np.mean([r.lang == r.lang_pred for r in rows]) > 0.95
    # Letters beyond U+FFFF are letters too.
    assert identify_language(spark.createDataFrame([("\U00010400\U00010401" * 9,)], "text string"), prototypes).first().lang_pred != "und"
    odd = spark.createDataFrame([(None,), ("",), ("12 !?",)], "text string")
    assert {(r.lang_pred, r.score) for r in identify_language(odd, prototypes).collect()} == {("und", 0.0)}
    assert identify_language(odd, {}).count() == 3


def test_many_letters_take_little_memory():
    import tracemalloc
    draw = np.random.default_rng(2)
    texts = ["".join(map(chr, draw.integers(0x4E00, 0x9F00, 4000))) for _ in range(256)]
    codes = letter_codes()
    tracemalloc.start()
    vectors = text_vectors(texts, codes)
    assert tracemalloc.get_traced_memory()[1] < 150e6 and np.allclose(np.linalg.norm(vectors, axis=1), 1, atol=1e-3)
    tracemalloc.stop()


def test_severity_on_unseen_texts(spark):
    draw = np.random.default_rng(1)
    plain = [f"word{chr(97 + i // 26)}{chr(97 + i % 26)}" for i in range(300)]
    rude = ["gurzel", "knarzig", "plombo", "frutzig"]  # made-up insults
    texts = [" ".join(draw.choice(plain, 60)) for _ in range(600)]
    toxic = [int(i % 6 == 0) for i in range(600)]
    texts = [t + " " + " ".join(draw.choice(rude, 2 + i % 3)) if x else t for i, (t, x) in enumerate(zip(texts, toxic))]
    df = spark.createDataFrame(list(zip(range(600), texts, toxic)), "doc_id long, text string, toxic int")
    model = fit_severity(df.where("doc_id < 400"), df)
    got = df.where("doc_id >= 400").select("toxic", severity(F.col("text"), model).alias("s")).collect()
    assert all((r.s >= 0.5) == bool(r.toxic) for r in got)
    assert model.thresholds[0] < model.thresholds[1]
    odd = spark.createDataFrame([(None,), ("",)], "text string")
    assert [r[0] for r in odd.select(severity(F.col("text"), model)).collect()] == [0.0, 0.0]
    assert fit_severity(df, df.limit(0)).weights == {}


def test_main_text_with_and_without_semantic_tags(spark):
    body = "".join(f"<p>Paragraph {i} with   some &amp; words.</p>" for i in range(6))
    page = ("<html><head><title>t</title><style>p{}</style></head><body><nav><ul><li><a href=x>Menu {0}</a></li></ul></nav>"
            "<div class=ad>Buy {0}</div><article><h1>Head {0}</h1>" + body.replace("{", "").replace("}", "") + "</article><footer>Foot {0}</footer>")
    pages = spark.createDataFrame([(i, page.replace("{0}", str(i))) for i in range(60)] + [(60, None), (61, ""), (62, "<p><<>&#0;")], "page_id long, html string")
    labeller = fit_labeller(pages)
    got = {r.page_id: r.text for r in pages.select("page_id", main_text(F.col("html"), labeller).alias("text")).collect()}
    for i in range(60):
        assert got[i] == f"Head {i} " + " ".join(f"Paragraph {k} with some & words." for k in range(6))
    assert got[60] == got[61] == ""
    assert fit_labeller(pages.limit(0)).weights[0].shape == Labeller().weights[0].shape


def test_main_text_of_pages_built_from_plain_divs(spark):
    draw = np.random.default_rng(4)
    prose = lambda n: " ".join(draw.choice(["river", "stone", "house", "green", "walks", "under", "early", "light"], n)) + "."
    pages, want = [], {}
    for i in range(120):
        tag = "div" if i < 80 else "article"
        body = [prose(draw.integers(25, 60)) for _ in range(draw.integers(4, 9))]
        menu = "".join(f"<div><a href=x>Menu {k}</a></div>" for k in range(6))
        pages.append((i, f"<html><body><div>{menu}</div><{tag}>" + "".join(f"<div>{b}</div>" for b in body) + f"</{tag}><div>Imprint</div><div>Contact</div>"))
        want[i] = " ".join(body)
    for rows in (pages[:80], pages):
        df = spark.createDataFrame(rows, "page_id long, html string")
        got = {r.page_id: r.text for r in df.select("page_id", main_text(F.col("html"), fit_labeller(df)).alias("text")).collect()}
        assert np.mean([got[i] == want[i] for i in got]) > 0.95


def test_comments_inside_an_article_are_not_article():
    page = ("<body class=has-ads><article><h1>Head</h1><p>Text</p><div class=ad>Buy</div><section id=comments><div><p>I agree</p></div></section>"
            "<p>End</p></article><p>Foot</p>")
    blocks = Blocks(page).blocks
    assert [text for (_, text), inside in zip(blocks, article_blocks(blocks)) if inside] == ["Head", "Text", "End"]


def test_all_words_of_a_block_count():
    tables = hashed_vectors(PATH_SIZE, 1), hashed_vectors(WORD_SIZE, 2)
    around = "word " * 20
    a, b = block_vectors([(("p",), around + "river " + around), (("p",), around + "offer " + around)], *tables)
    assert not np.allclose(a, b)
