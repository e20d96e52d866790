"""License scan: ordered signature rules over whole texts.

Each license gives several rules: its identifier tag, its address, a grant in
its name, its name alone, short forms of the name and words of its own text. A
rule runs only on texts that hold its keyword, found for all rules in one pass.
Names may be wrapped or spaced out. Where detections overlap, one that lies
inside another of at least the same priority is suppressed. Of a grant, only
the license's name counts for this: other licenses may stand before it.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from termlens.llm.texts import byte_table
from termlens.sources.tables import read_table

SEPARATORS = bytes([*range(0x30), *range(0x3A, 0x41), *range(0x5B, 0x61), *range(0x7B, 0x80)])
BETWEEN = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]"  # between words, once A-Z are lower-cased

# Phrases that count wherever their words stand in a row, and their labels.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

# Label, keyword that every form of the name holds, name, path of the license's address.
LICENSES = [
    ("agpl-3.0", "affero", r"(?:gnu )?affero general public licen[sc]e,? (?:version |v)?3(?:\.0)?", r"gnu\.org/licenses/agpl"),
    ("apache-1.1", "apache", r"apache (?:software )?licen[sc]e,? (?:version |v)?1\.1", r"apache\.org/licenses/license-1\.1"),
    ("apache-2.0", "apache", r"apache (?:software )?licen[sc]e,? (?:version |v)?2(?:\.0)?", r"apache\.org/licenses/license-2\.0"),
    ("artistic-1.0", "artistic", r"artistic licen[sc]e,? (?:version |v)?1(?:\.0)?", r"opensource\.org/licenses/artistic-1"),
    ("artistic-2.0", "artistic", r"artistic licen[sc]e,? (?:version |v)?2(?:\.0)?", r"opensource\.org/licenses/artistic-2"),
    ("bsd-2-clause", "bsd", r"(?:simplified bsd|bsd[- ]2[- ]clause|2[- ]clause bsd)(?: licen[sc]e)?", r"opensource\.org/licenses/bsd-2-clause"),
    ("bsd-3-clause", "bsd", r"(?:(?:new|revised|modified) bsd|bsd[- ]3[- ]clause|3[- ]clause bsd)(?: licen[sc]e)?", r"opensource\.org/licenses/bsd-3-clause"),
    ("bsd-4-clause", "bsd", r"(?:original bsd|bsd[- ]4[- ]clause|4[- ]clause bsd)(?: licen[sc]e)?", r"spdx\.org/licenses/bsd-4-clause"),
    ("bsl-1.0", "boost", r"boost software licen[sc]e(?:,? (?:version |v)?1(?:\.0)?)?", r"boost\.org/license_1_0"),
    ("bsl-1.1", "business source", r"business source licen[sc]e(?:,? (?:version |v)?1\.1)?", r"mariadb\.com/bsl11"),
    ("cc-by-3.0", "cc", r"cc[- ]by[- ]3\.0", r"creativecommons\.org/licenses/by/3\.0"),
    ("cc-by-4.0", "cc", r"cc[- ]by[- ]4\.0", r"creativecommons\.org/licenses/by/4\.0"),
    ("cc-by-nc-3.0", "cc", r"cc[- ]by[- ]nc[- ]3\.0", r"creativecommons\.org/licenses/by-nc/3\.0"),
    ("cc-by-nc-4.0", "cc", r"cc[- ]by[- ]nc[- ]4\.0", r"creativecommons\.org/licenses/by-nc/4\.0"),
    ("cc-by-nc-nd-3.0", "cc", r"cc[- ]by[- ]nc[- ]nd[- ]3\.0", r"creativecommons\.org/licenses/by-nc-nd/3\.0"),
    ("cc-by-nc-nd-4.0", "cc", r"cc[- ]by[- ]nc[- ]nd[- ]4\.0", r"creativecommons\.org/licenses/by-nc-nd/4\.0"),
    ("cc-by-nc-sa-3.0", "cc", r"cc[- ]by[- ]nc[- ]sa[- ]3\.0", r"creativecommons\.org/licenses/by-nc-sa/3\.0"),
    ("cc-by-nc-sa-4.0", "cc", r"cc[- ]by[- ]nc[- ]sa[- ]4\.0", r"creativecommons\.org/licenses/by-nc-sa/4\.0"),
    ("cc-by-nd-3.0", "cc", r"cc[- ]by[- ]nd[- ]3\.0", r"creativecommons\.org/licenses/by-nd/3\.0"),
    ("cc-by-nd-4.0", "cc", r"cc[- ]by[- ]nd[- ]4\.0", r"creativecommons\.org/licenses/by-nd/4\.0"),
    ("cc-by-sa-3.0", "cc", r"cc[- ]by[- ]sa[- ]3\.0", r"creativecommons\.org/licenses/by-sa/3\.0"),
    ("cc-by-sa-4.0", "cc", r"cc[- ]by[- ]sa[- ]4\.0", r"creativecommons\.org/licenses/by-sa/4\.0"),
    ("cc0-1.0", "cc0", r"cc0(?:[- ]1\.0)?", r"creativecommons\.org/publicdomain/zero/1\.0"),
    ("cddl-1.0", "common development", r"common development and distribution licen[sc]e(?:,? (?:version |v)?1\.0)?", r"opensource\.org/licenses/cddl-1\.0"),
    ("cecill-2.1", "cecill", r"cecill(?: free software)? licen[sc]e(?:,? (?:agreement )?(?:version |v)?2\.1)?", r"cecill\.info/licences/licence_cecill_v2\.1"),
    ("cpl-1.0", "common public", r"common public licen[sc]e(?:,? (?:version |v)?1\.0)?", r"opensource\.org/licenses/cpl1\.0"),
    ("ecl-2.0", "educational community", r"educational community licen[sc]e(?:,? (?:version |v)?2\.0)?", r"opensource\.org/licenses/ecl-2\.0"),
    ("epl-1.0", "eclipse", r"eclipse public licen[sc]e,? (?:- )?(?:version |v)?1\.0", r"eclipse\.org/legal/epl-v10"),
    ("epl-2.0", "eclipse", r"eclipse public licen[sc]e,? (?:- )?(?:version |v)?2\.0", r"eclipse\.org/legal/epl-2\.0"),
    ("eupl-1.2", "european union", r"european union public licen[sc]e(?:,? (?:version |v)?1\.2)?", r"joinup\.ec\.europa\.eu/.{0,40}eupl"),
    ("gfdl-1.3", "free documentation", r"(?:gnu )?free documentation licen[sc]e(?:,? (?:version |v)?1\.3)?", r"gnu\.org/licenses/fdl"),
    ("gpl-2.0", "general public", r"(?:gnu )?general public licen[sc]e,? (?:version |v)?2(?:\.0)?", r"gnu\.org/licenses/(?:old-licenses/)?gpl-2\.0"),
    ("gpl-3.0", "general public", r"(?:gnu )?general public licen[sc]e,? (?:version |v)?3(?:\.0)?", r"gnu\.org/licenses/gpl(?:-3\.0)?"),
    ("isc", "isc", r"isc licen[sc]e", r"opensource\.org/licenses/isc"),
    ("lgpl-2.1", "general public", r"(?:gnu )?lesser general public licen[sc]e,? (?:version |v)?2\.1", r"gnu\.org/licenses/(?:old-licenses/)?lgpl-2\.1"),
    ("lgpl-3.0", "general public", r"(?:gnu )?lesser general public licen[sc]e,? (?:version |v)?3(?:\.0)?", r"gnu\.org/licenses/lgpl-3\.0"),
    ("lppl-1.3c", "latex", r"latex project public licen[sc]e(?:,? (?:version |v)?1\.3c?)?", r"latex-project\.org/lppl"),
    ("mit", "mit", r"mit licen[sc]e", r"opensource\.org/licenses/mit"),
    ("mpl-1.1", "mozilla", r"mozilla public licen[sc]e,? (?:version |v)?1\.1", r"mozilla\.org/mpl/mpl-1\.1"),
    ("mpl-2.0", "mozilla", r"mozilla public licen[sc]e,? (?:version |v)?2\.0", r"mozilla\.org/(?:en-us/)?mpl/2\.0"),
    ("ms-pl", "microsoft public", r"microsoft public licen[sc]e", r"opensource\.org/licenses/ms-pl"),
    ("ms-rl", "microsoft reciprocal", r"microsoft reciprocal licen[sc]e", r"opensource\.org/licenses/ms-rl"),
    ("ncsa", "illinois", r"university of illinois/ncsa open source licen[sc]e", r"opensource\.org/licenses/ncsa"),
    ("odbl-1.0", "open database", r"open database licen[sc]e(?:,? (?:version |v)?1\.0)?", r"opendatacommons\.org/licenses/odbl"),
    ("ofl-1.1", "open font", r"(?:sil )?open font licen[sc]e(?:,? (?:version |v)?1\.1)?", r"scripts\.sil\.org/ofl"),
    ("openssl", "openssl", r"openssl licen[sc]e", r"openssl\.org/source/license"),
    ("osl-3.0", "open software", r"open software licen[sc]e(?:,? (?:version |v)?3\.0)?", r"opensource\.org/licenses/osl-3\.0"),
    ("php-3.01", "php", r"php licen[sc]e(?:,? (?:version |v)?3\.01)?", r"php\.net/license/3_01"),
    ("postgresql", "postgresql", r"postgresql licen[sc]e", r"opensource\.org/licenses/postgresql"),
    ("psf-2.0", "python software", r"python software foundation licen[sc]e(?:,? (?:version |v)?2)?", r"docs\.python\.org/3/license"),
    ("sspl-1.0", "server side", r"server side public licen[sc]e(?:,? (?:version |v)?1)?", r"mongodb\.com/licensing/server-side"),
    ("unlicense", "unlicense", r"the unlicense", r"unlicense\.org"),
    ("upl-1.0", "universal permissive", r"universal permissive licen[sc]e(?:,? (?:version |v)?1\.0)?", r"opensource\.org/licenses/upl"),
    ("wtfpl", "wtfpl", r"wtfpl", r"wtfpl\.net"),
    ("zlib", "zlib", r"zlib(?:/libpng)? licen[sc]e", r"opensource\.org/licenses/zlib"),
    ("zpl-2.1", "zope", r"zope public licen[sc]e(?:,? (?:version |v)?2\.1)?", r"opensource\.org/licenses/zpl-2\.1"),
]


# Short names: label, keyword, name.
SHORT_NAMES = [
    ("agpl-3.0", "agpl", r"(?:gnu )?agpl[- ]?(?:version |v)?3(?:\.0)?"),
    ("apache-2.0", "apache", r"apache[- ](?:version |v)?2\.0"),
    ("bsd", "bsd", r"bsd(?:[- ]style)? licen[sc]e"),
    ("epl-2.0", "epl", r"epl[- ]?v?2\.0"),
    ("gpl-2.0", "gpl", r"(?:gnu )?gpl[- ]?(?:version |v)?2(?:\.0)?"),
    ("gpl-3.0", "gpl", r"(?:gnu )?gpl[- ]?(?:version |v)?3(?:\.0)?"),
    ("lgpl-2.1", "lgpl", r"(?:gnu )?lgpl[- ]?(?:version |v)?2\.1"),
    ("lgpl-3.0", "lgpl", r"(?:gnu )?lgpl[- ]?(?:version |v)?3(?:\.0)?"),
    ("mpl-1.1", "mpl", r"mpl[- ]?(?:version |v)?1\.1"),
    ("mpl-2.0", "mpl", r"mpl[- ]?(?:version |v)?2(?:\.0)?"),
]

# Telling words of the licenses' own texts: label, keyword, words.
TEXTS = [
    ("bsd", "redistribution and use", r"redistribution and use in source and binary forms,? with or without modification"),
    ("bsl-1.0", "person or organization", r"permission is hereby granted, free of charge, to any person or organization obtaining a copy"),
    ("gpl-2.0", "free software", r"either version 2 of the license,? or \(at your option\) any later version"),
    ("gpl-3.0", "free software", r"either version 3 of the license,? or \(at your option\) any later version"),
    ("isc", "permission to use", r"permission to use, copy, modify,? and(?:/or)? distribute this software for any purpose with or without fee"),
    ("mit", "permission is hereby", r"permission is hereby granted, free of charge, to any person obtaining a copy"),
    ("unlicense", "unencumbered", r"this is free and unencumbered software released into the public domain"),
    ("zlib", "altered source", r"altered source versions must be plainly marked as such"),
]


def grant_and_name(label: str, keyword: str, name: str) -> list[tuple[str, str, int, str]]:
    """The rules for a grant under a license's name and for the name alone."""
    spaced = name.replace("[- ]", r"(?:-|\s+)").replace(" ", r"\s+")
    return [
        (keyword, rf"(?:licen[sc]ed|released|distributed|available|redistribute\s+it)[^.]{{0,60}}?\b(?:under|by)\s+(?:the\s+)?(?:terms\s+of\s+)?(?:the\s+)?({spaced})(?![\w-]|\.\d)", 90, label),
        (keyword, rf"(?<![\w-]){spaced}(?![\w-]|\.\d)", 60, label),
    ]


def signature_rules() -> list[tuple[str, str, int, str]]:
    """``keyword, pattern, priority, label`` of every rule; a higher priority is surer.

    A pattern's group, if it has one, is the part that names the license.
    """
    rules = []
    for label, keyword, name, address in LICENSES:
        rules += [
            ("spdx", rf"spdx-license-identifier:\s*{re.escape(label)}(?:-only|-or-later)?(?![\w.-])", 100, label),
            ("http", rf"https?://(?:www\.)?{address}", 80, label),
            *grant_and_name(label, keyword, name),
        ]
    for short in SHORT_NAMES:
        rules += grant_and_name(*short)
    return rules + [(keyword, words.replace(" ", r"[\s*#/]+"), 70, label) for label, keyword, words in TEXTS]


def scanner():
    """A function from a lower-cased text to its detections ``start, end, priority, label`` after suppression."""
    import ahocorasick

    rules = [(keyword, re.compile(pattern), priority, label) for keyword, pattern, priority, label in signature_rules()]
    keywords = ahocorasick.Automaton()
    for keyword in {r[0] for r in rules}:
        keywords.add_word(keyword, keyword)
    keywords.make_automaton()

    def scan(text: str) -> list[tuple[int, int, int, str]]:
        held = {keyword for _, keyword in keywords.iter(" ".join(text.split()))}  # keywords have single spaces
        if not held:
            return []
        found = sorted(((*m.span(rule.groups), priority, label) for keyword, rule, priority, label in rules
                        if keyword in held for m in rule.finditer(text)), key=lambda d: (d[0], -d[1], -d[2], d[3]))
        kept = []
        reach = {}  # the furthest end so far of each priority; starts only grow
        for start, end, priority, label in found:
            if all(end > e for p, e in reach.items() if p >= priority):
                kept.append((start, end, priority, label))
            reach[priority] = max(end, reach.get(priority, 0))
        return kept

    return scan


def scan_licenses(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """License phrases and detections per document, over the whole text.

    ``n_words``; ``n_base``, ``first_word`` and ``last_word``: how often the
    plain phrases occur and where the first and last start; ``base_labels``;
    ``labels``: with those of the signature rules; ``score``: the surest
    rule's priority, 0 to 1. A null text has no words and no labels.
    """
    id_type = docs.schema[id_col].dataType.simpleString()

    def scan(batches):
        find, table = scanner(), byte_table(SEPARATORS)
        lower = {i: i + 32 for i in range(65, 91)}
        phrases = [(re.compile(rf"(?<!{BETWEEN.replace('[', '[^')})" + f"{BETWEEN}+".join(p.split()) + rf"(?!{BETWEEN.replace('[', '[^')})"), label)
                   for p, label in PHRASES.items()]

        def words(text: str) -> int:
            held = table[np.frombuffer(text.encode(), np.uint8)] > 0
            return int(np.count_nonzero(held[1:] > held[:-1]) + (len(held) > 0 and held[0]))

        for batch in batches:
            out = []
            for text in batch.column("text"):
                text = (text.as_py() or "").translate(lower)
                base = sorted((m.start(), label) for p, label in phrases for m in p.finditer(text))
                found = find(text)
                first, last = (words(text[:base[0][0]]), words(text[:base[-1][0]])) if base else (None, None)
                plain = {label for _, label in base}
                out.append((words(text), len(base), first, last, ",".join(sorted(plain)),
                            ",".join(sorted(plain | {d[3] for d in found})),
                            max([d[2] / 100 for d in found] + [0.5 * bool(base)])))
            kinds = [pa.int64()] * 4 + [pa.string()] * 2 + [pa.float64()]
            yield pa.record_batch([batch.column("id"), *(pa.array([row[i] for row in out], kind) for i, kind in enumerate(kinds))],
                                  [id_col, "n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score"])

    return docs.selectExpr(f"`{id_col}` AS id", f"`{text_col}` AS text").mapInArrow(
        scan, f"`{id_col}` {id_type}, n_words bigint, n_base bigint, first_word bigint, last_word bigint, "
              "base_labels string, labels string, score double")


def license_report(spark: SparkSession, folder: str) -> DataFrame:
    """License phrases and detections of every document."""
    return scan_licenses(read_table(spark, folder, "documents"))
