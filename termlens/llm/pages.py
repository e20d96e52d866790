"""Main text of web pages, by a recurrent labeller of text blocks.

A page becomes the sequence of its text blocks. Each block has a vector of the
tags and class names around it and one of its words, both hashed. A
bidirectional LSTM reads the whole sequence, so that a block is judged in the
context of its page, and says whether it belongs to the article.

The labeller learns from a bounded sample of the pages themselves, first of
those whose semantic tags say what is article. Pages without such tags fill up
the sample; there the run of blocks with the most text is the article. Blocks
in containers with telling names are mixed in, and tags are left out or
replaced by names, also by names without a meaning. Usual phrases of notices and
menus are mixed in anywhere, and some of the article's blocks become items of
lists and tables. So the labeller knows pages of all these kinds.
"""

from __future__ import annotations

import re
import zlib
from html.parser import HTMLParser

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from termlens.sources.tables import read_table

UNREAD = {"script", "style", "noscript", "template", "title", "svg", "iframe", "textarea", "select", "button", "object"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
INLINE = {"a", "abbr", "b", "bdi", "bdo", "big", "cite", "code", "data", "del", "dfn", "em", "font", "i", "ins", "kbd", "label",
          "mark", "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var"}
ARTICLE = ["article", "main", "content", "post-body", "entry-content", "article-body", "story", "main-text"]
OTHER = ["nav", "header", "footer", "aside", "form", "menu", "navbar", "breadcrumbs", "site-header", "site-footer", "sidebar",
         "widget", "ad", "ads", "advert", "advertisement", "promo", "sponsored", "banner", "notice", "cookie-notice", "consent", "alert",
         "comments", "comment", "comment-list", "respond", "replies", "discussion", "disqus", "feedback", "reviews", "related", "recommended",
         "share", "social", "newsletter", "subscribe", "login", "search", "legal", "copyright", "colophon", "imprint", "disclaimer", "bottom"]
# Telling words of menus, notices, forms and comments, in general. Words that stand in any text are left out.
PHRASES = ["© rights reserved", "copyright ©", "privacy policy", "terms", "contact", "imprint", "cookies accept", "cookies experience", "accept",
           "subscribe newsletter", "sign free", "log login", "home", "news", "sports", "shop", "sponsored", "advertisement", "ad", "buy save %",
           "buy shop save", "share", "follow media", "related articles", "read", "most read", "reply", "comments", "comment", "great thanks sharing",
           "thanks", "agree", "trademarks property owners", "enter email address", "previous", "next", "top", "skip content", "menu", "search"]
# Elements that hold parts of an article besides plain paragraphs.
INNER = [("ul", "li"), ("ol", "li"), ("table", "tr", "td"), ("table", "tr", "th"), ("dl", "dd"), ("blockquote",), ("blockquote", "p"), ("pre",),
         ("h2",), ("h3",), ("figure", "figcaption"), ("section", "p"), ("div", "div")]
SEMANTIC = {"nav", "header", "footer", "aside", "form"}
LINKED = "linked"  # stands in the path of a block that is mostly links
PATH_SIZE, WORD_SIZE, HIDDEN = 64, 15, 32
INPUT = PATH_SIZE + WORD_SIZE + 2
NAME_PARTS = re.compile(r"[a-z]+")
OTHER_PARTS = {part for name in OTHER for part in NAME_PARTS.findall(name)} - {"site", "list"}
BATCH_BLOCKS = 20_000  # blocks of all pages read at once, padding included
BLOCK_BYTES = 100  # a block of an untagged page counts for the article beyond this size


class Blocks(HTMLParser):
    """Collects ``blocks``: the names of the elements around each text block, and its text."""

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.blocks: list[tuple[tuple[str, ...], str]] = []
        self.open: list[tuple[str, tuple[str, ...]]] = []
        self.text: list[str] = []
        self.links = self.linked = 0
        self.feed(html)
        self.close()
        self.end_block()

    def end_block(self):
        text = " ".join("".join(self.text).split())
        if text:
            path = tuple(n for _, names in self.open for n in names)
            self.blocks.append(((*path, LINKED) if 2 * self.linked > len(text) else path, text))
        self.text, self.linked = [], 0

    def handle_starttag(self, tag, attrs):
        self.links += tag == "a"
        if tag in VOID:
            self.text.append(" ")
        elif tag not in INLINE:
            self.end_block()
            if tag in ("p", "li", "dt", "dd", "tr", "td", "th", "option") and self.open and self.open[-1][0] == tag:
                self.open.pop()
            named = " ".join(v or "" for k, v in attrs if k in ("class", "id", "role")).lower()
            self.open.append((tag, (tag, *NAME_PARTS.findall(named))))

    def handle_endtag(self, tag):
        self.links -= tag == "a" and self.links > 0
        if tag not in INLINE and tag not in VOID and any(t == tag for t, _ in self.open):
            self.end_block()
            while self.open.pop()[0] != tag:
                pass

    def handle_data(self, data):
        if not any(t in UNREAD for t, _ in self.open):
            self.text.append(data)
            self.linked += len(data) if self.links else 0


def hashed_vectors(size: int, seed: int) -> np.ndarray:
    return np.random.default_rng(seed).normal(0, 1, (2048, size)).astype(np.float32)


def block_vectors(blocks: list[tuple[tuple[str, ...], str]], paths: np.ndarray, words: np.ndarray) -> np.ndarray:
    """One row per block: its path, all its words, whether its page's tags and lengths alone put it in the article, and its length."""
    out = np.zeros((len(blocks), INPUT), np.float32)
    for row, (path, text), inside in zip(out, blocks, article_blocks(blocks)):
        row[:PATH_SIZE] = paths[[zlib.crc32(n.encode()) % 2048 for n in set(path)] or [0]].sum(0) / 2
        row[PATH_SIZE:-2] = words[[zlib.crc32(w.encode()) % 2048 for w in text.lower().split(" ")]].mean(0)
        row[-2] = inside
        row[-1] = np.log1p(len(text)) / 5
    return out


def padded(sequences: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Sequences as one array ``time, page, value`` and which places are filled."""
    x = np.zeros((max(map(len, sequences)), len(sequences), *sequences[0].shape[1:]), np.float32)
    held = np.zeros(x.shape[:2], np.float32)
    for i, s in enumerate(sequences):
        x[:len(s), i] = s
        held[:len(s), i] = 1
    return x, held


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(0.5 * x))


def read_one_way(x: np.ndarray, held: np.ndarray, w: np.ndarray, learning: bool) -> tuple[np.ndarray, list]:
    """An LSTM's outputs at each time and, if ``learning``, what its gradient needs. Padding leaves the state as it is."""
    h = c = np.zeros((x.shape[1], HIDDEN), np.float32)
    outputs, steps = np.zeros((*x.shape[:2], HIDDEN), np.float32), []
    for t in range(len(x)):
        z = np.concatenate([x[t], h, np.ones((len(h), 1), np.float32)], 1)
        gates = z @ w
        i, f, o = (sigmoid(gates[:, k * HIDDEN:(k + 1) * HIDDEN]) for k in range(3))
        g = np.tanh(gates[:, 3 * HIDDEN:])
        on = held[t][:, None]
        new = on * (f * c + i * g) + (1 - on) * c
        if learning:
            steps.append((z, i, f, o, g, c, new, on))
        c, h = new, on * o * np.tanh(new) + (1 - on) * h
        outputs[t] = h
    return outputs, steps


def gradient_one_way(steps: list, by_output: np.ndarray, w: np.ndarray) -> np.ndarray:
    total = np.zeros_like(w)
    dh = dc = np.zeros((by_output.shape[1], HIDDEN), np.float32)
    for t in reversed(range(len(steps))):
        z, i, f, o, g, before, c, on = steps[t]
        dh = dh + by_output[t]
        squashed = np.tanh(c)
        dcell = on * (dc + dh * o * (1 - squashed ** 2))
        d = np.concatenate([dcell * g * i * (1 - i), dcell * before * f * (1 - f),
                            on * dh * squashed * o * (1 - o), dcell * i * (1 - g ** 2)], 1)
        total += z.T @ d
        dh = (d @ w.T)[:, INPUT:-1] + (1 - on) * dh
        dc = dcell * f + (1 - on) * dc
    return total


class Labeller:
    """Weights of both directions and of the output."""

    def __init__(self, seed: int = 3):
        random = np.random.default_rng(seed)
        shape = (INPUT + HIDDEN + 1, 4 * HIDDEN)
        self.weights = [random.normal(0, 0.15, shape).astype(np.float32) for _ in range(2)] + [np.zeros(2 * HIDDEN + 1, np.float32)]

    def read(self, x: np.ndarray, held: np.ndarray, learning: bool = False):
        forth, steps = read_one_way(x, held, self.weights[0], learning)
        back, back_steps = read_one_way(x[::-1], held[::-1], self.weights[1], learning)
        seen = np.concatenate([forth, back[::-1], np.ones((*x.shape[:2], 1), np.float32)], 2)
        return sigmoid(seen @ self.weights[2]), seen, steps, back_steps

    def learn(self, sequences: list[np.ndarray], labels: list[np.ndarray], rounds: int = 1000, size: int = 32) -> Labeller:
        """Adam on the mean cross entropy of random batches of pages; the result is the mean of the last third of the rounds."""
        random = np.random.default_rng(5)
        means, squares, sums = ([np.zeros_like(w) for w in self.weights] for _ in range(3))
        last = rounds // 3
        for n in range(1, rounds + 1):
            chosen = random.integers(0, len(sequences), size)
            x, held = padded([sequences[i] for i in chosen])
            y, _ = padded([labels[i] for i in chosen])
            p, seen, steps, back_steps = self.read(x, held, learning=True)
            error = (p - y) * held / held.sum()
            by_output = error[..., None] * self.weights[2][:-1]
            gradients = [gradient_one_way(steps, by_output[..., :HIDDEN], self.weights[0]),
                         gradient_one_way(back_steps, by_output[::-1, :, HIDDEN:], self.weights[1]),
                         np.tensordot(error, seen, 2)]
            for w, g, m, v, total in zip(self.weights, gradients, means, squares, sums):
                m += 0.1 * (g - m)
                v += 0.01 * (g * g - v)
                w -= (0.02 if n < rounds // 2 else 0.01) * (m / (1 - 0.9 ** n)) / (np.sqrt(v / (1 - 0.99 ** n)) + 1e-8)
                if n > rounds - last:
                    total += w
        self.weights = [total / last for total in sums]
        return self

    def texts(self, pages: pd.Series) -> list[str]:
        """The main text of each page."""
        tables = hashed_vectors(PATH_SIZE, 1), hashed_vectors(WORD_SIZE, 2)
        out = [""] * len(pages)
        found = [(i, b) for i, b in enumerate(Blocks(h or "").blocks for h in pages) if b]
        found.sort(key=lambda x: len(x[1]))  # pages of like length share a batch
        while found:
            # As many as fit when all are padded to the longest.
            size = 1
            while size < min(64, len(found)) and (size + 1) * len(found[size][1]) <= BATCH_BLOCKS:
                size += 1
            part, found = found[:size], found[size:]
            p, *_ = self.read(*padded([block_vectors(b, *tables) for _, b in part]))
            for column, (i, blocks) in enumerate(part):
                out[i] = " ".join(text for (_, text), keep in zip(blocks, p[:, column] > 0.5) if keep)
        return out


def article_blocks(blocks: list[tuple[tuple[str, ...], str]]) -> list[bool]:
    """Which blocks of a page belong to its article.

    Comments, adverts and notices inside the article's element do not. Without
    such an element, the article is the run of blocks with the most text, where
    short blocks count against a run.
    """
    starts = [next((i for i, name in enumerate(path) if name in ("article", "main")), None) for path, _ in blocks]
    if any(start is not None for start in starts):
        return [start is not None and not SEMANTIC & set(path) and not OTHER_PARTS & set(path[start:])
                for start, (path, _) in zip(starts, blocks)]
    other = [bool(OTHER_PARTS & set(path)) for path, _ in blocks]
    best = total = first = 0
    run = range(0)
    for i, (path, text) in enumerate(blocks):
        if total <= 0:
            total, first = 0, i
        total += 0 if other[i] else BLOCK_BYTES if "h1" in path else len(text.encode(errors="replace")) - BLOCK_BYTES
        if total > best and "h1" not in path:
            best, run = total, range(first, i + 1)
    return [i in run and not other[i] for i in range(len(blocks))]


def any_name(random: np.random.Generator) -> str:
    """A name without a meaning."""
    return "".join(map(chr, random.integers(97, 123, random.integers(1, 9))))


def training_page(blocks: list[tuple[tuple[str, ...], str, bool]], random: np.random.Generator) -> tuple[list, np.ndarray]:
    """A page's blocks with 1 for its article's, in one of many ways that pages are built."""
    kind = random.random()
    rename, plain, listed = kind < 0.5, kind > 0.8, random.random() < 0.5
    article, out = str(random.choice(ARTICLE)) if random.random() < 0.7 else any_name(random), []
    # Most pages get words that no other page has, as from another language.
    letters = "abcdefghijklmnopqrstuvwxyz"
    main, wrapped = random.random() < 0.4, (any_name(random),) if random.random() < 0.5 else ()
    other_words = str.maketrans(letters, "".join(random.permutation(list(letters)))) if random.random() < 0.9 else {}
    for path, text, inside in blocks:
        text = text.lower().translate(other_words)
        if plain:
            path = tuple("div" if name in SEMANTIC | {"article", "main"} else name for name in path)
        if rename:
            named = article if inside else str(random.choice(OTHER)) if random.random() < 0.6 else any_name(random)
            path = ("html", "body", "div", *NAME_PARTS.findall(named), *(("h1",) if "h1" in path else ("p",) if random.random() < 0.7 else ()),
                    *((LINKED,) if LINKED in path else ()))
        path = (*wrapped, *("main" if name == "article" and main else name for name in path))
        if not inside and random.random() < 0.3:
            text = str(random.choice(PHRASES))
        if listed and "h1" not in path and random.random() < 0.4:
            path = (*(path[:-1] if path[-1:] == ("p",) else path), *INNER[random.integers(len(INNER))])
            if inside:
                words = text.split(" ")
                text = " ".join(words[:random.integers(1, len(words) + 1)])
        out.append((path, text, inside))
    texts = [text for _, text, _ in out]
    for _ in range(random.integers(0, 8)):
        telling = random.random() < 0.6
        named = NAME_PARTS.findall(str(random.choice(OTHER))) if telling else (any_name(random),)
        # Such containers stand between other blocks and also inside the article's element.
        at = int(random.integers(0, len(out) + 1))
        around = ("html", "body") if random.random() < 0.5 or not out else out[min(at, len(out) - 1)][0]
        for _ in range(random.integers(1, 4)):
            # Without a telling name, only the text can tell.
            said = str(random.choice(texts if telling and random.random() < 0.5 else PHRASES))
            within = [("p",), (), INNER[random.integers(len(INNER))]][random.integers(3)]
            out.insert(at, ((*around, str(random.choice(["div", "section", "ul"])), *named, *within), said, False))
    held = [i for i, (_, _, inside) in enumerate(out) if inside]
    if held and random.random() < 0.3:  # nothing before or after the article
        out = out[held[0]:] if random.random() < 0.3 else out[:held[-1] + 1]
    return [(p, t) for p, t, _ in out], np.array([y for _, _, y in out], np.float32)


def fit_labeller(pages: DataFrame, max_pages: int = 300, max_blocks: int = 80) -> Labeller:
    """Learn from at most ``max_pages`` rows of ``pages`` (``page_id``, ``html``), chosen by a hash of their id.

    Pages with an article or main element come first, and pages in which no
    article is found are left out. Of a longer page, a random run of
    ``max_blocks`` blocks is read.
    """
    tagged = F.col("html").rlike(r"(?i)<(?:article|main)[\s>]")
    ids = (pages.where("html IS NOT NULL").select("page_id", tagged.alias("tagged"))
           .orderBy(F.desc("tagged"), F.xxhash64("page_id"), "page_id").limit(max_pages).select("page_id"))
    return labeller_of(sorted(r.html for r in pages.join(F.broadcast(ids), "page_id").select("html").limit(max_pages).collect()), max_blocks)


def labeller_of(sample: list[str], max_blocks: int = 80) -> Labeller:
    """A labeller that has learned from some pages."""
    random = np.random.default_rng(11)
    tables = hashed_vectors(PATH_SIZE, 1), hashed_vectors(WORD_SIZE, 2)
    made = []
    for found in (Blocks(h).blocks for h in sample):
        inside = article_blocks(found)
        blocks = [(*block, held) for block, held in zip(found, inside)]
        for _ in range(6 if any(inside) else 0):
            start = int(random.integers(0, max(1, len(blocks) - max_blocks + 1)))
            made.append(training_page(blocks[start:start + max_blocks], random))
    labeller = Labeller()
    return labeller.learn([block_vectors(b, *tables) for b, _ in made], [y for _, y in made]) if made else labeller


def main_text(html: Column, labeller: Labeller) -> Column:
    """The article's blocks joined by single spaces; empty for a null or empty page."""
    @F.pandas_udf("string")
    def extract(pages: pd.Series) -> pd.Series:
        return pd.Series(labeller.texts(pages))

    return extract(html)


def main_text_report(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page."""
    pages = read_table(spark, folder, "pages").select("page_id", "url", "html")
    labeller = fit_labeller(pages)
    return (pages.select("page_id", "url", main_text(F.col("html"), labeller).alias("text"))
            .withColumn("n_chars", F.length("text").cast("long")))
