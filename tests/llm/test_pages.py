"""The main text of pages that are built otherwise than those the labeller learned from. All pages are made up."""
import os
import tracemalloc

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from termlens.llm.pages import Blocks, Labeller, article_blocks, fit_labeller, main_text

A = ["The river rose again last night and flooded the lower part of the old town, where most shops had to close.",
   "Mayor Lena Brook said that the new dam would have kept the water out, had it been finished in time.",
   "Work on it stopped two years ago, after the state cut its share of the costs and the builder left.",
   "Engineers now expect that the last section can be closed before next winter if the money comes through."]
P = lambda texts, tag="p": "".join(f"<{tag}>{t}</{tag}>" for t in texts)
J = lambda *texts: " ".join(texts)
HEAD = "River floods town"
NAV = "<ul><li><a href=/>Home</a></li><li><a href=/n>News</a></li><li><a href=/s>Sports</a></li></ul>"
LAYOUTS = {
 "legal div": (f"<body><nav>{NAV}</nav><article><h1>{HEAD}</h1>{P(A)}</article><div class='legal'>© 2021 Daily Post. All rights reserved.</div>", J(HEAD, *A)),
 "list in article": (f"<body><header>Daily Post</header><article><h1>{HEAD}</h1><p>{A[0]}</p><ul><li>Two bridges are closed</li><li>Schools stay open</li><li>Trains run every hour</li></ul><p>{A[1]}</p></article><footer>Contact</footer>", J(HEAD, A[0],"Two bridges are closed","Schools stay open","Trains run every hour",A[1])),
 "table in article": (f"<body><nav>{NAV}</nav><main><h1>{HEAD}</h1><p>{A[0]}</p><table><tr><th>Place</th><th>Level</th></tr><tr><td>Old bridge</td><td>4.1 m</td></tr></table><p>{A[1]}</p><p>{A[2]}</p></main>", J(HEAD, A[0],"Place Level Old bridge 4.1 m",A[1],A[2])),
 "disqus": (f"<body><nav>{NAV}</nav><article><h1>{HEAD}</h1>{P(A)}<div class='disqus'><p>Great report, thanks!</p><p>I agree with the mayor.</p></div></article>", J(HEAD, *A)),
 "named divs": (f"<body><div class='menu'>{NAV}</div><div class='post'><h1>{HEAD}</h1>{P(A)}</div><div class='foot'>Terms of use</div>", J(HEAD, *A)),
 "plain divs": (f"<body><div>{NAV}</div><div><h1>{HEAD}</h1>{P(A, "div")}</div><div>Copyright 2020 Daily Post</div>", J(HEAD, *A)),
 "cookie notice first": (f"<body><div id='x1'>We use cookies to give you a better experience. <button>Accept</button></div><div class='story'><h1>{HEAD}</h1>{P(A)}</div>", J(HEAD, *A)),
 "sidebar beside": (f"<body><nav>{NAV}</nav><div class='wrap'><div class='content'><h1>{HEAD}</h1>{P(A)}</div><div class='sidebar'><h3>Most read</h3><ul><li>Cat found in tree</li><li>Bakery opens</li></ul></div></div><footer>Imprint</footer>", J(HEAD, *A)),
 "advert between": (f"<body><article><h1>{HEAD}</h1><p>{A[0]}</p><p>{A[1]}</p><div class='sponsored'>Buy now and save 30 %</div><p>{A[2]}</p><p>{A[3]}</p></article>", J(HEAD, *A)),
 "quote and headings": (f"<body><header><a>Daily Post</a></header><article><h1>{HEAD}</h1><p>{A[0]}</p><h2>What went wrong</h2><blockquote>{A[1]}</blockquote><p>{A[2]}</p></article><footer>© Daily Post</footer>", J(HEAD, A[0],"What went wrong",A[1],A[2])),
 "comments after": (f"<body><nav>{NAV}</nav><main><h1>{HEAD}</h1>{P(A)}</main><section id='comments'><h3>2 comments</h3><p>My cellar is full of water again, just like in the year before last.</p><form><label>Leave a reply</label></form></section>", J(HEAD, *A)),
 "newsletter form": (f"<body><div role='main'><h1>{HEAD}</h1>{P(A)}</div><div class='signup'><form>Enter your email address <input><button>Go</button></form></div><div class='bottom'>Privacy policy | Contact us</div>", J(HEAD, *A)),
}


@pytest.fixture(scope="module")
def learned(spark, data_root):
    pages = spark.read.parquet(os.path.join(data_root, "sf0.1", "pages.parquet"))
    return pages, fit_labeller(pages)


def test_unfamiliar_layouts(spark, learned):
    df = spark.createDataFrame([(name, html, want) for name, (html, want) in LAYOUTS.items()], "name string, html string, want string")
    got = df.select("name", "want", main_text(F.col("html"), learned[1]).alias("text")).collect()
    wrong = [r.name for r in got if r.text != r.want]
    assert len(wrong) <= 2, wrong


def test_familiar_pages(learned):
    pages, labeller = learned
    rows = pages.where("html IS NOT NULL AND page_id % 5 = 0").select("html", main_text(F.col("html"), labeller).alias("text")).collect()
    want = [" ".join(t for (_, t), keep in zip(b, article_blocks(b)) if keep) for b in (Blocks(r.html).blocks for r in rows)]
    assert np.mean([r.text == w for r, w in zip(rows, want)]) > 0.99


def test_a_long_page_among_short_ones_takes_little_memory():
    labeller = Labeller()
    pages = pd.Series(["<p>short page</p>"] * 63 + ["<p>a few words of text</p>" * 20_000])
    tracemalloc.start()
    labeller.texts(pages)
    assert tracemalloc.get_traced_memory()[1] < 300e6
    tracemalloc.stop()
