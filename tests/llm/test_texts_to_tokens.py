"""Token ids against the tokenizer library, and exact round trips."""
import hashlib
import os

import numpy as np
import pytest

from termlens.llm.tokens import MULTILINGUAL_RANKS, byte_encoding, decode_tokens, encode_texts, read_ranks

TEXTS = ["It's  a test\n\n  of 3 things... ", "", None, "naïve façade — 漢字 123٤٥  x\x85y", "a" * 5000, " " * 300 + "end",
         "same text", "same text", "'s't're 'll", "<|endoftext|>", "é 👩‍👩‍👧 \x00\x1c"]


@pytest.fixture(scope="module")
def ranks_path():
    if not os.environ.get("TOKENIZER_DIR"):
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(os.environ["TOKENIZER_DIR"], MULTILINGUAL_RANKS)


@pytest.mark.parametrize("max_words", [0, 3, 1000])
def test_ids_equal_the_library_for_any_table_size(spark, ranks_path, max_words):
    df = spark.createDataFrame(list(enumerate(TEXTS * 2)), "n_tokens int, text string").selectExpr("n_tokens AS doc_id", "text", "'x' AS n_tokens")
    encoding = byte_encoding(read_ranks(ranks_path))
    got = decode_tokens(encode_texts(df, ranks_path, max_words=max_words), ranks_path).collect()
    assert len(got) == 2 * len(TEXTS)
    for row in got:
        text = TEXTS[row.doc_id % len(TEXTS)] or ""
        assert row.token_ids == encoding.encode_ordinary(text) and row.n_tokens == len(row.token_ids)
        assert bytes(row.decoded).decode() == text


def test_digests(spark, ranks_path):
    df = spark.createDataFrame([(1, "two words"), (2, None)], "doc_id int, text string")
    ids = np.array(byte_encoding(read_ranks(ranks_path)).encode_ordinary("two words"), "<u4").tobytes()
    got = {r.doc_id: r for r in encode_texts(df, ranks_path, digests=True).collect()}
    assert got[1].ids_sha256 == hashlib.sha256(ids).hexdigest()
    assert got[1].decoded_sha256 == hashlib.sha256(b"two words").hexdigest()
    assert got[2].n_tokens == 0 and got[2].ids_sha256 == got[2].decoded_sha256 == hashlib.sha256(b"").hexdigest()
    assert encode_texts(df.limit(0), ranks_path, digests=True).count() == 0
