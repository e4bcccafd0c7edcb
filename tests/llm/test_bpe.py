"""Token ids against the tiktoken library, and exact round trips."""

from __future__ import annotations

import base64
import hashlib
import os
import random

import numpy as np
import pytest
import tiktoken

from tracelens.llm.bpe import Vocabulary, decode, digest_tokens, encode, encode_texts, token_bytes, vocabulary

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@pytest.fixture(scope="module")
def ranks_path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


def library(path):
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, lines)}
    return tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})


def odd_texts():
    rng = random.Random(6)
    texts = [None, "", " ", "\n\n  x", "it's we'll 's", "<|endoftext|>", "a" * 5000, "ab" * 3000, "\x1c\x85 　 x​", "naïve Ωmega 数据 données ½ ² ٣ 👩‍👩‍👧"]
    texts += ["".join(chr(rng.choice([rng.randrange(32, 127), rng.randrange(160, 1500), 32, 10])) for _ in range(rng.randrange(400))) for _ in range(300)]
    texts += [" ".join("".join(rng.choice(["the", "ing", "tion", "é", "an", "s"]) for _ in range(rng.randrange(1, 9))) for _ in range(200)) for _ in range(50)]
    return texts


def test_equals_library_and_decodes(ranks_path):
    words, own = vocabulary(ranks_path), library(ranks_path)
    texts = odd_texts()
    for text, ids in zip(texts, encode_texts(texts, words)):
        assert ids.tolist() == own.encode_ordinary(text or ""), text
        assert decode(ids, token_bytes(ranks_path)) == (text or "").encode()


def test_any_order_of_ranks():
    """Merges that create a pair of lower rank keep the order of one word."""
    rng = random.Random(2)
    for _ in range(60):
        made = {"".join(rng.choice("abc") for _ in range(rng.randrange(2, 6))).encode() for _ in range(12)}
        tokens = [bytes([b]) for b in range(256)] + rng.sample(sorted(made), len(made))
        ranks = {t: i for i, t in enumerate(tokens)}
        own = tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
        texts = ["".join(rng.choice("abc") for _ in range(rng.randrange(1, 14))) for _ in range(40)]
        for text, ids in zip(texts, encode_texts(texts, Vocabulary(ranks))):
            assert ids.tolist() == own.encode_ordinary(text), (text, tokens[256:])


def test_table_with_extra_columns(spark, ranks_path):
    texts = odd_texts()[:12]
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)] + [(None, "x", 1)] * 2, "doc_id long, text string, token_ids int")
    got = digest_tokens(encode(docs, ranks_path, batch_chars=2000), ranks_path).collect()
    own = library(ranks_path)
    assert len(got) == 14
    for r in got:
        text = "x" if r.doc_id is None else texts[r.doc_id] or ""
        ids = own.encode_ordinary(text)
        assert (r.n_tokens, r.decoded_sha256) == (len(ids), hashlib.sha256(text.encode()).hexdigest())
        assert r.ids_sha256 == hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest()
    assert encode(docs.limit(0), ranks_path).collect() == []
