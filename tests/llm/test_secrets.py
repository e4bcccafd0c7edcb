"""Secret spans against Python's own regular expressions. All credentials here
are made up for the test."""

from __future__ import annotations

import hashlib
import math
import random
import re
import string
from collections import Counter

from tracelens.llm.secrets import SIGNS, USUAL, pair_costs, random_tokens, redact_secrets, scan_secrets

ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)


def plain_spans(text):
    found = [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 8]
    found += [(m.start(), 1, m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 16]
    found += [(m.start(), 2, m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 32]
    return sorted(found)


def listed(spans):
    return ",".join(f"{('assign', 'access', 'hex')[k]}:{a}:{b}" for a, k, b in spans)


def rows(rng):
    key = "".join(rng.choice(string.ascii_letters + string.digits + "+/") for _ in range(44))
    hexa = "".join(rng.choice("0123456789abcdef") for _ in range(40))
    return [
        "",
        f"é𝄞 password = 'abcdefgh' and TOKEN:{hexa}",
        f"AKIA{'A1B2C3D4' * 2} AKIAAKIA {hexa}{hexa} api_key=short",
        "token=api_key: longvalue123 secret=secret=abcdefghij",
        f"the key {key} stays hidden, thenthhaandthereforetheword1 does not",
        "password:aaaaaaaa" * 300,
        "no secret here " * 20_000,
    ]


def test_matches_plain_regular_expressions(spark):
    rng = random.Random(8)
    texts = rows(rng)
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)] + [(99, None, "x"), (99, None, "x")], "doc_id long, text string, spans string")
    got = scan_secrets(docs).collect()
    assert len(got) == len(texts) + 2
    for r in got:
        text = texts[r.doc_id] if r.doc_id < 99 else ""
        want = plain_spans(text)
        assert (r.n_assign, r.n_access, r.n_hex) == tuple(sum(k == i for _, k, _ in want) for i in range(3))
        assert r.base_sha256 == hashlib.sha256(listed(want).encode()).hexdigest()
        assert set(filter(None, listed(want).split(","))) <= set(r.spans.split(","))
    assert next(r.spans for r in got if r.doc_id == 4) == "random:8:52"
    assert scan_secrets(docs.limit(0)).collect() == []


def test_redaction_keeps_the_rest(spark):
    texts = rows(random.Random(8))
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)] + [(99, None)], "doc_id long, text string")
    got = {r.doc_id: r.text for r in redact_secrets(docs).collect()}
    assert got[99] is None and got[0] == "" and got[6] == texts[6]
    assert got[1] == "é𝄞 [secret]' and [secret]"
    assert got[4].startswith("the key [secret] stays hidden, then")


def test_keys_among_many_ordinary_tokens(spark):
    rng = random.Random(3)
    words = """account article before between casino change city company country early family garden guide health history
    house index island kitchen letter market morning mountain music nature number office page people picture place product
    question report river school science season section service simple station story street summer system travel village
    water weather window winter world""".split()
    some = lambda n, sep: sep.join(rng.choice(words) for _ in range(n))
    ordinary = [
        lambda: f"{some(4, '-')}-{rng.randrange(1, 999)}",
        lambda: f"{some(1, '')}/20{rng.randrange(10, 25)}/{rng.randrange(10, 13)}/{some(2, '/')}",
        lambda: f"get{''.join(w.title() for w in some(3, ' ').split())}{rng.randrange(10)}",
        lambda: f"{some(3, '_')}_{rng.randrange(100)}",
        lambda: f"{some(4, '')}{rng.randrange(100)}",
    ]
    keys = []
    for n in (20, 32, 40):
        for letters in (string.ascii_letters + string.digits + "+/", string.ascii_lowercase + string.digits):
            keys += ["".join(rng.choice(letters) for _ in range(n)) for _ in range(5)]
    texts = [f"{some(8, ' ')} {ordinary[i % 5]()} {some(8, ' ')}" for i in range(5000)] + [f"{some(5, ' ')} {k} {some(5, ' ')}" for k in keys]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id for r in scan_secrets(docs).filter("spans != ''").collect()}
    assert len([i for i in found if i >= 5000]) >= len(keys) - 1
    assert len([i for i in found if i < 5000]) <= 3
    masked = {r.doc_id for r in redact_secrets(docs).filter("text like '%[secret]%'").collect()}
    assert masked == found


def plain_costs(texts):
    words = {w for t in texts for w in re.findall("[a-z0-9+/_=-]+", t.lower())}
    pairs = Counter(p for w in words for p in {(" " + w)[i : i + 2] for i in range(len(w))})
    single = [sum(pairs[a + b] for a in SIGNS) + usual for b, usual in zip(SIGNS, USUAL)]
    shares = [1000 * max(n, 1) / sum(single) for n in single]
    rows = [[pairs[a + b] for b in SIGNS] for a in SIGNS]
    return [round(-1000 * math.log((n + share) / (sum(row) + 1000))) for row in rows for n, share in zip(row, shares)]


def plain_rarity(token, costs):
    """Ten times the log-likelihood ratio of a token that passes all three
    tests; 0 for others."""
    if re.fullmatch("[0-9a-f]+|[0-9A-F]+", token):
        alphabet = "0123456789abcdef"
    elif re.fullmatch("[A-Z2-7]+=*", token):
        alphabet = string.ascii_lowercase + "234567"
    elif re.fullmatch("[0-9a-z]+|[0-9A-Z]+", token):
        alphabet = string.digits + string.ascii_lowercase
    else:
        alphabet = string.ascii_letters + string.digits + "+/"
    k, bare = len(alphabet), token.rstrip("=")
    signs = bare.replace("-", "+").replace("_", "/") if k == 64 else bare.lower()
    v = [alphabet.index(c) for c in signs if c in alphabet]
    n, mean = len(v), sum(v) / len(v)
    chi = sum((v.count(x) - n / k) ** 2 / (n / k) for x in range(k))
    uniform = max(0, (chi - (k - 1)) / math.sqrt(2 * (k - 1) * (1 - 1 / n)))
    high = [x >= k / 2 for x in v]
    expected = 2 * sum(high) * (n - sum(high)) / n
    spread = sum((x - mean) ** 2 for x in v)
    if expected in (0, 1) or not spread:
        return 0
    runs = (sum(a != b for a, b in zip(high, high[1:])) - expected) / math.sqrt(abs(expected * (expected - 1) / (n - 1)))
    serial = (sum((a - mean) * (b - mean) for a, b in zip(v, v[1:])) / spread + 1 / n) * math.sqrt(n)
    if uniform**2 + runs**2 + serial**2 > 16.27:
        return 0
    ordinary = 0
    for a, b in zip(" " + bare.lower(), bare.lower()):
        ordinary += costs[SIGNS.index(a) * len(SIGNS) + SIGNS.index(b)] / 1000 + (math.log(2) if k == 64 and b.isalpha() else 0)
    return min(300, math.floor(10 * max(0, ordinary - len(bare) * math.log(k))))


def test_randomness_tests_match_plain_python(spark):
    rng = random.Random(12)
    alphabets = ["0123456789abcdef", string.ascii_uppercase + "234567", string.digits + string.ascii_lowercase, string.ascii_letters + string.digits + "+/", "ab1", "abcdefgh12345678_-"]
    tokens = ["a1" + "".join(rng.choice(a) for _ in range(rng.choice([18, 30, 60, 400]))) for a in alphabets for _ in range(15)]
    tokens += ["a1" * 12, "a" * 30 + "1", "abcdefghijklmnopqrstuvwxyz0123456789", "A2" + "B7KQ" * 6 + "==", "1" * 19 + "a"]
    prose = ["the quick brown fox jumps over the lazy dog " * 3, "plain words and more words", ""]
    texts = spark.createDataFrame([(t,) for t in tokens + prose], "text string")
    costs = pair_costs(texts)
    assert costs == plain_costs(tokens + prose)
    got = texts.select("text", random_tokens(texts.text, costs).alias("tokens")).collect()
    found = {r.text: [t.rarity for t in r.tokens] for r in got}
    assert all(found[t] == [] for t in prose)
    assert [len(found[t]) for t in tokens] == [1] * len(tokens)
    # Rounding can differ where a value lies on the border of a step.
    assert all(abs(found[t][0] - plain_rarity(t, costs)) <= 1 for t in tokens)
    assert 20 < sum(found[t][0] > 0 for t in tokens) < len(tokens)
