"""Secrets in texts: credentials by pattern and tokens that look random.

Beside three plain patterns, long tokens go through a battery of randomness
tests: chi-squared uniformity over the alphabet of the token's encoding, a runs
test and a serial correlation test. A token that passes is held against
ordinary text: the ratio of its likelihoods as a random string and under the
corpus's own character pairs grows with every character. Whether it counts as a
secret is decided by false-discovery control among tokens of the same encoding
and similar length. Everything is a DataFrame expression on the text's own row.
"""

from __future__ import annotations

import math
from collections import defaultdict

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tracelens.llm.common import read_corpus
from tracelens.session import materialize

KINDS = ("assign", "access", "hex", "random")
ASSIGN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS = r"AKIA[A-Z0-9]{12,}+"
HEX = r"[0-9a-f]{32,}+"
#: A whole run of at least 20 token characters with a digit and a letter.
TOKEN = r"(?<![A-Za-z0-9+/_=-])(?=[A-Za-z+/_=-]*+[0-9])(?=[0-9+/_=-]*+[A-Za-z])[A-Za-z0-9+/_=-]{20,}+"

#: Encoding, pattern and alphabet.
ENCODINGS = (
    ("hex", r"^([0-9a-f]+|[0-9A-F]+)$", "0123456789abcdef"),
    ("base32", r"^[A-Z2-7]+=*$", "abcdefghijklmnopqrstuvwxyz234567"),
    ("base36", r"^([0-9a-z]+|[0-9A-Z]+)$", "0123456789abcdefghijklmnopqrstuvwxyz"),
    ("base64", r"", "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/"),
)
#: Characters of words as the pair counts see them, without case; the blank
#: stands before a word's first character.
SIGNS = " abcdefghijklmnopqrstuvwxyz0123456789+/_=-"
#: How often each of SIGNS stands in about a thousand characters of ordinary
#: text, for corpora too small to tell.
USUAL = (0, 82, 15, 28, 43, 127, 22, 20, 61, 70, 2, 8, 40, 24, 67, 75, 19, 1, 60, 63, 91, 28, 10, 24, 2, 20, 1, *[5] * 10, 1, 3, 2, 1, 5)
#: Chi-squared of three tests that a random token exceeds once in a thousand.
NOT_RANDOM = 16.27
STEPS = 10
SPAN = "array<struct<start:int,end:int,found:string>>"


def matches(text: Column, pattern: str) -> Column:
    """Leftmost non-overlapping matches as (start, end, found), in code points;
    `pattern` never matches an empty string."""
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    gaps = F.transform(F.split(text, pattern, -1), F.length)

    def add(state: Column, pair: Column) -> Column:
        start = state["at"] + pair["gap"]
        end = start + F.length(pair["found"])
        span = F.struct(start.alias("start"), end.alias("end"), pair["found"].alias("found"))
        return F.struct(end.alias("at"), F.concat(state["spans"], F.array(span)).alias("spans"))

    pairs = F.zip_with(F.slice(gaps, 1, F.size(found)), found, lambda g, f: F.struct(g.alias("gap"), f.alias("found")))
    begin = F.struct(F.lit(0).alias("at"), F.array().cast(SPAN).alias("spans"))
    spans = F.aggregate(pairs, begin, add, lambda s: s["spans"])
    return F.when(text.rlike(pattern), spans).otherwise(F.array().cast(SPAN))


def pair_costs(texts: DataFrame) -> list[int]:
    """-1000 ln of the chance of each character after each other one in the
    words of column `text`, in the order of SIGNS.

    Every different word counts once, and a pair once in a word, so neither a
    key pasted into many texts nor a long encoded file passes for ordinary.
    The driver gets one count per pair of characters.
    """
    words = texts.select(F.explode(F.split(F.lower("text"), "[^a-z0-9+/_=-]+")).alias("word")).filter("word != ''").distinct()
    spaced = F.concat(F.lit(" "), F.col("word"))
    starts = F.sequence(F.lit(1), F.length("word"))
    pairs = words.select(F.explode(F.array_distinct(F.transform(starts, lambda i: F.substring(spaced, i, F.lit(2))))).alias("pair"))
    size = len(SIGNS)
    counts = [[0] * size for _ in SIGNS]
    for pair, n in pairs.groupBy("pair").agg(F.count(F.lit(1)).alias("n")).collect():
        counts[SIGNS.index(pair[0])][SIGNS.index(pair[1])] = n
    single = [sum(column) + usual for column, usual in zip(zip(*counts), USUAL)]
    # After each character, a thousand pairs as in single characters are added.
    shares = [1000 * max(one, 1) / sum(single) for one in single]
    return [round(-1000 * math.log((n + share) / (sum(row) + 1000))) for row in counts for n, share in zip(row, shares)]


def _surprise(token: Column, k: int, costs: list[int]) -> Column:
    """ln of how much likelier `token` is as a random string over `k` characters
    than as ordinary text, where either case of a letter is as likely in
    base64. Ordinary text exceeds x with a chance of at most exp(-x)."""
    size = len(SIGNS)
    table = F.split(F.lit(",".join(map(str, costs))), ",").cast("array<int>")
    signs = F.transform(F.split(F.regexp_replace(F.lower(token), "=+$", ""), ""), lambda c: F.instr(F.lit(SIGNS), c) - 1)
    signs = F.filter(signs, lambda x: x > 0)
    gain = 1000 * math.log(k)
    either = 1000 * math.log(2) if k == 64 else 0.0

    def add(state: Column, sign: Column) -> Column:
        cost = F.element_at(table, state["last"] * size + sign + 1) + F.when(sign <= 26, F.lit(either)).otherwise(F.lit(0.0))
        return F.struct(sign.alias("last"), (state["sum"] + cost - gain).alias("sum"))

    begin = F.struct(F.lit(0).alias("last"), F.lit(0.0).alias("sum"))
    return F.aggregate(signs, begin, add, lambda s: s["sum"] / 1000)


def _tests(token: Column, alphabet: str, costs: list[int]) -> Column:
    """-10 ln of a bound on the chance that ordinary text looks as random as
    `token`; 0 if a test rejects that the token is random."""
    k = float(len(alphabet))
    folded = F.translate(token, "-_", "+/") if k == 64 else F.lower(token)
    folded = F.regexp_replace(folded, "=+$", "")
    v = F.filter(F.transform(F.split(folded, ""), lambda c: F.instr(F.lit(alphabet), c) - 1), lambda x: x >= 0)

    def sums(v: Column) -> Column:
        n = F.size(v).cast("double")
        mean = F.aggregate(v, F.lit(0.0), lambda a, x: a + x) / n
        squares = F.aggregate(F.array_distinct(v), F.lit(0.0), lambda a, x: a + F.pow(F.size(F.filter(v, lambda y: y == x)), F.lit(2)))
        high = F.size(F.filter(v, lambda x: x >= k / 2)).cast("double")
        steps = F.zip_with(F.slice(v, 1, F.size(v) - 1), F.slice(v, 2, F.size(v) - 1), lambda a, b: F.struct(a.alias("a"), b.alias("b")))
        turns = F.size(F.filter(steps, lambda s: (s["a"] >= k / 2) != (s["b"] >= k / 2)))
        spread = F.aggregate(v, F.lit(0.0), lambda a, x: a + (x - mean) * (x - mean))
        joint = F.aggregate(steps, F.lit(0.0), lambda a, s: a + (s["a"] - mean) * (s["b"] - mean))
        return F.struct(n.alias("n"), squares.alias("squares"), high.alias("high"), turns.alias("turns"), spread.alias("spread"), joint.alias("joint"))

    def verdict(s: Column) -> Column:
        n, high = s["n"], s["high"]
        uniform = (k / n * s["squares"] - n - (k - 1)) / F.sqrt(2 * (k - 1) * (1 - 1 / n))
        mixed = 2 * high * (n - high) / n
        runs = F.try_divide(s["turns"] - mixed, F.sqrt(F.abs(mixed * (mixed - 1) / (n - 1))))
        serial = (F.try_divide(s["joint"], s["spread"]) + 1 / n) * F.sqrt(n)
        against = F.pow(F.greatest(uniform, F.lit(0.0)), F.lit(2)) + runs * runs + serial * serial
        rarity = F.greatest(_surprise(token, len(alphabet), costs), F.lit(0.0))
        return F.when(against <= NOT_RANDOM, F.least(F.floor(STEPS * rarity), F.lit(300))).otherwise(0)

    # One-element arrays hold the numbers, so they are computed once per token.
    return F.transform(F.transform(F.array(v), sums), verdict)[0].cast("int")


def random_tokens(text: Column, costs: list[int]) -> Column:
    """Long tokens as (start, end, stratum, rarity), rarity 0 if not random;
    `costs` are the `pair_costs` of the corpus."""

    def judge(span: Column) -> Column:
        token, stratum, rarity = span["found"], None, None
        for name, pattern, alphabet in reversed(ENCODINGS):
            score = _tests(token, alphabet, costs)
            fits = token.rlike(pattern)
            stratum = F.lit(name) if stratum is None else F.when(fits, F.lit(name)).otherwise(stratum)
            rarity = score if rarity is None else F.when(fits, score).otherwise(rarity)
        size = F.least(F.floor(F.log2(F.length(token)) * 2), F.lit(20)).cast("string")
        label = F.concat(stratum, F.lit(":"), size)
        return F.struct(span["start"].alias("start"), span["end"].alias("end"), label.alias("stratum"), F.coalesce(rarity, F.lit(0)).alias("rarity"))

    return F.transform(matches(text, TOKEN), judge)


def pattern_spans(text: Column) -> Column:
    """Spans (start, kind, end) of the three patterns; kind indexes KINDS."""

    def of(kind: int, spans: Column) -> Column:
        return F.transform(spans, lambda s: F.struct(s["start"].alias("start"), F.lit(kind).alias("kind"), s["end"].alias("end")))

    assign = F.filter(matches(text, ASSIGN), lambda s: F.length(F.regexp_extract(s["found"], ASSIGN, 2)) >= 8)
    return F.array_sort(F.concat(of(0, assign), of(1, matches(text, ACCESS)), of(2, matches(text, HEX))))


def rarity_limits(tokens: DataFrame, rate: float = 0.05) -> dict[str, int]:
    """Per stratum, the rarity from which tokens count as secrets, by the
    Benjamini-Hochberg rule at false-discovery rate `rate`.

    `tokens` has the column `tokens` of `random_tokens`. The driver gets one
    count per stratum and step of rarity, a few thousand at most.
    """
    token = F.explode("tokens").alias("token")
    counts = tokens.select(token).groupBy("token.stratum", "token.rarity").agg(F.count(F.lit(1)).alias("n")).collect()
    strata = defaultdict(dict)
    for stratum, rarity, n in counts:
        strata[stratum][rarity] = n
    limits = {}
    for stratum, found in strata.items():
        total, above = sum(found.values()), 0
        for rarity in sorted(found, reverse=True):
            above += found[rarity]
            if rarity > 0 and math.exp(-rarity / STEPS) <= rate * above / total:
                limits[stratum] = rarity
    return limits


def secret_spans(base: Column, tokens: Column, limits: dict[str, int]) -> Column:
    """Pattern spans and the random tokens beyond `limits` that touch none."""
    bound = F.create_map(*(F.lit(x) for pair in (limits or {"": 0}).items() for x in pair))
    chosen = F.filter(tokens, lambda t: (t["rarity"] >= F.try_element_at(bound, t["stratum"])) & (t["rarity"] > 0))
    free = F.filter(chosen, lambda t: ~F.exists(base, lambda b: (b["start"] < t["end"]) & (t["start"] < b["end"])))
    added = F.transform(free, lambda t: F.struct(t["start"].alias("start"), F.lit(3).alias("kind"), t["end"].alias("end")))
    return F.array_sort(F.concat(base, added))


def _listed(spans: Column) -> Column:
    names = F.array(*(F.lit(k) for k in KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", names[s["kind"]], s["start"].cast("string"), s["end"].cast("string"))), ",")


def scan_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of `docs` with the secrets of its text.

    `n_assign`, `n_access` and `n_hex` count the pattern matches; `base_sha256`
    digests them as `kind:start:end`, in code points, joined by commas; `spans`
    lists them together with the random tokens found. A null text counts as
    empty. Repeated rows stay; other columns are ignored.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    tokens = random_tokens(text, pair_costs(docs.select(text.alias("text"))))
    found = materialize(docs.select(F.col(id_col).alias("id"), pattern_spans(text).alias("base"), tokens.alias("tokens")), "secrets")
    limits = rarity_limits(found)
    kinds = F.transform("base", lambda s: s["kind"])
    counts = [F.size(F.array_remove(kinds, i)) for i in range(3)]
    counts = [(F.size("base") - n).cast("long").alias(f"n_{KINDS[i]}") for i, n in enumerate(counts)]
    return found.select(
        F.col("id").alias(id_col),
        *counts,
        F.sha2(_listed(F.col("base")), 256).alias("base_sha256"),
        _listed(secret_spans(F.col("base"), F.col("tokens"), limits)).alias("spans"),
    )


def redact_secrets(docs: DataFrame, mark: str = "[secret]") -> DataFrame:
    """`docs` (with `text`) with every secret in `text` replaced by `mark`;
    texts without one, null texts and all other columns stay as they are."""
    text = F.col("text")
    tokens = random_tokens(text, pair_costs(docs.select("text")))
    # Stored with the texts, since judging a token costs more than reading it.
    found = materialize(docs.select(F.struct("*").alias("row"), pattern_spans(text).alias("base"), tokens.alias("tokens")), "secrets")
    spans = secret_spans(F.col("base"), F.col("tokens"), rarity_limits(found))
    text = F.col("row.text")

    def cut(state: Column, span: Column) -> Column:
        kept = F.substring(text, state["at"] + 1, F.greatest(span["start"] - state["at"], F.lit(0)))
        new = F.when(span["start"] >= state["at"], F.concat(state["out"], kept, F.lit(mark))).otherwise(state["out"])
        return F.struct(F.greatest(state["at"], span["end"]).alias("at"), new.alias("out"))

    begin = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))
    rest = F.aggregate(spans, begin, cut, lambda s: F.concat(s["out"], F.substring(text, s["at"] + 1, F.length(text))))
    return found.select(*(rest.alias(c) if c == "text" else F.col("row").getField(c).alias(c) for c in docs.columns))


def run_scan_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Secrets in the whole document table."""
    return scan_secrets(read_corpus(spark, root, "documents"))
