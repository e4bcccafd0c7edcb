"""Byte-level BPE by replaying the merges over many texts at once.

Texts are split into words, and each distinct word is encoded once. An inverted
index from merge to the places where its pair of tokens stands lets every merge
run over all words together, in rank order; only the neighbours of merged pairs
are looked at again.
"""

from __future__ import annotations

import base64
import hashlib
import heapq
import os
from collections import defaultdict
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracelens.llm.common import read_corpus

WORD = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+")
NONE = np.int64(1 << 40)


def gather(values: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The runs of `values` with the given starts and sizes, concatenated."""
    ends = np.cumsum(sizes)
    return values[np.repeat(starts - ends + sizes, sizes) + np.arange(ends[-1] if len(ends) else 0)]


class Vocabulary:
    """Tokens with their ranks, which are their ids, and every pair of tokens
    whose concatenation is a token."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.tokens = {rank: token for token, rank in ranks.items()}
        self.letters = np.array([ranks[bytes([b])] for b in range(256)], np.int64)
        pairs = {}
        for token, rank in ranks.items():
            for cut in range(1, len(token)):
                left, right = ranks.get(token[:cut]), ranks.get(token[cut:])
                if left is not None and right is not None:
                    pairs[left << 32 | right] = rank
        keys = np.fromiter(pairs, np.int64, len(pairs))
        order = keys.argsort()
        self.keys, self.merged = keys[order], np.fromiter(pairs.values(), np.int64, len(pairs))[order]

    def merge_ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of each pair's merge; NONE where it is no token."""
        keys = left << np.int64(32) | right
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return np.where(self.keys[at] == keys, self.merged[at], NONE)

    def encode_word(self, word: bytes) -> list[int]:
        """One word on its own: merge the leftmost pair of lowest rank until
        none is left."""
        ids = self.letters[np.frombuffer(word, np.uint8)].tolist()
        after, before = [*range(1, len(ids)), -1], [-1, *range(len(ids) - 1)]
        rank = lambda i: self.ranks.get(self.tokens[ids[i]] + self.tokens[ids[after[i]]]) if i >= 0 and ids[i] >= 0 and after[i] >= 0 else None
        heap = [(r, i) for i in range(len(ids)) if (r := rank(i)) is not None]
        heapq.heapify(heap)
        while heap:
            r, i = heapq.heappop(heap)
            if rank(i) != r:
                continue
            gone = after[i]
            ids[i], ids[gone], after[i] = r, -1, after[gone]
            if after[i] >= 0:
                before[after[i]] = i
            for j in (before[i], i):
                if (r := rank(j)) is not None:
                    heapq.heappush(heap, (r, j))
        return [i for i in ids if i >= 0]

    def encode_words(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Token ids of all words, with each word's start and size in them."""
        whole = np.array([self.ranks.get(w, -1) for w in words], np.int64)
        split = np.flatnonzero(whole < 0)
        ids, owner = self._replay([words[i] for i in split])
        counts = np.ones(len(words), np.int64)
        counts[split] = np.bincount(owner, minlength=len(split))
        starts = np.cumsum(counts) - counts
        out = np.empty(int(counts.sum()), np.int64)
        out[starts[whole >= 0]] = whole[whole >= 0]
        first = np.cumsum(counts[split]) - counts[split]
        out[np.repeat(starts[split] - first, counts[split]) + np.arange(len(ids))] = ids
        return out, starts, counts

    def _replay(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of the words in order, and the word of each."""
        sizes = np.array([len(w) for w in words], np.int64)
        n = int(sizes.sum())
        owner = np.repeat(np.arange(len(words)), sizes)
        # One more place than bytes: it stands for "no neighbour".
        ids = np.append(self.letters[np.frombuffer(b"".join(words), np.uint8)], -1)
        after, before = np.arange(1, n + 2), np.arange(-1, n)
        ends = np.cumsum(sizes)
        after[ends - 1], before[ends - sizes] = n, n
        now = np.append(self.merge_ranks(ids[:n], np.where(after[:n] < n, ids[after[:n]], -1)), NONE)
        now[:n][after[:n] == n] = NONE

        places: dict[int, list[np.ndarray]] = defaultdict(list)
        waiting: list[int] = []

        def index(at: np.ndarray) -> None:
            ranks = now[at]
            at, ranks = at[ranks < NONE], ranks[ranks < NONE]
            if not len(at):
                return
            order = ranks.argsort(kind="stable")
            at, ranks = at[order], ranks[order]
            cuts = np.flatnonzero(ranks[1:] != ranks[:-1]) + 1
            for rank, group in zip(ranks[np.append(0, cuts)].tolist(), np.split(at, cuts)):
                if rank not in places:
                    heapq.heappush(waiting, rank)
                places[rank].append(group)

        index(np.arange(n))
        alone: set[int] = set()
        while waiting:
            rank = heapq.heappop(waiting)
            groups = places.pop(rank)
            at = groups[0] if len(groups) == 1 else np.unique(np.concatenate(groups))
            at = at[now[at] == rank]
            if not len(at):
                continue
            gone = after[at]
            if len(at) > 1 and (gone[:-1] == at[1:]).any():
                # Pairs of one repeated token overlap: take every other one
                # from the left of each run.
                run = np.append(0, np.cumsum(gone[:-1] != at[1:]))
                first = np.append(0, np.flatnonzero(np.diff(run)) + 1)
                at = at[(np.arange(len(at)) - first[run]) % 2 == 0]
                gone = after[at]
            # Where the next pair merges too, the merge on the left comes first
            # and stands beside half of that pair for a moment.
            beside = at[now[after[gone]] == rank]
            half = ids[after[after[beside]]]
            between = beside[self.merge_ranks(np.full(len(beside), rank), half) <= rank]
            ids[at], now[gone], ids[gone] = rank, NONE, -1
            after[at] = after[gone]
            before[after[at]] = at
            left = before[at]
            left = left[left < n]
            touched = np.unique(np.concatenate([at, left]))
            follower = after[touched]
            now[touched] = np.where(follower < n, self.merge_ranks(ids[touched], np.maximum(ids[follower], 0)), NONE)
            early = np.concatenate([between, touched[now[touched] <= rank]])
            if len(early):
                # A merge made a pair that comes before it, so the order inside
                # these words matters: they are encoded one by one.
                alone.update(owner[early].tolist())
            index(touched)
        left = ids[:n] >= 0
        ids, owner = ids[:n][left], owner[left]
        if alone:
            keep = ~np.isin(owner, list(alone))
            again = [(w, self.encode_word(words[w])) for w in sorted(alone)]
            ids = np.concatenate([ids[keep], *(np.array(t, np.int64) for _, t in again)])
            owner = np.concatenate([owner[keep], *(np.full(len(t), w) for w, t in again)])
            order = owner.argsort(kind="stable")
            ids, owner = ids[order], owner[order]
        return ids, owner


def read_ranks(path: str) -> dict[bytes, int]:
    """The rank file at `path`: lines of a base64 token and its rank."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


@cache
def vocabulary(path: str) -> Vocabulary:
    return Vocabulary(read_ranks(path))


@cache
def token_bytes(path: str) -> dict[int, bytes]:
    """The bytes of every token id."""
    return {rank: token for token, rank in read_ranks(path).items()}


def encode_texts(texts: list[str | None], words: Vocabulary) -> Iterator[np.ndarray]:
    """Token ids of each text; none for a null text."""
    known: dict[str, int] = {}
    spelled = [np.array([known.setdefault(w, len(known)) for w in WORD.findall(t or "")], np.int64) for t in texts]
    ids, starts, sizes = words.encode_words([w.encode("utf-8") for w in known])
    for text in spelled:
        yield gather(ids, starts[text], sizes[text])


def encode(docs: DataFrame, ranks_path: str, id_col: str = "doc_id", text_col: str = "text", batch_chars: int = 1 << 23) -> DataFrame:
    """(id_col, token_ids): the BPE token ids of every text, an empty array for
    a null or empty one.

    `ranks_path` is a rank file that every executor can open. Texts are encoded
    in groups of about `batch_chars` characters, which bounds the memory of a
    task; a longer text is a group of its own. Other columns are ignored.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = vocabulary(ranks_path)
        for batch in batches:
            sizes = np.cumsum([len(t.as_py() or "") for t in batch.column(1)])
            cuts = [0, *(np.flatnonzero(np.diff(sizes // batch_chars)) + 1).tolist(), len(sizes)]
            for a, b in zip(cuts, cuts[1:]):
                ids = pa.array(encode_texts(batch.column(1)[a:b].to_pylist(), words), pa.list_(pa.int32()))
                yield pa.RecordBatch.from_arrays([batch.column(0)[a:b], ids], ["id", "token_ids"])

    return rows.mapInArrow(run, f"id {rows.schema['id'].dataType.simpleString()}, token_ids array<int>").withColumnRenamed("id", id_col)


def decode(ids: np.ndarray, tokens: dict[int, bytes]) -> bytes:
    """The bytes that the token ids stand for."""
    return b"".join(map(tokens.__getitem__, ids.tolist()))


def digest_tokens(encoded: DataFrame, ranks_path: str, id_col: str = "doc_id") -> DataFrame:
    """Per row of `encode`: the number of tokens and SHA-256 digests of the ids
    (little-endian, 32 bits each) and of the bytes they decode to."""
    names = ["id", "n_tokens", "ids_sha256", "decoded_sha256"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = token_bytes(ranks_path)
        for batch in batches:
            ids = [t.values.to_numpy() for t in batch.column(1)]
            texts = [hashlib.sha256(decode(i, tokens)).hexdigest() for i in ids]
            digests = [hashlib.sha256(i.astype("<u4").tobytes()).hexdigest() for i in ids]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array([len(i) for i in ids], pa.int64()), pa.array(digests, pa.string()), pa.array(texts, pa.string())], names)

    kind = encoded.schema[id_col].dataType.simpleString()
    found = encoded.select(id_col, "token_ids").mapInArrow(run, f"id {kind}, n_tokens long, ids_sha256 string, decoded_sha256 string")
    return found.withColumnRenamed("id", id_col)


def run_digest_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Encode and decode the whole document table with the multilingual rank
    file of the folder TOKENIZER_DIR."""
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    return digest_tokens(encode(read_corpus(spark, root, "documents"), ranks), ranks)
