"""Byte-pair encoding of texts by the merge ranks of a vocabulary, and the way back.

Texts are split by the vocabulary's pattern, and each piece is merged by itself. All pieces of a block of texts lie in
one linked list of tokens. The merges that there is room for wait in one bucket per rank, as places in the list, and a
bitmap in levels marks the buckets in use: the lowest set bit of one word on each level leads to the next rank. A merge
changes its neighbours' pairs, whose old entries stay in their buckets and are skipped when they come up. So a piece
of millions of bytes without a gap costs what many short ones of that length do.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import tiktoken
from pyspark.sql import Column
from pyspark.sql import functions as F

RANKS_FILE = "byte_bpe_50k.tiktoken"
#: The published split pattern of the vocabulary.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: Characters whose pieces are merged together, and pieces whose tokens a process remembers.
BLOCK, REMEMBERED = 1 << 22, 1 << 20


class RankQueue:
    """Places in buckets by rank, taken out a bucket at a time, lowest rank first."""

    def __init__(self, ranks: int) -> None:
        self.low, self.middle, self.top = [0] * (ranks // 64 + 1), [0] * (ranks // 4096 + 1), 0
        self.buckets: list[list[np.ndarray]] = [[] for _ in range(ranks)]

    def push(self, places: np.ndarray, ranks: np.ndarray) -> None:
        """Adds every place to the bucket of its rank."""
        if not len(places):
            return
        order = ranks.argsort(kind="stable")
        places, ranks = places[order], ranks[order]
        starts = np.append(0, (ranks[1:] != ranks[:-1]).nonzero()[0] + 1)
        for rank, a, b in zip(ranks[starts].tolist(), starts.tolist(), [*starts[1:].tolist(), len(ranks)]):
            bucket = self.buckets[rank]
            if not bucket:
                self.low[rank >> 6] |= 1 << (rank & 63)
                self.middle[rank >> 12] |= 1 << (rank >> 6 & 63)
                self.top |= 1 << (rank >> 12)
            bucket.append(places[a:b])

    def pop(self) -> tuple[int, np.ndarray] | None:
        """The lowest rank with places and these, in any order; None if nothing waits."""
        if not self.top:
            return None
        k = (self.top & -self.top).bit_length() - 1
        k = k << 6 | (self.middle[k] & -self.middle[k]).bit_length() - 1
        rank = k << 6 | (self.low[k] & -self.low[k]).bit_length() - 1
        self.low[k] &= self.low[k] - 1
        if not self.low[k]:
            self.middle[k >> 6] &= self.middle[k >> 6] - 1
            if not self.middle[k >> 6]:
                self.top &= self.top - 1
        bucket, self.buckets[rank] = self.buckets[rank], []
        return rank, bucket[0] if len(bucket) == 1 else np.concatenate(bucket)


class Splitter:
    """Splits texts by a pattern with letters and numbers as the tiktoken library knows them.

    Two libraries may follow different versions of Unicode. Texts with a character that only one of them takes for a
    letter or a number get a slower pattern, which names these characters.
    """

    def __init__(self, pattern: str) -> None:
        self.usual, exact = regex.compile(pattern), pattern
        self.disputed = np.zeros(0x110000, bool)
        every = "".join(map(chr, chain(range(0xD800), range(0xE000, 0x110000))))
        for kind in (r"\p{L}", r"\p{N}"):
            probe = tiktoken.Encoding(kind, pat_str=kind, mergeable_ranks={bytes([b]): b for b in range(256)}, special_tokens={})
            theirs, ours = set(probe.decode(probe.encode_ordinary(every))), set(regex.findall(kind, every))
            self.disputed[[ord(c) for c in theirs ^ ours]] = True
            named = [f"[{''.join(map(regex.escape, sorted(x)))}]" if x else "" for x in (ours - theirs, theirs - ours)]
            exact = exact.replace(kind, f"[[{kind}{named[0] and '--' + named[0]}]{named[1]}]")
        self.exact = regex.compile(exact, regex.V1)

    def __call__(self, text: str) -> list[str]:
        plain = text.isascii() or not self.disputed[np.frombuffer(text.encode("utf-32-le"), np.uint32)].any()
        return (self.usual if plain else self.exact).findall(text)


class BytePairs:
    """Encoder and decoder of one vocabulary, given as the rank of every token's bytes."""

    def __init__(self, ranks: dict[bytes, int], split: str = SPLIT) -> None:
        self.ranks, self.split, self.gap = ranks, Splitter(split), regex.compile(r"(?<=\S)\s")
        self.known: dict[str, int] = {}  # the places of pieces in the table of their tokens
        self.lists = pa.array([], pa.list_(pa.int32()))
        self.size = size = max(ranks.values()) + 1
        self.queue = RankQueue(size)
        tokens = [b""] * size
        for token, rank in ranks.items():
            tokens[rank] = token
        self.tokens = pa.array(tokens, pa.large_binary())
        self.bytes = np.array([ranks[bytes([b])] for b in range(256)])
        halves = ((ranks.get(t[:k]), ranks.get(t[k:]), rank) for t, rank in ranks.items() for k in range(1, len(t)))
        left, right, joined = np.array([x for x in halves if None not in x] or [(size, 0, 0)]).T
        order = np.argsort(left * (size + 1) + right)
        self.pairs, self.joined = (left * (size + 1) + right)[order], joined[order]
        #: Tokens that no neighbour joins at a lower rank than their own.
        self.settled = np.ones(size + 1, bool)
        self.settled[left[joined < left]] = self.settled[right[joined < right]] = False

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The ranks at which pairs of tokens join; -1 for those that never do."""
        pair = left * (self.size + 1) + right
        at = np.minimum(np.searchsorted(self.pairs, pair), len(self.pairs) - 1)
        return np.where(self.pairs[at] == pair, self.joined[at], -1)

    def _undisturbed(self, rank: int, at: np.ndarray, now: np.ndarray, tokens: np.ndarray, before: np.ndarray, after: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Which places of ``at`` come before any merge that a new token lets through at a lower rank, piece by piece."""
        own = at[now]
        new = np.full(len(own), rank)
        left, right = before[own], after[after[own]]
        joined = np.append(False, after[after[own[:-1]]] == own[1:])
        lower = [(0 <= x) & (x < rank) for x in (self._rank(np.where(joined, rank, tokens[left]), new), self._rank(new, tokens[right]))]
        piece = np.searchsorted(ends, at, "right")
        stops = own[lower[0] | lower[1]]
        stop = np.full(len(ends), len(tokens))
        np.minimum.at(stop, np.searchsorted(ends, stops, "right"), stops)
        return at <= stop[piece]

    def merge(self, pieces: list[bytes]) -> pa.Array:
        """The tokens of each piece, none empty: adjacent tokens join, lowest rank and leftmost first, until none can."""
        ends = np.cumsum([len(p) for p in pieces])
        none = int(ends[-1])  # the place before the first and after the last token of every piece
        tokens = np.append(self.bytes[np.frombuffer(b"".join(pieces), np.uint8)], self.size)
        after, before, alive = np.minimum(np.arange(1, none + 2), none), np.arange(-1, none), np.ones(none + 1, bool)
        after[ends - 1] = before[0] = before[ends] = none
        waits = self._rank(tokens, tokens[after])  # the rank at which a token would join the next one
        places = np.flatnonzero(waits >= 0)
        self.queue.push(places, waits[places])
        while found := self.queue.pop():
            rank, at = found
            at = at[waits[at] == rank]
            if len(at) > 1:
                at = np.unique(at)
                # of places that overlap every other one joins, from the left
                index, follows = np.arange(len(at)), np.append(False, after[at[:-1]] == at[1:])
                now = (index - np.maximum.accumulate(np.where(follows, 0, index))) % 2 == 0
                if not self.settled[rank]:
                    now &= self._undisturbed(rank, at, now, tokens, before, after, ends)
                    later = at[~now]
                    self.queue.push(later, np.full(len(later), rank))
                at = at[now]
            gone = after[at]
            waits[gone], alive[gone] = -1, False
            tokens[at], after[at] = rank, after[gone]
            before[after[at]] = at
            at = np.concatenate([at, before[at]])
            at = at[at != none]
            waits[at] = new = self._rank(tokens[at], tokens[after[at]])
            self.queue.push(at[new >= 0], new[new >= 0])
        stops = np.append(0, np.cumsum(alive[:none])[ends - 1])
        return pa.ListArray.from_arrays(pa.array(stops, pa.int32()), pa.array(tokens[:none][alive[:none]], pa.int32()))

    def _blocks(self, texts: Iterable[str]) -> Iterator[tuple[int, list[str]]]:
        """(text, pieces) in order. Long texts come in parts, which end at a gap after a word: no piece goes on there."""
        for k, text in enumerate(texts):
            at = 0
            while at < len(text):
                gap = self.gap.search(text, at + BLOCK)
                end = gap.start() if gap else len(text)
                yield k, self.split(text[at:end])
                at = end

    def _tokens(self, pieces: list[str]) -> pa.Array:
        """The tokens of every piece; those of pieces seen before are looked up."""
        new = [p for p in set(pieces) if p not in self.known]
        if len(self.known) + len(new) > REMEMBERED:
            self.known, self.lists, new = {}, self.lists[:0], list(set(pieces))
        if new:
            # a piece that is a token as a whole stays whole, whatever its merges would give
            raw = {p: p.encode() for p in new}
            whole = [p for p in new if raw[p] in self.ranks]
            rest = [p for p in new if raw[p] not in self.ranks]
            self.known.update(zip(chain(whole, rest), range(len(self.lists), len(self.lists) + len(new))))
            single = pa.ListArray.from_arrays(pa.array(range(len(whole) + 1), pa.int32()), pa.array([self.ranks[raw[p]] for p in whole], pa.int32()))
            self.lists = pa.concat_arrays([self.lists, single, *([self.merge([raw[p] for p in rest])] if rest else [])])
        return self.lists.take(pa.array(np.fromiter(map(self.known.__getitem__, pieces), np.int32, len(pieces))))

    def encode(self, texts: list[str]) -> pa.Array:
        """The token ids of every text. Special tokens are ordinary text."""
        found, sizes, pieces, owners, length = [], np.zeros(len(texts) + 1, np.int64), [], [], 0

        def flush() -> None:
            lists = self._tokens(pieces)
            owner = np.repeat([k for k, _ in owners], [n for _, n in owners])
            sizes[1:] += np.bincount(owner, pc.list_value_length(lists).to_numpy(), len(texts)).astype(np.int64)
            found.append(lists.flatten())

        for k, part in self._blocks(texts):
            pieces += part
            owners.append((k, len(part)))
            length += sum(map(len, part))
            if length >= BLOCK:
                flush()
                pieces, owners, length = [], [], 0
        if pieces:
            flush()
        return pa.ListArray.from_arrays(pa.array(np.cumsum(sizes), pa.int32()), pa.concat_arrays(found or [pa.array([], pa.int32())]))

    def decode(self, ids: pa.Array) -> pa.Array:
        """The bytes of every list of token ids: all tokens side by side, cut where the lists end."""
        sizes = pc.fill_null(pc.list_value_length(ids), 0).to_numpy(zero_copy_only=False)
        tokens = self.tokens.take(ids.flatten())
        ends = np.frombuffer(tokens.buffers()[1], np.int64, len(tokens) + 1)[np.append(0, np.cumsum(sizes))]
        return pa.Array.from_buffers(pa.large_binary(), len(ids), [None, pa.py_buffer(ends), tokens.buffers()[2]])


def read_ranks(path: str) -> dict[bytes, int]:
    """The rank of every token in a file with one base64 token and its rank per line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in lines)}


@lru_cache(maxsize=2)
def byte_pairs(path: str) -> BytePairs:
    """The encoder of a rank file, made once in every process."""
    return BytePairs(read_ranks(path))


def ranks_path(tokenizer_dir: str | None = None) -> str:
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], RANKS_FILE)


def encoded(text: Column, tokenizer_dir: str | None = None) -> Column:
    """The token ids of every whole text, as an array of integers; a null text has none, like an empty one.

    ``tokenizer_dir`` holds the rank file and defaults to the environment variable TOKENIZER_DIR.
    """
    path = ranks_path(tokenizer_dir)

    @F.arrow_udf("array<int>")
    def ids(texts: pa.Array) -> pa.Array:
        return byte_pairs(path).encode([text or "" for text in texts.to_pylist()])

    return ids(text)


def decoded(ids: Column, tokenizer_dir: str | None = None) -> Column:
    """The bytes that arrays of token ids stand for; they may end inside a character. A null array gives no bytes."""
    path = ranks_path(tokenizer_dir)

    @F.arrow_udf("binary")
    def text(lists: pa.Array) -> pa.Array:
        return byte_pairs(path).decode(lists).cast(pa.binary())

    return text(ids)
