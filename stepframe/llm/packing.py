"""Packing of documents into token sequences of a fixed size, in order, by dynamic programming.

The documents of a partition form one stream of tokens, each document closed by a separator. The stream is cut into
windows of at most ``size`` tokens. Cuts may fall at document ends (free), at sentence ends, and inside sentences at
steps of a few words; a window costs its padding plus the penalty of the cut that ends it. The cheapest series of cuts
is found in one pass: the best start of a window that ends at a given place is the minimum over a sliding range, which
a monotone queue holds. Windows never cross partitions, so no text moves between machines.
"""

from __future__ import annotations

import base64
import os
import zlib
from collections import deque
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .common import text_of

RANKS_FILE = "byte_bpe_50k.tiktoken"
#: The published split pattern of the vocabulary, with possessive repeats.
SPLIT = r"'(?:[sdmt]|ll|ve|re)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s++$|\s+(?!\S)|\s"
#: The vocabulary's special token, which texts may contain.
SPECIAL = {"<|endoftext|>": 50256}
SEPARATOR = 0
SENTENCE_COST, INNER_COST = 8, 32
INNER_STEP = 32
#: Tokens that are cut at a time; the last window of a block starts the next one.
BLOCK = 1 << 19
PIECES = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"


@lru_cache(maxsize=1)
def tokenizer(folder: str):
    """The byte-pair encoder and, for every token id, whether a sentence may end there."""
    import tiktoken

    with open(os.path.join(folder, RANKS_FILE), "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in lines)}
    ends = np.zeros(max(*ranks.values(), *SPECIAL.values()) + 1, bool)
    ends[[rank for token, rank in ranks.items() if token.endswith((b".", b"!", b"?", b"\n"))]] = True
    return tiktoken.Encoding("bytes", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=SPECIAL), ends


def cut_places(ids: np.ndarray, doc_ends: np.ndarray, sentence_ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where the stream may be cut, ascending from 0 to its end, and what each cut costs."""
    cost = np.full(len(ids) + 1, -1)
    cost[::INNER_STEP] = INNER_COST
    cost[1:][sentence_ends[ids]] = SENTENCE_COST
    cost[doc_ends] = 0
    cost[[0, len(ids)]] = 0
    places = np.flatnonzero(cost >= 0)
    return places, cost[places]


def best_cuts(places: np.ndarray, costs: np.ndarray, size: int) -> list[int]:
    """The places, from the first to the last, that minimise padding plus cut costs with windows of at most ``size``."""
    at, cost = places.tolist(), costs.tolist()
    total, came = [0] * len(at), [0] * len(at)
    queue: deque[tuple[int, int]] = deque([(at[0], 0)])  # (cost so far + place, index), ascending
    for k in range(1, len(at)):
        here = at[k]
        while at[queue[0][1]] < here - size:
            queue.popleft()
        least, came[k] = queue[0]
        total[k] = least + size - here + cost[k]
        value = total[k] + here
        while queue and queue[-1][0] >= value:
            queue.pop()
        queue.append((value, k))
    cuts, k = [at[-1]], len(at) - 1
    while k:
        k = came[k]
        cuts.append(at[k])
    return cuts[::-1]


def _pack(batches: Iterable[pa.RecordBatch], folder: str, size: int) -> Iterator[pa.RecordBatch]:
    encoder, sentence_ends = tokenizer(folder)
    sequence = TaskContext.get().partitionId() << 33
    parts: list[tuple[int | None, int, int, np.ndarray]] = []  # document, start of the ids in it, its tokens, ids
    waiting = 0

    def cut(last: bool) -> pa.RecordBatch:
        nonlocal sequence, parts, waiting
        ids = np.concatenate([p[3] for p in parts])
        ends = np.cumsum([len(p[3]) for p in parts])
        cuts = best_cuts(*cut_places(ids, ends, sentence_ends), size)
        stop = cuts[-1] if last or len(cuts) < 3 else cuts[-2]
        borders = np.union1d(cuts, np.append(0, ends))
        borders = borders[borders <= stop]
        window = np.searchsorted(cuts, borders[:-1], "right") - 1
        part = np.searchsorted(ends, borders[:-1], "right")
        begins = ends - [len(p[3]) for p in parts]
        rows = {name: [] for name in ("doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset")}
        for a, b, w, p in zip(borders[:-1].tolist(), borders[1:].tolist(), window.tolist(), part.tolist()):
            doc, start, tokens, _ = parts[p]
            row = (doc, start + a - int(begins[p]), b - a, zlib.crc32(ids[a:b].tobytes()), tokens, sequence + w, a - cuts[w])
            for column, value in zip(rows.values(), row):
                column.append(value)
        sequence += int(np.searchsorted(cuts, stop))
        rest = []
        for k in range(int(np.searchsorted(ends, stop, "right")), len(parts)):
            doc, start, tokens, own = parts[k]
            skip = max(0, stop - int(begins[k]))
            rest.append((doc, start + skip, tokens, own[skip:]))
        parts, waiting = rest, sum(len(p[3]) for p in rest)
        return pa.RecordBatch.from_pydict({k: pa.array(v, pa.int64()) for k, v in rows.items()})

    for batch in batches:
        for doc, text in zip(batch.column(0).to_pylist(), batch.column(1)):
            ids = np.array([*encoder.encode(text.as_py(), allowed_special="all"), SEPARATOR], np.dtype("<u4"))
            for at in range(0, len(ids), BLOCK):
                parts.append((doc, at, len(ids), ids[at : at + BLOCK]))
                waiting += len(parts[-1][3])
                if waiting >= BLOCK:
                    yield cut(False)
    if parts:
        yield cut(True)


def pack(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", size: int = 1024, tokenizer_dir: str | None = None) -> DataFrame:
    """One row per piece: doc_id, start (the document's tokens before it), length, ids_crc32, doc_tokens, sequence_id, offset.

    A document is the tokens of its text and a closing separator (id 0); a null text is empty. Every token lies in
    exactly one piece, and the pieces of a sequence follow each other from offset 0. The text of the special
    token ``<|endoftext|>`` is that one token. ``ids_crc32`` is the checksum of the ids as little-endian 32-bit numbers. Within a partition the
    documents go by id, so a repeated task gives the same pieces; a repeated row is packed again, a null id stays null.
    An empty table gives no rows. ``tokenizer_dir`` defaults to the environment variable TOKENIZER_DIR.
    """
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    rows = docs.select(F.col(id_col).cast("long").alias("id"), text_of(text_col).alias("text")).sortWithinPartitions("id", "text")
    return rows.mapInArrow(lambda batches: _pack(batches, folder, size), PIECES)
