"""Secrets in texts: known forms, and tokens that pass a battery of randomness tests.

Long tokens are read in the encoding that their characters suggest and tested for uniform use of the alphabet
(chi-squared), for runs above and below its middle, and for correlation between neighbours. Random keys pass, words and
paths fail. Short tokens can pass by chance, so for every class of lengths the passing score is set such that at most
a stated share of the tokens reported there is expected not to be random: random tokens spread evenly over the scores,
and what the upper half does not explain of the rest is false.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .common import saved, text_of

ASSIGN = re.compile(r"""(?ai:password|passwd|secret|token|api_?key)["']?\x20*+[:=]\x20*+["']?([A-Za-z0-9+/_.=-]++)""")
ASSIGN_WORDS = ("passw", "secret", "token", "api")
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")
TOKEN = re.compile(r"[A-Za-z0-9+/_-]{20,}")
KINDS = ("assign", "access", "hex", "random")
#: Alphabets in which keys are written, smallest first.
ALPHABETS = [
    "0123456789abcdef", "0123456789ABCDEF", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567", "0123456789abcdefghijklmnopqrstuvwxyz",
    "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789", "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/",
    "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789-_",
]
READERS = [(frozenset(a), {c: k for k, c in enumerate(a)}, len(a)) for a in ALPHABETS]
LENGTHS = (32, 48, 96)
BINS = 20
SPAN = pa.struct([("start", pa.int64()), ("rank", pa.int32()), ("kind", pa.string()), ("end", pa.int64())])
FOUND = pa.struct([("start", pa.int64()), ("end", pa.int64()), ("size", pa.int32()), ("bin", pa.int32())])
ROWS = (
    "id long, base array<struct<start:long,rank:int,kind:string,end:long>>, found array<struct<start:long,end:long,size:int,bin:int>>"
)


def known_spans(text: str) -> list[tuple[int, int, str, int]]:
    """(start, rank, kind, end) of the known forms, by start and then kind."""
    low = text.lower()
    spans = [(m.start(), 0, "assign", m.end()) for m in ASSIGN.finditer(text) if len(m[1]) >= 6] if any(w in low for w in ASSIGN_WORDS) else []
    spans += [(m.start(), 1, "access", m.end()) for m in ACCESS.finditer(text)]
    return sorted(spans + [(m.start(), 2, "hex", m.end()) for m in HEX.finditer(text)])


def _tail(z: float) -> float:
    return math.erfc(abs(z) / math.sqrt(2))


def randomness(token: str) -> float | None:
    """How well a token agrees with random use of its encoding: even from 0 to 1 for random ones. None: not a key."""
    used = set(token)
    if used <= set("0123456789"):
        return None
    reader = next((r for r in READERS if used <= r[0]), None)
    if reader is None:
        return None
    _, place, size = reader
    values = (np.array([place[c] for c in token]) + 0.5) / size
    n, groups = len(values), 8
    expected = np.diff(np.ceil(np.arange(groups + 1) * size / groups - 0.5)) * n / size
    chi = ((np.bincount((values * groups).astype(int), minlength=groups) - expected) ** 2 / expected).sum()
    spread = 2 / (9 * (groups - 1))  # cube roots of chi-squared values are nearly normal
    uneven = 0.5 * math.erfc(((chi / (groups - 1)) ** (1 / 3) - 1 + spread) / math.sqrt(2 * spread))
    high = values > 0.5
    runs = 1 + np.count_nonzero(high[1:] != high[:-1])
    changes = _tail((runs - (n + 1) / 2) / math.sqrt((n - 1) / 4))
    off = values - 0.5
    serial = _tail(12 * (off[1:] * off[:-1]).sum() / math.sqrt(n - 1))
    return 1 - (1 - min(uneven, changes, serial)) ** 3


def _scan(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        base, found = [], []
        for text in batch.column(1):
            text = text.as_py()
            base.append([dict(zip(("start", "rank", "kind", "end"), s)) for s in known_spans(text)])
            scored = ((m, randomness(m[0])) for m in TOKEN.finditer(text))
            found.append([
                {"start": m.start(), "end": m.end(), "size": sum(m.end() - m.start() >= x for x in LENGTHS), "bin": min(BINS - 1, int(p * BINS))}
                for m, p in scored if p is not None
            ])
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(base, pa.list_(SPAN)), pa.array(found, pa.list_(FOUND))], names=["id", "base", "found"])


def passing_bins(counts: list[list[int]], false_share: float) -> list[int]:
    """For each class of lengths, the lowest score bin from which at most ``false_share`` of the tokens are not random."""
    passing = []
    for row in counts:
        per_bin = sum(row[BINS // 2 :]) / (BINS - BINS // 2)
        above = [sum(row[k:]) for k in range(BINS)]
        passing.append(next((k for k in range(BINS) if above[k] and above[k] - per_bin * (BINS - k) <= false_share * above[k]), BINS))
    return passing


def find_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", false_share: float = 0.05) -> DataFrame:
    """One row (id, base, spans) per row of ``docs``; both are arrays of (start, rank, kind, end) in code points, end exclusive.

    ``base`` holds the known forms: assignments to a secret's name, access keys and long hexadecimal numbers. ``spans`` adds
    random tokens that overlap none of them. Null and empty texts have no spans. Repeated rows are scanned and counted
    again. An empty table gives no rows; other columns are ignored.
    """
    rows = saved(docs.select(F.col(id_col).cast("long").alias("id"), text_of(text_col).alias("text")).mapInArrow(_scan, ROWS))
    counts = [[0] * BINS for _ in range(len(LENGTHS) + 1)]
    for r in rows.select(F.inline("found")).groupBy("size", "bin").count().collect():
        counts[r["size"]][r["bin"]] = r["count"]
    least = F.array(*map(F.lit, passing_bins(counts, false_share)))
    free = lambda x: ~F.exists("base", lambda b: (b["start"] < x["end"]) & (x["start"] < b["end"]))
    random = F.filter("found", lambda x: (x["bin"] >= F.get(least, x["size"])) & free(x))
    spans = F.transform(random, lambda x: F.struct(x["start"].alias("start"), F.lit(3).alias("rank"), F.lit("random").alias("kind"), x["end"].alias("end")))
    return rows.select("id", "base", F.array_sort(F.concat("base", spans)).alias("spans"))
