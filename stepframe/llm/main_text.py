"""Main text of web pages by a linear-chain conditional random field over the text blocks of the page.

A page is read as a series of leaf blocks in page order. Every block has features of its ancestors (tag names, words of
class, id and role) and of its text (length, closing punctuation, share of links). The model scores each block and each
step from one block to the next; it is trained on labelled pages by stochastic gradient ascent of the likelihood, and
the likeliest labelling of a page is found by Viterbi decoding.
"""

from __future__ import annotations

import html
import math
import re
from collections import defaultdict
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .common import text_of
from .labelled_pages import labelled_pages

MARKUP = re.compile(
    r"""<(?:!--.*?(?:-->|\Z)
    |(script|style|title|noscript|template|textarea|svg|iframe|object)\b[^>]*+>.*?(?:</\1\s*+>|\Z)
    |[!?][^>]*+>
    |(?P<close>/?)(?P<tag>[a-z][^\s/>]*+)(?P<attributes>(?:[^>"']++|"[^"]*+"|'[^']*+')*+|[^>]*+)>)""",
    re.S | re.I | re.X,
)
ATTRIBUTE = re.compile(r"""\b(class|id|role|data-main)\s*+=\s*+("[^"]*+"|'[^']*+'|[^\s>]++)""", re.I)
WORD = re.compile(r"[a-z]+")
INLINE = frozenset("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that end an open element of the same group.
ENDS = {t: group for group in (("li",), ("dt", "dd"), ("td", "th"), ("tr",), ("option",)) for t in group}
SCOPES = frozenset("table ul ol dl select".split())


class Block(NamedTuple):
    text: str
    features: tuple[str, ...]
    main: str  # the label of a training page


def blocks(page: str) -> list[Block]:
    """The leaf blocks of a page that hold text, with character references decoded and white space made single."""
    found: list[Block] = []
    stack: list[tuple[str, frozenset[str], str]] = [("", frozenset(), "")]
    opened: defaultdict[str, int] = defaultdict(int)
    text: list[str] = []
    linked = at = 0

    def flush() -> None:
        nonlocal linked
        if text:
            if own := " ".join(html.unescape("".join(text)).split()):
                tag = next((t for t, *_ in reversed(stack) if t not in INLINE), "")
                words = own.count(" ") + 1
                shape = (f"tag {tag}", f"words {min(6, words.bit_length())}", f"closed {own[-1] in '.!?:;'}", f"links {min(2, 3 * linked // len(own))}", f"copyright {own[0] == '©'}")
                found.append(Block(own, (*stack[-1][1], *shape), stack[-1][2]))
            text.clear()
        linked = 0

    def close(tags: tuple[str, ...], within: frozenset[str] = frozenset()) -> None:
        for tag in tags:
            if opened[tag]:
                break
        else:
            return
        for k in range(len(stack) - 1, 0, -1):
            if stack[k][0] in tags:
                for tag, _, _ in stack[k:]:
                    opened[tag] -= 1
                del stack[k:]
                return
            if stack[k][0] in within:
                return

    def add(piece: str) -> None:
        nonlocal linked
        if piece:
            text.append(piece)
            linked += len(piece) if opened["a"] else 0

    for mark in MARKUP.finditer(page):
        add(page[at : mark.start()])
        at = mark.end()
        if not (tag := (mark["tag"] or "").lower()):
            continue
        if tag not in INLINE:
            flush()
        elif tag == "br":
            text.append(" ")
        if mark["close"]:
            close((tag,))
            continue
        if tag not in INLINE:
            close(("p",), frozenset(("td", "th", "li", "button", "table")))
        if tag in ENDS:
            close(ENDS[tag], SCOPES)
        if tag in VOID:
            continue
        _, features, main = stack[-1]
        own = set() if tag in INLINE else {f"in {tag}"}
        for name, value in ATTRIBUTE.findall(mark["attributes"] or ""):
            if name.lower() == "data-main":
                main = value.strip("\"'")
            elif tag not in INLINE:
                own.update(f"named {w}" for w in WORD.findall(value.lower()))
        stack.append((tag, features if own <= features else features | own, main))
        opened[tag] += 1
    add(page[at:])
    flush()
    return found


class MainTextModel(NamedTuple):
    """``weights`` gives, for each feature, how much it speaks for main text; ``steps[a][b]`` scores label b after a."""

    weights: dict[str, float]
    steps: tuple[tuple[float, float], tuple[float, float]]
    bias: float

    def labels(self, features: list[tuple[str, ...]]) -> list[int]:
        """The likeliest labels of the blocks, 1 for main text, by Viterbi decoding."""
        best, came = (0.0, 0.0), []
        for k, own in enumerate(features):
            score = self.bias + sum(self.weights.get(f, 0.0) for f in own)
            if k:
                ways = [[best[a] + self.steps[a][b] for a in (0, 1)] for b in (0, 1)]
                came.append([int(w[1] > w[0]) for w in ways])
                best = (max(ways[0]), max(ways[1]) + score)
            else:
                best = (0.0, score)
        out = [int(best[1] > best[0])]
        for back in reversed(came):
            out.append(back[out[-1]])
        return out[::-1] if features else []

    def extract(self, page: str | None) -> str:
        own = blocks(page or "")
        return "\n".join(b.text for b, main in zip(own, self.labels([b.features for b in own])) if main)


def _chances(scores: np.ndarray, steps: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The probability that each block is main text, and the expected number of each step, by forward and backward sums."""
    n = len(scores)
    emit = np.stack([np.zeros(n), scores], axis=1)
    forward, backward = emit.copy(), np.zeros((n, 2))
    for k in range(1, n):
        forward[k] += np.logaddexp(*(forward[k - 1][:, None] + steps))
    for k in range(n - 2, -1, -1):
        backward[k] = np.logaddexp(*(steps + emit[k + 1] + backward[k + 1]).T)
    total = np.logaddexp(*forward[-1])
    pairs = np.exp(forward[:-1, :, None] + steps + (emit[1:] + backward[1:])[:, None, :] - total)
    return np.exp(forward[:, 1] + backward[:, 1] - total), pairs.sum(axis=0)


def fit(pages: list[str], epochs: int = 8, rate: float = 0.3, decay: float = 1e-4, seed: int = 3) -> MainTextModel:
    """A model from pages whose elements say by ``data-main`` what they hold."""
    read = [own for page in pages if (own := blocks(page))]
    names = {f: k for k, f in enumerate(sorted({f for own in read for b in own for f in b.features}))}
    samples = [([[names[f] for f in b.features] for b in own], np.array([b.main == "1" for b in own], float)) for own in read]
    weights, steps, bias = np.zeros(len(names)), np.zeros((2, 2)), 0.0
    rng = np.random.default_rng(seed)
    for epoch in range(epochs):
        step = rate / math.sqrt(1 + epoch)
        for k in rng.permutation(len(samples)):
            ids, truth = samples[k]
            chance, pairs = _chances(np.array([weights[i].sum() for i in ids]) + bias, steps)
            seen = np.zeros((2, 2))
            np.add.at(seen, (truth[:-1].astype(int), truth[1:].astype(int)), 1)
            missed = truth - chance
            weights *= 1 - step * decay
            for i, by in zip(ids, missed):
                weights[i] += step * by
            bias += step * missed.sum() / len(ids)
            steps += step * (seen - pairs) / len(ids)
    return MainTextModel(dict(zip(names, weights.tolist())), tuple(map(tuple, steps.tolist())), float(bias))


@lru_cache(maxsize=1)
def default_model() -> MainTextModel:
    return fit(labelled_pages())


def extract_main_text(pages: DataFrame, html_col: str = "html", model: MainTextModel | None = None) -> DataFrame:
    """``pages`` with ``text``, the main text of each page: its blocks in page order, joined by line feeds.

    A null or empty page, and one without main text, gives an empty text. Broken markup is read as far as it goes, and
    long pages are read whole. A column named text is replaced. An empty table gives no rows.
    """
    model = model or default_model()

    @F.pandas_udf("string")
    def of(found: pd.Series) -> pd.Series:
        return found.map(model.extract)

    return pages.withColumn("text", of(text_of(html_col)))
