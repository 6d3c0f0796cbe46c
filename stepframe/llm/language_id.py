"""Language identification by averaged hashed subword embeddings and a linear softmax.

A text is the mean of the embeddings of its letter groups (two to four bytes long, word borders included), found by
hashing. The model is trained by stochastic gradient descent in numpy on a bounded sample of labelled texts, its scores
are calibrated on a part of the sample that training leaves out.

A softmax always prefers some language, so texts in none of them are told by a second score: how common their letter
groups are in the known languages. Texts that mix known languages keep a high one. Its threshold is found on the texts
left out, each seen with all languages and without its own.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .common import text_of

UNKNOWN = "und"
BUCKETS = 1 << 16
#: ASCII bytes that are not letters count as word borders.
BORDERS = bytes(c if c > 127 or chr(c).isalpha() else 32 for c in range(256))
BLOCK = 1 << 20
#: Words like keys, numbers and addresses, which are in no language.
CODE = re.compile(r"[^\s\d@=/]*+[\d@=/]\S*")


def subwords(text: str) -> np.ndarray:
    """The hashed letter groups of one piece of text."""
    b = np.frombuffer(b" " + text.lower().encode().translate(BORDERS) + b" ", np.uint8).astype(np.uint32)
    b = b[np.append(True, (b[1:] != 32) | (b[:-1] != 32))]
    pair = b[:-1] << 8 | b[1:]
    triple = pair[:-1] << 8 | b[2:]
    groups = [pair, triple + np.uint32(0x5BD1E995), (triple[:-1] << 8 | b[3:]) ^ np.uint32(0x1B873593)]
    return np.concatenate([g * np.uint32(2654435761) >> np.uint32(16) for g in groups])


@dataclass
class LanguageModel:
    """``weights`` holds the score that each hashed subword adds for each language: its embedding times the softmax layer.

    Its last column is the logarithm of the subword's share in the known languages. A text whose mean of these is below
    ``threshold`` is in no known language. The fewer different subwords a text has, the more its mean strays by chance, so
    ``spread`` over the root of their number is allowed below the threshold.
    """

    languages: list[str]
    weights: np.ndarray
    bias: np.ndarray
    sharpness: float = 1.0
    threshold: float = -np.inf
    spread: float = 0.0

    def logits(self, text: str) -> tuple[np.ndarray, float]:
        """The score of each language, and how common the subwords of the text are."""
        total, n = np.zeros(len(self.languages) + 1), 0
        for at in range(0, len(text), BLOCK):
            ids = subwords(text[at : at + BLOCK])
            counts = np.bincount(ids, minlength=BUCKETS) if len(ids) > BUCKETS else None
            total += self.weights[ids].sum(axis=0) if counts is None else counts @ self.weights
            n += len(ids)
        total /= max(n, 1)
        return total[:-1] + self.bias, total[-1]

    def predict(self, text: str | None) -> tuple[str, float, bool]:
        """The likeliest language, its calibrated probability, and whether the text is rejected.

        Null and a text without a letter are ``und`` with probability 0.
        """
        if not self.languages or not text or not any(map(str.isalpha, text)):
            return UNKNOWN, 0.0, True
        scores, common = self.logits(text)
        p = _softmax(scores * self.sharpness)
        return self.languages[int(p.argmax())], float(p.max()), bool(common < self.threshold and self.is_strange(text))

    def is_strange(self, text: str) -> bool:
        """Whether a text is in no known language, apart from words with digits or signs of addresses in them."""
        plain = CODE.sub(" ", text)
        return not plain.strip() or self.logits(plain)[1] < self.threshold - self.spread / max(1, self.variety(plain)) ** 0.5

    def variety(self, text: str) -> int:
        """The number of different subwords of a text."""
        seen = np.zeros(BUCKETS, bool)
        for at in range(0, len(text), BLOCK):
            seen[subwords(text[at : at + BLOCK])] = True
        return int(seen.sum())


def _softmax(z: np.ndarray) -> np.ndarray:
    e = np.exp(z - z.max(axis=-1, keepdims=True))
    return e / e.sum(axis=-1, keepdims=True)


def fit(texts: list[str], labels: list[str], dimensions: int = 16, epochs: int = 4, rate: float = 2.0, lost: float = 0.001, seed: int = 5) -> LanguageModel:
    """A model from labelled texts. Every tenth text is left out of training to calibrate the scores.

    ``lost`` is the share of left-out texts that the rejection threshold may cost.
    """
    languages = sorted(set(labels))
    if not languages:
        return LanguageModel([], np.zeros((BUCKETS, 1)), np.zeros(0))
    rng = np.random.default_rng(seed)
    embed, layer, bias = rng.normal(0, 0.1, (BUCKETS, dimensions)), np.zeros((dimensions, len(languages))), np.zeros(len(languages))
    seen = [(*np.unique(subwords(t), return_counts=True), languages.index(y)) for t, y in zip(texts, labels)]
    held, learn = seen[::10], [x for k, x in enumerate(seen) if k % 10] or seen
    for epoch in range(epochs):
        for k in rng.permutation(len(learn)):
            ids, counts, y = learn[k]
            part = (counts / max(1, counts.sum()))[:, None]
            mean = (embed[ids] * part).sum(axis=0)
            error = _softmax(mean @ layer + bias)
            error[y] -= 1
            step = rate * (1 - epoch / epochs)
            down = layer @ error
            layer -= step * np.outer(mean, error)
            bias -= 0.1 * step * error
            embed[ids] -= step * part * down
    counted = np.full((len(languages), BUCKETS), 0.5)
    for ids, counts, y in learn:
        counted[y, ids] += counts
    shares = counted / counted.sum(axis=1, keepdims=True)
    common = np.log(shares.mean(axis=0))
    model = LanguageModel(languages, np.column_stack([embed @ layer, common]).astype(np.float32), bias)
    scores = np.array([(model.weights[i, :-1] * (c / max(1, c.sum()))[:, None]).sum(axis=0) + bias for i, c, _ in held])
    truth = np.array([y for *_, y in held])
    loss = lambda s: -np.log(np.maximum(_softmax(scores * s)[np.arange(len(truth)), truth], 1e-12)).mean()
    model.sharpness = min((0.25, 0.5, 1.0, 2.0, 4.0, 8.0), key=loss)
    model.spread = 4 * float(np.mean([common[i].std() for i, _, _ in held]))
    mean = lambda table, ids, counts: float(table[ids] @ counts / max(1, counts.sum()))
    model.threshold = float(np.quantile([mean(common, i, c) for i, c, _ in held], lost))
    if len(languages) > 1:
        without = [np.log((shares.sum(axis=0) - own) / (len(languages) - 1)) for own in shares]
        strange = float(np.quantile([mean(without[y], i, c) for i, c, y in held], 0.99))
        model.threshold = min(model.threshold, (model.threshold + strange) / 2)
    return model


def train(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang", per_language: int = 1500, chars: int = 1200) -> LanguageModel:
    """A model trained on about ``per_language`` different texts of every language of ``labelled``, at most twice as many.

    From a sampled text longer than ``chars`` one passage of that length is used, at a place that its hash chooses. The
    sample depends on the texts only. Rows whose text or language is null are left out; with no other, the model knows
    no language and answers ``und``.
    """
    rows = labelled.where(F.col(text_col).isNotNull() & F.col(lang_col).isNotNull())
    rows = rows.select(F.col(text_col).alias("text"), F.col(lang_col).alias("lang"))
    counts = {r.lang: r.n for r in rows.groupBy("lang").agg(F.count("*").alias("n")).collect()}
    if not counts:
        return fit([], [])
    share = F.create_map(*(F.lit(x) for lang, n in counts.items() for x in (lang, min(1.0, per_language / n))))
    pick = F.xxhash64("text")
    chosen = rows.where(F.pmod(pick, F.lit(1 << 20)) < share[F.col("lang")] * (1 << 20))
    at = F.pmod(F.xxhash64(pick), F.greatest(F.length("text") - chars + 1, F.lit(1))).cast("int") + 1
    passages = chosen.groupBy("lang", pick.alias("pick")).agg(F.min(F.substring("text", at, F.lit(chars))).alias("text"))
    first = F.row_number().over(Window.partitionBy("lang").orderBy("pick"))
    sample = passages.withColumn("place", first).where(F.col("place") <= 2 * per_language).collect()
    sample = sorted((r.text, r.lang) for r in sample)
    np.random.default_rng(1).shuffle(sample)
    return fit([t for t, _ in sample], [y for _, y in sample])


def identify(docs: DataFrame, model: LanguageModel, text_col: str = "text") -> DataFrame:
    """``docs`` with lang_pred, score (0 to 1) and rejected.

    A null text and one without a letter are ``und`` with score 0 and rejected, as is any text in none of the
    model's languages, which still names the likeliest one. Whole texts are read, in blocks, so their length only
    costs time. Columns that have one of the three names are replaced; an empty table gives no rows.
    """

    @F.pandas_udf("lang_pred string, score double, rejected boolean")
    def of(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([model.predict(t) for t in texts], columns=["lang_pred", "score", "rejected"])

    kept = [c for c in docs.columns if c not in ("lang_pred", "score", "rejected")]
    return docs.withColumn("_said", of(text_of(text_col))).select(*kept, "_said.lang_pred", "_said.score", "_said.rejected")
