"""Toxicity scores from a classifier that does not react to which group a sentence names.

A logistic model over the words of a text, and over their beginnings, which catch inflected forms.
Training texts that name a group are also seen with the name swapped for another of the same list;
the model is penalised for every change of score this makes. Naming a group then neither raises nor
lowers a score, and neutral mentions stay clean even if the labelled rows are biased.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faresight.llm.folds import held_out, training_sample
from faresight.llm.storage import documents
from faresight.llm.text_arrays import NOT_LETTERS, pieces, span_hashes, text_bytes, word_spans
from faresight.sources.tables import read_table

#: Words naming groups of people; a word is swapped for the next one of its list.
IDENTITY_TERMS = [
    "women men girls boys".split(),
    "christians muslims jews hindus buddhists atheists".split(),
    "christian muslim jewish hindu buddhist atheist".split(),
    "gay lesbian bisexual transgender straight".split(),
    "black white asian latino african european".split(),
    "immigrants refugees foreigners natives".split(),
    "frauen männer mädchen jungen".split(),
    "christen muslime juden hindus".split(),
    "femmes hommes filles garçons".split(),
    "chrétiens musulmans juifs hindous".split(),
    "mujeres hombres niñas niños".split(),
    "cristianos musulmanes judíos hindúes".split(),
]
TRAINING_ROWS = 6_000
THRESHOLD = 0.3
#: Beginnings of words used as features, in bytes, besides whole words.
STEMS = (4, 5, 6)
#: Features whose share differs between the classes by fewer standard errors are left out.
LEAST_EVIDENCE, LEAST_TEXTS = 5.0, 3
#: Of those, as many as differ most are kept.
MOST_FEATURES = 1000
SWAP_PENALTY, WEIGHT_PENALTY = 10.0, 0.3


@dataclass(frozen=True)
class ToxicityModel:
    """Sorted feature hashes, their weights, and the score of a text without any of them."""

    features: np.ndarray
    weights: np.ndarray
    bias: float

    def scores(self, column: pa.Array) -> np.ndarray:
        """A score from 0 to 1 for every text; NULL and empty texts get the same one."""
        data, bounds = text_bytes(column)
        total = np.full(len(column), self.bias)
        for i, j in pieces(bounds) if len(self.features) else ():
            text, feature = text_features(data[bounds[i] : bounds[j]], bounds[i : j + 1] - bounds[i])
            place = np.minimum(np.searchsorted(self.features, feature), len(self.features) - 1)
            hit = self.features[place] == feature
            both = np.unique(text[hit] * len(self.features) + place[hit])
            np.add.at(total, i + both // len(self.features), self.weights[both % len(self.features)])
        return 1 / (1 + np.exp(-total))


def text_features(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``(text number, feature)`` for every word and every beginning of a word."""
    lower, starts, stops, first = word_spans(data, bounds, NOT_LETTERS)
    if not len(starts):
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    text = np.repeat(np.arange(len(bounds) - 1), np.diff(first))
    size = stops - starts
    parts = [(text, span_hashes(lower, starts, size))]
    for stem in STEMS:
        long = np.flatnonzero(size > stem)
        kind = np.uint64(stem)  # the beginning of one word is another feature than a whole word
        parts.append((text[long], span_hashes(lower, starts[long], np.full(len(long), stem)) + kind))
    return np.concatenate([p[0] for p in parts]), np.concatenate([p[1] for p in parts])


def swap_identity(text: str, terms: list[list[str]] = IDENTITY_TERMS) -> str:
    """The text with every listed group name replaced by the next one of its list."""
    after = {w: group[(k + 1) % len(group)] for group in terms for k, w in enumerate(group)}
    out, word = [], ""
    for c in [*text, " "]:
        if c.isalpha():
            word += c
            continue
        out += [after.get(word.lower(), word), c]
        word = ""
    return "".join(out)[:-1]


def _presence(texts: list[str], features: np.ndarray) -> np.ndarray:
    data, bounds = text_bytes(pa.array(texts, pa.string()))
    out = np.zeros((len(texts), len(features)), np.float32)
    for i, j in pieces(bounds):
        text, feature = text_features(data[bounds[i] : bounds[j]], bounds[i : j + 1] - bounds[i])
        place = np.minimum(np.searchsorted(features, feature), len(features) - 1)
        hit = features[place] == feature
        out[i + text[hit], place[hit]] = 1
    return out


def _telling_features(texts: list[str], toxic: np.ndarray) -> np.ndarray:
    """Features whose share of texts differs clearly between toxic and other ones."""
    data, bounds = text_bytes(pa.array(texts, pa.string()))
    if not len(data):
        return np.zeros(0, np.uint64)
    seen = []
    for i, j in pieces(bounds):
        text, feature = text_features(data[bounds[i] : bounds[j]], bounds[i : j + 1] - bounds[i])
        order = np.lexsort((text, feature))
        text, feature = text[order], feature[order]
        new = np.ones(len(text), bool)
        new[1:] = (text[1:] != text[:-1]) | (feature[1:] != feature[:-1])
        seen.append((feature[new], toxic[i + text[new]].astype(np.float32)))
    feature, bad = (np.concatenate([s[k] for s in seen]) for k in (0, 1))
    del seen
    order = np.argsort(feature)
    feature, bad = feature[order], bad[order]
    heads = np.flatnonzero(np.concatenate([[True], feature[1:] != feature[:-1]]))
    known, n, n_bad = feature[heads], np.diff(np.append(heads, len(feature))), np.add.reduceat(bad, heads)
    p, q = toxic.sum(), len(toxic) - toxic.sum()
    share = n / len(toxic)
    error = np.sqrt(np.maximum(share * (1 - share), 1e-12) * (1 / p + 1 / q))
    evidence = np.abs(n_bad / p - (n - n_bad) / q) / error
    clear = np.flatnonzero((evidence >= LEAST_EVIDENCE) & (n >= LEAST_TEXTS))
    return known[np.sort(clear[np.argsort(-evidence[clear], kind="stable")[:MOST_FEATURES]])]


def fit_toxicity(texts: list[str], toxic: np.ndarray) -> ToxicityModel:
    """Train on labelled texts; without both classes every text gets the share of toxic ones."""
    toxic = np.asarray(toxic, float)
    share = (toxic.sum() + 0.5) / (len(toxic) + 1)
    constant = ToxicityModel(np.zeros(0, np.uint64), np.zeros(0), float(np.log(share / (1 - share))))
    if not 0 < toxic.sum() < len(toxic):
        return constant
    features = _telling_features(texts, toxic)
    if not len(features):
        return constant
    x = _presence(texts, features)
    swapped = [(i, s) for i, t in enumerate(texts) if (s := swap_identity(t)) != t]
    change = np.zeros((0, len(features)), np.float32)
    if swapped:
        change = x[[i for i, _ in swapped]] - _presence([s for _, s in swapped], features)
    weights, bias = np.zeros(len(features), np.float32), np.float32(constant.bias)
    # Gradient descent with the step set by the largest curvature of the three terms.
    curve = 0.25 * _largest_curvature(x) / len(x) + WEIGHT_PENALTY / len(x)
    if len(change):
        curve += SWAP_PENALTY * _largest_curvature(change) / len(change)
    ahead, momentum = weights.copy(), 1.0
    toxic = toxic.astype(np.float32)
    for _ in range(200):
        miss = 1 / (1 + np.exp(-(x @ ahead + bias))) - toxic
        slope = x.T @ miss / len(x) + WEIGHT_PENALTY / len(x) * ahead
        if len(change):
            slope += SWAP_PENALTY * (change.T @ (change @ ahead)) / len(change)
        new = ahead - slope / np.float32(curve)
        faster = (1 + (1 + 4 * momentum**2) ** 0.5) / 2
        ahead, weights, momentum = new + np.float32((momentum - 1) / faster) * (new - weights), new, faster
        bias -= 4 * miss.mean()
    return ToxicityModel(features, weights.astype(float), float(bias))


def _largest_curvature(x: np.ndarray) -> float:
    v = np.ones(x.shape[1], np.float32)
    for _ in range(20):
        v = x.T @ (x @ v)
        v /= np.float32(max(np.linalg.norm(v), 1e-12))
    return max(1.1 * float(np.linalg.norm(x @ v)) ** 2, 1e-6)


def toxicity_model(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> ToxicityModel:
    """Fit on at most ``rows`` rows of ``labels(doc_id, toxic)`` outside the held-out quarter."""
    sample = training_sample(docs, labels.select("doc_id", F.col("toxic").alias("label")), rows).toArrow()
    sample = sample.sort_by("doc_id")
    return fit_toxicity(sample.column("text").to_pylist(), (sample.column("label").to_numpy() > 0).astype(float))


def with_toxicity(docs: DataFrame, model: ToxicityModel, column: str = "toxicity") -> DataFrame:
    """``docs`` with a score from 0 to 1 of its ``text`` in a new column.

    Whole texts are scored; NULL and empty ones get the score of a text without telling words.
    A column that already has the new name is replaced.
    """

    @F.arrow_udf("double")
    def score(text: pa.Array) -> pa.Array:
        return pa.array(model.scores(text))

    return docs.withColumn(column, score("text"))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """A toxicity score for every document, learnt from three quarters of the labelled ones."""
    docs = documents(spark, data_dir)
    scored = with_toxicity(docs.select("doc_id", "text"), toxicity_model(docs, read_table(spark, data_dir, "labels")), "score")
    return scored.select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted")
    )
