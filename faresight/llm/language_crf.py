"""Language of every word, and of whole texts, by a linear-chain conditional random field.

A word is scored for each language by its character sequences, beginnings and endings (sequences
that take in the blank before or after it) and, if it is frequent, by itself. Learned transitions
between neighbouring words then settle what single words leave open: forward-backward gives each
word's probability of each language. Chains are runs of up to 64 words. The field is trained on
chains stitched together from texts of different languages, so it expects languages to change
within a text.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faresight.llm.folds import held_out, training_sample
from faresight.llm.storage import documents
from faresight.llm.text_arrays import NOT_LETTERS, pieces, span_hashes, text_bytes, word_spans

UNDETERMINED = "und"
TRAINING_ROWS = 2_000
CHAIN_WORDS = 64
#: Words taken from one text before a training chain may change to another, on average.
RUN_WORDS = 12
TABLE_BITS = 16
LEXICON_WORDS = 4096
EPOCHS, CHAINS_EACH, STEP, DECAY = 3, 256, 0.08, 1e-5
_SPREAD = np.uint32(0x9E3779B1)


def _grams(lower: np.ndarray) -> list[np.ndarray]:
    """Table rows of the three- and four-byte sequences from each position on."""
    b = np.concatenate([np.where(NOT_LETTERS[lower], 32, lower), np.full(4, 32)]).astype(np.uint32)
    n = len(lower)
    three = b[:n] | b[1 : n + 1] << np.uint32(8) | b[2 : n + 2] << np.uint32(16)
    four = three | b[3 : n + 3] << np.uint32(24)
    return [(x * _SPREAD >> np.uint32(32 - TABLE_BITS)).astype(np.int64) for x in (three, four ^ np.uint32(0x5BD1E995))]


@dataclass
class LanguageField:
    """Weights per language of character sequences and frequent words, and of transitions."""

    languages: list[str]
    grams: np.ndarray
    lexicon: np.ndarray
    words: np.ndarray
    transitions: np.ndarray

    def _features(self, data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, ...]:
        """Sequence rows, the range each word covers in them, its place in the lexicon, text starts.

        ``data`` must begin with a blank and part texts by blanks.
        """
        lower, starts, stops, first = word_spans(data, bounds, NOT_LETTERS)
        rows = _grams(lower)
        hashes = span_hashes(lower, starts, stops - starts) if len(starts) else np.zeros(0, np.uint64)
        place = np.minimum(np.searchsorted(self.lexicon, hashes), max(len(self.lexicon) - 1, 0))
        known = self.lexicon[place] == hashes if len(self.lexicon) else np.zeros(len(hashes), bool)
        return rows, starts - 1, stops, np.where(known, place, -1), first

    def _emissions(self, rows: list[np.ndarray], start: np.ndarray, stop: np.ndarray, place: np.ndarray) -> np.ndarray:
        score = np.where(place[:, None] >= 0, self.words[place], 0) if len(self.words) else np.zeros((len(start), len(self.languages)))
        for size, row in zip((3, 4), rows, strict=True):
            # Sequences from the blank before the word to the one after it.
            ends = np.maximum(stop + 2 - size, start + 1)
            pairs = np.stack([start, ends], axis=1).ravel()
            score = score + np.add.reduceat(self.grams[row], pairs, axis=0)[::2]
        return score

    def _posteriors(self, score: np.ndarray, real: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Forward-backward over chains: scores ``(chain, word, language)``, ``real`` marks words.

        Returns the words' probabilities and the scaled messages that they come from.
        """
        local = np.exp(score - score.max(axis=2, keepdims=True))
        move = np.exp(self.transitions)
        ahead, back = np.ones_like(local), np.ones_like(local)
        ahead[:, 0] = local[:, 0] / local[:, 0].sum(axis=1, keepdims=True)
        for t in range(1, score.shape[1]):
            step = ahead[:, t - 1] @ move * local[:, t]
            ahead[:, t] = step / step.sum(axis=1, keepdims=True)
        for t in range(score.shape[1] - 2, -1, -1):
            step = (back[:, t + 1] * local[:, t + 1]) @ move.T
            back[:, t] = np.where(real[:, t + 1, None], step / step.sum(axis=1, keepdims=True), 1)
        both = ahead * back
        return both / both.sum(axis=2, keepdims=True), ahead, back * local

    def _chained(self, data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each word's language probabilities in text order, and each text's first word."""
        rows, start, stop, place, first = self._features(data, bounds)
        if not len(start):
            return np.zeros((0, len(self.languages))), first
        score = self._emissions(rows, start, stop, place)
        counts = np.diff(first)
        chains = -(-counts // CHAIN_WORDS)
        base = (np.cumsum(chains) - chains) * CHAIN_WORDS
        at = np.arange(len(score)) + np.repeat(base - first[:-1], counts)
        padded = np.zeros((int(chains.sum()) * CHAIN_WORDS, len(self.languages)), np.float32)
        padded[at] = score
        real = np.zeros(len(padded), bool)
        real[at] = True
        shape = (-1, CHAIN_WORDS, len(self.languages))
        found, _, _ = self._posteriors(padded.reshape(shape), real.reshape(-1, CHAIN_WORDS))
        return found.reshape(len(padded), -1)[at], first

    def shares(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Mean word probability of each language, and how often the likeliest one changes, by text.

        Texts without a letter have shares of 0.
        """
        column = pc.fill_null(column, "")
        data, bounds = text_bytes(pc.binary_join_element_wise(" ", column, " ", ""))
        shares, changes = np.zeros((len(column), len(self.languages))), np.zeros(len(column), np.int64)
        for i, j in pieces(bounds):
            found, first = self._chained(data[bounds[i] : bounds[j]], bounds[i : j + 1] - bounds[i])
            full = np.flatnonzero(np.diff(first))
            if len(full):
                shares[i + full] = np.add.reduceat(found, first[full], axis=0) / np.diff(first)[full, None]
                best = found.argmax(axis=1)
                change = np.append(0, np.cumsum(best[1:] != best[:-1]))
                changes[i + full] = change[first[full + 1] - 1] - change[first[full]]
        for i in np.flatnonzero(shares.any(axis=1)):
            text = column[int(i)].as_py() if not _has_letter(data[bounds[i] : bounds[i + 1]]) else "a"
            if not any(c.isalpha() for c in text):
                shares[i], changes[i] = 0, 0
        return shares, changes

    def label_words(self, text: str) -> list[tuple[str, str]]:
        """The words of one text, each with its likeliest language."""
        data, bounds = text_bytes(pa.array([f" {text} "]))
        found, _ = self._chained(data, bounds)
        _, starts, stops, _ = word_spans(data, bounds, NOT_LETTERS)
        raw = data.tobytes()
        names = (self.languages[k] for k in found.argmax(axis=1))
        return [(raw[a:b].decode(), name) for a, b, name in zip(starts, stops, names, strict=True)]


def _has_letter(data: np.ndarray) -> bool:
    return bool((~NOT_LETTERS[data] & (data < 128)).any())


def _stitched(texts: list[list[str]], labels: np.ndarray, random: np.random.Generator) -> tuple[list[str], np.ndarray]:
    """Cut texts into runs of words and shuffle the runs into one long code-switched sequence."""
    runs = []
    for words, label in zip(texts, labels, strict=True):
        cuts = np.cumsum(random.geometric(1 / RUN_WORDS, 1 + 2 * len(words) // RUN_WORDS))
        for a, b in zip([0, *cuts], [*cuts, len(words)], strict=True):
            if a < len(words) and a < b:
                runs.append((words[a:b], label))
    order = random.permutation(len(runs))
    flat = [w for k in order for w in runs[k][0]]
    return flat, np.repeat([runs[k][1] for k in order], [len(runs[k][0]) for k in order]).astype(int)


def fit_languages(texts: list[str], languages: list[str], seed: int = 7) -> LanguageField:
    """Train on texts of one language each, by gradient steps on the chains' conditional likelihood."""
    names = sorted(set(languages))
    k = len(names)
    random = np.random.default_rng(seed)
    blank = str.maketrans({c: " " for c in range(128) if NOT_LETTERS[c]})
    split = [t.translate(blank).split() for t in texts]
    counts: dict[str, int] = {}
    for words in split:
        for w in words:
            counts[w.lower()] = counts.get(w.lower(), 0) + 1
    frequent = sorted(counts, key=lambda w: (-counts[w], w))[:LEXICON_WORDS]
    data, bounds = text_bytes(pa.array(frequent, pa.string()))
    lexicon = np.unique(span_hashes(data, bounds[:-1], np.diff(bounds))) if frequent else np.zeros(0, np.uint64)
    field = LanguageField(
        names, np.zeros((1 << TABLE_BITS, k), np.float32), lexicon, np.zeros((len(lexicon), k), np.float32), np.zeros((k, k), np.float32)
    )
    labels = np.array([names.index(x) for x in languages], int)
    squares = [np.full_like(w, 1e-6) for w in (field.grams, field.words, field.transitions)]
    for _ in range(EPOCHS if k > 1 else 0):
        flat, truth = _stitched(split, labels, random)
        for a in range(0, len(flat) - CHAIN_WORDS + 1, CHAINS_EACH * CHAIN_WORDS):
            n = min(CHAINS_EACH, (len(flat) - a) // CHAIN_WORDS) * CHAIN_WORDS
            data, bounds = text_bytes(pa.array([" " + " ".join(flat[a : a + n]) + " "]))
            rows, start, stop, place, _ = field._features(data, bounds)
            if len(start) != n:  # a word with no letter in it, such as a lone dash
                continue
            score = field._emissions(rows, start, stop, place).reshape(-1, CHAIN_WORDS, k)
            found, ahead, back = field._posteriors(score, np.ones(score.shape[:2], bool))
            right = np.eye(k)[truth[a : a + n]].reshape(found.shape)
            miss = (found - right).reshape(n, k)
            grams = np.zeros_like(field.grams)
            for size, row in zip((3, 4), rows, strict=True):
                length = np.maximum(stop + 2 - size, start + 1) - start
                inside = np.repeat(start - np.cumsum(length) + length, length) + np.arange(length.sum())
                for c in range(k):
                    grams[:, c] += np.bincount(row[inside], np.repeat(miss[:, c], length), len(grams))
            words = np.stack([np.bincount(place[place >= 0], miss[place >= 0, c], len(lexicon)) for c in range(k)], 1)
            pair = ahead[:, :-1, :, None] * np.exp(field.transitions) * back[:, 1:, None, :]
            pair /= pair.sum(axis=(2, 3), keepdims=True)
            moves = pair.sum(axis=(0, 1)) - np.einsum("cti,ctj->ij", right[:, :-1], right[:, 1:])
            for weight, slope, total in zip((field.grams, field.words, field.transitions), (grams, words, moves), squares, strict=True):
                slope = slope / n + DECAY * weight
                total += slope**2
                weight -= (STEP * slope / np.sqrt(total)).astype(np.float32)
    return field


def language_field(docs: DataFrame, rows: int = TRAINING_ROWS) -> LanguageField:
    """Fit on at most ``rows`` documents with a language, outside the held-out quarter."""
    labels = docs.select("doc_id", F.col("lang").alias("label"))
    sample = training_sample(docs, labels, rows).toArrow().sort_by("doc_id")
    return fit_languages([t or "" for t in sample.column("text").to_pylist()], sample.column("label").to_pylist())


def with_language(docs: DataFrame, field: LanguageField, column: str = "language") -> DataFrame:
    """``docs`` with a new column ``struct<lang, score, changes>`` read off its whole ``text``.

    ``lang`` is the language of the largest share of the words and ``score`` that share, from the
    words' probabilities; ``changes`` counts changes of language between neighbouring words. A text
    that is NULL or has no letter is ``und`` with a score of 0. An existing column is replaced.
    """

    @F.arrow_udf("lang string, score double, changes long")
    def judge(text: pa.Array) -> pa.Array:
        lang = np.full(len(text), UNDETERMINED, object)
        score, changes = np.zeros(len(text)), np.zeros(len(text), np.int64)
        if field.languages:
            shares, changes = field.shares(text)
            score = np.minimum(shares.max(axis=1), 1.0)
            lang = np.where(score > 0, np.array(field.languages, object)[shares.argmax(axis=1)], UNDETERMINED)
        columns = [pa.array(lang, pa.string()), pa.array(score), pa.array(changes)]
        return pa.StructArray.from_arrays(columns, ["lang", "score", "changes"])

    return docs.withColumn(column, judge("text"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learnt from three quarters of the labelled ones."""
    docs = documents(spark, data_dir)
    found = with_language(docs.select("doc_id", "text"), language_field(docs))
    return found.select(
        "doc_id",
        held_out(F.col("doc_id")).alias("held_out"),
        F.col("language.lang").alias("lang_pred"),
        F.col("language.score").alias("score"),
        F.col("language.changes").alias("n_changes"),
    )
