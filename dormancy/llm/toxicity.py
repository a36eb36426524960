"""Toxicity scores of texts from a string-kernel support vector machine.

The kernel compares words by their common subsequences of three characters,
where each character skipped costs a factor, so an insult with inserted or
missing characters stays close to the plain one.  The machine works on Nyström
features, the kernel values against a few landmark words.  Texts are labelled as
a whole; training finds the words to blame by itself.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dormancy.llm.corpus import read_table
from dormancy.llm.tokenizing import numbered_words, slabs

DECAY = 0.4
REACH = 5
LETTERS = 64
WINDOW = 30
TOP = 3
STEPS = [(j, k, DECAY ** (k + 1)) for k in range(2, REACH + 1) for j in range(1, k)]
NOT_LETTERS = re.compile(r"[\W\d_]+")


def plain_word(part: str) -> str:
    """A part of a text in lower case, without anything but letters."""
    return NOT_LETTERS.sub("", part).lower()


def _coded(words: list[str]) -> np.ndarray:
    """One row of letter codes per word, with marks for its start and end, then zeros."""
    width = max(map(len, words), default=0)
    points = np.frombuffer("".join(w.ljust(width, "\0") for w in words).encode("utf-32-le", "surrogatepass"), "<u4")
    points = points.reshape(len(words), width).astype(np.int64)
    codes = np.where((points >= 97) & (points <= 122), points - 96, 27 + points % 35)
    codes[points == 0] = 0
    out = np.zeros((len(words), width + 2), np.int64)
    out[:, 0] = 62
    out[:, 1:-1] = codes
    out[np.arange(len(words)), np.fromiter(map(len, words), np.int64, len(words)) + 1] = 63
    return out


def _triples(codes: np.ndarray) -> Iterator[tuple[np.ndarray, float]]:
    """Numbers of the three-letter subsequences of each row, with their weight."""
    for j, k, weight in STEPS:
        n = codes.shape[1] - k
        if n > 0:
            yield (codes[:, :n] * LETTERS + codes[:, j : j + n]) * LETTERS + codes[:, k:], weight


def _norm(codes: np.ndarray) -> np.ndarray:
    """The length of each row's subsequence weights, by which kernel values are scaled."""
    size = (codes > 0).sum(axis=1)
    return np.sqrt(sum(np.maximum(size - k, 0) * weight**2 for _, k, weight in STEPS)) + 1e-9


def subsequence_sums(words: list[str], table: np.ndarray, rows: np.ndarray | None = None) -> np.ndarray:
    """For each word, the sum of a table's rows over its subsequences, scaled to the word's length.

    ``rows`` gives the row of each subsequence where the table does not hold one
    for every subsequence.  With the vectors of other words as the table's
    columns, these are the kernel values against them.
    """
    out = np.zeros((len(words), *table.shape[1:]), np.float32)
    order = np.argsort(np.fromiter(map(len, words), np.int64, len(words)), kind="stable")
    block = 4096 if table.ndim == 1 else 512
    for at in range(0, len(order), block):
        own = order[at : at + block]
        codes = _coded([words[i] for i in own])
        total = np.zeros((len(own), *table.shape[1:]), np.float32)
        for index, weight in _triples(codes):
            total += weight * table[index if rows is None else rows[index]].sum(axis=1)
        out[own] = (total.T / _norm(codes)).T
    return out


def subsequence_vectors(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The subsequence weights of each word as a column, and the row of each possible subsequence.

    Only subsequences of these words have rows of their own; all others, and
    those that padding takes part in, share the first row, which is zero.
    """
    codes = _coded(words)
    triples = [(index, weight) for index, weight in _triples(codes)]
    found = np.unique(np.concatenate([index.ravel() for index, _ in triples]))
    found = found[found % LETTERS > 0]
    rows = np.zeros(LETTERS**3, np.int32)
    rows[found] = np.arange(1, len(found) + 1)
    table = np.zeros((len(found) + 1, len(words)), np.float32)
    for index, weight in triples:
        np.add.at(table, (rows[index], np.arange(len(words))[:, None]), weight)
    table[0] = 0
    table /= _norm(codes).astype(np.float32)
    return table, rows


def word_windows(words: list[str]) -> tuple[list[str], np.ndarray]:
    """Each word in windows of at most 30 letters that overlap, and the number of each window's word."""
    windows = [(i, w[at : at + WINDOW]) for i, w in enumerate(words) for at in range(0, max(1, len(w) - 9), 20)]
    return [w for _, w in windows], np.fromiter((i for i, _ in windows), np.int64, len(windows))


def _margins(x: np.ndarray, y: np.ndarray, weight: np.ndarray, ridge: float = 1.0) -> np.ndarray:
    """Weights of a linear support vector machine with squared hinge loss, by Newton steps."""
    w = np.zeros(x.shape[1])
    for _ in range(30):
        square, aim = ridge * np.eye(len(w)), np.zeros(len(w))
        for at in range(0, len(x), 16384):
            a, b, c = x[at : at + 16384], y[at : at + 16384], weight[at : at + 16384]
            inside = b * (a @ w) < 1
            a = a[inside].astype(np.float64)
            scaled = (a * c[inside][:, None]).T
            square += scaled @ a
            aim += scaled @ b[inside]
        new = np.linalg.solve(square, aim)
        if np.allclose(new, w, atol=1e-6):
            break
        w = new
    return w


def _logistic(x: np.ndarray, y: np.ndarray, weight: np.ndarray, ridge: float = 1e-2) -> np.ndarray:
    """Weights of a logistic regression, by Newton steps; none but the last, the offset, is negative."""
    w = np.zeros(x.shape[1])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        step = np.linalg.solve(
            (x * (weight * p * (1 - p))[:, None]).T @ x + ridge * np.eye(len(w)), x.T @ (weight * (y - p)) - ridge * w
        )
        w += np.clip(step, -5, 5)
        if np.abs(step).max() < 1e-6:
            break
    used = np.append(w[:-1] > 0, True)
    if used.all():
        return w
    out = np.zeros(len(w))
    out[used] = _logistic(x[:, used], y, weight, ridge)
    return out


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted scorer: the machine's weight per subsequence, its offset and the text-level weights."""

    table: np.ndarray
    offset: float
    levels: np.ndarray

    def word_margins(self, words: list[str]) -> np.ndarray:
        """The machine's decision value of each word; longer words count by their worst window."""
        windows, owner = word_windows(words)
        out = np.full(len(words), -np.inf, np.float32)
        if windows:
            np.maximum.at(out, owner, subsequence_sums(windows, self.table))
        return out + self.offset

    def score(self, top: np.ndarray) -> np.ndarray:
        """Probabilities from the highest word margins of each text."""
        return 1 / (1 + np.exp(-np.clip(_features(top) @ self.levels, -30, 30)))


def _features(top: np.ndarray) -> np.ndarray:
    return np.column_stack([np.clip(top, -2, 2), np.ones(len(top))])


def text_words(texts: pa.Array) -> tuple[list[str], np.ndarray, np.ndarray]:
    """The distinct words of some texts, the words of all texts by number, and where each text's end.

    Letters written one by one with spaces between them also count together, as
    one more word of the text.
    """
    words, codes, bounds = numbered_words(texts, plain_word)
    number = {word: i for i, word in enumerate(words)}
    single = np.fromiter((len(word) == 1 for word in words), bool, len(words))[codes]
    edges = np.flatnonzero(np.diff(np.concatenate([[0], single.astype(np.int8), [0]])))
    extra, at = [], []
    for first, last in edges.reshape(-1, 2).tolist():
        cuts = [first, *bounds[(bounds > first) & (bounds < last)].tolist(), last] if last - first >= 4 else []
        for a, b in zip(cuts, cuts[1:]):
            if b - a >= 4:
                extra.append(number.setdefault("".join(words[i] for i in codes[a:b]), len(number)))
                at.append(a)
    if extra:
        bounds = bounds + np.searchsorted(np.array(at), bounds, "left")
        codes = np.insert(codes, at, extra)
    return list(number), codes, bounds


def top_margins(margins: np.ndarray, codes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """The highest margins among the words of each text, padded with -2."""
    out = np.full((len(bounds) - 1, TOP), -2.0)
    values = margins[codes]
    for i, (first, last) in enumerate(zip(bounds.tolist(), bounds[1:].tolist())):
        best = np.sort(values[first:last])[-TOP:] if last - first < 64 else np.sort(np.partition(values[first:last], -TOP)[-TOP:])
        out[i, : len(best)] = best[::-1]
    return out


def fit(texts: list[str], toxic: np.ndarray, share: float | None = None, landmarks: int = 96, seed: int = 7) -> ToxicityModel:
    """Train on texts labelled as a whole.

    Each toxic text blames one of its words, at first the one most typical of
    toxic texts and then the one with the highest margin, until the choice
    settles; words found in many toxic texts and hardly any clean one are always
    blamed.  All words of clean texts are negatives.  Long words count by their
    windows, here as in scoring.  A third of the texts is
    kept aside to learn how the highest margins of a text turn into its
    probability.  ``share`` is the share of toxic texts to expect, by default as
    in the sample.  Without texts of both labels every text scores 0.
    """
    toxic = np.asarray(toxic, bool)
    model = ToxicityModel(np.zeros(LETTERS**3, np.float32), -1.0, np.array([0.0] * TOP + [-30.0]))
    if toxic.all() or not toxic.any():
        return model
    words, codes, bounds = text_words(pa.array(texts, pa.string()))
    rng = np.random.default_rng(seed)
    windows, owner = word_windows(words)
    of_word = np.split(np.arange(len(windows)), np.searchsorted(owner, np.arange(1, len(words))))
    none = [np.zeros(0, np.int64)]
    sets = [np.concatenate(none + [of_word[i] for i in np.unique(codes[a:b])]) for a, b in zip(bounds, bounds[1:])]
    aside = (np.arange(len(texts)) % 3 == 2) if toxic.sum() >= 30 else np.zeros(len(texts), bool)
    bad = [s for s, t, x in zip(sets, toxic, aside) if t and not x and len(s)]
    clean = [s for s, t, x in zip(sets, toxic, aside) if not t and not x and len(s)]
    if not bad or not clean:
        return model
    in_bad = np.bincount(np.concatenate(bad), minlength=len(windows))
    in_clean = np.bincount(np.concatenate(clean), minlength=len(windows))
    typical = np.log((in_bad + 0.5) / (len(bad) + 1)) - np.log((in_clean + 0.5) / (len(clean) + 1))
    negative = rng.permutation(np.flatnonzero(in_clean))
    proven = np.flatnonzero((in_bad >= max(3, len(bad) / 50)) & (typical >= 3))
    proven = np.repeat(proven, in_bad[proven])
    blamed = np.concatenate([[s[np.argmax(typical[s])] for s in bad], proven]).astype(np.int64)
    names, often = np.unique(blamed, return_counts=True)
    marks = [*names[np.argsort(-often, kind="stable")][: landmarks * 2 // 3], *negative[: landmarks // 3]]
    vectors, rows = subsequence_vectors([windows[i] for i in marks])
    values, basis = np.linalg.eigh((vectors.T @ vectors).astype(np.float64))
    kept = values > 1e-4 * values.max()
    root = basis[:, kept] / np.sqrt(values[kept])
    wanted = np.unique(np.concatenate([negative, *bad]))
    place = np.zeros(len(windows), np.int64)
    place[wanted] = np.arange(len(wanted))
    features = subsequence_sums([windows[i] for i in wanted], vectors, rows) @ root.astype(np.float32)
    features = np.column_stack([features, np.ones(len(features), np.float32)])
    for _ in range(8):
        x = np.concatenate([features[place[blamed]], features[place[negative]]])
        y = np.repeat([1.0, -1.0], [len(blamed), len(negative)])
        w = _margins(x, y, np.repeat([1.0, 3 * len(blamed) / len(negative)], [len(blamed), len(negative)]))
        margin = features @ w
        again = np.concatenate([[s[np.argmax(margin[place[s]])] for s in bad], proven]).astype(np.int64)
        if (again == blamed).all():
            break
        blamed = again
    table = (vectors @ (root @ w[:-1])).astype(np.float32)[rows]
    model = ToxicityModel(table, float(w[-1]), model.levels)
    held = aside if aside.any() else ~aside
    top = top_margins(model.word_margins(words), codes, bounds)[held]
    y = toxic[held].astype(float)
    share = y.mean() if share is None else share
    weight = np.where(y == 1, share / max(y.mean(), 1e-9), (1 - share) / max(1 - y.mean(), 1e-9))
    return ToxicityModel(model.table, model.offset, _logistic(_features(top), y, weight))


def train(documents: DataFrame, labels: DataFrame, per_label: int = 1500) -> ToxicityModel:
    """Fit on labelled documents, at most ``per_label`` toxic and as many clean ones.

    ``labels`` has ``doc_id`` and ``toxic`` (0 or 1).  The sample is the rows with
    the smallest hash of ``doc_id``, so it is the same in every run.  An id that
    occurs more than once counts once, as toxic if any of its labels says so.
    """
    known = labels.where("doc_id IS NOT NULL AND toxic IS NOT NULL").select("doc_id", (F.col("toxic") == 1).alias("toxic"))
    share = known.agg(F.avg(F.col("toxic").cast("double"))).first()[0]
    drawn = [
        known.where(F.col("toxic") == flag).orderBy(F.xxhash64("doc_id"), "doc_id").limit(per_label)
        for flag in (True, False)
    ]
    sample = F.broadcast(drawn[0].unionByName(drawn[1]))
    texts = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).join(sample, "doc_id")
    texts = texts.groupBy("doc_id").agg(F.min("text").alias("text"), F.max("toxic").alias("toxic"))
    rows = sorted(texts.select(F.xxhash64("doc_id").alias("at"), "text", "toxic").collect())
    return fit([r.text for r in rows], np.array([r.toxic for r in rows], bool), share)


def with_toxicity(documents: DataFrame, model: ToxicityModel, name: str = "toxicity") -> DataFrame:
    """``documents`` with the probability that their ``text`` is toxic; NULL texts count as empty."""
    shared = documents.sparkSession.sparkContext.broadcast(model)
    fields = documents.columns

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for slab in chain.from_iterable(slabs(batch, len(fields)) for batch in batches):
            words, codes, bounds = text_words(slab.column(len(fields)))
            top = top_margins(shared.value.word_margins(words), codes, bounds)
            columns = [*slab.columns[: len(fields)], pa.array(shared.value.score(top))]
            yield pa.RecordBatch.from_arrays(columns, [*fields, name])

    schema = documents.select("*", F.lit(0.0).alias(name)).schema
    return documents.select("*", F.coalesce("text", F.lit("")).alias("__text")).mapInArrow(run, schema)


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's toxicity; a fifth of the labels is held out of training.

    The labels of documents whose ``crc32(doc_id) mod 5`` is 0 are never learned.
    """
    documents = read_table(spark, folder, "documents").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    model = train(documents, read_table(spark, folder, "labels").where(~held_out))
    rows = documents.select("doc_id", held_out.alias("held_out"), "text")
    scored = with_toxicity(rows, model, "score")
    return scored.select("doc_id", "held_out", "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
