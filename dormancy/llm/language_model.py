"""A hidden Markov language model trained on a whole corpus, and exact text likelihoods.

Every word belongs to one of 256 classes, by its ending.  The hidden states
explain the order of the classes; a word's share of its class comes from counts
over the corpus.  The probability of a text is that of its class sequence, from
the scaled forward recursion, times those of its words within their classes.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dormancy.llm.corpus import keep, read_table
from dormancy.llm.postings import document_sums, postings
from dormancy.llm.tokenizing import slabs

CLASSES = 256
END_CLASS = CLASSES - 1
SEGMENT = 128
BATCH = 4096


def word_class(word: str) -> int:
    """The class of a word, from its last two characters."""
    return crc32(word[-2:].encode("utf-8", "surrogatepass")) % END_CLASS


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """The words of some texts, A-Z in lower case, between runs of ASCII white space."""
    parts = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    words, bounds = parts.flatten(), parts.offsets.to_numpy() - parts.offsets[0].as_py()
    real = pc.not_equal(words, "").to_numpy(zero_copy_only=False)
    return words.filter(pa.array(real)), np.concatenate([[0], np.cumsum(real)])[bounds]


@dataclass(frozen=True)
class HiddenMarkovModel:
    """Probabilities of the first state, of the next state, and of each class in a state."""

    first: np.ndarray
    following: np.ndarray
    emitted: np.ndarray

    def log_likelihoods(self, sequences: list[np.ndarray]) -> np.ndarray:
        """The exact natural log probability of each class sequence, whatever its length."""
        out = np.zeros(len(sequences))
        order = np.argsort([-len(s) for s in sequences], kind="stable")
        for at in range(0, len(order), BATCH):
            own = order[at : at + BATCH]
            seen, active = _side_by_side([sequences[i] for i in own])
            total = np.zeros(len(own))
            state = np.tile(self.first, (len(own), 1))
            for t, n in enumerate(active):
                state = (state[:n] @ self.following if t else state[:n]) * self.emitted.T[seen[t][:n]]
                scale = state.sum(axis=1)
                state /= scale[:, None]
                total[:n] += np.log(scale)
            out[own] = total
        return out

    def expected_counts(self, sequences: list[np.ndarray], continued: np.ndarray) -> np.ndarray:
        """Expected first states, state changes and emissions given the sequences, in one row of numbers.

        A sequence marked in ``continued`` goes on from an earlier one and repeats
        its last item, which counts only for the state change that follows.
        """
        states = len(self.first)
        first, pairs, emitted = np.zeros(states), np.zeros((states, states)), np.zeros((CLASSES, states))
        order = np.argsort([-len(s) for s in sequences], kind="stable")
        chances = self.emitted.T.astype(np.float32)
        following = self.following.astype(np.float32)
        usual = np.linalg.matrix_power(self.following, 1024).mean(axis=0)
        for at in range(0, len(order), BATCH):
            own = order[at : at + BATCH]
            seen, active = _side_by_side([sequences[i] for i in own])
            start = np.where(continued[own][:, None], usual, self.first).astype(np.float32)
            forward, scales = [], []
            for t, n in enumerate(active):
                now = (forward[-1][:n] @ following if t else start) * chances[seen[t][:n]]
                scales.append(now.sum(axis=1, keepdims=True))
                forward.append(now / scales[-1])
            backward = np.ones((active[-1], states), np.float32)
            for t in range(len(active) - 1, -1, -1):
                n = active[t]
                if len(backward) < n:
                    backward = np.concatenate([backward, np.ones((n - len(backward), states), np.float32)])
                likely = forward[t] * backward
                if not t:
                    likely[continued[own]] = 0
                for s in range(states):
                    emitted[:, s] += np.bincount(seen[t][:n], likely[:, s], CLASSES)
                if t:
                    ahead = chances[seen[t][:n]] * backward / scales[t]
                    pairs += (forward[t - 1][:n].T @ ahead) * following
                    backward = ahead @ following.T
            first += likely.sum(axis=0)
        return np.concatenate([first, pairs.ravel(), emitted.T.ravel()])

    @classmethod
    def from_counts(cls, counts: np.ndarray, states: int, smooth: float = 0.01) -> HiddenMarkovModel:
        """The most likely model for expected counts, slightly smoothed so that nothing is impossible."""
        first, pairs, emitted = np.split(counts + smooth, [states, states + states**2])
        pairs, emitted = pairs.reshape(states, states), emitted.reshape(states, CLASSES)
        return cls(first / first.sum(), pairs / pairs.sum(1, keepdims=True), emitted / emitted.sum(1, keepdims=True))


def _side_by_side(sequences: list[np.ndarray]) -> tuple[list[np.ndarray], list[int]]:
    """For each step, the classes of all sequences that reach it, given the longest first."""
    sizes = np.array([len(s) for s in sequences])
    flat, starts = np.concatenate(sequences), np.cumsum(sizes) - sizes
    active = np.searchsorted(-sizes, -np.arange(sizes[0]), "left").tolist()
    return [flat[starts[:n] + t] for t, n in enumerate(active)], active


def _class_sequences(batch: pa.RecordBatch, column: int) -> list[np.ndarray]:
    return [np.frombuffer(x.as_buffer(), np.uint8) for x in batch.column(column)]


def segments(sequences: list[np.ndarray], size: int = SEGMENT) -> tuple[list[np.ndarray], np.ndarray]:
    """Sequences in parts of ``size`` new items, and whether each part goes on from an earlier one.

    Such a part begins with the last item of the one before, so that no state
    change is lost.
    """
    cuts = [(s, at) for s in sequences for at in range(0, len(s), size)]
    return [s[max(0, at - 1) : at + size] for s, at in cuts], np.fromiter((at > 0 for _, at in cuts), bool, len(cuts))


def baum_welch(sequences: DataFrame, states: int = 8, rounds: int = 8, seed: int = 5) -> HiddenMarkovModel:
    """Train on a stored column of class sequences, ``classes`` (binary), by Baum-Welch.

    Each round sums the expected counts of all partitions in Spark; only one
    number per model parameter reaches the driver.  For training, a sequence is
    cut into segments of 128 that share one item with the segment before; first
    states are learned only where a text begins.
    """
    sequences = sequences.select("classes")
    spark = sequences.sparkSession

    def summed(model: HiddenMarkovModel | None) -> np.ndarray:
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = np.zeros(CLASSES if model is None else states + states**2 + states * CLASSES)
            for batch in chain.from_iterable(slabs(b, 0) for b in batches):
                whole = _class_sequences(batch, 0)
                if model is None:
                    total += np.bincount(np.concatenate(whole), minlength=CLASSES)
                else:
                    total += model.expected_counts(*segments(whole))
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array(total)], ["cell", "value"])

        counts = sequences.mapInArrow(run, "cell bigint, value double").groupBy("cell").agg(F.sum("value")).collect()
        out = np.zeros(CLASSES if model is None else states + states**2 + states * CLASSES)
        for cell, value in counts:
            out[cell] = value
        return out

    rng = np.random.default_rng(seed)
    emitted = (summed(None) + 0.01) * rng.gamma(2.0, size=(states, CLASSES))
    follow = np.eye(states) * 9 * states + 1
    model = HiddenMarkovModel.from_counts(
        np.concatenate([np.ones(states), follow.ravel(), (emitted / emitted.sum(1, keepdims=True)).ravel()]), states, 1e-9
    )
    for _ in range(rounds):
        model = HiddenMarkovModel.from_counts(summed(model), states)
    return model


def score_documents(documents: DataFrame, training: str = "training", states: int = 8, rounds: int = 8) -> DataFrame:
    """Word statistics and log10 probabilities of every document under a model of the training ones.

    Reads ``doc_id``, ``text`` and a boolean column ``training`` of a stored table.
    A text's tokens are its words and one end.  Returns ``doc_id, training,
    n_tokens, n_known, train_tokens, base_score, score``: the tokens seen in
    training, the size of the training text, and the log10 probabilities under
    smoothed token counts alone and under the whole model.  NULL texts count as
    empty; repeated rows are scored one by one.
    """
    prepared = documents.select("doc_id", "text", F.coalesce(training, F.lit(False)).alias("training"))
    marked = prepared.select(
        "doc_id", F.concat(F.when(F.col("training"), "+").otherwise("-"), F.coalesce("text", F.lit(""))).alias("text")
    )

    def split(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        return split_words(pc.utf8_slice_codeunits(texts, 1))

    def describe(texts: pa.Array, coded: pa.DictionaryArray, bounds: np.ndarray) -> tuple[list, list]:
        kinds = np.fromiter(map(word_class, coded.dictionary.to_pylist()), np.uint8, len(coded.dictionary))
        codes = coded.indices.to_numpy()
        every = np.insert(kinds[codes] if len(codes) else np.zeros(0, np.uint8), bounds[1:], END_CLASS)
        ends = (bounds + np.arange(len(bounds))).astype(np.int32)
        classes = pa.Array.from_buffers(pa.binary(), len(texts), [None, pa.py_buffer(ends), pa.py_buffer(every.tobytes())])
        learned = pc.starts_with(texts, "+").to_numpy(zero_copy_only=False)
        within = np.repeat(learned, np.diff(bounds))
        counts = np.bincount(codes[within], minlength=len(kinds)) if len(codes) else np.zeros(len(kinds))
        none = pa.nulls(len(texts), pa.int64())
        return (
            [pa.array(learned), classes, none, none],
            [pa.nulls(len(kinds), pa.bool_()), pa.nulls(len(kinds), pa.binary()), pa.array(kinds.astype(np.int64)), pa.array(counts.astype(np.int64))],
        )

    columns = "training boolean, classes binary, class bigint, learned bigint"
    found = keep(postings(marked, split, describe, columns), "words")
    texts, terms = found.where("term IS NULL"), found.where("term IS NOT NULL")
    counts = keep(terms.groupBy("term", "class").agg(F.sum("learned").alias("count")), "word-counts")
    learned = texts.where("training")
    ends = learned.count()
    shares = np.zeros((CLASSES, 2))
    shares[END_CLASS] = ends, min(ends, 1)
    for kind, n, distinct in counts.where("count > 0").groupBy("class").agg(F.sum("count"), F.count("*")).collect():
        shares[kind] = n, distinct
    total, vocabulary = shares.sum(axis=0)
    within = np.log10(shares[:, 0] + 0.5 * (shares[:, 1] + 1))
    model = baum_welch(learned, states, rounds)
    shared = found.sparkSession.sparkContext.broadcast((model, within))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, within = shared.value
        for batch in chain.from_iterable(slabs(b, 3) for b in batches):
            whole = _class_sequences(batch, 3)
            order = model.log_likelihoods(whole) / np.log(10) - [within[s].sum() for s in whole]
            sizes = pa.array([len(s) for s in whole], pa.int64())
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:3], sizes, pa.array(order)], ["row", "doc_id", "training", "n_tokens", "order_score"]
            )

    scored = texts.select("row", "doc_id", "training", "classes").mapInArrow(
        run, "row bigint, doc_id bigint, training boolean, n_tokens bigint, order_score double"
    )
    known = terms.select("row", "term", "places", "times").join(counts.select("term", "count"), "term")
    sums = document_sums(
        known, words=F.log10(F.col("count") + 0.5), n_known=F.when(F.col("count") > 0, 1).otherwise(0)
    )
    words = F.coalesce("words", F.lit(0.0)) + float(np.log10(ends + 0.5))
    return scored.join(sums, "row", "left").select(
        "doc_id",
        "training",
        "n_tokens",
        (F.coalesce("n_known", F.lit(0)) + int(ends > 0)).alias("n_known"),
        F.lit(int(total)).cast("bigint").alias("train_tokens"),
        (words - F.col("n_tokens") * float(np.log10(total + 0.5 * (vocabulary + 1)))).alias("base_score"),
        (words + F.col("order_score")).alias("score"),
    )


def document_likelihoods(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's likelihood under a model of four fifths of the corpus.

    Documents whose ``crc32(doc_id) mod 5`` is 1 are held out of training.
    """
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 1
    documents = read_table(spark, folder, "documents").withColumn("training", ~held_out)
    return score_documents(documents).withColumn("training", ~F.col("training")).withColumnRenamed("training", "held_out")
