"""Toxicity of a text by a convolutional classifier over hashed word embeddings.

Filters of width one, two and three slide over the embeddings of a text's
words; the strongest response of each filter anywhere in the text feeds a
logistic output. The network learns from every labelled text: the texts are
dealt into parts, each task trains a copy of the network on its part, and after
each pass the copies are averaged. A third of the texts is held back to choose,
for every language, the output above which a text counts as toxic; the language
is read off the text itself. Scores are shifted so that this threshold is 0.5
everywhere.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..operators.joins import broadcast_if_small
from ..session import shared_dir
from .language import LanguageModel
from .stored import stored
from .words import word_hashes

BUCKETS = 1 << 16
DIMENSIONS = 16
FILTERS = 24
WIDTHS = (1, 2, 3)
# Labelled texts that one copy of the network learns from in a pass.
PART_TEXTS = 10_000
BATCH_TEXTS = 16
RATE = 0.05
_PIECE = 1 << 16
# Outputs are counted in steps of this size, up to the highest on both sides, to choose thresholds.
_STEP = 1 / 1024
_HIGHEST = 64
# Weights are averaged as integers in this unit, so that the order of the sum doesn't matter.
_UNIT = 1 << 30


def features(text: bytes | None) -> np.ndarray:
    """Embedding row of every word; row 0 stands before and after the text and for a text without words."""
    words = word_hashes(text, lower=True, punctuation=True)
    padded = np.zeros(len(words) + 2 * (max(WIDTHS) - 1), dtype=np.int32)
    padded[max(WIDTHS) - 1 : len(words) + max(WIDTHS) - 1] = words % np.uint64(BUCKETS - 1) + np.uint64(1)
    return padded


def _parts(values: np.ndarray) -> tuple[np.ndarray, list[np.ndarray], np.ndarray, np.ndarray, np.ndarray]:
    """Embeddings, filters, offsets, weights and output offset of a network, as views of its table of values."""
    rest, filters, at = values[BUCKETS:].ravel(), [], 0
    for width in WIDTHS:
        n = width * DIMENSIONS * FILTERS
        filters.append(rest[at : at + n].reshape(width, DIMENSIONS, FILTERS))
        at += n
    n = len(WIDTHS) * FILTERS
    return values[:BUCKETS], filters, rest[at : at + n], rest[at + n : at + 2 * n], rest[at + 2 * n : at + 2 * n + 1]


# Rows of the table of values: one for every embedding, then all other numbers.
_ROWS = BUCKETS + math.ceil((sum(WIDTHS) * DIMENSIONS * FILTERS + 2 * len(WIDTHS) * FILTERS + 1) / DIMENSIONS)


@dataclass
class ToxicityModel:
    """Weights of the network and each language's threshold."""

    embeddings: np.ndarray
    filters: list[np.ndarray]  # one (width, dimensions, filters) array for each width
    offsets: np.ndarray
    weights: np.ndarray
    offset: np.ndarray  # a single number
    thresholds: dict[str, float] = field(default_factory=dict)
    threshold: float = 0.0

    def strongest(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each filter's highest response over the whole text, and where it begins."""
        most = np.full((len(WIDTHS), FILTERS), -np.inf, dtype=np.float32)
        where = np.zeros((len(WIDTHS), FILTERS), dtype=np.int64)
        overlap = max(WIDTHS) - 1
        for start in range(0, len(words) - overlap, _PIECE):
            rows = self.embeddings[words[start : start + _PIECE + overlap]]
            for k, width in enumerate(WIDTHS):
                n = len(rows) - width + 1
                response = sum(rows[j : j + n] @ self.filters[k][j] for j in range(width))
                at = response.argmax(axis=0)
                value = response[at, np.arange(FILTERS)]
                where[k] = np.where(value > most[k], at + start, where[k])
                most[k] = np.maximum(most[k], value)
        return most.ravel() + self.offsets, where

    def output(self, words: np.ndarray) -> float:
        return float(np.maximum(self.strongest(words)[0], 0) @ self.weights + self.offset[0])

    def score(self, words: np.ndarray, lang: str) -> float:
        """Toxicity from 0 to 1; 0.5 is the threshold of the text's language."""
        return float(1 / (1 + np.exp(np.clip(self.thresholds.get(lang, self.threshold) - self.output(words), -500, 500))))


def untrained(seed: int = 7) -> np.ndarray:
    """Values that a network starts from."""
    rng = np.random.default_rng(seed)
    values = np.zeros((_ROWS, DIMENSIONS), np.float32)
    embeddings, filters, _, weights, _ = _parts(values)
    embeddings[:] = rng.normal(0, 0.1, embeddings.shape)
    for x in filters:
        x[:] = rng.normal(0, 0.3, x.shape)
    weights[:] = rng.normal(0, 0.1, weights.shape)
    return values


def learn(values: np.ndarray, squares: np.ndarray, texts: list[np.ndarray], labels: np.ndarray, balance: dict[int, float]) -> None:
    """One step of Adagrad on a few texts; ``squares`` sums the squared slopes of ``values``, and ``balance`` weighs the classes."""
    model, past = ToxicityModel(*_parts(values)), _parts(squares)
    slopes = [np.zeros_like(x) for x in (*model.filters, model.offsets, model.weights, model.offset)]
    touched, changes = [], []
    for text, label in zip(texts, labels.tolist()):
        pooled, where = model.strongest(text)
        active = np.maximum(pooled, 0)
        output = float(active @ model.weights + model.offset[0])
        error = (1 / (1 + math.exp(-min(30.0, max(-30.0, output)))) - label) * balance[label] / len(texts)
        slopes[-1] += error
        slopes[-2] += error * active
        back = (error * model.weights * (pooled > 0)).astype(np.float32)
        slopes[-3] += back
        for k, width in enumerate(WIDTHS):
            own = back[k * FILTERS : (k + 1) * FILTERS]
            for j in range(width):
                words = text[where[k] + j]
                slopes[k][j] += model.embeddings[words].T * own
                touched.append(words)
                changes.append((model.filters[k][j] * own).T)
    words, at = np.unique(np.concatenate(touched), return_inverse=True)
    slope = np.zeros((len(words), DIMENSIONS), np.float32)
    np.add.at(slope, at, np.concatenate(changes))
    past[0][words] += slope**2
    model.embeddings[words] -= RATE * slope / np.sqrt(past[0][words])
    for x, slope, g in zip((*model.filters, model.offsets, model.weights, model.offset), slopes, (*past[1], *past[2:])):
        g += slope**2
        x -= RATE * slope / np.sqrt(g)


def train(texts: DataFrame, sizes: dict[int, int]) -> np.ndarray:
    """Values of a network that has learned from all ``texts`` (``label``, ``words``), whose classes have these ``sizes``.

    Every task passes over its texts with a copy of the network. A value is
    then the average of the copies that changed it. Few texts are passed over
    more often than many. Both classes weigh the same.
    """
    values, total = untrained(), sum(sizes.values())
    if len(sizes) < 2:
        return values
    squares = np.full_like(values, 0.01)
    balance = {label: total / n / 2 for label, n in sizes.items()}
    shared_dir(texts.sparkSession)
    # Dealt in turn, so that copies of one text don't gather in one part.
    parts = texts.repartition(math.ceil(total / PART_TEXTS)).sortWithinPartitions(F.xxhash64("words"), "label").checkpoint()
    columns = [f"v{i}" for i in range(2 * DIMENSIONS)]

    for _ in range(max(4, min(12, 100_000 // total))):
        shared = texts.sparkSession.sparkContext.broadcast((values, squares))

        def study(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            before = np.hstack(shared.value)
            values, squares = (x.copy() for x in shared.value)
            for batch in batches:
                labels = batch["label"].to_numpy()
                for start in range(0, len(labels), BATCH_TEXTS):
                    words = [np.frombuffer(w.as_py(), np.int32) for w in batch["words"][start : start + BATCH_TEXTS]]
                    learn(values, squares, words, labels[start : start + BATCH_TEXTS], balance)
            after = np.hstack([values, squares])
            changed = np.flatnonzero((after != before).any(axis=1))
            whole = np.rint(after[changed].astype(np.float64) * _UNIT).astype(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(changed), *(pa.array(c) for c in whole.T)], ["at", *columns])

        studied = parts.mapInArrow(study, ", ".join(f"{c} long" for c in ["at", *columns]))
        mean = studied.groupBy("at").agg(*[(F.sum(c) / F.count(F.lit(1)) / _UNIT).alias(c) for c in columns]).toArrow()
        at, new = mean["at"].to_numpy(), np.stack([mean[c].to_numpy() for c in columns], axis=1)
        values, squares = values.copy(), squares.copy()
        values[at], squares[at] = new[:, :DIMENSIONS], new[:, DIMENSIONS:]
        shared.unpersist()
    return values


def best_threshold(outputs: np.ndarray, toxic: np.ndarray, texts: np.ndarray) -> float:
    """The output that separates the classes with the best F1 score, halfway to the next lower output.

    ``toxic`` of the ``texts`` with an output have label 1; an output may come up more than once.
    """
    levels, at = np.unique(-outputs, return_inverse=True)
    hits = np.cumsum(np.bincount(at, toxic))
    f1 = 2 * hits / (np.cumsum(np.bincount(at, texts)) + hits[-1])
    cut = int(f1.argmax())
    lower = levels[cut + 1] if cut + 1 < len(levels) else levels[cut] + 1
    return float(-(levels[cut] + lower) / 2)


def labelled_texts(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", label_col: str = "toxic") -> DataFrame:
    """All documents with a label of 0 or 1, and the label; texts stay in place unless the labels are too many to broadcast."""
    known = labels.select(id_col, F.col(label_col).cast("int").alias(label_col)).where(F.col(label_col).isin(0, 1))
    return docs.join(broadcast_if_small(known), id_col)


def fit_toxicity(labelled: DataFrame, languages: LanguageModel, text_col: str = "text", label_col: str = "toxic") -> ToxicityModel:
    """Train on every labelled text, whatever its length.

    Rows without text or with a label other than 0 and 1 teach nothing. A
    third of the texts, chosen by their words, only sets the thresholds. A
    language with fewer than 20 toxic texts in that third uses the threshold of
    all languages together.
    """
    spark = labelled.sparkSession
    known = labelled.select(F.col(label_col).cast("int").alias("label"), F.col(text_col).cast("binary").alias("text"))
    trees = spark.sparkContext.broadcast(languages)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words, langs = [], []
            for text in batch["text"]:
                words.append(features(text.as_py()).tobytes())
                held = zlib.crc32(words[-1]) % 3 == 0
                langs.append(trees.value.identify(text.as_py())[0] if held else None)
            yield pa.RecordBatch.from_arrays([batch["label"], pa.array(langs, pa.string()), pa.array(words, pa.binary())], ["label", "lang", "words"])

    encoded = known.where("label in (0, 1) and text is not null").mapInArrow(encode, "label int, lang string, words binary")
    encoded = stored(encoded, "toxicity")
    learning = encoded.where("lang is null").select("label", "words")
    sizes = {r["label"]: r["count"] for r in learning.groupBy("label").count().collect()}
    model = ToxicityModel(*_parts(train(learning, sizes)))
    shared = spark.sparkContext.broadcast(model)

    def respond(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            outputs = np.array([shared.value.output(np.frombuffer(w.as_py(), np.int32)) for w in batch["words"]], np.float64)
            steps = np.rint(np.clip(outputs, -_HIGHEST, _HIGHEST) / _STEP).astype(np.int64)
            yield pa.RecordBatch.from_arrays([batch["label"], batch["lang"], pa.array(steps)], ["label", "lang", "step"])

    found = encoded.where("lang is not null").mapInArrow(respond, "label int, lang string, step long")
    table = found.groupBy("lang", "step").agg(F.sum("label").alias("toxic"), F.count(F.lit(1)).alias("texts")).toArrow()
    langs, outputs = np.array(table["lang"].to_pylist(), dtype=object), table["step"].to_numpy() * _STEP
    toxic, texts = table["toxic"].to_numpy(), table["texts"].to_numpy()
    if toxic.any():
        model.threshold = best_threshold(outputs, toxic, texts)
        for lang in set(langs):
            own = langs == lang
            if toxic[own].sum() >= 20:
                model.thresholds[lang] = best_threshold(outputs[own], toxic[own], texts[own])
    return model


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, languages: LanguageModel, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Rows ``(id, score)``, one for every row of ``docs``; the whole text counts.

    Null, empty and wordless texts get the score of a text without words.
    """
    shared = docs.sparkSession.sparkContext.broadcast((model, languages))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        network, trees = shared.value
        for batch in batches:
            found = [network.score(features(t.as_py()), trees.identify(t.as_py())[0]) for t in batch["text"]]
            yield pa.RecordBatch.from_arrays([batch["id"], pa.array(found, pa.float64())], ["id", "score"])

    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("binary").alias("text"))
    return source.mapInArrow(score, f"id {source.schema['id'].dataType.simpleString()}, score double")
