"""Language of a text by prediction by partial matching (PPM) over its bytes.

For every language a tree of byte contexts of up to four bytes is counted on
labelled texts. A context predicts a byte by its count; a byte that it has not
seen is reached by an escape to the next shorter context, where the bytes that
the longer one does know are ruled out. The statistics are frozen, so the code
length of each byte after each context can be worked out beforehand, and a
text's exact length under every language is a sum of table entries. The
shortest code names the language.

The trees of all languages are laid over each other: contexts are looked up
once, and a language without a context uses its longest one that matches.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .stored import rows

ORDER = 4
UNDETERMINED = "und"
# Texts are coded in pieces of this many bytes, which bounds memory for very long ones.
_PIECE = 1 << 19
_ASCII_LETTER = re.compile(rb"[A-Za-z]")


def has_letter(text: bytes | None) -> bool:
    """Whether the text holds a letter of any script."""
    if not text:
        return False
    return bool(_ASCII_LETTER.search(text)) or any(c.isalpha() for c in text.decode("utf-8", "ignore"))


def _padded(text: bytes) -> np.ndarray:
    """The text's bytes after ``ORDER`` zero bytes that mark its start."""
    return np.frombuffer(b"\0" * ORDER + text, dtype=np.uint8)


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts of every byte with the ``ORDER`` bytes before it, packed into an integer."""
    for batch in batches:
        for lang, text in rows(batch):
            data = _padded(text).astype(np.int64)
            gram = np.zeros(len(data) - ORDER, dtype=np.int64)
            for back in range(ORDER, -1, -1):
                gram = gram << 8 | data[ORDER - back : len(data) - back]
            gram, n = np.unique(gram, return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(gram), pa.string()), pa.array(gram), pa.array(n)], ["lang", "gram", "n"])


@dataclass
class LanguageModel:
    """Frozen context trees of several languages."""

    languages: list[str]
    symbols: np.ndarray  # symbol of every byte value
    children: np.ndarray  # context reached by adding an older byte
    bits: np.ndarray  # code length of (context, symbol) in each language

    def code_lengths(self, text: bytes) -> np.ndarray:
        """Bits that each language's tree needs for ``text``."""
        data, width = self.symbols[_padded(text)], int(self.symbols.max()) + 1
        total = np.zeros(len(self.languages))
        for at in range(ORDER, len(data), _PIECE):
            end = min(len(data), at + _PIECE)
            context = np.zeros(end - at, dtype=np.int32)
            for back in range(1, ORDER + 1):
                context = self.children[context * width + data[at - back : end - back]]
            context %= len(self.bits) // width
            total += self.bits[context * width + data[at:end]].sum(axis=0, dtype=np.float64)
        return total

    def identify(self, text: bytes | None) -> tuple[str, float, float | None]:
        """The language, its probability if all are equally likely beforehand, and bits per byte."""
        if not self.languages or not has_letter(text):
            return UNDETERMINED, 0.0, None
        lengths = self.code_lengths(text)
        best = int(lengths.argmin())
        score = 1 / np.exp2(np.maximum(lengths[best] - lengths, -1000.0)).sum()
        return self.languages[best], float(score), float(lengths[best] / len(text))


def fit_languages(
    labelled: DataFrame, text_col: str = "text", lang_col: str = "lang", sample_rows: int = 1500, max_contexts: int = 12_000
) -> LanguageModel:
    """Count the context trees on a sample of about ``sample_rows`` texts of each language.

    The sample follows from a hash of the text, so a rerun gives the same
    model. Rows without text or language teach nothing. ``max_contexts``
    bounds the trees: the most frequent contexts are kept.
    """
    known = labelled.select(F.col(lang_col).alias("lang"), F.col(text_col).cast("binary").alias("text")).dropna()
    sizes = {r["lang"]: r["count"] for r in known.groupBy("lang").count().collect()}
    languages = sorted(sizes)
    if not languages:
        return LanguageModel([], np.zeros(256, np.int32), np.zeros(2, np.int32), np.zeros((1, 0), np.float32))
    share = F.create_map(*[F.lit(x) for lang in languages for x in (lang, min(1.0, sample_rows / sizes[lang]))])
    sample = known.where(F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < share[F.col("lang")] * 1_000_000)
    counts = sample.mapInArrow(_count, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    # A sequence seen once tells little; leaving it out keeps the table small.
    table = counts.where("n > 1").toArrow()
    lang = np.searchsorted(languages, table["lang"].to_pylist())
    return _build(languages, lang, table["gram"].to_numpy(), table["n"].to_numpy(), max_contexts)


def _build(languages: list[str], lang: np.ndarray, gram: np.ndarray, n: np.ndarray, max_contexts: int) -> LanguageModel:
    used = np.unique(gram & 255)
    symbols = np.full(256, len(used), dtype=np.int32)  # bytes never seen share the last symbol
    symbols[used] = np.arange(len(used))
    width = len(used) + 1

    # Contexts as (length, bytes), the most frequent first; a shorter one is at least as frequent.
    found = []
    for order in range(1, ORDER + 1):
        contexts, at = np.unique(gram >> 8 & (1 << 8 * order) - 1, return_inverse=True)
        found.append(np.stack([np.full(len(contexts), order), contexts, np.bincount(at, n).astype(np.int64)]))
    every = np.concatenate([*found, np.empty((3, 0), np.int64)], axis=1)
    every = every[:, np.lexsort((every[1], every[0], -every[2]))][:, : max_contexts - 1]
    node = {(0, 0): 0} | {(int(o), int(c)): i + 1 for i, (o, c) in enumerate(every[:2].T)}

    # A missing child leads to a copy of the context (its number plus their count) that keeps to itself.
    children = np.repeat(np.arange(2 * len(node), dtype=np.int32) % len(node) + len(node), width).reshape(-1, width)
    for (order, context), i in node.items():
        if order and (parent := node.get((order - 1, context & (1 << 8 * (order - 1)) - 1))) is not None:
            children[parent, symbols[context >> 8 * (order - 1)]] = i

    chance = np.full((len(languages), len(node), width), 1 / 256)
    chance[:, 0, -1] = 1 - len(used) / 256
    for which in range(len(languages)):
        own = lang == which
        for order in range(ORDER + 1):
            members = [(c, i) for (o, c), i in node.items() if o == order]
            if not members:
                continue
            numbers = dict(members)
            context = (gram[own] >> 8) & (1 << 8 * order) - 1
            at = np.array([numbers.get(c, -1) for c in context.tolist()], dtype=np.int64)
            seen = np.zeros((len(node), width))
            np.add.at(seen, (at[at >= 0], symbols[gram[own] & 255][at >= 0]), n[own][at >= 0])
            ids = np.array([i for _, i in members])
            parents = [node[(order - 1, c & (1 << 8 * (order - 1)) - 1)] if order else 0 for c, _ in members]
            shorter, seen = chance[which, parents], seen[ids]
            total, kinds = seen.sum(axis=1, keepdims=True), (seen > 0).sum(axis=1, keepdims=True)
            left = np.where(seen > 0, 0, shorter)
            escaped = kinds / np.maximum(total + kinds, 1) * left / np.maximum(left.sum(axis=1, keepdims=True), 1e-12)
            chance[which, ids] = np.where(total > 0, np.where(seen > 0, seen / np.maximum(total + kinds, 1), escaped), shorter)
    chance[:, :, -1] /= max(1, 256 - len(used))
    bits = -np.log2(np.maximum(chance, 1e-12)).astype(np.float32)
    return LanguageModel(languages, symbols, children.ravel(), np.ascontiguousarray(bits.reshape(len(languages), -1).T))


def identify_languages(docs: DataFrame, model: LanguageModel, keep: list[str], text_col: str = "text") -> DataFrame:
    """The columns ``keep`` of every row of ``docs``, with ``lang_pred``, ``score`` and ``bits_per_byte``.

    ``lang_pred`` is a language of the model, or ``und`` with a score of 0 for
    a text that is null or has no letter. ``score`` is the language's
    probability from 0 to 1. The whole text counts. The new columns replace
    columns of these names.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    added = {"lang_pred": pa.string(), "score": pa.float64(), "bits_per_byte": pa.float64()}
    kept = docs.select(*[F.col(f"`{c}`") for c in keep if c not in added])

    def identify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [shared.value.identify(text.as_py()) for text in batch.column(batch.num_columns - 1)]
            columns = list(zip(*found)) or [()] * len(added)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-1], *(pa.array(c, t) for c, t in zip(columns, added.values()))], [*batch.schema.names[:-1], *added]
            )

    source = docs.select(*[F.col(f"`{c}`") for c in kept.columns], F.col(text_col).cast("binary").alias("_text"))
    schema = kept.schema.add("lang_pred", "string").add("score", "double").add("bits_per_byte", "double")
    return source.mapInArrow(identify, schema)


def fold(id_col: str, n: int) -> Column:
    """Number from 0 to ``n - 1`` that a row's id falls into, by the CRC-32 of its digits."""
    return F.pmod(F.crc32(F.col(id_col).cast("string").cast("binary")), F.lit(n))
