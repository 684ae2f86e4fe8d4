"""Byte-pair encoding by the last tokens of prefixes, and decoding.

The encoding of a text ends in one certain token for each of its prefixes, and
without that token it is the encoding of a shorter prefix. So it is enough to
keep, for every prefix, its last token: of all tokens that end there, the only
one that merging would leave beside the last token before it. Reading the table
from the end backwards gives the ids. A table grows with appended bytes
without touching what it holds, and after an edit it is recomputed only until
its entries agree with the old ones again.

Texts are first split by a pattern, and each match is encoded alone. A match
that is itself in the vocabulary is that one token.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterable, Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StructField, StructType

from .stored import rows, slices

# Contractions, words, numbers and signs with the space before them, then white space.
SPLIT = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
    r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+"
)
# Appended text can change at most this many matches at the end of a text: a
# quote and the letter after it may turn out to be the start of a contraction.
OPEN_MATCHES = 2
# Matches whose ids a Python worker remembers, about 60 MB, and as many older ones.
KNOWN_MATCHES = 250_000
# Texts are encoded together up to this size, since new matches in order share prefixes.
TEXT_BYTES = 4_000_000


def default_ranks() -> str:
    """The multilingual rank file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


class Vocabulary:
    """Tokens by rank, with the two parts that each was merged from.

    Ranks must follow the order of merges, single bytes first. A token that
    merging can't reach stands only for a match equal to it.
    """

    def __init__(self, tokens: dict[bytes, int]):
        self.ids = tokens
        self.bytes = {rank: token for token, rank in tokens.items()}
        # Ids as little-endian 32-bit integers.
        self.written = {rank: rank.to_bytes(4, "little") for rank in self.bytes}
        singles = [rank for token, rank in tokens.items() if len(token) == 1]
        merged = sorted(rank for token, rank in tokens.items() if len(token) > 1)
        if len(singles) < 256 or merged and merged[0] < max(singles):
            raise ValueError("a byte-pair vocabulary begins with the 256 single bytes")
        self.reached = {self.bytes[rank]: rank for rank in singles}
        self.parts: dict[int, tuple[int, int]] = {}
        # Lengths of the tokens that end in three given bytes, longest first.
        self.lengths: dict[bytes, list[int]] = {}
        for rank in merged:
            # With all earlier merges done, a token is about to be joined from exactly two parts.
            token = self.bytes[rank]
            parts = PrefixTable(self, token).ids()
            if len(parts) == 2:
                self.parts[rank] = (parts[0], parts[1])
                self.reached[token] = rank
                known = self.lengths.setdefault(token[-3:], [])
                if len(token) not in known:
                    known.append(len(token))
                    known.sort(reverse=True)

    @classmethod
    def read(cls, lines: Iterable[bytes]) -> Vocabulary:
        """The vocabulary of a rank file: a token in base64 and its rank on each line."""
        return cls({base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)})

    def stay_apart(self, left: int, right: int) -> bool:
        """Whether merging ``left`` and ``right``, one after the other, leaves both as they are.

        Their merges are undone, latest first, as far as they touch the border.
        The two would not have come about if the tokens that then meet there
        could have been joined earlier.
        """
        token, reached, parts = self.bytes, self.reached, self.parts
        if token[left] + token[right] in reached:
            return False
        while True:
            # Of equal merges the one further left comes first.
            if left > right:
                undone = left
                if undone not in parts:
                    return True
                left = parts[undone][1]
                joined = reached.get(token[left] + token[right])
                if joined is not None and joined < undone:
                    return False
            else:
                undone = right
                if undone not in parts:
                    return True
                right = parts[undone][0]
                joined = reached.get(token[left] + token[right])
                if joined is not None and joined <= undone:
                    return False


class PrefixTable:
    """The last token of every prefix of a byte string."""

    def __init__(self, vocabulary: Vocabulary, data: bytes = b""):
        self.vocabulary, self.data = vocabulary, b""
        self.last: list[int] = [-1]
        self.append(data)

    def append(self, data: bytes) -> None:
        """Add bytes at the end; nothing before them changes."""
        start = len(self.data)
        self.data += data
        for end in range(start + 1, len(self.data) + 1):
            self.last.append(self._last_token(end))

    def cut(self, length: int) -> None:
        """Keep only the first ``length`` bytes."""
        self.data = self.data[:length]
        del self.last[length + 1 :]

    def replace(self, start: int, stop: int, data: bytes) -> int:
        """Put ``data`` in place of the bytes from ``start`` to ``stop``; returns how many entries were recomputed.

        An entry depends on the entries and bytes of one longest token before
        it. Once that many agree with the old ones, so does all that follows.
        """
        old, rest = self.last, self.data[stop:]
        longest = max(map(max, self.vocabulary.lengths.values()), default=1)
        self.data = self.data[:start] + data + rest
        self.last = old[: start + 1]
        agreed = 0
        for end in range(start + 1, len(self.data) + 1):
            self.last.append(self._last_token(end))
            before = end - start - len(data) + stop
            agreed = agreed + 1 if before > stop and old[before] == self.last[end] else 0
            if agreed == longest:
                self.last += old[before + 1 :]
                return end - start
        return len(self.data) - start

    def ids(self) -> list[int]:
        """The token ids of the whole string."""
        found, end = [], len(self.data)
        while end:
            found.append(self.last[end])
            end -= len(self.vocabulary.bytes[found[-1]])
        return found[::-1]

    def _last_token(self, end: int) -> int:
        vocabulary, data, last = self.vocabulary, self.data, self.last
        reached = vocabulary.reached
        if end > 2:
            for length in vocabulary.lengths.get(data[end - 3 : end], ()):
                if length <= end:
                    token = reached.get(data[end - length : end])
                    if token is not None and (length == end or vocabulary.stay_apart(last[end - length], token)):
                        return token
        if end > 1:
            token = reached.get(data[end - 2 : end])
            if token is not None and (end == 2 or vocabulary.stay_apart(last[end - 2], token)):
                return token
        return reached[data[end - 1 : end]]


def disputed_characters() -> dict[int, str]:
    """Stand-ins for characters that the splitting library and tiktoken class differently.

    The two follow different versions of Unicode. A character that only one of
    them counts as a letter, number or white space is split as tiktoken does.
    """
    import regex
    import tiktoken

    every = "".join(map(chr, [*range(0xD800), *range(0xE000, 0x110000)]))
    single = {bytes([b]): b for b in range(256)}
    stand_ins: dict[int, str] = {}
    classes = {name: "" for name in ("\\p{L}", "\\p{N}", "\\s")}
    for name in classes:
        encoding = tiktoken.Encoding("bytes", pat_str=name, mergeable_ranks=single, special_tokens={})
        classes[name] = bytes(encoding.encode_ordinary(every)).decode()
    for (name, theirs), member in zip(classes.items(), "a0\t"):
        ours = set(regex.findall(name, every))
        stand_ins |= {ord(c): member for c in set(theirs) - ours}
        for c in ours.difference(theirs):
            # No class of its own: a sign.
            stand_ins.setdefault(ord(c), "\ue000")
    return stand_ins


class Encoder:
    """Ids of texts, as the bytes of little-endian 32-bit integers; known matches are looked up."""

    def __init__(self, vocabulary: Vocabulary, pattern: str = SPLIT, stand_ins: dict[int, str] | None = None):
        import regex

        self.vocabulary, self.find = vocabulary, regex.compile(pattern).findall
        self.stand_ins = stand_ins or {}
        # No text below the first disputed character needs a closer look.
        self.higher = regex.compile(f"[{chr(min(self.stand_ins))}-\U0010ffff]" if self.stand_ins else "(?!)").search
        self.known: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}

    def split(self, text: str) -> list[str]:
        """The pattern's matches, one after the other."""
        if not self.higher(text) or self.stand_ins.keys().isdisjoint(map(ord, set(text))):
            return self.find(text)
        ends = list(accumulate(map(len, self.find(text.translate(self.stand_ins)))))
        return [text[start:end] for start, end in zip([0, *ends], ends)]

    def encode(self, texts: list[str]) -> list[tuple[bytes, bytes, str]]:
        """For each text the ids that no appended text can change, those of its open end, and the open end."""
        found = [self.split(text) for text in texts]
        new = set().union(*found).difference(self.known)
        if len(self.known) + len(new) > KNOWN_MATCHES:
            self.older, self.known = self.known, {}
            new = set().union(*found)
        self._learn(new)
        ids = self.known.__getitem__
        return [
            (b"".join(map(ids, matches[:-OPEN_MATCHES])), b"".join(map(ids, matches[-OPEN_MATCHES:])), "".join(matches[-OPEN_MATCHES:]))
            for matches in found
        ]

    def _learn(self, matches: set[str]) -> None:
        """Encode new matches in order, so that each one goes on from what it shares with the one before."""
        table, whole, older, written = PrefixTable(self.vocabulary), self.vocabulary.ids, self.older, self.vocabulary.written
        for data, match in sorted((match.encode(), match) for match in matches):
            if match in older:
                self.known[match] = older[match]
                continue
            if data in whole:
                ids = [whole[data]]
            else:
                shared = len(os.path.commonprefix((table.data, data)))
                table.cut(shared)
                table.append(data[shared:])
                ids = table.ids()
            self.known[match] = b"".join(map(written.__getitem__, ids))


def encode_texts(docs: DataFrame, ranks: str, id_col: str = "doc_id", text_col: str = "text", pattern: str = SPLIT) -> DataFrame:
    """Token ids of whole texts: rows ``(id, ids, n_settled, open_text)``, one for each row of ``docs``.

    ``ids`` holds little-endian unsigned 32-bit integers. Null texts are empty,
    and an empty text has no ids. The first ``n_settled`` ids hold whatever is
    appended; ``append_texts`` needs no more than the open text after them.
    Repeated rows are encoded each; other columns are not read.
    """
    with open(ranks, "rb") as file:
        # A Python worker keeps the encoder from task to task, with the matches that it knows.
        shared = docs.sparkSession.sparkContext.broadcast(Encoder(Vocabulary.read(file), pattern, disputed_characters()))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = shared.value
        for batch in batches:
            for part in slices(batch, "text", TEXT_BYTES):
                done = encoder.encode([text or "" for (text,) in rows(part.select(["text"]))])
                ids = pa.array([first + last for first, last, _ in done], pa.binary())
                settled = pa.array([len(first) // 4 for first, _, _ in done], pa.int64())
                ends = pa.array([end for _, _, end in done], pa.string())
                yield pa.RecordBatch.from_arrays([part["id"], ids, settled, ends], ["id", "ids", "n_settled", "open_text"])

    texts = docs.select(F.col(f"`{id_col}`").alias("id"), F.col(f"`{text_col}`").alias("text"))
    return texts.mapInArrow(encode, f"id {texts.schema['id'].dataType.simpleString()}, ids binary, n_settled long, open_text string")


def append_texts(encoded: DataFrame, additions: DataFrame, ranks: str, id_col: str = "doc_id", text_col: str = "text", pattern: str = SPLIT) -> DataFrame:
    """Encoded texts after ``additions`` were appended to them, without encoding them again.

    ``encoded`` is a result of ``encode_texts`` and ``additions`` has one text
    for an id at most. The result equals ``encode_texts`` over the longer
    texts. Texts without an addition stay as they are; additions to unknown
    ids are left out.
    """
    added = additions.select(F.col(f"`{id_col}`").alias("_id"), F.coalesce(f"`{text_col}`", F.lit("")).alias("_added"))
    longer = encoded.join(added, encoded["id"] == added["_id"])
    tails = longer.select(
        F.struct("id", F.substring("ids", F.lit(1), (4 * F.col("n_settled")).cast("int")).alias("before"), "n_settled").alias("key"),
        F.concat("open_text", "_added").alias("text"),
    )
    done = encode_texts(tails, ranks, "key", "text", pattern).select(
        F.col("id.id").alias("id"), F.concat("id.before", "ids").alias("ids"),
        (F.col("id.n_settled") + F.col("n_settled")).alias("n_settled"), "open_text",
    )
    return encoded.join(added, encoded["id"] == added["_id"], "anti").unionByName(done)


def decode_ids(encoded: DataFrame, ranks: str, ids_col: str = "ids") -> DataFrame:
    """``encoded`` with a further column ``decoded``, the bytes that the ids of ``ids_col`` stand for.

    Bytes, since a slice of ids can end inside a character. Null ids give no
    bytes. An id that the vocabulary lacks is an error.
    """
    with open(ranks, "rb") as file:
        shared = encoded.sparkSession.sparkContext.broadcast({int(rank): base64.b64decode(token) for token, rank in map(bytes.split, file)})

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        token = shared.value.__getitem__
        for batch in batches:
            texts = [b"".join(map(token, np.frombuffer(ids or b"", "<u4").tolist())) for (ids,) in rows(batch.select([ids_col]))]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.binary())], [*batch.schema.names, "decoded"])

    return encoded.mapInArrow(decode, StructType([*encoded.schema.fields, StructField("decoded", BinaryType())]))
