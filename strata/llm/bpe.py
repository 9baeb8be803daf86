"""Byte-pair encoding of documents, and decoding back to vocabulary strings.

Reads a vocabulary file in the ``tokenizers`` JSON format whose model is BPE with an end-of-word
suffix and whose normaliser composes, drops white space and lower-cases.  Each distinct word is
merged once per worker: its symbols form a doubly linked list, and a priority queue of merge ranks
yields the next pair to join; entries that an earlier merge has made stale are skipped.
"""

from __future__ import annotations

import hashlib
import heapq
import json
import os
import unicodedata
from array import array
from collections.abc import Iterable

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import ArrayType, IntegerType, LongType, StringType, StructField, StructType

from strata.llm.batches import with_text_columns

WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\p{White_Space}\p{L}\p{N}]+"
VOCABULARY_FILE = "word_bpe_49k.json"

#: Words whose encoding a worker remembers; the memory is emptied when full.
REMEMBERED = 100_000
#: Longest word, in characters, that is remembered: an encoded file without blanks is one word.
REMEMBERED_CHARS = 100


def byte_symbols() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies.

    Printable Latin-1 characters stand for themselves; the other bytes take the code points from
    256 on, in order.
    """
    own = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = iter(range(256, 512))
    return [chr(b) if b in own else chr(next(others)) for b in range(256)]


class Codec:
    """Encodes texts to token ids and decodes ids to vocabulary strings joined by spaces."""

    def __init__(self, vocabulary: str):
        parts = json.loads(vocabulary)
        model = parts["model"]
        self.ids = model["vocab"]
        self.suffix = model["end_of_word_suffix"] or ""
        self.ranks = {tuple(pair): rank for rank, pair in enumerate(model["merges"])}
        special = {t["content"]: t["id"] for t in parts["added_tokens"]}
        self.strings = {i: s for s, i in self.ids.items()} | {i: s for s, i in special.items()}
        self.special = special
        self.cut_special = regex.compile("(" + "|".join(map(regex.escape, special)) + ")") if special else None
        self.words = regex.compile(WORD_PATTERN)
        self.symbols = byte_symbols()
        self.known: dict[str, tuple[bytes, str]] = {}
        self.merged: dict[str, tuple[int, ...]] = {}

    def merge(self, symbols: list[str]) -> list[str]:
        """Joins neighbouring symbols, lowest merge rank first, leftmost first among equals."""
        n = len(symbols)
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        ranks = self.ranks
        queue = []
        for i in range(n - 1):
            rank = ranks.get((symbols[i], symbols[i + 1]))
            if rank is not None:
                queue.append((rank, i, symbols[i], symbols[i + 1]))
        heapq.heapify(queue)
        while queue:
            _, i, left, right = heapq.heappop(queue)
            j = after[i]
            if symbols[i] != left or j >= n or symbols[j] != right:
                continue
            symbols[i], symbols[j] = left + right, ""
            after[i] = k = after[j]
            if k < n:
                before[k] = i
                rank = ranks.get((symbols[i], symbols[k]))
                if rank is not None:
                    heapq.heappush(queue, (rank, i, symbols[i], symbols[k]))
            h = before[i]
            if h >= 0:
                rank = ranks.get((symbols[h], symbols[i]))
                if rank is not None:
                    heapq.heappush(queue, (rank, h, symbols[h], symbols[i]))
        return [s for s in symbols if s]

    def word(self, word: str) -> tuple[int, ...]:
        found = self.merged.get(word)
        if found is None:
            symbols = [self.symbols[b] for b in word.encode("utf-8")]
            symbols[-1] += self.suffix
            found = tuple(self.ids[s] for s in self.merge(symbols) if s in self.ids)
            if len(word) <= REMEMBERED_CHARS:
                if len(self.merged) >= REMEMBERED:
                    self.merged.clear()
                self.merged[word] = found
        return found

    def chunk(self, chunk: str) -> tuple[bytes, str]:
        """Ids (little-endian, 32 bits each) and decoded string of text without white space."""
        ids = [i for w in self.words.findall(chunk) for i in self.word(w)]
        return array("I", ids).tobytes(), self.decode(ids)

    def chunks(self, text: str) -> Iterable[tuple[bytes, str]]:
        """The encoding of each run of text between white space and special tokens."""
        if self.cut_special and "<" in text:
            parts = self.cut_special.split(text)
        else:
            parts = [text]
        known = self.known
        for part in parts:
            if part in self.special:
                i = self.special[part]
                yield array("I", [i]).tobytes(), self.strings[i]
                continue
            # Lower case goes character by character, so a final sigma has no form of its own.
            part = unicodedata.normalize("NFC", part).replace("Σ", "σ").lower()
            if any(c in part for c in "\x1c\x1d\x1e\x1f"):  # white space to split(), not to the vocabulary
                words = regex.split(r"\p{White_Space}+", part)
            else:
                words = part.split()
            for w in words:
                found = known.get(w)
                if found is None:
                    found = self.chunk(w)
                    if len(w) <= REMEMBERED_CHARS:
                        if len(known) >= REMEMBERED:
                            known.clear()
                        known[w] = found
                yield found

    def encode_both(self, text: str) -> tuple[bytes, str]:
        """Packed ids of ``text`` and the string they decode to."""
        found = [x for x in self.chunks(text) if x[0]]
        return b"".join([x[0] for x in found]), " ".join([x[1] for x in found])

    def encode(self, text: str) -> list[int]:
        return array("I", self.encode_both(text)[0]).tolist()

    def decode(self, ids: Iterable[int]) -> str:
        """Vocabulary strings of ``ids``, special tokens included, with a space between two."""
        return " ".join([self.strings[i] for i in ids])


_codecs: dict[str, Codec] = {}


def codec(vocabulary: str) -> Codec:
    """The worker's codec for a vocabulary, built once."""
    if vocabulary not in _codecs:
        _codecs[vocabulary] = Codec(vocabulary)
    return _codecs[vocabulary]


def read_vocabulary(folder: str | None = None) -> str:
    """The vocabulary file's content; ``folder`` defaults to the setting TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], VOCABULARY_FILE), encoding="utf-8") as f:
        return f.read()


ENCODED = StructType(
    [
        StructField("n_tokens", LongType()),
        StructField("token_ids", ArrayType(IntegerType())),
        StructField("decoded", StringType()),
    ]
)
DIGESTS = StructType(
    [
        StructField("n_tokens", LongType()),
        StructField("ids_sha256", StringType()),
        StructField("decoded_sha256", StringType()),
    ]
)


def encode(df: DataFrame, vocabulary: str, text: str = "text") -> DataFrame:
    """Adds ``n_tokens``, ``token_ids`` and ``decoded`` (the ids decoded again) to every row.

    A NULL or blank text has no tokens and decodes to the empty string.  Every row is encoded by
    itself, so ties, repeated rows and other columns do not matter; columns named like an output
    are replaced.
    """
    shared = df.sparkSession.sparkContext.broadcast(vocabulary)

    def compute(texts: pa.Array):
        own = codec(shared.value)
        both = [own.encode_both(t.as_py() or "") for t in texts]
        sizes = np.array([len(packed) // 4 for packed, _ in both], np.int64)
        offsets = pa.array(np.append(0, np.cumsum(sizes)), pa.int32())
        ids = pa.array(np.frombuffer(b"".join([packed for packed, _ in both]), np.int32))
        return sizes, pa.ListArray.from_arrays(offsets, ids), [decoded for _, decoded in both]

    return with_text_columns(df, text, ENCODED, compute)


def encode_digests(df: DataFrame, vocabulary: str, text: str = "text", keep=("doc_id",)) -> DataFrame:
    """Token count and SHA-256 digests of the packed ids and of the decoded text, for each row.

    The same encoding as :func:`encode`, for comparing two runs without storing the tokens.
    """
    shared = df.sparkSession.sparkContext.broadcast(vocabulary)

    def compute(texts: pa.Array):
        own, rows = codec(shared.value), []
        for t in texts:
            packed, decoded = own.encode_both(t.as_py() or "")
            rows.append(
                (len(packed) // 4, hashlib.sha256(packed).hexdigest(), hashlib.sha256(decoded.encode()).hexdigest())
            )
        return list(zip(*rows))

    return with_text_columns(df, text, DIGESTS, compute, keep)


def document_token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Encodes and decodes every document; one row of counts and digests per document."""
    return encode_digests(spark.read.parquet(f"{folder}/documents.parquet"), read_vocabulary())
