"""Finds personal data in texts: fixed patterns, and a conditional random field for other spellings.

Patterns find e-mail addresses, IP addresses, payment cards and international phone numbers.  They
miss the same data in looser spellings (a phone number without a country code, a card number with
odd separators), so a linear-chain conditional random field labels the remaining words.  Its
features are word shapes; it is trained on a small labelled table, and decodes all sequences of a
batch at once with Viterbi in numpy.

A sequence is a run of neighbouring words that hold a digit or an at sign.  Other words carry
nothing that the model could find, so they end a sequence.
"""

from __future__ import annotations

import hashlib
import re
from collections import deque
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import LongType, StringType, StructField, StructType

from strata.llm.batches import with_text_columns

KINDS = ("email", "ip", "card", "phone")
LABELS = ("other", *KINDS)

DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
#: Tried at the first digit of a number only, and never again with fewer digits.
IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
MARK = re.compile(r"[0-9@]")
RUN = re.compile(r"\S*[0-9@]\S*(?:\s{1,2}\S*[0-9@]\S*)*")

Span = tuple[int, int, int]  # start, number of the kind, end


def luhn(digits: str) -> bool:
    """Whether a number passes the checksum of payment cards."""
    total = 0
    for place, d in enumerate(reversed(digits)):
        value = int(d) * (1 + place % 2)
        total += value - 9 * (value > 9)
    return total % 10 == 0


def emails(text: str) -> list[tuple[int, int]]:
    """Addresses, leftmost first without overlap, found from their at signs in linear time."""
    found, free, at = [], 0, text.find("@")
    while at >= 0:
        start = at
        while start > free and text[start - 1] in LOCAL:
            start -= 1
        domain = DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            free = domain.end()
            found.append((start, free))
        else:
            free = max(free, at + 1)
        at = text.find("@", free)
    return found


def base_spans(text: str) -> list[Span]:
    """All pattern matches that pass their checks, by start and kind."""
    spans = [(s, 0, e) for s, e in emails(text)]
    for m in IP.finditer(text):
        if all(len(p) < 4 and int(p) < 256 for p in (q.lstrip("0") or "0" for q in m.group().split("."))):
            spans.append((m.start(), 1, m.end()))
    for m in CARD.finditer(text):
        digits = m.group().replace(" ", "").replace("-", "")
        if 12 <= len(digits) <= 19 and luhn(digits):
            spans.append((m.start(), 2, m.end()))
    for m in PHONE.finditer(text):
        if 9 <= sum(c in "0123456789" for c in m.group()) <= 15:
            spans.append((m.start(), 3, m.end()))
    return sorted(spans)


#: Labelled sequences to train on, made up for this purpose: words, then one label for each word.
TRAINING_TABLE = (
    ("555-201-4477", "phone"),
    ("(555) 201-4477", "phone phone"),
    ("(555) 201-4477, 12", "phone phone other"),
    ("555.201.4477", "phone"),
    ("555 201 4477", "phone phone phone"),
    ("0555 201447", "phone phone"),
    ("0555/2014477", "phone"),
    ("(0555) 2014477", "phone phone"),
    ("00 49 555 2014477", "phone phone phone phone"),
    ("0049-555-2014477", "phone"),
    ("4000.0012.3456.7899", "card"),
    ("4000/0012/3456/7899", "card"),
    ("4000_0012_3456_7899", "card"),
    ("+1 (555) 201-4477 4000001234567899", "phone phone phone card"),
    ("10-0-0-17", "ip"),
    ("10,0,0,17", "ip"),
    ("192-168-20-117", "ip"),
    ("jo.doe(@)mail.example", "email"),
    ("jo_doe[@]mail.example", "email"),
    ("jo[@]mail.example", "email"),
    ("jo@mail", "other"),
    ("@jodoe", "other"),
    ("@jo_doe99", "other"),
    ("@", "other"),
    ("7", "other"),
    ("42.", "other"),
    ("120", "other"),
    ("2024", "other"),
    ("31337", "other"),
    ("1234567", "other"),
    ("123456789", "other"),
    ("1234567890123456", "other"),
    ("2021 2022 2023 2024", "other other other other"),
    ("2024-05-17", "other"),
    ("17.05.2024", "other"),
    ("05/17/2024", "other"),
    ("2024-05-17 10:30", "other other"),
    ("2024-05-17T10:30:00", "other"),
    ("10:30", "other"),
    ("3.14", "other"),
    ("1,250.00", "other"),
    ("1,250,000", "other"),
    ("1.250.000", "other"),
    ("$19.99", "other"),
    ("v2.0.1", "other"),
    ("2.0.", "other"),
    ("50%", "other"),
    ("3rd", "other"),
    ("1990-1995", "other"),
    ("12 34 56", "other other other"),
    ("1 2 3 4 5", "other other other other other"),
    ("100 200 300", "other other other"),
    ("a1b2c3d4e5f60718", "other"),
    ("978-0-306-40615-7", "other"),
    ("B2B", "other"),
    ("token=9f8e7d6c5b4a", "other"),
)


def shape(word: str) -> str:
    """The word with digits, lower-case and upper-case letters replaced by 0, a and A."""
    return re.sub(r"[^\W\d_]", lambda m: "A" if m.group().isupper() else "a", re.sub(r"\d", "0", word))


def word_features(word: str) -> list[str]:
    """Shape features of one word, without punctuation that closes a sentence."""
    bare = word.rstrip(".,;:!?")
    full = shape(bare)
    return [
        f"full {full}",
        f"short {re.sub(r'(.)\1+', r'\1', full)}",
        f"digits {min(20, sum(c.isdigit() for c in bare))}",
        f"at {'@' in bare}",
        "any",
    ]


class Chain:
    """A trained linear-chain conditional random field over :data:`LABELS`."""

    def __init__(self, table=TRAINING_TABLE, steps: int = 300, rate: float = 0.3, decay: float = 2e-3):
        rows = [(w.split(), [LABELS.index(x) for x in labels.split()]) for w, labels in table]
        names = sorted({f for words, _ in rows for w in words for f in word_features(w)})
        self.number = {f: i for i, f in enumerate(names)}
        k = len(LABELS)
        self.emit, self.step = np.zeros((len(names) + 1, k)), np.zeros((k, k))
        encoded = [(self.encode(words), np.array(labels)) for words, labels in rows]
        for _ in range(steps):
            emit, step = -decay * self.emit, -decay * self.step
            for found, labels in encoded:
                scores = self.emit[found].sum(axis=1)
                one, two = self.marginals(scores)
                one = -one
                one[np.arange(len(labels)), labels] += 1
                for at, part in zip(found, one):
                    emit[at] += part
                step -= two
                np.add.at(step, (labels[:-1], labels[1:]), 1)
            self.emit += rate * emit
            self.emit[-1] = 0  # stands for features that training has not seen
            self.step += rate * step

    def encode(self, words: list[str]) -> np.ndarray:
        unseen = len(self.number)
        return np.array([[self.number.get(f, unseen) for f in word_features(w)] for w in words])

    def marginals(self, scores: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Chance of each label at each word, and summed chances of each pair of neighbours."""
        n = len(scores)
        ahead, back = scores.copy(), np.zeros_like(scores)
        for t in range(1, n):
            ahead[t] += np.logaddexp.reduce(ahead[t - 1][:, None] + self.step, axis=0)
        for t in range(n - 2, -1, -1):
            back[t] = np.logaddexp.reduce(self.step + (scores[t + 1] + back[t + 1]), axis=1)
        whole = np.logaddexp.reduce(ahead[-1])
        two = np.zeros_like(self.step)
        for t in range(1, n):
            two += np.exp(ahead[t - 1][:, None] + self.step + scores[t] + back[t] - whole)
        return np.exp(ahead + back - whole), two

    def label(self, sequences: list[list[str]]) -> list[list[int]]:
        """The best labels of every sequence; sequences of one length are decoded together."""
        out: list[list[int]] = [[] for _ in sequences]
        by_length: dict[int, list[int]] = {}
        for i, words in enumerate(sequences):
            by_length.setdefault(len(words), []).append(i)
        for n, members in by_length.items():
            room = max(1, 20_000 // max(1, n))
            for at in range(0, len(members) if n else 0, room):
                part = members[at : at + room]
                scores = self.emit[np.array([self.encode(sequences[i]) for i in part])].sum(axis=2)
                best, came = scores[:, 0], []
                for t in range(1, n):
                    ways = best[:, :, None] + self.step
                    came.append(ways.argmax(axis=1))
                    best = ways.max(axis=1) + scores[:, t]
                path = [best.argmax(axis=1)]
                for prior in reversed(came):
                    path.append(prior[np.arange(len(part)), path[-1]])
                for i, labels in zip(part, np.stack(path[::-1], axis=1).tolist()):
                    out[i] = labels
        return out


@lru_cache(maxsize=1)
def chain() -> Chain:
    """The model trained on the built-in table, once per process."""
    return Chain()


def find_all(texts: list[str]) -> list[tuple[list[Span], list[Span]]]:
    """For each text its pattern spans, and the spans that the model adds outside of them."""
    base = [base_spans(t) if MARK.search(t) else [] for t in texts]
    where, sequences = [], []
    for i, text in enumerate(texts):
        taken = deque(sorted((s, e) for s, _, e in base[i]))
        at, first = 0, MARK.search(text)
        while first:
            # The run of marked words around the first mark that lies behind the last run.
            start = first.start()
            while start > at and not text[start - 1].isspace():
                start -= 1
            end = RUN.match(text, start).end()
            words = [(start + m.start(), start + m.end()) for m in re.finditer(r"\S+", text[start:end])]
            run: list[tuple[int, int]] = []
            for s, e in words:
                while taken and taken[0][1] <= s:
                    taken.popleft()
                if taken and taken[0][0] < e:  # already found by a pattern
                    if run:
                        where.append((i, run))
                    run = []
                else:
                    run.append((s, e))
            if run:
                where.append((i, run))
            at, first = end, MARK.search(text, end)
    sequences = [[texts[i][s:e] for s, e in run] for i, run in where]
    added: list[list[Span]] = [[] for _ in texts]
    for (i, run), labels in zip(where, chain().label(sequences)):
        k = 0
        while k < len(run):
            last = k
            while last + 1 < len(run) and labels[last + 1] == labels[k]:
                last += 1
            if labels[k]:
                start, end = run[k][0], run[last][1]
                while end > start and texts[i][end - 1] in ".,;:!?":
                    end -= 1
                added[i].append((start, labels[k] - 1, end))
            k = last + 1
    return list(zip(base, added))


def listed(spans: list[Span]) -> str:
    return ",".join(f"{KINDS[k]}:{s}:{e}" for s, k, e in sorted(spans))


FOUND = StructType(
    [StructField(f"n_{kind}", LongType()) for kind in KINDS]
    + [StructField("base_sha256", StringType()), StructField("spans", StringType()), StructField("n_added", LongType())]
)


def personal_data(df: DataFrame, text: str = "text", keep=None) -> DataFrame:
    """Adds what was found in each whole text; NULL and blank texts hold nothing.

    ``n_email`` to ``n_phone`` count the pattern matches, ``n_added`` what the model found beyond
    them, ``spans`` lists all as kind:start:end in code points, and ``base_sha256`` is the digest
    of the same list of the pattern matches alone.
    """

    def compute(texts: pa.Array):
        rows = []
        for base, added in find_all([t or "" for t in texts.to_pylist()]):
            counts = [sum(k == kind for _, k, _ in base) for kind in range(len(KINDS))]
            digest = hashlib.sha256(listed(base).encode()).hexdigest()
            rows.append((*counts, digest, listed(base + added), len(added)))
        return list(zip(*rows))

    return with_text_columns(df, text, FOUND, compute, keep)


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document."""
    return personal_data(spark.read.parquet(f"{folder}/documents.parquet"), keep=("doc_id",))
