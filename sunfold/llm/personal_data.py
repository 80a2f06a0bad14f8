"""Personal data and secrets in texts: fixed patterns, extended by a semi-Markov conditional random field.

Patterns find e-mail addresses, IP addresses, payment cards and phone numbers.
The random field is trained on them and on values assigned to a credential's
name. It looks at whole candidate spans (their shape, digits, check digit and
neighbours) and chooses boundaries and types together, so it also finds spans
that no pattern describes. Pattern spans always stay.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KINDS = ["email", "ip", "card", "phone", "secret"]

# Longest entity in tokens, and characters of context around each digit or @ that are looked at.
LONGEST, CONTEXT = 14, 60

# Characters segmented at once, and how far neighbouring parts of a longer window overlap.
PART_CHARS, OVERLAP_CHARS = 4000, 600

# Windows the random field learns from, passes over them, and features per kind (hashed).
TRAINING_WINDOWS, EPOCHS, FEATURES = 600, 5, 1 << 13

_SIGNS = re.compile("[0-9@]")
_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]+)+")
# Possessive and preceded by no digit: the same matches in linear time on long digit runs.
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_SECRET = re.compile(r"""\b(?:token|secret|password|passwd|api[_-]?key)\s{0,3}[=:]\s{0,3}["']([A-Za-z0-9_+/=-]{12,200})["']""", re.I)
_TOKEN = re.compile(r"[A-Za-z0-9]+|[^\sA-Za-z0-9]")

Span = tuple[str, int, int]


def _digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def passes_luhn(digits: str) -> bool:
    """Whether the last digit checks the others by the Luhn formula."""
    values = [int(d) for d in reversed(digits)]
    return sum(values[::2] + [2 * v - 9 * (v > 4) for v in values[1::2]]) % 10 == 0


def pattern_spans(text: str) -> list[Span]:
    """Spans that the patterns describe, by kind and then start; leftmost and not overlapping within a kind."""
    found: list[Span] = []
    end, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > end and text[start - 1] in _LOCAL:
            start -= 1
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            end = domain.end()
            found.append(("email", start, end))
        at = text.find("@", max(at + 1, end))
    for m in _IP.finditer(text):
        if all(len(p.lstrip("0")) <= 3 and int(p[-4:]) <= 255 for p in m.group().split(".")):
            found.append(("ip", m.start(), m.end()))
    for m in _CARD.finditer(text):
        if 13 <= len(digits := _digits(m.group())) <= 19 and passes_luhn(digits):
            found.append(("card", m.start(), m.end()))
    for m in _PHONE.finditer(text):
        if 9 <= len(_digits(m.group())) <= 15:
            found.append(("phone", m.start(), m.end()))
    return found


def windows(text: str) -> list[tuple[int, int]]:
    """Parts of the text near a digit or @: entities contain at least one."""
    parts: list[list[int]] = []
    for m in _SIGNS.finditer(text):
        if parts and m.start() - CONTEXT <= parts[-1][1]:
            parts[-1][1] = m.start() + CONTEXT
        else:
            parts.append([m.start() - CONTEXT, m.start() + CONTEXT])
    return [(max(0, a), min(len(text), b)) for a, b in parts]


def parts(first: int, last: int) -> Iterator[tuple[int, int, int, int]]:
    """Overlapping parts of a window, each with the bounds between which the spans it finds count.

    The bounds lie in the middle of the overlaps, so an entity is seen with its surroundings.
    """
    start, low = first, first
    while last - start > PART_CHARS:
        end = start + PART_CHARS
        high = end - OVERLAP_CHARS // 2
        yield start, end, low, high
        start, low = end - OVERLAP_CHARS, high
    yield start, last, low, last


def candidates(text: str) -> tuple[list[tuple[int, int]], np.ndarray, np.ndarray]:
    """Tokens of a window, its candidate segments (first, last token) and their hashed features.

    A segment of one token may also be ordinary text; longer ones must hold a
    digit or @ and begin and end like a value.
    """
    tokens = [m.span() for m in _TOKEN.finditer(text)]
    words = [text[a:b] for a, b in tokens]
    signs = np.cumsum([0] + [bool(_SIGNS.search(w)) for w in words])
    spans, features = [], []
    for i, word in enumerate(words):
        before = re.sub("[0-9]+", "9", words[i - 1].lower()) if i else "^"
        context = " ".join(w.lower() for w in words[max(0, i - 3) : i] if w.isalpha())
        for j in range(i, min(i + LONGEST, len(words))):
            if j > i and (signs[j + 1] == signs[i] or not (word.isalnum() or word == "+") or not words[j].isalnum()):
                continue
            span = text[tokens[i][0] : tokens[j][1]]
            digits = _digits(span)
            after = words[j + 1] if j + 1 < len(words) else "$"
            after = after if not after.isalnum() else "9" if after[0].isdigit() else "a"
            shape = re.sub("[A-Za-z]+", "a", re.sub("[0-9]+", "9", span))
            mixed = re.fullmatch("[0-9a-fA-F]+", span) is not None and not span.isdigit() and not span.isalpha()
            features.append([
                f"s{shape[:24]}", f"n{len(digits)}{'@' in span}", f"h{mixed}{min(len(span) // 8, 6)}",
                f"l{13 <= len(digits) <= 19 and passes_luhn(digits)}{len(digits) > 8}", f"b{before}|{after}",
                f"c{context[-24:]}{mixed}", f"d{'.'.join(str(len(p)) for p in re.findall('[0-9]+', span))[:16]}|{word == '+'}", f"t{j - i}",
            ])
            spans.append((i, j))
    hashed = np.array([[zlib.crc32(f.encode()) % FEATURES for f in row] for row in features], np.int32).reshape(-1, 8)
    return tokens, np.array(spans, np.int32).reshape(-1, 2), hashed


class SpanField:
    """Weights of whole-span features; row 0 is ordinary text, then one row per kind."""

    def __init__(self) -> None:
        self.weights = np.zeros((len(KINDS) + 1, FEATURES))

    def scores(self, spans: np.ndarray, features: np.ndarray) -> np.ndarray:
        """Score of each label for each segment; ordinary text has one token and entities a digit or @ (by construction)."""
        scores = self.weights[:, features].sum(-1)
        scores[0, spans[:, 0] != spans[:, 1]] = -np.inf
        return scores

    def learn(self, examples: list[tuple[str, list[Span]]], epochs: int = EPOCHS) -> None:
        """Maximize the likelihood of the given segmentations (AdaGrad on forward-backward gradients)."""
        prepared = []
        for text, gold in examples:
            tokens, spans, features = candidates(text)
            begins, ends = {a: i for i, (a, _) in enumerate(tokens)}, {b: i for i, (_, b) in enumerate(tokens)}
            labels, covered = {}, set()
            for kind, a, b in gold:
                i, j = begins.get(a), ends.get(b)
                if i is not None and j is not None and not covered & set(range(i, j + 1)):
                    labels[i, j] = 1 + KINDS.index(kind)
                    covered |= set(range(i, j + 1))
            wanted = [(labels.get((i, j), 0 if i == j and i not in covered else -1)) for i, j in spans.tolist()]
            known = {(i, j) for i, j in spans.tolist()}
            if all(span in known for span in labels):
                prepared.append((len(tokens), spans, features, np.array(wanted)))
        squares = np.full_like(self.weights, 1e-6)
        for _ in range(epochs):
            for count, spans, features, wanted in prepared:
                if not len(spans):
                    continue
                scores = self.scores(spans, features)
                merged = np.logaddexp.reduce(scores, 0)
                ahead, behind = np.full(count + 1, -np.inf), np.full(count + 1, -np.inf)
                ahead[0] = behind[count] = 0
                by_first = np.searchsorted(spans[:, 0], np.arange(count + 1))
                for i in range(count):
                    own = slice(by_first[i], by_first[i + 1])
                    np.logaddexp.at(ahead, spans[own, 1] + 1, ahead[i] + merged[own])
                for i in range(count - 1, -1, -1):
                    own = slice(by_first[i], by_first[i + 1])
                    behind[i] = np.logaddexp.reduce(merged[own] + behind[spans[own, 1] + 1])
                step = -np.exp(scores + ahead[spans[:, 0]] + behind[spans[:, 1] + 1] - ahead[count])
                chosen = np.flatnonzero(wanted >= 0)
                step[wanted[chosen], chosen] += 1
                gradient = np.zeros_like(self.weights)
                for label in range(len(gradient)):
                    gradient[label] = np.bincount(features.ravel(), np.repeat(step[label], features.shape[1]), FEATURES)
                squares += gradient**2
                self.weights += 0.3 * gradient / np.sqrt(squares) - 1e-5 * self.weights

    def find(self, text: str) -> list[Span]:
        """The most likely segmentation's entities."""
        tokens, spans, features = candidates(text)
        if not len(spans):
            return []
        scores = self.scores(spans, features)
        label, value = scores.argmax(0).tolist(), scores.max(0).tolist()
        best, back = [0.0] + [-np.inf] * len(tokens), [-1] * (len(tokens) + 1)
        for k, (i, j) in enumerate(spans.tolist()):
            if best[i] + value[k] > best[j + 1]:
                best[j + 1], back[j + 1] = best[i] + value[k], k
        found, at = [], len(tokens)
        while at:
            i, j = spans[back[at]]
            if label[back[at]] and _SIGNS.search(text, tokens[i][0], tokens[j][1]):
                found.append((KINDS[label[back[at]] - 1], tokens[i][0], tokens[j][1]))
            at = int(i)
        return found[::-1]


def train_span_field(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> SpanField:
    """Learn from TRAINING_WINDOWS short windows of documents, chosen by hashed id and text."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for text in batch.column(0):
                text = text.as_py()
                found += [text[a : min(b, a + 600)] for a, b in windows(text)[:4]]
            yield pa.RecordBatch.from_pydict({"part": pa.array(found, pa.string())})

    sample = (
        docs.select(F.col(text_column).cast("string").alias("text")).filter(F.col("text").rlike("[0-9@]"))
        .mapInArrow(cut, "part string").distinct().orderBy(F.xxhash64("part"), "part").limit(TRAINING_WINDOWS)
    )
    field = SpanField()
    field.learn([
        (r.part, [("secret", *m.span(1)) for m in _SECRET.finditer(r.part)] + pattern_spans(r.part)) for r in sample.collect()
    ])
    return field


def all_spans(text: str, field: SpanField) -> tuple[list[Span], list[Span]]:
    """Pattern spans, and all spans: those and the field's that overlap none of them, by kind and start."""
    if not _SIGNS.search(text):
        return [], []
    base = pattern_spans(text)
    taken = sorted((a, b) for _, a, b in base)
    starts = [a for a, _ in taken]
    added = []
    found = [
        (kind, a + start, b + start)
        for window in windows(text)
        for start, end, low, high in parts(*window)
        for kind, a, b in field.find(text[start:end])
        if low <= a + start < high
    ]
    last = 0
    for kind, a, b in found:
        if a >= last:  # else it overlaps an entity of the part before
            last = b
            near = taken[max(0, int(np.searchsorted(starts, a)) - len(KINDS)) : int(np.searchsorted(starts, b))]
            if not any(x < b and a < y for x, y in near):
                added.append((kind, a, b))
    return base, sorted(base + added, key=lambda s: (KINDS.index(s[0]), s[1]))


def find_personal_data(docs: DataFrame, field: SpanField, text_column: str = "text") -> DataFrame:
    """``docs`` with ``pattern_spans`` and ``spans`` (kind, start, end in characters, end exclusive) added.

    A null or empty text has none; a text of any length is searched in parts of
    bounded size. Existing columns of these names are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(field)
    kept = [c for c in docs.columns if c not in ("pattern_spans", "spans")]
    docs = docs.select(*kept)
    at = kept.index(text_column)
    span = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))

    def searched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [all_spans(t.as_py() or "", shared.value) for t in batch.column(at).cast(pa.string())]
            columns = [
                pa.array([[{"kind": k, "start": a, "end": b} for k, a, b in f[side]] for f in found], span) for side in (0, 1)
            ]
            yield pa.RecordBatch.from_arrays([*batch.columns, *columns], [*kept, "pattern_spans", "spans"])

    kind = "array<struct<kind: string, start: bigint, end: bigint>>"
    return docs.mapInArrow(searched, docs.withColumns({n: F.lit(None).cast(kind) for n in ("pattern_spans", "spans")}).schema)


def masked(text: str, spans: list[Span]) -> str:
    """The text with each span replaced by its kind in angle brackets; of overlapping spans, the first names the kind."""
    done, at = [], 0
    for kind, start, end in sorted(spans, key=lambda s: (s[1], s[2], s[0])):
        if start >= at:
            done += [text[at:start], f"<{kind}>"]
        at = max(at, end)
    return "".join([*done, text[at:]])


def mask_personal_data(docs: DataFrame, field: SpanField, text_column: str = "text") -> DataFrame:
    """``docs`` with every span found in the text replaced by its kind in angle brackets; null texts stay null."""
    shared = docs.sparkSession.sparkContext.broadcast(field)

    @F.arrow_udf("string")
    def replaced(column: pa.Array) -> pa.Array:
        texts = (t.as_py() for t in column)
        return pa.array([t and masked(t, all_spans(t, shared.value)[1]) for t in texts], pa.string())

    return docs.withColumn(text_column, replaced(F.col(text_column).cast("string")))
