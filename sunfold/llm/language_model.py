"""Scoring documents with a gated recurrent language model.

Words outside the network's vocabulary share one output, divided among them by
their counts in the whole training corpus. Output words are grouped in classes:
P(word) = P(class | state) * P(word | class, state). Word counts and the network
are learned from every training document. The network learns in rounds: each
partition runs truncated backpropagation on its own documents, then the weights
are averaged by the words behind them. While scoring, the state is carried through
a document from its first word to its end, however long it is.
"""

from __future__ import annotations

import copy
import heapq
from collections.abc import Callable, Iterator
from itertools import batched, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .arrays import HashIndex, chunks, mix, utf8, word_hashes
from .stored import store

# Output classes and words in each; the two first words are "any other word" and the end of a text.
CLASSES, CLASS_WORDS = 64, 64
VOCABULARY = CLASSES * CLASS_WORDS
OTHER, END = 0, 1

# Units of the recurrent state, steps per training window, texts side by side.
UNITS, WINDOW, LANES = 24, 32, 64

# Passes over the training documents.
EPOCHS = 2

# Rounds of a pass end at these parts of the documents (the last is all of them). The
# first are short, so that partitions agree on a common start before they learn much.
ROUND_ENDS = (1, 8, 64)

# Outputs up to this size need no shift before ``exp``.
LARGE_OUTPUT = 60

# Weights averaged in one piece, and weights updated at once (few enough to stay in a core's cache).
PIECE_WEIGHTS = 8192
UPDATED_WEIGHTS = 1 << 16

# Runs of texts (of about a megabyte each) scored side by side: the more, the wider each step.
SCORED_RUNS = 32

# A word making up at least 1/FREQUENT_SHARE of all tokens is looked up in a broadcast
# table, which therefore never exceeds this many rows.
FREQUENT_SHARE = 2_000_000

# The end of a text in the table of word counts.
_END_HASH = np.uint64(1)


def lanes(texts: list[np.ndarray], width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Lay texts end to end in at most ``width`` lanes: (inputs, targets, text of each cell), time by lane.

    Each text reads END first and predicts its words and END; unused cells
    belong to text -1. Longest texts first, each into the emptiest lane.
    """
    longest = max((len(t) for t in texts), default=0) + 1
    total = sum(len(t) + 1 for t in texts)
    width = max(1, min(width, -(-total // longest)))
    heap = [(0, lane) for lane in range(width)]
    places = []
    for number in sorted(range(len(texts)), key=lambda i: -len(texts[i])):
        used, lane = heapq.heappop(heap)
        places.append((number, lane, used))
        heapq.heappush(heap, (used + len(texts[number]) + 1, lane))
    steps = max(used for used, _ in heap)
    inputs, targets = np.full((width, steps), END, np.int32), np.zeros((width, steps), np.int32)
    owner = np.full((width, steps), -1, np.int32)
    for number, lane, at in places:
        n = len(texts[number])
        inputs[lane, at + 1 : at + n + 1] = texts[number]
        targets[lane, at : at + n] = texts[number]
        targets[lane, at + n] = END
        owner[lane, at : at + n + 1] = number
    return inputs.T, targets.T, owner.T


class RecurrentModel:
    """A GRU whose word embeddings are stored as its gates' inputs.

    All weights lie in one row, ``values``. Arrays over a window of steps are laid
    out by step, unit and lane, so that each step works on whole rows of lanes.
    """

    def __init__(self, counts: np.ndarray, units: int = UNITS, seed: int = 0):
        """``counts`` of the vocabulary set the output biases, so training starts from word frequencies."""
        random = np.random.default_rng(seed)
        shares = np.log((counts + 1.0) / (counts + 1.0).sum()).reshape(CLASSES, CLASS_WORDS)
        of_class = np.log(np.exp(shares).sum(1))
        self.units = units
        self.values = np.zeros(3 * units * (VOCABULARY + units) + (units + 1) * (CLASSES + VOCABULARY), np.float32)
        self.moments, self.updates = None, 0
        p = self.parts(self.values)
        p["inputs"][:] = random.normal(0, 0.1, (VOCABULARY, 3 * units))
        p["state"][:] = random.normal(0, 1 / np.sqrt(units), (units, 3 * units))
        p["classes"][-1] = of_class
        p["words"][:, -1] = shares - of_class[:, None]

    def parts(self, values: np.ndarray) -> dict[str, np.ndarray]:
        """Views by name of a row of weights or of their gradients; the output layers' last rows are biases."""
        n, at, out = self.units, 0, {}
        shapes = {"inputs": (VOCABULARY, 3 * n), "state": (n, 3 * n), "classes": (n + 1, CLASSES), "words": (CLASSES, n + 1, CLASS_WORDS)}
        for name, shape in shapes.items():
            last = at + int(np.prod(shape))
            out[name], at = values[at:last].reshape(shape), last
        return out

    def run(self, inputs: np.ndarray, goes_on: np.ndarray, h: np.ndarray) -> tuple[np.ndarray, ...]:
        """Follow a window: (states after each step, states before it, gates and candidates, what candidates recall).

        ``goes_on`` is 0 at steps that begin a text and 1 elsewhere.
        """
        n, p = self.units, self.parts(self.values)
        gates = np.ascontiguousarray(p["inputs"][inputs].transpose(0, 2, 1))
        recalled = np.empty_like(gates)
        before, states = np.empty((2, len(inputs), *h.shape), np.float32)
        u, new = np.ascontiguousarray(p["state"].T), np.empty_like(h)
        for t in range(len(inputs)):
            zr, c, a = gates[t, : 2 * n], gates[t, 2 * n :], recalled[t]
            kept = np.multiply(h, goes_on[t], out=before[t])
            np.matmul(u, kept, out=a)
            zr += a[: 2 * n]
            np.negative(zr, out=zr)
            np.exp(zr, out=zr)
            zr += 1
            np.reciprocal(zr, out=zr)
            c += np.multiply(zr[n:], a[2 * n :], out=new)
            np.tanh(c, out=c)
            h = np.subtract(kept, c, out=states[t])
            h *= zr[:n]
            h += c
        return states, before, gates, recalled[:, 2 * n :]

    def _outputs(self, states: np.ndarray, targets: np.ndarray) -> tuple[np.ndarray, list[tuple[int, int, int]], np.ndarray, np.ndarray]:
        """Outputs for rows of states whose targets are in ascending order.

        Returns the states with a one for the biases, (class, first row, last row) of
        each class that occurs, and both layers' outputs, small enough for ``exp``.
        """
        p = self.parts(self.values)
        own = np.ones((len(states), self.units + 1), np.float32)
        own[:, :-1] = states
        cuts = np.searchsorted(targets, np.arange(CLASSES + 1) * CLASS_WORDS).tolist()
        runs = [(k, first, last) for k, (first, last) in enumerate(pairwise(cuts)) if last > first]
        classes, words = own @ p["classes"], np.empty((len(own), CLASS_WORDS), np.float32)
        for k, first, last in runs:
            np.matmul(own[first:last], p["words"][k], out=words[first:last])
        for layer in (classes, words):
            if layer.size and max(layer.max(), -layer.min()) > LARGE_OUTPUT:
                layer -= layer.max(1, keepdims=True)
        return own, runs, classes, words

    def log_probabilities(self, states: np.ndarray, targets: np.ndarray) -> np.ndarray:
        """Natural log P(target) for rows of states."""
        order = np.argsort(targets.astype(np.uint16), kind="stable")
        targets, rows, out = targets[order], np.arange(len(order)), np.empty(len(order), np.float32)
        _, _, classes, words = self._outputs(states[order], targets)
        logs = classes[rows, targets // CLASS_WORDS] + words[rows, targets % CLASS_WORDS]
        for layer in (classes, words):
            logs -= np.log(np.exp(layer, out=layer) @ np.ones(layer.shape[1], np.float32))
        out[order] = logs
        return out

    def _output_gradients(self, states: np.ndarray, targets: np.ndarray, weight: float, grads: dict[str, np.ndarray]) -> np.ndarray:
        """Write the gradients of ``weight`` times the loss to ``grads``' output layers; returns those of the states."""
        p, n = self.parts(self.values), self.units
        order = np.argsort(targets.astype(np.uint16), kind="stable")
        targets, rows = targets[order], np.arange(len(order))
        own, runs, classes, words = self._outputs(states[order], targets)
        for layer, target in ((classes, targets // CLASS_WORDS), (words, targets % CLASS_WORDS)):
            np.exp(layer, out=layer)
            layer *= (np.float32(weight) / (layer @ np.ones(layer.shape[1], np.float32)))[:, None]
            layer[rows, target] -= weight
        np.matmul(own.T, classes, out=grads["classes"])
        back, of_words = classes @ p["classes"][:n].T, np.empty((len(own), n), np.float32)
        grads["words"][:] = 0
        for k, first, last in runs:
            np.matmul(own[first:last].T, words[first:last], out=grads["words"][k])
            np.matmul(words[first:last], p["words"][k, :n].T, out=of_words[first:last])
        back += of_words
        out = np.empty_like(back)
        out[order] = back
        return out

    def score(self, texts: list[np.ndarray]) -> np.ndarray:
        """Natural log-likelihood of each whole text, its end included."""
        inputs, targets, owner = lanes(texts, 8 * LANES)
        totals = np.zeros(len(texts))
        h = np.zeros((self.units, inputs.shape[1]), np.float32)
        goes_on = np.vstack([np.zeros((1, inputs.shape[1]), bool), owner[1:] == owner[:-1]]).astype(np.float32)
        for t in range(0, len(inputs), WINDOW):
            part = slice(t, t + WINDOW)
            states = self.run(inputs[part], goes_on[part], h)[0]
            h = states[-1]
            used = owner[part] >= 0
            logs = self.log_probabilities(states.transpose(0, 2, 1)[used], targets[part][used])
            totals += np.bincount(owner[part][used], logs, len(texts))
        return totals

    def train(self, words: np.ndarray, bounds: np.ndarray, rate: float = 0.01) -> None:
        """Adam on windows of WINDOW steps; gradients stop at a window's start, the state goes on.

        The texts (``words``, each starting at its bound) are laid end to end and
        cut into equal lanes, so one long text fills all lanes as well as many short ones.
        """
        if self.moments is None:
            self.moments = np.zeros((2, len(self.values)), np.float32)
        # moments of words long unread fade to numbers so small that processors are slow with them
        self.moments[0, np.abs(self.moments[0]) < 1e-30] = 0
        n, total = self.units, len(words) + len(bounds) - 1
        width = max(1, min(LANES, total // WINDOW))
        steps = -(-total // width)

        def laid(cells: np.ndarray) -> np.ndarray:
            return np.ascontiguousarray(np.pad(cells, (0, width * steps - total)).reshape(width, steps).T)

        goes_on = np.ones(total, np.float32)
        goes_on[bounds[:-1] + np.arange(len(bounds) - 1)] = 0
        inputs, targets = laid(np.insert(words, bounds[:-1], END)), laid(np.insert(words, bounds[1:], END))
        goes_on, cells = laid(goes_on), laid(np.ones(total, bool))
        slopes = np.zeros_like(self.values)
        grads, h = self.parts(slopes), np.zeros((n, width), np.float32)
        for t in range(0, steps, WINDOW):
            part = slice(t, t + WINDOW)
            states, before, gates, recalled = self.run(inputs[part], goes_on[part], h)
            h, used = states[-1], cells[part]
            back = np.zeros((*used.shape, n), np.float32)
            back[used] = self._output_gradients(
                states.transpose(0, 2, 1)[used], targets[part][used], WINDOW / max(1, int(used.sum())), grads
            )
            read, entered = self._recurrent_gradients(inputs[part], goes_on[part], back.transpose(0, 2, 1), before, gates, recalled, grads)
            self._update(slopes, read, entered, rate)

    def _recurrent_gradients(
        self, inputs: np.ndarray, goes_on: np.ndarray, back: np.ndarray, before: np.ndarray, gates: np.ndarray, recalled: np.ndarray,
        grads: dict[str, np.ndarray],
    ) -> tuple[np.ndarray, np.ndarray]:
        """Go back through a window that ``run`` followed; returns the words read and the gradients of their inputs."""
        n, u = self.units, self.parts(self.values)["state"]
        z, r, c = gates[:, :n], gates[:, n : 2 * n], gates[:, 2 * n :]
        # how much of a state's gradient reaches the candidate, the gate z and, from the candidate, the gate r
        to_c = (1 - z) * (1 - c * c)
        to_z = (before - c) * z * (1 - z)
        to_r = recalled * r * (1 - r)
        z = z * goes_on[:, None]
        d, later = np.ascontiguousarray(back), np.zeros_like(before[0])
        entered, da = np.empty_like(gates), np.empty_like(gates)
        for i in range(len(inputs) - 1, -1, -1):
            own, a = d[i], da[i]
            own += later
            dc = np.multiply(own, to_c[i], out=entered[i, 2 * n :])
            np.multiply(own, to_z[i], out=a[:n])
            np.multiply(dc, to_r[i], out=a[n : 2 * n])
            np.multiply(dc, r[i], out=a[2 * n :])
            np.matmul(u, a, out=later)
            later *= goes_on[i]
            own *= z[i]
            later += own
        entered[:, : 2 * n] = da[:, : 2 * n]
        np.matmul(before, da.transpose(0, 2, 1)).sum(0, out=grads["state"])
        read = inputs.ravel()
        order = np.argsort(read.astype(np.uint16), kind="stable")
        heads = np.flatnonzero(np.diff(read[order], prepend=-1))
        rows = entered.transpose(0, 2, 1).reshape(-1, 3 * n)[order]
        # two numbers at a time, as the parts of a complex one, are added in half the time
        pairs = rows.view(np.complex64) if n % 2 == 0 else rows
        return read[order[heads]], np.add.reduceat(pairs, heads).view(np.float32)

    def _update(self, slopes: np.ndarray, read: np.ndarray, entered: np.ndarray, rate: float) -> None:
        """One step of Adam. Only words that were ``read`` have gradients of their inputs, ``entered``."""
        dense = VOCABULARY * 3 * self.units
        m, v = self.moments
        for g, first, second in (
            (entered, self.parts(m)["inputs"], self.parts(v)["inputs"]), (slopes[dense:], m[dense:], v[dense:]),
        ):
            at = read if g is entered else slice(None)
            np.clip(g, -1, 1, out=g)
            first[at] += g * np.float32(0.1 / 0.9)
            g *= g
            second[at] += g * np.float32(0.01 / 0.99)
        self.updates += 1
        spread = np.sqrt(1 - 0.99**self.updates)
        step, least = np.float32(rate * spread / (1 - 0.9**self.updates)), np.float32(1e-6 * spread)
        for at in range(0, len(m), UPDATED_WEIGHTS):
            part = slice(at, at + UPDATED_WEIGHTS)
            m[part] *= np.float32(0.9)
            v[part] *= np.float32(0.99)
            move = np.sqrt(v[part])
            move += least
            np.divide(m[part], move, out=move)
            move *= step
            self.values[part] -= move


def _texts_as_words(column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Runs of texts: (first row, word hashes, bounds)."""
    data, bounds = utf8(column)
    for first, last in chunks(bounds):
        part = bounds[first : last + 1]
        yield first, *word_hashes(data[part[0] : part[-1]], part - part[0])


def _counted(hashes: np.ndarray, uses: np.ndarray | None = None) -> pa.RecordBatch:
    words, at, n = np.unique(hashes, return_inverse=True, return_counts=True)
    total = n if uses is None else np.bincount(at, uses, len(words)).astype(np.int64)
    return pa.RecordBatch.from_arrays([pa.array(words.view(np.int64)), pa.array(total, pa.int64())], ["word", "uses"])


def _train_round(network: RecurrentModel, texts: DataFrame, known_words: Callable[[np.ndarray], np.ndarray]) -> None:
    """Every partition goes on from ``network`` with all of its texts; ``network`` becomes the average by words.

    The weights are averaged piece by piece while they stream in, so neither a
    task's memory nor what reaches the driver grows with the number of partitions.
    """
    sent = texts.sparkSession.sparkContext.broadcast(network)

    def trained(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, seen = copy.deepcopy(sent.value), 0
        for batch in batches:
            for _, hashes, bounds in _texts_as_words(batch.column(0)):
                own.train(known_words(hashes), bounds)
                seen += len(hashes) + len(bounds) - 1
        if seen:
            weights = own.values
            pieces = [weights[i : i + PIECE_WEIGHTS].tobytes() for i in range(0, len(weights), PIECE_WEIGHTS)]
            yield pa.RecordBatch.from_arrays(
                [pa.array(range(len(pieces)), pa.int32()), pa.array([seen] * len(pieces), pa.int64()), pa.array(pieces, pa.binary())],
                ["piece", "words", "weights"],
            )

    def averaged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, words = {}, {}
        for batch in batches:
            for piece, seen, weights in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                sums[piece] = sums.get(piece, 0) + np.frombuffer(weights, np.float32).astype(np.float64) * seen
                words[piece] = words.get(piece, 0) + seen
        means = [(sums[k] / words[k]).astype(np.float32).tobytes() for k in sums]
        yield pa.RecordBatch.from_arrays([pa.array(list(sums), pa.int32()), pa.array(means, pa.binary())], ["piece", "weights"])

    pieces = -(-len(network.values) // PIECE_WEIGHTS)
    found = (
        texts.mapInArrow(trained, "piece int, words long, weights binary")
        .repartition(min(pieces, 16), "piece")
        .mapInArrow(averaged, "piece int, weights binary")
        .collect()  # one row per piece of the weights
    )
    if found:
        network.values = np.frombuffer(b"".join(r.weights for r in sorted(found, key=lambda r: r.piece)), np.float32).copy()


def score_documents(docs: DataFrame, training: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per document with two log10 probabilities of its whole text, A-Z lowered.

    Columns: the id, ``n_tokens`` (words and one end), ``n_known`` (tokens that occur
    in ``training``), ``train_tokens``, ``base_score`` (word frequencies with one added
    to each count) and ``score`` (the recurrent model). A null or empty text is one
    end. Without training documents both scores rest on no counts. Rows with equal or
    null ids stay separate rows.
    """
    spark = docs.sparkSession

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            for _, hashes, bounds in _texts_as_words(batch.column(0)):
                held.append(np.concatenate([hashes, np.full(len(bounds) - 1, _END_HASH)]))
                size += len(held[-1])
                if size > 4_000_000:
                    yield _counted(np.concatenate(held))
                    held, size = [], 0
        if held:
            yield _counted(np.concatenate(held))

    learned = training.select(F.col(text_column).cast("string").alias("text"), F.col(id_column).cast("string").alias("id"))
    counts = store(
        learned.select("text").mapInArrow(counted, "word long, uses long").groupBy("word").agg(F.sum("uses").alias("uses")),
        "word-counts",
    )
    tokens, distinct = counts.agg(F.coalesce(F.sum("uses"), F.lit(0)), F.count("*")).first()
    is_frequent = F.col("uses") * FREQUENT_SHARE >= F.lit(tokens)
    frequent = counts.filter(is_frequent).toPandas()
    words, uses = frequent["word"].to_numpy(np.int64).view(np.uint64), frequent["uses"].to_numpy(np.int64)
    top = np.lexsort((words, -uses))
    top = top[words[top] != _END_HASH][: VOCABULARY - 2]
    ends = int(uses[words == _END_HASH].sum())
    other_tokens, other_words = tokens - ends - int(uses[top].sum()), distinct - len(top) - (ends > 0)
    ids = np.zeros(len(words), np.int32)  # OTHER
    ids[top] = np.arange(2, 2 + len(top))
    start = np.zeros(VOCABULARY)
    start[OTHER], start[END], start[2 : 2 + len(top)] = other_tokens, ends, uses[top]
    index = spark.sparkContext.broadcast((HashIndex(words), ids, uses))

    def known_words(hashes: np.ndarray) -> np.ndarray:
        find, ids_of, _ = index.value
        at = find.find(hashes)
        return np.where(at >= 0, ids_of[at], OTHER) if len(ids_of) else np.zeros(len(at), np.int32)

    network = RecurrentModel(start)
    texts = learned.select("text").filter("text IS NOT NULL")
    part = F.pmod(F.xxhash64("text"), F.lit(ROUND_ENDS[-1]))
    for _ in range(EPOCHS):
        for low, high in pairwise((0, *ROUND_ENDS)):
            _train_round(network, texts.filter((part >= low) & (part < high)), known_words)
    model = spark.sparkContext.broadcast(network)

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = batch.column(0).to_numpy()
            for runs in batched(_texts_as_words(batch.column(1)), SCORED_RUNS):
                yield from scored_runs(batch, rows, runs)

    def scored_runs(batch: pa.RecordBatch, rows: np.ndarray, runs: tuple) -> Iterator[pa.RecordBatch]:
        find, ids_of, uses_of = index.value
        places = [find.find(hashes) for _, hashes, _ in runs]
        inputs = [np.where(at >= 0, ids_of[at], OTHER) if len(ids_of) else np.zeros(len(at), np.int32) for at in places]
        networks = model.value.score([text for known, run in zip(inputs, runs, strict=True) for text in np.split(known, run[2][1:-1])])
        done = 0
        for (first, hashes, bounds), at, known in zip(runs, places, inputs, strict=True):
            n = len(bounds) - 1
            network, done = networks[done : done + n], done + n
            text = np.repeat(np.arange(n), np.diff(bounds))
            frequent = at >= 0
            seen = np.where(frequent, uses_of[at], 0) if len(uses_of) else np.zeros(len(at), np.int64)
            logs = np.log10(seen + 1.0)
            # words to be looked up in the full table: one entry per text and word
            rare = np.flatnonzero(~frequent)
            rare = rare[np.lexsort((hashes[rare], text[rare]))]
            new = np.ones(len(rare), bool)
            new[1:] = (hashes[rare][1:] != hashes[rare][:-1]) | (text[rare][1:] != text[rare][:-1])
            heads = np.flatnonzero(new)
            times = np.diff(np.append(heads, len(rare)))
            m, own = len(heads), rows[first : first + n]
            none = np.zeros(m)
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(np.concatenate([own, own[text[rare[heads]]]])),
                    pa.array(np.concatenate([mix(own.astype(np.uint64) + np.uint64(2)), hashes[rare[heads]]]).view(np.int64)),
                    pa.array(np.concatenate([np.zeros(n, np.int64), times])),
                    pa.array(np.concatenate([np.diff(bounds) + 1, np.zeros(m, np.int64)])),
                    pa.array(np.concatenate([np.bincount(text[frequent], minlength=n) + (ends > 0), np.zeros(m, np.int64)])),
                    pa.array(np.concatenate([np.bincount(text, logs, n) + np.log10(ends + 1.0), none])),
                    pa.array(np.concatenate([
                        network / np.log(10) + np.bincount(text, (logs - np.log10(other_tokens + other_words + 1.0)) * (known == OTHER), n), none,
                    ])),
                    batch.column(2).take(pa.array([*range(first, first + n)] + [None] * m, pa.int32())),
                ],
                ["row", "word", "times", "n_tokens", "n_known", "base", "model", "id"],
            )

    id_type = docs.schema[id_column].dataType.simpleString()
    parts = docs.select(
        F.monotonically_increasing_id().alias("row"), F.col(text_column).cast("string").alias("text"), F.col(id_column).alias("id")
    ).mapInArrow(scored, f"row long, word long, times long, n_tokens long, n_known long, base double, model double, id {id_type}")
    rare_log = F.sum(F.col("times") * F.log10(F.coalesce("uses", F.lit(0)) + 1.0))
    return (
        parts.join(counts.filter(~is_frequent), "word", "left")
        .groupBy("row")
        .agg(
            F.max("id").alias(id_column),
            F.sum("n_tokens").alias("n_tokens"),
            (F.sum("n_known") + F.sum(F.when(F.col("uses") > 0, F.col("times")).otherwise(0))).alias("n_known"),
            F.lit(tokens).cast("long").alias("train_tokens"),
            (F.sum("base") + rare_log - F.sum("n_tokens") * F.log10(F.lit(float(tokens + distinct + 1)))).alias("base_score"),
            (F.sum("model") + rare_log).alias("score"),
        )
        .drop("row")
    )
