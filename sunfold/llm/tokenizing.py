"""Token ids and pre-tokens of texts, by a tokenizer file of the ``tokenizers`` library.

The tokenizer is read once where the job is planned and broadcast, so workers
need no copy of the file. Encoding the same word again and again is what costs
time on real text; byte-level tokenizers never merge across a blank that is
followed by a visible character, so texts are cut there and each distinct
piece is encoded once per worker, within a fixed number of remembered pieces.
The texts' ids are then gathered from those of their pieces for many texts at once.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from .arrays import chunks, utf8

# Remembered pieces per worker (about 50 bytes each); when full, remembering starts anew.
CACHE_PIECES = 1 << 20

# New pieces encoded as one text, and bytes of the texts whose ids are gathered at once.
JOINED_PIECES = 256
ENCODED_BYTES = 4 << 20

# How byte-level vocabularies write a blank.
_BLANK_BYTE = "Ġ"

# Characters that are, or in some Unicode version were, white space or invisible.
_MAYBE_BLANK = r"\x00-\x20\x7f-\xa0 ᠎ -⁯　﻿"
_ODD_GAP = f" (?:[{_MAYBE_BLANK}]|$)"
_CUT = regex.compile(f" (?=[^{_MAYBE_BLANK}])")

# Marks that end a word and are always cut from it, and such words.
_MARKS = ".,;:!?"
_ENDED = f"^[A-Za-z]+[{_MARKS}]$"

# The split pattern of byte-level tokenizers.
_PRE_TOKEN = regex.compile(
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# Characters whose class (letter, number, blank, other) is the same in every Unicode version.
_NOT_SETTLED = regex.compile(r"[^\t-\r\x20-\x7e\xa1-ǿ‐-‧‰-⁞€]")

_loaded: dict[int, "TextEncoder"] = {}


class TextEncoder:
    """Encodes whole texts with one tokenizer; ids equal those of encoding each text at once."""

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        parsed = json.loads(definition)
        split = parsed.get("pre_tokenizer") or {}
        self.by_bytes = (
            split.get("type") == "ByteLevel" and split.get("use_regex", True)
            and not split.get("add_prefix_space") and not parsed.get("normalizer")
        )
        self.added = [t["content"] for t in parsed.get("added_tokens") or []]
        self.by_bytes &= not any(" " in a for a in self.added)
        self._opens = np.zeros(self.tokenizer.get_vocab_size(), bool)
        self._opens[[i for token, i in self.tokenizer.get_vocab().items() if token.startswith(_BLANK_BYTE)]] = True
        marks = self._encode([*_MARKS])
        self._cuts_marks = all(len(ids) == 1 for ids in marks)
        self._marks = np.concatenate(marks)
        self._forget()

    def _forget(self) -> None:
        """Start without remembered pieces; the ids of piece ``i`` are ``_ids[_bounds[i]:_bounds[i + 1]]``."""
        self._pieces = pa.array([], pa.large_string())
        self._ids, self._bounds = np.zeros(0, np.uint32), np.zeros(1, np.int64)

    def _encode(self, texts: list[str]) -> list[np.ndarray]:
        found = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [np.array(e.ids, np.uint32) for e in found]

    def _encode_pieces(self, pieces: pa.Array) -> tuple[list[np.ndarray], list[np.ndarray]]:
        """Ids of pieces that each follow a blank and hold none, in runs, and how many each piece has.

        Many are encoded as one text: the token that holds the blank opens the next piece.
        """
        found, sizes = [], []
        bounds = np.append(np.arange(0, len(pieces), JOINED_PIECES), len(pieces)).astype(np.int32)
        runs = pc.binary_join(pa.ListArray.from_arrays(pa.array(bounds), pieces.cast(pa.string())), " ").to_pylist()
        for run, first, last in zip(runs, bounds, bounds[1:], strict=False):
            [ids] = self._encode([" " + run])
            starts = np.flatnonzero(self._opens[ids])
            if len(starts) == last - first:
                found.append(ids)
                sizes.append(np.diff(starts, append=len(ids)))
            else:  # a vocabulary without a token for the blank
                single = self._encode([" " + p for p in run.split(" ")])
                found += single
                sizes.append(np.array([len(x) for x in single], np.int64))
        return found, sizes

    def _numbers(self, pieces: pa.Array) -> np.ndarray:
        """The number of each of these distinct pieces, which follow a blank; new ones are encoded and remembered."""
        if len(self._pieces) > CACHE_PIECES:
            self._forget()
        known = pc.index_in(pieces, value_set=self._pieces).fill_null(-1).to_numpy()
        new = np.flatnonzero(known < 0)
        blank = pc.match_substring(pieces.take(pa.array(new)), " ").to_numpy(zero_copy_only=False)
        new, spaced = np.concatenate([new[~blank], new[blank]]), pieces.take(pa.array(new[blank]))
        found, sizes = self._encode_pieces(pieces.take(pa.array(new[: len(new) - len(spaced)])))
        whole = self._encode([" " + p for p in spaced.to_pylist()])
        numbers = known.astype(np.int64)
        numbers[new] = len(self._pieces) + np.arange(len(new))
        self._pieces = pa.concat_arrays([self._pieces, pieces.take(pa.array(new))])
        self._ids = np.concatenate([self._ids, *found, *whole])
        lengths = np.concatenate([*sizes, np.array([len(x) for x in whole], np.int64)])
        self._bounds = np.concatenate([self._bounds, self._bounds[-1] + np.cumsum(lengths)])
        return numbers

    def _piece_ids(self, pieces: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of these distinct pieces, which follow a blank, end to end, and how many each has.

        A word and the mark that ends it are looked up apart, so the word is encoded once for all marks.
        """
        ended = pc.match_substring_regex(pieces, _ENDED).to_numpy(zero_copy_only=False) & self._cuts_marks
        closed = pieces.filter(pa.array(ended))
        words = pa.concat_arrays([pieces.filter(pa.array(~ended)), pc.utf8_slice_codeunits(closed, 0, -1)]).dictionary_encode()
        number = np.empty(len(pieces), np.int64)
        number[np.concatenate([np.flatnonzero(~ended), np.flatnonzero(ended)])] = self._numbers(words.dictionary)[words.indices.to_numpy()]
        sizes = np.diff(self._bounds)[number] + ended
        stops = np.cumsum(sizes)
        at = np.repeat(self._bounds[number] - stops + sizes, sizes) + np.arange(sizes.sum())
        ids = np.append(self._ids, np.uint32(0))[at]  # a mark's place is read from behind its word and then filled
        marks = pc.index_in(pc.utf8_slice_codeunits(closed, -1), value_set=pa.array([*_MARKS], closed.type))
        ids[stops[ended] - 1] = self._marks[marks.to_numpy()]
        return ids, sizes

    def encode(self, texts: pa.Array) -> Iterator[bytes]:
        """Ids of each text as little-endian unsigned 32-bit integers; a null text has none."""
        for first, last in chunks(utf8(texts)[1], ENCODED_BYTES):
            yield from self._encode_rows(texts[first:last].cast(pa.large_string()).fill_null(""))
            pa.default_memory_pool().release_unused()  # else workers that wait for their next task keep it

    def _encode_rows(self, column: pa.Array) -> list[bytes]:
        texts = column.to_pylist()
        out = [b""] * len(texts)
        rows: dict[str, list[int]] = {"whole": [], "even": [], "odd": []}
        for row, (text, odd_gap) in enumerate(zip(texts, pc.match_substring_regex(column, _ODD_GAP).to_pylist(), strict=True)):
            whole = not self.by_bytes or any(a in text for a in self.added)
            rows["whole" if whole else "odd" if odd_gap else "even"].append(row)
        for row, ids in zip(rows["whole"], self._encode([texts[r] for r in rows["whole"]]), strict=True):
            out[row] = ids.tobytes()

        even = pc.split_pattern(column.take(pa.array(rows["even"], pa.int64())), " ")
        odd = [_CUT.split(texts[r]) for r in rows["odd"]]
        pieces = pa.concat_arrays([even.flatten(), pa.array([p for found in odd for p in found], pa.large_string())])
        counts = np.concatenate([even.value_lengths().to_numpy(), np.array([len(found) for found in odd], np.int64)])
        if len(counts) == 0:
            return out
        ends = np.cumsum(counts)
        follows = np.ones(len(pieces), bool)  # the first piece of a text has no blank before it
        follows[ends - counts] = False
        later = pieces.filter(pa.array(follows)).dictionary_encode()
        opening = self._encode(pieces.filter(pa.array(~follows)).to_pylist())
        number = np.empty(len(pieces), np.int64)
        found, sizes = self._piece_ids(later.dictionary)
        number[follows] = later.indices.to_numpy()
        number[~follows] = len(sizes) + np.arange(len(opening))

        sizes = np.concatenate([sizes, np.array([len(x) for x in opening], np.int64)])
        lengths = sizes[number]
        stops = np.cumsum(lengths)
        moved = (np.cumsum(sizes) - sizes)[number] - stops + lengths
        ids = np.concatenate([found, *opening])[np.repeat(moved, lengths) + np.arange(stops[-1])]
        stops = stops[ends - 1].tolist()
        for row, start, stop in zip(rows["even"] + rows["odd"], [0, *stops], stops, strict=False):
            out[row] = ids[start:stop].tobytes()
        return out

    def pre_tokens(self, text: str) -> list[str]:
        """The text cut where the tokenizer never merges; each special string of the vocabulary is one."""
        for added in self.added:
            if added in text:
                parts = text.split(added)
                out = self.pre_tokens(parts[0])
                for part in parts[1:]:
                    out.append(added)
                    out += self.pre_tokens(part)
                return out
        if not self.by_bytes:
            return [text] if text else []
        if text.isascii() and text.isprintable() or not _NOT_SETTLED.search(text):
            return _PRE_TOKEN.findall(text)
        return [text[a:b] for _, (a, b) in self.tokenizer.pre_tokenizer.pre_tokenize_str(text)]

    def count_pieces(self, pre_tokens: list[str]) -> list[int]:
        """How many ids each pre-token has."""
        return [len(e) for e in self.tokenizer.encode_batch_fast(pre_tokens, add_special_tokens=False)]


def share_tokenizer(spark: SparkSession, path: str) -> Broadcast:
    """Read a ``tokenizers`` file and broadcast its text (a vocabulary, a few MB whatever the corpus)."""
    with open(path, encoding="utf-8") as file:
        return spark.sparkContext.broadcast(file.read())


def encoder(definition: Broadcast) -> TextEncoder:
    """The worker's encoder of a shared tokenizer, loaded once per worker."""
    key = hash(definition.value)
    if key not in _loaded:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        _loaded.clear()
        _loaded[key] = TextEncoder(definition.value)
    return _loaded[key]
