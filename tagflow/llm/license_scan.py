"""Find license texts and notices in documents.

Each template is a whole license text, reduced to winnowed fingerprints: of every few neighbouring word runs the one with the
smallest hash. An inverted index from fingerprint to template and place turns the word runs of a document into offsets
between document and template. Where enough of them agree, a banded alignment decides how much of the template is there
and which words of the document it covers. Short notices hold too few words for that and are matched word for word.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from functools import cache, cached_property
from importlib.resources import files

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagflow.llm.license_notices import find_notices
from tagflow.llm.words import run_hashes, word_hashes, word_spans

#: Words in a fingerprint, and neighbouring runs of which one is kept.
RUN, WINDOW = 3, 3
#: Words that may be inserted or missing before the alignment leaves its band, as a share of the template.
BAND = 0.25
#: Share of a template's fingerprints that must agree on an offset; changed words spoil up to ``RUN`` runs each.
MIN_AGREEING = 0.1
#: Shorter templates have to stand in a document word for word, as one other word may name another license.
SHORTEST_PARTIAL = 30

#: Whole texts of common public licenses, by SPDX identifier.
TEMPLATES = {f.name.removesuffix(".txt"): f.read_text(encoding="utf-8")
             for f in sorted(files("tagflow.llm").joinpath("licenses").iterdir(), key=lambda f: f.name) if f.name.endswith(".txt")}

#: ASCII letters in lower case, other ASCII characters but digits as white space, and all other bytes as they are.
_PLAIN = bytes(ord(chr(b).lower()) if chr(b).isalnum() else 32 for b in range(128)) + bytes(range(128, 256))


def plain(text: str) -> bytes:
    return text.encode("utf-8", "replace").translate(_PLAIN)


class Template:
    """The words of a license text, with the places of each word as bits for the alignment."""

    def __init__(self, name: str, text: str):
        self.name, self.words = name, word_hashes(plain(text))
        self.size = self.words.size
        self.band = max(1, int(BAND * self.size))
        whole = text.strip().encode()
        self.closing = whole[len(whole.translate(_PLAIN).rstrip()) :]  # the full stop, mostly

    @cached_property
    def places(self) -> tuple[dict[int, int], dict[int, int]]:
        """For each word its places in the template, and in the template read backwards."""
        both = defaultdict(int), defaultdict(int)
        for i, word in enumerate(self.words.tolist()):
            both[0][word] |= 1 << i
            both[1][word] |= 1 << (self.size - 1 - i)
        return both

    def align(self, words: np.ndarray, offset: int, low: int, high: int) -> tuple[int, int, int]:
        """How many words of the template stand, in order, near ``offset`` in ``words[low:high]``, and the first and the end
        of the words that they cover. A cover ends where going on would add more other words than words of the template."""
        low, high = max(low, offset - self.band), min(high, offset + self.size + self.band)
        _, taken = self._common(words[low:high].tolist(), self.places[0], low - offset)
        end = low + taken
        length, taken = self._common(words[low:end][::-1].tolist(), self.places[1], offset + self.size - end)
        return length, end - taken, end

    def _common(self, words: list[int], places: dict[int, int], shift: int) -> tuple[int, int]:
        """Longest common subsequence of the template and a start of ``words``, and the length of that start.

        Each bit of ``open_`` is a place of the template at which the length does not grow; a carry out of the last one
        makes the subsequence longer. Word ``j`` may only match within the band around place ``j + shift``.
        """
        full = (1 << self.size) - 1
        open_, length, best = full, 0, (0, 0, 0)
        band = (1 << (2 * self.band + 1)) - 1
        for j, word in enumerate(words):
            if not (match := places.get(word, 0)):
                continue
            first = j + shift - self.band
            match &= band << first if first >= 0 else band >> -first
            match &= open_
            if not match:
                continue
            total = open_ + match
            open_ = (total | (open_ & ~match)) & full
            if total > full:
                length += 1
                if 2 * length - j > best[0] or not best[1]:
                    best = (2 * length - j, length, j + 1)
        return best[1:]


class TemplateIndex:
    """The templates and the inverted index of their fingerprints."""

    def __init__(self, templates: dict[str, str]):
        self.templates = [Template(name, text) for name, text in templates.items()]
        self.needed, found = [], []
        for t, template in enumerate(self.templates):
            runs = run_hashes(template.words, RUN)
            if not runs.size:
                raise ValueError(f"template {template.name!r} has fewer than {RUN} words")
            windows = np.lib.stride_tricks.sliding_window_view(runs, min(WINDOW, runs.size))
            at = np.unique(np.arange(len(windows)) + windows.argmin(axis=1))
            self.needed.append(max(1, int(MIN_AGREEING * at.size)))
            found.append((runs[at], np.full(at.size, t), at))
        runs, owner, place = (np.concatenate(c) for c in zip(*found, strict=True))
        order = np.argsort(runs, kind="stable")
        self.runs, self.owner, self.place = runs[order], owner[order], place[order]
        self.maybe = np.zeros(1 << 22, dtype=bool)
        self.maybe[self.runs >> np.uint64(42)] = True

    def hits(self, words: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """For each template with enough fingerprints in ``words``, where they are and the offsets they give."""
        runs = run_hashes(words, RUN)
        at = np.flatnonzero(self.maybe[runs >> np.uint64(42)])
        if not at.size:
            return
        first, last = (np.searchsorted(self.runs, runs[at], side) for side in ("left", "right"))
        n = last - first
        at = np.repeat(at, n)
        entry = np.arange(at.size) + np.repeat(first - np.cumsum(n) + n, n)
        owner, offset = self.owner[entry], at - self.place[entry]
        for t, count in enumerate(np.bincount(owner, minlength=len(self.templates)).tolist()):
            if count >= self.needed[t]:
                yield t, at[owner == t], offset[owner == t]


def occurrences(template: Template, needed: int, words: np.ndarray, at: np.ndarray, offset: np.ndarray,
                min_coverage: float) -> Iterator[tuple[int, int, int]]:
    """Length, first and end word of every occurrence of ``template``; those found do not overlap."""
    if template.size < SHORTEST_PARTIAL:
        done = 0
        for first in np.unique(offset).tolist():
            if first >= done and np.array_equal(words[first : first + template.size], template.words):
                done = first + template.size
                yield template.size, first, done
        return
    # Stretches of the document that are still open; an occurrence splits its own in two.
    order = np.argsort(offset, kind="stable")
    at, offset = at[order], offset[order]
    stretches = [(0, words.size)]
    while stretches:
        low, high = stretches.pop()
        inside = (at >= low) & (at + RUN <= high)
        places, offsets = at[inside], offset[inside]
        while offsets.size >= needed:
            agreeing = np.searchsorted(offsets, offsets + template.band // 2, "right") - np.arange(offsets.size)
            best = int(agreeing.argmax())
            if agreeing[best] < needed:
                break
            group = slice(best, best + int(agreeing[best]))
            length, first, end = template.align(words, int(np.median(offsets[group])), low, high)
            if length >= min_coverage * template.size:
                yield length, first, end
                stretches += [(low, first), (end, high)]
                break
            places, offsets = np.delete(places, group), np.delete(offsets, group)


@cache
def _index(templates: tuple[tuple[str, str], ...]) -> TemplateIndex:
    return TemplateIndex(dict(templates))


def scan_licenses(docs: DataFrame, templates: dict[str, str] | None = None, min_coverage: float = 0.8) -> DataFrame:
    """License texts and notices found in documents: one row per occurrence.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. Returns ``doc_id``, ``license``, ``coverage``
    (share of the words of the whole license text found, in order), and the stretch of the text that it covers as
    ``start`` and ``end`` (characters) and ``n_words``. Case and ASCII punctuation do not count. ``templates`` are looked
    for instead of the texts of common licenses; one of fewer than 30 words has to be there word for word.

    A notice, such as "released under the MIT License", an SPDX line or a link to a license, is named "MIT notice" and has
    coverage 1. It names the license without a version if it gives none that the license has.

    Of overlapping texts the one that differs least from the document counts, and notices inside a text do not. Null and
    empty texts give no row. Repeated rows are scanned each. An empty table gives an empty result.
    """
    chosen = None if templates is None else tuple(templates.items())
    _index(chosen or tuple(TEMPLATES.items()))  # reports unusable templates at once
    fields = {"doc_id": pa.int64(), "license": pa.string(), "coverage": pa.float64(), "start": pa.int64(),
              "end": pa.int64(), "n_words": pa.int64()}

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = _index(chosen or tuple(TEMPLATES.items()))
        for batch in batches:
            rows = [(doc_id, *found) for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"], strict=True)
                    for found in scan_text(text.as_py() or "", index, min_coverage)]
            columns = list(zip(*rows, strict=True)) or [[]] * len(fields)
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, fields.values(), strict=True)], list(fields))

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        scan, "doc_id long, license string, coverage double, start long, end long, n_words long")


def scan_text(text: str, index: TemplateIndex, min_coverage: float) -> Iterator[tuple[str, float, int, int, int]]:
    """Name, coverage, first and end character and number of words of each license in ``text``."""
    raw = text.encode("utf-8", "replace")
    data = raw.translate(_PLAIN)
    words = word_hashes(data)
    found = []
    for t, at, offset in index.hits(words):
        template = index.templates[t]
        for length, first, end in occurrences(template, index.needed[t], words, at, offset, min_coverage):
            differing = template.size + end - first - 2 * length
            found.append((differing - length, first, end, template, length / template.size))
    notices = list(find_notices(raw))
    if not found and not notices:
        return
    starts, ends = word_spans(data)
    taken: list[tuple[int, int]] = []
    for _, first, end, template, coverage in sorted(found, key=lambda f: f[:3]):
        start, stop = int(starts[first]), int(ends[end - 1])
        if raw.startswith(template.closing, stop):
            stop += len(template.closing)
        if all(stop <= a or b <= start for a, b in taken):
            taken.append((start, stop))
            yield template.name, coverage, *_characters(raw, start, stop), end - first
    for name, start, stop in notices:
        if all(stop <= a or b <= start for a, b in taken):
            n_words = int(np.searchsorted(starts, stop) - np.searchsorted(ends, start, "right"))
            yield f"{name} notice", 1.0, *_characters(raw, start, stop), n_words


def _characters(raw: bytes, start: int, stop: int) -> tuple[int, int]:
    """Places in the text of two places in its bytes."""
    first = len(raw[:start].decode("utf-8", "replace"))
    return first, first + len(raw[start:stop].decode("utf-8", "replace"))
