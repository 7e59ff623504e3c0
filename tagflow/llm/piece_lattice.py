"""N-best segmentation of texts into the pieces of a SentencePiece vocabulary, and back.

All ways to cut a text into pieces form a lattice. A forward Viterbi pass gives the best score up to
each place; a search from the end that adds these scores as its estimate of what is left then meets
whole segmentations in order of their score, best first. Pieces never run across the start of a
word or between letters and other characters, so the lattice of a text is a chain of small ones: each is solved once and remembered, and only the
words whose second choice costs least are searched further.

A space is the piece character U+2581, one of which stands before the text. That character itself, and any other
without a piece, is written as the pieces of its bytes, so decoding gives back every text exactly.
"""

from __future__ import annotations

import heapq
import math
import re
from collections.abc import Iterator
from functools import cache
from struct import Struct, pack

import numpy as np
import pyarrow as pa
import regex
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SPACE = "▁"
#: What a byte costs more than the rarest piece.
BYTE_COST = 10.0
#: Bytes that a task remembers words and their parts in, and what Python adds to the text and ids of each.
MEMORY, _ENTRY = 256 << 20, 200

#: Stands for the piece character itself while spaces are written with it; no valid text holds it.
_LITERAL = "\udc00"
_SCORES = Struct("dd").unpack_from
#: Spaces with what follows up to the next space.
_WORD = re.compile(f"{SPACE}+[^{SPACE}]*")
#: Spaces with the letters, or with the other characters, that follow them.
_PART = regex.compile(rf"{SPACE}*(?:[\p{{L}}\p{{M}}]+|[^\p{{L}}\p{{M}}{SPACE}]+)|{SPACE}+")


class Vocabulary:
    """Pieces with their scores. The ``model`` file decides the scores: those of a unigram model are log
    probabilities and used as they are; a BPE model only ranks its pieces, and the piece of rank r counts as
    log(1 / (r + 1)), up to a constant per piece, as word frequencies fall with their rank."""

    def __init__(self, model: str):
        sp = sentencepiece.SentencePieceProcessor(model_file=model)
        ids = range(sp.get_piece_size())
        plain = [i for i in ids if not (sp.is_control(i) or sp.is_unknown(i) or sp.is_unused(i) or sp.is_byte(i))]
        scores = {i: sp.get_score(i) for i in plain}
        if min(scores.values()) <= 1 - len(plain):  # ranks 0, -1, -2, ...
            total = math.log(sum(1 / (r + 1) for r in range(len(plain))))
            scores = {i: -math.log(1 - s) - total for i, s in scores.items()}
        found = {sp.id_to_piece(i): ((i,), scores[i]) for i in plain if sp.id_to_piece(i)}
        #: Ids and score of each piece; what only begins longer pieces has neither.
        self.pieces = {piece[:n]: (None, 0.0) for piece in found for n in range(1, len(piece))} | found
        self.byte_ids = [i for i in ids if sp.is_byte(i)]
        self.byte_score = min(scores.values()) - BYTE_COST
        self.text = np.array([sp.id_to_piece(i).replace(SPACE, " ") for i in ids], dtype=object)
        self.is_byte = np.isin(np.arange(len(ids)), self.byte_ids)
        self.byte_of = {i: b for b, i in enumerate(self.byte_ids)}
        if len(self.byte_ids) != 256:
            raise ValueError("the vocabulary needs a piece for every byte")
        if crossing := [piece for piece in found if not _PART.fullmatch(piece)]:
            raise ValueError(f"pieces run across the parts of a word: {crossing[:5]} and {max(0, len(crossing) - 5)} more")
        #: The same as a tree: by letter, the tree of what may follow, ids and score. Letters without a piece have that of
        #: their bytes; what only begins longer pieces never scores.
        self.tree, self.longest = {}, max(map(len, found))
        for piece in sorted(self.pieces, key=len):
            node = self.tree
            for letter in piece[:-1]:
                node = node[letter][0]
            own = self.pieces[piece]
            node[piece[-1]] = ({}, *(own if own[0] is not None else self._bytes(piece) if len(piece) == 1 else (None, -math.inf)))

    def _bytes(self, letter: str) -> tuple[tuple[int, ...], float]:
        raw = (SPACE if letter == _LITERAL else letter).encode()
        return tuple(self.byte_ids[b] for b in raw), self.byte_score * len(raw)

    def edges(self, word: str) -> list[list[tuple[int, tuple[int, ...], float]]]:
        """For each end in ``word``, the pieces that end there: start, ids and score."""
        ends = [[] for _ in range(len(word) + 1)]
        for start in range(len(word)):
            for end in range(start + 1, len(word) + 1):
                found = self.pieces.get(word[start:end])
                if end == start + 1 and (found is None or found[0] is None):
                    ends[end].append((start, *self._bytes(word[start])))
                if found is None:
                    break
                if found[0] is not None:
                    ends[end].append((start, *found))
        return ends

    def best(self, word: str) -> tuple[tuple[int, ...], float, float]:
        """The best segmentation of ``word``, its score, and what the second best scores less."""
        size = len(word)
        top, second, back = [-math.inf] * (size + 1), [-math.inf] * (size + 1), [None] * (size + 1)
        top[0] = 0.0
        tree, longest = self.tree, self.longest
        for start in range(size):
            first, end, longer = top[start], start, tree
            for letter in word[start : start + longest]:
                if letter in longer:
                    longer, ids, score = longer[letter]
                elif end == start:
                    longer, (ids, score) = {}, self._bytes(letter)
                else:
                    break
                end += 1
                if (total := first + score) > second[end]:
                    if total > top[end]:
                        other = second[start] + score
                        second[end] = top[end] if top[end] > other else other
                        top[end], back[end] = total, (start, ids)
                    else:
                        second[end] = total
                if not longer:
                    break
        ids, end = [], size
        while end:
            end, own = back[end]
            ids += own[::-1]
        return tuple(ids[::-1]), top[size], top[size] - second[size]


def n_best(ends: list[list[tuple]], n: int) -> list[tuple[float, tuple[int, ...]]]:
    """The ``n`` best segmentations (all, if fewer) as score and ids, best first."""
    ahead = [0.0]
    for incoming in ends[1:]:
        ahead.append(max(ahead[start] + score for start, _, score in incoming))
    found, queue, order = [], [(-ahead[-1], 0, len(ends) - 1, 0.0, None)], 0
    visits = [0] * len(ends)  # the n best use the n best ways from any place to the end
    while queue and len(found) < n:
        total, _, place, done, path = heapq.heappop(queue)
        visits[place] += 1
        if visits[place] > n:
            continue
        if place == 0:
            ids = []
            while path:
                ids.extend(path[0])
                path = path[1]
            found.append((-total, tuple(ids)))
            continue
        for start, piece, score in ends[place]:
            order -= 1  # of equal scores the latest goes on, so that ties do not multiply
            heapq.heappush(queue, (-(done + score + ahead[start]), order, start, done + score, (piece, path)))
    return found


class Segmenter:
    """Segments whole texts; remembers the words it has solved, and their parts, in about ``memory`` bytes."""

    def __init__(self, model: str, memory: int = MEMORY):
        self.vocabulary, self.memory, self.held = Vocabulary(model), memory, 0
        self.words: dict[str, tuple[bytes, float, float]] = {}
        self.parts: dict[str, bytes] = {}  # score and loss, then the ids
        self.choices: dict[tuple[str, int], list[tuple[float, tuple[int, ...]]]] = {}

    def _solve_part(self, part: str) -> bytes:
        ids, score, loss = self.vocabulary.best(part)
        self.parts[part] = found = pack(f"dd{len(ids)}i", score, loss, *ids)
        self.held += _ENTRY + 2 * len(part) + len(found)
        return found

    def _solve(self, word: str) -> tuple[bytes, float, float]:
        if self.held > self.memory:
            self.words.clear()
            self.parts.clear()
            self.choices.clear()
            self.held = 0
        ids, score, loss = [], 0.0, math.inf
        for part in (SPACE + word,) if word.isalpha() else _PART.findall(SPACE + word):
            packed = self.parts.get(part) or self._solve_part(part)
            own, least = _SCORES(packed)
            ids.append(packed[16:])
            score += own
            if least < loss:
                loss = least
        self.words[word] = found = (b"".join(ids), score, loss)
        self.held += _ENTRY + 2 * len(word) + len(found[0])
        return found

    def __call__(self, text: str, n: int) -> list[tuple[float, np.ndarray]]:
        """The ``n`` best segmentations as score and ids, best first."""
        text = text.replace(SPACE, _LITERAL)
        if text[:1] == " " or "  " in text:  # several spaces may be one piece
            words = [word[1:] for word in _WORD.findall(SPACE + text.replace(" ", SPACE))]
        else:
            words = text.split(" ")
        known, solve = self.words.get, self._solve  # nearly every text has a new word
        solved = [known(w) or solve(w) for w in words]
        ids, scores, losses = zip(*solved, strict=True)
        total, whole = math.fsum(scores), np.frombuffer(b"".join(ids), np.int32)
        if n == 1:
            return [(total, whole)]
        # Only the n - 1 words whose second choice costs least can differ from the best.
        open_words = np.argsort(losses, kind="stable")[: n - 1] if len(words) < 64 else np.argpartition(losses, n - 1)[: n - 1]
        combined = [(0.0, ())]
        for at in sorted(open_words.tolist()):
            if (choices := self.choices.get((words[at], n))) is None:
                choices = self.choices[words[at], n] = n_best(self.vocabulary.edges(SPACE + words[at]), n)
                self.held += (n + 1) * (_ENTRY + 2 * len(words[at])) + sum(8 * len(other) for _, other in choices)
            combined = heapq.nsmallest(n, (
                (loss + choices[0][0] - score, (*changes, (at, other)) if k else changes)
                for loss, changes in combined for k, (score, other) in enumerate(choices)), key=lambda x: x[0])
        out = []
        for loss, changes in combined:
            parts = list(ids)
            for at, other in changes:
                parts[at] = np.array(other, dtype=np.int32).tobytes()
            out.append((total - loss, np.frombuffer(b"".join(parts), np.int32) if changes else whole))
        return out

    def decode(self, ids: np.ndarray) -> str:
        """The text of ``ids``."""
        return self._joined(ids)[1:]

    def _joined(self, ids: np.ndarray) -> str:
        v = self.vocabulary
        is_byte = v.is_byte[ids]
        if not is_byte.any():
            return "".join(v.text[ids].tolist())
        edges = np.flatnonzero(np.diff(is_byte, prepend=not is_byte[0], append=not is_byte[-1]))
        return "".join([bytes(v.byte_of[i] for i in ids[a:b].tolist()).decode("utf-8", "replace") if is_byte[a]
                        else "".join(v.text[ids[a:b]].tolist()) for a, b in zip(edges[:-1], edges[1:], strict=True)])

    def same_text(self, one: np.ndarray, other: np.ndarray) -> bool:
        """Whether two segmentations decode to one text; only where they differ is decoded."""
        n = min(one.size, other.size)
        start = int(np.argmin(np.append(one[:n] == other[:n], False)))
        left = n - start
        stop = int(np.argmin(np.append(one[one.size - left :][::-1] == other[other.size - left :][::-1], False)))
        return self._joined(one[start : one.size - stop]) == self._joined(other[start : other.size - stop])


@cache
def segmenter(model: str) -> Segmenter:
    return Segmenter(model)


def segment(docs: DataFrame, model: str, n: int = 3, memory: int | None = None) -> DataFrame:
    """The ``n`` best segmentations of every text.

    Python workers remember the words they have solved. With ``memory`` they do so in about as many bytes, and until
    the end of each task only, which leaves room for other work of the same session.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. Returns ``doc_id``, ``rank`` (from 1),
    ``score``, ``ids`` and ``exact`` (the ids decode to the text). A null text counts as empty; an empty text is the
    one space before it. Texts with fewer than ``n`` segmentations give all they have. Repeated rows are
    segmented each. An empty table gives an empty result.
    """
    schema = pa.schema([("doc_id", pa.int64()), ("rank", pa.int32()), ("score", pa.float64()),
                        ("ids", pa.list_(pa.int32())), ("exact", pa.bool_())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        solver, rows, size = segmenter(model) if memory is None else Segmenter(model, memory), [], 0
        for batch in batches:
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"], strict=True):
                text = text.as_py() or ""
                found = solver(text, n)
                exact = solver.decode(found[0][1]) == text
                for rank, (score, ids) in enumerate(found, 1):
                    rows.append((doc_id, rank, score, ids, exact and (rank == 1 or solver.same_text(ids, found[0][1]))))
                    size += ids.size
                if size >= 1 << 20:
                    yield _batch(rows, schema)
                    rows, size = [], 0
        if rows:
            yield _batch(rows, schema)

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        run, "doc_id long, rank int, score double, ids array<int>, exact boolean")


def _batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    doc_ids, ranks, scores, ids, exact = zip(*rows, strict=True)
    ends = np.cumsum([0, *(i.size for i in ids)], dtype=np.int32)
    lists = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(ids)))
    return pa.RecordBatch.from_arrays([pa.array(doc_ids, pa.int64()), pa.array(ranks, pa.int32()), pa.array(scores), lists,
                                       pa.array(exact)], schema=schema)
