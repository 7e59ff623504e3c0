"""Remove passages that an earlier document holds already.

A passage is found level by level. Runs of words of one length are compared across all documents; only where a run
is repeated is the run of twice its length looked at, until the length asked for is reached or no candidate is
left. Below the last level a sample is enough: of all runs inside a longer one, the one with the smallest hash
stands for it, so equal longer runs are always represented by equal shorter ones.

Documents never meet in one place. A run is reduced to the documents that hold it first and last, and what goes
back to a document is only what it holds alone or first; everything else in it is repeated.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from tagflow.llm.words import run_hashes, word_hashes, word_spans
from tagflow.session import stored

#: The first level is at least this long; shorter runs repeat by chance.
SHORTEST = 20


def lengths(window: int) -> list[int]:
    """Lengths of the levels, each at most twice the one before, up to ``window``."""
    out = [window]
    while -(-out[0] // 2) >= SHORTEST:
        out.insert(0, -(-out[0] // 2))
    return out


def sliding_min(x: np.ndarray, width: int) -> np.ndarray:
    """The smallest of each ``width`` neighbouring values."""
    n, step = x.size - width + 1, 1
    while 2 * step <= width:
        x = np.minimum(x[:-step], x[step:])
        step *= 2
    return np.minimum(x[:n], x[width - step : width - step + n])


def candidate_runs(words: np.ndarray, levels: list[int], alone: list[np.ndarray]) -> np.ndarray:
    """First words of the runs of length ``levels[len(alone)]`` that every level before leaves open.

    ``alone`` has, for each level before, the sampled runs that no other document holds.
    """
    at = np.arange(max(0, words.size - levels[len(alone)] + 1))
    for k, own in enumerate(alone):
        longer = levels[k + 1]
        if words.size < longer:
            return at[:0]
        fits = ~np.isin(sliding_min(run_hashes(words, levels[k]), longer - levels[k] + 1), own)
        if k + 1 < len(alone):  # a run of a later length is open only if the runs at both its ends are
            at = at[fits[at + levels[len(alone)] - longer]]
        at = at[fits[at]]
    return at


def _hashes(value: pa.Scalar) -> np.ndarray:
    """A list of signed 64-bit hashes as numpy values."""
    return value.values.to_numpy().view(np.uint64) if value.is_valid else np.empty(0, np.uint64)


def without_repeats(text: str, levels: list[int], alone: list[np.ndarray], first: np.ndarray) -> tuple[str, int, int]:
    """``text`` without its repeated words, the number of its words, and how many were removed."""
    data = text.encode("utf-8", "replace")
    words = word_hashes(data)
    at = candidate_runs(words, levels, alone)
    if at.size:
        at = at[~np.isin(run_hashes(words, levels[-1])[at], first)]
    if not at.size:
        return text, words.size, 0
    change = np.zeros(words.size + 1, dtype=np.int64)
    np.add.at(change, at, 1)
    np.add.at(change, at + levels[-1], -1)
    removed = np.cumsum(change[:-1]) > 0
    starts, _ = word_spans(data)
    edges = np.flatnonzero(np.diff(removed, prepend=False, append=False))
    stops = np.append(starts, len(data))
    parts, done = [], 0
    for a, b in zip(edges[0::2], edges[1::2], strict=True):
        parts.append(data[done : stops[a]])
        done = int(stops[b])
    parts.append(data[done:])
    return b"".join(parts).decode(), words.size, int(removed.sum())


def remove_repeated_passages(docs: DataFrame, window: int = 50) -> DataFrame:
    """Every document without the words that lie in a repeated passage.

    ``docs`` needs ``doc_id`` and ``text``. A word goes if it lies in a run of ``window`` words that also starts in a
    document with a smaller ``doc_id``; runs are judged on the input. Returns one row per input row with ``doc``
    (a struct of all other columns of the input), ``text`` (what is left, white space as it was), ``n_words`` and ``n_removed``.

    A null text stays null and has no words. A row with a null ``doc_id`` keeps all its words and removes none
    elsewhere. Rows that repeat a ``doc_id`` count as one document. An empty table gives an empty result.
    """
    levels = lengths(window)
    doc_id = F.col("doc_id").cast("long")
    texts = docs.select(doc_id.alias("doc_id"), "text").where("doc_id is not null and text is not null")
    lists: list[DataFrame] = []
    for level, length in enumerate(levels):
        last = level == len(levels) - 1

        def runs(batches: Iterator[pa.RecordBatch], level: int = level, length: int = length, last: bool = last) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                found, sizes = [], []
                for i, text in enumerate(batch["text"]):
                    words = word_hashes(text.as_py().encode("utf-8", "replace"))
                    alone = [_hashes(batch[f"runs_{k}"][i]) for k in range(level)]
                    at = candidate_runs(words, levels, alone)
                    hashes = run_hashes(words, length)
                    if not last:  # only what stands for a candidate of the next level
                        longer = levels[level + 1] - length + 1
                        hashes = sliding_min(hashes, longer) if hashes.size >= longer else hashes[:0]
                        at = at[at < hashes.size]
                    found.append(np.unique(hashes[at]))
                    sizes.append(found[-1].size)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.concatenate(found).view(np.int64) if found else [], pa.int64()),
                     pa.array(np.repeat(batch["doc_id"].to_numpy(zero_copy_only=False), sizes), pa.int64())], ["run", "doc_id"])

        held = _with_lists(texts, lists).mapInArrow(runs, "run long, doc_id long").groupBy("run").agg(
            F.min("doc_id").alias("doc_id"), F.max("doc_id").alias("last_id"))
        own = held if last else held.where("doc_id = last_id")
        own = own.groupBy("doc_id").agg(F.collect_list("run").alias(f"runs_{level}"))
        lists.append(own if last else stored(own, "runs"))

    others = [c for c in docs.columns if c != "text"]
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in others]).alias("doc"), "text", doc_id.alias("doc_id"))

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for i, text in enumerate(batch["text"]):
                *alone, first = (_hashes(batch[f"runs_{k}"][i]) for k in range(len(levels)))
                known = text.is_valid and batch["doc_id"][i].is_valid
                out.append(without_repeats(text.as_py(), levels, alone, first) if known else
                           (text.as_py(), word_spans((text.as_py() or "").encode())[0].size, 0))
            yield pa.RecordBatch.from_arrays([batch["doc"], pa.array([o[0] for o in out], pa.string()), pa.array([o[1] for o in out], pa.int64()),
                                              pa.array([o[2] for o in out], pa.int64())], ["doc", "text", "n_words", "n_removed"])

    schema = StructType([rows.schema["doc"], StructField("text", StringType()), StructField("n_words", LongType()),
                         StructField("n_removed", LongType())])
    return _with_lists(rows, lists).mapInArrow(remove, schema)


def _with_lists(texts: DataFrame, lists: list[DataFrame]) -> DataFrame:
    for own in lists:
        texts = texts.join(own, "doc_id", "left")
    return texts
