"""Language identification: multinomial naive Bayes over hashed character n-grams.

The n-grams of one to three letters of a text are counted in a fixed number of buckets. Training adds up
the buckets of each language; prediction multiplies a text's counts with the matrix of log
probabilities, which has a fixed size per language and travels with the tasks.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tagflow.session import stored

#: Buckets of the n-grams; n-grams of one to ``LONGEST`` letters.
BUCKETS, LONGEST = 1 << 14, 3
#: Characters scored at a time, which bounds the memory of very long texts.
BLOCK = 1 << 18
#: Counts other than 0 that are scored at a time.
SCORED_TOGETHER = 1 << 17

UNKNOWN = "und"


def _letters(text: str) -> np.ndarray:
    """Lower-case letters as numbers; every run of other characters is one 0, as are both ends."""
    codes = np.frombuffer(text.lower().encode("utf-32-le", "replace"), dtype="<u4")
    distinct, where = np.unique(codes, return_inverse=True) if codes.size < 64 else _distinct(codes)
    letter = np.array([chr(c).isalpha() for c in distinct], dtype=bool)[where]
    letters = np.zeros(codes.size + 2, dtype=np.uint32)
    letters[1:-1] = np.where(letter, codes, 0)
    return letters[np.concatenate([[True], (letters[1:] != 0) | (letters[:-1] != 0)])]


def _distinct(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Like numpy's unique with inverse, without sorting."""
    seen = np.zeros(int(codes.max()) + 1, dtype=bool)
    seen[codes] = True
    distinct = np.flatnonzero(seen)
    at = np.zeros(seen.size, dtype=np.int32)
    at[distinct] = np.arange(distinct.size)
    return distinct, at[codes]


def ngram_counts(text: str) -> np.ndarray:
    """How many n-grams of the whole text fall in each bucket."""
    counts = np.zeros(BUCKETS, dtype=np.int64)
    for start in range(0, len(text), BLOCK):  # neighbours overlap by the n-grams that cross the cut
        letters = _letters(text[start : start + BLOCK])
        code = np.zeros(letters.size, dtype=np.uint32)
        for n in range(1, LONGEST + 1):
            code = code[: letters.size - n + 1] * np.uint32(0x01000193) ^ letters[n - 1 :]
            bucket = (code * np.uint32(0x9E3779B1)) >> np.uint32(32 - BUCKETS.bit_length() + 1)
            counts += np.bincount(bucket, minlength=BUCKETS)
    return counts


def has_letters(text: str | None) -> bool:
    return text is not None and any(map(str.isalpha, text))


@dataclass(frozen=True)
class LanguageModel:
    """Languages with the log probability of each bucket and of the language itself."""

    languages: list[str]
    log_probs: np.ndarray
    log_priors: np.ndarray

    def predict(self, texts: Iterable[str | None]) -> Iterator[tuple[str, float]]:
        """The most probable language of each text and its share of the probability, per n-gram of evidence.

        Texts are scored together, as a sparse matrix of counts times that of log probabilities. The log likelihoods are
        divided by the square root of the number of n-grams, as neighbouring n-grams are far from independent; the
        order of the languages stays the same.
        """
        waiting, size = [], 0
        for text in texts:
            counts = ngram_counts(text) if self.languages and has_letters(text) else np.zeros(0, np.int64)
            used = np.flatnonzero(counts)
            waiting.append((used, counts[used]))
            size += used.size
            if size >= SCORED_TOGETHER:
                yield from self._score(waiting)
                waiting, size = [], 0
        yield from self._score(waiting)

    def _score(self, counted: list[tuple[np.ndarray, np.ndarray]]) -> Iterator[tuple[str, float]]:
        filled = [row for row in counted if row[0].size]
        if filled:
            buckets, counts = (np.concatenate(part) for part in zip(*filled, strict=True))
            starts = np.cumsum([0, *(used.size for used, _ in filled)])[:-1]
            scores = self.log_priors + np.add.reduceat(counts[:, None] * self.log_probs[buckets], starts)
            relative = np.exp((scores - scores.max(1, keepdims=True)) / np.sqrt(np.add.reduceat(counts, starts))[:, None])
            found = zip(scores.argmax(1).tolist(), (relative.max(1) / relative.sum(1)).tolist(), strict=True)
        for used, _ in counted:
            if used.size:
                best, share = next(found)
                yield self.languages[best], share
            else:
                yield UNKNOWN, 0.0


def train(labelled: DataFrame, max_docs_per_language: int = 5_000, smoothing: float = 0.5) -> LanguageModel:
    """Fit the model on rows with ``text`` and a non-null ``lang``.

    At most about ``max_docs_per_language`` documents of each language are used, chosen by a hash of
    their text; that bounds the work of training, not what is predicted. Rows without letters
    teach nothing. Without labelled rows the model knows no language.
    """
    rows = labelled.where(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}")).select("lang", "text")
    # Written out: Spark sees how small it is and joins without gathering the texts of a language.
    sizes = stored(labelled.where(F.col("lang").isNotNull()).groupBy("lang").agg(F.count("*").alias("n")), "language-sizes")
    picked = rows.join(sizes, "lang").where(
        F.pmod(F.xxhash64("text"), F.lit(1 << 30)) < F.lit(float(1 << 30)) * max_docs_per_language / F.col("n"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        n_docs: dict[str, int] = {}
        for batch in batches:
            for lang, text in zip(batch["lang"].to_pylist(), batch["text"], strict=True):
                totals[lang] = totals.get(lang, 0) + ngram_counts(text.as_py())
                n_docs[lang] = n_docs.get(lang, 0) + 1
        for lang, counts in totals.items():
            used = np.flatnonzero(counts)
            yield pa.RecordBatch.from_pydict({
                "lang": pa.array([lang] * (used.size + 1)), "bucket": pa.array([-1, *used.tolist()], pa.int32()),
                "n": pa.array([n_docs[lang], *counts[used].tolist()], pa.int64())})

    sums = picked.mapInArrow(count, "lang string, bucket int, n long").groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toArrow()
    lang, bucket, n = (sums[c].to_pylist() for c in ("lang", "bucket", "n"))
    languages = sorted(set(lang))
    column = {name: i for i, name in enumerate(languages)}
    counts, docs = np.zeros((BUCKETS, len(languages))), np.zeros(len(languages))
    for name, at, value in zip(lang, bucket, n, strict=True):
        if at < 0:
            docs[column[name]] = value
        else:
            counts[at, column[name]] = value
    return LanguageModel(languages, np.log(counts + smoothing) - np.log(counts.sum(0) + smoothing * BUCKETS),
                         np.log(docs / docs.sum()))


def identified(text: Column, model: LanguageModel) -> Column:
    """``lang_pred`` and ``score`` of ``text`` as a struct; other columns stay where they are."""
    shared = SparkSession.active().sparkContext.broadcast(model)

    @F.arrow_udf("struct<lang_pred:string,score:double>")
    def predict(texts: pa.Array) -> pa.Array:
        languages, scores = zip(*shared.value.predict(t.as_py() for t in texts), strict=True) if len(texts) else ([], [])
        return pa.StructArray.from_arrays([pa.array(languages, pa.string()), pa.array(scores, pa.float64())], ["lang_pred", "score"])

    return predict(text)


def identify(docs: DataFrame, model: LanguageModel, carried: Sequence[str] = ("doc_id",)) -> DataFrame:
    """``lang_pred`` and ``score`` of every row, with ``doc``, a struct of the ``carried`` columns.

    ``docs`` needs ``text``. A text that is null or has no letters is ``und`` with score 0. Repeated rows
    are predicted each. An empty table gives an empty result.
    """
    found = docs.select(F.struct(*[F.col(f"`{c}`") for c in carried]).alias("doc"), identified(F.col("text"), model).alias("found"))
    return found.select("doc", "found.lang_pred", "found.score")
