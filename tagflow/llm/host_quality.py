"""Quality rules judged per document and per host.

Every document is measured against fixed rules. The failures are then counted by host,
each host's failure rate is shrunk towards the rate of all hosts with a beta prior
fitted to the hosts themselves, and documents of hosts that fail too often are dropped
with the documents that fail on their own. Shrinking keeps a host with few documents
from being condemned by one or two of them.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagflow.llm.tables import GAP_PATTERN
from tagflow.session import stored

#: Characters counted as symbols.
SYMBOLS = "[#*$%&|<>]"


@dataclass(frozen=True)
class HostRules:
    """Limits of the rules; percentages are of words or characters in words."""

    min_words: int = 50
    max_repeat_pct: int = 50
    max_symbol_pct: int = 10
    max_duplicate_line_pct: int = 30
    #: A host is dropped when its shrunk failure rate of any rule is above this.
    max_host_rate: float = 0.5


RULES = ("short", "repetitive", "symbol_heavy", "duplicate_lines")


def _words(text: Column) -> Column:
    return F.array_remove(F.split(text, GAP_PATTERN), "")


def _measured(docs: DataFrame) -> DataFrame:
    """One row per document with its counts, from whole texts and without a shuffle."""
    text = F.coalesce(F.col("text"), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    counted = docs.select("doc_id", "source", text.alias("text"), _words(text).alias("words"), lines.alias("lines"))
    counted = counted.select(
        "doc_id", "source", "words",
        F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        (F.length("text") - F.length(F.regexp_replace("text", SYMBOLS, ""))).cast("long").alias("n_symbols"),
        F.size("lines").cast("long").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
    )
    # Three-word windows by their 64-bit hash, with the position of their first word.
    windows = F.transform(
        F.slice("words", 1, F.greatest(F.size("words") - 2, F.lit(0))),
        lambda word, i: F.struct(
            F.xxhash64(word, F.get("words", i + 1), F.get("words", i + 2)).alias("h"), i.alias("at")),
    )
    kept = [c for c in counted.columns if c != "words"]
    sorted_windows = counted.select(*kept, F.sort_array(windows).alias("w"))
    repeated = F.filter("w", lambda x, i: (x.h == F.get("w", i + 1).h) | ((i > 0) & (x.h == F.get("w", F.greatest(i - 1, F.lit(0))).h)))
    covered = F.flatten(F.transform("again", lambda x: F.array(x["at"], x["at"] + 1, x["at"] + 2)))
    return (
        sorted_windows.select(*kept, repeated.alias("again"))
        .select(*kept, F.size(F.array_distinct(covered)).cast("long").alias("n_repeat_words"))
    )


def _prior(hosts: DataFrame) -> dict[str, tuple[float, float]]:
    """Beta prior (a, b) of each rule by the method of moments over the hosts' rates."""
    stats = []
    for rule in RULES:
        rate = F.col(rule) / F.col("n_docs")
        stats += [(F.sum(rule) / F.sum("n_docs")).alias(f"{rule}_mean"), F.var_pop(rate).alias(f"{rule}_var"),
                  F.avg(1 / F.col("n_docs")).alias(f"{rule}_inv")]
    row = hosts.agg(*stats).first()
    prior = {}
    for rule in RULES:
        mean, var, inv = row[f"{rule}_mean"] or 0.0, row[f"{rule}_var"] or 0.0, row[f"{rule}_inv"] or 0.0
        spread = mean * (1 - mean)
        # What the rates vary beyond chance; hosts that differ by chance alone share one rate.
        between = max(var - spread * inv, 1e-6)
        weight = min(max(spread / between - 1, 1.0), 1e6)
        prior[rule] = (mean * weight, (1 - mean) * weight)
    return prior


def host_quality(docs: DataFrame, rules: HostRules = HostRules()) -> DataFrame:
    """Counts, own verdict and final verdict of every document.

    ``docs`` needs ``doc_id``, ``text`` and ``source`` (the host); other columns are
    ignored. Returns one row per input row with ``doc_id``, ``source``, the counts
    ``n_words``, ``word_chars``, ``n_symbols``, ``n_lines``, ``n_dup_lines`` and
    ``n_repeat_words`` (words in a three-word window that occurs twice or more),
    ``base_failed``, ``host_rate`` (the host's highest shrunk failure rate) and ``kept``.

    A null text counts as empty and fails as too short. Documents without a host are
    judged alone (``host_rate`` is null). Repeated rows are judged, and counted for their
    host, once each. An empty table gives an empty result.
    """
    counts = _measured(docs)
    short = F.col("n_words") < rules.min_words
    repetitive = 100 * F.col("n_repeat_words") > rules.max_repeat_pct * F.col("n_words")
    judged = stored(counts.select(
        "*", short.alias("short"), repetitive.alias("repetitive"),
        (100 * F.col("n_symbols") > rules.max_symbol_pct * F.col("word_chars")).alias("symbol_heavy"),
        (100 * F.col("n_dup_lines") > rules.max_duplicate_line_pct * F.col("n_lines")).alias("duplicate_lines"),
        (short | repetitive).alias("base_failed"),
    ), "host-quality")
    hosts = stored(judged.where(F.col("source").isNotNull()).groupBy("source").agg(
        F.count("*").alias("n_docs"), *[F.count_if(F.col(rule)).alias(rule) for rule in RULES]), "hosts")
    prior = _prior(hosts)
    rates = [(F.col(r) + a) / (F.col("n_docs") + a + b) for r, (a, b) in prior.items()]
    verdicts = hosts.select("source", F.greatest(*rates).alias("host_rate"))
    return judged.join(verdicts, "source", "left").select(
        "doc_id", "source", "n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words",
        "base_failed", "host_rate",
        (~F.col("base_failed") & (F.coalesce("host_rate", F.lit(0.0)) <= rules.max_host_rate)).alias("kept"),
    )
