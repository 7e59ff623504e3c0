"""Repair the structure of chat conversations: blank, repeated, truncated and out-of-turn messages.

The edits are found from one small record per turn, in segments of bounded length that lie in order across tasks, so a
conversation of any length is shared out. Texts are moved once, when the edits are carried out.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from itertools import groupby, islice

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagflow.llm.turn_alignment import align_segment, align_short_segment, join_segments
from tagflow.session import stored

#: White space around messages, and what a finished message ends with.
GAPS = " \t\n\x0b\x0c\r"
SENTENCE_ENDS = (".", "!", "?")
#: A segment holds at most this many turns (a power of two); short ones are remembered.
SEGMENT_BITS, SHORT = 8, 12
ROLES = {"u": "user", "a": "assistant"}
_LEGAL = {"su", "ua", "au"}
_ORDER = ("turn", "role", "digest")


def _digest() -> Column:
    """Tells the roles and texts of turns apart."""
    return F.md5(F.concat_ws(":", F.length("role"), "role", "text").cast("binary"))


def _records(turns: DataFrame) -> DataFrame:
    """What the edits depend on, for each turn."""
    end = F.right(F.rtrim(F.coalesce("text", F.lit("")), F.lit(GAPS)), F.lit(1))
    fault = F.when(end == "", "b").when(end.isin(*SENTENCE_ENDS), ".").otherwise("t")
    initial = F.left("role", F.lit(1))
    return turns.select("conv_id", "turn", "role", _digest().alias("digest"), fault.alias("fault"),
                        F.when(initial.isin("s", "u", "a"), initial).otherwise("-").alias("initial"))


def _segments(turns: DataFrame) -> DataFrame:
    """The turns of each conversation in order, as strings of one character a turn, cut into segments."""
    order = ["conv_id", *_ORDER]
    placed = stored(_records(turns).repartitionByRange(*order).sortWithinPartitions(*order)
                    .withColumn("id", F.monotonically_increasing_id()), "turns-in-order")
    first = placed.groupBy("conv_id", "digest").agg(F.min("id").alias("id")).select("id", F.lit(True).alias("is_first"))
    fault = F.when((F.col("fault") != "b") & F.col("is_first").isNull(), "d").otherwise(F.col("fault"))
    turn = F.struct("id", "turn", "initial", fault.alias("fault"))
    grouped = placed.join(first, "id", "left").groupBy("conv_id", F.shiftright("id", SEGMENT_BITS).alias("segment")).agg(
        F.sort_array(F.collect_list(turn)).alias("turns"))
    return grouped.select(
        "conv_id", "segment", F.array_join("turns.initial", "").alias("initials"), F.array_join("turns.fault", "").alias("faults"),
        F.array_min("turns.turn").alias("first_turn"), F.array_max("turns.turn").alias("last_turn"),
        F.size(F.array_distinct(F.array_compact("turns.turn"))).alias("n_turns"))


_OPTIONS = "array<struct<before:string,after:string,cost:long,audit:string>>"
_SEGMENT = "segment long, initials string, faults string, first_turn long, last_turn long, n_turns int"
_REPAIR = "conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string"


def _align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add the edits of each segment for every state before and after it."""
    kind = pa.list_(pa.struct([("before", pa.string()), ("after", pa.string()), ("cost", pa.int64()), ("audit", pa.string())]))
    for batch in batches:
        options = []
        for initials, faults in zip(batch["initials"].to_pylist(), batch["faults"].to_pylist(), strict=True):
            align = align_short_segment if len(faults) <= SHORT else align_segment
            options.append([(*pair, *edits) for pair, edits in align(initials, faults).items()])
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(options, kind)], [*batch.schema.names, "options"])


def _summary(segments: list[dict]) -> tuple:
    """Counts, cost and audit of a conversation from its segments."""
    initials, faults = ("".join(s[name] for s in segments) for name in ("initials", "faults"))
    known = [s for s in segments if s["n_turns"]]
    gaps = 0
    if known:
        shared = sum(a["last_turn"] == b["first_turn"] for a, b in zip(known, known[1:], strict=False))
        gaps = known[-1]["last_turn"] - known[0]["first_turn"] + 1 - sum(s["n_turns"] for s in known) + shared
    illegal = sum(a + b not in _LEGAL for a, b in zip(initials, initials[1:], strict=False))
    edits = join_segments({(o["before"], o["after"]): (o["cost"], o["audit"]) for o in s["options"]} for s in segments)
    return gaps, *(faults.count(f) for f in "bdt"), illegal, *edits


def _join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = [column.split()[0] for column in _REPAIR.split(", ")]
    for batch in batches:
        rows = [_summary(segments.as_py()) for segments in batch["segments"]]
        columns = list(zip(*rows, strict=True)) or [[]] * 7
        kinds = [pa.int64()] * 6 + [pa.string()]
        yield pa.RecordBatch.from_arrays([batch["conv_id"], *[pa.array(c, k) for c, k in zip(columns, kinds, strict=True)]], names)


def plan_repairs(turns: DataFrame) -> DataFrame:
    """The faults of every conversation and the cheapest edits that mend them.

    ``turns`` needs ``conv_id``, ``turn``, ``role`` and ``text``; other columns are ignored. Turns are taken by ``turn``, null first, and
    those that share it by role and a digest of the text. Returns one row per ``conv_id``:

    * ``gaps``: numbers missing between the first and the last ``turn``;
    * ``blank``, ``duplicate`` (role and text seen before) and ``truncated`` (no sentence end): turns by their first fault;
    * ``illegal``: neighbours whose roles don't follow each other;
    * ``cost`` and ``audit``: the edits, see :mod:`tagflow.llm.turn_alignment`.

    A null text is blank. A null or unknown role follows nothing and is replaced if the turn stays. Rows with a null ``conv_id``
    are one conversation. Repeated rows are duplicates. An empty table gives an empty result.
    """
    segments = _segments(turns)
    aligned = segments.mapInArrow(_align, f"conv_id long, {_SEGMENT}, options {_OPTIONS}")
    # One record of some ten bytes a turn; texts are not gathered.
    whole = aligned.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct(
        "segment", "initials", "faults", "first_turn", "last_turn", "n_turns", F.col("options").cast(_OPTIONS).alias("options")))).alias("segments"))
    return whole.mapInArrow(_join, _REPAIR)


def _edited(rows: Iterable[tuple]) -> Iterator[tuple]:
    """Carry out the audit of each conversation, which comes before its turns, while they pass."""
    for conv_id, group in groupby(rows, key=lambda row: row[0]):
        edits, last, position = iter(next(group)[3]), "", 0
        for edit in edits:
            if edit == "I":
                role, text = None, ""
            else:
                _, role, text, _ = next(group)
            if edit == "D":
                continue
            last, position = role[0] if edit == "K" else "a" if last == "u" else "u", position + 1
            yield conv_id, position, role if edit == "K" else ROLES[last], text, edit


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """The rows of all batches, one at a time."""
    for batch in batches:
        for row in zip(*batch.columns, strict=True):
            yield tuple(value.as_py() for value in row)


def _batches(rows: Iterator[tuple], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    while some := list(islice(rows, 1000)):
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*some, strict=True), schema, strict=True)], schema=schema)


def repaired_turns(turns: DataFrame, repairs: DataFrame) -> DataFrame:
    """The turns that are left or inserted: ``conv_id``, ``position`` (from 1), ``role``, ``text`` and ``edit`` (K, R or I).

    ``repairs`` are those of :func:`plan_repairs` for the same turns. The turns of a conversation pass through one task in
    order, a few at a time, and the result has them in that order.
    """
    schema = pa.schema([("conv_id", pa.int64()), ("position", pa.int64()), ("role", pa.string()), ("text", pa.string()), ("edit", pa.string())])
    rows = turns.select("conv_id", "turn", "role", "text", _digest().alias("digest")).unionByName(
        repairs.select("conv_id", "audit"), allowMissingColumns=True)
    in_order = rows.repartition("conv_id").sortWithinPartitions("conv_id", F.col("audit").isNull(), *_ORDER)
    return in_order.select("conv_id", "role", "text", "audit").mapInArrow(
        lambda batches: _batches(_edited(_rows(batches)), schema), "conv_id long, position long, role string, text string, edit string")


def _hashed(rows: Iterable[tuple]) -> Iterator[tuple]:
    for conv_id, group in groupby(rows, key=lambda row: row[0]):
        digest = hashlib.sha256()
        for i, (_, role, text) in enumerate(group):
            digest.update(f"{chr(10) if i else ''}{role}:{text}".encode())
        yield conv_id, digest.hexdigest()


def conversation_digests(repaired: DataFrame) -> DataFrame:
    """``conv_id`` and ``sha256`` of the turns of every conversation, as ``role:text`` joined by line breaks.

    ``repaired`` comes straight from :func:`repaired_turns`, which leaves the turns of a conversation next to each other.
    """
    schema = pa.schema([("conv_id", pa.int64()), ("sha256", pa.string())])
    return repaired.select("conv_id", "role", "text").mapInArrow(lambda batches: _batches(_hashed(_rows(batches)), schema), "conv_id long, sha256 string")
