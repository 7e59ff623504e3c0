"""Sharding and importance resampling against plain versions over one list of documents."""

from __future__ import annotations

import collections
import hashlib
import math
import re
import zlib

import pytest

from tagflow.llm import importance, sharding
from tagflow.llm.importance import Resampling


def least_capacity(sizes: list[int], n_shards: int) -> int:
    """The smallest largest sum of ``n_shards`` runs of ``sizes``, by trying every capacity that is a sum of a run."""
    def fits(capacity: int) -> bool:
        used, room = 0, 0
        for size in sizes:
            if size > capacity:
                return False
            if size > room:
                used, room = used + 1, capacity
            room -= size
        return used <= n_shards

    sums = {sum(sizes[i:j]) for i in range(len(sizes)) for j in range(i, len(sizes) + 1)}
    return min(c for c in sums if fits(c))


@pytest.mark.parametrize(("digits", "n_shards"), [(1, 4), (1, 7), (3, 16)])
def test_shards_are_as_even_as_contiguous_cuts_allow(docs, corpus, monkeypatch, digits, n_shards):
    monkeypatch.setattr(sharding, "FIRST_DIGITS", digits)
    monkeypatch.setattr(sharding, "MORE_DIGITS", 1)
    got = sharding.shard_documents(docs, n_shards).collect()
    assert collections.Counter((r.doc.doc_id, r.doc.text) for r in got) == collections.Counter((d, t) for d, t, *_ in corpus)
    groups = collections.Counter()
    for _, text, *_ in corpus:
        groups[hashlib.md5((text or "").encode()).hexdigest()] += len((text or "").encode()) + 1
    sizes, shards, slots = collections.Counter(), collections.defaultdict(set), collections.defaultdict(list)
    for r in got:
        sizes[r.shard] += r["size"]
        shards[r.doc.text or ""].add(r.shard)
        slots[r.shard].append(r.slot)
    assert all(len(s) == 1 for s in shards.values()) and set(sizes) <= set(range(n_shards))
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    alone = []
    while groups and max(groups.values()) * (n_shards - len(alone)) > sum(groups.values()):
        alone.append(groups.pop(max(groups, key=groups.get)))
    assert max(sizes.values()) == max(alone + [least_capacity([groups[d] for d in sorted(groups)], n_shards - len(alone))])


def test_a_text_with_a_third_of_all_rows_has_a_shard_of_its_own(spark):
    rows = [(i, "the same text" if i % 3 else f"text {i} of its own") for i in range(900)]
    got = sharding.shard_documents(spark.createDataFrame(rows, "doc_id long, text string"), 4).collect()
    by_shard = collections.defaultdict(set)
    for r in got:
        by_shard[r.shard].add(r.doc.text)
    assert sorted(len(texts) for texts in by_shard.values())[0] == 1 and len(by_shard) == 4


def test_few_texts_and_no_documents(spark, no_docs):
    assert sharding.shard_documents(no_docs).count() == 0
    got = sharding.shard_documents(spark.createDataFrame([(1, None), (2, ""), (3, "x")], "doc_id long, text string")).collect()
    assert {r.doc.doc_id: r["size"] for r in got} == {1: 1, 2: 1, 3: 2}


def draw(docs: list[tuple], target: list[str | None], how: Resampling) -> list[tuple]:
    def features(text: str | None) -> tuple[int, list[int]]:
        low = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", low)
        runs = [" ".join(words[i : i + n]) for n in range(1, how.ngram + 1) for i in range(len(words) - n + 1)]
        return len(words), [zlib.crc32(run.encode()) % how.buckets for run in runs]

    found = [(doc_id, *features(text)) for doc_id, text, *_ in docs]
    source = collections.Counter(b for _, _, f in found for b in f)
    wanted = collections.Counter(b for text in target for b in features(text)[1])
    n_source, n_wanted, rows = sum(source.values()), sum(wanted.values()), []
    for doc_id, n_words, f in found:
        gains = [math.floor(1000 * math.log((wanted[b] + 1) * (n_source + how.buckets) / ((source[b] + 1) * (n_wanted + how.buckets)))) for b in f]
        weight = sum(gains) // len(f) if f else 0
        h = int(hashlib.sha256(f"{how.seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16)
        rows.append((doc_id, n_words, len(f), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32)))))
    fit = sorted((r for r in rows if r[0] is not None and r[1] >= how.min_words), key=lambda r: (-r[4], r[0]))
    drawn = fit[: how.percent * len(fit) // 100]
    rest = collections.Counter(rows) - collections.Counter(drawn)
    return [(*r, i) for i, r in enumerate(drawn, 1)] + [(*r, None) for r in rest.elements()]


@pytest.mark.parametrize("how", [Resampling(), Resampling(ngram=3, buckets=50, percent=40), Resampling(min_words=0, percent=100, seed=3)])
def test_resampling_draws_the_highest_scores(spark, docs, corpus, monkeypatch, how):
    monkeypatch.setattr(importance, "PIVOTS", 2)
    monkeypatch.setattr(importance, "_BLOCK", 64)
    texts = [None, "", "River2 SALMON3 dam4", "trap1 tag2 array3 gravel7"]
    target = spark.createDataFrame([(t,) for t in texts], "text string")
    got = [(r.doc_id, r.n_words, r.n_features, r.weight, r.score, r["rank"]) for r in importance.resample(docs, target, how).collect()]
    assert collections.Counter(got) == collections.Counter(draw(corpus, texts, how))


def test_resampling_of_nothing(docs, no_docs):
    assert importance.resample(no_docs, docs).count() == 0
    assert importance.resample(docs, no_docs).where("rank is not null").count() > 0
