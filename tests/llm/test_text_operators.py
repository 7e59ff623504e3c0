"""Operators on documents against plain versions that look at one document, or pair, after the other."""

from __future__ import annotations

import collections
import re
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from tagflow.llm import (host_quality, language_id, license_scan, mixing, near_duplicates, piece_lattice, repeated_passages,
                         token_files)
from tagflow.llm import words as words_module
from tagflow.llm.elias_fano import Sequence, encode
from tagflow.llm.words import run_hashes, word_hashes
from tagflow.session import new_work_dir


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def test_hashes_of_long_texts_do_not_depend_on_their_blocks(monkeypatch):
    rng = np.random.default_rng(2)
    text = " ".join("x" * n for n in rng.integers(1, 30, 700)).encode()
    whole = word_hashes(text), run_hashes(word_hashes(text), 5), run_hashes(word_hashes(text), 90)
    monkeypatch.setattr(words_module, "_BLOCK", 64)
    monkeypatch.setattr(words_module, "_powers", {})
    cut = word_hashes(text), run_hashes(word_hashes(text), 5), run_hashes(word_hashes(text), 90)
    assert all(np.array_equal(a, b) for a, b in zip(whole, cut, strict=True))
    assert max(table[0].size for table in words_module._powers.values()) <= 4096


def test_segmenter_forgets_before_it_holds_too_much(tokenizers):
    """Long stretches without a space, made up from letters of several scripts, are words of their own."""
    rng = np.random.default_rng(3)
    letters = [chr(c) for c in range(0x4E00, 0x4F00)] + list("abcdefg")
    texts = ["".join(rng.choice(letters, 900)) for _ in range(300)]
    model = f"{tokenizers}/piece_bpe_32k.model"
    small, large = piece_lattice.Segmenter(model, 200_000), piece_lattice.Segmenter(model, 1 << 30)
    for text in texts:
        assert np.array_equal(small(text, 1)[0][1], large(text, 1)[0][1])
        held = sum(len(word.encode()) + len(ids) for word, (ids, *_) in small.words.items()) + sum(len(p.encode()) + len(f) for p, f in small.parts.items())
        assert held < 220_000
    assert len(large.words) == 300 > len(small.words)


def test_elias_fano_round_trip():
    rng = np.random.default_rng(3)
    for values in ([], [7], [-5, -5, 0, 3], np.cumsum(rng.integers(0, 1000, 3000)) - 10**6, np.sort(rng.integers(-2**62, 2**62, 500)),
                   np.repeat(np.arange(4), 700)):
        values = np.asarray(values, dtype=np.int64)
        found = Sequence(encode(values))
        assert found.decode().tolist() == values.tolist()
        assert [found.select(i) for i in range(len(found))] == values.tolist() == list(found)


def test_new_words_are_encoded_by_the_model_alone(tokenizers, monkeypatch):
    path = token_files.tokenizer_path(tokenizers)
    encoder, tokenizer, whole = token_files.TextEncoder(path), Tokenizer.from_file(path), []
    encode = encoder._encode
    monkeypatch.setattr(encoder, "_encode", lambda text: whole.append(text) or encode(text))
    # Every ASCII character, and characters of two to four bytes with most others, made up for the test.
    words = [*map(chr, range(1, 128)), "élève", "ÿþ\xad", "don't", "(a),\tb\n", "日本語", "\U0010ffff", "🐟🐟", "x\u2003y", "", "12a3"]
    texts = [" ".join(words), *words, *(f"a{word}b {word}" for word in words)]
    for text in texts:
        assert encoder(text) == np.array(tokenizer.encode(text, add_special_tokens=False).ids, f"<u{encoder.width}").tobytes(), text
    assert whole == [text for text in texts if token_files._THREE_GAPS.search(text)]
    assert encoder("a\0 b \0") == encode("a\0 b \0") and whole[-1] == "a\0 b \0"


def test_encoder_forgets_before_it_holds_too_much(tokenizers, monkeypatch):
    monkeypatch.setattr(token_files, "MEMORY", 2_000)
    encoder = token_files.TextEncoder(token_files.tokenizer_path(tokenizers))
    for k in range(200):
        text = f"the word{k}, and the other. {k}x the"
        assert encoder(text) == encoder._encode(text)
        assert len(encoder.known) < 40


def test_token_files_hold_every_id(spark, docs, corpus, tokenizers, monkeypatch):
    path = token_files.tokenizer_path(tokenizers)
    monkeypatch.setattr(token_files, "SHARD_IDS", 5000)
    manifest = token_files.write_token_files(docs, path, new_work_dir(spark, "tokens"))
    got = sorted((tuple(r) for r in token_files.read_token_files(manifest).collect()), key=lambda r: r[1])
    tokenizer, start, expected = Tokenizer.from_file(path), 0, []
    for doc_id, text, *_ in sorted(corpus, key=lambda r: (r[0] is not None, r[0])):
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4")
        expected.append((doc_id, start, ids.size, zlib.crc32(ids.tobytes())))
        start += ids.size
    assert got == expected
    row = manifest.orderBy("part", "shard").first()
    reader = token_files.ShardReader(row.ids_file, row.index_file, row.width)
    assert reader.doc_id(0) is None and reader.doc_id(1) == -4
    assert reader.tokens(0).size == expected[0][2]


def test_host_counts_and_verdicts(docs, corpus):
    def expected(text):
        w = words(text)
        windows = collections.Counter(zip(w, w[1:], w[2:], strict=False))
        covered = {i + k for i in range(len(w) - 2) if windows[tuple(w[i : i + 3])] > 1 for k in range(3)}
        lines = [line for line in (text or "").split("\n") if words(line)]
        return len(w), sum(map(len, w)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(covered)

    got = host_quality.host_quality(docs).collect()
    assert collections.Counter((r.doc_id, r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) for r in got) == \
        collections.Counter((doc_id, *expected(text)) for doc_id, text, *_ in corpus)
    assert all(not r.kept for r in got if r.base_failed)


def test_a_bad_host_drops_its_documents_and_a_small_one_is_not_condemned(spark):
    good = " ".join(f"w{i}" for i in range(60))
    rows = [(i, good if i % 10 == 0 else "short", "bad") for i in range(200)] + [(1000 + i, good, f"h{i % 20}") for i in range(400)]
    rows += [(5000, good, "tiny"), (5001, "short", "tiny")]
    kept = {r.doc_id: r.kept for r in host_quality.host_quality(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()}
    assert not any(kept[i] for i in range(200)) and all(kept[1000 + i] for i in range(400))
    assert kept[5000]


def test_mix_meets_its_targets(spark, docs, corpus):
    got = mixing.mix_sources(docs).collect()
    assert len(got) == len(corpus)
    assert sorted(map(tuple, got), key=str) == sorted(map(tuple, mixing.mix_sources(docs.repartition(5)).collect()), key=str)
    rows = [(i, " ".join("x" * (1 + i * 7 % 90)), None if i % 5 == 0 else f"s{i % 5}") for i in range(3000)]
    by = collections.defaultdict(list)
    for r in mixing.mix_sources(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect():
        by[r.source].append(r)
    total = sum(r.size for rs in by.values() for r in rs)
    assert sum(rs[0].target for rs in by.values()) == pytest.approx(1.5 * total)
    weights = dict(zip(["s1", "s2", "s3", "s4", None], [3, 1, 2, 3, 1], strict=True))
    levels = {s: rs[0].target / weights[s] for s, rs in by.items() if rs[0].target < 2 * rs[0].source_size - 1e-6}
    assert max(levels.values()) == pytest.approx(min(levels.values()))
    for rs in by.values():
        assert abs(sum(r.copies * r.size for r in rs) - rs[0].target) <= 90
        assert all(0 <= r.copies <= 2 for r in rs)


def test_languages_are_told_apart(spark, docs):
    letters = {"xx": "abcde", "yy": "vwxyz"}
    rng = np.random.default_rng(5)
    rows = [(lang, " ".join("".join(rng.choice(list(chars), 5)) for _ in range(30))) for lang, chars in letters.items() for _ in range(60)]
    model = language_id.train(spark.createDataFrame([*rows, (None, "none"), ("xx", None), ("xx", "12 3")], "lang string, text string"))
    assert model.languages == ["xx", "yy"]
    assert list(model.predict(["bad dad, ace"])) == [("xx", pytest.approx(1, abs=0.2))]
    assert next(model.predict(["Zy Wx. vyvy " * 60_000]))[0] == "yy"
    assert list(model.predict([None, "", "12 !"])) == [("und", 0.0)] * 3
    assert language_id.identify(docs, model, docs.columns).count() == docs.count()


def test_texts_scored_together_equal_each_text_alone(corpus, monkeypatch):
    rng = np.random.default_rng(7)
    log_probs = np.log(rng.random((language_id.BUCKETS, 3)))
    model = language_id.LanguageModel(["a", "b", "c"], log_probs, np.log([0.2, 0.3, 0.5]))
    texts = [text for _, text, *_ in corpus]
    expected = []
    for text in texts:
        counts = language_id.ngram_counts(text or "")
        scores = np.log([0.2, 0.3, 0.5]) + sum(n * log_probs[b] for b, n in enumerate(counts.tolist()) if n)
        shares = np.exp((scores - scores.max()) / np.sqrt(max(counts.sum(), 1)))
        known = any(map(str.isalpha, text or ""))
        expected.append(("abc"[scores.argmax()], pytest.approx(shares.max() / shares.sum())) if known else ("und", 0.0))
    for together in (1, 3_000, 1 << 20):
        monkeypatch.setattr(language_id, "SCORED_TOGETHER", together)
        assert list(model.predict(texts)) == expected


def test_repeated_passages_against_every_window(docs, corpus):
    for window in (8, 50, 90):
        first = {}
        for doc_id, text, *_ in corpus:
            w = words(text)
            for i in range(len(w) - window + 1) if doc_id is not None else ():
                run = tuple(w[i : i + window])
                first[run] = min(first.get(run, doc_id), doc_id)
        expected = collections.Counter()
        for doc_id, text, *_ in corpus:
            w, gone = words(text), set()
            for i in range(len(w) - window + 1) if doc_id is not None else ():
                if first[tuple(w[i : i + window])] < doc_id:
                    gone |= set(range(i, i + window))
            expected[doc_id, len(w), len(gone), " ".join(x for i, x in enumerate(w) if i not in gone)] += 1
        got = repeated_passages.remove_repeated_passages(docs, window).collect()
        assert collections.Counter((r.doc.doc_id, r.n_words, r.n_removed, " ".join(words(r.text))) for r in got) == expected


def test_long_passages_are_found_over_many_levels(spark):
    assert len(repeated_passages.lengths(160)) == 4
    passage = " ".join(f"shared{i}" for i in range(200))
    own = {d: " ".join(f"own{d}x{i}" for i in range(300)) for d in (1, 2)}
    rows = [(d, f"{text} {passage} end{d}") for d, text in own.items()]
    got = repeated_passages.remove_repeated_passages(spark.createDataFrame(rows, "doc_id long, text string"), 160).collect()
    assert {r.doc.doc_id: (r.text, r.n_removed) for r in got} == {1: (rows[0][1], 0), 2: (f"{own[2]} end2", 200)}


@pytest.mark.parametrize("task_shingles", [1 << 20, 600])
def test_near_duplicates_against_all_pairs(docs, corpus, monkeypatch, task_shingles):
    monkeypatch.setattr(near_duplicates, "TASK_SHINGLES", task_shingles)
    like = near_duplicates.Similarity(words=3, percent=85, bands=36, rows=10)
    sets, low = {}, str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
    for doc_id, text, *_ in corpus:
        w = words((text or "").translate(low))
        if doc_id is not None:
            sets[doc_id] = {tuple(w[i : i + 3]) for i in range(max(1, len(w) - 2))} if w else set()
    group = {d: d for d in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
        if all(group[group[a]] == group[a] for a in sets):
            break
    got = near_duplicates.near_duplicates(docs, like).collect()
    assert len(got) == len(corpus)
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got if r.doc_id is not None} == {d: (len(sets[d]), group[d]) for d in sets}
    assert all(r.kept == (r.doc_id is None or r.doc_id == r.component_id) for r in got)


def test_licenses_are_found_with_small_changes(spark, docs):
    mit = " ".join(license_scan.TEMPLATES["MIT"].split())
    changed = mit.replace("free of charge, ", "").replace("the Software without", "THE SOFTWARE (program) without")
    rows = [(1, f"Some words before. {mit}: and after"), (2, f"x {changed} y"), (3, " ".join(mit.split()[:20])),
            (4, "code. Released under the MIT License.\nLicensed under CC BY-NC 4.0."), (5, None), (6, "")]
    got = {(r.doc_id, r.license): r for r in license_scan.scan_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert sorted(got) == [(1, "MIT"), (2, "MIT"), (4, "CC-BY-NC-4.0 notice"), (4, "MIT notice")]
    found = got[1, "MIT"]
    assert found.coverage == 1.0 and rows[0][1][found.start : found.end] == mit
    assert 0.9 < got[2, "MIT"].coverage < 1
    assert license_scan.scan_licenses(docs).count() == 0


def licenses_in(text):
    index = license_scan.TemplateIndex(license_scan.TEMPLATES)
    return [(name, text[start:end]) for name, _, start, end, _ in license_scan.scan_text(text, index, 0.8)]


def test_whole_license_texts_are_told_apart():
    index = license_scan.TemplateIndex(license_scan.TEMPLATES)
    assert {"Apache-2.0", "GPL-2.0", "GPL-3.0", "MPL-2.0", "ISC", "CC-BY-SA-4.0", "BSD-2-Clause", "BSD-3-Clause"} <= set(license_scan.TEMPLATES)
    for name, text in license_scan.TEMPLATES.items():
        found = list(license_scan.scan_text(f"Some words before. {text} and after", index, 0.8))
        assert [f[:2] for f in found] == [(name, 1.0)]
    opening = license_scan.TEMPLATES["BSD-2-Clause"].split("\n")[0]
    assert not list(license_scan.scan_text(opening, index, 0.8))


@pytest.mark.parametrize(("text", "expected"), [
    ("licensed under the GNU General Public License, version 2", ["GPL-2.0"]),
    ("licensed under the GNU General Public License, version 3", ["GPL-3.0"]),
    ("licensed under the GNU Lesser General Public License, version 3", ["LGPL-3.0"]),
    ("licensed under the GNU Affero General Public License, version 3", ["AGPL-3.0"]),
    ("under the terms of the GNU General Public License as published by\n * the Free Software Foundation; either version 2", ["GPL-2.0"]),
    ("Licensed under CC BY 4.0", ["CC-BY-4.0"]), ("Licensed under CC BY-NC-SA 4.0", ["CC-BY-NC-SA-4.0"]),
    ("Released under the BSD License", ["BSD"]), ("Released under an MIT-style license", []), ("work under the MIT president", []),
    ("SPDX-License-Identifier: MPL-2.0", ["MPL-2.0"]), ("dual-licensed under MIT or Apache 2.0", ["MIT", "Apache-2.0"]),
    ("https://creativecommons.org/licenses/by-sa/3.0/", ["CC-BY-SA-3.0"]),
])
def test_notices_name_the_license_and_not_its_neighbour(text, expected):
    assert [name for name, _ in licenses_in(text)] == [f"{name} notice" for name in expected]


def test_every_repeated_license_is_found():
    notice, mit = "Released under the MIT License", license_scan.TEMPLATES["MIT"].strip()
    for between in ("\n", " ", " and three words "):
        assert licenses_in(between.join([notice] * 3)) == [("MIT notice", notice)] * 3
        assert len(licenses_in(between.join([mit] * 3))) == 3


def test_segmentations_are_the_best_and_decode_to_the_text(docs, corpus, tokenizers):
    solver = piece_lattice.Segmenter(token_files.tokenizer_path(tokenizers, "piece_bpe_32k.model"))
    for text in ("the tag", " ab", "a  b!", "é▁", "fish,fish"):
        edges = solver.vocabulary.edges(piece_lattice.SPACE + text.replace("▁", piece_lattice._LITERAL).replace(" ", piece_lattice.SPACE))
        ways = [[(0.0, ())]]
        for incoming in edges[1:]:
            ways.append([(score + s, ids + piece) for start, piece, s in incoming for score, ids in ways[start]])
        best = sorted((-score for score, _ in ways[-1]))[:4]
        assert [-score for score, _ in solver(text, 4)] == pytest.approx(best)
        assert len({tuple(ids) for _, ids in solver(text, 4)}) == len(best)
    got = piece_lattice.segment(docs, token_files.tokenizer_path(tokenizers, "piece_bpe_32k.model"), 2).collect()
    assert all(r.exact for r in got) and sum(r["rank"] == 1 for r in got) == len(corpus)


def test_other_choices_of_a_word_are_searched_once(tokenizers, monkeypatch):
    searched, search = [], piece_lattice.n_best
    monkeypatch.setattr(piece_lattice, "n_best", lambda ends, n: searched.append(n) or search(ends, n))
    solver = piece_lattice.Segmenter(token_files.tokenizer_path(tokenizers, "piece_bpe_32k.model"))
    first, again = solver("one river", 3), solver("river one", 3)
    assert searched == [3, 3]
    assert [score for score, _ in first] == pytest.approx([score for score, _ in again])


@pytest.mark.parametrize("text", ["salmon" * 1000, "(" + "1975,2000;" * 1000, "a" * 200_000])
def test_long_stretches_without_a_space_are_segmented_whole(tokenizers, text):
    solver = piece_lattice.Segmenter(token_files.tokenizer_path(tokenizers, "piece_bpe_32k.model"))
    (best, _), = piece_lattice.n_best(solver.vocabulary.edges(piece_lattice.SPACE + text), 1)
    found = solver(text, 3)
    assert found[0][0] == pytest.approx(best, rel=1e-12) and all(solver.decode(ids) == text for _, ids in found)


def test_empty_tables_give_empty_results(spark, no_docs, tokenizers):
    model = language_id.train(no_docs)
    for result in (host_quality.host_quality(no_docs), mixing.mix_sources(no_docs), near_duplicates.near_duplicates(no_docs),
                   repeated_passages.remove_repeated_passages(no_docs), language_id.identify(no_docs, model),
                   license_scan.scan_licenses(no_docs), piece_lattice.segment(no_docs, token_files.tokenizer_path(tokenizers, "piece_bpe_32k.model")),
                   token_files.token_index(spark, no_docs, token_files.tokenizer_path(tokenizers), new_work_dir(spark, "none"))):
        assert result.count() == 0
