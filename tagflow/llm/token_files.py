"""Token ids of a corpus as binary files, with compressed document boundaries.

One shard is two files: ``.ids`` holds the ids of its documents one after the other, in two or
four bytes each, little-endian; ``.index`` holds the ``doc_id`` of each document and the offset
where its ids begin, both Elias-Fano coded. The manifest lists the shards in corpus order.
"""

from __future__ import annotations

import os
import re
import struct
import zlib
from collections.abc import Collection, Iterable, Iterator
from functools import cache
from itertools import accumulate, chain, repeat

import numpy as np
import pyarrow as pa
import regex
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from tagflow.llm import files
from tagflow.llm.elias_fano import Sequence, encode
from tagflow.session import stored

#: A shard is closed at the first document end after this many ids.
SHARD_IDS = 1 << 26
#: Bytes that a task remembers encoded pieces and their parts in, and what Python adds to the text and ids of each.
MEMORY, _ENTRY = 128 << 20, 150

MANIFEST = "part int, shard int, ids_file string, index_file string, width int, n_docs long, n_ids long"
_THREE_GAPS = re.compile(r"\s\s\s")
#: How byte-level BPE cuts a text before it merges.
_PART = regex.compile(r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")

#: The characters that stand for the bytes 0 to 255 in a byte-level vocabulary: bytes that do not print follow 255.
_SHOWN = [*range(33, 127), *range(161, 173), *range(174, 256)]
_BYTES = "".join(chr(b if b in _SHOWN else 256 + b - sum(shown < b for shown in _SHOWN)) for b in range(256))


def _cut(piece: str) -> list[str]:
    """The parts of ``piece``, a text whose only space is its first character, if any. Plain words need no pattern."""
    word, last = piece[1:-1], piece[-1:]
    if word.isalpha() and piece[0] == " ":
        if last.isalpha():
            return [piece]
        if last in ",.":
            return [piece[:-1], last]
    return _PART.findall(piece)


class TextEncoder:
    """Encodes texts with a byte-level BPE tokenizer, remembering what it has encoded.

    Such a tokenizer first cuts a text by a fixed pattern, never across a space that follows a
    visible character, and then encodes each part on its own. So a text can be cut before its spaces,
    and each piece into its parts, which the tokenizer's model encodes without the steps that prepare
    whole texts. Texts with three white space characters in a row, or with the text of an added token,
    are encoded whole, as the cut could change their ids; so are texts with a zero character, which marks the cuts.
    """

    def __init__(self, tokenizer_file: str):
        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        if not isinstance(self.tokenizer.pre_tokenizer, ByteLevel) or self.tokenizer.normalizer:
            raise ValueError("the tokenizer must be byte-level BPE without a normalizer")
        self.width = 2 if self.tokenizer.get_vocab_size() <= 1 << 16 else 4
        self.model = self.tokenizer.model
        self.added = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.known: dict[str, bytes] = {}  # pieces, with the space before them, and their parts
        self.held = 0

    def _encode(self, text: str) -> bytes:
        (found,) = self.tokenizer.encode_batch_fast([text], add_special_tokens=False)
        return np.array(found.ids, dtype=f"<u{self.width}").tobytes()

    def _encode_parts(self, parts: list[str]) -> list[bytes]:
        # No text holds the byte 255, so it can stand between the parts.
        shown = b"\xff".join([part.encode() for part in parts]).decode("latin-1").translate(_BYTES).split("\xff")
        found = [[token.id for token in self.model.tokenize(part)] for part in shown]
        data = np.fromiter(chain.from_iterable(found), dtype=f"<u{self.width}").tobytes()
        ends = [self.width * n for n in accumulate(map(len, found))]
        return [data[start:end] for start, end in zip([0, *ends], ends)]

    def _remember(self, texts: Collection[str], ids: Iterable[bytes]) -> None:
        self.known.update(zip(texts, ids, strict=True))
        self.held += _ENTRY * len(texts) + 3 * sum(map(len, texts))

    def _learn(self, pieces: set[str]) -> None:
        cut = {piece: _cut(piece) for piece in pieces}
        if new := list({part for parts in cut.values() for part in parts if part not in self.known}):
            self._remember(new, self._encode_parts(new))
        several = {piece: b"".join([self.known[part] for part in parts]) for piece, parts in cut.items() if len(parts) != 1}
        self._remember(several.keys(), several.values())

    def __call__(self, text: str) -> bytes:
        if _THREE_GAPS.search(text) or "\0" in text or any(token in text for token in self.added):
            return self._encode(text)
        pieces = text.replace(" ", "\0 ").split("\0")
        try:
            return b"".join(map(self.known.__getitem__, pieces))
        except KeyError:
            if self.held > MEMORY:
                self.known.clear()
                self.held = 0
            self._learn({piece for piece in pieces if piece not in self.known})
            return b"".join(map(self.known.__getitem__, pieces))


@cache
def _encoder(tokenizer_file: str) -> TextEncoder:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return TextEncoder(tokenizer_file)


class _Shard:
    def __init__(self, folder: str, part: int, number: int, width: int):
        self.part, self.number, self.width = part, number, width
        self.folder, self.doc_ids, self.starts, self.size = folder, [], [], 0
        self.out, self.name = files.create(folder, f"{part:06d}-{number:04d}", ".ids")

    def add(self, doc_id: int | None, ids: bytes) -> None:
        self.doc_ids.append(doc_id)
        self.starts.append(self.size)
        self.size += len(ids) // self.width
        self.out.write(ids)

    def close(self) -> dict:
        self.out.close()
        known = np.array([d for d in self.doc_ids if d is not None], dtype=np.int64)
        ids, starts = encode(known), encode(np.array([*self.starts, self.size], dtype=np.int64))
        index, name = files.create(self.folder, f"{self.part:06d}-{self.number:04d}", ".index")
        with index:  # null ids sort first, so their number is enough
            index.write(struct.pack("<QQ", len(self.doc_ids) - known.size, len(ids)) + ids + starts)
        return {"part": self.part, "shard": self.number, "ids_file": self.name, "index_file": name,
                "width": self.width, "n_docs": len(self.doc_ids), "n_ids": self.size}


def write_token_files(docs: DataFrame, tokenizer_file: str, folder: str, end_id: int = 0) -> DataFrame:
    """Encode every text, append ``end_id`` and write all ids in ascending ``doc_id`` order.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. Returns the manifest: one
    row per shard. A null or empty text gives the end id alone. A null ``doc_id`` sorts first and
    stays null; rows that repeat a ``doc_id`` are written one after the other. An empty table gives
    an empty manifest.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part = _encoder(tokenizer_file), TaskContext.get().partitionId()
        end = end_id.to_bytes(encoder.width, "little")
        shard, number = None, 0
        for batch in batches:
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"], strict=True):
                shard = shard or _Shard(folder, part, number, encoder.width)
                shard.add(doc_id, encoder(text.as_py() or "") + end)
                if shard.size >= SHARD_IDS:
                    yield pa.RecordBatch.from_pylist([shard.close()], schema=manifest)
                    shard, number = None, number + 1
        if shard:
            yield pa.RecordBatch.from_pylist([shard.close()], schema=manifest)

    manifest = pa.schema([("part", pa.int32()), ("shard", pa.int32()), ("ids_file", pa.string()), ("index_file", pa.string()),
                          ("width", pa.int32()), ("n_docs", pa.int64()), ("n_ids", pa.int64())])
    in_order = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    return stored(in_order.mapInArrow(write, MANIFEST), "token-manifest")


class ShardReader:
    """Random access to the documents of one shard."""

    def __init__(self, ids_file: str, index_file: str, width: int):
        with files.open_random(index_file) as f:
            data = f.read()
        self.n_null, size = struct.unpack_from("<QQ", data)
        self.doc_ids, self.starts = Sequence(data[16 : 16 + size]), Sequence(data[16 + size :])
        self.ids, self.width = files.open_random(ids_file), width

    def __len__(self) -> int:
        return len(self.starts) - 1

    def doc_id(self, i: int) -> int | None:
        return None if i < self.n_null else self.doc_ids.select(i - self.n_null)

    def tokens(self, i: int) -> np.ndarray:
        start, end = self.starts.select(i), self.starts.select(i + 1)
        self.ids.seek(start * self.width)
        return np.frombuffer(self.ids.read((end - start) * self.width), f"<u{self.width}")

    def documents(self) -> Iterator[tuple[int | None, int, np.ndarray]]:
        """``doc_id``, first offset and ids of each document, read in order."""
        starts = iter(self.starts)
        start = next(starts)
        self.ids.seek(0)
        for doc_id, end in zip(chain(repeat(None, self.n_null), self.doc_ids), starts, strict=True):
            yield doc_id, start, np.frombuffer(self.ids.read((end - start) * self.width), f"<u{self.width}")
            start = end


def read_token_files(manifest: DataFrame) -> DataFrame:
    """One row per document of the files: ``doc_id``, ``start`` (ids of all documents before it),
    ``n_tokens`` and ``ids_crc32`` (of its ids as little-endian 32-bit integers)."""
    # One row per shard; the ids are in the files.
    earlier = Window.orderBy("part", "shard").rowsBetween(Window.unboundedPreceding, -1)
    shards = manifest.withColumn("before", F.coalesce(F.sum("n_ids").over(earlier), F.lit(0)))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard in batch.to_pylist():
                reader, rows = ShardReader(shard["ids_file"], shard["index_file"], shard["width"]), []
                for doc_id, start, ids in reader.documents():
                    rows.append((doc_id, shard["before"] + start, ids.size, zlib.crc32(ids.astype("<u4").tobytes())))
                    if len(rows) == 10_000:
                        yield _documents(rows)
                        rows = []
                yield _documents(rows)

    return shards.repartitionByRange(max(1, manifest.count()), "part", "shard").mapInArrow(read, "doc_id long, start long, n_tokens long, ids_crc32 long")


def _documents(rows: list[tuple]) -> pa.RecordBatch:
    columns = zip(*rows, strict=True) if rows else [[]] * 4
    return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns],
                                      ["doc_id", "start", "n_tokens", "ids_crc32"])


def tokenizer_path(folder: str | None = None, name: str = "byte_bpe_50k.json") -> str:
    """A tokenizer file in ``folder``, or in the folder that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def token_index(spark: SparkSession, docs: DataFrame, tokenizer_file: str, folder: str) -> DataFrame:
    """Write the token files of ``docs`` into ``folder`` and list their documents from the files."""
    return read_token_files(write_token_files(docs, tokenizer_file, folder))
