"""Pack token ids of documents into fixed-length training sequences.

Documents are cut into pieces whose lengths are the capacity divided by a
power of two. All pieces of one length form a class, and a sequence of a class
takes a fixed number of pieces: two halves, four quarters, and so on. Every
task fills the sequences of its own partition, so nothing is shuffled, and a
task that runs again gives the same sequences.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmeta.llm.text_batches import text_slices
from reelmeta.llm.worker_memory import keep

CAPACITY = 4096
SHORTEST_CUT = 16
END_OF_DOCUMENT = 2
MEMO_WORDS = 700_000
SEQUENCES_PER_TASK_BITS = 40


_PLAIN_WORD = re.compile(r"([A-Za-zÀ-ÖØ-öø-ÿ]+)([.,]?)")
#: The printable character that byte-level models write for each byte.
_PRINTABLE = [*range(33, 127), *range(161, 173), *range(174, 256)]
BYTE_CHARACTERS = {b: b for b in _PRINTABLE} | {
    b: 256 + n for n, b in enumerate(sorted(set(range(256)) - set(_PRINTABLE)))}


def _id_bytes(ids: list[int]) -> bytes:
    return array("I", ids).tobytes()


class WordTokenizer:
    """Token ids of many texts at once, for lower-casing byte-level tokenizers
    that never join characters across a space or line break. Each distinct
    word is encoded once and remembered; ``memo`` bounds how many. Words of
    Latin letters go straight to the model, all others through the whole
    tokenizer."""

    def __init__(self, definition: str, memo: int = MEMO_WORDS):
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self._tokenizer = Tokenizer.from_str(definition)
        self._model = self._tokenizer.model
        self._memo_size = memo
        self._forget()

    @classmethod
    def shared(cls, definition: str) -> WordTokenizer:
        """The tokenizer that all tasks of one Python worker use."""
        return keep((cls, definition), lambda: cls(definition))

    def _forget(self) -> None:
        self._known: dict[str, int] = {}
        self._parts: dict[str, bytes] = {}
        self._ids, self._ends = np.zeros(0, np.uint32), np.zeros(1, np.int64)

    def _part(self, text: str) -> bytes:
        ids = self._parts.get(text)
        if ids is None:
            written = text if text.isascii() else text.encode().decode("latin-1").translate(BYTE_CHARACTERS)
            ids = self._parts[text] = _id_bytes([t.id for t in self._model.tokenize(written)])
        return ids

    def _encode_words(self, words: list[str]) -> list[bytes]:
        plain = [_PLAIN_WORD.fullmatch(w) for w in words]
        others = iter(self._tokenizer.encode_batch_fast([w for w, m in zip(words, plain) if not m],
                                                        add_special_tokens=False))
        return [self._part(m[1].lower()) + (self._part(m[2]) if m[2] else b"") if m else _id_bytes(next(others).ids)
                for m in plain]

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """``(ids, first)``: the ids of text ``i`` are ``ids[first[i]:first[i + 1]]``."""
        words = pc.split_pattern(pc.replace_substring(texts, "\n", " "), " ")
        coded = words.flatten().dictionary_encode()
        if len(self._known) > self._memo_size:
            self._forget()
        known, distinct = self._known, coded.dictionary.to_pylist()
        new = [w for w in distinct if w not in known]
        if new:
            encoded = self._encode_words(new)
            known.update(zip(new, range(len(known), len(known) + len(new))))
            sizes = np.fromiter(map(len, encoded), np.int64, len(encoded)) // 4
            self._ends = np.concatenate([self._ends, self._ends[-1] + np.cumsum(sizes)])
            self._ids = np.concatenate([self._ids, np.frombuffer(b"".join(encoded), np.uint32)])
        word = np.fromiter(map(known.__getitem__, distinct), np.int64, len(distinct))[coded.indices.to_numpy()]
        begin = self._ends[word]
        size = self._ends[word + 1] - begin
        after = np.concatenate([np.zeros(1, np.int64), np.cumsum(size)])
        ids = self._ids[np.repeat(begin - after[:-1], size) + np.arange(after[-1])]
        bounds = words.offsets.to_numpy()
        return ids, after[bounds - bounds[0]]


def cut_lengths(tokens: int, capacity: int = CAPACITY, shortest: int = SHORTEST_CUT) -> list[int]:
    """Piece lengths of a document: whole sequences first, then falling powers
    of two down to ``shortest``, then the rest."""
    lengths = [capacity] * (tokens // capacity)
    rest, size = tokens % capacity, capacity // 2
    while size >= shortest:
        if rest >= size:
            lengths.append(size)
            rest -= size
        size //= 2
    return lengths + [rest] * (rest > 0)


class _Sequences:
    """The open sequences of one task, one for each class of piece length."""

    def __init__(self, task: int, capacity: int, shortest: int):
        self._next = task << SEQUENCES_PER_TASK_BITS
        self._capacity, self._shortest = capacity, shortest
        self._open: dict[int, list[tuple]] = {}
        self.rows: list[tuple] = []

    def add(self, piece: tuple, length: int) -> None:
        slot = max(length, self._shortest) if length >= self._shortest else 0
        pieces = self._open.setdefault(slot, [])
        pieces.append((piece, length))
        if len(pieces) == self._capacity // (slot or self._shortest):
            self._close(self._open.pop(slot))

    def finish(self) -> None:
        """Close what is still open. Equal pieces are dealt out so that each
        sequence's length is a power of two, which needs no padding."""
        for slot, pieces in sorted(self._open.items()):
            while pieces:
                take = 1 << (len(pieces).bit_length() - 1) if slot else len(pieces)
                self._close(pieces[:take])
                pieces = pieces[take:]
        self._open = {}

    def _close(self, pieces: list[tuple]) -> None:
        offset = 0
        for piece, length in pieces:
            self.rows.append((*piece, length, self._next, offset))
            offset += length
        self._next += 1

    def take_rows(self) -> list[tuple]:
        rows, self.rows = self.rows, []
        return rows


def pack_documents(documents: DataFrame, tokenizer_file: str, id_col: str = "doc_id", text_col: str = "text",
                   capacity: int = CAPACITY, shortest_cut: int = SHORTEST_CUT,
                   end_of_document: int = END_OF_DOCUMENT) -> DataFrame:
    """One row per piece: ``doc_id``, ``start`` (ids of the document before
    it), ``length``, ``doc_tokens``, ``sequence_id``, ``offset`` and ``ids``
    (little-endian unsigned 32-bit integers). The pieces of a sequence, put
    together by offset, are its ids without padding.

    A null or empty text is one end-of-document id. Repeated rows and null
    document ids are packed like any other row, a very long text fills whole
    sequences, further columns are ignored, and an empty table gives no rows.
    ``capacity`` and ``shortest_cut`` are powers of two."""
    with open(tokenizer_file, encoding="utf-8") as f:
        definition = f.read()
    source = documents.select(F.col(id_col).alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    id_type = source.schema["doc_id"].dataType.simpleString()

    def pack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = WordTokenizer.shared(definition)
        sequences = _Sequences(TaskContext.get().partitionId(), capacity, shortest_cut)
        kind = None
        for batch in batches:
            kind = batch.schema.field("doc_id").type
            for rows, texts in text_slices(batch, "text"):
                ids, first = tokenizer.encode(texts)
                for doc, a, b in zip(rows.column("doc_id").to_pylist(), first[:-1].tolist(), first[1:].tolist()):
                    own = np.append(ids[a:b], end_of_document).astype("<u4").tobytes()
                    total, start = b - a + 1, 0
                    for length in cut_lengths(total, capacity, shortest_cut):
                        sequences.add((doc, start, total, own[4 * start:4 * (start + length)]), length)
                        start += length
                if sequences.rows:
                    yield _piece_batch(sequences.take_rows(), kind)
        sequences.finish()
        if sequences.rows:
            yield _piece_batch(sequences.take_rows(), kind)

    return source.mapInArrow(pack, f"doc_id {id_type}, start long, length long, doc_tokens long, "
                                   "sequence_id long, offset long, ids binary")


def _piece_batch(rows: list[tuple], id_type: pa.DataType) -> pa.RecordBatch:
    doc, start, total, ids, length, sequence, offset = zip(*rows)
    longs = [pa.array(x, pa.int64()) for x in (start, length, total, sequence, offset)]
    return pa.RecordBatch.from_arrays(
        [pa.array(doc, id_type), *longs, pa.array(ids, pa.binary())],
        ["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "ids"])


def tokenizer_path(name: str = "word_bpe_49k.json") -> str:
    """A tokenizer file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def packed_pieces(spark: SparkSession, tables: str) -> DataFrame:
    """Pack every document; pieces carry a checksum in place of their ids."""
    pieces = pack_documents(spark.read.parquet(f"{tables}/documents.parquet"), tokenizer_path())
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens",
                         "sequence_id", "offset")
