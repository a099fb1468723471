"""Align the tokens of two tokenizers over a corpus.

1. Documents are shuffled by their full text, so each distinct text is tokenised
   and aligned once, whatever number of documents repeats it.
2. Tokens are linked where their byte ranges overlap. Both tokenizers work word
   by word, so a worker aligns each word once and remembers it.
3. The counts of linked ID pairs are summed over the corpus, weighted by how many
   documents hold each text, and go back to the block of texts that has the pair:
   one row for each block and pair, never one for each token.
4. The measures of each text are joined to the documents that hold it.
"""

from __future__ import annotations

import hashlib
import os
import re
import uuid
from collections.abc import Iterable, Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmeta.llm.packing import BYTE_CHARACTERS, tokenizer_path
from reelmeta.llm.text_batches import sums_between, text_slices
from reelmeta.llm.worker_memory import keep
from reelmeta.operators.joins import lookup_join
from reelmeta.session import work_dir

SLICE_BYTES = 4 << 20
MEMO_WORDS = 500_000

#: A word with the white space before it. Neither tokenizer joins characters across
#: the place where a space or line break follows another character; other white
#: space may be part of a token and stays inside the word.
_WORDS = re.compile(r"\s*\S+(?:[^\S \n]\s*\S*)*|\s+")

_MEASURES = "n_a long, n_b long, n_groups long, n_links long, groups_sha256 string"
_BLOCK = ("block long, text_keys array<string>, copies array<long>, n_a array<long>, n_b array<long>, n_groups array<long>, "
          "n_links array<long>, groups_sha256 array<string>, words array<int>, word_ends array<long>, links array<int>, "
          "link_ends array<long>, pairs array<long>, pair_counts array<long>")


def align(ends_a: list[int], ends_b: list[int]) -> tuple[list[tuple[int, int]], list[tuple[int, int]]]:
    """``(links, groups)`` of two token sequences over the same bytes, given the
    byte at which each token ends. Links are pairs of places whose tokens overlap;
    groups are the numbers of tokens passed where both sequences have a token end."""
    links, groups = [], []
    i = j = 0
    while i < len(ends_a) and j < len(ends_b):
        links.append((i, j))
        a, b = ends_a[i], ends_b[j]
        i += a <= b
        j += b <= a
        if a == b:
            groups.append((i, j))
    return links, groups


class WordAligner:
    """Aligned words of a byte-level tokenizer (A) and a sentence-piece model (B).
    ``numbers`` gives each word a number, by which ``sizes`` (tokens of A, tokens
    of B, groups, links), ``links`` and ``written`` know it. A word that B doesn't
    give back byte for byte has ``written`` None."""

    def __init__(self, definition: str, pieces: bytes, memo: int = MEMO_WORDS):
        from sentencepiece import SentencePieceProcessor
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self._a = Tokenizer.from_str(definition)
        self._a.encode_special_tokens = True
        self._b = SentencePieceProcessor(model_proto=pieces)
        back = {chr(written): byte for byte, written in BYTE_CHARACTERS.items()}
        self._a_bytes = {i: bytes(back.get(c, 0) for c in token) for token, i in self._a.get_vocab().items()}
        self._b_bytes = [bytes([int(self._b.id_to_piece(i)[3:5], 16)]) if self._b.is_byte(i)
                         else self._b.id_to_piece(i).replace("▁", " ").encode() for i in range(self._b.get_piece_size())]
        self._memo = memo
        self._forget()

    @classmethod
    def shared(cls, definition: str, pieces: bytes) -> WordAligner:
        """The aligner that all tasks of one Python worker use."""
        return keep((cls, definition, pieces), lambda: cls(definition, pieces))

    def _forget(self) -> None:
        self.numbers: dict[str, int] = {}
        self.written: list[bytes | None] = []
        self.sizes = np.zeros((0, 4), np.int64)
        self.links, self.link_ends = np.zeros(0, np.int64), np.zeros(1, np.int64)

    def _pieces(self, words: list[str]) -> list[list[int]]:
        """Token IDs of B. It puts a space before what it is given, so a word's own
        first space is left out, and the added one is dropped from other words."""
        own_space = [w[0] == " " and len(w) > 1 for w in words]
        found = self._b.encode([w[1:] if own else w for w, own in zip(words, own_space)], num_threads=1)
        space = self._b.piece_to_id("▁")
        return [ids if own else [space] if w == " " else ids[1:] for w, own, ids in zip(words, own_space, found)]

    def learn(self, words: set[str]) -> None:
        """Align those of ``words`` that are not known yet."""
        if len(self.numbers) > self._memo:
            self._forget()
        new = [w for w in words if w not in self.numbers]
        if not new:
            return
        sizes, pairs = [], []
        for word, a, b in zip(new, self._a.encode_batch_fast(new, add_special_tokens=False), self._pieces(new)):
            a = a.ids
            parts_a, parts_b = [self._a_bytes[i] for i in a], [self._b_bytes[i] for i in b]
            text = word.encode()
            self.numbers[word] = len(self.written)
            if b"".join(parts_b) != text or b"".join(parts_a) != text:
                self.written.append(None)
                sizes.append((0, 0, 0, 0))
                continue
            links, groups = align(list(accumulate(map(len, parts_a))), list(accumulate(map(len, parts_b))))
            i = j = 0
            shown = []
            for next_i, next_j in groups:
                shown.append(f"{','.join(map(str, a[i:next_i]))}|{','.join(map(str, b[j:next_j]))}")
                i, j = next_i, next_j
            self.written.append(";".join(shown).encode())
            sizes.append((len(a), len(b), len(groups), len(links)))
            pairs += [a[i] << 32 | b[j] for i, j in links]
        added = np.array(sizes, np.int64)
        self.sizes = np.concatenate([self.sizes, added])
        self.links = np.concatenate([self.links, np.array(pairs, np.int64)])
        self.link_ends = np.concatenate([self.link_ends, self.link_ends[-1] + np.cumsum(added[:, 3])])


def _runs(begin: np.ndarray, size: np.ndarray) -> np.ndarray:
    """The places ``begin[i]``, ``begin[i] + 1``, ... of all runs, one after another."""
    ends = np.cumsum(size)
    return np.repeat(begin - ends + size, size) + np.arange(ends[-1] if len(ends) else 0)


def _aligned_block(aligner: WordAligner, texts: list[str], copies: np.ndarray) -> dict[str, np.ndarray | list]:
    """What a block of texts keeps: sizes of each text, its words, the links of each
    distinct word and how often the corpus has each linked pair because of it."""
    words = [_WORDS.findall(" " + t) if t else [] for t in texts]
    aligner.learn({w for own in words for w in own})
    numbers, written = aligner.numbers, aligner.written
    known = [[numbers[w] for w in own] for own in words]
    shown = [[written[n] for n in own] for own in known]
    whole = [bool(own) and None not in own for own in shown]
    known = [own if ok else [] for own, ok in zip(known, whole)]
    ends = np.cumsum([0, *map(len, known)])
    flat = np.fromiter((n for own in known for n in own), np.int64, ends[-1])
    distinct, word = np.unique(flat, return_inverse=True)
    sizes = np.stack([sums_between(column, ends[:-1], ends[1:]) for column in aligner.sizes[flat].T])
    n_links = aligner.sizes[distinct, 3]
    pairs, link = np.unique(aligner.links[_runs(aligner.link_ends[distinct], n_links)], return_inverse=True)
    often = np.bincount(word, np.repeat(copies, np.diff(ends)), len(distinct))
    return {"n_a": sizes[0], "n_b": sizes[1], "n_groups": sizes[2], "n_links": sizes[3],
            "groups_sha256": [hashlib.sha256(b";".join(own)).hexdigest() if ok else "" for own, ok in zip(shown, whole)],
            "words": word.astype(np.int32), "word_ends": ends[1:], "links": link.astype(np.int32), "link_ends": np.cumsum(n_links),
            "pairs": pairs, "pair_counts": np.bincount(link, np.repeat(often, n_links), len(pairs)).astype(np.int64)}


def _aligned_texts(texts: DataFrame, tokenizer_file: str, piece_file: str) -> DataFrame:
    """One row for each block of some MB of distinct texts."""
    with open(tokenizer_file, encoding="utf-8") as f, open(piece_file, "rb") as g:
        definition, pieces = f.read(), g.read()

    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = WordAligner.shared(definition, pieces)
        block = TaskContext.get().partitionId() << 32
        for batch in batches:
            for rows, column in text_slices(batch, "text", SLICE_BYTES):
                copies = rows.column("copies").to_numpy()
                found = _aligned_block(aligner, column.to_pylist(), copies)
                lists = {"text_keys": rows.column("text_key").to_pylist(), "copies": copies, **found}
                yield pa.RecordBatch.from_arrays(
                    [pa.array([block], pa.int64()), *(pa.array([x]) for x in lists.values())], ["block", *lists])
                block += 1

    return texts.mapInArrow(read, _BLOCK)


def _measured_texts(blocks: DataFrame) -> DataFrame:
    """One row per text: its sizes and ``n_best`` and ``count_sum``, for which the
    block's pairs come with their ``counts`` and whether these are the ``best``."""
    def measure(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(batch.num_rows):
                row = {name: batch.column(name).slice(at, 1).flatten() for name in batch.schema.names}
                word, word_ends, link, link_ends, counts, best = (
                    row[name].to_numpy(zero_copy_only=False) for name in ("words", "word_ends", "links", "link_ends", "counts", "best"))
                texts = []
                for value in (best.astype(np.int64), counts):
                    of_word = sums_between(value[link], np.append(0, link_ends[:-1]), link_ends)
                    texts.append(sums_between(of_word[word], np.append(0, word_ends[:-1]), word_ends))
                names = ["text_keys", "copies", "n_a", "n_b", "n_groups", "n_links", "groups_sha256"]
                yield pa.RecordBatch.from_arrays([*(row[n] for n in names), *map(pa.array, texts)],
                                                 ["text_key", *names[1:], "n_best", "count_sum"])

    return blocks.mapInArrow(measure, f"text_key string, copies long, {_MEASURES}, n_best long, count_sum long")


def align_tokenizers(documents: DataFrame, tokenizer_file: str, piece_file: str, id_col: str = "doc_id",
                     text_col: str = "text") -> DataFrame:
    """One row per document: ``doc_id``; ``n_a`` and ``n_b``, its tokens of the
    byte-level tokenizer and of the sentence-piece model; ``n_groups``, into which
    places where tokens of both end cut them; ``n_links``, pairs of tokens that
    overlap; ``n_best``, links whose ID pair is the most frequent one of its B ID in
    the corpus; ``count_sum``, the corpus-wide counts of its links' pairs; and
    ``groups_sha256``, a hash of the groups' IDs.

    Null and empty texts, and texts that the model doesn't give back byte for byte,
    have no tokens: zeros and an empty hash. Repeated rows and repeated or null IDs
    are kept, and each row counts. A very long text is a block of its own. Further
    columns are ignored, and an empty table gives no rows."""
    spark = documents.sparkSession
    text = F.col(text_col).cast("string")
    folder = f"{work_dir(spark)}/aligned-{uuid.uuid4().hex}"
    texts = (documents.select(text.alias("text")).where("text != ''").groupBy("text").agg(F.count("*").alias("copies"))
             .select(F.md5("text").alias("text_key"), "text", "copies"))
    _aligned_texts(texts, tokenizer_file, piece_file).write.parquet(folder)
    blocks = spark.read.parquet(folder)

    held = blocks.select("block", F.explode(F.arrays_zip("pairs", "pair_counts")).alias("x")).select(
        "block", F.col("x.pairs").alias("pair"), F.col("x.pair_counts").alias("n"))
    counts = held.groupBy("pair").agg(F.sum("n").alias("count"))
    b_id = F.col("pair").bitwiseAND(0xFFFFFFFF)
    highest = counts.groupBy(b_id.alias("b_id")).agg(F.max("count").alias("highest"))
    measured = (counts.withColumn("b_id", b_id).join(highest, "b_id")
                .select("pair", "count", (F.col("count") == F.col("highest")).alias("best")))
    of_block = (held.select("block", "pair").join(measured, "pair").groupBy("block")
                .agg(F.sort_array(F.collect_list(F.struct("pair", "count", "best"))).alias("x"))
                .select("block", F.col("x.count").alias("counts"), F.col("x.best").alias("best")))
    kept = ["text_keys", "copies", "n_a", "n_b", "n_groups", "n_links", "groups_sha256", "words", "word_ends", "links", "link_ends"]
    nothing = F.array().cast("array<long>"), F.array().cast("array<boolean>")
    found = _measured_texts(blocks.select("block", *kept).join(of_block, "block", "left").select(
        *kept, F.coalesce("counts", nothing[0]).alias("counts"), F.coalesce("best", nothing[1]).alias("best"))).checkpoint()

    rows = documents.select(F.col(id_col).alias("doc_id"), F.md5(F.when(text != "", text)).alias("text_key"))
    joined = lookup_join(rows, found, "text_key", ["doc_id"], found.select("text_key", F.col("copies").alias("_n")), lookup_rows="copies")
    zero = F.lit(0).cast("long")
    return joined.select("doc_id", *(F.coalesce(c, zero).alias(c) for c in ("n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum")),
                         F.coalesce("groups_sha256", F.lit("")).alias("groups_sha256"))


def aligned_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Align a byte-level and a sentence-piece tokenizer over all documents."""
    return align_tokenizers(spark.read.parquet(f"{tables}/documents.parquet"), tokenizer_path("byte_bpe_50k.json"),
                            tokenizer_path("piece_bpe_32k.model"))
