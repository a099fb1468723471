"""Quality rules from the divergence of a text from its language.

Every language has two reference histograms, counted over all documents that
name it: kinds of characters, and its common words. A text is compared with
the references by Jensen-Shannon distance. Running text of any language lies
close to one of them; tables, symbol noise and word lists lie far from all.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmeta.llm.text_batches import (mixed, sums_between, text_bytes, text_slices, window_hashes,
                                       word_hashes)

LEAST_WORDS = 50
MOST_REPEATED_PERCENT = 50
CHARACTER_DISTANCE = 0.25
WORD_DISTANCE = 0.45
#: Texts with fewer words have too rough a word histogram to compare.
WORDS_TO_COMPARE = 100
COMMON_WORDS = 60
WORD_BITS = 13

SYMBOLS = b"#*$%&|<>"
#: One kind of character for each byte: small letters by vowel or consonant,
#: capitals, digits, space, line break, sentence marks, symbols, other scripts.
KINDS = 9
_KIND = np.full(256, 7, np.int64)
_KIND[97:123] = 1
_KIND[list(b"aeiou")] = 0
_KIND[65:91] = 2
_KIND[48:58] = 3
_KIND[[32, 9, 11, 12, 13]] = 4
_KIND[10] = 5
_KIND[list(b".,;:!?'\"()-")] = 6
_KIND[128:] = 8
_CONTINUES = (np.arange(256) & 0xC0) == 0x80
_IN_WORD = ~_CONTINUES
_IN_WORD[[32, 9, 10, 11, 12, 13]] = False
_IS_SYMBOL = np.isin(np.arange(256), list(SYMBOLS))


def _character_histograms(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    texts = len(bounds) - 1
    begins = ~_CONTINUES[data]
    kinds = np.repeat(np.arange(texts) * KINDS, np.diff(bounds))[begins] + _KIND[data[begins]]
    return np.bincount(kinds, minlength=texts * KINDS).reshape(texts, KINDS)


def _word_buckets(words: np.ndarray) -> np.ndarray:
    return (words >> np.uint64(64 - WORD_BITS)).astype(np.int64)


def language_references(documents: DataFrame, text_col: str = "text", lang_col: str = "lang",
                        common_words: int = COMMON_WORDS) -> list[tuple[np.ndarray, np.ndarray]]:
    """``(characters, words)`` for each language in ``lang_col``: counts by
    kind of character, and by hash bucket of lower-cased word with all but the
    ``common_words`` fullest buckets set to 0 and their sum last."""
    width = KINDS + (1 << WORD_BITS)

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            for rows, texts in text_slices(batch, "text"):
                langs = rows.column("lang").dictionary_encode()
                data, bounds = text_bytes(texts)
                characters = _character_histograms(data, bounds)
                words, first = word_hashes(texts, lower=True)
                of_word = np.repeat(langs.indices.to_numpy(), np.diff(first))
                for code, lang in enumerate(langs.dictionary.to_pylist()):
                    own = totals.setdefault(lang, np.zeros(width, np.int64))
                    own[:KINDS] += characters[langs.indices.to_numpy() == code].sum(0)
                    own[KINDS:] += np.bincount(_word_buckets(words[of_word == code]), minlength=width - KINDS)
        for lang, own in totals.items():
            seen = np.flatnonzero(own)
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(seen), pa.string()), pa.array(seen), pa.array(own[seen])],
                                             ["lang", "slot", "n"])

    counted = (documents.where(F.col(lang_col).isNotNull())
               .select(F.col(lang_col).cast("string").alias("lang"), F.col(text_col).cast("string").alias("text"))
               .mapInArrow(count, "lang string, slot long, n long")
               .groupBy("lang", "slot").agg(F.sum("n").alias("n")).toPandas())
    references = []
    for _, own in sorted(counted.groupby("lang")):
        counts = np.zeros(width, np.int64)
        counts[own["slot"].to_numpy()] = own["n"].to_numpy()
        words = counts[KINDS:]
        common = np.zeros(len(words) + 1, np.int64)
        top = np.argsort(-words, kind="stable")[:common_words]
        common[top] = words[top]
        common[-1] = words.sum() - common.sum()
        references.append((counts[:KINDS], common))
    return references


def jensen_shannon(histograms: np.ndarray, reference: np.ndarray) -> np.ndarray:
    """Jensen-Shannon distance (0 to 1) of each row from one histogram."""
    p = histograms / np.maximum(histograms.sum(1, keepdims=True), 1)
    q = reference / max(reference.sum(), 1)
    middle = (p + q) / 2

    def information(a: np.ndarray) -> np.ndarray:
        return np.where(a > 0, a * np.log2(np.where(a > 0, a, 1) / np.where(middle > 0, middle, 1)), 0).sum(1)
    return np.sqrt(np.clip((information(p) + information(np.broadcast_to(q, p.shape))) / 2, 0, 1))


def _repeated_words(words: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Per text, the words inside 3-word windows that it holds twice or more."""
    hashes, text, at = window_hashes(words, first, 3)
    keys = mixed(hashes + text.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    order = np.argsort(keys)
    equal = np.flatnonzero(keys[order][1:] == keys[order][:-1])
    begins = at[np.union1d(order[equal], order[equal + 1])]
    covered = np.zeros(len(words), bool)
    for k in range(3):
        covered[begins + k] = True
    return sums_between(covered, first[:-1], first[1:])


def rule_figures(texts: pa.Array) -> dict[str, np.ndarray]:
    """The counts that the fixed rules use, for each text."""
    data, bounds = text_bytes(texts)
    words, first = word_hashes(texts)
    repeated_lines = []
    for text in texts.to_pylist():
        lines = [x for x in text.split("\n") if x.strip(" \t\n\v\f\r")]
        repeated_lines.append(len(lines) - len(set(lines)))
    return {"n_words": np.diff(first), "word_chars": sums_between(_IN_WORD[data], bounds[:-1], bounds[1:]),
            "n_symbols": sums_between(_IS_SYMBOL[data], bounds[:-1], bounds[1:]),
            "n_dup_lines": np.array(repeated_lines, np.int64), "n_repeat_words": _repeated_words(words, first)}


def judge_divergence(documents: DataFrame, references: list[tuple[np.ndarray, np.ndarray]], id_col: str = "doc_id",
                     text_col: str = "text", character_distance: float = CHARACTER_DISTANCE,
                     word_distance: float = WORD_DISTANCE) -> DataFrame:
    """One row per document: ``doc_id``, ``n_words``, ``word_chars``,
    ``n_symbols``, ``n_dup_lines``, ``n_repeat_words``, ``base_failed`` (too
    short or too repetitive), ``character_distance`` and ``word_distance`` to
    the closest language, and ``kept``.

    A text with fewer than ``WORDS_TO_COMPARE`` words has word distance 0, and
    so has every text if no document names a language. Null and empty texts
    have no words and fail. Repeated rows are judged alike, further columns
    are ignored, and an empty table gives no rows."""
    source = documents.select(F.col(id_col).alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    common = sorted({int(i) for _, words in references for i in np.flatnonzero(words[:-1])})
    slot = np.full(1 << WORD_BITS, len(common), np.int64)
    slot[common] = np.arange(len(common))
    compared = [(characters, np.append(words[common], words.sum() - words[common].sum()))
                for characters, words in references]

    def judge(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, texts in text_slices(batch, "text"):
                figures = rule_figures(texts)
                count = figures["n_words"]
                characters = _character_histograms(*text_bytes(texts))
                words, first = word_hashes(texts, lower=True)
                width = len(common) + 1
                of_text = np.repeat(np.arange(len(texts)) * width, np.diff(first))
                histograms = np.bincount(of_text + slot[_word_buckets(words)], minlength=len(texts) * width)
                histograms = histograms.reshape(len(texts), width)
                apart = [np.full(len(texts), np.inf if compared else 0.0) for _ in range(2)]
                for by_kind, by_word in compared:
                    apart[0] = np.minimum(apart[0], jensen_shannon(characters, by_kind))
                    apart[1] = np.minimum(apart[1], jensen_shannon(histograms, by_word))
                apart[1] = np.where(count >= WORDS_TO_COMPARE, apart[1], 0.0)
                failed = (count < LEAST_WORDS) | (100 * figures["n_repeat_words"] > MOST_REPEATED_PERCENT * count)
                kept = ~failed & (apart[0] <= character_distance) & (apart[1] <= word_distance)
                columns = {**figures, "base_failed": failed, "character_distance": apart[0],
                           "word_distance": apart[1], "kept": kept}
                yield pa.RecordBatch.from_arrays([rows.column("doc_id"), *map(pa.array, columns.values())],
                                                 ["doc_id", *columns])

    return source.mapInArrow(judge, f"doc_id {source.schema['doc_id'].dataType.simpleString()}, n_words long, "
                                    "word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
                                    "base_failed boolean, character_distance double, word_distance double, kept boolean")


def judged_documents(spark: SparkSession, tables: str) -> DataFrame:
    """The quality rules' figures and verdict for every document."""
    documents = spark.read.parquet(f"{tables}/documents.parquet")
    return judge_divergence(documents, language_references(documents))
