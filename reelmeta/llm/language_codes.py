"""Language identification with error-correcting output codes.

Every language has a codeword of bits. For each bit one binary classifier,
built from hashed character n-grams, tells the languages with a 1 from those
with a 0. A text gets the language whose codeword fits the classifiers'
margins with the least weighted loss, so a few wrong bits don't change the
answer. If a second codeword fits nearly as well, the text is ambiguous.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmeta.llm.text_batches import ngram_buckets, sums_between, text_bytes, text_slices

BITS = 15
SIZES = (2, 4)
SMOOTHING = 0.5
UNDETERMINED = "und"
AMBIGUOUS_BELOW = 0.6
#: How sharply a difference in loss turns into a difference in score.
SHARPNESS = 4.0


def codewords(languages: int) -> np.ndarray:
    """A row of +1 and -1 for each language. Up to seven languages get every
    way to split them in two; more get random splits, 15 for each doubling."""
    if languages <= 7:
        splits = np.arange(1, max(2, 1 << max(languages - 1, 0)))
        return np.where((splits >> np.arange(languages)[:, None]) & 1, 1, -1)
    return np.random.default_rng(languages).choice([-1, 1], (languages, 15 * int(np.ceil(np.log2(languages)))))


@dataclass(frozen=True)
class LanguageModel:
    """``log_odds`` of every n-gram bucket for each bit, scaled so that a
    typical text has a margin of 1, and the ``weights`` of the bits."""

    languages: list[str]
    codes: np.ndarray
    log_odds: np.ndarray
    weights: np.ndarray

    def margins(self, texts: pa.Array) -> np.ndarray:
        data, bounds = text_bytes(texts)
        total, count = np.zeros((len(texts), len(self.log_odds))), np.zeros(len(texts))
        for size in SIZES:
            buckets = ngram_buckets(data, size, BITS, fold=True)
            last = bounds[1:] - size + 1
            count += np.maximum(last - bounds[:-1], 0)
            for bit, odds in enumerate(self.log_odds):
                total[:, bit] += sums_between(odds[buckets], bounds[:-1], last)
        return total / np.maximum(count, 1)[:, None]

    def decode(self, margins: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The index of the best language of each row, and its score."""
        loss = np.stack([(self.weights * np.log1p(np.exp(-2 * np.clip(margins * code, -20, 20)))).sum(1)
                         for code in self.codes], 1)
        fit = np.exp(-SHARPNESS * (loss - loss.min(1, keepdims=True)))
        return loss.argmin(1), fit.max(1) / fit.sum(1)


def fit_languages(documents: DataFrame, text_col: str = "text", lang_col: str = "lang") -> LanguageModel:
    """Count the n-grams of each language over all rows that name one."""
    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            for rows, texts in text_slices(batch, "text"):
                langs = rows.column("lang")
                for lang in langs.unique().to_pylist():
                    data, _ = text_bytes(pa.concat_arrays([texts.filter(pc.equal(langs, lang))]))
                    own = totals.setdefault(lang, np.zeros(1 << BITS, np.int64))
                    for size in SIZES:
                        own += np.bincount(ngram_buckets(data, size, BITS, fold=True), minlength=1 << BITS)
        for lang, own in totals.items():
            seen = np.flatnonzero(own)
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(seen), pa.string()), pa.array(seen), pa.array(own[seen])],
                                             ["lang", "bucket", "n"])

    counted = (documents.where(F.col(lang_col).isNotNull())
               .select(F.col(lang_col).cast("string").alias("lang"), F.col(text_col).cast("string").alias("text"))
               .mapInArrow(count, "lang string, bucket long, n long")
               .groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toPandas())
    languages = sorted(counted["lang"].unique())
    counts = np.zeros((len(languages), 1 << BITS))
    counts[[languages.index(x) for x in counted["lang"]], counted["bucket"].to_numpy()] = counted["n"].to_numpy()
    shares = (counts + SMOOTHING) / (counts + SMOOTHING).sum(1, keepdims=True)
    codes = codewords(len(languages))
    odds, weights = [], []
    for bit in codes.T if len(languages) > 1 else []:
        own = np.log(shares[bit > 0].mean(0) / shares[bit < 0].mean(0))
        expected = (shares @ own) * bit  # the usual margin of each language
        odds.append(own / max(np.abs(expected).mean(), 1e-9))
        weights.append(max(expected.min(), 0.1 * np.abs(expected).mean()))
    weights = np.array(weights)
    return LanguageModel(languages, codes[:, :len(odds)], np.array(odds).reshape(len(odds), 1 << BITS),
                         weights / weights.sum() if len(weights) else weights)


def identify_languages(documents: DataFrame, model: LanguageModel, text_col: str = "text") -> DataFrame:
    """``documents`` with ``lang_pred``, ``score`` (0 to 1) and ``ambiguous``.

    Texts that are null or hold no letter get ``und`` with score 0, as does
    every text if the model knows no language. Only the text is looked at, so
    equal texts get equal answers. Columns that are named like the new ones
    are replaced. An empty table gives no rows."""
    names = pa.array([*model.languages, UNDETERMINED], pa.string())

    @F.arrow_udf("lang_pred string, score double")
    def identify(texts: pa.Array) -> pa.Array:
        best, scores = [np.zeros(0, np.int64)], [np.zeros(0)]
        for _, part in text_slices(pa.RecordBatch.from_arrays([texts], ["text"]), "text"):
            if model.languages:
                which, score = model.decode(model.margins(part))
                lettered = pc.match_substring_regex(part, r"\pL").to_numpy(zero_copy_only=False)
                best.append(np.where(lettered, which, len(model.languages)))
                scores.append(np.where(lettered, score, 0.0))
            else:
                best.append(np.zeros(len(part), np.int64))
                scores.append(np.zeros(len(part)))
        return pa.StructArray.from_arrays([names.take(pa.array(np.concatenate(best))), pa.array(np.concatenate(scores))],
                                          ["lang_pred", "score"])

    answered = documents.withColumn("_answer", identify(F.col(text_col).cast("string")))
    return (answered.withColumns({"lang_pred": F.col("_answer.lang_pred"), "score": F.col("_answer.score")})
            .withColumn("ambiguous", F.col("score") < AMBIGUOUS_BELOW).drop("_answer"))


def identified_languages(spark: SparkSession, tables: str) -> DataFrame:
    """The language of every document. A third of them, picked by a checksum
    of the ID, is held out from learning to measure accuracy."""
    documents = (spark.read.parquet(f"{tables}/documents.parquet")
                 .withColumn("held_out", F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1, F.lit(False))))
    model = fit_languages(documents.where(~F.col("held_out")))
    return identify_languages(documents.select("doc_id", "held_out", "text"), model).select(
        "doc_id", "held_out", "lang_pred", "score", "ambiguous")
