"""Choose good documents by importance resampling.

Two generative models of hashed n-grams are counted: one over documents that
are known to be good (the target), one over all documents (the raw text). The
logarithm of their ratio is a document's importance. Documents are sampled
without replacement in proportion to it, which is the same as adding Gumbel
noise to the logarithm and taking the greatest values.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmeta.llm.text_batches import ngram_buckets, sums_between, text_bytes, text_slices, word_hashes
from reelmeta.llm.worker_memory import release
from reelmeta.session import work_dir

BITS = 16
TARGET_SAMPLE = 20_000
SMOOTHING = 1.0
#: Standard errors by which the sample may exceed the labelled share of good documents.
ALLOWANCE = 2.0
#: A topic's share of a target sample of n documents is off by some 1/sqrt(n);
#: every n-gram gets so many times that error as the benefit of the doubt.
DOUBT = 5.0
SEED = 11
SIZES = (2, 4)
#: Extra features: a word equal to the one before it, and one that isn't.
REPEATED, FRESH = 1 << BITS, (1 << BITS) + 1
FEATURES = (1 << BITS) + 2


@dataclass(frozen=True)
class ImportanceModel:
    """``log_ratio`` of target to raw probability for every feature."""

    log_ratio: np.ndarray

    def weights(self, texts: pa.Array) -> np.ndarray:
        """The log importance of each text, summed over its n-grams."""
        data, bounds = text_bytes(texts)
        total = np.zeros(len(texts))
        for size in SIZES:
            ratios = self.log_ratio[ngram_buckets(data, size, BITS)]
            total += sums_between(ratios, bounds[:-1], bounds[1:] - size + 1)
        same, first = _repeats(texts)
        pairs = np.where(same, self.log_ratio[REPEATED], self.log_ratio[FRESH])
        return total + sums_between(pairs, first[:-1], first[1:] - 1)


def _repeats(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """For each word whether the next one is equal, and where texts begin."""
    words, first = word_hashes(texts)
    return words == np.append(words[1:], ~words[-1:]), first


def _feature_counts(texts: pa.Array) -> np.ndarray:
    data, bounds = text_bytes(texts)
    counts = np.zeros(FEATURES, np.int64)
    for size in SIZES:
        whole = np.ones(len(data), bool)
        for back in range(1, size):
            ends = bounds[1:] - back
            whole[ends[ends >= bounds[:-1]]] = False
        counts[:1 << BITS] += np.bincount(ngram_buckets(data, size, BITS)[whole], minlength=1 << BITS)
    same, first = _repeats(texts)
    pairs = np.maximum(np.diff(first) - 1, 0).sum()
    counts[REPEATED] = sums_between(same, first[:-1], first[1:] - 1).sum()
    counts[FRESH] = pairs - counts[REPEATED]
    return counts


def fit_importance(documents: DataFrame, target_ids: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   target_sample: int = TARGET_SAMPLE) -> ImportanceModel:
    """Count both models in one pass over all texts. ``target_ids`` holds the
    IDs of good documents in its first column; at most ``target_sample`` of
    them, chosen by hash, make the target model."""
    name = target_ids.columns[0]
    chosen = (target_ids.select(F.col(name).alias("id")).where(F.col("id").isNotNull()).distinct()
              .orderBy(F.xxhash64("id"), "id").limit(target_sample).toArrow().column("id").combine_chunks())

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        release()
        raw, target = np.zeros(FEATURES, np.int64), np.zeros(FEATURES, np.int64)
        for batch in batches:
            for rows, texts in text_slices(batch, "text"):
                raw += _feature_counts(texts)
                good = texts.filter(pc.is_in(rows.column("id"), value_set=chosen))
                if len(good):
                    target += _feature_counts(good)
        seen = np.flatnonzero(raw)
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in (seen, target[seen], raw[seen])],
                                         ["feature", "target", "raw"])

    counted = (documents.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
               .mapInArrow(count, "feature long, target long, raw long")
               .groupBy("feature").agg(F.sum("target").alias("target"), F.sum("raw").alias("raw")).toArrow())
    counts = np.zeros((2, FEATURES))
    counts[:, counted.column("feature").to_numpy()] = [counted.column(c).to_numpy() for c in ("target", "raw")]
    # Unseen features take the raw model's share, so they weigh nothing.
    ratio = np.zeros(FEATURES)
    for part in (slice(0, 1 << BITS), slice(1 << BITS, FEATURES)):
        target, raw = counts[0, part], counts[1, part]
        if target.sum() == 0:
            continue
        share = (raw + SMOOTHING) / (raw + SMOOTHING).sum()
        prior = SMOOTHING * len(raw)
        ratio[part] = np.log((target + prior * share) / (target.sum() + prior) / share)
    if len(chosen):
        ratio[:1 << BITS] += DOUBT / np.sqrt(len(chosen))
    return ImportanceModel(ratio)


def resample(documents: DataFrame, model: ImportanceModel, share: float, id_col: str = "doc_id", text_col: str = "text",
             seed: int = SEED) -> DataFrame:
    """``documents`` with ``log_importance`` and ``chosen``.

    ``share`` of all rows is chosen (to within a millionth): those of greatest
    importance after each has got its Gumbel noise.
    The noise comes from a hash of the row's ID and text, so reruns agree and
    equal rows are chosen together. A null or empty text has importance 0. Columns
    that are named like the two new ones are replaced. An empty table gives no rows."""
    @F.arrow_udf("double")
    def log_importance(texts: pa.Array) -> pa.Array:
        batch = pa.RecordBatch.from_arrays([texts], ["text"])
        parts = [model.weights(part) for _, part in text_slices(batch, "text")]
        return pa.array(np.concatenate(parts) if parts else np.zeros(0))

    text = F.col(text_col).cast("string")
    uniform = (F.pmod(F.xxhash64(F.lit(seed), F.col(id_col), text), F.lit(1 << 52)) + 0.5) / float(1 << 52)
    scored = documents.withColumn("log_importance", log_importance(text))
    noisy = F.col("log_importance") - F.log(-F.log(uniform))
    if not 0 < share < 1:
        return scored.withColumn("chosen", F.lit(share > 0))
    work_dir(documents.sparkSession)
    weights = scored.select(noisy.alias("noisy")).checkpoint()
    least = weights.agg(F.percentile_approx("noisy", 1 - share, 1_000_000)).first()[0]
    return scored.withColumn("chosen", noisy > least)


def good_share(labels: DataFrame) -> float:
    """The share of good documents to expect, with an ``ALLOWANCE`` so that an error
    of the estimate lets in some doubtful documents rather than turn away good ones.
    Without labels it is 1."""
    good, count = labels.agg(F.avg("quality"), F.count("quality")).first()
    return min(good + ALLOWANCE * (good * (1 - good) / count) ** 0.5, 1.0) if count else 1.0


def good_documents(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """``documents`` scored and chosen with the ones labelled good as target."""
    return resample(documents, fit_importance(documents, labels.where("quality = 1").select("doc_id")), good_share(labels))


def classified_quality(spark: SparkSession, tables: str) -> DataFrame:
    """For every document its importance and whether resampling keeps it."""
    scored = good_documents(spark.read.parquet(f"{tables}/documents.parquet"),
                            spark.read.parquet(f"{tables}/labels.parquet"))
    return scored.select("doc_id", "log_importance", F.col("chosen").alias("kept"))
