"""Predicting a genre for titles whose source genre is missing or unusable.

A Spark ML pipeline learns from titles that have a usable genre: the label
is the first genre listed, the features hashed term frequencies (TF-IDF) of
the title and the catalog logline, tokenised on Unicode letters and digits.
Multinomial naive Bayes trains in one distributed pass (per-class term sums
aggregated across the cluster), so training cost grows linearly with the
titles; scoring is a map-only pass.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, IDF, IndexToString, RegexTokenizer, StringIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmeta.functions.text import strip_ws
from reelmeta.session import work_dir

TOKEN_SPLIT = r"[^\p{L}\p{N}]+"


def labelled_titles(canonical: DataFrame, merged: DataFrame) -> DataFrame:
    """``imdb_id, title, text, label``: label is the first listed genre, null
    when the title has no usable genre (missing, empty or unparsed list)."""
    first = strip_ws(F.split(F.col("genre"), ",", 2).getItem(0))
    usable = F.col("genre").isNotNull() & ~F.col("genre").startswith("[") & (first != F.lit(""))
    joined = canonical.join(merged.select("imdb_id", "logline"), "imdb_id", "left")
    return joined.select(
        "imdb_id", "title",
        F.lower(F.concat_ws(" ", F.coalesce("title", F.lit("")), F.coalesce("logline", F.lit("")))).alias("text"),
        F.when(usable, first).alias("label"))


def feature_pipeline(features: int = 1 << 18, smoothing: float = 1.0) -> Pipeline:
    """Text features and the classifier; labels are indexed separately so
    scoring needs no label column."""
    return Pipeline(stages=[
        RegexTokenizer(inputCol="text", outputCol="tokens", pattern=TOKEN_SPLIT, toLowercase=True),
        HashingTF(inputCol="tokens", outputCol="tf", numFeatures=features),
        IDF(inputCol="tf", outputCol="features"),
        NaiveBayes(featuresCol="features", labelCol="label_idx", modelType="multinomial", smoothing=smoothing),
    ])


class GenreModel:
    """A fitted label index and feature/classifier pipeline."""

    def __init__(self, labels: list[str], model: PipelineModel):
        self.labels, self.model = labels, model

    def predict(self, rows: DataFrame) -> DataFrame:
        """``imdb_id, title, predicted_genre, probability`` for ``rows``
        (which need ``imdb_id, title, text``)."""
        scored = self.model.transform(rows.select("imdb_id", "title", "text"))
        to_name = IndexToString(inputCol="prediction", outputCol="predicted_genre", labels=self.labels)
        return to_name.transform(scored).select(
            "imdb_id", "title", "predicted_genre",
            F.array_max(vector_to_array("probability")).alias("probability"))


def train_genre_model(labelled: DataFrame) -> GenreModel:
    known = labelled.where(F.col("label").isNotNull())
    indexer = StringIndexer(inputCol="label", outputCol="label_idx").fit(known)
    model = feature_pipeline().fit(indexer.transform(known))
    return GenreModel(list(indexer.labels), model)


def predict_missing_genres(canonical: DataFrame, merged: DataFrame) -> DataFrame:
    """Predicted genres for every title without a usable genre."""
    work_dir(canonical.sparkSession)
    labelled = labelled_titles(canonical, merged).checkpoint()  # every fit and the scoring read it
    model = train_genre_model(labelled)
    return model.predict(labelled.where(F.col("label").isNull()))


def held_out_accuracy(labelled: DataFrame, fraction: float = 0.2, seed: int = 7) -> tuple[float, float]:
    """``(model accuracy, majority-class accuracy)`` on a held-out split of
    the labelled titles, to tell whether the model beats guessing."""
    known = labelled.where(F.col("label").isNotNull())
    test, train = known.randomSplit([fraction, 1 - fraction], seed)
    model = train_genre_model(train)
    pred = model.predict(test).join(test.select("imdb_id", "label"), "imdb_id")
    acc = pred.agg(F.avg((F.col("predicted_genre") == F.col("label")).cast("double"))).first()[0]
    top = train.groupBy("label").count().orderBy(F.desc("count"), "label").first()[0]
    base = test.agg(F.avg((F.col("label") == F.lit(top)).cast("double"))).first()[0]
    return float(acc or 0.0), float(base or 0.0)
