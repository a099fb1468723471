"""The whole pipeline on a small table with a hot source, large groups of copies,
near copies, a shared passage and odd rows. All texts are made up."""

import random

import pytest

import corpus_pipeline
from reelmeta.llm import packing

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, _removed string"


def _prose(rng, words):
    return " ".join(rng.choice(("river", "stone", "under", "bright", "seven", "window", "carry", "letter", "green", "slow"))
                    + rng.choice("aeiou") + rng.choice("lnrst") for _ in range(words))


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    rng = random.Random(8)
    passage, copied, near = _prose(rng, 70), _prose(rng, 90), _prose(rng, 200).split()
    texts = [f"{_prose(rng, 80)}\n{passage}\n{_prose(rng, 60)}" for _ in range(30)]
    texts += [copied] * 200 + [" ".join(near[:k] + ["other"] + near[k + 1:]) for k in range(10, 190, 20)]
    texts += [_prose(rng, 100) for _ in range(100)] + [_prose(rng, 20_000), None, "", " \n"]
    rows = [(i, t, "en", "hot" if i % 3 else ("b", None)[i % 2], len(t or ""), "own") for i, t in enumerate(texts)]
    folder = str(tmp_path_factory.mktemp("tables"))
    spark.createDataFrame(rows, SCHEMA).repartition(6).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(i, 1) for i in range(0, len(texts), 5)], "doc_id long, quality int").write.parquet(f"{folder}/labels.parquet")
    return folder, passage, copied, len(near)


def test_filtering_stages_keep_one_of_each_text(spark, tables):
    folder, passage, copied, _ = tables
    documents = spark.read.parquet(f"{folder}/documents.parquet")
    columns, before = documents.columns, {r.doc_id: r.text for r in documents.collect()}
    for _, stage in corpus_pipeline.STAGES[:3]:
        documents = stage(spark, documents, folder)
        assert documents.columns == columns
    kept = {r.doc_id: r for r in documents.collect()}
    texts = [r.text or "" for r in kept.values()]
    assert sum(passage in t for t in texts) == 1 and sum(t == copied for t in texts) == 1
    assert sum("other" in t.split() for t in texts) == 1  # the near copies
    assert set(range(30)) | set(range(239, 340)) <= set(kept)  # documents of their own
    assert {r._removed for r in kept.values()} == {"own"}
    assert all(r.n_chars == len(r.text or "") for r in kept.values())
    assert all(kept[i].text == before[i] for i in range(239, 340))


def test_packed_sequences_have_no_gaps(spark, tables):
    pieces = corpus_pipeline.run(spark, tables[0]).collect()
    sequences = {}
    for piece in pieces:
        sequences.setdefault(piece.sequence_id, []).append((piece.offset, piece.length))
    for parts in sequences.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= packing.CAPACITY


def test_empty_table(spark, tables, tmp_path):
    folder = tables[0]
    spark.read.parquet(f"{folder}/documents.parquet").limit(0).write.parquet(str(tmp_path / "documents.parquet"))
    spark.read.parquet(f"{folder}/labels.parquet").limit(0).write.parquet(str(tmp_path / "labels.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
