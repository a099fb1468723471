"""The corpus operators against plain statements of what they compute. All
texts here are made up for the tests, broken ones on purpose."""

import hashlib
import os
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from reelmeta.llm import (divergence, importance, language_codes, line_runs, mixing, packing, personal_data,
                          preferences, shingle_join, text_batches, vector_join)
from reelmeta.llm.components import component_labels
from reelmeta.llm.graph_index import GraphIndex

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, node string"


def _prose(rng, words):
    return " ".join("".join(rng.choice("aeioulnrst") for _ in range(rng.randint(2, 7))) for _ in range(words))


@pytest.fixture(scope="module")
def texts():
    """Ordinary, repeated, near-equal and odd texts."""
    rng = random.Random(5)
    lines = [_prose(rng, n) for n in (60, 30, 25, 8, 70)]
    base = _prose(rng, 120)
    near = [base.replace(base.split()[k], "changed", 1) for k in (3, 50, 90)]
    out = [base, *near, base, lines[0], "own start here\n" + lines[0] + "\nown end",
           "\n".join(lines[1:3]), "a\n" + lines[1] + "\n\n" + lines[2] + "\nb", lines[3], lines[3],
           None, "", "  \n\t ", "One", "one", "é ü 😀 #$% ë", "x" * 50_000, "w " * 30_000]
    return out + ["\n".join(rng.sample(lines, 2) + [_prose(rng, 15)]) for _ in range(12)]


@pytest.fixture(scope="module")
def documents(spark, texts):
    rows = [(i if i % 17 else None, t, ("en", "fr", None)[i % 3], ("a", "b", "c", None)[i % 4], 0, "x") for i, t in enumerate(texts, 1)]
    return spark.createDataFrame(rows + rows[:1], SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_word_hashes_split_and_lower_like_the_pattern(texts):
    column = pa.array([t or "" for t in texts], pa.large_string())
    hashes, first = text_batches.word_hashes(column, lower=True)
    words = [w for t in texts for w in WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))]
    assert np.diff(first).tolist() == [len(WORD.findall(t or "")) for t in texts]
    assert len(set(hashes.tolist())) == len(set(words)) == len(set(zip(words, hashes.tolist())))


def test_packing_round_trip(documents, empty):
    from tokenizers import Tokenizer
    tokenizer = Tokenizer.from_file(packing.tokenizer_path())
    pieces = packing.pack_documents(documents, packing.tokenizer_path()).toPandas()
    by_text = Counter()
    for r in documents.collect():
        ids = tokenizer.encode(r.text or "", add_special_tokens=False).ids + [packing.END_OF_DOCUMENT]
        by_text[np.array(ids, "<u4").tobytes()] += 1
    known = pieces[pieces.doc_id.notna() & (pieces.doc_id != 1)].sort_values("start").groupby("doc_id")
    for _, own in known:
        assert own.length.sum() == own.doc_tokens.iloc[0]
        assert by_text[b"".join(own.ids)] > 0
    for _, own in pieces.sort_values("offset").groupby("sequence_id"):
        assert own.offset.tolist() == [0, *own.length.cumsum().tolist()[:-1]] and own.length.sum() <= packing.CAPACITY
    assert packing.pack_documents(empty, packing.tokenizer_path()).count() == 0


def test_mixing_reaches_targets(documents, empty):
    plan = mixing.mixing_plan(documents).toPandas()
    plan["taken"] = plan["size"] * plan["copies"]
    sources = plan.groupby("source_size").agg(target=("target", "first"), taken=("taken", "sum"), most=("size", "max"))
    assert abs(sources.target.sum() - 1.5 * sources.index.to_series().sum()) < 1e-6
    assert (sources.target <= 2 * sources.index + 1e-6).all() and ((sources.taken - sources.target).abs() <= sources.most).all()
    mixed = mixing.mix_sources(documents)
    assert mixed.columns == documents.columns and mixed.count() >= plan[plan.doc_id != 1].copies.sum()
    assert mixing.mix_sources(empty).count() == 0


def test_repeated_line_runs_go_from_later_documents(spark, documents, empty):
    rng = random.Random(1)
    long_line, a, b = _prose(rng, 60), _prose(rng, 30), _prose(rng, 25)
    rows = [(1, f"start\n{long_line}\nend"), (2, f"{long_line}\nown"), (3, f"x\n{a}\n{b}\ny"), (4, f"{a}\n\n{b}\nz"),
            (5, f"{a}\nonly one of two"), (6, long_line), (7, None), (8, f"{long_line}\n{long_line}")]
    got = {r.doc_id: r.text for r in line_runs.drop_repeated_runs(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == {**dict(rows), 2: "own", 4: "z", 6: "", 8: ""}
    cleaned = line_runs.drop_repeated_runs(documents)
    assert cleaned.columns == documents.columns and cleaned.count() == documents.count()
    assert line_runs.drop_repeated_runs(empty).count() == 0


def _components(sets, similar):
    label = list(range(len(sets)))
    for i in range(len(sets)):
        for j in range(i):
            if similar(sets[i], sets[j]):
                old, new = max(label[i], label[j]), min(label[i], label[j])
                label = [new if x == old else x for x in label]
    return label


@pytest.mark.parametrize("chunk", [2000, 2])
def test_shingle_join_equals_brute_force(spark, texts, empty, monkeypatch, chunk):
    monkeypatch.setattr(shingle_join, "CHUNK", chunk)
    sets = []
    for t in texts:
        words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
        sets.append({tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set())
    want = _components(sets, lambda a, b: a and b and 100 * len(a & b) >= 75 * len(a | b))
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: (r.component_id, r.n_shingles) for r in shingle_join.similar_documents(df).collect()}
    assert got == {i: (want[i], len(s)) for i, s in enumerate(sets)}
    assert shingle_join.drop_similar(df).count() == len(set(want))
    assert shingle_join.similar_documents(empty).count() == 0


@pytest.mark.parametrize("few", [4, 1000])
def test_shingle_join_bounds_every_group(spark, monkeypatch, few):
    """Different texts with one passage in common are one cluster, but never one
    group; the similar ones among them are found."""
    monkeypatch.setattr(shingle_join, "CHUNK", 20)
    monkeypatch.setattr(shingle_join, "FEW", few, raising=False)
    groups, connected = [], shingle_join._connected

    def counted(members, percent):
        groups.extend(r["count"] for r in members.groupBy("cluster", "chunk").count().collect())
        return connected(members, percent)

    monkeypatch.setattr(shingle_join, "_connected", counted)
    rng = random.Random(8)
    passage = _prose(rng, 40)
    own = [_prose(rng, 25) for _ in range(300)]
    rows = [(i, f"{passage} {t}") for i, t in enumerate(own)]
    rows += [(1000 + i, f"{passage} {own[i]} more") for i in range(0, 300, 10)]
    rows += [(2000 + i, f"{passage} {own[7]} " + "and " * i) for i in range(1, 5)]
    got = {r.doc_id: r.component_id for r in shingle_join.similar_documents(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == {i: 7 if i > 2000 else i % 1000 for i, _ in rows}
    assert sum(groups) > 600 and max(groups) < 100


def test_vector_links_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(vector_join, "SHARD", 400)
    monkeypatch.setattr(vector_join, "QUERIES", 300)
    rng = np.random.default_rng(3)
    points = rng.normal(size=(900, 16))
    points[300:420] = points[0] + rng.normal(size=(120, 16)) * 0.15
    points[500:520] = points[1]
    rows = [(i, p.tolist()) for i, p in enumerate(points)]
    odd = [(900, None), (901, []), (902, [0.0] * 16), (903, [float("nan")] * 16), (904, [None] * 16), (905, [1.0, 2.0])]
    got = {r.vec_id: r for r in vector_join.link_vectors(spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")).collect()}
    unit = points / np.linalg.norm(points, axis=1, keepdims=True)
    near = unit @ unit.T >= 0.95
    found = sum(got[i].n_links for i in range(900))
    assert 0.97 * (near.sum() - 900) <= found <= near.sum() - 900
    assert [got[i].component_id for i in range(500, 520)] == [1] * 20
    assert all(got[i].n_links == 0 and got[i].kept for i, _ in odd)
    assert vector_join.link_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>")).count() == 0


def test_copies_of_vector_graphs_grow_no_faster_than_the_table():
    for total in (0, 1, 50_000, 600_000, 3_000_000, 30_000_000):
        shards, parts = vector_join.shards_and_parts(total)
        assert shards * vector_join.SHARD >= total and parts >= 1
        assert shards * parts <= shards + vector_join.TASKS


@pytest.mark.parametrize("case", ["rare links", "small groups", "one large group"])
def test_vector_searches_are_widened_until_they_find_links(case):
    rng = np.random.default_rng(4)
    points = rng.normal(size=(4000, 32))
    if case == "one large group":
        points[:900] = points[0] + rng.normal(size=(900, 32)) * 0.1
    elif case == "small groups":
        points[2000:] = points[:2000] + rng.normal(size=(2000, 32)) * 0.25
    else:
        points[1001:1005] = points[:4] + rng.normal(size=(4, 32)) * 0.02
    points /= np.linalg.norm(points, axis=1, keepdims=True)
    order = rng.permutation(4000)
    index = GraphIndex(points[order])
    near = index.vectors @ index.vectors.T >= 0.95
    own = index.around(np.arange(4000), 0.95, vector_join.BEAM, vector_join.audited_floor(index, 0.95))
    asked = (points[order] + rng.normal(size=points.shape) * 0.01).astype(np.float32)
    asked /= np.linalg.norm(asked, axis=1, keepdims=True)
    other = index.within(asked, 0.95, vector_join.audited_beam(index, 0.95))
    for (a, b), true in ((own, near), (other, asked @ index.vectors.T >= 0.95)):
        assert true[a, b].all() and len(set(zip(a, b))) == len(a) >= 0.98 * true.sum()


def test_component_labels(spark):
    pairs = [(i, i + 1) for i in range(30)] + [(50, 40), (60, 50), (70, 70)]
    got = {r.node: r.label for r in component_labels(spark.createDataFrame(pairs, "a long, b long")).collect()}
    assert got == {**dict.fromkeys(range(31), 0), 40: 40, 50: 40, 60: 40}


def test_rule_figures_and_divergence(documents, texts, empty):
    figures = divergence.rule_figures(pa.array([t or "" for t in texts], pa.large_string()))
    for i, t in enumerate(texts):
        words = WORD.findall(t or "")
        windows = list(zip(words, words[1:], words[2:]))
        often = Counter(windows)
        covered = {k + d for k, w in enumerate(windows) if often[w] > 1 for d in range(3)}
        want = (len(words), sum(map(len, words)), sum((t or "").count(c) for c in "#*$%&|<>"), len(covered))
        assert tuple(int(figures[c][i]) for c in ("n_words", "word_chars", "n_symbols", "n_repeat_words")) == want
    judged = divergence.judge_divergence(documents, divergence.language_references(documents))
    assert judged.count() == documents.count() and judged.where("base_failed and kept").count() == 0
    assert divergence.judge_divergence(empty, divergence.language_references(empty)).count() == 0


def test_labels_are_learned(spark, data_dir, documents, empty):
    """Held-out accuracy over a real table."""
    tables = os.path.join(data_dir, "sf0.1")
    labels = spark.read.parquet(f"{tables}/labels.parquet")
    shown = labels.where(F.crc32(F.col("doc_id").cast("string")) % 2 == 0)
    scored = (importance.good_documents(spark.read.parquet(f"{tables}/documents.parquet"), shown)
              .join(labels.join(shown, "doc_id", "left_anti"), "doc_id").toPandas())
    assert (scored.chosen == (scored.quality == 1)).mean() > 0.97
    named = language_codes.identified_languages(spark, tables).where("held_out").join(
        spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "lang"), "doc_id").toPandas()
    assert (named.lang == named.lang_pred).mean() > 0.97
    labels = spark.createDataFrame([(2, 1), (3, 1)], "doc_id long, quality int")
    for table in (documents, empty):
        assert importance.good_documents(table, labels).count() == table.count()
        answered = language_codes.identify_languages(table, language_codes.fit_languages(table)).toPandas()
        assert len(answered) == table.count() and (answered[answered.text.isna()].lang_pred == "und").all()


def _plain_spans(text):
    """The fixed patterns in their plain form."""
    digits = lambda m: re.sub("[^0-9]", "", m)
    check = lambda d: sum(int(c) if i % 2 == 0 else sum(divmod(2 * int(c), 10)) for i, c in enumerate(reversed(d))) % 10 == 0
    rules = [("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
             ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(x) <= 255 for x in m.split("."))),
             ("card", r"[0-9]([\x20-]?[0-9])+", lambda m: 12 <= len(digits(m)) <= 19 and check(digits(m))),
             ("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 9 <= len(digits(m)) <= 15)]
    found = [(m.start(), k, (kind, m.start(), m.end())) for k, (kind, pattern, holds) in enumerate(rules)
             for m in re.finditer(pattern, text) if holds(m[0])]
    return [span for _, _, span in sorted(found)]


def test_personal_data(spark, empty):
    known = [f"please ring number +1 (555) 555-01{k:02d} today" for k in range(20)]
    rows = [*enumerate(known), (50, "please ring number 0155-5550-x9 today"), (51, "unrelated words 0155-5550-x9"),
            (52, "🎬 a.b@c.de,x@y.z 1.2.3.4 1.2.3.999; 4111 1111 1111 1111, +49 (30) 1234-567"), (53, None), (54, "a" * 200_000 + "1" * 200_000), (55, "number 12345")]
    got = {r.doc_id: r for r in personal_data.find_personal_data(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    spans = lambda found: [(personal_data.KINDS[s["rank"]], s["start"], s["stop"]) for s in found]
    assert spans(got[52].base) == _plain_spans(rows[22][1])
    assert spans(got[50].added) == [("phone", 19, 31)] and spans(got[51].added) == [("phone", 16, 28)]
    assert not got[53].base and not got[55].added and len(got) == len(rows)
    assert personal_data.find_personal_data(empty).count() == 0


def test_personal_data_of_a_long_log(spark):
    # Log lines made up for the test.
    log = "\n".join(f"{i} from user{i}@mail.example.com at 10.0.{i % 300}.7" for i in range(20_000))
    long_word = "w" * 5_000
    rows = [(1, log), *((k, f"{long_word} number +1 555 555 01{k:02d}") for k in range(2, 8)), (8, f"{long_word} number 0155-5550-x9"), (9, "only 12 here")]
    got = {r.doc_id: r for r in personal_data.find_personal_data(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert [(personal_data.KINDS[s["rank"]], s["start"], s["stop"]) for s in got[1].base] == _plain_spans(log)
    assert [s["value"] for s in got[8].added] == ["0155-5550-x9"]
    assert len(got) == len(rows) and got[9].base == []


def test_personal_data_is_counted_by_kind(spark, tmp_path):
    # Addresses and numbers made up for the test.
    seeds = [f"please ring number +1 (555) 555-01{k:02d} today" for k in range(20)]
    texts = [*seeds, "please ring number 0155-5550-x9 today", "from 10.0.0.1", "a@b.de c@d.org", "4111 1111 1111 1111 for e@f.de",
             "1.2.3.4 +49 30 1234567 5.6.7.8", "nothing", None]
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(str(tmp_path / "documents.parquet"))
    for row in personal_data.personal_data_spans(spark, str(tmp_path)).collect():
        spans = _plain_spans(texts[row.doc_id] or "")
        kinds = Counter(kind for kind, _, _ in spans)
        assert [row[f"n_{kind}"] for kind in personal_data.KINDS] == [kinds[kind] for kind in personal_data.KINDS]
        assert row.base_sha256 == hashlib.sha256(",".join(f"{k}:{a}:{b}" for k, a, b in spans).encode()).hexdigest()
        if row.doc_id == len(seeds):
            assert row.spans == "phone:19:31"


def test_preferences(spark):
    schema = "conv_id long, turn long, role string, text string"
    start = [(1, 0, "user", "Hi"), (1, 1, "assistant", "Hello"), (1, 2, "user", "Why?")]
    chosen = spark.createDataFrame(start + [(1, 3, "assistant", "Because."), (2, 0, "user", None), (3, 0, None, "x")], schema)
    rejected = spark.createDataFrame(start + start[:1] + [(1, 3, "assistant", "No."), (2, 0, "user", None)], schema)
    one, two = preferences.format_preferences(chosen, rejected).orderBy("conv_id").collect()
    assert one.prompt == "<|user|>\nHi<|end|>\n<|assistant|>\nHello<|end|>\n<|user|>\nWhy?<|end|>\n" and one.usable
    assert [(s.text, s.trained) for s in one.chosen] == [("<|assistant|>\nBecause.<|end|>\n", True)]
    assert [(s.text, s.trained) for s in one.rejected] == [("<|assistant|>\nNo.<|end|>\n", True)]
    assert (two.n_prompt_turns, two.chosen, two.usable) == (1, [], False)
