"""Jobs whose result SQL cannot state exactly: clusters, models, sketches,
search edge cases and the hot-key join, each against a brute-force version
or a held-out measure."""

import collections
import os
import re
import unicodedata

from pyspark.sql import functions as F

from compare import spark_rows
from reelmeta.operators.fuzzy_match import candidate_names, match_titles, matching_accuracy, normalized_title
from reelmeta.operators.genre_model import held_out_accuracy, labelled_titles, predict_missing_genres
from reelmeta.operators.identity import title_identity_clusters
from reelmeta.operators.joins import hot_keys, key_counts, lookup_join
from reelmeta.plans import sheets
from reelmeta.plans.lookup_tables import canonical, merged


def _union_find_clusters(rows):
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b, p in rows:
        nodes = ["t:" + v.strip() for v in (a, b) if v is not None and v.strip().startswith("tt")]
        if p is not None and re.fullmatch(r"[+-]?[0-9]+", p.strip()) and int(p.strip()) != 0:
            nodes.append("p:" + str(int(p.strip())))
        for n in nodes:
            find(n)
        for n in nodes[1:]:
            parent[find(n)] = find(nodes[0])
    comp = collections.defaultdict(list)
    for n in list(parent):
        comp[find(n)].append(n)
    out = {}
    for ns in comp.values():
        ts = sorted(n[2:] for n in ns if n.startswith("t:"))
        for t in ts:
            out[t] = (ts[0], len(ts))
    return out


def test_identity_clusters_match_union_find(spark, tables):
    # Made-up catalog rows for the test: a chain through program numbers and shared IDs.
    rows = [(1, "tt3", None, "10"), (2, None, "tt2", "10"), (3, " tt2 ", "tt9", "0"), (4, "tt9", None, "11"),
            (5, "tt7", "TT8", "pending"), (6, None, None, "12"), (7, "tt1", "tt1", "12"), (8, "tt5", None, None)]
    df = spark.createDataFrame(rows, "row_seq bigint, program_imdb_id string, imdb_id string, program_id string")
    got = {r.imdb_id: (r.cluster_id, r.cluster_size) for r in title_identity_clusters(df).collect()}
    assert got == _union_find_clusters([r[1:] for r in rows])
    assert got["tt9"] == ("tt2", 3)
    d = tables["odd"]
    cat = spark.read.parquet(os.path.join(d, "content_info.parquet"))
    got = {r.imdb_id: (r.cluster_id, r.cluster_size) for r in title_identity_clusters(cat).collect()}
    want = _union_find_clusters([(r.program_imdb_id, r.imdb_id, r.program_id) for r in cat.collect()])
    assert got == want


def test_genre_model_beats_majority_on_held_out_titles(spark):
    # Made-up titles for the test: genre words leak into titles and loglines.
    vocab = {"Horror": ["ghost", "blood", "night"], "Comedy": ["laugh", "party", "wedding"],
             "Western": ["ranch", "sheriff", "dust"]}
    rows, logs = [], []
    i = 0
    for genre, words in vocab.items():
        for k in range(60):
            i += 1
            w = words[k % 3]
            rows.append((f"tt{i:07d}", f"The {w} {k}", genre if k % 10 else None, 2000, None, "movie"))
            logs.append((f"tt{i:07d}", 1, None, None, f"a story of {words[(k + 1) % 3]}"))
    canon = spark.createDataFrame(rows, "imdb_id string, title string, genre string, release_year int, "
                                        "company string, title_type string")
    merg = spark.createDataFrame(logs, "imdb_id string, program_id bigint, import_id string, "
                                       "primary_genre string, logline string")
    acc, base = held_out_accuracy(labelled_titles(canon, merg), fraction=0.3)
    assert acc > 0.8 and acc > base + 0.3
    pred = predict_missing_genres(canon, merg).collect()
    assert len(pred) == sum(1 for r in rows if r[2] is None)
    truth = {f"tt{i:07d}": g for i, g in enumerate([g for g in vocab for _ in range(60)], start=1)}
    assert sum(p.predicted_genre == truth[p.imdb_id] for p in pred) >= 0.8 * len(pred)
    assert all(0.0 <= p.probability <= 1.0 for p in pred)


def test_fuzzy_matching_finds_typos_and_uses_year_and_studio(spark, tables):
    # Made-up titles and sheet rows for the test.
    canon = spark.createDataFrame(
        [("tt1", "The Midnight Ranch", None, 1999, "Acme", "movie"),
         ("tt2", "The Midnight Ranch", None, 2005, "Other", "movie"),
         ("tt3", "Laughing Party", None, 2010, None, "movie")],
        "imdb_id string, title string, genre string, release_year int, company string, title_type string")
    merg = spark.createDataFrame([("tt2", 5, "acme films", "Drama", None)],
                                 "imdb_id string, program_id bigint, import_id string, primary_genre string, "
                                 "logline string")
    sheet = spark.createDataFrame(
        [(1, 1, None, "the midnite ranch", "2005", ""), (1, 2, "n/a", "Midnight Ranch!", "1999", " ACME "),
         (1, 3, "", "Laughng Party", None, None), (1, 4, "tt9", "Laughing Party", None, None),
         (1, 5, None, "zzzz qqqq", None, None)],
        "sheet_id bigint, row_no int, imdb_id string, title string, release_year string, studio string")
    got = {(r.row_no): r.matched_id for r in match_titles(sheet, canon, merg).collect()}
    assert got == {1: "tt2", 2: "tt1", 3: "tt3"}
    acc, n = matching_accuracy(spark.read.parquet(os.path.join(tables["small"], "sheet_rows.parquet")),
                               canonical(spark, tables["small"]), merged(spark, tables["small"]))
    assert n > 0 and acc > 0.9


def _like_to_regex(pattern):
    out = []
    for ch in pattern:
        out.append(".*" if ch == "%" else "." if ch == "_" else re.escape(ch))
    return "".join(out)


def _brute_search(titles, searches):
    hits = {}
    for q in searches:
        qid, term, year, k = q
        k = 10 if k is None else k
        p = term.lower()
        matches = []
        for t in titles:
            seq, tid, title, y, genre, ttype = t
            if title is None or not re.search(_like_to_regex(p), title.lower(), re.S):
                continue
            if year not in (None, 0) and y != year:
                continue
            tier = 0 if title.lower() == p else 1 if re.match(_like_to_regex(p), title.lower(), re.S) else 2
            matches.append((tier, y, tid, title, genre, ttype))

        def nulls_last(v):
            return (v is None, v if v is not None else "")

        def key(m):
            tier, y, tid, title, genre, ttype = m
            return (tier, (y is None, -(y or 0)), nulls_last(tid), nulls_last(title), nulls_last(genre),
                    nulls_last(ttype))
        matches.sort(key=key)
        for rank, m in enumerate(matches[:k], start=1):
            if m[2]:
                hits[(qid, rank)] = (m[2], m[3], m[1], m[4], m[5])
    return hits


def test_lookup_join_splits_hot_keys_and_keeps_every_row(spark):
    facts = spark.range(0, 4000).select(
        F.col("id").alias("row"),
        F.when(F.col("id") % 3 == 0, F.lit("hot")).when(F.col("id") % 7 == 0, F.lit(None))
        .otherwise((F.col("id") % 50).cast("string")).alias("k"))
    lookup = spark.createDataFrame([("hot", 1)] + [(str(i), i) for i in range(50)], "k string, v int")
    counts = key_counts(facts, "k")
    hot = {r.k: r._salts for r in hot_keys(counts, "k", 8).collect()}
    assert set(hot) == {"hot"} and hot["hot"] > 1
    joined = lookup_join(facts, lookup, "k", spread=["row"], partitions=8)
    plain = facts.join(lookup, "k", "left")
    assert sorted(spark_rows(joined.select("row", "k", "v"))) == sorted(spark_rows(plain.select("row", "k", "v")))


def test_few_title_pairs_are_compared(spark, tables):
    names = canonical(spark, tables["small"]).select(normalized_title(F.col("title")).alias("norm")).where("norm != ''").distinct()
    pairs, n = candidate_names(names, names), names.count()
    assert pairs.where("norm = other").count() == n
    assert pairs.count() - n < 0.01 * n * n
