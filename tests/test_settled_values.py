"""Credible values, studio aliases and refreshed sheets against plain replays."""

import collections
import math

import pytest
from pyspark.sql import functions as F

from reelmeta.operators import aliases, credibility, refresh
from reelmeta.operators.trackers import reconciled_studios
from reelmeta.plans import sheets as sheet_jobs
from reelmeta.plans import sources
from reelmeta.plans.lookup_tables import canonical, merged


def _studios(spark, folder, sheets):
    return reconciled_studios(sheets, sources.catalog(spark, folder), sources.titles(spark, folder))


def _settle(claims):
    """Claims settled in plain loops."""
    weights = {c[:2]: 1.0 for c in claims}
    while True:
        said, every = collections.Counter(), collections.Counter()
        for field, source, title, value in claims:
            said[field, title, value] += weights[field, source]
            every[field, title] += weights[field, source]
        believed, made = collections.Counter(), collections.Counter()
        for field, source, title, value in claims:
            believed[field, source] += said[field, title, value] / every[field, title]
            made[field, source] += 1
        following = {s: (1 + believed[s]) / (2 + made[s]) for s in weights}
        settled = max(abs(following[s] - weights[s]) for s in weights) <= 1e-9
        weights = following
        if settled:
            best = collections.defaultdict(list)
            for (field, title, value), w in said.items():
                best[title, field].append((w / every[field, title], value))
            return {k: min(v for c, v in found if c >= max(found)[0] - 1e-6) for k, found in best.items()}, weights


@pytest.mark.parametrize("folder", ["small", "odd"])
def test_credible_values_equal_plain_rounds(spark, tables, folder):
    d = tables[folder]
    sheets = sources.sheets(spark, d)
    claims = credibility.value_claims(sheets, canonical(spark, d), merged(spark, d), _studios(spark, d, sheets))
    values, weights = credibility.credible_values(claims)
    expected, trusted = _settle([tuple(r) for r in claims.collect()])
    assert {(r.imdb_id, r.field): r.value for r in values.collect()} == expected
    assert {(r.field, r.source): pytest.approx(r.weight, abs=1e-7) for r in weights.collect()} == trusted


def test_trusted_sources_beat_the_majority(spark):
    # Made up for the test: sheets 1 and 2 are right on 30 titles, sheets 3 to 5
    # each say something else, except on title 0, where these three agree.
    claims = [("release_year", f"sheet {s}", f"tt{t}", "2000" if s < 3 else "1990" if t == 0 else str(1900 + 10 * s + t % 7))
              for s in range(1, 6) for t in range(30)]
    table = spark.createDataFrame(claims, "field string, source string, imdb_id string, value string")
    values, _ = credibility.credible_values(table)
    assert {r.value for r in values.collect()} == {"2000"}
    assert credibility.credible_values(table.limit(0))[0].count() == 0


def test_disputed_claims_stay_where_they_are_between_rounds(spark, monkeypatch):
    # Made up for the test: each sheet is wrong about some titles.
    claims = [("company", f"sheet {s}", f"tt{t}", f"Studio {(s * t) % 3}") for s in range(6) for t in range(20)]
    table = spark.createDataFrame(claims, "field string, source string, imdb_id string, value string")
    weigh, moved = credibility._weighed, []

    def watched(rows, weights):
        weighed = weigh(rows, weights)
        moved.append("Exchange hashpartitioning" in weighed._jdf.queryExecution().executedPlan().toString().split("InMemoryRelation")[0])
        return weighed

    monkeypatch.setattr(credibility, "_weighed", watched)
    few = {(r.imdb_id, r.value, r.claims) for r in credibility.credible_values(table)[0].collect()}
    assert len(few) == 20 and len(moved) > 2 and not any(moved)
    monkeypatch.setattr(credibility, "FEW_SOURCES", 0)  # as with more sources than a task can hold
    assert {(r.imdb_id, r.value, r.claims) for r in credibility.credible_values(table)[0].collect()} == few


def test_aliases_equal_plain_counts(spark, tables):
    d = tables["odd"]
    sheets = sources.sheets(spark, d).withColumn("studio", F.when(F.col("sheet_id") % 2 == 0, F.reverse("studio")).otherwise(F.col("studio")))
    studios = _studios(spark, d, sheets)
    preferred = {r["name"]: r.studio for r in studios.collect()}
    typed, listed = collections.defaultdict(set), collections.defaultdict(set)
    for r in sheets.select("imdb_id", "studio").distinct().collect():
        if (r.imdb_id or "").strip().startswith("tt") and (r.studio or "").strip() in preferred:
            typed[r.imdb_id.strip()].add(preferred[r.studio.strip()])
    for r in sources.catalog(spark, d).select("program_imdb_id", "import_id").distinct().collect():
        if r.program_imdb_id in typed and (r.import_id or "").strip() in preferred:
            listed[r.program_imdb_id].add(preferred[r.import_id.strip()])
    titles = list(listed)
    a, b = (collections.Counter(s for t in titles for s in side[t]) for side in (typed, listed))
    both = collections.Counter((x, y) for t in titles for x in typed[t] for y in listed[t] if x != y)
    expected = {}
    for (x, y), n in both.items():
        cells = [(n, a[x], b[y]), (a[x] - n, a[x], len(titles) - b[y]), (b[y] - n, len(titles) - a[x], b[y]),
                 (len(titles) - a[x] - b[y] + n, len(titles) - a[x], len(titles) - b[y])]
        score = 2 * sum(seen * math.log(seen * len(titles) / (row * column)) for seen, row, column in cells if seen)
        if n * len(titles) > a[x] * b[y] and score >= 24:
            expected[x, y] = (n, pytest.approx(score))
    got = {(r.sheet_studio, r.catalog_studio): (r.titles, r.score) for r in aliases.studio_aliases(sheets, sources.catalog(spark, d), studios).collect()}
    assert got == expected
    assert any(x == y[::-1] for x, y in got)


@pytest.mark.parametrize("folder", ["small", "odd"])
def test_refresh_changes_only_what_enrichment_may_write(spark, tables, folder, tmp_path):
    d = tables[folder]
    typed, titles, catalog = sources.sheets(spark, d), sources.titles(spark, d), sources.catalog(spark, d)
    early = "updated_at < TIMESTAMP '2026-07-01 00:00:00 UTC'"
    refresh.remember_enrichment(typed, titles.where(early), catalog.where(early)).write.parquet(f"{tmp_path}/old")
    old = spark.read.parquet(f"{tmp_path}/old")
    changes = refresh.refresh_sheets(old, titles, catalog, f"{tmp_path}/new")
    # Fill-mode enrichment of the typed sheets tells what is written today.
    today = {(r.sheet_id, r.row_no): r for r in sheet_jobs.enrich_sheets(spark, d).collect()}
    before = {(r.sheet_id, r.row_no): r for r in typed.collect()}
    expected = set()
    for r in old.collect():
        for t in refresh.TARGETS:
            new = today[r.sheet_id, r.row_no][t]
            if new != before[r.sheet_id, r.row_no][t] and new != r[t]:
                expected.add((r.sheet_id, r.row_no, t, r[t], new))
    assert len(expected) > 100 and collections.Counter(map(tuple, changes.collect())) == collections.Counter(expected)
    new = spark.read.parquet(f"{tmp_path}/new/sheets")
    changed = {row[0] for row in expected}
    assert new.columns == old.columns and {r.sheet_id for r in new.select("sheet_id").distinct().collect()} == changed
    assert new.count() == typed.where(F.col("sheet_id").isin(*changed)).count()
    assert refresh.refresh_sheets(new, titles, catalog, f"{tmp_path}/again").count() == 0


def test_refresh_moves_each_cell_once(spark, tables):
    d = tables["small"]
    titles, catalog = sources.titles(spark, d), sources.catalog(spark, d)
    enriched = sources.sheets(spark, d).withColumn(refresh.WRITTEN, F.split("notes", ","))
    node = refresh.refreshed_rows(enriched, titles, catalog)._jdf.queryExecution().optimizedPlan()
    while node.nodeName() != "Join":
        node = node.children().head()
    # Besides the row itself, its lookup key and the part of that key's rows it belongs to.
    assert node.children().head().output().size() == len(enriched.columns) + 2
