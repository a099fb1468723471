"""Payload enrichment against a row-at-a-time statement of the same rules,
over every payload of the small and odd tables and hand-made edge cases."""

import os

import pytest

import rules
from reelmeta.plans import sheets
from reelmeta.plans.lookup_tables import canonical, merged


def lookups(spark, folder):
    c = {r.imdb_id: r for r in canonical(spark, folder).collect()}
    m = {r.imdb_id: r for r in merged(spark, folder).collect()}

    def find(key):
        if key not in c and key not in m:
            return None
        return (c[key].genre if key in c else None, c[key].release_year if key in c else None,
                m[key].program_id if key in m else None)
    return find


@pytest.mark.parametrize("folder", ["small", "odd"])
def test_payloads_match_row_rules(spark, tables, folder):
    d = tables[folder]
    got = {r.payload_id: (r.csv_text, r.error) for r in sheets.enrich_payloads(spark, d).collect()}
    src = spark.read.parquet(os.path.join(d, "sheet_payloads.parquet")).dropDuplicates(["payload_id"]).collect()
    find = lookups(spark, d)
    assert len(got) == len(src)
    for p in src:
        assert got[p.payload_id] == rules.enrich_payload(p.csv_text, p.overwrite_existing, find), p.payload_id
