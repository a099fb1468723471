"""Repeated line runs against a plain search over all runs. All texts are made up."""

import random

import pytest

from reelmeta.llm import line_runs


def _without_later_copies(texts, least_words):
    """Try every run of lines with enough words; the first place of each stays."""
    first, later = {}, {i: set() for i in texts}
    for i in sorted(i for i in texts if texts[i] is not None):
        lines = [(n, line) for n, line in enumerate(texts[i].split("\n")) if line.split()]
        for start in range(len(lines)):
            for stop in range(start + 1, len(lines) + 1):
                run = tuple(line for _, line in lines[start:stop])
                if sum(len(line.split()) for line in run) < least_words:
                    continue
                if first.setdefault(run, (i, start)) != (i, start):
                    later[i].update(range(lines[start][0], lines[stop - 1][0] + 1))
    return {i: text if text is None else "\n".join(line for n, line in enumerate(text.split("\n")) if n not in later[i])
            for i, text in texts.items()}


def _lines_with_words(text):
    return text if text is None else [line for line in text.split("\n") if line.split()]


@pytest.mark.parametrize("least_words, lengths", [(50, (1, 7, 20, 30, 55)), (6, (1, 2, 3)), (1, (1, 2))])
def test_equals_a_search_over_all_runs(spark, least_words, lengths):
    rng = random.Random(least_words)
    known = [" ".join(f"w{k}" for _ in range(rng.choice(lengths))) for k in range(12)]
    texts = {0: None, 1: "", 2: " \n\t"}
    for i in range(3, 90):
        lines = [rng.choice(known) if rng.random() < 0.6 else rng.choice(("", " ", f"own {i}")) for _ in range(rng.randint(1, 9))]
        if i > 10 and rng.random() < 0.5:  # a passage of an earlier text
            other = (texts[rng.randrange(3, i)]).split("\n")
            at = rng.randrange(len(other))
            lines[1:1] = other[at:at + rng.randint(2, 8)]
        texts[i] = "\n".join(lines)
    want = _without_later_copies(texts, least_words)
    table = spark.createDataFrame(list(texts.items()), "doc_id long, text string").repartition(5)
    got = {r.doc_id: r.text for r in line_runs.drop_repeated_runs(table, least_words=least_words).collect()}
    assert want != texts
    # Blank lines count for nothing; between two deleted runs they may stay.
    assert {i: _lines_with_words(t) for i, t in got.items()} == {i: _lines_with_words(t) for i, t in want.items()}
