"""Preference pairs against a plain statement of the format. All turns are made up."""

import random

from pyspark.sql import functions as F

from reelmeta.llm.preferences import format_preferences

TURNS = "conv_id long, turn int, role string, text string, prompt string"


def _render(role, text):
    return f"<|{role or 'unknown'}|>\n{text or ''}<|end|>\n"


def _formatted(chosen, rejected):
    prefix = 0
    while prefix < min(len(chosen), len(rejected)) and chosen[prefix] == rejected[prefix]:
        prefix += 1
    rest = [[(_render(*turn), turn[0] == "assistant") for turn in turns[prefix:]] for turns in (chosen, rejected)]
    return (prefix, "".join(_render(*turn) for turn in chosen[:prefix]), *rest, all(any(t for _, t in turns) for turns in rest))


def test_random_conversations(spark):
    rng = random.Random(3)
    said = lambda: (rng.choice(("user", "assistant", None)), rng.choice(("yes", "no", "", None)))
    both = {}
    for i in range(60):
        shared = [said() for _ in range(rng.randint(0, 4))]
        both[i] = [shared + [said() for _ in range(rng.randint(0 if shared else 1, 3))] for _ in range(2)]
    both[60] = [[("user", "long " * 200_000), ("assistant", answer)] for answer in ("good", "bad")]
    tables = [spark.createDataFrame([(i, n, *turn, "clash") for i, pair in both.items() for n, turn in enumerate(pair[side])]
                                    + [(None, 0, "user", "no conversation", None)], TURNS) for side in (0, 1)]
    got = {r.conv_id: (r.n_prompt_turns, r.prompt, [tuple(s) for s in r.chosen], [tuple(s) for s in r.rejected], r.usable)
           for r in format_preferences(tables[0].unionByName(tables[0]), tables[1].repartition(4)).collect()}
    assert got == {i: _formatted(*pair) for i, pair in both.items()}


def test_empty_and_one_sided_tables(spark):
    turns = spark.createDataFrame([(1, 0, "user", "hello", None)], TURNS)
    none = turns.where(F.lit(False))
    for chosen, rejected in ((none, none), (turns, none), (none, turns)):
        assert format_preferences(chosen, rejected).count() == 0
