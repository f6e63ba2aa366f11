"""Prompt templates compared with a plain count over all prompts."""

from collections import Counter, defaultdict

import pytest
from conftest import lines_df

from sessionlens import jobs
from sessionlens.operators.tables import typed_prompts
from sessionlens.operators.templates import prompt_templates

NO_WORK = "root string, uuid string, session_id string, tool_calls_triggered long, failed_calls long, output_tokens long"


def counted(prompts, outcomes):
    words = {(r["root"], r["uuid"]): r["full_text"].lower().split() for r in prompts}
    words = {k: w for k, w in words.items() if w}
    found = Counter(x for w in words.values() for x in set(w))
    groups = defaultdict(list)
    for key, w in words.items():
        kept = [x if 1000 * found[x] >= 5 * len(words) else None for x in w]
        template = " ".join(x or "*" for i, x in enumerate(kept) if x or i == 0 or kept[i - 1])
        groups[template].append(key)
    out = {}
    for template, keys in groups.items():
        work = [outcomes[k] for k in keys if k in outcomes]
        if len(keys) > 1:
            out[template] = (len(keys), len({root for root, _ in keys}), len(work), *(sum(x) for x in zip(*work, strict=True))) \
                if work else (len(keys), len({root for root, _ in keys}), 0, 0, 0, 0)
    return out


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_templates_equal_a_plain_count(spark, sf001, odd, folder):
    folder = {"sf0.01": sf001, "odd": odd}[folder]
    outcomes = {(r["root"], r["uuid"]): (r["tool_calls_triggered"], r["failed_calls"], r["output_tokens"])
                for r in jobs.prompt_outcomes(spark, folder).collect() if r["session_id"] is not None}
    want = counted(typed_prompts(spark.read.parquet(f"{folder}/history_lines.parquet")).collect(), outcomes)
    assert len(want) > 5
    assert {r[0]: tuple(r)[1:] for r in jobs.prompt_templates(spark, folder).collect()} == want


def test_runs_of_rare_words_become_one_star_and_stars_stay(spark):
    texts = ["Fix  the a1 a2 * now", "fix THE b1 *\nnow", "fix the * now", " ", "", "once"]
    history = lines_df(spark, [("r/history.jsonl", i, {"display": t, "timestamp": i + 1}) for i, t in enumerate(texts)])
    got = prompt_templates(history, spark.createDataFrame([], NO_WORK), per_mille=500).collect()
    assert [tuple(r) for r in got] == [("fix the * * now", 2, 1, 0, 0, 0, 0)]
