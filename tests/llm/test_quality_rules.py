"""Quality rules against a plain re-count of every text."""

from __future__ import annotations

import re
from collections import Counter

from riskhouse.llm import quality_rules as rules

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def recount(text):
    text = text or ""
    words = WORD.findall(text)
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    seen = Counter(windows)
    covered = {i + k for i, window in enumerate(windows) if seen[window] > 1 for k in range(3)}
    lines = [line for line in text.split("\n") if WORD.search(line)]
    symbols = len(re.findall(r"[#*$%&|<>]", text))
    return len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(covered)


def test_measures(spark):
    texts = [
        None,
        "",
        " \n\t ",
        "one",
        "a b c a b c",
        "a a a a",
        "a a",
        " lead ing é\x0bx \n\nsame\nsame\n same\n",
        "# * | <b> &amp; 100%",
        "w " * 30_000,
        " ".join(str(i % 977) for i in range(20_000)),
        "x" * 200_000,
    ]
    df = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "id long, text string, words int")
    got = {r.id: r for r in rules.rule_ledger(df).select("doc.id", "ledger.*").collect()}
    for i, text in enumerate(texts):
        r = got[i]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == recount(text), i


def test_no_window_repeats_in_a_long_text_of_different_words(spark):
    df = spark.range(1).selectExpr("id", "array_join(transform(sequence(1, 1 << 22), i -> cast(i AS string)), ' ') AS text")
    assert rules.rule_ledger(df).select("ledger.n_words", "ledger.n_repeat_words").first() == (1 << 22, 0)


def test_policies_and_ablation(spark):
    bits = {name: 1 << i for i, name in enumerate(rules.RULES)}
    made = [0, bits["few_words"], bits["few_words"] | bits["symbol_heavy"], bits["symbol_heavy"], bits["symbol_heavy"]]
    ledger = spark.createDataFrame([(m,) for m in made], "failures long")
    kept = ledger.select(rules.passes(ledger.failures, rules.BASE_POLICY).alias("k"))
    assert [r.k for r in kept.collect()] == [True, False, False, True, True]
    found = {r.rule: (r.n_failed, r.n_only_this) for r in rules.rule_ablation(ledger).collect()}
    assert found["few_words"] == (2, 1) and found["symbol_heavy"] == (3, 2) and found["shouting"] == (0, 0)


def test_clean_text_passes_and_junk_fails(spark):
    clean = " ".join(f"word{i}" for i in range(80))
    junk = [clean.upper().replace(" ", "!! "), clean.replace(" ", "*** "), "spam " * 80]
    df = spark.createDataFrame([(i, t) for i, t in enumerate([clean, *junk])], "id long, text string")
    kept = rules.rule_ledger(df).select("doc.id", rules.passes(rules.F.col("ledger.failures"), rules.STANDARD_POLICY))
    assert dict(map(tuple, kept.collect())) == {0: True, 1: False, 2: False, 3: False}
    assert rules.rule_ledger(df.limit(0)).count() == 0
