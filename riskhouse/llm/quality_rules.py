"""Rule-based quality filter over a ledger of failure bits.

Every document is measured once and every rule is evaluated once; the ledger keeps the
measurements and one bit per failed rule.  A policy is a named set of rules, so changing
the policy, or asking what a rule costs, reads the ledger and never the texts.

A word is a run of characters other than space, tab, line feed, vertical tab, form feed
and carriage return.  NULL and empty texts have no words; they fail ``few_words``.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BLANKS = " \t\n\u000b\f\r"
BLANK_CLASS = r"[\x20\x09-\x0D]"
WINDOW = 3

MEASURES = ("n_words", "word_chars", "n_symbols", "n_marks", "n_lines", "n_dup_lines", "n_repeat_words")

# Rule name -> the condition under which a document fails it.  The position in this
# mapping is the rule's bit, so new rules go to the end.
RULES: Mapping[str, str] = {
    "few_words": "n_words < 50",
    "repeated_words": "100 * n_repeat_words > 50 * n_words",
    "symbol_heavy": "100 * n_symbols > 30 * n_words",
    "shouting": "100 * n_marks > 50 * n_words",
    "repeated_lines": "n_lines >= 4 and 100 * n_dup_lines > 50 * n_lines",
    "odd_word_length": "n_words > 0 and (word_chars < 2 * n_words or word_chars > 25 * n_words)",
}


@dataclass(frozen=True)
class Policy:
    """The rules that reject a document, under a version name."""

    version: str
    rules: tuple[str, ...]

    @property
    def mask(self) -> int:
        return sum(1 << bit for bit, name in enumerate(RULES) if name in self.rules)


BASE_POLICY = Policy("base", ("few_words", "repeated_words"))
STANDARD_POLICY = Policy("standard", tuple(RULES))


def rule_ledger(documents: DataFrame, text: str = "text") -> DataFrame:
    """Rows ``(doc, ledger)``: each input row as a struct beside its ledger entry.

    ``ledger`` holds the measures and ``failures``, the bits of the failed rules.  The
    input row is kept whole under one name, so its columns can have any names.
    """
    rows = documents.select(F.struct(*[F.col(f"`{c}`") for c in documents.columns]).alias("doc"))
    body = F.coalesce(F.col("doc").getField(text), F.lit(""))
    trimmed = F.btrim(body, F.lit(BLANKS))
    rows = rows.withColumn(
        "words", F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, f"{BLANK_CLASS}+"))
    ).withColumn("lines", F.filter(F.split(body, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]")))
    rows = rows.withColumn("windows", F.expr(_WINDOW_KEYS)).withColumn("repeats", F.expr(_REPEAT_STARTS))
    measures = F.struct(
        F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.regexp_count(body, F.lit("[#*$%&|<>]")).cast("long").alias("n_symbols"),
        F.regexp_count(body, F.lit("!")).cast("long").alias("n_marks"),
        F.size("lines").cast("long").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.expr(_COVERED_WORDS).alias("n_repeat_words"),
    )
    # As a generated column: the optimizer would copy plain ones into every filter above.
    measured = rows.select("doc", F.explode_outer(F.array(measures)).alias("m"))
    return measured.select("doc", F.struct("m.*", _failure_bits("m").alias("failures")).alias("ledger"))


def passes(failures: Column, policy: Policy) -> Column:
    """Whether a document with these failure bits passes ``policy``."""
    return failures.bitwiseAND(F.lit(policy.mask).cast("long")) == 0


def rule_ablation(ledger: DataFrame, policy: Policy = STANDARD_POLICY) -> DataFrame:
    """Per rule of ``policy``: documents that fail it, and those that only it rejects.

    ``ledger`` has the column ``failures``.  One aggregate over the bits answers all
    rules; the texts are not read again.
    """
    held = F.col("failures").bitwiseAND(F.lit(policy.mask).cast("long"))
    bits = {name: F.lit(1 << bit).cast("long") for bit, name in enumerate(RULES) if name in policy.rules}
    counts = ledger.agg(
        F.array(
            *[
                F.struct(
                    F.lit(policy.version).alias("policy"),
                    F.lit(name).alias("rule"),
                    F.count_if(held.bitwiseAND(bit) != 0).alias("n_failed"),
                    F.count_if(held == bit).alias("n_only_this"),
                )
                for name, bit in bits.items()
            ]
        ).alias("rules")
    )
    return counts.select(F.inline("rules"))


def _failure_bits(measures: str) -> Column:
    bits = F.lit(0).cast("long")
    for bit, condition in enumerate(RULES.values()):
        for name in MEASURES:
            condition = condition.replace(name, f"{measures}.{name}")
        bits = bits.bitwiseOR(F.when(F.expr(condition), F.lit(1 << bit)).otherwise(F.lit(0)).cast("long"))
    return bits


# Windows of three words, sorted by hash and position, so equal windows stand side by side.
_WINDOW_KEYS = f"""
    CASE WHEN size(words) < {WINDOW} THEN cast(array() AS array<struct<hash:bigint,at:bigint>>)
    ELSE sort_array(transform(
        sequence(0, size(words) - {WINDOW}),
        i -> named_struct('hash', xxhash64(words[i], words[i + 1], words[i + 2]), 'at', cast(i AS bigint))))
    END"""

# Positions, in order, of the windows that occur more than once.
_REPEAT_STARTS = """
    sort_array(transform(
        filter(windows, (x, j) ->
            coalesce(x.hash = get(windows, j - 1).hash, false) OR coalesce(x.hash = get(windows, j + 1).hash, false)),
        x -> x.at))"""

# Words under at least one repeated window: each window adds what the next doesn't cover.
_COVERED_WORDS = f"""
    aggregate(
        transform(repeats, (x, j) -> least({WINDOW}L, coalesce(get(repeats, j + 1) - x, {WINDOW}L))),
        0L, (total, x) -> total + x)"""
