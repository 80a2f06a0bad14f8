"""Quality rules for documents, applied as a short-circuit cascade of DataFrame expressions.

Measures that every document gets (words, symbols, repeated lines and passages)
are computed once. The remaining rules are tried one after the other and stop at
the first that rejects. Their order is chosen on a random sample: each time the rule
that rejects most of what the rules before it left, per second of work.
"""

from __future__ import annotations

import time
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .stored import store

# ASCII blanks that separate words.
BLANKS = " \t\n\u000b\f\r"
SYMBOLS = "#*$%&|<>"

# A document needs this many words; at most this percentage of them may lie in repeated passages.
LEAST_WORDS = 10
REPEATED_PERCENT = 20

# Documents on which the order of the rules is estimated, and how often each is tested to time a rule.
SAMPLE_DOCUMENTS, TIMED_REPEATS, TIMED_RUNS = 2000, 10, 3


@dataclass(frozen=True)
class Rule:
    """Rejects a document when ``rejects`` holds; the expression may use the text and its measures."""

    name: str
    rejects: Callable[[], Column]


# Published rules of thumb for web text (word length, symbols, repeated lines, letters, ellipses, bullets).
RULES = [
    Rule("word_length", lambda: ~F.col("word_chars").between(2.5 * F.col("n_words"), 12 * F.col("n_words"))),
    Rule("symbols", lambda: F.col("n_symbols") > 0.1 * F.col("n_words")),
    Rule("repeated_lines", lambda: F.col("n_dup_lines") > 0.3 * F.regexp_count("text", F.lit("\n")) + 1),
    Rule("letters", lambda: F.length(F.regexp_replace("text", r"\P{L}+", "")) < 0.6 * F.col("word_chars")),
    Rule("ellipses", lambda: F.regexp_count("text", F.lit(r"(?:\.\.\.|…)[ \t]*(?:\n|$)")) > 0.3 * F.regexp_count("text", F.lit("\n")) + 1),
    Rule("bullets", lambda: F.regexp_count("text", F.lit(r"(?:^|\n)[ \t]*[-*•]")) > 0.9 * F.regexp_count("text", F.lit("\n")) + 1),
    Rule("shouting", lambda: F.length(F.regexp_replace("text", r"\P{Lu}+", "")) > 0.5 * F.col("word_chars")),
]


def bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often and wherever it is used."""
    return F.element_at(F.transform(F.array(value), use), 1)


def _repeated_words(words: Column) -> Column:
    """Words that lie in a 5-word window occurring twice or more in the text."""

    def covered(windows: Column) -> Column:
        # equal windows are neighbours once sorted; each repeated window covers its 5 words
        marked = F.array_sort(F.transform(windows, lambda w, i: F.struct(w.alias("w"), i.alias("i"))))
        repeated = bound(marked, lambda s: F.filter(
            F.zip_with(F.slice(s, F.lit(1), F.size(s) - 1), F.slice(s, F.lit(2), F.size(s) - 1),
                       lambda a, b: F.when(a["w"] == b["w"], F.array(a["i"], b["i"]))),
            lambda pair: pair.isNotNull(),
        ))
        starts = F.array_sort(F.array_distinct(F.flatten(repeated)))
        return bound(starts, lambda s: F.aggregate(
            s, F.struct(F.lit(0).cast("long").alias("n"), F.lit(-5).alias("last")),
            lambda acc, i: F.struct((acc["n"] + F.least(i - acc["last"], F.lit(5))).alias("n"), i.alias("last")),
            lambda acc: acc["n"],
        ))

    windows = F.when(F.size(words) >= 5, F.transform(
        F.sequence(F.lit(1), F.size(words) - 4),
        lambda i: F.xxhash64(*(F.element_at(words, i + step) for step in range(5))),
    ))
    return bound(windows, lambda w: F.when(
        w.isNull() | (F.size(F.array_distinct(w)) == F.size(w)), F.lit(0).cast("long")
    ).otherwise(covered(w)))


def measure(docs: DataFrame, text_column: str = "text", keep: list[str] | None = None) -> DataFrame:
    """The columns ``keep`` of ``docs`` with n_words, word_chars, n_symbols, n_dup_lines and n_repeat_words.

    A null text counts as empty: all measures are 0.
    """
    text = F.coalesce(F.col(text_column).cast("string"), F.lit(""))
    words = F.array_remove(F.split(text, r"[ \t-\r]+"), "")
    lines = F.filter(F.split(text, "\n"), lambda line: F.length(F.translate(line, BLANKS, "")) > 0)
    measures = F.struct(
        bound(words, lambda w: F.struct(F.size(w).cast("long").alias("n_words"), _repeated_words(w).alias("n_repeat_words"))).alias("in_words"),
        F.length(F.translate(text, BLANKS, "")).cast("long").alias("word_chars"),
        (F.length(text) - F.length(F.translate(text, SYMBOLS, ""))).cast("long").alias("n_symbols"),
        bound(lines, lambda found: F.size(found) - F.size(F.array_distinct(found))).cast("long").alias("n_dup_lines"),
    )
    # the generator keeps later steps from computing the measures again
    kept = [F.col(c) for c in (docs.columns if keep is None else keep)]
    return docs.select(*kept, F.explode(F.array(measures)).alias("m")).select(
        *kept, "m.in_words.n_words", "m.word_chars", "m.n_symbols", "m.n_dup_lines", "m.in_words.n_repeat_words"
    )


def rule_costs(sample: DataFrame, rules: list[Rule]) -> dict[str, float]:
    """Seconds that each rule takes for the sample, without what starting a job takes.

    All repeats of a rule run in one job, and the fastest of several jobs counts.
    """
    repeated = sample.withColumn("turn", F.explode(F.sequence(F.lit(1), F.lit(TIMED_REPEATS))))

    def fastest(condition: Column) -> float:
        times = []
        for _ in range(TIMED_RUNS):
            start = time.perf_counter()
            repeated.agg(F.count_if(condition)).first()
            times.append(time.perf_counter() - start)
        return min(times)

    idle = fastest(F.length("text") < F.col("turn"))
    return {rule.name: max(fastest(rule.rejects()) - idle, 0.001) / TIMED_REPEATS for rule in rules}


def order_rules(sample: DataFrame, rules: list[Rule]) -> list[Rule]:
    """``rules`` in the order in which a cascade should try them, by a stored sample of measured documents.

    Only the order depends on the sample and on timings, never which documents are kept.
    """
    costs = rule_costs(sample, rules)
    verdicts = F.array(*(F.coalesce(rule.rejects(), F.lit(False)) for rule in rules))
    patterns = sample.groupBy(verdicts.alias("rejects")).count().collect()  # at most one row per sampled document
    ordered, left = [], list(range(len(rules)))
    while left:
        best = max(left, key=lambda i: sum(p["count"] for p in patterns if p["rejects"][i]) / costs[rules[i].name])
        ordered.append(rules[best])
        left.remove(best)
        patterns = [p for p in patterns if not p["rejects"][best]]
    return ordered


def _random_sample(docs: DataFrame, size: int) -> DataFrame:
    share = min(1.0, 1.2 * size / max(docs.count(), 1))
    return docs.sample(share, seed=1).limit(size)


def judge_quality(docs: DataFrame, rules: list[Rule] | None = None, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per document: its id, the measures, ``base_failed`` and ``kept``.

    ``base_failed``: fewer than LEAST_WORDS words, or more than REPEATED_PERCENT
    percent of them in repeated passages. Such documents are not kept and no
    further rule is tried; the others are kept unless a rule rejects them. Repeated
    rows give repeated results. A text is measured whole, in one row, so the
    memory a task needs grows with its longest text.
    """
    rules = RULES if rules is None else rules
    source = docs.select(F.col(id_column), F.coalesce(F.col(text_column).cast("string"), F.lit("")).alias("text"))
    if id_column == "text":
        raise ValueError("the id column may not be named text")
    base_failed = (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > REPEATED_PERCENT * F.col("n_words"))
    if len(rules) > 1:
        rules = order_rules(store(measure(_random_sample(source, SAMPLE_DOCUMENTS)).filter(~base_failed), "rule-sample"), rules)
    verdict = F.when(base_failed, False)
    for rule in rules:
        verdict = verdict.when(rule.rejects(), False)
    return measure(source).select(
        id_column, "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        base_failed.alias("base_failed"), verdict.otherwise(True).alias("kept"),
    )
