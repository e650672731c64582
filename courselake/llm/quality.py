"""Rule-based quality filter for documents: one projection, no user functions.

``RULES`` is a table of (metric, least, most). The metrics are shares and means
over a document's words and lines, and the table is compiled into a single column
expression, so adding or moving a threshold changes no code.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courselake.llm.text import let, words_of

SYMBOLS = r"[#*$%&|<>]"

#: Frequent function words of English, German, French and Spanish.
STOP_WORDS = (
    "the", "of", "and", "to", "in", "is", "that", "it", "was", "for", "on", "are", "as", "with", "be", "at", "or", "this", "from",
    "der", "die", "das", "und", "ist", "nicht", "ein", "eine", "zu", "den", "von", "mit", "auf", "sich", "dem", "des", "im", "für",
    "le", "la", "les", "des", "et", "un", "une", "de", "du", "est", "que", "dans", "pour", "qui", "sur", "pas", "par", "en", "au",
    "el", "los", "las", "y", "que", "del", "se", "por", "con", "para", "una", "no", "su", "al", "lo", "es",
)


class Rule(NamedTuple):
    """A document passes if ``least <= metric <= most``; None leaves a side open."""

    metric: str
    least: float | None
    most: float | None


RULES = (
    Rule("mean_word_chars", 2.0, 14.0),
    Rule("symbols_per_word", None, 0.1),
    Rule("exclamations_per_word", None, 0.3),
    Rule("stop_word_share", 0.06, None),
    Rule("duplicate_line_share", None, 0.5),
)


def repeated_window_words(words: Column, n: int = 3) -> Column:
    """How many words lie in a window of ``n`` words that occurs twice or more in the document.

    Windows are compared by a 64-bit hash. They are sorted only in documents
    where some window repeats, so the work is n log n for any text.
    """

    def covered(windows: Column) -> Column:
        ranked = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        repeated = let(
            ranked,
            lambda r: F.filter(
                F.transform(
                    r,
                    lambda x, k: F.when(
                        (F.get(r, k - 1)["h"] == x["h"]) | (F.get(r, k + 1)["h"] == x["h"]), x["i"]
                    ),
                ),
                lambda i: i.isNotNull(),
            ),
        )
        steps = F.aggregate(
            F.sort_array(repeated),
            F.struct(F.lit(-n).alias("last"), F.lit(0).alias("n")),
            lambda acc, i: F.struct(i.alias("last"), (acc["n"] + F.least(F.lit(n), i - acc["last"])).alias("n")),
        )
        return steps["n"]

    def windows(w: Column) -> Column:
        return F.transform(
            F.sequence(F.lit(0), F.size(w) - n), lambda i: F.xxhash64(*[F.get(w, i + k) for k in range(n)])
        )

    return F.when(F.size(words) <= n, F.lit(0)).otherwise(
        let(
            windows(words),
            lambda g: F.when(F.size(F.array_distinct(g)) == F.size(g), F.lit(0)).otherwise(covered(g)),
        )
    )


def text_statistics(text: Column) -> Column:
    """A struct of counts over a whole text; all are 0 for a null, empty or blank one.

    ``n_words, word_chars`` (code points in words), ``n_symbols``,
    ``n_exclamations, n_stop_words, n_lines`` (lines with a word), ``n_dup_lines``
    (those equal to an earlier line) and ``n_repeat_words`` (words in 3-word
    windows that occur twice or more).
    """
    whole = F.coalesce(text, F.lit(""))
    lines = F.filter(F.split(whole, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    stop = sorted(set(STOP_WORDS))

    def counts(w: Column) -> Column:
        return let(
            lines,
            lambda x: F.struct(
                F.size(w).cast("long").alias("n_words"),
                F.length(F.array_join(w, "")).cast("long").alias("word_chars"),
                (F.length(whole) - F.length(F.regexp_replace(whole, SYMBOLS, ""))).cast("long").alias("n_symbols"),
                (F.length(whole) - F.length(F.replace(whole, F.lit("!"), F.lit("")))).cast("long").alias("n_exclamations"),
                F.size(F.filter(w, lambda v: F.lower(v).isin(stop))).cast("long").alias("n_stop_words"),
                F.size(x).cast("long").alias("n_lines"),
                (F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
                repeated_window_words(w).cast("long").alias("n_repeat_words"),
            ),
        )

    return let(words_of(text), counts)


def metrics(stats: Column) -> dict[str, Column]:
    """The metrics that rules may name, from ``text_statistics``; a text without words counts as one word and line."""
    words, lines = F.greatest(stats["n_words"], F.lit(1)), F.greatest(stats["n_lines"], F.lit(1))
    return {
        "mean_word_chars": stats["word_chars"] / words,
        "symbols_per_word": stats["n_symbols"] / words,
        "exclamations_per_word": stats["n_exclamations"] / words,
        "stop_word_share": stats["n_stop_words"] / words,
        "duplicate_line_share": stats["n_dup_lines"] / lines,
        "repeat_word_share": stats["n_repeat_words"] / words,
    }


def passes(stats: Column, rules: Sequence[Rule] = RULES) -> Column:
    """Whether the statistics meet every rule; the rule table becomes one boolean expression."""
    known, verdict = metrics(stats), F.lit(True)
    for rule in rules:
        value = known[rule.metric]
        if rule.least is not None:
            verdict = verdict & (value >= rule.least)
        if rule.most is not None:
            verdict = verdict & (value <= rule.most)
    return verdict


def score_quality(docs: DataFrame, rules: Sequence[Rule] = RULES, min_words: int = 50, max_repeat_percent: int = 50) -> DataFrame:
    """``docs`` with the counts of ``text_statistics``, ``base_failed`` and ``kept``.

    ``base_failed``: fewer than ``min_words`` words, or more than
    ``max_repeat_percent`` of the words in repeated 3-word windows. ``kept``: the
    document did not fail that check and meets all ``rules``. Null, empty and
    blank texts have no words, so they fail. Every row is returned; existing
    columns named like a new one are replaced.
    """
    stats = F.col("_stats")
    counts = ("n_words", "word_chars", "n_symbols", "n_exclamations", "n_stop_words", "n_lines", "n_dup_lines", "n_repeat_words")
    failed = (stats["n_words"] < min_words) | (100 * stats["n_repeat_words"] > max_repeat_percent * stats["n_words"])
    new = {name: stats[name] for name in counts} | {"base_failed": failed, "kept": ~failed & passes(stats, rules)}
    kept = [F.col(f"`{name}`") for name in docs.columns if name not in new]
    return docs.select(*kept, text_statistics(F.col("text")).alias("_stats")).select(*kept, *[c.alias(n) for n, c in new.items()])
