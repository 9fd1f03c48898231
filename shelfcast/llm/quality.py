"""Threshold-based quality rules, compiled into a single projection of built-in functions.

Each document is evaluated within its own row, so no shuffle or Python worker is needed. The
metrics follow the heuristics of Rae et al. (2021), "Scaling Language Models".
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.llm.frames import WORD_PATTERN, let, with_struct_fields, words

# The most common function words of English, German, French and Spanish.
STOP_WORDS = tuple("""
    the of and to a in is that it for was on with as be by at this have from or are
    der die und den von zu das mit sich des auf für ist im dem nicht ein eine
    de la le et les en un du une que est pour qui dans par pas au sur avec
    el y los del se las por con no una su para es al lo como
    """.split())
SYMBOLS = "[#*$%&|<>]"
REPEAT_WINDOW = 3
# An n-gram's sort key packs its start index into this many low bits, below its hash.
_START_BITS = 32


@dataclass(frozen=True)
class QualityRule:
    """Requires the ``count`` statistic, divided by the ``per`` statistic if set, to be within bounds.

    Bounds are inclusive. A ratio with a zero denominator always passes.
    """

    name: str
    count: str
    per: str | None = None
    low: float = 0.0
    high: float = float("inf")

    def broken(self, stats: Column) -> Column:
        """Return whether a struct of text statistics violates this rule."""
        value = F.try_divide(
            stats[self.count], stats[self.per] if self.per else F.lit(1)
        )
        return F.coalesce(~value.between(self.low, self.high), F.lit(False))


QUALITY_RULES = (
    QualityRule("too_short", "n_words", low=50),
    QualityRule("repeated_phrases", "n_repeat_words", per="n_words", high=0.5),
    QualityRule("word_length", "word_chars", per="n_words", low=2, high=12),
    QualityRule("symbols", "n_symbols", per="n_words", high=0.1),
    QualityRule("few_stop_words", "n_stop_words", per="n_words", low=0.05),
    QualityRule("capitals", "n_capitals", per="word_chars", high=0.4),
    QualityRule("repeated_lines", "n_dup_lines", per="n_lines", high=0.5),
    QualityRule("bullet_lines", "n_bullet_lines", per="n_lines", high=0.9),
    QualityRule("cut_off_lines", "n_ellipsis_lines", per="n_lines", high=0.3),
)


def assess_quality(
    docs: DataFrame,
    rules: Sequence[QualityRule] = QUALITY_RULES,
    stop_words: Sequence[str] = STOP_WORDS,
) -> DataFrame:
    """Add the ``compute_text_stats`` columns, the rule names in ``broken_rules``, and a ``kept`` flag.

    Null or empty texts have zero counts and so fail ``too_short``. Long texts are processed in full,
    in ``O(n log n)`` time. Only ``text`` is read, duplicate rows get the same result, and empty input
    gives empty output. An input column that conflicts with an output is renamed to ``input_<name>``.

    The default ``stop_words`` cover English, German, French and Spanish. Text in any other language
    fails ``few_stop_words`` unless stop words for that language are provided.
    """

    def add_rule_results(stats: Column) -> Column:
        failed_rules = _get_failed_rules(stats, rules)
        return stats.withField("broken_rules", failed_rules).withField(
            "kept", F.size(failed_rules) == 0
        )

    return with_struct_fields(
        docs, let(compute_text_stats(F.col("text"), stop_words), add_rule_results)
    )


def filter_by_quality(
    docs: DataFrame,
    rules: Sequence[QualityRule] = QUALITY_RULES,
    stop_words: Sequence[str] = STOP_WORDS,
) -> DataFrame:
    """Return the rows that ``assess_quality`` would mark as ``kept``, with their schema unchanged."""
    text_stats = compute_text_stats(F.col("text"), stop_words)
    return docs.filter(
        let(text_stats, lambda stats: F.size(_get_failed_rules(stats, rules)) == 0)
    )


def compute_text_stats(text: Column, stop_words: Sequence[str] = STOP_WORDS) -> Column:
    """Return a struct of all text statistics that a rule can reference.

    ``word_chars`` counts the code points in words. Only lines containing a word are counted, and
    ``n_dup_lines`` counts duplicates of an earlier line. ``n_repeat_words`` counts the words covered
    by any trigram that occurs more than once.
    """
    text = F.coalesce(text, F.lit(""))

    def build_stats(all_words: Column, lines: Column) -> Column:
        def count_matching_lines(pattern: str) -> Column:
            return F.size(F.filter(lines, lambda line: line.rlike(pattern)))

        def is_stop_word(word: Column) -> Column:
            return word.isin([*stop_words, *map(str.capitalize, stop_words)])

        stats = {
            "n_words": F.size(all_words),
            "word_chars": F.length(F.concat_ws("", all_words)),
            "n_symbols": F.regexp_count(text, F.lit(SYMBOLS)),
            "n_capitals": F.regexp_count(text, F.lit(r"\p{Lu}")),
            "n_stop_words": F.size(F.filter(all_words, is_stop_word)),
            "n_repeat_words": _count_repeated_words(all_words),
            "n_lines": F.size(lines),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_bullet_lines": count_matching_lines(r"^\s*[-*•‣◦]\s"),
            "n_ellipsis_lines": F.size(F.filter(lines, _ends_with_ellipsis)),
        }
        return F.struct(
            *(value.cast("long").alias(name) for name, value in stats.items())
        )

    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    return let(
        words(text),
        lambda all_words: let(
            lines, lambda all_lines: build_stats(all_words, all_lines)
        ),
    )


def _get_failed_rules(stats: Column, rules: Sequence[QualityRule]) -> Column:
    names = F.array(*(F.when(rule.broken(stats), rule.name) for rule in rules))
    return F.array_compact(names.cast("array<string>"))


def _ends_with_ellipsis(line: Column) -> Column:
    trimmed = F.rtrim(line, F.lit(" \t\r"))
    return trimmed.endswith("...") | trimmed.endswith("…")


def _count_repeated_words(all_words: Column) -> Column:
    """Count the words covered by n-grams that occur more than once.

    Sorting makes equal n-grams adjacent. Integers sort much faster than strings, so all n-grams are
    sorted by hash first, and only those with a duplicate hash are re-sorted and compared as text.
    """
    n_ngrams = F.size(all_words) - (REPEAT_WINDOW - 1)

    def get_ngram_words(start: Column) -> list[Column]:
        return [
            all_words[start + offset if offset else start]
            for offset in range(REPEAT_WINDOW)
        ]

    def pack_sort_key(start: Column) -> Column:
        return F.shiftleft(
            F.hash(*get_ngram_words(start)).cast("long"), _START_BITS
        ).bitwiseOR(start)

    def key_to_ngram(key: Column) -> Column:
        start = key.bitwiseAND(2**_START_BITS - 1).cast("int")
        return F.struct(
            F.concat_ws(" ", *get_ngram_words(start)).alias("phrase"),
            start.alias("start"),
        )

    keys = F.transform(F.sequence(F.lit(0), n_ngrams - 1), pack_sort_key)
    candidates = _filter_repeated_items(
        keys, lambda key: F.shiftright(key, _START_BITS)
    )
    repeats = _filter_repeated_items(
        F.transform(candidates, key_to_ngram), lambda ngram: ngram["phrase"]
    )
    word_indices = F.transform(
        repeats["start"], lambda start: F.sequence(start, start + (REPEAT_WINDOW - 1))
    )
    return F.when(
        n_ngrams > 1, F.size(F.array_distinct(F.flatten(word_indices)))
    ).otherwise(0)


def _filter_repeated_items(items: Column, key_fn: Callable[[Column], Column]) -> Column:
    """Return the items with a duplicate key; ``key_fn`` must return a prefix of their sort key."""

    def keep_duplicates(sorted_items: Column) -> Column:
        def is_duplicate(item: Column, index: Column) -> Column:
            prev_key, next_key = (
                key_fn(F.get(sorted_items, index + offset)) for offset in (-1, 1)
            )
            return (key_fn(item) == prev_key) | (key_fn(item) == next_key)

        return F.filter(sorted_items, is_duplicate)

    return let(F.sort_array(items), keep_duplicates)
