"""Line-level quality filtering: remove failing lines, then assess documents by how much was lost.

All processing is row-local and uses built-in expressions, so there is no shuffle.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stowline.llm.frames import restore_input_columns, stash_input_columns
from stowline.llm.text import NON_WHITESPACE_PATTERN, let, null_as_empty, split_words

SYMBOL_PATTERN = r"[#*$%&|<>]"
# Sentence-ending punctuation, followed by optional closing quotes and then whitespace or the end of
# the line. Scripts written without spaces do not require the whitespace.
SENTENCE_END_PATTERN = r"""[.!?…؟।]["'”’»)\]]*+(?:\s|$)|[。！？]"""
REPEATED_PUNCTUATION_PATTERN = r"[!?]{2,}"
MENU_SEPARATOR_PATTERN = r"\s[|>»›•·/]\s"
NAVIGATION_PHRASES = (
    "home",
    "menu",
    "main menu",
    "search",
    "next",
    "next page",
    "previous",
    "previous page",
    "back to top",
    "skip to (?:main )?content",
    "read more",
    "learn more",
    "click here",
    "log ?in",
    "log ?out",
    "sign (?:in|up|out)",
    "my account",
    "contact us",
    "about us",
    "share(?: this| on \\w+)?",
    "print this page",
    "page \\d+ of \\d+",
    "add to cart",
)
BOILERPLATE_PHRASES = (
    "all rights reserved",
    "privacy policy",
    "cookie policy",
    "terms of use",
    "terms of service",
    "terms and conditions",
    "uses cookies",
    "use cookies",
    "use of cookies",
    "accept all cookies",
    "enable javascript",
    "javascript is disabled",
    "javascript is required",
    "lorem ipsum",
    "subscribe to our newsletter",
    "follow us on",
    "your browser does not support",
)
RESULT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
    "clean_text",
    "broken_rules",
    "lost_share",
    "kept",
)


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for :func:`clean_lines`."""

    # Maximum symbols, runs of ! and ?, and menu separators per word in a line.
    symbols_per_word: float = 0.5
    repeated_marks_per_word: float = 0.3
    separators_per_word: float = 0.2
    # Longer lines are exempt from the boilerplate rule; shorter lines from deduplication.
    longest_boilerplate: int = 200
    shortest_repeat: int = 30
    # Document-level thresholds.
    min_words: int = 50
    max_repeat_percent: int = 50
    max_lost_share: float = 0.3


def clean_lines(docs: DataFrame, rules: QualityRules = QualityRules()) -> DataFrame:
    """Add the cleaned ``text``, quality metrics and a keep flag to each row.

    - ``clean_text`` omits lines that violate a rule. ``broken_rules`` lists the violated rules:
      ``navigation``, ``symbols``, ``repeated_marks``, ``no_sentence``, ``boilerplate`` and
      ``repeated_line``. Blank lines are kept. ``lost_share`` is the fraction of characters removed.
    - Metrics on the original text: ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines``
      (non-blank lines that duplicate an earlier line) and ``n_repeat_words`` (words in a repeated
      trigram). ``base_failed`` is true if the original text is too short or too repetitive.
    - ``kept`` is true if ``base_failed`` is false and ``lost_share`` is within the limit.

    Null text is treated as empty and is not kept. Texts are never truncated. Rows are evaluated
    independently, so duplicate rows get identical results and empty input produces empty output.
    Other columns pass through unchanged, including nulls, unless a result column overwrites them.
    """
    text = null_as_empty("text")
    # A generator acts as an optimizer barrier, so filters on a result do not recompute it.
    with_metrics = stash_input_columns(docs, "text").select(
        "*", F.inline(F.transform(F.array(split_words(text)), _compute_word_metrics))
    )
    cleaned = with_metrics.select(
        "*",
        F.inline(
            F.transform(
                F.array(F.split(text, "\n")),
                lambda lines: _apply_line_rules(lines, rules),
            )
        ),
    )
    is_too_short = F.col("n_words") < rules.min_words
    is_repetitive = 100 * F.col("n_repeat_words") > rules.max_repeat_percent * F.col(
        "n_words"
    )
    evaluated = cleaned.withColumns(
        {
            "n_symbols": _count_matches(text, SYMBOL_PATTERN).cast("long"),
            "base_failed": is_too_short | is_repetitive,
            "lost_share": F.zeroifnull(
                1 - F.try_divide(F.length("clean_text"), F.length(text))
            ),
        }
    )
    should_keep = ~F.col("base_failed") & (F.col("lost_share") <= rules.max_lost_share)
    return restore_input_columns(
        evaluated.withColumn("kept", should_keep), docs, *RESULT_COLUMNS
    )


def clean_and_filter_documents(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the rows :func:`clean_lines` keeps, with the input columns and cleaned ``text``."""
    filtered = clean_lines(stash_input_columns(docs, "text"), rules).filter("kept")
    return restore_input_columns(
        filtered.withColumn("text", F.col("clean_text")), docs, "text"
    )


def first_violated_rule(line: Column, rules: QualityRules) -> Column:
    """Return the name of the first single-line rule that ``line`` violates, or null."""

    def exceeds_ratio(pattern: str, max_per_word: float) -> Column:
        return let(
            _count_matches(line, pattern),
            lambda count: (count > 1)
            & (
                count
                > max_per_word * _count_matches(line, f"{NON_WHITESPACE_PATTERN}+")
            ),
        )

    is_navigation = line.rlike(rf"(?i)^\W*+(?:{'|'.join(NAVIGATION_PHRASES)})\W*+$")
    has_boilerplate = line.rlike(rf"(?i)\b(?:{'|'.join(BOILERPLATE_PHRASES)})\b")
    return (
        F.when(~line.rlike(NON_WHITESPACE_PATTERN), F.lit(None))
        .when(
            is_navigation
            | exceeds_ratio(MENU_SEPARATOR_PATTERN, rules.separators_per_word),
            "navigation",
        )
        .when(exceeds_ratio(SYMBOL_PATTERN, rules.symbols_per_word), "symbols")
        .when(
            exceeds_ratio(REPEATED_PUNCTUATION_PATTERN, rules.repeated_marks_per_word),
            "repeated_marks",
        )
        .when(~line.endswith(".") & ~line.rlike(SENTENCE_END_PATTERN), "no_sentence")
        .when(
            (F.length(line) <= rules.longest_boilerplate) & has_boilerplate,
            "boilerplate",
        )
    )


def _apply_line_rules(lines: Column, rules: QualityRules) -> Column:
    def filter_and_summarize(line_violations: Column) -> Column:
        valid_lines = F.filter(lines, lambda _, index: line_violations[index].isNull())
        return let(
            _deduplicate_lines(valid_lines, rules),
            lambda retained: build_result(line_violations, retained),
        )

    def build_result(line_violations: Column, retained: Column) -> Column:
        violations = F.array_compact(line_violations)
        duplicate_violation = F.when(
            F.size(retained) + F.size(violations) < F.size(lines), "repeated_line"
        )
        violated_rules = F.array_distinct(
            F.array_compact(F.array_append(violations, duplicate_violation))
        )
        non_blank_lines = F.filter(
            lines, lambda line: line.rlike(NON_WHITESPACE_PATTERN)
        )
        return F.struct(
            F.array_join(retained, "\n").alias("clean_text"),
            F.sort_array(violated_rules).alias("broken_rules"),
            let(non_blank_lines, _count_duplicates).alias("n_dup_lines"),
        )

    return let(
        F.transform(lines, lambda line: first_violated_rule(line, rules)),
        filter_and_summarize,
    )


def _deduplicate_lines(lines: Column, rules: QualityRules) -> Column:
    """Deduplicate lines in linear time, exempting short and blank lines via an index suffix."""

    def dedup_key(line: Column, index: Column) -> Column:
        is_exempt = (F.length(line) < rules.shortest_repeat) | ~line.rlike(
            NON_WHITESPACE_PATTERN
        )
        return F.when(is_exempt, F.concat_ws("\n", line, index)).otherwise(line)

    distinct_keys = F.array_distinct(F.transform(lines, dedup_key))
    return F.transform(distinct_keys, lambda key: F.substring_index(key, "\n", 1))


def _compute_word_metrics(words: Column) -> Column:
    return F.struct(
        F.size(words).cast("long").alias("n_words"),
        F.length(F.concat_ws("", words)).cast("long").alias("word_chars"),
        _count_repeated_words(words).cast("long").alias("n_repeat_words"),
    )


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by repeated trigrams. Sorting makes equal trigrams adjacent."""

    def build_trigram(start: Column) -> Column:
        phrase = F.concat_ws(" ", words[start], words[start + 1], words[start + 2])
        return F.struct(phrase.alias("phrase"), start.alias("start"))

    def count_covered_words(trigrams: Column) -> Column:
        def is_repeated(trigram: Column, index: Column) -> Column:
            previous = F.get(trigrams, index - 1)
            following = F.get(trigrams, index + 1)
            return (trigram["phrase"] == previous["phrase"]) | (
                trigram["phrase"] == following["phrase"]
            )

        starts = F.filter(trigrams, is_repeated)["start"]
        positions = F.flatten(
            F.transform(starts, lambda start: F.array(start, start + 1, start + 2))
        )
        return F.size(F.array_distinct(positions))

    trigrams = F.sort_array(
        F.transform(F.sequence(F.lit(0), F.size(words) - 3), build_trigram)
    )
    return F.when(F.size(words) > 3, let(trigrams, count_covered_words)).otherwise(0)


def _count_duplicates(values: Column) -> Column:
    return (F.size(values) - F.size(F.array_distinct(values))).cast("long")


def _count_matches(text: Column, pattern: str) -> Column:
    return F.regexp_count(text, F.lit(pattern))
