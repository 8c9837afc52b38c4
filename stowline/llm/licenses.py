"""Finding license statements with ordered signature rules, in built-in expressions only.

A text's words are first intersected with the rules' keywords, so most texts meet no pattern at all.
Only the few detections, never the texts, are then shuffled to resolve their overlaps.
"""

import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from stowline.llm.frames import materialize_with_row_ids
from stowline.llm.license_rules import RULES, Priority, Rule
from stowline.llm.text import let, lower_ascii, split_words

# All of ASCII but digits and lower-case letters.
SEPARATOR_PATTERN = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]"
RULES_SCHEMA = "array<struct<rule int, label string, priority int, keyword string, pattern string>>"


def scan_licenses(docs: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Scan every whole ``text``. Returns a row per input row with ``doc_id`` and:

    - ``n_words``, the words between ASCII blanks and punctuation;
    - ``detections`` in text order, each with ``first_word`` and ``last_word`` (from 0), its
      ``rule``'s place in ``rules``, ``label``, ``priority`` and ``suppressed``. A detection is
      suppressed if it overlaps one of higher priority, or lies within one of equal priority. Of
      two with the same words and priority, the earlier rule stays;
    - ``licenses``, the sorted labels that stay, and ``score``, the best one's strength from 0 to 1.

    A null or empty text has no words, no detections and score 0. Rows are judged alone, also where
    ids are null or repeated, and no rows give no rows. Other columns are ignored.
    """
    scanned = F.transform(
        F.array(split_words(lower_ascii("text"), SEPARATOR_PATTERN)),
        lambda words: F.struct(
            F.size(words).cast("long").alias("n_words"),
            _detect_licenses(words, rules).alias("detections"),
        ),
    )
    found = materialize_with_row_ids(docs.select("doc_id", F.inline(scanned)))
    contested = F.size("detections") > 1
    resolved = found.filter(~contested).unionByName(
        _suppress_detections(found.filter(contested))
    )

    standing = F.filter(
        "detections", lambda one: ~one["suppressed"] & one["label"].isNotNull()
    )
    return resolved.drop("row").withColumns(
        {
            "licenses": F.sort_array(F.array_distinct(standing["label"])),
            "score": F.zeroifnull(F.array_max(standing["priority"]))
            / int(Priority.TAG),
        }
    )


def _detect_licenses(words: Column, rules: Sequence[Rule]) -> Column:
    catalogue = [
        rule._asdict()
        | {"rule": place, "pattern": f"(?<![^ ])(?:{rule.pattern})(?![^ ])"}
        for place, rule in enumerate(rules)
    ]

    def run(gated: Column, line: Column) -> Column:
        matching = F.filter(gated, lambda rule: F.regexp_like(line, rule["pattern"]))
        return F.flatten(
            F.transform(matching, lambda rule: _find_rule_matches(line, rule))
        )

    def gate(present: Column) -> Column:
        every_rule = _array_literal(catalogue, RULES_SCHEMA)
        gated = F.filter(
            every_rule, lambda rule: F.array_contains(present, rule["keyword"])
        )
        detections = let(F.array_join(words, " "), lambda line: run(gated, line))
        return F.when(F.size(present) > 0, detections).otherwise(F.array())

    keywords = _array_literal(sorted({rule.keyword for rule in rules}), "array<string>")
    return let(F.array_intersect(words, keywords), gate)


def _find_rule_matches(line: Column, rule: Column) -> Column:
    """Bracket every match with characters that no word holds, and see which words got them."""

    def spans(marked: Column) -> Column:
        def places(bracket: str) -> Column:
            found = F.transform(
                marked, lambda word, place: F.when(word.contains(bracket), place)
            )
            return F.array_compact(found).cast("array<long>")

        return F.zip_with(places("<"), places(">"), detection)

    def detection(first: Column, last: Column) -> Column:
        return F.struct(
            first.alias("first_word"),
            last.alias("last_word"),
            *(rule[name].alias(name) for name in ("rule", "label", "priority")),
            F.lit(False).alias("suppressed"),
        )

    return let(
        F.split(F.regexp_replace(line, rule["pattern"], F.lit("<$0>")), " "), spans
    )


def _suppress_detections(found: DataFrame) -> DataFrame:
    """Sweep over each document's detections from both ends, so that none are ever paired up."""
    first = F.col("first_word")
    last = F.col("last_word")
    priority = F.col("priority")
    forwards = _preceding_rows_window(
        first.asc(), last.desc(), priority.desc(), F.asc("rule")
    )
    backwards = _preceding_rows_window(
        first.desc(), last.asc(), priority.asc(), F.desc("rule")
    )

    suppressed = F.lit(False)
    for level in map(int, Priority):
        contained = F.max(F.when(priority == level, last)).over(forwards) >= last
        reached = F.max(F.when(priority > level, last)).over(forwards) >= first
        reaching = F.min(F.when(priority > level, first)).over(backwards) <= last
        beaten = (priority == level) & (contained | reached | reaching)
        suppressed = suppressed | beaten.eqNullSafe(True)

    document = ["row", "doc_id", "n_words"]
    judged = found.select(*document, F.inline("detections")).withColumn(
        "suppressed", suppressed
    )
    detection = F.struct(*(name for name in judged.columns if name not in document))
    in_text_order = F.sort_array(F.collect_list(detection))
    return judged.groupBy(*document).agg(in_text_order.alias("detections"))


def _preceding_rows_window(*order: Column) -> WindowSpec:
    return (
        Window.partitionBy("row")
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def _array_literal(value: list, data_type: str) -> Column:
    """A long list as one literal, which the optimizer parses once."""
    return F.from_json(F.lit(json.dumps(value)), data_type)
