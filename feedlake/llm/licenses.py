"""License scans by ordered signature rules, with built-in functions only and no shuffle.

A text is reduced to its words, so that comment markers, punctuation and line breaks don't matter.
Its words select the few rules worth trying. Of overlapping detections, one that lies within
another is suppressed, and otherwise the rule that comes first wins.
"""

import json
from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedlake.llm.columns import index_range, let, running, sanitize_text, with_fields
from feedlake.llm.license_rules import FAMILY_PHRASES, RULES, Rule

# A word is a run of ASCII letters and digits and of any characters beyond ASCII.
_WORD_PATTERN = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"

_RULE_TYPE = "struct<pattern: string, priority: int, label: string, confidence: double>"


def _typed_literal(value: object, value_type: str) -> Column:
    return F.from_json(F.lit(json.dumps(value)), value_type)


def _select_rules(words: Column, rules: Sequence[Rule]) -> Column:
    """The rules whose keyword is among the words, with patterns that match whole words only."""
    by_keyword = defaultdict(list)
    for priority, rule in enumerate(rules):
        entry = rule._asdict() | {
            "pattern": f" ({rule.pattern})(?= )",
            "priority": priority,
        }
        for keyword in rule.keywords.split():
            by_keyword[keyword].append(entry)
    table = _typed_literal(by_keyword, f"map<string, array<{_RULE_TYPE}>>")
    present = F.array_intersect(words, F.map_keys(table))
    return F.array_distinct(
        F.flatten(F.transform(present, lambda keyword: table[keyword]))
    )


def _match_rule(line: Column, rule: Column) -> Column:
    """The rule's matches as intervals of words, found by marking their first and last word."""

    def intervals(marked: Column) -> Column:
        places = index_range(F.size(marked))
        return F.zip_with(
            F.filter(places, lambda place: marked[place].startswith("<")),
            F.filter(places, lambda place: marked[place].endswith(">")),
            lambda first, last: F.struct(
                first.alias("first_word"),
                last.alias("last_word"),
                *(
                    rule[name].alias(name)
                    for name in ("priority", "label", "confidence")
                ),
            ),
        )

    marked = F.split(
        F.trim(F.regexp_replace(line, rule["pattern"], F.lit(" <$1>"))), " "
    )
    return F.when(F.rlike(line, rule["pattern"]), let(marked, intervals)).otherwise(
        F.array()
    )


def _match_all_rules(line: Column, words: Column, rules: Sequence[Rule]) -> Column:
    """All matches of all rules, by their first word; the longer and then the earlier rule first."""
    selected = _select_rules(words, rules)
    found = F.flatten(F.transform(selected, lambda rule: _match_rule(line, rule)))
    keyed = F.transform(
        found,
        lambda match: F.struct(
            match.first_word, -match.last_word, match.alias("match")
        ),
    )
    return F.sort_array(keyed)["match"]


def _drop_nested_matches(matches: Column) -> Column:
    """Sorted matches without those that lie within an earlier one."""

    def uncovered(reach: Column) -> Column:
        return F.filter(
            matches, lambda own, i: (i == 0) | (own.last_word > F.get(reach, i - 1))
        )

    return let(running(matches["last_word"], F.greatest), uncovered)


def _resolve_overlaps(matches: Column) -> Column:
    """Outermost matches without those that overlap a neighbour from an earlier rule."""

    def is_beaten(match: Column, rival: Column) -> Column:
        first = F.greatest(match["first_word"], rival["first_word"])
        overlaps = first <= F.least(match["last_word"], rival["last_word"])
        return rival.isNotNull() & overlaps & (rival["priority"] < match["priority"])

    def prevails(match: Column, i: Column) -> Column:
        return ~is_beaten(match, F.get(matches, i - 1)) & ~is_beaten(
            match, F.get(matches, i + 1)
        )

    return F.filter(matches, prevails)


def scan_licenses(
    docs: DataFrame,
    rules: Sequence[Rule] = RULES,
    phrases: Sequence[Rule] = FAMILY_PHRASES,
) -> DataFrame:
    """Add `n_words`, `licenses` (the detections that prevail) and `mentions` (all of `phrases`).

    A detection has `first_word` and `last_word`, counted from 0, and its rule's `priority`, `label`
    and `confidence`. A null or empty text has no words and no detections.
    """

    def scan(line: Column) -> Column:
        return let(
            F.split(line, " "),
            lambda words: F.struct(
                F.when(line == "  ", 0)
                .otherwise(F.size(words) - 2)
                .cast("long")
                .alias("n_words"),
                let(
                    let(_match_all_rules(line, words, rules), _drop_nested_matches),
                    _resolve_overlaps,
                ).alias("licenses"),
                _match_all_rules(line, words, phrases).alias("mentions"),
            ),
        )

    words = F.array_join(
        F.regexp_extract_all(sanitize_text(), F.lit(_WORD_PATTERN), 0), " "
    )
    return with_fields(
        docs, let(F.concat(F.lit(" "), F.lower(words), F.lit(" ")), scan)
    )
