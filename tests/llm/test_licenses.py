import random
import re

from feedlake.llm.license_rules import RULES, Rule
from feedlake.llm.licenses import scan_licenses
from tests.comparing import final_plan
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    collect_sorted_by_id,
    make_documents,
    make_edge_case_documents,
)

BSD_OPENING = """ * Redistribution and use in source and binary forms, with or without modification,
 * are permitted provided that the following conditions are met: keep this notice."""

NOTICES = {
    "// SPDX-License-Identifier: MIT-0": ["mit-0"],
    "Licensed under the Apache License, Version 2.0.": ["apache-2.0"],
    "See http://www.apache.org/licenses/LICENSE-2.0": ["apache-2.0"],
    "the GNU Lesser General\n# Public License, version 2.1": ["lgpl-2.1"],
    "the GNU Affero General Public License": ["agpl"],
    "Dual licensed: GPLv3 or the MIT License.": ["gpl-3.0", "mit"],
    "Released under the MIT License. All rights reserved.": ["mit", "proprietary"],
    "Licensed under CC BY-NC-SA 4.0.": ["cc-by-nc-sa-4.0"],
    "a Creative Commons Attribution-ShareAlike license": ["cc-by-sa"],
    BSD_OPENING: ["bsd-2-clause"],
    f"{BSD_OPENING} No name may be used to endorse or promote products.": [
        "bsd-3-clause"
    ],
    "Tous droits RÉSERVÉS": ["proprietary"],
    "Er kam mit dem Apache. Submit licenses to the general public.": [],
}


def test_assigns_most_specific_license_labels(spark):
    rows = collect_sorted_by_id(scan_licenses(make_documents(spark, NOTICES)))
    assert {
        row.text: [match.label for match in row.licenses] for row in rows
    } == NOTICES


def test_each_rule_pattern_contains_one_of_its_keywords():
    assert len(RULES) > 250
    for rule in RULES:
        assert re.compile(rule.pattern).groups == 0
        spelling_variants = rule.pattern.replace("[cs]", "s") + rule.pattern.replace(
            "[cs]", "c"
        )
        assert any(
            keyword in spelling_variants for keyword in rule.keywords.split()
        ), rule


def test_resolves_overlaps_by_containment_then_priority(spark):
    names = ["b c", "a b", "c d", "a b c d", "x y"]
    rules = [Rule(name, name, name, 1.0) for name in names]
    rules += [
        Rule("later twin", "x", "x y", 1.0),
        Rule("gated", "absent", "x y z", 1.0),
    ]
    texts = ["a b c", "b c d", "a b c d", "x y z a b"]
    rows = collect_sorted_by_id(scan_licenses(make_documents(spark, texts), rules))
    actual = [
        [(match.label, match.first_word, match.last_word) for match in row.licenses]
        for row in rows
    ]
    assert actual == [
        [("b c", 1, 2)],
        [("b c", 0, 1)],
        [("a b c d", 0, 3)],
        [("x y", 0, 1), ("a b", 3, 4)],
    ]


def test_word_counts_and_mentions_match_brute_force(spark):
    rng = random.Random(1)
    fragments = "MIT mit MİT License license licenseé Apache general public".split()
    fragments += "7_-\n\xa0<>"
    texts = [" ".join(rng.choices(fragments, k=rng.randrange(400))) for _ in range(60)]
    texts += ["General_Public-License", "MIT license. " * 20_000]
    for row in collect_sorted_by_id(scan_licenses(make_documents(spark, texts))):
        tokens = re.findall(rb"[a-z0-9\x80-\xff]+", row.text.encode().lower())
        positions = [
            pos
            for pos in range(len(tokens))
            for phrase in (b"mit license", b"apache license", b"general public license")
            if tokens[pos : pos + len(phrase.split())] == phrase.split()
        ]
        assert (row.n_words, [mention.first_word for mention in row.mentions]) == (
            len(tokens),
            positions,
        )


def test_scans_edge_case_rows_without_python_udfs(spark):
    scanned_df = scan_licenses(make_edge_case_documents(spark))
    rows = scanned_df.collect()
    assert len(rows) == len(EDGE_CASE_ROWS) and all(
        row.licenses == row.mentions == [] for row in rows
    )
    assert {row.doc_id for row in rows if row.n_words == 0} == {1, 2, 3}
    assert not re.search("Python|Arrow|from_json", final_plan(scanned_df))
    assert scan_licenses(make_documents(spark, [])).collect() == []
