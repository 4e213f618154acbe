"""PII detection tests. All addresses, numbers and credentials are synthetic."""

import random
import re

from feedlake.llm.personal_data import find_personal_data
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    collect_sorted_by_id,
    make_documents,
    make_edge_case_documents,
    make_prose,
)


def digits(match: str) -> list[int]:
    return [int(char) for char in match if char.isdigit()]


def passes_luhn(match: str) -> bool:
    terms = (
        sum(divmod(d * (1 + pos % 2), 10)) for pos, d in enumerate(digits(match)[::-1])
    )
    return 16 <= len(digits(match)) <= 19 and sum(terms) % 10 == 0


REFERENCE_PATTERNS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda match: max(map(int, match.split("."))) <= 255,
    ),
    "card": (r"[0-9]([ -]?[0-9])+", passes_luhn),
    "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda match: 8 <= len(digits(match)) <= 15),
}


def context_matches(text: str, row) -> list[tuple[str, str]]:
    return [
        (span.kind, text[span.start : span.end])
        for span in row.spans
        if not span.by_form
    ]


def test_format_based_spans_match_reference_regexes(spark):
    fragments = [
        *"@.+- (é😀\n",
        "a@b.c",
        "_x",
        "1.2.",
        "255",
        "256",
        "0000",
        "4111 1111",
    ]
    fragments += ["+49 30 ", "7", "4111-1111-1111-1111", "10.0.0.1", "0" * 30]
    rng = random.Random(1)
    texts = ["".join(rng.choices(fragments, k=rng.randrange(80))) for _ in range(400)]
    texts += [
        "a@b.c_d@e.f",
        "1 " * 50_000,
        "a@b" + ".c" * 50_000,
        "é x@example.org" * 5000,
    ]
    seen_kinds = set()
    for text, row in zip(
        texts,
        collect_sorted_by_id(find_personal_data(make_documents(spark, texts))),
        strict=True,
    ):
        expected = [
            (kind, *match.span())
            for kind, (pattern, is_valid) in REFERENCE_PATTERNS.items()
            for match in re.finditer(pattern, text)
            if is_valid(match[0])
        ]
        assert [span[:3] for span in row.spans if span.by_form] == expected
        for span in (span for span in row.spans if not span.by_form):
            assert all(
                end <= span.start or span.end <= start for _, start, end in expected
            )
        seen_kinds |= {kind for kind, _, _ in expected}
    assert seen_kinds == set(REFERENCE_PATTERNS)


def test_bootstraps_context_patterns_iteratively_from_seeds(spark, without_broadcasts):
    seeds = [
        f"{make_prose(n, 3)} call me on +1 202 555 {n:04} {make_prose(-n, 3)}"
        for n in range(300)
    ]
    first_round = [
        f"Please call me on 555 {n:04}, or ring 555 {n:04} later." for n in range(30)
    ]
    second_round = ["You may ring 555-9999 now."]
    negatives = [f"Order {n:08} was shipped on 2024-03-{n:02}." for n in range(1, 30)]
    negatives += [f"It went on {n}00000 times" for n in range(1, 300)]
    texts = second_round + first_round + negatives + seeds
    rows = collect_sorted_by_id(find_personal_data(make_documents(spark, texts)))
    matches = [
        context_matches(text, row) for text, row in zip(texts, rows, strict=True)
    ]
    assert matches[0] == [("phone", "555-9999")]
    assert matches[1:31] == [[("phone", f"555 {n:04}")] * 2 for n in range(30)]
    assert not any(matches[31:])
    assert rows[0].spans[0].confidence < rows[1].spans[0].confidence < 1


def test_handles_custom_seeds_credentials_and_duplicate_texts(spark):
    texts = [f"Patient no. PX-{n:05}" for n in range(10)]
    texts += ['api_key = "made0up0key"', "it was made0up0key", "dial 555 0100"]
    texts += ["dial +1 202 555 0100"] * 50
    seeds = spark.createDataFrame(
        [(f"PX-{n:05}", "patient") for n in range(9)], ["value", "kind"]
    )
    rows = collect_sorted_by_id(find_personal_data(make_documents(spark, texts), seeds))
    secret = [("secret", "made0up0key")]
    matches = [context_matches(texts[n], rows[n]) for n in range(9, 13)]
    assert matches == [[("patient", "PX-00009")], secret, secret, []]


def test_handles_edge_case_rows_and_empty_input(spark):
    docs = make_edge_case_documents(spark)
    assert [row.spans for row in find_personal_data(docs).collect()] == [[]] * len(
        EDGE_CASE_ROWS
    )
    assert find_personal_data(docs.limit(0)).collect() == []
