"""Finding personal data by form and, bootstrapped from that, by context. Only built-in functions.

Addresses and numbers whose form can be checked are the seeds. Every mention of something that
looks like an identifier links that instance to the lexical patterns around it, such as
"call me at _". A pattern is as reliable as the instances it covers, and a reliable pattern vouches
for its other instances, which in turn raise further patterns, until nothing new is found.
"""

import operator
from collections.abc import Callable
from itertools import count

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedlake.llm.columns import let, row_id, running, sanitize_text
from feedlake.operators.joins import broadcast_if_small
from feedlake.sources.files import Location
from feedlake.sources.scratch import materialize, create_scratch_folder

MIN_CONFIDENCE = 0.6

# A pattern is judged as if it had also covered so many unknown instances, so that few prove little.
_CONFIDENCE_SMOOTHING = 3
_CONTEXT_CHARACTERS = 48
_MIN_IDENTIFIER_LENGTH = 6


def _digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def _is_ip_address(match: Column) -> Column:
    return F.forall(F.split(match, r"\."), lambda part: part.cast("double") <= 255)


def _is_card(match: Column) -> Column:
    def luhn_term(digit: Column, place: Column) -> Column:
        doubled = F.translate(digit, "0123456789", "0246813579")
        return F.when(place % 2 == 1, doubled).otherwise(digit).cast("int")

    terms = F.transform(F.split(F.reverse(_digits(match)), ""), luhn_term)
    checksum = F.aggregate(terms, F.lit(0), lambda total, term: total + term)
    return F.when(
        F.length(_digits(match)).between(16, 19), checksum % 10 == 0
    ).otherwise(False)


def _is_phone(match: Column) -> Column:
    return F.length(_digits(match)).between(8, 15)


# Each kind's form, its check, and something that every match has. The look-behinds and possessive
# repeats change no match; they keep long runs from taking quadratic time or the whole stack.
PII_FORMATS = {
    "email": (
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        F.isnotnull,
        "@",
    ),
    "ip": (r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", _is_ip_address, r"\.[0-9]"),
    "card": (r"[0-9](?:[ -]?[0-9])++", _is_card, "[0-9][0-9 -]{15}"),
    "phone": (r"\+[0-9][ ().0-9-]+[0-9]", _is_phone, r"\+[0-9]"),
}

# A word with a digit or an @, together with any short groups of digits that continue a number.
_IDENTIFIER_PATTERN = (
    r"(?<![\p{L}0-9_@.%+/-])[\p{L}_.%+/-]*+[0-9@][\p{L}0-9_@.%+/-]*(?<=[\p{L}0-9])"
    r"(?:(?<=[0-9])(?<![0-9.]{7})[ ()-]{1,2}[0-9]{1,6}+(?![\p{L}0-9@]|\.[0-9]))*+"
)
# A credential has no form of its own, so those that are assigned to such a name are its seeds.
_CREDENTIAL_NAME_PATTERN = (
    r"""(token|passw(or)?d|secret|(api|access)[ _-]?key)["' ]*[=:]["' ]*$"""
)


def _map_matches(text: Column, pattern: str, describe: Callable[..., Column]) -> Column:
    """`describe(start, end, match, text before, text after)` for each match of a pattern."""

    def located(found: Column) -> Column:
        matches, gaps = found["matches"], found["gaps"]
        strides = F.transform(
            matches, lambda match, i: F.length(gaps[i]) + F.length(match)
        )

        def described(end: Column, i: Column) -> Column:
            return describe(
                end - F.length(matches[i]), end, matches[i], gaps[i], gaps[i + 1]
            )

        return F.transform(running(strides, operator.add), described)

    matches = F.regexp_extract_all(text, F.lit(pattern), 0)
    gaps = F.split(text, pattern)
    return let(F.struct(matches.alias("matches"), gaps.alias("gaps")), located)


def _find_format_spans(text: Column, kind: str) -> Column:
    pattern, is_valid, telltale = PII_FORMATS[kind]

    def span(start: Column, end: Column, match: Column, *_context: Column) -> Column:
        fields = F.struct(
            F.lit(kind).alias("kind"), start.alias("start"), end.alias("end")
        )
        return F.when(is_valid(match), fields)

    spans = F.array_compact(_map_matches(text, pattern, span))
    return F.when(text.rlike(telltale), spans).otherwise(F.array())


def _extract_mentions(text: Column) -> Column:
    def mention(
        start: Column, end: Column, value: Column, before: Column, after: Column
    ) -> Column:
        reach = F.lit(_CONTEXT_CHARACTERS)
        fields = {"start": start, "end": end, "value": value}
        fields |= {"before": F.right(before, reach), "after": F.left(after, reach)}
        described = F.struct(*(column.alias(name) for name, column in fields.items()))
        return F.when(F.length(value) >= _MIN_IDENTIFIER_LENGTH, described)

    return F.array_compact(_map_matches(text, _IDENTIFIER_PATTERN, mention))


def _scan_documents(docs: DataFrame) -> DataFrame:
    """Read the texts once, for each row's `spans` by form and its `mentions` of identifiers."""
    text = F.col("text")
    found = F.struct(
        F.concat(*(_find_format_spans(text, kind) for kind in PII_FORMATS)).alias(
            "spans"
        ),
        _extract_mentions(text).alias("mentions"),
    )
    return (
        docs.select("doc_id", sanitize_text().alias("text"))
        .select("doc_id", F.when(text.rlike("[0-9@]"), found).alias("found"))
        .select(row_id(), "doc_id", "found")
    )


def _seed_kind() -> Column:
    value = F.col("value")
    by_form = (
        F.when(value.rlike(f"^(?:{pattern})$"), F.when(is_valid(value), kind))
        for kind, (pattern, is_valid, _) in PII_FORMATS.items()
    )
    return F.coalesce(
        *by_form, F.when(F.lower("before").rlike(_CREDENTIAL_NAME_PATTERN), "secret")
    )


def _context_patterns() -> Column:
    """A mention's contexts: the word before it, the two before it, and one on either side."""
    before = F.regexp_replace(F.lower("before"), r"\s+", " ")
    word = r"(?<!\p{L})\p{L}++\P{L}*+"
    one, two = (F.regexp_substr(before, F.lit(f"{word * n}$")) for n in (1, 2))
    following = F.regexp_substr(F.lower("after"), F.lit(r"\p{L}+"))
    gap = F.lit("_")
    return F.array(
        F.concat(one, gap), F.concat(two, gap), F.concat(one, gap, following)
    )


def _select_best_kinds(claims: DataFrame) -> DataFrame:
    best = claims.groupBy("value").agg(
        F.max(F.struct("confidence", "kind")).alias("best")
    )
    return best.select("value", "best.kind", "best.confidence")


def expand_seeds(
    links: DataFrame, seeds: DataFrame, min_confidence: float, work: Location
) -> DataFrame:
    """Grow `seeds` (`value`, `kind`) along distinct (`pattern`, `value`) links; adds `confidence`.

    A pattern's confidence for a kind is the mean over its distinct instances, in which unknown
    ones count 0. A new instance inherits the confidence of its best pattern. That is lower than
    the confidences it rests on, so the search dies out rather than drift. Steps go below `work`.
    """
    links = materialize(links, work / "links")
    coverage = links.groupBy("pattern").agg(F.count("*").alias("n_values"))
    can_convince = (
        F.col("n_values") / (F.col("n_values") + _CONFIDENCE_SMOOTHING)
        >= min_confidence
    )
    coverage = materialize(coverage.filter(can_convince), work / "coverage")
    known = materialize(
        _select_best_kinds(seeds.withColumn("confidence", F.lit(1.0))), work / "seeds"
    )
    for step in count():
        reliable = (
            links.join(known, "value")
            .groupBy("pattern", "kind")
            .agg(F.sum(F.col("confidence").cast("decimal(10, 9)")).alias("support"))
            .join(coverage, "pattern")
            .withColumn(
                "confidence",
                F.expr(f"double(support) / (n_values + {_CONFIDENCE_SMOOTHING})"),
            )
            .filter(F.col("confidence") >= min_confidence)
        )
        reliable = materialize(reliable, work / f"patterns-{step}")
        claims = _select_best_kinds(links.join(broadcast_if_small(reliable), "pattern"))
        discovered = materialize(
            claims.join(known, "value", "left_anti"), work / f"new-{step}"
        )
        if discovered.isEmpty():
            return known
        known = known.union(discovered)


def find_personal_data(
    docs: DataFrame,
    seeds: DataFrame | None = None,
    min_confidence: float = MIN_CONFIDENCE,
) -> DataFrame:
    """For each row, `doc_id` and its `spans`: `kind`, `start`, `end`, `confidence` and `by_form`.

    Places count code points, and `end` is exclusive. Spans are ordered by kind, those of `FORMS`
    first, then by start. Those `by_form` are all leftmost matches of a form that pass its check.
    The others are mentions of a seed or of a discovered identifier that overlap none of these.
    `seeds` may name more known entities (`value`, `kind`), also of new kinds; a value claimed
    equally by two kinds gets the one that sorts last. A null or empty text has no spans.
    """
    with create_scratch_folder(docs.sparkSession, "personal-data") as work:
        scanned = materialize(_scan_documents(docs), work / "scan")
        mentions = scanned.select("row", "doc_id", F.inline("found.mentions"))
        links = mentions.select(
            F.explode(_context_patterns()).alias("pattern"), "value"
        )
        all_seeds = mentions.select("value", _seed_kind().alias("kind"))
        if seeds is not None:
            all_seeds = all_seeds.union(seeds.select("value", "kind"))
        known = expand_seeds(
            links.dropna().distinct(), all_seeds.dropna(), min_confidence, work
        )
        by_context = mentions.join(known, "value").drop("value", "before", "after")
        by_form = scanned.select("row", "doc_id", F.inline_outer("found.spans"))
        by_form = by_form.selectExpr("*", "1D AS confidence", "true AS by_form")
        spans = by_form.unionByName(by_context.withColumn("by_form", F.lit(False)))
        return materialize(_collect_spans(spans))


def _collect_spans(spans: DataFrame) -> DataFrame:
    """One row for each document, without the mentions that a span found by form overlaps."""
    begun = Window.partitionBy("row").orderBy(F.expr("if(by_form, start, end - 1)"))
    covered_to = F.max(F.expr("if(by_form, end, 0)")).over(begun)
    kind_order = -F.array_position(F.lit([*reversed(PII_FORMATS)]), F.col("kind"))
    span = F.struct("kind", "start", "end", "confidence", "by_form").alias("span")
    is_wanted = F.expr("kind IS NOT NULL AND (by_form OR covered_to <= start)")
    ordered = F.sort_array(
        F.collect_list(F.when(is_wanted, F.struct(kind_order, span)))
    )
    gathered = spans.withColumn("covered_to", covered_to).groupBy("row", "doc_id")
    return gathered.agg(ordered["span"].alias("spans")).drop("row")
