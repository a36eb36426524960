"""Finding personal data in texts by rules and weakly supervised labelers.

Fixed rules find e-mail and IP addresses, payment cards and phone numbers.
Other long numbers and tokens are only candidates.  Four labelers vote on every
span: the rules, a gazetteer of words that announce personal data, the signs
just before the span, and its own shape.  Expectation-maximisation estimates how
far each labeler can be trusted, without any labelled span, and the resulting
probabilities train a classifier that decides on the candidates.

Everything that touches texts is a Spark expression.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dormancy.llm.corpus import keep, read_table

KINDS = ("email", "ip", "card", "phone", "number", "secret")
BASE = 4
BLOCK = 256
# A match may only begin where a run of its first characters does, or where the match before it ended.
LOCAL = "[A-Za-z0-9._%+-]"
PATTERNS = {
    "email": rf"(?:\G|(?<!{LOCAL})){LOCAL}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[ -]?[0-9]){12,}+",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
    "number": r"(?<![A-Za-z0-9+])\(?[0-9](?:[ ().-]{0,2}[0-9]){7,18}+(?![A-Za-z0-9])",
    "secret": r"(?<![A-Za-z0-9+/_-])(?=[0-9+/_-]*+[A-Za-z])[A-Za-z0-9+/_-]{20,}+",
}
HINTS = {"email": "@", "phone": "+"}
ANNOUNCING = (
    "account", "api", "auth", "call", "card", "contact", "credential", "fax", "iban", "key", "mobile",
    "passwd", "password", "phone", "pin", "secret", "ssn", "tel", "token",
)
VOTES = ("rule", "gazetteer", "context", "shape")
TRAITS = (*VOTES, "long", "digits")


def located(text: Column, kind: str) -> Column:
    """The matches of a kind's pattern, leftmost first: array of ``found, start, end`` in code points.

    A match starts after all gaps and matches before it, so positions are sums
    over the text split at the pattern.  The matches are added up in blocks,
    since appending to one long list would copy it for every match.
    """
    pattern = F.lit(PATTERNS[kind])
    pairs = F.arrays_zip(
        F.regexp_extract_all(text, pattern, F.lit(0)).alias("found"), F.split(text, PATTERNS[kind], -1).alias("gap")
    )

    def step(seen: Column, pair: Column) -> Column:
        start = seen["at"] + F.length(pair["gap"])
        end = start + F.length(pair["found"])
        span = F.struct(pair["found"].alias("found"), start.alias("start"), end.alias("end"))
        return F.struct(end.alias("at"), F.concat(seen["spans"], F.array(span)).alias("spans"))

    none = F.expr("cast(array() as array<struct<found: string, start: int, end: int>>)")
    no_blocks = F.expr("cast(array() as array<array<struct<found: string, start: int, end: int>>>)")
    matched = F.filter(pairs, lambda pair: pair["found"].isNotNull())

    def add_block(seen: Column, block: Column) -> Column:
        summed = F.aggregate(block, F.struct(seen["at"].alias("at"), none.alias("spans")), step)
        grown = F.transform(
            F.array(summed),
            lambda s: F.struct(s["at"].alias("at"), F.concat(seen["blocks"], F.array(s["spans"])).alias("blocks")),
        )
        return grown[0]

    def blocks(all_pairs: Column) -> Column:
        starts = F.sequence(F.lit(0), F.size(all_pairs), F.lit(BLOCK))
        return F.transform(starts, lambda at: F.slice(all_pairs, at + 1, F.lit(BLOCK)))

    # Held in an array of one, so that the text is searched once and not once per block.
    blocked = F.flatten(F.transform(F.array(matched), blocks))
    start = F.struct(F.lit(0).alias("at"), no_blocks.alias("blocks"))
    spans = F.aggregate(blocked, start, add_block, lambda seen: F.flatten(seen["blocks"]))
    possible = text.contains(HINTS[kind]) if kind in HINTS else text.rlike(PATTERNS[kind])
    return F.when(possible, spans).otherwise(none)


def _digits(found: Column) -> Column:
    return F.regexp_replace(found, "[^0-9]", "")


def luhn(digits: Column) -> Column:
    """Whether a string of digits has a valid check digit."""
    places = F.split(F.reverse(digits), "")
    values = F.transform(
        places, lambda d, i: F.when(i % 2 == 0, d.cast("int")).otherwise(2 * d.cast("int") - F.when(d > "4", 9).otherwise(0))
    )
    return F.aggregate(values, F.lit(0), lambda total, value: total + value) % 10 == 0


def _holds(kind: str, found: Column) -> Column:
    """Whether a match keeps the rule of its kind."""
    n = F.length(_digits(found))
    if kind == "ip":
        part = "0*+(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{0,2})"
        return found.rlike(rf"^{part}(?:\.{part}){{3}}$")
    if kind == "card":
        return F.when(n.between(13, 19), luhn(_digits(found))).otherwise(False)
    if kind == "phone":
        return n.between(9, 15)
    return F.lit(True)


def _traits(text: Column, kind: int, span: Column) -> Column:
    """The span with its kind, the labelers' votes and what else the classifier sees."""
    found = span["found"]
    before = F.lower(F.substring(text, F.greatest(span["start"] - 23, F.lit(1)), F.least(span["start"], F.lit(24))))
    digits = F.length(_digits(found))
    return F.struct(
        F.lit(kind).alias("kind"),
        span["start"].alias("start"),
        span["end"].alias("end"),
        F.lit(kind < BASE).alias("rule"),
        before.rlike(r"(?<![a-z])(?:" + "|".join(ANNOUNCING) + ")(?![a-z])").alias("gazetteer"),
        before.rlike(r"[=:(\"'][ \"']*$").alias("context"),
        ((digits >= 8) | found.contains("@")).alias("shape"),
        (F.length(found) >= 16).alias("long"),
        (2 * digits >= F.length(found)).alias("digits"),
    )


def candidate_spans(text: Column) -> Column:
    """All spans that keep a rule, then the candidates that do not touch one of these."""

    def of_kind(number: int, kind: str) -> Column:
        held = F.filter(located(text, kind), lambda span: _holds(kind, span["found"]))
        return F.transform(held, lambda span: _traits(text, number, span))

    spans = [of_kind(number, kind) for number, kind in enumerate(KINDS)]
    return F.struct(F.concat(*spans[:BASE]).alias("base"), F.concat(*spans[BASE:]).alias("more"))


@dataclass(frozen=True)
class SpanClassifier:
    """Weights of a logistic classifier on the traits of a span, and its offset."""

    weights: tuple[float, ...]
    offset: float

    def accepts(self, span: Column) -> Column:
        total = F.lit(self.offset)
        for name, weight in zip(TRAITS, self.weights):
            total = total + F.when(span[name], weight).otherwise(0.0)
        return total >= 0


def trusted(patterns: dict[tuple[bool, ...], float], rounds: int = 50) -> dict[tuple[bool, ...], float]:
    """The probability of personal data for each pattern of votes, by expectation-maximisation.

    Labelers are taken to err independently.  The first guess is their mean vote;
    each round then estimates how often every labeler votes for true and for
    false spans, and weighs the votes accordingly.
    """
    chance = {votes: (0.5 + sum(votes)) / (1 + len(votes)) for votes in patterns}
    for _ in range(rounds):
        total = sum(patterns.values())
        true = sum(n * chance[v] for v, n in patterns.items())
        prior = (true + 1) / (total + 2)
        rates = []
        for i in range(len(next(iter(patterns), ()))):
            hit = sum(n * chance[v] for v, n in patterns.items() if v[i])
            wrong = sum(n * (1 - chance[v]) for v, n in patterns.items() if v[i])
            # Labelers are assumed to be right more often than not about true spans' opposites.
            rates.append(((hit + 1) / (true + 2), min((wrong + 1) / (total - true + 2), 0.5)))
        for votes in patterns:
            odds = math.log(prior / (1 - prior))
            for vote, (yes, no) in zip(votes, rates):
                odds += math.log(yes / no) if vote else math.log((1 - yes) / (1 - no))
            chance[votes] = 1 / (1 + math.exp(-max(-30.0, min(30.0, odds))))
    return chance


def fit_classifier(spans: DataFrame, rounds: int = 300) -> SpanClassifier:
    """Train on spans with one column per trait, by way of counts per combination of traits.

    There are at most 64 combinations, whatever the number of spans.
    """
    counts = {tuple(r[:-1]): float(r[-1]) for r in spans.groupBy(*TRAITS).agg(F.count("*")).collect()}
    patterns: dict[tuple[bool, ...], float] = {}
    for traits, n in counts.items():
        patterns[traits[: len(VOTES)]] = patterns.get(traits[: len(VOTES)], 0) + n
    chance = trusted(patterns)
    weights, total = [0.0] * (len(TRAITS) + 1), sum(counts.values()) or 1
    for _ in range(rounds):
        slope = [0.001 * w for w in weights]
        for traits, n in counts.items():
            x = (*traits, True)
            p = 1 / (1 + math.exp(-sum(w for w, on in zip(weights, x) if on)))
            for i, on in enumerate(x):
                slope[i] += on * n / total * (p - chance[traits[: len(VOTES)]])
        weights = [w - 2 * s for w, s in zip(weights, slope)]
    return SpanClassifier(tuple(weights[:-1]), weights[-1])


def find_personal_data(documents: DataFrame, label: str = "spans") -> DataFrame:
    """``documents`` with a column ``label``: array of ``kind, start, end`` in order of kind and start.

    ``kind`` is one of ``KINDS``; positions count code points, the end excluded.
    Spans of one kind never overlap.  A NULL text counts as empty.  Texts are
    searched once; the found spans are kept on shared storage while the
    classifier is trained on all of them.
    """
    text = F.coalesce("text", F.lit(""))
    found = keep(documents.withColumn("__found", candidate_spans(text)), "personal-data")
    every = found.select(F.explode(F.concat("__found.base", "__found.more")).alias("span"))
    classifier = fit_classifier(every.select("span.*"))
    base = F.col("__found.base")

    def apart(span: Column) -> Column:
        return ~F.exists(base, lambda b: (b["start"] < span["end"]) & (span["start"] < b["end"]))

    more = F.filter("__found.more", lambda span: classifier.accepts(span) & apart(span))
    names = F.array(*map(F.lit, KINDS))
    spans = F.transform(
        F.concat(base, more),
        lambda s: F.struct(names[s["kind"]].alias("kind"), s["start"].alias("start"), s["end"].alias("end")),
    )
    return found.withColumn(label, spans).drop("__found")


def redacted(text: Column, spans: Column) -> Column:
    """The text with each span replaced by its kind in brackets; of overlapping spans the first."""
    ordered = F.array_sort(F.transform(spans, lambda s: F.struct(s["start"], s["end"], s["kind"])))
    start = F.struct(F.lit(0).alias("at"), F.expr("cast(array() as array<string>)").alias("parts"))

    def step(seen: Column, span: Column) -> Column:
        gap = F.substring(text, seen["at"] + 1, span["start"] - seen["at"])
        parts = F.concat(seen["parts"], F.array(F.concat(gap, F.lit("["), span["kind"], F.lit("]"))))
        grown = F.struct(span["end"].alias("at"), parts.alias("parts"))
        return F.when(span["start"] >= seen["at"], grown).otherwise(seen)

    def finish(seen: Column) -> Column:
        return F.concat(F.array_join(seen["parts"], ""), F.substring(text, seen["at"] + 1, F.length(text)))

    return F.when(F.size(spans) > 0, F.aggregate(ordered, start, step, finish)).otherwise(text)


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document: counts of the four rules' kinds, their digest, and all spans."""
    documents = read_table(spark, folder, "documents").select("doc_id", "text")
    found = find_personal_data(documents)

    def joined(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")

    base = F.filter("spans", lambda s: s["kind"].isin(*KINDS[:BASE]))
    return found.select(
        "doc_id", *map(count, KINDS[:BASE]), F.sha2(joined(base), 256).alias("base_sha256"), joined(F.col("spans")).alias("spans")
    )
