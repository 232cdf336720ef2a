"""Personal data in texts, found by labelers that vote and a classifier trained on their weighed votes.

Patterns propose spans.  For each, three labelers vote yes, no or not at all: the rule of its kind (check sums, ranges,
the form of a name), a gazetteer (domains, country codes, given names) and the words before it.
Expectation-maximisation over the counts of equal votes estimates how reliable each labeler is and how likely each
combination is personal data.
These likelihoods train a classifier of the spans' features.  All of it is SQL expressions and grouping; only counts
of votes, whose number is fixed by the labelers, reach the driver.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelspark.llm.texts import SPANS, find_matches

_BYTE = "0*(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2})"


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _passes_luhn(value: Column) -> Column:
    digits = F.reverse(_digits(value))
    def weighed(i: Column) -> Column:
        digit = F.substring(digits, i, F.lit(1)).cast("int")
        return F.when(i % 2 == 1, digit).when(digit > 4, 2 * digit - 9).otherwise(2 * digit)
    total = F.aggregate(F.transform(F.sequence(F.lit(1), F.length(digits)), weighed), F.lit(0), lambda a, b: a + b)
    return F.when(F.length(digits).between(12, 19), total % 10 == 0).otherwise(False)


#: Frequent given names in English, French, German and Spanish.
GIVEN_NAMES = """
    Alexander Alice Ana Andrea Andreas Anna Anne Antonio Barbara Carlos Carmen Charles Christine Claire Claudia Daniel
    David Elena Elizabeth Emily Emma Eric Francisco François Hans Helen Isabel James Javier Jean Jennifer Jessica John
    Jorge José Joseph Juan Julia Karen Karl Katharina Klaus Laura Linda Lisa Louis Lucas Lucía Luis Manuel Maria María
    Marie Mark Martin Mary Matthew Michael Michel Miguel Monika Nancy Nicolas Olivia Pablo Patricia Paul Pedro Peter
    Petra Philippe Pierre Richard Robert Sabine Sandra Sara Sarah Sophie Stefan Stephen Susan Thomas Ursula William
""".split()


@dataclass(frozen=True)
class Kind:
    """A pattern with what its texts contain (``hint``), known values, and words that stand before it."""

    name: str
    pattern: str
    hint: str
    known: str
    context: str


#: Possessive runs and starts at the beginning of a run keep the patterns linear in the text.
KINDS = [
    Kind("email", r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++", "@",
         r"(?i)\.(com|org|net|edu|gov|io|de|fr|es|it|uk|eu)$", r"(?i)(mail|contact|write|correo)"),
    Kind("ip", r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", ".",
         r"^(?!0|127\.|255\.)", r"(?i)(\bip\b|address|host|server|from)"),
    Kind("card", r"[0-9](?:[ -]?[0-9])++", "", r"^[3-6]", r"(?i)(card|visa|master|pay|tarjeta|karte|carte)"),
    Kind("phone", r"\+[0-9][ ().0-9-]+[0-9]", "+", r"^\+(1|7|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58])",
         r"(?i)(phone|tel|call|fax|mobile|móvil|handy)"),
    Kind("local_phone", r"(?<![0-9+(.-])(?<![0-9)] )\(?[0-9]{3}\)?[ -][0-9]{3}-[0-9]{4}(?![0-9-])", "-",
         r"^\(?(?!800|833|844|855|866|877|888|900)", r"(?i)(phone|tel|call|fax|mobile|móvil|handy)"),
    Kind("id_number", r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])", "-",
         r"^(?!078-05-1120|123-45-6789|219-09-9999|987-65-432)", r"(?i)(ssn|social|security|\bid\b|passport)"),
    Kind("person", r"\b(?:Mr|Mrs|Ms|Dr|Herr|Frau|Sr|Sra|Mme)\.? \p{Lu}\p{Ll}+(?: \p{Lu}\p{Ll}+)?", " ",
         rf" ({'|'.join(GIVEN_NAMES)})\b", r"(?i)(name|contact|dear|by|signed)"),
]
BASE_KINDS = ["email", "ip", "card", "phone"]


def _rule(kind: str, value: Column) -> Column:
    """Whether ``value`` has the form of its kind; null where the form doesn't tell."""
    if kind == "ip":
        return value.rlike(rf"^{_BYTE}(\.{_BYTE}){{3}}$")
    if kind == "card":
        return _passes_luhn(value)
    if kind == "phone":
        return F.length(_digits(value)).between(9, 15)
    if kind == "local_phone":  # no part begins with 0 or 1, or is a service number such as 911
        return value.rlike(r"^\(?[2-9](?!11)[0-9]{2}\)?[ -][2-9](?!11)[0-9]{2}-")
    if kind == "id_number":  # ranges that are never given out
        return value.rlike("^(?!000|666|9)[0-9]{3}-(?!00)[0-9]{2}-(?!0000)[0-9]{4}$")
    if kind == "person":  # streets and days follow the same letters; a full stop or a second name marks a person
        other = value.rlike(r" (Street|Road|Avenue|Suite|North|South|East|West|[A-Z][a-z]+day)\b")
        return F.when(other, False).when(value.rlike(r"\. | \p{Lu}\p{Ll}+ \p{Lu}"), True)
    return F.lit(True)


def _vote(yes: Column, no: Column) -> Column:
    return F.when(yes, 1).when(no, -1).otherwise(0)


def _labelled(whole: Column, number: int, kind: Kind) -> Callable[[Column], Column]:
    """A function of a match: its span with the votes of the rule, the gazetteer and the words before it."""

    def label(s: Column) -> Column:
        before = F.substring(whole, F.greatest(F.lit(1), s.start - 29), F.least(s.start, F.lit(30)))
        valid = _rule(kind.name, s.value)
        votes = F.array(
            _vote(valid, ~valid),
            _vote(s.value.rlike(kind.known), F.lit(kind.name != "person")),
            _vote(before.rlike(kind.context), before.rlike(r"(?i)(version|isbn|order|no\.|#) *$")),
        )
        return F.struct(
            s.start.alias("start"), F.lit(number).alias("number"), s.end.alias("end"),
            F.lit(kind.name).alias("kind"), valid.alias("valid"), votes.alias("votes"),
        )

    return label


def propose_spans(docs: DataFrame, text: str = "text", into: str = "proposed") -> DataFrame:
    """``docs`` with ``into``: the spans that the patterns propose, with their labelers' votes, in text order."""
    whole = F.coalesce(F.col(text), F.lit(""))
    found = []
    for number, kind in enumerate(KINDS):
        column = f"_{kind.name}"
        some = F.contains(whole, F.lit(kind.hint)) if kind.hint else whole.rlike("[0-9][ -]?[0-9]")
        docs = docs.withColumn(column, F.when(some, find_matches(whole, kind.pattern)))
        found.append(F.coalesce(F.transform(column, _labelled(whole, number, kind)), F.array()))
    docs = docs.withColumn(into, F.array_sort(F.concat(*found)))
    return docs.drop(*(f"_{kind.name}" for kind in KINDS))


@dataclass(frozen=True)
class Model:
    """``reliability`` of each labeler, and the classifier's weights: one per kind, then one per labeler's vote."""

    reliability: list[float]
    kinds: dict[str, float]
    votes: list[float]


def fit_model(proposed: DataFrame, spans: str = "proposed", rounds: int = 50) -> Model:
    """Weigh the labelers by how they agree, then train the span classifier on the outcome.

    Without any proposed span the labelers count as equally reliable.
    """
    counts = proposed.select(F.explode(spans).alias("s")).groupBy("s.kind", "s.votes").count().collect()
    rows = sorted((r.kind, list(r.votes), r["count"]) for r in counts)  # at most 27 for each kind
    reliability, share = [0.9, 0.7, 0.7], defaultdict(lambda: 0.5)
    likely = [0.5] * len(rows)
    for _ in range(rounds):
        for i, (kind, votes, _n) in enumerate(rows):
            yes, no = share[kind], 1 - share[kind]
            for r, vote in zip(reliability, votes):
                yes *= r if vote > 0 else 1 - r if vote < 0 else 1
                no *= 1 - r if vote > 0 else r if vote < 0 else 1
            likely[i] = yes / (yes + no)
        for j in range(len(reliability)):
            cast = sum(n for _, v, n in rows if v[j])
            agreed = sum(n * (p if v[j] > 0 else 1 - p) for (_, v, n), p in zip(rows, likely) if v[j])
            reliability[j] = min(0.99, max(0.51, (agreed + 7) / (cast + 10)))
        for kind in {k for k, _, _ in rows}:
            total = sum(n for k, _, n in rows if k == kind)
            share[kind] = (sum(n * p for (k, _, n), p in zip(rows, likely) if k == kind) + 1) / (total + 2)

    # Logistic regression on the likelihoods, by gradient steps over the same counts.
    kinds, votes = {k.name: 0.0 for k in KINDS}, [1.0] * len(reliability)
    weight = {k: sum(n for x, _, n in rows if x == k) for k in kinds}
    for _ in range(20 * rounds):
        for (kind, v, n), p in zip(rows, likely):
            score = kinds[kind] + sum(w * x for w, x in zip(votes, v))
            step = 0.5 * n / weight[kind] * (p - 1 / (1 + math.exp(-max(-30.0, min(30.0, score)))))
            kinds[kind] += step
            votes = [w + step * x for w, x in zip(votes, v)]
    return Model(reliability, kinds, votes)


def classify_spans(proposed: DataFrame, model: Model, spans: str = "proposed", into: str = "personal") -> DataFrame:
    """``proposed`` with ``into``: kind, start and end of its personal data, by start, then by the order of kinds.

    Spans of the base kinds that fulfil their rule always stay; the classifier decides on those of other kinds.
    """
    weights = F.create_map(*(F.lit(x) for pair in model.kinds.items() for x in pair))

    def is_personal(s: Column) -> Column:
        score = F.element_at(weights, s.kind)
        for i, weight in enumerate(model.votes):
            score = score + weight * s.votes[i]
        return F.when(s.kind.isin(BASE_KINDS), s.valid).otherwise(score > 0)

    found = F.transform(F.filter(spans, is_personal), lambda s: F.struct(s.kind, s.start, s.end))
    return proposed.withColumn(into, found.cast(SPANS))
