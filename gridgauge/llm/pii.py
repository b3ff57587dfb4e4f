"""Finding and masking personal data, in built-in functions only.

Four strict rules find what is certain. Generous searches propose more candidates, on which the
labelers of ``pii_labelers`` vote. One aggregate counts the combinations of votes in the whole
corpus; ``weak_supervision`` turns those counts into the weights of a span classifier, which then
runs as a column expression.
"""

from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    concat,
    inline_outer,
    length,
    lit,
    regexp_replace,
    reverse,
    split,
    struct,
    transform,
    when,
    zip_with,
)

from gridgauge.functions.reuse import built_once
from gridgauge.llm import spans, weak_supervision
from gridgauge.llm.odds import logit
from gridgauge.llm.pii_labelers import FAMILIES, LabelingFunction
from gridgauge.llm.spans import SpanPattern, bind
from gridgauge.llm.tables import select_id_and_text

MIN_PII_PROBABILITY = 0.6

# Possessive repeats, and starting only where a run starts, keep these linear on very long runs.
_RULES = {
    "email": SpanPattern(
        r"(?:\G|(?<![\w.%+-]))[\w.%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        marks="@",
    ),
    "ip": SpanPattern(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}"),
    "card": SpanPattern(r"[0-9](?:[ -]?[0-9]){15,}+"),
    "phone": SpanPattern(r"\+[0-9][ ().0-9-]+[0-9]", marks="+"),
}
RULE_KINDS = tuple(_RULES)
KINDS = (*RULE_KINDS, *FAMILIES)

# What the classifier sees of a span beside the votes: the part looked at, and a pattern.
_FEATURE_PATTERNS = (
    ("value", r"^.{14}"),
    ("value", r" .* "),
    ("value", r"[().-]"),
    ("before", r"(?:^|\n|[.!?] )\z"),
    ("before", r": ?\z"),
    ("after", r"^(?:[.,;\n]|\z)"),
)


@dataclass(frozen=True)
class SpanClassifier:
    """Per kind of candidate: the estimated accuracy of each labeler, and the logistic weights."""

    accuracies: Mapping[str, Mapping[str, float]]
    weights: Mapping[str, list[float]]

    @classmethod
    def fit(cls, documents: DataFrame) -> "SpanClassifier":
        """Learn from every candidate in every ``text``. Without any, the prior beliefs remain."""
        candidates = documents.select(inline_outer(_find_candidate_spans("text")))
        # Per kind at most 3 ** labelers * 2 ** traits rows, whatever the size of the corpus.
        tallies = sorted(
            candidates.dropna().groupBy("kind", "votes", "traits").count().collect()
        )
        accuracies, weights = {}, {}
        for kind, family in FAMILIES.items():
            rows = [row for row in tallies if row.kind == kind]
            votes = np.array([row.votes for row in rows], float).reshape(
                -1, len(family.labelers)
            )
            traits = np.array([row.traits for row in rows], float).reshape(
                -1, len(_FEATURE_PATTERNS)
            )
            counts = np.array([row["count"] for row in rows], float)
            estimates = weak_supervision.estimate_accuracies(votes, counts)
            accuracies[kind] = dict(
                zip((one.name for one in family.labelers), estimates.tolist())
            )
            fitted = weak_supervision.fit_classifier(votes, traits, counts, estimates)
            weights[kind] = fitted.tolist()
        return cls(accuracies, weights)

    def margin(self, candidate: Column) -> Column:
        """The log-odds that a candidate is personal data."""
        inputs = concat(
            array(lit(True)),
            transform(candidate["votes"], lambda vote: vote > 0),
            transform(candidate["votes"], lambda vote: vote < 0),
            candidate["traits"],
        )
        own = spans.switch_on_kind(
            candidate["kind"], {k: lit(w) for k, w in self.weights.items()}
        )
        terms = zip_with(inputs, own, lambda is_on, weight: is_on.cast("int") * weight)
        return aggregate(terms, lit(0.0), lambda total, term: total + term)


def find_pii(
    documents: DataFrame, classifier: SpanClassifier | None = None
) -> DataFrame:
    """Per row, ``doc_id`` and the ``spans`` of its whole text, by ``KINDS`` and then by start.

    The rules find e-mail addresses, IPv4 addresses, card numbers of 16 to 19 digits that pass the
    Luhn check, and international phone numbers. The classifier, by default fitted to these same
    documents, only adds to them. A null or empty text has no span.
    """
    documents = select_id_and_text(documents)
    found = _detect_spans("text", classifier or SpanClassifier.fit(documents))
    return documents.select(
        "doc_id", spans.sort_spans(found, KINDS, "kind", "start").alias("spans")
    )


def mask_pii(
    documents: DataFrame, classifier: SpanClassifier | None = None
) -> DataFrame:
    """All rows and columns, with ``[KIND]`` for each span in ``text``. A null text stays null."""
    found = _detect_spans("text", classifier or SpanClassifier.fit(documents))
    return documents.withColumn("text", spans.mask_spans(col("text"), found))


def _detect_spans(text: str, classifier: SpanClassifier) -> Column:
    """All spans by start. A candidate in the very place of a rule's span is not repeated."""
    least = float(logit(MIN_PII_PROBABILITY))
    accepted = F.filter(
        _find_candidate_spans(text),
        lambda candidate: classifier.margin(candidate) >= least,
    )
    found = concat(_find_rule_spans(text), spans.sort_spans(accepted, KINDS))
    return spans.drop_adjacent_duplicates(
        spans.sort_spans(found, KINDS, "start", "end", "kind"), "start", "end"
    )


@built_once
def _find_rule_spans(text: str) -> Column:
    def holds(match: Column) -> Column:
        digits = regexp_replace(match["value"], "[^0-9]", "")
        tests = {
            "email": lit(True),
            "ip": match["value"].rlike(
                r"^(?:0*+(?:25[0-5]|2[0-4]\d|1\d\d|\d{0,2})(?:\.|$)){4}$"
            ),
            "card": (length(digits) <= 19)
            & bind(split(reverse(digits), ""), _passes_luhn),
            "phone": length(digits).between(8, 15),
        }
        return spans.switch_on_kind(match["kind"], tests)

    return spans.sort_spans(
        F.filter(spans.find_matches(col(text), _RULES), holds), KINDS
    )


def _passes_luhn(digits_from_right: Column) -> Column:
    weighted = transform(
        digits_from_right, lambda digit, i: digit.cast("int") * (1 + i % 2)
    )
    total = aggregate(
        weighted, lit(0), lambda sofar, n: sofar + when(n > 9, n - 9).otherwise(n)
    )
    return total % 10 == 0


@built_once
def _find_candidate_spans(text: str) -> Column:
    """The spans that may be personal data, each with its ``votes`` and ``traits``."""

    def vote(match: Column, labeler: LabelingFunction) -> Column:
        seen = match[labeler.looks_at]
        accepts = seen.rlike(labeler.accepts)
        rejects = seen.rlike(labeler.rejects)
        return when(accepts, 1).when(rejects, -1).otherwise(0)

    def judged(match: Column) -> Column:
        votes = {
            kind: array(*(vote(match, labeler) for labeler in family.labelers))
            for kind, family in FAMILIES.items()
        }
        return struct(
            *(match[name].alias(name) for name in ("kind", "start", "end")),
            spans.switch_on_kind(match["kind"], votes).alias("votes"),
            array(
                *(match[part].rlike(pattern) for part, pattern in _FEATURE_PATTERNS)
            ).alias("traits"),
        )

    searches = {kind: family.search for kind, family in FAMILIES.items()}
    return transform(spans.find_matches(col(text), searches), judged)
