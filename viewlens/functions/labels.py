"""Thumbnail label expressions: normalisation and lexicon sentiment.

Sentiment counts labels whose lower-cased text contains a positive or a
negative term as a substring.  A label counts at most once per side, may count
on both sides, and repeated labels count again, so "Ingredient" is positive
(it contains "red") and "Happy" is not (it does not contain "happiness").
The score is ``(pos - neg) / (pos + neg)`` and 0.0 when there are no hits,
when the list is missing, or when any element is null.
"""

from __future__ import annotations

from functools import reduce
from typing import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from viewlens.functions.counts import strip_ws

# Terms that make a label count as positive, matched as substrings of the lower-cased label.
POSITIVE_TERMS = ("happiness", "active", "toy", "red", "orange", "smile", "beautiful")
# Terms that make a label count as negative, matched the same way.
NEGATIVE_TERMS = ("electronic device", "mobile phone", "technology", "screenshot")


def normalize_label(c: Column) -> Column:
    """Trim white space and lower-case one label."""
    return F.lower(strip_ws(c))


def normalized_labels(labels: Column) -> Column:
    """Trimmed, lower-cased labels with null elements dropped (order and repeats kept)."""
    return F.transform(F.filter(labels, lambda x: x.isNotNull()), normalize_label)


def distinct_normalized_labels(labels: Column) -> Column:
    """Normalised labels, each once."""
    return F.array_distinct(normalized_labels(labels))


def _hits_any(label: Column, terms: Sequence[str]) -> Column:
    lowered = F.lower(label)
    return reduce(lambda a, b: a | b, [lowered.contains(t) for t in terms])


def lexicon_count(labels: Column, terms: Sequence[str]) -> Column:
    """Number of labels containing any of ``terms``; NULL when the list is NULL."""
    return F.size(F.filter(labels, lambda x: _hits_any(x, terms))).cast("int")


def has_null_label(labels: Column) -> Column:
    return F.exists(labels, lambda x: x.isNull())


def sentiment_score(
    labels: Column,
    positive: Sequence[str] = POSITIVE_TERMS,
    negative: Sequence[str] = NEGATIVE_TERMS,
) -> Column:
    """Lexicon sentiment in [-1, 1] of a label list, never NULL."""
    pos = lexicon_count(labels, positive)
    neg = lexicon_count(labels, negative)
    score = F.try_divide((pos - neg).cast("double"), (pos + neg).cast("double"))
    return (
        F.when(labels.isNull() | has_null_label(labels), F.lit(0.0))
        .otherwise(F.coalesce(score, F.lit(0.0)))
        .cast("double")
    )
