"""Conversions between sentiment labels, numeric codes and class probabilities."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import array_max, array_position, get, lit, nullif

from marketmood.schemas import LABELS


def decode_label(code: Column, labels: Sequence[str] = LABELS) -> Column:
    """Return the label at zero-based index ``code``, or null if it is out of range."""
    return get(lit(list(labels)), code)


def encode_label(label: Column, labels: Sequence[str] = LABELS) -> Column:
    """Return the zero-based index of a label, or null if there is no exact match."""
    return (nullif(array_position(lit(list(labels)), label), lit(0)) - 1).cast("int")


def label_polarity(label: Column) -> Column:
    """Map negative, neutral and positive to -1, 0 and 1, and any other value to null."""
    return encode_label(label) - 1


def most_probable_label(probabilities: Column) -> Column:
    """Return the label with the highest probability. Ties resolve to the first label."""
    return decode_label(
        (array_position(probabilities, array_max(probabilities)) - 1).cast("int")
    )


def probability_columns(
    probabilities: Column, prefix: str = "sentiment_prob_"
) -> list[Column]:
    """Split a probability array into one named column per class."""
    return [
        probabilities[code].alias(f"{prefix}{label}")
        for code, label in enumerate(LABELS)
    ]
