"""Parsing of free-text ages and bucketing into age bands for reports."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

Bands = Sequence[tuple[int, str]]

# Dashboard age bands as (inclusive lower bound, label) pairs.
AGE_BANDS: Bands = (
    (0, "Menor de 18"),
    (18, "De 18 a 25"),
    (26, "De 26 a 50"),
    (51, "Mayores a 51"),
)
CHILD_AGE_BANDS: Bands = (
    (0, "Menor de 6"),
    (7, "De 7 a 12"),
    (13, "De 13 a 18"),
    (19, "De 19 a 25"),
    (26, "De 26 a 50"),
    (51, "Mayores a 51"),
)
UNKNOWN_AGE = "Sin completar"


def age_in_years(text: Column) -> Column:
    """Parse plain digits as years and an age in months ("8 meses") as 0; otherwise return null."""
    return F.when(text.contains("mes"), 0).when(
        text.rlike(r"\A[0-9]+\z"), text.try_cast("int")
    )


def age_band(years: Column, bands: Bands = AGE_BANDS) -> Column:
    """Return the label of the band containing `years`, or `UNKNOWN_AGE` if none matches."""
    candidate_labels = [
        F.when(years >= min_age, label)
        for min_age, label in sorted(bands, reverse=True)
    ]
    return F.coalesce(*candidate_labels, F.lit(UNKNOWN_AGE))
