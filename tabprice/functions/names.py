"""Make-name normalisation for request forms, as a single column expression."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Canonical brand and the lower-case substrings (English and Hebrew) that identify it, in priority order:
# the first brand with any substring present in the lower-cased name wins.
BRAND_ALIASES = [
    ("Mazda", ["mazda", "מזדה", "מאזדה"]),
    ("Hyundai", ["hyundai", "יונדאי"]),
    ("Toyota", ["toyota", "טויוטה"]),
    ("Ford", ["ford", "פורד"]),
    ("Peugeot", ["peugeot", "פיגו", "פיג'ו"]),
    ("Kia", ["kia", "קאיה", "קיה"]),
]


def normalize_make(c: Column | str) -> Column:
    """Lower-case the name, map it to the first matching brand, else upper-case only its first character.

    Spaces are kept, so ``' bmw'`` stays ``' bmw'``; NULL stays NULL.
    """
    lowered = F.lower(F.col(c) if isinstance(c, str) else c)
    fallback = F.concat(F.upper(F.substring(lowered, 1, 1)), F.substring(lowered, 2, 1 << 30))
    result = None
    for brand, needles in BRAND_ALIASES:
        hit = None
        for needle in needles:
            cond = lowered.contains(needle)
            hit = cond if hit is None else (hit | cond)
        result = F.when(hit, F.lit(brand)) if result is None else result.when(hit, F.lit(brand))
    return result.otherwise(fallback)
