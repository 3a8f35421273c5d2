"""Fingerprints of texts that keep every word-run hash below a fixed threshold, and the smallest ones in any case.

The share of hashes below the threshold is the same for every text, so
fingerprints of texts of very different lengths can be compared and merged: how
much of the smaller one is in the larger estimates how much of the smaller text
is. Short texts have few hashes there; the smallest ones tell them apart and
compare them with each other. Next to a long text, a short one still counts with
its hashes below the threshold only, which may be few or none.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: One of so many hashes is kept.
ONE_IN = 8
#: So many of the smallest hashes are kept even if they are above the threshold.
LEAST = 32


def _threshold(one_in: int) -> int:
    return -(1 << 63) + (1 << 64) // one_in


def _kept(hashes: Column, one_in: int) -> Column:
    """Those of sorted distinct hashes that a fingerprint holds."""
    return F.filter(hashes, lambda h, i: (h < F.lit(_threshold(one_in))) | (i < LEAST))


def sketch(text: Column, width: int = 5, one_in: int = ONE_IN) -> Column:
    """Sorted distinct hashes of the text's runs of ``width`` words: those below the threshold and the ``LEAST`` smallest.

    Words are lower-cased runs of non-blank characters. A text with fewer words
    has one run of them all. Null and texts without words give an empty array.
    """
    words = F.filter(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[\x20\x09-\x0D]+"), lambda w: w != "")
    hashes = F.transform(words, lambda w: F.xxhash64(w))

    def runs(h: Column) -> Column:
        at = F.sequence(F.lit(1), F.greatest(F.size(h) - width + 1, F.lit(1)))
        return F.transform(at, lambda i: F.xxhash64(F.slice(h, i, width)))

    # a one-element array binds the hashes, which are used several times
    found = F.flatten(F.transform(F.array(hashes), runs))
    return F.when(F.size(words) > 0, _kept(F.sort_array(F.array_distinct(found)), one_in)).otherwise(F.array().cast("array<bigint>"))


def merged(a: Column, b: Column, one_in: int = ONE_IN) -> Column:
    """The fingerprint of two texts together (without runs across their border)."""
    return _kept(F.sort_array(F.array_union(a, b)), one_in)


def containment(a: Column, b: Column, one_in: int = ONE_IN) -> Column:
    """The estimated share of the smaller text's word runs that the larger has, 0 to 1; 0 if either has no hash to compare."""
    # up to here a fingerprint has all hashes of its text; one with fewer than LEAST is complete
    bound = lambda x: F.when(F.size(x) < LEAST, F.lit((1 << 63) - 1)).otherwise(F.greatest(F.array_max(x), F.lit(_threshold(one_in) - 1)))

    def share(common: Column) -> Column:
        least = F.least(*(F.size(F.filter(x, lambda h: h <= common)) for x in (a, b)))
        both = F.size(F.filter(F.array_intersect(a, b), lambda h: h <= common))
        return F.when(least > 0, both / least).otherwise(F.lit(0.0))

    # a one-element array binds the bound, which is used for every hash
    return F.element_at(F.transform(F.array(F.least(bound(a), bound(b))), share), 1)


def as_text(fingerprint: Column) -> Column:
    """The fingerprint's hashes in hexadecimal, one after another."""
    return F.array_join(F.transform(fingerprint, lambda h: F.lpad(F.hex(h), 16, "0")), "")
