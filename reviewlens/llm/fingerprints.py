"""Document fingerprints: every shingle hash below a fixed fraction of the hash range.

Because the threshold is the same for every text, fingerprints of a small and a very large
text compare fairly, and the fingerprint of a collection is the union of its documents'.
"""

from __future__ import annotations

from pyspark.sql import Column, functions as F

SHINGLE_WORDS = 5
# One hash in so many is retained.
SCALE = 8
_LEAST = -(1 << 63)


def _below(hashes: Column, scale: int) -> Column:
    return F.filter(hashes, lambda h: h < _LEAST + (1 << 64) // scale)


def _retained(hashes: Column, scale: int) -> Column:
    below = _below(hashes, scale)
    return F.when(F.size(below) > 0, F.array_sort(F.array_distinct(below))).otherwise(
        F.filter(F.array(F.array_min(hashes)), lambda h: h.isNotNull()))


def sketch(text: Column, scale: int = SCALE, words: int = SHINGLE_WORDS) -> Column:
    """Sorted distinct hashes of the word shingles of ``text`` that lie below the threshold.

    A text with fewer words is one shingle. The smallest hash is always retained, so only a text
    without words (or null) has an empty sketch.
    """
    tokens = F.filter(F.split(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+"), lambda w: w != "")

    def hashes(found: Column) -> Column:
        last = F.greatest(F.size(found) - words, F.lit(0))
        return F.transform(F.sequence(F.lit(1), last + 1), lambda i: F.xxhash64(
            *(F.get(found, i + k - 1) for k in range(words))))

    # transform over a one-element array names an intermediate value once
    sketched = F.transform(F.array(tokens), lambda t: F.when(F.size(t) > 0, hashes(t)))
    return F.transform(sketched, lambda h: F.when(h.isNotNull(), _retained(h, scale)).otherwise(
        F.array().cast("array<bigint>")))[0]


def as_text(hashes: Column) -> Column:
    """A sketch as text: 16 hexadecimal digits for each hash."""
    return F.array_join(F.transform(hashes, lambda h: F.lpad(F.hex(h), 16, "0")), "")


def likeness(a: Column, b: Column) -> Column:
    """Estimated share of common shingles among all shingles of two texts; 1.0 for two empty ones."""
    common = F.size(F.array_intersect(a, b))
    total = F.size(a) + F.size(b) - common
    return F.when(total == 0, F.lit(1.0)).otherwise(common / total)


def containment(part: Column, whole: Column, scale: int = SCALE) -> Column:
    """Estimated share of the shingles of ``part`` that ``whole`` holds too; 1.0 for an empty part.

    Only hashes below the threshold tell, as a longer text retains no others. A short part may have
    none; its containment is unknown then, and null.
    """
    telling = _below(part, scale)
    return F.when(F.size(part) == 0, F.lit(1.0)).when(
        F.size(telling) > 0, F.size(F.array_intersect(telling, whole)) / F.size(telling))


def merged(a: Column, b: Column, scale: int = SCALE) -> Column:
    """The sketch of two texts taken as one collection."""
    return _retained(F.array_union(a, b), scale)
