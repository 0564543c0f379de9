"""Document fingerprints from terms of middling document frequency (I-Match).

Very frequent terms say little about a text and very rare ones are often
slips, so only terms within a band of document frequencies, the lexicon, are
kept. A text's distinct lexicon terms are sorted and hashed, once for each of
several random subsets of the lexicon. Two texts that differ in a few terms
still agree in the subsets without those terms.

Subsets come in families: the first family shares out the whole lexicon, each
later one a fourth of the terms before it. Long texts find subsets of few
terms in the later families, short texts in the first.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: The band: shares of all documents that a lexicon term occurs in.
LEAST_SHARE, MOST_SHARE = 0.002, 0.2
FAMILIES, SUBSETS = 4, 16
_DIGITS = 4
_EMPTY = "." * _DIGITS

WHITE_SPACE = r"[\x20\x09-\x0D]+"


def terms(text: Column) -> Column:
    """The hashes of a text's distinct lower-cased words."""
    words = F.split(F.lower(text), WHITE_SPACE)
    return F.array_distinct(F.transform(F.filter(words, lambda w: w != ""), lambda w: F.xxhash64(w)))


def lexicon(docs: DataFrame, least: float = LEAST_SHARE, most: float = MOST_SHARE) -> list[int]:
    """Hashes of the terms that occur in a share of ``least`` to ``most`` of all
    documents.

    However many documents there are, the result has at most
    (mean number of distinct terms of a document) / ``least`` entries, which is
    what makes it fit to be sent to every executor.
    """
    total = docs.count()
    found = (
        docs.select(F.explode(terms(F.col("text"))).alias("term"))
        .groupBy("term")
        .count()
        .where(F.col("count").between(least * total, most * total))
    )
    return [row.term for row in found.select("term").toLocalIterator()]


def fingerprint(text: Column, chosen: list[int]) -> Column:
    """FAMILIES * SUBSETS hashes of _DIGITS hex digits each; dots stand for a
    subset without terms of the text. A text without any term of the lexicon
    ``chosen`` is fingerprinted by all its terms; null counts as empty."""
    all_terms = terms(F.coalesce(text, F.lit("")))
    kept = _let(all_terms, lambda t: _let(F.filter(t, lambda x: x.isin(chosen)), lambda k: F.when(F.size(k) > 0, k).otherwise(t)))
    return _let(F.sort_array(kept), lambda k: _families(k, 0))


def likeness(a: Column, b: Column) -> Column:
    """0 to 1: the share of subsets that agree, in the family that shows most.

    Subsets empty on both sides don't count. A family counts as having at least
    half its subsets in use, or as many as the whole lexicon's family has, so
    that one chance agreement in a sparse family weighs little.
    """
    width = SUBSETS * _DIGITS

    def pieces(print_: Column, family: int) -> Column:
        return F.transform(
            F.sequence(F.lit(0), F.lit(SUBSETS - 1)),
            lambda n: F.substring(print_, n * _DIGITS + family * width + 1, F.lit(_DIGITS)),
        )

    def tally(family: int) -> Column:
        used = F.filter(F.arrays_zip(pieces(a, family).alias("a"), pieces(b, family).alias("b")), lambda p: (p.a != _EMPTY) | (p.b != _EMPTY))
        return _let(used, lambda u: F.struct(F.size(u).alias("used"), F.size(F.filter(u, lambda p: p.a == p.b)).alias("same")))

    tallies = F.array(*(tally(f) for f in range(FAMILIES)))
    shares = _let(
        tallies,
        lambda all_: F.array_max(
            F.transform(all_, lambda t: t.same / F.greatest(t.used, F.least(F.lit(SUBSETS // 2), all_[0].used), F.lit(1)))
        ),
    )
    return F.when(a == b, 1.0).otherwise(shares)


def _let(value: Column, body) -> Column:
    """``body`` of a value that is computed once, however often it is used."""
    return F.transform(F.array(value), body)[0]


def _families(kept: Column, family: int) -> Column:
    def digest(subset: Column) -> Column:
        code = F.lpad(F.lower(F.hex(F.xxhash64(subset).bitwiseAND(16**_DIGITS - 1))), _DIGITS, "0")
        return F.when(F.size(subset) == 0, _EMPTY).otherwise(code)

    number = lambda term: F.shiftright(term, 24 + 4 * family).bitwiseAND(SUBSETS - 1)
    subsets = F.transform(F.sequence(F.lit(0), F.lit(SUBSETS - 1)), lambda n: F.filter(kept, lambda t: number(t) == n))
    own = F.array_join(F.transform(subsets, digest), "")
    if family == FAMILIES - 1:
        return own
    fourth = F.filter(kept, lambda t: F.shiftright(t, 48 + 2 * family).bitwiseAND(3) == 0)
    return F.concat(own, _let(fourth, lambda k: _families(k, family + 1)))
