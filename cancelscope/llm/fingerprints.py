"""Document fingerprints that survive edits: I-Match over random lexicons, in DataFrame functions only.

The lexicon holds the terms within a band of inverse document frequency: words
of every other text say as little about a document as words of hardly any.  A
document keeps its distinct terms of the lexicon, sorted, and hashes those
that lie in each of several random subsets of the lexicon.  An edit changes
only the hashes of subsets that hold one of the changed terms, so equal hashes
tell how alike two documents are.
"""

from __future__ import annotations

import json
import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cancelscope.llm.columns import let

# Terms in 1 of 2,000 to 1 of 20 documents.  A document of n terms adds at most n / 2,000 of a term to the lexicon's size.
IDF_BAND = (math.log(20), math.log(2000))
SEPARATORS = r"[\x00-/:-@\[-`{-\x7F]+"
# The lexicon is a table of hashed places, one bit each, of fixed size.
PLACES = 1 << 22
# Subsets are drawn in chains, each a quarter of the one before, so that texts of any length have some with few terms.
CHAINS = 16
LINKS = 6
DIGITS = 4


def terms(text: Column) -> Column:
    """Hashes of the distinct lower-cased words of a text, in no order; null counts as empty."""
    words = F.array_remove(F.split(F.lower(F.coalesce(text, F.lit(""))), SEPARATORS), "")
    return F.array_distinct(F.transform(words, lambda word: F.xxhash64(word)))


def _place(term: Column) -> Column:
    return F.shiftrightunsigned(term, 65 - PLACES.bit_length())


def lexicon(docs: DataFrame, band: tuple[float, float] = IDF_BAND) -> Column:
    """The terms of all texts of ``docs`` whose inverse document frequency lies in ``band``, as a constant for ``fingerprint``.

    The frequency is the natural logarithm of all documents to those with the
    term.  Other columns are ignored, and an empty table has no terms.
    """
    total = docs.count()
    counted = docs.select(F.explode(terms(F.col("text"))).alias("term")).groupBy("term").agg(F.count("*").alias("n"))
    idf = F.log(F.lit(float(total)) / F.col("n"))
    kept = counted.where((idf >= band[0]) & (idf <= band[1])).select(_place(F.col("term")).alias("place"))
    rows = kept.groupBy(F.shiftright("place", 6).cast("int").alias("at")).agg(F.expr("bit_or(shiftleft(1L, cast(place & 63 as int)))").alias("bits"))
    table = [0] * (PLACES >> 6)
    for row in rows.collect():
        table[row["at"]] = row["bits"]
    return F.from_json(F.lit(json.dumps(table)), "array<bigint>")


def _digits(own: Column) -> Column:
    """Four hexadecimal digits for a sorted list of terms, zeros only for an empty one."""
    number = F.when(F.size(own) > 0, F.pmod(F.xxhash64(own), F.lit(16**DIGITS - 1)) + 1).otherwise(F.lit(0))
    return F.lower(F.lpad(F.hex(number), DIGITS, "0"))


def fingerprint(text: Column, known: Column) -> Column:
    """The fingerprint of a whole text: four hexadecimal digits per subset of the lexicon ``known``.

    They are zeros where the text has no term of the subset.  The first subset
    is the whole lexicon.  Equal texts have equal fingerprints, and a null text
    has that of an empty one.
    """

    def in_lexicon(term: Column) -> Column:
        return F.getbit(F.get(known, F.shiftright(_place(term), 6).cast("int")), _place(term).bitwiseAND(F.lit(63)).cast("int")) == 1

    def hashes(own: Column) -> Column:
        def chain(number: Column) -> Column:
            start = F.struct(F.transform(own, lambda term: F.xxhash64(term, number)).alias("left"), F.lit("").alias("digits"))

            def link(so_far: Column, mask: Column) -> Column:
                left = F.filter(so_far["left"], lambda term: term.bitwiseAND(mask) == 0)
                return let(left, lambda own: F.struct(own.alias("left"), F.concat(so_far["digits"], _digits(own)).alias("digits")))

            return F.aggregate(F.array(*[F.lit(4**n - 1).cast("long") for n in range(1, LINKS + 1)]), start, link, lambda end: end["digits"])

        return F.concat(_digits(own), F.array_join(F.transform(F.sequence(F.lit(1), F.lit(CHAINS)), chain), ""))

    return let(F.array_sort(F.filter(terms(text), in_lexicon)), hashes)


def likeness(left: Column, right: Column) -> Column:
    """How alike two fingerprints are, from 0 to 1.

    Each chain compares the hashes of its narrowest subset that either text
    has a term of, or of the whole lexicon if there is none; the likeness is
    the share of chains that find them equal.  So two texts without any term
    of the lexicon are alike.  A null fingerprint gives null.
    """
    width = DIGITS * LINKS

    def equal(number: Column) -> Column:
        own = [F.substring(side, DIGITS + number * width + 1, F.lit(width)) for side in (left, right)]
        # Subsets of a chain lie within each other, so the digits after the narrowest one with a term are zeros.
        end = F.greatest(*[F.length(F.rtrim(digits, F.lit("0"))) for digits in own])
        at = F.when(end == 0, 1).otherwise(DIGITS * (number * LINKS + F.ceil(end / DIGITS)) + 1).cast("int")
        return let(at, lambda at: F.substring(left, at, F.lit(DIGITS)) == F.substring(right, at, F.lit(DIGITS)))

    same = F.filter(F.sequence(F.lit(0), F.lit(CHAINS - 1)), equal)
    return F.when(left.isNotNull() & right.isNotNull(), F.size(same) / F.lit(float(CHAINS)))


def with_fingerprints(docs: DataFrame, known: Column | None = None) -> DataFrame:
    """``docs`` with ``fingerprint``, over the lexicon of all their texts unless another one is given.

    An existing column of that name is replaced; all rows stay, repeated ones too.
    """
    return docs.withColumn("fingerprint", fingerprint(F.col("text"), lexicon(docs) if known is None else known))
