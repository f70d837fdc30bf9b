"""Fingerprints of documents that survive edits, made with SQL functions only.

Common words such as "the" or "de" stand all over natural text but rarely in
menus and lists.  Each of them anchors a signature: the next content words
after it.  A document's fingerprint is the set of its signatures.  Two
fingerprints are compared by the share of signatures they have in common.
Sets whose sizes are too far apart for that share are told apart by their
length class alone.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: The most common function words of English, German, French and Spanish.
ANCHORS = """
    the of and to a in is that it for was on with as be by this are at from
    der die das und den von zu mit sich des auf für nicht ein eine ist im dem er es
    de la le les et du un une en que est pour dans par qui au il sur avec
    el los las y se del por con su para una lo como al
""".split()
#: Fingerprints less alike than this count as unlike.
LEAST = 0.1


def add_signatures(rows: DataFrame, text: str = "text", name: str = "signatures",
                   anchors: Sequence[str] = ANCHORS, chain: int = 2) -> DataFrame:
    """The rows with column ``name``: hashes of the signatures in column ``text``, distinct and sorted.

    A signature is a chain of ``chain`` content words after an anchor, with
    anchors in between left out, whatever the case and punctuation.  In a text
    without any, every word is an anchor; one that is too short for a chain has
    itself as its only signature.  Null counts as empty.  Equal texts have
    equal signatures.  A column of that name is replaced; others stay.
    """
    own, words, marked, found, every = (f"_{name}_{part}" for part in ("text", "words", "marked", "found", "every"))
    content = r"[^ ^]+"
    after_anchor = r"\^ (?=(" + r"\^* ".join([content] * chain) + "))"
    after_any = " (?=(" + " ".join([content] * chain) + "))"
    anchor = " (?:" + "|".join(anchors) + ")(?= )"
    # Each step is a column of its own, so that it is worked out once.
    return (rows.withColumn(own, F.coalesce(text, F.lit("")))
            .withColumn(words, F.regexp_replace(F.concat(F.lit(" "), F.lower(own), F.lit(" ")), r"[^\p{L}\p{M}\p{N}]+", " "))
            .withColumn(marked, F.regexp_replace(words, anchor, "^"))
            .withColumn(found, F.regexp_extract_all(marked, F.lit(after_anchor), F.lit(1)))
            .withColumn(every, F.when(F.size(found) == 0, F.regexp_extract_all(words, F.lit(after_any), F.lit(1))))
            .withColumn(name, F.when(F.size(found) > 0, F.col(found)).when(F.size(every) > 0, F.col(every))
                        .otherwise(F.array(own)))
            .withColumn(name, F.sort_array(F.array_distinct(F.transform(
                name, lambda signature: F.xxhash64(F.translate(signature, "^", "")).bitwiseAND(F.lit(0xFFFFFFFF))))))
            .drop(own, words, marked, found, every))


def length_class(signatures: Column, least: float = LEAST) -> Column:
    """A number for the set's size; sets at least ``least`` alike are in the same class or in neighbouring ones."""
    return F.floor(F.log(F.size(signatures)) / -math.log(least) + 1e-9).cast("int")


def likeness(a: Column, b: Column, least: float = LEAST) -> Column:
    """Shared signatures as a share of all signatures of the two sets; 0 below ``least``.

    Only sets in the same or neighbouring length classes, and with sizes that
    allow ``least``, are compared signature by signature.
    """
    near = F.abs(length_class(a, least) - length_class(b, least)) <= 1
    possible = F.least(F.size(a), F.size(b)) >= least * F.greatest(F.size(a), F.size(b))
    shared = F.size(F.array_intersect(a, b))
    share = shared / (F.size(a) + F.size(b) - shared)
    return F.when(near & possible & (share >= least), share).otherwise(0.0)


def fingerprint(signatures: Column) -> Column:
    """The signatures as one string of eight hexadecimal digits each."""
    return F.array_join(F.transform(signatures, lambda signature: F.lpad(F.lower(F.hex(signature)), 8, "0")), "")
