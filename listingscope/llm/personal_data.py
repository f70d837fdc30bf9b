"""Finding personal data and credentials in documents, with SQL functions only.

E-mail addresses, IP addresses, payment cards and phone numbers that follow
their patterns are certain.  Looser candidates (phone numbers without a plus,
spelled-out addresses, long tokens that may be passwords or keys) are put to
three labelers that look at the span's format, at a list of known markers and
at the words before it.  Expectation-maximisation estimates from all votes how
reliable each labeler is.  A naive Bayes classifier, trained on the resulting
probabilities, then decides about each candidate from its votes and its shape.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import work_dir

KINDS = ["email", "ip", "card", "phone", "secret"]
# Starts that cannot begin a match are skipped, and nothing backtracks over long runs.
BASE_PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[ -]?+[0-9]){15,}+",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
LOOSE_PATTERNS = {
    "email": r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]++ ?(?:\(at\)|\[at\]) ?[A-Za-z0-9-]++(?: ?(?:\.|\(dot\)|\[dot\]) ?[A-Za-z0-9-]++)++",
    "phone": r"(?<![0-9(])\(?[0-9]{3}\)?[ .-][0-9]{3}[ .-][0-9]{4}(?![0-9-])",
    "secret": r"(?<![A-Za-z0-9_])(?=[0-9]*+[A-Za-z])(?=[A-Za-z_]*+[0-9]|[A-Z]{16})[A-Za-z0-9_]{16,}+",
}
#: What a text must contain for a pattern to be worth trying.
NEEDED = {"email": "@", "phone": r"\+"}
#: The formats in which candidates are usually written.
FORMATS = {
    "email": r"^[^ ]+ ?[\[(]at[\])] ?[^ ]+( ?[\[(]dot[\])] ?|\.)[a-z]{2,}$",
    "phone": r"^(\([2-9][0-9]{2}\) |[2-9][0-9]{2}[.-])[0-9]{3}[.-][0-9]{4}$",
    "secret": r"^([A-Z]{4}[A-Z0-9]{16}|[0-9a-f]{16,128}|[a-z]{2,4}_[A-Za-z0-9]{16,})$",
}
#: Beginnings of issued keys and endings of common mail domains.
MARKERS = r"^(AKIA|ASIA|ghp_|gho_|sk_|pk_|xox)|(com|net|org|edu|gov)$"
#: Words that announce personal data or credentials.
CUES = r"(?i)(passw|pwd|token|secret|key|phone|tel|call|fax|mail|contact|card|address)[a-z]*[\"' :=.]*$"
LABELERS = ["by_format", "by_marker", "by_context"]
ROUNDS = 30


def _matches(text: Column, pattern: str, kind: str, needed: str | None = None) -> Column:
    """Leftmost non-overlapping matches as structs of kind number, start, end (code points), text and what stands before."""
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    gaps = F.split(text, pattern, -1)
    empty = F.expr("named_struct('at', 0, 'spans', cast(array() as "
                   "array<struct<kind: int, start: int, end: int, found: string, before: string>>))")

    def add(state: Column, pair: Column) -> Column:
        start = state["at"] + F.length(pair["gap"])
        end = start + F.length(pair["found"])
        span = F.struct(F.lit(KINDS.index(kind)).alias("kind"), start.alias("start"), end.alias("end"),
                        pair["found"].alias("found"),
                        F.substring(pair["gap"], F.greatest(F.length(pair["gap"]) - 23, F.lit(1)), F.lit(24)).alias("before"))
        return F.struct(end.alias("at"), F.concat(state["spans"], F.array(span)).alias("spans"))

    pairs = F.zip_with(F.slice(gaps, 1, F.size(found)), found,
                       lambda gap, match: F.struct(gap.alias("gap"), match.alias("found")))
    spans = F.aggregate(pairs, empty, add)["spans"]
    return F.when(F.rlike(text, F.lit(needed or "[0-9]")) & F.rlike(text, F.lit(pattern)), spans).otherwise(empty["spans"])


def _digits(text: Column) -> Column:
    return F.regexp_replace(text, "[^0-9]", "")


def _passes_luhn(digits: Column) -> Column:
    def value(i: Column) -> Column:
        digit = F.substring(digits, -i, F.lit(1)).cast("int") * F.when(i % 2 == 0, 2).otherwise(1)
        return F.when(digit > 9, digit - 9).otherwise(digit)

    return F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), lambda total, i: total + value(i)) % 10 == 0


def _certain(text: Column) -> Column:
    """All base spans, by kind and start."""
    count = {
        "email": lambda span: F.lit(True),
        "ip": lambda span: F.rlike(span["found"], F.lit(
            r"^(?:0*+(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9]|(?<=0))(?:\.|$)){4}$")),
        "card": lambda span: F.length(_digits(span["found"])).between(16, 19) & _passes_luhn(_digits(span["found"])),
        "phone": lambda span: F.length(_digits(span["found"])).between(8, 15),
    }
    return F.concat(*(F.filter(_matches(text, pattern, kind, NEEDED.get(kind)), count[kind])
                      for kind, pattern in BASE_PATTERNS.items()))


def _labelled(documents: DataFrame) -> DataFrame:
    """One row per loose candidate, with the labelers' votes and shape features."""
    spans = documents.select("row", F.explode("loose").alias("span")).select("row", "span.*")
    follows_format = reduce(lambda a, b: a | b, (
        (F.col("kind") == KINDS.index(kind)) & F.rlike("found", F.lit(pattern)) for kind, pattern in FORMATS.items()))
    letters = F.length(F.regexp_replace("found", "[^A-Za-z]", ""))
    return spans.select(
        "row", "kind", "start", "end", follows_format.cast("int").alias("by_format"),
        F.rlike("found", F.lit(MARKERS)).cast("int").alias("by_marker"),
        F.rlike("before", F.lit(CUES)).cast("int").alias("by_context"),
        F.least(F.floor(F.length("found") / 8), F.lit(8)).cast("int").alias("length"),
        F.floor(4 * letters / F.length("found")).cast("int").alias("letters"))


def _labeler_model(labelled: DataFrame) -> DataFrame:
    """One row: the share of true spans and each labeler's rates of voting for true and for false ones.

    Only the eight vote patterns and their counts enter the iteration.  The
    first guess, that votes are right in four of five cases, keeps a tenth of
    the weight, so that "true" stays the side that labelers vote for.
    """
    votes = F.struct(*LABELERS, F.col("n").cast("double").alias("n"))
    patterns = (labelled.groupBy(*LABELERS).agg(F.count("*").alias("n"))
                .agg(F.collect_list(votes).alias("patterns")))
    start = F.struct(F.lit(0.5).alias("share"), *(F.lit(0.8).alias(f"{name}_true") for name in LABELERS),
                     *(F.lit(0.2).alias(f"{name}_false") for name in LABELERS))

    def step(model: Column, _: Column) -> Column:
        def total(weight) -> Column:
            return F.aggregate("patterns", F.lit(0.0), lambda acc, p: acc + p["n"] * weight(p))

        true = lambda p: probability(p, model)
        guess = 0.1 * total(lambda p: F.lit(1.0)) + 1
        rates = [((total(lambda p, y=y, name=name: y(p) * p[name]) + guess * prior) / (total(y) + guess)).alias(f"{name}_{side}")
                 for side, y, prior in (("true", true, 0.8), ("false", lambda p: 1 - true(p), 0.2)) for name in LABELERS]
        return F.struct(((total(true) + 1) / (total(lambda p: F.lit(1.0)) + 2)).alias("share"), *rates)

    return patterns.select(F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), start, step).alias("model"))


def probability(votes, model: Column) -> Column:
    """How likely a span with these votes is a true one."""
    def likelihood(side: str) -> Column:
        return reduce(lambda a, b: a * b, (
            F.when(votes[name] == 1, model[f"{name}_{side}"]).otherwise(1 - model[f"{name}_{side}"]) for name in LABELERS))

    true = model["share"] * likelihood("true")
    return true / (true + (1 - model["share"]) * likelihood("false"))


def _shape(name: str) -> Column:
    return F.concat(F.lit(f"{name} "), F.col(name).cast("string"))


FEATURES = ["kind", "length", "letters", *LABELERS]


def _accepted(labelled: DataFrame) -> DataFrame:
    """The loose candidates that the trained classifier takes for true ones."""
    found = _labeler_model(labelled).first()["model"]
    model = F.struct(*(F.lit(value).alias(name) for name, value in found.asDict().items()))
    votes = {name: F.col(name) for name in LABELERS}
    weighed = (labelled.withColumn("true", probability(votes, model))
               .withColumn("features", F.array(*map(_shape, FEATURES))))
    # A few rows: one for each value of each feature.
    sums = (weighed.select("true", F.explode("features").alias("feature")).groupBy("feature")
            .agg(F.sum("true").alias("true"), F.sum(1 - F.col("true")).alias("false")).collect())
    true = sum(row["true"] for row in sums) / len(FEATURES) + 1
    false = sum(row["false"] for row in sums) / len(FEATURES) + 1
    ratios = F.create_map(F.lit(""), F.lit(1.0), *(F.lit(x) for row in sums for x in (
        row["feature"], (row["true"] + 0.5) / true / ((row["false"] + 0.5) / false))))
    odds = F.aggregate("features", F.lit(true / false), lambda odds, feature: odds * ratios[feature])
    return weighed.filter(odds > 1)


def find_personal_data(docs: DataFrame) -> DataFrame:
    """``doc_id`` with the ``certain`` and the ``added`` spans of every document.

    Both are arrays of ``kind`` (a number of ``KINDS``), ``start`` and ``end``
    in code points, sorted in this order.  Added spans never overlap certain
    ones.  ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.
    Null texts count as empty; null ids and repeated rows keep rows of their own.
    """
    work_dir(docs.sparkSession)
    text = F.coalesce("text", F.lit(""))
    loose = F.concat(*(_matches(text, pattern, kind, {"email": r"[\[(]at"}.get(kind))
                       for kind, pattern in LOOSE_PATTERNS.items()))
    # Stored, so that the patterns run once and row numbers stay.
    documents = (docs.select("doc_id", F.monotonically_increasing_id().alias("row"),
                             _certain(text).alias("certain"), loose.alias("loose"))
                 .withColumn("loose", F.filter("loose", lambda a: ~F.exists(
                     "certain", lambda b: (a["start"] < b["end"]) & (b["start"] < a["end"]))))
                 .checkpoint())
    span = F.struct("kind", "start", "end")
    added = (_accepted(_labelled(documents)).groupBy("row")
             .agg(F.array_sort(F.collect_list(span)).alias("added")))
    plain = F.transform("certain", lambda s: F.struct(s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end")))
    return (documents.select("row", "doc_id", F.array_sort(plain).alias("certain"))
            .join(added, "row", "left")
            .select("doc_id", "certain", F.coalesce("added", F.filter("certain", lambda _: F.lit(False))).alias("added")))


def spans_as_text(spans: Column) -> Column:
    """``kind:start:end`` of each span, comma-joined."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", names[s["kind"]], s["start"], s["end"])), ",")
