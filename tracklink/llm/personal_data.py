"""Personal data in texts: validated formats plus look-alikes chosen by boosted trees.

Generous generators propose everything shaped like an address or a number, even
if spans overlap.  Boosted trees learn from the format of a candidate and
the words before it to tell personal data from ordinary numbers and names.
Their examples are the validated items of the corpus, the same items with
typing errors, and ordinary codes, dates and amounts.  A mistyped card number
or a phone number without its plus sign is so found by its looks.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tracklink.llm.spans import as_spans, count_of, listed, matches
from tracklink.llm.storage import stored

# Possessive repeats and the checks of the character before keep long runs linear.
EMAIL = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}"
CARD = r"(?<![0-9])[0-9](?:[ -]?+[0-9]){11,}+"
PHONE = r"\+[0-9][ ().0-9-]+[0-9]"
KINDS = ("email", "ip", "card", "phone")
_BYTE = r"0*+(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9][0-9]?)?"

GENERATORS = (
    ("@|[(\\[]at[)\\]]", r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]++ ?(?:@|\(at\)|\[at\]) ?[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)*+"),
    (r"[0-9][0-9 ().-]{5}", r"(?<![A-Za-z0-9])\+?+\(?+[0-9](?:[ ().-]{0,2}+[0-9]){6,}+(?![A-Za-z0-9])"),
)
CONTEXT_CHARS = 24
CONTEXT = {
    "said_phone": r"(?i)phone|call|mobile|tel\b|fax",
    "said_mail": r"(?i)mail|contact|write|reach",
    "said_card": r"(?i)card|visa|credit|pay",
    "said_host": r"(?i)\bip\b|host|server|address",
    "said_code": r"(?i)code|order|isbn|version|number|total",
}
#: Lead-in and text of personal data, made up; they start the training where the corpus has no such kind.
PERSONAL = (
    ("mail ", "a.name@mail.example.org"), ("", "name@example.com"), ("card ", "4000 0000 0000 0002"), ("", "4000000000000002"),
    ("call ", "+1 (202) 555-0143"), ("", "+31 20 555 0143"), ("host ", "192.0.2.44"), ("", "198.51.100.207"),
)
#: Lead-in and text of what the generators propose as well but is nobody's data; up to two digits are added to each.
ORDINARY = (
    ("order ", "7310529"), ("number ", "2024000731"), ("", "1715939"), ("code ", "00417-2291-3"), ("isbn ", "978-3-16-148410-0"),
    ("", "2024-05-17"), ("", "17.05.2024"), ("on ", "2024-05-17 10"), ("total ", "1.234.567"), ("", "3.14159265"),
    ("version ", "2024.5.17.1"), ("", "1998-2004"), ("", "1 200 000"), ("", "10000000000000000000000"),
    ("", "3 @ 4"), ("version ", "lib@4.17"), ("", "noon @ home"), ("", "user@host"),
)
FORMAT = ("chars", "digits", "groups", "dots", "dashes", "spaces", "brackets", "letters", "plus", "at_sign")


def _digits(hit: Column) -> Column:
    return F.regexp_replace(hit, "[^0-9]", "")


def _luhn(digits: Column) -> Column:
    """Whether the check digit fits: every second digit from the right counts double, less 9 above 9."""
    values = F.transform(F.split(F.reverse(digits), ""), lambda d, k: F.when(k % 2 == 0, d.cast("int")).otherwise(
        2 * d.cast("int") - F.when(d.cast("int") > 4, 9).otherwise(0)))
    return F.aggregate(values, F.lit(0), lambda total, value: total + value) % 10 == 0


def _base_spans(text: Column) -> Column:
    none = F.array().cast("array<struct<start:int,end:int,hit:string>>")

    def search(pattern: str, needed: Column) -> Column:
        return F.when(needed, matches(text, pattern)).otherwise(none)

    def size(match: Column) -> Column:
        return F.length(_digits(match["hit"]))

    found = (
        search(EMAIL, text.contains("@")),
        F.filter(search(IP, text.rlike(IP)), lambda m: m["hit"].rlike(rf"^{_BYTE}(?:\.{_BYTE}){{3}}$")),
        F.filter(search(CARD, text.rlike(CARD)), lambda m: (size(m) <= 19) & _luhn(_digits(m["hit"]))),
        F.filter(search(PHONE, text.contains("+")), lambda m: size(m).between(9, 15)),
    )
    return F.sort_array(F.concat(*[as_spans(m, kind, rank) for rank, (kind, m) in enumerate(zip(KINDS, found, strict=True))]))


def _candidates(text: Column) -> Column:
    """Proposed spans of all generators with the text before them."""
    none = F.array().cast("array<struct<start:int,end:int,hit:string,before:string>>")
    proposed = [
        F.when(text.rlike(needed), F.transform(matches(text, pattern), lambda m: F.struct(
            m["start"].alias("start"), m["end"].alias("end"), m["hit"].alias("hit"),
            text.substr(F.greatest(m["start"] - CONTEXT_CHARS, F.lit(0)) + 1, F.least(m["start"], F.lit(CONTEXT_CHARS))).alias("before"),
        ))).otherwise(none)
        for needed, pattern in GENERATORS
    ]
    return F.concat(*proposed)


def _features(candidates: DataFrame) -> DataFrame:
    """Numbers that describe the format of a candidate and the words before it."""
    hit = F.col("hit")

    def count(pattern: str) -> Column:
        return F.regexp_count(hit, F.lit(pattern)).cast("double")

    formats = (
        F.length(hit).cast("double"), count("[0-9]"), count("[0-9]+"), count(r"\."), count("-"), count(" "),
        count(r"[()\[\]]"), count("[A-Za-z]"), count(r"^\+"), count("@"),
    )
    return candidates.withColumns(
        dict(zip(FORMAT, formats, strict=True)) | {name: F.col("before").rlike(p).cast("double") for name, p in CONTEXT.items()}
    )


def _mistyped(hit: Column) -> Column:
    """The same data as people mistype or disguise it, so that its format check refuses it."""
    way = F.pmod(F.xxhash64(hit), F.lit(3))
    return (
        F.when(hit.contains("@") & (way == 0), F.replace(hit, F.lit("@"), F.lit(" (at) ")))
        .when(hit.contains("@") & (way == 1), F.replace(hit, F.lit("@"), F.lit(" @ ")))
        .when(hit.contains("@"), F.replace(hit, F.lit("@"), F.lit("[at]")))
        .when(hit.startswith("+"), F.regexp_replace(hit, r"^\+", ""))
        .when(way == 0, F.regexp_replace(hit, "[0-9]$", ""))
        .otherwise(hit)  # a wrong digit does not change the format
    )


def _pairs(examples: tuple[tuple[str, str], ...]) -> Column:
    return F.array(*[F.struct(F.lit(before).alias("before"), F.lit(hit).alias("hit")) for before, hit in examples])


def _examples(known: DataFrame) -> DataFrame:
    """Labelled examples: each known item, the item mistyped, and two ordinary texts, every fifth group held back."""
    def ordinary(salt: int) -> Column:
        draw = F.xxhash64("hit", "before", F.lit(salt))
        chosen = F.get(_pairs(ORDINARY), F.pmod(draw, F.lit(len(ORDINARY))).cast("int"))
        more = F.substring(F.lit("58"), F.lit(1), F.pmod(F.shiftright(draw, 20), F.lit(3)).cast("int"))
        return F.struct(F.concat(chosen["hit"], more).alias("hit"), chosen["before"].alias("before"), F.lit(0.0).alias("label"))

    def personal(hit: Column) -> Column:
        return F.struct(hit.alias("hit"), F.col("before"), F.lit(1.0).alias("label"))

    groups = F.array(personal(F.col("hit")), personal(_mistyped(F.col("hit"))), ordinary(1), ordinary(2))
    held = F.pmod(F.xxhash64("before", "hit"), F.lit(5)) == 0
    return known.select(held.alias("held"), F.explode(groups).alias("e")).select("held", "e.*")


def _chosen(candidates: DataFrame, precision: float) -> DataFrame:
    """Candidates outside the base spans whose score reaches the calibrated threshold.

    The trees learn from all validated items.  Examples that look the same are
    one row with their number as weight, so the training data grows with the
    variety of formats, not with the number of items.  The threshold is the
    lowest score, 0.5 at least, above which ``precision`` of the examples held
    back are personal data.
    """
    known = candidates.where("label = 1").select("before", "hit")
    made_up = candidates.sparkSession.range(1).select(F.inline(_pairs(PERSONAL)))
    examples = _examples(known).unionByName(_examples(made_up).withColumn("held", F.lit(False)))
    looks = _features(examples).groupBy("held", "label", *FORMAT, *CONTEXT).agg(F.count(F.lit(1)).cast("double").alias("weight"))
    looks = stored(looks, "personal-examples")
    model = Pipeline(stages=[
        VectorAssembler(inputCols=[*FORMAT, *CONTEXT], outputCol="features"),
        GBTClassifier(maxIter=10, maxDepth=4, seed=1, labelCol="label", weightCol="weight"),
    ]).fit(looks.where("NOT held"))
    score = F.round(vector_to_array("probability")[1], 3)
    ranks = model.transform(looks.where("held")).groupBy(score.alias("score")).agg(
        F.sum(F.col("label") * F.col("weight")).alias("right"), F.sum("weight").alias("n")
    ).orderBy(F.desc("score")).collect()  # at most 1001 rounded scores
    right = total = 0.0
    threshold = 0.5 if not ranks else 1.0
    for rank in ranks:
        right, total = right + rank["right"], total + rank["n"]
        if right / total >= precision:
            threshold = rank["score"]
    return model.transform(_features(candidates.where("label = 0"))).where(score >= max(threshold, 0.5))


def find_personal_data(documents: DataFrame, precision: float = 0.95) -> DataFrame:
    """``doc_id``, ``base`` and ``spans`` of every row of ``documents``.

    ``base`` holds e-mail addresses, IPv4 addresses, payment card numbers with
    a right check digit and international phone numbers.  ``spans`` adds
    candidates of kind ``alike`` that overlap none of them and that the trees
    take for personal data, whatever the number of documents.  Spans are ``(start, rank, end, kind)``
    in characters of the whole text, sorted by start; added ones may overlap
    each other.  Null and empty texts have none, repeated rows are searched
    each, other columns are ignored.
    """
    text = F.col("_text")
    located = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("_text")).select(
        "doc_id", _base_spans(text).alias("base"), _candidates(text).alias("candidates")
    )
    located = stored(located.withColumn("row", F.monotonically_increasing_id()), "personal-places")
    within = F.exists("base", lambda s: (s["start"] < F.col("c.end")) & (F.col("c.start") < s["end"]))
    candidates = located.select("row", "base", F.explode("candidates").alias("c")).select(
        "row", "c.start", "c.end", "c.hit", "c.before", within.cast("double").alias("label")
    )
    chosen = _chosen(candidates, precision)
    more = chosen.groupBy("row").agg(F.collect_set(
        F.struct("start", F.lit(len(KINDS)).alias("rank"), "end", F.lit("alike").alias("kind"))
    ).alias("more"))
    spans = F.when(F.col("more").isNull(), F.col("base")).otherwise(F.sort_array(F.concat("base", "more")))
    return located.join(more, "row", "left").select("doc_id", "base", spans.alias("spans"))


def personal_data_digests(documents: DataFrame) -> DataFrame:
    """Counts of the base kinds, a digest of the base spans and the list of all spans per document."""
    counts = [count_of(F.col("base"), kind).alias(f"n_{kind}") for kind in KINDS]
    return find_personal_data(documents).select(
        "doc_id", *counts, F.sha2(listed(F.col("base")), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans")
    )
