"""Secrets in texts: fixed credential patterns plus strings that look random.

Long tokens are tested for randomness in the alphabet of their likely
encoding: a chi-squared test of uniform use, a runs test around the middle of
the alphabet and a test of serial correlation.  Prose and identifiers fail
at least one of them.  Because short tokens can pass by luck and long ones fail
by luck, tokens are judged within bands of equal length, where the
Benjamini-Hochberg rule sets the level at which randomness is given up.  What
still passes counts as a secret.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tracklink.llm.spans import apart_from, as_spans, count_of, listed, matches
from tracklink.llm.storage import stored

ASSIGNMENT = r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS_KEY = r"AKIA[A-Z0-9]{16,}"
HEX_STRING = r"[0-9a-f]{24,}"
TOKEN = r"[A-Za-z0-9+/_-]{24,}+"
KINDS = ("assign", "access", "hex")
#: Alphabets in the order in which they are tried, and the characters of each.
ENCODINGS = (
    (r"^[0-9]+$", "0123456789"),
    (r"^[0-9a-f]+$", "0123456789abcdef"),
    (r"^[0-9A-F]+$", "0123456789ABCDEF"),
    (r"^[A-Z2-7]+$", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"),
    (r"^[A-Za-z0-9+/]+$", "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/"),
    (r"", "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789-_"),
)
STEPS_PER_DECADE = 4
LOWEST_STEP = 40


def _upper_tail(z: Column) -> Column:
    """Probability that a standard normal value exceeds ``z`` (logistic approximation)."""
    return 1 / (1 + F.exp(1.5976 * z + 0.07056 * z * z * z))


def randomness(token: Column) -> Column:
    """Smallest of the three test probabilities, times three, if the token were random."""
    def tests(alphabet: str) -> Column:
        size = len(alphabet)
        n = F.length(token).cast("double")
        codes = F.transform(F.split(token, ""), lambda c: F.instr(F.lit(alphabet), c).cast("double") - (size + 1) / 2)

        def squares(one: str) -> Column:
            count = n - F.length(F.replace(token, F.lit(one), F.lit("")))
            return count * count

        freedom = size - 1
        chi = reduce(Column.__add__, map(squares, alphabet)) * size / n - n
        uniform = (F.pow(F.greatest(chi, F.lit(0.0)) / freedom, F.lit(1 / 3)) - (1 - 2 / (9 * freedom))) / (2 / (9 * freedom)) ** 0.5
        pairs = F.zip_with(F.slice(codes, F.lit(1), F.length(token) - 1), F.slice(codes, F.lit(2), F.length(token) - 1),
                           lambda a, b: F.struct((a * b).alias("product"), (F.signum(a) != F.signum(b)).cast("double").alias("turn")))
        variance = (size * size - 1) / 12
        total = F.aggregate(pairs, F.struct(F.lit(0.0).alias("product"), F.lit(0.0).alias("turn")), lambda s, p: F.struct(
            (s["product"] + p["product"]).alias("product"), (s["turn"] + p["turn"]).alias("turn")))
        serial = F.abs(total["product"]) / (variance * F.sqrt(n - 1))
        runs = F.abs(total["turn"] - (n - 1) / 2) / (F.sqrt(n - 1) / 2)
        return 3 * F.least(_upper_tail(uniform), 2 * _upper_tail(serial), 2 * _upper_tail(runs))

    choice = tests(ENCODINGS[-1][1])
    for pattern, alphabet in reversed(ENCODINGS[:-1]):
        choice = F.when(token.rlike(pattern), tests(alphabet)).otherwise(choice)
    return F.least(choice, F.lit(1.0))


def _levels(tested: DataFrame, false_discovery: float) -> Column:
    """Per length band, the probability step from which on a token counts as not random.

    Probabilities are rounded to steps, so the table has a fixed number of
    rows per band, and bands grow with the logarithm of the length.
    """
    counts = tested.groupBy("band", "step").agg(F.count(F.lit(1)).alias("n"))
    at_least = F.sum("n").over(Window.partitionBy("band").orderBy(F.desc("step")))
    ranked = counts.select("band", "step", at_least.alias("k"), F.sum("n").over(Window.partitionBy("band")).alias("all"))
    given_up = F.pow(F.lit(10.0), -F.col("step") / STEPS_PER_DECADE) <= false_discovery * F.col("k") / F.col("all")
    rows = ranked.where(given_up).groupBy("band").agg(F.min("step").alias("step")).collect()
    return F.create_map(*[F.lit(x) for row in rows for x in (row["band"], row["step"])]).cast("map<int,int>")


def scan_secrets(documents: DataFrame, false_discovery: float = 0.05) -> DataFrame:
    """``doc_id``, ``base`` and ``spans`` of every row of ``documents``.

    ``base`` holds the spans of the fixed patterns: assignments of a value of
    six characters or more to a password-like name (``assign``), access keys
    (``access``) and lower-case hex strings (``hex``).  ``spans`` adds the
    ``random`` ones: tokens of 24 characters or more that pass the randomness
    tests and overlap no base span.  Spans are ``(start, rank, end, kind)``
    in characters of the whole text, sorted by start.  Null and empty texts
    have none; repeated rows are scanned each; other columns are ignored.
    """
    text = F.coalesce("text", F.lit(""))
    none = F.array().cast("array<struct<start:int,end:int,hit:string>>")

    def search(pattern: str, needed: Column) -> Column:
        return F.when(needed, matches(F.col("_text"), pattern)).otherwise(none)

    has = F.col("_text").contains
    assigned = F.filter(
        search(ASSIGNMENT, has("=") | has(":")), lambda m: F.length(F.regexp_extract(m["hit"], ASSIGNMENT, 2)) >= 6
    )
    found = (assigned, search(ACCESS_KEY, has("AKIA")), search(HEX_STRING, F.col("_text").rlike(HEX_STRING)))
    base = F.sort_array(F.concat(*[as_spans(m, kind, rank) for rank, (kind, m) in enumerate(zip(KINDS, found, strict=True))]))
    located = documents.select("doc_id", text.alias("_text")).select(
        "doc_id", base.alias("base"), search(TOKEN, F.col("_text").rlike(TOKEN)).alias("tokens")
    )
    step = F.least(F.floor(-F.log10(F.greatest(randomness(F.col("token.hit")), F.lit(1e-12))) * STEPS_PER_DECADE), F.lit(LOWEST_STEP))
    # Few documents hold a long token; only those rows are tested.
    located = stored(located.withColumn("tokens", apart_from(F.col("tokens"), F.col("base"))).withColumn("row", F.monotonically_increasing_id()), "secret-places")
    tested = located.select("row", F.explode("tokens").alias("token")).select(
        "row", "token.start", "token.end", F.floor(2 * F.log2(F.length("token.hit"))).cast("int").alias("band"), step.cast("int").alias("step")
    )
    tested = stored(tested, "secret-tests")
    level = F.coalesce(F.element_at(_levels(tested, false_discovery), F.col("band")), F.lit(LOWEST_STEP + 1))
    random = tested.where(F.col("step") < level).groupBy("row").agg(
        F.collect_list(F.struct("start", F.lit(len(KINDS)).alias("rank"), "end", F.lit("random").alias("kind"))).alias("more")
    )
    spans = F.when(F.col("more").isNull(), F.col("base")).otherwise(F.sort_array(F.concat("base", "more")))
    return located.join(random, "row", "left").select("doc_id", "base", spans.alias("spans"))


def secret_digests(documents: DataFrame) -> DataFrame:
    """Counts of the base kinds, a digest of the base spans and the list of all spans per document."""
    counts = [count_of(F.col("base"), kind).alias(f"n_{kind}") for kind in KINDS]
    return scan_secrets(documents).select(
        "doc_id", *counts, F.sha2(listed(F.col("base")), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans")
    )
