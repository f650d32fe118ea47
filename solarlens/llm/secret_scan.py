"""Find secrets in text: known credential shapes, and tokens that look randomly drawn.

Known shapes are a credential name with a value, cloud access keys and long hexadecimal runs.
Other tokens of letters and digits go through a battery of tests.  The null hypothesis is that
a person wrote the token:

* chi-squared: people repeat characters, so the statistic against an even use of the inferred
  encoding's alphabet is large and grows with the length; random tokens stay low;
* runs: people change seldom between small letters, capitals and digits; random tokens often;
* serial correlation: neighbours in counted or alphabetical sequences correlate; such tokens
  are never called secret.

A token's p-value is the larger of the first two.  Characters of hexadecimal tokens repeat about as
often in text as in random ones, so there the runs test decides alone, for tokens that are as even
and as irregular as random ones.  The tokens of a document are judged
together by the Benjamini-Hochberg procedure with weights in proportion to length, which holds
the expected share of false finds and trusts long tokens more.

All of it is column expressions, without Python in the tasks.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

NAME = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
ASSIGN = NAME + r"([A-Za-z0-9+/_.=-]+)"
ACCESS = r"AKIA[A-Z0-9]+"
HEX = r"[0-9a-f]+"
LEAST = {"assign": 6, "access": 20, "hex": 24}
#: Runs of an encoding's characters that hold both a letter and a digit.
CANDIDATE = r"(?<![A-Za-z0-9+/_-])(?=[A-Za-z+/_-]*+[0-9])(?=[0-9+/_-]*+[A-Za-z])[A-Za-z0-9+/_-]{16,}+"
KINDS = ("assign", "access", "hex", "random")
MASK = "<secret>"

FALSE_FINDS = 0.01
#: How often two characters of a text written by people are equal.
TEXT_REPEATS = 0.065
#: How often the character class changes from one character to the next in names and words.
TEXT_CHANGES = 0.2
MOST_CORRELATION = 3.0
#: How often the character class changes in random hexadecimal digits.
HEX_CHANGES = 2 * 10 / 16 * 6 / 16
#: By how many standard deviations a hexadecimal token may be less even, or alternate more, than random ones do on average.
MOST_DEVIATION = 3.0
BLOCK = 256


def given(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once, also where a lambda in it refers to it for every element."""
    return F.get(F.transform(F.array(value), use), 0)


def _sum(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda total, x: total + x)


def running_totals(sizes: Column) -> Column:
    """For an array of whole numbers, the sum of all elements before each one.

    Sums are taken within blocks and over blocks, so that long arrays cost little more than their
    length.
    """
    add = lambda part: F.aggregate(part, F.lit(0).cast("long"), lambda total, x: total + x)
    count = F.floor((F.size(sizes) + BLOCK - 1) / BLOCK).cast("int")
    blocks = F.transform(F.sequence(F.lit(1), count), lambda b: F.slice(sizes, (b - 1) * BLOCK + 1, F.lit(BLOCK)))

    def within(block: Column, before: Column) -> Column:
        return F.transform(block, lambda _, j: before + add(F.slice(block, F.lit(1), j)))

    def over(parts: Column, totals: Column) -> Column:
        return F.flatten(F.transform(parts, lambda block, i: given(add(F.slice(totals, F.lit(1), i)), lambda before: within(block, before))))

    return given(blocks, lambda parts: given(F.transform(parts, add), lambda totals: over(parts, totals)))


def matches(text: Column, pattern: str) -> Column:
    """Leftmost non-overlapping matches of a pattern as an array of strings."""
    return F.regexp_extract_all(text, F.lit(pattern), F.lit(0))


def located(text: Column, pattern: str, found: Column, passes: Column, kind: str) -> Column:
    """Spans of those matches that pass: start and end in code points, and the kind's place in ``KINDS``.

    The text between matches is as long as the pieces that splitting at the pattern leaves.
    """
    def place(gaps: Column) -> Column:
        steps = F.zip_with(F.slice(gaps, F.lit(1), F.size(found)), found, lambda gap, x: gap + F.length(x))
        ends = F.zip_with(running_totals(steps), steps, lambda before, step: before + step)
        spans = F.zip_with(F.arrays_zip(found.alias("match"), passes.alias("passes")), ends, lambda x, end: F.struct(
            (end - F.length(x["match"])).alias("start"), F.lit(KINDS.index(kind)).alias("kind"), end.alias("end"), x["passes"].alias("passes")))
        kept = F.filter(spans, lambda x: x["passes"])
        return F.transform(kept, lambda x: F.struct(x["start"].alias("start"), x["kind"].alias("kind"), x["end"].alias("end")))

    gaps = F.transform(F.split(text, pattern, -1), lambda x: F.length(x).cast("long"))
    return F.when(F.exists(passes, lambda x: x), given(gaps, place)).otherwise(no_spans())


def no_spans() -> Column:
    return F.array().cast("array<struct<start:bigint,kind:int,end:bigint>>")


def upper_tail(z: Column) -> Column:
    """Chance that a standard normal value exceeds ``z`` (logistic approximation)."""
    return 1 / (1 + F.exp(1.5976 * z + 0.07056 * z * z * z))


def token_p_value(token: Column) -> Column:
    """p-value of one token under the hypothesis that a person wrote it."""
    n = F.length(token).cast("double")
    size = F.when(token.rlike(r"^([0-9a-f]+|[0-9A-F]+)$"), 16.0).when(token.rlike(r"^([0-9a-z]+|[0-9A-Z]+)$"), 36.0).otherwise(64.0)
    squares = _sum(F.transform(F.array_distinct(F.split(token, "")), lambda c: F.pow(F.length(token) - F.length(F.replace(token, c, F.lit(""))), F.lit(2.0))))
    statistic = squares * size / n - n
    shift = n * (size * TEXT_REPEATS - 1)
    expected, spread = size - 1 + shift, F.sqrt(2 * (size - 1) + 4 * shift)
    even = upper_tail((expected - statistic) / spread)

    runs = F.length(F.regexp_replace(token, "[a-z]+|[A-Z]+|[0-9]+|[^A-Za-z0-9]+", "x")).cast("double")
    changes = upper_tail((runs - 1.5 - (n - 1) * TEXT_CHANGES) / F.sqrt((n - 1) * TEXT_CHANGES * (1 - TEXT_CHANGES)))

    uneven = (statistic - (size - 1)) / F.sqrt(2 * (size - 1))
    alternating = (runs - 1 - (n - 1) * HEX_CHANGES) / F.sqrt((n - 1) * HEX_CHANGES * (1 - HEX_CHANGES))
    like_random = F.greatest(uneven, alternating) <= MOST_DEVIATION
    p_value = F.when(size > 16, F.greatest(even, changes)).when(like_random, changes).otherwise(1.0)

    def correlation(centred: Column) -> Column:
        variance = _sum(F.transform(centred, lambda x: x * x))
        products = _sum(F.zip_with(F.slice(centred, F.lit(1), F.size(centred) - 1), F.slice(centred, F.lit(2), F.size(centred) - 1), lambda x, y: x * y))
        return products / F.greatest(variance, F.lit(1e-9)) * F.sqrt(n)

    codes = F.transform(F.split(token, ""), lambda c: F.ascii(c).cast("double"))
    serial = given(codes, lambda x: given(_sum(x) / n, lambda mean: given(F.transform(x, lambda code: code - mean), correlation)))
    return given(p_value, lambda p: F.when(p > FALSE_FINDS * 10, 1.0).when(serial > MOST_CORRELATION, 1.0).otherwise(p))


def random_tokens(found: Column) -> Column:
    """For an array of candidate tokens, whether each is called random.

    Tokens pass when their weighted p-value is no larger than that of the last one that
    Benjamini-Hochberg admits.
    """
    def judge(values: Column) -> Column:
        admitted = F.filter(F.array_sort(values), lambda p, i: p <= FALSE_FINDS * (i + 1) / F.size(values))
        return given(F.coalesce(F.array_max(admitted), F.lit(-1.0)), lambda last: F.transform(values, lambda p: p <= last))

    average = _sum(F.transform(found, lambda x: F.length(x).cast("double"))) / F.size(found)
    return given(average, lambda mean: given(F.transform(found, lambda x: token_p_value(x) * mean / F.length(x)), judge))


def long_enough(found: Column, kind: str) -> Column:
    """For an array of matches of a known shape, whether each is long enough."""
    secret = (lambda x: F.regexp_extract(x, ASSIGN, 2)) if kind == "assign" else (lambda x: x)
    return F.transform(found, lambda x: F.length(secret(x)) >= LEAST[kind])


PATTERNS = {"assign": ASSIGN, "access": ACCESS, "hex": HEX, "random": CANDIDATE}


def find_secrets(docs: DataFrame) -> DataFrame:
    """doc_id and ``found``: for each kind an array of spans (start, kind, end) in the whole text.

    Null and empty texts have none.  ``kind`` is the place in ``KINDS``.  Other columns are ignored.
    """
    text = F.coalesce("text", F.lit(""))
    return docs.select("doc_id", *[located_kind(text, kind).alias(kind) for kind in KINDS])


def located_kind(text: Column, kind: str) -> Column:
    """Spans of one kind in a text."""
    # A run of hexadecimal digits passes exactly when the same run is found with its least length.
    pattern = r"[0-9a-f]{24,}+" if kind == "hex" else PATTERNS[kind]
    def place(found: Column) -> Column:
        passes = random_tokens(found) if kind == "random" else long_enough(found, kind)
        return F.when(F.size(found) > 0, given(passes, lambda x: located(text, pattern, found, x, kind))).otherwise(no_spans())

    return given(matches(text, pattern), place)


def written(spans: Column) -> Column:
    """Spans as text: ``kind:start:end``, by start, joined by commas."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(F.array_sort(spans), lambda x: F.concat_ws(":", F.get(names, x["kind"]), x["start"], x["end"])), ",")


def report_secrets(docs: DataFrame) -> DataFrame:
    """doc_id, the number of finds of each known shape, a digest of their spans, and all spans."""
    base = F.concat("assign", "access", "hex")
    return find_secrets(docs).select(
        "doc_id", *[F.size(kind).cast("long").alias(f"n_{kind}") for kind in KINDS[:3]],
        F.sha2(written(base), 256).alias("base_sha256"), written(F.concat(base, "random")).alias("spans"))


def mask_secrets(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` with every secret in ``text`` replaced by a mask, and ``n_chars`` brought up to date.

    Of an assignment the value is replaced and its name stays.  Null texts stay null.
    """
    def masked(text: Column, kind: str) -> Column:
        pattern = PATTERNS[kind]
        name = (lambda x: F.regexp_extract(x, NAME, 0)) if kind == "assign" else (lambda x: F.lit(""))

        def rebuild(found: Column) -> Column:
            passes = random_tokens(found) if kind == "random" else long_enough(found, kind)
            shown = F.zip_with(found, passes, lambda x, secret: F.when(secret, F.concat(name(x), F.lit(MASK))).otherwise(x))
            joined = F.zip_with(F.split(text, pattern, -1), shown, lambda gap, x: F.concat(gap, F.coalesce(x, F.lit(""))))
            return F.when(F.size(found) > 0, F.array_join(joined, "")).otherwise(text)

        return given(matches(text, pattern), rebuild)

    out = docs
    for kind in ("assign", "random"):
        out = out.withColumn("text", F.when(F.col("text").isNotNull(), masked(F.col("text"), kind)))
    out = out.withColumn("text", F.regexp_replace("text", r"AKIA[A-Z0-9]{16,}+|[0-9a-f]{24,}+", MASK))
    return out.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else out
