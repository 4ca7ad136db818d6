"""Secret scan: known key formats, and tokens that a battery of randomness tests calls random.

Known formats are found by pattern. Beyond them, every long token that mixes letters and
digits is tested against the alphabet of the encoding it seems to use: chi-squared
uniformity, runs above and below the middle, and serial correlation. The tests' joint
p-value is uniform for random tokens and near 0 for ordinary ones. How small a p-value
may still count as random is decided for each length class, from the distribution of all
tokens of that class, so that the expected share of ordinary tokens among the reported
ones stays below a limit. Everything runs as DataFrame expressions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.batches import table_of, written

# kind, pattern, group whose length counts, least length. A look at the next or the last
# character comes first: it changes no match, and lets most positions of a text fail at once.
KNOWN = (
    (
        "assign",
        r"""(?=[PpSsTtAa])((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        8,
    ),
    ("access", r"AKIA[A-Z0-9]+", 0, 16),
    ("hex", r"(?<![0-9a-f])[0-9a-f]{32,}", 0, 32),
)
TOKEN_PATTERN = r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{20,}"
# What a token may be written in, the first that fits: name, pattern, alphabet in order.
DIGITS, LOWER = "0123456789", "abcdefghijklmnopqrstuvwxyz"
ENCODINGS = (
    ("hex", "^[0-9a-f]+$", DIGITS + "abcdef"),
    ("base32", "^[A-Z2-7]+$", LOWER.upper() + "234567"),
    ("base36", "^[0-9a-z]+$", DIGITS + LOWER),
    ("base36", "^[0-9A-Z]+$", DIGITS + LOWER.upper()),
    ("base64", "^[A-Za-z0-9+/]+$", LOWER.upper() + LOWER + DIGITS + "+/"),
    ("base64url", "^[A-Za-z0-9_-]+$", LOWER.upper() + LOWER + DIGITS + "-_"),
)
BINS = 8
P_BINS = 20


def spans_of(text: Column, pattern: str, group: int = 0) -> Column:
    """All matches from left to right: array of (start, end, value), in code points.

    ``value`` is the given group of the match. Positions follow from the lengths of the
    matches and of the text between them.
    """
    find = F.lit(pattern)
    parts = F.arrays_zip(
        F.split(text, pattern, -1).alias("gap"),
        F.regexp_extract_all(text, find, F.lit(0)).alias("match"),
        F.regexp_extract_all(text, find, F.lit(group)).alias("value"),
    )
    none = "array<struct<start:int,end:int,value:string>>"

    def step(done: Column, part: Column) -> Column:
        start = done["at"] + F.length(part["gap"])
        end = start + F.length(part["match"])
        span = F.struct(start.alias("start"), end.alias("end"), part["value"].alias("value"))
        return F.struct(end.alias("at"), F.array_append(done["spans"], span).alias("spans"))

    matched = F.filter(parts, lambda p: p["match"].isNotNull())
    begin = F.struct(F.lit(0).alias("at"), F.array().cast(none).alias("spans"))
    found = F.aggregate(matched, begin, step, lambda done: done["spans"])
    return F.when(text.rlike(pattern), found).otherwise(F.array().cast(none))


def once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` computed once however often it is used. Inside a lambda
    Spark computes a repeated expression anew each time."""
    return F.transform(F.array(value), use)[0]


def tail(z: Column) -> Column:
    """P(Z > z) of the standard normal distribution, by a logistic approximation."""
    within = F.greatest(F.least(z, F.lit(8.0)), F.lit(-8.0))
    return once(within, lambda z: 1 / (1 + F.exp(1.5976 * z + 0.07056 * z * z * z)))


def randomness(token: Column) -> Column:
    """The joint p-value of the test battery; null where no encoding fits.

    Tokens without a digit or without a letter are words or numbers: none is inferred.
    """
    fits = F.lit(None).cast("string")
    for _, pattern, alphabet in reversed(ENCODINGS):
        fits = F.when(token.rlike(pattern), F.lit(alphabet)).otherwise(fits)
    mixed = token.rlike("[0-9]") & token.rlike("[A-Za-z]")

    def battery(alphabet: Column) -> Column:
        size = F.length(alphabet)
        values = F.transform(
            F.filter(F.split(token, ""), lambda c: c != ""), lambda c: F.instr(alphabet, c) - 0.5
        )
        return once(F.struct(values.alias("v"), size.alias("size")), lambda x: tests(x["v"], x["size"]))

    def tests(values: Column, size: Column) -> Column:
        n = F.size(values).cast("double")

        def total(array: Column) -> Column:
            return F.aggregate(array, F.lit(0.0), lambda a, x: a + x)

        counts = F.transform(
            F.sequence(F.lit(0), F.lit(BINS - 1)),
            lambda b: F.size(F.filter(values, lambda v: F.floor(v * BINS / size) == b)).cast("double"),
        )
        chi = total(F.transform(counts, lambda c: c * c)) * BINS / n - n
        k = BINS - 1
        uniform = tail((F.pow(chi / k, F.lit(1 / 3)) - (1 - 2 / (9 * k))) / (2 / (9 * k)) ** 0.5)

        following = F.slice(values, F.lit(2), F.size(values))
        pairs = F.filter(F.arrays_zip(values.alias("a"), following.alias("b")), lambda p: p["b"].isNotNull())
        half = size / 2
        high = F.size(F.filter(values, lambda v: v > half)).cast("double")
        runs = 1 + F.size(F.filter(pairs, lambda p: (p["a"] > half) != (p["b"] > half)))

        def from_mean(mean: Column) -> Column:
            spread = F.sqrt(F.greatest((mean - 1) * (mean - 2) / (n - 1), F.lit(1e-9)))
            return F.abs(runs - mean) / spread

        in_runs = 2 * tail(once(once(high, lambda h: 2 * h * (n - h) / n + 1), from_mean))

        centre = size / 2
        along = total(F.transform(pairs, lambda p: (p["a"] - centre) * (p["b"] - centre)))
        square = total(F.transform(values, lambda v: (v - centre) * (v - centre)))
        serial = 2 * tail(F.abs(along / F.greatest(square, F.lit(1e-9))) * F.sqrt(n))
        return F.least(F.lit(1.0), 3 * F.least(uniform, in_runs, serial))

    return F.when(mixed & fits.isNotNull(), battery(fits))


def length_class(length: Column) -> Column:
    """Tokens are judged among those of similar length: 20-27, 28-39, 40-55, 56-79, 80-."""
    return F.lit(0) + sum((length >= edge).cast("int") for edge in (28, 40, 56, 80))


def random_limits(tokens: DataFrame, share: float) -> dict[int, float]:
    """For each length class of ``tokens`` (length_class, p), the least p-value reported.

    The p-values of random tokens are uniform, so twice the number above 0.5 estimates how
    many there are; the rest above a limit are ordinary. The lowest limit is taken that
    keeps their expected share within ``share``. At most 5 classes of 20 bins come back.
    """
    bins = tokens.groupBy("length_class", F.floor(F.col("p") * P_BINS).alias("bin")).count().collect()
    limits = {}
    for c in {row["length_class"] for row in bins}:
        own = [r for r in bins if r["length_class"] == c]
        above = [sum(r["count"] for r in own if r["bin"] >= b) for b in range(P_BINS)]
        random = 2 * above[P_BINS // 2]
        limits[c] = next(
            b / P_BINS
            for b in range(1, P_BINS // 2 + 1)
            if b == P_BINS // 2 or above[b] * (1 - share) <= random * (1 - b / P_BINS)
        )
    return limits


def known_spans(text: Column, order: int, known: tuple[str, str, int, int]) -> Column:
    """The matches of one known format that are long enough, as (start, order, end, kind)."""
    kind, pattern, group, least = known
    return F.transform(
        F.filter(spans_of(text, pattern, group), lambda s: F.length(s["value"]) >= least),
        lambda s: F.struct(
            s["start"].alias("start"), F.lit(order).alias("order"), s["end"].alias("end"), F.lit(kind).alias("kind")
        ),
    )


def count_kind(spans: Column, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")


def find_secrets(docs: DataFrame, false_share: float = 0.05) -> DataFrame:
    """All secrets in ``docs`` (doc_id, text): doc_id and spans, one row per input row.

    ``spans`` holds (start, order, end, kind), sorted; kinds are those of KNOWN, and
    "random" for tokens found by the test battery that no known format covers. Null text
    counts as empty.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    known = F.concat(*[known_spans(text, *known) for known in enumerate(KNOWN)])
    tokens = F.transform(
        spans_of(text, TOKEN_PATTERN),
        lambda s: F.struct(
            s["start"].alias("start"),
            s["end"].alias("end"),
            length_class(s["end"] - s["start"]).alias("length_class"),
            randomness(s["value"]).alias("p"),
        ),
    )
    scanned = docs.select("doc_id", known.alias("known"), tokens.alias("tokens"))
    apart = F.filter(
        "tokens",
        lambda t: t["p"].isNotNull()
        & ~F.exists("known", lambda s: (s["start"] < t["end"]) & (t["start"] < s["end"])),
    )
    scanned = written(scanned.withColumn("tokens", apart))
    limits = random_limits(scanned.select(F.inline("tokens")), false_share)

    def is_random(t: Column) -> Column:
        chosen = F.lit(2.0)
        for c, least in limits.items():
            chosen = F.when(t["length_class"] == c, F.lit(least)).otherwise(chosen)
        return t["p"] >= chosen

    added = F.transform(
        F.filter("tokens", is_random),
        lambda t: F.struct(
            t["start"].alias("start"),
            F.lit(len(KNOWN)).alias("order"),
            t["end"].alias("end"),
            F.lit("random").alias("kind"),
        ),
    )
    return scanned.select("doc_id", F.array_sort(F.concat("known", added)).alias("spans"))


def as_text(spans: Column) -> Column:
    """Spans as kind:start:end, joined by commas."""
    return F.array_join(
        F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))),
        ",",
    )


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets of every document: counts of the known formats, their digest, and all spans."""
    found = find_secrets(table_of(spark, tables_dir, "documents"))
    known = F.filter("spans", lambda s: s["kind"] != "random")
    return found.select(
        "doc_id",
        *[count_kind(F.col("spans"), kind).alias(f"n_{kind}") for kind, *_ in KNOWN],
        F.sha2(as_text(known), 256).alias("base_sha256"),
        as_text(F.col("spans")).alias("spans"),
    )
