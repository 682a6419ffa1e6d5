"""Finding credentials in texts with DataFrame functions only.

Known forms are matched by pattern. Other long tokens go through tests of
randomness for the encoding their characters suggest. How unlikely each would be
as ordinary text depends on its length; the limit on that controls the expected
share of false findings over all tokens of the corpus.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnlake.session import shared_root

ASSIGN = r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ASSIGNED_LENGTH = 6
PATTERNS = {"assign": ASSIGN, "access": r"AKIA[A-Z0-9]{16,}", "hex": r"[0-9a-f]{24,}"}
#: Tokens that are tested for randomness: all of 20 characters or more.
TOKEN = r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{20,}"
UPPER, LOWER, DIGITS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz", "0123456789"
#: Encodings from narrow to wide: what all characters match, and the alphabet in order.
ENCODINGS = [
    ("^[0-9]+$", DIGITS),
    ("^([0-9a-f]+|[0-9A-F]+)$", DIGITS + "abcdef"),
    ("^[a-z]+$", LOWER),
    ("^[A-Z2-7]+$", UPPER + "234567"),
    ("^[A-Za-z0-9]+$", UPPER + LOWER + DIGITS),
    ("^[A-Za-z0-9_-]+$", UPPER + LOWER + DIGITS + "-_"),
    ("", UPPER + LOWER + DIGITS + "+/"),
]
#: Encodings so narrow that ordinary text hardly keeps to their characters.
NARROW = 2
#: Chance that two letters of ordinary text are equal, and that a letter is one of a-f.
COINCIDENCE, HEX_LETTERS = 0.065, 0.32
#: Tokens that fail a test of randomness at this level are no secrets.
RANDOM_LEVEL = 0.001
#: Expected share of ordinary text among the tokens that are reported.
FALSE_SHARE = 0.01
#: Evidence is counted in steps of a quarter, up to this many.
STEPS = 400


def matches(text: Column, pattern: str, keep=lambda piece: F.lit(True)) -> Column:
    """Start, end and text of all matches, leftmost first and not overlapping, in code points.

    Matches are set off by a control character, and the pieces between counted. Where
    the text has that character itself, another one that no pattern contains stands in.
    Pieces are counted in parts of about the root of their number, so that a text with very
    many matches doesn't copy all of them for each one.
    """
    plain = F.when(F.instr(text, "\x01") > 0, F.translate(text, "\x01", "\x02")).otherwise(text)
    pieces = F.split(F.regexp_replace(plain, pattern, "\x01$0\x01"), "\x01")
    kind = "array<struct<start:int,end:int,piece:string>>"
    start = F.struct(F.lit(0).alias("at"), F.lit(False).alias("hit"), F.array().cast(kind).alias("found"))

    def step(done, piece):
        end = done["at"] + F.length(piece)
        span = F.struct(done["at"].alias("start"), end.alias("end"), piece.alias("piece"))
        found = F.when(done["hit"] & keep(piece), F.concat(done["found"], F.array(span))).otherwise(done["found"])
        return F.struct(end.alias("at"), (~done["hit"]).alias("hit"), found.alias("found"))

    def join(done, part):
        moved = F.transform(
            part["found"],
            lambda m: F.struct(
                (m["start"] + done["at"]).alias("start"), (m["end"] + done["at"]).alias("end"), m["piece"].alias("piece")
            ),
        )
        return F.struct((done["at"] + part["at"]).alias("at"), F.concat(done["found"], moved).alias("found"))

    def count(pieces):
        # An even width: every part begins between two matches.
        width = F.greatest(F.lit(32), 2 * F.ceil(F.sqrt(F.size(pieces)) / 2)).cast("int")
        firsts = F.sequence(F.lit(1), F.size(pieces), width)
        parts = F.transform(firsts, lambda first: F.aggregate(F.slice(pieces, first, width), start, step))
        return F.aggregate(parts, F.struct(start["at"], start["found"]), join, lambda done: done["found"])

    return F.coalesce(F.transform(F.array(pieces), count)[0], F.array().cast(kind))


def spans_of_kind(found: Column, kind: int) -> Column:
    return F.transform(
        found, lambda m: F.struct(m["start"].alias("start"), F.lit(kind).alias("kind"), m["end"].alias("end"))
    )


def tail(z: Column) -> Column:
    """Chance that a standard normal value exceeds ``z``, to about one percent of itself."""
    a = F.abs(z)
    upper = 0.5 * F.exp(-0.717 * a - 0.416 * a * a)
    return F.when(z > 0, upper).otherwise(1 - upper)


def randomness(token: Column, alphabet: str, narrow: bool) -> Column:
    """Whether a token passes the tests, and the evidence (-ln p) that it isn't ordinary text.

    Chi-squared uniformity over the alphabet, the number of runs in its lower and
    upper half, and the correlation of neighbours are each set against what random
    characters give. Ordinary text repeats letters, the more clearly the longer it is.
    """
    k = len(alphabet)
    letters = F.split(token, "")
    places = F.transform(letters, lambda c: F.instr(F.lit(alphabet), F.lower(c) if narrow else c) - 1)
    n = F.length(token).cast("double")

    def battery(v):
        squares = F.aggregate(
            F.array_distinct(v), F.lit(0.0), lambda s, x: s + F.pow(F.size(F.filter(v, lambda y: y == x)), F.lit(2.0))
        )
        uniform = (squares * k / n - n - (k - 1)) / F.sqrt(2 * (k - 1) * (n - 1) / n)
        pairs = F.zip_with(F.slice(v, 1, F.size(v) - 1), F.slice(v, 2, F.size(v) - 1), lambda a, b: F.struct(a.alias("a"), b.alias("b")))
        half, mean = k / 2, (k - 1) / 2
        changes = F.aggregate(pairs, F.lit(0.0), lambda s, p: s + ((p["a"] < half) != (p["b"] < half)).cast("double"))
        runs = (changes - (n - 1) / 2) / F.sqrt((n - 1) / 4)
        products = F.aggregate(pairs, F.lit(0.0), lambda s, p: s + (p["a"] - mean) * (p["b"] - mean))
        serial = products / ((k * k - 1) / 12) / F.sqrt(n - 1)
        least = F.least(tail(uniform), 2 * tail(F.abs(runs)), 2 * tail(F.abs(serial)))
        if narrow:
            evidence = n * -F.log(F.lit(HEX_LETTERS))
        else:
            expected = n * (COINCIDENCE * k - 1) / F.sqrt(F.lit(2.0 * (k - 1)))
            evidence = -F.log(F.greatest(tail(expected - uniform), F.lit(1e-40)))
        return F.struct((3 * least >= RANDOM_LEVEL).alias("random"), evidence.alias("evidence"))

    return F.element_at(F.transform(F.array(places), battery), 1)


def tested(token: Column) -> Column:
    out = None
    for k, (form, alphabet) in enumerate(ENCODINGS):
        result = randomness(token, alphabet, k < NARROW)
        out = F.when(token.rlike(form), result) if out is None else out.when(token.rlike(form), result)
    return out


def evidence_limit(found: DataFrame) -> float:
    """Least evidence at which the expected share of false findings stays within bounds.

    Benjamini and Hochberg's rule over all tokens of the corpus, on counts by step of evidence.
    """
    steps = found.select(F.explode("tokens").alias("t")).groupBy(F.least(F.floor(F.col("t.evidence") * 4), F.lit(STEPS)).alias("step"))
    counts = sorted(((r["step"], r["count"]) for r in steps.count().collect()), reverse=True)
    total, above, limit = sum(n for _, n in counts), 0, float("inf")
    for step, n in counts:
        above += n
        if total * 2.718281828459045 ** (-step / 4) <= FALSE_SHARE * above:
            limit = step / 4
    return limit


def find_secrets(docs: DataFrame, id: str = "doc_id", text: str = "text") -> DataFrame:
    """``id``, ``known`` and ``random``: arrays of (start, kind, end) spans in code points.

    ``known`` has the matches of ``PATTERNS`` in order of start, then of kind;
    assigned values shorter than ``ASSIGNED_LENGTH`` don't count. ``random`` has
    tokens that look random and touch no known span. A NULL text has neither.
    """
    shared_root(docs.sparkSession)
    source = F.col("text")
    long_enough = {"assign": lambda piece: F.length(F.regexp_extract(piece, ASSIGN, 2)) >= ASSIGNED_LENGTH}
    known = [
        spans_of_kind(matches(source, pattern, long_enough.get(kind, lambda piece: F.lit(True))), k)
        for k, (kind, pattern) in enumerate(PATTERNS.items())
    ]
    rows = docs.select(F.col(id).alias("id"), F.col(text).alias("text"))
    found = rows.select("id", F.array_sort(F.concat(*known)).alias("known"), matches(source, TOKEN).alias("tokens"))
    found = found.select(
        "id",
        "known",
        F.transform(
            "tokens",
            lambda m: F.struct(m["start"].alias("start"), m["end"].alias("end"), tested(m["piece"]).alias("test")),
        ).alias("tokens"),
    )
    found = found.withColumn(
        "tokens", F.transform("tokens", lambda t: F.struct(t["start"].alias("start"), t["end"].alias("end"), t["test"]["random"].alias("random"), t["test"]["evidence"].alias("evidence")))
    ).checkpoint()
    limit = evidence_limit(found)

    def reported(t):
        apart = ~F.exists("known", lambda s: (s["start"] < t["end"]) & (t["start"] < s["end"]))
        return t["random"] & (t["evidence"] >= limit) & apart

    random = spans_of_kind(F.filter("tokens", reported), len(PATTERNS))
    return found.select(F.col("id").alias(id), "known", random.alias("random"))


def span_text(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    kinds = F.array(*map(F.lit, [*PATTERNS, "random"]))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", kinds[s["kind"]], s["start"], s["end"])), ",")
