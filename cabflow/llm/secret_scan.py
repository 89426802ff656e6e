"""Find secrets in texts: known forms, and strings too random to be language.

Known forms are matched by pattern. Other long strings pass a battery of
randomness tests. For each an encoding is inferred (hexadecimal, base 32 or
base 64), its characters become numbers, and three tests ask whether these
are random: chi-squared on equal frequencies, runs above and below the middle,
and correlation of neighbours. A string is reported if none of them speaks
against randomness and its frequencies are too even for language.

How even is too even depends on the length and on how many strings are
tested: within each class of lengths over the whole corpus, the share of
ordinary strings among those reported is held to ``FALSE_DISCOVERIES``.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cabflow.llm.stored import stored

ASSIGN = r"(?i:password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)"
# A run of these characters that is too short has no long enough match inside it.
ACCESS = r"AKIA[A-Z0-9]{12,}"
HEX = r"[0-9a-f]{32,}"
CANDIDATE = r"[A-Za-z0-9+/_-]{20,}"
KINDS = ("assign", "access", "hex", "random")
MIN_VALUE = 8
SLICE = 1024
FALSE_DISCOVERIES = 0.01
LENGTH_CLASSES = (24, 32, 48, 96)
# Two letters of a text are equal with at least this probability in the languages of Europe, three with the second.
REPEAT_TWO, REPEAT_THREE = 0.065, 0.0055
# A fair random string exceeds this many standard deviations in one of three tests once in a thousand.
REFUTED = 3.6
_STEP = 0.05
_ALPHABETS = {16: "0123456789abcdef", 32: "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567",
              64: "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/"}


def find_spans(text: Column, pattern: str) -> Column:
    """All matches of a pattern, leftmost first, never overlapping: array of (start, end, match), end exclusive.

    Positions count characters and follow from the lengths of the matches and
    of the pieces between them. They are summed up in slices, as an array is copied
    whenever it grows. The pattern must not match nothing.
    """
    found = F.struct(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("matches"), F.split(text, pattern).alias("between"))
    none = F.array().cast("array<struct<start:int,end:int,match:string>>")

    def add(done: Column, x: Column) -> Column:
        start = done["end"] + F.length(x["between"])
        end = start + F.length(x["matches"])
        span = F.struct(start.alias("start"), end.alias("end"), x["matches"].alias("match"))
        return F.struct(end.alias("end"), F.concat(done["spans"], F.array(span)).alias("spans"))

    def in_slices(x: Column) -> Column:
        pairs = F.arrays_zip(x["matches"], F.slice(x["between"], 1, F.size(x["matches"])).alias("between"))
        return F.transform(F.array(pairs), lambda p: F.transform(
            F.sequence(F.lit(1), F.size(p), F.lit(SLICE)), lambda at: F.aggregate(
                F.slice(p, at, SLICE), F.struct(F.lit(0).alias("end"), none.alias("spans")), add)))[0]

    def joined(slices: Column) -> Column:
        ends = F.aggregate(slices, F.array(F.lit(0)), lambda ends, s: F.concat(ends, F.array(F.element_at(ends, -1) + s["end"])))
        starts = F.slice(ends, 1, F.size(slices))
        return F.flatten(F.transform(F.arrays_zip(slices.alias("slice"), starts.alias("from")), lambda s: F.transform(
            s["slice"]["spans"], lambda span: F.struct((span["start"] + s["from"]).alias("start"), (span["end"] + s["from"]).alias("end"),
                                                       span["match"].alias("match")))))

    # One step per expression keeps each of them evaluated once.
    spans = F.transform(F.transform(F.array(found), lambda x: F.when(F.size(x["matches"]) > 0, in_slices(x))), joined)[0]
    return F.coalesce(spans, none)


def _randomness(span: Column) -> Column:
    """The battery's results for one candidate: length class, ``z`` (how much more even than language), refuted."""
    value = F.translate(span["match"], "-_", "+/")
    size = (F.when(value.rlike("^[0-9a-f]+$") | value.rlike("^[0-9A-F]+$"), 16)
            .when(value.rlike("^[A-Z2-7]+$"), 32).otherwise(64))
    value = F.when(size == 16, F.lower(value)).otherwise(value)
    alphabet = F.when(size == 16, _ALPHABETS[16]).when(size == 32, _ALPHABETS[32]).otherwise(_ALPHABETS[64])
    # One step per expression keeps each of them evaluated once.
    start = F.array(F.struct(span["start"].alias("start"), span["end"].alias("end"), size.cast("double").alias("k"),
                             F.length(value).cast("double").alias("n"), value.alias("value"), F.transform(
        F.split(value, ""), lambda c: F.instr(alphabet, c).cast("double") - 1).alias("x")))

    def moments(s: Column) -> Column:
        zero = F.struct(F.lit(0.0).alias("sum"), F.lit(0.0).alias("squares"), F.lit(0.0).alias("products"),
                        F.lit(0.0).alias("high"), F.lit(0.0).alias("changes"), F.lit(None).cast("double").alias("last"))

        def step(a: Column, x: Column) -> Column:
            last, half = F.coalesce(a["last"], x), s["k"] / 2
            changed = (last >= half) != (x >= half)
            return F.struct(
                (a["sum"] + x).alias("sum"), (a["squares"] + x * x).alias("squares"),
                (a["products"] + F.when(a["last"].isNull(), 0.0).otherwise(last * x)).alias("products"),
                (a["high"] + (x >= half).cast("double")).alias("high"),
                (a["changes"] + changed.cast("double")).alias("changes"), x.alias("last"))

        pairs = F.aggregate(F.array_distinct(F.split(s["value"], "")), F.lit(0.0), lambda total, c: total + F.pow(
            s["n"] - F.length(F.replace(s["value"], c, F.lit(""))), F.lit(2.0)))
        return F.struct(s["start"].alias("start"), s["end"].alias("end"), s["k"].alias("k"), s["n"].alias("n"),
                        (s["k"] * pairs / s["n"] - s["n"]).alias("chi"), F.get(s["x"], 0).alias("first"),
                        F.aggregate(s["x"], zero, step).alias("m"))

    def judge(s: Column) -> Column:
        k, n, chi, m = s["k"], s["n"], s["chi"], s["m"]
        fair = (chi - (k - 1)) / F.sqrt(2 * (k - 1))
        expected = 2 * m["high"] * (n - m["high"]) / n
        spread = expected * (expected - 1) / (n - 1)
        runs = F.when(spread > 0, (m["changes"] - expected) / F.sqrt(spread)).otherwise(F.lit(float("inf")))
        square = m["sum"] * m["sum"]
        # Circular correlation: the last character is followed by the first.
        varied = n * m["squares"] - square
        serial = F.when(varied > 0, F.sqrt(n) * (n * (m["products"] + m["last"] * s["first"]) - square) / varied
                        ).otherwise(F.lit(float("inf")))
        language = k + k * (n - 1) * REPEAT_TWO - n
        deviation = k / n * F.sqrt(2 * n * n * REPEAT_TWO * (1 - REPEAT_TWO)
                                   + 4 * n * n * n * (REPEAT_THREE - REPEAT_TWO ** 2))
        longer = sum(((n >= limit).cast("int") for limit in LENGTH_CLASSES), F.lit(0))
        return F.struct(
            s["start"].alias("start"), s["end"].alias("end"), longer.alias("length_class"),
            F.ceil((chi - language) / deviation / _STEP).cast("int").alias("z"),
            (F.greatest(fair, F.abs(runs), F.abs(serial)) > REFUTED).alias("refuted"))

    return F.get(F.transform(F.transform(start, moments), judge), 0)


def _limits(candidates: DataFrame, share: float) -> dict[int, int]:
    """For each length class the largest ``z`` at which reports stay within the share of false ones.

    The step-up rule on counts by ``z``: expected ordinary strings up to a value
    against all strings found up to it. Only these counts reach the driver.
    """
    counts: dict[int, list] = {}
    for row in candidates.groupBy("length_class", "z").count().orderBy("length_class", "z").collect():
        counts.setdefault(row["length_class"], []).append((row["z"], row["count"]))
    limits = {}
    for length_class, found in counts.items():
        total, below = sum(n for _, n in found), 0
        for z, n in found:
            below += n
            if total * math.erfc(-z * _STEP / math.sqrt(2)) / 2 <= share * below:
                limits[length_class] = z
    return limits


def find_secrets(docs: DataFrame, false_discoveries: float = FALSE_DISCOVERIES) -> DataFrame:
    """The secrets in every text: rows ``doc_id``, ``spans``, one for each input row.

    ``spans`` is an array of (start, kind, end) by start; kinds are positions in
    ``KINDS``, places count characters and ends are exclusive. Random strings
    are listed where no known form overlaps them. A null text has no spans.
    """
    text = F.coalesce("text", F.lit(""))
    assigned = F.filter(find_spans(text, ASSIGN), lambda s: F.length(F.regexp_extract(s["match"], ASSIGN, 1)) >= MIN_VALUE)

    def as_kind(spans: Column, kind: int) -> Column:
        return F.transform(spans, lambda s: F.struct(s["start"].alias("start"), F.lit(kind).alias("kind"), s["end"].alias("end")))

    known = F.concat(as_kind(assigned, 0), as_kind(find_spans(text, ACCESS), 1), as_kind(find_spans(text, HEX), 2))
    found = docs.select("doc_id", known.alias("known"), find_spans(text, CANDIDATE).alias("candidates"))
    free = F.filter("candidates", lambda c: ~F.exists("known", lambda s: (s["start"] < c["end"]) & (c["start"] < s["end"])))
    found = stored(found.select("doc_id", "known", F.transform(free, _randomness).alias("candidates")), "secret-candidates")
    limits = _limits(found.select(F.explode("candidates").alias("c")).select("c.length_class", "c.z"), false_discoveries)

    def random(c: Column) -> Column:
        within = [(c["length_class"] == key) & (c["z"] <= limit) for key, limit in limits.items()]
        reported = F.lit(False)
        for condition in within:
            reported = reported | condition
        return reported & ~c["refuted"]

    added = as_kind(F.filter("candidates", random), 3)
    return found.select("doc_id", F.sort_array(F.concat("known", added)).alias("spans"))


def summarise_spans(found: DataFrame) -> DataFrame:
    """Counts by kind, all spans as text, and a digest of those of known forms."""
    names = F.array(*map(F.lit, KINDS))

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(
            ":", F.get(names, s["kind"]), s["start"].cast("string"), s["end"].cast("string"))), ",")

    def count(kind: int) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{KINDS[kind]}")

    base = F.filter("spans", lambda s: s["kind"] < 3)
    return found.select("doc_id", count(0), count(1), count(2), F.sha2(listed(base), 256).alias("base_sha256"),
                        listed(F.col("spans")).alias("spans"), count(3))
