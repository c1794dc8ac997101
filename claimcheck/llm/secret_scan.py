"""Secrets in texts: known credential formats, and random-looking strings found by their entropy."""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KINDS = ("assign", "access", "hex", "entropy")
# Pattern of each known format, the group that holds the secret and its least length.
FORMATS = {
    "assign": (r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    "access": (r"AKIA[A-Z0-9]+", 0, 20),
    "hex": (r"[0-9a-f]{24,}", 0, 24),
}
# A text without any of these lower-case strings cannot match the format, and is not searched.
NEEDS = {"assign": ("password", "passwd", "secret", "token", "apikey", "api_key"), "access": ("akia",)}

WINDOW = 20
ALPHABET = "0123456789abcdefABCDEFghijklmnopqrstuvwxyzGHIJKLMNOPQRSTUVWXYZ+/_=-"
# Candidates mix digits and letters. The first class that a candidate fits sets the bits per
# character that one of its windows must reach; twenty random characters have about 3.3 in hex
# and 4.0 in base 64.
CANDIDATE = rf"[A-Za-z0-9+/_=-]{{{WINDOW},}}"
# The letters and digits between two signs are a candidate of their own: a key joined to a name or a path.
RUN = rf"[A-Za-z0-9]{{{WINDOW},}}"
CLASSES = (("^[0-9a-fA-F]+$", 2.9), ("^[A-Za-z0-9+/_=-]+$", 3.8))
# A run that holds one of these is no secret; it ends the candidate before it, and the next begins behind it.
WORDS = "example|sample|dummy|placeholder|xxxx|abcdefgh|01234567|12345678|qwerty"
# Random-looking strings that are no secrets.
ALLOWED = (
    r"(?i)^[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}$",  # UUID
    r"^([A-Za-z]+[-_/=+]+)+[A-Za-z]*[0-9]{0,6}$",  # words joined to a path, slug or name
    r"^[0-9]+([-_/=+]+[0-9]+)*[-_/=+]*[A-Za-z]{0,3}$",  # numbers, dates and dimensions
)
_SPANS = "array<struct<start:int,kind:int,stop:int,string:string>>"


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once, however often it is used."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _running(values: Column, join: Callable[[Column, Column], Column]) -> Column:
    """Join every value of an array with all before it, over distances that double: n * log(n) steps.

    A fold that appends to an array would copy it for each value. ``join`` gets null for a missing value.
    """
    return _let(values, lambda every: F.aggregate(
        F.sequence(F.lit(0), F.log2(F.greatest(F.size(every), F.lit(1)).cast("double")).cast("int")), every,
        lambda acc, k: F.transform(acc, lambda x, i: join(x, F.get(acc, i - F.call_function("shiftleft", F.lit(1), k))))))


def _spans(kind: str, pattern: str, group: int, least: int) -> Column:
    """All matches in column ``text`` as spans; the texts between them give the positions."""
    text, regex = F.col("text"), F.lit(pattern)
    whole = F.regexp_extract_all(text, regex, F.lit(0))
    found = F.arrays_zip(F.split(text, pattern, -1).alias("gap"), whole.alias("whole"),
                         (F.regexp_extract_all(text, regex, F.lit(group)) if group else whole).alias("secret"))
    size = lambda x: F.coalesce(F.length(x["whole"]), F.lit(0))
    span = lambda x: F.struct((x["stop"] - size(x["found"])).alias("start"), F.lit(KINDS.index(kind)).alias("kind"),
                              x["stop"].alias("stop"), x["found"]["whole"].alias("string"))
    stops = lambda every: _running(F.transform(every, lambda x: F.length(x["gap"]) + size(x)),
                                   lambda x, before: x + F.coalesce(before, F.lit(0)))
    return _let(found, lambda every: F.transform(F.filter(
        F.arrays_zip(every.alias("found"), stops(every).alias("stop")),
        lambda x: F.length(x["found"]["secret"]) >= least), span))


def _apart(spans: Column, others: Column, place: Callable[[Column], Column], free: Callable[[Column, Column], Column]) -> Column:
    """The spans for which ``free(span, reach)`` holds, by one pass over both arrays in order.

    ``reach`` is the furthest stop of all ``others`` that start before ``place(span)``, or 0.
    """
    entry = lambda at, other: lambda x: F.struct(at(x).alias("at"), F.lit(other).alias("other"), x.alias("span"))
    merged = F.sort_array(F.concat(F.transform(others, entry(lambda x: x["start"], 1)), F.transform(spans, entry(place, 0))))
    reach = lambda every: _running(F.transform(every, lambda x: x["other"] * x["span"]["stop"]), F.greatest)
    return _let(merged, lambda every: F.transform(F.filter(
        F.arrays_zip(every.alias("entry"), reach(every).alias("reach")),
        lambda x: (x["entry"]["other"] == 0) & free(x["entry"]["span"], x["reach"])), lambda x: x["entry"]["span"]))


def _bits(candidate: Column, window: int) -> Column:
    """Highest Shannon entropy of any ``window`` characters in a row, in bits per character.

    The window slides by one character: the count of the character that enters rises, that of
    the one that leaves falls, and the sum of n * log2(n) follows from those two counts alone.
    """
    part = lambda n: F.when(n > 1, n * F.log2(n.cast("double"))).otherwise(F.lit(0.0))
    places = F.transform(F.split(candidate, ""), lambda c: F.instr(F.lit(ALPHABET), c))
    steps = F.transform(places, lambda c, i: F.struct(
        c.alias("enters"), F.when(i >= window, F.get(places, i - window)).otherwise(F.lit(0)).alias("leaves"), i.alias("i")))

    def slide(acc: Column, x: Column) -> Column:
        same = x["enters"] == x["leaves"]
        more = F.get(acc["counts"], x["enters"] - 1)
        less = F.when(x["leaves"] > 0, F.get(acc["counts"], x["leaves"] - 1)).otherwise(F.lit(0))
        total = F.when(same, acc["sum"]).otherwise(
            acc["sum"] + part(more + 1) - part(more) + F.when(x["leaves"] > 0, part(less - 1) - part(less)).otherwise(F.lit(0.0)))
        counts = F.transform(acc["counts"], lambda n, j: n + (j + 1 == x["enters"]).cast("int") - (
            j + 1 == x["leaves"]).cast("int"))
        return F.struct(counts.alias("counts"), total.alias("sum"), F.when(
            x["i"] >= window - 1, F.least(acc["least"], total)).otherwise(acc["least"]).alias("least"))

    start = F.struct(F.array_repeat(F.lit(0), len(ALPHABET)).alias("counts"), F.lit(0.0).alias("sum"),
                     F.lit(window * math.log2(window)).alias("least"))
    return F.aggregate(steps, start, slide, lambda acc: F.lit(math.log2(window)) - acc["least"] / window)


def find_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 classes: tuple[tuple[str, float], ...] = CLASSES, allowed: tuple[str, ...] = ALLOWED,
                 words: str = WORDS) -> DataFrame:
    """Return one row per document: its id and ``secrets``, an array of (kind, start, stop).

    Positions are code points, ``stop`` is exclusive, and spans are in order of start, then kind.
    Kinds ``assign``, ``access`` and ``hex`` are known formats. Kind ``entropy`` adds strings of
    twenty or more characters in which some window is as varied as random text of its character
    class, unless a pattern in ``allowed`` explains the string or a known format covers it. The
    runs of letters and digits in a string are judged by themselves too, each by its own class, and
    reported where the whole string is not. Runs that hold one of ``words`` are left out.

    Null and empty texts have an empty array; repeated rows each get their own result; other
    columns are ignored. Every text is read whole in one pass without a shuffle, and all work
    runs inside Spark's own expressions.
    """
    rows = docs.select(docs[id_col].alias("id"), F.coalesce(docs[text_col], F.lit("")).alias("text"))
    rows = rows.withColumn("lower", F.lower("text"))
    none = F.array().cast(_SPANS)
    for kind, (pattern, group, least) in FORMATS.items():
        able = F.lit(False)
        for need in NEEDS.get(kind, ()):
            able |= F.contains("lower", F.lit(need))
        able = able if kind in NEEDS else F.col("text").rlike(pattern)
        rows = rows.withColumn(kind, F.when(able, _spans(kind, pattern, group, least)).otherwise(none))
    known = F.concat(*FORMATS)
    other = rf"(?![A-Za-z0-9]*(?i:{words}))"
    string = rf"(?<![A-Za-z0-9])(?={CANDIDATE})(?:{other}[A-Za-z0-9]++|[+/_=-])++"
    run = rf"(?<![A-Za-z0-9]){other}{RUN}"
    able = F.col("text").rlike(CANDIDATE)
    rows = rows.select("id", "text", known.alias("known"), *(
        F.when(able, _spans("entropy", pattern, 0, WINDOW)).otherwise(none).alias(name) for name, pattern in (("strings", string), ("runs", run))))

    def random(span: Column) -> Column:
        string = span["string"]
        enough = F.lit(None).cast("double")
        for pattern, bits in reversed(classes):
            enough = F.when(string.rlike(pattern), F.lit(bits)).otherwise(enough)
        plain = ~string.rlike("[0-9]") | ~string.rlike("[A-Za-z]")
        for pattern in allowed:
            plain |= string.rlike(pattern)
        return F.when(plain, F.lit(False)).otherwise(_bits(string, WINDOW) >= enough)

    # Spans that overlap no known one, then runs that lie in no string found.
    for name in ("strings", "runs"):
        rows = rows.withColumn(name, F.when(F.size(name) > 0, _apart(
            F.col(name), F.col("known"), lambda s: s["stop"], lambda s, reach: reach <= s["start"])).otherwise(none))
    rows = rows.withColumn("strings", F.filter("strings", random))
    rows = rows.withColumn("runs", F.when(F.size("runs") > 0, F.filter(_apart(
        F.col("runs"), F.col("strings"), lambda s: s["start"] + 1, lambda s, reach: reach < s["stop"]), random)).otherwise(none))
    spans = F.sort_array(F.concat("known", "strings", "runs"))
    names = F.array(*map(F.lit, KINDS))
    return rows.select(F.col("id").alias(id_col), F.transform(spans, lambda s: F.struct(
        F.get(names, s["kind"]).alias("kind"), s["start"].alias("start"), s["stop"].alias("stop"))).alias("secrets"))
