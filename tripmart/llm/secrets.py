"""Find credentials in text: known formats first, then strings that look random.

Known formats are matched by pattern.  What else may be a key is judged by the
Shannon entropy of a window that slides over each candidate string; a step
changes the sum by the counts of one character in and one out, which are taken
from the window.  Strings on the allow list (identifiers, examples, plain
sequences) are left alone, but not the text that is joined to them.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmart.llm.text import let


@dataclass(frozen=True)
class Format:
    """A known credential format: its pattern, and the least length of the secret in a group of it.

    hint is a pattern that is quick to search for, and found wherever the format is.
    """

    kind: str
    pattern: str
    group: int
    least: int
    hint: str


FORMATS = (
    Format(
        "assign",
        r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
        r"""[:=]\x20*["']?[A-Za-z0-9+/_.=-]{6}""",
    ),
    Format("access", r"AKIA[A-Z0-9]{16,}", 0, 20, "AKIA"),
    Format("hex", r"[0-9a-f]{24,}", 0, 24, "[0-9a-f]{24}"),
)


@dataclass(frozen=True)
class CharacterClass:
    """Strings over one alphabet, with the entropy in bits a character from which a window looks random."""

    name: str
    letters: str
    least_bits: float


# Looked up in this order: a string belongs to the first class that covers it.
CLASSES = (
    CharacterClass("hexadecimal", "0-9A-Fa-f", 3.0),
    CharacterClass("base64", "A-Za-z0-9+/_=-", 3.7),
)
WINDOW = 20

# Harmless text is cut off a string, and what is left is judged: a key may follow a path or the word sample.
_PLAIN = r"(?:[a-z0-9]{1,19}|[A-Z]?[a-z]+|[A-Z]+|[0-9]+)(?![A-Za-z0-9])"
_EXAMPLE = (
    r"(?<![A-Za-z0-9])(?=[A-Za-z0-9]*(?i:example|sample|placeholder|your[_-]?(?:key|token|secret)"
    r"|abcdefgh|0123456789|xxxxxx))[A-Za-z0-9]++"
)
_PATH = r"^/?(?=(?:[a-z0-9_-]+/){2})" + _PLAIN
HARMLESS = f"(?:{_PATH}|{_EXAMPLE})(?:[+/_=-]++{_PLAIN})*+"

# Strings that look random but are no secrets: identifiers, plain numbers and words.
ALLOWED = (
    r"^[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}$",
    r"^[0-9+/_=-]+$",
    r"^[A-Za-z+/_=-]+$",
)


# Appending copies an array, so sums are gathered in blocks of this many.
_BLOCK = 256


def _starts(steps: Column) -> Column:
    """The running sum of (gap, length) pairs: where each length begins."""

    def append(s: Column, x: Column) -> Column:
        start = s["at"] + x["gap"]
        return F.struct((start + x["length"]).alias("at"), F.array_append(s["starts"], start).alias("starts"))

    def append_block(s: Column, block: Column) -> Column:
        none = F.array().cast("array<int>")
        return let(
            F.aggregate(block, F.struct(s["at"].alias("at"), none.alias("starts")), append),
            lambda b: F.struct(b["at"].alias("at"), F.array_append(s["blocks"], b["starts"]).alias("blocks")),
        )

    def summed(steps: Column) -> Column:
        firsts = F.sequence(F.lit(1), F.size(steps), F.lit(_BLOCK))
        nothing = F.struct(F.lit(0).alias("at"), F.array().cast("array<array<int>>").alias("blocks"))
        blocks = F.transform(firsts, lambda i: F.slice(steps, i, F.lit(_BLOCK)))
        return F.flatten(F.aggregate(blocks, nothing, append_block, lambda s: s["blocks"]))

    return let(steps, summed)


def _meets(spans: Column, x: Column) -> Column:
    """Whether x overlaps one of the spans, which are in order and apart.

    A binary search finds the last of them that begins before x ends.
    """

    def halve(s: Column, _: Column) -> Column:
        middle = F.shiftright(s["low"] + s["high"], 1)
        before = F.get(spans["start"], middle) < x["end"]
        return F.when(s["low"] >= s["high"], s).otherwise(
            F.struct(
                F.when(before, middle + 1).otherwise(s["low"]).alias("low"),
                F.when(before, s["high"]).otherwise(middle).alias("high"),
            )
        )

    n = F.size(spans["start"])
    steps = F.sequence(F.lit(0), F.ceil(F.log2(n + F.lit(1.0))).cast("int"))
    n_before = F.aggregate(steps, F.struct(F.lit(0).alias("low"), n.alias("high")), halve, lambda s: s["low"])
    return F.coalesce(F.get(spans["end"], n_before - 1) > x["start"], F.lit(False))


def _spans(text: Column, pattern: str, group: int, kind_no: int, kind: str, hint: str) -> Column:
    """Every match of a pattern as (start, kind_no, end, kind, secret), in code points."""
    whole = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    secrets = whole if group == 0 else F.regexp_extract_all(text, F.lit(pattern), F.lit(group))

    def located(found: Column) -> Column:
        # The text between matches gives each match its place.
        gaps = F.transform(F.split(text, pattern, -1), F.length)
        starts = _starts(F.arrays_zip(gaps.alias("gap"), F.transform(found, F.length).alias("length")))
        return F.transform(
            F.arrays_zip(F.slice(starts, 1, F.size(found)).alias("start"), found.alias("found"), secrets.alias("secret")),
            lambda x: F.struct(
                x["start"].alias("start"),
                F.lit(kind_no).alias("kind_no"),
                (x["start"] + F.length(x["found"])).alias("end"),
                F.lit(kind).alias("kind"),
                x["secret"].alias("secret"),
            ),
        )

    none = F.array().cast("array<struct<start:int,kind_no:int,end:int,kind:string,secret:string>>")
    spans = let(whole, lambda found: F.when(F.size(found) > 0, located(found)).otherwise(none))
    return F.when(text.rlike(hint), spans).otherwise(none)


def _known(text: Column, kind_no: int, f: Format) -> Column:
    spans = _spans(text, f.pattern, f.group, kind_no, f.kind, f.hint)
    return F.filter(spans, lambda x: F.length(x["secret"]) >= f.least)


def _c_log_c(count: Column) -> Column:
    return F.when(count > 1, count * F.log2(count.cast("double"))).otherwise(F.lit(0.0))


def _count(letters: Column, letter: Column) -> Column:
    return F.size(letters) - F.size(F.array_remove(letters, letter))


def random_part(candidate: Column, window: int, least_bits: Column) -> Column:
    """From the first to the last window of high entropy: (first, last), 0-based with last exclusive; null if none.

    H = log2(w) - sum(c * log2(c)) / w over the letter counts c of a window w
    long.  Moving on by one letter changes two of the counts, and only those
    are computed anew.
    """

    def slide(x: Column) -> Column:
        letters = x["letters"]

        def step(s: Column, i: Column) -> Column:
            held = F.slice(letters, F.greatest(i - window, F.lit(0)) + 1, F.least(i, F.lit(window)))
            return let(held, lambda held: moved(s, i, held))

        def moved(s: Column, i: Column, held: Column) -> Column:
            left = F.get(letters, i - window)
            gone = F.when(i >= window, _count(held, left)).otherwise(F.lit(0))
            entering = F.get(letters, i)
            there = _count(held, entering) - F.when((i >= window) & (left == entering), 1).otherwise(0)
            total = s["total"] - _c_log_c(gone) + _c_log_c(gone - 1) + _c_log_c(there + 1) - _c_log_c(there)
            hot = (i + 1 >= window) & (F.log2(F.lit(float(window))) - total / window >= x["least_bits"])
            return F.struct(
                total.alias("total"),
                F.when(hot & s["first"].isNull(), i + 1 - window).otherwise(s["first"]).alias("first"),
                F.when(hot, i + 1).otherwise(s["last"]).alias("last"),
            )

        empty = F.struct(
            F.lit(0.0).alias("total"), F.lit(None).cast("int").alias("first"), F.lit(None).cast("int").alias("last")
        )
        return F.aggregate(F.sequence(F.lit(0), F.size(letters) - 1), empty, step)

    found = let(F.struct(F.split(candidate, "").alias("letters"), least_bits.alias("least_bits")), slide)
    return F.when(F.length(candidate) >= window, found)


def _random_strings(text: Column, window: int) -> Column:
    """Spans of kind entropy: the random-looking part of every candidate string that is not allowed."""
    letters = CLASSES[-1].letters
    whole = _spans(text, f"(?<![{letters}])[{letters}]{{{window},}}+", 0, len(FORMATS), "entropy", "[0-9]")
    # A key whose own last piece holds the word EXAMPLE is one from a manual.
    part = f"{HARMLESS}|((?:(?!{_EXAMPLE})[{letters}]){{{window},}}+)(?![A-Za-z0-9]+EXAMPLE)"

    def parts(x: Column) -> Column:
        found = F.filter(
            _spans(x["secret"], part, 1, len(FORMATS), "entropy", "[0-9]"), lambda p: F.length(p["secret"]) >= window
        )
        return F.transform(
            found, lambda p: p.withField("start", p["start"] + x["start"]).withField("end", p["end"] + x["start"])
        )

    candidates = F.flatten(F.transform(whole, parts))

    def suspicious(x: Column) -> Column:
        keep = F.lit(True)
        for pattern in ALLOWED:
            keep = keep & ~x["secret"].rlike(pattern)
        return keep

    def least_bits(secret: Column) -> Column:
        bits = F.lit(CLASSES[-1].least_bits)
        for c in reversed(CLASSES[:-1]):
            bits = F.when(secret.rlike(f"^[{c.letters}]+$"), F.lit(c.least_bits)).otherwise(bits)
        return bits

    def narrowed(x: Column) -> Column:
        return let(
            random_part(x["secret"], window, least_bits(x["secret"])),
            lambda part: F.struct(
                (x["start"] + part["first"]).alias("start"),
                x["kind_no"].alias("kind_no"),
                (x["start"] + part["last"]).alias("end"),
                x["kind"].alias("kind"),
                x["secret"].alias("secret"),
            ),
        )

    found = F.transform(F.filter(candidates, suspicious), narrowed)
    return F.filter(found, lambda x: x["start"].isNotNull())


def find_secrets(docs: DataFrame, text: str = "text", window: int = WINDOW) -> DataFrame:
    """Add to each row the secrets in its text.

    known_secrets holds the matches of known formats, random_strings the
    further strings of high entropy that overlap none of them; both are arrays
    of (start, kind_no, end, kind) ordered by place, in code points with the end
    exclusive.  A null or empty text has neither.  Every row is returned, and
    repeated rows get equal results.  Columns of these two names are replaced.
    """
    whole = F.coalesce(F.col(text), F.lit(""))
    known = [_known(whole, i, f) for i, f in enumerate(FORMATS)]
    out = docs.withColumn("known_secrets", F.sort_array(F.concat(*known)))

    def apart_from(kind_no: int, found: Column) -> Column:
        # Matches of one format never overlap each other.
        of_format = F.filter("known_secrets", lambda k: k["kind_no"] == kind_no)
        ends = F.struct(of_format["start"].alias("start"), of_format["end"].alias("end"))
        return let(ends, lambda spans: F.filter(found, lambda x: ~_meets(spans, x)))

    random_strings = _random_strings(whole, window)
    for i in range(len(FORMATS)):
        random_strings = apart_from(i, random_strings)
    out = out.withColumn("random_strings", random_strings)

    def placed(spans: str) -> Column:
        return F.transform(spans, lambda x: x.dropFields("secret"))

    return out.withColumns({"known_secrets": placed("known_secrets"), "random_strings": placed("random_strings")})


def listed(spans: Column) -> Column:
    """Spans as text: kind:start:end, joined by commas."""
    return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")
