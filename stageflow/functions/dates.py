"""Normalising date text to ``MM/dd/yyyy HH:mm:ss``.

Extract files carry dates in ``MM/dd/yyyy`` followed by `` HH:mm:ss``,
`` HH:mm``, `` HH`` or nothing. Two readings exist:

* strict: the text must match one of the four patterns in full and name a
  real instant;
* lenient: the reading of a lenient calendar parser -- a prefix is enough, digit
  counts are free and out-of-range fields roll over (``02/30`` is March 2nd).

Both are plain column expressions (regex capture plus date arithmetic), so they
stay inside whole-stage code generation; neither changes session settings.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The four load patterns, in the order they are tried, and the output pattern.
LOAD_PATTERNS = ("MM/dd/yyyy HH:mm:ss", "MM/dd/yyyy HH:mm", "MM/dd/yyyy HH", "MM/dd/yyyy")
OUTPUT_PATTERN = "MM/dd/yyyy HH:mm:ss"

# Lenient reading from the start of the text: optional spaces, M '/' optional
# spaces, d '/' optional spaces, y; then optionally spaces and H, ':' mm, ':' ss.
LENIENT_REGEX = r"^ *([0-9]+)/ *([0-9]+)/ *([0-9]+)(?: +([0-9]+)(?::([0-9]+)(?::([0-9]+))?)?)?"
# Strict full match of one of the four patterns (\z: no trailing line terminator).
STRICT_REGEX = r"^([0-9]{2})/([0-9]{2})/([0-9]{4})(?: ([0-9]{2})(?::([0-9]{2})(?::([0-9]{2}))?)?)?\z"
# The same texts without the year 0, which no timestamp has.
PLAIN_REGEX = r"^[0-9]{2}/[0-9]{2}/(?!0000)[0-9]{4}(?: [0-9]{2}(?::[0-9]{2}){0,2})?\z"

# Field values beyond these bounds are treated as unreadable; they keep the
# arithmetic inside the timestamp range (the parser being mimicked would roll
# them over to far-away years that cannot be written with four digits anyway).
_BOUNDS = {"M": 120_000, "d": 4_000_000, "H": 100_000_000, "mm": 6_000_000_000,
           "ss": 1_000_000_000_000}


def regex_groups(s: Column, regex: str, n: int) -> Column:
    """Groups 1..n of ``regex`` matched at the start of ``s``, as an array; null if no match.

    One ``regexp_replace`` rewrites the text into its groups joined by a control
    character, so a single regex evaluation serves every group. The mark in front
    is U+FFFF, which no text matched here starts with. Groups that do
    not take part in the match are empty strings. Keep the result in a column
    of its own (``withColumn``) when several expressions read it, so the regex
    runs once per row.
    """
    rep = "\uffff" + "\u0001".join(f"${k}" for k in range(1, n + 1))
    r = F.regexp_replace(s, f"(?s)^(?:{regex}).*", rep)
    matched = r.startswith("\uffff") & F.coalesce(~s.startswith("\uffff"), F.lit(False))
    return F.when(matched, F.split(F.substring(r, 2, 1 << 30), "\u0001", -1))


def _num(g: Column) -> Column:
    return F.when(g != "", g.try_cast("bigint")).otherwise(F.lit(0).cast("bigint"))


def lenient_groups(s: Column) -> Column:
    """First step of the lenient reading: the six captured numbers as text."""
    return regex_groups(s, LENIENT_REGEX, 6)


def _fdiv(a: Column, b: int) -> Column:
    """Floor division of whole numbers (exact for the magnitudes bounded above)."""
    return F.floor(a / F.lit(b)).cast("long")


def _flag(c: Column) -> Column:
    return c.cast("long")


def lenient_stages(g: str, p: str) -> list[dict[str, Column]]:
    """Projections that turn a :func:`lenient_groups` column ``g`` into ``<p>ts``.

    Pure whole-number calendar arithmetic (days from a civil date and back,
    proleptic Gregorian) in four small projections, so each value is computed
    once and the generated code stays compact. Apply them in order with
    ``withColumns``; ``<p>ts`` is the TIMESTAMP_NTZ, null when unreadable.
    """
    def c(name: str) -> Column:
        return F.col(p + name)

    grp = F.col(g)
    stage1 = {p + "y": F.get(grp, 2).try_cast("bigint"),
              p + "mo": _num(F.get(grp, 0)), p + "d": _num(F.get(grp, 1)),
              p + "h": _num(F.get(grp, 3)), p + "mi": _num(F.get(grp, 4)),
              p + "s": _num(F.get(grp, 5))}
    ok = (grp.isNotNull() & c("y").between(0, 9999) & (c("mo") <= _BOUNDS["M"])
          & (c("d") <= _BOUNDS["d"]) & (c("h") <= _BOUNDS["H"]) & (c("mi") <= _BOUNDS["mm"])
          & (c("s") <= _BOUNDS["ss"]))
    tm = c("y") * 12 + c("mo") - 1
    y0 = _fdiv(tm, 12)
    m0 = tm - y0 * 12 + 1
    ya = y0 - _flag(m0 <= 2)
    era = _fdiv(ya, 400)
    yoe = ya - era * 400
    doy = _fdiv(153 * (m0 + 9 - 12 * _flag(m0 > 2)) + 2, 5)
    stage2 = {p + "ok": ok, p + "era": era, p + "yoe": yoe, p + "doy": doy}
    days0 = (c("era") * 146097 + c("yoe") * 365 + _fdiv(c("yoe"), 4) - _fdiv(c("yoe"), 100)
             + c("doy") - 719468)
    secs = ((days0 + c("d") - 1) * 86400 + c("h") * 3600 + c("mi") * 60 + c("s"))
    stage3 = {p + "secs": F.when(c("ok"), secs)}
    z = _fdiv(c("secs"), 86400) + 719468
    stage4 = {p + "z": z, p + "rem": c("secs") - _fdiv(c("secs"), 86400) * 86400}
    era2 = _fdiv(c("z"), 146097)
    stage5 = {p + "era2": era2, p + "doe2": c("z") - era2 * 146097}
    doe2 = c("doe2")
    yoe2 = _fdiv(doe2 - _fdiv(doe2, 1460) + _fdiv(doe2, 36524) - _fdiv(doe2, 146096), 365)
    stage6 = {p + "yoe2": yoe2}
    doy2 = doe2 - (365 * c("yoe2") + _fdiv(c("yoe2"), 4) - _fdiv(c("yoe2"), 100))
    stage7 = {p + "doy2": doy2}
    mp2 = _fdiv(5 * c("doy2") + 2, 153)
    stage8 = {p + "mp2": mp2}
    day = c("doy2") - _fdiv(153 * c("mp2") + 2, 5) + 1
    month = c("mp2") + 3 - 12 * _flag(c("mp2") >= 10)
    stage9 = {p + "D": day, p + "M": month}
    year = c("yoe2") + c("era2") * 400 + _flag(c("M") <= 2)
    hh = _fdiv(c("rem"), 3600)
    mi = _fdiv(c("rem") - hh * 3600, 60)
    ts = F.make_timestamp_ntz(year.cast("int"), c("M").cast("int"), c("D").cast("int"),
                              hh.cast("int"), mi.cast("int"),
                              (c("rem") - hh * 3600 - mi * 60).cast("int"))
    stage10 = {p + "ts": F.when(c("secs").isNotNull() & year.between(1, 9999), ts)}
    return [stage1, stage2, stage3, stage4, stage5, stage6, stage7, stage8, stage9, stage10]


LENIENT_WORK = ("y", "mo", "d", "h", "mi", "s", "ok", "era", "yoe", "doy", "secs", "z", "rem",
                "era2", "doe2", "yoe2", "doy2", "mp2", "D", "M")


def with_lenient(df, src: str, out: str, prefix: str = "_ln_"):
    """Adds ``out``: the lenient reading of column ``src`` as TIMESTAMP_NTZ (null if unreadable)."""
    df = df.withColumn(prefix + "g", lenient_groups(F.col(src)))
    for stage in lenient_stages(prefix + "g", prefix):
        df = df.withColumns(stage)
    return (df.withColumnRenamed(prefix + "ts", out)
            .drop(prefix + "g", *[prefix + n for n in LENIENT_WORK]))


def lenient_from_groups(g: Column) -> Column:
    """The instant computed from :func:`lenient_groups` in one expression, or null.

    For single, small uses; :func:`with_lenient` is the staged form for bulk work.
    """
    y = F.get(g, 2).try_cast("bigint")
    mon, day, hh, mi, ss = (_num(F.get(g, k)) for k in (0, 1, 3, 4, 5))
    in_bounds = ((y.between(0, 9999)) & (mon <= _BOUNDS["M"]) & (day <= _BOUNDS["d"])
                 & (hh <= _BOUNDS["H"]) & (mi <= _BOUNDS["mm"]) & (ss <= _BOUNDS["ss"]))
    # Year 0 does not exist as a timestamp: start from year 1 and step back 12 months.
    year_start = F.make_timestamp_ntz(F.greatest(F.least(y, F.lit(9999)), F.lit(1)).cast("int"),
                                      F.lit(1), F.lit(1), F.lit(0), F.lit(0), F.lit(0))
    months = (mon - 1) - F.when(y == 0, F.lit(12)).otherwise(F.lit(0))
    seconds = (day - 1) * 86400 + hh * 3600 + mi * 60 + ss
    ts = F.timestamp_add("SECOND", F.when(in_bounds, seconds).otherwise(F.lit(0)),
                         F.timestamp_add("MONTH", F.when(in_bounds, months).otherwise(F.lit(0)),
                                         year_start))
    return F.when(g.isNotNull() & in_bounds & F.year(ts).between(1, 9999), ts)


def plain_timestamp(s: Column) -> Column:
    """The instant of a text that matches a load pattern in full with every field in range.

    Null for anything else. The text is put in ISO order with the missing part of the
    time added, which a cast reads far faster than the lenient arithmetic.
    """
    time = F.concat(F.substring(s, 11, 9), F.substring(F.lit(" 00:00:00"), F.length(s) - 9, F.lit(9)))
    iso = F.concat(F.substring(s, 7, 4), F.lit("-"), F.substring(s, 1, 2), F.lit("-"),
                   F.substring(s, 4, 2), time)
    return F.when(s.rlike(PLAIN_REGEX), iso.try_cast("timestamp_ntz"))


def lenient_timestamp(s: Column) -> Column:
    """The lenient reading of ``s`` as TIMESTAMP_NTZ, or null when unreadable.

    Most texts are plain dates; only the others go through the lenient arithmetic.
    """
    return F.coalesce(plain_timestamp(s), _rolled_timestamp(s))


def _rolled_timestamp(s: Column) -> Column:
    """The lenient reading of any text, with fields out of range rolled over.

    The steps pass an array of one element or none, so each value is computed once.
    It also keeps the arithmetic out of the query's generated method, which the JVM
    would only interpret once it has grown large.
    """
    def in_bounds(n: Column) -> Column:
        return (n[2].between(0, 9999) & (n[0] <= _BOUNDS["M"]) & (n[1] <= _BOUNDS["d"])
                & (n[3] <= _BOUNDS["H"]) & (n[4] <= _BOUNDS["mm"]) & (n[5] <= _BOUNDS["ss"]))

    def instant(n: Column) -> Column:
        # Year 0 does not exist as a timestamp: start from year 1 and step back 12 months.
        year = F.make_timestamp_ntz(F.greatest(n[2], F.lit(1)).cast("int"), F.lit(1), F.lit(1),
                                    F.lit(0), F.lit(0), F.lit(0))
        months = n[0] - 1 - F.when(n[2] == 0, F.lit(12)).otherwise(F.lit(0))
        seconds = (n[1] - 1) * 86400 + n[3] * 3600 + n[4] * 60 + n[5]
        return F.timestamp_add("SECOND", seconds, F.timestamp_add("MONTH", months, year))

    groups = F.filter(F.transform(F.array(s), lenient_groups), lambda g: g.isNotNull())
    numbers = F.filter(F.transform(groups, lambda g: F.transform(g, _num)), in_bounds)
    return F.get(F.filter(F.transform(numbers, instant), lambda ts: F.year(ts).between(1, 9999)), 0)


def lenient_normalize(s: Column) -> Column:
    """Lenient rewrite to ``MM/dd/yyyy HH:mm:ss``; unreadable text and null stay as they are."""
    ts = lenient_timestamp(s)
    return F.coalesce(F.date_format(ts, OUTPUT_PATTERN), s)


def strict_groups(s: Column) -> Column:
    return regex_groups(s, STRICT_REGEX, 6)


def strict_from_groups(g: Column) -> Column:
    """The instant named by a strict match, or null."""
    nums = [F.when(F.get(g, k) != "", F.get(g, k).try_cast("int")).otherwise(F.lit(0))
            for k in range(6)]
    mon, day, y, hh, mi, ss = nums
    ts = F.try_make_timestamp_ntz(y, mon, day, hh, mi, ss)
    return F.when(g.isNotNull() & (hh <= 23) & (mi <= 59) & (ss <= 59) & (y >= 1), ts)


def strict_timestamp(s: Column) -> Column:
    """The instant named by ``s`` when it matches a load pattern exactly, else null."""
    return strict_from_groups(strict_groups(s))


def strict_pattern_name(s: Column) -> Column:
    """Which strict pattern ``s`` matches: 'seconds', 'minutes', 'hours', 'date' or null."""
    parsed = strict_timestamp(s).isNotNull()
    n = F.length(s)
    return (F.when(parsed & (n == 19), F.lit("seconds"))
            .when(parsed & (n == 16), F.lit("minutes"))
            .when(parsed & (n == 13), F.lit("hours"))
            .when(parsed & (n == 10), F.lit("date")))


def strict_normalize(s: Column) -> Column:
    """Strict rewrite to ``MM/dd/yyyy HH:mm:ss``; anything else stays as it is."""
    return F.coalesce(F.date_format(strict_timestamp(s), OUTPUT_PATTERN), s)


def normalize_dates(df, fields: list[str], lenient: bool = True):
    """Rewrite the named text columns of ``df`` to ``MM/dd/yyyy HH:mm:ss``.

    Lenient mode reads as a lenient calendar parser would; strict mode accepts
    only exact matches of the four load patterns. Text that cannot be read, and
    nulls, stay as they are. With no fields nothing is added to the plan.
    """
    if not fields:
        return df
    out = df
    for f in fields:
        if lenient:
            out = with_lenient(out, f, "_lenient_ts")
            out = out.withColumn(f, F.coalesce(F.date_format("_lenient_ts", OUTPUT_PATTERN),
                                               F.col(f))).drop("_lenient_ts")
        else:
            out = out.withColumn(f, strict_normalize(F.col(f)))
    return out
