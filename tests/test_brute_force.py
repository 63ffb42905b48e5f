"""Jobs without reference SQL, checked against plain-Python versions at sf0.01."""

from __future__ import annotations

import datetime as dt
import re
from decimal import Decimal

import duckdb
import pytest

from stageflow.jobs import landing

LENIENT = re.compile(r"^ *(\d+)/ *(\d+)/ *(\d+)(?: +(\d+)(?::(\d+)(?::(\d+))?)?)?")
STRICT = re.compile(r"^(\d{2})/(\d{2})/(\d{4})(?: (\d{2})(?::(\d{2})(?::(\d{2}))?)?)?\Z")


def fmt(ts: dt.datetime) -> str:
    return (f"{ts.month:02d}/{ts.day:02d}/{ts.year:04d} "
            f"{ts.hour:02d}:{ts.minute:02d}:{ts.second:02d}")


def lenient(raw: str | None) -> str | None:
    ts = lenient_ts(raw)
    return raw if ts is None else fmt(ts)


def lenient_ts(raw: str | None) -> dt.datetime | None:
    m = LENIENT.match(raw or "") if raw is not None else None
    if m is None or not m.group(3).isascii():
        return None
    y, mon, day = int(m.group(3)), int(m.group(1)), int(m.group(2))
    hh, mi, ss = (int(g) if g else 0 for g in m.group(4, 5, 6))
    months = y * 12 + (mon - 1)
    yy, mm = divmod(months, 12)
    if not 1 <= yy <= 9999:
        return None
    try:
        ts = dt.datetime(yy, mm + 1, 1) + dt.timedelta(days=day - 1, hours=hh, minutes=mi,
                                                       seconds=ss)
    except OverflowError:
        return None
    return ts if 1 <= ts.year <= 9999 else None


def strict(raw: str | None) -> str | None:
    m = STRICT.match(raw) if raw is not None else None
    if m is None:
        return None
    mon, day, y = int(m.group(1)), int(m.group(2)), int(m.group(3))
    hh, mi, ss = (int(g) if g else 0 for g in m.group(4, 5, 6))
    try:
        return fmt(dt.datetime(y, mon, day, hh, mi, ss))
    except ValueError:
        return None


def test_lenient_dates_match_python(spark, sf001):
    rows = landing.lenient_date_normalization(spark, sf001).collect()
    assert rows
    bad = [(r.raw, r.normalized) for r in rows if lenient(r.raw) != r.normalized]
    assert bad == []


def test_strict_dates_match_python(spark, sf001):
    rows = landing.strict_date_normalization(spark, sf001).collect()
    bad = [(r.raw, r.parsed, r.normalized) for r in rows
           if (strict(r.raw) is not None) != r.parsed
           or r.normalized != (strict(r.raw) if r.parsed else r.raw)
           or (r.parsed and r.normalized != lenient(r.raw))]
    assert bad == []


INT_RE = re.compile(r"^[\x00-\x20]*([+-]?\d+)[\x00-\x20]*\Z")
DEC_RE = re.compile(r"^[\x00-\x20]*([+-]?)(\d*)(?:\.(\d*))?[\x00-\x20]*\Z")


def convert(text: str, data_type: str):
    """(ok, value) under the conversion rules, in plain Python."""
    if text == "":
        return True, None
    t = data_type.upper()
    if t == "STRING":
        return True, text
    if t in ("BIGINT", "INT"):
        m = INT_RE.match(text)
        if not m or not m.group(1).lstrip("+-").isascii():
            return False, None
        v = int(m.group(1))
        bound = 2 ** 63 if t == "BIGINT" else 2 ** 31
        return (-bound <= v < bound), (v if -bound <= v < bound else None)
    m = re.match(r"DECIMAL\((\d+),(\d+)\)", t)
    if m:
        p, s = int(m.group(1)), int(m.group(2))
        d = DEC_RE.match(text)
        if not d or not (d.group(2) or d.group(3)) or len(d.group(2)) > p - s \
                or len(d.group(3) or "") > s or not (d.group(2) + (d.group(3) or "")).isascii():
            return False, None
        return True, Decimal(f"{d.group(1)}{d.group(2) or '0'}.{d.group(3) or '0'}")
    ts = lenient_ts(text)
    return (ts is not None), ts


def test_cast_records_match_python(spark, sf001):
    con = duckdb.connect()
    cmap = con.execute(
        f"SELECT column_name, data_type FROM '{sf001}/column_map.parquet' "
        "WHERE table_name = 'PAYMENT_TXN' ORDER BY position").fetchall()
    got = landing.cast_extract_records(spark, sf001).collect()
    lines = {(r[0], r[1]): r[2] for r in con.execute(
        f"SELECT file_path, line_no, value FROM '{sf001}/extract_lines.parquet'").fetchall()}
    assert got
    for r in got:
        fields = lines[(r.file_path, r.line_no)].split("\t")
        results = [convert(f, t) for f, (_, t) in zip(fields, cmap)]
        ok = all(x[0] for x in results)
        assert r.accepted == ok, (r.file_path, r.line_no, fields)
        reason = next((c for (c, _), x in zip(cmap, results) if not x[0]), None)
        assert r.reason == reason
        if ok:
            assert [r[c] for c, _ in cmap] == [x[1] for x in results]


def test_approx_distinct_lines(spark, sf001):
    got = {r.table_name: (r.n_lines, r.approx_distinct)
           for r in landing.approx_distinct_lines(spark, sf001).collect()}
    exact = dict((t, (n, d)) for t, n, d in duckdb.connect().execute(
        f"""SELECT regexp_extract(regexp_extract(file_path, '[^/]*$'),
                   '^(.+)_([0-9]{{6,8}})_([0-9]{{6,8}})_([0-9]{{6,8}})\\.EXT$', 1) AS t,
                   count(*), count(DISTINCT value)
            FROM '{sf001}/extract_lines.parquet' GROUP BY 1 HAVING t <> ''""").fetchall())
    assert set(got) == set(exact)
    for t, (n, d) in exact.items():
        assert got[t][0] == n
        if d < 1000:
            assert got[t][1] == d
        else:
            assert abs(got[t][1] - d) <= 0.05 * d


def test_line_length_quantiles_within_rank_error(spark, sf001):
    con = duckdb.connect()
    lens = {}
    for t, n in con.execute(
            f"""SELECT regexp_extract(regexp_extract(file_path, '[^/]*$'),
                   '^(.+)_([0-9]{{6,8}})_([0-9]{{6,8}})_([0-9]{{6,8}})\\.EXT$', 1) AS t,
                   length(value) FROM '{sf001}/extract_lines.parquet'""").fetchall():
        if t:
            lens.setdefault(t, []).append(n)
    for r in landing.approx_line_length_quantiles(spark, sf001).collect():
        xs = sorted(lens[r.table_name])
        n = len(xs)
        assert r.n_lines == n and r.max_len == xs[-1]
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert v in xs
            lo, hi = xs.index(v), n - 1 - xs[::-1].index(v)
            target = q * n
            assert lo - 0.01 * n - 1 <= target <= hi + 0.01 * n + 1, (r.table_name, q)


@pytest.mark.parametrize("name", ["drop_seen_files", "extract_file_gate"])
def test_gate_rules_match_python(spark, sf001, name):
    con = duckdb.connect()
    files = con.execute(f"""
        SELECT l.file_path, md5(string_agg(e.value || chr(10), '' ORDER BY e.line_no)),
               list(e.value ORDER BY e.line_no), list(e.line_no ORDER BY e.line_no)
        FROM '{sf001}/landing_files.parquet' l JOIN '{sf001}/extract_lines.parquet' e
        USING (file_path) GROUP BY 1""").fetchall()
    widths = {}
    for (line,) in con.execute(f"SELECT list_line FROM '{sf001}/load_list.parquet' "
                               "ORDER BY line_no").fetchall():
        widths.setdefault(line.split(",")[0], int(line.rsplit(",", 1)[1]))
    loaded = {m for (m,) in con.execute(
        f"SELECT md5 FROM '{sf001}/file_ledger.parquet' WHERE state = 'loaded'").fetchall()}
    route = re.compile(r"^(.+)_(\d{6,8})_(\d{6,8})_(\d{6,8})\.EXT\Z")
    strict_name = re.compile(r"^.+_\d{8}_\d{8}_\d{6}\.EXT\Z")
    cands = []
    for path, md5, values, nos in files:
        base = path.rsplit("/", 1)[1]
        m = route.match(base)
        if not m or m.group(1) not in widths:
            continue
        try:
            ok_name = bool(strict_name.match(base)) and bool(
                dt.datetime.strptime(m.group(2), "%Y%m%d")) and bool(
                dt.datetime.strptime(m.group(3) + m.group(4), "%Y%m%d%H%M%S"))
        except ValueError:
            ok_name = False
        bad = [(n, 0 if v == "" else v.count("\t") + 1) for v, n in zip(values, nos)
               if (0 if v == "" else v.count("\t") + 1) != widths[m.group(1)]]
        cands.append((path, md5, ok_name and not bad))
    expect = {}
    first = {}
    for path, md5, passing in sorted(cands):
        if md5 in loaded:
            expect[path] = ("duplicate", "ledger", passing)
        elif not passing:
            expect[path] = ("rejected", None, passing)
        elif md5 in first:
            expect[path] = ("duplicate", "run", passing)
        else:
            first[md5] = path
            expect[path] = ("fresh", None, passing)
    if name == "extract_file_gate":
        got = {r.file_path: r.verdict for r in landing.extract_file_gate(spark, sf001).collect()}
        assert got == {p: v for p, (v, _, _) in expect.items()}
    else:
        got = {r.file_path: r.seen for r in landing.drop_seen_files(spark, sf001).collect()}
        assert got == {p: s for p, (_, s, ok) in expect.items() if ok}
