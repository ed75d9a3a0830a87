"""Column functions against plain-Python statements of the same rules, on generated text.

Each example evaluates a whole list of values in one Spark job. Values are made up by the
generator: phone-like strings, callback comments, SMS texts with dates and odd separators.
"""

from __future__ import annotations

import datetime as dt
import re

from hypothesis import given, settings
from hypothesis import strategies as st

from cardaudit.functions import (
    card_fragment,
    first_digit_run,
    integer_key,
    phone_key,
    promised_time,
    strip_prefix,
    try_parse_timestamp,
)
from cardaudit.plans.sms import prepare_sms
from cardaudit import schemas

SETTINGS = settings(max_examples=5, deadline=None)
ALPHABET = "0123456789+-() .:abcXYZПерезвонить в \t*٣"
texts = st.lists(st.one_of(st.none(), st.text(alphabet=ALPHABET, max_size=30)), min_size=30, max_size=30)


def _eval(spark, values, *exprs):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    return [tuple(r) for r in df.select(*exprs).collect()]


@SETTINGS
@given(texts)
def test_keys(spark, values):
    rows = _eval(spark, values, phone_key("v"), strip_prefix("v"), card_fragment("v"), first_digit_run("v"))
    for v, (pk, sp, cf, fd) in zip(values, rows):
        if v is None:
            assert (pk, sp, cf, fd) == (None, None, None, None)
            continue
        assert pk == v[-10:]
        assert sp == v[4:]
        assert cf == (v[9:13] if len(v) > 8 else v[3:8])
        m = re.search(r"[0-9]+", v)
        assert fd == (m.group(0) if m else None)


comments = st.lists(
    st.one_of(
        st.none(),
        st.builds(lambda a, b, tail: f"Перезвонить в {a}:{b}{tail}",
                  st.text(alphabet="0123456789 ", max_size=3), st.text(alphabet="0123456789 ", max_size=3),
                  st.text(alphabet=", текст", max_size=5)),
        st.text(alphabet=ALPHABET, max_size=25),
    ),
    min_size=30, max_size=30,
)


@SETTINGS
@given(comments)
def test_promised_time(spark, values):
    hour, minute = promised_time("v")
    for v, (h, m) in zip(values, _eval(spark, values, hour, minute)):
        part = None if v is None else v[14:19]
        ok = part is not None and re.fullmatch(r"[0-9]{1,2}:[0-9]{1,2}", part)
        want = (int(part.split(":")[0]), int(part.split(":")[1])) if ok else (None, None)
        assert (h, m) == want, v


def _iso_or_none(text: str, year: int | None):
    try:
        if year is None:
            return dt.datetime.strptime(text, "%d.%m.%Y %H:%M:%S")
        return dt.datetime.strptime(f"{text[:5]}.{year} {text[6:]}", "%d.%m.%Y %H:%M:%S")
    except ValueError:
        return None


def _sent_at(text: str):
    ws = r"[\s\u0085   -     　]"
    m = re.search(rf"([0-9]{{2}}\.[0-9]{{2}}\.[0-9]{{4}}{ws}[0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}})|"
                  rf"([0-9]{{2}}\.[0-9]{{2}}{ws}[0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}})", text, flags=re.ASCII)
    if not m:
        return None
    if m.group(1):
        s = m.group(1)
        return _iso_or_none(s[:10] + " " + s[11:], None)
    s = m.group(2)
    return _iso_or_none(s[:5] + " " + s[6:], 2023)


def _date_texts():
    two = st.integers(0, 39).map(lambda n: f"{n:02d}")
    sep = st.sampled_from([" ", " ", "\t", "-", ""])
    full = st.builds(lambda d, m, y, s, hh, mm, ss: f"{d}.{m}.{y}{s}{hh}:{mm}:{ss}",
                     two, st.integers(0, 13).map(lambda n: f"{n:02d}"), st.sampled_from(["2023", "2024", "1999"]),
                     sep, two, two, two)
    short = st.builds(lambda d, m, s, hh, mm, ss: f"{d}.{m}{s}{hh}:{mm}:{ss}",
                      two, st.integers(0, 13).map(lambda n: f"{n:02d}"), sep, two, two, two)
    noise = st.text(alphabet="Карта *0123456789, ", max_size=12)
    return st.builds(lambda a, b, c: a + b + c, noise, st.one_of(full, short, noise), noise)


@SETTINGS
@given(st.lists(_date_texts(), min_size=30, max_size=30))
def test_sms_operation_time(spark, values):
    rows = [("f", i, "x", "79000000000", v, "d") for i, v in enumerate(values)]
    got = prepare_sms(spark.createDataFrame(rows, schemas.SMS_LOG)).orderBy("row_no").collect()
    for v, r in zip(values, got):
        assert r.sent_at == _sent_at(v), v


@SETTINGS
@given(st.lists(st.one_of(st.none(), st.text(alphabet="0123456789 \tab", max_size=22)), min_size=30, max_size=30))
def test_integer_key(spark, values):
    for v, (k,) in zip(values, _eval(spark, values, integer_key("v"))):
        t = None if v is None else v.strip(" \t\n\r\f\v")
        want = int(t) if t is not None and re.fullmatch(r"[0-9]{1,18}", t) else None
        assert k == want, repr(v)


@SETTINGS
@given(st.lists(st.builds(
    lambda d, m, y, h, mi, s, iso: (f"{y}-{m}-{d} {h}:{mi}:{s}" if iso else f"{d}.{m}.{y} {h}:{mi}:{s}"),
    st.integers(0, 32).map(lambda n: f"{n:02d}"), st.integers(0, 13).map(lambda n: f"{n:02d}"),
    st.sampled_from(["2023", "2024", "1999"]), st.integers(0, 25).map(lambda n: f"{n:02d}"),
    st.integers(0, 61).map(lambda n: f"{n:02d}"), st.integers(0, 61).map(lambda n: f"{n:02d}"), st.booleans(),
), min_size=30, max_size=30))
def test_time_parsing(spark, values):
    for v, (ts,) in zip(values, _eval(spark, values, try_parse_timestamp("v"))):
        fmt = "%Y-%m-%d %H:%M:%S" if "-" in v else "%d.%m.%Y %H:%M:%S"
        try:
            want = dt.datetime.strptime(v, fmt)
        except ValueError:
            want = None
        assert ts == want, v
