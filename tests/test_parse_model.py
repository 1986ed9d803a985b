"""The Spark parsers against a plain-Python parser on random lines.

The lines are random junk made up for the test: commas, quotes, signs, digits,
blanks, tabs, letters and non-ASCII characters in random order, plus well-formed
flight lines with one field disturbed.
"""

from __future__ import annotations

import math
import random
import re

from tarmac.plans.current import with_flight_date
from tarmac.sources import airlines as air
from tarmac.sources import flights as fl
from tarmac.sources import kpi_lines as kl

from . import fixtures as fx

INT = re.compile(r"[+-]?[0-9]+")
DOUBLE = re.compile(r"[\x00-\x20]*[+-]?(NaN|Infinity|([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?)[\x00-\x20]*")
ALPHABET = [",", ",", ",", '"', "+", "-", "0", "1", "7", "9", " ", "\t", ".", "e", "x", "é", "١", "N", "a"]


def split(text: str, sep: str) -> list[str]:
    if text == "":
        return [""]
    parts = text.split(sep)
    while parts and parts[-1] == "":
        parts.pop()
    return parts


def read_int(text: str | None):
    if text is None:
        return None
    if text == "":
        return 0
    if INT.fullmatch(text) and -(2**31) <= int(text) < 2**31:
        return int(text)
    return None


def parse_flight(line: str):
    raw = split(line, ",")
    fields = [f.replace('"', "") for f in raw]

    def get(i: int) -> str | None:
        return fields[i] if i < len(fields) else None

    year, distance, delay = read_int(get(0)), read_int(get(17)), read_int(get(22))
    if len(fields) < 25:
        reason = "too_few_fields"
    elif year is None or distance is None or delay is None:
        reason = "bad_number"
    else:
        reason = None
    return (year, read_int(get(1)), get(4), distance, delay, get(24), reason)


def random_lines(rng: random.Random, n: int) -> list[str]:
    lines = []
    for _ in range(n):
        kind = rng.random()
        if kind < 0.4:
            lines.append("".join(rng.choice(ALPHABET) for _ in range(rng.randint(0, 60))))
        else:
            fields = [str(rng.randint(-5, 3000)) for _ in range(rng.randint(20, 31))]
            for _ in range(rng.randint(1, 3)):
                i = rng.randrange(len(fields))
                fields[i] = "".join(rng.choice(ALPHABET[3:]) for _ in range(rng.randint(0, 6)))
            lines.append(",".join(fields) + "," * rng.randint(0, 3))
    return lines


def test_flight_parser_matches_model(spark):
    lines = random_lines(random.Random(5), 4000)
    df = fx.flight_lines(spark, lines)
    got = {
        r["line_id"]: (r["year"], r["month"], r["iata_code"], r["distance"], r["arrival_delay"], r["cancelled_text"], r["reason"])
        for r in fl.parse_flight_lines(df).collect()
    }
    for i, line in enumerate(lines, start=1):
        assert got[i] == parse_flight(line), line
    cancelled = {r["line_id"]: r["cancelled"] for r in fl.flight_cancel_flags(df).collect()}
    for i, line in enumerate(lines, start=1):
        flag = parse_flight(line)[5]
        if len(split(line, ",")) >= 25:
            assert cancelled[i] == (flag not in ("", "0")), line
        else:
            assert i not in cancelled, line


def test_field_split_matches_model(spark):
    lines = random_lines(random.Random(6), 2000)
    df = fx.flight_lines(spark, lines)
    got = {r["line_id"]: (list(r["fields"]), r["field_count"]) for r in fl.flight_line_fields(df).collect()}
    for i, line in enumerate(lines, start=1):
        assert got[i] == (split(line, ","), len(split(line, ","))), line


def test_airline_and_kpi_parsers_match_model(spark):
    rng = random.Random(7)
    lines = ["".join(rng.choice(ALPHABET) for _ in range(rng.randint(0, 12))) for _ in range(1500)]
    parsed = {r["line_id"]: r for r in air.parse_airline_lines(fx.airline_lines(spark, lines)).collect()}
    for i, line in enumerate(lines, start=1):
        fields = split(line, ",")
        r = parsed[i]
        if len(fields) < 2:
            assert r["reason"] == "too_few_fields", line
        else:
            assert (r["iata_code"], r["airline"], r["reason"]) == (fields[0].replace('"', ""), fields[1].replace('"', ""), None)

    numbers = ["0.5", " 1.0E-4", "Infinity", "-Infinity", "NaN", "inf", "1e5", ".5", "5.", "+3", "1_0", "0x1p3", "1d", "--1", "1.2.3"]
    texts = [f"K{i}\t{rng.choice(numbers)}" + rng.choice(["", "\t", "\tz", "\t\t"]) for i in range(600)]
    texts += ["".join(rng.choice(ALPHABET + ["\t"] * 3) for _ in range(rng.randint(0, 10))) for _ in range(600)]
    rows = {r["line_id"]: r for r in kl.parse_kpi_lines(fx.kpi_lines(spark, [(1, "kpi", t) for t in texts])).collect()}
    for i, text in enumerate(texts, start=1):
        fields = split(text, "\t")
        r = rows[i]
        if len(fields) < 2:
            assert r["reason"] == "too_few_fields", text
        elif not DOUBLE.fullmatch(fields[1]):
            assert r["reason"] == "bad_number", text
        else:
            value = fields[1].strip("".join(chr(c) for c in range(33)))
            want = {"Infinity": math.inf, "+Infinity": math.inf, "-Infinity": -math.inf}.get(value)
            want = float(value) if want is None and "NaN" not in value else want
            assert r["reason"] is None and r["key"] == fields[0], text
            if want is None:
                assert math.isnan(r["kpi"]), text
            else:
                assert r["kpi"] == want, text


def test_a_number_is_read_from_its_field_once(spark):
    number = fl.number_at(fl.YEAR)
    assert str(number).count("translate") == 1
    texts = ["7", '"7"', "+7", "-7", "", " 7", "7.0", "7\n", "2147483648", "x", None]
    rows = spark.createDataFrame([([t],) for t in texts], "fields array<string>").select(number).collect()
    assert [r[0] for r in rows] == [7, 7, 7, -7, *[None] * 7]


def test_a_date_reads_each_of_its_fields_once(spark):
    flights = fl.accepted_flights(fl.parse_flight_lines(fx.flight_lines(spark))).select("fields")
    plan = lambda df: df._jdf.queryExecution().optimizedPlan().toString()
    dated = with_flight_date(flights).where("flight_date IS NOT NULL")
    assert plan(dated).count("translate") == plan(flights).count("translate") + 3
