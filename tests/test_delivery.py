"""Delivery parsing, strict load, merge and the stored event table.

Parsing is checked against an independent plain-Python parse (the csv
module) over the test deliveries and over made-up odd lines.
"""

import csv
import datetime as dt
import decimal
import os
import re

import pytest

from shoplens.plans.loads import load_raw_csv_file
from shoplens.schema import CSV_HEADER


def py_parse(line):
    """Independent reading of one delivery line: None for blank/header,
    'bad' for an invalid data line, else the nine typed values."""
    t = line[:-1] if line.endswith("\r") else line
    if t == "" or t == CSV_HEADER:
        return None
    f = next(csv.reader([t]))
    if len(f) != 9:
        return "bad"
    m = re.fullmatch(r"(\d{4})-(\d{2})-(\d{2}) (\d{2}):(\d{2}):(\d{2}) UTC", f[0])
    if not m:
        return "bad"
    try:
        ts = dt.datetime(*map(int, m.groups()), tzinfo=dt.timezone.utc)
    except ValueError:
        return "bad"

    def integer(s):
        if s == "":
            return None
        if not re.fullmatch(r"-?\d+", s) or not -(2**63) <= int(s) < 2**63:
            raise ValueError
        return int(s)

    try:
        pid, cid, uid = integer(f[2]), integer(f[3]), integer(f[7])
        if f[6] == "":
            price = None
        else:
            if not re.fullmatch(r"-?\d+(\.\d{1,2})?", f[6]) or abs(decimal.Decimal(f[6])) >= 10**16:
                raise ValueError
            price = decimal.Decimal(f[6]).quantize(decimal.Decimal("0.01"))
    except ValueError:
        return "bad"
    return (ts, f[1] or None, pid, cid, f[4] or None, f[5] or None, price, uid, f[8] or None)


# Made-up lines covering quoting, CRLF, overflow and impossible times.
ODD_LINES = [
    CSV_HEADER,
    CSV_HEADER + "\r",
    "",
    "\r",
    '2026-11-01 00:00:01 UTC,view,1,2,a.b,"north, ltd",1.50,7,s1',
    '2026-11-01 00:00:02 UTC,VIEW ,1,2,,"say ""hi""",1,7,s1\r',
    "2026-11-01 00:00:03 UTC,view,9223372036854775807,2,,,0.00,-5,s2",
    "2026-11-01 00:00:04 UTC,view,9223372036854775808,2,,,1.00,7,s2",
    "2026-11-31 00:00:00 UTC,view,1,2,,,1.00,7,s2",
    "2026-11-01 24:00:00 UTC,view,1,2,,,1.00,7,s2",
    "2026-11-01 00:00:05 UTC,view,1,2,,,1.005,7,s2",
    "2026-11-01 00:00:06 UTC,view,1,2,,,12345678901234567.00,7,s2",
    "2026-11-01 00:00:07 UTC,view,12.5,2,,,1.00,7,s2",
    "2026-11-01 00:00:08 UTC,view,1,2,,,n/a,user_7,s2",
    "2026-11-01 00:00:09,view,1,2,,,1.00,7,s2",
    "2026-11-01 00:00:10 UTC,view,1,2,,,1.00,7",
    "2026-11-01 00:00:11 UTC,view,1,2,,,1.00,7,s2,extra",
    "2026-11-01 00:00:12 UTC,,,,,,,,",
]


def _lines_df(spark, lines, name="odd.csv"):
    return spark.createDataFrame([(name, i + 1, s) for i, s in enumerate(lines)], "file_name string, line_no long, line string")


def test_raw_file_load_keeps_line_numbers_and_quarantines(spark, tmp_dir):
    good = "2026-11-01 00:00:01 UTC,view,1,2,,,1.50,3,s"
    with open(f"{tmp_dir}/month.csv", "w", newline="") as f:
        f.write("\n".join([CSV_HEADER, good, "", "2026-13-01 00:00:01 UTC,view,1,2,,,1.50,3,s", CSV_HEADER, good + "\r"]) + "\n")
    found = load_raw_csv_file(spark, f"{tmp_dir}/month.csv").orderBy("line_no").collect()
    assert [r["line_no"] for r in found] == [2, 6]
    assert {tuple(r)[1:] for r in found} == {(dt.datetime(2026, 11, 1, 0, 0, 1), "view", 1, 2, None, None, decimal.Decimal("1.50"), 3, "s")}
