"""A plain-Python reading of the yellow lines, used to check the Spark jobs line by line."""

import csv
import datetime as dt
import re

from faresight.schemas import MISSING_MARKERS, YELLOW_COLUMNS, yellow_type

MARKERS = set(MISSING_MARKERS)
INTEGER = re.compile(r"[+-]?[0-9]+(\.0*)?")
PLAIN_INTEGER = re.compile(r"[+-]?[0-9]+")
DECIMAL = re.compile(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?")
TIMESTAMP = re.compile(r"[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?")


def fields(line: str) -> list[str]:
    if line == "":
        return [""]
    return next(csv.reader([line], quotechar='"', doublequote=True))


def typed(text, type_name):
    """(ok, value) of a field under its declared type; missing values are ok and None."""
    if text is None or text in MARKERS:
        return True, None
    if type_name == "bigint":
        if not INTEGER.fullmatch(text):
            return False, None
        v = int(re.sub(r"\.0*$", "", text))
        return (-(2**63) <= v < 2**63), v
    if type_name == "double":
        return (bool(DECIMAL.fullmatch(text)), float(text) if DECIMAL.fullmatch(text) else None)
    if type_name == "timestamp_ntz":
        if not TIMESTAMP.fullmatch(text):
            return False, None
        try:
            return True, dt.datetime.fromisoformat(text)
        except ValueError:
            return False, None
    return True, text


def files(rows):
    """{file_name: (header, [(line_number, line), ...])} from collected lines rows."""
    out = {}
    for r in rows:
        out.setdefault(r["file_name"], [None, []])
        if r["line_number"] == 0:
            out[r["file_name"]][0] = fields(r["line"])
        else:
            out[r["file_name"]][1].append((r["line_number"], r["line"]))
    return out


def check_line(header, line):
    """(is_bad, bad_column, {declared: value}) of one data line."""
    values = fields(line)
    if len(values) != len(header):
        return True, None, {}
    out = {}
    for name, text in zip(header, values):
        if name in YELLOW_COLUMNS:
            ok, v = typed(text, yellow_type(name))
            if not ok:
                return True, name, {}
            out[name] = v
    return False, None, out


def infer(values):
    present = [v for v in values if v not in MARKERS]
    if not present:
        return "double"
    if all(PLAIN_INTEGER.fullmatch(v) and -(2**63) <= int(v) < 2**63 for v in present):
        return "bigint"
    if all(DECIMAL.fullmatch(v) for v in present):
        return "double"
    return "string"
