"""Plain-Python statement of the delivered-file rules, used to check the
Spark loaders line by line."""

from __future__ import annotations

import datetime as dt
import math
import re
from collections import defaultdict

SPECS = {
    "customers": [("customerid", "s", None), ("gender", "s", 1), ("dob", "d", None),
                  ("district", "i", None), ("zip", "i", None), ("streetid", "i", None)],
    "formula": [("formulaid", "s", None), ("formulacode", "h", None), ("formulatype", "s", 3),
                ("duration", "h", None)],
    "subscriptions": [("subscriptionid", "s", None), ("customerid", "s", None),
                      ("productid", "s", None), ("pattern", "s", None), ("startdate", "d", None),
                      ("enddate", "d", None), ("nbrnewspapers", "h", None), ("nbrstart", "h", None),
                      ("renewaldate", "d", None), ("paymenttype", "s", 2),
                      ("paymentstatus", "s", None), ("paymentdate", "d", None),
                      ("formulaid", "s", None)] + [(c, "f", None) for c in (
                          "grossformulaprice", "netformulaprice", "netnewspaperprice",
                          "productdiscount", "formuladiscount", "totaldiscount", "totalprice",
                          "totalcredit")],
    "delivery": [("deliveryid", "s", None), ("subscriptionid", "s", None),
                 ("deliverytype", "s", 2), ("deliveryclass", "s", 3), ("deliverycontext", "s", 3),
                 ("startdate", "d", None), ("enddate", "d", None)],
    "complaints": [("complaintid", "s", None), ("customerid", "s", None), ("productid", "s", None),
                   ("complaintdate", "d", None), ("complainttype", "h", None),
                   ("solutiontype", "h", None), ("feedbacktype", "h", None)],
    "credit": [("creditid", "s", None), ("subscriptionid", "s", None), ("actiontype", "s", 2),
               ("processingdate", "d", None), ("creditscore", "s", 3), ("amount", "f", None),
               ("nbrnewspapers", "h", None)],
}
RANGES = {"h": (-32768, 32767), "i": (-2147483648, 2147483647)}


class Bad(Exception):
    pass


def split(line: str) -> list:
    """Split on ';' outside quotes; returns raw values (None for empty unquoted)."""
    out, i, n = [], 0, len(line)
    while True:
        if i < n and line[i] == '"':
            j, buf = i + 1, []
            while True:
                if j >= n:
                    raise Bad("open quote")
                if line[j] == '"':
                    if j + 1 < n and line[j + 1] == '"':
                        buf.append('"')
                        j += 2
                        continue
                    break
                buf.append(line[j])
                j += 1
            out.append("".join(buf))
            i = j + 1
            if i < n and line[i] != ";":
                raise Bad("text after quote")
        else:
            j = line.find(";", i)
            j = n if j < 0 else j
            field = line[i:j]
            if '"' in field:
                raise Bad("stray quote")
            out.append(field if field != "" else None)
            i = j
        if i >= n:
            return out
        i += 1  # skip ';'
        if i == n:
            out.append(None)
            return out


def parse_date(v: str):
    m = re.fullmatch(r"(\d{1,2})/(\d{1,2})/(\d{4})", v)
    if m:
        d, mo, y = map(int, m.groups())
    elif re.fullmatch(r"\d{4}-\d{2}-\d{2}", v):
        y, mo, d = int(v[:4]), int(v[5:7]), int(v[8:])
    elif re.fullmatch(r"\d{8}", v):
        y, mo, d = int(v[:4]), int(v[4:6]), int(v[6:])
    else:
        raise Bad("date")
    try:
        return dt.date(y, mo, d)
    except ValueError:
        raise Bad("day")


def convert(v, kind, width):
    if v is None:
        return None
    if kind == "s":
        if width is not None and len(v.rstrip(" ")) > width:
            raise Bad("width")
        return v
    if kind == "d":
        return parse_date(v)
    if kind in RANGES:
        if not re.fullmatch(r"[+-]?[0-9]+", v):
            raise Bad("int")
        x = int(v)
        lo, hi = RANGES[kind]
        if not lo <= x <= hi:
            raise Bad("range")
        return x
    if not re.fullmatch(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?", v):
        raise Bad("double")
    x = float(v)
    if math.isinf(x):
        raise Bad("inf")
    return x


def parse_line(line: str, specs):
    fields = split(line)
    if len(fields) != len(specs):
        raise Bad("count")
    return tuple(convert(v, k, w) for v, (_, k, w) in zip(fields, specs))


def files_of(rows, source_file):
    files = defaultdict(list)
    for batch_id, source, line_no, line in rows:
        if source == source_file:
            files[batch_id].append((line_no, line))
    return files


def load(rows, table):
    """rows: (batch_id, source_file, line_no, line). Returns (accepted rows, rejected report)."""
    specs = SPECS[table]
    accepted, rejected = [], []
    for batch_id, lines in files_of(rows, f"{table}.txt").items():
        good, bad = [], []
        for line_no, line in sorted(lines):
            if line_no == 1:
                continue
            text = line[:-1] if line.endswith("\r") else line
            if text == "":
                continue
            try:
                good.append(parse_line(text, specs) + (batch_id, line_no))
            except Bad:
                bad.append(line_no)
        if bad:
            rejected.append((batch_id, f"{table}.txt", min(bad), len(bad)))
        else:
            accepted.extend(good)
    return accepted, rejected
