"""Raw CSV drops: the distributed parse against a sequential character-level parse."""

from __future__ import annotations

import os

import pandas as pd
import pytest
from lotlens.sources.raw_csv import scan_csv


def sequential_records(text: str):
    """Records of one file as (fields, bad_quote), read one character at a time.

    Blank lines between records are skipped; a closing quote followed by anything
    but a comma or line end marks the record bad and the record ends at its line end.
    """
    out = []
    i, n = 0, len(text)
    while i < n:
        if text[i] == "\n":
            i += 1
            continue
        fields, cur, bad = [], "", False
        in_q, after_close, quoted_field = False, False, False
        while True:
            c = text[i] if i < n else None
            if in_q:
                if c is None:
                    bad = True
                    fields.append(cur)
                    break
                if c == '"':
                    if i + 1 < n and text[i + 1] == '"':
                        cur += '"'
                        i += 2
                        continue
                    in_q, after_close = False, True
                    i += 1
                    continue
                cur += c
                i += 1
                continue
            if c is None or c == "\n":
                fields.append(cur)
                i += 1
                break
            if c == ",":
                fields.append(cur)
                cur, after_close, quoted_field = "", False, False
                i += 1
                continue
            if after_close:
                bad = True
                after_close = False
                cur += c
                i += 1
                continue
            if c == '"' and cur == "" and not quoted_field:
                in_q, quoted_field = True, True
                i += 1
                continue
            cur += c
            i += 1
        out.append((fields, bad))
    return out


def brute_force(folder: str):
    lines = pd.read_parquet(os.path.join(folder, "listing_file_lines.parquet"))
    result = {}
    for file_id, grp in lines.sort_values(["file_id", "line_no"]).groupby("file_id"):
        text = "\n".join(l[:-1] if l.endswith("\r") else l for l in grp["line"])
        result[int(file_id)] = sequential_records(text)
    return result


def test_scanner_cases():
    assert scan_csv('1,"x ""q"", y",3') == (["1", 'x "q", y', "3"], False, False)
    assert scan_csv('2,"l1') == (["2", "l1"], True, False)
    assert scan_csv('a,"b"c,d')[2] is True
    assert scan_csv('l2",4', True) == (["l2", "4"], False, False)
    assert scan_csv("") == ([""], False, False)


def _infer(values):
    import re
    vals = [v for v in values if v != ""]
    if not vals:
        return "string"
    def is_int(v, bits):
        return re.fullmatch(r"[+-]?[0-9]+", v) is not None and -(2 ** (bits - 1)) <= int(v) < 2 ** (bits - 1)
    if all(is_int(v, 32) for v in vals):
        return "int"
    if all(is_int(v, 64) for v in vals):
        return "bigint"
    if all(re.fullmatch(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?", v) for v in vals):
        return "double"
    if all(v.lower() in ("true", "false") for v in vals):
        return "boolean"
    import datetime as dt
    def is_date(v):
        if not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", v):
            return False
        try:
            dt.date.fromisoformat(v)
            return True
        except ValueError:
            return False
    if all(is_date(v) for v in vals):
        return "date"
    return "string"
