"""Manifest parsing agrees with Python's csv module on generated lines.

The lines are generated from a small alphabet that exercises quotes,
commas, signs, digit separators, blanks and tabs; each is classified by a
plain-Python reading of the same rules and by the Spark job in one pass.
"""

import csv
import random
import re

from cuadra.operators.reconcile import classify_manifest_lines, manifest_parse

ALPHABET = ['a', 'b', '1', '2', '0', ',', ',', '"', ' ', '\t', '_', '+', '-', '.', 'x']
INT64 = (-(1 << 63), (1 << 63) - 1)


def python_reading(line):
    t = line.strip(" \t")
    if t == "":
        return ("skip", None)
    try:
        fields = next(csv.reader([t], strict=True))
    except csv.Error:
        return None
    if fields and fields[0].strip(" \t").lower() == "database":
        return ("skip", None)
    if len(fields) < 3:
        return ("short_row", None)
    if not fields[0].strip(" \t") or not fields[1].strip(" \t"):
        return ("blank_key", None)
    digits = re.sub(r"(?<=[0-9])[,_](?=[0-9])", "", fields[2].strip(" \t"))
    if re.fullmatch(r"[+-]?[0-9]+", digits) and INT64[0] <= int(digits) <= INT64[1]:
        return ("ok", int(digits))
    return ("ok", 0)


def generated_lines(n=3000, seed=7):
    rnd = random.Random(seed)
    lines = []
    for _ in range(n):
        lines.append("".join(rnd.choice(ALPHABET) for _ in range(rnd.randint(0, 14))))
    return lines + ['a,b,"1,2"', 'a,b,"1""2"', '"a""b",c,3', 'a,"b"c,4', 'a, "b",5', 'Database,x']


def test_parse_agrees_with_csv_module(spark):
    lines = generated_lines()
    expected = {i: python_reading(line) for i, line in enumerate(lines)}
    expected = {i: e for i, e in expected.items() if e is not None}
    scan = spark.createDataFrame([(i, "202401", lines[i]) for i in expected],
                                 "line_id long, periodo string, line string")
    kinds = {r["line_id"]: r["kind"] for r in classify_manifest_lines(scan).collect()}
    values = {r["line_id"]: r["unloaded"] for r in manifest_parse(scan).collect()}
    mismatches = []
    for i, (kind, value) in expected.items():
        got = "skip" if kinds[i] in ("blank", "header") else kinds[i]
        if got != kind or (kind == "ok" and values.get(i) != value):
            mismatches.append((lines[i], kind, value, got, values.get(i)))
    assert len(expected) > 2000
    assert not mismatches, mismatches[:10]
