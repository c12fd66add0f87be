"""Licence notices in documents.

One Aho-Corasick automaton finds notice phrases and identifier tags in the
words of a text. What follows an identifier tag is read as a licence expression:
a shunting-yard parser brings it into postfix order, which is then evaluated.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Phrases whose places are counted, and the label of each.
BASE_PHRASES = {
    "mit license": "mit",
    "apache license": "apache",
    "general public license": "gpl",
}
# Further phrases that name a licence or withhold one.
MORE_PHRASES = {
    "all rights reserved": "reserved",
    "apache 2 0": "apache",
    "apache licence": "apache",
    "artistic license": "artistic",
    "boost software license": "bsl",
    "bsd license": "bsd",
    "bsd 2 clause": "bsd",
    "bsd 3 clause": "bsd",
    "cc by": "cc-by",
    "cc by nc": "cc-by-nc",
    "cc by nd": "cc-by-nd",
    "cc by sa": "cc-by-sa",
    "cc0": "cc0",
    "creative commons attribution": "cc-by",
    "eclipse public license": "epl",
    "european union public licence": "eupl",
    "gpl v2": "gpl",
    "gpl v3": "gpl",
    "gplv2": "gpl",
    "gplv3": "gpl",
    "isc license": "isc",
    "mit licence": "mit",
    "mozilla public license": "mpl",
    "open database license": "odbl",
    "open font license": "ofl",
    "permission is hereby granted free of charge": "mit",
    "proprietary and confidential": "reserved",
    "public domain": "public-domain",
    "redistribution and use in source and binary forms": "bsd",
    "unlicense": "public-domain",
    "zlib license": "zlib",
}
# Identifiers whose family has another name.
OTHER_NAMES = {"0bsd": "bsd", "agpl": "gpl", "lgpl": "gpl", "unlicense": "public-domain"}
# How freely a text under the licence may be reused, from 0 (not) to 1 (at will).
FREEDOM = {
    "apache": 0.9, "artistic": 0.8, "bsd": 0.95, "bsl": 0.95, "cc-by": 0.9, "cc-by-nc": 0.3,
    "cc-by-nd": 0.2, "cc-by-sa": 0.6, "cc0": 1.0, "epl": 0.6, "eupl": 0.5, "gpl": 0.4, "isc": 0.95,
    "mit": 0.95, "mpl": 0.6, "odbl": 0.5, "ofl": 0.8, "public-domain": 1.0, "reserved": 0.0, "zlib": 0.95,
}
UNKNOWN = 0.2      # an identifier of no known family, which gets no label
EXCEPTION = 0.1    # what an exception ("with") adds to its licence
TAG = "spdx license identifier"

# A-Z become a-z; every other ASCII character but letters and digits a space.
_FOLD = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b > 127 else 32
              for b in range(256))
_TAGGED = re.compile(r"SPDX-License-Identifier[ \t]*:?[ \t]*([^\n\r]*)", re.IGNORECASE)
_TOKEN = re.compile(r"[()]|[A-Za-z0-9][A-Za-z0-9.+:-]*")
_RANK = {"or": 1, "and": 2, "with": 3}


def label_of(identifier: str) -> str:
    """The family of a licence identifier, as in ``Apache-2.0`` -> ``apache``; empty for
    words that name no known one."""
    name = identifier.lower().rstrip("+")
    family = max((k for k in [*FREEDOM, *OTHER_NAMES] if name == k or name.startswith(k + "-")), key=len, default="")
    return OTHER_NAMES.get(family, family)


def to_postfix(expression: str) -> list[str]:
    """A licence expression in postfix order; ``with`` binds tightest, then
    ``and``, then ``or``. Reading ends where the text stops being an expression
    (two names in a row, an operator without a left side, a stray bracket)."""
    out: list[str] = []
    held: list[str] = []
    after_name = False
    for token in _TOKEN.findall(expression):
        word = token.lower()
        if word in _RANK:
            if not after_name:
                break
            while held and held[-1] != "(" and _RANK[held[-1]] >= _RANK[word]:
                out.append(held.pop())
            held.append(word)
            after_name = False
        elif token == "(":
            if after_name:
                break
            held.append(token)
        elif token == ")":
            if not after_name or "(" not in held:
                break
            while held[-1] != "(":
                out.append(held.pop())
            held.pop()
        else:
            if after_name:
                break
            out.append(token)
            after_name = True
    if not after_name and held and held[-1] in _RANK:  # an operator without a right side
        held.pop()
    return out + [t for t in reversed(held) if t != "("]


def evaluate(postfix: list[str]) -> tuple[set[str], float]:
    """The labels an expression names and its freedom: the freest side of an
    ``or``, the strictest side of an ``and``, a little more for an exception."""
    stack: list[tuple[set[str], float]] = []
    for token in postfix:
        if token in _RANK and len(stack) > 1:
            (right, b), (left, a) = stack.pop(), stack.pop()
            if token == "with":
                stack.append((left, min(1.0, a + EXCEPTION)))
            else:
                stack.append((left | right, max(a, b) if token == "or" else min(a, b)))
        elif token not in _RANK:
            label = label_of(token)
            stack.append(({label} if label else set(), FREEDOM.get(label, UNKNOWN)))
    return stack[0] if stack else (set(), 1.0)


def _automaton() -> ahocorasick.Automaton:
    found = ahocorasick.Automaton()
    for phrase in {**MORE_PHRASES, **BASE_PHRASES, TAG: ""}:
        found.add_word(f" {phrase} ", phrase)
    found.make_automaton()
    return found


def scan_text(text: str, automaton: ahocorasick.Automaton) -> tuple:
    """n_words, n_base, first_word, last_word, base_labels, labels, score."""
    words = text.encode().translate(_FOLD).split(b" ")
    words = [w for w in words if w]
    spaced = f" {b' '.join(words).decode()} "
    places, base, named = [], set(), {}
    word, seen, tagged = 0, 0, False
    for end, phrase in automaton.iter(spaced):
        # Matches come by their end; the start's word is counted on from the last one.
        start = end - len(phrase) - 1
        word += spaced.count(" ", seen, start) if start >= seen else -spaced.count(" ", start, seen)
        seen = start
        if phrase == TAG:
            tagged = True
        elif phrase in BASE_PHRASES:
            places.append(word)
            base.add(BASE_PHRASES[phrase])
        else:
            named[word] = MORE_PHRASES[phrase]  # the longest phrase that starts here comes last
    labels = set(named.values())
    freedom = [FREEDOM[x] for x in base | labels]
    if tagged:
        for match in _TAGGED.finditer(text):
            names, value = evaluate(to_postfix(match[1]))
            labels |= names
            freedom += [value] if names else []
    return (len(words), len(places), min(places, default=None), max(places, default=None),
            ",".join(sorted(base)), ",".join(sorted(base | labels)), min(freedom, default=0.0))


_RESULT = pa.schema([("doc_id", pa.int64()), ("n_words", pa.int64()), ("n_base", pa.int64()),
                     ("first_word", pa.int64()), ("last_word", pa.int64()), ("base_labels", pa.string()),
                     ("labels", pa.string()), ("score", pa.float64())])


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    automaton = _automaton()
    for batch in batches:
        rows = [scan_text(t or "", automaton) for t in batch.column("text").to_pylist()]
        columns = [list(c) for c in zip(*rows)] or [[] for _ in _RESULT.names[1:]]
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), *(pa.array(c, f.type) for c, f in zip(columns, list(_RESULT)[1:]))],
            schema=_RESULT)


def scan_licenses(docs: DataFrame) -> DataFrame:
    """Licence notices of ``docs`` (doc_id, text; other columns are ignored).

    Per row: n_words, the places of the base phrases (n_base, first_word,
    last_word), base_labels, all labels, and score: the freedom of the strictest
    licence found, 0 where none is named. Null and empty texts have no words.
    """
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"),
                       F.col("text").cast("string").alias("text")).mapInArrow(
        _scan, "doc_id long, n_words long, n_base long, first_word long, last_word long, "
               "base_labels string, labels string, score double")
