"""Secrets in documents: fixed patterns, and strings that look random.

Candidate strings are runs of characters that keys are made of.  A window slides over each candidate;
the Shannon entropy of its characters is kept up to date from their counts.  A string is reported if a
window reaches the entropy that its character class (hexadecimal, letters and digits, base64) needs, unless the
allow-list names it.
"""

from __future__ import annotations

import hashlib
import math
import re
from bisect import bisect_right

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Kinds of the fixed patterns, in the order that settles equal starts, with the least length of what must be long.
ASSIGN = re.compile(r"(password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)", re.IGNORECASE | re.ASCII)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{24,}")
KINDS = ("assign", "access", "hex", "entropy")
LEAST_VALUE, LEAST_ACCESS = 6, 20

CANDIDATE = re.compile(r"[A-Za-z0-9+/_=-]{20,}")
WINDOW = 20
#: Bits a character that a window must reach, by character class.
CLASSES = (
    ("hexadecimal", re.compile(r"[0-9a-fA-F]+"), 3.0),
    ("letters and digits", re.compile(r"[A-Za-z0-9]+"), 3.7),
    ("base64", re.compile(r"[A-Za-z0-9+/_=-]+"), 3.9),
)
#: Letters that look like words: one case, or capitals only in a leading run and at word starts, without two words of two letters in a row.
WORDS = r"(?:[A-Z]+[a-z]*|[a-z]+)(?:[A-Z][a-z]{2,}|[A-Z][a-z](?![A-Z][a-z](?![a-z])))*"
#: Strings that are no secrets: words without digits, dates and numbers, unique ids, paths of words, placeholders.
ALLOWED = tuple(
    re.compile(pattern)
    for pattern in (
        rf"[_+=/-]*(?:{WORDS}[_+=/-]+)*(?:{WORDS})?",
        r"[0-9_+=/-]*",
        r"[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}",
        rf"(?:{WORDS}[0-9]{{0,4}}[/_=-]+)+(?:{WORDS})?[0-9]{{0,4}}",
        r"(?i).*(example|sample|placeholder|changeme|xxxx|1234567).*",
    )
)
MASK = "[SECRET]"


def window_entropy(string: str, width: int = WINDOW) -> float:
    """The highest entropy, in bits a character, of the windows of ``width`` characters.

    Moving the window by one changes two counts, so only their terms of the sum are replaced.
    """
    width = min(width, len(string))
    if not width:
        return 0.0
    terms = [0.0, *(n * math.log2(n) for n in range(1, width + 1))]
    counts: dict[str, int] = {}
    total = 0.0
    lowest = math.inf
    for i, character in enumerate(string):
        n = counts.get(character, 0)
        total += terms[n + 1] - terms[n] if n < width else 0.0
        counts[character] = n + 1
        if i >= width:
            gone = string[i - width]
            n = counts[gone]
            total += terms[n - 1] - terms[min(n, width)]
            counts[gone] = n - 1
        if i >= width - 1:
            lowest = min(lowest, total)
    return math.log2(width) - lowest / width


def looks_random(string: str) -> bool:
    if any(allowed.fullmatch(string) for allowed in ALLOWED):
        return False
    return next(window_entropy(string) >= bits for _, characters, bits in CLASSES if characters.fullmatch(string))


def find_secrets(text: str | None) -> list[tuple[str, int, int]]:
    """Kind, start and end (code points, end exclusive) of every secret, by start and then kind.

    Strings found by entropy are left out where a fixed pattern already covers part of them.
    """
    text = text or ""
    found = [("assign", *m.span()) for m in ASSIGN.finditer(text) if len(m[2]) >= LEAST_VALUE]
    found += [("access", *m.span()) for m in ACCESS.finditer(text) if len(m[0]) >= LEAST_ACCESS]
    found += [("hex", *m.span()) for m in HEX.finditer(text)]
    # Covered stretches in text order; candidates do not overlap each other.
    starts, ends = [], []
    for _, start, end in sorted(found, key=lambda span: span[1:]):
        if ends and start < ends[-1]:
            ends[-1] = max(ends[-1], end)
        else:
            starts.append(start)
            ends.append(end)
    for m in CANDIDATE.finditer(text):
        at = bisect_right(ends, m.start())
        if (at == len(ends) or m.end() <= starts[at]) and looks_random(m[0]):
            found.append(("entropy", *m.span()))
    return sorted(found, key=lambda span: (span[1], KINDS.index(span[0])))


def secrets(text: Column) -> Column:
    """Array of kind, start and end of the text's secrets; a null or empty text has none."""

    def scanned(texts: pd.Series) -> pd.Series:
        return pd.Series([find_secrets(text) for text in texts])

    return F.pandas_udf(scanned, "array<struct<kind:string,start:int,end:int>>")(text)


def masked(text: Column) -> Column:
    """The text with every secret replaced by a mask; a null text stays null."""

    def replaced(texts: pd.Series) -> pd.Series:
        return pd.Series([mask_secrets(text) for text in texts], dtype=object)

    return F.pandas_udf(replaced, "string")(text)


def mask_secrets(text: str | None) -> str | None:
    if text is None:
        return None
    parts, done = [], 0
    for _, start, end in find_secrets(text):
        if start >= done:
            parts += [text[done:start], MASK]
        done = max(done, end)
    return "".join(parts) + text[done:]


def mask_documents(docs: DataFrame) -> DataFrame:
    """``docs`` with their secrets masked; every row stays, and n_chars follows the text where it is a column."""
    changed = docs.withColumn("text", masked(F.col("text")))
    if "n_chars" in docs.columns:
        changed = changed.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return changed


def secret_report(spark, tables_dir: str) -> DataFrame:
    """Secrets of every row of ``documents``: counts and spans by fixed pattern, and the spans of all methods."""

    def summed(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for text in texts:
            spans = find_secrets(text)
            written = [f"{kind}:{start}:{end}" for kind, start, end in spans]
            base = ",".join(line for line, span in zip(written, spans) if span[0] != "entropy")
            kinds = [span[0] for span in spans]
            rows.append((*(kinds.count(kind) for kind in KINDS[:3]), hashlib.sha256(base.encode()).hexdigest(), ",".join(written)))
        return pd.DataFrame(rows, columns=["n_assign", "n_access", "n_hex", "base_sha256", "spans"])

    found = F.pandas_udf(summed, "n_assign long, n_access long, n_hex long, base_sha256 string, spans string")(F.col("text"))
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    return docs.select("doc_id", found.alias("found")).select("doc_id", "found.*")
