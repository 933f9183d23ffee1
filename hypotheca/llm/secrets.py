"""Secrets in texts, found by what literals are assigned to.

Three patterns always count: a value of at least 12 characters after a name such
as ``password`` or ``api_key`` (``assign``), access-key identifiers (``access``)
and hexadecimal runs of at least 16 characters (``hex``). Matches are leftmost and
do not overlap within a kind; one that fails its length is dropped.

Beyond those, source code and configuration are read as assignments: each ``name
= value``, ``name: value``, ``name := value`` or ``name => value`` gives a pair of
a name and a literal. In a typed declaration, ``name: type = value`` or ``name
string = value``, the literal belongs to the declared name. A value that is itself
a name assigned earlier stands for that name's literal, so constants are followed
to where they are used. A literal is scored by the most sensitive word in its
target's name and by how much it looks like a random key; those over ``REPORTED``
are spans of kind ``literal``. Phrases of several words count only under names
that say outright that their value is secret.

Positions are code points, the end exclusive. Defined results for odd input: a
null or empty text has no spans; null and repeated identifiers are carried
along; an empty table gives an empty result; other columns are ignored.
"""

from __future__ import annotations

import hashlib
import math
import re
from collections import Counter
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hypotheca.sources.tables import read_table

KINDS = ("assign", "access", "hex", "literal")
ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"(?<![0-9a-f])[0-9a-f]{16,}")

VALUE = re.compile(r"""(?::=|=>|[:=])\s*(?:"([^"\n]*)"|'([^'\n]*)'|([^\s"',;(){}\[\]]+))""")
NAME = re.compile(r"""([A-Za-z_][\w.-]*)["'\]]?(?:[ \t]+string)?[ \t]*\Z""", re.A)
# From a declared name to the equals sign: str, Optional[str], Map<string, string>, string | null, &'static str.
TYPE = re.compile(r""":[ \t]*(?:&(?:'\w+[ \t]+)?)?[A-Za-z_][\w.]*(?:[<\[][^\n;="]*[>\]])?[?!]?(?:[ \t]*\|[^\n;,="]*)?[ \t]*""")
LONGEST_TYPE = 128
LONGEST_NAME = 128
NAME_WORD = re.compile(r"[A-Z]+(?![a-z])|[A-Z]?[a-z]+")
# How strongly a word in a name says that its value is secret.
SENSITIVE = {
    "password": 1.0, "passwd": 1.0, "pwd": 1.0, "passphrase": 1.0, "secret": 1.0, "token": 1.0, "apikey": 1.0,
    "credential": 0.9, "credentials": 0.9, "bearer": 0.9, "private": 0.8, "auth": 0.8, "access": 0.7, "key": 0.7,
    "signature": 0.6, "salt": 0.6, "session": 0.6, "cookie": 0.6,
}
SHORTEST_LITERAL = 8
RANDOM_BITS = 48  # estimated information in a literal that counts as fully random
REPORTED = 0.5


def sensitivity(name: str) -> float:
    return max((SENSITIVE.get(word.lower(), 0.0) for word in NAME_WORD.findall(name)), default=0.0)


def randomness(literal: str) -> float:
    """0 to 1, from the characters' entropy; single words score low."""
    if len(literal) < SHORTEST_LITERAL:
        return 0.0
    counts = Counter(literal)
    bits = -sum(n * math.log2(n / len(literal)) for n in counts.values())
    mixed = bool(re.search(r"[\d\s]", literal)) + bool(re.search(r"[^\W\d_]", literal))
    return min(1.0, bits / RANDOM_BITS) * (1.0 if mixed == 2 else 0.5)


def is_secret(name: str, literal: str) -> bool:
    target = sensitivity(name)
    if not target or target < 1 and re.search(r"\s", literal):
        return False
    return target * randomness(literal) >= REPORTED


def assigned_literals(text: str) -> Iterator[tuple[str, int, int]]:
    """Target name and span of every literal, constants followed to their uses."""
    known: dict[str, tuple[int, int]] = {}
    declared, colon = None, 0  # the name before the last operator, and where that operator is
    for match in VALUE.finditer(text):
        start = match.start()
        name = NAME.search(text[max(0, start - LONGEST_NAME):start])
        targets = [name[1]] if name else []
        if declared and text[start] == "=" and start - colon <= LONGEST_TYPE and TYPE.fullmatch(text, colon, start):
            targets.append(declared)
        span = known.get(match[3]) if match[3] else None
        span = span or match.span(match.lastindex)
        for target in targets:
            known[target] = span
            yield target, *span
        declared, colon = name and name[1], start


def find_secrets(text: str | None) -> tuple[list[tuple[int, int, int]], list[tuple[int, int, int]]]:
    """Pattern spans, and all spans, as sorted (start, kind number, end)."""
    if not text:
        return [], []
    base = [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 12]
    base += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text) if m.end() - m.start() >= 18]
    base += [(m.start(), 2, m.end()) for m in HEX.finditer(text)]
    literals = {(start, 3, end) for name, start, end in assigned_literals(text) if is_secret(name, text[start:end])}
    return sorted(base), sorted([*base, *literals])


def joined(spans: list[tuple[int, int, int]]) -> str:
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for start, kind, end in spans)


def scan(docs: DataFrame) -> DataFrame:
    """Counts per pattern kind, a digest of the pattern spans, and all spans."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for text in batch["text"]:
                base, spans = find_secrets(text)
                kinds = Counter(kind for _, kind, _ in base)
                rows.append((kinds[0], kinds[1], kinds[2], hashlib.sha256(joined(base).encode()).hexdigest(), joined(spans)))
            out = pd.DataFrame(rows, columns=["n_assign", "n_access", "n_hex", "base_sha256", "spans"])
            out.insert(0, "doc_id", batch["doc_id"].array)
            yield out

    # Identifiers travel as text, as pandas would turn large ones beside a null into floating point.
    return docs.select(F.col("doc_id").cast("string").alias("doc_id"), "text").mapInPandas(
        run, "doc_id string, n_assign bigint, n_access bigint, n_hex bigint, base_sha256 string, spans string").withColumn(
        "doc_id", F.col("doc_id").cast("bigint"))


def secret_scan_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scan every stored document."""
    return scan(read_table(spark, data_dir, "documents"))
