"""Secrets in texts: certain patterns, and weak parts that only count together.

Three patterns are reported wherever they stand: assignments to names such as
``password``, access identifiers, and long hexadecimal strings. A credential is
often spread over several places, though: an access identifier here, a bare
40-character key two lines on, the endpoint they belong to above. Bare keys,
endpoints, and identifiers of accounts or temporary access are far too common to
report alone. They are joined to the parts that complete them and lie within
``REACH`` characters in the same scope (a stretch of text without a blank line),
and only those with a partner count. Two weak parts can complete each other.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterator
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from funnelscope.llm.batches import bounded, strings

_CASE = re.ASCII | re.IGNORECASE
#: Kinds that are always reported, in this order where two start at one place: pattern, least length, group it holds for.
CERTAIN = {
    "assign": (re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", _CASE), 6, 2),
    "access": (re.compile(r"AKIA[A-Z0-9]+"), 20, 0),
    "hex": (re.compile(r"[0-9a-f]{24,}"), 24, 0),
}
#: Kinds that need a partner.
WEAK = {
    "temporary": re.compile(r"(?<![A-Za-z0-9])ASIA[A-Z0-9]{16}(?![A-Za-z0-9])"),
    "account": re.compile(r"""(?<![A-Za-z0-9])(?:account|user|client)(?:[_-]?(?:name|id))?["']?\x20*[:=]\x20*["']?[A-Za-z0-9][A-Za-z0-9_.@-]{2,}""", _CASE),
    "key": re.compile(r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/]{32,}+={0,2}(?![A-Za-z0-9+/=_-])"),
    "endpoint": re.compile(r"""(?:https?|s3|ftp|amqps?|postgres(?:ql)?|mysql|mongodb|redis)://[^\s"'<>]+"""),
}
#: Usual lengths of keys; a longer run with slashes and another length is rather a path.
KEY_LENGTHS = frozenset((32, 40, 43, 44, 64, 86, 88))
#: An endpoint that is used with a key, unlike a web page.
_SERVICE = re.compile(r"(?!http)|https?://(?:[^/?#]*[.-])?(?:s3|blob|dfs|queue|table|file|storage|api|sqs|vault|registry|amazonaws|googleapis)[.:-]", _CASE)
#: What completes a weak part; of keys and endpoints, those that are part of a credential themselves.
PARTNERS = {"temporary": ("key", "assign"), "account": ("key",), "endpoint": ("access", "assign", "key")}
#: Characters between two parts of one credential, at most.
REACH = 400
KINDS = (*CERTAIN, *WEAK)
_GAP = re.compile(r"\n[ \t\r]*\n")
_FINDING = pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("partner", pa.int32())])


def find_secrets(text: str) -> list[tuple[str, int, int, int | None]]:
    """(kind, start, end, start of the partner), by start, then kind; a certain finding has no partner."""
    found: dict[str, list[tuple[int, int]]] = {}
    for kind, (pattern, least, group) in CERTAIN.items():
        found[kind] = [m.span() for m in pattern.finditer(text) if m.end(group) - m.start(group) >= least]
    result = [(kind, start, end, None) for kind in CERTAIN for start, end in found[kind]]
    keys = [m.span() for m in WEAK["key"].finditer(text) if _like_key(m[0]) and not _inside(found["assign"], *m.span())]
    if not keys and not result:  # every credential has a certain part or a key
        return []
    gaps = [m.start() for m in _GAP.finditer(text)]
    weak = {kind: [m.span() for m in WEAK[kind].finditer(text)] for kind in PARTNERS}
    services = [(start, end) for start, end in weak["endpoint"] if _SERVICE.match(text, start, end)]
    found["key"] = _link("key", keys, [*found["access"], *weak["temporary"], *weak["account"], *services], gaps, result)
    for kind, others in PARTNERS.items():
        spans = [x for x in weak[kind] if not _inside(found["assign"], *x)]
        _link(kind, spans, [span for other in others for span in found[other]], gaps, result)
    return sorted(result, key=lambda x: (x[1], KINDS.index(x[0])))


def _like_key(run: str) -> bool:
    mixed = any(c.isdigit() for c in run) and run.upper() != run != run.lower()
    return mixed and ("/" not in run or len(run) in KEY_LENGTHS)


def _link(kind: str, spans: list[tuple[int, int]], partners: list[tuple[int, int]], gaps: list[int], result: list) -> list[tuple[int, int]]:
    """The spans that have a partner; they are added to the result."""
    partners = sorted(partners)
    furthest = list(accumulate(partners, lambda a, b: max(a, b, key=lambda span: span[1])))
    near = [(start, end, _nearest(partners, furthest, start, end, gaps)) for start, end in spans] if partners else []
    result += [(kind, *x) for x in near if x[2] is not None]
    return [x[:2] for x in near if x[2] is not None]


def _inside(spans: list[tuple[int, int]], start: int, end: int) -> bool:
    i = bisect_left(spans, (start + 1,)) - 1
    return i >= 0 and end <= spans[i][1]


def _nearest(partners: list[tuple[int, int]], furthest: list[tuple[int, int]], start: int, end: int, gaps: list[int]) -> int | None:
    """Start of the closest partner within reach and in the same scope.

    That is the next one, or of those before it the one that ends last (``furthest``).
    """
    i = bisect_left(partners, (start, end))
    close = []
    for s, e in [*furthest[max(0, i - 1) : i], *partners[i : i + 1]]:
        distance = max(s - end, start - e, 0)
        if distance <= REACH and bisect_left(gaps, min(s, start)) == bisect_left(gaps, max(s, start)):
            close.append((distance, s))
    return min(close)[1] if close else None


def scan_secrets(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Secrets of every whole text.

    Returns the id column and ``findings``, an array of (kind, start, end,
    partner) with places in code points and exclusive ends, ordered by start,
    then kind; one row for each input row. A null or empty text has none. Other
    columns are not read.
    """
    own = docs.selectExpr(f"`{id_column}` AS id", f"CAST(`{text_column}` AS STRING) AS text")
    kind = own.schema["id"].dataType.simpleString()

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bounded(batches):
            rows = [[dict(zip(("kind", "start", "end", "partner"), x)) for x in find_secrets(text)] for text in strings(batch)]
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(rows, pa.list_(_FINDING))], ["id", "findings"])

    return own.mapInArrow(scan, f"id {kind}, findings array<struct<kind:string,start:int,end:int,partner:int>>").withColumnRenamed("id", id_column)


def span_list(findings: F.Column, only: tuple[str, ...] = KINDS) -> F.Column:
    """Findings of some kinds as ``kind:start:end``, comma-joined."""
    kept = F.filter(findings, lambda x: x["kind"].isin(*only))
    return F.array_join(F.transform(kept, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")
