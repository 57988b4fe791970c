"""Allow and block rules for URLs, looked up in a sorted, memory-mapped digest array.

A rule is a host and a path prefix, such as ``example.com/en/``. It fits the host
and all its subdomains where the URL's path starts with the rule's; the longest
fitting rule decides. The rule file holds the sorted 64-bit xxhash of every rule,
then the rules themselves. Spark hands the file to each executor, whose workers
map it into memory and share its pages, so a list of hundreds of millions of
rules costs no heap. A URL's possible rules are hashed and found by a vectorised
binary search; the stored string must then be equal, so that a collision of two
hashes never decides.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession

from funnelscope.llm.batches import bounded
from funnelscope.llm.shared import write_bytes
from funnelscope.session import new_work_folder

ALLOW, BLOCK = "allow", "block"
_PARTS = re.compile(r"://([^/?#]*)([^?#]*)")
_LOWER = {i: i + 32 for i in range(ord("A"), ord("Z") + 1)}


def rule_bytes(rules: Iterable[tuple[str, str]]) -> bytes:
    """The content of a rule file; ``rules`` are (verdict, rule) pairs. Of a repeated rule the last counts.

    Layout, in 64-bit little-endian numbers: rule count, count of path lengths, most
    labels in a rule's host, the distinct path lengths, the sorted keys, the end of each rule in the text;
    then a byte for each verdict, then the text.
    """
    last = {rule.encode(): verdict for verdict, rule in rules}
    order = sorted((xxhash.xxh64_intdigest(rule), rule) for rule in last)
    paths = sorted({len(rule.decode().partition("/")[2]) + 1 for rule in last})
    labels = max((rule.partition(b"/")[0].count(b".") + 1 for rule in last), default=0)
    numbers = [len(order), len(paths), labels, *paths, *(key for key, _ in order), *np.cumsum([len(r) for _, r in order], dtype=np.uint64).tolist()]
    return np.array(numbers, dtype="<u8").tobytes() + bytes(last[r] == BLOCK for _, r in order) + b"".join(r for _, r in order)


class RuleFile:
    """A rule file mapped into memory."""

    def __init__(self, path: str):
        head = np.memmap(path, dtype="<u8", mode="r", shape=(3,))
        count, paths, self.labels = head.tolist()
        numbers = np.memmap(path, dtype="<u8", mode="r", shape=(3 + paths + 2 * count,))
        self.path_lengths = numbers[3 : 3 + paths].tolist()
        self.keys, self.ends = numbers[3 + paths : 3 + paths + count], numbers[3 + paths + count :]
        self.bytes = np.memmap(path, dtype=np.uint8, mode="r")
        self.verdicts, self.text = 8 * len(numbers), 8 * len(numbers) + count

    def rule(self, i: int) -> bytes:
        start = int(self.ends[i - 1]) if i else 0
        return self.bytes[self.text + start : self.text + int(self.ends[i])].tobytes()

    def longest(self, urls: list[tuple[str, str]]) -> list[tuple[str, str] | None]:
        """For each (host, path): the verdict and string of the longest fitting rule."""
        owner, tried = [], []
        for i, (host, path) in enumerate(urls):
            labels = host.rsplit(".", self.labels)  # what stands before them is in no rule
            for prefix in [path[:n] for n in self.path_lengths if n <= len(path)]:
                for k in range(len(labels) > self.labels, len(labels)):
                    owner.append(i)
                    tried.append((".".join(labels[k:]) + prefix).encode())
        keys = np.array([xxhash.xxh64_intdigest(x) for x in tried], dtype=np.uint64)
        at = np.searchsorted(self.keys, keys)
        near = np.flatnonzero(at < len(self.keys))
        near = near[self.keys[at[near]] == keys[near]]
        found: list[tuple[str, str] | None] = [None] * len(urls)
        for j in near.tolist():
            i = int(at[j])
            while i < len(self.keys) and self.keys[i] == keys[j] and self.rule(i) != tried[j]:
                i += 1
            if i < len(self.keys) and self.rule(i) == tried[j]:
                rule, best = tried[j].decode(), found[owner[j]]
                if best is None or len(rule) > len(best[1]):
                    found[owner[j]] = (BLOCK if self.bytes[self.verdicts + i] else ALLOW, rule)
        return found


def publish_rules(spark: SparkSession, rules: Iterable[tuple[str, str]]) -> str:
    """Write a rule file to the session's shared folder and give it to every executor; returns its name."""
    path = new_work_folder(spark, "url-rules")
    write_bytes(spark, path, rule_bytes(rules))
    spark.sparkContext.addFile(path)
    return path.rpartition("/")[2]


def split_url(url: str | None) -> tuple[str, str]:
    """Host (A to Z in lower case) and path of a URL; both empty without ``://``."""
    parts = _PARTS.search(url or "")
    return (parts[1].translate(_LOWER), parts[2]) if parts else ("", "")


def judge_urls(pages: DataFrame, rules: Iterable[tuple[str, str]], id_column: str = "page_id", url_column: str = "url", otherwise: str = ALLOW) -> DataFrame:
    """Judge every URL by the longest rule that fits it.

    Returns the id column, ``host``, ``path``, ``rule`` (null where none fits) and
    ``verdict`` (the rule's, else ``otherwise``), one row for each input row. A
    null URL has an empty host and path, and a table without rows gives none. Hosts
    and paths may be of any length. Other columns are not read.
    """
    name = publish_rules(pages.sparkSession, rules)
    own = pages.selectExpr(f"`{id_column}` AS id", f"CAST(`{url_column}` AS STRING) AS url")
    kind = own.schema["id"].dataType.simpleString()

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rule_file = RuleFile(SparkFiles.get(name))
        for batch in bounded(batches, "url"):
            urls = [split_url(url) for url in batch.column("url").to_pylist()]
            found = rule_file.longest(urls)
            columns = [
                [host for host, _ in urls],
                [path for _, path in urls],
                [x[1] if x else None for x in found],
                [x[0] if x else otherwise for x in found],
            ]
            yield pa.RecordBatch.from_arrays([batch.column("id"), *(pa.array(c, pa.string()) for c in columns)], ["id", "host", "path", "rule", "verdict"])

    return own.mapInArrow(judge, f"id {kind}, host string, path string, rule string, verdict string").withColumnRenamed("id", id_column)
