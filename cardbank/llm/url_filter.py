"""Allow and block rules for URLs, matched in a trie of reversed host labels and path segments."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass, field

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: (verdict, host, path): a rule fits its host and all subdomains where the path starts with its path.
RULES = (
    ("block", "net", "/"),
    ("allow", "example.net", "/en/"),
    ("block", "example.com", "/de/"),
    ("allow", "org", "/fr/"),
)


@dataclass
class Node:
    """A trie node: children by host label or complete path segment, and the rules that end here.

    ``ends`` holds the last, open segment of a rule's path, which any segment
    that starts with it fits.
    """

    labels: dict[str, "Node"] = field(default_factory=dict)
    segments: dict[str, "Node"] = field(default_factory=dict)
    ends: list[tuple[str, str, str]] = field(default_factory=list)


def build_trie(rules: tuple[tuple[str, str, str], ...]) -> Node:
    root = Node()
    for verdict, host, path in rules:
        node = root
        for label in reversed(host.split(".")):
            node = node.labels.setdefault(label, Node())
        *whole, last = path.split("/")
        for segment in whole:
            node = node.segments.setdefault(segment, Node())
        node.ends.append((last, host + path, verdict))
    return root


def longest_match(root: Node, host: str, path: str) -> tuple[str | None, str | None]:
    """``(rule, verdict)`` of the longest rule that fits, or two nulls."""
    found: list[tuple[str, str]] = []
    parts = path.split("/")
    host_node: Node | None = root
    for label in reversed(host.split(".")):
        host_node = host_node.labels.get(label)
        if host_node is None:
            break
        node: Node | None = host_node
        for part in parts:
            found += [(rule, verdict) for last, rule, verdict in node.ends if part.startswith(last)]
            node = node.segments.get(part)
            if node is None:
                break
    return max(found, key=lambda m: len(m[0]), default=(None, None))


def _judge(rules: tuple[tuple[str, str, str], ...], default: str) -> Callable:
    def judge(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        root = build_trie(rules)
        for batch in batches:
            found = [longest_match(root, h, p) for h, p in zip(batch["host"], batch["path"])]
            batch["rule"] = [rule for rule, _ in found]
            batch["verdict"] = [verdict or default for _, verdict in found]
            yield batch
    return judge


def filter_urls(pages: DataFrame, id_column: str = "page_id", url_column: str = "url",
                rules: tuple[tuple[str, str, str], ...] = RULES,
                default: str = "allow") -> DataFrame:
    """Every row as ``(page_id, host, path, rule, verdict)``.

    The host runs from the first ``://`` to the next ``/``, ``?`` or ``#``, with
    A to Z lower-cased; the path runs from there to ``?`` or ``#``. A null url or
    one without ``://`` has both empty. The longest rule that fits decides;
    where none fits, ``rule`` is null and the verdict is ``default``. The rules
    are written by hand, so the trie that every task builds stays small.
    """
    rest = F.when(F.col("url").contains("://"), F.expr("substr(url, instr(url, '://') + 3)")) \
        .otherwise("")
    parsed = pages.select(F.col(id_column).alias("page_id"), F.col(url_column).alias("url")) \
        .select("page_id", F.regexp_extract(rest, r"(?s)^([^/?#]*)([^?#]*)", 1).alias("host"),
                F.regexp_extract(rest, r"(?s)^([^/?#]*)([^?#]*)", 2).alias("path")) \
        .withColumn("host", F.translate("host", "ABCDEFGHIJKLMNOPQRSTUVWXYZ",
                                        "abcdefghijklmnopqrstuvwxyz"))
    kind = parsed.schema["page_id"].dataType.simpleString()
    return parsed.mapInPandas(
        _judge(rules, default),
        f"page_id {kind}, host string, path string, rule string, verdict string")


def judged_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Verdict on the url of every crawled page."""
    return filter_urls(spark.read.parquet(f"{folder}/pages.parquet"))
