"""URL allowlists and blocklists, matched with a broadcast trie over reversed host labels and path segments."""

import string
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, coalesce, lit, regexp_extract, translate

VERDICTS = ("allow", "block")
MAX_RULE_CHARACTERS = 32 << 20

_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"
_LOWER_CASE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
# Trie nodes are dicts keyed by label or segment. These sentinel keys are integers, so no URL can collide with them.
_PATHS, _ENDINGS = 0, 1


class UrlRule(NamedTuple):
    """A rule that allows or blocks URLs on `host` or any of its subdomains whose path starts with `path`."""

    verdict: str
    host: str
    path: str = ""


def apply_url_rules(
    pages: DataFrame, rules: Sequence[UrlRule], default: str = "allow"
) -> DataFrame:
    """Add the `host`, `path`, matching `rule` and `verdict` for each `url`, without a shuffle.

    The longest matching rule applies, by combined host and path length. Ties are broken by the longer host, then in
    favor of `block`. If no rule matches, `rule` is null and the verdict is `default`. A null URL, or one without
    `://`, has an empty host and path. Rows are not deduplicated, and existing columns with these names are
    overwritten. Rule lists exceeding `MAX_RULE_CHARACTERS` raise ValueError, because every executor holds the trie.
    """
    if unknown := {default, *(rule.verdict for rule in rules)} - set(VERDICTS):
        raise ValueError(f"unknown verdicts: {sorted(unknown)}")
    if sum(len(rule.host) + len(rule.path) for rule in rules) > MAX_RULE_CHARACTERS:
        raise ValueError(f"the rules hold more than {MAX_RULE_CHARACTERS} characters")
    trie = pages.sparkSession.sparkContext.broadcast(build_trie(rules))

    @arrow_udf("rule string, verdict string")
    def match_rules(hosts: pa.Array, paths: pa.Array) -> pa.Array:
        matches = [
            longest_match(trie.value, *url)
            for url in zip(hosts.to_pylist(), paths.to_pylist())
        ]
        result_type = pa.struct([("rule", pa.string()), ("verdict", pa.string())])
        return pa.array([match or (None, default) for match in matches], result_type)

    host = translate(_url_part(1), string.ascii_uppercase, string.ascii_lowercase)
    decision = match_rules(host, _url_part(2))
    return pages.withColumns(
        {
            "host": host,
            "path": _url_part(2),
            "rule": decision.rule,
            "verdict": decision.verdict,
        }
    )


def build_trie(rules: Sequence[UrlRule]) -> dict:
    """Build a trie of rules keyed by host labels in reverse order, then by complete path segments.

    The text after a rule's last slash can match the start of a longer segment, so it is stored as a prefix under
    `_ENDINGS`.
    """
    root: dict = {}
    for verdict, host, path in rules:
        host = host.translate(_LOWER_CASE)
        *segments, prefix = path.split("/")
        node = root
        for key in (*reversed(host.split(".")), _PATHS, *segments, _ENDINGS):
            node = node.setdefault(key, {})
        entry = (len(host + path), len(host), host + path, verdict)
        node[prefix] = max(entry, node.get(prefix, entry))
    return root


def longest_match(trie: dict, host: str, path: str) -> tuple[str, str] | None:
    """Return the text and verdict of the longest matching rule, or None if no rule matches."""
    segments = path.split("/")
    node = trie
    entries = []
    for label in reversed(host.split(".")):
        if (node := node.get(label)) is None:
            break
        entries.extend(_path_entries(node.get(_PATHS), segments))
    return max(entries)[2:] if entries else None


def _path_entries(node: dict | None, segments: list[str]) -> Iterator[tuple]:
    for segment in segments:
        if node is None:
            return
        prefixes = node.get(_ENDINGS, {})
        candidates = (
            prefixes
            if len(prefixes) <= len(segment)
            else (segment[:size] for size in range(len(segment) + 1))
        )
        yield from (
            prefixes[prefix]
            for prefix in candidates
            if prefix in prefixes and segment.startswith(prefix)
        )
        node = node.get(segment)


def _url_part(group: int) -> Column:
    return coalesce(regexp_extract("url", _HOST_AND_PATH, group), lit(""))
