"""Secrets in documents, judged by how many owners and repositories hold the same value.

Fixed patterns find assigned passwords and tokens, access key ids and long hexadecimal strings.
Further opaque strings (long, with lower case, upper case and digits) are only candidates; words and
numbers joined by signs, as in paths and titles, are none. The hashes of all values are counted over
the whole corpus by distinct owners and repositories: a value that many owners or many repositories
hold is a copied example; one that stays with few of both looks live. Opaque strings
become findings only when they look live; pattern findings always stay.
"""

from __future__ import annotations

import hashlib
import re
from bisect import bisect_right
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rallypoint import storage

KINDS = ("assign", "access", "hex", "opaque")
MOST_OWNERS = 2
MOST_REPOSITORIES = 10
_ASSIGN = re.compile(r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
_ACCESS = re.compile(r"AKIA[A-Z0-9]{12,}")
_HEX = re.compile(r"[0-9a-f]{32,}")
_OPAQUE = re.compile(r"[A-Za-z0-9+/_=-]{24,}")
_READABLE = re.compile(r"[+/_=-]*+(?:(?:[A-Z]?[a-z]++|[A-Z]++|[0-9]++)(?:[+/_=-]++|\Z))*+")
_ADDRESS = re.compile(r"""(?:://|\bwww\.|\.[A-Za-z]{2,24}/|(?<![A-Za-z0-9+/_=.~-])(?:~|\.\.?)?/)[^\s"'<>]+""")
_PIECE = re.compile(r"[A-Za-z0-9]{24,}")
_FOUND = pa.list_(pa.struct([("kind", pa.int32()), ("start", pa.int32()), ("end", pa.int32()), ("value", pa.string())]))


def find_spans(text: str) -> list[tuple[int, int, int, str]]:
    """(start, end, kind, value) of every pattern match and opaque candidate, in order."""
    found = []
    if "=" in text or ":" in text:
        found += [(m.start(), m.end(), 0, m[2]) for m in _ASSIGN.finditer(text) if len(m[2]) >= 8]
    if "AKIA" in text:
        found += [(m.start(), m.end(), 1, m[0]) for m in _ACCESS.finditer(text)]
    found += [(m.start(), m.end(), 2, m[0]) for m in _HEX.finditer(text)]
    return sorted(found + [(a, b, 3, text[a:b]) for a, b in _opaque(text) if not any(c < b and a < d for c, d, *_ in found)])


def _opaque(text: str) -> list[tuple[int, int]]:
    """Spans of long strings that mix lower case, upper case and digits; within a URL or path only unbroken letters and digits count."""
    mixes = lambda s: re.search("[0-9]", s) and re.search("[a-z]", s) and re.search("[A-Z]", s) and not _READABLE.fullmatch(s)
    found = [m.span() for m in _OPAQUE.finditer(text) if mixes(m[0])]
    if not found:
        return found
    out, addresses = [], [m.span() for m in _ADDRESS.finditer(text)]
    ends = [d for _, d in addresses]
    for a, b in found:
        i = bisect_right(ends, a)
        if i < len(ends) and addresses[i][0] < b:
            out += [m.span() for m in _PIECE.finditer(text, a, b) if mixes(m[0])]
        else:
            out.append((a, b))
    return out


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [find_spans(t or "") for t in batch.column("text").to_pylist()]
        rows = [[{"kind": k, "start": a, "end": b, "value": hashlib.sha256(v.encode()).hexdigest()[:32]} for a, b, k, v in x] for x in found]
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), batch.column("repository"), batch.column("owner"), pa.array(rows, _FOUND)], ["doc_id", "repository", "owner", "found"])


def joined(spans: Column) -> Column:
    """`kind:start:end` of an array of spans, comma-joined in order of start and kind."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(F.array_sort(F.transform(spans, lambda x: F.struct(x["start"], x["kind"], x["end"]))), lambda x: F.concat_ws(
        ":", names[x["kind"]], x["start"].cast("string"), x["end"].cast("string"))), ",")


def find_secrets(docs: DataFrame, owner: str = "source", repository: str = "doc_id", most_owners: int = MOST_OWNERS,
                 most_repositories: int = MOST_REPOSITORIES) -> DataFrame:
    """Findings of every document: `spans` (kind, start, end in code points, `live`, owners, repositories).

    `live` says that at most `most_owners` distinct owners and `most_repositories` distinct repositories hold the value. Null and empty texts have
    no findings; a null owner or repository counts as no holder, so such values look live. Values
    are compared by a 128-bit hash and never leave the scan in the clear.
    """
    scanned = storage.cut_lineage(
        docs.select("doc_id", "text", F.col(repository).cast("string").alias("repository"), F.col(owner).cast("string").alias("owner")).mapInArrow(
            _scan, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, repository string, owner string, found array<struct<kind:int,start:int,end:int,value:string>>"))
    each = scanned.where(F.size("found") > 0).select("doc_id", "repository", "owner", F.explode("found").alias("x")).select("doc_id", "repository", "owner", "x.*")
    held = lambda who: each.select("value", who).distinct().groupBy("value").agg(F.count(who).alias(who))
    spread = held("owner").join(held("repository"), "value").select("value", F.col("owner").alias("owners"), F.col("repository").alias("repositories"))
    judged = each.select("doc_id", "kind", "start", "end", "value").join(spread, "value").withColumn("live", (F.col("owners") <= most_owners) & (F.col("repositories") <= most_repositories))
    spans = judged.where((F.col("kind") < 3) | F.col("live")).groupBy("doc_id").agg(
        F.array_sort(F.collect_set(F.struct("start", "kind", "end", "live", "owners", "repositories"))).alias("spans"))
    return scanned.select("doc_id").join(spans, "doc_id", "left").withColumn(
        "spans", F.coalesce("spans", F.array().cast(spans.schema["spans"].dataType)))


def redacted(text: Column, spans: Column, mark: str = "<SECRET>") -> Column:
    """The text with every live-looking span replaced by `mark`; overlapping spans count as one."""
    live = F.array_sort(F.transform(F.filter(spans, lambda x: x["live"]), lambda x: F.struct(x["start"].alias("a"), x["end"].alias("b"))))
    reached = lambda xs: F.coalesce(F.array_max(F.transform(xs, lambda x: x["b"])), F.lit(0))
    before = lambda x, at: F.when(x["a"] < at, "").otherwise(F.concat(F.substring(text, at + 1, x["a"] - at), F.lit(mark)))
    parts = F.transform(live, lambda x, i: before(x, reached(F.slice(live, F.lit(1), i))))
    return F.when(F.size(live) == 0, text).otherwise(F.concat(F.array_join(parts, ""), F.substring(text, reached(live) + 1, F.length(text))))
