"""Near-duplicate documents: an exact Jaccard join of word n-gram sets with token-combination prefixes.

Each set is put in one order, with the most common tokens of the corpus last, and its first tokens are
its prefix. With at most `e` tokens of a set missing from its partner, the first token that two similar sets share is
among the first `e + 1` of both. Where it is a rare one, it is a signature by itself. Where it is common, all
that they share are common tokens, which say little alone. So the prefix goes on over the common tokens; they are dealt
into small parts by hash, and every two of one part form a signature. One token more than there are parts makes a
shared signature certain.

Documents with equal sets are joined first. Signatures then only gather candidates: pairs where few
share a signature, a star around one document where many do. Candidates that hang together are
compared within one task by bitmap and by full sets, in blocks of bounded size, and only links that
join two groups leave the task. Every block of a large group also holds the group's center, and what hangs
together with it is not compared across blocks. So a group of copies costs rows in proportion to its size.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rallypoint import storage
from rallypoint.llm.components import connected, shared_rows
from rallypoint.llm.textblocks import blocks, by_group, mixed, ngrams, words

RARE = 4
FEW = 64
TOGETHER = 1_500
COMMON = 131_072
_COUNTED = 4_000_000
_MARKS = 1 << 24
_BITS = 512


def ngram_sets(texts: pa.Array, size: int) -> Iterator[np.ndarray]:
    """Sorted distinct n-gram hashes of every text, A-Z folded; a text with fewer words is one n-gram."""
    for block in blocks(texts):
        w = words(block, lower=True)
        for a, b in zip(w.offsets[:-1], w.offsets[1:], strict=True):
            n = min(size, b - a)
            s = np.sort(ngrams(w.hashes[a:b], n) + np.uint64(n))
            yield s[np.append(True, s[1:] != s[:-1])] if n else s[:0]


def _most_held(tokens: np.ndarray, counts: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """Tokens with their summed counts: those counted twice or more, and of these the `most` with the highest counts."""
    order = np.argsort(tokens)
    tokens, counts = tokens[order], counts[order]
    first = np.flatnonzero(np.append(True, tokens[1:] != tokens[:-1])) if len(tokens) else np.zeros(0, np.int64)
    tokens, counts = tokens[first], np.add.reduceat(counts, first) if len(first) else counts
    often = np.flatnonzero(counts > 1)
    if len(often) > most:
        often = np.sort(often[np.argpartition(-counts[often], most)[:most]])
    return tokens[often], counts[often]


def common_tokens(docs: DataFrame, size: int, most: int = COMMON) -> np.ndarray:
    """At most `most` n-gram hashes that the texts hold most often, and more than `RARE` times, the least common first.

    Every task counts all its texts and passes on its own most common n-grams. They only set which tokens
    a prefix takes for common: any choice finds every link, and this one finds the fewest false candidates.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best, held, number = (np.zeros(0, np.uint64), np.zeros(0, np.int64)), [], 0
        for batch in batches:
            for block in blocks(batch.column("text")):
                held.append(ngrams(words(block, lower=True).hashes, size) + np.uint64(size))
                number += len(held[-1])
                if number > _COUNTED:
                    best = _most_held(np.concatenate([best[0], *held]), np.concatenate([best[1], np.ones(number, np.int64)]), 4 * most)
                    held, number = [], 0
        tokens, counts = _most_held(np.concatenate([best[0], *held]), np.concatenate([best[1], np.ones(number, np.int64)]), most)
        yield pa.RecordBatch.from_arrays([pa.array(tokens.view(np.int64)), pa.array(counts)], ["token", "held"])

    found = docs.select("text").mapInArrow(count, "token long, held long").groupBy("token").agg(F.sum("held").alias("held"))
    return found.where(F.col("held") > RARE).orderBy(F.desc("held"), "token").limit(most).select("token").toArrow().column(0).to_numpy().view(np.uint64)[::-1]


def _missing(n: int, similarity: float) -> int:
    """The most tokens of a set of `n` that a similar set can lack."""
    return n - int(np.ceil(similarity * n - 1e-9))


def signatures(tokens: np.ndarray, common: int, similarity: float) -> tuple[np.ndarray, np.ndarray]:
    """Signatures of single tokens and of pairs for an ordered set whose last `common` tokens are common ones.

    They belong to bands of set sizes, powers of two: the set's own and those above that its partners can
    have. The larger of two partners has its own band, so both have that one. Parts depend on the band alone.
    """
    n, rare = len(tokens), len(tokens) - common
    missing, high = _missing(n, similarity), int(n / similarity + 1e-9)
    ones, twos = [tokens[:0]], [tokens[:0]]
    for band in range(n.bit_length(), high.bit_length() + 1) if high > n or missing else ():
        ones.append(mixed(tokens[: min(missing + 1, rare)] + np.uint64(band)))
        number = max(1, int((1 - similarity) * 2**band / 2))
        often = np.sort(tokens[rare : missing + 1 + number])
        part = (often >> np.uint64(8)) % np.uint64(number)
        order = np.argsort(part, kind="stable")
        often, part = often[order], part[order]
        for k in range(1, len(often)):
            same = np.flatnonzero(part[k:] == part[:-k])
            if not len(same):
                break
            twos.append(mixed(mixed(often[same] + np.uint64(band)) + often[same + k]))
    return np.concatenate(ones), np.concatenate(twos)


def bitmap(tokens: np.ndarray, largest: int = 0) -> np.ndarray:
    """Parity of the tokens at each of 512 places or more: two sets differ in at least as many tokens as their bitmaps do in bits.

    There is about one place for each token of the set, or of one of `largest` tokens, so that the bitmaps
    of long texts tell them apart too. A bitmap of half the width is the exclusive or of both halves.
    """
    width = max(_BITS, 1 << (largest or len(tokens)).bit_length())
    return np.packbits((np.bincount((tokens & np.uint64(width - 1)).astype(np.int64), minlength=width) & 1).astype(np.uint8), bitorder="little").view(np.uint64)


def _bits_apart(a: Column, b: Column) -> Column:
    """In how many bits two bitmaps differ, at the width of the narrower; the other is at most twice as wide."""
    half = F.least(F.size(a), F.size(b))
    at = lambda x, i: F.when(F.size(x) > half, F.get(x, i).bitwiseXOR(F.get(x, i + half))).otherwise(F.get(x, i))
    return F.aggregate(F.sequence(F.lit(0), half - 1), F.lit(0), lambda n, i: n + F.bit_count(at(a, i).bitwiseXOR(at(b, i))))


def _most_apart(a, b, similarity: float):
    return (1 - similarity) / (1 + similarity) * (a + b) + 1e-6


def similar_links(ids: list, sets: list[np.ndarray], similarity: float, apart: np.ndarray | None = None) -> list[tuple]:
    """Links that join the given sets into their groups: one fewer than a group has members.

    With `apart`, only sets that differ in it are compared.
    """
    sizes, bits = np.array([len(s) for s in sets]), np.stack([bitmap(s, max(map(len, sets))) for s in sets])
    group, links = np.arange(len(sets)), []
    for i in range(len(sets) - 1):
        rest = slice(i + 1, None)
        differ = np.bitwise_count(bits[i] ^ bits[rest]).sum(axis=1)
        near = (differ <= _most_apart(sizes[i], sizes[rest], similarity)) & (group[rest] != group[i])
        if apart is not None:
            near &= apart[rest] != apart[i]
        for j in np.flatnonzero(near) + i + 1:
            if group[i] == group[j]:
                continue
            common = len(np.intersect1d(sets[i], sets[j], assume_unique=True))
            if common >= similarity * (sizes[i] + sizes[j] - common) - 1e-9:
                links.append((ids[i], ids[j]))
                group[group == group[j]] = group[i]
    return links


def _candidates(rows: DataFrame, few: int, similarity: float) -> tuple[DataFrame, DataFrame]:
    """Pairs of ids (a, b) under signatures that at most `few` share, and stars under the others.

    `rows` has `sig`, `id`, `n` and, where it is known, `held`, the rows of each `sig`. Pairs of sets whose sizes rule out similarity are left out.
    """
    shared = rows if "held" in rows.columns else shared_rows(rows, "sig")
    small = shared.where(F.col("held") <= few)
    pairs = small.select("sig", F.col("id").alias("a"), F.col("n").alias("na")).join(small.select("sig", F.col("id").alias("b"), F.col("n").alias("nb")), "sig").where(
        (F.col("a") < F.col("b")) & (F.least("na", "nb") >= similarity * F.greatest("na", "nb") - 1e-9))
    many = shared.where(F.col("held") > few)
    stars = many.join(many.groupBy("sig").agg(F.min("id").alias("a")), "sig").where(F.col("a") != F.col("id")).select("a", F.col("id").alias("b"))
    return pairs.select("a", "b", "na", "nb"), stars


def near_duplicates(docs: DataFrame, size: int = 5, similarity: float = 0.8) -> DataFrame:
    """`doc_id`, `n_shingles` and `component_id` of every document.

    Two documents link when their sets of `size`-word n-grams have a Jaccard similarity of at least
    `similarity` (0.7 or more); `component_id` is the smallest id that a document reaches by links. Null
    and empty texts have no n-grams and link with nothing. Other columns of `docs` are ignored.
    """
    if not 0.7 <= similarity <= 1:
        raise ValueError("similarity must be between 0.7 and 1")
    kind = docs.schema["doc_id"].dataType.simpleString()

    common = common_tokens(docs, size)
    by_hash = np.argsort(common)
    place = docs.sparkSession.sparkContext.broadcast((common[by_hash], by_hash + 1))

    def ordered(tokens: np.ndarray) -> tuple[np.ndarray, int]:
        known, places = place.value
        if not len(known):
            return tokens, 0
        at = np.minimum(np.searchsorted(known, tokens), len(known) - 1)
        found = np.where(known[at] == tokens, places[at], 0)
        return tokens[np.argsort(found, kind="stable")], np.count_nonzero(found)

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for s in ngram_sets(batch.column("text"), size):
                ones, twos = signatures(*ordered(s), similarity)
                rows.append((len(s), hashlib.blake2b(s.tobytes(), digest_size=16).digest(), bitmap(s).view(np.int64), ones.view(np.int64), twos.view(np.int64)))
            n, digest, *lists = zip(*rows, strict=True) if rows else [()] * 5
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(n, pa.int32()), pa.array(digest, pa.binary()), *[pa.array(x, pa.list_(pa.int64())) for x in lists]],
                                             ["doc_id", "n", "digest", "bits", "ones", "twos"])

    sets = storage.cut_lineage(docs.select("doc_id", "text").mapInArrow(
        describe, f"doc_id {kind}, n int, digest binary, bits array<long>, ones array<long>, twos array<long>"))
    equal = sets.where("n > 0").groupBy("digest").agg(F.min("doc_id").alias("id"))
    copies = sets.select("doc_id", "digest").join(equal, "digest").where(F.col("doc_id") != F.col("id")).select("doc_id")
    first = sets.join(copies, "doc_id", "left_anti").withColumnRenamed("doc_id", "id")

    # Tokens held by very many documents are all among the common ones, so no window gets much of the corpus.
    ones = first.select("id", "n", F.explode("ones").alias("sig")).withColumn("held", F.count("*").over(Window.partitionBy("sig"))).where("held > 1")
    few, rare_stars = _candidates(storage.cut_lineage(ones), FEW, similarity)
    some, stars = _candidates(first.select("id", "n", F.explode("twos").alias("sig")), FEW, similarity)
    bits = lambda side: sets.select(F.col("doc_id").alias(side), F.col("bits").alias(f"bits_{side}"))
    pairs = few.unionByName(some).distinct().join(bits("a"), "a").join(bits("b"), "b").where(
        _bits_apart(F.col("bits_a"), F.col("bits_b")) <= _most_apart(F.col("na"), F.col("nb"), similarity))
    together = connected(pairs.select("a", "b").unionByName(rare_stars).unionByName(stars))

    compared = _compared(docs, sets.select(F.col("doc_id").alias("id"), "n"), together, size, similarity, kind)
    joined = connected(compared)
    classes = equal.join(joined, "id", "left").select("digest", F.coalesce("component", "id").alias("component_id"))
    return sets.select("doc_id", "n", F.when(F.col("n") > 0, F.col("digest")).alias("digest")).join(classes, "digest", "left").select(
        "doc_id", F.col("n").cast("long").alias("n_shingles"), F.coalesce("component_id", "doc_id").alias("component_id"))


def _classes(numbers: DataFrame, together: DataFrame, similarity: float) -> DataFrame:
    """Members (`id`, `class`, `own`, `blocks`, `center`) of the size classes of every group; similar sets share a class.

    A class of many documents has several blocks; `own` is the one of a member.
    """
    step = float(-np.log(similarity)) if similarity < 1 else 1.0
    rows = numbers.join(together, "id").select("id", "component", F.floor(F.log("n") / step + 1e-9).alias("z"))
    rows = rows.select("id", F.explode(F.array(F.xxhash64("component", "z"), F.xxhash64("component", F.col("z") + 1))).alias("class"))
    number = rows.groupBy("class").agg(F.count("*").alias("members"), F.min("id").alias("center")).where("members > 1").select(
        "class", "center", F.ceil(F.col("members") * 2 / TOGETHER).cast("int").alias("blocks"))
    return rows.join(number, "class").withColumn("own", F.pmod(F.xxhash64("id"), "blocks").cast("int"))


def _first_places(classes: DataFrame) -> DataFrame:
    """Every member in its own block, and the center of a class in all of them; `side` is 0 for the center of several blocks."""
    center = (F.col("id") == F.col("center")) & (F.col("blocks") > 1)
    every = F.when(center, F.sequence(F.lit(0), F.col("blocks") - 1)).otherwise(F.array("own"))
    return classes.select("id", "class", F.when(center, 0).otherwise(1).alias("side"), F.explode(every).alias("block")).select(
        "id", "class", "side", F.xxhash64("class", "block").alias("task"))


def _later_places(classes: DataFrame, left: DataFrame) -> DataFrame:
    """Blocks of the members `left` (id, class), side 0, each against every block of their class, side 1."""
    number = left.groupBy("class").agg(F.ceil(F.count("*") * 2 / TOGETHER).cast("int").alias("parts"))
    task = lambda part, block: F.xxhash64("class", part, block)
    one = classes.join(left, ["id", "class"]).join(number, "class").select("id", "class", F.lit(0).alias("side"), F.explode(F.transform(
        F.sequence(F.lit(0), F.col("blocks") - 1), lambda j: task(F.pmod(F.xxhash64("id", F.lit(1)), "parts").cast("int"), j))).alias("task"))
    return one.unionByName(classes.join(number, "class").select("id", "class", F.lit(1).alias("side"), F.explode(F.transform(
        F.sequence(F.lit(0), F.col("parts") - 1), lambda i: task(i, F.col("own")))).alias("task")))


def _reached(links: list[tuple], start) -> set:
    """Ids that hang together with `start`."""
    near: dict = {}
    for a, b in links:
        near.setdefault(a, []).append(b)
        near.setdefault(b, []).append(a)
    found, waiting = {start}, [start]
    while waiting:
        new = [x for x in near.get(waiting.pop(), ()) if x not in found]
        found.update(new)
        waiting += new
    return found


def asked_texts(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """`id` and `text` of the documents in `ids` (column `id`), and of a few others.

    Hashed ids are marked in a bit map of bounded size that every task gets. So texts that nobody asks for stay out
    of the shuffle that the join by id needs.
    """
    word, bit = F.expr(f"pmod(xxhash64(id), {_MARKS}) div 64"), F.expr("cast(pmod(xxhash64(id), 64) as int)")
    marks = ids.select(word.alias("word"), F.call_function("shiftleft", F.lit(1).cast("long"), bit).alias("bit")).groupBy("word").agg(F.bit_or("bit").alias("marks"))
    texts = docs.select(F.col("doc_id").alias("id"), "text").withColumn("word", word)
    return texts.join(F.broadcast(marks), "word").where(F.getbit("marks", bit) == 1).select("id", "text")


def _compared(docs: DataFrame, numbers: DataFrame, together: DataFrame, size: int, similarity: float, kind: str) -> DataFrame:
    """Verified links (a, b) within groups of candidates.

    The members of a block are compared with each other and with the center of their class. Those that
    hang together with the center need no comparison among themselves. Only the others, if there are
    any, are compared with all blocks of the class, so no link between groups is missed.
    """
    classes = storage.cut_lineage(_classes(numbers, together, similarity))

    def compare(first: bool, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in by_group(batches, "task"):
            ids, side = group.column("id").to_pylist(), group.column("side").to_numpy()
            links = similar_links(ids, list(ngram_sets(group.column("text"), size)), similarity, None if first else side)
            rows = [(a, b, None) for a, b in links]
            if first and not side.all():
                reached = _reached(links, ids[int(side.argmin())])
                rows += [(i, None, c) for i, c in zip(ids, group.column("class").to_pylist(), strict=True) if i not in reached]
            if rows:
                a, b, c = zip(*rows, strict=True)
                of_id = group.schema.field("id").type
                yield pa.RecordBatch.from_arrays([pa.array(a, of_id), pa.array(b, of_id), pa.array(c, pa.int64())], ["a", "b", "class"])

    def links(places: DataFrame, first: bool) -> DataFrame:
        asked = asked_texts(docs, places.select("id"))
        places = places.groupBy("id").agg(F.collect_list(F.struct("class", "side", "task")).alias("places"))
        texts = asked.join(places.hint("merge"), "id").select("id", "text", F.inline("places"))
        return texts.repartition("task").sortWithinPartitions("task").mapInArrow(lambda batches: compare(first, batches), f"a {kind}, b {kind}, class long")

    found = storage.cut_lineage(links(_first_places(classes), True))
    left = found.where("b is null").select(F.col("a").alias("id"), "class")
    found = found.where("b is not null").select("a", "b")
    return found if left.isEmpty() else found.unionByName(links(_later_places(classes, left), False).select("a", "b"))
