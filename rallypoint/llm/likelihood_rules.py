"""Quality rules with a hashed n-gram likelihood ratio, in DataFrame functions alone.

Two multinomials over hashed n-grams are counted: one over all documents (the raw corpus), one
over the trusted documents. A document's score is the log-likelihood ratio of its n-grams between
the two, divided by their number; it is kept when no base rule fails and the score reaches a fixed
threshold. The n-grams are single tokens and neighbouring pairs, tokens being runs of letters and
digits or runs of other visible characters, so both wording and markup residue count.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BUCKETS = 16_384
THRESHOLD = -0.25
TRUSTED = 20_000
_TOKENS = r"[A-Za-z\u0080-\uffff]+|[^A-Za-z\u0080-\uffff\s]+"
_SYMBOLS = "#*$%&|<>"


def _let(value: Column, body) -> Column:
    """`body(value)` with `value` computed once per row."""
    return F.transform(F.array(value), body)[0]


def _each_replaced(text: Column, characters: str, by: str) -> Column:
    for c in characters:
        text = F.replace(text, F.lit(c), F.lit(by))
    return text


def words(text: Column) -> Column:
    """Words `[^\\x20\\x09-\\x0D]+` of a text."""
    return F.array_remove(F.split(_each_replaced(text, "\t\n\x0b\f\r", " "), " "), "")


def repeated_window_words(word_array: Column) -> Column:
    """How many words lie in a window of five words that the text holds twice or more."""

    def windows(w: Column) -> Column:
        pairs = lambda h: F.transform(h, lambda x, i: F.xxhash64(x, F.get(h, i + 1)))
        fives = lambda h: _let(pairs(h), lambda p: F.transform(p, lambda x, i: F.xxhash64(x, F.get(p, i + 2), F.get(h, i + 4))))
        return F.slice(_let(F.transform(w, lambda x: F.xxhash64(x)), fives), 1, F.greatest(F.size(w) - 4, F.lit(0)))

    def covered(h: Column) -> Column:
        placed = F.sort_array(F.transform(h, lambda x, i: F.struct(x.alias("h"), i.alias("i"))))
        again = _let(placed, lambda s: F.filter(s, lambda x, k: F.get(s, k - 1)["h"].eqNullSafe(x["h"]) | F.get(s, k + 1)["h"].eqNullSafe(x["h"])))
        starts = F.sort_array(F.transform(again, lambda x: x["i"]))
        return _let(starts, lambda s: F.aggregate(
            F.transform(s, lambda x, k: F.least(F.lit(5), F.coalesce(F.get(s, k + 1) - x, F.lit(5)))), F.lit(0), lambda a, b: a + b))

    return _let(windows(word_array), lambda h: F.when(F.size(F.array_distinct(h)) == F.size(h), F.lit(0)).otherwise(covered(h))).cast("long")


def base_rules(text: Column) -> Column:
    """Counts of the base rules as a struct; a null text has no words.

    A document fails with fewer than ten words, or with more than a fifth of its words inside
    repeated five-word windows.
    """
    text = F.coalesce(text, F.lit(""))
    lines = F.filter(F.split(text, "\n", -1), lambda x: F.length(F.btrim(x, F.lit(" \t\x0b\f\r"))) > 0)
    return F.struct(
        (F.octet_length(text) - F.octet_length(_each_replaced(text, _SYMBOLS, ""))).cast("long").alias("n_symbols"),
        _let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
        _let(words(text), lambda w: F.struct(
            F.size(w).cast("long").alias("n_words"),
            F.length(F.array_join(w, "")).cast("long").alias("word_chars"),
            repeated_window_words(w).alias("n_repeat_words"))).alias("of_words"))


def hashed_ngrams(text: Column, buckets: int = BUCKETS) -> Column:
    """Bucket numbers of a text's tokens and neighbouring token pairs."""
    tokens = F.transform(F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(_TOKENS), F.lit(0)), lambda t: F.xxhash64(t))
    bucket = lambda h: F.pmod(h, F.lit(buckets)).cast("int")
    return _let(tokens, lambda t: F.concat(
        F.transform(t, bucket),
        F.transform(F.slice(t, 2, F.greatest(F.size(t) - 1, F.lit(0))), lambda x, i: bucket(F.xxhash64(F.get(t, i), x)))))


def ngram_log_ratios(docs: DataFrame, trusted_ids: DataFrame, buckets: int = BUCKETS, most_trusted: int = TRUSTED) -> DataFrame:
    """One row with `ratios`: log of trusted over raw probability for each bucket, all documents counted.

    Both distributions are smoothed by one count spread as the raw corpus is, so that a bucket
    without trusted n-grams has a finite ratio. `trusted_ids` needs `doc_id`; ids may repeat. The target
    is fitted on at most `most_trusted` of them, those with the smallest id hashes, so that their ids
    can go to every task and no text is shuffled; the raw corpus is always counted whole.
    """
    trusted = trusted_ids.select("doc_id").dropna().distinct().orderBy(F.xxhash64("doc_id"), "doc_id").limit(most_trusted).withColumn("trusted", F.lit(1))
    grams = docs.select("doc_id", "text").join(F.broadcast(trusted), "doc_id", "left").select(
        F.explode(hashed_ngrams(F.col("text"), buckets)).alias("bucket"), "trusted")
    counts = grams.groupBy("bucket").agg(F.count("*").alias("raw"), F.count("trusted").alias("trusted"))
    totals = F.struct(F.sum("raw").alias("raw"), F.sum("trusted").alias("trusted"))
    ratio = lambda x, all_: F.when(all_["trusted"] == 0, 0.0).otherwise(F.log(
        ((x["trusted"] + buckets * x["raw"] / all_["raw"]) / (all_["trusted"] + buckets)) / (x["raw"] / all_["raw"])))
    table = counts.agg(totals.alias("all"), F.map_from_entries(F.collect_list(F.struct("bucket", F.struct("raw", "trusted")))).alias("by"))
    return table.select(F.transform(F.sequence(F.lit(0), F.lit(buckets - 1)), lambda b: F.coalesce(
        _let(F.col("by")[b], lambda x: ratio(x, F.col("all"))), F.lit(0.0))).alias("ratios"))


def quality_rules(docs: DataFrame, trusted_ids: DataFrame, threshold: float = THRESHOLD, buckets: int = BUCKETS) -> DataFrame:
    """Base counts, likelihood-ratio score and verdict of every document.

    Null and empty texts have no words, score 0 and fail the base rules. Without trusted documents
    every score is 0 and only the base rules decide. Other columns of `docs` are ignored.
    """
    ratios = ngram_log_ratios(docs, trusted_ids, buckets).scalar()
    rows = docs.select("doc_id", base_rules(F.col("text")).alias("base"), hashed_ngrams(F.col("text"), buckets).alias("grams"), ratios.alias("ratios"))
    score = F.when(F.size("grams") == 0, 0.0).otherwise(
        F.aggregate("grams", F.lit(0.0), lambda a, g: a + F.get(F.col("ratios"), g)) / F.size("grams"))
    rows = rows.select("doc_id", "base.*", score.alias("score")).select("*", "of_words.*")
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    return rows.withColumn("base_failed", failed).withColumn("kept", ~failed & (F.col("score") >= threshold)).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "score")
