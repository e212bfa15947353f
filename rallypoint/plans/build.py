"""The batch pipeline from three raw feeds to the typed `matches` table.

    stats  -> clean_stats  -+
                            +-> merge_stats_scores -+
    scores -> clean_scores -+                       +-> merge_all_sources -> finalize -> matches
    bio    -> clean_bio    -------------------------+

Every stage is a lazy DataFrame with typed columns; nothing goes through text between
stages. Cleaning is narrow (filters and projections that Catalyst fuses into the scans), the
two merges are shuffle joins on fine-grained four-part keys, and the finishing
deduplication aggregates partially before its shuffle. `build_matches` runs the whole chain and
writes every table once; `write_audits` describes that same run.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rallypoint import schemas, storage
from rallypoint.functions import flag_greater, lenient_int, ratio_percent, year_prefix
from rallypoint.operators.cleaning import (
    drop_null_rows,
    drop_sentinel,
    in_range,
    out_of_range,
    suffix_columns,
)
from rallypoint.operators.profiling import duplicate_check, missing_counts
from rallypoint.sources.csv import read_csv_headerless, read_csv_with_header
from rallypoint.sources.feeds import read_raw_bio, read_raw_scores, read_raw_stats


def clean_stats(raw: DataFrame) -> DataFrame:
    """Typed stats rows: complete rows only, upper case, season year, lenient int counts.

    Drops rows with a NULL in any of the 59 columns, upper-cases every value, keeps the
    year of `match_id` and casts every column but the five text ones. NULLs made by the
    cast stay; repeated rows stay repeated.
    """
    return typed_stats(drop_null_rows(raw.select(*schemas.STATS_COLUMNS)))


def typed_stats(df: DataFrame) -> DataFrame:
    """Stats rows in upper case and typed, none dropped."""
    out = []
    for c in schemas.STATS_COLUMNS:
        v = F.upper(F.col(c))
        if c == "match_id":
            out.append(lenient_int(year_prefix(v)).alias(c))
        elif c in schemas.STATS_TEXT_COLUMNS:
            out.append(v.alias(c))
        else:
            out.append(lenient_int(v).alias(c))
    return df.select(*out)


def scores_kept(raw: DataFrame) -> DataFrame:
    """Results rows with the 14 unused columns removed (before any row is dropped)."""
    return raw.select(*schemas.SCORES_KEPT)


def scores_complete(raw: DataFrame) -> DataFrame:
    """Kept results columns, rows with a NULL removed; still raw text."""
    return drop_null_rows(scores_kept(raw))


def clean_scores(raw: DataFrame) -> DataFrame:
    """Typed results rows: unused columns and incomplete rows dropped, upper case, ten ints."""
    return typed_scores(scores_complete(raw))


def typed_scores(df: DataFrame, *also: str) -> DataFrame:
    """Results rows in upper case and typed, none dropped; columns `also` are carried along."""
    out = []
    for c in schemas.SCORES_KEPT:
        v = F.upper(F.col(c))
        if c == "tourney_year_id":
            out.append(lenient_int(year_prefix(v)).alias(c))
        elif c in schemas.SCORES_INT_COLUMNS:
            out.append(lenient_int(v).alias(c))
        else:
            out.append(v.alias(c))
    return df.select(*out, *also)


def clean_bio(raw: DataFrame) -> DataFrame:
    """Typed player-facts rows in the cleaned layout, with two comparison flags.

    Drops the 14 unused columns, rows with a NULL in the rest and rows whose hand contains a
    capital U; casts 27 columns leniently, keeps `l_bpSaved >= 0`, upper-cases the event,
    surface and names, and adds `winner_more_aces` and `loser_more_doublefault`.
    """
    kept = [c for c in schemas.BIO_COLUMNS if c not in schemas.BIO_DROPPED]
    df = drop_sentinel(drop_null_rows(raw.select(*kept)), ["winner_hand", "loser_hand"], "U")
    return typed_bio(df).filter(F.col("l_bpSaved") >= 0)


def typed_bio(df: DataFrame) -> DataFrame:
    """Player-facts rows typed and with the two flags, none dropped."""
    typed = {}
    for c in (c for c in schemas.BIO_COLUMNS if c not in schemas.BIO_DROPPED):
        if c == "tourney_id":
            typed[c] = lenient_int(year_prefix(F.col(c)))
        elif c in ("tourney_name", "surface", "winner_name", "loser_name"):
            typed[c] = F.upper(F.col(c))
        elif c in schemas.CLEAN_BIO_TEXT:
            typed[c] = F.col(c)
        else:
            typed[c] = lenient_int(F.col(c))
    typed["winner_more_aces"] = flag_greater(typed["w_ace"], typed["l_ace"])
    typed["loser_more_doublefault"] = flag_greater(typed["l_df"], typed["w_df"])
    return df.select(*[typed[c].alias(c) for c in schemas.CLEAN_BIO_COLUMNS])


STATS_SCORES_KEYS = [("match_id", "tourney_year_id_2"), ("tourney_slug", "tourney_slug_2"),
                     ("winner_slug", "winner_player_id_2"), ("loser_slug", "loser_player_id_2")]
ALL_SOURCES_KEYS = [("match_id", "tourney_id_3"), ("tourney_name_2", "tourney_name_3"),
                    ("winner_name_2", "winner_name_3"), ("loser_name_2", "loser_name_3")]


def _equi(left: DataFrame, right: DataFrame, keys: list[tuple[str, str]]) -> Column:
    cond = F.lit(True)
    for lk, rk in keys:
        cond = cond & (left[lk] == right[rk])
    return cond


def _merge(left: DataFrame, right: DataFrame, keys: list[tuple[str, str]], parts: int | None) -> DataFrame:
    """Inner join on `keys`; large sides are dealt into `parts` partitions (see `storage.merge_parts`)."""
    if parts:
        left, right = left.repartition(parts, *[k for k, _ in keys]), right.repartition(parts, *[k for _, k in keys])
    return left.join(right, _equi(left, right, keys), "inner")


def merge_stats_scores(stats: DataFrame, scores: DataFrame, parts: int | None = None) -> DataFrame:
    """Inner join of clean stats and clean results (suffixed `_2`) on year, slug and player codes.

    Every matching pair gives a row, so repeated keys multiply. Output: the 59 stats
    columns then the 22 suffixed results columns.
    """
    return _merge(stats, suffix_columns(scores, "_2"), STATS_SCORES_KEYS, parts)


def merge_all_sources(merged: DataFrame, bio: DataFrame, parts: int | None = None) -> DataFrame:
    """Inner join of the first merge and clean player facts (suffixed `_3`) on year, event and names."""
    return _merge(merged, suffix_columns(bio, "_3"), ALL_SOURCES_KEYS, parts)


def percentages() -> list[Column]:
    """The eight serve and return percentages from the stats columns of a row."""
    return [ratio_percent(f"{side}_{won}", f"{side}_{total}").alias(f"{side}_{name}")
            for side in ("winner", "loser") for name, won, total in schemas.PERCENT_FIELDS]


def with_percentages(merged: DataFrame) -> DataFrame:
    """The 67 matches columns (59 kept plus eight serve and return percentages), unfiltered."""
    kept = schemas.MATCHES_STATS_COLUMNS + schemas.MATCHES_SCORES_COLUMNS + schemas.MATCHES_BIO_COLUMNS
    return merged.select(*kept, *percentages())


def range_kept(with_pct: DataFrame) -> DataFrame:
    """Rows whose range-filtered percentage lies in [0, 100]; NULL is dropped."""
    return with_pct.filter(in_range(schemas.RANGE_FILTERED_PERCENT))


def range_rejected(with_pct: DataFrame) -> DataFrame:
    """Rows the range filter removes: the filtered percentage below 0 or above 100."""
    return with_pct.filter(out_of_range(schemas.RANGE_FILTERED_PERCENT))


def finalize_matches(merged: DataFrame, parts: int | None = None) -> DataFrame:
    """The `matches` table: percentages, range filter, complete rows, one copy of identical rows."""
    complete = drop_null_rows(range_kept(with_percentages(merged)))
    if parts:
        # Dealt out before equal rows are dropped: no task holds more than its share of them.
        complete = complete.repartition(parts, "match_id", "tourney_slug", "winner_name_2", "loser_name_2")
    return complete.dropDuplicates()


def percentage_range_audit(with_pct: DataFrame) -> DataFrame:
    """Out-of-range counts of each percentage before and after the range filter, in one pass.

    Columns: `column_name, out_of_range_before, out_of_range_after`.
    """
    kept = in_range(schemas.RANGE_FILTERED_PERCENT)
    aggs = []
    for c in schemas.PERCENT_COLUMNS:
        aggs += [F.count_if(out_of_range(c)).alias(f"{c}__before"),
                 F.count_if(kept & out_of_range(c)).alias(f"{c}__after")]
    one = with_pct.agg(*aggs)
    items = [F.struct(F.lit(c).alias("column_name"), F.col(f"{c}__before").alias("out_of_range_before"),
                      F.col(f"{c}__after").alias("out_of_range_after")) for c in schemas.PERCENT_COLUMNS]
    return one.select(F.inline(F.array(*items)))


def _counts_row(counts: dict[str, DataFrame]) -> DataFrame:
    """One row with one bigint column per named single-count DataFrame (column `n`)."""
    tagged = None
    for name, df in counts.items():
        part = df.select(F.lit(name).alias("_k"), F.col("n"))
        tagged = part if tagged is None else tagged.unionByName(part)
    return tagged.agg(*[F.coalesce(F.max(F.when(F.col("_k") == name, F.col("n"))), F.lit(0))
                        .cast("bigint").alias(name) for name in counts])


def join_audit(name: str, left: DataFrame, right: DataFrame, output: DataFrame) -> DataFrame:
    """One row: `merge, left_rows, right_rows, output_rows`."""
    row = _counts_row({k: d.agg(F.count(F.lit(1)).alias("n"))
                       for k, d in (("left_rows", left), ("right_rows", right), ("output_rows", output))})
    return row.select(F.lit(name).alias("merge"), "left_rows", "right_rows", "output_rows")


def _unmatched_rows(side: DataFrame, other_keys: DataFrame, keys: list[str]) -> DataFrame:
    # Pre-aggregate repeated keys before the shuffle, then keep keys without a partner.
    per_key = side.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
    return per_key.join(other_keys, keys, "left_anti").agg(F.coalesce(F.sum("_n"), F.lit(0)).alias("n"))


def unmatched_counts(name: str, left: DataFrame, right: DataFrame, keys: list[tuple[str, str]]) -> DataFrame:
    """Rows of each side with no partner equal on all keys: `merge, left_unmatched, right_unmatched`.

    Each side is first reduced to `(key, rows)`, then anti-joined with the other side's
    distinct keys; a NULL key never matches, so its rows count as unmatched.
    """
    lk = [k for k, _ in keys]
    lside = left.select(*lk)
    rside = right.select(*[F.col(r).alias(l) for l, r in keys])
    row = _counts_row({"left_unmatched": _unmatched_rows(lside, rside.distinct(), lk),
                       "right_unmatched": _unmatched_rows(rside, lside.distinct(), lk)})
    return row.select(F.lit(name).alias("merge"), "left_unmatched", "right_unmatched")


@dataclass
class Stages:
    """The lazy DataFrames of one build, from raw feeds to `matches`."""

    raw_stats: DataFrame
    raw_scores: DataFrame
    raw_bio: DataFrame
    clean_stats: DataFrame
    clean_scores: DataFrame
    clean_bio: DataFrame
    merge_stats_scores: DataFrame
    merge_all_sources: DataFrame
    with_percentages: DataFrame
    matches: DataFrame


def stages_from_raw(raw_stats: DataFrame, raw_scores: DataFrame, raw_bio: DataFrame) -> Stages:
    """Compose every stage of the build from the three raw feeds (no job runs)."""
    cs, cc, cb = clean_stats(raw_stats), clean_scores(raw_scores), clean_bio(raw_bio)
    m1 = merge_stats_scores(cs, cc)
    m2 = merge_all_sources(m1, cb)
    wp = with_percentages(m2)
    return Stages(raw_stats, raw_scores, raw_bio, cs, cc, cb, m1, m2, wp, finalize_matches(m2))


def stages_from_tables(spark: SparkSession, tables_dir: str) -> Stages:
    """Compose the build over the feeds stored as tables in `tables_dir`."""
    return stages_from_raw(read_raw_stats(spark, tables_dir),
                           read_raw_scores(spark, tables_dir),
                           read_raw_bio(spark, tables_dir))


def stages_from_csv(spark: SparkSession, stats_path: str, scores_path: str, bio_path: str) -> Stages:
    """Compose the build over feeds landed as CSV files: header-less stats and results files
    (columns by position) and player-facts files with a header (columns by name)."""
    return stages_from_raw(read_csv_headerless(spark, stats_path, schemas.STATS_COLUMNS),
                           read_csv_headerless(spark, scores_path, schemas.SCORES_COLUMNS),
                           read_csv_with_header(spark, bio_path, schemas.BIO_COLUMNS))


def written_stages(raw: Stages, paths: dict[str, str]) -> Stages:
    """Stages read from the tables that a build wrote at `paths` (raw stages taken from `raw`)."""
    spark = raw.raw_stats.sparkSession
    t = {name: spark.read.parquet(path) for name, path in paths.items()}
    return Stages(raw.raw_stats, raw.raw_scores, raw.raw_bio, t["clean_stats"], t["clean_scores"], t["clean_bio"],
                  t["merge_stats_scores"], t["merge_all_sources"], with_percentages(t["merge_all_sources"]), t["matches"])


def stage_row_counts(st: Stages) -> DataFrame:
    """Rows out of every stage: `stage, rows`."""
    named = [("raw_stats", st.raw_stats), ("raw_scores", st.raw_scores), ("raw_bio", st.raw_bio),
             ("clean_stats", st.clean_stats), ("clean_scores", st.clean_scores),
             ("clean_bio", st.clean_bio), ("merge_stats_scores", st.merge_stats_scores),
             ("merge_all_sources", st.merge_all_sources), ("matches", st.matches)]
    parts = [d.select(F.lit(1).alias("_one")).agg(F.count(F.lit(1)).alias("rows"))
             .select(F.lit(n).alias("stage"), "rows") for n, d in named]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def merge_join_audit(st: Stages) -> DataFrame:
    """Input and output row counts of both merges."""
    return join_audit("merge_stats_scores", st.clean_stats, st.clean_scores, st.merge_stats_scores).unionByName(
        join_audit("merge_all_sources", st.merge_stats_scores, st.clean_bio, st.merge_all_sources))


def merge_unmatched_counts(st: Stages) -> DataFrame:
    """Rows of each merge input that found no partner."""
    bio3 = suffix_columns(st.clean_bio, "_3")
    scores2 = suffix_columns(st.clean_scores, "_2")
    return unmatched_counts("merge_stats_scores", st.clean_stats, scores2, STATS_SCORES_KEYS).unionByName(
        unmatched_counts("merge_all_sources", st.merge_stats_scores, bio3, ALL_SOURCES_KEYS))


def matches_missing_counts(st: Stages) -> DataFrame:
    """Missing cells per matches column after the range filter, before the NULL-row drop."""
    return missing_counts(range_kept(st.with_percentages))


def matches_duplicate_check(st: Stages) -> DataFrame:
    """Identical rows among the complete matches rows, before deduplication."""
    return duplicate_check(drop_null_rows(range_kept(st.with_percentages)))


def scores_duplicate_check(raw_scores: DataFrame) -> DataFrame:
    """Identical rows among the kept, complete results rows (raw text)."""
    return duplicate_check(scores_complete(raw_scores))


def scores_missing_counts(raw_scores: DataFrame) -> DataFrame:
    """Missing cells per kept results column, before any row is dropped."""
    return missing_counts(scores_kept(raw_scores))


def build_matches(stages: Stages, target: str) -> dict[str, str]:
    """Run the whole batch build and write its tables under `target`; returns their paths by name.

    Writes the three clean tables, both merged tables and the matches table, each to a fresh run
    folder (see `rallypoint.storage`), so a rerun replaces what readers see and a stopped run never
    shows as finished. Each step reads what the one before it wrote.
    """
    spark, paths = stages.raw_stats.sparkSession, {}

    def written(name: str, df: DataFrame) -> DataFrame:
        paths[name] = storage.publish(df, f"{target}/{name}")
        return spark.read.parquet(paths[name])

    stats, scores = written("clean_stats", stages.clean_stats), written("clean_scores", stages.clean_scores)
    bio = written("clean_bio", stages.clean_bio)
    parts = storage.merge_parts(spark, sum(storage.version(spark, path)[1] for path in paths.values()))
    merged = written("merge_stats_scores", merge_stats_scores(stats, scores, parts))
    written("matches", finalize_matches(written("merge_all_sources", merge_all_sources(merged, bio, parts)), parts))
    return paths


def write_audits(stages: Stages, target: str) -> dict[str, str]:
    """Write the audits of one build's written stages under `target`; returns their paths by name."""
    audits = {
        "stage_row_counts": stage_row_counts(stages),
        "merge_join_audit": merge_join_audit(stages),
        "percentage_range_audit": percentage_range_audit(stages.with_percentages),
        "matches_missing_counts": matches_missing_counts(stages),
        "matches_duplicate_check": matches_duplicate_check(stages),
    }
    return {name: storage.publish(df, f"{target}/audits/{name}") for name, df in audits.items()}


def project_matches(matches: DataFrame) -> DataFrame:
    """The report projection of matches rows (the columns reports and checks read)."""
    return matches.select(*schemas.MATCHES_REPORT_COLUMNS)
