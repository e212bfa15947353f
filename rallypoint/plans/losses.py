"""What becomes of every row of the results feed on its way into the matches table.

A merged row is usable when its stats, its results and its player facts each are, as no final rule looks at two
feeds at once. So the other feeds are first reduced to one row per merge key that says how far its best row gets;
no match is merged to find out where it is lost.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rallypoint import schemas
from rallypoint.operators.cleaning import in_range
from rallypoint.plans import build

FATE_COLUMNS = ["match_id", "tourney_year_id", "tourney_round_name", "winner_name", "loser_name", "fate"]
_DROPPED, _CLEAN, _USABLE = 0, 1, 2


def _complete(columns: list[str]) -> Column:
    return F.forall(F.array(*[F.col(c).isNotNull() for c in columns]), lambda x: x)


def _reached(every: DataFrame, clean: DataFrame, keys: list[str], usable: Column, name: str) -> DataFrame:
    """How far the best row of each merge key gets: dropped by the cleaning, clean, or usable."""
    rows = every.select(*keys, F.lit(_DROPPED).alias("stage")).unionByName(clean.select(*keys, F.when(usable, _USABLE).otherwise(_CLEAN).alias("stage")))
    return rows.groupBy(*keys).agg(F.max("stage").alias(name)).toDF(*[f"{name}_{i}" for i in range(len(keys))], name)


def trace_match_losses(stats: DataFrame, scores: DataFrame, bio: DataFrame) -> DataFrame:
    """Every row of the results feed with its `fate`: kept, or the first step that stopped it."""
    figures = _complete(schemas.MATCHES_STATS_COLUMNS + schemas.PERCENT_COLUMNS) & F.coalesce(in_range(schemas.RANGE_FILTERED_PERCENT), F.lit(False))
    with_percent = build.clean_stats(stats).select("*", *build.percentages())
    facts = _complete([c.removesuffix("_3") for c in schemas.MATCHES_BIO_COLUMNS])
    in_stats = _reached(build.typed_stats(stats), with_percent, [k for k, _ in build.STATS_SCORES_KEYS], figures, "in_stats")
    in_bio = _reached(build.typed_bio(bio), build.clean_bio(bio), [k.removesuffix("_3") for _, k in build.ALL_SOURCES_KEYS], facts, "in_bio")

    # Only what the result states goes along through the joins.
    raw = scores.select("*", F.struct(*FATE_COLUMNS[:-1], _complete(schemas.SCORES_KEPT).alias("kept")).alias("raw"))
    typed = build.typed_scores(raw.select(*schemas.SCORES_KEPT, "raw"), "raw")
    keys = lambda columns, name: [F.col(c) == F.col(f"{name}_{i}") for i, c in enumerate(columns)]
    first = [k.removesuffix("_2") for _, k in build.STATS_SCORES_KEYS]
    # The second merge takes the season from the stats row, which equals the one of the results row.
    second = [first[0], *[k.removesuffix("_2") for k, _ in build.ALL_SOURCES_KEYS[1:]]]
    rows = typed.join(in_stats, keys(first, "in_stats"), "left").join(in_bio, keys(second, "in_bio"), "left")
    usable = (F.col("in_stats") == _USABLE) & (F.col("in_bio") == _USABLE) & _complete([c.removesuffix("_2") for c in schemas.MATCHES_SCORES_COLUMNS])
    fate = (F.when(~F.col("raw.kept"), "scores dropped").when(F.col("in_stats").isNull(), "no stats").when(F.col("in_stats") == _DROPPED, "stats dropped")
            .when(F.col("in_bio").isNull(), "no bio").when(F.col("in_bio") == _DROPPED, "bio dropped").when(usable, "kept").otherwise("unusable figures"))
    return rows.select(*[F.col(f"raw.{c}").alias(c) for c in FATE_COLUMNS[:-1]], fate.alias("fate"))
