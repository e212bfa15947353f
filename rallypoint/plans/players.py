"""Players followed over their whole careers: who met whom, what changes with age, and which junior plays like which senior.

Everything works on appearances, two per match, one for each player. Players are told apart by their exact
names. Means are taken from exact decimal sums, so they don't depend on how the rows are dealt out.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rallypoint import schemas, storage
from rallypoint.functions import lenient_int
from rallypoint.plans.cohorts import cohort_of
from rallypoint.plans.form import calendar_date

METRICS = [*schemas.GROUP_METRICS_WITH_HEIGHT, "win_percentage"]
DRAWS = 4_000
NEIGHBOURS = 5
# Seniors are compared in cells of about this size, each with every one of the parts that juniors are dealt to.
CELL_SIZE, PARTS = 50_000, 16
# Squared distances from a matrix product are right to this factor of the squared lengths.
SLACK = 1 + 1e-12


def appearances(matches: DataFrame) -> DataFrame:
    """Two rows per match: `player_name, cohort, age, won` and the metrics of the player's side as exact decimals."""
    def side(s: str) -> Column:
        metrics = [F.col(schemas.metric_column(s, m)).cast("decimal(12,2)").alias(m) for m in schemas.GROUP_METRICS_WITH_HEIGHT]
        return F.struct(F.col(f"{s}_name_2").alias("player_name"), cohort_of(f"{s}_age_3").alias("cohort"), F.col(f"{s}_age_3").alias("age"),
                        F.lit(s == "winner").alias("won"), *metrics, F.lit(int(s == "winner")).cast("decimal(12,2)").alias("win_percentage"))

    return matches.select(F.inline(F.array(side("winner"), side("loser"))))


def _mean(metric: str, where: Column | None = None) -> Column:
    value = F.col(metric) if where is None else F.when(where, F.col(metric))
    return F.try_divide(F.sum(value).cast("double"), F.count(value).cast("double"))


def _long(df: DataFrame, keys: list[str], metrics: list[str], **parts: str) -> DataFrame:
    """One row per metric; each named value comes from the column that its pattern gives for the metric."""
    items = [F.struct(F.lit(m).alias("metric"), *[F.col(pattern.format(m)).alias(name) for name, pattern in parts.items()]) for m in metrics]
    return df.select(*keys, F.inline(F.array(*items)))


def player_head_to_head(matches: DataFrame) -> DataFrame:
    """Per ordered pair of players who met: meetings, wins, losses, and the meetings by age cohort."""
    junior = lambda s: (cohort_of(f"{s}_age_3") == "junior").cast("int")
    side = lambda s, o: F.struct(F.col(f"{s}_name_2").alias("player_name"), F.col(f"{o}_name_2").alias("opponent_name"), F.lit(s == "winner").alias("won"),
                                 (junior("winner") + junior("loser")).alias("juniors"))
    met = matches.where("winner_name_2 <> loser_name_2").select(F.inline(F.array(side("winner", "loser"), side("loser", "winner"))))
    return met.groupBy("player_name", "opponent_name").agg(
        F.count("*").alias("meetings"), F.count_if("won").alias("wins"), F.count_if(~F.col("won")).alias("losses"),
        *[F.count_if(F.col("juniors") == n).alias(f"{name}_meetings") for n, name in ((2, "junior"), (0, "senior"), (1, "mixed"))])


def junior_signs_of_success(matches: DataFrame) -> DataFrame:
    """Per metric, the correlation of a player's mean as a junior with the share of matches won as a senior.

    Players with appearances in both cohorts count, each once. NULL with fewer than two players or where a
    value is the same for all.
    """
    junior = F.col("cohort") == "junior"
    players = appearances(matches).groupBy("player_name").agg(_mean("win_percentage", ~junior).alias("success"), *[_mean(m, junior).alias(m) for m in METRICS])
    rows = _long(players.where("success is not null and win_percentage is not null"), ["success"], METRICS, value="{}")
    varied = (F.min("value") < F.max("value")) & (F.min("success") < F.max("success"))
    found = rows.groupBy("metric").agg(F.count("*").alias("players"), F.when(varied, F.corr("value", "success")).alias("correlation"))
    every = matches.sparkSession.createDataFrame([(m,) for m in METRICS], "metric string")
    return every.join(found, "metric", "left").select("metric", F.coalesce("players", F.lit(0)).alias("players"), "correlation")


def development_by_age(matches: DataFrame) -> DataFrame:
    """Per metric and age, the means at that age and a year later of the players seen at both ages."""
    metrics = [*schemas.GROUP_METRICS, "win_percentage"]
    by_age = storage.cut_lineage(appearances(matches).groupBy("player_name", "age").agg(*[_mean(m).alias(m) for m in metrics]))
    later = by_age.select("player_name", (F.col("age") - 1).alias("age"), *[F.col(m).alias(f"{m}_later") for m in metrics])
    both = _long(by_age.join(later, ["player_name", "age"]), ["age"], metrics, now="{}", later="{}_later")
    return both.groupBy("metric", "age").agg(F.count("*").alias("players"), F.avg("now").alias("mean_at_age"), F.avg("later").alias("mean_year_later"))


def cohort_gap_intervals(matches: DataFrame, draws: int = DRAWS) -> DataFrame:
    """Per metric, the seniors' mean minus the juniors' over all appearances, with a 95 % interval over players.

    The interval comes from `draws` resamples of the players. In each, a player counts as often as a Poisson draw of
    mean 1 says, which is what drawing with replacement comes to, and brings all appearances. Every
    player's draws follow from the name, so the result does not depend on partitions.
    """
    sums = [F.sum(F.when(F.col("cohort") == c, F.col(m))).cast("double").alias(f"{c}_{m}") for c in ("junior", "senior") for m in METRICS]
    counts = [F.count_if(F.col("cohort") == c).cast("double").alias(f"{c}_n") for c in ("junior", "senior")]
    players = appearances(matches).groupBy("player_name").agg(*counts, *sums).na.fill(0.0)
    columns = players.columns[1:]

    def resample(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((draws + 1, len(columns)))
        for batch in batches:
            values = np.stack([batch.column(c).to_numpy() for c in columns], axis=1)
            seeds = batch.column("seed").to_numpy().view(np.uint64)
            for at in range(0, len(values), 500):
                times = [np.append(1, np.random.Generator(np.random.PCG64(int(s))).poisson(1, draws)) for s in seeds[at : at + 500]]
                total += np.stack(times, axis=1) @ values[at : at + 500]
        yield pa.RecordBatch.from_arrays([pa.array(range(draws + 1), pa.int32()), *map(pa.array, total.T)], ["draw", *columns])

    drawn = players.withColumn("seed", F.xxhash64("player_name")).drop("player_name").mapInArrow(resample, "draw int, " + ", ".join(f"{c} double" for c in columns))
    drawn = drawn.groupBy("draw").agg(*[F.sum(c).alias(c) for c in columns]).where("junior_n > 0 and senior_n > 0")
    means = drawn.select("draw", *[(F.col(f"{c}_{m}") / F.col(f"{c}_n")).alias(f"{c}_{m}") for c in ("junior", "senior") for m in METRICS])
    rows = _long(means, ["draw"], METRICS, senior="senior_{}", junior="junior_{}").withColumn("gap", F.col("senior") - F.col("junior"))
    whole, resampled = F.col("draw") == 0, F.when(F.col("draw") > 0, F.col("gap"))
    return rows.groupBy("metric").agg(
        F.max(F.when(whole, F.col("senior"))).alias("senior_mean"), F.max(F.when(whole, F.col("junior"))).alias("junior_mean"),
        F.max(F.when(whole, F.col("gap"))).alias("difference"), F.percentile(resampled, F.lit(0.025)).alias("low"), F.percentile(resampled, F.lit(0.975)).alias("high")
    ).where("senior_mean is not null")


def career_milestones(bio: DataFrame) -> DataFrame:
    """Per player id and milestone reached ('match', 'win', 'final', 'title', 'top 100'): the first date and the age then."""
    final = F.coalesce(F.upper(F.trim("round")) == "F", F.lit(False))
    side = lambda s: F.struct(F.trim(f"{s}_id").alias("player_id"), F.lit(s == "winner").alias("won"), lenient_int(f"{s}_age").alias("age"), lenient_int(f"{s}_rank").alias("rank"))
    rows = bio.select(calendar_date("tourney_date", r"\A[0-9]{8}\z", "").alias("date"), final.alias("final"), F.inline(F.array(side("winner"), side("loser"))))
    reached = {"match": F.lit(True), "win": F.col("won"), "final": F.col("final"), "title": F.col("final") & F.col("won"), "top 100": F.col("rank").between(1, 100)}
    each = rows.where("date is not null and player_id <> ''").select("player_id", "date", "age", F.explode(F.array_compact(F.array(*[F.when(c, name) for name, c in reached.items()]))).alias("milestone"))
    # The youngest readable age of the first date; unreadable ones come last.
    first = each.groupBy("player_id", "milestone").agg(F.min(F.struct("date", F.col("age").isNull().alias("unknown"), "age")).alias("first"))
    return first.select("player_id", "milestone", F.col("first.date").alias("reached"), F.col("first.age").alias("age"))


def _profiles(matches: DataFrame) -> DataFrame:
    """One row per cohort and player with `profile`, the player's scaled mean metrics."""
    metrics = schemas.GROUP_METRICS_WITH_HEIGHT
    means = storage.cut_lineage(appearances(matches).groupBy("cohort", "player_name").agg(*[_mean(m).alias(m) for m in metrics]))
    scale = means.agg(*[f(m).alias(f"{name}_{m}") for m in metrics for name, f in (("mean", F.avg), ("spread", F.stddev), ("low", F.min), ("high", F.max))]).first()
    scaled = [(F.col(m) - F.lit(scale[f"mean_{m}"])) / F.lit(scale[f"spread_{m}"]) if scale[f"spread_{m}"] and scale[f"low_{m}"] < scale[f"high_{m}"] else F.lit(0.0) for m in metrics]
    return means.select("cohort", "player_name", F.array(*scaled).alias("profile"))


def _closest(juniors: pa.Table, seniors: pa.Table, k: int) -> pa.Table:
    """The `k` seniors of other names that are closest to each junior: `junior_name, senior_name, distance`."""
    if not juniors.num_rows or not seniors.num_rows:
        return pa.table({"junior_name": pa.array([], pa.string()), "senior_name": pa.array([], pa.string()), "distance": pa.array([], pa.float64())})
    seniors = seniors.sort_by("player_name")
    x, y = (t.column("profile").combine_chunks().flatten().to_numpy().reshape(t.num_rows, -1) for t in (juniors, seniors))
    own, names, squares = juniors.column("player_name").to_pylist(), seniors.column("player_name").to_numpy(), (y**2).sum(axis=1)
    rows, found, distances = [], [], []
    step, some = max(1, 1_000_000 // len(y)), max(1, len(y) // 2_000)
    right = np.column_stack([-2 * y, squares]).T
    for at in range(0, len(x), step):
        part = x[at : at + step]
        # Squared distances, less the squared length of the junior's own profile.
        apart = np.column_stack([part, np.ones(len(part))]) @ right
        # Some of the seniors give a bound. One more than `k` are within it, as one of them may share the junior's name.
        limit = np.partition(apart[:, ::some], k, axis=1)[:, k] if len(y) > k * some else np.full(len(part), np.inf)
        limit += 2 * (SLACK - 1) * ((part**2).sum(axis=1) + squares.max())
        for i, near in enumerate(apart <= limit[:, None], at):
            near = np.flatnonzero(near)
            near = near[names[near] != own[i]]
            exact = np.sqrt(((x[i] - y[near]) ** 2).sum(axis=1))
            best = exact.argsort(kind="stable")[:k]
            rows += [i] * len(best)
            found.append(near[best])
            distances.append(exact[best])
    found, distances = np.concatenate(found), np.concatenate(distances)
    return pa.table({"junior_name": juniors.column("player_name").take(pa.array(rows, pa.int64())), "senior_name": seniors.column("player_name").take(pa.array(found)), "distance": distances})


def senior_lookalikes(matches: DataFrame, k: int = NEIGHBOURS) -> DataFrame:
    """For each junior the `k` seniors of other names with the closest profiles: `junior_name, position, senior_name, distance`.

    Every part of the juniors meets every cell of the seniors in one group, and only the closest of each cell
    leave it. So no pair of players is shuffled or sorted, and the result is exact.
    """
    profiles = storage.cut_lineage(_profiles(matches))
    cells = profiles.where("cohort = 'senior'").count() // CELL_SIZE + 1
    own = lambda number: F.pmod(F.xxhash64("player_name"), F.lit(number)).cast("int")
    every = lambda number: F.explode(F.sequence(F.lit(0), F.lit(number - 1)))
    juniors = profiles.where("cohort = 'junior'").select("player_name", "profile", own(PARTS).alias("part"), every(cells).alias("cell"))
    seniors = profiles.where("cohort = 'senior'").select("player_name", "profile", every(PARTS).alias("part"), own(cells).alias("cell"))
    found = juniors.groupBy("part", "cell").cogroup(seniors.groupBy("part", "cell")).applyInArrow(
        lambda ours, theirs: _closest(ours, theirs, k), "junior_name string, senior_name string, distance double")
    order = Window.partitionBy("junior_name").orderBy("distance", "senior_name")
    return found.withColumn("position", F.row_number().over(order)).where(F.col("position") <= k).select("junior_name", "position", "senior_name", "distance")
