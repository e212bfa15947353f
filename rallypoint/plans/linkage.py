"""Link the same match across the three feeds, and what follows from the links.

A results row is linked to the stats row with the same match id and to the player-facts row of the same
season, event, players and round; case and spaces at the ends don't matter. A rematch in another round keeps its
own partners, so nothing is multiplied as it would be in a join on event and players alone. Where a key
fits several rows, the match is ambiguous and left for inspection.

Two feeds are put together by one shuffle on their common key: equal rows, partners and rows without any then
lie side by side. So every wide row is sent once for each key that it is compared by, and the links, the wide
matches and the rows left over are parts of one written table. Until they are written, rows travel as short text
(see `packed`): with a field for every column they would take several times the memory and be spilled while they are sorted.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rallypoint import schemas, storage
from rallypoint.functions import lenient_int, year_prefix

# Names of a round in the results feed and its code in the player-facts feed; "ROUND OF n" is "Rn".
ROUND_CODES = {
    "FINALS": "F", "SEMI-FINALS": "SF", "QUARTER-FINALS": "QF", "ROUND ROBIN": "RR",
    "1ST ROUND QUALIFYING": "Q1", "2ND ROUND QUALIFYING": "Q2",
}
LINK_COLUMNS = ["match_id", "tourney_year_id", "tourney_round_name", "winner_name", "loser_name",
                "stats_partners", "bio_partners", "status"]

# Figures that both the stats feed and the player-facts feed report: stats column -> facts column.
SHARED_FIGURES = {"match_duration": "minutes"} | {
    f"{side}_{ours}": f"{side[0]}_{theirs}" for side in ("winner", "loser") for ours, theirs in [
        ("aces", "ace"), ("double_faults", "df"), ("service_points_total", "svpt"), ("first_serves_in", "1stIn"),
        ("first_serve_points_won", "1stWon"), ("second_serve_points_won", "2ndWon"), ("service_games_played", "SvGms"),
        ("break_points_saved", "bpSaved"), ("break_points_serve_total", "bpFaced")]}


def norm(c: str | Column) -> Column:
    """Text in upper case without spaces at its ends."""
    return F.upper(F.trim(F.col(c) if isinstance(c, str) else c))


def round_code(name: Column) -> Column:
    """The player-facts feed's code for a round name of the results feed; NULL for any other name."""
    code = F.when(name.rlike(r"\AROUND OF [0-9]+\z"), F.concat(F.lit("R"), F.substring(name, 10, 20)))
    for text, short in ROUND_CODES.items():
        code = F.when(name == text, short).otherwise(code)
    return code


def _facts_key(season: str, event: str, code: Column) -> Column:
    """Season, event, players and round of a match; NULL when one of them is missing."""
    parts = [year_prefix(season), norm(event), norm("winner_name"), norm("loser_name"), code]
    return F.when(F.concat(*parts).isNotNull(), F.struct(*[p.alias(n) for p, n in zip(parts, ["season", "event", "winner", "loser", "round"], strict=True)]))


def packed(columns: list[str]) -> Column:
    """The text columns of a row as one JSON array; equal rows, and only these, give equal text."""
    return F.to_json(F.array(*columns))


def keyed(stats: DataFrame, scores: DataFrame, bio: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The rows of each feed `packed` (`stats`, `scores`, `bio`) with the keys that link them (`stats_key`, `bio_key`)."""
    of_scores = _facts_key("tourney_year_id", "tourney_name", round_code(norm("tourney_round_name")))
    return (stats.select(norm("match_id").alias("stats_key"), packed(schemas.STATS_COLUMNS).alias("stats")),
            scores.select(norm("match_id").alias("stats_key"), of_scores.alias("bio_key"), packed(schemas.SCORES_COLUMNS).alias("scores")),
            bio.select(_facts_key("tourney_id", "tourney_name", norm("round")).alias("bio_key"), packed(schemas.BIO_COLUMNS).alias("bio")))


def _with_partners(rows: DataFrame, feed: DataFrame, name: str, parts: int | None) -> DataFrame:
    """Distinct results rows and distinct rows of `feed` that no results row asks for, put together by `<name>_key`.

    Results rows get `<name>_partners`, `<name>_shared` where another one has the same partners, and the
    partner itself where there is one only. Rows without a key are spread by their content.
    """
    key = f"{name}_key"
    both = rows.unionByName(feed, allowMissingColumns=True)
    spread = F.when(F.col(key).isNull(), F.xxhash64(*[c for c in ("scores", "stats", "bio") if c in both.columns]))
    # Rows are dealt out before equal ones are dropped: no task holds more than its share of the wide rows.
    both = both.withColumn("spread", spread)
    both = (both.repartition(parts, key, "spread") if parts else both.repartition(key, "spread")).dropDuplicates()
    same = Window.partitionBy(key, "spread")
    known = F.col(key).isNotNull()
    held = F.when(known, F.count(name).over(same)).otherwise(0)
    asked = F.when(known, F.count("scores").over(same)).otherwise(0)
    both = both.withColumns({"held": held, "asked": asked, "partner": F.first(name, ignorenulls=True).over(same)})
    is_result = F.col("scores").isNotNull()
    return both.where(is_result | F.col(name).isNull() | (F.col("asked") == 0)).withColumns({
        f"{name}_partners": F.when(is_result, F.col("held")), f"{name}_shared": (F.col("held") > 0) & (F.col("asked") > 1),
        name: F.when(~is_result, F.col(name)).when((F.col("held") == 1) & (F.col("asked") == 1), F.col("partner"))}).drop("held", "asked", "partner", "spread", key)


def linked_rows(stats: DataFrame, scores: DataFrame, bio: DataFrame, parts: int | None = None) -> DataFrame:
    """Everything that linking `keyed` feeds gives: stats columns, results columns (`_2`), facts columns (`_3`), `stats_partners`, `bio_partners`, `status`.

    A results row's `status` is 'ambiguous' when a key fits several rows on either side, 'linked' with one partner in both
    feeds, else 'incomplete'. A row of another feed without any results row is 'only stats' or 'only bio'.
    Large feeds are dealt into `parts` partitions (see `storage.shuffle_parts`).
    """
    rows = _with_partners(_with_partners(scores, bio, "bio", parts), stats, "stats", parts)
    several = (F.col("stats_partners") > 1) | (F.col("bio_partners") > 1) | F.col("stats_shared") | F.col("bio_shared")
    status = (F.when(F.col("scores").isNull(), F.when(F.col("stats").isNotNull(), "only stats").otherwise("only bio")).when(several, "ambiguous")
              .when((F.col("stats_partners") == 1) & (F.col("bio_partners") == 1), "linked").otherwise("incomplete"))
    # Folders per status need this order; after unpacking, the sort would hold rows many times as long.
    rows = rows.withColumn("status", status).sortWithinPartitions("status")
    rows = rows.withColumns({name: F.from_json(name, "array<string>") for name in ("stats", "scores", "bio")})
    fields = [F.col(name)[i].alias(f"{c}{suffix}") for name, columns, suffix in
              (("stats", schemas.STATS_COLUMNS, ""), ("scores", schemas.SCORES_COLUMNS, "_2"), ("bio", schemas.BIO_COLUMNS, "_3")) for i, c in enumerate(columns)]
    return rows.select(*fields, "stats_partners", "bio_partners", "status")


def _links(rows: DataFrame) -> DataFrame:
    """The distinct results rows with their partners and status."""
    return rows.where("status in ('ambiguous', 'linked', 'incomplete')").select(
        *[F.col(f"{c}_2").alias(c) for c in schemas.SCORES_COLUMNS], "stats_partners", "bio_partners", "status")


def link_matches(stats: DataFrame, scores: DataFrame, bio: DataFrame) -> DataFrame:
    """Distinct results rows with `stats_partners`, `bio_partners` and `status`, from `keyed` feeds (see `linked_rows`)."""
    return _links(linked_rows(stats, scores, bio))


def write_links(stats: DataFrame, scores: DataFrame, bio: DataFrame, target: str, parts: int | None = None) -> str:
    """Link three raw feeds, write all rows under `target` in one folder per status and return the path."""
    return storage.publish(linked_rows(*keyed(stats, scores, bio), parts), target, partition_by=["status"])


def read_links(rows: DataFrame) -> dict[str, DataFrame]:
    """The tables within written `linked_rows`.

    `links` has every distinct results row with its status, `wide` one row per match that is not ambiguous with
    the columns of all feeds (NULL without a partner), `unlinked_stats` and `unlinked_bio` the rows of the other feeds without a match.
    """
    return {
        "links": _links(rows),
        "wide": rows.where("status in ('linked', 'incomplete')").drop("stats_partners", "bio_partners"),
        "unlinked_stats": rows.where("status = 'only stats'").select(*schemas.STATS_COLUMNS),
        "unlinked_bio": rows.where("status = 'only bio'").select(*[F.col(f"{c}_3").alias(c) for c in schemas.BIO_COLUMNS]),
    }


def _figures(linked: DataFrame) -> DataFrame:
    """Both feeds' values of every shared figure of linked matches: `match_id, figure, stats_value, bio_value`."""
    items = [F.struct(F.lit(ours).alias("figure"), lenient_int(ours).alias("stats_value"), lenient_int(f"{theirs}_3").alias("bio_value"))
             for ours, theirs in SHARED_FIGURES.items()]
    return linked.select(F.col("match_id_2").alias("match_id"), F.inline(F.array(*items))).where("stats_value is not null and bio_value is not null")


def feed_conflicts(linked: DataFrame) -> DataFrame:
    """Figures on which both feeds have a value for a linked match and disagree."""
    return _figures(linked).where("stats_value <> bio_value")


def conflict_summary(linked: DataFrame) -> DataFrame:
    """Per figure, how many linked matches could be compared and how many conflict."""
    return _figures(linked).groupBy("figure").agg(F.count("*").alias("compared"), F.count_if(F.col("stats_value") != F.col("bio_value")).alias("conflicting"))


def _players(rows: DataFrame, suffix: str, **values: Callable[[str], Column]) -> DataFrame:
    """One row per match and player: `player_code`, `first` and the named values of the player's side.

    `first` is false for the second row of a match whose sides carry the same code.
    """
    code = {side: norm(f"{side}_player_id{suffix}") for side in ("winner", "loser")}
    sides = [F.struct(code[side].alias("player_code"), (F.lit(side == "winner") | ~code["winner"].eqNullSafe(code["loser"])).alias("first"),
                      *[value(side).alias(name) for name, value in values.items()]) for side in ("winner", "loser")]
    return rows.select(F.inline(F.array(*sides))).where("player_code <> ''")


def _facts_of_players(linked: DataFrame) -> DataFrame:
    """Player facts of linked matches by player code."""
    return _players(linked, "_2", **{name: (lambda side, c=c: F.col(f"{side}_{c}_3")) for name, c in
                                     [("bio_id", "id"), ("hand", "hand"), ("height", "ht"), ("country", "ioc")]})


def player_directory(scores: DataFrame, linked: DataFrame) -> DataFrame:
    """One row per player code of the results feed, with the facts that most of the player's rows state.

    Names come from `scores`, the distinct results rows, ids, hand, height and country from linked matches. Equally
    frequent values are decided by the smallest text; `bio_ids` above 1 shows a conflict.
    """
    season = lenient_int(year_prefix("tourney_year_id"))
    named = _players(scores, "", name=lambda side: norm(f"{side}_name"), season=lambda side: season)
    players = named.groupBy("player_code").agg(F.count_if("first").alias("matches"), F.min("season").alias("first_season"), F.max("season").alias("last_season"))

    facts = _facts_of_players(linked)
    said = named.select("player_code", F.lit("player_name").alias("field"), F.col("name").alias("value")).unionByName(
        facts.select("player_code", F.inline(F.array(*[F.struct(F.lit(c).alias("field"), F.col(c).alias("value")) for c in ("bio_id", "hand", "height", "country")]))))
    counted = said.where("value is not null").groupBy("player_code", "field", "value").agg(F.count("*").alias("n"))
    most = counted.groupBy("player_code", "field").agg(F.min_by("value", F.struct(-F.col("n"), F.col("value"))).alias("value"), F.count("*").alias("values"))
    fields = most.groupBy("player_code").agg(
        *[F.max(F.when(F.col("field") == c, F.col("value"))).alias(c) for c in ("player_name", "bio_id", "hand", "height", "country")],
        F.coalesce(F.max(F.when(F.col("field") == "bio_id", F.col("values"))), F.lit(0)).alias("bio_ids"))
    return players.join(fields, "player_code", "left").select(
        "player_code", "player_name", "matches", "first_season", "last_season", "bio_id", F.coalesce("bio_ids", F.lit(0)).cast("bigint").alias("bio_ids"), "hand", "height", "country")


def claimed_ids(linked: DataFrame) -> DataFrame:
    """Ids of the player-facts feed that several player codes claim: `bio_id, player_code, matches`."""
    claims = _facts_of_players(linked).where("bio_id is not null").groupBy("bio_id", "player_code").agg(F.count_if("first").alias("matches"))
    return claims.join(claims.groupBy("bio_id").count().where("count > 1").select("bio_id"), "bio_id")


def repair_matches(wide: DataFrame) -> DataFrame:
    """Every match that is not ambiguous, each missing stats figure filled from the player-facts feed.

    Negative and unreadable values are missing. `filled` counts the figures that were filled.
    """
    usable = lambda c: F.when(lenient_int(c) >= 0, lenient_int(c))
    ours, theirs = {c: usable(c) for c in SHARED_FIGURES}, {c: usable(f"{b}_3") for c, b in SHARED_FIGURES.items()}
    filled = sum((F.when(ours[c].isNull() & theirs[c].isNotNull(), 1).otherwise(0) for c in SHARED_FIGURES), F.lit(0))
    figures = ["match_duration", *[c for side in ("winner", "loser") for c in SHARED_FIGURES if c.startswith(side)]]
    return wide.select(
        F.col("match_id_2").alias("match_id"), lenient_int(year_prefix("tourney_year_id_2")).alias("season"), norm("tourney_name_2").alias("tourney_name"),
        norm("surface_3").alias("surface"), norm("winner_name_2").alias("winner_name"), norm("loser_name_2").alias("loser_name"),
        usable("winner_age_3").alias("winner_age"), usable("loser_age_3").alias("loser_age"),
        *[F.coalesce(ours[c], theirs[c]).alias(c) for c in figures], filled.cast("int").alias("filled"))
