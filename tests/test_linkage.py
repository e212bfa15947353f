"""Links between the feeds against plain Python over the same rows."""

from __future__ import annotations

import re
from collections import Counter, defaultdict

import pytest

from rallypoint import jobs, schemas, storage
from rallypoint.plans import linkage
from rallypoint.sources.feeds import read_raw_bio, read_raw_scores, read_raw_stats

from comparing import data_dir


def norm(v):
    return v.strip(" ").upper() if v is not None else None


def to_int(v):
    m = re.match(r"^\s*([+-]?\d+)(\.\d*)?\s*$", v or "")
    return int(m[1]) if m else None


def season(v):
    return v.split("-")[0] if v is not None else None


class Linked:
    """Distinct rows of the three feeds, linked by lookups."""

    def __init__(self, spark, folder):
        self.stats, self.scores, self.bio = ([r.asDict() for r in {tuple(r): r for r in read(spark, folder).collect()}.values()]
                                             for read in (read_raw_stats, read_raw_scores, read_raw_bio))
        self.by_id, self.by_facts = defaultdict(list), defaultdict(list)
        for r in self.stats:
            self.by_id[norm(r["match_id"])].append(r)
        for r in self.bio:
            self.by_facts[(season(r["tourney_id"]), norm(r["tourney_name"]), norm(r["winner_name"]), norm(r["loser_name"]), norm(r["round"]))].append(r)
        asked = Counter(("id", norm(r["match_id"])) for r in self.scores) + Counter(("facts", self.facts_key(r)) for r in self.scores)
        self.rows = []
        for r in self.scores:
            a = self.by_id[norm(r["match_id"])] if r["match_id"] is not None else []
            key = self.facts_key(r)
            b = self.by_facts[key] if None not in key else []
            shared = a and asked["id", norm(r["match_id"])] > 1 or b and asked["facts", key] > 1
            status = "ambiguous" if len(a) > 1 or len(b) > 1 or shared else "linked" if a and b else "incomplete"
            self.rows.append((r, a, b, status))

    @staticmethod
    def facts_key(r):
        name = norm(r["tourney_round_name"]) or ""
        code = {"FINALS": "F", "SEMI-FINALS": "SF", "QUARTER-FINALS": "QF", "ROUND ROBIN": "RR", "1ST ROUND QUALIFYING": "Q1", "2ND ROUND QUALIFYING": "Q2"}.get(name)
        if re.fullmatch(r"ROUND OF \d+", name):
            code = "R" + name[9:]
        return season(r["tourney_year_id"]), norm(r["tourney_name"]), norm(r["winner_name"]), norm(r["loser_name"]), code


@pytest.fixture(scope="module", params=["odd", "sf0.001"])
def feeds(request, spark):
    return data_dir(request.param), Linked(spark, data_dir(request.param))


def test_links(spark, feeds):
    folder, want = feeds
    found = Counter(map(tuple, jobs.link_matches(spark, folder).collect()))
    assert found == Counter((*[r[c] for c in linkage.LINK_COLUMNS[:5]], len(a), len(b), status) for r, a, b, status in want.rows)
    tables = jobs.linked_tables(spark, folder)
    assert tables["wide"].count() == sum(status != "ambiguous" for *_, status in want.rows)
    used = {norm(r["match_id"]) for r in want.scores} - {None}
    assert tables["unlinked_stats"].count() == sum(norm(r["match_id"]) not in used for r in want.stats)
    facts = {want.facts_key(r) for r in want.scores}
    assert tables["unlinked_bio"].count() == sum(None in key or key not in facts for key, rows in want.by_facts.items() for _ in rows)


def test_conflicts(spark, feeds):
    folder, want = feeds
    expected = Counter()
    for r, a, b, status in want.rows:
        for ours, theirs in linkage.SHARED_FIGURES.items() if status == "linked" else ():
            x, y = to_int(a[0][ours]), to_int(b[0][theirs])
            if x is not None and y is not None and x != y:
                expected[r["match_id"], ours, x, y] += 1
    assert len(linkage.SHARED_FIGURES) == 19
    assert Counter(map(tuple, jobs.feed_conflicts(spark, folder).collect())) == expected


def test_directory(spark, feeds):
    folder, want = feeds
    said = defaultdict(lambda: defaultdict(Counter))
    matches, seasons = Counter(), defaultdict(set)
    for r, _, b, status in want.rows:
        codes = [norm(r[f"{side}_player_id"]) for side in ("winner", "loser")]
        matches.update({c for c in codes if c})
        for side, code in zip(("winner", "loser"), codes, strict=True):
            if code:
                said[code]["name"][norm(r[f"{side}_name"])] += 1
                seasons[code].add(to_int(season(r["tourney_year_id"])))
                for c in ("id", "hand", "ht", "ioc") if status == "linked" else ():
                    said[code][c][b[0][f"{side}_{c}"]] += 1

    def most(counts):
        return min(((-n, v.encode(), v) for v, n in counts.items() if v is not None), default=(0, b"", None))[2]

    expected = {}
    for code, n in matches.items():
        known = seasons[code] - {None}
        v = said[code]
        expected[code] = (code, most(v["name"]), n, min(known, default=None), max(known, default=None), most(v["id"]), len(set(v["id"]) - {None}), most(v["hand"]), most(v["ht"]), most(v["ioc"]))
    assert {r.player_code: tuple(r) for r in jobs.player_directory(spark, folder).collect()} == expected


def test_repaired_matches(spark, feeds):
    folder, want = feeds
    usable = lambda row, c: v if row and (v := to_int(row[0][c])) is not None and v >= 0 else None
    expected = Counter()
    for r, a, b, status in want.rows:
        if status == "ambiguous":
            continue
        pairs = {ours: (usable(a, ours), usable(b, theirs)) for ours, theirs in linkage.SHARED_FIGURES.items()}
        figures = ["match_duration", *[c for side in ("winner", "loser") for c in pairs if c.startswith(side)]]
        expected[(r["match_id"], to_int(season(r["tourney_year_id"])), norm(r["tourney_name"]), norm(b[0]["surface"]) if b else None, norm(r["winner_name"]), norm(r["loser_name"]),
                  usable(b, "winner_age"), usable(b, "loser_age"), *[x if x is not None else y for x, y in map(pairs.get, figures)],
                  sum(x is None and y is not None for x, y in pairs.values()))] += 1
    assert Counter(map(tuple, jobs.repair_matches(spark, folder).collect())) == expected


def test_rounds_and_spaces(spark):
    """Rows made here: a rematch keeps its own partners, and case and spaces don't matter."""
    row = lambda columns, **values: tuple(values.get(c) for c in columns)
    stats = spark.createDataFrame([row(schemas.STATS_COLUMNS, match_id=m) for m in ("2001-1-A ", "2001-1-b", None)], schemas.STATS_SCHEMA)
    match = {"tourney_year_id": "2001-1", "tourney_name": "Øst Cup", "winner_name": "Ann", "loser_name": " bea"}
    scores = spark.createDataFrame([row(schemas.SCORES_COLUMNS, match_id=m, tourney_round_name=r, **match) for m, r in
                                    (("2001-1-a", "Finals"), ("2001-1-b", "Round of 16"), (None, "Third Round"))], schemas.SCORES_SCHEMA)
    facts = {"tourney_id": "2001-77", "tourney_name": "ØST CUP", "winner_name": "ann ", "loser_name": "BEA"}
    bio = spark.createDataFrame([row(schemas.BIO_COLUMNS, round=r, **facts) for r in ("F", "r16 ", "R32", None)], schemas.BIO_SCHEMA)
    stats, scores, bio = linkage.keyed(stats, scores, bio)
    found = {(r.match_id, r.stats_partners, r.bio_partners, r.status) for r in linkage.link_matches(stats, scores, bio).collect()}
    assert found == {("2001-1-a", 1, 1, "linked"), ("2001-1-b", 1, 1, "linked"), (None, 0, 0, "incomplete")}


def _no_rows(spark):
    return [spark.createDataFrame([], schema) for schema in (schemas.STATS_SCHEMA, schemas.SCORES_SCHEMA, schemas.BIO_SCHEMA)]


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_linking_shuffles_once_per_key(spark):
    """Wide rows are sent once to meet the player facts and once to meet the stats rows."""
    assert _plan(linkage.linked_rows(*linkage.keyed(*_no_rows(spark)))).count("Exchange hashpartitioning") == 2


def test_directory_reads_only_its_columns(spark, feeds):
    """The results rows behind the directory are distinct already, so columns that it does not state stay unread."""
    tables = jobs.linked_tables(spark, feeds[0])
    spark.conf.set("spark.sql.debug.maxToStringFields", 1000)
    try:
        plan = _plan(linkage.player_directory(tables["links"], tables["wide"]))
    finally:
        spark.conf.unset("spark.sql.debug.maxToStringFields")
    assert "winner_player_id" in plan
    assert "prize_money" not in plan


def test_linked_tables_are_written_once(spark, feeds):
    """Conflicts, links and rows without a match are read from one table."""
    files = [f for table in jobs.linked_tables(spark, feeds[0]).values() for f in table.inputFiles()]
    assert len({f.split("/status=")[0] for f in files}) == 1


def test_rows_travel_as_short_text(spark):
    """No wide row is dealt out or sorted with a field for every column, and no value is changed on the way."""
    kinds = {kind for feed in linkage.keyed(*_no_rows(spark)) for c, kind in feed.dtypes if not c.endswith("_key")}
    assert kinds == {"string"}
    # Values made up for this test.
    values = [None, "", " ", "null", 'a "b", \\c\\', "[1,\n2]\r\t", "Øst ", "\x00\x1f~"]
    rows = spark.createDataFrame([tuple((values * 8)[: len(schemas.STATS_COLUMNS)])], schemas.STATS_SCHEMA)
    found = linkage.linked_rows(*linkage.keyed(rows, *_no_rows(spark)[1:])).select(*schemas.STATS_COLUMNS).collect()
    assert found == rows.collect()


def test_large_feeds_are_dealt_into_more_partitions(spark):
    cores = spark.sparkContext.defaultParallelism
    assert storage.shuffle_parts(spark, cores * storage.PART_BYTES) is None
    assert storage.shuffle_parts(spark, 100 * cores * storage.PART_BYTES) == 100 * cores
    rows = linkage.linked_rows(*linkage.keyed(*_no_rows(spark)), 77)
    assert len(re.findall(r"Exchange hashpartitioning\(.*, 77\)", _plan(rows))) == 2
