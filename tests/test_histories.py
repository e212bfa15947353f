"""Player histories, set scores and the upsert of landed rows against plain Python over the same rows."""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from datetime import date

import pytest

from rallypoint import jobs, schemas, storage
from rallypoint.plans import form, sets, upsert
from rallypoint.sources import landed
from rallypoint.sources.feeds import read_bio_lines, read_raw_bio, read_raw_scores

from comparing import data_dir
from test_linkage import norm, to_int

SCALES = pytest.mark.parametrize("scale", ["odd", "sf0.001"])


def as_date(v):
    try:
        return date(*map(int, v.split("."))) if re.fullmatch(r"\d{4}\.\d\d\.\d\d", v or "") else None
    except ValueError:
        return None


@SCALES
def test_form_before_an_event(spark, scale):
    scores = read_raw_scores(spark, data_dir(scale))
    seen, rejected = [], 0
    for r in {tuple(r): r for r in scores.collect()}.values():
        day, w, l = as_date(r.start_date), norm(r.winner_player_id), norm(r.loser_player_id)
        if day and w and l and w != l:
            seen += [(r.match_id, day, w, l, True), (r.match_id, day, l, w, False)]
        else:
            rejected += 1
    of_player = defaultdict(list)
    for m in seen:
        of_player[m[2]].append(m)
    expected = Counter()
    for match, day, player, opponent, won in seen:
        prior = [m for m in of_player[player] if m[1] < day]
        met, wins = [m for m in prior if m[3] == opponent], sum(m[4] for m in prior)
        last = (day - max(m[1] for m in prior)).days if prior else None
        expected[match, day, player, opponent, won, len(prior), wins, wins / len(prior) if prior else None, last, len(met), sum(m[4] for m in met)] += 1
    assert Counter(map(tuple, jobs.pre_event_form(spark, data_dir(scale)).collect())) == expected
    assert form.rejected_results(scores).count() == rejected


def test_later_matches_change_no_earlier_row(spark):
    scores = read_raw_scores(spark, data_dir("sf0.001"))
    early = "start_date <= '2010.12.31'"
    cut = Counter(map(tuple, form.pre_event_form(scores.where(early)).collect()))
    whole = Counter(map(tuple, form.pre_event_form(scores).where("start_date <= '2010-12-31'").collect()))
    assert cut == whole and cut


@SCALES
def test_close_matches(spark, scale):
    bio = read_raw_bio(spark, data_dir(scale))
    expected, rejected, number = defaultdict(lambda: [0] * 6), 0, 0
    for r in {tuple(r): r for r in bio.collect()}.values():
        played = [re.fullmatch(r"(\d+)-(\d+)(\(\d+\))?", x) for x in re.split(" +", (r.score or "").strip(" "))]
        ages, names = (to_int(r.winner_age), to_int(r.loser_age)), (norm(r.winner_name), norm(r.loser_name))
        if None in (*played, *ages, *names, to_int(r.best_of)) or names[0] == names[1] or any(int(x[1]) == int(x[2]) for x in played):
            rejected += 1
            continue
        number += len(played)
        ahead = [int(x[1]) > int(x[2]) for x in played]
        ties = [a for x, a in zip(played, ahead, strict=True) if x[3]]
        decided = int(len(played) == to_int(r.best_of))
        for side, won in ((0, 1), (1, 0)):
            key = ("junior" if ages[side] <= 18 else "senior", names[side])
            gained = [1, len(ties), sum(a == won for a in ties), decided, decided * won, int(not ahead[0]) * won]
            expected[key] = [a + b for a, b in zip(expected[key], gained, strict=True)]
    found = {tuple(r)[:2]: list(r)[2:] for r in jobs.close_match_record(spark, data_dir(scale)).collect()}
    assert found == dict(expected)
    assert sum(v[1] for v in found.values()) == 2 * sum(v[2] for v in found.values())
    parsed = storage.cut_lineage(sets.parsed_scores(bio))
    assert sets.rejected_scores(parsed).count() == rejected and sets.match_sets(parsed).count() == number


def test_scores_that_do_not_parse(spark):
    """Scores made here: spaces at the ends are fine, retirements, walkovers and level sets are not."""
    scores = [" 6-4 7-6(10) ", "6-4  6-4", "6-4 3-3 RET", "W/O", "", None, "6-6 6-4", "6-4,6-4", "6-4 6-4 (3)", "60-58(0)"]
    row = lambda score: tuple({"score": score, "best_of": "3", "winner_age": "20.5", "loser_age": "17", "winner_name": "a", "loser_name": "b"}.get(c) for c in schemas.BIO_COLUMNS)
    bio = storage.cut_lineage(sets.parsed_scores(spark.createDataFrame([row(s) for s in scores], schemas.BIO_SCHEMA)))
    assert sets.rejected_scores(bio).count() == 7
    assert {(r.cohort, r.player_name, r.matches, r.tiebreaks_won) for r in sets.close_match_record(bio).collect()} == {("senior", "A", 3, 2), ("junior", "B", 3, 0)}


@SCALES
def test_upsert(spark, scale):
    folder = data_dir(scale)
    feed, rows = read_raw_bio(spark, folder).collect(), landed.parse_bio_lines(read_bio_lines(spark, folder)).collect()
    newest = {}
    for r in sorted(rows, key=lambda r: (r.path.encode(), r.line_no)):
        key = tuple(r[c] for c in upsert.MATCH_KEY)
        if None not in key:
            newest[key] = tuple(r[c] for c in schemas.BIO_COLUMNS)
    expected = Counter((*v, "landed") for v in newest.values())
    expected.update((*r, "feed") for r in feed if tuple(r[c] for c in upsert.MATCH_KEY) not in newest)
    found = jobs.upsert_landed_bio(spark, folder)
    assert Counter(map(tuple, found.collect())) == expected
    again = upsert.upsert(found.drop("origin"), landed.parse_bio_lines(read_bio_lines(spark, folder))).drop("origin")
    assert Counter(map(tuple, again.collect())) == Counter(map(tuple, found.drop("origin").collect()))


def test_last_landed_row_wins(spark):
    """Rows made here: a known match, a new one twice, one without a number, and repeated feed rows."""
    row = lambda num, score, *place: (*place, *({"tourney_id": "t", "match_num": num, "winner_id": "1", "loser_id": "2", "score": score}.get(c) for c in schemas.BIO_COLUMNS))
    feed = spark.createDataFrame([row("1", "old"), row("1", "old"), row("2", "kept"), row("2", "kept"), row(None, "kept")], schemas.BIO_SCHEMA)
    new = spark.createDataFrame([row("1", "new", "a", 2), row("3", "late", "b", 1), row("3", "early", "a", 9), row(None, "none", "c", 1)],
                                "path string, line_no long, " + ", ".join(f"`{c}` string" for c in schemas.BIO_COLUMNS))
    found = Counter((r.match_num, r.score, r.origin) for r in upsert.upsert(feed, new).collect())
    assert found == {("1", "new", "landed"): 1, ("2", "kept", "feed"): 2, (None, "kept", "feed"): 1, ("3", "late", "landed"): 1}
    assert upsert.rejected_rows(new).count() == 1
