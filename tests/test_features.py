"""The feature build on a few made-up matches with known answers, and its shape on the tables."""

import datetime as dt

import pytest

from crease.operators.enrichment import fetch_replies
from crease.plans.innings import feature_rebuild_changes
from crease.plans.weather import weather_live_lookup

UTC = dt.timezone.utc


def write(spark, folder, name, like_dir, rows):
    schema = spark.read.parquet(f"{like_dir}/{name}.parquet").schema
    full = [tuple(r.get(f.name) for f in schema.fields) for r in rows]
    spark.createDataFrame(full, schema).coalesce(1).write.parquet(f"{folder}/{name}.parquet")


@pytest.fixture
def made_up(spark, small_dir, tmp_path):
    folder = str(tmp_path)
    sheets = [
        (1, 2017, "2017-04-15", "Feroz Shah Kotla"),
        (2, 2017, "18/04/2017", "Feroz Shah Kotla"),
        (3, 2017, "02/05/17", "Feroz Shah Kotla Ground"),  # another spelling has its own history
        (4, 2018, "20/04/2018", "Feroz Shah Kotla"),  # more than a year later; not in the registry
        (5, 2017, "2017-04-20", "Eden Gardens"),  # no balls
        (2, 2017, "19/04/2017", "Eden Gardens"),  # a second sheet of match 2
        (6, 2017, "2017-04-25", None),
    ]
    issued = dt.datetime(2017, 1, 1, tzinfo=UTC)
    fixtures = [{"id": i, "season": s, "date": d, "venue": v, "updated_at": issued} for i, s, d, v in sheets]
    write(spark, folder, "fixtures", small_dir, fixtures)
    balls = [(1, 1, 4), (1, 1, 6), (1, 2, 1), (1, 2, None), (1, None, 6), (2, 1, 2), (2, 2, None), (3, 1, 6), (4, 1, 3), (6, 1, 5), (6, 2, 7), (99, 1, 4)]
    late = {(1, 1, 6), (4, 1, 3)}
    arrival = lambda b: dt.datetime(2020 if b in late else 2018, 6, 1, tzinfo=UTC)
    write(spark, folder, "deliveries", small_dir, [{"match_id": b[0], "inning": b[1], "total_runs": b[2], "ingested_at": arrival(b)} for b in balls])
    ground = {"stadium": "Feroz Shah Kotla Ground", "year": 2017, "latitude": 28.6, "longitude": 77.2}
    write(spark, folder, "stadiums", small_dir, [ground | {"country": "India"}, ground | {"country": "Elsewhere"}])
    write(spark, folder, "venue_aliases", small_dir, [{"alias": "Feroz Shah Kotla", "canonical": "Feroz Shah Kotla Ground"}])
    bodies = {1: '{"hourly":[{"temp":30}]}', 2: '{"hourly":[]}', 3: '{"hourly":[{"temp":36}]}'}
    replies = [{"match_id": i, "fetched_at": issued, "http_status": 200, "body": b} for i, b in bodies.items()]
    write(spark, folder, "weather_responses", small_dir, replies)
    return folder


def test_rebuild_reports_late_balls(spark, made_up):
    found = feature_rebuild_changes(spark, made_up, dt.datetime(2019, 1, 1, tzinfo=UTC)).collect()
    got = {(r.id, r.inning): (r.change, r.changed_columns, r.old_inning_score, r.new_inning_score) for r in found}
    assert got == {(1, 1): ("changed", ["inning_score"], 4, 10), (4, 1): ("added", [], None, 3)}


def test_live_lookup_asks_only_for_what_is_missing(spark, made_up, tmp_path):
    def fetch(latitude, longitude, epoch):
        if latitude is None:
            raise TimeoutError
        return 200, f'{{"hourly":[{{"temp":{latitude + longitude}, "humidity": {epoch % 86400 / 3600}}}]}}'

    path = f"{tmp_path}/replies"
    got = {r.match_id: (r.source, r.match_temp, r.match_humidity) for r in weather_live_lookup(spark, made_up, fetch, path).collect()}
    assert got == {1: ("stored", 30, None), 3: ("stored", 36, None), 2: ("fetched", pytest.approx(105.8), 18)} | {
        i: ("failed", None, None) for i in (4, 5, 6)
    }
    assert {r.match_id for r in spark.read.parquet(path).collect()} == {2, 4, 5, 6}
    # A second run reads what the first one fetched and asks for failed matches only.
    again = {r.match_id: (r.source, r.match_temp, r.match_humidity) for r in weather_live_lookup(spark, made_up, fetch, path).collect()}
    assert again == got | {2: ("stored", *got[2][1:])}
    assert sorted(r.match_id for r in spark.read.parquet(path).collect()) == [2, 4, 4, 5, 5, 6, 6]


def test_lookups_that_break_off_are_not_repeated(spark, tmp_path):
    asked = tmp_path / "asked"

    def fetch(latitude, epoch):
        with open(asked, "a") as f:
            f.write(f"{latitude} {epoch!r}\n")
        if latitude == 5 and len(asked.read_text().split("\n")) < 12:
            raise SystemExit("the worker is lost")  # not an answer, so nothing is written
        if latitude == 3:
            raise TimeoutError
        return 200, f"reply {latitude}"

    requests = spark.createDataFrame([(i, i, 10 + i if i % 2 else None) for i in range(8)] + [(1, 1, 11)], "match_id long, latitude int, request_epoch long")
    lookup = lambda: fetch_replies(requests.coalesce(1), fetch, f"{tmp_path}/log", args=("latitude", "request_epoch"))
    for _ in range(8):
        try:
            replies = lookup().collect()
            break
        except Exception:
            continue
    lines = asked.read_text().splitlines()
    assert {(r.match_id, r.http_status, r.body) for r in replies} == {(i, 599, None) if i == 3 else (i, 200, f"reply {i}") for i in range(8)}
    assert all(lines.count(x) == 1 for x in lines if not x.startswith("5 ")) and lines.count("5 15") > 1
    assert {x.split(" ", 1)[1] for x in lines} == {"None", "11", "13", "15", "17"}
