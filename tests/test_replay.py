"""The one-pass weekly replay against a week-by-week loop in SQL."""

from __future__ import annotations

import datetime as dt
import os

import duckdb
import pytest

from feedlens.plans import model, replay
from feedlens.sources.tables import Tables
from tests.conftest import assert_same_rows


def loop_replay(tables_dir: str, first_run: int, last_index: int):
    """Run the weekly job for every Monday 13:00, one run after another."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in os.listdir(tables_dir):
        if name.endswith(".parquet"):
            con.execute(f"CREATE VIEW {name[:-8]}_all AS SELECT * FROM read_parquet('{os.path.join(tables_dir, name)}')")
    for name in ["fact_chat", "fact_chat_msg", "fact_chat_activity", "dim_users"]:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM {name}_all")
    score, stype, aspect = model.keywords.sql_case("user_comment")
    con.execute(
        "CREATE TABLE out (user_id BIGINT, chat_id BIGINT, message_id BIGINT, \"timestamp\" TIMESTAMPTZ, user_comment VARCHAR,"
        " system_message VARCHAR, source_type VARCHAR, user_feedback_type VARCHAR, sentiment_score BIGINT,"
        " sentiment_type VARCHAR, aspect VARCHAR, llm_timestamp TIMESTAMPTZ)"
    )
    for j in range(1, last_index + 1):
        r = first_run + j * replay.WEEK_MICROS
        stamp = f"make_timestamptz({r})"
        con.execute(f"CREATE OR REPLACE VIEW fact_chat_msg_feedback AS SELECT * FROM fact_chat_msg_feedback_all WHERE created_at < {stamp}")
        con.execute(f"CREATE OR REPLACE VIEW fact_chat_manualflag AS SELECT * FROM fact_chat_manualflag_all WHERE created_at < {stamp}")
        con.execute(
            "INSERT INTO out "
            + model.with_unified(
                f"""SELECT user_id, chat_id, message_id, "timestamp", user_comment, system_message, source_type,
                       user_feedback_type, {score}, {stype}, {aspect}, {stamp}
                FROM unified_feedback s
                WHERE NOT EXISTS (SELECT 1 FROM out o WHERE o.user_id = s.user_id AND o.message_id = s.message_id
                                  AND o.user_comment = s.user_comment)"""
            )
        )
    return con.execute("SELECT * FROM out").fetchdf()


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_replay_matches_week_by_week(spark, data_root, folder, tmp_path):
    tables_dir = os.path.join(data_root, folder)
    t = Tables(spark, tables_dir)
    first_run, last_index = replay.run_schedule(t.ratings, t.flags)
    monday = dt.datetime.fromtimestamp(first_run / 1e6, dt.timezone.utc)
    assert monday.weekday() == 0 and monday.hour == 13
    got = replay.replay_into(t, str(tmp_path / "out"))
    assert_same_rows(got, loop_replay(tables_dir, first_run, last_index))


def test_replay_goes_on_after_a_stop_and_follows_new_events(spark, small_dir, tmp_path):
    t = Tables(spark, small_dir)
    fresh = replay.replay_into(t, str(tmp_path / "fresh")).toPandas()
    path = tmp_path / "out"
    replay.replay_into(t, str(path))
    runs = sorted(os.listdir(path))
    # Stopped before the last ten runs.
    for name in runs[-10:]:
        os.rename(path / name, tmp_path / name)
    kept = {name: os.stat(path / name).st_ino for name in runs[:-10]}
    assert_same_rows(replay.replay_into(t, str(path)), fresh)
    assert {name: os.stat(path / name).st_ino for name in runs[:-10]} == kept

    # An earlier replay that had seen only the events of the first year.
    class Earlier(Tables):
        ratings = property(lambda self: Tables.ratings.fget(self).where("created_at < '2025-01-01' or chat_message_id % 2 = 0"))

    path = tmp_path / "earlier"
    assert replay.replay_into(Earlier(spark, small_dir), str(path)).count() != len(fresh)
    assert_same_rows(replay.replay_into(t, str(path)), fresh)
    assert_same_rows(spark.read.schema(replay.OUTPUT_SCHEMA).option("recursiveFileLookup", "true").parquet(str(path)), fresh)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_replay_matches_sql(spark, data_root, folder):
    from tests.conftest import duck

    tables_dir = os.path.join(data_root, folder)
    assert_same_rows(replay.replay_weekly_scoring(spark, tables_dir), duck(tables_dir, replay.REPLAY_WEEKLY_SCORING_SQL))
