"""Reply cleaning and strict parsing, checked against a plain-Python version."""

from __future__ import annotations

import json
import re

import pytest
from pyspark.sql import functions as F

from feedlens.functions.replies import parse_reply, with_parsed_reply
from feedlens.plans import replies as jobs
from feedlens.sources.tables import Tables

KEYS = ("sentiment_score", "sentiment_type", "aspect")
TYPES = {"complaint", "suggestion", "compliment", "neutral"}
ASPECTS = {"response_quality", "completeness", "speed_or_timing", "interface_or_functionality", "praise"}


def clean_py(text, style):
    """Expected cleaning, one stated step after another."""
    if text is None:
        return None
    rest = text.strip()
    if style == "full":
        rest = re.sub(r"(?im)^```(json)?\s*", "", rest)
        rest = re.sub(r"(?m)\s*```$", "", rest).strip()
        return rest[4:].strip() if rest[:4].lower() == "json" else rest
    if style == "main" and not rest.startswith("```"):
        return rest
    if rest.startswith("```json"):
        rest = rest.removeprefix("```json")
        if style == "main":
            rest = rest.removeprefix("```")
    else:
        rest = rest.removeprefix("```")
    return rest.removesuffix("```").strip()


def judge_py(text, style):
    t = clean_py(text, style)
    if not t:
        return ("no_response", None, None, None, False)
    try:
        obj = json.loads(t)
    except ValueError:
        return ("bad_json", None, None, None, False)
    if not isinstance(obj, dict):
        return ("bad_json", None, None, None, False)
    if any(k not in obj for k in KEYS):
        return ("missing_keys", None, None, None, False)
    raw = obj["sentiment_score"]
    score = None
    if isinstance(raw, int) and not isinstance(raw, bool):
        score = raw
    elif isinstance(raw, str) and re.fullmatch(r"[+-]?[0-9]+", raw):
        score = int(raw)

    def text_of(v):
        if v is None or isinstance(v, str):
            return v
        return json.dumps(v)

    st, asp = text_of(obj["sentiment_type"]), text_of(obj["aspect"])
    in_domain = score is not None and -2 <= score <= 2 and st in TYPES and asp in ASPECTS
    return ("ok", score, st, asp, in_domain)


J = '{"sentiment_score": 1, "sentiment_type": "suggestion", "aspect": "completeness"}'
F3 = "`" * 3
# Replies made up for the test: fences, chatter, broken JSON and odd scores.
CORPUS = [
    J,
    f"{F3}json\n{J}\n{F3}",
    f"{F3}\n{J}\n{F3}",
    f"{F3}json\n{J}",
    f"{J}\n{F3}",
    f"{F3}JSON\n{J}\n{F3}",
    f"json {J}",
    f"{J} json",
    f"Sure: {J}",
    f"{F3}json\n{J}\n{F3}\nDone.",
    f"{J} {J}",
    f"[{J}]",
    f"{F3}json\n{F3}",
    None,
    "",
    "   \t",
    '{"sentiment_score": 1, "sentiment_type": "suggestion"',
    "{'sentiment_score': 1, 'sentiment_type': 'suggestion', 'aspect': 'praise'}",
    '{"sentiment_score": +1, "sentiment_type": "suggestion", "aspect": "praise"}',
    '{"sentiment_score": 1, "sentiment_type": "suggestion"}',
    '{"sentiment_score": 1, "sentiment_type": "suggestion", "aspect": "praise", "extra": 3}',
    '{"sentiment_score": 1, "sentiment_type": "x", "aspect": "praise", "aspect": "completeness"}',
    '{"sentiment_score": "1", "sentiment_type": "neutral", "aspect": "praise"}',
    '{"sentiment_score": "-2", "sentiment_type": "neutral", "aspect": "praise"}',
    '{"sentiment_score": 7, "sentiment_type": "neutral", "aspect": "praise"}',
    '{"sentiment_score": null, "sentiment_type": "neutral", "aspect": "praise"}',
    '{"sentiment_score": 1.5, "sentiment_type": "neutral", "aspect": "praise"}',
    '{"sentiment_score": true, "sentiment_type": "neutral", "aspect": "praise"}',
    '{"sentiment_score": 1, "sentiment_type": "Complaint", "aspect": "tone"}',
    '{"sentiment_score": 1, "sentiment_type": null, "aspect": null}',
    '{"score": 1, "sentiment_type": "neutral", "aspect": "praise"}',
    "{}",
    "+1",
    '"text"',
    f" {F3}json\n{J}\n{F3} ",
    f"{F3}Json  \n{J}  \n  {F3}",
    f"JSON\n{J}",
    "json",
    f"{J},{J}",
]


@pytest.mark.parametrize("style", ["main", "mini", "full"])
def test_corpus_matches_python(spark, style):
    df = spark.createDataFrame([(i, r) for i, r in enumerate(CORPUS)], "i int, reply string")
    got = {
        r["i"]: (r["p"]["status"], r["p"]["sentiment_score"], r["p"]["sentiment_type"], r["p"]["aspect"], r["p"]["in_domain"])
        for r in df.select("i", parse_reply("reply", style).alias("p")).collect()
    }
    for i, reply in enumerate(CORPUS):
        assert got[i] == judge_py(reply, style), (style, reply)


@pytest.mark.parametrize("style", ["main", "mini", "full"])
def test_tables_match_python(spark, tables_dir, style):
    replies = Tables(spark, tables_dir).replies
    job = {"main": jobs.reply_status_main, "mini": jobs.reply_status_mini, "full": jobs.reply_status_full}[style]
    got = {r["reply_id"]: tuple(r)[1:] for r in job(spark, tables_dir).collect()}
    raw = {r["reply_id"]: r["reply"] for r in replies.select("reply_id", "reply").collect()}
    assert len(got) == len(raw)
    for rid, reply in raw.items():
        assert got[rid] == judge_py(reply, style), reply


def test_split_is_a_partition(spark, tables_dir):
    total = Tables(spark, tables_dir).replies.count()
    ok = jobs.parsed_labels(spark, tables_dir)
    bad = jobs.rejected_replies(spark, tables_dir)
    assert ok.count() + bad.count() == total
    assert ok.join(bad, "reply_id").count() == 0
    ood = jobs.labels_out_of_domain(spark, tables_dir).collect()
    for row in ood:
        assert row["bad_fields"], row


def test_latest_reply_per_key(spark, tables_dir):
    replies = Tables(spark, tables_dir).replies.collect()
    groups = {}
    for r in replies:
        key = (r["source_type"], r["user_id"], r["message_id"], r["user_comment"])
        groups.setdefault(key, []).append(r)
    want = {}
    for key, rows in groups.items():
        best = max(rows, key=lambda r: (r["replied_at"] is not None, r["replied_at"] or 0, r["reply_id"]))
        want[best["reply_id"]] = len(rows)
    got = {r["reply_id"]: r["calls"] for r in jobs.latest_reply_per_key(spark, tables_dir).collect()}
    assert got == want


def test_summaries_add_up(spark, tables_dir):
    total = Tables(spark, tables_dir).replies.count()
    assert jobs.retry_outcomes(spark, tables_dir).agg(F.sum("calls")).first()[0] == total
    summary = jobs.reply_status_summary(spark, tables_dir)
    assert summary.agg(F.sum("replies")).first()[0] == total
    runs = jobs.scoring_run_summary(spark, tables_dir)
    row = runs.agg(F.sum("calls"), F.sum(F.col("ok") + F.col("no_response") + F.col("bad_json") + F.col("missing_keys"))).first()
    assert row[0] == row[1] == total


def test_model_pairs(spark, tables_dir):
    agreement = jobs.model_agreement(spark, tables_dir).collect()
    for row in agreement:
        assert row["model_a"] < row["model_b"]
        assert row["same_all"] <= min(row["same_score"], row["same_type"], row["same_aspect"]) <= row["keys"]
    confusion = jobs.model_confusion_matrix(spark, tables_dir)
    pair = [r for r in agreement if (r["model_a"], r["model_b"]) == ("hosted-large-v1", "hosted-large-v2")]
    total = confusion.agg(F.sum("keys")).first()[0] or 0
    assert total == (pair[0]["keys"] if pair else 0)


def test_processing_state(spark, tables_dir):
    state = jobs.per_row_processing_state(spark, tables_dir)
    assert {r["state"] for r in state.select("state").distinct().collect()} <= {"scored", "rejected", "pending"}
    backlog = jobs.rescore_backlog(spark, tables_dir)
    assert backlog.count() == state.where("state = 'rejected'").count()
    assert backlog.where("last_status = 'ok'").count() == 0


def test_cleaning_differences(spark, tables_dir):
    raw = {r["reply_id"]: r["reply"] for r in Tables(spark, tables_dir).replies.select("reply_id", "reply").collect()}
    want = {
        rid: (judge_py(t, "main")[0], judge_py(t, "mini")[0], judge_py(t, "full")[0])
        for rid, t in raw.items()
        if len({judge_py(t, s)[0] for s in ("main", "mini", "full")}) > 1
    }
    got = {r["reply_id"]: (r["main_status"], r["mini_status"], r["full_status"]) for r in jobs.reply_cleaning_differences(spark, tables_dir).collect()}
    assert got == want


def test_random_replies_match_python(spark):
    import random

    rng = random.Random(20240601)
    # Made-up reply fragments: fences, stray words, white space of several kinds and label objects.
    objects = [
        J,
        '{"sentiment_score": "2", "sentiment_type": "compliment", "aspect": "praise"}',
        '{"sentiment_score": -1.0, "sentiment_type": "complaint", "aspect": "speed_or_timing"}',
        '{"aspect": "praise", "sentiment_type": "neutral", "sentiment_score": 0, "x": [1, {"y": null}]}',
        '{"sentiment_score": 1, "sentiment_type": "neutral"}',
        "{'sentiment_score': 1}",
        '{"sentiment_score": 1, "sentiment_type": "neutral", "aspect": "praise",}',
        '[1, 2]',
        '"just text"',
        "",
    ]
    pieces = [F3, F3 + "json", F3 + "JSON", F3 + "Json", "json", "JSON ", "Sure:", "Done.", "\n", " ", "\t", " ", " ", "\x1c", "\r\n"]
    replies = []
    for _ in range(1500):
        parts = [rng.choice(pieces) for _ in range(rng.randint(0, 3))]
        parts.insert(rng.randint(0, len(parts)), rng.choice(objects))
        if rng.random() < 0.3:
            parts.insert(rng.randint(0, len(parts)), rng.choice(objects))
        replies.append("".join(p if rng.random() < 0.5 else p + rng.choice(["", " ", "\n"]) for p in parts))
    df = spark.createDataFrame([(i, r) for i, r in enumerate(replies)], "i int, reply string")
    for style in ("main", "mini", "full"):
        got = {
            r["i"]: (r["p"]["status"], r["p"]["sentiment_score"], r["p"]["sentiment_type"], r["p"]["aspect"], r["p"]["in_domain"])
            for r in df.select("i", parse_reply("reply", style).alias("p")).collect()
        }
        for i, reply in enumerate(replies):
            assert got[i] == judge_py(reply, style), (style, repr(reply))


@pytest.mark.parametrize("style", ["main", "mini", "full"])
def test_nothing_may_follow_the_object(spark, style):
    label = '{"sentiment_score": "%s", "sentiment_type": "neutral", "aspect": "praise"}'
    # Replies made up for the test: brackets and text after the object, and a number with a line end.
    replies = [label % 1, label % 1 + "]}", label % 1 + "] and more }", label % 1 + "] [{}", label % "2\\n"]
    df = with_parsed_reply(spark.createDataFrame([(i, r) for i, r in enumerate(replies)], "i int, reply string"), "reply", style)
    got = [tuple(r) for r in df.orderBy("i").select("p.status", "p.sentiment_score").collect()]
    assert got == [("ok", 1), ("bad_json", None), ("bad_json", None), ("bad_json", None), ("ok", None)]
