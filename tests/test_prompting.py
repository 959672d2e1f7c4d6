"""Prompts from templates against plain Python."""

from __future__ import annotations

import random
import re
import unicodedata

import pytest
from pyspark.sql import functions as F

from feedlens.functions.prompts import fill_template
from feedlens.operators import unify
from feedlens.operators.dedup import compact_output
from feedlens.operators.similar_sets import nearest_sets
from feedlens.plans import model, prompting, quality
from feedlens.plans.replies import reply_status_main
from feedlens.schemas import SOURCED_KEY
from feedlens.sources.tables import Tables


def filled(template: str, system_message: str | None, user_comment: str | None) -> str:
    texts = {"{system_message}": system_message or "", "{user_comment}": user_comment or ""}
    return re.sub(r"\{(?:system_message|user_comment)\}", lambda slot: texts[slot[0]], template)


def test_inserted_texts_stay_as_they_are(spark):
    # Texts made up for the test, with slot names and characters that patterns treat specially.
    templates = ["{user_comment}{system_message}{user_comment}", "no slot", "", "a {system_message}", "{system_message", "{{user_comment}}\n", None]
    texts = [("{user_comment}", "$1 \\1 \\n \"q\" 'q' {system_message}"), (None, "x"), ("🙂", None)]
    rows = [(t, a, b) for t in templates for a, b in texts]
    found = spark.createDataFrame(rows, "t string, a string, b string").select("t", "a", "b", fill_template("t", "a", "b").alias("p")).collect()
    assert [r["p"] for r in found] == [None if r["t"] is None else filled(r["t"], r["a"], r["b"]) for r in found]


def test_requests_use_the_newest_template_in_the_comments_language(spark, tables_dir):
    t = Tables(spark, tables_dir)
    vocabulary: dict[str, set] = {}
    for r in t.read("language_words").collect():
        vocabulary.setdefault(r["language"], set()).add(r["word"])
    newest = {}
    for r in t.read("prompt_templates").orderBy("released_at", "template_id").collect():
        newest[r["language"]] = r

    def language(comment: str) -> str:
        words = set(re.findall(r"[^\W\d_]+", unicodedata.normalize("NFC", comment).lower()))
        hits = sorted(((len(words & known), name) for name, known in vocabulary.items()), reverse=True)
        return hits[0][1] if hits[0][0] > hits[1][0] else "unknown"

    messages = {tuple(r[c] for c in SOURCED_KEY): r["system_message"] for r in unify.unified_feedback(t).collect()}
    rows = prompting.multilingual_requests(spark, tables_dir).collect()
    assert len(rows) == len(messages) and {r["language"] for r in rows} == {"en", "es", "pt", "unknown"}
    for r in rows:
        template = newest.get(r["language"]) or newest["en"]
        assert r["language"] == language(r["user_comment"]), r["user_comment"]
        assert (r["template_id"], r["version"]) == (template["template_id"], template["version"])
        assert r["prompt"] == filled(template["template"], messages[tuple(r[c] for c in SOURCED_KEY)], r["user_comment"])


def test_without_a_fitting_template_the_prompt_is_null(spark):
    templates = "template_id long, version int, language string, released_at timestamp, template string"
    rows = spark.createDataFrame([("muy lento",), ("gibberish",)], "user_comment string")
    vocabulary = {"es": ["muy"], "en": ["very"]}
    only_spanish = spark.createDataFrame([(4, 1, "es", None, "x"), (5, 1, "es", None, "y")], templates)
    found = prompting.with_template(rows, only_spanish, vocabulary).select("language", "chosen.template_id").collect()
    assert sorted(map(tuple, found), key=repr) == [("es", 5), ("unknown", None)]


def test_audit_log_keeps_every_reply_once(spark, tables_dir):
    t = Tables(spark, tables_dir)
    logged = {r["reply_id"]: r["template_id"] for r in t.read("reply_prompts").collect()}
    templates = {r["template_id"]: r for r in t.read("prompt_templates").collect()}
    texts = {r["id"]: r["text_content"] for r in t.messages.collect()}
    judged = {r["reply_id"]: r for r in reply_status_main(spark, tables_dir).collect()}
    rows = {r["reply_id"]: r for r in prompting.prompt_audit_log(spark, tables_dir).collect()}
    replies = t.replies.collect()
    assert len(replies) == len(rows) == prompting.prompt_audit_log(spark, tables_dir).count()
    unknown = 0
    for r in replies:
        row, template_id = rows[r["reply_id"]], logged.get(r["reply_id"])
        template = templates.get(template_id)
        known = template is not None and r["message_id"] in texts
        unknown += not known
        assert row["template_id"] == template_id and (row["model"], row["replied_at"]) == (r["model"], r["replied_at"])
        assert (row["version"], row["language"]) == ((template["version"], template["language"]) if template else (None, None))
        assert row["prompt"] == (filled(template["template"], texts[r["message_id"]], r["user_comment"]) if known else None)
        assert all(row[c] == judged[r["reply_id"]][c] for c in ("status", "sentiment_score", "sentiment_type", "aspect"))
    assert unknown > 0


def most_alike(words: frozenset, examples: dict, k: int) -> list:
    """Names of the ``k`` sets nearest to ``words`` by comparing all of them."""
    alike = [(-len(words & own) / len(words | own), name) for name, own in examples.items() if words & own]
    return [name for _, name in sorted(alike)[:k]]


@pytest.mark.parametrize("k", [1, 3, 8])
def test_nearest_sets_match_comparing_all(spark, k):
    rng = random.Random(k)
    # "the" is in nearly every set and small sets are many, so that every way of meeting is needed.
    draw = lambda n: frozenset(["the"] * (rng.random() < 0.9) + [f"w{int(rng.paretovariate(0.7)) % 60}" for _ in range(rng.randint(0, n))])
    sets = {name: words for name, words in enumerate({draw(rng.choice([2, 6, 25])) for _ in range(250)} - {frozenset()})}
    queries = {i: draw(rng.choice([1, 5, 40])) for i in range(120)} | {-1: frozenset(["unheard"]), -2: frozenset()}
    frame = lambda rows, key: spark.createDataFrame([(i, sorted(words)) for i, words in rows.items()], f"{key} long, words array<string>")
    found = {r["id"]: [x["name"] for x in r["nearest"]] for r in nearest_sets(frame(queries, "id"), frame(sets, "name"), k).collect()}
    assert found == {i: best for i, words in queries.items() if (best := most_alike(words, sets, k))}


def test_examples_are_the_most_similar_labelled_comments(spark, tables_dir):
    words = lambda comment: frozenset(re.findall(r"[^\W\d_]+", unicodedata.normalize("NFC", comment or "").lower()))
    output = compact_output(Tables(spark, tables_dir).output)
    invalid = {tuple(r)[:-1] for r in quality.invalid_rows(output).collect()}
    by_words: dict[frozenset, list] = {}
    for r in output.collect():
        if tuple(r) not in invalid and words(r["user_comment"]):
            by_words.setdefault(words(r["user_comment"]), []).append(r)
    examples = {}
    for own, rows in by_words.items():
        newest = max(r["llm_timestamp"] for r in rows)
        first = min(r["user_comment"] for r in rows if r["llm_timestamp"] == newest)
        labels = max((r["sentiment_score"], r["sentiment_type"], r["aspect"]) for r in rows if (r["llm_timestamp"], r["user_comment"]) == (newest, first))
        examples[(first, *labels)] = own
    waiting = {(r["system_message"] or "", r["user_comment"] or "") for r in model.unscored_feedback_null_safe(spark, tables_dir).collect()}
    rows = prompting.few_shot_requests(spark, tables_dir).collect()
    assert len(rows) == len(waiting) and {(r["system_message"], r["user_comment"]) for r in rows} == waiting
    known: dict[frozenset, list] = {}
    for r in rows:
        own = words(r["user_comment"])
        if own not in known:
            known[own] = most_alike(own, examples, 3)
        assert [tuple(e) for e in r["examples"]] == known[own]
        assert all(text in r["prompt"] for text in (r["system_message"], r["user_comment"], *[e["user_comment"] for e in r["examples"]]))
