"""Personal data against plain regular expressions, and on forms those miss. All data here is made up for the test."""

from __future__ import annotations

import hashlib
import random
import re

import pytest
from pyspark.sql import functions as F

from feedlens.llm import personal_data

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(?:\.[0-9]+)(?:\.[0-9]+)(?:\.[0-9]+)",
    "card": r"[0-9](?:[\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def checked(kind: str, piece: str) -> bool:
    digits = re.sub("[^0-9]", "", piece)
    if kind == "ip":
        return all(int(part) <= 255 for part in piece.split("."))
    if kind == "card":
        doubled = [int(d) * (1 + k % 2) for k, d in enumerate(reversed(digits))]
        return 12 <= len(digits) <= 19 and sum(d - 9 * (d > 9) for d in doubled) % 10 == 0
    return kind == "email" or 9 <= len(digits) <= 15


def strict_spans(text: str) -> list[tuple[str, int, int]]:
    found = [(m.start(), k, kind, m.end()) for k, (kind, p) in enumerate(PATTERNS.items()) for m in re.finditer(p, text) if checked(kind, m[0])]
    return [(kind, start, end) for start, _, kind, end in sorted(found)]


def texts() -> list[str | None]:
    draw = random.Random(8)
    parts = ["a", "b.c", "@", "@x.yz", ".", "-", "+", "(", ")", " ", "  ", "1", "12", "+1 (599) 555-3756", "4539 1488 0343 6467", "4539148803436467", "10.0.0.1", "999.1.1.1", "🙂", "ß", "\n", ":", "_"]
    made = ["".join(draw.choice(parts) for _ in range(draw.randrange(40))) for _ in range(1500)]
    return [*made, None, "", "7" * 50_000, "x" * 50_000, "((" * 20_000, "a@" * 20_000, "a@b.c " * 3000, "1 " * 20_000, "+1 " * 9000]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "x") for i, t in enumerate(texts())]
    return spark.createDataFrame([*rows, rows[3], (None, "call +1 (599) 555-3756", "x")], "doc_id long, text string, spans string").repartition(4)


@pytest.fixture(scope="module")
def finder(docs):
    return personal_data.train_finder(docs)


def test_strict_matches_are_those_of_the_patterns(docs, tmp_path, spark):
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    rows = personal_data.personal_data_in_documents(spark, str(tmp_path)).collect()
    given = dict(enumerate(texts())) | {None: "call +1 (599) 555-3756"}
    assert len(rows) == len(given) + 1
    for r in rows:
        expected = strict_spans(given[r["doc_id"]] or "")
        listed = ",".join(f"{k}:{a}:{b}" for k, a, b in expected)
        assert r["base_sha256"] == hashlib.sha256(listed.encode()).hexdigest(), (given[r["doc_id"]][:300], listed[:300], r["spans"][:300])
        assert [r[f"n_{k}"] for k in PATTERNS] == [sum(e[0] == k for e in expected) for k in PATTERNS]
        assert set(listed.split(",")) - {""} <= set(r["spans"].split(","))


def test_other_forms_are_found_and_harmless_numbers_left(spark, finder):
    personal = {
        "call (599) 555-3756 now": "(599) 555-3756",
        "reach me under 599-555-3756.": "599-555-3756",
        "+1 (826) 555-4081 190.137.223.204 both": "+1 (826) 555-4081",
        "jo.doe [at] mail [dot] com please": "jo.doe [at] mail [dot] com",
        "card 4539.1488.0343.6467 expires": "4539.1488.0343.6467",
        "host fe80:0000:aaaa:bbbb:cccc:dddd:eeee:0001 up": "fe80:0000:aaaa:bbbb:cccc:dddd:eeee:0001",
    }
    harmless = ["at 1700000000 or 2024-05-17 10:22:31", "version 10.2.13.4567", "sum 1 234 567.89", "look at me dot", "order 123456789012", "pi is 3.14159265358", "4539148803436468 items", "12:34:56"]
    rows = spark.createDataFrame([(t,) for t in [*personal, *harmless]], "text string").select("text", finder.spans(F.col("text")).alias("found")).collect()
    found = {r["text"]: [r["text"][s["start"] : s["end"]] for s in r["found"]] for r in rows}
    assert {t: True for t in personal} == {t: p in found[t] for t, p in personal.items()}
    assert {t: found[t] for t in harmless} == {t: [] for t in harmless}


def test_redaction_names_each_span(spark, finder):
    text = "a@b.com, +1 (599) 555-3756; 10.0.0.1"
    row = spark.createDataFrame([(text,), ("",), ("none",)], "text string").select(personal_data.redacted(F.col("text"), finder.spans(F.col("text"))).alias("t"))
    assert [r["t"] for r in row.collect()] == ["<email>, <phone>; <ip>", "", "none"]


def test_no_python_runs(docs, finder):
    plan = docs.select(finder.spans(F.coalesce("text", F.lit("")))).toDF("found")._jdf.queryExecution().toString()
    assert "Python" not in plan and "Arrow" not in plan


def test_empty_table(docs):
    assert docs.where("false").select(personal_data.train_finder(docs.where("false")).spans(F.col("text"))).count() == 0
