"""The fill-in-the-middle transformation against a plain regular expression, on texts made up for the test."""

from __future__ import annotations

import hashlib
import random
import re

import numpy as np

from feedlens.llm.fill_in_middle import fill_in_middle, fit_ranks, restored_text

UNIT = re.compile(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+")
COLUMNS = "doc_id long, text string, n string, output string"


def texts() -> list[str | None]:
    draw = random.Random(3)
    pieces = ["word", "ß", "🙂🙂", " ", "  ", "\n", "\t", " ", "<", "<S", ">", "a" * 900]
    made = ["".join(draw.choice(pieces) for _ in range(draw.randrange(60))) for _ in range(300)]
    return [*made, None, "", " ", "x", "a <P> b", "a <M> b c d", "long " * 40_000 + "x" * 100_000 + " y" * 9000]


def expected(key: int | None, text: str) -> tuple:
    hashed = hashlib.sha256(f"42:{'' if key is None else key}".encode()).hexdigest()
    h1, h2, h3, h4 = (int(hashed[k : k + 8], 16) for k in (0, 8, 16, 24))
    units = UNIT.findall(text)
    low, high = sorted([h1 % (len(units) + 1), h2 % (len(units) + 1)])
    prefix, middle, suffix = ("".join(x) for x in (units[:low], units[low:high], units[high:]))
    if not text or re.search("<[PSM]>", text) or h3 % 100 >= 50:
        return len(units), "plain", None, None, text
    if h4 % 100 < 80:
        return len(units), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(units), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_texts_are_cut_and_restored_exactly(spark):
    rows = [(i, t) for i, t in enumerate(texts())]
    rows += [(None, "without an id"), (None, None), rows[5], rows[5]]
    docs = spark.createDataFrame([(i, t, "x", "y") for i, t in rows], COLUMNS).repartition(3)
    found = fill_in_middle(docs).withColumn("restored", restored_text()).collect()
    assert sorted(map(repr, [(r["doc_id"], r["n"], r["form"], r["prefix_chars"], r["middle_chars"], r["output"], r["restored"]) for r in found])) == sorted(
        map(repr, [(i, *expected(i, t or ""), t or "") for i, t in rows])
    )
    assert {r["form"] for r in found} == {"plain", "spm", "psm"}
    assert fill_in_middle(docs.where("false")).count() == 0


def test_index_finds_every_position():
    draw = np.random.default_rng(5)
    steps = np.where(draw.random(20_000) < 0.001, 50_000, draw.integers(1, 12, 20_000))
    firsts = np.array([0, 1, 7000, 7001, 7002])
    index = fit_ranks(np.cumsum(steps), firsts)
    assert (index.at(np.arange(len(steps))) == np.cumsum(steps)).all()
    assert len(index.firsts) < 700
