"""Toxicity classifier: a small convolutional network over hashed words.

Each word is the sum of rows of a hashed embedding table, one for the word and
one for each of its leading parts, so that inflected forms share what they
have in common. Filters spanning one, two and three words slide over the text, the strongest response of each
filter is kept, and a logistic layer turns these into a score.

All labelled documents are learned from. They are dealt into parts of a few
thousand; every part trains its own copy of the network on the executors, the
mean of the copies is the start of the next round. A fifth of each part is kept
back to calibrate the score. Scoring runs on the executors over whole texts.

A null text counts as empty; an empty text gets the score of a text without any
response. Repeated rows are scored alike. Without labelled rows of both classes
the model scores every text 0 and rejects nothing.
"""

from __future__ import annotations

from collections.abc import Iterator
from copy import deepcopy
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlens.llm.staging import broadcast_if_small, staged, whole_groups
from feedlens.llm.textbytes import LOWER, NON_WORD, SMALL_BLOCK, Texts, release_memory, text_blocks, words_of
from feedlens.sources.tables import read_table

BUCKETS = 1 << 18
DIMS = 8
WIDTHS = (1, 2, 3)
FILTERS = 8
STEMS = (4, 5, 6)
PAD = max(WIDTHS)
DECISION = 0.7
TRAINING_BLOCK = 1 << 18
# So many labelled documents train one copy of the network.
PART_DOCUMENTS = 3000
# How often the copies are brought together, if there are several.
ROUNDS = 3


def word_rows(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Embedding rows of all words, several per word, with padding after each text; and where each text begins."""
    words = words_of(texts, NON_WORD, LOWER, STEMS)
    counts = np.bincount(words.text, minlength=len(texts))
    begins = np.concatenate([[0], np.cumsum(counts + PAD)])
    rows = np.full((1 + len(STEMS), begins[-1]), BUCKETS, np.int32)
    at = np.arange(len(words.text)) + words.text * PAD
    for k, hashes in enumerate([words.hashes, *words.stems]):
        rows[k, at] = (hashes >> np.uint64(8 * k)) & np.uint64(BUCKETS - 1)
    return rows, begins


@dataclass
class ToxicityModel:
    """Network weights, the scaling of its output to a probability, and a threshold per language."""

    words: np.ndarray
    filters: list[np.ndarray]
    bias: np.ndarray
    out: np.ndarray
    shift: float = -40.0
    scale: float = 1.0
    thresholds: dict[str, float] = field(default_factory=dict)

    @classmethod
    def fresh(cls, seed: int = 5) -> ToxicityModel:
        rng = np.random.default_rng(seed)
        words = rng.normal(0, 0.02, (BUCKETS + 1, DIMS)).astype(np.float32)
        words[-1] = 0
        filters = [rng.normal(0, 0.5, (w, DIMS, FILTERS)).astype(np.float32) for w in WIDTHS]
        return cls(words, filters, np.zeros(len(WIDTHS) * FILTERS, np.float32), rng.normal(0, 0.5, len(WIDTHS) * FILTERS).astype(np.float32))

    def weights(self) -> np.ndarray:
        """All weights as rows of ``DIMS`` values, those of the embedding table first."""
        return np.concatenate([part.reshape(-1, DIMS) for part in (self.words, self.out, self.bias, *self.filters)])

    def take_weights(self, places: np.ndarray, rows: np.ndarray) -> None:
        """Replace some rows of ``weights``."""
        weights, start = self.weights(), 0
        weights[places] = rows
        for part in (self.words, self.out, self.bias, *self.filters):
            part[:] = weights[start : start + part.size // DIMS].reshape(part.shape)
            start += part.size // DIMS

    def responses(self, rows: np.ndarray, begins: np.ndarray) -> list[np.ndarray]:
        """Response of every filter at every word, for each width; windows that reach into the next text are ruled out."""
        x = sum(self.words[ids] for ids in rows)
        found = []
        for taps in self.filters:
            z = x @ taps[0]
            for k in range(1, len(taps)):
                z[:-k] += x[k:] @ taps[k]
                z[begins[1:] - k] = -np.inf
            found.append(z)
        return found

    def logits(self, rows: np.ndarray, begins: np.ndarray) -> np.ndarray:
        if len(begins) == 1:
            return np.zeros(0)
        top = np.concatenate([np.maximum.reduceat(z, begins[:-1], axis=0) for z in self.responses(rows, begins)], axis=1)
        return np.maximum(top + self.bias, 0) @ self.out

    def score(self, texts: Texts) -> np.ndarray:
        """Probability that each text is toxic."""
        return _sigmoid(self.scale * self.logits(*word_rows(texts)).astype(float) + self.shift)

    def rejects(self, scores: np.ndarray, langs: list[str | None]) -> np.ndarray:
        """Whether each score reaches the threshold of its language."""
        return scores >= np.array([self.thresholds.get(x, DECISION) for x in langs], float)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


def _gathered(rows: np.ndarray, begins: np.ndarray, chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A copy of the rows of the ``chosen`` texts, and where each begins in it."""
    spans = [np.arange(begins[i], begins[i + 1]) for i in chosen]
    return rows[:, np.concatenate(spans)], np.concatenate([[0], np.cumsum([len(s) for s in spans])])


def _fit(model: ToxicityModel, rows: np.ndarray, begins: np.ndarray, chosen: np.ndarray, y: np.ndarray, epochs: int, seed: int = 3) -> None:
    """Adagrad on weighted log loss over the ``chosen`` texts, labelled ``y``; only the word windows that won the pooling get a gradient."""
    rng = np.random.default_rng(seed)
    weight = np.where(y == 1, len(y) / max(1, 2 * y.sum()), len(y) / max(1, 2 * (1 - y).sum()))
    params = [model.out, model.bias, *model.filters]
    seen, seen_words = [np.full_like(p, 1e-3) for p in params], np.full(BUCKETS + 1, 1e-3, np.float32)
    for _ in range(epochs):
        order = rng.permutation(len(y))
        for batch in np.array_split(order, max(1, len(y) // 32)):
            part, at = _gathered(rows, begins, chosen[batch])
            part[:, rng.random(part.shape[1]) < 0.3] = BUCKETS  # hidden words, so that no single one is relied on
            z = model.responses(part, at)
            best = np.stack([np.concatenate([zk[a:b].argmax(0) + a for zk in z]) for a, b in zip(at, at[1:])])
            top = np.concatenate([zk[best[:, k * FILTERS : (k + 1) * FILTERS], np.arange(FILTERS)] for k, zk in enumerate(z)], axis=1)
            hidden = np.maximum(top + model.bias, 0)
            off = (weight[batch] * (_sigmoid(hidden @ model.out) - y[batch]) / len(batch)).astype(np.float32)
            back = np.outer(off, model.out) * (hidden > 0)
            grads, touched, steps = [hidden.T @ off, back.sum(0)], [], []
            for k, taps in enumerate(model.filters):
                own, pull, grad = best[:, k * FILTERS : (k + 1) * FILTERS], back[:, k * FILTERS : (k + 1) * FILTERS], np.zeros_like(taps)
                for t in range(len(taps)):
                    ids = part[:, own + t]
                    grad[t] = np.einsum("bf,bfd->df", pull, model.words[ids].sum(0))
                    move = pull[..., None] * taps[t].T[None]
                    touched.append(ids.ravel())
                    steps += [move.reshape(-1, DIMS)] * len(ids)
                grads.append(grad)
            for p, g, s in zip(params, grads, seen):
                s += g * g
                p -= 0.05 * g / np.sqrt(s)
            ids, which = np.unique(np.concatenate(touched), return_inverse=True)
            move = np.zeros((len(ids), DIMS), np.float32)
            np.add.at(move, which, np.concatenate(steps))
            seen_words[ids] += (move * move).mean(1)
            model.words[ids] -= 0.1 * move / np.sqrt(seen_words[ids])[:, None]
            model.words[-1] = 0


def _calibrate(model: ToxicityModel, logits: np.ndarray, y: np.ndarray, langs: np.ndarray, n: np.ndarray, least: int = 10) -> None:
    """Fit a logistic curve to held-back logits, each seen ``n`` times, shifted so that errors are fewest at ``DECISION``; then one threshold per language."""
    scale, shift = 1.0, 0.0
    toxic, clean = n * y, n * (1 - y)
    goal = np.where(y == 1, (toxic.sum() + 1) / (toxic.sum() + 2), 1 / (clean.sum() + 2))
    for _ in range(60):
        p = _sigmoid(scale * logits + shift)
        w = n * (p * (1 - p) + 1e-6)
        grad = np.array([(n * (p - goal) * logits).sum(), (n * (p - goal)).sum()])
        curve = np.array([[(w * logits**2).sum(), (w * logits).sum()], [(w * logits).sum(), w.sum()]]) + np.eye(2) * 1e-3
        step = np.clip(np.linalg.solve(curve, grad), -1, 1)
        scale, shift = scale - step[0], shift - step[1]
    ranked = np.argsort(logits)
    edges = np.concatenate([[logits.min() - 1], logits[ranked], [logits.max() + 1]])
    wrong = np.concatenate([[0], np.cumsum(toxic[ranked])]) + np.concatenate([np.cumsum(clean[ranked][::-1])[::-1], [0]])
    wrong = np.where(edges[:-1] < edges[1:], wrong, np.inf)
    best = np.flatnonzero(wrong == wrong.min())
    cut = (edges[best[len(best) // 2]] + edges[best[len(best) // 2] + 1]) / 2
    model.scale, model.shift = float(scale), float(np.log(DECISION / (1 - DECISION)) - scale * cut)
    scores = _sigmoid(model.scale * logits + model.shift)
    for lang in set(langs) - {None}:
        own = langs == lang
        if min(toxic[own].sum(), clean[own].sum()) >= least:
            cuts = np.linspace(0.3, 0.9, 25)
            wrong = [n[own][(scores[own] >= c) != y[own]].sum() for c in cuts]
            best = cuts[np.array(wrong) == min(wrong)]
            model.thresholds[lang] = float(best[np.abs(best - DECISION).argmin()])


def train_toxicity(labelled: DataFrame, epochs: int = 15) -> ToxicityModel:
    """Train on all rows of ``labelled`` (text, lang, toxic) that have a label.

    Further columns, such as an id, help to deal out equal texts evenly.
    """
    labelled = labelled.where("toxic is not null")
    count = max(1, round(labelled.count() / PART_DOCUMENTS))
    part = F.pmod(F.xxhash64(*labelled.columns), F.lit(count)).cast("int")
    rows = labelled.select(part.alias("part"), "text", "lang", F.col("toxic").cast("int").alias("toxic"))
    rows = staged(rows.repartition(count, "part").sortWithinPartitions("part", F.xxhash64("text", "lang", "toxic")), "labelled-texts")
    model, rounds = ToxicityModel.fresh(), ROUNDS if count > 1 else 1
    for k in range(rounds):
        # The more parts there are, the fewer times each needs to be gone through.
        _train_copies(model, rows, max(2, epochs // count), seed=3 + k)
    # Of many rows, those with nearly the same logit are counted together.
    seen = _held_back_logits(model, rows, decimals=3 if count > 1 else 12).toArrow()
    release_memory()
    y, n, logits = (np.array(seen[c].to_pylist(), float) for c in ("toxic", "n", "logit"))
    held = ~np.isnan(logits)
    if len(set(y[~held])) < 2 or len(set(y[held])) < 2:
        return ToxicityModel.fresh()
    _calibrate(model, logits[held], y[held], np.array(seen["lang"].to_pylist(), object)[held], n[held])
    return model


def _parts(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Table, np.ndarray, np.ndarray]]:
    """Each part of the labelled rows, its labels from 0 to 1, and which rows are kept back from training."""
    for table, cuts in whole_groups(batches, "part"):
        for a, b in zip(cuts, cuts[1:]):
            part = table.slice(a, b - a)
            yield part, np.clip(part["toxic"].to_numpy().astype(float), 0, 1), np.arange(b - a) % 5 == 0


def _word_rows_in_pieces(part: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """``word_rows`` of all texts of ``part``; small pieces take little memory beside the result."""
    pieces = [word_rows(texts) for _, texts in text_blocks(part.to_batches(), size=TRAINING_BLOCK)]
    return np.concatenate([rows for rows, _ in pieces], axis=1), np.concatenate([[0], np.cumsum(np.concatenate([np.diff(begins) for _, begins in pieces]))])


def _train_copies(model: ToxicityModel, rows: DataFrame, epochs: int, seed: int) -> None:
    """Train one copy of ``model`` on each part of ``rows`` and give it the mean of the weights that the copies have changed."""
    shared = rows.sparkSession.sparkContext.broadcast(model)
    columns = [f"w{k}" for k in range(DIMS)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        before = shared.value.weights()
        for part, y, held in _parts(batches):
            if held.all():
                continue
            copy = deepcopy(shared.value)
            _fit(copy, *_word_rows_in_pieces(part), np.flatnonzero(~held), y[~held], epochs, seed)
            after = copy.weights()
            changed = np.flatnonzero((after != before).any(axis=1))
            yield pa.RecordBatch.from_arrays([pa.array(changed), *(pa.array(after[changed, k]) for k in range(DIMS))], names=["place", *columns])

    copies = rows.mapInArrow(run, ", ".join(["place long", *(f"{c} float" for c in columns)]))
    means = copies.groupBy("place").agg(*[F.avg(c).cast("float").alias(c) for c in columns]).toArrow()
    model.take_weights(means["place"].to_numpy(), np.stack([means[c].to_numpy() for c in columns], axis=1))


def _held_back_logits(model: ToxicityModel, rows: DataFrame, decimals: int) -> DataFrame:
    """How many rows have each label, language and rounded logit; rows trained on have no logit."""
    shared = rows.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, y, held in _parts(batches):
            logits = np.full(len(y), np.nan)
            kept_back = part.filter(pa.array(held)).to_batches()
            logits[held] = np.concatenate([shared.value.logits(*word_rows(texts)) for _, texts in text_blocks(kept_back, size=TRAINING_BLOCK)])
            yield pa.RecordBatch.from_arrays([pa.array(y), part["lang"].combine_chunks(), pa.array(logits.round(decimals))], names=["toxic", "lang", "logit"])

    return rows.mapInArrow(run, "toxic double, lang string, logit double").groupBy("toxic", "lang", "logit").agg(F.count("*").alias("n"))


def score_toxicity(docs: DataFrame, model: ToxicityModel, id_column: str = "doc_id") -> DataFrame:
    """Return the id, the score and whether the threshold of the document's language rejects it, per row."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in text_blocks(batches, size=SMALL_BLOCK):
            scores = shared.value.score(texts)
            out = shared.value.rejects(scores, batch.column(2).to_pylist())
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(scores), pa.array(out)], names=["id", "score", "rejected"])

    rows = docs.select(F.col(id_column).alias("id"), F.col("text"), F.col("lang"))
    return rows.mapInArrow(run, f"id {rows.schema['id'].dataType.simpleString()}, score double, rejected boolean")


def drop_toxic(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Keep the rows of ``docs`` that the model doesn't reject, with all their columns."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    lang = docs.columns.index("lang")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in text_blocks(batches, size=SMALL_BLOCK):
            yield batch.filter(pa.array(~shared.value.rejects(shared.value.score(texts), batch.column(lang).to_pylist())))

    return docs.mapInArrow(run, docs.schema)


def labelled_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """All labelled documents, as ``train_toxicity`` takes them."""
    known = labels.where("toxic is not null").select("doc_id", "toxic")
    return docs.select("doc_id", "text", "lang").join(broadcast_if_small(known), "doc_id")


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every document for toxicity, training on two thirds of the labelled ones.

    Documents whose ``crc32(doc_id) mod 3`` is 1 are held out of training, so
    that their scores measure the model.
    """
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))
    docs = read_table(spark, tables_dir, "documents")
    labels = read_table(spark, tables_dir, "labels").where(~held_out)
    model = train_toxicity(labelled_documents(docs, labels))
    return score_toxicity(docs, model).select(
        F.col("id").alias("doc_id"),
        F.coalesce(F.crc32(F.col("id").cast("string")) % 3 == 1, F.lit(False)).alias("held_out"),
        "score",
        (F.col("score") >= DECISION).cast("int").alias("predicted"),
        "rejected",
    )
