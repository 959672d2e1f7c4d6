"""Scores texts by prediction by partial matching over bytes, against a word-frequency baseline.

The model is a trie of byte contexts up to ``ORDER`` bytes long, counted over the
training texts. A byte is predicted from the longest context that has been
followed by it; each longer context on the way adds the cost of an escape. An
escape takes a fixed part of a count from each kind of follower and hands
over to the next shorter context with the followers already ruled out, so that
the probabilities of all bytes sum to one. The end of a text is a symbol too.

Counts cover all training texts and all of them are used. They stay in Spark,
dealt into parts by the last ``NEAR`` bytes of the context, so that a part holds
all that its longer contexts build on. Bytes are sent to the part that can
predict them, and the results are summed by text. Only followers with at least
one in ``2**22`` of all bytes, and contexts shorter than ``NEAR``, go to every
task: that settles most bytes where the text is read, with the same result.

ASCII capitals are read as small letters. A null text counts as empty and scores
its end alone. Repeated rows are scored alike.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlens.llm.staging import staged
from feedlens.llm.textbytes import LOWER, SPACES, Lookup, Texts, mix, text_blocks, words_of
from feedlens.sources.tables import read_table

ORDER = 6
DISCOUNT = 0.6
NEAR = 3
COMMON_SHARE = 2.0**-22
FREQUENT_SHARE = 2.0**-17
# Bytes that no UTF-8 text holds stand for the time before and after a text.
BEFORE, AFTER = 0xFE, 0xFF
SYMBOLS = 257
END_TOKEN = 0
# A part's counts, and the training texts for each part, are held to about these sizes.
PART_GRAMS, PART_BYTES = 1 << 19, 1 << 25
# What a row sent to a part brings: counts, bytes to predict, or sums that are settled.
COUNTED, ASKED, SETTLED = range(3)
DEALT = "part int, kind int, keys binary, values binary"


def byte_grams(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """For each byte and each end of text, it and the ``ORDER`` bytes before as one number; and where each text begins."""
    sizes = np.diff(texts.offsets)
    row = np.repeat(np.arange(len(texts)), sizes)
    data = np.full(len(texts.data) + len(texts) * (ORDER + 1), BEFORE, np.uint8)
    data[np.arange(len(texts.data)) + row * (ORDER + 1) + ORDER] = LOWER[texts.data]
    data[texts.offsets[1:] + np.arange(len(texts)) * (ORDER + 1) + ORDER] = AFTER
    grams = np.zeros(len(data), np.uint64)
    for back in range(ORDER + 1):
        grams[back:] |= data[: len(data) - back].astype(np.uint64) << np.uint64(8 * back)
    return grams[data != BEFORE], texts.offsets + np.arange(len(texts.offsets))


def _summed(keys: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys in order, and the sum of ``n`` for each."""
    order = np.argsort(keys)
    keys, n = keys[order], n[order]
    cuts = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])) if len(keys) else np.zeros(0, np.int64)
    return keys[cuts], np.add.reduceat(n, cuts) if len(keys) else n


class ByteModel:
    """Log probabilities of followers and of escapes, by length of context."""

    def __init__(self, levels: tuple[tuple[Lookup, np.ndarray, Lookup, np.ndarray], ...] = ()):
        self.levels = levels

    def deeper(self, grams: np.ndarray, n: np.ndarray, longest: int) -> ByteModel:
        """This model with contexts of up to ``longest`` bytes, from the counts of all bytes with so many before them."""
        if longest > len(self.levels):
            self = self.deeper(*_summed(grams & np.uint64((1 << (8 * longest)) - 1), n), longest - 1)
        contexts, own = np.unique(grams >> np.uint64(8), return_inverse=True)
        total = np.bincount(own, weights=n, minlength=len(contexts))
        p = (n - DISCOUNT) / total[own]
        below = np.full(len(grams), 1 / SYMBOLS)
        if self.levels:
            shorter, logs = self.levels[-1][:2]
            below = 10 ** logs[shorter.find(grams & np.uint64((1 << (8 * longest)) - 1))]
        # What the discounts leave over is shared among the other bytes, as the shorter context has them.
        left = DISCOUNT * np.bincount(own, minlength=len(contexts)) / total
        others = np.maximum(1 - np.bincount(own, weights=below, minlength=len(contexts)), 1e-12)
        return ByteModel((*self.levels, (Lookup(grams), np.log10(p), Lookup(contexts), np.log10(left / others))))

    def score(self, grams: np.ndarray) -> np.ndarray:
        """Log10 probability of the last byte of each gram after the bytes before it."""
        out = np.zeros(len(grams))
        at = np.arange(len(grams))
        for k in range(len(self.levels) - 1, -1, -1):
            followers, p, contexts, escape = self.levels[k]
            own = grams[at] & np.uint64((1 << (8 * (k + 1))) - 1)
            found = followers.find(own)
            hit = found >= 0
            out[at[hit]] += p[found[hit]]
            at, own = at[~hit], own[~hit]
            if not len(at):
                return out
            found = contexts.find(own >> np.uint64(8))
            hit = found >= 0
            out[at[hit]] += escape[found[hit]]
        out[at] -= np.log10(SYMBOLS)
        return out


def _tally(keys_of, most: int = 4_000_000):
    """Count 64-bit keys over a whole partition before anything is shuffled."""

    def merged(parts: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
        return _summed(*(np.concatenate(x) for x in zip(*parts)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts: list[tuple[np.ndarray, np.ndarray]] = []
        rows = lambda: pa.RecordBatch.from_arrays([pa.array(parts[0][0].view(np.int64)), pa.array(parts[0][1])], names=["key", "n"])
        for _, texts in text_blocks(batches):
            parts.append(np.unique(keys_of(texts), return_counts=True))
            if sum(len(x) for x, _ in parts) > 2 * len(parts[0][0]) + 500_000:
                parts = [merged(parts)]
                if len(parts[0][0]) > most:
                    yield rows()
                    parts = []
        if parts:
            parts = [merged(parts)]
            yield rows()

    return run


@dataclass
class CommonBytes:
    """What every task knows of the counts: the frequent grams with their log probabilities, and the short contexts."""

    parts: int
    places: Lookup
    logs: np.ndarray
    short: ByteModel

    def dealt(self, grams: np.ndarray, values: np.ndarray, kind: int) -> Iterator[tuple[int, int, bytes, bytes]]:
        """Rows that bring ``grams``, each with its value, to the parts that hold their contexts."""
        part = (mix((grams >> np.uint64(8)) & np.uint64((1 << (8 * NEAR)) - 1)) % np.uint64(self.parts)).astype(np.int32)
        order = np.argsort(part, kind="stable")
        cuts = np.searchsorted(part[order], np.arange(self.parts + 1))
        grams, values = grams[order], values[order]
        for k in np.flatnonzero(cuts[1:] > cuts[:-1]):
            yield int(k), kind, grams[cuts[k] : cuts[k + 1]].tobytes(), values[cuts[k] : cuts[k + 1]].tobytes()


def _dealt_rows(rows) -> pa.RecordBatch:
    kinds = (pa.int32(), pa.int32(), pa.binary(), pa.binary())
    return pa.RecordBatch.from_arrays([pa.array(x, kind) for x, kind in zip(zip(*rows), kinds)], names=["part", "kind", "keys", "values"])


@dataclass
class TrainedBytes:
    """Counts of all bytes with the ``ORDER`` bytes before them (gram, n), and what is common of them."""

    counts: DataFrame
    common: CommonBytes

    def predict(self, asked: DataFrame) -> DataFrame:
        """Log10 probabilities summed by row, (row, score), of the bytes that ``asked`` brings to the parts; a row can occur several times."""
        shared = self.counts.sparkSession.sparkContext.broadcast(self.common)

        def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            held: list[pa.RecordBatch] = []
            for batch in batches:
                held.append(batch)
                if sum(b.num_rows for b in held) > PART_GRAMS:
                    yield _counted(held)
                    held = []
            if sum(b.num_rows for b in held):
                yield _counted(held)

        def _counted(held: list[pa.RecordBatch]) -> pa.RecordBatch:
            grams, n = (np.concatenate([b.column(i).to_numpy() for b in held]) for i in (0, 1))
            return _dealt_rows(shared.value.dealt(grams.view(np.uint64), n, COUNTED))

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            at, counts, model = -1, [], None
            for batch in batches:
                found = []
                for part, kind, keys, values in zip(*batch.columns):
                    if part.as_py() != at:
                        at, counts, model = part.as_py(), [], None
                    keys, values = np.frombuffer(keys.as_buffer(), np.uint64), values.as_buffer()
                    if kind.as_py() == COUNTED:
                        counts.append((keys, np.frombuffer(values, np.int64)))
                    elif kind.as_py() == SETTLED:
                        found.append((keys.view(np.int64), np.frombuffer(values, float)))
                    else:
                        if model is None:
                            model = shared.value.short
                            if counts:
                                model, counts = model.deeper(*_summed(*(np.concatenate(x) for x in zip(*counts))), ORDER), []
                        rows = np.frombuffer(values, np.int64)
                        cuts = np.flatnonzero(np.concatenate([[True], rows[1:] != rows[:-1]]))
                        found.append((rows[cuts], np.add.reduceat(model.score(keys), cuts)))
                if found:
                    yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x)) for x in zip(*found)], names=["row", "score"])

        known = self.counts.select("gram", "n").mapInArrow(counted, DEALT)
        return known.union(asked).repartition("part").sortWithinPartitions("part", "kind").mapInArrow(run, "row long, score double")

    def score(self, grams: np.ndarray) -> np.ndarray:
        """Log10 probability of the last byte of each gram after the bytes before it."""
        asked = self.counts.sparkSession.createDataFrame(list(self.common.dealt(grams, np.arange(len(grams)), ASKED)), DEALT)
        out = np.zeros(len(grams))
        for row, score in self.predict(asked).collect():
            out[row] = score
        return out


def train_byte_model(docs: DataFrame) -> TrainedBytes:
    """Count byte contexts over all texts of ``docs``."""
    grams = docs.select("text").mapInArrow(_tally(lambda texts: byte_grams(texts)[0]), "key long, n long")
    counts = staged(grams.groupBy(F.col("key").alias("gram")).agg(F.sum("n").alias("n")), "byte-grams")
    total, kinds = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    parts = max(16, -(-kinds // PART_GRAMS), -(-total // PART_BYTES))

    def columns(table: DataFrame) -> tuple[np.ndarray, np.ndarray]:
        found = table.toArrow()
        return found[0].to_numpy().view(np.uint64), found[1].to_numpy()

    least = F.col("n") >= total * COMMON_SHARE
    by = lambda key: counts.groupBy(key.alias("key")).agg(F.sum("n").alias("n"))
    common, n = columns(counts.where(least))
    contexts, sums = columns(by(F.shiftrightunsigned("gram", 8)).where(least))
    logs = np.log10((n - DISCOUNT) / sums[Lookup(contexts).find(common >> np.uint64(8))])
    short, times = columns(by(F.col("gram").bitwiseAND((1 << (8 * NEAR)) - 1)))
    model = ByteModel().deeper(*_summed(short, times), NEAR - 1) if total else ByteModel()
    return TrainedBytes(counts, CommonBytes(parts, Lookup(common), logs, model))


def _tokens(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words and, for each text, of its end; and the text of each."""
    words = words_of(texts, SPACES, LOWER)
    return np.concatenate([words.hashes, np.full(len(texts), END_TOKEN, np.uint64)]), np.concatenate([words.text, np.arange(len(texts))])


def word_counts(docs: DataFrame) -> DataFrame:
    """How often each token occurs in ``docs``: (token, n), tokens as 64-bit hashes."""
    counted = docs.select("text").mapInArrow(_tally(lambda texts: _tokens(texts)[0]), "key long, n long")
    return counted.groupBy(F.col("key").alias("token")).agg(F.sum("n").alias("n"))


def score_texts(docs: DataFrame, model: TrainedBytes, counts: DataFrame, id_column: str = "doc_id") -> DataFrame:
    """Score every text by ``model`` and by add-one word frequencies.

    ``counts`` are the training counts of ``word_counts``. Frequent words, of
    which there can be ``1 / FREQUENT_SHARE`` at most, are looked up where the text
    is read; only the others are joined.
    """
    n, kinds = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    common = F.col("n") >= n * FREQUENT_SHARE
    table = counts.where(common).toArrow()
    places, logs = Lookup(table["token"].to_numpy().view(np.uint64)), np.log10(table["n"].to_numpy() + 1.0)
    shared = docs.sparkSession.sparkContext.broadcast((places, logs))
    known_bytes = docs.sparkSession.sparkContext.broadcast(model.common)
    rows = docs.select(F.col(id_column).alias("id"), "text", F.xxhash64(F.col(id_column), "text").alias("row"))

    def by_text(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        places, logs = shared.value
        for batch, texts in text_blocks(batches):
            tokens, text = _tokens(texts)
            at = places.find(tokens)
            known = at >= 0
            columns = [
                np.bincount(text, minlength=len(texts)),
                np.bincount(text[known], minlength=len(texts)),
                np.bincount(text[known], weights=logs[at[known]], minlength=len(texts)),
            ]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(2), *map(pa.array, columns)], names=["id", "row", "n_tokens", "common", "logs"])

    def rare_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        places = shared.value[0]
        for batch, texts in text_blocks(batches):
            tokens, text = _tokens(texts)
            rare = places.find(tokens) < 0
            yield pa.RecordBatch.from_arrays([pa.array(tokens[rare].view(np.int64)), batch.column(2).take(pa.array(text[rare]))], names=["token", "row"])

    def all_bytes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        common = known_bytes.value
        for batch, texts in text_blocks(batches):
            grams, begins = byte_grams(texts)
            row = batch.column(2).to_numpy()
            at = common.places.find(grams)
            rare = np.flatnonzero(at < 0)
            # The last place is a spare one for grams that are not common.
            sums = np.add.reduceat(np.append(common.logs, 0.0)[at], begins[:-1])
            settled = (int(row[0] % common.parts), SETTLED, row.tobytes(), sums.tobytes())
            yield _dealt_rows([settled, *common.dealt(grams[rare], row[np.searchsorted(begins, rare, "right") - 1], ASKED)])

    kind = rows.schema["id"].dataType.simpleString()
    scored = rows.mapInArrow(by_text, f"id {kind}, row long, n_tokens long, common long, logs double")
    rare = rows.mapInArrow(rare_words, "token long, row long").join(counts.where(~common), "token")
    # Rows repeated in full share their rare words and their bytes, hence the division.
    repeated = rows.groupBy("row").agg(F.count("*").alias("times"))
    sums = rare.select("row", F.lit(1).alias("rare"), F.log10(F.col("n") + 1.0).alias("rare_logs"), F.lit(0.0).alias("score"))
    sums = sums.union(model.predict(rows.mapInArrow(all_bytes, DEALT)).select("row", F.lit(0), F.lit(0.0), "score"))
    sums = sums.groupBy("row").agg(*(F.sum(c).alias(c) for c in ("rare", "rare_logs", "score"))).join(repeated, "row")
    return scored.join(sums, "row").select(
        F.col("id").alias(id_column),
        "n_tokens",
        (F.col("common") + (F.col("rare") / F.col("times")).cast("long")).alias("n_known"),
        F.lit(n).cast("long").alias("train_tokens"),
        (F.col("logs") + F.col("rare_logs") / F.col("times") - F.col("n_tokens") * F.log10(F.lit(float(n + kinds + 1)))).alias("base_score"),
        (F.col("score") / F.col("times")).alias("score"),
    )


def held_out(id_column: str) -> Column:
    """Whether a document is kept out of training: one in seven, by the CRC-32 of its id."""
    return F.coalesce(F.crc32(F.col(id_column).cast("string")) % 7 == 2, F.lit(False))


def document_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log probability of every document under a model trained on six in seven of them."""
    docs = read_table(spark, tables_dir, "documents")
    training = docs.where(~held_out("doc_id"))
    counts = staged(word_counts(training), "word-counts")
    scores = score_texts(docs, train_byte_model(training), counts)
    return scores.select("doc_id", held_out("doc_id").alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
