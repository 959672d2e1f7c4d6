"""Removal of lines that repeat an earlier line, word for word or nearly so.

A line goes when an earlier one, by document id and line number, has a Jaccard
similarity of at least the threshold on their sets of words; all lines are
compared as they come in. Lines with equal text meet in one aggregation. For the
rest, an exact set-similarity join: the words of a line are ordered by rarity,
and only lines that share one of their rarest words, have fitting lengths and
enough words left after the shared one are compared in full.

Most of a large family of variants already matches the earliest line with one of
the same rare words, or one of a few lines drawn from them. That is tried first.
Lines without such a match are compared with growing shares of the family, and
only those still open are sought among all others, so the work hardly grows with
the square of the family.

Everything runs as DataFrame operations. Words are compared by 64-bit hashes.
Blank lines stay, null texts stay null, and documents without an id keep all
lines. Rows that share an id are expected to share the text.
"""

from __future__ import annotations

import json
import math
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlens.llm.staging import broadcast_if_small, staged
from feedlens.sources.tables import read_table

# Words are counted by hash in so many slots; a shared slot only makes a word look more common.
RARITY_SLOTS = 1 << 18
# Lines of so many words have 128 parity bits instead of 64.
LONG_LINE = 64
# So many of its leading words take a line to the earliest line of its family.
FAMILY_WORDS = 3
# Rarity from which a word can hold a large family together: it occurs 16 times or more.
FAMILY_RARITY = 12
# In families beyond this size, so many lines are drawn to compare all others with.
LARGE_FAMILY, DRAWN_LINES = 1000, 32
# Open lines of families beyond this size are compared with shares of them: at last with one line
# in LAST_SHARE, before that with shares that are each SHARE_GROWTH times smaller than the next.
SHARED_FAMILY, LAST_SHARE, SHARE_GROWTH = 8, 4, 8


@contextmanager
def _plain_case_mapping(spark: SparkSession) -> Iterator[None]:
    """Let ``lower`` use Java's case mapping: Spark's default one spends a minute on tables in every new JVM."""
    setting = "spark.sql.icu.caseMappings.enabled"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "false")
    try:
        yield
    finally:
        spark.conf.set(setting, before)


def line_words(line: Column) -> Column:
    """Hashes of the distinct lower-case words of a line, parted by spaces."""
    hashes = F.transform(F.split(F.lower(line), " "), lambda word: F.xxhash64(word))
    return F.array_remove(F.array_distinct(hashes), F.xxhash64(F.lit("")))


def _lines(docs: DataFrame) -> DataFrame:
    """The lines of ``docs`` (doc, text) that hold more than spaces: doc, line, content."""
    kept = [c for c in docs.columns if c != "text"]
    return docs.select(*kept, F.posexplode(F.split("text", "\n")).alias("line", "content")).where(F.trim("content") != "")


def _by_document(places: DataFrame) -> DataFrame:
    """Gather ``places`` (doc, line) into one short row per document."""
    return broadcast_if_small(staged(places.groupBy("doc").agg(F.collect_set("line").alias("at")), "line-places"))


def _rarity(lines: DataFrame) -> Column:
    """How common the words of each hash slot are, from 0 to 127 on a logarithmic scale, as one constant array."""
    words = lines.select(F.explode(F.split(F.lower("content"), " ")).alias("word"))
    slots = words.groupBy(F.xxhash64("word").bitwiseAND(RARITY_SLOTS - 1).alias("slot")).agg(F.count("*").alias("n"))
    known = {row["slot"]: min(127, int(3 * math.log2(row["n"]))) for row in slots.collect()}
    return F.from_json(F.lit(json.dumps([known.get(slot, 0) for slot in range(RARITY_SLOTS)])), "array<int>")


def _by_rarity(lines: DataFrame, common: Column, threshold: float) -> DataFrame:
    """Per line its number of words, their parity bits (128 for long lines) and the rarest of them, rarest first: doc, line, size, all, half, lead.

    A similar line shares one of the words in ``lead``, however the others differ.
    """
    ranked = lambda code: F.shiftleft(F.get(common, code.bitwiseAND(RARITY_SLOTS - 1).cast("int")).cast("long"), 56).bitwiseOR(code.bitwiseAND((1 << 56) - 1))
    flipped = lambda bits, code: bits.bitwiseXOR(F.call_function("shiftleft", F.lit(1).cast("long"), code.bitwiseAND(63).cast("int")))
    parity = lambda words: F.aggregate(words, F.lit(0).cast("long"), flipped)
    words = lines.select("doc", "line", line_words(F.col("content")).alias("words"))
    size = F.size("words")
    lead = F.slice(F.sort_array(F.transform("words", ranked)), 1, _leading(size, threshold))
    odd = F.when(size >= LONG_LINE, parity(F.filter("words", lambda code: code.bitwiseAND(64) == 0))).otherwise(0)
    return words.select("doc", "line", size.alias("size"), parity("words").alias("all"), odd.alias("half"), lead.alias("lead"))


def _leading(size: Column, share: float) -> Column:
    """How many leading words of a line must hold one that is shared, if at least ``share`` of its words are."""
    return size - F.ceil(size * share - 1e-9).cast("int") + 1


def _entries(lines: DataFrame, most: Column, known: Column) -> DataFrame:
    """One narrow row for each of the first ``most`` leading words of each line: word, doc, at, all, half.

    ``word`` is a 40-bit hash; ``at`` packs line, size, whether the line is known
    to go, and the word's place. Sizes and places beyond their bits count as the
    largest that fits, which only lets more pairs through to the full comparison.
    """
    words = lines.select("doc", "line", "size", "all", "half", known.cast("long").alias("known"), F.posexplode(F.slice("lead", 1, most)).alias("place", "word"))
    line = F.shiftleft(F.col("line").cast("long"), 32)
    size = F.shiftleft(F.least("size", F.lit((1 << 23) - 1)).cast("long"), 9)
    at = line.bitwiseOR(size).bitwiseOR(F.shiftleft("known", 8)).bitwiseOR(F.least("place", F.lit(255)).cast("long"))
    return words.select(F.col("word").bitwiseAND((1 << 40) - 1).alias("word"), "doc", at.alias("at"), "all", "half")


class _Entry:
    """The columns of one side of a join of entries, named by a prefix."""

    columns = ["doc", "at", "all", "half"]

    def __init__(self, side: str):
        self.doc, at, self.all, self.half = (F.col(f"{side}_{c}") for c in self.columns)
        self.line = F.shiftright(at, 32).cast("int")
        self.size = F.shiftright(at, 9).bitwiseAND((1 << 23) - 1).cast("int")
        self.known = F.shiftright(at, 8).bitwiseAND(1) == 1
        self.place = at.bitwiseAND(255).cast("int")
        self.id = F.struct(self.doc.alias("doc"), self.line.alias("line"))

    @classmethod
    def named(cls, entries: DataFrame, side: str) -> DataFrame:
        return entries.select("word", *[F.col(c).alias(f"{side}_{c}") for c in cls.columns])


def _may_match(a: _Entry, b: _Entry, threshold: float) -> Column:
    """Whether lengths fit, enough words follow the shared one in both lines, and their parity bits differ little enough.

    Each word that only one of two lines has flips one bit of all, so the lines
    differ in at least as many words as their bits do. Long lines have half of
    their words counted apart, since 64 bits would tell too few of them from each other.
    """
    rest = F.least(a.size - a.place, b.size - b.place)
    every, half = a.all.bitwiseXOR(b.all), a.half.bitwiseXOR(b.half)
    apart = F.when(F.least(a.size, b.size) >= LONG_LINE, F.bit_count(half) + F.bit_count(every.bitwiseXOR(half))).otherwise(F.bit_count(every))
    fits = F.least(a.size, b.size) >= threshold * F.greatest(a.size, b.size) - 1e-9
    enough = rest >= threshold / (1 + threshold) * (a.size + b.size) - 1e-9
    # The bits rule out most pairs, so they come first.
    return (apart <= (1 - threshold) / (1 + threshold) * (a.size + b.size) + 1e-9) & fits & enough


def _similar(pairs: DataFrame, docs: DataFrame, threshold: float) -> DataFrame:
    """Of candidate ``pairs`` (later, earlier), the later lines that are similar indeed: doc, line."""
    pairs = staged(pairs.distinct(), "line-pairs")
    places = pairs.select("later.*").union(pairs.select("earlier.*"))
    lines = _lines(docs.join(_by_document(places), "doc")).where(F.array_contains("at", F.col("line")))
    lines = staged(lines.select("doc", "line", line_words(F.col("content")).alias("words")), "paired-lines")
    side = lambda name: lines.select(F.struct("doc", "line").alias(name), F.col("words").alias(f"{name}_words"))
    common = F.size(F.array_intersect("later_words", "earlier_words"))
    both = pairs.join(side("later"), "later").join(side("earlier"), "earlier")
    return staged(both.where(common >= threshold * (F.size("later_words") + F.size("earlier_words") - common) - 1e-9).select("later.*").distinct(), "similar-lines")


def repeated_lines(docs: DataFrame, threshold: float = 0.8, id_column: str = "doc_id") -> DataFrame:
    """Lines that an earlier line matches: doc, line (from 0)."""
    with _plain_case_mapping(docs.sparkSession):
        return _repeated_lines(docs, threshold, id_column)


def _repeated_lines(docs: DataFrame, threshold: float, id_column: str) -> DataFrame:
    docs = docs.select(F.col(id_column).alias("doc"), "text").where("doc is not null and text is not null")
    lines = _lines(docs)
    keyed = staged(lines.select("doc", "line", F.xxhash64("content").alias("key"), F.hash("content").alias("more")), "line-keys")
    firsts = keyed.groupBy("key", "more").agg(F.min(F.struct("doc", "line")).alias("first"), F.count("*").alias("n")).where("n > 1")
    copies = staged(keyed.join(firsts, ["key", "more"]).where(F.struct("doc", "line") != F.col("first")).select("doc", "line"), "line-copies")

    unique = _lines(docs.join(_by_document(copies), "doc", "left")).where(F.col("at").isNull() | ~F.array_contains("at", F.col("line")))
    ranked = staged(_by_rarity(unique, _rarity(unique), threshold), "rare-words")
    a, b = _Entry("a"), _Entry("b")

    # Variants differ by rare words and share the more common of their leading ones.
    shared = ranked.withColumn("lead", F.filter("lead", lambda word: F.shiftright(word, 56) >= FAMILY_RARITY))
    shared = shared.withColumn("lead", F.array_distinct(F.concat(F.slice("lead", 1, 1), F.slice("lead", F.greatest(F.size("lead") - FAMILY_WORDS + 2, F.lit(1)), FAMILY_WORDS - 1))))
    family = _Entry.named(_entries(shared, F.lit(FAMILY_WORDS), F.lit(False)), "a")
    first = F.struct("a_doc", "a_at", "a_all", "a_half")
    earliest = family.groupBy("word").agg(F.min(first).alias("first"), F.count("*").alias("n")).where("n > 1")
    earliest = staged(earliest, "family-heads")
    heads = earliest.select("word", *[F.col(f"first.a_{c}").alias(f"b_{c}") for c in _Entry.columns])
    tried = family.join(heads, "word").where(_may_match(a, b, threshold) & (a.id > b.id))

    large = family.join(broadcast_if_small(earliest.where(F.col("n") > LARGE_FAMILY).select("word")), "word")
    drawn = large.groupBy("word").agg(F.array(*[F.min(F.struct(F.xxhash64("a_doc", "a_at", F.lit(k)).alias("draw"), first.alias("line"))) for k in range(DRAWN_LINES)]).alias("drawn"))
    drawn = drawn.select("word", F.explode("drawn.line").alias("line")).select("word", *[F.col(f"line.a_{c}").alias(f"b_{c}") for c in _Entry.columns])
    met = large.join(broadcast_if_small(staged(drawn.distinct(), "drawn-lines")), "word").where(_may_match(a, b, threshold) & (a.id != b.id))
    pairs = tried.select(a.id.alias("later"), b.id.alias("earlier")).union(met.select(F.greatest(a.id, b.id), F.least(a.id, b.id)))
    matched = _similar(pairs, docs, threshold)
    matched = _matched_in_shares(ranked, matched, docs, threshold)

    # Both sides are the same entries, which are shuffled once.
    known = ranked.join(broadcast_if_small(matched.withColumn("known", F.lit(True))), ["doc", "line"], "left")
    entries = _entries(known, F.size("lead"), F.col("known").isNotNull())
    # The shorter line of a pair shares more of its words, so fewer of them need to be looked up.
    shorter = ((a.size < b.size) | ((a.size == b.size) & (a.id < b.id))) & (a.place < _leading(a.size, 2 * threshold / (1 + threshold)))
    open_pair = ~F.when(a.id > b.id, a.known).otherwise(b.known)
    rest = _Entry.named(entries, "a").join(_Entry.named(entries, "b"), "word").where(_may_match(a, b, threshold) & shorter & open_pair)
    gone = _similar(rest.select(F.greatest(a.id, b.id).alias("later"), F.least(a.id, b.id).alias("earlier")), docs, threshold)
    return copies.union(matched).union(gone)


def _matched_in_shares(ranked: DataFrame, matched: DataFrame, docs: DataFrame, threshold: float) -> DataFrame:
    """``matched`` and further lines of ``ranked`` with an earlier match in a family of variants.

    A line with many matches meets one in a small share of its family already, so
    each round makes few pairs per line, however large the family is. Words that
    are just common hold no family of variants together: few of their lines have
    matched so far.
    """
    a, b = _Entry("a"), _Entry("b")
    is_line = lambda entry: (entry.doc == F.col("doc")) & (entry.line == F.col("line"))
    common = F.filter("lead", lambda word: F.shiftright(word, 56) >= int(3 * math.log2(SHARED_FAMILY)))
    shared = _Entry.named(_entries(ranked.withColumn("lead", common), F.size("lead"), F.lit(False)), "a")
    found = shared.join(broadcast_if_small(matched), is_line(a), "left").groupBy("word").agg(F.count("*").alias("n"), F.count("doc").alias("known"))
    variants = staged(found.where((F.col("n") > SHARED_FAMILY) & (F.col("known") * SHARE_GROWTH >= F.col("n"))), "variant-words")
    largest = variants.agg(F.max("n")).first()[0]
    if largest is None:
        return matched
    shares = [LAST_SHARE]
    while shares[-1] * SHARE_GROWTH * SHARED_FAMILY <= largest:
        shares.append(shares[-1] * SHARE_GROWTH)
    family = staged(shared.join(broadcast_if_small(variants.select("word")), "word", "left_semi"), "variant-lines")
    for one_in in reversed(shares):
        still_open = family.join(broadcast_if_small(matched), is_line(a), "left_anti")
        share = family.where(F.pmod(F.xxhash64(a.doc, a.line), F.lit(one_in)) == 0).withColumnsRenamed({f"a_{c}": f"b_{c}" for c in _Entry.columns})
        met = still_open.join(share, "word").where(_may_match(a, b, threshold) & (a.id > b.id))
        matched = matched.union(_similar(met.select(a.id.alias("later"), b.id.alias("earlier")), docs, threshold))
    return matched


def drop_repeated_lines(docs: DataFrame, threshold: float = 0.8, id_column: str = "doc_id") -> DataFrame:
    """``docs`` with matched lines taken out of ``text``; all other columns stay as they are."""
    gone = _by_document(repeated_lines(docs, threshold, id_column)).withColumnsRenamed({"doc": "_doc", "at": "_gone"})
    kept = F.array_join(F.filter(F.split("text", "\n"), lambda line, at: ~F.array_contains("_gone", at)), "\n")
    joined = docs.join(gone, F.col(id_column) == F.col("_doc"), "left")
    return joined.select(*[F.when(F.col("_gone").isNull(), F.col("text")).otherwise(kept).alias("text") if c == "text" else F.col(f"`{c}`") for c in docs.columns])


def documents_without_repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the lines that an earlier document or line already has."""
    return drop_repeated_lines(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
