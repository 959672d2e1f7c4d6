"""Sets of words that share most of their members, the groups that such pairs link, and the sets nearest to others.

An exact set-similarity join: sets at least ``threshold`` alike must share one of
their few rarest words, so only sets that do so meet, and common words bring
nothing together. Everything is joins and aggregations.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedlens.session import staged


def similar_pairs(sets: DataFrame, threshold: float) -> DataFrame:
    """Pairs (a, b), a < b, of ``sets`` (id, words) whose shared words are at least ``threshold`` of all their words.

    ``words`` holds no repeats and ids are distinct; an empty set is like nothing.
    """
    sets = sets.where(F.size("words") > 0).withColumn("n", F.size("words"))
    words = sets.select("id", "n", F.explode("words").alias("word"))
    common = words.groupBy("word").agg(F.count("*").alias("sets"))
    ranked = words.join(common, "word").groupBy("id", "n").agg(F.array_sort(F.collect_list(F.struct("sets", "word"))).alias("ranked"))
    # A little slack, so that rounding drops no word that counts.
    needed = F.ceil(F.col("n") * threshold - 1e-9).cast("int")
    heads = ranked.select("id", "n", F.explode(F.slice("ranked", F.lit(1), F.col("n") - needed + 1)).alias("head")).select("id", "n", "head.word")
    one, other = heads.toDF("a", "n_a", "word"), heads.toDF("b", "n_b", "word")
    close = (F.col("a") < F.col("b")) & (F.least("n_a", "n_b") >= F.greatest("n_a", "n_b") * threshold - 1e-9)
    met = one.join(other, "word").where(close).select("a", "b").distinct()
    full = met.join(sets.select(F.col("id").alias("a"), F.col("words").alias("words_a")), "a").join(sets.select(F.col("id").alias("b"), F.col("words").alias("words_b")), "b")
    shared = F.size(F.array_intersect("words_a", "words_b"))
    return full.where(shared / (F.size("words_a") + F.size("words_b") - shared) >= threshold).select("a", "b")


def _rarest_first(rows: DataFrame, common: DataFrame, key: str) -> DataFrame:
    """``rows`` (key, words) with the words ordered by how many sets hold them, those in none first, and their number."""
    words = rows.select(key, F.explode("words").alias("word")).join(common, "word", "left")
    order = F.array_sort(F.collect_list(F.struct(F.coalesce("sets", F.lit(0)).alias("sets"), "word")))
    return words.groupBy(key).agg(order["word"].alias("words")).withColumn("n", F.size("words"))


def _heads(rows: DataFrame, key: str, needed: Column) -> DataFrame:
    """One row per word of which one at least is shared by any two sets with ``needed`` words in common."""
    head = F.slice("words", F.lit(1), F.greatest(F.col("n") - needed + 1, F.lit(0)))
    return rows.select(F.struct(key, "words", "n").alias(key), F.explode(head).alias("word"))


def nearest_sets(queries: DataFrame, sets: DataFrame, k: int, tiers: tuple[float, ...] = (0.6, 0.3)) -> DataFrame:
    """For each of ``queries`` (id, words), the ``k`` of ``sets`` (name, words) most alike: (id, nearest).

    ``nearest`` lists (similarity, name), best first, ties by ``name``, which may be
    of any type that has an order. Words hold no repeats; ids and names are distinct.
    Queries that share no word with any set are left out.

    The result is exact without comparing all that share a common word. Each
    tier looks for sets at least that similar, which must share a rare word, and
    settles the queries that find ``k``. For the few left over, sets with two
    shared words meet without either one's most common word; of those that
    share a single word, only the ``k`` smallest with that word can matter.
    """
    common = sets.select(F.explode("words").alias("word")).groupBy("word").agg(F.count("*").alias("sets"))
    common = staged(common, "word-counts")
    sets = staged(_rarest_first(sets, common, "name"), "ranked-sets")
    left = staged(_rarest_first(queries, common, "id"), "ranked-queries")

    shared = F.array_intersect("id.words", "name.words")
    similarity = F.size("shared") / (F.col("id.n") + F.col("name.n") - F.size("shared"))

    def best(met: DataFrame) -> DataFrame:
        found = met.select("id.id", "similarity", "name.name")
        order = Window.partitionBy("id").orderBy(F.desc("similarity"), "name")
        top = found.withColumn("place", F.row_number().over(order)).where(F.col("place") <= k)
        listed = F.array_sort(F.collect_list(F.struct("place", "similarity", "name")))
        return top.groupBy("id").agg(F.transform(listed, lambda x: F.struct(x["similarity"].alias("similarity"), x["name"].alias("name"))).alias("nearest"))

    def meet(needed: Column) -> DataFrame:
        # Both sides have the same order, so each pair is kept at its first shared word only.
        met = _heads(left, "id", needed).join(_heads(sets, "name", needed), "word").withColumn("shared", shared)
        return met.where(F.get("shared", F.lit(0)) == F.col("word")).withColumn("similarity", similarity)

    settled = []
    for least in tiers:
        # A little slack, so that rounding drops no word that counts.
        near = meet(F.ceil(F.col("n") * least - 1e-9).cast("int")).where(F.col("similarity") >= least)
        found = staged(best(near).where(F.size("nearest") == k), "nearest-sets")
        settled.append(found)
        left = staged(left.join(found, "id", "left_anti"), "queries-left")

    smallest = Window.partitionBy("word").orderBy("name.n", "name.name")
    few = _heads(sets, "name", F.lit(1)).withColumn("place", F.row_number().over(smallest)).where(F.col("place") <= k).drop("place")
    single = _heads(left, "id", F.lit(1)).join(few, "word").withColumn("shared", shared).where(F.size("shared") == 1).withColumn("similarity", similarity)
    found = best(meet(F.lit(2)).where(F.size("shared") > 1).unionByName(single))
    for part in settled:
        found = found.unionByName(part)
    return found


def components(edges: DataFrame, most_rounds: int = 100) -> DataFrame:
    """Connected components of ``edges`` (a, b): one row per node with the smallest id of its component.

    Each round takes over the smallest label among the neighbours and then the
    label of that label, so long chains shrink by half each time.
    """
    both = staged(edges.where("a <> b").select("a", "b").union(edges.where("a <> b").select("b", "a")).distinct(), "edges")
    labels = staged(both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("low")).select("node", F.least("node", "low").alias("label")), "labels")
    for _ in range(most_rounds):
        near = both.join(labels, both.b == labels.node).groupBy("a").agg(F.min("label").alias("near"))
        best = labels.join(near, labels.node == near.a).select("node", "label", F.least("label", "near").alias("best"))
        jump = labels.select(F.col("node").alias("at"), F.col("label").alias("far"))
        new = staged(best.join(jump, best.best == jump["at"]).select("node", F.least("best", "far").alias("label"), (F.least("best", "far") < F.col("label")).alias("moved")), "labels")
        labels = new.select("node", "label")
        if new.where("moved").isEmpty():
            return labels
    raise RuntimeError(f"components did not settle within {most_rounds} rounds")
