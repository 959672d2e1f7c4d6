"""Words of a comment and the language they point to.

Words are the runs of letters in the comment's normal form (composed accents,
lower case), taken as a set: case, order, repetition and punctuation don't count.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedlens.functions.normalize import normalize_comment
from feedlens.functions.text import col_

UNKNOWN_LANGUAGE = "unknown"
MOST_WORDS = 20_000


def comment_words(comment: str | Column) -> Column:
    """The distinct words of a comment, sorted; null for a null comment."""
    return F.array_sort(F.array_distinct(F.regexp_extract_all(normalize_comment(col_(comment)), F.lit(r"[\p{L}\p{M}]+"), F.lit(0))))


def language_vocabulary(language_words: DataFrame) -> dict[str, list[str]]:
    """Everyday words by language, from a hand-kept table (word, language) of at most ``MOST_WORDS`` rows."""
    rows = language_words.select("language", "word").limit(MOST_WORDS + 1).collect()
    if len(rows) > MOST_WORDS:
        raise ValueError(f"a word list for telling languages apart may have {MOST_WORDS} words at most")
    found: dict[str, list[str]] = {}
    for row in sorted(rows):
        found.setdefault(row["language"], []).append(row["word"])
    return found


def language_of(words: str | Column, vocabulary: dict[str, list[str]]) -> Column:
    """The language that most of the words belong to; ``unknown`` if none or several do."""
    if not vocabulary:
        return F.lit(UNKNOWN_LANGUAGE)
    hits = F.array(*[F.struct(F.size(F.array_intersect(col_(words), F.array(*map(F.lit, known)))).alias("n"), F.lit(language).alias("language")) for language, known in vocabulary.items()])
    # Sorted by number, so the last one leads; it must lead alone.
    ranked = F.transform(F.array(F.array_sort(hits)), lambda r: F.struct(F.get(r, F.size(r) - 1).alias("first"), F.get(r, F.size(r) - 2)["n"].alias("next")))[0]
    alone = (ranked["first"]["n"] > 0) & (ranked["first"]["n"] > F.coalesce(ranked["next"], F.lit(0)))
    return F.when(alone, ranked["first"]["language"]).otherwise(UNKNOWN_LANGUAGE)
