"""The offline keyword classifier.

It stands in for the hosted model in checks and offline runs. It reads only
the comment, lower-cased (null as empty), and the first rule whose keyword is
a substring wins. The same rules exist as a JVM-side ``CASE`` expression for
labelling whole tables and as a Python function that writes a JSON reply, so
that the classifier path (requests, retries, reply parsing) can be exercised
end to end without a network.
"""

from __future__ import annotations

import json

from pyspark.sql import Column
from pyspark.sql import functions as F

from feedlens.functions.text import col_

# Keyword rules in priority order: (keywords, score, sentiment type, aspect).
KEYWORD_RULES = [
    (("terrible", "made up"), -2, "complaint", "response_quality"),
    (("please",), 1, "suggestion", "completeness"),
    (("cut off",), -1, "complaint", "completeness"),
    (("slow",), -1, "complaint", "speed_or_timing"),
    (("button", "broken"), -1, "complaint", "interface_or_functionality"),
    (("excellent", "thank", "helpful"), 2, "compliment", "praise"),
]
# Label when no rule matches.
DEFAULT_LABEL = (0, "neutral", "response_quality")


def keyword_label(comment: str | Column) -> Column:
    """Struct(sentiment_score long, sentiment_type, aspect) from the keyword rules."""
    text = F.lower(F.coalesce(col_(comment), F.lit("")))
    score = sentiment_type = aspect = None
    for words, rule_score, rule_type, rule_aspect in KEYWORD_RULES:
        cond = None
        for word in words:
            hit = text.contains(word)
            cond = hit if cond is None else (cond | hit)
        if score is None:
            score, sentiment_type, aspect = (
                F.when(cond, F.lit(rule_score)),
                F.when(cond, F.lit(rule_type)),
                F.when(cond, F.lit(rule_aspect)),
            )
        else:
            score = score.when(cond, F.lit(rule_score))
            sentiment_type = sentiment_type.when(cond, F.lit(rule_type))
            aspect = aspect.when(cond, F.lit(rule_aspect))
    default_score, default_type, default_aspect = DEFAULT_LABEL
    return F.struct(
        score.otherwise(F.lit(default_score)).cast("long").alias("sentiment_score"),
        sentiment_type.otherwise(F.lit(default_type)).alias("sentiment_type"),
        aspect.otherwise(F.lit(default_aspect)).alias("aspect"),
    )


def keyword_label_py(comment: str | None) -> tuple[int, str, str]:
    """The same rules for one comment, in Python."""
    text = (comment or "").lower()
    for words, rule_score, rule_type, rule_aspect in KEYWORD_RULES:
        if any(word in text for word in words):
            return rule_score, rule_type, rule_aspect
    return DEFAULT_LABEL


def keyword_reply(request: str, system_message: str, user_comment: str) -> str:
    """A classifier reply (bare JSON) for one request, from the keyword rules."""
    score, sentiment_type, aspect = keyword_label_py(user_comment)
    return json.dumps({"sentiment_score": score, "sentiment_type": sentiment_type, "aspect": aspect})


def sql_case(comment_sql: str) -> str:
    """The rules as a SQL CASE over ``lower(coalesce(comment, ''))``; returns (score, type, aspect) CASEs."""
    text = f"lower(coalesce({comment_sql}, ''))"

    def case(index: int) -> str:
        parts = []
        for words, *label in KEYWORD_RULES:
            cond = " OR ".join(f"contains({text}, '{w}')" for w in words)
            value = label[index]
            parts.append(f"WHEN {cond} THEN " + (str(value) if index == 0 else f"'{value}'"))
        default = DEFAULT_LABEL[index]
        return "CASE " + " ".join(parts) + " ELSE " + (str(default) if index == 0 else f"'{default}'") + " END"

    return case(0), case(1), case(2)
