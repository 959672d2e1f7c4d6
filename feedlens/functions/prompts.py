"""Classifier requests: the instruction, the prompt and the call settings.

The prompt holds the label domains and both texts verbatim (no escaping or
truncation); null texts are rendered as empty text. Equal texts give equal
prompts, so equal requests can be classified once.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from feedlens.functions.text import col_, text_or_empty
from feedlens.schemas import ASPECTS, SENTIMENT_TYPES

DEFAULT_MODEL = "gpt-4o"
MAX_TOKENS = 60
TEMPERATURE = 0.0

SYSTEM_INSTRUCTION = "Answer with one valid JSON object and nothing else."

_types = ", ".join(f'"{t}"' for t in SENTIMENT_TYPES)
_aspects = ", ".join(f'"{a}"' for a in ASPECTS)
# %1$s is the chatbot's message, %2$s the user's comment (format_string).
PROMPT_TEMPLATE = (
    "A chatbot's user commented on one of its answers. Label that comment.\n"
    "Give a JSON object with these three fields only:\n"
    '- "sentiment_score": how pleased the user is, as a whole number; -2 is the worst, 0 undecided, 2 the best\n'
    f'- "sentiment_type": what kind of comment it is, out of [{_types}]\n'
    f'- "aspect": what it is mostly about, out of [{_aspects}]\n'
    "\n"
    "Chatbot reply:\n%1$s\n"
    "\n"
    "User comment:\n%2$s\n"
)


def render_prompt(system_message: str | Column, user_comment: str | Column, template: str = PROMPT_TEMPLATE) -> Column:
    """The prompt for one row; ``%`` in the texts is safe because they are arguments."""
    return F.format_string(template, text_or_empty(system_message), text_or_empty(user_comment))


def with_examples(prompt: Column, examples: str | Column) -> Column:
    """Put ``examples``, an array of (user_comment, labels...), before a prompt; without any it stays as it is."""
    shown = F.transform(col_(examples), lambda e: F.concat(F.lit("User comment:\n"), e["user_comment"], F.lit("\nLabels: "), F.to_json(e.dropFields("user_comment")), F.lit("\n\n")))
    lead = F.lit("These comments were labelled earlier. Label alike comments alike.\n\n")
    return F.when(F.size(col_(examples)) > 0, F.concat(lead, F.array_join(shown, ""), prompt)).otherwise(prompt)


# Places in a stored template that a row's texts go to.
_SLOTS = r"\{(?:system_message|user_comment)\}"


def fill_template(template: str | Column, system_message: str | Column, user_comment: str | Column) -> Column:
    """Replace every ``{system_message}`` and ``{user_comment}`` in ``template`` by the row's text, null as empty.

    The template is cut at its slots and put together again around the texts, so
    these stay as they are, whatever slot names or special characters they hold.
    """
    template = col_(template)
    slots = F.regexp_extract_all(template, F.lit(_SLOTS), F.lit(0))
    text = lambda slot: F.when(slot == "{system_message}", text_or_empty(system_message)).when(slot == "{user_comment}", text_or_empty(user_comment)).otherwise("")
    return F.array_join(F.zip_with(F.split(template, _SLOTS, -1), slots, lambda part, slot: F.concat(part, text(slot))), "")


def request_json(prompt: Column, model: str = DEFAULT_MODEL, max_tokens: int = MAX_TOKENS, temperature: float = TEMPERATURE) -> Column:
    """The chat request as JSON: model, settings and the two role/content messages."""
    return F.to_json(
        F.struct(
            F.lit(model).alias("model"),
            F.array(
                F.struct(F.lit("system").alias("role"), F.lit(SYSTEM_INSTRUCTION).alias("content")),
                F.struct(F.lit("user").alias("role"), prompt.alias("content")),
            ).alias("messages"),
            F.lit(temperature).alias("temperature"),
            F.lit(max_tokens).alias("max_tokens"),
        )
    )


def chat_example(system_message: str | Column, user_comment: str | Column, labels: Column) -> Column:
    """A training example as one line of JSON: instruction, prompt, and ``labels`` (a struct) as the answer."""
    turns = [("system", F.lit(SYSTEM_INSTRUCTION)), ("user", render_prompt(system_message, user_comment)), ("assistant", F.to_json(labels))]
    return F.to_json(F.struct(F.array(*[F.struct(F.lit(role).alias("role"), content.alias("content")) for role, content in turns]).alias("messages")))
