"""Validate that a narrator's reply is grounded in the supplied facts.

A reply cites a fact with a ``{name}`` placeholder, which expands to both its label and value. The narrator selects and
orders facts, but may join them only with punctuation and ``CONNECTIVES``, which express no negation, opinion or cause.
"""

import re
from collections.abc import Mapping

WORD_LIMIT = 180
PLACEHOLDER = re.compile(r"\{(\w+)}")
AMOUNT_SYMBOLS = "$€£¥%{}"
PUNCTUATION = ".,;: \n"
# List longer connectives before their prefixes so that the regex matches them first.
CONNECTIVES = (
    *("at the same time", "in addition", "in detail", "in", "for"),
    *(
        "and",
        "also",
        "while",
        "meanwhile",
        "separately",
        "overall",
        "first",
        "next",
        "finally",
    ),
)
CONNECTIVE_PATTERN = re.compile(rf"\b(?:{'|'.join(CONNECTIVES)})\b", re.IGNORECASE)


def ground_reply(
    reply: str | None, facts: Mapping[str, str]
) -> tuple[str | None, str | None]:
    """Validate a reply and substitute its placeholders. Return ``(answer, None)``, or ``(None, reason)`` if invalid."""
    if not reply:
        return None, "narrator_failed"
    cited = PLACEHOLDER.findall(reply)
    free_text = CONNECTIVE_PATTERN.sub("", PLACEHOLDER.sub(" ", reply)).strip(
        PUNCTUATION
    )
    if not set(cited) <= facts.keys() or any(
        char.isnumeric() or char in AMOUNT_SYMBOLS for char in free_text
    ):
        return None, "unsupported_figure"
    if free_text or not cited:
        return None, "unsupported_claim"
    answer = PLACEHOLDER.sub(lambda match: facts[match[1]], reply)
    return (answer, None) if len(answer.split()) < WORD_LIMIT else (None, "too_long")
