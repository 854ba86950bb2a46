"""Column functions of the review summary and report."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SENTIMENTS = ("Very negative", "Negative", "Neutral", "Positive", "Very positive")

# Report colour of each sentiment label; any other label is black.
SENTIMENT_COLORS = {
    "Very negative": "darkred",
    "Negative": "red",
    "Neutral": "black",
    "Positive": "lightgreen",
    "Very positive": "darkgreen",
}

VERDICT_SARCASTIC = "Sarcasm is detected"
VERDICT_NOT_SARCASTIC = "Sarcasm is not detected"


def strip_whitespace(s: Column) -> Column:
    """``s`` without leading and trailing white space (newlines included)."""
    return F.regexp_replace(s, r"^\s+|\s+\z", "")


def first_sentence(text: Column) -> Column:
    """From the first non-white-space character up to and including the
    first run of ``.``, ``!`` or ``?`` followed by white space or the end;
    the whole text if there is none; trimmed."""
    head = F.regexp_extract(text, r"(?s)^\s*(.*?(?:[.!?]+(?:\s|\z)|\z))", 1)
    return strip_whitespace(head)


def detect_sarcasm(rating: Column, sentiment: Column) -> Column:
    """True when a 4 or 5 star review reads negative or a 1 or 2 star review
    reads positive; false otherwise, NULL sentiment included."""
    contradiction = ((rating.isin(4, 5) & sentiment.isin("Negative", "Very negative"))
                     | (rating.isin(1, 2) & sentiment.isin("Positive", "Very positive")))
    return F.coalesce(contradiction, F.lit(False))


def verdict(sarcasm: Column) -> Column:
    return F.when(sarcasm, F.lit(VERDICT_SARCASTIC)).otherwise(F.lit(VERDICT_NOT_SARCASTIC))


def sentiment_color(sentiment: Column) -> Column:
    """Report colour of a sentiment label; unknown or NULL labels are black."""
    expr = F.when(F.lit(False), F.lit(None))
    for label, color in SENTIMENT_COLORS.items():
        expr = expr.when(sentiment == label, F.lit(color))
    return expr.otherwise(F.lit("black"))


def format_entities(entities: Column) -> Column:
    """Entity words as ``[a, b]`` in order, types dropped; ``[]`` if none."""
    words = F.transform(entities, lambda e: e["word"])
    return F.concat(F.lit("["), F.array_join(words, ", "), F.lit("]"))


def html_escape(s: Column) -> Column:
    """Replace ``& < > " '`` by their HTML character references."""
    out = F.replace(s, F.lit("&"), F.lit("&amp;"))
    for char, ref in (("<", "&lt;"), (">", "&gt;"), ('"', "&quot;"), ("'", "&#39;")):
        out = F.replace(out, F.lit(char), F.lit(ref))
    return out


def review_html(link: Column, color: Column, entities: Column, verdict_text: Column) -> Column:
    """The HTML block of one review in its sentiment colour.  Only http(s)
    links become anchors; every text is escaped."""
    safe_link = html_escape(F.coalesce(link, F.lit("")))
    anchor = F.when(
        F.coalesce(link, F.lit("")).rlike(r"(?i)^https?://"),
        F.concat(F.lit('<a href="'), safe_link, F.lit('">'), safe_link, F.lit("</a>\n")),
    ).otherwise(F.concat(safe_link, F.lit("\n")))
    return F.concat(
        F.lit('<div style="color: '), color, F.lit(';">\n<h2>Link:</h2>\n'), anchor,
        F.lit("<p>NamedEntities: "), html_escape(entities), F.lit("</p>\n<p>Sarcasm: "),
        html_escape(verdict_text), F.lit("</p>\n</div>\n<br/>\n"))
