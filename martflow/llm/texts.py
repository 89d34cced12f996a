"""Word and line splitting shared by the corpus jobs, as DataFrame expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: A word is a run of characters other than the six ASCII white-space characters.
WORD = r"[^\x20\x09-\x0D]+"
#: Tags that start a new line of a page.
BLOCK_TAG = (r"(?i)</?(?:address|article|aside|blockquote|body|br|caption|dd|div|dl|dt|figcaption|figure|footer|form|h[1-6]"
             r"|head|header|hr|html|li|main|nav|ol|option|p|pre|section|table|td|th|title|tr|ul)\b[^>]*>")
#: Decoded in this order, the ampersand last.
ENTITIES = {"nbsp": " ", "copy": "©", "middot": "·", "quot": '"', "#39": "'", "apos": "'", "lt": "<", "gt": ">", "amp": "&"}


def words(text: Column) -> Column:
    """All words of a text in order; none for a null text."""
    return F.coalesce(F.regexp_extract_all(text, F.lit(WORD), F.lit(0)), F.array().cast("array<string>"))


def count_words(text: Column) -> Column:
    """Number of words, 0 for a null text."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("bigint")


def lines(text: Column) -> Column:
    """The text cut at line feeds; none for a null text."""
    return F.coalesce(F.split(text, "\n", -1), F.array().cast("array<string>"))


def page_text(html: Column) -> Column:
    """The visible text of an HTML page, one line per block; null for a null page.

    Comments, scripts and styles go.  The entities below are decoded, others stay as written.
    """
    seen = F.regexp_replace(html, r"(?is)<!--.*?-->|<(script|style)\b.*?</\1\s*>", " ")
    blocks = F.regexp_replace(F.regexp_replace(seen, r"\s+", " "), BLOCK_TAG, "\n")
    text = F.regexp_replace(blocks, r"</?[A-Za-z!?][^>]*>", "")
    for name, sign in ENTITIES.items():
        text = F.replace(text, F.lit(f"&{name};"), F.lit(sign))
    return F.regexp_replace(F.regexp_replace(text, r" *\n[ \n]*", "\n"), r"^\s+|\s+$", "")
