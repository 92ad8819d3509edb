"""Recognising documents that are a known licence text, by digests of canonical texts."""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Spellings that licence texts use for the same word, as they read without punctuation, and the one they become.
SPELLINGS = {
    "licence": "license", "licenced": "licensed", "sub license": "sublicense", "sub licence": "sublicense",
    "non infringement": "noninfringement", "merchantibility": "merchantability", "organisation": "organization",
    "favour": "favor", "honour": "honor", "fulfil": "fulfill", "judgement": "judgment", "acknowledgement": "acknowledgment",
    "copyright owner": "copyright holder", "per cent": "percent", "whilst": "while", "wilful": "willful",
}


# First words of licences and of the notices that they propose: where a copyright notice before them ends.
OPENINGS = (
    "permission is hereby granted", "permission to use copy modify", "redistribution and use in source and binary forms",
    "this software is provided as is without any express", "apache license version", "licensed under the apache license",
    "gnu general public license version", "gnu lesser general public license version", "gnu library general public license version",
    "this program is free software", "this library is free software", "mozilla public license version",
    "gnu free documentation license version", "creative commons legal code", "the artistic license preamble",
    "this is free and unencumbered software", "everyone is permitted to copy and distribute verbatim copies",
)
OPENING = "(?:" + "|".join(OPENINGS) + r")\b"
# Each of these first words has one of these in it; texts without any are not searched.
TELLING = ("permission", "redistribution", "software", "apache", "gnu", "mozilla", "creative", "artistic", "verbatim", "unencumbered")
# Headings are left out: licences are published with different ones, or with none.
HEADING = (r"(?:boost software license version 1 0 august 17th 2003 |(?:(?:the|mit|expat|x11|isc|zlib|bsd|0bsd|new|modified|revised|simplified|free|zero|"
           r"2|3|two|three|clause|license|licence) ){1,9}+)")
START = rf"\b{HEADING}?{OPENING}"
OPENING_IN_TEXT = r"\b" + OPENING.replace(" ", r"[^\p{L}\p{N}]++")
# A line that is a notice, of some 300 characters at most: "copyright" or its sign, then a sign, a year or a place for one.
NOTICE = r"[^\p{L}\p{N}(©\n]*(?:copyright[ \t]*(?:\(c\)|©|[\[<{]?(?:\d{4}|yyyy|year))|(?:\(c\)|©)[ \t]*(?:copyright|\d{4}))[^\n]{0,300}+"
# A line that is a notice, when the next line with anything in it is one too: the last notice of a list stays, and what follows it.
NOTICE_BEGINS = r"[^\p{L}\p{N}(©\n]*+(?:copyright[ \t]*(?:\(c\)|©|[\[<{]?(?:\d{4}|yyyy|year))|(?:\(c\)|©)[ \t]*(?:copyright|\d{4}))"
LISTED_NOTICE = rf"(?m)^{NOTICE_BEGINS}[^\n]*+\n(?=\s*+{NOTICE_BEGINS})"
# Words that follow "copyright" within licences, not in notices.
WITHIN = "notice|notices|holder|holders|license|licenses|law|laws|statement|statements|interest|interests|disclaimer|and|or|on|in|to|is|as|the above"


def _may_begin(text: Column) -> Column:
    """Whether first words of a licence can be in the text."""
    return reduce(or_, (F.contains(text, F.lit(word)) for word in TELLING))


def canonical_text(text: Column) -> Column:
    """Lower case, no copyright notices or headings, words parted by single blanks and in one spelling each.

    A notice before a licence ends where the licence begins, also within a line.  Other notices are lines at the
    end of the text and, in texts without the first words of a licence, at its beginning, and lines that say "all
    rights reserved".  Line breaks within a licence make no difference.
    """
    own = F.lower(text)
    own = F.when(F.contains(own, F.lit("copyright")) | F.contains(own, F.lit("(c)")) | F.contains(own, F.lit("©")), F.regexp_replace(own, LISTED_NOTICE, "")).otherwise(own)
    lines = F.regexp_replace(own, rf"\A(?:\s*+{NOTICE}(?:\n|\z)){{1,100}}|(?m:^[^\n]{{0,200}}all rights reserved[^\n]*$)", " ")
    own = F.when(_may_begin(own) & own.rlike(OPENING_IN_TEXT), own).otherwise(lines)
    own = F.regexp_replace(own, rf"(?:\n{NOTICE}\s*+){{1,100}}\z", " ")
    own = F.regexp_replace(own, r"\(c\)|©", " copyright ")
    own = F.concat(F.lit(" "), F.regexp_replace(own, r"[^\p{L}\p{N}]+", "  "), F.lit(" "))
    for spelling, common in SPELLINGS.items():
        own = F.replace(own, F.lit(f" {spelling.replace(' ', '  ')} "), F.lit(f" {common.replace(' ', '  ')} "))
    own = F.trim(F.replace(own, F.lit("  "), F.lit(" ")))
    notice = rf"\b{HEADING}?copyright (?!(?:{WITHIN})\b)(?:[^ ]++ ){{0,100}}?(?={START})"
    holder = r"(?<=\bneither the name of )(?:[^ ]++ ){1,20}?(?=nor the names of)"
    unwanted = rf"{notice}|\b{HEADING}(?={OPENING})|{holder}"
    # An array of one text, so that the text is computed once.
    return F.transform(F.array(own), lambda text: F.when(_may_begin(text), F.regexp_replace(text, unwanted, "")).otherwise(text))[0]


def text_digest(text: Column) -> Column:
    """SHA-256 of the canonical text, null where nothing is left of it."""
    # An array of one text, so that the canonical text is computed once.
    return F.transform(F.array(canonical_text(text)), lambda own: F.when(own != "", F.sha2(own, 256)))[0]


def recognise_licences(docs: DataFrame, licences: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                       name_col: str = "licence", licence_text_col: str = "text") -> DataFrame:
    """Per row of `docs`: id, `digest` of the canonical text, and `licence`, the known licence that
    the entire text is, else null.

    Licences with the same canonical text go by the first name.  Null texts, and texts without a
    letter or digit, have no digest.  Every row gives one row; only digests are shuffled.
    """
    known = (licences.select(text_digest(F.col(licence_text_col)).alias("digest"), F.col(name_col).alias("licence"))
             .dropna().groupBy("digest").agg(F.min("licence").alias("licence")))
    rows = docs.select(F.col(id_col), text_digest(F.col(text_col)).alias("digest"))
    return rows.join(known, "digest", "left").select(id_col, "digest", "licence")
