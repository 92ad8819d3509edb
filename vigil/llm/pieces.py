"""Cutting texts where a byte-level BPE tokenizer with the usual split pattern never joins them.

A cut between a character that is no white space and a following blank, tab or line end changes
no token: no match of the split pattern runs across it, and the pattern looks ahead only.
"""

from __future__ import annotations

import re

SPACES = [c for c in map(chr, range(0x3001)) if c.isspace()]
# White space that no cut may follow: all but blank, tab, line feed and carriage return.
OTHER_SPACE = "".join(c for c in SPACES if c not in " \t\n\r")
PIECE = re.compile(rf"[ \t\n\r]*[^ \t\n\r]+(?:(?<=[{OTHER_SPACE}])[ \t\n\r]+[^ \t\n\r]*)*|[ \t\n\r]+")
# What a text must not hold to be cut before every blank and line feed: white space before one of them.
RUNS = ["\0", *(c + end for c in SPACES for end in " \n")]


def pieces(text: str) -> list[str]:
    """The text in order, cut at safe places; joined, the pieces are the text."""
    if any(run in text for run in RUNS):
        return PIECE.findall(text)
    return text.replace(" ", "\0 ").replace("\n", "\0\n").split("\0")
