"""Entity-encoded text and markup to readable text, for use inside Python workers."""

from __future__ import annotations

import re

NAMED = {"amp": "&", "lt": "<", "gt": ">", "quot": '"', "apos": "'"}
_REFERENCE = re.compile(r"&(?:(amp|lt|gt|quot|apos)|#0*([0-9]{1,7})|#x0*([0-9A-Fa-f]{1,6}));")
_TAG = re.compile(r"<[^>]*>")
_BLANKS = re.compile(r"[ \t\n\r]+")


def _character(found: re.Match) -> str:
    name, decimal, hexadecimal = found.groups()
    if name:
        return NAMED[name]
    code = int(decimal) if decimal else int(hexadecimal, 16)
    is_character = 0 < code <= 0x10FFFF and not 0xD800 <= code <= 0xDFFF
    return chr(code) if is_character else found.group()


def decode_references(text: str) -> str:
    """Replace character references once: the five of XML and numeric ones; others stay as written."""
    return _REFERENCE.sub(_character, text)


def markup_to_text(text: str) -> str:
    """Text of a piece of markup: tags become spaces, references are decoded, white space is collapsed."""
    return _BLANKS.sub(" ", decode_references(_TAG.sub(" ", text))).strip(" ")
