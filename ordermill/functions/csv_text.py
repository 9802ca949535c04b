"""Reading CSV text: where a quoted field is still open, and the fields of whole records.

Lines end in LF or CRLF; a bare CR is part of its field. A field that starts with a double quote may
hold commas, line ends and doubled quotes; a quote elsewhere in a field is an ordinary character.
"""

from __future__ import annotations

import csv
from collections.abc import Iterable, Iterator

BOM = "﻿"
# The csv module takes a bare CR for a line end. This stands in for it; no decoded text can hold it.
_CR = "\udc0d"

# An unclosed quote may run to the end of the file; let such a field be any length.
csv.field_size_limit(2**62)


def open_after(line: str, is_open: bool) -> bool:
    """Whether a quoted field is open at the end of a line, given whether one is at its start."""
    at = 0
    while True:
        if not is_open:
            if not line.startswith('"', at):
                at = line.find(",", at) + 1
                if not at:
                    return False
                continue
            at += 1
        at = line.find('"', at) + 1
        if not at:
            return True
        is_open = line.startswith('"', at)  # a doubled quote means one quote
        if is_open:
            at += 1
        else:
            at = line.find(",", at) + 1
            if not at:
                return False


def record_text(lines: list[str]) -> str:
    """One record from its lines; a CR before the last line end isn't part of it, unless the text ends in an open quote."""
    text = "\n".join(lines)
    return text.removesuffix("\r") if text.endswith("\r") and not open_after(text, False) else text


def parse_records(records: Iterable[str]) -> Iterator[list[str]]:
    """The fields of each record, given without its line end. Only the last record may end in an open quote."""
    for fields in csv.reader(r.replace("\r", _CR) for r in records):
        yield [f.replace(_CR, "\r") for f in fields]


def split_text(text: str) -> Iterator[str]:
    """The records of a whole CSV text, header included, without line ends; blank lines are left out.
    A quote that is never closed makes the rest of the text one record."""
    held: list[str] = []
    for line in text.removeprefix(BOM).split("\n"):
        if not held and line in ("", "\r"):
            continue
        is_open = open_after(line, bool(held))
        held.append(line)
        if not is_open:
            yield record_text(held)
            held = []
    if held:
        yield "\n".join(held)
