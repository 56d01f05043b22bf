"""Character-by-character reference CSV parser, used to verify the library's reader."""

import re
from typing import NamedTuple


class Record(NamedTuple):
    line_no: int
    line_count: int
    is_broken: bool
    cells: list[str | None]


def parse_reference_csv(text: str) -> tuple[bool, list[Record]]:
    """Return whether the text's quoting is valid, along with the parsed records."""
    tokens = re.findall(r"(?s)\r\n|.", text.removeprefix("\N{BYTE ORDER MARK}"))
    records = _parse_records(tokens, across_lines=True)
    if any(record.is_broken for record in records):
        return False, _parse_records(tokens, across_lines=False)
    return True, records


def _parse_records(tokens: list[str], across_lines: bool) -> list[Record]:
    terminators = ("\n", "\r", "\r\n", None)
    pos = 0
    line_no = 1
    records = []
    tokens = [*tokens, None, None]
    while tokens[pos] is not None:
        record_start, cells, is_broken = pos, [], False
        while not cells or tokens[pos - 1] == ",":
            cell_start, value = pos, None
            if tokens[pos] == '"':
                pos, value = pos + 1, ""
                while tokens[pos] not in ((None,) if across_lines else terminators):
                    if tokens[pos] == '"' and tokens[pos + 1] != '"':
                        break
                    value = value + tokens[pos]
                    pos = pos + 1 + (tokens[pos] == '"')
                is_closed = tokens[pos] == '"'
                pos += is_closed
                is_broken |= not is_closed or tokens[pos] not in (",", *terminators)
            while tokens[pos] not in (",", *terminators):
                pos, value = pos + 1, None
            cells.append(
                ("".join(tokens[cell_start:pos]) if value is None else value) or None
            )
            pos += 1
        record_tokens = tokens[record_start : pos - 1]
        line_count = 1 + sum(token in terminators for token in record_tokens)
        if "".join(record_tokens).strip(" "):
            records.append(Record(line_no, line_count, is_broken, cells))
        line_no += line_count
    return records
