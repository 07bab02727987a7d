"""Page texts of a PDF file, as an extractor for ``strata.sources.documents.extract_with``.

Covers files with a cross-reference table, plain or Flate-compressed content
streams and WinAnsi text, such as typesetters write.  Encrypted files and
object streams are refused with an error, as are damaged files.
"""

from __future__ import annotations

import re
import zlib
from typing import NamedTuple

_TOKEN = re.compile(rb"(?:[\0\s]|%[^\r\n]*)*(<<|>>|[\[\]()]|<[0-9A-Fa-f\s]*>|/?[^\0\s()<>\[\]{}/%]+|/)")
_STRING_PART = re.compile(rb"[^()\\]+|\\([0-7]{1,3}|\r\n|.)|[()]", re.S)
_ESCAPES = {b"n": b"\n", b"r": b"\r", b"t": b"\t", b"b": b"\b", b"f": b"\f", b"\n": b"", b"\r": b"", b"\r\n": b""}


class Ref(NamedTuple):
    number: int


class Shown(bytes):
    """A string operand, apart from operators and names."""


def _literal(data: bytes, at: int) -> tuple[Shown, int]:
    """The string whose opening parenthesis ends at ``at``, and where it ends."""
    out, depth = [], 1
    while depth:
        m = _STRING_PART.match(data, at)
        if m is None:
            raise ValueError("unterminated string")
        at, part, escape = m.end(), m.group(), m.group(1)
        if escape is not None:
            part = bytes([int(escape, 8) & 255]) if escape[0] in b"01234567" else _ESCAPES.get(escape, escape)
        else:
            depth += (part == b"(") - (part == b")")
        out.append(part)
    return Shown(b"".join(out[:-1])), at


def items(data: bytes, at: int = 0):
    """Operands and operators from ``at`` on, each with its end; arrays are lists and dictionaries dicts."""
    stack: list[list] = [[]]
    while m := _TOKEN.match(data, at):
        token, at = m.group(1), m.end()
        if token == b"(":
            token, at = _literal(data, at)
        elif token in (b"<<", b"["):
            stack.append([])
            continue
        elif token in (b">>", b"]"):
            inner = stack.pop()
            token = inner if token == b"]" else dict(zip(inner[::2], inner[1::2]))
        elif token[:1] == b"<":
            digits = b"".join(token[1:-1].split()).decode()
            token = Shown(bytes.fromhex(digits + "0" * (len(digits) % 2)))
        elif token == b"R" and len(stack) > 1:
            stack[-1].pop()
            token = Ref(int(stack[-1].pop()))
        if len(stack) > 1:
            stack[-1].append(token)
        else:
            yield token, at


class PdfFile:
    def __init__(self, data: bytes) -> None:
        if not data.startswith(b"%PDF-") or b"%%EOF" not in data[-1024:]:
            raise ValueError("not a whole PDF file")
        self.data = data
        start = int(re.findall(rb"startxref\s+(\d+)", data)[-1])
        words = items(data, start)
        if next(words)[0] != b"xref":
            raise ValueError("no cross-reference table")
        self.offsets: dict[int, int] = {}
        while (first := next(words)[0]) != b"trailer":
            for number in range(int(first), int(first) + int(next(words)[0])):
                offset, _, kind = (next(words)[0] for _ in range(3))
                if kind == b"n":
                    self.offsets[number] = int(offset)
        self.trailer = next(words)[0]
        if b"/Encrypt" in self.trailer:
            raise ValueError("encrypted file")

    def get(self, value):
        """The value itself, or the object that it refers to (a stream as its decoded bytes)."""
        if not isinstance(value, Ref):
            return value
        words = items(self.data, self.offsets[value.number])
        number, _, word = (next(words)[0] for _ in range(3))
        if int(number) != value.number or word != b"obj":
            raise ValueError(f"object {value.number} is not where the file says")
        found = next(words)[0]
        after, end = next(words)
        return self._stream(found, end) if after == b"stream" else found

    def _stream(self, header: dict, at: int) -> bytes:
        at += 2 if self.data[at : at + 2] == b"\r\n" else 1
        body = self.data[at : at + int(self.get(header[b"/Length"]))]
        filters = self.get(header.get(b"/Filter", []))
        for name in filters if isinstance(filters, list) else [filters]:
            if name != b"/FlateDecode":
                raise ValueError(f"unsupported filter {name.decode('latin-1')}")
            body = zlib.decompress(body)
        return body

    def pages(self) -> list[dict]:
        """Page dictionaries in the order of the page tree."""
        found, seen, left = [], set(), [self.get(self.trailer[b"/Root"])[b"/Pages"]]
        while left:
            ref = left.pop()
            if ref in seen:
                raise ValueError("page tree with a loop")
            seen.add(ref)
            node = self.get(ref)
            if b"/Kids" in node:
                left.extend(reversed(self.get(node[b"/Kids"])))
            else:
                found.append(node)
        return found

    def text(self, page: dict) -> str:
        """What a page shows, one line of text per line from the top."""
        contents = self.get(page.get(b"/Contents", []))
        parts = [self.get(c) for c in contents] if isinstance(contents, list) else [contents]
        lines: dict[float, list[bytes]] = {}
        for height, shown in shown_strings(b"\n".join(parts)):
            lines.setdefault(round(height, 1), []).append(shown)
        text = b"\n".join(b"".join(lines[h]) for h in sorted(lines, reverse=True))
        # Where the encoding has no character it shows a bullet; its second hyphen is a plain one.
        return text.replace(b"\xad", b"-").decode("cp1252", errors="replace").replace("�", "•")


def shown_strings(content: bytes):
    """(height on the page, string) for every string that a content stream shows."""
    height, scale, leading, operands = 0.0, 1.0, 0.0, []
    for token, _ in items(content):
        if isinstance(token, (Shown, list, dict)) or re.match(rb"[/+\-.\d]", token):
            operands.append(token)
            continue
        if token == b"BT":
            height, scale = 0.0, 1.0
        elif token == b"Tm":
            scale, height = float(operands[3]), float(operands[5])
        elif token == b"TL":
            leading = float(operands[0])
        elif token in (b"Td", b"TD"):
            height += float(operands[1]) * scale
            leading = -float(operands[1]) if token == b"TD" else leading
        elif token in (b"T*", b"'", b'"'):
            height -= leading * scale
        if token in (b"Tj", b"'", b'"'):
            yield height, operands[-1]
        elif token == b"TJ":
            yield height, b"".join(s for s in operands[0] if isinstance(s, Shown))
        operands = []


def pdf_pages(data: bytes) -> list[str]:
    """The text of every page, pages without text included; raises for a file that cannot be read."""
    file = PdfFile(data)
    return [file.text(page) for page in file.pages()]
