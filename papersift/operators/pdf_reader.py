"""A small PDF text reader used inside the decode pass of ``papersift.operators.pdf``.

It reads what a text-bearing PDF needs for screening: the cross-reference table (rebuilt by
scanning when it is broken), the page tree in order, each page's content streams (plain or
Flate-compressed) and the strings that text operators show. A page's text is its shown strings
in drawing order, one per line. Fonts are read as WinAnsi (UTF-16 when a string carries a byte
order mark); glyph positioning, images and other filters are out of scope, and a page whose
content cannot be decoded fails on its own while the other pages still read.
"""

from __future__ import annotations

import re
import zlib


class PdfError(Exception):
    """The file cannot be opened as a PDF."""


class Name(str):
    pass


class Ref(tuple):
    pass


_WS = b" \t\r\n\f\x00"
_DELIMS = b"()<>[]{}/%"
_TOKEN = re.compile(
    rb"(?P<ws>[ \t\r\n\f\x00]+|%[^\r\n]*)"
    rb"|(?P<ref>\d+[ \t\r\n\f\x00]+\d+[ \t\r\n\f\x00]+R(?![^ \t\r\n\f\x00()<>\[\]{}/%]))"
    rb"|(?P<dopen><<)|(?P<dclose>>>)"
    rb"|(?P<hex><[0-9A-Fa-f \t\r\n\f\x00]*>)"
    rb"|(?P<lit>\()"
    rb"|(?P<aopen>\[)|(?P<aclose>\])"
    rb"|(?P<name>/[^ \t\r\n\f\x00()<>\[\]{}/%]*)"
    rb"|(?P<num>[+-]?(?:\d+\.?\d*|\.\d+)(?![^ \t\r\n\f\x00()<>\[\]{}/%]))"
    rb"|(?P<word>[^ \t\r\n\f\x00()<>\[\]{}/%]+)"
)
_SIMPLE_LITERAL = re.compile(rb"\((?:[^()\\]++|\\.)*+\)", re.S)
_ESCAPE = re.compile(rb"\\([0-7]{1,3}|\r\n|[\s\S])")
_ESCAPES = {b"n": b"\n", b"r": b"\r", b"t": b"\t", b"b": b"\b", b"f": b"\f"}
_OBJ_HEADER = re.compile(rb"(\d+)[ \t\r\n\f\x00]+(\d+)[ \t\r\n\f\x00]+obj\b")
_SCAN_OBJ = re.compile(rb"(?<![0-9])(\d+)[ \t\r\n\f\x00]+(\d+)[ \t\r\n\f\x00]+obj\b")
_STARTXREF = re.compile(rb"startxref\s+(\d+)")
_XREF_ROW = re.compile(rb"(\d{10}) (\d{5}) ([nf])")


def _unescape(raw: bytes) -> bytes:
    def repl(m: re.Match) -> bytes:
        s = m.group(1)
        if s[:1].isdigit():
            return bytes([int(s, 8) & 0xFF])
        if s in (b"\n", b"\r", b"\r\n"):
            return b""
        return _ESCAPES.get(s, s)

    return _ESCAPE.sub(repl, raw)


def _literal(data: bytes, pos: int) -> tuple[bytes, int]:
    """Parse a literal string whose '(' is at ``pos``; returns its bytes and the end offset."""
    m = _SIMPLE_LITERAL.match(data, pos)
    if m:
        return _unescape(data[pos + 1 : m.end() - 1]), m.end()
    depth, i, n = 0, pos, len(data)
    while i < n:
        c = data[i]
        if c == 0x5C:
            i += 2
            continue
        if c == 0x28:
            depth += 1
        elif c == 0x29:
            depth -= 1
            if depth == 0:
                return _unescape(data[pos + 1 : i]), i + 1
        i += 1
    raise PdfError("unterminated string")


def _tokens(data: bytes, pos: int = 0, end: int | None = None):
    """Yield (kind, value, end_offset) tokens of PDF syntax starting at ``pos``."""
    n = len(data) if end is None else end
    while pos < n:
        m = _TOKEN.match(data, pos)
        if not m:
            raise PdfError(f"bad syntax at offset {pos}")
        kind = m.lastgroup
        if kind == "ws":
            pos = m.end()
            continue
        if kind == "lit":
            value, pos = _literal(data, pos)
            yield "str", value, pos
            continue
        pos = m.end()
        text = m.group(kind)
        if kind == "hex":
            digits = re.sub(rb"[^0-9A-Fa-f]", b"", text)
            if len(digits) % 2:
                digits += b"0"
            yield "str", bytes.fromhex(digits.decode()), pos
        elif kind == "ref":
            num, gen = text.split()[:2]
            yield "ref", Ref((int(num), int(gen))), pos
        elif kind == "num":
            yield "num", float(text) if b"." in text else int(text), pos
        elif kind == "name":
            yield "name", Name(_name_text(text[1:])), pos
        else:
            yield kind, text, pos


def _name_text(raw: bytes) -> str:
    return re.sub(rb"#([0-9A-Fa-f]{2})", lambda m: bytes([int(m.group(1), 16)]), raw).decode("latin-1")


class _Tracked:
    """A token iterator that remembers where the last token ended."""

    def __init__(self, tokens):
        self.tokens, self.end = tokens, 0

    def __iter__(self):
        return self

    def __next__(self):
        kind, value, self.end = next(self.tokens)
        return kind, value, self.end


def _parse_object(tokens):
    """Build one object from a token iterator (arrays and dictionaries nest); returns it and its end."""
    tracked = _Tracked(tokens)
    kind, value, _ = next(tracked)
    obj = _build(kind, value, tracked)
    return obj, tracked.end


def _build(kind, value, tokens):
    if kind == "aopen":
        items = []
        for k, v, _ in tokens:
            if k == "aclose":
                return items
            items.append(_build(k, v, tokens))
        raise PdfError("unterminated array")
    if kind == "dopen":
        out, key = {}, None
        for k, v, _ in tokens:
            if k == "dclose":
                return out
            if key is None:
                if k != "name":
                    raise PdfError("dictionary key is not a name")
                key = v
            else:
                out[key] = _build(k, v, tokens)
                key = None
        raise PdfError("unterminated dictionary")
    if kind == "word":
        return {b"true": True, b"false": False, b"null": None}.get(value, value)
    return value


class Document:
    """Objects of one PDF file, loaded lazily through its cross-reference offsets."""

    def __init__(self, data: bytes):
        if not data.lstrip(b"\x00\t\r\n\f ")[:5] == b"%PDF-":
            raise PdfError("not a PDF: no %PDF- header")
        self.data = data
        self.offsets: dict[int, int] = {}
        self.cache: dict[int, object] = {}
        self.trailer: dict = {}
        try:
            self._read_xref()
        except (PdfError, ValueError, IndexError, StopIteration):
            self._rebuild_xref()
        if not isinstance(self.resolve(self.trailer.get("Root")), dict):
            self._rebuild_xref()
        if not isinstance(self.resolve(self.trailer.get("Root")), dict):
            compressed = re.search(rb"/Type\s*/ObjStm", self.data)
            raise PdfError("unsupported: objects are compressed" if compressed else "no document catalog")

    def _read_xref(self) -> None:
        if b"%%EOF" not in self.data:
            raise PdfError("EOF marker not found")
        found = _STARTXREF.match(self.data, max(0, self.data.rfind(b"startxref")))
        if not found:
            raise PdfError("startxref not found")
        pos, seen = int(found[1]), set()
        while pos is not None and pos not in seen:
            seen.add(pos)
            if self.data[pos : pos + 4] != b"xref":
                raise PdfError("xref table not found at startxref")
            pos = self._read_xref_section(pos + 4)

    def _read_xref_section(self, pos: int) -> int | None:
        data = self.data
        while True:
            m = re.compile(rb"[ \t\r\n]*(\d+) (\d+)[ \t]*\r?\n?").match(data, pos)
            if not m or data[m.start() : m.end()].strip().startswith(b"trailer"):
                break
            first, count = int(m.group(1)), int(m.group(2))
            pos = m.end()
            for i in range(count):
                row = _XREF_ROW.match(data, pos)
                if not row:
                    raise PdfError("bad xref row")
                pos = row.end()
                while pos < len(data) and data[pos] in b" \r\n":
                    pos += 1
                if row.group(3) == b"n":
                    self.offsets.setdefault(first + i, int(row.group(1)))
        t = data.find(b"trailer", pos)
        if t < 0:
            raise PdfError("trailer not found")
        trailer, _ = _parse_object(_tokens(data, t + 7))
        for key, value in trailer.items():
            self.trailer.setdefault(key, value)
        prev = trailer.get("Prev")
        return int(prev) if isinstance(prev, int) else None

    def _rebuild_xref(self) -> None:
        self.offsets.clear()
        self.cache.clear()
        for m in _SCAN_OBJ.finditer(self.data):
            self.offsets[int(m.group(1))] = m.start()
        for pos in [m.start() for m in re.finditer(rb"trailer", self.data)]:
            try:
                trailer, _ = _parse_object(_tokens(self.data, pos + 7))
                if isinstance(trailer, dict):
                    self.trailer.update(trailer)
            except (PdfError, StopIteration):
                continue
        if not isinstance(self.resolve(self.trailer.get("Root")), dict):
            for num in self.offsets:
                obj = self.resolve(Ref((num, 0)))
                if isinstance(obj, dict) and obj.get("Type") == "Catalog":
                    self.trailer["Root"] = Ref((num, 0))
                    break

    def resolve(self, obj):
        seen = 0
        while isinstance(obj, Ref):
            obj = self._load(obj[0])
            seen += 1
            if seen > 32:
                raise PdfError("reference loop")
        return obj

    def _load(self, num: int):
        if num in self.cache:
            return self.cache[num]
        pos = self.offsets.get(num)
        if pos is None:
            return None
        head = _OBJ_HEADER.match(self.data, pos)
        if not head or int(head.group(1)) != num:
            raise PdfError(f"object {num} not found at its offset")
        tokens = _tokens(self.data, head.end())
        obj, end = _parse_object(tokens)
        if isinstance(obj, dict):
            m = re.compile(rb"[ \t\r\n\f\x00]*stream\r?\n").match(self.data, end)
            if m:
                obj = Stream(obj, m.end())
        self.cache[num] = obj
        return obj

    def raw(self, stream: Stream) -> bytes:
        data, start = self.data, stream.start
        length = self.resolve(stream.get("Length"))
        if isinstance(length, int) and data[start + length : start + length + 12].strip().startswith(b"endstream"):
            return data[start : start + length]
        end = data.find(b"endstream", start)
        if end < 0:
            raise PdfError("stream without endstream")
        return data[start:end].rstrip(b"\r\n")

    def decoded(self, stream: Stream) -> bytes:
        raw = self.raw(stream)
        filters = self.resolve(stream.get("Filter"))
        if filters is None:
            return raw
        for f in filters if isinstance(filters, list) else [filters]:
            if f in ("FlateDecode", "Fl"):
                raw = zlib.decompress(raw)
            else:
                raise PdfError(f"unsupported stream filter {f}")
        return raw

    def pages(self) -> list[dict]:
        root = self.resolve(self.trailer.get("Root"))
        out: list[dict] = []
        stack, seen = [root.get("Pages")], set()
        while stack:
            node_ref = stack.pop()
            if isinstance(node_ref, Ref):
                if node_ref in seen:
                    continue
                seen.add(node_ref)
            node = self.resolve(node_ref)
            if not isinstance(node, dict):
                continue
            kids = self.resolve(node.get("Kids"))
            if node.get("Type") == "Pages" or (kids is not None and node.get("Type") != "Page"):
                stack.extend(reversed(kids if isinstance(kids, list) else []))
            else:
                out.append(node)
        return out


class Stream:
    """A stream's dictionary and where its bytes start.

    It does not refer to its document: the two would form a cycle, which keeps the bytes of files
    already read in memory until Python happens to look for cycles.
    """

    def __init__(self, info: dict, start: int):
        self.info, self.start = info, start

    def __getitem__(self, key):
        return self.info[key]

    def get(self, key, default=None):
        return self.info.get(key, default)


def _text_of(b: bytes) -> str:
    if b[:2] == b"\xfe\xff":
        return b[2:].decode("utf-16-be", errors="replace")
    try:
        return b.decode("cp1252")
    except UnicodeDecodeError:
        return b.decode("latin-1")


def shown_strings(content: bytes) -> list[str]:
    """The strings that the text-showing operators Tj, TJ, ' and " draw, in drawing order."""
    out: list[str] = []
    operands: list = []
    tokens = _tokens(content)
    for kind, value, end in tokens:
        if kind == "aopen":
            operands.append(_build(kind, value, tokens))
        elif kind == "dopen":
            operands.append(_build(kind, value, tokens))
        elif kind == "word":
            if value in (b"Tj", b"'") and operands and isinstance(operands[-1], bytes):
                out.append(_text_of(operands[-1]))
            elif value == b'"' and operands and isinstance(operands[-1], bytes):
                out.append(_text_of(operands[-1]))
            elif value == b"TJ" and operands and isinstance(operands[-1], list):
                out.append("".join(_text_of(p) for p in operands[-1] if isinstance(p, bytes)))
            elif value == b"ID":
                stop = content.find(b"EI", end)
                if stop < 0:
                    break
                tokens = _tokens(content, stop + 2)
            operands = []
        else:
            operands.append(value)
    return out


def page_text(doc: Document, page: dict) -> str:
    contents = doc.resolve(page.get("Contents"))
    parts = contents if isinstance(contents, list) else ([] if contents is None else [contents])
    data = b"\n".join(doc.decoded(doc.resolve(p)) for p in parts)
    return "\n".join(shown_strings(data))


def read_pdf(data: bytes, stop_at_text: bool = False, want_text: bool = True, page_range=None):
    """Open ``data`` and read its pages.

    Returns ``(page_count, page_texts, error)``. ``page_texts`` holds one entry per page, ``None``
    for a page that failed, and is ``None`` when the file cannot be opened (then ``page_count`` is
    0 and ``error`` says why). With ``stop_at_text`` reading stops after the first page that
    shows non-blank text or fails; with ``want_text`` false no content is read at all, nor with
    ``page_range`` (inclusive bounds) when the page count lies outside it.
    """
    try:
        doc = Document(bytes(data))
        pages = doc.pages()
    except (PdfError, ValueError, IndexError, KeyError, TypeError, StopIteration, zlib.error) as e:
        return 0, None, f"{type(e).__name__}: {e}"
    except RecursionError:
        return 0, None, "PdfError: nesting too deep"
    if not want_text or (page_range is not None and not page_range[0] <= len(pages) <= page_range[1]):
        return len(pages), None, None
    texts: list[str | None] = []
    error = None
    for i, page in enumerate(pages):
        try:
            text = page_text(doc, page)
        except (PdfError, ValueError, IndexError, KeyError, TypeError, StopIteration, zlib.error, RecursionError) as e:
            text = None
            error = error or f"page {i + 1}: {type(e).__name__}: {e}"
        texts.append(text)
        if stop_at_text and (text is None or not text.isspace() and text != ""):
            break
    return len(pages), texts, error
