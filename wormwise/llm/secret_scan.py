"""Secrets in texts, also inside nested URL, Unicode, base64 and compressed encodings.

A worklist holds the layers of a text, first the text itself. Every layer is
scanned, then decoded in each way that applies; what comes out is a new layer
unless the same content at the same place was there before, so the list runs
empty even for content that decodes to itself. Each character of a layer knows
the part of the original text that it stands for. Compressed content may be
far larger than its text, so it is read in windows and never held whole.
"""

from __future__ import annotations

import base64
import re
import zlib
from bisect import bisect_left
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{24,}")
#: Kinds in the order in which equal starts are listed.
KINDS = ("assign", "access", "hex")

_ASSIGN_HINT = re.compile(r"passw|secret|token|api_?key", re.I | re.A)
_ESCAPES = re.compile(r"(?:%[0-9A-Fa-f]{2})+|(?:\\u[0-9A-Fa-f]{4})+|\\U[0-9A-Fa-f]{8}|\\u\{[0-9A-Fa-f]{1,6}\}|(?:\\x[0-9A-Fa-f]{2})+")
_BASE64 = re.compile(r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{16,}={0,2}")
_BASE64_PART = re.compile(r"[A-Za-z0-9+]{16,}={0,2}")
_BASE64_LINES = re.compile(r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{16,}+(?:[ \t]*\r?\n[ \t]*[A-Za-z0-9+/_-]++={0,2})+")
#: Heads of gzip and zlib streams, as bytes and as escapes.
_PACKED = re.compile(rb"\x1f\x8b\x08|\x78[\x01\x5e\x9c\xda]")
_PACKED_ESCAPES = re.compile(r"(?:%1f|\\x1f|\\u001f)(?:%8b|\\x8b|\\u008b)|(?:x|%78|\\x78|\\u0078)(?:(?:%|\\x|\\u00)(?:01|5e|9c|da)|\^)", re.I)
_BYTE = re.compile(r"(?:%|\\x|\\u00)([0-9A-Fa-f]{2})|\\([abtnvfr0\\'\"])|([\x00-\xff])")
_SHORT = dict(zip("abtnvfr0\\'\"", b"\a\b\t\n\v\f\r\0\\'\""))
#: Text in UTF-8 within other bytes; no secret is shorter than 12 characters.
_READABLE = re.compile(rb"(?:[\t-\r\x20-\x7e]|[\xc2-\xdf][\x80-\xbf]|[\xe0-\xef][\x80-\xbf]{2}|[\xf0-\xf4][\x80-\xbf]{3}){12,}")


#: What an escaped "%" or backslash makes another such character with: each stands for the next one, without end.
_CHAINED = {"%": re.compile("25|5c", re.I), "\\": re.compile(r"(?:x|u00|U000000)(?:25|5c)|u\{0*(?:25|5c)\}", re.I)}
#: Bytes of compressed content that are read at once, and how many of them the next window repeats.
WINDOW, OVERLAP = 1 << 22, 1 << 16


class Span(NamedTuple):
    start: int
    kind: int  # place in KINDS
    end: int


class Layer(NamedTuple):
    text: str
    starts: np.ndarray | None = None  # of each character in the original text; None: the original itself
    ends: np.ndarray | None = None

    def place(self, start: int, end: int) -> tuple[int, int]:
        return (start, end) if self.starts is None else (int(self.starts[start]), int(self.ends[end - 1]))


def scan(text: str) -> Iterator[Span]:
    """Secrets written plainly in the text."""
    if _ASSIGN_HINT.search(text):
        yield from (Span(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 6)
    if "AKIA" in text:
        yield from (Span(m.start(), 1, m.end()) for m in ACCESS.finditer(text) if len(m[0]) >= 20)
    yield from (Span(m.start(), 2, m.end()) for m in HEX.finditer(text))


def _readable(content: bytes) -> str | None:
    """The text that bytes hold, if all of it can be read."""
    try:
        text = content.decode("utf-8")
    except UnicodeDecodeError:
        return None
    return text if text and "".join(text.split()).isprintable() else None


def _unescaped(code: str) -> tuple[str, list[int]]:
    """What an escape sequence stands for, and where each character begins in it."""
    if code[0] == "%" or code[1] == "x":
        width = 3 if code[0] == "%" else 4
        content = bytes.fromhex(code.replace("%", "").replace("\\x", ""))
        text = content.decode("utf-8", "replace")
        if "�" in text:  # not UTF-8: one character a byte
            text = content.decode("latin-1")
            return text, [i * width for i in range(len(text))]
        sizes = [len(c.encode()) for c in text]
    elif code[1] == "U" or code[2] == "{":
        number = int(code[2:].strip("{}"), 16)
        return (chr(number) if number < 0x110000 else "�"), [0]
    else:
        text, width = bytes.fromhex(code.replace("\\u", "")).decode("utf-16-be", "replace"), 6
        sizes = [1 + (ord(c) > 0xFFFF) for c in text]
    return text, [width * sum(sizes[:i]) for i in range(len(sizes))]


def _without_escapes(layer: Layer) -> Layer | None:
    """The layer with all URL and Unicode escapes replaced; an escaped "%" or backslash is followed to the last one that it stands for."""
    parts, starts, ends, at, whole = [], [], [], 0, layer.text
    while m := _ESCAPES.search(whole, at):
        text, begins = _unescaped(m[0])
        end = m.end()
        while text[-1:] in _CHAINED and (more := _CHAINED[text[-1]].match(whole, end)):
            text, end = text[:-1] + chr(int(more[0].strip("{}")[-2:], 16)), more.end()
        parts += [whole[at:m.start()], text]
        starts += [np.arange(at, m.start()), np.array(begins, int) + m.start()]
        ends += [np.arange(at, m.start()) + 1, np.array([b + m.start() for b in begins[1:]] + [end], int)]
        at = end
    if not at:
        return None
    rest = np.arange(at, len(layer.text))
    first, last = np.concatenate([*starts, rest]), np.concatenate([*ends, rest + 1])
    if layer.starts is not None:
        first, last = layer.starts[first], layer.ends[last - 1]
    return Layer("".join(parts) + layer.text[at:], first, last)


def _inflated(content: bytes, at: int) -> Iterator[tuple[bytes, int]]:
    """Windows of what the compressed stream at a place holds, as far as it can be read, each with the place reached."""
    stream, window, given = zlib.decompressobj(47), bytearray(), b""
    while not stream.eof and (given or at < len(content)):
        if not given:
            given = content[at:at + 1024]
            at += len(given)
        try:
            window += stream.decompress(given, WINDOW)
        except zlib.error:
            break
        given = stream.unconsumed_tail
        if len(window) >= WINDOW:
            yield bytes(window), at
            del window[:-OVERLAP]
    yield bytes(window), at - len(stream.unused_data)


def _opened(content: bytes, at: int) -> tuple[Iterator[bytes], int]:
    """Windows of the stream at a place, and where the stream ends: at the place itself if there is none."""
    first, second, end = None, None, at
    for window, end in _inflated(content, at):
        first, second = (window, None) if first is None else (first, True)
    if not first:
        return iter(()), at
    return (w for w, _ in _inflated(content, at)) if second else iter([first]), end


def _texts_in(content: bytes) -> Iterator[tuple[str, int, int]]:
    """Readable texts in bytes and in all that is compressed in them, to any depth, with the range of bytes that they stand for."""
    work: list[Iterator[tuple[bytes, tuple[int, int] | None]]] = [iter([(content, None)])]
    seen = set()
    while work:
        data, place = next(work[-1], (None, None))
        if data is None:
            work.pop()
            continue
        key = xxhash.xxh3_128_digest(data)
        if key in seen:
            continue
        seen.add(key)
        if text := _readable(data):
            yield text, *(place or (0, len(content)))
        else:
            for m in _READABLE.finditer(data):
                yield m[0].decode("utf-8", "replace"), *(place or m.span())
        work.append(_packed_in(data, place))


def _packed_in(data: bytes, place: tuple[int, int] | None) -> Iterator[tuple[bytes, tuple[int, int]]]:
    """Windows of all streams in bytes with the range that they stand for: that of the bytes, if they have one."""
    at = 0
    while m := _PACKED.search(data, at):
        windows, end = _opened(data, m.start())
        at = max(end, m.end()) if end > m.start() else m.start() + 1
        for window in windows:
            yield window, place or ((m.start(), end) if m.start() else (0, len(data)))


def _base64_words(text: str) -> Iterator[tuple[str, Sequence[int]]]:
    """Base64 in a text with the place of each character: words, their parts between separators, and lines of one width joined."""
    for m in _BASE64.finditer(text):
        yield m[0], range(m.start(), m.end())
        for part in _BASE64_PART.finditer(m[0]):
            if part[0] != m[0]:
                yield part[0], range(m.start() + part.start(), m.start() + part.end())
    for m in _BASE64_LINES.finditer(text):
        lines, first = [range(m.start() + p.start(), m.start() + p.end()) for p in re.finditer(r"\S+", m[0])], 0
        while first < len(lines):
            width, last = len(lines[first]), first + 1
            while last < len(lines) and len(lines[last - 1]) == width >= len(lines[last]) and text[lines[last - 1][-1]] != "=":
                last += 1
            if last > first + 1:
                yield "".join(text[r.start:r.stop] for r in lines[first:last]), [i for r in lines[first:last] for i in r]
            first = last


def _at_once(text: str, start: int, end: int) -> Layer:
    """A layer whose characters all stand for the same range."""
    return Layer(text, np.broadcast_to(np.int64(start), len(text)), np.broadcast_to(np.int64(end), len(text)))


def _unpacked(layer: Layer) -> Iterator[Layer]:
    """What base64 of the layer holds, also compressed; text that fills a word stands for the whole word."""
    for whole, places in _base64_words(layer.text):
        word = whole.rstrip("=").translate({ord("-"): "+", ord("_"): "/"})
        # Base64 may begin anywhere in the word, such as after the folders of a URL; from its first character on, one of four shifts reads it.
        for shift in range(4):
            own = word[shift:]
            own = own[:len(own) - (len(own) % 4 == 1)]  # cut off in the middle: the last character alone means nothing
            content = base64.b64decode(own + "=" * (-len(own) % 4))
            for text, begin, end in _texts_in(content):
                first, last = shift + begin // 3 * 4, shift + -(-end // 3) * 4
                start, end = layer.place(places[first], places[min(last, len(whole)) - 1] + 1)
                yield _at_once(text, start, end)
            if not shift and _readable(content):
                break


def _unpacked_escapes(layer: Layer) -> Iterator[Layer]:
    """What compressed bytes hold that are written as escapes."""
    at, content, ends = 0, b"", [0]
    while m := _PACKED_ESCAPES.search(layer.text, at):
        if m.start() >= ends[-1]:  # each stretch of bytes is read once, however many heads it has
            codes = []
            ends = [m.start()]
            while code := _BYTE.match(layer.text, ends[-1]):
                codes.append(int(code[1], 16) if code[1] else _SHORT[code[2]] if code[2] else ord(code[3]))
                ends.append(code.end())
            content = bytes(codes)
        first = bisect_left(ends, m.start())
        windows, end = _opened(content, first)
        at = max(ends[end], m.end())
        if end > first:
            start, end = layer.place(m.start(), ends[end])
            for window in windows:
                for text, *_ in _texts_in(window):
                    yield _at_once(text, start, end)


def _decoded(layer: Layer) -> Iterator[Layer]:
    """All layers that decoding this one gives, one at a time."""
    yield from _unpacked(layer)
    if "%" in layer.text or "\\" in layer.text:
        yield from _unpacked_escapes(layer)
        if decoded := _without_escapes(layer):
            yield decoded


def find_secrets(text: str | None) -> tuple[list[Span], list[Span]]:
    """Secrets written plainly, and all secrets with those of decoded layers, both in order."""
    text = text or ""
    plain = sorted(scan(text))
    found, work, seen = set(plain), [iter([Layer(text)])], set()
    while work:
        layer = next(work[-1], None)
        if layer is None:
            work.pop()
            continue
        key = (int(layer.starts[0]) if layer.starts is not None and len(layer.text) else 0, xxhash.xxh3_128_digest(layer.text.encode("utf-8", "surrogatepass")))
        if key in seen:
            continue
        seen.add(key)
        if layer.starts is not None:
            found.update(Span(start, s.kind, end) for s in scan(layer.text) for start, end in [layer.place(s.start, s.end)])
        work.append(_decoded(layer))
    return plain, sorted(found)


def redacted(text: str | None) -> str | None:
    """The text with every secret replaced by its kind; overlapping ones by that of the first."""
    parts, at = [], 0
    for start, kind, end in find_secrets(text)[1]:
        if start >= at:
            parts += [text[at:start], f"[{KINDS[kind]}]"]
        at = max(at, end)
    return "".join(parts) + text[at:] if parts else text


def secrets(text: Column) -> Column:
    """Arrays ``plain`` and ``spans`` of kind, start and end in code points; both empty for a null text or one without secrets.

    Equal texts have equal secrets; rows are read one by one.
    """
    span = "array<struct<kind:string,start:int,end:int>>"

    @F.pandas_udf(f"struct<plain:{span},spans:{span}>")
    def of(texts: pd.Series) -> pd.DataFrame:
        named = lambda spans: [(KINDS[s.kind], s.start, s.end) for s in spans]
        return pd.DataFrame([tuple(map(named, find_secrets(t))) for t in texts], columns=["plain", "spans"])

    return of(text)


def redact(docs: DataFrame, text_col: str = "text", length_col: str = "n_chars") -> DataFrame:
    """The rows of ``docs`` with secrets in their text replaced by ``[kind]``, and the length brought up to date if there is one.

    Texts without secrets, null ones among them, repeated rows and all other
    columns stay as they are; an empty table gives no rows.
    """
    @F.pandas_udf("string")
    def clean(texts: pd.Series) -> pd.Series:
        return texts.map(redacted, na_action="ignore")

    old, new = F.col(text_col), clean(F.col(text_col))
    if length_col not in docs.columns:
        return docs.withColumn(text_col, new)
    length = F.when(new.eqNullSafe(old), F.col(length_col)).otherwise(F.length(new).cast(docs.schema[length_col].dataType))
    return docs.withColumns({text_col: new, length_col: length})
