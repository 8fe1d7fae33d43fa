"""Finds secrets in documents: by their look, and by the structure of what they decode to.

*Patterns.* ``assign`` is a password, secret, token or API key that is given a value of 8
characters or more, ``access`` a cloud access key id, ``hex`` 32 or more lower-case hex digits.

*Structure.* Long base64 or hex runs are decoded before anything is reported. ``key`` is a private key:
its bytes must parse as one, with all nested lengths in agreement, whether or not a header line
announces it. ``signed`` is a token of three parts whose header names a signature algorithm and
whose signature has bytes. Either may be wrapped in one more layer of base64 or hex. Random runs, images, certificates
and public keys pass no such test and aren't reported.

Whole texts are searched, inside the tasks that read them; nothing is shuffled. Positions are
code points, ends are exclusive.

Defined cases: NULL and empty texts hold no secrets; repeated rows are reported each.
"""

from __future__ import annotations

import base64
import json
import re
from collections.abc import Iterator, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstar.llm.text import slices, utf8

SLICE_BYTES = 4 << 20
#: Kinds in the order in which spans of one start are listed.
KINDS = ("assign", "access", "hex", "key", "signed")
#: What any secret contains: only texts with a match are searched further.
HINT = r"(?i:passw|secret|token|api_?key)|AKIA[A-Z0-9]{12}|[A-Za-z0-9+/_-]{32}"

ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
ACCESS = re.compile(r"AKIA[A-Z0-9]{12,}")
HEX = re.compile(r"(?<![0-9a-f])[0-9a-f]{32,}")
HEX_RUN = re.compile(r"(?<![0-9A-Fa-f])[0-9A-Fa-f]{32,}")
BREAK = r"(?:\r?\n|\\r\\n|\\n)"  # also as written inside a quoted string
LINE_BREAK = re.compile(BREAK)
DIGIT = "[A-Za-z0-9+/_-]"
#: One long line, or lines of up to 76 characters.
BASE64_RUN = re.compile(rf"(?<!{DIGIT})(?:{DIGIT}{{32,76}}(?!{DIGIT})(?:{BREAK}{DIGIT}{{1,76}})*|{DIGIT}{{32,}})={{0,2}}")
TOKEN = re.compile(r"(?<![A-Za-z0-9_-])([A-Za-z0-9_-]{8,})\.([A-Za-z0-9_-]{2,})\.([A-Za-z0-9_-]{20,})")

INTEGER, OCTETS, SEQUENCE = 0x02, 0x04, 0x30


def der_value(data: bytes, at: int, end: int) -> tuple[int, int, int] | None:
    """Tag, start and end of the DER value at ``at``; None if it doesn't fit before ``end``."""
    if at + 2 > end:
        return None
    tag, size, at = data[at], data[at + 1], at + 2
    if size >= 0x80:
        more = size & 0x7F
        if not 1 <= more <= 4 or at + more > end:
            return None
        size, at = int.from_bytes(data[at : at + more]), at + more
        if size < 0x80:
            return None
    return (tag, at, at + size) if at + size <= end else None


def der_values(data: bytes, at: int, end: int) -> list[tuple[int, int, int]]:
    """The values that fill ``data[at:end]`` exactly; none if they don't, or if there are over 16."""
    found = []
    while at < end:
        value = der_value(data, at, end)
        if not value or len(found) == 16:
            return []
        found.append(value)
        at = value[2]
    return found


def der_key(data: bytes) -> int:
    """The length of the DER private key that ``data`` begins with, or 0."""
    outer = der_value(data, 0, len(data))
    if not outer or outer[0] != SEQUENCE:
        return 0
    parts = der_values(data, *outer[1:])
    tags = [tag for tag, _, _ in parts]
    first = data[parts[0][1] : parts[0][2]] if parts else b""
    named = lambda part: [t for t, _, _ in der_values(data, *part[1:])][:1] == [0x06]  # begins with an algorithm's id
    plain = tags[:3] == [INTEGER, SEQUENCE, OCTETS] and first in (b"\0", b"\1") and named(parts[1])
    numbers = set(tags) == {INTEGER} and len(tags) in (6, 9) and first == b"\0"
    curve = tags[:2] == [INTEGER, OCTETS] and set(tags[2:]) <= {0xA0, 0xA1} and first == b"\1" and parts[1][2] - parts[1][1] >= 16
    locked = tags == [SEQUENCE, OCTETS] and named(parts[0]) and parts[1][2] - parts[1][1] >= 16
    return outer[2] if plain or numbers or curve or locked else 0


def ssh_key(data: bytes) -> int:
    """The length of the OpenSSH private key that ``data`` begins with, or 0."""
    magic = b"openssh-key-v1\0"
    if not data.startswith(magic):
        return 0

    def after(at: int, strings: int) -> int:
        """Where the next strings end, each led by its length."""
        for _ in range(strings):
            at += 4 + int.from_bytes(data[at : at + 4])
        return at

    at = after(len(magic), 3)  # cipher, key derivation and its options
    keys = int.from_bytes(data[at : at + 4])
    end = after(at + 4, keys + 1) if 1 <= keys <= 16 else 0  # the public keys and the private part
    return end if end <= len(data) else 0


def from_base64(text: str) -> bytes:
    """The bytes of a base64 text in either alphabet; a last character that completes no byte is left out."""
    text = text.rstrip("=").replace("-", "+").replace("_", "/")
    text = text[:-1] if len(text) % 4 == 1 else text
    return base64.b64decode(text + "=" * (-len(text) % 4))


def is_signed(header: str, body: str) -> bool:
    """Whether the parts are a token's header, which names a signature algorithm, and its claims."""
    try:
        head, claims = (json.loads(from_base64(part)) for part in (header, body))
    except (ValueError, RecursionError):
        return False
    return isinstance(head, dict) and isinstance(claims, dict) and isinstance(head.get("alg"), str) and head["alg"].lower() != "none"


def decoded(text: str) -> Iterator[tuple[int, int, bytes, Sequence[int], int]]:
    """Every long hex or base64 run: start, end, bytes, where its characters stand and their bits."""
    for m in HEX_RUN.finditer(text):
        run = m.group()
        yield *m.span(), bytes.fromhex(run[: len(run) // 2 * 2]), range(*m.span()), 4
    for m in BASE64_RUN.finditer(text):
        start, end = m.span()
        edges = [start, *(x for b in LINE_BREAK.finditer(text, start, end) for x in b.span()), end]
        lines = [range(a, b) for a, b in zip(edges[::2], edges[1::2], strict=True)]
        full = next((k for k, line in enumerate(lines) if len(line) < len(lines[0])), len(lines))
        if full + 1 < len(lines):  # a shorter line is the last
            lines = lines[: full + 1]
            end = lines[-1].stop
        places = lines[0] if len(lines) == 1 else [x for line in lines for x in line]
        yield start, end, from_base64("".join(text[line.start : line.stop] for line in lines)), places, 6


def confirmed(text: str, wrapped: bool = False) -> Iterator[tuple[str, int, int]]:
    """Private keys and signed tokens of a text, by structure."""
    for m in TOKEN.finditer(text):
        if is_signed(m.group(1), m.group(2)):
            yield "signed", m.start(), m.end()
    for start, end, data, places, bits in decoded(text):
        size = der_key(data) or ssh_key(data)
        if size:  # what follows the key in its run isn't part of it
            yield "key", start, end if size == len(data) else places[-(-size * 8 // bits) - 1] + 1
        elif not wrapped and data.isascii() and re.search(HINT, inner := data.decode("ascii")):
            yield from ((kind, start, end) for kind in {kind for kind, _, _ in confirmed(inner, wrapped=True)})


def find_secrets(text: str) -> list[tuple[str, int, int]]:
    """All spans (kind, start, end), by start and then in the order of ``KINDS``."""
    spans = [("assign", *m.span()) for m in ASSIGN.finditer(text) if len(m.group(2)) >= 8]
    spans += [("access", *m.span()) for m in ACCESS.finditer(text)] + [("hex", *m.span()) for m in HEX.finditer(text)]
    return sorted({*spans, *confirmed(text)}, key=lambda s: (s[1], KINDS.index(s[0]), s[2]))


def secrets(documents: DataFrame) -> DataFrame:
    """doc_id and ``spans``, an array of (kind, start, end), of every document."""
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, part in slices(utf8(batch.column(1)), SLICE_BYTES):
                hit = pc.match_substring_regex(part, HINT).to_pylist()
                spans = [find_secrets(text.as_py()) if search else [] for text, search in zip(part, hit, strict=True)]
                spans = [[dict(zip(("kind", "start", "end"), s, strict=True)) for s in found] for found in spans]
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(at, len(part)), pa.array(spans, kind)], ["doc_id", "spans"])

    return documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        run, "doc_id long, spans array<struct<kind: string, start: long, end: long>>")
