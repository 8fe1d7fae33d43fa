"""The secret scanner on keys, tokens and passwords, all made up for the test."""

from __future__ import annotations

import base64
import json
import random
import re

from tillstar.llm.secrets import find_secrets, secrets

rng = random.Random(8)


def der(tag, *parts):
    body = b"".join(parts)
    size = len(body)
    head = bytes([size]) if size < 128 else bytes([0x80 + (size.bit_length() + 7) // 8]) + size.to_bytes((size.bit_length() + 7) // 8)
    return bytes([tag]) + head + body


def text_string(data):
    return len(data).to_bytes(4) + data


number = lambda n: der(2, b"\x01" + rng.randbytes(n))  # noise in the shape of a key, no real key
RSA = der(0x30, der(2, b"\0"), *(number(n) for n in (256, 3, 256, 128, 128, 128, 128, 128)))
PKCS8 = der(0x30, der(2, b"\0"), der(0x30, der(6, b"\x2b\x65\x70")), der(4, der(4, rng.randbytes(32))))
CURVE = der(0x30, der(2, b"\1"), der(4, rng.randbytes(32)), der(0xA0, der(6, b"\x2a\x86\x48")))
PUBLIC = der(0x30, der(0x30, der(6, b"\x2b\x65\x70")), der(3, b"\0" + rng.randbytes(32)))
SSH = b"openssh-key-v1\0" + text_string(b"none") * 2 + text_string(b"") + (1).to_bytes(4) + text_string(rng.randbytes(51)) + text_string(rng.randbytes(136))


def b64(data, line=0):
    text = base64.b64encode(data).decode()
    return "\n".join(text[i : i + line] for i in range(0, len(text), line)) if line else text


def token(head):
    return ".".join(base64.urlsafe_b64encode(x).decode().rstrip("=") for x in (json.dumps(head).encode(), b'{"sub": "1"}', rng.randbytes(32)))


def base_spans(text):
    """The three patterns, each read literally."""
    found = [("assign", *m.span()) for m in re.finditer(
        r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", text, re.I | re.A) if len(m[2]) >= 8]
    found += [("access", *m.span()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 16]
    return found + [("hex", *m.span()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 32]


def test_structures_are_confirmed():
    for data in (RSA, PKCS8, CURVE, SSH):
        for shown in (b64(data), b64(data, 64), b64(data, 64).replace("\n", "\\n"), data.hex(), data.hex().upper(), b64(b64(data).encode())):
            text = f"é key:\n{shown}\nend of it"
            assert ("key", 7, 7 + len(shown)) in find_secrets(text), shown
        assert not [s for s in find_secrets(b64(data[:-1])) if s[0] == "key"]  # the lengths no longer agree
    for other in (PUBLIC, rng.randbytes(300), b"\0" * 200, der(0x30, number(20), number(3))):
        assert not [s for s in find_secrets(b64(other) + " " + other.hex()) if s[0] == "key"]
    signed = token({"alg": "HS256"})
    assert find_secrets("a " + signed) == [("signed", 2, 2 + len(signed))]
    assert not find_secrets(token({"alg": "none"}) + " " + token({"typ": "x"}) + " " + token([1]))


def test_patterns_match_their_literal_reading():
    parts = ["password", "Token", "api_key", "APIKEY", "secret:", "=", ": ", '"', "'", " ", "abcdefg", "h", "AKIA", "AKIA0123", "XYZ9" * 3, "deadbeef" * 3,
             "0123456789", "é", "K", "ſ", "-", ".", "\n", "G"]
    for _ in range(4000):
        text = "".join(rng.choice(parts) for _ in range(rng.randrange(25)))
        assert [s for s in find_secrets(text) if s[0] in ("assign", "access", "hex")] == sorted(
            base_spans(text), key=lambda s: (s[1], ("assign", "access", "hex").index(s[0]))), text


def test_table(spark):
    long = "plain words " * 200_000 + "password=hunter2hunter2" + "A" * 1_000_000
    rows = [(1, None, "x"), (2, "", "x"), (3, long, None), (4, "token: abcdefgh", "x"), (4, "token: abcdefgh", "x"), (None, "nothing", "x")]
    df = spark.createDataFrame(rows, "doc_id long, text string, spans string")
    got = sorted(((r.doc_id or 0), [tuple(s) for s in r.spans]) for r in secrets(df).collect())
    assert got == [(0, []), (1, []), (2, []), (3, [("assign", 2_400_000, len(long))]), (4, [("assign", 0, 15)]), (4, [("assign", 0, 15)])]
    assert secrets(df.limit(0)).count() == 0
