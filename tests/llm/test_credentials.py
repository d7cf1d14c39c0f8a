"""Secret search on texts with credentials that are made up for the test."""

import json
import random
import re
from base64 import b64encode, urlsafe_b64encode

import pytest

from metaloom.llm import credentials


def der(tag, content):
    size = len(content)
    length = bytes([size]) if size < 128 else bytes([0x80 + (size.bit_length() + 7) // 8]) + size.to_bytes((size.bit_length() + 7) // 8)
    return bytes([tag]) + length + content


def field(content):
    return len(content).to_bytes(4) + content


# Made-up numbers in the form of keys; none of them opens anything.
NOISE = random.Random(1).randbytes
NUMBER = lambda n: der(2, b"\x11" + NOISE(n))
RSA = der(0x30, der(2, b"\0") + b"".join(NUMBER(n) for n in (64, 2, 64, 32, 32, 32, 32, 32)))
ED25519 = der(0x30, der(2, b"\0") + der(0x30, der(6, b"\x2b\x65\x70")) + der(4, der(4, NOISE(32))))
EC = der(0x30, der(2, b"\1") + der(4, NOISE(32)) + der(0xA0, der(6, b"\x2a\x86\x48")))
LOCKED = der(0x30, der(0x30, der(6, bytes.fromhex("2a864886f70d01050d")) + der(0x30, b"")) + der(4, NOISE(48)))
OPENSSH = (credentials.OPENSSH + field(b"none") + field(b"none") + field(b"") + (1).to_bytes(4)
           + field(field(b"ssh-ed25519") + field(NOISE(32))) + field(NOISE(136)))
PUBLIC = der(0x30, der(0x30, der(6, b"\x2b\x65\x70")) + der(3, b"\0" + NOISE(64)))
DIGEST = der(0x30, der(0x30, der(6, b"\x60\x86\x48\x01")) + der(4, NOISE(32)))


def lines(data, width=64, end="\n"):
    text = b64encode(data).decode().rstrip("=")
    return end.join(text[i:i + width] for i in range(0, len(text), width))


@pytest.mark.parametrize("key, kind", [(RSA, "RSA"), (ED25519, "PKCS #8"), (EC, "EC"), (LOCKED, "PKCS #8, encrypted"),
                                       (OPENSSH, "OpenSSH")])
@pytest.mark.parametrize("encode", [bytes.hex, lines, lambda k: lines(k, 76, "\r\n"), lambda k: lines(k, 64, "\\n"),
                                    lambda k: urlsafe_b64encode(k).decode().rstrip("=")])
def test_private_keys_are_read_to_their_end(key, kind, encode):
    code = encode(key)
    for before, after in (("", ""), ("é -----BEGIN KEY-----\n", "\nand\nmore"), ("key=", '", x')):
        found = [f for f in credentials.find(before + code + after) if f[0] == "private_key"]
        assert found == [("private_key", len(before), len(before) + len(code), kind)]


@pytest.mark.parametrize("data", [PUBLIC, DIGEST, NOISE(90), RSA[:-1], OPENSSH[:-5], b"\x30" + NOISE(60)])
def test_other_structures_are_no_secrets(data):
    assert [f for f in credentials.find(f"{lines(data)} {data.hex()}") if f[0] == "private_key"] == []


def test_signed_tokens_have_a_header_with_an_algorithm():
    part = lambda value: urlsafe_b64encode(json.dumps(value).encode()).decode().rstrip("=")
    signed = f"{part({'alg': 'HS256'})}.{part({'sub': 1})}.c2ln"  # made up
    sealed = f"{part({'alg': 'dir', 'enc': 'A128GCM'})}..aXY.dGV4dA.dGFn"  # made up
    text = f"Bearer {signed}. Then {sealed}, {part({'name': 'none here'})}.x.y and {part(['alg'])}.e30.x"
    assert [text[f[1]:f[2]] for f in credentials.find(text) if f[0] == "signed_token"] == [signed, sealed]


def test_looks_equal_the_plain_patterns(spark):
    rng = random.Random(4)
    # Made-up fragments, so that matches touch, fail and contain each other.
    parts = ["password", "TOKEN", "api_key", "apikey", "ſecret", "secret", ":", " = ", '"', "AKIA", "AKIA", "Z9" * 8, "0af" * 6,
             "beef", "é", " ", "\n", "a.b-c_d/e+f", "=", "0123456789abcde"]
    docs = [(i, "".join(rng.choices(parts, k=30))) for i in range(300)] + [(None, "secret: 0123456789abcdef"), (1, None), (1, "")]
    patterns = {"assign": r"""((?:[pP][aA][sS][sS][wW][oO][rR][dD])|(?:[pP][aA][sS][sS][wW][dD])|(?:[sS][eE][cC][rR][eE][tT])|(?:[tT][oO][kK][eE][nN])|(?:[aA][pP][iI]_?[kK][eE][yY]))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                "access": "AKIA[A-Z0-9]+", "hex": "[0-9a-f]+"}
    expected = []
    for i, text in docs:
        found = [(m.start(), k, kind, m.end()) for k, (kind, p) in enumerate(patterns.items()) for m in re.finditer(p, text or "")
                 if len(m[2] if k == 0 else m[0]) >= (12, 18, 16)[k]]
        expected.append((str(i), [(kind, start, end) for start, _, kind, end in sorted(found)]))
    table = spark.createDataFrame([(i, t, 0) for i, t in docs], "doc_id bigint, text string, secrets int")
    rows = credentials.find_secrets(table).collect()
    assert sorted((str(r.doc_id), [(s.kind, s.start, s.end) for s in r.secrets if s.kind in patterns]) for r in rows) == sorted(expected)
    assert credentials.find_secrets(table.limit(0)).collect() == []
