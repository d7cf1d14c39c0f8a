"""Secrets in texts: passwords and keys by their looks, encoded ones by their structure.

Names like ``password=`` and telltale prefixes show where a secret stands, but an
encoded key shows only when it is decoded. So every long base64 or hex string is
decoded and read as what it would have to be: the nested fields of a private key
(PKCS #1, PKCS #8, SEC 1 or DSA in DER; OpenSSH), whose lengths must all fit into
each other, or a signed token, whose first part must be a JSON header that names an
algorithm. Only what can be read in full is reported, and it ends where its own
lengths say. Public keys, certificates and bare digests are not secrets.
"""

from __future__ import annotations

import json
import re
from binascii import a2b_base64
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# What is found by its looks: a pattern, which of its groups counts, and its least length.
LOOKS = {
    "assign": (re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                          re.IGNORECASE | re.ASCII), 2, 12),
    "access": (re.compile(r"AKIA[A-Z0-9]+"), 0, 18),
    # A shorter run is not worth a match of its own.
    "hex": (re.compile(r"[0-9a-f]{16,}"), 0, 16),
}
KINDS = (*LOOKS, "private_key", "signed_token")

ENCODED = r"[A-Za-z0-9+/_-]"
LINE_BREAK = r"(?:\\r)?\\n|\r?\n[\x20\t]*"
# No private key is shorter than this, nor broken into shorter lines.
RUN = re.compile(rf"(?<!{ENCODED}){ENCODED}{{40,}}")
SIGNED = re.compile(rf"(?<!{ENCODED})e[w-z0-9_-][A-Za-z0-9_-]{{9,}}(?:\.[A-Za-z0-9_-]*){{2,4}}")

INTEGER, OCTETS, SEQUENCE = 0x02, 0x04, 0x30
# Object identifiers of encryption by password (PKCS #5 and PKCS #12).
BY_PASSWORD = (bytes.fromhex("2a864886f70d0105"), bytes.fromhex("2a864886f70d010c01"))
OPENSSH = b"openssh-key-v1\0"


def _field(data: bytes, at: int = 0) -> tuple[int, int, int]:
    """Tag, start and end of the content of the DER field at ``at``."""
    tag, size, start = data[at], data[at + 1], at + 2
    if size > 0x80:
        start += size - 0x80
        size = int.from_bytes(data[at + 2:start])
    elif size == 0x80:
        raise ValueError("DER has no open lengths")
    return tag, start, start + size


def _fields(data: bytes) -> list[tuple[int, bytes]]:
    """The fields that fill ``data``."""
    found, at = [], 0
    while at < len(data):
        tag, start, at = _field(data, at)
        if at > len(data):
            raise ValueError("a field is longer than what holds it")
        found.append((tag, data[start:at]))
    return found


def _der_key(data: bytes) -> str | None:
    fields = _fields(data)
    tags = [tag for tag, _ in fields]
    if tags[:1] == [INTEGER] and len(fields[0][1]) == 1:
        if set(tags) == {INTEGER} and len(tags) in (6, 9):
            return "RSA" if len(tags) == 9 else "DSA"
        if tags[1:3] == [SEQUENCE, OCTETS] and _fields(fields[1][1])[0][0] == 0x06:
            return "PKCS #8"
        if tags[1:2] == [OCTETS] and set(tags[2:]) <= {0xA0, 0xA1}:
            return "EC"
    if tags == [SEQUENCE, OCTETS] and _fields(fields[0][1])[0][1].startswith(BY_PASSWORD):
        return "PKCS #8, encrypted"
    return None


def _openssh_size(data: bytes) -> int:
    """Length of the OpenSSH key at the start of ``data``."""
    def skip(at: int) -> int:
        end = at + 4 + int.from_bytes(data[at:at + 4])
        if at + 4 > len(data) or end > len(data):
            raise ValueError("a field is longer than what holds it")
        return end

    at = skip(skip(skip(len(OPENSSH))))  # cipher, key derivation and its options
    n_keys = int.from_bytes(data[at:at + 4])
    at += 4
    for _ in range(n_keys + 1):  # public keys, then all private ones in one field
        at = skip(at)
    return at


def read_key(data: bytes) -> tuple[str, int] | None:
    """Kind and length of the private key that ``data`` starts with."""
    try:
        if data.startswith(OPENSSH):
            return "OpenSSH", _openssh_size(data)
        tag, start, end = _field(data)
        if tag == SEQUENCE and end <= len(data) and (kind := _der_key(data[start:end])):
            return kind, end
    except (ValueError, IndexError):
        pass
    return None


def _base64(text: str) -> bytes:
    text = text.replace("-", "+").replace("_", "/")
    return a2b_base64(text[:len(text) - (len(text) % 4 == 1)] + "=" * (-len(text) % 4 % 3))


def _hex(text: str) -> bytes:
    return bytes.fromhex(text[:len(text) & ~1])


# How to decode, how many signs hold how many bytes, and the signs, over several lines.
ENCODINGS = [(decode, signs, held, re.compile(rf"{sign}+(?:(?:{LINE_BREAK}){sign}+)*"))
             for decode, signs, held, sign in ((_hex, 2, 1, "[0-9A-Fa-f]"), (_base64, 4, 3, ENCODED))]


def _keys(text: str) -> Iterator[tuple[str, int, int, str]]:
    done = 0
    for run in RUN.finditer(text):
        if run.start() < done:
            continue
        start = run[0][:40]
        for decode, signs, held, pattern in ENCODINGS:
            try:
                head = decode(start)
            except ValueError:
                continue
            if head[0] != SEQUENCE and not head.startswith(OPENSSH):
                continue
            # Line breaks become blanks, so that places stay.
            whole = re.sub(LINE_BREAK, lambda b: " " * len(b[0]), pattern.match(text, run.start())[0])
            try:
                found = read_key(decode(whole.replace(" ", "")))
            except ValueError:
                continue
            if found:
                places = [i for i, c in enumerate(whole) if c != " "]
                done = run.start() + places[-(-found[1] * signs // held) - 1] + 1
                yield "private_key", run.start(), done, found[0]
                break


def _json_object(part: str) -> dict:
    found = json.loads(_base64(part))
    return found if isinstance(found, dict) else {}


def _tokens(text: str) -> Iterator[tuple[str, int, int, str]]:
    for match in SIGNED.finditer(text):
        parts = match[0].split(".")
        try:
            header = _json_object(parts[0])
            algorithm = header.get("alg")
            if not isinstance(algorithm, str):
                continue
            n_parts = 5 if "enc" in header else 3
            if len(parts) < n_parts or n_parts == 3 and not _base64(parts[1]):
                continue
        except (ValueError, RecursionError):
            continue
        yield "signed_token", match.start(), match.start() + len(".".join(parts[:n_parts])), algorithm


def find(text: str) -> list[tuple[str, int, int, str | None]]:
    """Kind, start, end (in code points) and structure of each secret in ``text``."""
    found = [(kind, match.start(), match.end(), None) for kind, (pattern, group, least) in LOOKS.items()
             for match in pattern.finditer(text) if len(match[group]) >= least]
    found += _keys(text)
    found += _tokens(text)
    return sorted(found, key=lambda f: (f[1], KINDS.index(f[0])))


def find_secrets(documents: DataFrame) -> DataFrame:
    """One row per document: doc_id and ``secrets``, an array of (kind, start, end, structure).

    Kinds ``assign``, ``access`` and ``hex`` are found by their looks; of each, matches
    don't overlap. ``private_key`` and ``signed_token`` are confirmed by their
    structure, which says what they are. Secrets are in order of their start; one
    place can hold secrets of several kinds. Whole texts are read, in place: no rows are moved.
    Null and empty texts have no secrets; repeated rows each give a row; other columns are ignored.
    """
    secret = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()),
                        ("structure", pa.string())])
    schema = pa.schema([("doc_id", pa.int64()), ("secrets", pa.list_(secret))])

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [[dict(zip(secret.names, f)) for f in find(text.as_py() or "")] for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0).cast(pa.int64()), pa.array(found, schema.types[1])],
                                             schema=schema)

    return documents.select("doc_id", "text").mapInArrow(
        scan, "doc_id bigint, secrets array<struct<kind: string, start: bigint, end: bigint, structure: string>>")
