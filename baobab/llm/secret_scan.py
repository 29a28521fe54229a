"""Secrets in text: credential patterns, and decoded values whose structure proves them.

Three patterns report what looks like a credential: an assignment to a
password-like name, an access key id and a long hexadecimal run. Two more
kinds are reported only after decoding confirms them:

* ``key``: base64 or hexadecimal text that decodes to a private key. A DER
  key must be a sequence whose nested lengths fill it exactly and whose
  members are those of an RSA, elliptic-curve or PKCS #8 private key; an
  OpenSSH key must carry its magic string and complete length-prefixed fields.
* ``token``: three dot-separated base64url parts whose first part is a JSON
  header naming a signing algorithm.

The declared length of a key also tells where it ends, so text behind it is
not part of the finding.
"""

from __future__ import annotations

import base64
import binascii
import json
import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructType

#: Kinds in the order in which findings with the same start are listed.
KINDS = ("assign", "access", "hex", "key", "token")
BASE_KINDS = KINDS[:3]

ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"(?<![0-9a-f])[0-9a-f]{24,}")

# Lines of a key end in line breaks, which JSON and source code write as backslash and letter; white space can surround them.
BLANK = r"(?:[ \t]|\\+t)*+"
LINE_BREAK = rf"{BLANK}(?:(?:[\r\n]|\\+[rn]){BLANK})++"
# A DER sequence starts with byte 0x30: "M" in base64, "30" in hexadecimal.
KEY_LINE = re.compile(r"(?:(?<![A-Za-z0-9+/=])|(?<=\\[nrt]))(?:M[A-Za-z0-9+/]{39}|b3BlbnNzaC1rZXktdjE)[A-Za-z0-9+/]*+")
MORE_LINES = re.compile(rf"(?:{LINE_BREAK}[A-Za-z0-9+/]++)*+")
KEY_PART = re.compile(rf"{LINE_BREAK}|([A-Za-z0-9+/]++)")
KEY_HEX = re.compile(r"(?<![0-9A-Fa-f])30[0-9A-Fa-f]{78,}")
TOKEN = re.compile(r"(?<![A-Za-z0-9_-])(e[wy][A-Za-z0-9_-]{8,})\.[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+")

INTEGER, OCTETS, SEQUENCE = 0x02, 0x04, 0x30
OPENSSH = b"openssh-key-v1\0"

Span = tuple[str, int, int]


def der_header(data: bytes, at: int = 0) -> tuple[int, int, int] | None:
    """(tag, first content byte, end) of the DER value at ``at``."""
    if at + 2 > len(data):
        return None
    tag, length, start = data[at], data[at + 1], at + 2
    if length >= 0x80:
        width = length & 0x7F
        if not 1 <= width <= 4 or start + width > len(data):
            return None
        length, start = int.from_bytes(data[start : start + width], "big"), start + width
    return tag, start, start + length


def der_members(data: bytes, start: int, end: int) -> list[tuple[int, int, int]] | None:
    """Members of a constructed value, or None unless they fill it exactly."""
    members = []
    while start < end:
        member = der_header(data, start)
        if member is None or member[2] > end:
            return None
        members.append(member)
        start = member[2]
    return members if start == end else None


def der_private_key(data: bytes) -> int | None:
    """Length of the private key that ``data`` begins with."""
    outer = der_header(data)
    if outer is None or outer[0] != SEQUENCE or outer[2] > len(data):
        return None
    members = der_members(data, outer[1], outer[2])
    if not members or members[0][0] != INTEGER or data[members[0][1] : members[0][2]] not in (b"\0", b"\1"):
        return None
    tags = [m[0] for m in members]
    rsa = len(tags) >= 9 and set(tags[:9]) == {INTEGER}
    curve = len(tags) >= 2 and tags[1] == OCTETS and all(t in (0xA0, 0xA1) for t in tags[2:])
    pkcs8 = len(tags) >= 3 and tags[1:3] == [SEQUENCE, OCTETS] and bool(der_members(data, *members[1][1:]))
    return outer[2] if rsa or curve or pkcs8 else None


def openssh_private_key(data: bytes) -> int | None:
    """Length of the OpenSSH private key that ``data`` begins with."""
    if not data.startswith(OPENSSH):
        return None
    at, keys = len(OPENSSH), 1
    fields = 3
    while fields:
        at += 4 + int.from_bytes(data[at : at + 4], "big")
        fields -= 1
    keys = int.from_bytes(data[at : at + 4], "big")
    at += 4
    if not 1 <= keys <= 16:
        return None
    for _ in range(keys + 1):
        if at + 4 > len(data):
            return None
        at += 4 + int.from_bytes(data[at : at + 4], "big")
    return at if at <= len(data) else None


def may_begin_key(line: str) -> bool:
    """Whether a first line of base64 text begins like a private key: with a sequence whose first member is 0 or 1, or with OpenSSH's name."""
    data = base64.b64decode(line[:16])
    outer = der_header(data)
    return OPENSSH.startswith(data) or outer is not None and data[outer[1] : outer[1] + 3] in (b"\2\1\0", b"\2\1\1")


def key_spans(text: str) -> Iterator[Span]:
    at = 0
    while m := KEY_LINE.search(text, at):
        at = m.end()
        if not may_begin_key(m[0]):
            continue
        end = MORE_LINES.match(text, at).end()
        places = [i for part in KEY_PART.finditer(text, m.start(), end) if part[1] for i in range(*part.span())]
        whole = "".join(map(text.__getitem__, places))
        data = base64.b64decode(whole[: len(whole) // 4 * 4] + (whole[len(whole) // 4 * 4 :] + "==")[:4] * (len(whole) % 4 > 1))
        length = der_private_key(data) or openssh_private_key(data)
        if length:
            at = places[-(-length * 4 // 3) - 1] + 1
            while text[at : at + 1] == "=":
                at += 1
            yield "key", m.start(), at
    for m in KEY_HEX.finditer(text):
        length = der_private_key(binascii.unhexlify(m[0][: len(m[0]) // 2 * 2]))
        if length:
            yield "key", m.start(), m.start() + 2 * length


def token_spans(text: str) -> Iterator[Span]:
    for m in TOKEN.finditer(text):
        try:
            header = json.loads(base64.urlsafe_b64decode(m[1] + "=" * (-len(m[1]) % 4)))
        except (ValueError, RecursionError):
            continue
        if isinstance(header, dict) and isinstance(header.get("alg"), str):
            yield "token", *m.span()


def secret_spans(text: str | None) -> list[Span]:
    """All findings (kind, start, end) by start, then kind; offsets count code points."""
    text = text or ""
    found = [("assign", *m.span()) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    found += [("access", *m.span()) for m in ACCESS.finditer(text) if len(m[0]) >= 20]
    found += [("hex", *m.span()) for m in HEX.finditer(text)]
    found += key_spans(text)
    found += token_spans(text)
    return sorted(found, key=lambda s: (s[1], KINDS.index(s[0]), s[2]))


SPANS_TYPE = ArrayType(StructType().add("kind", StringType()).add("start", IntegerType()).add("end", IntegerType()))


@F.pandas_udf(SPANS_TYPE)
def secrets_in(texts: pd.Series) -> pd.Series:
    return pd.Series([[{"kind": k, "start": a, "end": b} for k, a, b in secret_spans(t)] for t in texts], dtype=object)


@F.pandas_udf(StringType())
def without_secrets(texts: pd.Series) -> pd.Series:
    return texts.map(redact)


def redact(text: str | None, mark: str = "[secret]") -> str | None:
    """``text`` with every finding replaced by ``mark``; overlapping findings share one mark."""
    parts, done, covered = [], 0, -1
    for _, start, end in secret_spans(text):
        if start >= covered:
            parts += [text[done:start], mark]
        covered = done = max(covered, end)
    return "".join([*parts, text[done:]]) if parts else text


def scan_secrets(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """(id, spans) for every row: the findings of its whole text.

    A null or empty text has no findings. Rows are judged one by one, so
    repeated rows and null ids come back as they are; other columns are not
    read. An empty table gives an empty result.
    """
    return docs.select(F.col(id_column), secrets_in(F.col(text_column)).alias("spans"))


def remove_secrets(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """``docs`` with the findings in its text replaced by a mark; all rows and columns stay."""
    return docs.withColumn(text_column, without_secrets(F.col(text_column)))


def span_list(spans: Column) -> Column:
    """Spans as ``kind:start:end``, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
