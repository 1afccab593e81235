"""Secrets in texts: patterns, and encoded candidates confirmed by their structure."""

from __future__ import annotations

import base64
import binascii
import json
import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from changefeed.llm.text import whole_text

SPANS = "array<struct<kind:string,start:int,end:int>>"

ASSIGNMENT = re.compile(
    r"""([Pp][Aa][Ss][Ss][Ww][Oo][Rr][Dd]|[Pp][Aa][Ss][Ss][Ww][Dd]|[Ss][Ee][Cc][Rr][Ee][Tt]|[Tt][Oo][Kk][Ee][Nn]"""
    r"""|[Aa][Pp][Ii]_?[Kk][Ee][Yy])["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
)
ACCESS_ID = re.compile(r"AKIA[A-Z0-9]{14,}")
HEX = re.compile(r"[0-9a-f]{16,}")
#: Three base64url parts, the first of which starts an object with a text key.
SIGNED_TOKEN = re.compile(r"(?<![A-Za-z0-9_-])eyJ[A-Za-z0-9_-]+\.eyJ[A-Za-z0-9_-]*\.[A-Za-z0-9_-]*")
#: Line breaks and slashes may be escaped, as in JSON and in environment settings.
KEY_BLOCK = re.compile(r"-----BEGIN ([A-Z0-9 ]*PRIVATE KEY)-----((?:[A-Za-z0-9+/=\s]|\\+[nrt/])+)-----END \1-----")
ESCAPED_SPACE = re.compile(r"\\+[nrt]|\\+(?=/)|\s")
ENCODED = re.compile(r"[A-Za-z0-9+/_-]{24,}={0,2}")
#: What parts the lines of one encoded value: a line break, real or escaped, and the next line's indent.
BREAK = re.compile(r"(?:[\x20\t]*+(?:[\r\n]|\\+[nr]))++[\x20\t]*+")
#: The last line of an encoded value, with nothing behind it.
LAST_LINE = re.compile(BREAK.pattern + r"([A-Za-z0-9+/_-]++={0,2}+)(?![\x20\t]*+[^\s\\\"'`,;<)}\]-])")

PATTERN_KINDS = ("assign", "access", "hex")
#: All kinds, in the order in which spans with one start are listed.
KINDS = (*PATTERN_KINDS, "signed_token", "private_key", "encoded_key", "encoded_secret")


def pattern_spans(text: str) -> Iterator[tuple[str, int, int]]:
    """Spans that their pattern alone makes a secret."""
    for m in ASSIGNMENT.finditer(text):
        if m.end(2) - m.start(2) >= 12:
            yield "assign", m.start(), m.end()
    if "AKIA" in text:
        for m in ACCESS_ID.finditer(text):
            yield "access", m.start(), m.end()
    for m in HEX.finditer(text):
        yield "hex", m.start(), m.end()


def decoded(candidate: str) -> Iterator[bytes]:
    """The bytes that a candidate may stand for, read as hex and as base64."""
    if len(candidate) % 2 == 0 and re.fullmatch(r"[0-9A-Fa-f]+", candidate):
        yield bytes.fromhex(candidate)
    bare = candidate.rstrip("=")
    if len(bare) % 4 != 1:
        try:
            yield base64.b64decode(bare + "=" * (-len(bare) % 4), altchars=b"-_" if re.search("[-_]", bare) else None)
        except binascii.Error:
            return


def is_key_encoding(data: bytes) -> bool:
    """Whether ``data`` has the nested lengths of an encoded private key.

    That is an ASN.1 sequence that fills the data and whose members fill it in
    turn.  It begins with a version number, or holds an algorithm and encrypted
    bytes; public keys, certificates and signatures begin otherwise.
    """
    if data.startswith(b"openssh-key-v1\0"):
        return True
    members = _members(data) if data[:1] == b"\x30" else []
    if len(members) < 2:
        return False
    (tag, length), (following, _) = members[:2]
    return (tag == 0x02 and length == 1) or (len(members) == 2 and (tag, following) == (0x30, 0x04))


def _length(data: bytes, at: int) -> tuple[int, int]:
    """The ASN.1 length at ``at`` and the place after it; -1 if there is none."""
    if at >= len(data):
        return -1, at
    first = data[at]
    if first < 0x80:
        return first, at + 1
    size = first & 0x7F
    if not 1 <= size <= 4 or at + 1 + size > len(data):
        return -1, at
    return int.from_bytes(data[at + 1 : at + 1 + size]), at + 1 + size


def _members(data: bytes) -> list[tuple[int, int]]:
    """Tag and length of each member of an ASN.1 sequence; none unless they fill it and it fills the data."""
    length, at = _length(data, 1)
    if length < 8 or at + length != len(data):
        return []
    members = []
    while at < len(data):
        tag = data[at]
        length, body = _length(data, at + 1)
        if length < 0 or tag not in (0x02, 0x03, 0x04, 0x05, 0x06, 0x30, 0xA0, 0xA1):
            return []
        members.append((tag, length))
        at = body + length
    return members if at == len(data) else []


def encoded_values(text: str) -> Iterator[tuple[int, int, str]]:
    """Start, end and characters of what may be encoded: every long line part, and wrapped lines joined.

    Wrapped lines have one width, and a shorter one may end them.  As that may
    also be a word of the text, they are given with and without it.
    """
    lines = []
    for m in ENCODED.finditer(text):
        # The letter of an escaped line break isn't part of the line behind it.
        escaped = text[m.start() - 1 : m.start()] == "\\" and text[m.start()] in "nrt"
        lines.append((m.start() + escaped, m.end()))
        yield *lines[-1], text[slice(*lines[-1])]
    k = 0
    while k < len(lines):
        first, width = k, lines[k][1] - lines[k][0]
        while (
            k + 1 < len(lines)
            and lines[k + 1][1] - lines[k + 1][0] == width
            and BREAK.fullmatch(text, lines[k][1], lines[k + 1][0])
        ):
            k += 1
        start, end = lines[first][0], lines[k][1]
        joined = "".join(text[a:b] for a, b in lines[first : k + 1])
        last = LAST_LINE.match(text, end)
        if last and len(last[1]) < width:
            yield start, last.end(), joined + last[1]
        if k > first:
            yield start, end, joined
        k += 1


def is_token_header(part: str) -> bool:
    """Whether a base64url part decodes to a JSON object that names an algorithm."""
    try:
        head = json.loads(base64.urlsafe_b64decode(part + "=" * (-len(part) % 4)))
    except (ValueError, RecursionError):  # text that is no JSON, or nested too deeply for a header
        return False
    return isinstance(head, dict) and isinstance(head.get("alg"), str)


def confirmed_spans(text: str) -> Iterator[tuple[str, int, int]]:
    """Spans whose decoded content has the structure of a secret."""
    if "eyJ" in text:
        for m in SIGNED_TOKEN.finditer(text):
            if is_token_header(m[0].partition(".")[0]):
                yield "signed_token", m.start(), m.end()
    if "-----BEGIN" in text:
        for m in KEY_BLOCK.finditer(text):
            body = ESCAPED_SPACE.sub("", m[2])
            if any(map(is_key_encoding, decoded(body))):
                yield "private_key", m.start(), m.end()
    for start, end, value in encoded_values(text):
        for data in decoded(value):
            if is_key_encoding(data):
                yield "encoded_key", start, end
                break
            if data.isascii() and any(True for _ in pattern_spans(data.decode("ascii"))):
                yield "encoded_secret", start, end
                break


def secret_spans(text: str) -> list[tuple[str, int, int]]:
    """All secrets of a text, by start and then in the order of ``KINDS``."""
    found = [*pattern_spans(text), *confirmed_spans(text)]
    return sorted(found, key=lambda s: (s[1], KINDS.index(s[0]), s[2]))


def _find(texts: pd.Series) -> pd.Series:
    return texts.map(secret_spans)


def find_secrets(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Secrets in every document.

    Returns one row per input row: ``doc_id`` and ``secrets``, an array of
    (kind, start, end) in code points, end exclusive.  Null and empty texts have
    none.  Each text is scanned whole and on its own, so nothing is shuffled.
    """
    find = F.pandas_udf(_find, SPANS)
    return docs.select(F.col(doc_id).alias("doc_id"), find(whole_text(text)).alias("secrets"))


def mask_text(text: str) -> str:
    """``text`` with a mark such as [ACCESS] in place of each secret; spans that overlap share one."""
    out, at = [], 0
    for kind, start, end in secret_spans(text):
        if start >= at:
            out += [text[at:start], f"[{kind.upper()}]"]
        at = max(at, end)
    return "".join([*out, text[at:]])


def mask(text: Column) -> Column:
    """The text with all secrets masked; null stays null."""

    def masked(texts: pd.Series) -> pd.Series:
        return texts.map(mask_text, na_action="ignore")

    masked.__annotations__ = {"texts": pd.Series, "return": pd.Series}
    return F.pandas_udf(masked, "string")(text)
