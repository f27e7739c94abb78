"""Finding secrets in texts: by their surroundings and shape, and by what encoded candidates decode to.

Assignments to a secret's name, cloud access ids and long hexadecimal strings are reported by their form. Base64
and hexadecimal runs are decoded as well, and reported only if the bytes parse: a private key must be a DER
sequence whose nested lengths fill it exactly (or an OpenSSH key container), a signed token must have a JSON
header that names an algorithm and a JSON body. Decoded bytes are searched in turn, so a run is also reported for
keys and tokens inside the text it encodes. PEM keys may have escaped line breaks, as in JSON; if their header lines
say that the key is encrypted, the bytes cannot parse, and must be whole cipher blocks instead.

Spans are in code points, end exclusive, in order of start, then kind. Null and empty texts have none. Equal
texts have equal spans.
"""

from __future__ import annotations

import base64
import binascii
import json
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalframe.llm.documents import id_and_text, read_documents

# Kinds in the order in which spans of equal start are listed; the first three go by form alone.
BY_FORM = ("assign", "access", "hex")
KINDS = (*BY_FORM, "private_key", "signed_token")

NAMES = ("password", "passwd", "secret", "token", "apikey", "api_key")
ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
ACCESS = re.compile(r"AKIA[A-Z0-9]{12,}")
HEX = re.compile(r"[0-9a-f]{32,}")
LONG_RUN = re.compile(r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{32,}={0,2}")
HEX_RUN = re.compile(r"(?:[0-9a-f]{2}){16,}|(?:[0-9A-F]{2}){16,}")
PEM = re.compile(r"-----BEGIN ([A-Z ]*)PRIVATE KEY-----((?:[^-]|-(?!----))*)-----END \1PRIVATE KEY-----")
ESCAPED_BREAK = re.compile(r"\\+(?:[nrt]|u000[aAdD])")
PEM_HEADER = re.compile(r"^[A-Za-z0-9-]+:.*(?:\n[ \t].*)*", re.M)
SIGNED = re.compile(r"(?<![A-Za-z0-9_-])(eyJ[A-Za-z0-9_-]+)\.(eyJ[A-Za-z0-9_-]+)\.[A-Za-z0-9_-]*")


def decoded(run: str) -> bytes:
    """Bytes of a base64 run, of either alphabet and with or without padding; none if it is not base64."""
    run = run.rstrip("=").replace("-", "+").replace("_", "/")
    try:
        return base64.b64decode(run + "=" * (-len(run) % 4), validate=True)
    except binascii.Error:
        return b""


def der_parts(data: bytes) -> list[tuple[int, bytes]] | None:
    """Tag and content of each DER element, if their lengths fill the data exactly."""
    parts, at = [], 0
    while at < len(data):
        if at + 2 > len(data):
            return None
        tag, size, at = data[at], data[at + 1], at + 2
        if size >= 0x80:
            width = size & 0x7F
            if not 1 <= width <= 4 or at + width > len(data):
                return None
            size, at = int.from_bytes(data[at:at + width]), at + width
        if at + size > len(data):
            return None
        parts.append((tag, data[at:at + size]))
        at += size
    return parts


def is_private_key(data: bytes) -> bool:
    """A version number followed by key material, in one sequence; or an OpenSSH key container."""
    if data.startswith(b"openssh-key-v1\0"):
        return True
    if not data.startswith(b"\x30"):
        return False
    outer = der_parts(data)
    if not outer or len(outer) != 1:
        return False
    inner = der_parts(outer[0][1])
    if not inner or len(inner) < 3 or inner[0] not in ((2, b"\0"), (2, b"\1")):
        return len(inner or ()) == 2 and inner[0][0] == 0x30 and inner[1][0] == 4 and bool(der_parts(inner[0][1]))  # encrypted
    return sum(len(content) for tag, content in inner if tag in (2, 4)) >= 32


def is_pem_key(body: str) -> bool:
    """Whether the text between the BEGIN and END lines holds a private key, plain or encrypted."""
    body = ESCAPED_BREAK.sub("\n", body).replace("\\", "")  # JSON may escape slashes too
    headers = " ".join(PEM_HEADER.findall(body))
    data = decoded("".join(PEM_HEADER.sub("", body).split()))
    if "ENCRYPTED" in headers and "DEK-Info:" in headers:
        return len(data) >= 32 and len(data) % 8 == 0
    return is_private_key(data)


def is_signed_token(header: str, body: str) -> bool:
    try:
        head = json.loads(decoded(header))
        return isinstance(head, dict) and isinstance(head.get("alg"), str) and isinstance(json.loads(decoded(body)), dict)
    except (ValueError, RecursionError):
        return False


def find_encoded(text: str) -> list[tuple[int, int, int]]:
    """(start, index of the kind, end) of private keys and signed tokens."""
    spans = []
    for run in LONG_RUN.finditer(text):
        start = run.start()
        spans += [(start, kind, run.end()) for kind in kinds_within(decoded(run[0]))]
        spans += [(start + m.start(), kind, start + m.end()) for m in HEX_RUN.finditer(run[0]) for kind in kinds_within(bytes.fromhex(m[0]))]
    if "-----BEGIN" in text:
        spans += [(m.start(), 3, m.end()) for m in PEM.finditer(text) if is_pem_key(m[2])]
    if "eyJ" in text:
        spans += [(m.start(), 4, m.end()) for m in SIGNED.finditer(text) if is_signed_token(m[1], m[2])]
    return spans


def kinds_within(data: bytes) -> set[int]:
    """Kinds of what decoded bytes are or contain; each decoding is shorter than its run, so this ends."""
    return {3} if is_private_key(data) else {kind for _, kind, _ in find_encoded(data.decode("latin-1"))}


def find_secrets(text: str) -> list[tuple[int, int, int]]:
    """(start, index of the kind, end) of each secret, sorted."""
    spans = find_encoded(text)
    lower = text.lower()
    if any(name in lower for name in NAMES):
        spans += [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 8]
    if "AKIA" in text:
        spans += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text)]
    spans += [(m.start(), 2, m.end()) for m in HEX.finditer(text)]
    return sorted(set(spans))


def secrets(text: Column) -> Column:
    """Array of (kind, start, end) for a text column."""
    @F.arrow_udf("array<struct<kind: string, start: int, end: int>>")
    def found(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))
        for texts in batches:
            yield pa.array([[{"kind": KINDS[k], "start": start, "end": end} for start, k, end in find_secrets(t.as_py() or "")]
                            for t in texts], kind)

    return found(text)


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets of each document: counts by kind, where they are, and a digest of those found by form."""
    def joined(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    by_form = F.filter("found", lambda s: s["kind"].isin(*BY_FORM))
    return (id_and_text(read_documents(spark, tables_dir)).select("doc_id", secrets(F.col("text")).alias("found"))
            .select("doc_id", *map(count, BY_FORM), F.sha2(joined(by_form), 256).alias("base_sha256"),
                    joined(F.col("found")).alias("spans"), *map(count, KINDS[len(BY_FORM):])))
