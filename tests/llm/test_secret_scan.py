"""All keys, tokens and passwords here are made up for the test."""

import base64
import json
import random
import re

from pyspark.sql import functions as F

from vitalframe.llm import secret_scan


def der(tag: int, content: bytes) -> bytes:
    size = len(content)
    return bytes([tag]) + (bytes([size]) if size < 128 else b"\x82" + size.to_bytes(2)) + content


KEY = der(0x30, der(2, b"\0") + b"".join(der(2, bytes(range(1, n))) for n in (130, 4, 130, 65)))


def jwt(header) -> str:
    parts = [json.dumps(header).encode(), b'{"sub": "nobody"}', b"\1" * 32]
    return ".".join(base64.urlsafe_b64encode(p).decode().rstrip("=") for p in parts)


def kinds(text: str) -> list[str]:
    return [(secret_scan.KINDS[k], text[a:b]) for a, k, b in secret_scan.find_secrets(text)]


def test_decoded_structures_are_confirmed():
    body = base64.b64encode(KEY).decode()
    pem = f"-----BEGIN RSA PRIVATE KEY-----\n{body[:64]}\n{body[64:]}\n-----END RSA PRIVATE KEY-----"
    assert ("private_key", pem) in kinds("é " + pem + " after")
    assert kinds(f"key {body} end") == [("private_key", body)]
    assert ("private_key", KEY.hex()) in kinds(KEY.hex())
    token = jwt({"alg": "HS256"})
    assert ("signed_token", token) in kinds(f"Bearer {token},")
    broken = base64.b64encode(KEY[:-1] + b"\0\0").decode()
    assert kinds(broken) == [] and kinds(jwt({"typ": "none"})) == []


def test_keys_in_other_wrappings():
    body = base64.b64encode(KEY).decode()
    pem = f"-----BEGIN RSA PRIVATE KEY-----\n{body[:64]}\n{body[64:]}\n-----END RSA PRIVATE KEY-----"
    escaped = json.dumps(pem)[1:-1]
    assert ("private_key", escaped) in kinds(f'{{"private_key": "{escaped}"}}')
    headers = "Proc-Type: 4,ENCRYPTED\nDEK-Info: AES-256-CBC,00112233445566778899AABBCCDDEEFF\n\n"
    locked = f"-----BEGIN RSA PRIVATE KEY-----\n{headers}{base64.b64encode(bytes(range(64))).decode()}\n-----END RSA PRIVATE KEY-----"
    assert ("private_key", locked) in kinds(locked)
    assert ("private_key", json.dumps(locked)[1:-1]) in kinds(json.dumps(locked))
    assert "private_key" not in dict(kinds(locked.replace(headers, "")))
    for inner, kind in ((pem, "private_key"), (locked, "private_key"), (f"Bearer {jwt({'alg': 'HS256'})}", "signed_token")):
        once = base64.b64encode(inner.encode()).decode()
        for run in (once, inner.encode().hex(), base64.b64encode(f"tls.key: {once}\n".encode()).decode()):
            assert (kind, run) in kinds(f"data: {run}\n")


def test_forms_equal_plain_patterns():
    rng = random.Random(5)
    parts = ["password", "PassWd", "secret", "ToKen", "api_key", "apikey", '"', "'", " ", ":", "=", "AKIA", "ABCD1234EFGH", "0af3" * 8,
             "0" * 31, "g", "é", "\n", "-", "/", "abc", "KKey", "ſecret"]
    rules = [(r"""(?ai:(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+))""", lambda m: len(m[2]) >= 8),
             (r"AKIA[A-Z0-9]+", lambda m: len(m[0]) >= 16), (r"[0-9a-f]+", lambda m: len(m[0]) >= 32)]
    for _ in range(3000):
        text = "".join(rng.choice(parts) for _ in range(rng.randint(0, 25)))
        want = sorted((m.start(), k, m.end()) for k, (rule, good) in enumerate(rules) for m in re.finditer(rule, text) if good(m))
        assert [s for s in secret_scan.find_secrets(text) if s[1] < 3] == want, text


def test_rows_of_every_kind(spark):
    rows = [(1, None), (2, ""), (3, 'token = "abcdefgh1"'), (3, 'token = "abcdefgh1"'), (None, "x" * 200_000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = [r[0] for r in docs.select(secret_scan.secrets(F.col("text"))).collect()]
    assert [len(f) for f in found] == [0, 0, 1, 1, 0]
    assert found[2][0].asDict() == {"kind": "assign", "start": 0, "end": 18}
