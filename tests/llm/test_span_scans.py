"""Secrets and personal data against plain regular expressions, and what decoding and the model add.

All credentials and personal values here are made up for the tests.
"""

import base64
import json
import random
import re

from baobab.llm import personal_data, secret_scan
from baobab.llm.secret_scan import redact, secret_spans


def der(tag: int, body: bytes) -> bytes:
    size = len(body)
    head = bytes([size]) if size < 128 else bytes([0x82]) + size.to_bytes(2, "big")
    return bytes([tag]) + head + body


def rsa_key() -> bytes:
    numbers = [b"\0", bytes(range(1, 129)), b"\1\0\1", *[bytes(range(2, 66))] * 6]
    return der(0x30, b"".join(der(2, n) for n in numbers))


def test_base_patterns_equal_plain_search():
    assign = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
    rng = random.Random(3)
    parts = ["Password", "token", "=", ": ", '"', "AKIA", "ABCD1234EFGH5678", "deadbeef01", "é", " ", "abc", "api_key", "ſecret"]
    for _ in range(3000):
        text = "".join(rng.choice(parts) for _ in range(rng.randint(0, 14)))
        plain = [("assign", *m.span()) for m in assign.finditer(text) if len(m[2]) >= 6]
        plain += [("access", *m.span()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
        plain += [("hex", *m.span()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24]
        assert sorted(plain) == sorted(s for s in secret_spans(text) if s[0] in secret_scan.BASE_KINDS)


def test_keys_are_confirmed_by_their_structure():
    key = base64.b64encode(rsa_key()).decode()
    lines = "\n".join(key[i : i + 64] for i in range(0, len(key), 64))
    text = f"-----BEGIN RSA PRIVATE KEY-----\n{lines}\n-----END"
    start = text.index("\n") + 1
    assert ("key", start, start + len(lines)) in secret_spans(text)
    assert ("key", 2, 2 + 2 * len(rsa_key())) in secret_spans("x " + rsa_key().hex())
    broken = bytearray(rsa_key())
    broken[5] += 1
    assert not [s for s in secret_spans(base64.b64encode(bytes(broken)).decode()) if s[0] == "key"]


def test_keys_with_escaped_breaks_and_indented_lines():
    key = base64.b64encode(rsa_key()).decode()
    lines = [key[i : i + 64] for i in range(0, len(key), 64)]
    for gap in ("\\n", "\\r\\n", "\\\\n", "\n    ", " \r\n\t", "\\n  "):
        body = gap.join(lines)
        text = f'"-----BEGIN PRIVATE KEY-----{gap}{body}{gap}-----END PRIVATE KEY-----"'
        assert [s for s in secret_spans(text) if s[0] == "key"] == [("key", text.index("M"), text.index("M") + len(body))], repr(gap)
        assert lines[-1] not in redact(text) and lines[1] not in redact(text)
    # A line that only looks like the beginning of a key does not hide the key behind it.
    assert [s[1] for s in secret_spans("M" * 44 + "\n" + key)] == [45]


def test_openssh_key_and_signed_token():
    field = lambda b: len(b).to_bytes(4, "big") + b
    ssh = secret_scan.OPENSSH + field(b"none") + field(b"none") + field(b"") + (1).to_bytes(4, "big") + field(b"p" * 51) + field(b"s" * 136)
    assert [s[0] for s in secret_spans(base64.b64encode(ssh).decode())] == ["key"]
    part = lambda v: base64.urlsafe_b64encode(json.dumps(v).encode()).decode().rstrip("=")
    token = f"{part({'alg': 'HS256'})}.{part({'sub': 'x'})}.c2lnbmF0dXJl"
    assert secret_spans(f"see {token} ") == [("token", 4, 4 + len(token))]
    assert secret_spans(f"{part({'typ': 'none at all'})}.abcd.efgh") == []


def test_secrets_are_masked(docs_of):
    found = secret_scan.remove_secrets(docs_of(["a token = abc123def b", "clean", None]))
    assert [r.text for r in found.orderBy("doc_id").collect()] == ["a [secret] b", "clean", None]
    assert found.columns == docs_of([]).columns
    assert redact("") == ""


def test_odd_rows(odd_docs, docs_of):
    for scan in (secret_scan.scan_secrets, personal_data.find_personal_data):
        rows = scan(odd_docs).collect()
        assert len(rows) == 8 and all(r.spans == [] for r in rows)
        assert scan(docs_of([])).count() == 0


def luhn_by_hand(number: str) -> bool:
    return sum(int(c) if i % 2 == 0 else int(c) * 2 - 9 * (int(c) > 4) for i, c in enumerate(reversed(number))) % 10 == 0


def test_personal_patterns_equal_plain_search():
    email = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
    ip = re.compile(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
    card = re.compile(r"[0-9]([\x20-]?[0-9])+")
    phone = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
    rng = random.Random(5)
    for _ in range(5000):
        text = "".join(rng.choice(["a", "1", "24", "@", ".", "- ", " ", "+", "(", "é", "4111111111111111", "255"]) for _ in range(rng.randint(0, 16)))
        digits = lambda m: re.sub("[^0-9]", "", m[0])
        plain = [("email", *m.span()) for m in email.finditer(text)]
        plain += [("ip", *m.span()) for m in ip.finditer(text) if all(int(p) <= 255 for p in m[0].split("."))]
        plain += [("card", *m.span()) for m in card.finditer(text) if 12 <= len(digits(m)) <= 19 and luhn_by_hand(digits(m))]
        plain += [("phone", *m.span()) for m in phone.finditer(text) if 9 <= len(digits(m)) <= 15]
        assert sorted(plain) == sorted(personal_data.pattern_spans(text))


def test_model_on_held_out_phrases():
    model, rng, right, total = personal_data.trained_model(), random.Random(99), 0, 0
    while total < 500:
        text, spans = personal_data.made_up_example(rng)
        if not personal_data.pattern_spans(text):
            total += 1
            right += personal_data.personal_spans(text, model) == spans
    assert right / total > 0.93


def test_numbers_in_prose_are_left_alone():
    model = personal_data.trained_model()
    for text in ("In 2019 there were 120 000 visitors.", "invoice 20240117", "version 1.2.3.4000", "pages 100-200"):
        assert [s for s in personal_data.personal_spans(text, model) if s[0] in personal_data.MODEL_KINDS] == []


def test_numbers_before_capitalised_words_and_beside_other_findings():
    model = personal_data.trained_model()
    for text, kind, number in (
        ("Call 555-123-4567. Thanks", "local_phone", "555-123-4567"),
        ("He was born 12/03/1985. He", "birth_date", "12/03/1985"),
        ("iban DE89 3704 0044 0532 0130 00. Please", "iban", "DE89 3704 0044 0532 0130 00"),
        ("call 192.168.0.1 555-123-4567", "local_phone", "555-123-4567"),
    ):
        start = text.index(number)
        assert (kind, start, start + len(number)) in personal_data.personal_spans(text, model), text
