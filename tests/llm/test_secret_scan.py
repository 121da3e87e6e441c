"""All keys, tokens and passwords here are synthetic test data built from random bytes. None is a real credential."""

from __future__ import annotations

import base64
import hashlib
import json
import re
import time
from random import Random

import pytest

from tablewright.llm import queries
from tablewright.llm.key_formats import parse_leading_key
from tablewright.llm.secret_scan import find_secrets, redact_secrets, scan
from tests.llm.support import (
    make_document,
    documents,
    make_edge_case_documents,
    read_corpus_table,
    with_conflicting_columns,
    write_corpus,
)
from tests.support import collect_by_key, get_executed_plan

random_bytes = Random(0).randbytes


def encode_der(tag: int, *parts: bytes) -> bytes:
    content = b"".join(parts)
    length_bytes = len(content).to_bytes(max((len(content).bit_length() + 7) // 8, 1))
    return (
        bytes([tag])
        + (
            length_bytes
            if len(content) < 128
            else bytes([128 + len(length_bytes)]) + length_bytes
        )
        + content
    )


def integers(version: int, *sizes: int) -> bytes:
    return encode_der(2, bytes([version])) + b"".join(
        encode_der(2, random_bytes(size)) for size in sizes
    )


def encode_algorithm_identifier(object_id: str) -> bytes:
    return encode_der(0x30, encode_der(6, bytes.fromhex(object_id)))


def encode_ssh_strings(*parts: bytes) -> bytes:
    return b"".join(len(part).to_bytes(4) + part for part in parts)


def make_openssh_key(check_bytes: bytes) -> bytes:
    private_section = (
        check_bytes
        + encode_ssh_strings(b"ssh-ed25519", random_bytes(32), random_bytes(64))
    ).ljust(136, b"\0")
    public_key = encode_ssh_strings(b"ssh-ed25519", random_bytes(32))
    return (
        b"openssh-key-v1\0"
        + encode_ssh_strings(b"none", b"none", b"")
        + (1).to_bytes(4)
        + encode_ssh_strings(public_key, private_section)
    )


def encode_base64(content: bytes | str) -> str:
    return base64.b64encode(
        content.encode() if isinstance(content, str) else content
    ).decode()


def encode_base64_wrapped(content: bytes) -> str:
    return "\n".join(re.findall(".{1,64}", encode_base64(content)))


def encode_pem(label: str, content: bytes, headers: str = "") -> str:
    return f"-----BEGIN {label}-----\n{headers}{encode_base64_wrapped(content)}\n-----END {label}-----"


def token(header: object, *segments: bytes) -> str:
    return (
        b".".join(
            map(base64.urlsafe_b64encode, [json.dumps(header).encode(), *segments])
        )
        .decode()
        .replace("=", "")
    )


RSA_OID = "2a864886f70d010101"
RSA = encode_der(0x30, integers(0, 256, 3, 256, *[128] * 5))
EC_PRIVATE_KEY = encode_der(
    0x30,
    integers(1),
    encode_der(4, random_bytes(32)),
    encode_der(0xA0, encode_der(6, random_bytes(8))),
)
PUBLIC = encode_der(
    0x30, encode_algorithm_identifier(RSA_OID), encode_der(3, random_bytes(270))
)
PKCS7_DATA = encode_der(
    0x30,
    encode_der(6, bytes.fromhex("2a864886f70d010701")),
    encode_der(0xA0, encode_der(4, random_bytes(900))),
)
KEYS = [
    ("rsa_key", RSA),
    (
        "rsa_key",
        encode_der(
            0x30, integers(0), encode_algorithm_identifier(RSA_OID), encode_der(4, RSA)
        ),
    ),
    ("dsa_key", encode_der(0x30, integers(0, 128, 20, 128, 128, 20))),
    ("ec_key", EC_PRIVATE_KEY),
    (
        "ec_key",
        encode_der(
            0x30,
            integers(0),
            encode_algorithm_identifier("2b6570"),
            encode_der(4, encode_der(4, random_bytes(32))),
        ),
    ),
    (
        "private_key",
        encode_der(
            0x30,
            integers(0),
            encode_algorithm_identifier("2a8648ce380401"),
            encode_der(4, encode_der(2, random_bytes(20))),
        ),
    ),
    (
        "encrypted_key",
        encode_der(
            0x30,
            encode_algorithm_identifier("2a864886f70d01050d"),
            encode_der(4, random_bytes(160)),
        ),
    ),
    ("key_store", encode_der(0x30, integers(3), PKCS7_DATA)),
    ("openssh_key", make_openssh_key(b"abcdabcd")),
]
SIGNED_JWT = token(
    {"alg": "HS256", "typ": "JWT"}, b'{"sub": "nobody"}', random_bytes(32)
)
LEGACY_PEM_HEADERS = f"Proc-Type: 4,ENCRYPTED\nDEK-Info: AES-128-CBC,{random_bytes(16).hex().upper()}\n\n"

# The modulus is the product of two well-known Mersenne primes, so it is trivial to factor.
P, Q = 2**521 - 1, 2**607 - 1
RSA_NUMBERS = {
    "n": P * Q,
    "e": 65537,
    "d": pow(65537, -1, (P - 1) * (Q - 1)),
    "p": P,
    "q": Q,
}
RSA_COMPONENT_BYTES = {
    name: number.to_bytes((number.bit_length() + 7) // 8)
    for name, number in RSA_NUMBERS.items()
}
ARGON2_HEADERS = f"Key-Derivation: Argon2id\nArgon2-Memory: 8192\nArgon2-Salt: {random_bytes(16).hex()}\n"


def make_jwk(**members: str | bytes) -> str:
    return json.dumps(
        members,
        default=lambda content: base64.urlsafe_b64encode(content).decode().rstrip("="),
    )


def make_xml_key(**components: bytes) -> str:
    tags = {
        name: {"n": "Modulus", "e": "Exponent"}.get(name, name.upper())
        for name in components
    }
    elements = "".join(
        f"\n  <{tags[name]}>{encode_base64_wrapped(value)}</{tags[name]}>"
        for name, value in components.items()
    )
    return f"<RSAKeyValue>{elements}\n</RSAKeyValue>"


def putty_key(
    private_blob: bytes,
    cipher: str = "none",
    kdf_headers: str = "",
    key_type: str = "ssh-ed25519",
) -> str:
    return (
        f"PuTTY-User-Key-File-3: {key_type}\nEncryption: {cipher}\nComment: made up\n"
        f"Public-Lines: 2\n{encode_base64_wrapped(encode_ssh_strings(b'ssh-ed25519', random_bytes(32)))}\n"
        f"{kdf_headers}Private-Lines: 1\n{encode_base64_wrapped(private_blob)}\nPrivate-MAC: {random_bytes(32).hex()}"
    )


def confirmed(text: str) -> list[tuple[str, str]]:
    return [
        (span.kind, text[span.start : span.end])
        for span in scan(text)
        if span.confirmed
    ]


@pytest.mark.parametrize("kind, key", KEYS, ids=[kind for kind, _ in KEYS])
def test_detects_exact_key_span_in_every_encoding(kind, key):
    pem = encode_pem("PRIVATE KEY", key)
    basic_encodings = [
        pem,
        pem.replace("\n", "\r\n  "),
        json.dumps(pem)[1:-1],
        encode_base64(key),
        encode_base64_wrapped(key),
        key.hex(),
    ]
    for encoded in [
        *basic_encodings,
        key.hex().upper(),
        encode_base64(pem),
        encode_base64(json.dumps({"key": encode_base64(pem)})),
    ]:
        assert confirmed(f"é🌿 key: {encoded}, said nobody") == [(kind, encoded)]
    assert (
        confirmed(
            f"{'f' * 41}\n{encode_base64_wrapped(key)}\n{encode_base64_wrapped(key)}\nmore words"
        )
        == [(kind, encode_base64_wrapped(key))] * 2
    )


@pytest.mark.parametrize(
    "kind, written",
    [
        ("signed_token", SIGNED_JWT),
        ("signed_token", encode_base64(f"Bearer {SIGNED_JWT}")),
        ("signed_token", token({"alg": "RS256"}, b"", random_bytes(256))),
        (
            "encrypted_token",
            token(
                {"alg": "dir", "enc": "A128GCM"},
                b"",
                random_bytes(12),
                random_bytes(50),
                random_bytes(16),
            ),
        ),
        (
            "encrypted_key",
            encode_pem("RSA PRIVATE KEY", random_bytes(608), LEGACY_PEM_HEADERS),
        ),
        (
            "pgp_key",
            encode_pem(
                "PGP PRIVATE KEY BLOCK",
                b"\x95\x01\x00\x04" + random_bytes(255) + b"\xcd\x02ab",
                "\n",
            ),
        ),
        (
            "pgp_key",
            encode_pem(
                "PGP PRIVATE KEY BLOCK",
                b"\xc5\xc0\x08\x04" + random_bytes(199),
                "Version: 1\n\n",
            ),
        ),
    ],
)
def test_confirms_tokens_and_armored_keys_by_header_and_length(kind, written):
    assert confirmed(f"See.eyewitnesses.{written}. Next") == [(kind, written)]


@pytest.mark.parametrize(
    "kind, key",
    [
        ("rsa_key", make_jwk(kty="RSA", kid="made up", **RSA_COMPONENT_BYTES)),
        (
            "rsa_key",
            make_jwk(
                kty="RSA",
                n=RSA_COMPONENT_BYTES["n"],
                e=RSA_COMPONENT_BYTES["e"],
                d=RSA_COMPONENT_BYTES["d"],
            ).replace('"', "'"),
        ),
        (
            "ec_key",
            make_jwk(
                kty="EC",
                crv="P-384",
                x=random_bytes(48),
                y=random_bytes(48),
                d=random_bytes(48),
            ),
        ),
        (
            "ec_key",
            re.sub(
                r'"(\w+)":',
                r"\n \1:",
                make_jwk(
                    kty="OKP", crv="Ed25519", x=random_bytes(32), d=random_bytes(32)
                ),
            ),
        ),
        ("symmetric_key", make_jwk(kty="oct", k=random_bytes(16))),
        ("rsa_key", make_xml_key(**RSA_COMPONENT_BYTES)),
        ("putty_key", putty_key(encode_ssh_strings(random_bytes(32)))),
        ("putty_key", putty_key(random_bytes(48), "aes256-cbc", ARGON2_HEADERS)),
    ],
    ids=lambda value: value[:13],
)
def test_detects_structured_keys_in_raw_json_escaped_and_base64_forms(kind, key):
    for variant in (
        key,
        key.replace("\n", "\r\n"),
        json.dumps(key)[1:-1],
        encode_base64(key),
    ):
        assert confirmed(f'🌿 {{"keys": [{variant}]}}') == [(kind, variant)]


@pytest.mark.parametrize(
    "written",
    [
        make_jwk(kty="RSA", n=RSA_COMPONENT_BYTES["n"], e=RSA_COMPONENT_BYTES["e"]),
        make_jwk(kty="RSA", **RSA_COMPONENT_BYTES | {"q": RSA_COMPONENT_BYTES["p"]}),
        make_jwk(kty="EC", crv="P-256", x=random_bytes(32), y=random_bytes(32)),
        make_jwk(
            kty="EC",
            crv="P-256",
            x=random_bytes(32),
            y=random_bytes(32),
            d="your-key-here",
        ),
        make_jwk(kty="EC"),
        make_jwk(kty="oct", k="changeme"),
        make_xml_key(n=RSA_COMPONENT_BYTES["n"], e=RSA_COMPONENT_BYTES["e"]),
        make_xml_key(**RSA_COMPONENT_BYTES | {"p": random_bytes(66)}),
        putty_key(random_bytes(36)),
        putty_key(random_bytes(47), "aes256-cbc"),
        putty_key(encode_ssh_strings(random_bytes(32)), key_type="ssh-rsa"),
        encode_pem("RSA PRIVATE KEY", random_bytes(600)),
        encode_pem("RSA PRIVATE KEY", RSA[:-1]),
        encode_pem("RSA PRIVATE KEY", random_bytes(601), LEGACY_PEM_HEADERS),
        encode_pem("PUBLIC KEY", PUBLIC),
        encode_pem(
            "CERTIFICATE",
            encode_der(
                0x30,
                encode_der(0x30, integers(2), PUBLIC),
                encode_algorithm_identifier(RSA_OID),
                encode_der(3, random_bytes(256)),
            ),
        ),
        encode_pem("PGP PUBLIC KEY BLOCK", b"\x99\x01\x00\x04" + random_bytes(255)),
        "-----BEGIN PRIVATE KEY-----\nyour key here\n-----END PRIVATE KEY-----",
        encode_base64(
            encode_der(
                0x30,
                integers(0),
                encode_algorithm_identifier(RSA_OID),
                encode_der(4, EC_PRIVATE_KEY),
            )
        ),
        encode_base64(EC_PRIVATE_KEY[:-9] + b"\x09" + EC_PRIVATE_KEY[-8:]),
        encode_base64(make_openssh_key(b"abcdabce")),
        SIGNED_JWT[:-4],
        token({"alg": "none"}, b"{}", b""),
        token({"alg": ["HS256"]}, b"{}", random_bytes(32)),
        token({"typ": "JWT"}, b"{}", random_bytes(32)),
    ],
)
def test_public_keys_and_invalid_secrets_are_not_confirmed(written):
    assert confirmed(written) == []


def test_key_parser_rejects_random_or_truncated_bytes_and_does_not_raise_on_corruption():
    rng = Random(1)
    assert not any(
        parse_leading_key(encode_der(0x30, rng.randbytes(rng.randrange(200))))
        for _ in range(20_000)
    )
    for _, key in KEYS:
        assert not any(parse_leading_key(key[:size]) for size in range(len(key)))
        for offset in range(min(len(key), 150)):
            parse_leading_key(key[:offset] + rng.randbytes(1) + key[offset + 1 :])


@pytest.mark.parametrize(
    "unit",
    [
        *(
            "a",
            "eyJhbGciOiJIUzI1NiJ9.",
            "token ",
            "-----BEGIN A-----",
            "M" * 64 + "\n",
            encode_base64(KEYS[4][1]) + "\n",
        ),
        *(
            '{"kty": ',
            "<RSAKeyValue><D>",
            "PuTTY-User-Key-File-2: a Encryption: none Comment: ",
        ),
    ],
)
def test_long_repetitive_texts_are_scanned_quickly(unit):
    start_time = time.process_time()
    scan(unit * (500_000 // len(unit)))
    assert time.process_time() - start_time < 10


def reference_regex_scan(text: str | None) -> tuple:
    assignment_pattern = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    matches_by_kind = {
        "assign": [
            match
            for match in re.finditer(assignment_pattern, text or "", re.I | re.A)
            if len(match[2]) >= 6
        ],
        "access": [
            match
            for match in re.finditer("AKIA[A-Z0-9]+", text or "")
            if len(match[0]) >= 20
        ],
        "hex": [
            match
            for match in re.finditer("[0-9a-f]+", text or "")
            if len(match[0]) >= 24
        ],
    }
    spans = sorted(
        (match.start(), kind_index, kind, match.end())
        for kind_index, kind in enumerate(matches_by_kind)
        for match in matches_by_kind[kind]
    )
    serialized_spans = ",".join(
        f"{kind}:{start}:{end}" for start, _, kind, end in spans
    )
    return (
        *map(len, matches_by_kind.values()),
        hashlib.sha256(serialized_spans.encode()).hexdigest(),
        serialized_spans,
    )


def test_report_matches_regex_reference_and_adds_confirmed_spans(
    spark, sample_dir, tmp_path
):
    rng = Random(2)
    fragments = ["token", "API_Key", "passwd", "to\N{KELVIN SIGN}en", *"=:=:'\" \n🌿"]
    fragments += ["AKIA", "0123456789", "abcde", "ZZZZZZ"]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(40))) for _ in range(3000)]
    texts += [
        row["text"]
        for row in read_corpus_table(sample_dir, "documents")
        + make_edge_case_documents()
    ]
    texts.append(f"🌿 token={SIGNED_JWT}")
    report = queries.secret_spans(
        spark,
        write_corpus(
            tmp_path, documents=[make_document(*row) for row in enumerate(texts)]
        ),
    )

    expected = [reference_regex_scan(text) for text in texts]
    expected[-1] = (
        *expected[-1][:4],
        f"assign:2:{len(texts[-1])},signed_token:8:{len(texts[-1])}",
    )
    actual = collect_by_key(
        report, "doc_id", "n_assign", "n_access", "n_hex", "base_sha256", "spans"
    )
    assert actual == dict(enumerate(expected))
    assert (
        "Exchange" not in get_executed_plan(report)
        and get_executed_plan(report).count("ArrowEvalPython") == 1
    )


def test_redaction_merges_overlapping_spans(spark):
    texts = [
        f"🌿 token={'a' * 30} and {SIGNED_JWT}!",
        encode_pem("PRIVATE KEY", RSA),
        "nothing",
        "",
        None,
    ]
    docs = with_conflicting_columns(documents(spark, texts))
    redacted_df = redact_secrets(docs, "#")
    assert redacted_df.columns == docs.columns
    assert collect_by_key(redacted_df, "doc_id", "text", "n_chars") == dict(
        enumerate(
            [("🌿 # and #!", 10), ("#", 1), ("nothing", 7), ("", None), (None, None)]
        )
    )
    assert (
        collect_by_key(
            redact_secrets(docs, "#", only_confirmed=True), "doc_id", "text"
        )[0]
        == f"🌿 token={'a' * 30} and #!"
    )
    assert redact_secrets(docs.union(docs)).count() == 10
    assert (
        find_secrets(docs.limit(0)).isEmpty()
        and redact_secrets(docs.limit(0)).isEmpty()
    )
