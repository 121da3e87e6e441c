"""Validate the structure of private keys and signed tokens to rule out false positives.

Random bytes almost never contain consistent nested lengths, and certificates and public keys have other structures.
"""

from __future__ import annotations

import json
import re
from collections.abc import Mapping, Sequence
from contextlib import suppress
from typing import NamedTuple

# ASN.1 DER tags, and the bit that marks a constructed element.
OCTET_STRING = 0x04
OBJECT_ID = 0x06
SEQUENCE = 0x30
CONSTRUCTED = 0x20

# Hex-encoded OIDs: algorithms that wrap a key in another format, and curves with their key sizes.
WRAPPED_KINDS = {"2a864886f70d010101": "rsa_key", "2a8648ce3d0201": "ec_key"}
CURVE_KEY_BYTES = {"2b656e": 32, "2b656f": 56, "2b6570": 32, "2b6571": 57}

# OID prefixes of password-based encryption schemes, and the PKCS #7 data content type used by key stores.
PASSWORD_SCHEMES = ("2a864886f70d0105", "2a864886f70d010c01")
PLAIN_DATA = "2a864886f70d010701"

OPENSSH_MAGIC = b"openssh-key-v1\0"
PGP_SECRET_KEY_TAG = 5
PGP_KEY_VERSIONS = (3, 4, 5, 6)

# Valid signature sizes for each `alg` in a JWT header.
SIGNATURE_BYTES = {
    **{f"HS{bits}": [bits // 8] for bits in (256, 384, 512)},
    **{
        f"{padding}{bits}": range(128, 2049)
        for padding in ("RS", "PS")
        for bits in (256, 384, 512)
    },
    **{
        "ES256": [64],
        "ES256K": [64],
        "ES384": [96],
        "ES512": [132],
        "EdDSA": [64, 114],
    },
}

# Private scalar size for each JSON Web Key (JWK) curve, and valid RSA modulus sizes.
SCALAR_BYTES = {
    **{"P-256": 32, "P-384": 48, "P-521": 66, "secp256k1": 32},
    **{"Ed25519": 32, "Ed448": 57, "X25519": 32, "X448": 56},
}
MODULUS_BYTES = range(64, 2050)


class MalformedKeyError(ValueError):
    """Raised when the bytes do not match the format being parsed."""


class Key(NamedTuple):
    kind: str
    size: int


def declared_size(header: bytes, available: int) -> int:
    """Return how many of the available bytes a key starting with `header` could span, or 0 if it cannot be a key."""
    if header.startswith(OPENSSH_MAGIC):
        return available
    with suppress(MalformedKeyError):
        reader = _Reader(header)
        tag, length = reader.der_header()
        if tag == SEQUENCE and reader.place + length <= available:
            return reader.place + length
    return 0


def parse_leading_key(content: bytes) -> Key | None:
    """Parse the DER or OpenSSH private key at the start of `content`, or return None if there is none."""
    reader = _Reader(content)
    with suppress(MalformedKeyError):
        kind = (
            _classify_openssh_key(reader)
            if content.startswith(OPENSSH_MAGIC)
            else _classify_der_key(reader)
        )
        return Key(kind, reader.place)
    return None


def is_pgp_secret_key(content: bytes) -> bool:
    """Return whether `content` consists of complete OpenPGP packets, starting with a secret key packet."""
    reader = _Reader(content)
    with suppress(MalformedKeyError):
        tag, body = reader.pgp_packet()
        while not reader.is_done:
            reader.pgp_packet()
        return (
            tag == PGP_SECRET_KEY_TAG and len(body) > 32 and body[0] in PGP_KEY_VERSIONS
        )
    return False


def is_putty_key(
    key_type: str, is_encrypted: bool, public_blob: bytes, private_blob: bytes
) -> bool:
    """Return whether both blobs parse as length-prefixed strings. An encrypted blob need only be block-aligned."""
    with suppress(MalformedKeyError):
        fields = _parse_ssh_strings(public_blob)
        _require(len(fields) > 1 and fields[0] == key_type.encode() and private_blob)
        return (
            len(private_blob) % 16 == 0
            if is_encrypted
            else all(_parse_ssh_strings(private_blob))
        )
    return False


def is_rsa_key(params: Mapping[str, bytes]) -> bool:
    """Return whether the modulus `n`, the exponents `e` and `d` and the optional primes `p` and `q` are consistent."""
    size = len(params.get("n", b""))
    if size not in MODULUS_BYTES or any(
        len(params.get(name, b"")) > size for name in "edpq"
    ):
        return False
    n, e, d, p, q = (int.from_bytes(params.get(name, b"")) for name in "nedpq")
    return (
        bool(n & e & d & 1) and e > 1 and d < n < d * d and (p * q == n or p == q == 0)
    )


def classify_web_key(
    key_type: str | None, curve: str | None, params: Mapping[str, bytes]
) -> str | None:
    """Classify a JWK by its decoded parameters. Public keys are not credentials and return None."""
    if key_type == "RSA" and is_rsa_key(params):
        return "rsa_key"
    if key_type in ("EC", "OKP") and len(params.get("d", b"")) == len(
        params.get("x", b"")
    ) == SCALAR_BYTES.get(curve):
        return "ec_key"
    return (
        "symmetric_key"
        if key_type == "oct" and len(params.get("k", b"")) >= 16
        else None
    )


def classify_token(parts: Sequence[bytes]) -> str | None:
    """Classify a compact JWT by its decoded parts. Unsigned or truncated tokens are not credentials and return None."""
    try:
        header = json.loads(parts[0])
    except (ValueError, RecursionError):
        return None
    if not isinstance(header, dict) or not isinstance(header.get("alg"), str):
        return None
    if (
        len(parts) == 5
        and "enc" in header
        and len(parts[2]) in (12, 16)
        and len(parts[4]) in (16, 24, 32)
    ):
        return "encrypted_token"
    return (
        "signed_token"
        if len(parts) == 3 and len(parts[2]) in SIGNATURE_BYTES.get(header["alg"], ())
        else None
    )


class _Reader:
    def __init__(self, content: bytes | memoryview):
        self.content, self.place = memoryview(content), 0

    @property
    def is_done(self) -> bool:
        return self.place == len(self.content)

    def take(self, count: int) -> memoryview:
        self.place += count
        _require(self.place <= len(self.content))
        return self.content[self.place - count : self.place]

    def number(self, size: int) -> int:
        return int.from_bytes(self.take(size))

    def ssh_string(self) -> memoryview:
        return self.take(self.number(4))

    def der_header(self) -> tuple[int, int]:
        tag, length = self.take(2)
        if length & 0x80:
            length = self.number(length & 0x7F)
            _require(length >= 0x80)
        return tag, length

    def der_element(self) -> tuple[int, memoryview]:
        tag, length = self.der_header()
        return tag, self.take(length)

    def pgp_packet(self) -> tuple[int, memoryview]:
        tag_byte = self.number(1)
        _require(tag_byte & 0x80)
        if not tag_byte & 0x40:
            return tag_byte >> 2 & 0x0F, self.take(self.number(1 << (tag_byte & 3)))
        length = self.number(1)
        if length >= 192:
            _require(length < 224 or length == 255)
            length = (
                self.number(4)
                if length == 255
                else (length - 192) * 256 + self.number(1) + 192
            )
        return tag_byte & 0x3F, self.take(length)


def _require(condition: object) -> None:
    if not condition:
        raise MalformedKeyError


def _parse_der_elements(content: memoryview) -> list[tuple[int, memoryview]]:
    """Parse `content` into DER (tag, value) pairs, allowing no trailing bytes."""
    reader, elements = _Reader(content), []
    while not reader.is_done:
        elements.append(reader.der_element())
    return elements


def _parse_ssh_strings(content: bytes) -> list[memoryview]:
    """Parse `content` into length-prefixed SSH strings, allowing no trailing bytes."""
    reader, strings = _Reader(content), []
    while not reader.is_done:
        strings.append(reader.ssh_string())
    return strings


def _classify_der_key(reader: _Reader, may_wrap: bool = True) -> str:
    tag, content = reader.der_element()
    _require(tag == SEQUENCE and content)
    stack = [content]
    while stack:
        stack += [
            inner
            for tag, inner in _parse_der_elements(stack.pop())
            if tag & CONSTRUCTED
        ]
    tags, fields = zip(*_parse_der_elements(content))

    def matches_schema(pattern: str, *versions: int) -> bool:
        """Return whether the hex-encoded field tags match `pattern` and the version is in `versions`, if given."""
        is_valid_version = not versions or int.from_bytes(fields[0]) in versions
        return is_valid_version and bool(re.fullmatch(pattern, bytes(tags).hex(" ")))

    if matches_schema("02( 02){8}( 30)?", 0, 1) and len(fields[1]) >= 32:
        return "rsa_key"
    if matches_schema("02( 02){5}", 0) and len(fields[1]) >= 64:
        return "dsa_key"
    if matches_schema("02 04( a0)?( a1)?", 1) and 20 <= len(fields[1]) <= 72:
        return "ec_key"
    if matches_schema("30 04") and _parse_object_id(fields[0]).startswith(
        PASSWORD_SCHEMES
    ):
        return "encrypted_key"
    if matches_schema("02 30( 30)?", 3) and _parse_object_id(fields[1]) == PLAIN_DATA:
        return "key_store"
    _require(may_wrap and matches_schema("02 30 04( a0)?( 81)?", 0, 1))
    return _classify_pkcs8_key(_parse_object_id(fields[1]), fields[2])


def _classify_pkcs8_key(algorithm: str, content: memoryview) -> str:
    """Classify the key inside a PKCS #8 envelope, which must match the envelope's declared algorithm."""
    inner = [(tag, len(body)) for tag, body in _parse_der_elements(content)]
    _require(len(inner) == 1)
    if algorithm in WRAPPED_KINDS:
        _require(
            _classify_der_key(_Reader(content), may_wrap=False)
            == WRAPPED_KINDS[algorithm]
        )
        return WRAPPED_KINDS[algorithm]
    if algorithm in CURVE_KEY_BYTES:
        _require(inner == [(OCTET_STRING, CURVE_KEY_BYTES[algorithm])])
        return "ec_key"
    return "private_key"


def _parse_object_id(sequence: memoryview) -> str:
    tag, content = _Reader(sequence).der_element()
    _require(tag == OBJECT_ID)
    return content.hex()


def _classify_openssh_key(reader: _Reader) -> str:
    reader.take(len(OPENSSH_MAGIC))
    cipher, _kdf_name, _kdf_options = (reader.ssh_string() for _ in range(3))
    _require(reader.number(4) == 1)
    public = _Reader(reader.ssh_string())
    private = _Reader(reader.ssh_string())
    key_type = public.ssh_string()
    _require(private.content and len(private.content) % 8 == 0)
    if cipher == b"none":
        first_check = private.number(4)
        second_check = private.number(4)
        _require(first_check == second_check and private.ssh_string() == key_type)
    return "openssh_key"
