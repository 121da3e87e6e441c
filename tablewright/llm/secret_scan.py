"""Detect credentials in text by regex matching, and by decoding and parsing candidates.

Regexes detect password assignments, access key ids and long hex strings. Private keys and web tokens are
reported only after `key_formats` has validated their structure. They may appear in PEM armour, as bare
base64 or hex, in the fields of a JSON, XML or PuTTY key, inside a JSON string, or under nested layers
of encoding.
"""

from __future__ import annotations

import base64
import re
from bisect import bisect_left
from collections.abc import Callable, Iterator
from itertools import accumulate
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from tablewright.llm import key_formats
from tablewright.llm.corpus import whole_text, with_text
from tablewright.sources.shipping import distribute_library

SPANS_SCHEMA = "array<struct<kind: string, start: int, end: int, confirmed: boolean>>"

# Maps each regex-detected kind to (pattern, capture group to check, minimum length of that group).
SECRET_PATTERNS = {
    "assign": (
        r"""(?i:(password|passwd|secret|token|api_?key))["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    "access": ("AKIA[A-Z0-9]+", 0, 20),
    "hex": ("[0-9a-f]{24,}", 0, 24),
}

# Every text containing a secret matches this pattern, so the rest can skip the full scan.
_PREFILTER_PATTERN = "|".join(
    [
        *(pattern for pattern, _, _ in SECRET_PATTERNS.values()),
        "-----BEGIN ",
        "[A-Za-z0-9+/_-]{20}",
    ]
)

_ARMOUR = re.compile(
    r"-----BEGIN ([A-Z0-9 ]{1,40})-----((?:[^-]++|-(?!----))*+)-----END \1-----"
)
_ARMOUR_FIELD = re.compile(
    r"^[ \t]*+(?:[A-Za-z-]++: .*|=[A-Za-z0-9+/]{4}[ \t\r]*)$", re.MULTILINE
)
_LEGACY_CIPHER = re.compile(r"DEK-Info: [A-Z0-9-]+,((?:[0-9A-Fa-f]{16}){1,2})")
_TOKEN = re.compile(r"(?<![\w-])(?=(e[wy][\w-]{10,}+(?:\.[\w-]*+){2,4}))", re.ASCII)

# Key formats with named fields. In a JSON Web Key, quotes may be single or escaped, and names may be unquoted.
_OBJECT = re.compile(r"\{[^{}]*+\}")
_MEMBER = re.compile(
    r"""(?<![\w-])(\w{1,3})\\*+["']?\s*+:\s*+\\*+["']([\w-]++)=*+\\*+["']""", re.ASCII
)
_XML_KEY = re.compile(r"<RSAKeyValue>(?:\s*+<\w++>[^<]*+</\w++>)++\s*+</RSAKeyValue>")
_XML_FIELD = re.compile(r"<(\w++)>([^<]*+)</")
_XML_NAMES = {"Modulus": "n", "Exponent": "e", "D": "d", "P": "p", "Q": "q"}
_PUTTY_BLOCK = r"Lines: \d++((?:\s++[A-Za-z0-9+/=]++(?!\S))++)"
_PUTTY_KEY = re.compile(
    rf"PuTTY-User-Key-File-\d: (\S++)[ \t\r]*+\n\s*+Encryption: (\S++)"
    rf"\s++Comment:(?:(?!PuTTY-User-Key).)*+\s++Public-{_PUTTY_BLOCK}"
    rf"(?:\s++(?:Key|Argon2)-\w++: \S++)*+\s++Private-{_PUTTY_BLOCK}\s++Private-MAC: [0-9a-f]{{40,64}}"
)

# Enough base64 or hex symbols to decode a key's header.
_HEAD_SYMBOLS = 32


class Span(NamedTuple):
    kind: str
    start: int
    end: int
    confirmed: bool = True


def find_secrets(docs: DataFrame) -> DataFrame:
    """Add a `secrets` array of spans: `kind`, `start` and exclusive `end` in code points, and a `confirmed` flag.

    Spans are sorted by start, with ties in `SECRET_PATTERNS` order and the confirmed span last. Spans of different
    kinds may overlap, but confirmed spans never overlap each other. Null or empty text has no spans, and long text
    is not truncated. Rows are scanned independently without a shuffle, including duplicates and rows without an id.
    Empty input returns no rows, and an existing `secrets` column is replaced.
    """
    return docs.withColumn("secrets", _secrets_column(docs.sparkSession))


def redact_secrets(
    docs: DataFrame, mask: str = "[SECRET]", only_confirmed: bool = False
) -> DataFrame:
    """Replace each secret with `mask`, merging overlapping spans and preserving all rows and columns.

    Null texts and texts without secrets are unchanged. Other edge cases are handled as in `find_secrets`.
    """
    distribute_library(docs.sparkSession)

    def redact_text(text: str) -> str | None:
        segments, last_end = [], 0
        for span in (
            span for span in scan(text) if span.confirmed or not only_confirmed
        ):
            segments += [text[last_end : span.start]] if span.start >= last_end else []
            last_end = max(last_end, span.end)
        return mask.join([*segments, text[last_end:]]) if segments else None

    def redact_batch(texts: pa.Array) -> pa.Array:
        candidate_flags = pc.match_substring_regex(
            texts, _PREFILTER_PATTERN
        ).to_pylist()
        return pa.array(
            [
                redact_text(text.as_py()) if is_candidate else None
                for text, is_candidate in zip(texts, candidate_flags)
            ],
            texts.type,
        )

    return with_text(
        docs, coalesce(arrow_udf(redact_batch, "string")(whole_text()), "text")
    )


def scan(text: str) -> list[Span]:
    """Return the secret spans in a text, ordered as described in `find_secrets`."""
    pattern_spans = [
        Span(kind, *match.span(), confirmed=False)
        for kind, (pattern, group, min_length) in SECRET_PATTERNS.items()
        for match in re.finditer(pattern, text, re.ASCII)
        if len(match[group]) >= min_length
    ]
    return sorted(
        [*pattern_spans, *_find_confirmed_secrets(text)], key=lambda span: span.start
    )


def _secrets_column(spark: SparkSession) -> Column:
    distribute_library(spark)
    result_type = to_arrow_type(DataType.fromDDL(SPANS_SCHEMA))

    def scan_batch(texts: pa.Array) -> pa.Array:
        candidate_flags = pc.match_substring_regex(
            texts, _PREFILTER_PATTERN
        ).to_pylist()
        return pa.array(
            [
                scan(text.as_py()) if is_candidate else []
                for text, is_candidate in zip(texts, candidate_flags)
            ],
            result_type,
        )

    return arrow_udf(scan_batch, SPANS_SCHEMA)(whole_text())


def _from_base64(symbols: str) -> bytes:
    """Decode unpadded standard or URL-safe base64, dropping a trailing symbol that does not complete a byte."""
    return base64.b64decode(
        symbols[: len(symbols) - (len(symbols) % 4 == 1)] + "==", altchars="-_"
    )


def _from_hex(symbols: str) -> bytes:
    return bytes.fromhex(symbols[: len(symbols) // 2 * 2])


class _Encoding:
    """A binary-to-text encoding with `bits` bits per symbol. A run is a long encoded line plus its continuation lines."""

    def __init__(self, symbol_pattern: str, bits: int, decode: Callable[[str], bytes]):
        self.lines = re.compile(f"{symbol_pattern}+")
        self.runs = re.compile(
            rf"{symbol_pattern}{{40,}}+(?:[ \t\r]*+\n[ \t]*+{symbol_pattern}++)*+"
        )
        self.bits, self.decode = bits, decode

    def symbols_for(self, n_bytes: int) -> int:
        return -(-8 * n_bytes // self.bits)


_BASE64 = _Encoding("[A-Za-z0-9+/_-]", 6, _from_base64)
_HEX = _Encoding("[0-9A-Fa-f]", 4, _from_hex)


def _find_confirmed_secrets(text: str) -> Iterator[Span]:
    """Yield validated keys and tokens, deduplicating multiple detections of a secret to its widest span."""
    # Unescape JSON line breaks, padding with spaces to preserve offsets.
    text = text.replace("\\r", "  ").replace("\\n", " \n")
    spans = [
        *_find_armoured_keys(text),
        *_find_web_keys(text),
        *_find_xml_keys(text),
        *_find_putty_keys(text),
        *_find_web_tokens(text),
    ]
    for encoding in (_BASE64, _HEX):
        spans += [
            span
            for run in encoding.runs.finditer(text)
            for span in _find_encoded_secrets(run, encoding)
        ]
    last_end = 0
    for span in sorted(spans, key=lambda span: (span.start, -span.end)):
        if span.start >= last_end:
            last_end = span.end
            yield span


def _from_base64_lines(lines: str) -> bytes:
    return _from_base64("".join(_BASE64.lines.findall(lines)))


def _find_armoured_keys(text: str) -> Iterator[Span]:
    for block in _ARMOUR.finditer(text):
        content = _from_base64_lines(_ARMOUR_FIELD.sub("", block[2]))
        if key := key_formats.parse_leading_key(content):
            yield Span(key.kind, *block.span())
        elif key_formats.is_pgp_secret_key(content):
            yield Span("pgp_key", *block.span())
        elif (cipher := _LEGACY_CIPHER.search(block[2])) and block[1].endswith(
            "PRIVATE KEY"
        ):
            # The body is ciphertext, so only its length can be validated: it must be a multiple of the IV size.
            if len(content) >= 48 and len(content) % (len(cipher[1]) // 2) == 0:
                yield Span("encrypted_key", *block.span())


def _find_web_keys(text: str) -> Iterator[Span]:
    for match in (match for match in _OBJECT.finditer(text) if "kty" in match[0]):
        members = dict(_MEMBER.findall(match[0]))
        decoded_members = {name: _from_base64(value) for name, value in members.items()}
        if kind := key_formats.classify_web_key(
            members.get("kty"), members.get("crv"), decoded_members
        ):
            yield Span(kind, *match.span())


def _find_xml_keys(text: str) -> Iterator[Span]:
    for match in _XML_KEY.finditer(text):
        fields = dict(_XML_FIELD.findall(match[0]))
        if key_formats.is_rsa_key(
            {
                name: _from_base64_lines(fields.get(tag, ""))
                for tag, name in _XML_NAMES.items()
            }
        ):
            yield Span("rsa_key", *match.span())


def _find_putty_keys(text: str) -> Iterator[Span]:
    for match in _PUTTY_KEY.finditer(text):
        key_type, cipher, *blocks = match.groups()
        if key_formats.is_putty_key(
            key_type, cipher != "none", *map(_from_base64_lines, blocks)
        ):
            yield Span("putty_key", *match.span())


def _find_web_tokens(text: str) -> Iterator[Span]:
    for match in _TOKEN.finditer(text):
        parts = match[1].split(".")
        for n_parts in (5, 3):
            if kind := key_formats.classify_token(
                [_from_base64(part) for part in parts[:n_parts]]
            ):
                yield Span(
                    kind, match.start(), match.start() + len(".".join(parts[:n_parts]))
                )
                break


def _find_encoded_secrets(run: re.Match, encoding: _Encoding) -> Iterator[Span]:
    """Yield keys that begin at the start of a line in the run, and the whole run if its decoded text has a secret."""
    lines = list(encoding.lines.finditer(run.string, *run.span()))
    symbols = "".join(line[0] for line in lines)
    offsets = list(accumulate((len(line[0]) for line in lines), initial=0))

    def get_end_offset(symbol_count: int) -> int:
        line_index = bisect_left(offsets, symbol_count) - 1
        end = lines[line_index].start() + symbol_count - offsets[line_index]
        return end + run.string.startswith("=", end) + run.string.startswith("==", end)

    for line, offset in zip(lines, offsets):
        header = encoding.decode(symbols[offset : offset + _HEAD_SYMBOLS])
        size = key_formats.declared_size(
            header, (len(symbols) - offset) * encoding.bits // 8
        )
        if key := key_formats.parse_leading_key(
            encoding.decode(symbols[offset : offset + encoding.symbols_for(size)])
        ):
            yield Span(
                key.kind,
                line.start(),
                get_end_offset(offset + encoding.symbols_for(key.size)),
            )
    # The recursion terminates because decoding always shortens the text.
    if nested_span := next(
        _find_confirmed_secrets(encoding.decode(symbols).decode("latin-1")), None
    ):
        yield Span(nested_span.kind, run.start(), get_end_offset(len(symbols)))
