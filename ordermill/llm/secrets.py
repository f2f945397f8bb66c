"""Detect credentials in text by regex matching, and by decoding candidates and validating their structure."""

import base64
import re
from collections.abc import Iterator
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import get, struct, transform, when

from ordermill.llm.corpus import bind_once, text_or_empty
from ordermill.llm.key_formats import detect_key_kind, detect_token_kind
from ordermill.llm.tasks import make_batched_udf

_ASSIGNMENT = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
# Kinds reported without structural validation, as (regex, capture group, minimum length of that group).
PATTERNS = {
    "assign": (re.compile(_ASSIGNMENT, re.IGNORECASE | re.ASCII), 2, 12),
    "access": (re.compile(r"AKIA[A-Z0-9]+"), 0, 18),
    "hex": (re.compile(r"[0-9a-f]{16,}"), 0, 16),
}

# Patterns for candidates to validate. The shortest key encoding, an Ed25519 key in PKCS #8, is 48 bytes.
_ARMOR = re.compile(
    r"-----BEGIN ([A-Z0-9 ]++)-----((?:[^-]++|-(?!----))*+)-----END \1-----"
)
_ENCODED_RUN = re.compile(r"[A-Za-z0-9+/_.=-]{48,}")
_COMPACT_TOKEN = re.compile(
    r"(?<![\w-])e[wy][\w-]{10,}+(?:\.[\w-]*+){1,3}\.[\w-]++", re.A
)
_BASE64 = re.compile(r"[A-Za-z0-9+/_-]{48,}={0,2}")
_HEX = re.compile(r"(?:[0-9a-fA-F]{2}){36,}+")
_CIPHER_HEADER = re.compile(r"DEK-Info: [\w-]+,[0-9A-Fa-f]{16,}")


class Span(NamedTuple):
    kind: str
    start: int
    end: int


def find_secret_spans(text: Column) -> Column:
    """Return the secrets in a non-null text as an array of (`kind`, `start`, `end`), in code points, end exclusive.

    Each kind in `PATTERNS` is matched independently, leftmost first and without overlap. PEM blocks, dot-separated
    tokens and base64 or hex runs are reported only if they decode to a well-formed private key or signed token (as that
    kind), or to text that contains one (as `encoded_<kind>`). Spans are sorted by start, with ties in the order above.
    """
    return make_batched_udf(
        _scan_text, "array<struct<kind: string, start: long, end: long>>"
    )(text)


def scan_secrets(docs: DataFrame) -> DataFrame:
    """Return each document's `doc_id` and its `spans` from `find_secret_spans`, in one scan with no shuffle.

    A null or empty text has no spans. Duplicate rows and null ids are scanned like any other row, and other columns are
    ignored.
    """
    return docs.select("doc_id", find_secret_spans(text_or_empty()).alias("spans"))


def build_redaction_edits(spans: Column, mask: str = "[SECRET]") -> Column:
    """Build (start, end, replacement) edits that redact `spans`. A span overlapping the previous one adds no mask."""

    def build_edit(span: Column, previous: Column) -> Column:
        return struct(
            span.start,
            span.end,
            when(previous.end > span.start, "").otherwise(mask).alias("replacement"),
        )

    return bind_once(
        spans,
        lambda arr: transform(arr, lambda span, i: build_edit(span, get(arr, i - 1))),
    )


def _scan_text(text: str) -> list[Span]:
    pattern_spans = [
        Span(kind, *match.span())
        for kind, (pattern, group, min_length) in PATTERNS.items()
        for match in pattern.finditer(text)
        if len(match[group]) >= min_length
    ]
    return sorted(
        [*pattern_spans, *_find_verified_secrets(text)], key=lambda span: span.start
    )


def _find_verified_secrets(text: str) -> Iterator[Span]:
    scan_start = 0
    for block in _ARMOR.finditer(text):
        if kind := _detect_armored_kind(block[1], block[2]):
            yield from _scan_encoded_runs(text, scan_start, block.start())
            yield Span(kind, *block.span())
            scan_start = block.end()
    yield from _scan_encoded_runs(text, scan_start, len(text))


def _scan_encoded_runs(text: str, start: int, end: int) -> Iterator[Span]:
    for run in _ENCODED_RUN.finditer(text, start, end):
        for match in _COMPACT_TOKEN.finditer(text, *run.span()):
            yield from _verify_token(match)
        for pattern, decode in ((_BASE64, _decode_base64), (_HEX, bytes.fromhex)):
            for match in pattern.finditer(text, *run.span()):
                if kind := _detect_decoded_kind(decode(match[0])):
                    yield Span(kind, *match.span())


def _verify_token(match: re.Match) -> Iterator[Span]:
    """Validate a signed (3-part) or encrypted (5-part) token. The match may include a trailing period and word."""
    for parts in {tuple(match[0].split(".")[:num_parts]) for num_parts in (3, 5)}:
        if kind := detect_token_kind(list(map(_decode_base64, parts))):
            yield Span(kind, match.start(), match.start() + len(".".join(parts)))


def _detect_armored_kind(label: str, body: str) -> str | None:
    """Return the kind of key in an ASCII-armored block, or None.

    Line breaks may be escaped, as in JSON. Lines with a colon are headers, and "=" starts the OpenPGP checksum.
    """
    lines = [line.strip() for line in re.split(r"[\r\n]|\\+[rn]", body)]
    payload = "".join(
        line
        for line in lines
        if ":" not in line and not re.fullmatch(r"=[\w+/]{4}", line)
    )
    data = _decode_base64(re.sub(r"""[\s"'\\]""", "", payload))
    if label.endswith("PRIVATE KEY") and any(map(_CIPHER_HEADER.fullmatch, lines)):
        return (
            "encrypted_private_key" if len(data) >= 48 and len(data) % 8 == 0 else None
        )
    return detect_key_kind(data)


def _detect_decoded_kind(data: bytes) -> str | None:
    """Return the kind of secret in decoded bytes, or None, recursing into nested encodings.

    Each decoding step shrinks the input by at least a quarter, so the recursion is shallow.
    """
    if kind := detect_key_kind(data):
        return kind
    try:
        nested_span = next(_find_verified_secrets(data.decode()), None)
    except UnicodeDecodeError:
        return None
    return nested_span and "encoded_" + nested_span.kind.removeprefix("encoded_")


def _decode_base64(text: str) -> bytes:
    """Decode standard or URL-safe base64, with or without padding. Return empty bytes for invalid input."""
    text = text.rstrip("=")
    try:
        return base64.b64decode(
            text + "=" * (-len(text) % 4), altchars=b"-_", validate=True
        )
    except ValueError:
        return b""
