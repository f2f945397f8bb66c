"""Detect private keys and signed tokens in decoded bytes.

Each detector validates the format's nested length fields through to the last byte, so random or truncated data is
rejected, as are certificates and public keys.
"""

import json
import re
from collections.abc import Callable, Iterator

# One-letter codes for the ASN.1 tags in the tag sequences below: integer, bit string, octet string, null, object
# identifier, sequence, and the optional fields 0 and 1.
_TAG_LETTERS = {
    0x02: "I",
    0x03: "B",
    0x04: "O",
    0x05: "N",
    0x06: "D",
    0x30: "S",
    0xA0: "0",
    0xA1: "1",
    0x81: "1",
}
# OID prefixes: 1.2.840.113549.1.5 and 1.2.840.113549.1.12 (password-based encryption), 1.2.840.113549.1.7 (PKCS #7).
_PASSWORD_SCHEMES = (
    bytes.fromhex("2a864886f70d0105"),
    bytes.fromhex("2a864886f70d010c"),
)
_PKCS7_CONTENT = bytes.fromhex("2a864886f70d0107")
_OPENSSH_MAGIC = b"openssh-key-v1\0"
_PGP_SECRET_KEY_PACKET = 5


class MalformedDataError(ValueError):
    """Raised when the bytes do not match the format being parsed."""


class _ByteReader:
    def __init__(self, data: bytes):
        self._data, self._at = data, 0

    def __bool__(self) -> bool:
        return self._at < len(self._data)

    def take(self, size: int) -> bytes:
        self._at += size
        if self._at > len(self._data):
            raise MalformedDataError("A length points beyond the end")
        return self._data[self._at - size : self._at]

    def number(self, size: int) -> int:
        return int.from_bytes(self.take(size))

    def string(self) -> bytes:
        return self.take(self.number(4))


def detect_key_kind(data: bytes) -> str | None:
    """Return the kind of secret if `data` is a complete binary encoding of one, otherwise None."""
    for detector in _DETECTORS:
        try:
            if kind := detector(data):
                return kind
        except MalformedDataError:
            continue
    return None


def detect_token_kind(parts: list[bytes]) -> str | None:
    """Return the kind of compact JOSE token formed by the decoded `parts`, or None.

    Unsigned tokens are ignored because they are not credentials.
    """
    try:
        header = json.loads(parts[0])
    except (ValueError, RecursionError):
        return None
    algorithm = header.get("alg") if isinstance(header, dict) else None
    if not isinstance(algorithm, str):
        return None
    if len(parts) == 5:
        return "jwe" if isinstance(header.get("enc"), str) and all(parts[2:]) else None
    return (
        "jwt"
        if len(parts) == 3 and _is_valid_signature_size(algorithm, len(parts[2]))
        else None
    )


def _is_valid_signature_size(algorithm: str, signature_size: int) -> bool:
    """Check a signature's size in bytes against RFC 7518 and RFC 8037."""
    if re.fullmatch("[RP]S(256|384|512)", algorithm):
        return signature_size >= 128
    sizes = {
        "HS256": [32],
        "HS384": [48],
        "HS512": [64],
        "ES256": [64],
        "ES256K": [64],
        "ES384": [96],
        "ES512": [132],
    }
    return signature_size in (sizes | {"EdDSA": [64, 114]}).get(algorithm, [])


def _parse_der_fields(data: bytes) -> tuple[str, list[bytes]]:
    """Parse all of `data` as consecutive DER values and return their tag sequence and contents."""
    reader, tags, contents = _ByteReader(data), [], []
    while reader:
        tags.append(_TAG_LETTERS.get(reader.number(1), "?"))
        length = reader.number(1)
        if length == 0x80:
            raise MalformedDataError("DER has no indefinite lengths")
        contents.append(
            reader.take(length if length < 0x80 else reader.number(length - 0x80))
        )
    return "".join(tags), contents


def _parse_algorithm_oid(identifier: bytes) -> bytes:
    tags, contents = _parse_der_fields(identifier)
    if not re.fullmatch("D.?", tags):
        raise MalformedDataError("Not an algorithm identifier")
    return contents[0]


def _detect_der_key(data: bytes) -> str | None:
    """Detect keys in PKCS #1, SEC 1, PKCS #8, PKCS #12 or traditional DSA format."""
    if not data.startswith(b"\x30"):
        return None
    tags, outer_fields = _parse_der_fields(data)
    if tags != "S":
        return None
    tags, fields = _parse_der_fields(outer_fields[0])
    version = fields[0] if tags.startswith("I") else None
    if re.fullmatch("I{9}S?", tags) and version in (b"\0", b"\1"):
        modulus, p, q = (int.from_bytes(fields[index]) for index in (1, 4, 5))
        return (
            "rsa_private_key"
            if p * q > 1 and (modulus == p * q or version == b"\1")
            else None
        )
    if tags == "IIIIII" and version == b"\0" and len(fields[1]) >= 64:
        return "dsa_private_key"
    if re.fullmatch("IO0?1?", tags) and version == b"\1" and len(fields[1]) >= 20:
        return "ec_private_key"
    if (
        re.fullmatch("ISO0?1?", tags)
        and version in (b"\0", b"\1")
        and _parse_algorithm_oid(fields[1])
    ):
        return (
            "pkcs8_private_key"
            if _parse_der_fields(fields[2])[0] in ("S", "O", "I")
            else None
        )
    if tags == "SO" and _parse_algorithm_oid(fields[0]).startswith(_PASSWORD_SCHEMES):
        return "encrypted_private_key"
    if (
        re.fullmatch("ISS?", tags)
        and version == b"\3"
        and _parse_algorithm_oid(fields[1]).startswith(_PKCS7_CONTENT)
    ):
        return "pkcs12_key_store"
    return None


def _detect_openssh_key(data: bytes) -> str | None:
    if not data.startswith(_OPENSSH_MAGIC):
        return None
    reader = _ByteReader(data[len(_OPENSSH_MAGIC) :])
    cipher = reader.string()
    _kdf_name = reader.string()
    _kdf_options = reader.string()
    public_keys = [reader.string() for _ in range(reader.number(4))]
    private = reader.string()
    # An unencrypted private section starts with two identical random check integers.
    check_ok = cipher != b"none" or private[:4] == private[4:8]
    return (
        "openssh_private_key"
        if public_keys and len(private) > 8 and len(private) % 8 == 0 and check_ok
        else None
    )


def _detect_pgp_key(data: bytes) -> str | None:
    packets = _iter_pgp_packets(data)
    tag, body = next(packets, (None, b""))
    if tag != _PGP_SECRET_KEY_PACKET or len(body) < 40 or body[0] not in (4, 5, 6):
        return None
    return "pgp_private_key" if list(packets) else None


def _iter_pgp_packets(data: bytes) -> Iterator[tuple[int, bytes]]:
    """Yield each packet's tag and body (RFC 9580, section 4.2). Keys never use partial or indeterminate lengths."""
    reader = _ByteReader(data)
    while reader:
        header_byte = reader.number(1)
        if header_byte >= 0xC0:
            tag, length = header_byte & 0x3F, reader.number(1)
            if length == 255:
                length = reader.number(4)
            elif length >= 192:
                length = ((length - 192) << 8) + reader.number(1) + 192
        elif header_byte >= 0x80:
            tag = header_byte >> 2 & 0x0F
            length = reader.number(1 << (header_byte & 3))
        else:
            raise MalformedDataError("Not a packet header")
        yield tag, reader.take(length)


def _detect_fernet_token(data: bytes) -> str | None:
    """Detect a Fernet token: version 0x80, 64-bit timestamp, 16-byte IV, full 16-byte cipher blocks, 32-byte HMAC."""
    num_blocks, remainder = divmod(len(data) - 57, 16)
    return (
        "fernet_token"
        if data.startswith(b"\x80\0\0\0\0") and num_blocks > 0 and not remainder
        else None
    )


_DETECTORS: tuple[Callable[[bytes], str | None], ...] = (
    _detect_der_key,
    _detect_openssh_key,
    _detect_pgp_key,
    _detect_fernet_token,
)
