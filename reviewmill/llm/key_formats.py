"""Validate candidate key material by decoding it and checking its structure, to rule out false positives."""

import base64
import json
from collections.abc import Iterator
from contextlib import suppress

# DER tags.
_INTEGER = 0x02
_OCTETS = 0x04
_OBJECT_ID = 0x06
_SEQUENCE = 0x30

# OID prefixes of the password-based encryption schemes: PKCS #5 and PKCS #12.
_PASSWORD_SCHEMES = (
    bytes.fromhex("2a864886f70d0105"),
    bytes.fromhex("2a864886f70d010c"),
)

_OPENSSH_MAGIC = b"openssh-key-v1\0"

# Valid JWT signature lengths in bytes, by algorithm. RSA signatures are as long as the key.
_SIGNATURE_BYTES = {
    "HS256": [32],
    "HS384": [48],
    "HS512": [64],
    "ES256": [64],
    "ES384": [96],
    "ES512": [132],
}
_SIGNATURE_BYTES |= {"ES256K": [64], "EdDSA": [64, 114]}
_SIGNATURE_BYTES |= {
    f"{padding}{bits}": range(128, 1025)
    for padding in ("RS", "PS")
    for bits in (256, 384, 512)
}


def decode_base64(text: str) -> bytes:
    """Decode standard or URL-safe base64 with optional padding. Return empty bytes for invalid input."""
    unpadded = text.rstrip("=")
    try:
        return base64.b64decode(
            unpadded + "=" * (-len(unpadded) % 4), altchars=b"-_", validate=True
        )
    except ValueError:
        return b""


def detect_private_key_kind(data: bytes) -> str | None:
    """Return the key type (rsa, dsa, ec, pkcs or openssh) if the data is exactly one private key.

    Return None for anything else, including public keys and certificates.
    """
    with suppress(ValueError):
        return (
            _detect_openssh_kind(data)
            if data.startswith(_OPENSSH_MAGIC)
            else _detect_der_kind(data)
        )
    return None


def is_signed_jwt(token: str) -> bool:
    """Return whether a JWT has a known algorithm in its header, JSON claims, and a signature of the expected length."""
    header, claims, signature = map(decode_base64, token.split("."))
    try:
        return len(signature) in _SIGNATURE_BYTES[
            json.loads(header)["alg"]
        ] and isinstance(json.loads(claims), dict)
    except (ValueError, TypeError, KeyError, RecursionError):
        return False


def _detect_der_kind(data: bytes) -> str | None:
    [(outer_tag, body)] = _parse_der_fields(data)
    if outer_tag != _SEQUENCE:
        return None
    tags, values = zip(*_parse_der_fields(body), strict=True)
    if tags == (_SEQUENCE, _OCTETS):
        return (
            "pkcs"
            if _parse_algorithm_oid(values[0]).startswith(_PASSWORD_SCHEMES)
            else None
        )
    if tags[0] != _INTEGER or values[0] not in (b"\0", b"\1"):
        return None
    if tags[:9] == (_INTEGER,) * 9:
        return "rsa"
    if tags == (_INTEGER,) * 6:
        return "dsa"
    if (
        tags[:2] == (_INTEGER, _OCTETS)
        and values[0] == b"\1"
        and 20 <= len(values[1]) <= 72
    ):
        return "ec"
    if tags[:3] == (_INTEGER, _SEQUENCE, _OCTETS) and _parse_algorithm_oid(values[1]):
        return "pkcs" if len(list(_parse_der_fields(values[2]))) == 1 else None
    return None


def _parse_algorithm_oid(identifier: bytes) -> bytes:
    (tag, value), *_ = _parse_der_fields(identifier)
    return value if tag == _OBJECT_ID else b""


def _parse_der_fields(data: bytes) -> Iterator[tuple[int, bytes]]:
    """Yield (tag, value) for each DER field. The fields must span the input exactly."""
    offset = 0
    while offset < len(data):
        tag, length = data[offset : offset + 2]
        offset += 2
        if length > 0x7F:
            length, offset = (
                int.from_bytes(data[offset : offset + length - 0x80]),
                offset + length - 0x80,
            )
        if offset + length > len(data):
            raise ValueError("A field is longer than what holds it")
        yield tag, data[offset : offset + length]
        offset += length


def _detect_openssh_kind(data: bytes) -> str | None:
    def read_field(offset: int) -> tuple[bytes, int]:
        end = offset + 4 + int.from_bytes(data[offset : offset + 4])
        return data[offset + 4 : end], end

    cipher, offset = read_field(len(_OPENSSH_MAGIC))
    _, offset = read_field(read_field(offset)[1])
    num_keys = int.from_bytes(data[offset : offset + 4])
    public_key, offset = read_field(offset + 4)
    private_section, offset = read_field(offset)
    # An unencrypted private section starts with two identical check integers.
    is_valid = len(private_section) >= 8 and (
        cipher != b"none" or private_section[:4] == private_section[4:8]
    )
    return (
        "openssh"
        if num_keys == 1 and public_key and is_valid and offset == len(data)
        else None
    )
