"""Checksum and header validation for credential formats."""

import base64
import hashlib
import json
import string
import zlib

# Alphabets of three standard encodings, ordered by digit value.
BASE62_ALPHABET = string.digits + string.ascii_uppercase + string.ascii_lowercase
BASE58_ALPHABET = "123456789ABCDEFGHJKLMNPQRSTUVWXYZabcdefghijkmnopqrstuvwxyz"
BECH32_ALPHABET = "qpzry9x8gf2tvdw0s3jn54khce6mua7l"
# Generator coefficients for the Bech32 checksum (BIP 173).
_BECH32_GENERATOR = (0x3B6A57B2, 0x26508E6D, 0x1EA119FA, 0x3D4233DD, 0x2A1462B3)


def _decode_base_n(digits: str, alphabet: str) -> int:
    value = 0
    for digit in digits:
        value = value * len(alphabet) + alphabet.index(digit)
    return value


def crc32_holds(token: str) -> bool:
    """Return whether a `prefix_body` token ends in the six-digit base62 CRC-32 of the rest of its body."""
    body = token.partition("_")[2]
    return zlib.crc32(body[:-6].encode()) == _decode_base_n(body[-6:], BASE62_ALPHABET)


def base58check_holds(token: str) -> bool:
    """Return whether the last four decoded bytes match the first four of the payload's double SHA-256."""
    value = _decode_base_n(token, BASE58_ALPHABET)
    decoded = value.to_bytes((value.bit_length() + 7) // 8)
    return (
        hashlib.sha256(hashlib.sha256(decoded[:-4]).digest()).digest()[:4]
        == decoded[-4:]
    )


def bech32_holds(token: str) -> bool:
    prefix, _, data = token.lower().rpartition("1")
    prefix_bytes = prefix.encode()
    checksum = 1
    for value in [
        *(byte >> 5 for byte in prefix_bytes),
        0,
        *(byte & 31 for byte in prefix_bytes),
        *map(BECH32_ALPHABET.index, data),
    ]:
        top_bits = checksum >> 25
        checksum = (checksum & 0x1FFFFFF) << 5 ^ value
        for bit, coefficient in enumerate(_BECH32_GENERATOR):
            checksum ^= coefficient * (top_bits >> bit & 1)
    return checksum == 1


def jwt_header_holds(token: str) -> bool:
    """Return whether the JWT header decodes to a JSON object with an `alg` key."""
    try:
        header = json.loads(base64.urlsafe_b64decode(token.partition(".")[0] + "=="))
    except (ValueError, RecursionError):
        return False
    return isinstance(header, dict) and "alg" in header
