"""Checksum and structure validation for credential formats."""

from __future__ import annotations

import base64
import hashlib
import string
import zlib

# Encoding alphabets, ordered by digit value.
BASE62 = string.digits + string.ascii_uppercase + string.ascii_lowercase
BASE58 = "123456789ABCDEFGHJKLMNPQRSTUVWXYZabcdefghijkmnopqrstuvwxyz"
BECH32 = "qpzry9x8gf2tvdw0s3jn54khce6mua7l"
# Generator coefficients for the Bech32 checksum, from BIP 173.
_BECH32_GENERATOR = (0x3B6A57B2, 0x26508E6D, 0x1EA119FA, 0x3D4233DD, 0x2A1462B3)


def has_crc32_suffix(token: str) -> bool:
    """Check that, after ``prefix_``, the last six characters are the Base62 CRC-32 of the rest."""
    body = token.partition("_")[2]
    return _decode_base_n(body[-6:], BASE62) == zlib.crc32(body[:-6].encode())


def is_base58check(key: str) -> bool:
    """Check that the last four decoded bytes match the start of the payload's double SHA-256."""
    number = _decode_base_n(key, BASE58)
    raw = number.to_bytes((number.bit_length() + 7) // 8)
    return hashlib.sha256(hashlib.sha256(raw[:-4]).digest()).digest()[:4] == raw[-4:]


def is_bech32(key: str) -> bool:
    """Check that the prefix and data, split at the last ``1``, give a Bech32 remainder of 1."""
    prefix, _, data = key.lower().rpartition("1")
    high, low = zip(*(divmod(ord(character), 32) for character in prefix))
    remainder = 1
    for value in (*high, 0, *low, *map(BECH32.index, data)):
        top = remainder >> 25
        remainder = (remainder & 0x1FFFFFF) << 5 ^ value
        for bit, term in enumerate(_BECH32_GENERATOR):
            remainder ^= term * (top >> bit & 1)
    return remainder == 1


def passes_luhn(text: str) -> bool:
    """Validate the Luhn (mod 10) checksum, ignoring non-digit characters."""
    digits = [int(character) for character in reversed(text) if character.isdigit()]
    return (
        sum(digits[::2]) + sum(sum(divmod(2 * digit, 10)) for digit in digits[1::2])
    ) % 10 == 0


def has_signing_header(token: str) -> bool:
    """Check that the segment before the first dot looks like a JWT header with an ``alg`` field."""
    encoded = token.partition(".")[0]
    header = b"" if len(encoded) % 4 == 1 else base64.urlsafe_b64decode(encoded + "==")
    return b'"alg"' in header and header.rstrip().endswith(b"}")


def _decode_base_n(text: str, alphabet: str) -> int:
    number = 0
    for character in text:
        number = number * len(alphabet) + alphabet.index(character)
    return number
