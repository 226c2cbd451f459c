"""Scalar implementations of two ciphers that Spark lacks: RSA key wrapping and ZIP password encryption."""

from __future__ import annotations

import io
import re
import secrets
import struct
import sys
import zipfile
import zlib
from base64 import b64decode

from pyspark import cloudpickle

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

KEY_BYTES = 32

# The rsaEncryption OID and its minimum padding overhead in bytes (RFC 8017).
RSA_ALGORITHM = bytes.fromhex("2a864886f70d010101")
MIN_RSA_PADDING = 11

# From the ZIP specification: the cipher's initial keys, multiplier and CRC table, and the DOS date 1980-01-01.
ZIP_START_KEYS = (0x12345678, 0x23456789, 0x34567890)
ZIP_MULTIPLIER = 134775813
CRC_TABLE = [zlib.crc32(bytes([byte]), 0xFFFFFFFF) ^ 0xFFFFFFFF for byte in range(256)]
ZIP_VERSION, ZIP_ENCRYPTED, ZIP_DATE = 20, 1, 33


def is_rsa_key(public_key: str) -> bool:
    """Return whether the PEM string is an X.509 RSA public key that can wrap a file key."""
    try:
        modulus, exponent = _parse_public_numbers(public_key)
    except ValueError:
        return False
    return exponent > 1 and _byte_length(modulus) >= KEY_BYTES + MIN_RSA_PADDING


def rsa_wrap(key: bytes, public_key: str) -> bytes:
    """Encrypt ``key`` using RSA with PKCS #1 v1.5 padding."""
    modulus, exponent = _parse_public_numbers(public_key)
    size = _byte_length(modulus)
    padding = bytes(1 + secrets.randbelow(255) for _ in range(size - len(key) - 3))
    return pow(
        int.from_bytes(b"\0\2" + padding + b"\0" + key), exponent, modulus
    ).to_bytes(size)


def rsa_unwrap(wrapped: bytes, private_key: str) -> bytes | None:
    """Unwrap with a PKCS #8 PEM key, or return None on failure. Not constant-time: never expose as a public service."""
    try:
        _, algorithm, key_der, *_ = _parse_pem_fields(private_key)
        _, modulus, _, _, p, q, p_exponent, q_exponent, q_inverse = _parse_rsa_numbers(
            algorithm, key_der
        )
        residue_p = pow(int.from_bytes(wrapped), p_exponent, p)
        residue_q = pow(int.from_bytes(wrapped), q_exponent, q)
        block = (residue_q + (residue_p - residue_q) * q_inverse % p * q).to_bytes(
            _byte_length(modulus)
        )
    except (ValueError, OverflowError):
        return None
    key = block[2:].partition(b"\0")[2]
    return key if block.startswith(b"\0\2") and len(key) == KEY_BYTES else None


def zip_with_password(content: bytes, name: str, password: str) -> bytes:
    """Build a single-entry ZIP encrypted with ZipCrypto, which all unzip tools support. ``name`` must be ASCII."""
    checksum = zlib.crc32(content)
    filename = name.encode("ascii")
    encryption_header = secrets.token_bytes(11) + bytes([checksum >> 24])
    data = _zip_encrypt(
        encryption_header + zlib.compress(content, wbits=-zlib.MAX_WBITS),
        password.encode(),
    )
    crc_and_sizes = struct.pack(
        "<3L2H", checksum, len(data), len(content), len(filename), 0
    )
    header_fields = (
        struct.pack(
            "<5H", ZIP_VERSION, ZIP_ENCRYPTED, zipfile.ZIP_DEFLATED, 0, ZIP_DATE
        )
        + crc_and_sizes
    )
    body = b"PK\3\4" + header_fields + filename + data
    central_dir = (
        b"PK\1\2"
        + struct.pack("<H", ZIP_VERSION)
        + header_fields
        + bytes(14)
        + filename
    )
    return (
        body
        + central_dir
        + b"PK\5\6"
        + struct.pack("<4H2LH", 0, 0, 1, 1, len(central_dir), len(body), 0)
    )


def unzip_with_password(archive: bytes, password: str) -> bytes | None:
    """Extract the archive's single entry, or return None if the password is wrong or the archive is corrupt."""
    try:
        with zipfile.ZipFile(io.BytesIO(archive)) as zip_file:
            (entry,) = zip_file.infolist()
            return zip_file.read(entry, password.encode())
    except (zipfile.BadZipFile, zlib.error, RuntimeError, ValueError, EOFError):
        return None


def _zip_encrypt(data: bytes, password: bytes) -> bytes:
    """Encrypt with ZipCrypto. Each plaintext byte updates the keys, so prepending the password initialises them."""
    (key0, key1, key2), encrypted = ZIP_START_KEYS, bytearray()
    for byte in password + data:
        low_bits = key2 & 0xFFFF | 2
        encrypted.append(byte ^ (low_bits * (low_bits ^ 1) >> 8 & 0xFF))
        key0 = CRC_TABLE[(key0 ^ byte) & 0xFF] ^ key0 >> 8
        key1 = ((key1 + (key0 & 0xFF)) * ZIP_MULTIPLIER + 1) & 0xFFFFFFFF
        key2 = CRC_TABLE[(key2 ^ key1 >> 24) & 0xFF] ^ key2 >> 8
    return bytes(encrypted[len(password) :])


def _parse_public_numbers(public_key: str) -> list[int]:
    algorithm, bit_string = _parse_pem_fields(public_key)
    return _parse_rsa_numbers(algorithm, bit_string[1:])


def _parse_rsa_numbers(algorithm: bytes, key: bytes) -> list[int]:
    if _parse_der_values(algorithm)[:1] != [RSA_ALGORITHM]:
        raise ValueError("The key is not for RSA.")
    (sequence,) = _parse_der_values(key)
    return list(map(int.from_bytes, _parse_der_values(sequence)))


def _parse_pem_fields(pem: str) -> list[bytes]:
    (sequence,) = _parse_der_values(b64decode(re.sub("-----[A-Z ]+-----", "", pem)))
    return _parse_der_values(sequence)


def _parse_der_values(data: bytes) -> list[bytes]:
    """Parse consecutive DER elements and return their values, without tags or lengths."""
    values = []
    while data:
        (_, length), start = data[:2], 2
        if length > 127:
            start += length - 128
            length = int.from_bytes(data[2:start])
        if start + length > len(data):
            raise ValueError("The key is cut off.")
        values.append(data[start : start + length])
        data = data[start + length :]
    return values


def _byte_length(number: int) -> int:
    return (number.bit_length() + 7) // 8
