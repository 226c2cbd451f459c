"""Encrypt and decrypt stored email addresses and phone numbers."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from rollbook.settings import Settings

# Each round prepends the salt, encrypts with AES and encodes as Base64.
ENCRYPTION_ROUNDS = 3
CIPHER_MODE, PADDING = "ECB", "PKCS"


def encrypt(text: Column | str, settings: Settings) -> Column:
    for _ in range(ENCRYPTION_ROUNDS):
        salted = F.concat(F.lit(settings.contact_salt), text)
        text = F.translate(
            F.base64(F.aes_encrypt(salted, *_cipher_args(settings))), "\r\n", ""
        )
    return text


def decrypt(encrypted: Column | str, settings: Settings) -> Column:
    """Return the plaintext, or null if any decryption round fails."""
    text = encrypted
    for _ in range(ENCRYPTION_ROUNDS):
        ciphertext = F.try_to_binary(F.trim(text), F.lit("base64"))
        text = F.try_aes_decrypt(ciphertext, *_cipher_args(settings)).cast("string")
        if settings.contact_salt:
            # Splitting validates and strips the salt while referencing the nested expression only once.
            text = F.get(F.split(text, "^" + re.escape(settings.contact_salt), 2), 1)
    return text


def decrypt_or_original(value: Column | str, settings: Settings) -> Column:
    """Return the plaintext, falling back to the original value if decryption fails."""
    return F.coalesce(decrypt(value, settings), value)


def _cipher_args(settings: Settings) -> tuple[Column, Column, Column]:
    return F.lit(settings.contact_key), F.lit(CIPHER_MODE), F.lit(PADDING)
