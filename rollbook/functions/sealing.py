"""Encrypt and decrypt file contents for a single recipient.

``password`` produces a ZIP file. ``text_key`` and ``public_key`` use envelope encryption: a policy level line, a line
with a new data key (wrapped, in Base64), and the content encrypted with that key. AES runs in the JVM, so only an
envelope's key passes through Python. Both formats are dictated by the recipients' tools; neither is authenticated.
"""

from __future__ import annotations

import secrets
from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from rollbook.functions import ciphers
from rollbook.functions.ciphers import KEY_BYTES

PASSWORD = "password"
TEXT_KEY = "text_key"
PUBLIC_KEY = "public_key"
UNPROTECTED = "none"

# Each data key is used only once, so the format uses a fixed initialisation vector and does not store it.
ZERO_IV = bytes(16)


def encrypt_files(files: DataFrame) -> DataFrame:
    """Replace ``content`` with its encrypted bytes in ``sealed``, and drop ``secret`` and ``public_key``.

    ``files`` must also contain the ``protection`` mode, the policy ``level`` and a ``name`` for the ZIP entry.
    """
    generate_key = _null_safe_arrow_udf(
        lambda _: secrets.token_bytes(KEY_BYTES), pa.binary()
    ).asNondeterministic()
    with_key = files.withColumn(
        "key", generate_key(_null_unless_protection("protection", TEXT_KEY, PUBLIC_KEY))
    )
    rsa_wrapped = _null_safe_arrow_udf(ciphers.rsa_wrap, pa.binary())(
        _null_unless_protection("key", PUBLIC_KEY), "public_key"
    )
    wrapped_key = F.coalesce(rsa_wrapped, _encrypt("key", _derive_text_key()))
    header = F.concat(
        "level", F.lit("\n"), one_line_base64(wrapped_key), F.lit("\n")
    ).cast("binary")
    envelope = F.concat(header, _encrypt("content", "key"))
    archive = _null_safe_arrow_udf(ciphers.zip_with_password, pa.binary())(
        _null_unless_protection("content", PASSWORD), "name", "secret"
    )
    payload = F.coalesce(
        _null_unless_protection("content", UNPROTECTED), archive, envelope
    )
    return with_key.withColumn("sealed", payload).drop(
        "content", "key", "secret", "public_key"
    )


def decrypt_files(files: DataFrame) -> DataFrame:
    """Decrypt ``sealed`` into ``content`` (null on failure) with ``secret`` or ``private_key``, then drop those two."""
    payload = F.col("sealed")
    # Latin-1 maps each byte to one character. The two header lines fit in 4096 bytes for all RSA keys in use.
    header = F.regexp_extract(
        F.decode(F.substring(payload, 1, 4096), "ISO-8859-1"), r"\A[^\n]*\n[^\n]*\n", 0
    )
    wrapped_key = F.try_to_binary(
        F.split_part("head", F.lit("\n"), F.lit(2)), F.lit("base64")
    )
    parsed = files.withColumn("head", header).withColumn("wrapped", wrapped_key)

    rsa_unwrapped = _null_safe_arrow_udf(ciphers.rsa_unwrap, pa.binary())(
        _null_unless_protection("wrapped", PUBLIC_KEY), "private_key"
    )
    with_key = parsed.withColumn(
        "key",
        F.coalesce(
            rsa_unwrapped,
            _decrypt(_null_unless_protection("wrapped", TEXT_KEY), _derive_text_key()),
        ),
    )
    decrypted = _decrypt(
        F.substr(payload, F.length("head") + 1),
        F.when(F.length("key") == KEY_BYTES, F.col("key")),
    )
    unzipped = _null_safe_arrow_udf(ciphers.unzip_with_password, pa.binary())(
        _null_unless_protection("sealed", PASSWORD), "secret"
    )
    content = F.coalesce(
        _null_unless_protection("sealed", UNPROTECTED), unzipped, decrypted
    )
    return with_key.withColumn("content", content).drop(
        "head", "wrapped", "key", "secret", "private_key"
    )


def is_rsa_key(public_key: Column | str) -> Column:
    return _null_safe_arrow_udf(ciphers.is_rsa_key, pa.bool_())(public_key)


def one_line_base64(data: Column | str) -> Column:
    return F.replace(F.base64(data), F.lit("\r\n"))


def _null_unless_protection(column: str, *protections: str) -> Column:
    """Null out ``column`` for other protection modes, as Spark runs Python UDFs on every row even in a conditional."""
    return F.when(F.col("protection").isin(*protections), F.col(column))


def _derive_text_key() -> Column:
    return F.upper(F.md5("secret"))


def _encrypt(data: Column | str, key: Column | str) -> Column:
    with_iv = F.aes_encrypt(data, key, F.lit("CBC"), F.lit("PKCS"), F.lit(ZERO_IV))
    return F.substr(with_iv, F.lit(len(ZERO_IV) + 1))


def _decrypt(data: Column, key: Column) -> Column:
    return F.try_aes_decrypt(
        F.concat(F.lit(ZERO_IV), data), key, F.lit("CBC"), F.lit("PKCS")
    )


def _null_safe_arrow_udf(
    func: Callable, return_type: pa.DataType
) -> Callable[..., Column]:
    """Wrap ``func`` in an Arrow UDF that returns null if any argument is null."""

    def apply(*columns: pa.Array) -> pa.Array:
        rows = zip(*(column.to_pylist() for column in columns), strict=True)
        return pa.array(
            [None if None in row else func(*row) for row in rows], return_type
        )

    return F.arrow_udf(apply, from_arrow_type(return_type))
