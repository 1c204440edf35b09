"""Column encryption with AES-256-CBC and PKCS#7 padding, as Base64 text.

The 32-byte key is derived once on the driver with PBKDF2 (HMAC-SHA1, 1,000
iterations) from a secret and a salt; encryption and decryption then run as
Spark's built-in ``aes_encrypt`` / ``aes_decrypt`` inside the executors.

With an explicit IV the IV is not stored in the output (it is stripped from
Spark's IV-prefixed result), so callers must pass the same IV to decrypt.
Without an IV Spark draws a random one per value and embeds it, which is the
safer default.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PBKDF2_ITERATIONS = 1000
KEY_BYTES = 32
IV_BYTES = 16


def derive_key(secret: str, salt: str, iterations: int = PBKDF2_ITERATIONS) -> bytes:
    return hashlib.pbkdf2_hmac("sha1", secret.encode("utf-8"), salt.encode("utf-8"), iterations, KEY_BYTES)


def _b64(binary: Column) -> Column:
    # Base64 without line breaks.
    return F.regexp_replace(F.base64(binary), r"[\r\n]", "")


def encrypt(text: Column, key: bytes, iv: bytes | None = None) -> Column:
    """Base64 of AES-256-CBC/PKCS#7 over the UTF-8 bytes of ``text``."""
    k = F.lit(bytearray(key))
    data = F.encode(text, "UTF-8")
    if iv is None:
        return _b64(F.aes_encrypt(data, k, F.lit("CBC"), F.lit("PKCS")))
    if len(iv) != IV_BYTES:
        raise ValueError("the IV must be 16 bytes")
    sealed = F.aes_encrypt(data, k, F.lit("CBC"), F.lit("PKCS"), F.lit(bytearray(iv)))
    return _b64(F.substring(sealed, IV_BYTES + 1, 1 << 30))


def decrypt(cipher_text: Column, key: bytes, iv: bytes | None = None) -> Column:
    """UTF-8 text of the AES-256-CBC/PKCS#7 decryption of Base64 ``cipher_text``."""
    k = F.lit(bytearray(key))
    raw = F.unbase64(cipher_text)
    if iv is not None:
        raw = F.concat(F.lit(bytearray(iv)), raw)
    return F.decode(F.aes_decrypt(raw, k, F.lit("CBC"), F.lit("PKCS")), "UTF-8")


def encrypt_columns(df: DataFrame, cols: list[str], secret: str, salt: str, iv: bytes | None = None) -> DataFrame:
    key = derive_key(secret, salt)
    return df.withColumns({c: encrypt(F.col(c), key, iv) for c in cols})


def decrypt_columns(df: DataFrame, cols: list[str], secret: str, salt: str, iv: bytes | None = None) -> DataFrame:
    key = derive_key(secret, salt)
    return df.withColumns({c: decrypt(F.col(c), key, iv) for c in cols})
