"""HMAC-SHA256 (RFC 2104) as Spark SQL expressions.

``HMAC(K, m) = SHA256((K' xor opad) || SHA256((K' xor ipad) || m))`` where
``K'`` is the key (hashed first when longer than the 64-byte block) padded
with zeros to the block size.  The padded keys are computed once per secret
row; verifying a payload then costs two ``sha2`` calls on the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

BLOCK_BYTES = 64
IPAD = 0x36
OPAD = 0x5C


def _block_key_hex(secret: Column) -> Column:
    key = F.encode(secret, "UTF-8")
    key = F.when(F.octet_length(key) > BLOCK_BYTES, F.unhex(F.sha2(key, 256))).otherwise(key)
    return F.rpad(F.hex(key), BLOCK_BYTES * 2, "0")


def _xor_block(key_hex: Column, pad: int) -> Column:
    def byte(i):
        value = F.conv(F.substr(key_hex, i * 2 + 1, F.lit(2)), 16, 10).cast("int")
        return F.lpad(F.hex(value.bitwiseXOR(F.lit(pad))), 2, "0")
    return F.unhex(F.concat_ws("", F.transform(F.sequence(F.lit(0), F.lit(BLOCK_BYTES - 1)),
                                               byte)))


def padded_keys(secret: Column) -> tuple[Column, Column]:
    """Inner and outer padded keys (binary) for a secret string column."""
    key_hex = _block_key_hex(secret)
    return _xor_block(key_hex, IPAD), _xor_block(key_hex, OPAD)


def hmac_sha256_hex(inner_key: Column, outer_key: Column, message: Column) -> Column:
    """Lower-case hex HMAC-SHA256 of a string's UTF-8 bytes under padded keys."""
    inner = F.unhex(F.sha2(F.concat(inner_key, F.encode(message, "UTF-8")), 256))
    return F.sha2(F.concat(outer_key, inner), 256)
