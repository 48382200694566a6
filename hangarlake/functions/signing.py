"""HMAC-SHA256 (RFC 2104) implemented with built-in Spark functions."""

import hashlib

import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

_BLOCK_BYTES = 64


def build_signing_key(spark: SparkSession, secret: str) -> Column:
    """Build the inner and outer padded keys for :func:`hmac_sha256`.

    They are passed as a scalar subquery because literals would be exposed in query plans and logs.
    """
    if not secret:
        raise ValueError("the signing secret must not be empty")
    key = secret.encode()
    if len(key) > _BLOCK_BYTES:
        key = hashlib.sha256(key).digest()
    key = key.ljust(_BLOCK_BYTES, b"\0")
    pads = {
        "inner_pad": [bytes(byte ^ 0x36 for byte in key)],
        "outer_pad": [bytes(byte ^ 0x5C for byte in key)],
    }
    return spark.createDataFrame(pa.table(pads)).select(F.struct(*pads)).scalar()


def hmac_sha256(key: Column, message: Column) -> Column:
    """Return the signature of ``message`` as a 64-character hex digest."""
    inner_hash = F.unhex(
        F.sha2(F.concat(key["inner_pad"], message.cast("binary")), 256)
    )
    return F.sha2(F.concat(key["outer_pad"], inner_hash), 256)
