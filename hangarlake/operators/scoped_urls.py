"""Signed, time-limited URLs that each grant access to a single staged file."""

import secrets
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hangarlake.functions.paths import build_url_path
from hangarlake.functions.signing import hmac_sha256, build_signing_key
from hangarlake.operators.stages import FILE_KEY

SECRET_SETTING = "spark.hangarlake.urls.secret"

_URL_PATTERN = (
    r"^(scoped://([^/?]*+)/([^?]*+)\?expires=(\d{1,12}))&signature=([0-9a-f]{64})\z"
)


def get_session_secret(spark: SparkSession) -> str:
    """Return the configured signing secret, generating a random session-scoped one if none is set."""
    if not spark.conf.get(SECRET_SETTING, None):
        spark.conf.set(SECRET_SETTING, secrets.token_hex())
    return spark.conf.get(SECRET_SETTING)


def compute_expiry(issued_at: Column, ttl: timedelta) -> Column:
    """Add ``ttl`` to ``issued_at`` in epoch seconds, so DST changes in the session time zone have no effect."""
    return F.timestamp_seconds(F.unix_seconds(issued_at) + int(ttl.total_seconds()))


def issue_urls(
    files: DataFrame, secret: str, expires_at: datetime | Column
) -> DataFrame:
    """Add ``scoped_url`` and ``expires_at`` to rows that have a stage and a path. Supports streaming."""
    expiry_seconds = F.unix_seconds(F.lit(expires_at))
    return files.withColumn(
        "_key", build_signing_key(files.sparkSession, secret)
    ).select(
        *files.columns,
        _build_signed_url(build_url_path(*FILE_KEY), expiry_seconds).alias(
            "scoped_url"
        ),
        F.timestamp_seconds(expiry_seconds).alias("expires_at"),
    )


def resolve_urls(requests: DataFrame, secret: str, now: datetime | Column) -> DataFrame:
    """Classify each ``scoped_url`` as ``granted``, ``expired`` or ``forged``. Only granted URLs resolve to a file."""
    _, stage, path, _, _ = _parse_url()
    is_granted = F.col("access") == "granted"
    return (
        requests.withColumn("_key", build_signing_key(requests.sparkSession, secret))
        .withColumn("access", _access_status(now))
        .withColumn("stage_name", F.when(is_granted, F.try_url_decode(stage)))
        .withColumn("relative_path", F.when(is_granted, F.try_url_decode(path)))
        .drop("_key")
    )


def renew_urls(
    requests: DataFrame,
    secret: str,
    now: datetime | Column,
    expires_at: datetime | Column,
) -> DataFrame:
    """Replace each validly signed but expired ``scoped_url`` and its ``expires_at``, and flag it as ``renewed``."""
    _, stage, path, _, _ = _parse_url()
    expiry_seconds = F.unix_seconds(F.lit(expires_at))
    is_renewed = F.col("renewed")
    updates = {
        "scoped_url": _build_signed_url(F.concat_ws("/", stage, path), expiry_seconds),
        "expires_at": F.timestamp_seconds(expiry_seconds),
    }
    return (
        requests.withColumn("_key", build_signing_key(requests.sparkSession, secret))
        .withColumn("renewed", _access_status(now) == "expired")
        .withColumns(
            {
                name: F.when(is_renewed, value).otherwise(F.col(name))
                for name, value in updates.items()
            }
        )
        .drop("_key")
    )


def _build_signed_url(encoded_path: Column, expiry_seconds: Column) -> Column:
    unsigned_url = F.concat(
        F.lit("scoped://"),
        encoded_path,
        F.lit("?expires="),
        expiry_seconds.cast("string"),
    )
    return F.concat(
        unsigned_url, F.lit("&signature="), hmac_sha256(F.col("_key"), unsigned_url)
    )


def _parse_url() -> list[Column]:
    """Extract the unsigned URL, stage, path, expiry and signature from ``scoped_url``."""
    return [
        F.regexp_extract("scoped_url", _URL_PATTERN, group) for group in range(1, 6)
    ]


def _access_status(now: datetime | Column) -> Column:
    unsigned_url, _, _, expiry_seconds, signature = _parse_url()
    # Compare digests of the two signatures so that a timing attack cannot recover the expected signature.
    is_authentic = F.sha2(hmac_sha256(F.col("_key"), unsigned_url), 256) == F.sha2(
        signature, 256
    )
    is_unexpired = expiry_seconds.try_cast("long") > F.unix_seconds(F.lit(now))
    return F.when(
        is_authentic, F.when(is_unexpired, "granted").otherwise("expired")
    ).otherwise("forged")
