import hmac
import re
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from hangarlake.functions.signing import hmac_sha256, build_signing_key
from hangarlake.operators.catalog import make_scoped_url_parser
from hangarlake.operators.scoped_urls import (
    issue_urls,
    resolve_urls,
    get_session_secret,
)
from hangarlake.plans.media import scoped_url_issue
from hangarlake.streaming.intake import Intake, Step
from hangarlake.streaming.stage import ScopedFolderStage
from tests import odd_rows
from tests.lakes import at, create_df, rows_of
from tests.pdf_files import build_pdf, show
from tests.plan_shapes import get_final_plan

# Dummy secret for tests only.
SECRET = "made-up-test-secret"
IN_TIME = at("2020-01-01T23:59:59")
EXPIRY = at("2020-01-02")


@pytest.mark.parametrize("secret", [SECRET, SECRET * 10])
def test_signature_is_standard_hmac(spark, secret):
    signature_df = spark.range(1).select(
        hmac_sha256(build_signing_key(spark, secret), F.lit("grêle"))
    )
    assert rows_of(signature_df) == [
        (hmac.new(secret.encode(), "grêle".encode(), "sha256").hexdigest(),)
    ]


def test_urls_are_printable_ascii_and_resolve_to_source_file(spark, odd_lake):
    issued_df = scoped_url_issue(spark, odd_lake, SECRET)
    expected = sorted(
        (stage, path, EXPIRY)
        for path, stage, *_ in odd_rows.STAGE_FILES
        if stage in ("image", "video")
    )
    assert rows_of(issued_df, "stage_name", "relative_path", "expires_at") == expected
    assert all(
        re.fullmatch("[!-~]+", url) and SECRET not in url
        for (url,) in rows_of(issued_df, "scoped_url")
    )

    columns = ("scoped_url", "stage_name", "relative_path")
    assert rows_of(
        resolve_urls(issued_df.select("scoped_url"), SECRET, IN_TIME), *columns
    ) == rows_of(issued_df, *columns)


def test_rejects_tampered_expired_and_wrong_secret_urls(spark, odd_lake):
    def resolve_access(urls, secret, now):
        resolved_df = resolve_urls(
            create_df(spark, [(url,) for url in urls], "scoped_url string"), secret, now
        )
        return set(rows_of(resolved_df, "access", "stage_name", "relative_path"))

    url = scoped_url_issue(spark, odd_lake, SECRET).first().scoped_url
    tampered_urls = [
        url[:n] + ("1" if url[n] != "1" else "2") + url[n + 1 :]
        for n in range(len(url))
    ]
    assert resolve_access([*tampered_urls, url + "\n", "", None], SECRET, IN_TIME) == {
        ("forged", None, None)
    }
    assert resolve_access([url], SECRET + "!", IN_TIME) == {("forged", None, None)}
    assert resolve_access([url], SECRET, EXPIRY) == {("expired", None, None)}


def test_session_secret_is_default_and_does_not_leak_into_query_plan(spark, odd_lake):
    issued_df = scoped_url_issue(spark, odd_lake)
    secret = get_session_secret(spark)
    assert set(
        rows_of(resolve_urls(issued_df.select("scoped_url"), secret, IN_TIME), "access")
    ) == {("granted",)}
    padded_key = bytes(byte ^ 0x36 for byte in secret.encode()).hex()
    plan = get_final_plan(issued_df).lower()
    assert secret not in plan and padded_key[:16] not in plan


def test_intake_catalogs_signed_urls_and_renews_expired_urls(spark, tmp_path, out_dir):
    def make_intake(timestamp: str) -> Intake:
        stage = ScopedFolderStage(
            spark,
            str(tmp_path / "stage"),
            f"{out_dir}/changes",
            SECRET,
            now=at(timestamp),
        )
        return Intake(stage, out_dir)

    (tmp_path / "stage").mkdir()
    for name, day in (("R1_old é.pdf", "2020-01-01"), ("R2_new.pdf", "2020-01-02")):
        (tmp_path / "stage" / name).write_bytes(build_pdf([show("text")]))
        make_intake(day).run_once([Step.LOAD_RAW])
    intake = make_intake("2020-01-02T12:00")
    intake.run_once([Step.PARSE])

    assert rows_of(
        intake.processed_catalog(),
        "report_id",
        "expires_at",
        "renewed",
        "metadata_lines",
    ) == [
        ("R1", at("2020-01-03T12:00"), True, ["text"]),
        ("R2", at("2020-01-03"), False, ["text"]),
    ]
    for catalog_df, old_url_access in (
        (intake.raw_catalog(), "expired"),
        (intake.processed_catalog(), "granted"),
    ):
        resolved_df = resolve_urls(
            catalog_df.withColumnRenamed("file_url", "scoped_url"),
            SECRET,
            at("2020-01-02T12:00"),
        )
        assert rows_of(resolved_df, "file_name", "access") == [
            ("R1_old é.pdf", old_url_access),
            ("R2_new.pdf", "granted"),
        ]
        assert SECRET not in str(rows_of(catalog_df))


def test_parser_rejects_unsigned_tampered_and_wrong_stage_urls(spark, tmp_path):
    (tmp_path / "a.pdf").write_bytes(build_pdf([show("text")]))
    files_df = create_df(
        spark,
        [("image", "a.pdf"), ("pdf", "a.pdf")],
        "stage_name string, relative_path string",
    )
    (wrong_stage_url,), (valid_url,) = rows_of(
        issue_urls(files_df, SECRET, EXPIRY), "scoped_url"
    )
    urls = [
        valid_url,
        "a.pdf",
        "stage://pdf/a.pdf",
        valid_url.replace("expires=1", "expires=0"),
        wrong_stage_url,
        None,
    ]
    schema = "relative_path string, file_url string, expires_at timestamp"
    requests_df = create_df(spark, [("a.pdf", url) for url in urls], schema)
    parsed_df = make_scoped_url_parser(
        str(tmp_path), SECRET, F.lit(IN_TIME), timedelta(hours=1)
    )(requests_df)
    assert dict(rows_of(parsed_df, "file_url", "readable")) == {
        url: url == valid_url for url in urls
    }
