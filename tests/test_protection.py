"""Tests that encrypted reports decrypt only with the correct key, including with external tools.

All secrets and keys are synthetic.
"""

import json
import shutil
import subprocess
import zipfile
from base64 import b64decode
from hashlib import md5
from pathlib import Path

import pytest

from rollbook.functions.ciphers import is_rsa_key, rsa_unwrap, rsa_wrap
from rollbook.ondemand.protection import open_protected_files, request_file_protection
from rollbook.ondemand.validation import (
    PASSWORD_LEVEL,
    PUBLIC_KEY_LEVEL,
    TEXT_KEY_LEVEL,
)
from tests import rows
from tests.support import PlatformFixture, query, records, collect_tuples

SECRET = "sésame-42"
CONTENT = "\ufeffName,Email ID\r\nZoë,zoe@example.org"
LEVELS = {
    "zip": PASSWORD_LEVEL,
    "text": TEXT_KEY_LEVEL,
    "rsa": PUBLIC_KEY_LEVEL,
    "open": "PUBLIC_DATASET",
}


def openssl(*args: object, given: bytes = b"") -> bytes:
    if not shutil.which("openssl"):
        pytest.skip("openssl is not installed")
    return subprocess.run(
        ["openssl", *map(str, args)], input=given, capture_output=True, check=True
    ).stdout


def generate_key_pair(algorithm: str = "RSA") -> dict:
    private_pem = openssl("genpkey", "-algorithm", algorithm)
    return {
        "private_key": private_pem.decode(),
        "public_key": openssl("pkey", "-pubout", given=private_pem).decode(),
    }


def aes_decrypt(data: bytes, key: bytes) -> bytes:
    return openssl(
        "enc", "-d", "-aes-256-cbc", "-K", key.hex(), "-iv", "0" * 32, given=data
    )


def make_tenants(**levels: str) -> list[dict]:
    return [
        rows.tenant(name, preferences=json.dumps({"level": level}))
        for name, level in levels.items()
    ]


def finished(
    request_id: str, tenant: str, secret: str | None = SECRET, **overrides
) -> dict:
    return (
        rows.request(
            request_id,
            {},
            status="SUCCESS",
            requested_channel=tenant,
            encryption_key=secret,
        )
        | overrides
    )


def make_report_files(*files: tuple) -> list[dict]:
    return [
        dict(zip(("file_id", "request_id", "name", "content"), (n, *file)))
        for n, file in enumerate(files)
    ]


def test_each_security_level_decrypts_only_with_correct_key(spark, tmp_path):
    key_pair = generate_key_pair()
    other_key_pair = generate_key_pair()
    platform = PlatformFixture(spark, tmp_path / "two words").fill(
        organisation=make_tenants(**LEVELS),
        job_request=[finished(name, name) for name in LEVELS],
        report_file=make_report_files(
            *((name, "a.csv", content) for name in LEVELS for content in (CONTENT, ""))
        ),
        tenant_key=[
            key_pair | {"key_id": 1, "orgid": "rsa"},
            other_key_pair | {"key_id": 2, "orgid": "rsa"},
        ],
    )
    audit = records(platform.run(request_file_protection), "file_id")
    contents = [CONTENT.encode(), b""]
    assert [row["protection"] for row in audit[::2]] == [
        "password",
        "text_key",
        "public_key",
        "none",
    ]
    assert [row["restored_md5"] for row in audit] == [
        md5(content).hexdigest() for content in contents
    ] * 4

    urls = dict(
        collect_tuples(platform.stored("job_request"), "request_id", "download_urls")
    )
    stored = [Path(url).read_bytes() for name in LEVELS for url in urls[name]]
    assert stored == [b64decode(row["stored"], validate=True) for row in audit]
    with zipfile.ZipFile(urls["zip"][0]) as archive:
        assert (
            archive.infolist()[0].flag_bits & 1
            and archive.read("a.csv", SECRET.encode()) == contents[0]
        )

    key_file = tmp_path / "key"
    key_file.write_text(key_pair["private_key"])
    levels, wrapped_keys, ciphertexts = zip(
        *(envelope.split(b"\n", 2) for envelope in stored[2:6])
    )
    keys = [
        aes_decrypt(b64decode(key), md5(SECRET.encode()).hexdigest().upper().encode())
        for key in wrapped_keys[:2]
    ]
    keys += [
        openssl("pkeyutl", "-decrypt", "-inkey", key_file, given=b64decode(key))
        for key in wrapped_keys[2:]
    ]
    assert (
        levels[::2] == (TEXT_KEY_LEVEL.encode(), PUBLIC_KEY_LEVEL.encode())
        and len(set(keys)) == 4
    )
    assert list(map(aes_decrypt, ciphertexts, keys)) == contents * 2

    output_files = {
        path: path.read_bytes() for path in platform.output.rglob("*") if path.is_file()
    }
    plaintext_paths = [
        str(path)
        for path, data in output_files.items()
        if b"zoe@" in data or SECRET.encode() in data
    ]
    assert plaintext_paths == urls["open"][:1]

    for request_id, correct_key, wrong_key in [
        ("zip", f"{SECRET}\n", "guess"),
        ("text", SECRET, "guess"),
        ("rsa", key_pair["private_key"], other_key_pair["private_key"]),
    ]:
        for key, expected in ((correct_key, contents), (wrong_key, [None, None])):
            key_file.write_bytes(key.encode())
            decrypted_df = platform.run(
                open_protected_files, request_id=request_id, key_file=str(key_file)
            )
            assert [
                row["content"] for row in records(decrypted_df, "file_id")
            ] == expected


def test_protection_failure_skips_file_and_fails_request(platform):
    key_pair = generate_key_pair()
    requests = [
        finished("contacts", "zip", "", job_id="userinfo-exhaust", iteration=2),
        finished("no_secret", "text", None, iteration=None),
        finished("no_pair", "keyless"),
        finished("not_rsa", "elliptic"),
        finished("no_password", "zip", None, job_id=None),
        finished("only_public", "rsa"),
        finished("partly", "zip"),
        finished("waiting", "zip", status="SUBMITTED"),
    ]
    files = [(request["request_id"], "a.csv", CONTENT) for request in requests]
    platform.fill(
        organisation=make_tenants(
            **LEVELS, keyless=PUBLIC_KEY_LEVEL, elliptic=PUBLIC_KEY_LEVEL
        ),
        job_request=requests,
        report_file=make_report_files(
            *files, ("partly", "b.csv", None), (None, "a.csv", CONTENT)
        ),
        tenant_key=[
            generate_key_pair("ED25519") | {"key_id": 1, "orgid": "elliptic"},
            key_pair | {"key_id": 2, "orgid": "elliptic"},
            key_pair | {"key_id": 3, "orgid": "rsa", "private_key": None},
        ],
    )
    audit = records(platform.run(request_file_protection), "file_id")
    assert [
        (row["protection"], bool(row["stored"]), bool(row["restored_md5"]))
        for row in audit
    ] == [
        *[("refused", False, False)] * 4,
        ("none", True, True),
        ("public_key", True, False),
        ("password", True, True),
        ("refused", False, False),
    ]
    output_paths = platform.files("protected-reports/*/*/*")
    assert [path.name for path in output_paths] == [
        "4_a.csv",
        "5_a.csv.dat",
        "6_a.csv.zip",
    ]
    failed_df = platform.stored("job_request").where(
        "status = 'FAILED' AND download_urls IS NULL"
    )
    failures = dict(collect_tuples(failed_df, "request_id", "iteration"))
    assert failures == {
        "contacts": 3,
        "no_secret": 1,
        "no_pair": 1,
        "not_rsa": 1,
        "partly": 1,
    }


def test_file_names_cannot_cause_path_traversal_or_collisions(platform):
    names = [
        "../../a.csv",
        "a.csv",
        "a.csv",
        None,
        "..",
        "/",
        "c:\\x\\ü\0%2F.csv",
        "x" * 5000,
    ]
    requests = ["r", "../r", ""]
    files = [
        (request, name, f"{request} {index}")
        for request in requests
        for index, name in enumerate(names)
    ]
    platform.fill(
        job_request=[finished(request, "open") for request in requests],
        report_file=make_report_files(*files),
    )
    platform.run(request_file_protection)
    output_paths = platform.files("protected-reports/*/*/*")
    assert sorted(path.read_text() for path in output_paths) == sorted(
        content for *_, content in files
    )
    dir_request_pairs = {(path.parent, path.read_text()[:-2]) for path in output_paths}
    assert len(dir_request_pairs) == len(dict(dir_request_pairs)) == len(requests)


def test_rejects_malformed_rsa_keys():
    key_pair = generate_key_pair()
    wrapped_key = rsa_wrap(bytes(32), key_pair["public_key"])
    assert rsa_unwrap(wrapped_key, key_pair["private_key"]) == bytes(32)
    assert not any(
        map(
            is_rsa_key,
            [
                "é",
                key_pair["private_key"],
                *(key_pair["public_key"][:size] for size in range(400)),
            ],
        )
    )
    assert not any(
        rsa_unwrap(wrapped_key, key)
        for key in ("", "é", key_pair["public_key"], key_pair["private_key"][:900])
    )


def test_every_sample_file_is_rejected_or_round_trips(spark, samples):
    _, expected = query(
        samples / "sf0.01",
        "SELECT file_id, md5(content) FROM report_file JOIN job_request USING (request_id) WHERE status = 'SUCCESS'",
    )
    audit = records(request_file_protection(spark, str(samples / "sf0.01")), "file_id")
    digests = dict(expected)
    assert [row["file_id"] for row in audit] == sorted(digests)
    assert {row["protection"] for row in audit} == {
        "password",
        "text_key",
        "public_key",
        "none",
        "refused",
    }
    for row in audit:
        assert row["restored_md5"] == (
            None if row["protection"] == "refused" else digests[row["file_id"]]
        )
