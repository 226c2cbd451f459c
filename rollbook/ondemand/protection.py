"""Encrypt finished reports according to their tenant's data policy, and decrypt them with a recipient's key."""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.functions.contacts import decrypt_or_original
from rollbook.functions.nested import lookup
from rollbook.functions.sealing import (
    PASSWORD,
    PUBLIC_KEY,
    TEXT_KEY,
    UNPROTECTED,
    is_rsa_key,
    one_line_base64,
    encrypt_files,
    decrypt_files,
)
from rollbook.ondemand.queue import SUCCESS, USER_INFO_JOB, failure_fields
from rollbook.ondemand.validation import (
    PASSWORD_LEVEL,
    PUBLIC_KEY_LEVEL,
    TEXT_KEY_LEVEL,
    with_policy,
)
from rollbook.operators.keyed import aggregate, collect_aggregates
from rollbook.sinks.blobs import read_blob, write_blobs
from rollbook.sinks.table import VersionedTable
from rollbook.workspace import Workspace

REFUSED = "refused"
REFUSAL_MESSAGE = "A report could not be protected as the tenant's data policy demands"
FILE_EXTENSIONS = {
    PASSWORD: ".zip",
    TEXT_KEY: ".dat",
    PUBLIC_KEY: ".dat",
    UNPROTECTED: "",
}

INDEX_SCHEMA = "file_id bigint, request_id string, level string, protection string, folder string, path string"


def request_file_protection(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Encrypt successful requests' files per policy and publish them for download; fail those missing a required key.

    Returns an audit row per file: its ``stored`` bytes in Base64 and the MD5 of its decrypted content. Only the MD5
    uses a private key, and it is null if ``tenant_key`` has no matching one.
    """
    workspace = Workspace(spark, data_dir, output)
    requests = _read_finished_requests(workspace)
    file_index = protect_files(workspace, requests)
    private_keys = _read_tenant_keys(workspace, "private_key")
    decryption_keys = requests.select("request_id", "orgid", "secret").join(
        private_keys, "orgid", "left"
    )
    return decrypt_files(
        file_index.join(decryption_keys, "request_id").withColumn("sealed", read_blob())
    ).select(
        "file_id",
        "level",
        "protection",
        one_line_base64("sealed").alias("stored"),
        F.md5("content").alias("restored_md5"),
    )


def open_protected_files(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str,
    request_id: str,
    key_file: str | None = None,
) -> DataFrame:
    """Decrypt one request's protected files with the secret or PEM private key in ``key_file``.

    A file's ``content`` is null if the key is wrong. One trailing newline in the key file is ignored.
    """
    key = F.lit(
        key_file and Path(key_file).read_bytes().decode().removesuffix("\n")
    ).cast("string")
    files = (
        _index_table(Workspace(spark, data_dir, output))
        .read()
        .where(F.col("request_id") == request_id)
    )
    with_keys = files.dropna(subset="path").withColumns(
        {"sealed": read_blob(), "secret": key, "private_key": key}
    )
    return decrypt_files(with_keys).select("file_id", "path", "content")


def protect_files(workspace: Workspace, requests: DataFrame) -> DataFrame:
    """Encrypt and write the files, update the queue and return the index. Stores no secrets or plaintext copies."""
    public_keys = _read_tenant_keys(workspace, "public_key").where(
        is_rsa_key("public_key")
    )
    recipients = requests.select(
        "request_id", "job_id", "orgid", "level", "secret"
    ).join(public_keys, "orgid", "left")
    files = (
        workspace.read("report_file")
        .join(recipients, "request_id")
        .hint("rebalance", "file_id")
    )
    prepared = files.withColumns(
        {
            "protection": _protection_method(),
            "name": _sanitized_file_name(),
            "content": F.col("content").cast("binary"),
        }
    )
    encrypted = encrypt_files(prepared.withColumn("path", _output_path())).drop(
        "job_id", "orgid", "name"
    )

    folder = workspace.run_folder("protected-reports")
    file_index = write_blobs(encrypted, folder, "sealed")
    _index_table(workspace).put(file_index)
    _update_queue(workspace, requests, file_index, folder)
    refused_count = F.count_if(F.col("protection") == REFUSED)
    workspace.record(
        "request_file_protection",
        **collect_aggregates(
            file_index, written=F.count("path"), refused=refused_count
        ),
    )
    return file_index


def _index_table(workspace: Workspace) -> VersionedTable:
    return workspace.table("protected_files", INDEX_SCHEMA, ["file_id"])


def _read_finished_requests(workspace: Workspace) -> DataFrame:
    finished = workspace.read("job_request").where(F.col("status") == SUCCESS)
    secret = F.nullif(
        decrypt_or_original("encryption_key", workspace.settings), F.lit("")
    )
    requests_with_policy = with_policy(finished, workspace.read("organisation"))
    return requests_with_policy.withColumns(
        {"secret": secret, "orgid": F.col("requested_channel")}
    )


def _read_tenant_keys(workspace: Workspace, key_col: str) -> DataFrame:
    """Return the public or private key (``key_col``) from each tenant's key pair with the lowest ``key_id``."""
    return aggregate(
        workspace.read("tenant_key"),
        ["orgid"],
        **{key_col: F.min_by(key_col, "key_id")},
    )


def _protection_method() -> Column:
    level = F.col("level")
    has_secret = F.col("secret").isNotNull()
    return (
        F.when(F.col("content").isNull(), REFUSED)
        .when((level == PASSWORD_LEVEL) & has_secret, PASSWORD)
        .when((level == TEXT_KEY_LEVEL) & has_secret, TEXT_KEY)
        .when((level == PUBLIC_KEY_LEVEL) & F.col("public_key").isNotNull(), PUBLIC_KEY)
        .when(
            level.isin(TEXT_KEY_LEVEL, PUBLIC_KEY_LEVEL)
            | (F.col("job_id") == USER_INFO_JOB),
            REFUSED,
        )
        .otherwise(UNPROTECTED)
    )


def _sanitized_file_name() -> Column:
    """Keep the name's last 100 characters, strip directories and leading dots, and replace unsafe characters."""
    sanitized = F.regexp_replace(
        F.regexp_replace(F.right("name", F.lit(100)), r"(?s)^(.*[/\\])?\.*", ""),
        r"[^\w.-]",
        "_",
    )
    return F.coalesce(F.nullif(sanitized, F.lit("")), F.lit("report.csv"))


def _output_path() -> Column:
    """Return a file's output path, or null if it is refused. Request ids unsafe as folder names are hashed."""
    request_id = F.col("request_id")
    hashed_id = F.concat(F.lit("sha256."), F.sha2(request_id, 256))
    folder = F.when(
        request_id.rlike(r"\A\p{Alnum}[\w-]{0,99}\z"), request_id
    ).otherwise(hashed_id)
    return F.concat(
        F.format_string("%s/%d_%s", folder, "file_id", "name"),
        lookup(FILE_EXTENSIONS, F.col("protection")),
    )


def _update_queue(
    workspace: Workspace, requests: DataFrame, file_index: DataFrame, folder: str
) -> None:
    """Fail requests that have any refused file, and set ``download_urls`` on the rest."""
    outcomes = aggregate(
        file_index,
        ["request_id"],
        refused=F.bool_or(F.col("protection") == REFUSED),
        download_urls=F.sort_array(
            F.collect_list(F.concat(F.lit(f"{folder}/"), "path"))
        ),
    )
    queue = workspace.working_copy("job_request")
    failure_columns = failure_fields(F.lit(REFUSAL_MESSAGE), workspace.settings)
    failed = requests.join(outcomes.where("refused"), "request_id", "semi").fillna(
        {"iteration": 0}
    )
    queue.update(
        failed.withColumns(failure_columns).select("request_id", *failure_columns)
    )
    queue.update(
        outcomes.where(~F.col("refused")).select("request_id", "download_urls")
    )
