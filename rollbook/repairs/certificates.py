"""Generate events for the certificate service to issue missing certificates and migrate legacy ones."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.functions.json import record
from rollbook.functions.nested import first_where
from rollbook.functions.text import has_text, or_empty, add_prefix
from rollbook.operators.keyed import collect_aggregates
from rollbook.plans.batches import BATCH_KEYS, filter_by_batch_ids
from rollbook.plans.certificates import parse_certificate_registry
from rollbook.plans.enrolments import ENROLMENT_KEYS, is_certified, is_completed
from rollbook.scratch import materialize
from rollbook.settings import Settings
from rollbook.sinks.events import publish_events, resolve_event_target
from rollbook.sinks.files import write_files
from rollbook.workspace import Workspace

# Placeholder for the storage base URL in template URLs.
BASE_URL_PLACEHOLDER = "CLOUD_BASE_PATH"


def build_issue_requests(
    enrolments: DataFrame, batches: DataFrame, settings: Settings
) -> DataFrame:
    """Build one ``event`` per completed enrolment without a certificate, if its batch has an SVG template."""
    svg_batches = batches.where(F.lower(F.to_json("cert_templates")).contains(".svg"))
    eligible_enrolments = enrolments.where(is_completed() & ~is_certified()).join(
        svg_batches, BATCH_KEYS, "left_semi"
    )
    requests = eligible_enrolments.select(
        *ENROLMENT_KEYS,
        F.concat_ws("_", "batchid", "courseid").alias("object_id"),
        _message_id("LP-", ENROLMENT_KEYS, settings).alias("mid"),
    )
    payload = record(
        userIds=F.array("userid"),
        action="issue-certificate",
        iteration=1,
        batchId=F.col("batchid"),
        reIssue=False,
        courseId=F.col("courseid"),
    )
    event_object = record(id=F.col("object_id"), type="CourseCertificateGeneration")
    event = _job_event(
        F.col("mid"), "Course Certificate Generator", event_object, payload, settings
    )
    return requests.withColumn("event", event)


def build_migration_requests(
    registry: DataFrame, batches: DataFrame, settings: Settings
) -> DataFrame:
    """Return each unrevoked certificate in ``batches`` with its template, ``outcome`` and, if migratable, ``event``."""
    sorted_templates = F.transform(
        F.array_sort(F.map_keys("cert_templates")),
        lambda key: F.col("cert_templates")[key],
    )
    templates = F.transform(
        sorted_templates, lambda entry: F.coalesce(entry, F.create_map())
    )
    certificates = parse_certificate_registry(registry.where(~F.col("isrevoked"))).join(
        batches.select(*BATCH_KEYS, templates.alias("templates")), BATCH_KEYS
    )
    narrative = or_empty("data.badge.criteria.narrative")
    template = F.col("template")
    matched_template = first_where(
        "templates",
        lambda entry: F.lower(or_empty(entry["name"])) == F.lower(narrative),
    )
    outcome = (
        F.when(template.isNull(), "no_template")
        .when(has_text(template["url"]), "event")
        .otherwise("no_url")
    )
    string_cols = {
        "old_id": F.col("id"),
        "courseid": F.col("courseid"),
        "batchid": F.col("batchid"),
        "user_id": F.col("userid"),
        "recipient_name": F.col("recipient.name"),
        "course_name": F.col("data.badge.name"),
        "issued_date": F.coalesce(
            "data.issuedOn", F.date_format("createdat", "yyyy-MM-dd'T'HH:mm:ss'Z'")
        ),
        "template_id": template["identifier"],
        "template_url": F.replace(
            template["url"],
            F.lit(BASE_URL_PLACEHOLDER),
            F.lit(settings.template_base_url),
        ),
        "outcome": outcome,
    }
    enriched = certificates.withColumn("template", matched_template).withColumns(
        {name: or_empty(column) for name, column in string_cols.items()}
    )
    return enriched.select(
        *string_cols,
        F.when(F.col("outcome") == "event", _migration_event(settings)).alias("event"),
    )


def missing_certificate_events(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    dry_run: bool = True,
    target: str | None = None,
) -> DataFrame:
    """Request a certificate for each eligible completed enrolment that is missing one.

    Events are published to ``target``, a directory or a Kafka topic; a dry run writes them to a file instead.
    """
    workspace = Workspace(spark, data_dir, output)
    destination = resolve_event_target(
        target, dry_run, workspace.run_folder("certificate-requests")
    )
    enrolments = workspace.read("user_enrolments")
    batches = workspace.read("course_batch")
    requests = materialize(
        build_issue_requests(enrolments, batches, workspace.settings)
    )
    publish_events(requests.select("event"), destination)
    workspace.record(
        "missing_certificate_events", dry_run=dry_run, events=requests.count()
    )
    return requests


def certificate_migration_events(
    spark: SparkSession,
    data_dir: str,
    *,
    batch_ids: Sequence[str] | str,
    output: str | None = None,
    dry_run: bool = True,
    target: str | None = None,
) -> DataFrame:
    """Publish a migration event, including the batch's template, for each unrevoked certificate in the legacy registry.

    ``batch_ids`` is a list of batch IDs or ``all``. Certificates without a usable template are skipped and written
    separately with the reason. Events are published to ``target``; a dry run writes them to a file instead.
    """
    if not batch_ids:
        raise ValueError("Name the batches to migrate, or 'all'.")
    workspace = Workspace(spark, data_dir, output)
    destination = resolve_event_target(
        target, dry_run, workspace.run_folder("certificate-migration")
    )
    batches = filter_by_batch_ids(
        workspace.read("course_batch"),
        None if batch_ids in ("all", ["all"]) else batch_ids,
    )
    requests = materialize(
        build_migration_requests(
            workspace.read("cert_registry"), batches, workspace.settings
        )
    )

    publish_events(requests.select("event").dropna(), destination)
    skipped = requests.where(F.col("event").isNull()).drop("event")
    write_files(skipped, workspace.run_folder("certificate-migration-skipped"), "json")
    metrics = collect_aggregates(
        requests, records=F.count("*"), events=F.count("event")
    )
    workspace.record("certificate_migration_events", dry_run=dry_run, **metrics)
    return requests.drop("event")


def _migration_event(settings: Settings) -> Column:
    template = F.col("template")
    payload = record(
        identifier=F.col("old_id"),
        oldId=F.col("old_id"),
        issuedDate=F.col("issued_date"),
        basePath=settings.certificate_base_url,
        userId=F.col("user_id"),
        orgId="",
        data=F.array(
            record(recipientId=F.col("user_id"), recipientName=F.col("recipient_name"))
        ),
        courseName=F.col("course_name"),
        related=F.col("related"),
        tag=F.col("batchid"),
        criteria=record(narrative=or_empty("data.badge.criteria.narrative")),
        templateId=F.col("template_id"),
        name=or_empty(template["name"]),
        svgTemplate=F.col("template_url"),
        issuer=F.coalesce(
            F.try_parse_json(template["issuer"]), F.parse_json(F.lit("{}"))
        ),
        signatoryList=F.coalesce(
            F.try_parse_json(template["signatoryList"]), F.parse_json(F.lit("[]"))
        ),
    )
    event_object = record(id=F.col("user_id"), type="MigrateCertificate")
    return _job_event(
        _message_id("LMS.", ["old_id"], settings),
        "Certificate Migrator",
        event_object,
        payload,
        settings,
    )


def _message_id(prefix: str, keys: Sequence[str], settings: Settings) -> Column:
    """Build a deterministic message ID so consumers can deduplicate messages from task retries or reruns."""
    return add_prefix(
        prefix, F.sha2(F.to_json(F.array(*keys, F.lit(settings.run_stamp))), 256)
    )


def _job_event(
    message_id: Column,
    actor_id: str,
    event_object: Column,
    payload: Column,
    settings: Settings,
) -> Column:
    actor = record(id=actor_id, type="System")
    return F.to_json(
        record(
            eid="BE_JOB_REQUEST",
            ets=settings.run_millis,
            mid=message_id,
            actor=actor,
            object=event_object,
            edata=payload,
        )
    )
