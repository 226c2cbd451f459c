"""Audit how much of the stored contact data can be decrypted with the configured key."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.functions.contacts import decrypt
from rollbook.functions.json import record
from rollbook.functions.nested import array_or_empty
from rollbook.functions.text import has_text, or_empty
from rollbook.operators.keyed import aggregate
from rollbook.workspace import Workspace

PROFILE_FIELDS = ("email", "phone")
DECLARED_FIELDS = ("declared-email", "declared-phone")


def contact_decrypt_audit(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Count blank, decryptable and undecryptable values per tenant and contact field."""
    workspace = Workspace(spark, data_dir, output)
    contacts = workspace.read("user_account").select(
        or_empty("rootorgid").alias("rootorgid"), F.inline(_contact_entries())
    )
    decrypted = contacts.withColumn("plain", decrypt("stored", workspace.settings))
    has_value = has_text(F.trim("stored"))
    return aggregate(
        decrypted,
        ["rootorgid", "field"],
        blank=F.count_if(~has_value),
        decrypted=F.count("plain"),
        kept=F.count_if(has_value & F.col("plain").isNull()),
        distinct_values=F.count_distinct(
            F.when(has_value, F.coalesce("plain", "stored"))
        ),
    )


def _contact_entries() -> Column:
    """Return all of a user's contact values as an array of ``(field, stored)`` structs."""

    def extract_declared_contacts(declaration: Column) -> Column:
        return F.array(
            *(
                record(field=name, stored=declaration["userinfo"][name])
                for name in DECLARED_FIELDS
            )
        )

    profile_contacts = F.array(
        *(record(field=name, stored=F.col(name)) for name in PROFILE_FIELDS)
    )
    return F.concat(
        profile_contacts,
        array_or_empty(
            F.flatten(F.transform("declarations", extract_declared_contacts))
        ),
    )
