"""Identify accounts that probably belong to the same person or household, and so are counted more than once."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.functions.contacts import decrypt_or_original
from rollbook.operators.graph import connected_components
from rollbook.operators.keyed import aggregate, join_groups
from rollbook.scratch import materialize
from rollbook.settings import Settings
from rollbook.workspace import Workspace


def build_account_edges(users: DataFrame, settings: Settings) -> DataFrame:
    """Build edges from each user to their manager and to the smallest user id with the same e-mail address or phone.

    A contact shared by n users therefore produces n edges rather than one per pair.
    """

    def hash_contact(field: str) -> Column:
        contact = F.translate(
            F.trim(decrypt_or_original(field, settings)),
            ascii_uppercase,
            ascii_lowercase,
        )
        # Only keyed hashes are shuffled or written to the scratch folder, never decrypted contacts.
        return F.unhex(
            F.sha2(
                F.concat(
                    F.lit(settings.contact_key + field), F.nullif(contact, F.lit(""))
                ),
                256,
            )
        )

    contact_hashes = F.explode(F.array(hash_contact("email"), hash_contact("phone")))
    contacts = materialize(
        users.select("userid", contact_hashes.alias("contact")).dropna()
    )
    shared_contacts = aggregate(
        contacts, ["contact"], other=F.min("userid"), users=F.count("*")
    ).where(F.col("users") > 1)
    manager_edges = users.select("userid", F.col("managedby").alias("other")).dropna()
    valid_manager_edges = manager_edges.join(
        users.select(F.col("userid").alias("other")), "other", "left_semi"
    )
    return (
        join_groups(contacts, shared_contacts, ["contact"])
        .select("userid", "other")
        .unionByName(valid_manager_edges)
    )


def linked_account_clusters(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Cluster accounts linked directly or transitively by a shared contact or a manager relationship.

    Returns each user's cluster id (the smallest user id in the cluster) and cluster size.
    """
    workspace = Workspace(spark, data_dir, output)
    users = workspace.read("user_account")
    members = connected_components(build_account_edges(users, workspace.settings)).toDF(
        "userid", "cluster_id"
    )
    non_root_counts = aggregate(members, ["cluster_id"], others=F.count("*"))
    cluster_id = F.coalesce("cluster_id", "userid").alias("cluster_id")
    clustered = users.join(members, "userid", "left").select("userid", cluster_id)
    return join_groups(clustered, non_root_counts, ["cluster_id"], "left").select(
        "userid", "cluster_id", (F.zeroifnull("others") + 1).alias("cluster_size")
    )
