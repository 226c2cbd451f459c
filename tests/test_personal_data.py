"""Tests for jobs that decrypt contact details, compared against pure Python reference implementations."""

import json
import operator
from collections import defaultdict
from functools import cache
from string import ascii_lowercase, ascii_uppercase

import pytest

from rollbook import Settings
from rollbook.audits.contacts import contact_decrypt_audit
from rollbook.functions.contacts import decrypt, encrypt
from rollbook.ondemand.program_users import program_user_report
from rollbook.reports.declared_users import declared_user_report
from rollbook.reports.user_info import user_info_report
from rollbook.sqltext import load_sql
from rollbook.users.linked_accounts import linked_account_clusters
from tests.support import assert_same_rows, query, read_rows, collect_tuples


def declarations(user: dict) -> list[dict]:
    return [entry or {} for entry in user["declarations"] or []]


def contacts(user: dict) -> list[tuple[str, str | None]]:
    declared_contacts = [
        (field, (entry.get("userinfo") or {}).get(field))
        for entry in declarations(user)
        for field in ("declared-email", "declared-phone")
    ]
    return [("email", user["email"]), ("phone", user["phone"]), *declared_contacts]


def expected_full_name(user: dict) -> str:
    return " ".join(
        part for part in (user["firstname"], user["lastname"]) if part is not None
    )


def texts(*values: str | None) -> tuple[str, ...]:
    return tuple(value or "" for value in values)


@cache
def by_user(tables: str, statement: str) -> dict[str, tuple]:
    return {row[0]: row[1:] for row in query(tables, load_sql(statement))[1]}


@pytest.fixture
def users(tables) -> dict[str, dict]:
    return {user["userid"]: user for user in read_rows(tables, "user_account")}


@pytest.fixture
def plain(spark, users) -> dict[str, str]:
    """Map each decryptable contact value to its plaintext, verified by re-encrypting the result."""
    settings = Settings.load(spark)
    contacts_df = spark.createDataFrame(
        [(value,) for user in users.values() for _, value in contacts(user)],
        "stored string",
    )
    decrypted_df = contacts_df.withColumn("plain", decrypt("stored", settings)).dropna()
    rows = collect_tuples(decrypted_df.withColumn("again", encrypt("plain", settings)))
    assert len(rows) > len(users) and all(
        reencrypted == ciphertext.strip(" ") for ciphertext, _, reencrypted in rows
    )
    return {ciphertext: plaintext for ciphertext, plaintext, _ in rows}


def test_contact_audit(spark, tables, users, plain):
    groups = defaultdict(list)
    for user in users.values():
        for field, value in contacts(user):
            groups[user["rootorgid"] or "", field].append(value)
    expected = []
    for key, values in groups.items():
        non_blank = [value for value in values if (value or "").strip(" ")]
        decrypted_count = sum(value in plain for value in non_blank)
        distinct_values = {plain.get(value, value) for value in non_blank}
        expected.append(
            (
                *key,
                len(values) - len(non_blank),
                decrypted_count,
                len(non_blank) - decrypted_count,
                len(distinct_values),
            )
        )
    assert_same_rows(collect_tuples(contact_decrypt_audit(spark, tables)), expected)


def test_user_info_report(spark, tables, users, plain):
    _, consented_enrolments = query(
        tables,
        f"""SELECT courseid, batchid, userid, strftime(last_updated_on, '%d/%m/%Y')
            FROM ({load_sql("reports/reported_enrolments")})
            JOIN user_consent k ON user_id = userid AND consumer_id = channel AND object_id = courseid
            WHERE lower(userconsent) = 'yes' AND lower(k.status) = 'active' AND channel <> '0100000000000000001'""",
    )
    expected = []
    for *batch_key, userid, consent_date in consented_enrolments:
        user = users[userid]
        decrypted_contacts = [
            plain.get(user[field], user[field]) for field in ("email", "phone")
        ]
        expected.append(
            texts(
                *batch_key,
                userid,
                expected_full_name(user),
                *decrypted_contacts,
                *by_user(tables, "plans/user_places")[userid],
                consent_date,
            )
        )
    assert_same_rows(collect_tuples(user_info_report(spark, tables)), expected)


def test_declared_user_report(spark, tables, users, plain):
    providers = {
        row["id"]: row
        for row in read_rows(tables, "organisation")
        if row["channel"] is not None
    }
    active_consents = {
        (row["user_id"], row["consumer_id"])
        for row in read_rows(tables, "user_consent")
        if row["status"] == "ACTIVE"
        and (row["object_type"] or "").lower() == "organisation"
    }
    expected = []
    for userid, user in users.items():
        for entry in declarations(user):
            if (
                entry.get("orgid") in providers
                and (userid, entry["orgid"]) in active_consents
            ):
                info = entry["userinfo"] or {}
                stored_contacts = (
                    info.get("declared-email"),
                    info.get("declared-phone"),
                    user["email"],
                    user["phone"],
                )
                expected.append(
                    texts(
                        *(
                            providers[entry["orgid"]]["channel"],
                            userid,
                            entry["persona"],
                            expected_full_name(user),
                        ),
                        *by_user(tables, "plans/user_places")[userid],
                        *(
                            info.get(f"declared-{key}")
                            for key in ("school-name", "school-udise-code", "ext-id")
                        ),
                        *(plain.get(value, value) for value in stored_contacts),
                        *by_user(tables, "plans/user_types")[userid],
                        providers.get(user["rootorgid"], {}).get("orgname"),
                    )
                )
    assert_same_rows(collect_tuples(declared_user_report(spark, tables)), expected)


def member_filters(request: dict) -> list:
    try:
        filters = json.loads(request["request_data"])["params"]["filters"]
        enrolment_filter = next(
            entry
            for entry in filters
            if entry and entry["table_name"] == "program_enrollment"
        )
        return enrolment_filter["table_filters"] or []
    except (ValueError, TypeError, KeyError, StopIteration):
        return []


def passes(program: dict, condition: dict | None) -> bool:
    operator_names = {
        "=": "eq",
        "!=": "ne",
        "<": "lt",
        "<=": "le",
        ">": "gt",
        ">=": "ge",
    }
    allowed_fields = (
        "program_id",
        "program_name",
        "user_type",
        "user_sub_type",
        "created_at",
    )
    if (
        not condition
        or condition["name"] not in allowed_fields
        or condition["operator"] not in operator_names
    ):
        return False
    value = program[condition["name"]]
    compare = getattr(operator, operator_names[condition["operator"]])
    return None not in (value, condition["value"]) and compare(
        str(value), condition["value"]
    )


def test_program_user_report(spark, tables, users, plain):
    _, active_consents = query(
        tables,
        """SELECT user_id, object_id FROM user_consent
           QUALIFY lower(status) = 'active' AND row_number() OVER (
               PARTITION BY user_id, object_id ORDER BY last_updated_on DESC NULLS LAST, consumer_id) = 1""",
    )
    members = []
    for userid, user in users.items():
        for program in filter(None, user["programs"] or []):
            if (
                program["pii_consent_required"] is not None
                and program["user_locations"]
            ):
                pii_values = ("No", "", "", "")
                if (
                    program["pii_consent_required"]
                    and (userid, program["program_id"]) in active_consents
                ):
                    decrypted_contacts = [
                        plain.get(user[field], user[field])
                        for field in ("email", "phone")
                    ]
                    pii_values = (
                        "Yes",
                        expected_full_name(user) and f"'{expected_full_name(user)}'",
                        *decrypted_contacts,
                    )
                program_name = (
                    program["program_name"] and f"'{program['program_name']}'"
                )
                locations = map(
                    program["user_locations"].get,
                    ("state_name", "district_name", "school_code"),
                )
                members.append(
                    (
                        program,
                        texts(
                            userid,
                            program["program_id"],
                            program_name,
                            *pii_values,
                            *locations,
                        ),
                    )
                )

    expected = []
    for request in read_rows(tables, "job_request"):
        is_pending = request["status"] in ("SUBMITTED", "FAILED") and request[
            "iteration"
        ] in (0, 1, 2)
        if (
            is_pending
            and request["job_id"] == "program-user-exhaust"
            and request["encryption_key"] is not None
        ):
            conditions = member_filters(request)
            matching_rows = [
                row
                for program, row in members
                if conditions
                and all(passes(program, condition) for condition in conditions)
            ]
            expected += [(request["request_id"], *row) for row in matching_rows]
    assert expected
    assert_same_rows(collect_tuples(program_user_report(spark, tables)), expected)


def test_linked_accounts(spark, tables, users, plain):
    user_ids_by_link_key = defaultdict(set)
    for userid, user in users.items():
        for field in ("email", "phone"):
            if contact := (plain.get(user[field], user[field]) or "").strip(" "):
                user_ids_by_link_key[
                    field,
                    contact.translate(str.maketrans(ascii_uppercase, ascii_lowercase)),
                ].add(userid)
        if user["managedby"] in users:
            user_ids_by_link_key["managed", userid] = {userid, user["managedby"]}
    clusters = {userid: {userid} for userid in users}
    for linked_ids in user_ids_by_link_key.values():
        merged_cluster = set().union(*(clusters[userid] for userid in linked_ids))
        clusters |= dict.fromkeys(merged_cluster, merged_cluster)
    expected = [
        (userid, min(cluster), len(cluster)) for userid, cluster in clusters.items()
    ]
    assert_same_rows(collect_tuples(linked_account_clusters(spark, tables)), expected)
