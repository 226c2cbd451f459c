"""Generate program reports of the members matching a request's filters, including PII only with consent."""

from __future__ import annotations

import operator
import time
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.functions.contacts import decrypt_or_original
from rollbook.functions.dates import newest_first, format_report_date
from rollbook.functions.json import parse_object
from rollbook.functions.nested import entry_count, first_where
from rollbook.functions.text import file_name, single_quoted
from rollbook.ondemand.claims import claimed
from rollbook.ondemand.queue import (
    FAILED,
    PROGRAM_JOB,
    SUCCESS,
    is_original,
    millis_since,
    record_results,
    selects,
    share_results,
    store_results,
    with_originals,
)
from rollbook.ondemand.rollup import roll_up
from rollbook.operators.keyed import aggregate, union_all
from rollbook.operators.ranking import first_per_group, with_row_number
from rollbook.plans.batches import BATCH_KEYS
from rollbook.plans.profiles import full_name, is_consent_granted
from rollbook.scratch import materialize
from rollbook.settings import Settings
from rollbook.sinks.reports import (
    Layout,
    RenderedReports,
    csv_header,
    csv_line,
    report_location,
)
from rollbook.workspace import Workspace

# Report columns mapped to their CSV headers.
PROGRAM_USER_LAYOUT = {
    "userid": "User UUID",
    "username": "User Name(On user consent)",
    "phone": "Mobile number(On user consent)",
    "email": "Email ID(On user consent)",
    "consent": "Consent Provided",
    "consent_date": "Consent Provided Date",
    "program_name": "Program Name",
    "program_externalid": "Program ID",
    "state": "State",
    "district": "District",
    "block": "Block",
    "cluster": "Cluster",
    "school_code": "School Id",
    "school_name": "School Name",
    "user_type": "Usertype",
    "user_sub_type": "Usersubtype",
    "organisation_name": "Org Name",
}
CONSENT_COLUMNS = ("username", "phone", "email", "consent", "consent_date")
REPORT_ORDER = ("district", "block", "cluster", "school_code", "userid")
PROGRAM_LEVELS = ("job", "report")

# A membership is identified by its user and its position in that user's programs array.
MEMBER_KEY = ["userid", "entry"]

REQUEST_FIELDS = """params struct<filters: array<struct<
    table_name: string, table_filters: array<struct<name: string, operator: string, value: string>>>>>"""

# Supported filter fields (most selective first) and comparison operators.
FILTER_FIELDS = (
    "program_id",
    "program_name",
    "created_at",
    "user_sub_type",
    "user_type",
)
COMPARISONS = {
    "=": operator.eq,
    "!=": operator.ne,
    "<": operator.lt,
    "<=": operator.le,
    ">": operator.gt,
    ">=": operator.ge,
}


def table_filters(table_name: str) -> Column:
    """Return the predicates of a request's first filter on ``table_name``."""
    tables = parse_object("request_data", REQUEST_FIELDS)["params"]["filters"]
    return first_where(tables, lambda table: table["table_name"] == table_name)[
        "table_filters"
    ]


def filter_error(filters_col: str, fields: Sequence[str], subject: str) -> Column:
    """Return the validation error for the predicates in ``filters_col``, or null if they are valid."""
    supported = F.forall(
        filters_col,
        lambda predicate: predicate["name"].isin(*fields)
        & predicate["operator"].isin(*COMPARISONS),
    )
    return F.when(
        entry_count(filters_col) == 0, f"The request has no filter on {subject}"
    ).when(~supported.eqNullSafe(True), "A filter names an unknown field or operator")


def field_value_map(fields: Sequence[str]) -> Column:
    return F.map_from_arrays(
        F.lit(list(fields)), F.array(*(F.col(name).cast("string") for name in fields))
    )


def matches_all_filters(filters_col: str, field_values: Column) -> Column:
    """Check a :func:`field_value_map` against every predicate. Filter values are never evaluated as SQL."""
    return F.forall(
        filters_col,
        lambda predicate: _passes(field_values[predicate["name"]], predicate),
    )


def with_filters(requests: DataFrame) -> DataFrame:
    """Add each request's member ``filters`` and, if the request is invalid, an error ``message``."""
    missing_key_error = F.when(
        F.col("encryption_key").isNull(), "This report needs an encryption key"
    )
    message = F.coalesce(
        missing_key_error, filter_error("filters", FILTER_FIELDS, "program members")
    )
    return requests.withColumn(
        "filters", table_filters("program_enrollment")
    ).withColumn("message", message)


def explode_program_memberships(users: DataFrame) -> DataFrame:
    """Return one row per complete program membership, with its filterable values in the ``fields`` map."""
    is_complete = F.col("pii_consent_required").isNotNull() & (
        entry_count("user_locations") > 0
    )
    memberships = users.select(
        "*", F.posexplode("programs").alias("entry", "program")
    ).select("*", "program.*")
    return memberships.where(is_complete).withColumn(
        "fields", field_value_map(FILTER_FIELDS)
    )


def get_latest_consents(consents: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the latest consent or withdrawal per ``keys``, with a ``granted`` flag."""
    granted = is_consent_granted().eqNullSafe(True).alias("granted")
    decisions = consents.select(*keys, "consumer_id", "last_updated_on", granted)
    return first_per_group(
        decisions, keys, [*newest_first("last_updated_on"), "consumer_id"]
    )


def read_program_consents(workspace: Workspace) -> DataFrame:
    return workspace.read("user_consent").withColumns(
        {"userid": F.col("user_id"), "program_id": F.col("object_id")}
    )


def format_members_for_report(
    members: DataFrame, settings: Settings, *extra_columns: str
) -> DataFrame:
    """Format members as report rows. They must already be joined with :func:`get_latest_consents`."""
    has_consent = F.col("pii_consent_required") & F.col("granted")
    pii_columns = {
        "username": single_quoted(full_name()),
        "email": decrypt_or_original("email", settings),
        "phone": decrypt_or_original("phone", settings),
        "consent_date": format_report_date("last_updated_on"),
    }
    locations = F.col("user_locations")
    columns = (
        {name: F.when(has_consent, value) for name, value in pii_columns.items()}
        | {
            level: locations[f"{level}_name"]
            for level in ("state", "district", "block", "cluster")
        }
        | {name: locations[name] for name in ("school_code", "school_name")}
        | {
            "consent": F.when(has_consent, "Yes").otherwise("No"),
            "program_name": single_quoted("program_name"),
        }
    )
    formatted = members.withColumns(columns)
    return formatted.select(
        *PROGRAM_USER_LAYOUT, "program_id", "pii_consent_required", *extra_columns
    ).fillna("")


def build_filter_join_keys(requests: DataFrame, members: DataFrame) -> DataFrame:
    """Build the (``field``, ``text``) keys used to equi-join each request to its candidate members.

    Keys come from the request's most selective predicate. An equality provides its key directly; any other
    comparison is evaluated against the field's distinct values rather than against every member.
    """

    def selectivity_key(predicate: Column) -> Column:
        rank = F.array_position(F.lit(list(FILTER_FIELDS)), predicate["name"])
        return F.struct(
            (predicate["operator"] != "=").alias("inexact"),
            rank.alias("rank"),
            predicate.alias("test"),
        )

    join_predicate = F.col("lead")
    most_selective = F.array_min(F.transform("filters", selectivity_key))["test"]
    with_predicate = requests.select(
        "request_id", "filters", most_selective.alias("lead")
    ).withColumn("field", join_predicate["name"])
    equality_keys = with_predicate.where(join_predicate["operator"] == "=").withColumn(
        "text", join_predicate["value"]
    )
    distinct_values = members.select(
        F.explode("fields").alias("field", "text")
    ).distinct()
    # There are only five fields, so salt the join key to avoid skew.
    num_salts = int(requests.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    all_salts = F.explode(F.sequence(F.lit(0), F.lit(num_salts - 1)))
    salted_inequalities = with_predicate.where(
        join_predicate["operator"] != "="
    ).withColumn("salt", all_salts)
    candidates = salted_inequalities.join(
        distinct_values.withColumn("salt", F.pmod(F.hash("text"), num_salts)),
        ["field", "salt"],
    )
    return equality_keys.unionByName(
        candidates.where(_passes(F.col("text"), join_predicate)).drop("salt")
    ).drop("lead")


def select_members(requests: DataFrame, members: DataFrame) -> DataFrame:
    """Pair each valid ``request_id`` with the keys of the members that match all its filters."""
    join_keys = materialize(
        build_filter_join_keys(requests.where(F.col("message").isNull()), members)
    )
    member_index = members.select(
        *MEMBER_KEY, "fields", F.explode("fields").alias("field", "text")
    )
    selected = member_index.join(join_keys, ["field", "text"]).where(
        matches_all_filters("filters", F.col("fields"))
    )
    return materialize(selected.select("request_id", *MEMBER_KEY))


def render_program_reports(
    report_rows: DataFrame, layout: Layout, settings: Settings
) -> RenderedReports:
    """Render numbered rows per request, omitting ``CONSENT_COLUMNS`` from reports where no membership needs consent."""
    report_rows = report_rows.withColumn("path", _report_path(settings))
    non_pii_layout = {
        name: heading for name, heading in layout.items() if name not in CONSENT_COLUMNS
    }
    files = aggregate(report_rows, ["path"], personal=F.bool_or("pii_consent_required"))
    header = F.when(F.col("personal"), csv_header(layout)).otherwise(
        csv_header(non_pii_layout)
    )
    line = F.when(F.col("personal"), csv_line(*layout)).otherwise(
        csv_line(*non_pii_layout)
    )
    return RenderedReports(
        files.select("path", header.alias("header")),
        materialize(
            report_rows.join(files, "path").select(
                "path", line.alias("line"), "line_number"
            )
        ),
    )


def program_user_report(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    group_number: int | None = None,
    layout: Layout = PROGRAM_USER_LAYOUT,
) -> DataFrame:
    """Write a sorted CSV report for each pending program request and store the results in the queue.

    Duplicate valid requests share one report. A request fails if it is invalid or matches no members. PII is
    decrypted only for selected members who have consented.
    """
    start_time = time.monotonic()
    workspace = Workspace(spark, data_dir, output)
    settings = workspace.settings
    folder = workspace.run_folder("requested-reports")

    def plan_requests(pending: DataFrame) -> tuple[DataFrame, DataFrame]:
        validated = with_filters(pending.where(selects([PROGRAM_JOB], group_number)))
        grouped = materialize(
            with_originals(validated, [F.isnull("encryption_key")]).drop(
                "encryption_key"
            )
        )
        return grouped, grouped

    with claimed(workspace, plan_requests) as requests:
        unique_requests = requests.where(is_original())
        members = explode_program_memberships(workspace.read("user_account"))
        selected = select_members(unique_requests, members)
        consents = get_latest_consents(
            read_program_consents(workspace), ["userid", "program_id"]
        )
        with_consents = members.join(selected, MEMBER_KEY, "left_semi").join(
            consents, ["userid", "program_id"], "left"
        )
        formatted = materialize(
            format_members_for_report(with_consents, settings, "entry")
        )
        report_rows = materialize(
            with_row_number(
                selected.join(formatted, MEMBER_KEY),
                ["request_id"],
                REPORT_ORDER,
                "line_number",
            )
        )
        reports = render_program_reports(report_rows, layout, settings).measured()
        reports.write(folder, settings.rows_per_file, PROGRAM_LEVELS)

        written = unique_requests.withColumn("path", _report_path(settings)).join(
            reports.headers, "path"
        )
        files = written.select(
            "request_id",
            report_location(folder, PROGRAM_LEVELS).alias("file"),
            "file_size",
        )
        invalid_requests = unique_requests.select("request_id", "message").dropna()
        outcomes = union_all(
            files.withColumn("status", F.lit(SUCCESS)),
            invalid_requests.withColumn("status", F.lit(FAILED)),
        )
        # Roll up a program report as a single-batch request with empty batch keys.
        rolled_up = roll_up(
            unique_requests,
            outcomes.withColumns(dict.fromkeys(BATCH_KEYS, F.lit(""))),
            settings,
        )
        results = materialize(
            share_results(
                requests,
                rolled_up.withColumn("execution_time", millis_since(start_time)),
            )
        )
        store_results(workspace, results)
    record_results(workspace, "program_user_report", results)
    return share_results(requests, report_rows).select(
        *(
            "request_id",
            "userid",
            "program_id",
            "program_name",
            "consent",
            "username",
            "email",
            "phone",
        ),
        *("state", "district", "school_code"),
    )


def _passes(field_value: Column, predicate: Column) -> Column:
    """Return whether ``field_value`` satisfies ``predicate``, or null if either operand is null."""
    symbol = predicate["operator"]
    value = predicate["value"]
    return F.coalesce(
        *(
            F.when(symbol == name, compare(field_value, value))
            for name, compare in COMPARISONS.items()
        )
    )


def _report_path(settings: Settings) -> Column:
    return F.concat(
        F.lit(f"{PROGRAM_JOB}/"), file_name("request_id", f"_{settings.run_stamp}.csv")
    )
