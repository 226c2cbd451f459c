"""Declared schemas and primary keys of the platform's tables."""

QUESTIONS_SCHEMA = """array<struct<
    id: string, assess_ts: timestamp, max_score: double, score: double, type: string, title: string,
    resvalues: array<map<string, string>>, params: array<map<string, string>>, description: string,
    duration: decimal(10, 2)>>"""

SCHEMAS = {
    "telemetry": """
        mid string, eid string, ets timestamp, syncts timestamp, actor_id string, actor_type string,
        channel string, pdata_id string, pdata_pid string, object_id string, object_rollup_l1 string,
        cdata array<struct<type: string, id: string>>, flags map<string, boolean>, edata string""",
    "user_enrolments": """
        userid string, courseid string, batchid string, active boolean, status int, enrolleddate string,
        enrolled_date timestamp, completedon timestamp, lastreadcontentid string,
        contentstatus map<string, int>, certificates array<map<string, string>>,
        issued_certificates array<map<string, string>>,
        consumption array<struct<
            contentid: string, status: int, lastcompletedtime: string, last_completed_time: timestamp>>""",
    "assessment_aggregator": f"""
        user_id string, course_id string, batch_id string, content_id string, attempt_id string,
        last_attempted_on timestamp, updated_on timestamp, total_score double, total_max_score double,
        grand_total string, question {QUESTIONS_SCHEMA}""",
    "user_activity_agg": """
        activity_type string, activity_id string, user_id string, context_id string, agg map<string, int>,
        aggregates map<string, double>, agg_last_updated map<string, timestamp>, agg_details array<string>""",
    "user_account": """
        userid string, firstname string, lastname string, email string, phone string, rootorgid string,
        managedby string, framework map<string, array<string>>, profilelocation string,
        profileusertypes string, createddate string, updateddate string,
        memberships array<struct<organisationid: string, isdeleted: boolean>>,
        declarations array<struct<
            orgid: string, persona: string, status: string, userinfo: map<string, string>>>,
        programs array<struct<
            program_id: string, program_externalid: string, program_name: string,
            pii_consent_required: boolean, user_locations: map<string, string>, organisation_name: string,
            user_type: string, user_sub_type: string, created_at: date>>""",
    "user_consent": """
        user_id string, consumer_id string, object_id string, object_type string, status string,
        last_updated_on timestamp, expiry timestamp""",
    "cert_registry": """
        id string, isrevoked boolean, createdat timestamp, data string, related string, recipient string""",
    "job_request": """
        request_id string, job_id string, status string, request_data string, requested_by string,
        requested_channel string, dt_job_submitted timestamp, dt_job_completed timestamp,
        execution_time bigint, iteration int, err_message string, encryption_key string,
        processed_batches string, download_urls array<string>, batch_number int, claimed_by string,
        claimed_at timestamp""",
    "organisation": """
        id string, orgname string, channel string, slug string, rootorgid string, istenant boolean,
        status int, externalid string, organisationtype string, orglocation string, preferences string""",
    "geo_location": "id string, code string, name string, parentid string, type string",
    "content_catalog": """
        identifier string, name string, contenttype string, objecttype string, primarycategory string,
        status string, channel string, userconsent string, totalquestions int, organisation array<string>,
        keywords array<string>, createdfor array<string>, medium array<string>, subject array<string>,
        optionalnodes array<string>, hierarchy string""",
    "course_batch": """
        courseid string, batchid string, name string, status int, startdate string, start_date timestamp,
        enddate string, end_date timestamp, enrollmentenddate string, enrollment_enddate timestamp,
        enrollmenttype string, createdfor array<string>, cert_templates map<string, map<string, string>>""",
    "report_file": "file_id bigint, request_id string, name string, content string",
    "tenant_key": "key_id bigint, orgid string, public_key string, private_key string",
}

PRIMARY_KEYS = {
    "telemetry": [],
    "user_enrolments": ["userid", "courseid", "batchid"],
    "assessment_aggregator": [
        "user_id",
        "course_id",
        "batch_id",
        "content_id",
        "attempt_id",
    ],
    "user_activity_agg": ["activity_type", "activity_id", "user_id", "context_id"],
    "user_account": ["userid"],
    "user_consent": ["user_id", "consumer_id", "object_id"],
    "cert_registry": ["id"],
    "job_request": ["request_id"],
    "organisation": ["id"],
    "geo_location": ["id"],
    "content_catalog": ["identifier"],
    "course_batch": ["courseid", "batchid"],
    "report_file": ["file_id"],
    "tenant_key": ["key_id"],
}
