"""Row factories with defaults, so each test overrides only the fields it needs. All names and contacts are fictional."""

import json

from tests.support import at

TENANT = "tenant"


def node(identifier: str, content_type: str = "Resource", **fields) -> dict:
    return {"identifier": identifier, "contentType": content_type} | fields


def course(
    identifier: str = "c", leaves: tuple[dict, ...] | None = None, **columns
) -> dict:
    leaves = (node("lesson"), node("quiz", "SelfAssess")) if leaves is None else leaves
    leaf_ids = [leaf["identifier"] for leaf in leaves]
    tree = node(
        identifier,
        "Course",
        leafNodes=leaf_ids,
        leafNodesCount=len(leaf_ids),
        children=[node("unit", children=leaves)],
    )
    defaults = {
        "name": "Algebra",
        "contenttype": "Course",
        "status": "Live",
        "channel": TENANT,
        "userconsent": "Yes",
    }
    return (
        defaults | {"identifier": identifier, "hierarchy": json.dumps(tree)} | columns
    )


def quiz(identifier: str = "quiz", **columns) -> dict:
    return {
        "identifier": identifier,
        "name": "Quiz",
        "contenttype": "SelfAssess",
        "totalquestions": 1,
    } | columns


def batch(batchid: str = "007", courseid: str = "c", **columns) -> dict:
    defaults = {"name": "Spring", "status": 1, "startdate": "2024-01-10"}
    return defaults | {"courseid": courseid, "batchid": batchid} | columns


def locations_json(**ids: str) -> str:
    return json.dumps(
        [{"id": location_id, "type": level} for level, location_id in ids.items()]
    )


LOCATIONS = [
    {"id": "s", "name": "North", "type": "state"},
    {"id": "d1", "name": "Hill", "type": "district", "parentid": "s"},
    {"id": "d2", "name": "Dale", "type": "district", "parentid": "s"},
    {"id": "b1", "name": "Ridge", "type": "block", "parentid": "d1"},
]


def user(userid: str = "u", **columns) -> dict:
    profile = {
        "firstname": "Ana",
        "rootorgid": TENANT,
        "profilelocation": locations_json(state="s", district="d1"),
    }
    return profile | {"userid": userid} | columns


def tenant(identifier: str = TENANT, **columns) -> dict:
    policy = {
        "level": "TEXT_KEY_ENCRYPTED_DATASET",
        "piiFields": ["email", "phone", "username"],
    }
    defaults = {
        "orgname": "Board",
        "channel": "BOARD",
        "slug": "board",
        "status": 1,
        "preferences": json.dumps(policy),
    }
    return defaults | {"id": identifier} | columns


def enrolment(
    userid: str = "u", batchid: str = "007", courseid: str = "c", **columns
) -> dict:
    key = {"userid": userid, "courseid": courseid, "batchid": batchid}
    return (
        key | {"active": True, "enrolleddate": "2024-01-15 05:41:50:382+0000"} | columns
    )


def question(identifier: str | None = "q", **fields) -> dict:
    return {
        "id": identifier,
        "type": "mcq",
        "title": "Why?",
        "score": 1.0,
        "max_score": 1.0,
    } | fields


def attempt(attempt_id: str = "a", score: float | None = 2.0, **columns) -> dict:
    key = {
        "user_id": "u",
        "course_id": "c",
        "batch_id": "007",
        "content_id": "quiz",
        "attempt_id": attempt_id,
    }
    scores = {
        "total_score": score,
        "total_max_score": 3.0,
        "grand_total": f"{score}/3",
        "question": [question()],
    }
    return key | scores | {"last_attempted_on": at("2024-02-01")} | columns


def activity(user_id: str = "u", **columns) -> dict:
    return {
        "activity_type": "Course",
        "activity_id": "c",
        "user_id": user_id,
        "context_id": "cb:007",
    } | columns


def consent(user_id: str = "u", **columns) -> dict:
    return {
        "user_id": user_id,
        "consumer_id": TENANT,
        "object_id": "c",
        "status": "ACTIVE",
    } | columns


def request(request_id: str, data: dict, **columns) -> dict:
    defaults = {
        "job_id": "progress-exhaust",
        "status": "SUBMITTED",
        "iteration": 0,
        "requested_channel": TENANT,
    }
    return (
        defaults
        | {
            "request_id": request_id,
            "requested_by": request_id,
            "request_data": json.dumps(data),
        }
        | columns
    )


def event(
    mid: str | None, time: str, eid: str = "START", edata: dict | None = None, **columns
) -> dict:
    actor_fields = {
        "actor_id": "u",
        "actor_type": "User",
        "channel": TENANT,
        "pdata_id": "lms.app",
    }
    object_fields = {
        "object_id": "quiz",
        "object_rollup_l1": "c",
        "edata": json.dumps(edata or {}),
    }
    return (
        {"mid": mid, "eid": eid, "ets": at(time), "syncts": at(time)}
        | actor_fields
        | object_fields
        | columns
    )


def play(mid: str, time: str, seconds: float = 60, **columns) -> dict:
    return event(
        mid,
        time,
        "ME_WORKFLOW_SUMMARY",
        {"type": "content", "mode": "play", "time_spent": seconds},
        **columns,
    )


def answer(
    mid: str,
    time: str,
    question_id: str = "q",
    score: float = 1,
    attempt_id: str = "a",
    **columns,
) -> dict:
    edata = {"item": {"id": question_id, "maxscore": 1}, "score": score}
    return event(
        mid,
        time,
        "ASSESS",
        edata,
        cdata=[{"type": "attemptid", "id": attempt_id}],
        **columns,
    )
