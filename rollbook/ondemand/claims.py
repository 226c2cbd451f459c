"""Claim requests so that concurrent runs never process the same one.

Claims use optimistic concurrency. A run picks the next round number, reads the queue, and tries to commit its claim
under that number, which only one run can do. A successful commit means nothing was claimed since the queue was read;
on a conflict the run rereads it and retries. This needs a file system with atomic renames, such as HDFS or a POSIX one.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.ondemand.queue import (
    PROCESSING,
    failure_fields,
    is_pending,
    pending_requests,
)
from rollbook.scratch import materialize
from rollbook.sinks.files import write_files
from rollbook.storage import Folder
from rollbook.workspace import Workspace

CLAIM_SCHEMA = (
    "request_id string, status string, claimed_by string, claimed_at timestamp"
)
_STORED = "_STORED"


class ClaimRound:
    """A single attempt to claim requests that were ``pending`` at the start of the round."""

    def __init__(self, workspace: Workspace):
        self.workspace = workspace
        self.folder = Folder(workspace.spark, f"{workspace.output}/claims")
        committed = self.folder.glob("turn-*")
        self.name = f"turn-{1 + int(committed[-1].removeprefix('turn-')) if committed else 1:09d}"
        self.unstored = sorted(
            {*committed}
            - {marker.split("/")[0] for marker in self.folder.glob(f"turn-*/{_STORED}")}
        )
        self.pending = pending_requests(workspace)
        if self.unstored:
            self.pending = self.pending.join(
                self.claims(*self.unstored), "request_id", "left_anti"
            )

    def claim(self, requests: DataFrame, run_id: str, time: datetime) -> bool:
        """Mark ``requests`` as processing in the queue. Return False if another run committed this round first."""
        values = {
            "status": F.lit(PROCESSING),
            "claimed_by": F.lit(run_id),
            "claimed_at": F.lit(time),
        }
        with self.folder.staging() as staging:
            write_files(
                requests.select("request_id").withColumns(values),
                f"{self.folder.path}/{staging}",
                "parquet",
            )
            is_committed = self.folder.publish(staging, self.name)
        if is_committed:
            self.store(self.name)
        return is_committed

    def claims(self, *round_names: str) -> DataFrame:
        return self.workspace.spark.read.schema(CLAIM_SCHEMA).parquet(
            *(f"{self.folder.path}/{name}" for name in round_names)
        )

    def store(self, round_name: str) -> None:
        self.workspace.working_copy("job_request").update(self.claims(round_name))
        self.folder.write_text(f"{round_name}/{_STORED}", "")


@contextmanager
def claimed[Plan](
    workspace: Workspace, plan: Callable[[DataFrame], tuple[DataFrame, Plan]]
) -> Iterator[Plan]:
    """Claim the pending requests that ``plan`` selects and yield its planned work; roll back the claim on error."""
    while True:
        claim_round = ClaimRound(workspace)
        requests, planned_work = plan(claim_round.pending)
        if claim_round.claim(requests, workspace.run_id, datetime.now(UTC)):
            break
    try:
        yield planned_work
    except Exception:
        previous_state = requests.select(
            "request_id", "status", "claimed_by", "claimed_at"
        )
        workspace.working_copy("job_request").update(previous_state)
        raise


def claim_requests(
    claim_round: ClaimRound,
    run_id: str,
    time: datetime,
    job_ids: Sequence[str] | None,
    group_numbers: Sequence[int] | None,
) -> DataFrame:
    """Claim the matching pending requests, retrying in a new round on conflict, and return the claims."""
    predicate = (
        F.col("job_id").isNotNull()
        if job_ids is None
        else F.col("job_id").isin(list(job_ids))
    )
    if group_numbers is not None:
        predicate &= F.col("batch_number").isin(list(group_numbers))
    while not claim_round.claim(claim_round.pending.where(predicate), run_id, time):
        claim_round = ClaimRound(claim_round.workspace)
    return claim_round.claims(claim_round.name)


def request_claim(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    run_id: str | None = None,
    time: datetime | None = None,
    job_ids: Sequence[str] | None = None,
    group_numbers: Sequence[int] | None = None,
) -> DataFrame:
    """Claim pending requests for an external worker and return the claims.

    By default, claims all requests that have a ``job_id``, using the current time and a new run id.
    """
    workspace = Workspace(spark, data_dir, output)
    run_id = run_id or workspace.run_id
    time = time or datetime.now(UTC)
    return claim_requests(ClaimRound(workspace), run_id, time, job_ids, group_numbers)


def request_release_stuck(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    hours: int = 24,
    now: datetime | None = None,
) -> DataFrame:
    """Fail requests that are still processing ``hours`` after being claimed, so that they can be retried.

    A processing request is not pending, so it would otherwise stay stuck if its worker died. A null ``claimed_at``
    is set to ``now``, so that a later run releases the request unless it finishes.
    """
    workspace = Workspace(spark, data_dir, output)
    now = now or datetime.now(UTC)
    settings = workspace.settings
    queue = workspace.working_copy("job_request")
    claim_round = ClaimRound(workspace)
    is_expired = F.col("claimed_at") < now - timedelta(hours=hours)
    for round_name in claim_round.unstored:
        if claim_round.claims(round_name).where(~is_expired).isEmpty():
            claim_round.store(round_name)

    running = queue.read().where(F.col("status") == PROCESSING).fillna({"iteration": 0})
    running = materialize(
        running.select("request_id", "job_id", "iteration", "claimed_at")
    )
    failure_columns = failure_fields(
        F.lit(f"The request was not finished within {hours} hours"), settings
    )
    released = running.where(is_expired).withColumns(failure_columns)
    queue.update(
        running.where(F.col("claimed_at").isNull()).select(
            "request_id", F.lit(now).alias("claimed_at")
        )
    )
    queue.update(released.select("request_id", *failure_columns))
    return released.select(
        "request_id", "job_id", "iteration", is_pending(settings).alias("will_retry")
    )
