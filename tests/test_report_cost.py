"""Tests that report jobs keep shuffle volume low relative to their output size."""

import hashlib

from pyspark.sql import functions as F

from rollbook.ondemand.serving import on_demand_all_reports_run
from rollbook.reports.responses import response_report_with_archive
from rollbook.session import configured
from rollbook.sinks import reports
from rollbook.sinks.blocks import packed, decompress_blocks
from rollbook.sinks.reports import RenderedReports
from rollbook.sources.archive import AttemptArchive
from tests import rows
from tests.support import read_csv, records, collect_tuples


def collect_stage_metrics(spark, action) -> list:
    """Run ``action`` and return the metrics of the Spark stages it triggers."""
    context = spark.sparkContext._jsc.sc()
    first_id = context.dagScheduler().nextStageId()
    action()
    context.listenerBus().waitUntilEmpty()
    stage_ids = filter(
        spark.sparkContext.statusTracker().getStageInfo,
        range(first_id, context.dagScheduler().nextStageId()),
    )
    return [context.statusStore().lastStageAttempt(stage_id) for stage_id in stage_ids]


def random_text(seed: int, length: int) -> str:
    """Generate deterministic, non-repeating hex text for test data."""
    return hashlib.shake_128(str(seed).encode()).hexdigest(length // 2)


def test_large_report_is_partitioned_by_size_and_compressed_for_shuffle(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(reports, "BYTES_PER_TASK", 1_000_000)
    text = f'é "{random_text(0, 4000)}",\r\nend'
    lines_df = spark.range(2000).withColumns(
        {"path": F.lit("large.csv"), "text": F.lit(text)}
    )
    report = RenderedReports.csv(lines_df, {"id": "Id", "text": "Text"})
    output_dir = tmp_path / "reports"
    stages = collect_stage_metrics(
        spark, lambda: report.measured().write(str(output_dir), 100)
    )

    part_files = list((output_dir / "report=large.csv").iterdir())
    output_rows = sorted(
        (int(row["Id"]), row["Text"]) for part in part_files for row in read_csv(part)
    )
    assert (
        output_rows == [(row_id, text) for row_id in range(2000)]
        and len(part_files) == 9
    )
    bytes_written = sum(
        stage.shuffleWriteBytes() + stage.outputBytes() for stage in stages
    )
    assert bytes_written < 1.05 * sum(part.stat().st_size for part in part_files)


def test_block_compression_preserves_empty_lines_and_null_keys(spark):
    lines_df = spark.createDataFrame(
        [("a", "x"), (None, ""), ("a", None), ("a", "😀")], "path string, line string"
    )
    assert collect_tuples(decompress_blocks(packed(lines_df.coalesce(1)))) == [
        (None, ""),
        ("a", "x\n\n😀"),
    ]


def test_system_request_reuses_report_generated_for_course_owner(platform):
    job_id = "response-exhaust"

    def make_request(channel: str, *batch_ids: str) -> dict:
        return rows.request(
            channel,
            {"batchFilter": batch_ids},
            job_id=job_id,
            requested_channel=channel,
        )

    learners = [
        (userid, batchid) for userid in ("own", "guest") for batchid in ("1", "2")
    ]
    platform.fill(
        content_catalog=[rows.course()],
        course_batch=[rows.batch("1"), rows.batch("2")],
        user_enrolments=[
            rows.enrolment(userid, batchid) for userid, batchid in learners
        ],
        assessment_aggregator=[
            rows.attempt(user_id=userid, batch_id=batchid)
            for userid, batchid in learners
        ],
        user_account=[rows.user("own"), rows.user("guest", rootorgid="other")],
        organisation=[rows.tenant(), rows.tenant("other")],
        job_request=[
            make_request(rows.TENANT, "1"),
            make_request("System", "1", "2"),
            make_request("other", "2"),
        ],
    ).run(on_demand_all_reports_run, job_ids=[job_id])

    urls = {
        row["request_id"]: row["download_urls"]
        for row in records(platform.stored("job_request"))
    }
    (shared_url,), (other_url,) = urls[rows.TENANT], urls["other"]
    (system_url,) = set(urls["System"]) - {shared_url}
    assert (
        shared_url in urls["System"]
        and "/channel=tenant/" in shared_url
        and "/channel=System/" in system_url
    )
    users = [
        sorted(row["User UUID"] for row in read_csv(url))
        for url in (shared_url, system_url, other_url)
    ]
    assert users == [["guest", "own"], ["guest", "own"], ["guest"]]
    assert len(platform.files("requested-reports/**/*")) == 3


def test_archived_attempts_are_shuffled_once_before_rendering(spark, platform):
    count, length = 200, 10_000
    attempts = [
        rows.attempt(
            str(seed), question=[rows.question(title=random_text(seed, length))]
        )
        for seed in range(count)
    ]
    platform.fill(
        content_catalog=[rows.course(), rows.quiz()],
        course_batch=[rows.batch()],
        user_enrolments=[
            rows.enrolment(),
            *(rows.enrolment(random_text(seed, 100)) for seed in range(2000)),
        ],
        user_account=[
            rows.user(),
            *(rows.user(random_text(seed, 100)) for seed in range(2000)),
        ],
        assessment_aggregator=attempts,
    )
    AttemptArchive(platform.workspace()).store(platform.stored("assessment_aggregator"))
    platform.fill(assessment_aggregator=[])
    # Mimic a large deployment: the catalog fits under the broadcast threshold, but the learner tables do not.
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "64k"}):
        stages = collect_stage_metrics(
            spark, lambda: platform.run(response_report_with_archive)
        )
    titles = {
        row["Attempt Id"]: row["Question Title"]
        for row in platform.csv("response/*/*/*/*")
    }
    assert titles == {str(seed): random_text(seed, length) for seed in range(count)}
    assert sum(stage.shuffleWriteBytes() for stage in stages) < 2.8 * count * length


def test_wide_columns_are_projected_before_applying_deletes(spark, platform):
    schema = "key int, text string"
    table = platform.workspace().table("texts", schema, ["key"])
    table.append(
        spark.createDataFrame(
            [(key, random_text(key, 100_000)) for key in range(4)], schema
        )
    )
    table.put(
        spark.createDataFrame([(1, "new")], schema),
        drop=spark.createDataFrame([(0,)], "key int"),
    )
    actual = []
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        stages = collect_stage_metrics(
            spark,
            lambda: actual.extend(collect_tuples(table.read(text=F.length("text")))),
        )
    assert actual == [(1, 3), (2, 100_000), (3, 100_000)]
    assert sum(stage.shuffleWriteBytes() for stage in stages) < 10_000

    table.update(spark.createDataFrame([(2, "short")], schema))
    assert collect_tuples(table.read(text=F.length("text"))) == [
        (1, 3),
        (2, 5),
        (3, 100_000),
    ]
