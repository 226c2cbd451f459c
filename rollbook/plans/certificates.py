"""Parse the legacy certificate registry."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollbook.functions.json import parse_object


def parse_certificate_registry(registry: DataFrame) -> DataFrame:
    """Parse the JSON in ``data``, ``related`` and ``recipient``, and add ``userid``, ``courseid`` and ``batchid``."""
    data_schema = "badge struct<name: string, criteria: struct<narrative: string>>, issuedOn string"
    parsed = registry.withColumns(
        {
            "data": parse_object("data", data_schema),
            "related": parse_object(
                "related", "type string, courseId string, batchId string"
            ),
            "recipient": parse_object("recipient", "id string, name string"),
        }
    )
    id_fields = {
        "userid": "recipient.id",
        "courseid": "related.courseId",
        "batchid": "related.batchId",
    }
    return parsed.withColumns({name: F.col(field) for name, field in id_fields.items()})
