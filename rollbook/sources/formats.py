"""Reader and writer options for lossless round trips in each file format."""

TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"

# RFC 4180 quoting, preserving leading and trailing whitespace.
CSV_DIALECT = {
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
_CSV_FILE_OPTIONS = CSV_DIALECT | {
    "header": "true",
    "lineSep": "\n",
    "timestampFormat": TIMESTAMP_FORMAT,
}

WRITE_OPTIONS = {
    "parquet": {},
    "text": {},
    "json": {"timestampFormat": TIMESTAMP_FORMAT},
    "csv": _CSV_FILE_OPTIONS,
}

READ_OPTIONS = {
    "parquet": {},
    "text": {},
    "json": {"timestampFormat": TIMESTAMP_FORMAT, "mode": "FAILFAST"},
    # Nulls are written as empty fields and empty strings as "". The reader can only distinguish them if
    # nullValue is a non-empty string.
    "csv": _CSV_FILE_OPTIONS
    | {"multiLine": "true", "nullValue": "\ufffenull\ufffe", "mode": "FAILFAST"},
}
