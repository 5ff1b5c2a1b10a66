"""Explicit schemas for the study's tables, which are read without schema inference."""

from __future__ import annotations

from collections.abc import Mapping

PHQ9_ITEMS = tuple(f"phq{number}" for number in range(1, 10))
DAILY_QUESTIONS = tuple(f"q{number}" for number in range(10, 48))

# Check-in fields shared by the stored table and uploaded files.
CHECK_IN_FIELDS = {
    "user_id": "bigint",
    **dict.fromkeys(PHQ9_ITEMS, "double"),
    "age": "double",
    "sex": "string",
    **dict.fromkeys(DAILY_QUESTIONS, "double"),
    "happiness_score": "double",
    "answer_time": "timestamp_ntz",
    "period_name": "string",
    "start_time": "timestamp_ntz",
    "phq_day": "int",
}
POST_FIELDS = {"text": "string", "class": "string"}
UPLOAD_FIELDS = {
    "file_id": "bigint",
    "file_name": "string",
    "uploaded_at": "timestamp_ntz",
    "content": "binary",
}

TABLE_SCHEMAS = {
    "survey_responses": {
        "response_id": "bigint",
        **CHECK_IN_FIELDS,
        "received_at": "timestamp_ntz",
    },
    "posts": {"post_id": "bigint", **POST_FIELDS},
    "survey_exports": UPLOAD_FIELDS,
    "post_exports": UPLOAD_FIELDS,
    "post_scores": {
        "post_id": "bigint",
        "model": "string",
        "fold": "int",
        "score": "double",
    },
    "total_estimates": {
        "response_id": "bigint",
        "model": "string",
        "fold": "int",
        "estimate": "double",
    },
    "fold_reports": {
        "report_id": "bigint",
        "run_id": "bigint",
        "model": "string",
        "f1_scores": "string",
    },
    "feature_weights": {
        "feature": "string",
        "model": "string",
        "importance": "double",
        "coefficient": "double",
    },
    "segment_words": {"word": "string", "frequency": "bigint"},
}


def to_ddl(fields: Mapping[str, str]) -> str:
    """Format fields as a DDL schema string for Spark readers."""
    return ", ".join(f"`{name}` {sql_type}" for name, sql_type in fields.items())
