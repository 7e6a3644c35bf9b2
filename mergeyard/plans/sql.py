"""Expected-result SQL (DuckDB dialect, over views named like the tables) for jobs whose result SQL can
state directly; tests compare the Spark jobs with it."""

from __future__ import annotations

from .queue import (
    CHECK_FILES_EXIST_SQL,
    DEDUPE_DELIVERIES_SQL,
    ENCODED_KEY_MISSES_SQL,
    IDLE_SESSIONS_SQL,
    IGNORED_NOTICE_RECORDS_SQL,
    PARSE_NOTICES_SQL,
    STALE_NOTICES_SQL,
    UNNOTIFIED_UPLOADS_SQL,
)
from .store_jobs import STORAGE_USAGE_SQL

ORACLE_SQL = {
    "storage_usage": STORAGE_USAGE_SQL,
    "dedupe_deliveries": DEDUPE_DELIVERIES_SQL,
    "idle_sessions": IDLE_SESSIONS_SQL,
    "parse_notices": PARSE_NOTICES_SQL,
    "check_files_exist": CHECK_FILES_EXIST_SQL,
    "unnotified_uploads": UNNOTIFIED_UPLOADS_SQL,
    "encoded_key_misses": ENCODED_KEY_MISSES_SQL,
    "stale_notices": STALE_NOTICES_SQL,
    "ignored_notice_records": IGNORED_NOTICE_RECORDS_SQL,
}
