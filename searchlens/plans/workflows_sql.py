"""DuckDB SQL equivalent of the ``query_log_to_reports`` workflow."""

from searchlens.plans.log_loading_sql import SCORED_RECORDS
from searchlens.plans.log_reports_sql import daily_report

QUERY_LOG_TO_REPORTS = daily_report(SCORED_RECORDS)
