"""Structured Streaming jobs that process feed files as they arrive.

Each job processes the available files, at most ``files_per_batch`` per micro-batch, and returns. If ``every`` is set
to a trigger interval such as '1 minute', it keeps running. A job restarted with the same folders resumes from its
checkpoint.
"""

from staffloom.streaming.employee_feed import (
    stream_audit_log,
    stream_dept_summary,
    stream_employee_upsert,
)
from staffloom.streaming.hire_screening import stream_hire_screening

__all__ = [
    "stream_audit_log",
    "stream_dept_summary",
    "stream_employee_upsert",
    "stream_hire_screening",
]
