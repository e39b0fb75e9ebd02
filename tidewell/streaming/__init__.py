"""Streaming execution: sinks, output modes, triggers and checkpointed restarts."""

from tidewell.streaming.sinks import (
    APPEND,
    COMPLETE,
    UPDATE,
    change_log,
    console_sink,
    last_batch_id,
    progress_summary,
    read_appended,
    read_changes,
    read_snapshot,
    read_written,
    run_append,
    run_complete,
    shown,
    snapshots,
    start_stream,
    wait_until_done,
)

__all__ = [
    "APPEND",
    "COMPLETE",
    "UPDATE",
    "change_log",
    "console_sink",
    "last_batch_id",
    "progress_summary",
    "read_appended",
    "read_changes",
    "read_snapshot",
    "read_written",
    "run_append",
    "run_complete",
    "shown",
    "snapshots",
    "start_stream",
    "wait_until_done",
]
