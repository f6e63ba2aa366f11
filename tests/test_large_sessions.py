"""The totals-only path for large transcripts, with small limits passed in.

The transcript below is made up for the test.
"""

import datetime as dt

from conftest import lines_df
from sessionlens.operators.tables import build_sessions_lite

F1 = "devtest/projects/-home-dev-big/big1.jsonl"
F2 = "devtest/projects/-home-dev-big/small.jsonl"


def test_lite_sessions(spark):
    rows = [
        (F1, 0, {"type": "summary", "summary": "Big work", "timestamp": "2026-11-01T08:00:00Z"}),
        (F1, 1, {"type": "user", "uuid": "u1", "timestamp": "2026-11-01T09:00:00Z",
                 "message": {"role": "user", "content": [{"type": "tool_use", "id": "x", "name": "Read"}]}}),
        (F1, 2, {"type": "assistant", "uuid": "a1", "timestamp": "2026-11-01T09:00:10Z",
                 "message": {"role": "assistant", "model": "m1", "usage": {"input_tokens": 5, "output_tokens": 7},
                             "content": [{"type": "tool_use", "id": "y", "name": "Bash"}]}}),
        (F1, 3, {"type": "user", "uuid": "u2", "timestamp": "2026-11-01T09:00:20Z",
                 "message": {"role": "user", "content": [{"type": "tool_result", "tool_use_id": "y",
                                                          "is_error": True, "content": "boom"}]}}),
        (F1, 4, '{"type": "user", "timestamp": "2026-11-01T10:00:00Z", "pad": "' + "z" * 400 + '"}'),
        (F2, 0, {"type": "user", "uuid": "s1", "timestamp": "2026-11-02T09:00:00Z",
                 "message": {"role": "user", "content": "hi"}}),
    ]
    listing = spark.createDataFrame(
        [(F1, 5000, dt.datetime(2026, 11, 2)), (F2, 10, dt.datetime(2026, 11, 2))],
        "file_path string, size_bytes bigint, modified_at timestamp_ntz")
    out = build_sessions_lite(lines_df(spark, rows), listing, min_bytes=1000, max_line_chars=300).collect()
    assert [r["session_id"] for r in out] == ["big1"]
    s = out[0]
    # summary times are ignored and the 400-character line is skipped entirely
    assert s["first_message_at"] == dt.datetime(2026, 11, 1, 9, 0, 0)
    assert s["last_message_at"] == dt.datetime(2026, 11, 1, 9, 0, 20)
    assert (s["user_message_count"], s["assistant_msg_count"], s["message_count"]) == (2, 1, 3)
    assert s["tool_call_count"] == 2          # tool_use blocks of any role
    assert (s["tool_error_count"], s["subagent_count"]) == (0, 0)
    assert (s["total_input_tokens"], s["total_output_tokens"]) == (5, 7)
    assert s["summary"] == "Big work" and s["primary_model"] == "m1"
