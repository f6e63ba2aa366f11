"""Schemas of the warehouse tables and of the shared result shapes."""

from __future__ import annotations


def columns(ddl: str) -> list[str]:
    """Column names of a DDL schema string (commas inside types are skipped)."""
    names, depth, start = [], 0, 0
    for i, ch in enumerate(ddl + ","):
        if ch in "<(":
            depth += 1
        elif ch in ">)":
            depth -= 1
        elif ch == "," and depth == 0:
            names.append(ddl[start:i].strip().split()[0])
            start = i + 1
    return names


SESSIONS = (
    "session_id string, project_path string, project_name string, first_message_at timestamp_ntz, "
    "last_message_at timestamp_ntz, duration_seconds double, message_count bigint, user_message_count bigint, "
    "assistant_msg_count bigint, tool_call_count bigint, tool_error_count bigint, compaction_count bigint, "
    "models_used array<string>, primary_model string, total_input_tokens bigint, total_output_tokens bigint, "
    "total_cache_read bigint, total_cache_create bigint, subagent_count bigint, summary string, file_path string")

MESSAGES = (
    "uuid string, session_id string, parent_uuid string, type string, role string, model string, "
    "agent_id string, is_sidechain boolean, timestamp timestamp_ntz, input_tokens bigint, output_tokens bigint, "
    "cache_read_tokens bigint, cache_create_tokens bigint, content_text string, content_length bigint, "
    "turn_number bigint, cwd string")

TOOL_CALLS = (
    "tool_use_id string, session_id string, message_uuid string, agent_id string, tool_name string, "
    "input_summary string, timestamp timestamp_ntz, result_error boolean, result_length bigint, "
    "file_path string, duration_ms bigint")

SUBAGENTS = (
    "agent_id string, session_id string, agent_type string, model string, prompt_summary string, "
    "message_count bigint, tool_call_count bigint, total_tokens bigint, started_at timestamp_ntz, "
    "ended_at timestamp_ntz, duration_seconds double")

FILE_ACCESS = (
    "id bigint, session_id string, file_path string, access_type string, timestamp timestamp_ntz, "
    "is_repeat boolean, repeat_count bigint, tool_use_id string")

PROMPTS = (
    "root string, uuid string, session_id string, text string, word_count bigint, timestamp timestamp_ntz, "
    "project_path string, turns_to_complete bigint, clarification_needed boolean, tool_calls_triggered bigint, "
    "pattern string")

DAILY_STATS = (
    "root string, date date, message_count bigint, session_count bigint, tool_call_count bigint, "
    "tokens_by_model map<string,bigint>, total_tokens bigint, cache_efficiency double, "
    "avg_turns_per_session double, avg_tokens_per_turn double")

DAILY_READS = (
    "file_path string, day date, reads bigint, sessions binary")

META = (
    "key string, value string")

TABLES = {
    "sessions": SESSIONS, "messages": MESSAGES, "tool_calls": TOOL_CALLS, "subagents": SUBAGENTS,
    "file_access": FILE_ACCESS, "prompts": PROMPTS, "daily_stats": DAILY_STATS,
    "daily_reads": DAILY_READS,
}

FINDINGS = (
    "position bigint, type string, severity string, session_id string, file_path string, description string, "
    "suggestion string")

RECOMMENDATIONS_WITH_POSITION = (
    "rule string, category string, priority string, subject string, est_tokens_saved bigint, data string, "
    "title string, description string, action string, prompt string, impact string, position bigint")

RUN_COUNTS = (
    "sessions bigint, messages bigint, tool_calls bigint, files_processed bigint, skipped bigint")
