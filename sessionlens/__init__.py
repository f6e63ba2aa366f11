"""sessionlens: Spark analytics over AI coding-assistant session logs.

Raw transcripts, prompt histories and statistics documents become seven
warehouse tables (sessions, messages, tool_calls, subagents, file_access,
prompts, daily_stats); DataFrame operators over them report usage, context and
cache efficiency, tool reliability, prompt intent, anti-patterns, project
health, scores, trends and recommendations.
"""

__version__ = "0.1.0"
