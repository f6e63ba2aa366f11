"""Prioritised recommendations.

Every rule returns rows of one schema: ``rule``, ``category``, ``priority``,
``subject``, ``est_tokens_saved``, ``data`` (a JSON object with the numbers
behind the advice) and five advice texts. The rules reuse the aggregates of
the detectors and health reports but apply their own thresholds.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.expressions import pct, round1
from ..functions.window import windowed
from .findings import ap_edit_retry_cycle
from .health import _memory_candidates
from .ranking import rank_of, top, with_position
from .usage import reads_per_session_path, tool_stats

REC_COLUMNS = ["rule", "category", "priority", "subject", "est_tokens_saved", "data", "title", "description",
               "action", "prompt", "impact"]
PRIORITIES = ["high", "medium", "low"]
RULES = ["memory_file", "reduce_rereads", "session_hygiene", "edit_retry", "model_downgrade", "model_upgrade",
         "action_verbs", "short_prompts", "tool_errors"]
CATEGORIES = {
    "context": ["memory_file", "reduce_rereads"],
    "session": ["session_hygiene", "edit_retry"],
    "model": ["model_downgrade", "model_upgrade"],
    "prompt": ["action_verbs", "short_prompts"],
    "tools": ["tool_errors"],
}


def _short(col: str) -> Column:
    return F.substring(F.col(col), 1, 8)


def _rec(df: DataFrame, rule: str, category: str, priority: Column, subject: Column, saved: Column | None,
         data: Column, title: Column, description: Column, action: Column, prompt: Column,
         impact: Column, order: list[Column]) -> DataFrame:
    """Rows of one rule in its own order, with the order keys as ``_o0``,
    ``_o1``... for :func:`recommendations`; :func:`public` drops them."""
    return df.select(
        F.lit(rule).alias("rule"), F.lit(category).alias("category"), priority.alias("priority"),
        subject.cast("string").alias("subject"),
        (saved if saved is not None else F.lit(None)).cast("long").alias("est_tokens_saved"),
        F.to_json(data).alias("data"), title.alias("title"), description.alias("description"),
        action.alias("action"), prompt.alias("prompt"), impact.alias("impact"),
        *[o.alias(f"_o{i}") for i, o in enumerate(order)])


def public(df: DataFrame) -> DataFrame:
    """A rule's rows without its internal order keys, in the rule's order."""
    keys = [c for c in df.columns if c.startswith("_o")]
    return df.orderBy(*keys).select(*REC_COLUMNS) if keys else df.select(*REC_COLUMNS)


def rec_memory_file(file_access: DataFrame, as_of, days: int = 7, k: int | None = 10, keys: bool = False) -> DataFrame:
    """Often re-read files that belong in the project memory file."""
    c = top(_memory_candidates(file_access, as_of, days, 2.0),
            [F.desc("reads_per_session"), F.asc("file_path")], k)
    rps = F.col("reads_per_session")
    out = _rec(
        c, "memory_file", "context", F.when(rps >= 4, "high").otherwise("medium"), F.col("file_path"),
        F.col("total_reads") * 500,
        F.struct(F.col("file_path"), F.col("sessions"), F.col("total_reads").alias("reads"),
                 F.col("reads_per_session")),
        F.format_string("Add %s to the project memory file", F.col("file_path")),
        F.format_string("%s was read %d times across %d sessions (%.1f per session).", F.col("file_path"),
                        F.col("total_reads"), F.col("sessions"), rps),
        F.lit("Summarise what the file defines in the project memory file so sessions start with it."),
        F.format_string("Summarise the key facts of %s in a few lines for the project memory file.",
                        F.col("file_path")),
        F.format_string("About %d tokens of repeated reads", F.col("total_reads") * 500),
        [-rps, F.col("file_path")])
    return out if keys else public(out)


def rec_reduce_rereads(file_access: DataFrame, as_of, days: int = 7, k: int | None = 10,
                       min_reads: int = 5, keys: bool = False) -> DataFrame:
    """Files read ``min_reads`` or more times in one session."""
    p = reads_per_session_path(file_access, as_of, days).filter(F.col("reads") >= min_reads)
    p = top(p, [F.desc("reads"), F.asc("file_path"), F.asc("session_id")], k)
    r = F.col("reads")
    out = _rec(
        p, "reduce_rereads", "context", F.when(r >= 8, "high").otherwise("medium"),
        F.concat_ws(" ", "file_path", "session_id"), (r - 1) * 800,
        F.struct(F.col("file_path"), _short("session_id").alias("session_id"), r.alias("reads_in_session")),
        F.format_string("Stop re-reading %s", F.col("file_path")),
        F.format_string("%s was read %d times in session %s.", F.col("file_path"), r, _short("session_id")),
        F.lit("Ask for the relevant section once and refer back to it instead of reading the whole file again."),
        F.format_string("Read %s once and keep the parts you need in mind for the rest of the task.",
                        F.col("file_path")),
        F.format_string("About %d tokens", (r - 1) * 800),
        [-r, F.col("file_path"), F.col("session_id")])
    return out if keys else public(out)


def rec_session_hygiene(sessions: DataFrame, as_of, days: int = 7, k: int | None = 10,
                        max_turns: int = 40, max_seconds: float = 10800, keys: bool = False) -> DataFrame:
    """Sessions that ran over ``max_turns`` turns or ``max_seconds``."""
    s = windowed(sessions, "first_message_at", as_of, days).filter(
        (F.col("user_message_count") > max_turns) | (F.col("duration_seconds") > max_seconds))
    s = top(s, [F.desc("user_message_count"), F.asc("session_id")], k)
    turns = F.col("user_message_count")
    hours = F.col("duration_seconds") / 3600.0
    project = F.when(F.coalesce(F.col("project_name"), F.lit("")) == "", "unknown").otherwise(F.col("project_name"))
    out = _rec(
        s, "session_hygiene", "session", F.when((turns > 100) | (hours > 10), "high").otherwise("medium"),
        F.col("session_id"), None,
        F.struct(_short("session_id").alias("session_id"), project.alias("project"), turns.alias("turns"),
                 round1(hours).alias("hours")),
        F.format_string("Split session %s", _short("session_id")),
        F.format_string("Session %s in %s ran %d turns over %.1f hours.", _short("session_id"), project, turns,
                        hours),
        F.lit("Start a new session per task and carry over a short summary instead of the whole history."),
        F.lit("Summarise where we are in five bullet points so I can continue in a fresh session."),
        F.lit("Smaller context per turn"),
        [-turns.cast("double"), F.col("session_id")])
    return out if keys else public(out)


def rec_edit_retry(tool_calls: DataFrame, as_of, days: int = 7, k: int | None = 10, keys: bool = False) -> DataFrame:
    """Files whose edits failed repeatedly in one session."""
    e = ap_edit_retry_cycle(tool_calls, as_of, days, k)
    out = _rec(
        e, "edit_retry", "session", F.lit("medium"), F.concat_ws(" ", "file_path", "session_id"),
        F.col("errors") * 2000,
        F.struct(F.col("file_path"), _short("session_id").alias("session_id"), F.col("errors"),
                 F.col("attempts")),
        F.format_string("Read %s before editing it", F.col("file_path")),
        F.format_string("%d of %d edits of %s failed in session %s.", F.col("errors"), F.col("attempts"),
                        F.col("file_path"), _short("session_id")),
        F.lit("Re-read the file right before an edit so the replaced text matches exactly."),
        F.format_string("Read %s again, then make the edit.", F.col("file_path")),
        F.format_string("About %d tokens of failed edits", F.col("errors") * 2000),
        [-F.col("errors").cast("double"), F.col("session_id"), F.col("file_path")])
    return out if keys else public(out)


def _agent_groups(subagents: DataFrame, as_of, days: int, cond: Column) -> DataFrame:
    s = windowed(subagents, "started_at", as_of, days).filter(cond)
    return s.groupBy(F.coalesce(F.col("agent_type"), F.lit("unknown")).alias("agent_type"), "model").agg(
        F.count("*").cast("long").alias("launches"),
        F.avg("message_count").alias("avg_msgs"),
        F.sum("total_tokens").cast("long").alias("total_tokens"),
        F.avg("total_tokens").alias("avg_tokens"))


def rec_model_downgrade(subagents: DataFrame, as_of, days: int = 7, max_messages: int = 10,
                        min_launches: int = 2, keys: bool = False) -> DataFrame:
    """Agent types whose largest-model launches finish in few messages."""
    g = _agent_groups(subagents, as_of, days,
                      F.col("model").contains("opus") & (F.col("message_count") < max_messages))
    g = g.filter(F.col("launches") >= min_launches)
    subject = F.concat_ws(" ", "agent_type", "model")
    saved = F.expr("total_tokens * 3 div 4")
    out = _rec(
        g, "model_downgrade", "model", F.lit("high"), subject, saved,
        F.struct(F.col("agent_type"), F.col("launches"), round1(F.col("avg_msgs")).alias("avg_msgs"),
                 F.col("total_tokens")),
        F.format_string("Use a smaller model for %s subagents", F.col("agent_type")),
        F.format_string("%d %s launches on %s averaged %.1f messages.", F.col("launches"), F.col("agent_type"),
                        F.col("model"), F.col("avg_msgs")),
        F.lit("Set a smaller model for this agent type; short tasks rarely need the largest one."),
        F.format_string("Run the %s agent on a smaller model.", F.col("agent_type")),
        F.format_string("About %d tokens on the largest model", saved),
        [subject])
    return out if keys else public(out)


def rec_model_upgrade(subagents: DataFrame, as_of, days: int = 7, min_messages: int = 30,
                      min_launches: int = 3, min_avg_tokens: float = 5000, keys: bool = False) -> DataFrame:
    """Agent types whose smallest-model launches run long and heavy."""
    g = _agent_groups(subagents, as_of, days,
                      F.col("model").contains("haiku") & (F.col("message_count") > min_messages))
    g = g.filter((F.col("launches") >= min_launches) & (F.col("avg_tokens") > min_avg_tokens))
    subject = F.concat_ws(" ", "agent_type", "model")
    out = _rec(
        g, "model_upgrade", "model", F.lit("low"), subject, None,
        F.struct(F.col("agent_type"), F.col("launches"), round1(F.col("avg_msgs")).alias("avg_msgs"),
                 F.bround(F.col("avg_tokens"), 0).cast("long").alias("avg_tokens_per_launch")),
        F.format_string("Try a larger model for %s subagents", F.col("agent_type")),
        F.format_string("%d %s launches on %s averaged %.1f messages and %.0f tokens.", F.col("launches"),
                        F.col("agent_type"), F.col("model"), F.col("avg_msgs"), F.col("avg_tokens")),
        F.lit("Long runs on the smallest model may finish sooner, and cheaper overall, on a stronger one."),
        F.format_string("Run the %s agent on a larger model and compare.", F.col("agent_type")),
        F.lit("Fewer turns per task"),
        [subject])
    return out if keys else public(out)


def _prompt_totals(prompts: DataFrame, as_of, days: int) -> DataFrame:
    p = windowed(prompts.filter(F.col("pattern").isNotNull()), "timestamp", as_of, days)
    return p.agg(F.count("*").cast("long").alias("n"),
                 F.count_if(F.col("pattern") == "other").cast("long").alias("other"),
                 F.count_if((F.col("word_count") < 5) & (F.col("pattern") != "continue")).cast("long")
                 .alias("very_short"),
                 F.avg("word_count").alias("avg_words"))


def rec_action_verbs(prompts: DataFrame, as_of, days: int = 7, min_share: float = 60, keys: bool = False) -> DataFrame:
    """Most classified prompts match no intent: start with an action verb."""
    t = _prompt_totals(prompts, as_of, days)
    total = F.when(F.col("n") == 0, F.lit(1)).otherwise(F.col("n"))
    t = t.withColumn("other_pct", pct(F.col("other"), total)).filter(F.col("other_pct") > min_share)
    share = F.col("other_pct")
    out = _rec(
        t, "action_verbs", "prompt", F.when(share > 75, "high").otherwise("medium"), F.lit(None), None,
        F.struct(round1(share).alias("other_pct"), F.col("n").alias("total_prompts"),
                 round1(F.col("avg_words")).alias("avg_words")),
        F.lit("Start prompts with an action verb"),
        F.format_string("%.1f%% of %d prompts matched no intent.", share, F.col("n")),
        F.lit("Open with what you want done (fix, add, explain, refactor) and the target."),
        F.lit("Fix the failing test in parser_test.py by handling empty input."),
        F.lit("Fewer clarifying turns"),
        [F.lit(0)])
    return out if keys else public(out)


def rec_short_prompts(prompts: DataFrame, as_of, days: int = 7, min_count: int = 10, keys: bool = False) -> DataFrame:
    """Many prompts have fewer than five words."""
    t = _prompt_totals(prompts, as_of, days).filter(F.col("very_short") > min_count)
    out = _rec(
        t, "short_prompts", "prompt", F.lit("medium"), F.lit(None), None,
        F.struct(F.col("very_short").alias("very_short_count"), F.col("n").alias("total_prompts")),
        F.lit("Give fuller prompts"),
        F.format_string("%d of %d prompts had fewer than five words.", F.col("very_short"), F.col("n")),
        F.lit("Say what, where and how you will check it; one more sentence saves a round trip."),
        F.lit("Add input validation to the signup form and show errors inline."),
        F.lit("Fewer follow-up turns"),
        [F.lit(0)])
    return out if keys else public(out)


# Tool-specific advice: (tool, action, example prompt).
TOOL_ADVICE = [
    ("Bash", "Check commands and working directories; prefer project scripts with known flags.",
     "Run the tests with the project's test script and show only failures."),
    ("Edit", "Read the file before editing so the replaced text matches exactly.",
     "Read the file again, then apply the edit."),
    ("Write", "Confirm the target folder exists and the path is right before writing.",
     "Create the folder if needed, then write the file."),
    ("Read", "Check that paths exist; list the folder first when unsure.",
     "List the folder, then read the file you need."),
    ("Glob", "Use narrower patterns rooted at a known folder.",
     "Find the Python files under src/ only."),
]


def _advice(tool: Column, idx: int, default: str) -> Column:
    expr = F.lit(default)
    for entry in reversed(TOOL_ADVICE):
        expr = F.when(tool == entry[0], F.lit(entry[idx])).otherwise(expr)
    return expr


def rec_tool_errors(tool_calls: DataFrame, as_of, days: int = 7, min_errors: int = 5,
                    min_rate: float = 8, keys: bool = False) -> DataFrame:
    """Tools with many errors and a high error rate, with tool-specific advice."""
    t = tool_stats(tool_calls, as_of, days).withColumn("error_pct", round1(pct(F.col("errors"), F.col("calls"))))
    t = t.filter((F.col("errors") > min_errors) & (F.col("error_pct") > min_rate)) \
        .orderBy(F.desc("errors"), F.asc("tool_name"))
    tool = F.col("tool_name")
    out = _rec(
        t, "tool_errors", "tools", F.when(F.col("error_pct") >= 15, "high").otherwise("medium"), tool,
        F.col("errors") * 1500,
        F.struct(tool.alias("tool"), F.col("errors"), F.col("calls").alias("total"), F.col("error_pct")),
        F.format_string("Reduce %s failures", tool),
        F.format_string("%s failed %d of %d calls (%.1f%%).", tool, F.col("errors"), F.col("calls"),
                        F.col("error_pct")),
        _advice(tool, 1, "Look at the failing inputs and give the exact arguments the tool needs."),
        _advice(tool, 2, "Show me why the last call failed and retry with corrected input."),
        F.format_string("About %d tokens of failed calls", F.col("errors") * 1500),
        [-F.col("errors").cast("double"), tool])
    return out if keys else public(out)


_BUILDERS = {
    "memory_file": lambda t, a, d: rec_memory_file(t.file_access, a, d, keys=True),
    "reduce_rereads": lambda t, a, d: rec_reduce_rereads(t.file_access, a, d, keys=True),
    "session_hygiene": lambda t, a, d: rec_session_hygiene(t.sessions, a, d, keys=True),
    "edit_retry": lambda t, a, d: rec_edit_retry(t.tool_calls, a, d, keys=True),
    "model_downgrade": lambda t, a, d: rec_model_downgrade(t.subagents, a, d, keys=True),
    "model_upgrade": lambda t, a, d: rec_model_upgrade(t.subagents, a, d, keys=True),
    "action_verbs": lambda t, a, d: rec_action_verbs(t.prompts, a, d, keys=True),
    "short_prompts": lambda t, a, d: rec_short_prompts(t.prompts, a, d, keys=True),
    "tool_errors": lambda t, a, d: rec_tool_errors(t.tool_calls, a, d, keys=True),
}


def _rule_frame(rule: str, df: DataFrame) -> DataFrame:
    """A rule's rows with uniform sort keys: its first numeric order key as a
    double and up to three text keys."""
    types = dict(df.dtypes)
    cols = [c for c in df.columns if c.startswith("_o")]
    numeric = [c for c in cols if types[c] != "string"]
    texts = [F.col(c) for c in cols if types[c] == "string"]
    texts += [F.lit(None).cast("string")] * (3 - len(texts))
    k0 = F.col(numeric[0]).cast("double") if numeric else F.lit(0.0)
    return df.select(*REC_COLUMNS, F.lit(RULES.index(rule)).alias("_rule"), k0.alias("_k0"),
                     *[t.alias(f"_t{i}") for i, t in enumerate(texts[:3])])


def recommendations(tables, as_of, days: int = 7, category: str = "all", priority: str | None = None) -> DataFrame:
    """The chosen category's recommendations ranked by priority (high, medium,
    low), then rule, then the rule's own order; ``position`` is 1-based. An
    unknown category gives no rows."""
    if category == "all":
        chosen = list(RULES)
    else:
        chosen = [r for r in RULES if r in CATEGORIES.get(category, [])]
    spark = tables.sessions.sparkSession
    if not chosen:
        from .. import schemas
        return spark.createDataFrame([], schemas.RECOMMENDATIONS_WITH_POSITION)
    frames = [_rule_frame(r, _BUILDERS[r](tables, as_of, days)) for r in chosen]
    u = frames[0]
    for f in frames[1:]:
        u = u.unionByName(f)
    if priority is not None:
        u = u.filter(F.col("priority") == priority)
    u = u.withColumn("_prio", rank_of(F.col("priority"), PRIORITIES))
    ranked = with_position(u, [F.asc("_prio"), F.asc("_rule"), F.asc("_k0"), F.asc_nulls_last("_t0"),
                               F.asc_nulls_last("_t1"), F.asc_nulls_last("_t2")])
    return ranked.select(*REC_COLUMNS, "position").orderBy("position")


def recommendation_counts(recs: DataFrame) -> DataFrame:
    """Total recommendations and the count per priority (zeros when none)."""
    return recs.agg(F.count("*").cast("long").alias("total"),
                    *[F.count_if(F.col("priority") == p).cast("long").alias(p) for p in PRIORITIES])
