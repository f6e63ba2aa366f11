"""What prompts set off, compared with a walk through every transcript."""

import datetime as dt
import json
import re
from collections import defaultdict

import pytest
from conftest import lines_df

from sessionlens.operators.outcomes import prompt_outcomes

EPOCH = dt.datetime(1970, 1, 1)


def parsed(line):
    """The line's JSON object, or None for lines that are skipped."""
    def once(pairs):
        if len({k for k, _ in pairs}) < len(pairs):
            raise ValueError("repeated key")
        return dict(pairs)

    text = line.strip()
    try:
        record = json.loads(text, object_pairs_hook=once) if len(text) <= 1_000_000 else None
    except ValueError:
        return None
    return record if isinstance(record, dict) else None


def wall_clock(text):
    """Microseconds since 1970 as written, without the zone; None if the text is no time."""
    try:
        return (dt.datetime.fromisoformat(re.sub(r"(Z|[+-]\d\d:?\d\d)$", "", text)) - EPOCH) // dt.timedelta(microseconds=1)
    except (TypeError, ValueError):
        return None


def walked_work(session_lines):
    """Typed records with the work up to the next one, file by file and line by line."""
    files = defaultdict(dict)
    for r in session_lines:
        files[r["file_path"]][r["line_no"]] = parsed(r["line"])
    out = []
    for path, lines in files.items():
        errors, entries = {}, []
        for no, record in sorted(lines.items()):
            message = (record or {}).get("message", {})
            if record is None or record.get("type") in ("summary", "progress") or not isinstance(message, dict):
                continue
            content, role = message.get("content"), message.get("role")
            blocks = [b for b in content if isinstance(b, dict)] if isinstance(content, list) else []
            results = [b for b in blocks if b.get("type") == "tool_result"]
            texts = [b.get("text") or "" for b in blocks if b.get("type") == "text"]
            typed = content if isinstance(content, str) else "\n".join(texts)
            if role == "user":
                errors.update({b.get("tool_use_id"): b.get("is_error") is True for b in results})
            if role == "user" and not record.get("isSidechain") and not results and typed.strip():
                entries.append({"root": path.split("/")[0], "session": path.split("/")[-1].removesuffix(".jsonl"), "line": no,
                                "at": wall_clock(record.get("timestamp")), "text": typed.strip(), "ids": [], "replies": 0, "tokens": 0})
            elif role == "assistant" and entries:
                entries[-1]["ids"] += [b.get("id") for b in blocks if b.get("type") == "tool_use"]
                entries[-1]["replies"] += 1
                entries[-1]["tokens"] += (message.get("usage") or {}).get("output_tokens") or 0
        out += [e | {"failed": sum(errors.get(i, False) for i in e["ids"])} for e in entries]
    return out


def expected(history_lines, session_lines):
    work = defaultdict(list)
    for e in walked_work(session_lines):
        work[e["root"], e["text"]].append(e)
    out = {}
    for r in sorted(history_lines, key=lambda r: r["line_no"]):
        prompt = parsed(r["line"])
        if prompt is None:
            continue
        root, ms = r["file_path"].split("/")[0], prompt.get("timestamp")
        near = [(abs(e["at"] - ms * 1000), -len(e["ids"]), e["session"], e["line"], e["failed"], e["replies"], e["tokens"])
                for e in work[root, (prompt.get("display") or "").strip()] if ms and e["at"] is not None and abs(e["at"] - ms * 1000) < 5_000_000]
        _, calls, session, _, *counts = min(near, default=(None,) * 7)
        out.setdefault((root, f"prompt-{ms}"), (session, calls and -calls, *counts) if near else (None,) * 5)
    return out


def found(history, sessions):
    columns = ["session_id", "tool_calls_triggered", "failed_calls", "replies", "output_tokens"]
    return {(r["root"], r["uuid"]): tuple(r[c] for c in columns) for r in prompt_outcomes(history, sessions).collect()}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_outcomes_equal_a_walk_through_the_transcripts(spark, sf001, odd, folder):
    folder = {"sf0.01": sf001, "odd": odd}[folder]
    history, sessions = (spark.read.parquet(f"{folder}/{t}.parquet") for t in ("history_lines", "session_lines"))
    want = expected(history.collect(), sessions.collect())
    assert sum(v[0] is not None for v in want.values()) > 100
    assert found(history, sessions) == {k: tuple(0 if v is None and w[0] is not None else v for v in w) for k, w in want.items()}


def test_the_nearest_record_wins_then_the_busier_then_the_smaller_id(spark):
    def typed(ms, text="go on"):
        return {"type": "user", "timestamp": (EPOCH + dt.timedelta(milliseconds=ms)).isoformat() + "Z",
                "message": {"role": "user", "content": text}}

    def reply(*ids):
        return {"type": "assistant", "message": {"role": "assistant", "usage": {"output_tokens": 7},
                                                 "content": [{"type": "tool_use", "id": i, "name": "Bash"} for i in ids]}}

    error = {"type": "user", "message": {"role": "user", "content": [{"type": "tool_result", "tool_use_id": "c", "is_error": True}]}}
    records = {"b": [typed(10_000), reply("a")], "a": [typed(12_000), reply("b")],
               "c": [typed(12_000, " go on\n"), reply("c", "d"), error, reply(), typed(90_000, "other"), reply("e")]}
    sessions = lines_df(spark, [(f"r/projects/p/{s}.jsonl", i, x) for s, xs in records.items() for i, x in enumerate(xs)])
    history = lines_df(spark, [("r/history.jsonl", i, {"display": "go on", "timestamp": ms})
                               for i, ms in enumerate([10_900, 11_000, 11_100, 5_000, 17_000, 0])])
    got = found(history, sessions)
    work = {"b": ("b", 1, 0, 1, 7), "c": ("c", 2, 1, 2, 14), None: (None,) * 5}
    assert got == {("r", f"prompt-{ms}"): work[s] for ms, s in [
        (10_900, "b"), (11_000, "c"), (11_100, "c"), (5_000, None), (17_000, None), (0, None)]}
