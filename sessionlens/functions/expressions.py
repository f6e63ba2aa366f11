"""Column expressions shared by the table builders and the analyses.

Everything here returns a ``Column`` built from Spark's own functions, so it
runs inside whole-stage code generation; no Python executes per row.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters that Python's ``str.isspace`` treats as white space; log lines are
# trimmed with this set so blank detection and prompt labels follow Unicode.
WHITESPACE = "".join(chr(c) for c in range(0x110000) if chr(c).isspace())

EPOCH = _dt.datetime(1970, 1, 1)

# ISO-8601 text: a date, an optional time, and an optional zone suffix that is
# dropped (the wall-clock time is kept as written).
_ISO_WALL_CLOCK = (
    r"^(\d{4}-\d{2}-\d{2}(?:[T ]\d{2}:\d{2}(?::\d{2}(?:\.\d{1,9})?)?)?)"
    r"(?:Z|[+-]\d{2}:?\d{2})?$"
)


def ntz(value: _dt.datetime | _dt.date) -> Column:
    """A ``timestamp_ntz`` literal, independent of the session time zone."""
    if not isinstance(value, _dt.datetime):
        value = _dt.datetime(value.year, value.month, value.day)
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")


def strip_ws(col: Column) -> Column:
    """Trim Unicode white space from both ends."""
    return F.btrim(col, F.lit(WHITESPACE))


def wall_clock(text: Column) -> Column:
    """Parse ISO text to ``timestamp_ntz``, discarding any zone suffix.

    Empty, junk (``2026``, ``yesterday``) or non-string input gives null.
    """
    wall = F.regexp_extract(text, _ISO_WALL_CLOCK, 1)
    return F.nullif(wall, F.lit("")).try_cast("timestamp_ntz")


def epoch_micros(ts: Column) -> Column:
    """Microseconds since 1970-01-01 of a ``timestamp_ntz`` (time-zone free)."""
    return F.timestamp_diff("MICROSECOND", ntz(EPOCH), ts)


def seconds_between(start: Column, end: Column) -> Column:
    """``end - start`` in fractional seconds, as a double."""
    return F.timestamp_diff("MICROSECOND", start, end).cast("double") / F.lit(1e6)


def from_epoch_millis(ms: Column) -> Column:
    """Epoch milliseconds to a UTC wall-clock ``timestamp_ntz``."""
    return F.timestamp_add("MILLISECOND", ms, ntz(EPOCH))


def file_stem(path: Column) -> Column:
    """File name without its last extension."""
    name = F.substring_index(path, "/", -1)
    extension = F.length(F.substring_index(name, ".", -1)) + 1
    return F.when(F.contains(name, F.lit(".")), F.left(name, F.length(name) - extension)).otherwise(name)


def parent_dir(path: Column) -> Column:
    """Name of the folder that holds the file."""
    folder = F.substring_index(F.substring_index(path, "/", -2), "/", 1)
    return F.when(F.contains(path, F.lit("/")), folder).when(path.isNotNull(), F.lit(""))


def root_of(path: Column) -> Column:
    """First path segment: the developer root a log file belongs to."""
    return F.substring_index(path, "/", 1)


def project_name(project_dir: Column) -> Column:
    """Readable project name from an encoded project folder.

    Outer dashes are stripped and the last dash-separated part is kept; a bare
    ``Users-<name>`` or ``home-<name>`` folder is the home directory, ``~``.
    """
    parts = F.split(F.regexp_replace(project_dir, r"^-+|-+$", ""), "-")
    return (
        F.when((F.size(parts) == 2) & parts.getItem(0).isin("Users", "home"), F.lit("~"))
        .otherwise(F.element_at(parts, -1))
    )


def model_label(model: Column) -> Column:
    """Short model label: drop ``claude-`` and a trailing ``-YYYYMMDD``."""
    return F.regexp_replace(F.replace(model, F.lit("claude-"), F.lit("")), r"-\d{8}$", "")


def path_label(path: Column, max_len: int = 70) -> Column:
    """Shorten a long path to its last three segments for display."""
    return (
        F.when((F.length(path) > max_len) & (F.size(F.split(path, "/")) > 3),
               F.concat(F.lit(".../"), F.substring_index(path, "/", -3)))
        .otherwise(path)
    )


def word_count(text: Column) -> Column:
    """Number of white-space separated words (Unicode white space)."""
    return F.coalesce(F.regexp_count(text, F.lit(r"(?U)\S+")), F.lit(0)).cast("long")


# Prompt intent labels and the text that selects them, in the order the rules
# are tried. A trailing space is part of a prefix: "fix " needs a word after it.
CONTINUE_WORDS = ["continue", "yes", "y", "ok", "go ahead", "proceed", "go", "do it",
                  "sure", "yep", "yeah", "k", "keep going", "next"]
PREFIX_RULES = [
    ("fix", ["fix ", "debug ", "why is", "why does", "what's wrong", "error ", "broken ",
             "failing ", "crash"]),
    ("create", ["create ", "build ", "make ", "add ", "implement ", "write ", "generate ",
                "scaffold ", "new "]),
    ("refactor", ["refactor", "clean up", "simplify", "optimize", "reorganize", "restructure"]),
    ("question", ["what ", "how ", "why ", "where ", "which ", "when ", "explain", "show me",
                  "tell me", "describe", "can you", "could you", "is there", "are there",
                  "do we", "does "]),
    ("update", ["update ", "change ", "modify ", "edit ", "rename ", "replace ", "swap ",
                "switch "]),
    ("execute", ["test ", "run ", "check ", "execute ", "start ", "launch ", "deploy ",
                 "push ", "publish "]),
    ("review", ["read ", "look at", "review ", "examine ", "inspect ", "audit ", "check out"]),
    ("search", ["find ", "search ", "grep ", "locate ", "look for", "where is", "which file"]),
    ("configure", ["install ", "setup ", "configure ", "set up", "init ", "initialize ",
                   "config "]),
    ("fileops", ["move ", "copy ", "delete ", "remove ", "trash ", "mv ", "cp ", "rm "]),
    ("document", ["document ", "docs ", "readme ", "comment ", "annotate ", "describe "]),
    ("analyze", ["analyze ", "compare ", "diff ", "measure ", "count ", "list ", "summarize ",
                 "report "]),
    ("git", ["commit ", "push ", "pull ", "merge ", "branch ", "git ", "pr ", "rebase "]),
]


def prompt_pattern(text: Column) -> Column:
    """Intent label of a prompt; null for empty text.

    The text is lower-cased and stripped, then the first matching rule wins:
    a bare continuation word, a slash command, a paste, then prefix rules.
    """
    t = strip_ws(F.lower(text))
    label = F.when(t == "", F.lit("other"))
    label = label.when(t.isin(*CONTINUE_WORDS), F.lit("continue"))
    label = label.when(t.startswith("/"), F.lit("command"))
    label = label.when(t.contains("[pasted"), F.lit("paste"))
    for name, prefixes in PREFIX_RULES:
        cond = None
        for p in prefixes:
            c = t.startswith(p)
            cond = c if cond is None else (cond | c)
        label = label.when(cond, F.lit(name))
    label = label.otherwise(F.lit("other"))
    return F.when(F.coalesce(text, F.lit("")) == "", F.lit(None).cast("string")).otherwise(label)


def round1(x: Column) -> Column:
    """Round a double to one decimal."""
    return F.round(x.cast("double"), 1)


def pct(num: Column, den: Column) -> Column:
    """``100 * num / den`` as a double, null when ``den`` is 0."""
    return F.try_divide(F.lit(100.0) * num.cast("double"), den.cast("double"))


def truncate_int(x: Column) -> Column:
    """Python ``int()`` of a double: truncation toward zero."""
    return F.when(x >= 0, F.floor(x)).otherwise(F.ceil(x)).cast("int")


def clamp(x: Column, lo: int, hi: int) -> Column:
    return F.greatest(F.lit(lo), F.least(F.lit(hi), x))


def json_pair(text: Column) -> Column:
    """``text`` parsed as the first of two elements of a JSON array.

    Spark's parser ignores what follows the first value. Here that would be the
    second element, so :func:`is_json_pair` tells whether it is in its place.
    """
    return F.try_parse_json(F.concat(F.lit("["), text, F.lit(',"end"]')))


def is_json_pair(pair: Column) -> Column:
    """Whether the text of a :func:`json_pair` is exactly one JSON value; null if it can't be parsed."""
    return F.try_variant_get(pair, "$[1]", "string") == "end"


def first_of_pair(pair: Column) -> Column:
    """The value of a :func:`json_pair` as a variant of its own."""
    value = F.coalesce(F.variant_get(pair, "$[0]", "variant"), F.parse_json(F.lit("null")))
    return F.when(pair.isNotNull(), value)


def parse_whole_json(text: Column) -> Column:
    """``text`` as a variant, or null unless it is exactly one JSON value."""
    pair = json_pair(text)
    return F.when(is_json_pair(pair), first_of_pair(pair))
