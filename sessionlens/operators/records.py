"""Parse captured transcript lines into narrow, typed records.

This is the only place that touches raw JSON. Each line is parsed once into a
Variant, the fields the builders need are read from it in one pass, long text
is cut, and the Variant is dropped, so the shuffles that follow move small rows.

Parsed records still contain re-shipped copies of a line; each builder
removes them with :func:`once` on just the columns it needs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.expressions import WHITESPACE, file_stem, first_of_pair, is_json_pair, json_pair, parent_dir, root_of, strip_ws, wall_clock

MAX_LINE_CHARS = 1_000_000

# Where a record's tool input keeps a file path, by tool name.
FILE_PATH_TOOLS = ["Read", "read", "Edit", "edit", "Write", "write"]
SEARCH_PATH_TOOLS = ["Grep", "grep"]

# Commands after which an assistant no longer knows what it has read.
CLEARING_COMMANDS = ["/clear", "/compact"]
ERROR_TAG, ERROR_END = "<tool_use_error>", "</tool_use_error>"

# The fields read from a record and from each block of its message. A field of
# another type than declared is null, as is one that is absent.
_USAGE = ("input_tokens", "output_tokens", "cache_read_input_tokens", "cache_creation_input_tokens")
_MESSAGE = f"struct<role:string,model:string,usage:struct<{','.join(f'{c}:bigint' for c in _USAGE)}>>"
_RECORD = ("struct<type:string,timestamp:string,summary:variant,agentId:string,agent_id:string,uuid:string,parentUuid:string,"
           f"isSidechain:boolean,cwd:string,message:{_MESSAGE}>")
_BLOCKS = ("array<struct<type:string,text:string,content:variant,id:string,name:string,input:variant,"
           "tool_use_id:string,is_error:boolean>>")


def _s(v: Column, path: str) -> Column:
    return F.try_variant_get(v, path, "string")


def _is_string(v: Column) -> Column:
    return F.schema_of_variant(v) == "STRING"


def tool_input_summary(name: Column, block: Column) -> Column:
    """Readable one-line summary of a tool call's input, cut to 500 chars.

    Known tools show their main argument (path, command, pattern, query, URL,
    subagent type); any other tool shows its input as compact JSON with sorted
    keys, cut to 200 chars. Absent fields read as empty text.
    """
    def arg(key: str) -> Column:
        return F.coalesce(_s(inp, f"$.{key}"), F.lit(""))

    inp = block["input"]
    grep_path = F.when(inp.isNull() | F.variant_get(inp, "$.path", "variant").isNull(), F.lit(".")) \
        .otherwise(arg("path"))
    summary = (
        F.when(name.isin("Read", "read", "Write", "write"), arg("file_path"))
        .when(name.isin("Edit", "edit"),
              F.concat(arg("file_path"), F.lit(" | "), F.substring(arg("old_string"), 1, 50), F.lit("...")))
        .when(name.isin("Bash", "bash"), F.substring(arg("command"), 1, 200))
        .when(name.isin("Grep", "grep"), F.concat(arg("pattern"), F.lit(" in "), grep_path))
        .when(name.isin("Glob", "glob"), arg("pattern"))
        .when(name == "Task", F.substring(F.concat(arg("subagent_type"), F.lit(":"), arg("description")), 1, 200))
        .when(name == "WebSearch", arg("query"))
        .when(name == "WebFetch", F.substring(arg("url"), 1, 200))
        .otherwise(F.substring(F.coalesce(F.to_json(inp), F.lit("{}")), 1, 200))
    )
    return F.substring(summary, 1, 500)


def tool_file_path(name: Column, block: Column) -> Column:
    """The file a tool call touches: ``file_path`` for read/edit/write tools,
    ``path`` for grep, otherwise null."""
    return (F.when(name.isin(*FILE_PATH_TOOLS), _s(block["input"], "$.file_path"))
            .when(name.isin(*SEARCH_PATH_TOOLS), _s(block["input"], "$.path")))


def _content_parts(blocks: Column, content: Column) -> Column:
    """Message text: a string body cut to 2000, or the text blocks, bare
    strings (500 each) and string tool results (200 each) joined by newlines,
    cut to 2000. Anything else gives ''."""
    def piece(b: Column) -> Column:
        body = b["content"]
        return (
            F.when(b["type"] == "text", F.substring(F.coalesce(b["text"], F.lit("")), 1, 500))
            .when(b["type"] == "tool_result",
                  F.when(body.isNull(), F.lit("")).when(_is_string(body), F.substring(_s(body, "$"), 1, 200)))
        )

    def bare_or_piece(b: Column, i: Column) -> Column:
        element = F.get(F.try_variant_get(content, "$", "array<variant>"), i)
        return F.when(b.isNotNull(), piece(b)).when(_is_string(element), F.substring(_s(element, "$"), 1, 500))

    # Bare strings are no blocks; they are rare, so only messages with such elements are read again.
    pieces = F.when(F.exists(blocks, lambda b: b.isNull()), F.transform(blocks, bare_or_piece)).otherwise(F.transform(blocks, piece))
    as_string = F.when(_is_string(content), F.substring(_s(content, "$"), 1, 2000))
    return F.when(blocks.isNotNull(), F.substring(F.array_join(pieces, "\n"), 1, 2000)).otherwise(F.coalesce(as_string, F.lit("")))


def _typed_text(blocks: Column, content: Column) -> Column:
    """What a person typed: a string body or the text blocks joined by
    newlines, without outer white space. Null for blank text and for messages
    that carry tool results."""
    of_type = F.transform(blocks, lambda b: b["type"])
    texts = F.transform(F.filter(blocks, lambda b: b["type"] == "text"), lambda b: F.coalesce(b["text"], F.lit("")))
    as_string = F.when(_is_string(content), _s(content, "$"))
    typed = F.when(blocks.isNull(), as_string).when(~F.coalesce(F.array_contains(of_type, "tool_result"), F.lit(False)),
                                                    F.array_join(texts, "\n"))
    return F.nullif(strip_ws(typed), F.lit(""))


def failure_kind(message: Column) -> Column:
    """The first line of an error message that isn't blank, with one space between
    words and ``*`` for each word that holds a ``/``. Of a tagged message only the tagged part counts."""
    tagged = F.substring_index(F.substring(message, len(ERROR_TAG) + 1, MAX_LINE_CHARS), ERROR_END, 1)
    line = F.substring_index(strip_ws(F.when(message.startswith(ERROR_TAG), tagged).otherwise(message)), "\n", 1)
    # A match starts only where a word does, so long words are read once.
    path = f"(?<![^{WHITESPACE}])[^{WHITESPACE}/]*/[^{WHITESPACE}]*"
    return strip_ws(F.regexp_replace(F.regexp_replace(line, path, "*"), f"[{WHITESPACE}]+", " "))


def _result_message(block: Column) -> Column:
    """Full text of a tool result: a string body, or its text blocks joined by newlines."""
    texts = F.transform(F.filter(F.try_variant_get(block["content"], "$", "array<variant>"), lambda b: _s(b, "$.type") == "text"),
                        lambda b: F.coalesce(_s(b, "$.text"), F.lit("")))
    return F.when(_is_string(block["content"]), _s(block["content"], "$")).otherwise(F.coalesce(F.array_join(texts, "\n"), F.lit("")))


def _input_part(block: Column) -> Column:
    """Which part of a file a read asks for; absent and null bounds are equal."""
    bounds = [F.coalesce(F.to_json(F.variant_get(block["input"], f"$.{k}", "variant")), F.lit("null")) for k in ("offset", "limit")]
    return F.concat_ws(",", *bounds)


def _tool_uses(blocks: Column, detail: bool) -> Column:
    """``tool_use`` blocks with their position, id, name, summary and path."""
    def use(b: Column, i: Column) -> Column:
        name = F.coalesce(b["name"], F.lit(""))
        return F.struct(
            i.cast("long").alias("pos"),
            F.coalesce(b["id"], F.lit("")).alias("tool_use_id"),
            name.alias("tool_name"),
            tool_input_summary(name, b).alias("input_summary"),
            tool_file_path(name, b).alias("file_path"),
            *([_s(b["input"], "$.file_path").alias("input_path"), _input_part(b).alias("part")] if detail else []),
        )

    return F.transform(F.filter(blocks, lambda b: b["type"] == "tool_use"), use)


def _tool_results(blocks: Column, detail: bool) -> Column:
    """``tool_result`` blocks: id, error flag and string body length."""
    def res(b: Column, i: Column) -> Column:
        body = b["content"]
        length = (F.when(body.isNull(), F.lit(0))
                  .when(_is_string(body), F.length(_s(body, "$")))
                  .otherwise(F.lit(0)))
        failed = F.coalesce(b["is_error"], F.lit(False))
        return F.struct(
            i.cast("long").alias("pos"),
            F.coalesce(b["tool_use_id"], F.lit("")).alias("tool_use_id"),
            failed.alias("is_error"),
            length.cast("long").alias("result_length"),
            *([F.when(failed, failure_kind(_result_message(b))).alias("kind")] if detail else []),
        )

    return F.transform(F.filter(blocks, lambda b: b["type"] == "tool_result"), res)


def stage_lines(lines: DataFrame, max_chars: int | None = MAX_LINE_CHARS) -> DataFrame:
    """Trim each line, parse it once, and give the reason it is skipped.

    Adds ``_text`` (trimmed line), ``_pair`` (the line parsed by :func:`json_pair`,
    null when it is blank, oversized or not JSON), ``v`` (its value alone, which is
    a copy) and ``_reason``. Reasons, first match
    wins: ``blank``, ``oversized`` (only when ``max_chars`` is set),
    ``malformed`` (not JSON, or an object with a repeated key) and
    ``not_object``; null means the line is a JSON object.
    """
    line, text, pair = F.col("line"), F.col("_text"), F.col("_pair")
    # Few lines have outer white space, and a text has no more characters than bytes.
    trimmed = F.when(F.startswith(line, F.lit("{")) & F.endswith(line, F.lit("}")), line).otherwise(strip_ws(line))
    too_long = (F.octet_length(text) > max_chars) & (F.length(text) > max_chars) if max_chars is not None else F.lit(False)
    staged = (lines
              .withColumn("_text", trimmed)
              .drop("line")
              .withColumn("_too_long", too_long)
              .withColumn("_pair", F.when((text != "") & ~F.col("_too_long"), json_pair(text)))
              .withColumn("_json", F.coalesce(is_json_pair(pair), F.lit(False))))
    reason = (F.when(text == "", F.lit("blank"))
              .when(F.col("_too_long"), F.lit("oversized"))
              .when(~F.col("_json"), F.lit("malformed"))
              .when(F.substring(text, 1, 1) != "{", F.lit("not_object")))
    return (staged.withColumn("_pair", F.when(F.col("_json"), pair)).withColumn("v", first_of_pair(pair))
            .withColumn("_reason", reason).drop("_too_long", "_json"))


def spread(lines: DataFrame) -> DataFrame:
    """Spread an input that arrives in fewer splits than the cluster has
    cores (a few large files or row groups) over all cores before parsing.

    The rows are hash-partitioned on ``(file_path, line_no)``, which is also
    the key that removes re-shipped copies, so that step needs no further
    shuffle. A large input already has many splits and is parsed where it is
    read, so only narrow parsed rows are shuffled. Rows that come out of a join
    are left alone, as counting their partitions would run it.
    """
    if lines.isStreaming or lines._jdf.queryExecution().executedPlan().nodeName() == "AdaptiveSparkPlan":
        return lines
    cores = lines.sparkSession.sparkContext.defaultParallelism
    if lines.rdd.getNumPartitions() >= cores:
        return lines
    return lines.repartition(cores * 2, "file_path", "line_no")


def text_key(text: Column) -> Column:
    """A short key that is equal for equal texts."""
    return F.md5(text.cast("binary"))


def parse_transcript_lines(lines: DataFrame, max_chars: int = MAX_LINE_CHARS, typed: bool = False,
                           detail: bool = False) -> DataFrame:
    """One record per delivered transcript line (copies included; see
    :func:`once`), with the fields the tables need.

    Output columns: location (``file_path``, ``line_no``, ``shipped_at``,
    ``root``, ``project_path``, ``session_id``), ``status`` (``ok``, or the
    skip reason), fields of the record envelope, ``msg_kind`` (``object``,
    ``absent`` or ``other``), token counts (null as 0), ``text``, the
    ``uses`` and ``results`` block arrays, ``n_tool_use`` (in any role), and
    for oversized lines ``big_ts`` and ``big_summary``. With ``typed`` also
    ``typed_key``, the :func:`text_key` of what a person typed. With ``detail``
    also ``clears`` (a person typed one of :data:`CLEARING_COMMANDS`), the
    ``input_path`` and ``part`` of each use, and the :func:`failure_kind` of
    each failed result as ``kind``.
    """
    staged = stage_lines(spread(lines.select("file_path", "line_no", "shipped_at", "line")), max_chars)

    # Spark would parse a line again for each later filter on its fields. Filters don't
    # pass a generator, so each line is given as an array with one parsed record.
    parsed = F.struct("_reason", "_pair", F.try_variant_get("_pair", "$[0]", _RECORD).alias("_r"))
    staged = staged.select("file_path", "line_no", "shipped_at", "_text", F.inline(F.array(parsed)))
    r = F.col("_r")
    msg = r["message"]
    no_msg = F.variant_get("_pair", "$[0].message", "variant").isNull()
    agent = F.coalesce(F.nullif(r["agentId"], F.lit("")), F.nullif(r["agent_id"], F.lit("")))

    # Oversized lines are not parsed: only their first timestamp and a
    # summary marker are taken from the raw text.
    head = F.col("_text")
    ts_at = F.locate('"timestamp":"', head)
    big_ts = F.when(ts_at > 1, wall_clock(F.substring_index(F.substring(head, ts_at + 13, F.length(head)), '"', 1)))
    big_summary = F.when(F.substring(head, 1, 200).contains('"type":"summary"'), F.lit("(large message)"))
    oversized = F.col("_reason") == "oversized"

    path = F.col("file_path")
    records = staged.select(
        "file_path", "line_no", "shipped_at",
        root_of(path).alias("root"),
        parent_dir(path).alias("project_path"),
        file_stem(path).alias("session_id"),
        F.coalesce(F.col("_reason"), F.lit("ok")).alias("status"),
        r["type"].alias("rec_type"),
        wall_clock(r["timestamp"]).alias("ts"),
        F.when(r["summary"].isNull(), F.lit(""))
        .otherwise(_s(r["summary"], "$")).alias("summary"),
        agent.alias("agent_id"),
        r["uuid"].alias("uuid"),
        r["parentUuid"].alias("parent_uuid"),
        F.coalesce(r["isSidechain"], F.lit(False)).alias("is_sidechain"),
        r["cwd"].alias("cwd"),
        F.when(msg.isNotNull(), F.lit("object")).when(no_msg, F.lit("absent")).otherwise(F.lit("other")).alias("msg_kind"),
        F.coalesce(msg["role"], F.lit("")).alias("role"),
        F.coalesce(msg["model"], F.lit("")).alias("model"),
        *[F.coalesce(msg["usage"][c], F.lit(0)).cast("long").alias(a) for c, a in zip(
            _USAGE, ("input_tokens", "output_tokens", "cache_read_tokens", "cache_create_tokens"))],
        "_pair",
        F.try_variant_get("_pair", "$[0].message.content", _BLOCKS).alias("_blocks"),
        F.when(oversized, big_ts).alias("big_ts"),
        F.when(oversized, big_summary).alias("big_summary"),
    )
    # Block-level work uses higher-order functions, which run interpreted; it
    # sits in its own projection so the field extraction above stays in
    # whole-stage code generation.
    blocks, body = F.col("_blocks"), F.variant_get("_pair", "$[0].message.content", "variant")
    asked = _typed_text(blocks, body)
    command = F.lower(F.regexp_extract(asked, f"^[^{WHITESPACE}]+", 0))
    return records.select(
        *[c for c in records.columns if c not in ("_pair", "_blocks", "big_ts", "big_summary")],
        _content_parts(blocks, body).alias("text"),
        _tool_uses(blocks, detail).alias("uses"),
        _tool_results(blocks, detail).alias("results"),
        "big_ts", "big_summary",
        *([text_key(asked).alias("typed_key")] if typed else []),
        *([F.coalesce(command.isin(*CLEARING_COMMANDS), F.lit(False)).alias("clears")] if detail else []),
        F.coalesce(F.size(F.filter(blocks, lambda b: b["type"] == "tool_use")), F.lit(0)).cast("long").alias("n_tool_use"),
    )


def once(df: DataFrame) -> DataFrame:
    """Drop re-shipped copies: one row per distinct delivered line.

    Copies of a line are identical, so rows are grouped on every column but
    ``shipped_at`` and the earliest shipment is kept. Builders call this on the
    few columns they need, so it stays a narrow hash aggregate combined
    map-side; steps that are idempotent (``min``, ``max``, ``max_by``) skip it.
    """
    if "shipped_at" not in df.columns:
        return df.distinct()
    keys = [c for c in df.columns if c != "shipped_at"]
    return df.groupBy(*keys).agg(F.min("shipped_at").alias("shipped_at")).select(*df.columns)


def message_rows(records: DataFrame) -> Column:
    """Records that become messages: parsed, not summary or progress, and with
    an object ``message`` or none at all."""
    return ((F.col("status") == "ok")
            & ~F.coalesce(F.col("rec_type"), F.lit("")).isin("summary", "progress")
            & F.col("msg_kind").isin("object", "absent"))
