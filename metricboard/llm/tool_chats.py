"""Formatting of chats with tool calls.

Calls meet their results in a hash join on the conversation and the call's
identifier. A call may use results of other calls, so calls are put in
topological order. Arguments are checked against the tool's schema, and each
message becomes one line of canonical JSON: sorted keys, no blanks, UTF-8.

Messages stay single rows with sortable places, so a conversation of any length
is never gathered in one task.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from metricboard.llm.tables import limit_batches
from metricboard.session import materialize

_KEY = ["conv_id", "call_id"]
_TYPES = {"string": str, "integer": int, "number": (int, float), "boolean": bool, "object": dict, "array": list, "null": type(None)}


def canonical(value: object) -> str:
    return json.dumps(value, sort_keys=True, separators=(",", ":"), ensure_ascii=False)


def fits(value: object, schema: dict) -> bool:
    """True if the value has the schema's type, properties, items and enum."""
    kinds = schema.get("type", [])
    kinds = [kinds] if isinstance(kinds, str) else kinds
    if kinds and not any(isinstance(value, _TYPES[k]) and (k == "boolean" or not isinstance(value, bool)) for k in kinds):
        return False
    if "enum" in schema and value not in schema["enum"]:
        return False
    if isinstance(value, dict):
        known = schema.get("properties", {})
        return (all(k in value for k in schema.get("required", []))
                and all(fits(v, known[k]) if k in known else schema.get("additionalProperties", True) for k, v in value.items()))
    return not isinstance(value, list) or all(fits(v, schema.get("items", {})) for v in value)


def call_levels(calls: DataFrame) -> DataFrame:
    """(conv_id, call_id, level): 0 for calls that need no other, else one above the highest that they need.

    `calls` has one row a call, with the identifiers it needs in `needs`;
    identifiers without a call don't count. Calls in or behind a circle get no row.
    There are as many passes as levels.
    """
    edges = materialize(calls.select(*_KEY, F.explode(F.array_distinct("needs")).alias("need")).join(
        calls.select("conv_id", F.col("call_id").alias("need")), ["conv_id", "need"]))
    waiting = edges.groupBy(*_KEY).agg(F.count("*").alias("open"))
    done = materialize(calls.select(*_KEY).join(waiting, _KEY, "left_anti").withColumn("level", F.lit(0)))
    while True:
        met = edges.join(done.select("conv_id", F.col("call_id").alias("need"), "level"), ["conv_id", "need"])
        ready = met.groupBy(*_KEY).agg(F.count("*").alias("n"), (F.max("level") + 1).alias("level")).join(
            waiting, _KEY).where("n = open").select(*_KEY, "level")
        new = materialize(ready.join(done, _KEY, "left_anti"))
        if new.isEmpty():
            return done
        done = materialize(done.unionByName(new))


def _lines(schemas: dict[str, dict]):
    def lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            status, out = [], []
            for row in batch.select(["role", "text", "call_id", "name", "arguments", "level", "answered"]).to_pylist():
                if row["role"] == "tool":
                    status.append("ok"), out.append(canonical({"role": "tool", "content": row["text"], "tool_call_id": row["call_id"]}))
                    continue
                if row["call_id"] is None:
                    status.append("ok"), out.append(canonical({"role": row["role"], "content": row["text"]}))
                    continue
                try:
                    arguments = json.loads(row["arguments"] or "")
                    valid = row["name"] in schemas and fits(arguments, schemas[row["name"]])
                except ValueError:
                    arguments, valid = row["arguments"], False
                status.append("circular" if row["level"] is None else "unknown_tool" if row["name"] not in schemas
                              else "bad_arguments" if not valid else "ok" if row["answered"] else "unanswered")
                call = {"id": row["call_id"], "function": {"name": row["name"], "arguments": arguments}}
                out.append(canonical({"role": "assistant", "tool_calls": [call]}))
            yield pa.RecordBatch.from_arrays(
                [batch.column(k) for k in ("conv_id", "turn", "level", "call_id", "role")] + [pa.array(status, pa.string()), pa.array(out, pa.string())],
                ["conv_id", "turn", "level", "call_id", "role", "status", "line"])
    return lines


def format_tool_chats(messages: DataFrame, calls: DataFrame, results: DataFrame, schemas: dict[str, dict]) -> DataFrame:
    """One canonical JSON line for each message, call and result.

    Takes `messages` (conv_id, turn, role, text), `calls` (conv_id, turn,
    call_id, name, arguments as JSON, needs) and `results` (conv_id, call_id,
    text), and the parameter schema of each tool. Returns (conv_id, turn, level,
    call_id, role, status, line). Ordered by turn, level, call_id and role, a
    call stands behind the results it needs and right before its own. `status`
    tells what is wrong with a call: circular, unknown_tool, bad_arguments or
    unanswered. Results without a call and rows with null identifiers drop out.
    Of repeated calls or results the least row counts. Null texts stay null.
    """
    once = calls.where("conv_id is not null and call_id is not null").groupBy(*_KEY).agg(
        F.min(F.struct("turn", "name", "arguments", "needs")).alias("c")).select(*_KEY, "c.*")
    once = materialize(once)
    answers = results.groupBy(*_KEY).agg(F.min("text").alias("text"), F.lit(True).alias("answered"))
    linked = once.join(call_levels(once), _KEY, "left").join(answers, _KEY, "left")
    shape = ["conv_id", "turn", "level", "call_id", "role", "text", "name", "arguments", "answered"]
    none = F.lit(None).cast("string")
    rows = (
        messages.where("conv_id is not null").select("conv_id", "turn", F.lit(-1).alias("level"), none.alias("call_id"), "role", "text",
                                                     none.alias("name"), none.alias("arguments"), F.lit(False).alias("answered"))
        .unionByName(linked.withColumn("role", F.lit("assistant")).select(*shape))
        .unionByName(linked.where("answered").withColumn("role", F.lit("tool")).select(*shape)))
    kinds = {f.name: f.dataType.simpleString() for f in rows.schema}
    return limit_batches(rows).mapInArrow(_lines(schemas), ", ".join(
        f"{k} {kinds.get(k, 'string')}" for k in ("conv_id", "turn", "level", "call_id", "role", "status", "line")))
