"""Chat formatting: link tool calls with their results, order, validate and serialise them."""

from __future__ import annotations

import json
import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.tables import stored, type_of

_TYPES = {
    "string": str, "object": dict, "array": list, "boolean": bool, "null": type(None), "integer": int, "number": (int, float),
}


def faults(value, schema: dict, place: str = "$") -> list[str]:
    """Where ``value`` breaks a JSON schema (type, enum, required, properties, items, additionalProperties)."""
    kinds = schema.get("type", [])
    kinds = [kinds] if isinstance(kinds, str) else kinds
    if kinds and not any(isinstance(value, _TYPES[k]) and (k == "boolean" or not isinstance(value, bool)) for k in kinds):
        return [f"{place}: not {' or '.join(kinds)}"]
    found = []
    if "enum" in schema and value not in schema["enum"]:
        found.append(f"{place}: not an allowed value")
    if isinstance(value, dict):
        known = schema.get("properties", {})
        found += [f"{place}.{name}: missing" for name in schema.get("required", []) if name not in value]
        for name in sorted(value):
            if name in known:
                found += faults(value[name], known[name], f"{place}.{name}")
            elif schema.get("additionalProperties") is False:
                found.append(f"{place}.{name}: unknown")
    if isinstance(value, list) and "items" in schema:
        found += [x for i, item in enumerate(value) for x in faults(item, schema["items"], f"{place}[{i}]")]
    return found


def parsed_arguments(text: str):
    """The value of a JSON text, with whole numbers as integers however they are written.

    Raises ValueError for what can't be passed on: no JSON, a number too large for a float, or half
    of a surrogate pair, as text has that was cut off within an emoji.
    """

    def number(digits: str) -> int | float:
        value = float(digits)
        if math.isinf(value):
            raise ValueError(f"{digits} is too large")
        return int(value) if value.is_integer() else value

    value = json.loads(text, parse_constant=_constant, parse_float=number)
    canonical(value).encode()
    return value


def canonical(value) -> str:
    """JSON with sorted names, no white space and one way to write each value of :func:`parsed_arguments`."""
    return json.dumps(value, sort_keys=True, separators=(",", ":"), ensure_ascii=False, allow_nan=False)


def _constant(name: str):
    raise ValueError(f"{name} is not JSON")


def _depths(calls: DataFrame) -> DataFrame:
    """(call_id, depth): how many earlier calls each one follows from; NULL on a cycle.

    Each round doubles the number of steps that are known, so a chain of a million calls
    takes twenty rounds and no chain is gathered in one place.
    """
    known = calls.select(F.col("call_id").alias("after"))
    steps = calls.join(known, "after", "left_semi").select("call_id", F.col("after").alias("top"), F.lit(1).cast("long").alias("depth"))
    roots = calls.join(known, "after", "left_anti").select("call_id", F.lit(None).cast(type_of(calls, "after")).alias("top"), F.lit(0).cast("long").alias("depth"))
    state = stored(steps.unionByName(roots), "call-order")
    longest = state.count()
    reach = 1
    while reach <= longest and not state.where("top is not null").isEmpty():
        above = state.select(F.col("call_id").alias("top"), F.col("top").alias("next"), F.col("depth").alias("more"))
        state = stored(
            state.join(above, "top", "left").select(
                "call_id", F.col("next").alias("top"), (F.col("depth") + F.coalesce("more", F.lit(0))).alias("depth")
            ),
            "call-order",
        )
        reach *= 2
    return state.select("call_id", F.when(F.col("top").isNull(), F.col("depth")).alias("depth"))


def link_tool_calls(calls: DataFrame, results: DataFrame, tools: dict[str, dict]) -> DataFrame:
    """One row per tool call, linked with its result and ready for training.

    ``calls`` has ``call_id``, ``conv_id``, ``after`` (the call whose result led to this one,
    or NULL), ``name`` and ``arguments`` (JSON text); ``results`` has ``call_id`` and
    ``content``; ``tools`` maps a tool's name to the JSON schema of its arguments. Returns
    ``conv_id``, ``call_id``, ``depth`` (a call comes after all with a smaller depth that it
    follows from), ``status``, ``problems`` and ``message``: call and result as canonical JSON.

    Status is ``linked``, ``no result``, ``invalid arguments``, ``unknown tool``, ``cycle`` or,
    for results of no call, ``no call``. Of rows that repeat a ``call_id``, the smallest counts.
    An ``after`` that names no call is none. Calls without an id are left unlinked.
    """
    named = calls.where("call_id is not null").groupBy("call_id").agg(F.min(F.struct("conv_id", "after", "name", "arguments")).alias("call"))
    named = stored(named.select("call_id", "call.*"), "calls")
    nameless = calls.where("call_id is null").select("call_id", "conv_id", "after", "name", "arguments")
    answers = results.where("call_id is not null").groupBy("call_id").agg(F.min("content").alias("content"), F.lit(True).alias("answered"))
    ordered = named.join(_depths(named), "call_id").withColumn("called", F.lit(True))
    linked = ordered.join(answers, "call_id", "full").unionByName(nameless.withColumn("called", F.lit(True)), allowMissingColumns=True)

    def format_rows(frames):
        for frame in frames:
            out = []
            for call, depth, called, name, arguments, answered, content in zip(
                *(frame[c].astype(object).where(frame[c].notna(), None) for c in ("call_id", "depth", "called", "name", "arguments", "answered", "content")),
                strict=True,
            ):
                parsed, problems = None, []
                if not called:
                    status = "no call"
                elif name not in tools:
                    status = "unknown tool"
                else:
                    try:
                        parsed = parsed_arguments(arguments or "")
                        problems = faults(parsed, tools[name])
                    except (ValueError, RecursionError) as error:
                        problems = [f"$: {error}"]
                    status = "invalid arguments" if problems else "no result" if not answered else "linked"
                    if call is not None and depth is None:
                        status = "cycle"
                message = {"call": {"id": call, "name": name, "arguments": arguments if parsed is None else parsed}, "result": content}
                out.append((status, problems, canonical(message)))
            frame["status"], frame["problems"], frame["message"] = zip(*out, strict=True) if out else ((), (), ())
            yield frame[["conv_id", "call_id", "depth", "status", "problems", "message"]]

    schema = (
        f"conv_id {type_of(calls, 'conv_id')}, call_id {type_of(calls, 'call_id')}, depth bigint, "
        "status string, problems array<string>, message string"
    )
    return linked.mapInPandas(format_rows, schema)
