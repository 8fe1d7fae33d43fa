"""Links tool calls with their results in chats and writes each message as canonical JSON.

``messages`` has conv_id, turn, role, text, call_id, tool and arguments (JSON text): a call has
a tool, a result has the role ``tool`` and its call's call_id. ``tools`` lists each tool's
parameters: tool, name, type (``string``, ``integer``, ``number``, ``boolean``, ``array``,
``object``) and required.

Calls and results are joined by conversation and identifier. Order is topological: a result
never stands before its call, so one logged too early moves to right behind it; all else keeps
its turn. The order is a sort key on each row, (at_turn, after_call, turn), so a conversation
that fills a third of the table is never gathered. Canonical JSON has sorted keys at every
depth, no white space and no NULL fields.

Defined cases: of calls with one identifier the earliest counts; repeated results link to the
same call. ``status`` is ``linked``, ``unanswered`` (a call), ``orphan`` (a result), or NULL for
plain messages. ``valid`` is NULL for all but calls, and false for unknown tools, arguments that
aren't a JSON object, missing or unknown names and wrong types. Messages without a
conversation or identifier link to nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: For each parameter type what Spark calls its JSON values.
TYPES = {"string": "STRING", "integer": "BIGINT", "number": "BIGINT|DOUBLE|DECIMAL.*", "boolean": "BOOLEAN", "array": "ARRAY.*", "object": "OBJECT.*"}


def _valid(arguments: Column, parameters: Column) -> Column:
    def fits(p: Column) -> Column:
        kind = F.schema_of_variant(F.element_at(arguments, p["name"]))
        right = F.lit(False)
        for name, pattern in TYPES.items():
            right = right | ((p["type"] == name) & F.rlike(kind, F.lit(f"^({pattern})$")))
        return F.when(F.map_contains_key(arguments, p["name"]), F.coalesce(right, F.lit(False))).otherwise(~p["required"])

    known = F.transform(parameters, lambda p: p["name"])
    return F.coalesce(F.forall(parameters, fits) & (F.size(F.array_except(F.map_keys(arguments), known)) == 0), F.lit(False))


def format_tool_chats(messages: DataFrame, tools: DataFrame) -> DataFrame:
    """``messages`` in rows of conv_id, at_turn, after_call, turn, role, call_id, status, valid and json."""
    is_result = F.coalesce(F.col("role") == "tool", F.lit(False))
    is_call = F.col("tool").isNotNull() & ~is_result
    linkable = F.col("conv_id").isNotNull() & F.col("call_id").isNotNull()
    links = (messages.filter(linkable & (is_call | is_result)).groupBy("conv_id", "call_id")
             .agg(F.min(F.when(is_call, F.col("turn"))).alias("call_turn"), F.max(is_call).alias("called"), F.max(is_result).alias("answered")))
    parameters = tools.groupBy("tool").agg(F.collect_list(F.struct(
        "name", "type", F.coalesce("required", F.lit(False)).alias("required"))).alias("parameters"))

    plain = messages.filter(~(linkable & (is_call | is_result))).select(
        "*", F.lit(None).cast(messages.schema["turn"].dataType).alias("call_turn"), F.lit(False).alias("called"), F.lit(False).alias("answered"))
    linked = messages.filter(linkable & (is_call | is_result)).join(links, ["conv_id", "call_id"])
    rows = plain.unionByName(linked).join(parameters, "tool", "left")

    late = is_result & F.coalesce(F.col("call_turn") >= F.col("turn"), F.lit(False))
    status = (F.when(is_call, F.when(F.col("answered"), "linked").otherwise("unanswered"))
              .when(is_result, F.when(F.col("called"), "linked").otherwise("orphan")))
    parsed = F.from_json("arguments", "map<string,variant>")
    body = F.to_json(F.struct(F.try_parse_json("arguments").alias("arguments"), "call_id", F.col("text").alias("content"), "role", "tool"))
    return rows.select("conv_id", F.when(late, F.col("call_turn")).otherwise(F.col("turn")).alias("at_turn"), late.alias("after_call"), "turn", "role",
                       "call_id", status.alias("status"), F.when(is_call, _valid(parsed, F.col("parameters"))).alias("valid"), body.alias("json"))
