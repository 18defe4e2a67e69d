"""Formatting chats that call tools, with DataFrame functions only.

``turns`` has the columns ``conv_id``, ``turn``, ``role`` and ``text``.  An assistant's turn may be a JSON object with
``tool_calls``: a list of objects with ``id``, ``name``, ``arguments`` and, where a call needs the result of another, that
call's id as ``after``.  A turn of the role ``tool`` is a JSON object with ``tool_call_id`` and ``content``.  ``tools`` has a
row for each parameter of each tool: ``name``, ``parameter``, ``type`` (as in JSON Schema) and ``required``.

A result belongs to the latest call of its conversation and id that isn't later than it, so later turns may use an id again.
``after`` means the latest such call too, or else the next one.  A call's ``level`` is the number of calls that must be
answered before it, one after another, so that sorting by ``turn``, ``level`` and ``call_id`` puts every call of a turn behind
those it needs.  The ``status`` of a call is

* ``repeated``: a later call of the same turn has its id, and gets the results,
* ``circular``: it waits for itself, directly or over others (its level is null),
* ``invalid``: ``problems`` lists what its arguments lack or have wrong, that nobody knows the tool, or that the call has no id,
* ``unanswered``, or ``answered``.

A call's first result is part of its message.  Every further one is a row of its own and ``repeated``; a result without a call
is ``orphaned``.  All other turns are ``text``, also those whose JSON can't be read.  Each row has its
``message`` as JSON without white space and with sorted keys.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rentscope.llm.tables import stored

#: How the types of JSON values begin, by their name in schemas.
TYPES = {"string": "STRING", "integer": "BIGINT", "number": "(BIGINT|DOUBLE|DECIMAL)", "boolean": "BOOLEAN",
         "array": "ARRAY", "object": "OBJECT"}


def canonical(json: Column) -> Column:
    """JSON text with sorted keys and no white space; null if it can't be read."""
    return F.to_json(F.try_parse_json(json))


def _problems(arguments: Column, parameters: Column) -> Column:
    """What is wrong with the arguments (JSON text) of a call."""
    given = F.try_variant_get(F.try_parse_json(arguments), "$", "map<string,variant>")
    pattern = F.create_map(*[F.lit(x) for pair in TYPES.items() for x in pair])

    def wrong(p: Column) -> Column:
        kind = F.schema_of_variant(F.try_element_at(given, p["parameter"]))
        missing = ~F.coalesce(F.map_contains_key(given, p["parameter"]), F.lit(False))
        return F.when(missing, F.when(p["required"], F.concat(F.lit("missing "), p["parameter"]))) \
            .when(~F.regexp_like(kind, F.concat(F.lit("^"), F.try_element_at(pattern, p["type"]))), F.concat(F.lit("mistyped "), p["parameter"]))

    named = F.transform(parameters, lambda p: p["parameter"])
    unknown = F.transform(F.array_except(F.map_keys(given), named), lambda k: F.concat(F.lit("unknown "), k))
    found = F.array_sort(F.concat(F.filter(F.transform(parameters, wrong), lambda x: x.isNotNull()), unknown))
    return F.when(parameters.isNull(), F.array(F.lit("unknown tool"))).when(given.isNull(), F.array(F.lit("arguments are no object"))).otherwise(found)


def _levels(calls: DataFrame) -> DataFrame:
    """``row`` and ``level`` of the calls that wait for others; null levels are circular.

    Every round doubles the distance over which each call has looked back."""
    calls = calls.where("conv_id is not null")
    ids = calls.where("call_id is not null").select("conv_id", F.col("call_id").alias("id"), "turn", "place", F.col("row").alias("target"), F.lit(None).cast("long").alias("row"))
    asking = calls.where("after is not null").select("conv_id", F.col("after").alias("id"), "turn", "place", F.lit(None).cast("long").alias("target"), "row")
    by_turn = Window.partitionBy("conv_id", "id").orderBy("turn", F.col("row").isNotNull(), "place", "target", "row")
    latest = F.last("target", True).over(by_turn.rowsBetween(Window.unboundedPreceding, 0))
    following = F.first("target", True).over(by_turn.rowsBetween(0, Window.unboundedFollowing))
    waiting = stored(ids.union(asking).select("row", F.coalesce(latest, following).alias("after"), F.lit(1).cast("long").alias("level"))
                     .where("row is not null and after is not null"), "tool-calls")
    reach, total = 1, waiting.count()
    while reach <= total and waiting.where("after is not null").limit(1).count():
        earlier = waiting.select(F.col("row").alias("after"), F.col("after").alias("before"), F.col("level").alias("more"))
        waiting = stored(waiting.join(earlier, "after", "left").select(
            "row", F.col("before").alias("after"), (F.col("level") + F.coalesce("more", F.lit(0))).alias("level")), "tool-calls")
        reach *= 2
    return waiting.select("row", F.when(F.col("after").isNull(), F.col("level")).alias("level"), F.lit(True).alias("waits"))


def format_chats(turns: DataFrame, tools: DataFrame) -> DataFrame:
    """One row per call, further or orphaned result and other turn: ``conv_id``, ``turn``, ``level``, ``call_id``, ``status``,
    ``problems`` and ``message``.  A null conversation or id is joined with nothing."""
    read = turns.select("conv_id", "turn", "role", "text", F.when(F.col("role").isin("assistant", "tool"), F.try_parse_json("text")).alias("json"))
    part = lambda path, kind: F.try_variant_get("json", path, kind)
    read = read.withColumn("calls", F.when(F.col("role") == "assistant", part("$.tool_calls", "array<variant>"))) \
        .withColumn("answers", F.when(F.col("role") == "tool", part("$.tool_call_id", "string")))
    texts = read.where("calls is null and answers is null").select(
        "conv_id", "turn", F.lit(0).cast("long").alias("level"), F.lit(None).cast("string").alias("call_id"), F.lit("text").alias("status"),
        F.array().cast("array<string>").alias("problems"), F.to_json(F.struct(F.col("text").alias("content"), "role")).alias("message"))
    of = lambda path: F.try_variant_get("call", path, "string")
    none = F.lit(None).cast("string")
    calls = read.select("conv_id", "turn", F.posexplode("calls").alias("place", "call")).select(
        "conv_id", "turn", "place", F.lit(False).alias("is_result"), of("$.id").alias("call_id"), of("$.name").alias("name"), of("$.after").alias("after"),
        F.to_json(F.try_variant_get("call", "$.arguments", "variant")).alias("arguments"), none.alias("content"))
    results = read.where("answers is not null").select(
        "conv_id", "turn", F.lit(0).alias("place"), F.lit(True).alias("is_result"), F.col("answers").alias("call_id"), none.alias("name"), none.alias("after"),
        none.alias("arguments"), F.to_json(part("$.content", "variant")).alias("content"))
    events = stored(calls.union(results).withColumn("row", F.monotonically_increasing_id()), "tool-calls")
    # What lacks a conversation or an id stands alone.
    alone = F.when(F.col("conv_id").isNull() | F.col("call_id").isNull(), F.col("row"))
    in_order = Window.partitionBy("conv_id", "call_id", "alone").orderBy("turn", "is_result", "place", "arguments", "content", "row")
    replaced = ~F.col("is_result") & ~F.lead("is_result").over(in_order) & F.lead("turn").over(in_order).eqNullSafe(F.col("turn"))
    linked = events.withColumn("alone", alone).select(
        "*", F.lag("is_result").over(in_order).alias("behind_result"),
        F.coalesce(F.max(~F.col("is_result")).over(in_order.rowsBetween(Window.unboundedPreceding, 0)), F.lit(False)).alias("called"),
        F.coalesce(F.lead("is_result").over(in_order), F.lit(False)).alias("answered"), F.lead("content").over(in_order).alias("answer"),
        F.coalesce(replaced, F.lit(False)).alias("replaced")) \
        .where("not is_result or behind_result is null or behind_result")
    schemas = tools.groupBy("name").agg(F.array_sort(F.collect_set(F.struct("parameter", "type", "required"))).alias("parameters"))
    own = F.when(F.col("call_id").isNull(), F.array(F.lit("no id"))).otherwise(F.array().cast("array<string>"))
    checked = linked.join(schemas, "name", "left").join(_levels(events.where("not is_result")), "row", "left").withColumn(
        "problems", F.when(~F.col("is_result"), F.concat(own, _problems(F.col("arguments"), F.col("parameters")))).otherwise(F.array().cast("array<string>")))
    status = F.when(F.col("is_result"), F.when(F.col("called"), "repeated").otherwise("orphaned")) \
        .when(F.col("replaced"), "repeated").when(F.col("waits") & F.col("level").isNull(), "circular").when(F.size("problems") > 0, "invalid") \
        .when(F.col("answered"), "answered").otherwise("unanswered")
    result = F.when(F.col("is_result"), F.col("content")).when(F.col("answered"), F.col("answer"))
    message = F.to_json(F.struct(F.try_parse_json("arguments").alias("arguments"), F.col("call_id").alias("id"), "name",
                                 F.try_parse_json(result).alias("result")))
    return texts.unionByName(checked.select(
        "conv_id", "turn", F.when(F.col("waits"), F.col("level")).otherwise(0).alias("level"), "call_id", status.alias("status"), "problems", message.alias("message")))
