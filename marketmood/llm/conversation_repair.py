"""Detect faults in chat transcripts and repair their turn structure with minimum-cost edits.

Spark sorts the turns, flags their faults and applies the edits; Python only plans the edits, from two characters per
turn. A conversation of typical length is a single *part* and needs one shuffle. A longer one is split into parts of
bounded size. Each part is reduced to its minimum-cost transitions between dialogue states, and a pass over these
small summaries determines the state at every part boundary. The parts are then repaired in parallel, with the same
result as repairing the unsplit conversation.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from functools import cache
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    array_join,
    array_max,
    arrays_zip,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    concat,
    element_at,
    expr,
    get,
    lag,
    lit,
    monotonically_increasing_id,
    posexplode,
    regexp_extract_all,
    right,
    row_number,
    rpad,
    rtrim,
    sha2,
    size,
    sort_array,
    struct,
    transform,
    when,
    zip_with,
)
from pyspark.sql.pandas.types import from_arrow_type

from marketmood.llm.audit_trail import Transition
from marketmood.llm.frames import stored
from marketmood.llm.turn_edits import END, START, EditCosts, RepairPlanner
from marketmood.operators.lookup import join_lookup, estimate_size_bytes
from marketmood.operators.ordering import number_rows
from marketmood.schemas import INT, STRING, require_columns, build_schema

FAULTS = ("blank", "duplicate", "truncated")
PART_TURNS = 2_048

_WHITESPACE = " \t\n\x0b\x0c\r"
_SORT_COLUMNS = ("turn", "role", "text")
_REPAIR_TYPE = pa.struct(
    {
        "cost": pa.int64(),
        "audit": pa.string(),
        "sources": pa.list_(pa.int32()),
        "roles": pa.list_(pa.string()),
    }
)
_TRANSITIONS_TYPE = pa.list_(
    pa.struct(
        {
            "source": pa.int32(),
            "target": pa.int32(),
            "cost": pa.int64(),
            "symbols": pa.list_(pa.int32()),
        }
    )
)


def repair_conversations(
    turns: DataFrame, costs: EditCosts = EditCosts(), part_turns: int = PART_TURNS
) -> DataFrame:
    """Repair rows of ``conv_id``, ``turn``, ``role`` and ``text``, returning one row per conversation and ``part``.

    ``turns`` holds the part's rows, each with its first matching ``fault``: blank, duplicate (same role and text as an
    earlier turn) or truncated (not ending in ``.``, ``!`` or ``?``). ``repaired`` holds the roles and texts after the
    edits, ``audit`` the one-letter edit codes and ``cost`` their total cost. Blank and duplicate turns are always
    deleted, and inserted turns have empty text. Ties on cost are broken by the lexicographically smallest audit.
    ``is_whole`` is true if the conversation has only one part.

    Roles are identified by their first letter. A null role or text is replaced with one space. Null turn numbers sort
    first and ties are ordered by role and text, so a repeated row is a duplicate. Rows with a null ``conv_id`` are
    dropped, as are all other columns. Empty input produces empty output.
    """
    require_columns(turns.columns, ["conv_id", *_SORT_COLUMNS], "The conversations")
    rows = (
        turns.select("conv_id", *_SORT_COLUMNS)
        .where("conv_id IS NOT NULL")
        .fillna(" ", ["role", "text"])
    )
    long_conv_ids = stored(
        rows.groupBy("conv_id").count().where(col("count") > part_turns).drop("count")
    )
    if size_bytes := estimate_size_bytes(long_conv_ids):
        short_convs, long_convs = (
            join_lookup(rows, long_conv_ids, "conv_id", how, size_bytes)
            for how in ("left_anti", "left_semi")
        )
        parts = _build_unsplit_parts(short_convs).unionByName(
            _with_boundary_states(
                _split_long_conversations(long_convs, part_turns), costs
            )
        )
    else:
        parts = _build_unsplit_parts(rows)

    @arrow_udf(from_arrow_type(_REPAIR_TYPE))
    def plan_repairs(*columns: pa.Array) -> pa.Array:
        return pa.array(
            map(
                cache(RepairPlanner(costs).repair),
                *(column.to_pylist() for column in columns),
            ),
            _REPAIR_TYPE,
        )

    def apply_edit(source_index: Column, role: Column) -> Column:
        original = get("turns", source_index)
        return struct(
            coalesce(role, original["role"]).alias("role"),
            coalesce(original["text"], lit("")).alias("text"),
        )

    repaired = zip_with("plan.sources", "plan.roles", apply_edit).alias("repaired")
    planned = parts.withColumn("plan", plan_repairs("shape", "entry", "goal"))
    return planned.select(
        "conv_id", "part", "is_whole", "turns", repaired, "plan.audit", "plan.cost"
    )


def explode_repaired_turns(parts: DataFrame) -> DataFrame:
    """Explode :func:`repair_conversations` output into rows of ``conv_id``, ``turn``, ``role``, ``text`` and ``edit``.

    Turns are numbered consecutively from 0, and ``edit`` is K (kept), R (role changed) or I (inserted). A conversation
    with no remaining turns produces no rows. For a long conversation, only the part sizes are shuffled to one task.
    """
    edits = regexp_extract_all("audit", lit("[^D]"), 0).alias("edit")
    parts = stored(parts.select("conv_id", "part", "is_whole", "repaired", edits))
    unsplit_parts = parts.where("is_whole").withColumn("earlier", lit(0))
    split_parts = parts.where("NOT is_whole")
    part_sizes = split_parts.select("conv_id", "part", size("repaired").alias("size"))
    offset = F.sum("size").over(Window.partitionBy("conv_id").orderBy("part")) - col(
        "size"
    )
    with_offsets = split_parts.join(
        part_sizes.select("conv_id", "part", offset.alias("earlier")),
        ["conv_id", "part"],
    )
    turns = with_offsets.unionByName(unsplit_parts).select(
        "conv_id", "earlier", posexplode(arrays_zip("repaired", "edit"))
    )
    return turns.selectExpr(
        "conv_id", "earlier + pos AS turn", "col.repaired.*", "col.edit"
    )


def summarize_repairs(parts: DataFrame) -> DataFrame:
    """Aggregate :func:`repair_conversations` output per conversation, with fault counts and the full ``audit``.

    ``gaps`` counts the missing turn numbers between the first and last turn, and ``illegal`` the invalid pairs of
    adjacent roles. ``repaired_sha256`` is the hash of the repaired transcript, formatted as one ``role:text`` per line.
    """
    lines = transform(
        "repaired", lambda turn: concat(turn["role"], lit(":"), turn["text"])
    )
    transcripts = parts.withColumn("transcript", array_join(lines, "\n"))
    part_summaries = transcripts.select(
        *("conv_id", "part", "audit", "cost"),
        array_distinct(array_compact("turns.turn")).alias("numbers"),
        transform("turns.role", _first_letter).alias("roles"),
        *(
            expr(f"size(filter(turns, one -> one.fault = '{fault}')) AS {fault}")
            for fault in FAULTS
        ),
        when(col("is_whole"), sha2("transcript", 256)).alias("digest"),
    )

    part_window = Window.partitionBy("conv_id").orderBy("part")
    last_values = {"number": array_max("numbers"), "role": element_at("roles", -1)}
    with_lags = part_summaries.withColumns(
        {
            f"{name}_before": lag(value).over(part_window)
            for name, value in last_values.items()
        }
    )
    new_turn_count_sql = (
        "size(numbers) - int(coalesce(array_min(numbers) = number_before, false))"
    )
    gaps_sql = f"bigint(max(array_max(numbers))) - min(array_min(numbers)) + 1 - sum({new_turn_count_sql})"
    illegal_sql = "filter(roles, (role, i) -> (IF(i = 0, role_before, roles[i - 1]) || role) NOT IN ('su', 'ua', 'au'))"
    totals = with_lags.groupBy("conv_id").agg(
        expr(f"coalesce({gaps_sql}, 0) AS gaps"),
        *(F.sum(fault).alias(fault) for fault in FAULTS),
        expr(f"sum(size({illegal_sql})) AS illegal"),
        F.sum("cost").alias("cost"),
        array_join(
            sort_array(collect_list(struct("part", "audit")))["audit"], ""
        ).alias("audit"),
        F.max("digest").alias("digest"),
    )
    with_digests = totals.join(
        _compute_streaming_digests(transcripts.where("NOT is_whole")), "conv_id", "left"
    )
    return with_digests.withColumn(
        "repaired_sha256", coalesce("digest", "streamed")
    ).drop("digest", "streamed")


def _first_letter(word: Column) -> Column:
    return rpad(coalesce(word, lit("")), 1, "-")


def _aggregate_parts(rows: DataFrame) -> DataFrame:
    """Aggregate rows into each part's ``turns`` and ``shape``. The ``seen`` column flags a repeated role and text."""
    last_char = right(rtrim("text", lit(_WHITESPACE)), lit(1))
    fault = (
        when(last_char == "", "blank")
        .when(col("seen"), "duplicate")
        .when(~last_char.isin(*".!?"), "truncated")
    )
    turns = sort_array(
        collect_list(struct(*_SORT_COLUMNS, "seen", fault.alias("fault")))
    )
    parts = rows.groupBy("conv_id", "part").agg(
        transform(turns, lambda turn: turn.dropFields("seen")).alias("turns")
    )
    turn_codes = transform(
        "turns",
        lambda turn: concat(_first_letter(turn["role"]), _first_letter(turn["fault"])),
    )
    return parts.withColumn("shape", array_join(turn_codes, ""))


def _build_unsplit_parts(rows: DataFrame) -> DataFrame:
    is_duplicate = (
        row_number().over(Window.partitionBy("conv_id", "role", "text").orderBy("turn"))
        > 1
    )
    parts = _aggregate_parts(
        rows.repartition("conv_id").withColumns(
            {"seen": is_duplicate, "part": lit(0).cast("long")}
        )
    )
    return parts.withColumns(
        {"entry": lit(START), "goal": lit(END), "is_whole": lit(True)}
    )


def _split_long_conversations(rows: DataFrame, part_turns: int) -> DataFrame:
    """Split long conversations into parts. A range-partitioned sort spreads even identical rows across tasks."""
    with_row_ids = stored(rows.withColumn("copy", monotonically_increasing_id()))
    numbered = number_rows(with_row_ids, ["conv_id", *_SORT_COLUMNS, "copy"]).rows
    first_occurrences = numbered.groupBy("conv_id", "role", sha2("text", 256)).agg(
        F.min("position").alias("first")
    )
    flagged = numbered.join(
        first_occurrences.select("first"), col("position") == col("first"), "left"
    )
    return stored(
        _aggregate_parts(
            flagged.selectExpr(
                "*", "first IS NULL AS seen", f"position DIV {part_turns} AS part"
            )
        )
    )


def _with_boundary_states(parts: DataFrame, costs: EditCosts) -> DataFrame:
    """Add each part's entry and exit states in the optimal repair of the whole conversation."""

    @arrow_udf(from_arrow_type(_TRANSITIONS_TYPE))
    def compute_transitions(shapes: pa.Array) -> pa.Array:
        return pa.array(
            map(cache(RepairPlanner(costs).crossings), shapes.to_pylist()),
            _TRANSITIONS_TYPE,
        )

    def resolve_boundary_states(summaries: pa.Table) -> pa.Table:
        summaries = summaries.sort_by("part")
        steps = [
            (Transition(**transition.as_py()) for transition in transitions)
            for transitions in summaries["moves"]
        ]
        states = pa.array(RepairPlanner(costs).borders(steps), pa.int32())
        return (
            summaries.drop_columns("moves")
            .append_column("entry", states[:-1])
            .append_column("goal", states[1:])
        )

    summaries = parts.select(
        "conv_id", "part", compute_transitions("shape").alias("moves")
    )
    boundary_states = summaries.groupBy("conv_id").applyInArrow(
        resolve_boundary_states, build_schema(summaries.schema[:2], entry=INT, goal=INT)
    )
    return parts.join(stored(boundary_states), ["conv_id", "part"]).withColumn(
        "is_whole", lit(False)
    )


def _compute_streaming_digests(transcripts: DataFrame) -> DataFrame:
    """Compute the SHA-256 digest of each long conversation incrementally.

    SHA-256 cannot be parallelized, so a conversation's parts are streamed through one task, one part at a time.
    """

    def hash_conversations(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        rows = (
            row
            for batch in batches
            for row in zip(batch["conv_id"], batch["transcript"], strict=True)
        )
        for conv_id, parts in groupby(rows, itemgetter(0)):
            hasher = hashlib.sha256()
            for index, text in enumerate(
                filter(None, (text.as_py() for _, text in parts))
            ):
                hasher.update((f"\n{text}" if index else text).encode())
            yield pa.record_batch(
                {"conv_id": pa.repeat(conv_id, 1), "streamed": [hasher.hexdigest()]}
            )

    rows = transcripts.select("conv_id", "part", "transcript")
    sorted_parts = rows.repartition("conv_id").sortWithinPartitions("conv_id", "part")
    return sorted_parts.mapInArrow(
        hash_conversations, build_schema(rows.schema[:1], streamed=STRING)
    )
