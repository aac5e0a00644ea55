"""Detect structural faults in conversations and repair them at minimum cost.

Conversations are repaired in *blocks* of bounded size. Nearly all fit in one block and need one
shuffle. A longer conversation is never materialized in a single task: its rows are numbered by
range partition, and its duplicates are found by aggregation. Each block is then reduced to shortcut
edges (``compute_shortcuts``), a search over those gives the block's entry and exit states on the
optimal path, and the block is repaired independently. The result is identical to that of a single
search over the whole conversation (``edit_paths``).
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from hashlib import sha256
from itertools import groupby, pairwise

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from addrecon.llm import edit_paths
from addrecon.llm.edit_paths import DELETE, END, INSERT, KEEP, START, Edge, EditCosts
from addrecon.llm.prefix_sums import with_group_prefix_sums
from addrecon.llm.runtime import call_arrow_udf, stage, to_utf8, with_struct_fields
from addrecon.operators.skew import broadcast_if_small, join_summary

#: Maximum rows per block. A row counts as one extra row for every ``ROW_BYTES`` of its text.
BLOCK_ROWS = 1024
ROW_BYTES = 4096

WHITE_SPACE = b" \t\n\v\f\r"
SENTENCE_TERMINATORS = (b".", b"!", b"?")

#: Allowed transitions between consecutive roles, as pairs of initials.
VALID_ROLE_PAIRS = (b"su", b"ua", b"au")

#: Metrics reported per conversation, each summed over its blocks.
COUNT_COLUMNS = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")

_EDGES_SCHEMA = "array<struct<source: int, target: int, cost: long, digits: string>>"
_BLOCK_ENDPOINTS_SCHEMA = "array<struct<block: long, source: int, target: int>>"
_REPAIR_SCHEMA = (
    f"struct<{', '.join(f'{name}: long' for name in COUNT_COLUMNS)}, audit: string,"
    " turns: array<struct<role: binary, text: binary>>>"
)
_BLOCK_KEY = ["conversation", "block"]


@dataclass(frozen=True)
class RepairResult:
    """Repaired single-block conversations (``whole``) and any long ones' staged ``pieces``."""

    whole: DataFrame
    pieces: DataFrame | None

    def turns(self) -> DataFrame:
        """Return the repaired turns as ``conv_id``, zero-based ``turn``, ``role`` and ``text``."""
        blocks = self.whole.selectExpr("conversation", "turns", "0L AS first")
        if self.pieces is not None:
            sizes = self.pieces.select(*_BLOCK_KEY, F.size("turns").alias("first"))
            offsets = with_group_prefix_sums(
                sizes, "conversation", ["block"], first="first"
            )
            blocks = blocks.union(
                self.pieces.join(offsets, _BLOCK_KEY).select(*blocks.columns)
            )
        return blocks.select("conversation", "first", F.posexplode("turns")).selectExpr(
            "conversation.conv_id",
            "first + pos AS turn",
            "string(col.role) AS role",
            "string(col.text) AS text",
        )

    def report(self) -> DataFrame:
        """Return the ``COUNT_COLUMNS``, ``audit`` and ``repaired_sha256`` of each ``conv_id``.

        The digest covers the repaired turns as ``role:text`` lines. SHA-256 cannot be parallelized,
        so the blocks of a long conversation are streamed through a single task in order.
        """
        lines_expr = (
            "transform(turns, turn -> string(turn.role) || ':' || string(turn.text))"
        )
        transcript = F.when(
            F.size("turns") > 0, F.array_join(F.expr(lines_expr), "\n")
        ).cast("binary")
        digest = F.sha2(F.coalesce(transcript, F.lit(b"")), 256).alias(
            "repaired_sha256"
        )
        report = self.whole.select(
            "conversation.conv_id", *COUNT_COLUMNS, "audit", digest
        )
        if self.pieces is None:
            return report
        sorted_blocks = (
            self.pieces.withColumn("turns", transcript)
            .repartition("conversation")
            .sortWithinPartitions(*_BLOCK_KEY)
        )
        schema = report.schema.toNullable()
        merge_blocks = partial(_merge_repaired_blocks, row_type=to_arrow_type(schema))
        return report.union(sorted_blocks.mapInArrow(merge_blocks, schema))


def repair_conversations(
    turns: DataFrame, costs: EditCosts = EditCosts(), block_rows: int = BLOCK_ROWS
) -> RepairResult:
    """Repair conversations given as rows of ``conv_id``, ``turn``, ``role`` and ``text``.

    Each row has at most one fault, in this order of precedence: ``blank`` if it contains only
    whitespace, ``duplicate`` if an earlier row has the same role and text, and ``truncated`` if it
    lacks a sentence terminator. Blank and duplicate rows are always deleted. ``gaps`` counts
    skipped turn numbers, and ``illegal`` counts invalid role transitions between adjacent rows.
    Roles are identified by their initial. The ``audit`` has one letter per edit: Delete, Insert an
    empty turn, Keep, or Rerole. Ties on cost go to the lexicographically smallest audit.

    A null role or text is treated as empty, and null is a valid ``conv_id``. Rows with a null turn
    number sort first, and rows with equal turn numbers are ordered by role and text. Identical rows
    count as duplicates. Other columns are ignored, and empty input gives empty output.
    ``block_rows`` does not affect the result.
    """
    if block_rows < 2:
        raise ValueError("a block needs room for at least two rows")
    rows = turns.select(
        F.struct("conv_id").alias("conversation"),
        F.col("turn").cast("long"),
        to_utf8("role").alias("role"),
        to_utf8().alias("text"),
    ).withColumn(
        "load", F.expr(f"least(1 + length(text) DIV {ROW_BYTES}, {block_rows})")
    )
    long_convs = rows.groupBy("conversation").agg(F.sum("load").alias("total"))
    long_convs = stage(
        long_convs.where(F.col("total") > block_rows), "long_conversations"
    )
    (max_load,) = long_convs.agg(F.max("total")).first()
    if max_load is None:
        return RepairResult(_apply_repairs(_to_single_blocks(rows), costs), None)
    long_convs = broadcast_if_small(long_convs)
    blocks = _split_into_blocks(rows.join(long_convs, "conversation"), block_rows)
    edges = _map_values(
        partial(_compute_block_shortcuts, costs=costs),
        _EDGES_SCHEMA,
        F.struct("rows", "closes"),
    )
    layers = blocks.select(*_BLOCK_KEY, edges.alias("edges"))
    resolved_blocks = blocks.join(
        _resolve_block_endpoints(layers, max_load // block_rows + 1, block_rows),
        _BLOCK_KEY,
    )
    return RepairResult(
        _apply_repairs(
            _to_single_blocks(rows.join(long_convs, "conversation", "left_anti")), costs
        ),
        stage(_apply_repairs(resolved_blocks, costs), "repaired_pieces"),
    )


def _to_single_blocks(rows: DataFrame) -> DataFrame:
    """Aggregate each conversation into a single block. Each must be known to fit in one."""
    sorted_rows_expr = (
        "sort_array(collect_list(struct(turn, role, text, false AS seen))) AS rows"
    )
    endpoints = (f"{START} AS source", f"{END} AS target")
    return (
        rows.groupBy("conversation")
        .agg(F.expr(sorted_rows_expr))
        .selectExpr(
            "*",
            "0L AS block",
            "slice(rows, 1, 0) AS before",
            "true AS closes",
            *endpoints,
        )
    )


def _split_into_blocks(rows: DataFrame, block_rows: int) -> DataFrame:
    """Split long conversations into staged blocks, numbered consecutively from 0.

    Each block has its ``rows``, the preceding row (if any) in ``before``, and a ``closes`` flag
    marking the last block. A row is ``seen`` if an earlier row in any block has its role and text.
    """
    rows = stage(rows.withColumn("row", F.monotonically_increasing_id()), "long_turns")
    rows = with_group_prefix_sums(
        rows, "conversation", ["turn", "role", "text", "row"], at="load"
    )
    dedup_key = ["conversation", "role", "content"]
    rows = rows.withColumn("content", F.unhex(F.sha2("text", 256)))
    first_occurrences = rows.groupBy(*dedup_key).agg(F.min("at").alias("first"))
    # A row's load is capped at the block size, so the next row starts in this block or the next.
    row_block = f"at DIV {block_rows}"
    next_row_block = f"(at + load) DIV {block_rows}"
    exploded = join_summary(rows, first_occurrences, dedup_key).selectExpr(
        "conversation",
        "struct(turn, role, text, at > first AS seen) AS row",
        "at + load = total AS is_last",
        f"posexplode(sequence({row_block}, IF(at + load = total, {row_block}, {next_row_block}))) AS (ahead, block)",
    )
    blocks = exploded.groupBy(*_BLOCK_KEY).agg(
        F.expr("sort_array(collect_list(row) FILTER (WHERE ahead = 0)) AS rows"),
        F.expr("collect_list(row) FILTER (WHERE ahead = 1) AS before"),
        F.expr("bool_or(is_last) AS closes"),
    )
    return stage(blocks, "conversation_blocks")


def _resolve_block_endpoints(
    layers: DataFrame, max_blocks: int, fan_in: int
) -> DataFrame:
    """Compute each block's ``source`` and ``target`` state from the ``edges`` of all blocks.

    If there are too many blocks for one search, runs of blocks are recursively reduced to shortcuts.
    """
    runs = layers.groupBy(
        "conversation", F.expr(f"block DIV {fan_in}").alias("run")
    ).agg(F.expr("sort_array(collect_list(struct(block, edges))) AS members"))
    runs = stage(runs.withColumnRenamed("run", "block"), "block_runs")
    if max_blocks <= fan_in:
        runs = runs.withColumns({"source": F.lit(START), "target": F.lit(END)})
    else:
        edges = _map_values(
            _compute_run_shortcuts, _EDGES_SCHEMA, F.struct("members")
        ).alias("edges")
        runs = runs.join(
            _resolve_block_endpoints(
                runs.select(*_BLOCK_KEY, edges), -(-max_blocks // fan_in), fan_in
            ),
            _BLOCK_KEY,
        )
    endpoints = _map_values(
        _resolve_run_endpoints,
        _BLOCK_ENDPOINTS_SCHEMA,
        F.struct("members", "source", "target"),
    )
    return runs.withColumn("members", endpoints).select(
        "conversation", F.inline("members")
    )


def _apply_repairs(blocks: DataFrame, costs: EditCosts) -> DataFrame:
    block = F.struct("rows", "before", "closes", "source", "target")
    repair = _map_values(partial(_repair_block, costs=costs), _REPAIR_SCHEMA, block)
    return with_struct_fields(blocks, repair).select(
        *_BLOCK_KEY, *COUNT_COLUMNS, "audit", "turns"
    )


def _map_values(
    function: Callable[[dict], object], result_schema: str, column: Column
) -> Column:
    result_type = to_arrow_type(DataType.fromDDL(result_schema))

    def kernel(arrays: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return (
            pa.array(map(function, array.to_pylist()), result_type) for array in arrays
        )

    return call_arrow_udf(kernel, result_schema, column)


def _detect_faults(rows: list[dict]) -> Iterator[str | None]:
    seen_keys = set()
    for row in rows:
        dedup_key = (row["role"], row["text"])
        trimmed = row["text"].rstrip(WHITE_SPACE)
        if not trimmed:
            yield "blank"
        elif row["seen"] or dedup_key in seen_keys:
            yield "duplicate"
        else:
            yield None if trimmed.endswith(SENTENCE_TERMINATORS) else "truncated"
        seen_keys.add(dedup_key)


def _build_edge_layers(
    block: dict, faults: list[str | None], costs: EditCosts
) -> list[tuple[Edge, ...]]:
    layers = [
        edit_paths.row_edges(
            row["role"][:1],
            fault in ("blank", "duplicate"),
            fault == "truncated",
            costs,
        )
        for row, fault in zip(block["rows"], faults)
    ]
    return [*layers, edit_paths.closing_edges(costs)] if block["closes"] else layers


def _compute_block_shortcuts(block: dict, costs: EditCosts) -> list[Edge]:
    return edit_paths.compute_shortcuts(
        _build_edge_layers(block, list(_detect_faults(block["rows"])), costs)
    )


def _get_member_layers(run: dict) -> list[list[Edge]]:
    return [[Edge(**edge) for edge in member["edges"]] for member in run["members"]]


def _compute_run_shortcuts(run: dict) -> list[Edge]:
    return edit_paths.compute_shortcuts(_get_member_layers(run))


def _resolve_run_endpoints(run: dict) -> list[tuple[int, int, int]]:
    edges = edit_paths.trace_path_edges(
        _get_member_layers(run), run["source"], run["target"]
    )
    return [(member["block"], *edge[:2]) for member, edge in zip(run["members"], edges)]


def _repair_block(block: dict, costs: EditCosts) -> dict:
    faults = list(_detect_faults(block["rows"]))
    path = edit_paths.find_shortest_path(
        _build_edge_layers(block, faults, costs), block["source"], block["target"]
    )
    counts = Counter(faults, cost=path.cost)
    for prev_row, row in pairwise(block["before"] + block["rows"]):
        counts["illegal"] += (
            prev_row["role"][:1] + row["role"][:1] not in VALID_ROLE_PAIRS
        )
        if prev_row["turn"] is not None:
            counts["gaps"] += max(row["turn"] - prev_row["turn"] - 1, 0)
    return {
        **{name: counts[name] for name in COUNT_COLUMNS},
        "audit": path.digits.translate(edit_paths.LETTERS),
        "turns": list(_apply_edits(block["rows"], path)),
    }


def _apply_edits(rows: list[dict], path: Edge) -> Iterator[tuple[bytes, bytes]]:
    row_iter, state = iter(rows), path.source
    for edit in path.digits:
        row = {"text": b""} if edit == INSERT else next(row_iter)
        if edit != DELETE:
            role = row["role"] if edit == KEEP else edit_paths.expected_role(state)
            state = edit_paths.NEXT_STATE[state, role[:1]]
            yield role, row["text"]


def _merge_repaired_blocks(
    batches: Iterator[pa.RecordBatch], row_type: pa.StructType
) -> Iterator[pa.RecordBatch]:
    """Merge sorted blocks, with ``turns`` as text lines, into one report row per conversation."""
    blocks = (block for batch in batches for block in batch.to_pylist())
    for conversation, conv_blocks in groupby(
        blocks, lambda block: block["conversation"]
    ):
        counts = Counter()
        audits = []
        digest = sha256()
        separator = b""
        for block in conv_blocks:
            counts.update({name: block[name] for name in COUNT_COLUMNS})
            audits.append(block["audit"])
            if block["turns"] is not None:
                digest.update(separator + block["turns"])
                separator = b"\n"
        text_fields = {"audit": "".join(audits), "repaired_sha256": digest.hexdigest()}
        yield pa.RecordBatch.from_pylist(
            [{**conversation, **counts, **text_fields}], pa.schema(row_type)
        )
