"""Repairs conversations whose turns are blank, repeated, cut off or out of order."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from contrail.llm.edit_grammar import BLANK, DUPLICATE, FINE, FIRST_SYMBOL, ROLES, TRUNCATED, cheapest_edits, turn_edits
from contrail.session import write_scratch

BLOCK_TURNS = 4096
SPACES = " \t\n\x0b\f\r"
ORDER = ["turn", "role", "text"]


def judged_turns(turns: DataFrame) -> DataFrame:
    """Turns with their first ``fault`` and their ``place`` in a block of a conversation.

    Blocks cover 4096 turn numbers, so a very long conversation is spread over many tasks. A turn
    is blank without any character but white space, a duplicate if an earlier turn has its role
    and text, and truncated if it doesn't end in ``.``, ``!`` or ``?``.
    """
    rows = turns.select("conv_id", "turn", *[F.coalesce(c, F.lit(" ")).alias(c) for c in ("role", "text")])
    same = Window.partitionBy("conv_id", "role", "text").orderBy("turn")
    end = F.substring(F.rtrim("text", F.lit(SPACES)), -1, 1)
    fault = (
        F.when(end == "", BLANK)
        .when(F.row_number().over(same) > 1, DUPLICATE)
        .when(~end.isin(".", "!", "?"), TRUNCATED)
        .otherwise(FINE)
    )
    block = F.coalesce(F.expr(f"turn DIV {BLOCK_TURNS}"), F.lit(-(2**63)))
    placed = Window.partitionBy("conv_id", "block").orderBy(*ORDER)
    judged = rows.withColumn("fault", fault).withColumn("block", block)
    return judged.withColumn("place", F.row_number().over(placed)).withColumn("before", F.lag("turn").over(placed))


def _repairs(blocks: pd.Series) -> pd.DataFrame:
    """Edits of whole conversations, given as the symbols of their blocks; equal ones are solved once."""
    shapes = ["".join(b) for b in blocks]
    distinct = sorted(set(shapes))
    solved = {}
    for shape, (cost, audit) in zip(distinct, cheapest_edits(distinct), strict=True):
        roles = [(ord(c) - FIRST_SYMBOL) // 4 for c in shape]
        legal = {(0, 1), (1, 2), (2, 1)}
        solved[shape] = cost, sum(p not in legal for p in zip(roles, roles[1:])), audit, turn_edits(shape, audit)
    rows = []
    for parts, shape in zip(blocks, shapes, strict=True):
        *found, edits = solved[shape]
        at, cut = 0, []
        for part in parts:
            cut.append(edits[at : at + len(part)])
            at += len(part)
        rows.append((*found, cut))
    return pd.DataFrame(rows, columns=["cost", "illegal", "audit", "edits"])


def plan_repairs(judged: DataFrame) -> DataFrame:
    """One row per conversation: its faults, its gaps in turn numbers and its cheapest repair."""
    kind = F.instr(F.lit(ROLES), F.substring("role", 1, 1))
    kind = F.when((kind == 0) | (F.col("role") == ""), len(ROLES)).otherwise(kind - 1)
    symbol = F.char(kind * 4 + F.col("fault") + FIRST_SYMBOL)
    faults = {"blank": BLANK, "duplicate": DUPLICATE, "truncated": TRUNCATED}
    blocks = judged.groupBy("conv_id", "block").agg(
        F.array_join(F.sort_array(F.collect_list(F.struct("place", symbol.alias("symbol")))).symbol, "").alias("symbols"),
        F.min("turn").alias("first"),
        F.max("turn").alias("last"),
        F.count_if(F.col("turn").isNotNull() & ~F.col("turn").eqNullSafe(F.col("before"))).alias("turns"),
        *[F.count_if(F.col("fault") == code).alias(name) for name, code in faults.items()],
    )
    whole = blocks.groupBy("conv_id").agg(
        F.sort_array(F.collect_list(F.struct("block", "symbols"))).alias("blocks"),
        F.coalesce(F.max("last") - F.min("first") + 1 - F.sum("turns"), F.lit(0)).alias("gaps"),
        *[F.sum(name).alias(name) for name in faults],
    )
    repair = F.pandas_udf(_repairs, "cost long, illegal long, audit string, edits array<array<string>>")
    return whole.withColumn("repair", repair("blocks.symbols")).select("*", "repair.*").drop("repair")


def repaired_turns(judged: DataFrame, plans: DataFrame) -> DataFrame:
    """The turns of all repaired conversations: ``conv_id, place, role, text``, in order of ``place``."""
    by_block = plans.select("conv_id", F.explode(F.arrays_zip(F.col("blocks.block").alias("block"), "edits")).alias("b"))
    edits = by_block.select("conv_id", "b.block", F.posexplode("b.edits").alias("place", "edits")).withColumn("place", F.col("place") + 1)
    same = [judged[c].eqNullSafe(edits[c]) for c in ("conv_id", "block", "place")]
    steps = judged.join(edits, same).select(
        judged.conv_id, judged.block, judged.place, "role", "text", F.posexplode(F.split("edits", "")).alias("step", "edit")
    )
    edit = F.col("edit")
    role = F.when(F.lower("edit") == "u", "user").when(F.lower("edit") == "a", "assistant").otherwise(F.col("role"))
    return steps.filter(edit.isin(*"KUAua")).select(
        "conv_id",
        F.array("block", F.col("place").cast("long"), F.col("step").cast("long")).alias("place"),
        role.alias("role"),
        F.when(edit.isin("u", "a"), "").otherwise(F.col("text")).alias("text"),
    )


def conversation_hashes(turns: DataFrame) -> DataFrame:
    """SHA-256 of each conversation's ``role:text`` lines, in order of ``place``.

    A hash has to see a text in order, so one task reads each conversation; it holds one batch
    of turns at a time, however long the conversation is.
    """

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, state = None, None

        def rows(found: list[tuple]) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array([x[0] for x in found], pa.int64()), pa.array([x[1] for x in found], pa.string())], ["conv_id", "sha256"])

        for batch in batches:
            found = []
            for conv_id, line in zip(batch.column("conv_id").to_pylist(), batch.column("line").to_pylist(), strict=True):
                if state is None or conv_id != current:
                    if state is not None:
                        found.append((current, state.hexdigest()))
                    current, state = conv_id, hashlib.sha256(line.encode())
                else:
                    state.update(f"\n{line}".encode())
            if found:
                yield rows(found)
        if state is not None:
            yield rows([(current, state.hexdigest())])

    lines = turns.select("conv_id", "place", F.concat("role", F.lit(":"), "text").alias("line"))
    ordered = lines.repartition("conv_id").sortWithinPartitions("conv_id", "place").select("conv_id", "line")
    return ordered.mapInArrow(digest, "conv_id long, sha256 string")


def repair_conversations(turns: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Find the cheapest repair of every conversation and apply it.

    A repaired conversation is an optional system turn followed by pairs of a user and an
    assistant turn, or nothing. Keeping a turn is free, changing its role to user or assistant
    costs 1, deleting it 2 and inserting an empty turn 5; blank turns and duplicates have to be
    deleted, and a truncated turn that stays adds 5.

    ``turns`` has ``conv_id, turn, role, text``; other columns are ignored. A NULL role or text
    counts as one space, NULL turns come first, and equal turns are ordered by role and text.
    Returns one row per conversation (``gaps, blank, duplicate, truncated, illegal, cost, audit``)
    and the repaired turns (``place, role, text``).
    """
    judged, _ = write_scratch(judged_turns(turns), "repair")
    plans, _ = write_scratch(plan_repairs(judged), "repair")
    counts = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]
    return plans.select("conv_id", *[F.col(c).cast("long").alias(c) for c in counts], "audit"), repaired_turns(judged, plans)
