"""Repair conversation structure with minimum-cost edits and record an audit trail.

Each row is encoded as a symbol for its role and defect; texts stay in the JVM. Each task compresses the symbols of
many conversations into one grammar and solves every rule once, for all states of the automaton of valid role orders.

A conversation that exceeds the segment size is split into several segments. Their transfer matrices are multiplied in
a tree reduction and the boundary states are propagated back down, so the repair is still optimal although no task
holds the whole conversation.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from morrow.llm.documents import text_key, text_or_empty
from morrow.llm.kernels.arrays import (
    mark_run_starts,
    to_list_array,
    lengths_to_offsets,
    segment_sums,
)
from morrow.llm.kernels.grammar import Grammar, Transfers
from morrow.llm.kernels.turn_edits import (
    ASSISTANT,
    END,
    OTHER_ROLE,
    ROLES,
    SOUND,
    START,
    STATES,
    SYSTEM,
    TRUNCATED,
    UNUSABLE,
    USER,
    EditCosts,
    TurnEdits,
)
from morrow.llm.ordering import integer_divide
from morrow.llm.salting import join_salted
from morrow.session import broadcast_if_small, checkpoint
from morrow.sources.tables import staging

SEGMENT_ROWS = 512
SYMBOLS_PER_GRAMMAR = 1 << 17
WHITE_SPACE = " \t\n\v\f\r"
STOPS = (".", "!", "?")
ROLE_BY_INITIAL = {"s": SYSTEM, "u": USER, "a": ASSISTANT}
VALID_ROLE_TRANSITIONS = (SYSTEM, USER), (USER, ASSISTANT), (ASSISTANT, USER)
TURN_DEFECTS = ("blank", "duplicate", "truncated")


def repair_segments(
    conversations: DataFrame,
    costs: EditCosts = EditCosts(),
    segment_rows: int = SEGMENT_ROWS,
) -> DataFrame:
    """Repair conversations given as rows of ``conv_id``, ``turn``, ``role`` and ``text``.

    Returns one row per ``conv_id`` and ``segment``, with segment numbers ascending in turn order. Pass the result to
    ``extract_repaired_turns`` for the repaired rows, or to ``build_repair_report`` for one row per conversation.

    A repaired conversation is either empty, or an optional system turn followed by pairs of user and assistant turns.
    Roles are identified by their first letter. Each row is kept (K), relabelled with the expected role (R) or deleted
    (D), and empty turns may be inserted (I). Ties between minimum-cost repairs go to the alphabetically first
    ``audit``. Only a row's first defect counts. A row must be deleted if it is ``blank`` or a ``duplicate`` of an
    earlier row's role and text. It is ``truncated`` if it does not end in a full stop, exclamation mark or question
    mark.

    A null text is blank, a null role is invalid, and rows with a null id form one conversation. Null turns sort first
    and ties are ordered by role and text, so a repeated row is a duplicate. Texts are compared in full. Other columns
    are ignored, and empty input gives empty output. ``segment_rows`` limits task memory and does not affect the repair.
    """
    if segment_rows < 2:
        raise ValueError(f"a segment needs room for two rows, got {segment_rows}")
    rows = _annotate_turns(conversations)
    edits = TurnEdits(costs)
    long_keys = checkpoint(
        rows.groupBy("conv_id")
        .count()
        .filter(F.col("count") > segment_rows)
        .select(_conversation_key())
    )
    if long_keys.isEmpty():
        return _apply_repairs(_build_single_segments(rows), edits)
    long_keys = broadcast_if_small(long_keys)
    keyed_rows = rows.select("*", _conversation_key())
    single_segments = _build_single_segments(
        keyed_rows.join(long_keys, "conversation", "anti")
    )
    split_segments = _split_long_conversations(
        keyed_rows.join(long_keys, "conversation", "semi"), edits, segment_rows
    )
    return _apply_repairs(single_segments.unionByName(split_segments), edits)


def extract_repaired_turns(segments: DataFrame) -> DataFrame:
    """Return the repaired rows: ``conv_id``, zero-based ``turn``, ``role``, ``text`` and a nullable ``source_turn``."""
    segments = checkpoint(segments.select(_conversation_key(), "segment", "repaired"))
    sizes = segments.select("conversation", "segment", F.size("repaired").alias("size"))
    offset = F.sum("size").over(
        Window.partitionBy("conversation").orderBy("segment")
    ) - F.col("size")
    with_offsets = segments.join(
        sizes.withColumn("before", offset), ["conversation", "segment"]
    )
    turns = with_offsets.select(
        "conversation.conv_id", "before", F.posexplode("repaired")
    )
    return turns.select(
        "conv_id", (F.col("before") + F.col("pos")).alias("turn"), "col.*"
    )


def build_repair_report(segments: DataFrame) -> DataFrame:
    """Report each conversation's defect counts, repair ``cost`` and ``audit``, and ``repaired`` turns.

    ``gaps`` counts missing turn numbers between the first and last turn, and ``illegal`` counts invalid role
    transitions between adjacent rows. ``audit`` and ``repaired`` grow with the conversation; drop them, or use
    ``extract_repaired_turns``, if a conversation may be too large for one row.
    """
    window = Window.partitionBy("conv_id").orderBy("segment")
    boundary_gaps = F.greatest(
        F.try_subtract("first_turn", F.lag("last_turn").over(window)) - 1, F.lit(0)
    )
    invalid_boundary = _is_invalid_transition(
        F.lag("last_role").over(window), F.col("first_role")
    ).cast("int")
    adjusted = segments.withColumns(
        {
            "gaps": F.col("gaps") + boundary_gaps,
            "illegal": F.col("illegal") + invalid_boundary,
        }
    )

    def collect_in_segment_order(col_name: str) -> Column:
        return F.sort_array(F.collect_list(F.struct("segment", col_name)))[col_name]

    return adjusted.groupBy("conv_id").agg(
        *(
            F.sum(name).alias(name)
            for name in ("gaps", *TURN_DEFECTS, "illegal", "cost")
        ),
        F.array_join(collect_in_segment_order("audit"), "").alias("audit"),
        F.flatten(collect_in_segment_order("repaired")).alias("repaired"),
    )


def _conversation_key() -> Column:
    """Wrap ``conv_id`` in a struct to get a null-safe join key."""
    return F.struct("conv_id").alias("conversation")


def _annotate_turns(conversations: DataFrame) -> DataFrame:
    """Add each row's role code (``speaker``) and the last non-whitespace character of its text (``ending``)."""
    role_codes = (
        F.when(F.col("role").startswith(initial), role)
        for initial, role in ROLE_BY_INITIAL.items()
    )
    return conversations.select(
        "conv_id",
        F.col("turn").cast("long"),
        "role",
        text_or_empty().alias("text"),
        F.coalesce(*role_codes, F.lit(OTHER_ROLE)).alias("speaker"),
        F.substring(F.rtrim(text_or_empty(), F.lit(WHITE_SPACE)), -1, 1).alias(
            "ending"
        ),
    )


def _collect_ordered_rows(is_known_duplicate: Column) -> Column:
    """Aggregate a segment into a sorted ``rows`` array, flagging known duplicates of a role and text as ``seen``."""
    row = F.struct(
        "turn", "role", "text", is_known_duplicate.alias("seen"), "speaker", "ending"
    )
    return F.sort_array(F.collect_list(row)).alias("rows")


def _build_single_segments(rows: DataFrame) -> DataFrame:
    segments = (
        rows.repartition("conv_id")
        .groupBy("conv_id")
        .agg(_collect_ordered_rows(F.lit(False)))
    )
    return segments.withColumns(
        {"segment": F.lit(0).cast("long"), "entry": F.lit(START), "exit": F.lit(END)}
    )


def _split_long_conversations(
    rows: DataFrame, edits: TurnEdits, segment_rows: int
) -> DataFrame:
    """Split long conversations into segments, each with its entry and exit state in the minimum-cost repair."""

    @F.arrow_udf("array<long>")
    def compute_transfer(symbols: pa.Array) -> pa.Array:
        return _apply_in_chunks(
            lambda chunk: _pack_transfer_matrices(
                _build_symbol_grammar(chunk, edits).wholes()
            ),
            symbols,
        )

    with staging(rows.sparkSession) as stage:
        # The last key is a unique tiebreaker, so that even identical rows spread across range partitions.
        sort_keys = "conv_id", "turn", "role", "text", "copy"
        partitioned = stage(
            rows.withColumn("copy", F.monotonically_increasing_id())
        ).repartitionByRange(*sort_keys)
        index_cols = {
            "place": F.monotonically_increasing_id(),
            "said": F.struct("conv_id", "role", text_key().alias("key")),
        }
        indexed = stage(
            partitioned.sortWithinPartitions(*sort_keys).withColumns(index_cols)
        )
        first_occurrences = stage(
            indexed.groupBy("said").agg(F.min("place").alias("first_place"))
        )
        segment = integer_divide(F.col("place"), segment_rows).alias("segment")
        grouped = join_salted(indexed, first_occurrences, ["said"]).groupBy(
            "conversation", segment
        )
        segments = stage(
            grouped.agg(_collect_ordered_rows(F.col("place") > F.col("first_place")))
        )
        leaves = _with_symbols(segments).select(
            "conversation", "segment", compute_transfer("symbols").alias("transfer")
        )
        with_states = segments.join(
            _compute_boundary_states(stage(leaves), edits, segment_rows, stage),
            ["conversation", "segment"],
        )
        return checkpoint(
            with_states.select(
                "conversation.conv_id", "rows", "segment", "entry", "exit"
            )
        )


def _compute_boundary_states(
    nodes: DataFrame,
    edits: TurnEdits,
    fan_in: int,
    stage: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Compute the ``entry`` and ``exit`` state per ``conversation`` and ``segment`` from the ``transfer`` matrices."""
    if nodes.groupBy("conversation").count().filter("count > 1").isEmpty():
        return nodes.select(
            "conversation",
            "segment",
            F.lit(START).alias("entry"),
            F.lit(END).alias("exit"),
        )

    def compute_child_states(
        children: pa.Array, entries: pa.Array, exits: pa.Array
    ) -> pa.Array:
        grammar = _build_matrix_grammar(children)
        entries = entries.to_numpy()
        states = grammar.states_along(
            entries, edits.exits(grammar.wholes(), entries, exits.to_numpy())
        )
        state_pairs = pa.StructArray.from_arrays(
            [values.astype(np.int32) for values in states], ["entry", "exit"]
        )
        return to_list_array(state_pairs, _list_offsets(children))

    @F.arrow_udf("array<long>")
    def multiply_transfers(children: pa.Array) -> pa.Array:
        return _apply_in_chunks(
            lambda chunk: _pack_transfer_matrices(
                _build_matrix_grammar(chunk).wholes()
            ),
            children,
        )

    @F.arrow_udf("array<struct<entry int, exit int>>")
    def propagate_states(
        children: pa.Array, entries: pa.Array, exits: pa.Array
    ) -> pa.Array:
        return _apply_in_chunks(compute_child_states, children, entries, exits)

    by_parent = nodes.groupBy(
        "conversation", integer_divide(F.col("segment"), fan_in).alias("parent")
    )
    parents = by_parent.agg(
        F.sort_array(F.collect_list(F.struct("segment", "transfer"))).alias("children")
    )
    parents = parents.withColumnRenamed("parent", "segment")
    parents = stage(
        parents.withColumn("transfer", multiply_transfers("children.transfer"))
    )
    with_states = parents.join(
        _compute_boundary_states(parents, edits, max(fan_in, SEGMENT_ROWS), stage),
        ["conversation", "segment"],
    )
    with_states = with_states.withColumn(
        "states", propagate_states("children.transfer", "entry", "exit")
    )
    children = with_states.select(
        "conversation", F.inline(F.arrays_zip("children", "states"))
    )
    return children.select("conversation", "children.segment", "states.*")


def _with_symbols(segments: DataFrame) -> DataFrame:
    """Add the ``faults`` and ``symbols`` arrays, with one element per row of the segment."""

    def detect_defect(row: Column, index: Column) -> Column:
        is_duplicate = row["seen"] | (
            F.array_position("said", F.col("said")[index]) <= index
        )
        defect_checks = row["ending"] == "", is_duplicate, ~row["ending"].isin(*STOPS)
        return F.coalesce(*map(F.when, defect_checks, TURN_DEFECTS))

    def encode_symbol(speaker: Column, defect: Column) -> Column:
        defect_code = (
            F.when(defect.isNull(), SOUND)
            .when(defect == "truncated", TRUNCATED)
            .otherwise(UNUSABLE)
        )
        return speaker + len(ROLES) * defect_code

    with_dedup_keys = segments.withColumn(
        "said", F.arrays_zip("rows.role", "rows.text")
    )
    with_defects = with_dedup_keys.withColumn(
        "faults", F.transform("rows", detect_defect)
    )
    return with_defects.withColumn(
        "symbols", F.zip_with("rows.speaker", "faults", encode_symbol)
    )


def _apply_repairs(segments: DataFrame, edits: TurnEdits) -> DataFrame:
    def plan_chunk(
        symbols: pa.Array, entries: pa.Array, target_exits: pa.Array
    ) -> pa.Array:
        grammar = _build_symbol_grammar(symbols, edits)
        entries = entries.to_numpy()
        target_exits = target_exits.to_numpy()
        exits = edits.exits(grammar.wholes(), entries, target_exits)
        closing_states = np.where(target_exits == END, exits, START)
        costs = (
            grammar.wholes().costs[np.arange(len(symbols)), entries, exits]
            + edits.closing_costs[closing_states]
        )
        transitions = symbols.flatten().to_numpy(), *grammar.states_along(
            entries, exits
        )
        edit_ops, roles, positions, offsets = edits.spell(
            *transitions, _list_offsets(symbols), closing_states
        )
        audits = pa.array(
            [ops.tobytes().decode() for ops in np.split(edit_ops, offsets[1:])[:-1]],
            pa.string(),
        )
        keep_mask = edit_ops != b"D"
        source_indices = pa.array(
            positions[keep_mask], pa.int32(), mask=edit_ops[keep_mask] == b"I"
        )
        turns = pa.StructArray.from_arrays(
            [source_indices, roles[keep_mask]], ["source", "role"]
        )
        turns = to_list_array(
            turns, lengths_to_offsets(segment_sums(keep_mask, offsets))
        )
        return pa.StructArray.from_arrays(
            [costs, audits, turns], ["cost", "audit", "turns"]
        )

    @F.arrow_udf("cost long, audit string, turns array<struct<source int, role int>>")
    def plan_repairs(symbols: pa.Array, entries: pa.Array, exits: pa.Array) -> pa.Array:
        return _apply_in_chunks(plan_chunk, symbols, entries, exits)

    def build_repaired_turn(turn: Column) -> Column:
        row = F.get("rows", turn["source"])
        role = (
            F.when(turn["role"] == USER, "user")
            .when(turn["role"] == ASSISTANT, "assistant")
            .otherwise(row["role"])
        )
        text = F.coalesce(row["text"], F.lit(""))
        return F.struct(
            role.alias("role"), text.alias("text"), row["turn"].alias("source_turn")
        )

    def count_defect(defect: str) -> Column:
        return (F.size("faults") - F.size(F.array_remove("faults", defect))).alias(
            defect
        )

    distinct_turns = F.array_distinct(F.array_compact("rows.turn"))
    speakers = F.col("rows.speaker")
    first_turn = F.array_min("rows.turn")
    last_turn = F.array_max("rows.turn")
    invalid_transitions = F.zip_with(
        speakers, F.slice(speakers, 2, F.size("rows")), _is_invalid_transition
    )
    planned = _with_symbols(segments).withColumn(
        "plan", plan_repairs("symbols", "entry", "exit")
    )
    return planned.select(
        "conv_id",
        "segment",
        first_turn.alias("first_turn"),
        last_turn.alias("last_turn"),
        F.element_at(speakers, 1).alias("first_role"),
        F.element_at(speakers, -1).alias("last_role"),
        F.when(first_turn.isNull(), 0)
        .otherwise(F.try_subtract(last_turn, first_turn) - F.size(distinct_turns) + 1)
        .alias("gaps"),
        *map(count_defect, TURN_DEFECTS),
        F.size(F.array_remove(invalid_transitions, False)).alias("illegal"),
        "plan.cost",
        "plan.audit",
        F.transform("plan.turns", build_repaired_turn).alias("repaired"),
    )


def _is_invalid_transition(speaker: Column, follower: Column) -> Column:
    """Check whether both roles are non-null and ``follower`` is not allowed after ``speaker``."""
    is_valid = (speaker * len(ROLES) + follower).isin(
        [first * len(ROLES) + second for first, second in VALID_ROLE_TRANSITIONS]
    )
    return is_valid.eqNullSafe(False)


def _apply_in_chunks(
    func: Callable[..., pa.Array], list_array: pa.Array, *other_arrays: pa.Array
) -> pa.Array:
    """Apply ``func`` to chunks of rows with about ``SYMBOLS_PER_GRAMMAR`` list elements each."""
    chunk_starts = np.flatnonzero(
        mark_run_starts(_list_offsets(list_array)[:-1] // SYMBOLS_PER_GRAMMAR)
    ).tolist() or [0]
    chunks = map(slice, chunk_starts, [*chunk_starts[1:], len(list_array)])
    return pa.concat_arrays(
        [
            func(*(column[chunk] for column in (list_array, *other_arrays)))
            for chunk in chunks
        ]
    )


def _list_offsets(list_array: pa.Array) -> np.ndarray:
    return lengths_to_offsets(list_array.value_lengths().to_numpy())


def _build_symbol_grammar(symbols: pa.Array, edits: TurnEdits) -> Grammar:
    return Grammar(
        edits.terminals, symbols.flatten().to_numpy(), _list_offsets(symbols)
    )


def _build_matrix_grammar(children: pa.Array) -> Grammar:
    """Build a grammar from lists of matrices encoded by ``_pack_transfer_matrices``, with one terminal per matrix."""
    matrices = (
        children.flatten().flatten().to_numpy().reshape(-1, len(STATES), len(STATES))
    )
    return Grammar(
        Transfers(*np.divmod(matrices, len(STATES))),
        np.arange(len(matrices)),
        _list_offsets(children),
    )


def _pack_transfer_matrices(transfers: Transfers) -> pa.Array:
    """Flatten each matrix into a list of integers, each encoded as ``cost * len(STATES) + rank``."""
    packed = transfers.costs * len(STATES) + transfers.ranks
    return to_list_array(packed.ravel(), np.arange(len(packed) + 1) * len(STATES) ** 2)
