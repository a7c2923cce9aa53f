"""Resolve an adjacency-list geography to its roots, distributed.

Each area points to its parent; ``parentId = 0`` marks a root, whose name is
the country. Resolution uses pointer doubling: every unresolved node keeps a
pointer to an ancestor and the number of steps to it, and each round joins
the node to its pointer's state, either inheriting a final answer (root,
depth, country, or the reason the chain is broken) or jumping to the
pointer's own pointer. Chains of depth ``d`` resolve in about ``log2(d)``
rounds, each one shuffle join, whatever the depth distribution.

A round that finalises no node proves that the nodes still active can never
reach a root or a broken link: their chains run into a cycle. Nodes on or
above a cycle are then reported as ``cycle``, so resolution always ends.

Every round writes only the nodes still active (finished nodes are written
once, in the round that finishes them) with a reliable checkpoint, so the
rounds' output shrinks with the unresolved set and a lost executor costs
one round.

Optional payloads ride along the same rounds at no extra shuffle:

* ``with_paths``: the ids from the node up to its root;
* ``with_levels``: the nearest ancestor-or-self name and id for each of the
  ``AREA_LEVELS`` area types, combined segment by segment with ``coalesce``
  (the nearer segment wins).
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from searchlake.functions.columns import parse_integral_text
from searchlake.operators.joins import lookup_join
from searchlake.schemas import AREA_LEVELS
from searchlake.session import require_checkpoint_dir

REASON_BAD_PARENT = "bad_parent"
REASON_MISSING_PARENT = "missing_parent"
REASON_CYCLE = "cycle"
# Largest node table broadcast to every task; each round collects it on Spark's driver anew.
ROUND_BROADCAST_MAX_ROWS = 200_000


def cast_numeric_keys(geography: DataFrame, column: str = "parentId") -> DataFrame:
    """Parse text parent ids to bigint with a validity flag.

    Returns ``geographyId``, the parsed ``column`` and ``valid``: NULL text is
    NULL and valid; non-integral text is NULL and invalid.
    """
    parsed = parse_integral_text(column)
    return geography.select(
        "geographyId",
        parsed.alias(column),
        (F.col(column).isNull() | parsed.isNotNull()).alias("valid"),
    )


def _initial_state(geography: DataFrame, with_paths: bool, with_levels: bool) -> DataFrame:
    parent = parse_integral_text("parentId")
    is_root = parent == F.lit(0)
    bad = parent.isNull()
    cols: list[Column] = [
        F.col("geographyId"),
        parent.alias("parentId"),
        F.when(bad | is_root, F.lit("final")).otherwise(F.lit("active")).alias("status"),
        F.when(~bad & ~is_root, parent).alias("ptr"),
        F.when(~bad & ~is_root, F.lit(1)).alias("dist"),
        F.when(is_root & ~bad, F.col("geographyId")).alias("rootId"),
        F.when(is_root & ~bad, F.lit(0)).alias("depth"),
        F.when(is_root & ~bad, F.col("name")).alias("country"),
        F.when(bad, F.lit(REASON_BAD_PARENT)).alias("reason"),
    ]
    if with_paths:
        cols.append(F.when(~bad, F.array(F.col("geographyId"))).alias("seg"))
    if with_levels:
        for level in AREA_LEVELS:
            cols.append(F.when(F.col("areaType") == F.lit(level), F.col("name")).alias(f"lvl_{level}"))
            cols.append(F.when(F.col("areaType") == F.lit(level), F.col("geographyId")).alias(f"lvlid_{level}"))
    return geography.select(*cols)


def _payload_columns(with_paths: bool, with_levels: bool) -> list[str]:
    out = ["seg"] if with_paths else []
    if with_levels:
        out += [f"lvl_{level}" for level in AREA_LEVELS] + [f"lvlid_{level}" for level in AREA_LEVELS]
    return out


def _step(active: DataFrame, state: DataFrame, payload: Sequence[str], nodes: int, join_options: dict) -> DataFrame:
    """One doubling round: every active node inherits its pointer's answer or jumps further.

    ``state`` holds every node (finished and active); only the active nodes'
    new rows are returned.
    """
    pointer_cols = ["status", "ptr", "dist", "rootId", "depth", "country", "reason", *payload]
    lookup = state.select(
        F.col("geographyId").alias("p_id"), *[F.col(c).alias(f"p_{c}") for c in pointer_cols]
    )
    joined = lookup_join(active, lookup, "ptr", "p_id", "left", lookup_rows=nodes, **join_options)
    missing = F.col("p_status").isNull()
    parent_final = F.col("p_status") == "final"
    resolved = parent_final & F.col("p_reason").isNull()
    stepped = [
        F.col("geographyId"),
        F.col("parentId"),
        F.when(missing | parent_final, F.lit("final")).otherwise(F.lit("active")).alias("status"),
        F.when(~missing & ~parent_final, F.col("p_ptr")).alias("ptr"),
        F.when(~missing & ~parent_final, F.col("dist") + F.col("p_dist")).alias("dist"),
        F.when(resolved, F.col("p_rootId")).alias("rootId"),
        F.when(resolved, F.col("dist") + F.col("p_depth")).alias("depth"),
        F.when(resolved, F.col("p_country")).alias("country"),
        F.when(missing, F.lit(REASON_MISSING_PARENT))
        .when(parent_final, F.col("p_reason"))
        .alias("reason"),
    ]
    for c in payload:
        if c == "seg":
            stepped.append(F.when(~missing, F.concat(F.col("seg"), F.col("p_seg"))).alias("seg"))
        else:
            # A level's name goes with its id, also where the nearest area has no name.
            own = F.col(c.replace("lvl_", "lvlid_")).isNotNull()
            stepped.append(F.when(own, F.col(c)).otherwise(F.col(f"p_{c}")).alias(c))
    return joined.select(*stepped)


def _materialize(state: DataFrame, count_ids: bool = False) -> tuple[DataFrame, int, int]:
    """Checkpoint a round's state and return it with its node and active counts.

    The next round starts from the written state instead of a plan that
    would grow with every round; the counts are read from the written state.
    (Observed metrics would save that small job, but an observation attached
    to a checkpoint left the session unable to serialize later tasks.)
    """
    metrics = [
        F.count(F.lit(1)).alias("nodes"),
        F.count(F.when(F.col("status") == "active", 1)).alias("active"),
    ]
    if count_ids:
        metrics.append(F.count_distinct("geographyId").alias("ids"))
    require_checkpoint_dir(state.sparkSession)
    saved = state.checkpoint(eager=True)
    got = saved.agg(*metrics).first()
    if count_ids and got["ids"] != got["nodes"]:
        _raise_on_repeated_ids(saved)
    return saved, got["nodes"], got["active"]


class DuplicateAreaIds(ValueError):
    """Raised when an area id appears on more than one geography row."""


def _raise_on_repeated_ids(geography: DataFrame) -> None:
    repeated = (
        geography.groupBy("geographyId").count().where(F.col("count") > 1).select("geographyId").limit(5).collect()
    )
    raise DuplicateAreaIds(f"area ids repeated in the geography: {[r[0] for r in repeated]}")


def resolve_hierarchy(
    geography: DataFrame,
    with_paths: bool = False,
    with_levels: bool = False,
    max_rounds: int = 64,
    check_unique_ids: bool = True,
    **join_options,
) -> DataFrame:
    """Resolve every node of ``geography`` (geographyId, parentId text, name[, areaType]).

    Returns one row per node: ``geographyId``, ``parentId`` (parsed, NULL if
    bad), ``rootId``, ``depth`` (0 for a root), ``country`` (the root's name)
    and ``reason`` (NULL when resolved, else ``bad_parent``,
    ``missing_parent`` or ``cycle``), plus ``path`` (root first) and the
    ``AREA_LEVELS`` names when requested. Ids must be unique: a repeated id
    would multiply every joined row, so it raises ``DuplicateAreaIds``
    (counted along with the first round's state; pass
    ``check_unique_ids=False`` when the source guarantees uniqueness). ``max_rounds`` only guards against a
    misconfigured input; 64 rounds resolve chains up to 2**64 deep.
    """
    payload = _payload_columns(with_paths, with_levels)
    join_options = {"broadcast_max_rows": ROUND_BROADCAST_MAX_ROWS, **join_options}
    first, nodes, active = _materialize(_initial_state(geography, with_paths, with_levels), check_unique_ids)
    finished = [first.where(F.col("status") == "final")]
    current = first.where(F.col("status") == "active")
    rounds = 0
    while active > 0:
        if rounds >= max_rounds:
            raise RuntimeError(f"hierarchy not resolved after {max_rounds} rounds")
        state = reduce(DataFrame.unionByName, [*finished, current])
        stepped, _, still_active = _materialize(_step(current, state, payload, nodes, join_options))
        rounds += 1
        if still_active == active:
            # No node became final: every remaining chain runs into a cycle.
            current = current.withColumn("reason", F.lit(REASON_CYCLE)).withColumn("status", F.lit("final"))
            break
        finished.append(stepped.where(F.col("status") == "final"))
        current = stepped.where(F.col("status") == "active")
        active = still_active
    state = reduce(DataFrame.unionByName, [*finished, current])
    out = [
        F.col("geographyId"), F.col("parentId"), F.col("rootId"),
        F.col("depth").cast("int").alias("depth"), F.col("country"), F.col("reason"),
    ]
    if with_paths:
        out.append(F.when(F.col("reason").isNull(), F.reverse(F.col("seg"))).alias("path"))
    if with_levels:
        out += [
            F.when(F.col("reason").isNull(), F.col(f"lvl_{level}")).alias(level) for level in AREA_LEVELS
        ]
        out += [
            F.when(F.col("reason").isNull(), F.col(f"lvlid_{level}")).alias(f"{level}Id") for level in AREA_LEVELS
        ]
    return state.select(*out)


def area_countries(geography: DataFrame, **join_options) -> DataFrame:
    """The area-to-country lookup: geographyId, parsed parentId, country (NULL if unresolved)."""
    return resolve_hierarchy(geography, **join_options).select("geographyId", "parentId", "country")


def resolve_roots(geography: DataFrame, **join_options) -> DataFrame:
    """geographyId, rootId, country and depth below the root; NULLs when unresolved."""
    return resolve_hierarchy(geography, **join_options).select("geographyId", "rootId", "country", "depth")


def unresolved_areas(geography: DataFrame, **join_options) -> DataFrame:
    """Nodes that cannot be traced to a root, with the first problem met walking up."""
    resolved = resolve_hierarchy(geography, **join_options)
    return resolved.where(F.col("reason").isNotNull()).select("geographyId", "reason")


def area_paths(geography: DataFrame, **join_options) -> DataFrame:
    """For each resolvable node: depth and the ids from its root down to itself."""
    resolved = resolve_hierarchy(geography, with_paths=True, **join_options)
    return resolved.where(F.col("reason").isNull()).select("geographyId", "depth", "path")


def area_levels(geography: DataFrame, **join_options) -> DataFrame:
    """For each node: country and the nearest region, prefecture and municipality names and ids."""
    resolved = resolve_hierarchy(geography, with_levels=True, **join_options)
    return resolved.select("geographyId", "country", *AREA_LEVELS, *[f"{level}Id" for level in AREA_LEVELS])
