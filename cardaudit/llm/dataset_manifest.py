"""Merkle manifest of a dataset: a digest for each row, each group and the whole, with proofs.

Rows are ranked within their group, and a rank's digits to the base 16 name its place in a tree. Within
blocks of 16^3 neighbours the digits are grouped away one after the other, each time nesting the members
with their digests in the row of their parent. The blocks' digests are the nodes of the next tier, and
the groups' digests those of a last tree. Coming down again, transform and explode open each nested row
and give every member the digests beside it, so no row is ever joined with its siblings. Only whole
blocks meet the few digests above them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from cardaudit.llm.storage import stored

FAN_OUT = 16
LEVELS = 3
BLOCK = FAN_OUT**LEVELS

_NO_PATH = "cast(array() as array<struct<before: string, after: string>>)"


def row_digest(columns: list[str | Column]) -> Column:
    """SHA-256 of a row: each value's UTF-8 byte count, a colon and the value; ``-`` for a null."""
    values = [(F.col(f"`{c}`") if isinstance(c, str) else c).cast("string") for c in columns]
    parts = [F.coalesce(F.concat(F.octet_length(v).cast("string"), F.lit(":"), v), F.lit("-")) for v in values]
    return F.sha2(F.concat(*parts), 256)


def _ranked(rows: DataFrame, order: list[str]) -> DataFrame:
    """Add each row's ``place`` in its ``group``, from 0, and the group's ``size``.

    Rows are ordered over all tasks, so a large group is spread over many. A table with one row for
    each task and group gives the number of rows before.
    """
    ranged = rows.repartitionByRange("group", *order).sortWithinPartitions("group", *order)
    ranged = stored(ranged.withColumn("at", F.monotonically_increasing_id()), "ranked")
    task = F.shiftright("at", 33)
    runs = ranged.groupBy(F.col("group").alias("its_group"), task.alias("task")).agg(
        F.min("at").alias("first"), F.count("*").alias("n")
    )
    all_runs = Window.partitionBy("its_group")
    earlier = all_runs.orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    runs = runs.select(
        "its_group", "task", (F.coalesce(F.sum("n").over(earlier), F.lit(0)) - F.col("first")).alias("shift"),
        F.sum("n").over(all_runs).alias("size"),
    )
    same = F.col("group").eqNullSafe(F.col("its_group")) & (task == F.col("task"))
    return ranged.join(runs, same).select(*rows.columns, (F.col("at") + F.col("shift")).alias("place"), "size")


def _several(level: int) -> Column:
    """Whether a tree of ``size`` nodes still has more than one at ``level``."""
    return F.col("size") > FAN_OUT**level


def _rolled_up(nodes: DataFrame) -> DataFrame:
    """``group, size, block, digest, members``: one row for each block of nodes, nested by digits."""
    digits = [f"digit{level}" for level in range(LEVELS)]
    rows = nodes.select(
        "group", "size", F.expr(f"place div {BLOCK}").alias("block"), "digest", F.col("row").alias("members"),
        *[F.expr(f"cast(place div {FAN_OUT**level} % {FAN_OUT} as int)").alias(d) for level, d in enumerate(digits)],
    ).repartition("group", "block")
    for level, digit in enumerate(digits):
        members = F.sort_array(F.collect_list(F.struct(digit, "digest", "members")))
        rows = rows.groupBy("group", "size", "block", *digits[level + 1 :]).agg(members.alias("members"))
        together = F.sha2(F.array_join("members.digest", ""), 256)
        rows = rows.withColumn("digest", F.when(_several(level), together).otherwise(F.col("members")[0].digest))
    return rows


def _opened(blocks: DataFrame) -> DataFrame:
    """The nodes of all blocks, each with its ``path``: the digests before and after it on every level."""
    keep = [c for c in blocks.columns if c not in ("members", "path")]
    for level in reversed(range(LEVELS)):

        def with_siblings(member: Column, at: Column) -> Column:
            digests = F.col("members.digest")
            before = F.array_join(F.slice(digests, 1, at), "")
            after = F.array_join(F.slice(digests, at + 2, FAN_OUT), "")
            return F.struct(member.members.alias("members"), F.struct(before.alias("before"), after.alias("after")).alias("beside"))

        blocks = blocks.select(*keep, "path", F.explode(F.transform("members", with_siblings)).alias("member"))
        path = F.when(_several(level), F.concat(F.array("member.beside"), "path")).otherwise(F.col("path"))
        blocks = blocks.select(*keep, path.alias("path"), "member.members")
    return blocks.withColumnRenamed("members", "row")


def _with_paths(nodes: DataFrame, largest: int, crown) -> DataFrame:
    """``row``, the group's digest ``subroot``, the ``root`` over all groups and the ``path`` to it.

    ``crown`` maps the groups' digests to the roots and paths above them.
    """
    blocks = stored(_rolled_up(nodes), "blocks")
    if largest > BLOCK:
        heads = blocks.select(
            "group", F.col("block").alias("place"), F.ceil(F.col("size") / BLOCK).alias("size"), "digest",
            F.struct("group", "block").alias("row"),
        )
        above = _with_paths(heads, -(-largest // BLOCK), crown).select("row.*", "subroot", "root", "path")
    else:
        above = crown(blocks.select("group", "digest")).withColumn("block", F.lit(0).cast("long"))
    above = above.withColumnsRenamed({"group": "its_group", "block": "its_block"})
    same = F.col("group").eqNullSafe(F.col("its_group")) & (F.col("block") == F.col("its_block"))
    joined = blocks.join(above, same).select("size", "members", "subroot", "root", "path")
    return _opened(joined).select("row", "subroot", "root", "path")


def _only_group(heads: DataFrame) -> DataFrame:
    return heads.select("group", F.col("digest").alias("subroot"), F.col("digest").alias("root"), F.expr(_NO_PATH).alias("path"))


def _over_groups(heads: DataFrame) -> DataFrame:
    """The last tree, over the digests of all groups in their order."""
    rows = heads.select(F.lit(0).alias("group"), F.col("group").alias("name"), "digest")
    nodes = _ranked(rows, ["name"]).withColumn("row", F.struct("name", "digest"))
    above = _with_paths(nodes, heads.count(), _only_group)
    return above.select(F.col("row.name").alias("group"), F.col("row.digest").alias("subroot"), "root", "path")


def manifest(
    docs: DataFrame, columns: list[str], received: Column | None = None,
    id_col: str = "doc_id", group_col: str = "source",
) -> DataFrame:
    """Every row's id, ``leaf``, ``subroot``, ``root``, ``proof_sha256``, ``folded_root`` and ``verified``.

    A leaf is the :func:`row_digest` of ``columns``. Per group, leaves ascend by id; every 16 neighbours
    become the digest of their digests until one is left, the subroot. The subroots in the groups' order
    (null first, then by UTF-8 bytes) become the root likewise. ``proof_sha256`` is the digest of all
    siblings on the way up. ``received`` is the digest of another copy of the row, null where there is
    none; folding it with the siblings gives ``folded_root``, which equals the root for a true copy.

    Null ids come first. Rows with equal ids stand in the order of their leaves, so repeated rows are
    leaves of their own side by side. An empty table has no rows here and no root.
    """
    rows = docs.select(
        F.col(f"`{group_col}`").alias("group"), F.col(f"`{id_col}`").alias("id"), row_digest(columns).alias("digest"),
        (F.lit(None).cast("string") if received is None else received).alias("received"),
    )
    nodes = _ranked(rows, ["id", "digest"]).withColumn("row", F.struct("id", "digest", "received"))
    largest = nodes.agg(F.max("size")).first()[0] or 0
    proofs = _with_paths(nodes, largest, _over_groups)

    def fold(digest: Column, beside: Column) -> Column:
        return F.sha2(F.concat(beside.before, digest, beside.after), 256)

    siblings = F.array_join(F.transform("path", lambda beside: F.concat(beside.before, beside.after)), "")
    folded = F.aggregate("path", F.coalesce("row.received", "row.digest"), fold)
    return proofs.select(
        F.col("row.id").alias(id_col), F.col("row.digest").alias("leaf"), "subroot", "root",
        F.sha2(siblings, 256).alias("proof_sha256"), folded.alias("folded_root"),
    ).withColumn("verified", F.col("folded_root") == F.col("root"))
