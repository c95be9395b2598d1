"""A Merkle manifest of a table: one digest for all rows, and for each row the proof that it belongs.

Every row is a leaf. The leaves of a group, in order, are hashed together in runs of
``ARITY``, the results again, until one is left; the digests of all groups are hashed
together in the same way.

The tree is rolled up inside blocks of bounded size. The place of a leaf in its block
is written in digits, one column for each level, and the digits are grouped away one
after the other; each step nests the structs of the nodes that it joins. In the end a
block is one row that holds its whole tree, from which one expression reads all proofs.
The digests of blocks are leaves of the next tier of blocks, so no task sees more than
a block, and only one row per block is joined to the path above it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from termsift.llm.tables import stored
from termsift.operators.numbering import number_rows

ARITY = 3
LEVELS = 6
BLOCK = ARITY**LEVELS

PATH = "array<struct<left:string,right:string>>"


def digest_of(*columns: str | Column) -> Column:
    """Hex SHA-256 of the values, each with its length in bytes before it; null is written ``-``."""
    texts = [(F.col(c) if isinstance(c, str) else c).cast("string") for c in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def fold(leaf: str | Column, proof: str | Column) -> Column:
    """The root that a leaf leads to along its proof."""
    start = F.col(leaf) if isinstance(leaf, str) else leaf
    return F.aggregate(proof, start, lambda node, s: F.sha2(F.concat(s["left"], node, s["right"]), 256))


def _nested(nodes: DataFrame) -> DataFrame:
    """``team, size, block, digest, kids``: the whole tree of each block of ``team, size, place, digest, item``."""
    digits = [f"digit{level}" for level in range(1, LEVELS + 1)]
    place = F.col("place")
    rows = nodes.select(
        "team", "size", F.floor(place / BLOCK).cast("long").alias("block"), "digest", F.col("item").alias("below"),
        *[(F.floor(place / ARITY**i) % ARITY).cast("int").alias(d) for i, d in enumerate(digits)],
    ).repartition("team", "block")
    for level, digit in enumerate(digits):
        kids = F.array_sort(F.collect_list(F.struct(digit, "digest", "below")))
        rows = rows.groupBy("team", "size", "block", *digits[level + 1 :]).agg(kids.alias("below"))
        joined = F.sha2(F.array_join(F.col("below.digest"), ""), 256)
        # A single node is hashed again only while its level has others.
        rows = rows.withColumn("digest", F.when(F.col("size") > ARITY**level, joined).otherwise(F.col("below")[0]["digest"]))
    return rows.withColumnRenamed("below", "kids")


def _leaves(kids: Column, level: int, above: Column) -> Column:
    """``item, path`` of every leaf under the nodes ``kids`` of a level."""
    digests = kids["digest"]

    def one(kid: Column, at: Column) -> Column:
        beside = F.struct(
            F.array_join(F.slice(digests, F.lit(1), at), "").alias("left"),
            F.array_join(F.slice(digests, at + 2, F.lit(ARITY)), "").alias("right"),
        )
        here = F.when(F.col("size") > ARITY ** (level - 1), F.array(beside)).otherwise(F.array().cast(PATH))
        path = F.concat(here, above)
        if level > 1:
            return _leaves(kid["below"], level - 1, path)
        return F.array(F.struct(kid["below"].alias("item"), path.alias("path")))

    return F.flatten(F.transform(kids, one))


def _read(blocks: DataFrame) -> DataFrame:
    """``team, item, path, top`` of every leaf of blocks that know the way ``above`` them."""
    found = _leaves(F.col("kids"), LEVELS, F.col("above"))
    return blocks.select("team", "top", F.explode(found).alias("leaf")).select("team", "leaf.item", "leaf.path", "top")


def _with_way_up(blocks: DataFrame, largest: int) -> DataFrame:
    """Blocks with ``above``, the path from the block to the top of its team, and ``top``."""
    if largest <= BLOCK:
        return blocks.withColumns({"above": F.array().cast(PATH), "top": F.col("digest")})
    nodes = blocks.select(
        "team", F.ceil(F.col("size") / BLOCK).alias("size"), F.col("block").alias("place"), "digest", F.struct("block").alias("item")
    )
    tier = stored(_nested(nodes), "manifest")
    ways = _read(_with_way_up(tier, -(-largest // BLOCK)))
    ways = ways.select(F.col("team").alias("its_team"), F.col("item.block").alias("its_block"), F.col("path").alias("above"), "top")
    same = F.col("team").eqNullSafe(F.col("its_team")) & (F.col("block") == F.col("its_block"))
    return blocks.join(ways, same).drop("its_team", "its_block")


def _numbered(leaves: DataFrame, order: list[str]) -> tuple[DataFrame, int]:
    """Leaves with their ``place`` in their team and its ``size``, and the size of the largest team."""
    rows = number_rows(leaves, order, within=("team",), name="place").withColumn("place", F.col("place") - 1)
    sizes = rows.groupBy(F.col("team").alias("its_team")).agg(F.count("*").alias("size"))
    largest = sizes.agg(F.max("size")).first()[0] or 0
    return rows.join(sizes, F.col("team").eqNullSafe(F.col("its_team"))).drop("its_team"), largest


def manifest(df: DataFrame, columns: list[str], group: str, order: str, copies: dict[str, str] | None = None) -> DataFrame:
    """Leaf, proof and roots of every row, and whether a copy of the row still fits.

    A leaf is the digest of ``columns``; the leaves of a ``group`` ascend by ``order``.
    ``copies`` maps columns to those that hold the copy to check; by default the row is
    checked against itself. Returns ``order``, ``leaf``, ``subroot`` (of the group),
    ``root`` (of the table), ``proof`` (what stands left and right of the node on each
    level, up to the root), ``folded_root`` (where the copy leads) and ``verified``.

    A null group is the first of all groups, a null in ``order`` comes first in its
    group. Repeated rows are leaves of their own. An empty table gives an empty result.
    Other columns are left out.
    """
    copies = copies or {}
    leaves = stored(
        df.select(
            F.col(group).alias("team"),
            F.col(order).alias("own"),
            digest_of(*columns).alias("digest"),
            digest_of(*[copies.get(c, c) for c in columns]).alias("copy"),
        ),
        "manifest",
    )
    rows, largest = _numbered(leaves, ["own", "digest", "copy"])
    nodes = rows.select("team", "size", "place", "digest", F.struct("own", "digest", "copy").alias("item"))
    blocks = _with_way_up(stored(_nested(nodes), "manifest"), largest)

    tops = stored(blocks.groupBy("team").agg(F.first("top").alias("digest")), "manifest")
    groups, count = _numbered(tops.select(F.lit(0).alias("team"), F.col("team").alias("name"), "digest"), ["name"])
    nodes = groups.select("team", "size", "place", "digest", F.struct("name").alias("item"))
    roots = _read(_with_way_up(stored(_nested(nodes), "manifest"), count))
    roots = roots.select(F.col("item.name").alias("name"), F.col("path").alias("last"), F.col("top").alias("root"))

    whole = blocks.join(roots, F.col("team").eqNullSafe(F.col("name"))).withColumn("above", F.concat("above", "last"))
    found = _leaves(F.col("kids"), LEVELS, F.col("above"))
    proofs = whole.select("top", "root", F.explode(found).alias("leaf")).select(
        F.col("leaf.item.own").alias(order),
        F.col("leaf.item.digest").alias("leaf"),
        F.col("top").alias("subroot"),
        "root",
        F.col("leaf.path").alias("proof"),
        fold(F.col("leaf.item.copy"), F.col("leaf.path")).alias("folded_root"),
    )
    return proofs.withColumn("verified", F.col("folded_root") == F.col("root"))


def proof_digest(proof: str = "proof") -> Column:
    """Hex SHA-256 of all digests of a proof, level by level, left to right."""
    return F.sha2(F.array_join(F.transform(proof, lambda s: F.concat(s["left"], s["right"])), ""), 256)
