"""Find similarity links within neighbourhoods of candidate sets, without materializing pairs.

Each neighbourhood is split into blocks of bounded size, and each task compares two blocks. That alone would
be quadratic for a large group of near-duplicates, so a multi-block neighbourhood is first assigned a core:
the sets close enough to its centre that their links can be inferred. Sets in the same core are never compared.
"""

from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_intersect,
    array_union,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    greatest,
    isnotnull,
    least,
    lit,
    pmod,
    sequence,
    size,
    struct,
    when,
    xxhash64,
)

from airward.llm.frames import with_group_aggregates
from airward.llm.shingles import Shingling
from airward.session import Materializer

BLOCK_SHINGLES = 1 << 18

# A minimum weight per set bounds the number of sets in a block as well as the number of shingles.
_MIN_WEIGHT = 256


@dataclass(frozen=True)
class SimilaritySearch:
    """Blockwise similarity search over the sets in each neighbourhood.

    With `count_links`, a core must be a clique of linked sets, so every link count is exact. Otherwise it
    contains every set linked to the leader: twice the radius, which is enough to find connected components.
    """

    shingling: Shingling
    block_shingles: int = BLOCK_SHINGLES
    count_links: bool = True

    def _near_majority(
        self, members: DataFrame, materialize: Materializer
    ) -> DataFrame:
        """Return the members guaranteed to link to each other, based on their overlap with the majority shingles.

        Two sets with a and b of these c shingles share at least a + b - c. Each must cover half the required overlap.
        """
        numerator, denominator = self.shingling.threshold.as_integer_ratio()
        shingles = members.select(
            "leader", "n_sets", explode("shared").alias("shingle")
        )
        majority = (
            shingles.groupBy(*shingles.columns)
            .count()
            .where(2 * col("count") > col("n_sets"))
        )
        centres = materialize(
            majority.groupBy("leader").agg(collect_list("shingle").alias("centre"))
        )
        overlap_bound = 2 * size(array_intersect("shared", "centre")).cast(
            "long"
        ) - size("centre")
        return members.join(centres, "leader").where(
            overlap_bound * (numerator + denominator) >= 2 * numerator * col("size")
        )

    def _near_leader(self, members: DataFrame, sets: DataFrame) -> DataFrame:
        """Return the members whose similarity to their leader reaches the threshold."""
        numerator, denominator = self.shingling.threshold.as_integer_ratio()
        centres = sets.select("set_id", "shared", "size").toDF(
            "leader", "centre", "centre_size"
        )
        overlap = size(array_intersect("shared", "centre")).cast("long")
        total_size = col("size") + col("centre_size")
        return members.join(centres, "leader").where(
            overlap * (numerator + denominator) >= numerator * total_size
        )

    def _cores(
        self, sets: DataFrame, members: DataFrame, materialize: Materializer
    ) -> DataFrame:
        """Return `core` and `copies` for each set in a core, choosing the largest neighbourhood if several qualify."""
        totals = members.groupBy("leader").agg(
            count("*").alias("n_sets"), F.sum("weight").alias("load")
        )
        oversized = members.join(
            materialize(totals.where(col("load") > self.block_shingles)), "leader"
        ).join(sets, "set_id")
        core_members = (
            self._near_majority(oversized, materialize)
            if self.count_links
            else self._near_leader(oversized, sets)
        )
        return core_members.groupBy("set_id", "copies").agg(
            F.max(struct("n_sets", "leader"))["leader"].alias("core")
        )

    def into_blocks(self, members: DataFrame, materialize: Materializer) -> DataFrame:
        """Assign each member a `block` and a `partners` count; it is compared with blocks 0 to `partners` - 1.

        The blocks of a neighbourhood's largest core are numbered last and compared only with blocks outside that core.
        """
        core_loads = members.groupBy("leader", "core").agg(
            F.sum("weight").alias("load")
        )
        largest_core = F.max(when(isnotnull("core"), struct("load", "core")))
        largest_load = coalesce(largest_core["load"], lit(0))
        layout = core_loads.groupBy("leader").agg(
            largest_core["core"].alias("largest_core"),
            ceil(largest_load / self.block_shingles).alias("core_blocks"),
            ceil((F.sum("load") - largest_load) / self.block_shingles).alias(
                "loose_blocks"
            ),
        )
        in_largest_core = col("core") == col("largest_core")
        set_hash = xxhash64("set_id")
        core_blocks = col("core_blocks")
        other_blocks = col("loose_blocks")
        block = when(
            in_largest_core, other_blocks + pmod(set_hash, core_blocks)
        ).otherwise(pmod(set_hash, other_blocks))
        partner_count = when(in_largest_core, other_blocks).otherwise(
            other_blocks + core_blocks
        )
        resolved_groups = array_compact(array_union("earlier", array("core")))
        return members.join(
            materialize(layout.where(other_blocks > 0)), "leader"
        ).select(
            "set_id",
            "leader",
            block.alias("block"),
            partner_count.alias("partners"),
            resolved_groups.alias("settled"),
        )

    def links(
        self, sets: DataFrame, members: DataFrame, materialize: Materializer
    ) -> DataFrame:
        """Return rows with a linked set (`node`), a set reachable from it (`root`) and a partial count of its `links`.

        `sets` has set_id, size, copies and the `shared` shingles. `members` has one row per set and `leader`,
        with the set's preceding leaders in `earlier`.
        """
        weight = greatest(size("shared"), lit(_MIN_WEIGHT)).alias("weight")
        members = materialize(members.join(sets.select("set_id", weight), "set_id"))
        cores = materialize(self._cores(sets, members, materialize))
        totals = with_group_aggregates(
            cores,
            "core",
            [F.min("set_id").alias("root"), F.sum("copies").alias("total")],
            materialize,
        )
        core_links = totals.select(
            "set_id", "root", (col("total") - col("copies")).alias("links")
        )

        block_members = self.into_blocks(
            members.join(cores.drop("copies"), "set_id", "left"), materialize
        ).join(sets, "set_id")
        block_members = block_members.withColumn(
            "other", explode(sequence(lit(0), col("partners") - 1))
        )
        tiles = block_members.select(
            "leader",
            least("block", "other").alias("low"),
            greatest("block", "other").alias("high"),
            *("block", "set_id", "size", "copies", "shared", "settled"),
        )

        def find_tile_links(key: tuple, tile: pa.Table) -> pa.Table:
            return self.shingling.link(tile, key[1].as_py(), key[2].as_py())

        tile_links = tiles.groupBy("leader", "low", "high").applyInArrow(
            find_tile_links, "node long, root long, links long"
        )
        return tile_links.union(core_links.where(col("links") > 0))
