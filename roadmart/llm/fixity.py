"""Audit web archive replicas with Merkle trees.

A tree's leaves are a file's records. Each first-level node hashes, in order, the records that start in one offset
range, and each higher node hashes `fanout` adjacent nodes. Replicas of a file with the same root hash are
identical. Otherwise the audit descends, level by level, only into the nodes on which the replicas differ.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadmart.operators.sieve import BloomFilter
from roadmart.runtime import written

FILE_KEY = ["archive", "replica"]


def _hash_parent_nodes(children_df: DataFrame) -> DataFrame:
    """Hash the positions and digests of each parent's children in order. The number of children is bounded."""
    encoded_child = F.concat(F.lpad(F.hex("node"), 16, "0"), F.hex("digest"))
    return children_df.groupBy(*FILE_KEY, F.col("parent").alias("node")).agg(
        F.unhex(
            F.sha2(F.array_join(F.sort_array(F.collect_list(encoded_child)), ""), 256)
        ).alias("digest"),
        F.sum("n_records").alias("n_records"),
        F.sum("length").alias("length"),
    )


@dataclass(frozen=True)
class MerkleTrees:
    """One Merkle tree per archive and replica, materialized as `levels` from the leaves up to the roots."""

    levels: Sequence[DataFrame]
    replicas: Sequence[str]

    @classmethod
    def build(
        cls,
        records_df: DataFrame,
        replicas: Sequence[str],
        range_bytes: int = 1 << 16,
        fanout: int = 32,
    ) -> MerkleTrees:
        """Build trees from the records produced by `warc`. Every archive is expected in all `replicas`.

        Null names are treated as empty, and rows are deduplicated. Rows from other replicas or without an offset
        or digest are ignored, as are other columns.
        """
        if fanout < 2:
            raise ValueError("A node needs room for two children")
        key_columns = [F.coalesce(name, F.lit("")).alias(name) for name in FILE_KEY]
        leaves_df = written(
            records_df.select(
                *key_columns,
                F.col("offset").alias("node"),
                "length",
                "digest",
                "record_id",
                "target_uri",
            )
            .filter(F.col("replica").isin(*replicas))
            .dropna(subset=["node", "digest"])
            .distinct()
        )
        max_node = (leaves_df.agg(F.max("node")).first()[0] or 0) // range_bytes
        levels = [
            leaves_df.withColumns(
                {"parent": F.expr(f"node div {range_bytes}"), "n_records": F.lit(1)}
            )
        ]
        while True:
            levels.append(
                written(_hash_parent_nodes(levels[-1])).withColumn(
                    "parent", F.expr(f"node div {fanout}")
                )
            )
            if max_node == 0:
                return cls(levels, sorted(set(replicas)))
            max_node //= fanout

    def _differ(self) -> Column:
        return (F.min("digest") != F.max("digest")) | (
            F.count("*") < len(self.replicas)
        )

    def _suspect_records(self) -> DataFrame:
        """Return the records under mismatched first-level nodes. Nodes under a matching parent are not shuffled."""
        nodes_df = self.levels[-1]
        for children_df in reversed(self.levels[:-1]):
            compared_df = nodes_df.groupBy(
                "archive", F.col("node").alias("parent")
            ).agg(self._differ().alias("differ"))
            mismatched_df = written(compared_df.filter("differ"))
            join_keys = ["archive", "parent"]
            nodes_df = (
                BloomFilter.of(mismatched_df, join_keys)
                .passing(children_df, join_keys)
                .join(mismatched_df.hint("merge"), join_keys, "semi")
            )
        return nodes_df

    def _voted(self, nodes_df: DataFrame, *detail_columns: str) -> DataFrame:
        """Return one row per node and replica, with its `own` copy and the `agreed` copy held by a strict majority."""
        copies = F.col("copies")

        def has_majority(copy: Column) -> Column:
            return 2 * F.size(
                F.filter(copies, lambda other: other.digest == copy.digest)
            ) > len(self.replicas)

        sorted_copies = F.sort_array(
            F.collect_list(F.struct("replica", "digest", "length", *detail_columns))
        )
        return (
            nodes_df.groupBy("archive", "node")
            .agg(sorted_copies.alias("copies"))
            .withColumn("agreed", F.get(F.filter(copies, has_majority), 0))
            .withColumn("replica", F.explode(F.lit(list(self.replicas))))
            .withColumn(
                "own",
                F.explode_outer(
                    F.filter(copies, lambda copy: copy.replica == F.col("replica"))
                ),
            )
        )

    def roots(self) -> DataFrame:
        """Return each file's `root`, `n_records`, `n_bytes` and `status`: intact, damaged, absent or disputed (no majority)."""
        replica_digest = F.col("own.digest")
        majority_digest = F.col("agreed.digest")
        status = (
            F.when(replica_digest.isNull(), "absent")
            .when(majority_digest.isNull(), "disputed")
            .when(replica_digest == majority_digest, "intact")
        )
        return self._voted(self.levels[-1], "n_records").select(
            *FILE_KEY,
            F.lower(F.hex(replica_digest)).alias("root"),
            "own.n_records",
            F.col("own.length").alias("n_bytes"),
            status.otherwise("damaged").alias("status"),
        )

    def findings(self) -> DataFrame:
        """Return the byte ranges where a file differs from the majority of replicas, and the replica to `repair_from`.

        A `finding` is `altered`, `missing`, `unexpected` (the majority has no record) or `disputed` (there is no
        majority). Deleted or inserted bytes shift the offsets, so all subsequent records are reported too.
        """
        replica_copy = F.col("own")
        majority_copy = F.col("agreed")
        absent_in_majority = 2 * F.size("copies") < len(self.replicas)
        finding = (
            F.when(replica_copy.isNull(), F.when(majority_copy.isNotNull(), "missing"))
            .when(
                majority_copy.isNull(),
                F.when(absent_in_majority, "unexpected").otherwise("disputed"),
            )
            .when(replica_copy.digest != majority_copy.digest, "altered")
        )
        detail_columns = [
            F.coalesce(majority_copy[name], replica_copy[name]).alias(name)
            for name in ("length", "record_id", "target_uri")
        ]
        return (
            self._voted(self._suspect_records(), "record_id", "target_uri")
            .withColumns(
                {
                    "offset": F.col("node"),
                    "finding": finding,
                    "repair_from": majority_copy.replica,
                }
            )
            .filter(F.col("finding").isNotNull())
            .select(*FILE_KEY, "offset", *detail_columns, "finding", "repair_from")
        )

    def audit(self) -> DataFrame:
        """Return all `roots`, left-joined with their `findings`."""
        return self.roots().join(self.findings().hint("merge"), FILE_KEY, "left")
