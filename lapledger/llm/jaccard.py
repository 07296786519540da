"""Exact Jaccard similarity self-join on word shingles, using adaptive prefix filtering with multiple matches.

Two texts can only be similar if their prefixes share a shingle. Each such shingle maps to a cell (a bucket of
candidates), keyed by the text containing it that has the lowest fraction of unique shingles. Each text is assigned
to the cells of its prefix shingles. Near-duplicates are therefore co-located in one or two cells regardless of how
many shingles they share, and are filtered and verified there. Candidate pairs are never shuffled.
"""

from collections.abc import Callable, Iterator
from itertools import chain, groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, expr, isnull, lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from lapledger.llm.arrays import Lists
from lapledger.llm.columns import unique_column_name, sanitize_text
from lapledger.llm.prefixes import (
    MAX_MATCHES,
    OrderedShingleSet,
    find_similar_pairs,
    find_connected_components,
)
from lapledger.llm.shingles import CHUNK_BYTES, text_digest, build_ordered_sets
from lapledger.operators.graph import connected_components
from lapledger.operators.joins import MAX_BROADCAST_ROWS, skew_join
from lapledger.storage.folders import materialize

# Approximate number of texts replicated to every block of a skewed cell, to connect components across blocks.
NUM_SEEDS = 8
TEXTS_PER_BLOCK = 16 * NUM_SEEDS
BATCH_ROWS = 10_000
TILE_KEY = ["cell", "block", "other_block"]

SearchFunction = Callable[[list[OrderedShingleSet], list[bool], int], Iterator[tuple]]


class JaccardJoin:
    """Links documents whose sets of `width`-word shingles have a Jaccard similarity of at least `percent` / 100.

    Texts are split on ASCII whitespace, and only A-Z is lowercased. A text with fewer than `width` words is a single
    shingle. A text that is null or has no words has no shingles and matches nothing. Exact duplicates collapse into
    one node, identified by their lowest integer `key`. Rows with the same key count as one document, and rows with a
    null key match nothing. Other columns are ignored.

    `chunk_bytes` is the approximate amount of text or shingle data that a task holds at a time. Large clusters of
    near-duplicates are distributed across tasks in blocks of about `block_texts` texts. Neither affects the result.
    """

    def __init__(
        self,
        documents: DataFrame,
        text: str = "text",
        key: str = "doc_id",
        width: int = 5,
        percent: int = 80,
        chunk_bytes: int = CHUNK_BYTES,
        block_texts: int = TEXTS_PER_BLOCK,
    ):
        if not 0 < percent <= 100 or width < 1:
            raise ValueError(
                "The percentage must be between 1 and 100, and the width at least 1."
            )
        self.percent = percent
        texts = documents.select(
            col(key).cast("long").alias("node"), sanitize_text(text).alias("text")
        )
        texts = texts.withColumn("digest", text_digest(col("text")))
        self._documents = materialize(
            texts.selectExpr("node AS doc_id", "digest", "octet_length(text) AS bytes")
        )
        total_bytes = self._documents.agg(F.sum("bytes")).first()[0] or 0
        self._sets = materialize(
            build_ordered_sets(texts, total_bytes, width, percent, chunk_bytes)
        )
        self._linkable = self._sets.where("node IS NOT NULL AND matches > 0").select(
            *OrderedShingleSet._fields
        )
        self._visits = materialize(assign_cells(self._linkable, percent))
        min_blocks = expr(
            f"int(least(ceil(sum(bytes) / {chunk_bytes}), ceil(count(*) / {NUM_SEEDS}))) AS fewest_blocks"
        )
        cell_stats = self._visits.groupBy("cell").agg(
            min_blocks, count("*").alias("visitors")
        )
        num_blocks_expr = (
            f"int(greatest(fewest_blocks, ceil(visitors / {block_texts}))) AS blocks"
        )
        self._crowded = materialize(
            cell_stats.selectExpr("*", num_blocks_expr).where("blocks > 1")
        )

    def members(self) -> DataFrame:
        """Return `doc_id`, `n_shingles` and `node` for each input row. Exact duplicates share the same `node`."""
        joined_df = skew_join(
            self._documents, self._sets.select("digest", "node", "size"), "digest"
        )
        return joined_df.selectExpr(
            "doc_id",
            "size AS n_shingles",
            "if(size > 0 AND doc_id IS NOT NULL, node, doc_id) node",
        )

    def links(self) -> DataFrame:
        """Return all edges as `source` < `target` with their `similarity`. Output can be quadratic in cluster size."""
        # All block pairs are compared, so using the largest blocks that fit in a task minimizes the shuffle.
        assignments = _assign_blocks(self._sized_visits(), "fewest_blocks")
        assignments = assignments.withColumn(
            "partner", expr("explode(sequence(0, blocks - 1))")
        )
        block_pair_exprs = (
            "least(block, partner) AS block",
            "greatest(block, partner) AS other_block",
        )
        tiles = assignments.selectExpr(
            "cell", *block_pair_exprs, "node", "false AS is_seed"
        )
        return (
            self._search(tiles, _links, "source long, target long, similarity double")
            .drop("cell")
            .distinct()
        )

    def components(self) -> DataFrame:
        """Return `doc_id`, `n_shingles` and `component_id` (the lowest key in its component) for each input row.

        Edges within a known component are redundant, so most are never computed. A cell that is too large for one
        task is searched in blocks, each of which includes the cell's seeds. Texts left outside the cell's largest
        component are then compared against every block, which makes the result exact.
        """
        is_seed = expr(
            f"blocks > 1 AND (is_host OR pmod(xxhash64(node), visitors) < {NUM_SEEDS})"
        )
        block_expr = (
            "explode(if(is_seed, sequence(0, blocks - 1), array(block))) AS block"
        )
        assignments = _assign_blocks(self._sized_visits(), "blocks").withColumn(
            "is_seed", is_seed
        )
        result_schema = "source long, target long, seed long"
        tiles = assignments.selectExpr(
            "cell", block_expr, "0 AS other_block", "node", "is_seed"
        )
        edges = materialize(self._search(tiles, _iter_group_members, result_schema))
        if not self._crowded.isEmpty():
            edges = edges.union(
                self._search(
                    self._against_strays(edges), _iter_group_members, result_schema
                )
            )
        labelled_df = skew_join(
            self.members(), connected_components(edges), "node", "left"
        )
        return labelled_df.selectExpr(
            "doc_id", "n_shingles", "coalesce(component, node) AS component_id"
        )

    def _sized_visits(self) -> DataFrame:
        return skew_join(self._visits, self._crowded, "cell", "left").fillna(
            {"blocks": 1, "fewest_blocks": 1}
        )

    def _against_strays(self, edges: DataFrame) -> DataFrame:
        """Build tiles that pair each block of a skewed cell with each block of texts outside its largest component.

        These unmatched texts (`strays`) are replicated to every block, so blocks are only kept small as long as the
        replication at most doubles the cell's row count.
        """
        seeded_nodes = edges.where("seed IS NOT NULL").selectExpr(
            "cell", "seed", "target AS node"
        )
        component_sizes = seeded_nodes.groupBy("cell", "seed").count()
        largest_components = component_sizes.groupBy("cell").agg(
            expr("max(struct(count, seed)).seed AS seed")
        )
        matched_df = skew_join(
            seeded_nodes, largest_components, ["cell", "seed"]
        ).select("cell", "node")
        assignments = skew_join(self._visits, self._crowded, "cell")
        unmatched_df = materialize(
            assignments.join(matched_df.distinct(), ["cell", "node"], "left_anti")
        )
        num_unmatched_blocks = expr(
            "int(ceil(count(*) / max(visitors) * max(fewest_blocks))) AS stray_blocks"
        )
        unmatched_stats = unmatched_df.groupBy("cell").agg(
            num_unmatched_blocks, count("*").alias("strays")
        )
        num_blocks_expr = (
            "int(greatest(fewest_blocks, least(blocks, visitors div strays)))"
        )
        cell_tiles = _assign_blocks(
            skew_join(assignments, unmatched_stats, "cell"), num_blocks_expr
        ).selectExpr(
            "cell",
            "block",
            "explode(sequence(0, stray_blocks - 1)) AS other_block",
            "node",
        )
        unmatched_tiles = _assign_blocks(
            skew_join(unmatched_df, unmatched_stats, "cell"), num_blocks_expr
        ).selectExpr(
            "cell",
            "explode(sequence(0, blocks - 1))",
            "int(pmod(xxhash64(node), stray_blocks))",
            "node",
        )
        return (
            cell_tiles.union(unmatched_tiles)
            .distinct()
            .withColumn("is_seed", lit(False))
        )

    def _search(
        self, tiles: DataFrame, search_fn: SearchFunction, result_schema: str
    ) -> DataFrame:
        """Join shingle sets to tiles and apply `search_fn` per tile, with the highest shared shingle fraction first."""
        percent = self.percent
        schema = StructType.fromDDL(f"cell long, {result_schema}")

        def iter_rows(batch: pa.RecordBatch) -> Iterator[tuple]:
            columns = batch.drop_columns("shared").to_pydict()
            shared_shingles = Lists.of_arrow(batch["shared"])
            sets = map(
                OrderedShingleSet,
                columns["node"],
                columns["size"],
                columns["matches"],
                shared_shingles.each(),
            )
            return zip(
                zip(*(columns[name] for name in TILE_KEY)), sets, columns["is_seed"]
            )

        def search_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
            for (cell, _, _), rows in groupby(
                chain.from_iterable(map(iter_rows, batches)), key=itemgetter(0)
            ):
                _, sets, seeds = zip(*rows)
                yield from (
                    (cell, *result) for result in search_fn(sets, seeds, percent)
                )

        def search_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            results = search_tiles(batches)
            while chunk := list(islice(results, BATCH_ROWS)):
                yield pa.record_batch(list(zip(*chunk)), schema=to_arrow_schema(schema))

        partitioned_df = skew_join(tiles, self._linkable, "node").repartition(*TILE_KEY)
        return partitioned_df.sortWithinPartitions(
            *TILE_KEY, expr("-size(shared) / size"), "node"
        ).mapInArrow(search_partition, schema)


def assign_cells(sets: DataFrame, percent: int) -> DataFrame:
    """Assign each `node` to its cells, with its estimated size in `bytes` and whether it keys the cell (`is_host`).

    A shingle's cell is keyed by the text with the lowest fraction of unique shingles, typically the original among
    its edited copies. The smaller set of a pair needs at least as much overlap as it would with an equal-sized set.
    A shingle that appears too late in every set to reach that overlap, such as one from a common passage, therefore
    produces no assignment.
    """

    def min_overlap_expr(other_size: str) -> str:
        return (
            f"({percent} * (size + {other_size}) + {99 + percent}) div {100 + percent}"
        )

    rank_expr = "shiftleft(bigint(1023 * (1 - size(shared) / size)), 53) | shiftrightunsigned(xxhash64(node), 11) AS rank"
    prefix_expr = f"slice(shared, 1, int(size(shared) - ({percent} * size + 99) div 100) + {MAX_MATCHES}) AS prefix"
    postings = (
        sets.selectExpr(
            "node", "size", "size(shared) AS n_shared", rank_expr, prefix_expr
        )
        .selectExpr(
            "node", "size", "n_shared", "rank", "posexplode(prefix) AS (place, shingle)"
        )
        .withColumn("reach", expr(f"n_shared - place + {MAX_MATCHES}"))
    )
    shingle_stats = postings.groupBy("shingle").agg(
        expr("min(rank) AS cell"),
        expr("count(*) AS entries"),
        expr(
            f"min(size) FILTER (WHERE reach > {min_overlap_expr('size')}) AS least_size"
        ),
    )
    assignments = skew_join(
        postings, shingle_stats.where("entries > 1"), "shingle"
    ).where(f"reach > {min_overlap_expr('least_size')}")
    return assignments.selectExpr(
        "cell", "node", "8L * n_shared + 256 AS bytes", "rank = cell AS is_host"
    ).distinct()


def drop_near_duplicates(
    documents: DataFrame, text: str = "text", key: str = "doc_id", **options: int
) -> DataFrame:
    """Keep the lowest-key document of each component, with all its columns. `options` are passed to `JaccardJoin`.

    Rows with the same key are deduplicated to one. Rows with a null key or no words are not clustered and are all kept.
    """
    key_col = unique_column_name(documents, "key")
    flag_col = unique_column_name(documents, "is_first")
    components = (
        JaccardJoin(documents, text, key, **options)
        .components()
        .where("doc_id IS NOT NULL")
    )
    key_stats = components.groupBy("doc_id").agg(
        count("*").alias("n"), expr("bool_and(doc_id = component_id) AS is_first")
    )
    flagged_keys = materialize(
        key_stats.where("n > 1 OR NOT is_first")
        .select("doc_id", "is_first")
        .toDF(key_col, flag_col)
    )
    num_flagged, has_repeated_keys = flagged_keys.agg(
        count("*"), F.max(flag_col)
    ).first()
    lookup_df = (
        broadcast(flagged_keys) if num_flagged <= MAX_BROADCAST_ROWS else flagged_keys
    )
    joined_df = documents.join(lookup_df, col(key).cast("long") == col(key_col), "left")
    deduplicated_df = joined_df.where(isnull(flag_col))
    if has_repeated_keys:
        deduplicated_df = deduplicated_df.unionByName(
            joined_df.where(col(flag_col)).dropDuplicates([key_col])
        )
    return deduplicated_df.drop(key_col, flag_col)


def _assign_blocks(assignments: DataFrame, num_blocks_expr: str) -> DataFrame:
    """Hash-partition each cell's nodes into the number of blocks given by the SQL expression `num_blocks_expr`."""
    return assignments.withColumn("blocks", expr(num_blocks_expr)).withColumn(
        "block", expr("pmod(hash(node), blocks)")
    )


def _links(
    sets: list[OrderedShingleSet], _: list[bool], percent: int
) -> Iterator[tuple]:
    for left, right, similarity in find_similar_pairs(sets, percent):
        if sets[left].node != sets[right].node:
            yield *sorted([sets[left].node, sets[right].node]), similarity


def _iter_group_members(
    sets: list[OrderedShingleSet], seeds: list[bool], percent: int
) -> Iterator[tuple]:
    """Yield (lowest node, member node, first seed in input order or None) for each member of each component."""
    for component in find_connected_components(sets, percent):
        min_node = min(sets[index].node for index in component)
        seed = next(
            (sets[index].node for index in sorted(component) if seeds[index]), None
        )
        yield from ((min_node, sets[index].node, seed) for index in component)
