"""Near-duplicate clustering with bottom-k MinHash sketches, without enumerating candidate pairs.

1. Sketch each text as its k smallest shingle hashes under a single hash function. Texts with
   identical shingle sets collapse into one node.
2. Apply prefix filtering. Matching texts share many sketch values, so they share at least one of
   their rarest. Only those values are indexed, which keeps boilerplate out of the posting lists.
3. Choose the most representative text of each posting list as its hub. Lists with the same hub
   form a cell, so every candidate pair shares a cell and a text is shuffled per cell, not per pair.
4. Compare each hub with its cell. This connects most of each component in linear time.
5. Use the nodes outside a cell's largest component as probes against the rest of the cell, unless
   they have too many unique shingles to match anything in it. Probes run in rounds of increasing
   size, since a few of them often connect all the others.

Comparisons run in tiles of bounded size (``bottom_k.find_tile_edges``): candidates come from
posting list overlaps, are filtered by the union sketch estimate, and are verified by exact Jaccard
similarity. No list or cell is capped. Work is quadratic only in probes just below the threshold.
"""

from functools import partial

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskwatch.llm.batches import map_texts
from riskwatch.llm.bottom_k import NearDuplicateSettings, Shingles, find_tile_edges
from riskwatch.llm.components import connected_components
from riskwatch.llm.tables import (
    select_id_and_text,
    select_kept_rows,
    lazy_lookup,
    lookup,
    materialize,
    text_or_empty,
)

_SKETCH_SCHEMA = "n_shingles long, set_key binary, sketch array<long>"
_PROBE_GROWTH_FACTOR = 8


def find_near_duplicates(
    docs: DataFrame, settings: NearDuplicateSettings = NearDuplicateSettings()
) -> DataFrame:
    """Return each document's ``n_shingles``, ``component_id`` (its cluster's min id) and ``kept``.

    A text that is null or has no words has no shingles and matches nothing. Rows with a null id are
    matched normally; ``component_id`` is null only if every id in the component is null. Duplicate
    rows get the same result. Other columns are dropped.
    """
    members = _assign_components(docs, settings)
    component_ids = members.groupBy("label").agg(F.min("doc_id").alias("component_id"))
    is_kept = F.col("doc_id").eqNullSafe(F.col("component_id"))
    return lazy_lookup(members, component_ids, "label").select(
        "doc_id", "n_shingles", "component_id", is_kept.alias("kept")
    )


def drop_near_duplicates(
    docs: DataFrame, settings: NearDuplicateSettings = NearDuplicateSettings()
) -> DataFrame:
    """Keep exactly one row per component, choosing the smallest id and preserving all columns."""
    sort_key = F.struct(F.col("doc_id").isNull().alias("lacks_id"), "doc_id", "digest")
    representatives = (
        _assign_components(docs, settings)
        .groupBy("label")
        .agg(F.min(sort_key).alias("first"))
    )
    return select_kept_rows(docs, _digest(), representatives.select("first.*"))


def _digest() -> Column:
    return F.sha2(text_or_empty(), 256)


def _assign_components(docs: DataFrame, settings: NearDuplicateSettings) -> DataFrame:
    """Return each row's ``doc_id``, ``digest``, ``n_shingles`` and component ``label``."""
    texts = select_id_and_text(docs).withColumn("digest", _digest())
    sketched = map_texts(texts, partial(_compute_sketches, settings), _SKETCH_SCHEMA)
    rows = materialize(sketched.withColumn("row", F.monotonically_increasing_id()))
    first_row = F.min(
        F.struct(F.col("row").alias("node"), "digest", "n_shingles")
    ).alias("first")
    shingle_sets = (
        rows.filter(F.col("n_shingles") > 0).groupBy("set_key").agg(first_row)
    )
    nodes = materialize(shingle_sets.select("set_key", "first.*"))

    sketches = rows.select(F.col("row").alias("node"), "sketch").join(
        nodes, "node", "left_semi"
    )
    cells = _build_candidate_cells(_prefix_filter_postings(sketches, nodes, settings))
    candidate_nodes = nodes.join(cells.select("node").distinct(), "node")
    distinct_texts = texts.groupBy("digest").agg(F.first("text").alias("text"))
    candidates = materialize(
        candidate_nodes.join(distinct_texts, "digest").select(
            "node", "n_shingles", "text"
        )
    )

    labels = _with_component_labels(
        nodes, _find_component_roots(cells, candidates, settings)
    ).select("set_key", "label")
    return lazy_lookup(rows, labels, "set_key", "left").select(
        "doc_id", "digest", "n_shingles", F.coalesce("label", "row").alias("label")
    )


def _compute_sketches(
    settings: NearDuplicateSettings, texts: pa.Array
) -> dict[str, list]:
    shingle_sets = Shingles(texts, settings.shingle_words).hashed_sets()
    return {
        "n_shingles": [len(hashes) for hashes in shingle_sets],
        "set_key": [xxhash.xxh3_128_digest(hashes) for hashes in shingle_sets],
        "sketch": [hashes[: settings.sketch_size] for hashes in shingle_sets],
    }


def _prefix_filter_postings(
    sketches: DataFrame, nodes: DataFrame, settings: NearDuplicateSettings
) -> DataFrame:
    """Index each node's shared values except the n - 1 most frequent, for a minimum overlap of n."""
    postings = sketches.select("node", F.explode("sketch").alias("value"))
    value_counts = postings.groupBy("value").count().filter(F.col("count") > 1)
    shared_values = F.sort_array(F.collect_list(F.struct("count", "value"))).alias(
        "shared"
    )
    min_overlap = F.least(
        F.lit(settings.least_overlap()),
        F.ceil(F.col("n_shingles") * settings.percent / 100),
    )
    log_count_sum = F.aggregate(
        "shared.count", F.lit(0.0), lambda acc, count: acc + F.log(count)
    )
    prefix_values = F.slice(
        "shared.value", 1, (F.size("shared") - min_overlap + 1).cast("int")
    )
    return materialize(
        lookup(postings, value_counts, "value")
        .groupBy("node")
        .agg(shared_values)
        .join(nodes, "node")
        .filter(F.size("shared") >= min_overlap)
        .select(
            "node",
            "n_shingles",
            (log_count_sum / F.least("n_shingles", F.lit(settings.sketch_size))).alias(
                "typicality"
            ),
            F.explode(prefix_values).alias("value"),
        )
    )


def _build_candidate_cells(postings: DataFrame) -> DataFrame:
    """Pair each ``hub`` with every ``node`` in its posting lists, including itself."""
    hub = F.max(F.struct("typicality", "node"))["node"].alias("hub")
    hubs = (
        postings.groupBy("value")
        .agg(hub, F.count("*").alias("n"))
        .filter(F.col("n") > 1)
    )
    postings_with_hub = lazy_lookup(postings, hubs, "value")
    return materialize(postings_with_hub.select("hub", "node", "n_shingles").distinct())


def _find_component_roots(
    cells: DataFrame, candidates: DataFrame, settings: NearDuplicateSettings
) -> DataFrame:
    is_hub = F.col("node") == F.col("hub")
    initial_members = cells.withColumns({"label": F.col("node"), "is_probe": is_hub})
    roots = connected_components(
        _links(_assign_tiles(initial_members, 1, settings), candidates, settings)
    )

    members = _with_probe_flags(_with_component_labels(cells.filter(~is_hub), roots))
    max_probe_blocks = 1
    if members.isEmpty():
        return roots
    members = _prune_candidates(members, candidates, settings)
    while True:
        tiled = _assign_tiles(members, max_probe_blocks, settings)
        edges = _links(tiled, candidates, settings)
        roots = connected_components(edges.unionByName(roots.toDF("left", "right")))
        pending = tiled.filter(F.col("has_more") & ~F.col("is_probe")).select(
            *cells.columns
        )
        if pending.count() == 0:
            return roots
        members = _with_probe_flags(_with_component_labels(pending, roots))
        max_probe_blocks = max_probe_blocks * _PROBE_GROWTH_FACTOR


def _with_component_labels(rows: DataFrame, roots: DataFrame) -> DataFrame:
    labelled = rows.join(roots, "node", "left").withColumn(
        "label", F.coalesce("root", "node")
    )
    return labelled.drop("root")


def _with_probe_flags(members: DataFrame) -> DataFrame:
    """Keep cells with multiple components and flag nodes outside the largest one as probes."""
    largest_label = F.max(F.struct("count", "label"))["label"].alias("largest")
    component_sizes = members.groupBy("hub", "label").count()
    disconnected_cells = (
        component_sizes.groupBy("hub")
        .agg(largest_label, F.count("*").alias("n"))
        .filter(F.col("n") > 1)
    )
    is_probe = F.col("label") != F.col("largest")
    return materialize(
        lazy_lookup(members, disconnected_cells, "hub").select(
            *members.columns, is_probe.alias("is_probe")
        )
    )


def _prune_candidates(
    members: DataFrame, candidates: DataFrame, settings: NearDuplicateSettings
) -> DataFrame:
    """Drop nodes that have too many unique shingles to match any text in their cell.

    Sets of sizes a and b match at threshold t if and only if they share at least
    t / (1 + t) * (a + b) shingles. Pruning avoids comparing texts that only share a template.
    """

    def compute_shingles(texts: pa.Array) -> dict[str, list]:
        return {"shingles": Shingles(texts, settings.shingle_words).hashed_sets()}

    texts = candidates.join(members.select("node").distinct(), "node").select(
        "node", "text"
    )
    unique_shingle_counts = (
        map_texts(texts, compute_shingles, "shingles array<long>")
        .select("node", F.explode("shingles").alias("shingle"))
        .groupBy("shingle")
        .agg(F.count("*").alias("holders"), F.min("node").alias("node"))
        .filter(F.col("holders") == 1)
        .groupBy("node")
        .agg(F.count("*").alias("own"))
    )
    min_sizes = members.groupBy("hub").agg(F.min("n_shingles").alias("smallest"))
    size = F.col("n_shingles")
    percent = settings.percent
    min_match_size = F.greatest("smallest", F.ceil(size * percent / 100))
    return materialize(
        lazy_lookup(members, min_sizes, "hub")
        .join(unique_shingle_counts, "node", "left")
        .filter(
            (size - F.zeroifnull("own")) * (100 + percent)
            >= percent * (size + min_match_size)
        )
        .select(*members.columns)
    )


def _assign_tiles(
    members: DataFrame, max_probe_blocks: int, settings: NearDuplicateSettings
) -> DataFrame:
    """Partition each cell into a grid: one member block per ``row``, one probe block per ``column``.

    Only the first ``max_probe_blocks`` probe blocks are used; ``has_more`` flags cells with more.
    """
    weight = F.least(
        F.col("n_shingles") + 2 * settings.sketch_size, F.lit(settings.block_shingles)
    )
    block_counts = members.groupBy("hub").agg(
        F.ceil(
            F.sum(F.when(F.col("is_probe"), weight)) / settings.block_shingles
        ).alias("across"),
        F.ceil(F.sum(weight) / settings.block_shingles).alias("rows"),
        F.count("*").alias("n"),
    )
    members_with_counts = lazy_lookup(
        members, block_counts.filter("n > 1 AND across > 0"), "hub"
    )
    node_hash = F.xxhash64("node", F.lit(max_probe_blocks))
    return members_with_counts.withColumns(
        {
            "row": F.pmod(node_hash, "rows"),
            "column": F.pmod(node_hash, "across"),
            "columns": F.least("across", F.lit(max_probe_blocks)),
            "is_probe": F.col("is_probe")
            & (F.pmod(node_hash, "across") < max_probe_blocks),
            "has_more": F.col("across") > max_probe_blocks,
        }
    )


def _links(
    tiled: DataFrame, candidates: DataFrame, settings: NearDuplicateSettings
) -> DataFrame:
    """Replicate texts across their grid row, probes also across their column, and find tile edges."""
    row, column, n_rows, n_columns = map(F.col, ("row", "column", "rows", "columns"))
    row_tiles = F.sequence(row * n_columns, (row + 1) * n_columns - 1)
    column_tiles = F.sequence(column, n_rows * n_columns - 1, n_columns)
    tiles = F.when(F.col("is_probe"), F.array_union(row_tiles, column_tiles)).otherwise(
        row_tiles
    )
    is_tile_probe = F.col("is_probe") & (F.col("tile") % n_columns == column)
    # Set the partition count explicitly: near duplicates compress so well that Spark's size-based
    # coalescing would leave very few tasks.
    n_partitions = int(tiled.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (
        tiled.withColumn("tile", F.explode(tiles))
        .join(candidates.select("node", "text"), "node")
        .select("hub", "tile", "label", is_tile_probe.alias("is_probe"), "text")
        .repartition(n_partitions, "hub", "tile")
        .groupBy("hub", "tile")
        .applyInArrow(
            lambda tile: find_tile_edges(settings, tile), "left long, right long"
        )
    )
