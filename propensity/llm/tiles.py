"""Exact Jaccard verification of LSH candidates, without materializing the candidate pairs.

Candidates are compared in *tiles* of bounded size, and each tile emits only enough links to connect its components.

1. A document's *leader* (the ``home`` column) is the document with the most collisions in any of its buckets.
   Documents with the same leader are split into blocks, each verified together with that leader. This resolves a
   cluster of near-duplicates in linear time, regardless of its size.
2. Candidates that have not been compared, and are not both linked to the same leader, are compared in a tile for
   their two blocks. They are prefiltered with ``sketches``, so texts are joined only for those that may have a link.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    explode,
    expr,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from propensity.llm.blocks import to_utf8_bytes
from propensity.llm.minhash import MinHash
from propensity.llm.sketches import (
    candidate_pair_mask,
    filter_candidate_assignments,
    sketch,
)
from propensity.llm.tables import with_group_totals
from propensity.runtime import checkpoint_dataframe

# A document with more shingles than this occupies multiple slots in a block.
_SHINGLES_PER_SLOT = 1_024

# Only the leader is replicated across its tiles, so they can be small and evenly sized.
_MEMBERS_PER_LEADER_TILE = 48

_MEMBERS_PER_SALT = 64


def _exact_shingles(text: bytes, width: int) -> set[tuple[bytes, ...]]:
    words = text.lower().split()
    return set(zip(*(words[offset:] for offset in range(min(width, len(words))))))


def find_tile_components(
    texts: list[bytes], component_ids: np.ndarray, minhash: MinHash
) -> np.ndarray:
    """Return the index of the first row in each row's connected component.

    Rows with equal ``component_ids`` are treated as already connected. Pairs are filtered by sketch first, which
    rejects most of them, and then by shingle hashes. Each link is confirmed on the exact word shingles.
    """
    shingle_sets = list(map(minhash.shingles, texts))
    threshold_pct = minhash.percent
    sizes = np.array(list(map(len, shingle_sets)))
    is_candidate = candidate_pair_mask(
        list(map(sketch, shingle_sets)), sizes, threshold_pct
    )
    _, first_indices, inverse = np.unique(
        component_ids, return_index=True, return_inverse=True
    )
    roots = first_indices[inverse]

    def is_near_duplicate(i: int, j: int) -> bool:
        n_shared = len(
            np.intersect1d(shingle_sets[i], shingle_sets[j], assume_unique=True)
        )
        if 100 * n_shared < threshold_pct * (sizes[i] + sizes[j] - n_shared):
            return False
        a, b = (_exact_shingles(texts[row], minhash.shingle_words) for row in (i, j))
        return 100 * len(a & b) >= threshold_pct * len(a | b)

    for row in range(1, len(texts)):
        candidates = np.flatnonzero(
            is_candidate[row, :row] & (roots[:row] != roots[row])
        )
        while len(candidates):
            if is_near_duplicate(row, candidates[0]):
                min_root, max_root = sorted(roots[[row, candidates[0]]])
                roots[roots == max_root] = min_root
            candidates = candidates[1:][roots[candidates[1:]] != roots[row]]
    return roots


def find_verified_links(
    members: DataFrame, texts: DataFrame, minhash: MinHash, block_size: int
) -> DataFrame:
    """Return id pairs that yield the same connected components as verifying every pair within each bucket.

    ``members`` has ``bucket``, ``bucket_size``, ``doc_id`` and ``n_shingles``; ``texts`` has their ids and texts.
    """
    # A document's weight is its collision count, which is highest at the centre of a near-duplicate cluster.
    members = checkpoint_dataframe(
        members.withColumn(
            "weight", F.sum("bucket_size").over(Window.partitionBy("doc_id"))
        )
    )
    leader_blocks = checkpoint_dataframe(
        _split_into_blocks(
            _assign_leaders(members),
            ["home"],
            min(block_size, _MEMBERS_PER_LEADER_TILE),
        )
    )
    assignments = leader_blocks.selectExpr(
        "xxhash64(home, part) AS tile", "home", "explode(array(doc_id, home)) AS doc_id"
    )
    leader_links = checkpoint_dataframe(
        _verify_tiles(
            assignments.distinct().withColumn("known", col("doc_id")), texts, minhash
        )
    )

    linked = leader_links.toDF("doc_id", "home").withColumn("attached", lit(True))
    link_status = leader_blocks.join(linked, ["doc_id", "home"], "left").selectExpr(
        "doc_id",
        "n_shingles",
        "home",
        "parts = 1 AS have_met",
        "coalesce(attached, doc_id = home) AS attached",
    )
    block_members = members.drop("n_shingles", "weight").join(
        _split_into_blocks(link_status, ["home", "attached"], block_size), "doc_id"
    )
    remaining = filter_candidate_assignments(
        _assign_remaining_tiles(checkpoint_dataframe(block_members), block_size),
        texts,
        minhash,
    )
    return leader_links.union(_verify_tiles(remaining, texts, minhash))


def _salted_bucket_join(members: DataFrame, per_bucket: DataFrame) -> DataFrame:
    """Join on ``bucket`` with a salt count proportional to ``bucket_size``, which both sides must contain."""
    n_salts = ceil(col("bucket_size") / _MEMBERS_PER_SALT)
    replicated = per_bucket.withColumn(
        "salt", explode(sequence(lit(0), n_salts - 1))
    ).drop("bucket_size")
    return members.withColumn("salt", pmod(xxhash64("doc_id"), n_salts)).join(
        replicated, ["bucket", "salt"]
    )


def _assign_leaders(members: DataFrame) -> DataFrame:
    leaders = members.groupBy("bucket", "bucket_size").agg(
        F.max(struct("weight", "doc_id")).alias("leader")
    )
    by_doc = _salted_bucket_join(members, leaders).groupBy("doc_id")
    return by_doc.agg(
        F.max("leader")["doc_id"].alias("home"), F.max("n_shingles").alias("n_shingles")
    )


def _split_into_blocks(
    docs: DataFrame, group_keys: list[str], block_size: int
) -> DataFrame:
    """Hash-partition each group of documents into ``parts`` blocks of about ``block_size`` slots."""
    n_slots = least(ceil(col("n_shingles") / _SHINGLES_PER_SLOT), lit(block_size))
    n_blocks = ceil(col("places") / block_size)
    with_totals = with_group_totals(
        checkpoint_dataframe(docs), group_keys, {"places": (F.sum, n_slots)}
    )
    return with_totals.withColumns(
        {"parts": n_blocks, "part": pmod(F.hash("doc_id"), n_blocks)}
    ).drop("places")


def _assign_remaining_tiles(members: DataFrame, block_size: int) -> DataFrame:
    """Assign each document to a tile for every block that holds a candidate it must still be compared with."""
    # Listing a group's blocks individually would make the join quadratic for large buckets, so those use the full range.
    span = f"if(bucket_size <= {block_size}, array(part, part), array(0, parts - 1))"
    blocks = members.selectExpr(
        "bucket", "bucket_size", f"struct(home, attached, {span} AS span) AS other"
    ).distinct()
    comparisons = (
        _salted_bucket_join(members, blocks)
        .filter("home != other.home OR NOT (have_met OR attached AND other.attached)")
        .select("doc_id", "home", "attached", "part", "other")
        .distinct()
        .withColumn(
            "other_part", expr("explode(sequence(other.span[0], other.span[1]))")
        )
    )
    block_ids = xxhash64("home", "attached", "part"), xxhash64(
        "other.home", "other.attached", "other_part"
    )
    tile_id = xxhash64(least(*block_ids), greatest(*block_ids))
    return comparisons.select(
        tile_id.alias("tile"),
        "home",
        "doc_id",
        expr("if(attached, home, doc_id) AS known"),
    )


def _verify_tiles(
    assignments: DataFrame, texts: DataFrame, minhash: MinHash
) -> DataFrame:
    """Link each assigned document to the root of its component within the tile, preferring a leader as the root."""

    def find_links(tile: pa.Table) -> pa.Table:
        tile = tile.sort_by([("is_guest", "ascending"), ("doc_id", "ascending")])
        component_ids = tile["known"].to_numpy()
        roots = component_ids[
            find_tile_components(to_utf8_bytes(tile["text"]), component_ids, minhash)
        ]
        return pa.table(
            list(
                np.unique(
                    np.stack([component_ids, roots])[:, component_ids != roots], axis=1
                )
            ),
            ["doc_id", "root"],
        )

    tile_docs = assignments.join(texts, "doc_id").selectExpr(
        "tile", "doc_id", "doc_id != home AS is_guest", "known", "text"
    )
    return tile_docs.groupBy("tile").applyInArrow(find_links, "doc_id long, root long")
