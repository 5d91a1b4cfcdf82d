"""Cluster near-duplicates using SuperMinHash, LSH banding, exact verification and union-find.

No step enumerates the pairs in a bucket, and bucket sizes are not capped:

1. Documents with identical shingle sets are deduplicated.
2. Each document that shares a bucket is grouped by the minimum ``doc_id`` across its buckets.
   Groups are split into blocks. Each task verifies a tile (a pair of blocks) on the full shingle
   sets and emits only a spanning forest of the matches. In a large group, one block is compared
   with all the others, which is linear and enough to connect a large cluster of near-duplicates.
3. A bucket is resolved if its members were compared in one tile or are already connected. Members
   of unresolved buckets, typically texts that share boilerplate, go through an exact prefix
   filter. Those that could still gain an edge are compared exhaustively, again in tiles.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_set,
    count,
    explode,
    floor,
    greatest,
    least,
    lit,
    max_by,
    pmod,
    sequence,
    sort_array,
    struct,
    when,
    xxhash64,
)

from windrow.llm.components import EDGE_SCHEMA, relabel, find_component_roots
from windrow.llm.corpus import drop_null_doc_ids, select_texts
from windrow.llm.kernels.minhash import SimilarityConfig
from windrow.operators.skew import LookupTable
from windrow.workspace import Materializer, materialize, scratch_tables

_SKETCH_SCHEMA = (
    "doc_id bigint, n_shingles bigint, set_digest binary, buckets array<bigint>"
)
# A document takes one extra block slot per this many shingles, which bounds block size in bytes.
_SHINGLES_PER_PLACE = 2_000


def find_near_duplicate_groups(
    documents: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    block_size: int = 128,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each input row.

    Texts are split into words on ASCII whitespace, with A-Z lowercased. A text is represented by
    its set of shingles, or by its whole word sequence if shorter than one shingle. Two documents
    share an edge if their Jaccard similarity is at least the threshold. ``component_id`` is the
    minimum ``doc_id`` in the connected component, and that document is marked ``kept``.

    Null, empty and blank texts have no shingles and no edges. Rows with the same ``doc_id`` are
    treated as one document with the union of their edges, but each gets its own output row.
    ``block_size`` is measured in documents and only affects how the work is partitioned.
    """
    texts = select_texts(documents)
    with scratch_tables(documents.sparkSession) as save:
        sketches = save(texts.mapInArrow(similarity.sketch, _SKETCH_SCHEMA))
        non_empty = sketches.filter("n_shingles > 0")
        non_empty = _find_shared_keys(non_empty, "set_digest", "doc_id").join(
            non_empty, ["set_digest"], "left"
        )
        exact_roots = find_component_roots(_link_to_min_doc_id(non_empty), save)
        deduplicated = non_empty.filter("least IS NULL OR least = doc_id")
        groups = sketches.select(
            "doc_id", "n_shingles", col("doc_id").alias("component_id")
        )
        for roots in (
            exact_roots,
            *_SimilarityLinker(similarity, block_size, save).merges(
                deduplicated, texts
            ),
        ):
            groups = relabel(groups, "component_id", roots)
        return materialize(
            groups.withColumn("kept", col("doc_id") == col("component_id"))
        )


def drop_near_duplicates(
    documents: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the full row with the minimum ``doc_id`` from each near-duplicate group.

    If several rows share that ``doc_id``, keep one whose text sorts last.
    """
    duplicates = LookupTable.of(
        find_near_duplicate_groups(documents, similarity)
        .groupBy("doc_id", "kept")
        .count()
        .filter("NOT kept OR count > 1")
    )
    records = drop_null_doc_ids(documents).select(
        "doc_id", struct("*").alias("document")
    )
    deduplicated = duplicates.join(records, ["doc_id"], "left_anti")
    if duplicates.table.filter("kept").count():
        duplicates_by_id = (
            duplicates.join(records, ["doc_id"]).filter("kept").groupBy("doc_id")
        )
        deduplicated = deduplicated.union(
            duplicates_by_id.agg(max_by("document", struct("document.text")))
        )
    return deduplicated.select("document.*")


def _find_shared_keys(members: DataFrame, key_col: str, id_col: str) -> LookupTable:
    """Return keys shared by distinct IDs, with their min doc_id (``least``) and ``n_members``."""
    keys = members.groupBy(key_col).agg(
        F.min("doc_id").alias("least"),
        count("*").alias("n_members"),
        (F.min(id_col) < F.max(id_col)).alias("is_shared"),
    )
    return LookupTable.of(keys.filter("is_shared").drop("is_shared"))


def _link_to_min_doc_id(members: DataFrame) -> DataFrame:
    return members.filter("doc_id > least").selectExpr(
        "doc_id AS node", "least AS root"
    )


class _SimilarityLinker:
    """Finds similarity edges between documents with distinct shingle sets."""

    def __init__(
        self, similarity: SimilarityConfig, block_size: int, save: Materializer
    ):
        self._similarity = similarity
        self._save = save
        n_slots = 1 + col("n_shingles") / _SHINGLES_PER_PLACE
        self._share_of_block = least(n_slots / block_size, lit(1.0))

    def merges(self, sketches: DataFrame, texts: DataFrame) -> list[LookupTable]:
        """Return root lookup tables that, applied in order, map each document to its component."""
        save = self._save
        entries = sketches.select(
            "doc_id", "n_shingles", explode("buckets").alias("bucket")
        )
        entries = save(
            _find_shared_keys(entries, "bucket", "doc_id").join(entries, ["bucket"])
        )
        candidates = LookupTable.of(
            entries.groupBy("doc_id").agg(
                F.min("least").alias("group"), F.max("n_shingles").alias("n_shingles")
            )
        )
        if candidates.is_empty:
            return []
        n_blocks = ceil(F.sum(self._share_of_block)).alias("n_blocks")
        group_sizes = LookupTable.of(candidates.table.groupBy("group").agg(n_blocks))
        texts = save(group_sizes.join(candidates.join(texts, ["doc_id"]), ["group"]))
        block = pmod(xxhash64("doc_id"), "n_blocks")
        initial_roots = find_component_roots(
            self._verify(texts, block, n_leading=lit(1)), save
        )

        def with_component(df: DataFrame) -> DataFrame:
            return relabel(
                df.withColumn("component", col("doc_id")), "component", initial_roots
            )

        entries = group_sizes.join(
            candidates.join(entries.drop("n_shingles"), ["doc_id"]), ["group"]
        )
        unresolved = self._unsettled(with_component(entries))
        if unresolved is None:
            return [initial_roots]
        texts = unresolved.join(
            texts.drop("group", "n_blocks"), ["doc_id"], "left_semi"
        )
        texts = with_component(texts)
        prefixes = self._prefixes(texts)
        shared_shingles = _find_shared_keys(prefixes, "shingle", "component")
        if shared_shingles.is_empty:
            return [initial_roots]
        edges = self._verify_rivals(texts, shared_shingles.join(prefixes, ["shingle"]))
        edges = relabel(
            relabel(edges, "node", initial_roots), "root", initial_roots
        ).filter("node != root")
        oriented_edges = edges.select(greatest("node", "root"), least("node", "root"))
        return [
            initial_roots,
            find_component_roots(oriented_edges.toDF("node", "root").distinct(), save),
        ]

    def _unsettled(self, entries: DataFrame) -> LookupTable | None:
        """Return each ``doc_id`` in a bucket that may have undiscovered edges, or ``None``."""
        in_same_tile = (F.max("n_blocks") == 1) & (F.min("group") == F.max("group"))
        is_unresolved = (F.min("component") < F.max("component")) & ~in_same_tile
        buckets = entries.groupBy("bucket").agg(is_unresolved.alias("is_open"))
        buckets = LookupTable.of(buckets.filter("is_open"))
        if buckets.is_empty:
            return None
        return LookupTable.of(
            buckets.join(entries, ["bucket"], "left_semi").select("doc_id").distinct()
        )

    def _prefixes(self, texts: DataFrame) -> DataFrame:
        """Return the prefix shingles that could link each text to another component.

        Shingles unique to one component sort first, then the rest by ascending frequency. Two sets
        with similarity at least t must overlap within the first n - ceil(t * n) + 1 shingles of
        each, where n is that set's size. Boilerplate sorts last, so it only appears in the prefix
        of texts that contain little else.
        """
        shingle_sets = texts.select("doc_id", "component", "text").mapInArrow(
            self._similarity.shingles,
            "doc_id bigint, component bigint, shingles array<bigint>",
        )
        set_cols = ("doc_id", "component", "set_hash", "size")
        shingle_sets = shingle_sets.withColumns(
            {"set_hash": xxhash64("shingles"), "size": F.size("shingles")}
        )
        shingles = shingle_sets.select(*set_cols, explode("shingles").alias("shingle"))
        size = col("size").cast("bigint")
        shared = col("shared")
        min_overlap = floor((size * self._similarity.percent + 99) / 100)
        prefix = F.slice(
            shared["shingle"], 1, greatest(F.size(shared) - min_overlap + 1, lit(0))
        )
        return LookupTable.of(
            _find_shared_keys(shingles, "shingle", "component")
            .join(shingles, ["shingle"])
            .groupBy(*set_cols)
            .agg(
                sort_array(collect_set(struct("n_members", "shingle"))).alias("shared")
            )
            .select("doc_id", "component", explode(prefix).alias("shingle"))
        ).table

    def _verify_rivals(self, texts: DataFrame, prefixes: DataFrame) -> DataFrame:
        """Exhaustively compare texts that are connected by shared prefix shingles.

        A group's largest component needs no internal edges, so its blocks are not leading blocks.
        """
        roots = find_component_roots(
            _link_to_min_doc_id(prefixes).distinct(), self._save
        )
        members = prefixes.select("doc_id", col("doc_id").alias("group")).distinct()
        texts = LookupTable.of(relabel(members, "group", roots)).join(texts, ["doc_id"])
        size = col("size")
        n_leading = col("n_leading")
        n_other = col("n_other")
        group_sizes = (
            texts.groupBy("group", "component")
            .agg(F.sum(self._share_of_block).alias("size"))
            .groupBy("group")
            .agg(
                max_by("component", size).alias("largest"),
                ceil(F.sum(size) - F.max(size)).alias("n_leading"),
                ceil(F.max(size)).alias("n_other"),
            )
        )
        texts = (
            LookupTable.of(group_sizes)
            .join(texts, ["group"])
            .withColumn("n_blocks", n_leading + n_other)
        )
        doc_hash = xxhash64("doc_id")
        is_leading = col("component") != col("largest")
        trailing_block = n_leading + pmod(doc_hash, n_other)
        block = when(is_leading, pmod(doc_hash, n_leading)).otherwise(trailing_block)
        return self._verify(texts, block, n_leading)

    def _verify(self, texts: DataFrame, block: Column, n_leading: Column) -> DataFrame:
        """Compare each group's first ``n_leading`` blocks with all its blocks, one tile per pair."""
        this_block = col("block")
        other_block = col("partner")
        n_blocks = col("n_blocks")
        n_pairs = when(this_block < n_leading, n_blocks).otherwise(n_leading)
        similarity = self._similarity
        return LookupTable.of(
            texts.withColumn("block", block)
            .withColumn("partner", explode(sequence(lit(0), n_pairs - 1)))
            .filter((this_block != other_block) | (n_blocks == 1))
            .select(
                "doc_id",
                "text",
                "group",
                least(this_block, other_block),
                greatest(this_block, other_block),
            )
            .toDF("doc_id", "text", "group", "low", "high")
            .groupBy("group", "low", "high")
            .applyInArrow(lambda tile: similarity.link(tile), EDGE_SCHEMA)
        ).table
