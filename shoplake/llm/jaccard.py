"""Exact self-join of documents on the Jaccard similarity of their word shingles.

1. Prune documents that share too few shingles with the rest of the corpus (see ``shingles``), and
   deduplicate identical shingle sets.
2. Apply prefix filtering: two similar sets must share one of their rarest shingles, their *prefix*
   (Chaudhuri, Ganti and Kaushik, ICDE 2006). Each set's most common prefix shingle is its blocking key,
   which groups near-duplicates into a *family*. When two families share a prefix shingle, the smaller
   (*guest*) is compared against the larger (*host*). Candidate pairs of sets are never enumerated.
3. Split each family, and the union of its guests, into chunks of bounded size. Overlaps between chunks
   are counted per fragment and summed (see ``overlaps``).

Nothing is capped or sampled, so every similar pair is found. Null, empty and blank texts match nothing,
duplicate rows match each other, other columns are ignored, and empty input produces empty output.
"""

from dataclasses import dataclass
from fractions import Fraction
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_sort,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    row_number,
    sequence,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from shoplake.functions.columns import floor_div
from shoplake.llm.bundles import BundleConfig
from shoplake.llm.documents import (
    ROW_KEY_COLUMNS,
    Corpus,
    measure_corpus,
    ordering_id,
    row_struct,
)
from shoplake.llm.overlaps import tile_links
from shoplake.llm.shingles import build_candidate_sets
from shoplake.operators.components import connected_components
from shoplake.operators.joins import lookup_join
from shoplake.operators.ranking import top_per_group
from shoplake.sources.scratch import materialize, release

# Up to this many chunks, an all-pairs comparison is cheaper than a pre-pass that might avoid it.
_FEW_CHUNKS = 8


class SimilarityGraph(NamedTuple):
    """The similarity graph of a corpus, with edges between identical sets left implicit.

    ``members`` has one row per document: ``doc_id``, ``n_shingles`` and ``class_id``, the smallest id with
    the same shingle set. ``pairs`` has ``a <= b`` and ``jaccard`` for each matching pair of distinct sets.
    """

    members: DataFrame
    pairs: DataFrame


@dataclass(frozen=True)
class JaccardJoin:
    """Matches documents whose ``shingle_words``-word shingle sets have a similarity of at least ``threshold``.

    The other fields limit the data per task and never affect results: a chunk holds at most roughly
    ``chunk_sets`` sets or ``chunk_shingles`` shingles, and is split into ``fragments`` segments.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    fragments: int = 4
    chunk_sets: int = 512
    chunk_shingles: int = 2**18
    bundling: BundleConfig = BundleConfig()

    def __post_init__(self):
        if self.shingle_words < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "shingle_words must be at least 1, and threshold above 0 and at most 1"
            )

    @property
    def _ratio(self) -> Fraction:
        return Fraction(self.threshold).limit_denominator(10**6)

    def components(self, docs: DataFrame) -> DataFrame:
        """Return each row's ``doc_id``, ``n_shingles`` and ``component_id``, the smallest id in its connected component."""
        component_rows = self._components(measure_corpus(docs))
        return component_rows.select(
            "doc_id", "n_shingles", col("first.doc_id").alias("component_id")
        )

    def drop_near_copies(self, docs: DataFrame) -> DataFrame:
        """Keep the row with the smallest ``doc_id`` in each component, unchanged. Rows without words are all kept."""
        corpus = measure_corpus(docs)
        is_representative = (col("id") == col("first.id")) & (
            col("variant") == col("first.variant")
        )
        duplicate_keys = (
            self._components(corpus)
            .where(col("n_shingles") > 0)
            .groupBy(*ROW_KEY_COLUMNS, is_representative.alias("stays"))
            .count()
            .where(~col("stays") | (col("count") > 1))
        )
        duplicate_keys = materialize(duplicate_keys, "near-copies")
        rows = docs.select(row_struct(), ordering_id(), corpus.variant)
        result = lookup_join(rows, duplicate_keys, ROW_KEY_COLUMNS, "left_anti").select(
            "row"
        )
        retained_keys = duplicate_keys.where("stays")
        if not retained_keys.isEmpty():
            deduplicated = top_per_group(
                lookup_join(rows, retained_keys, ROW_KEY_COLUMNS, "left_semi"),
                ROW_KEY_COLUMNS,
                ROW_KEY_COLUMNS,
                1,
                "listing",
            )
            result = result.union(deduplicated.select("row"))
        return result.select("row.*")

    def links(self, docs: DataFrame) -> SimilarityGraph:
        """Return the full similarity graph. Unlike :meth:`components`, this is quadratic in near-duplicate cluster size."""
        candidate_rows, sets = self._distinct_sets(measure_corpus(docs))
        prefixes = self._prefixes(sets)
        family_members = self._chunked(_assign_families(prefixes))
        pairs = self._compared(
            sets, self._seated(prefixes, family_members), spanning=False
        )
        members = _with_group_representative(
            candidate_rows, sets.select("digest", col("set").alias("group"))
        )
        members = members.withColumn("class_id", col("first.doc_id"))
        classes = (
            members.select("group", "class_id")
            .where(col("group").isNotNull())
            .distinct()
        )
        for endpoint in "ab":
            pairs = lookup_join(
                pairs, classes.toDF(endpoint, f"{endpoint}_id"), [endpoint]
            )
        endpoints = array_sort(array("a_id", "b_id"))
        pairs = materialize(
            pairs.select(endpoints[0].alias("a"), endpoints[1].alias("b"), "jaccard"),
            "similar-pairs",
        )
        release(candidate_rows, sets, prefixes, family_members)
        return SimilarityGraph(
            members.select("doc_id", "n_shingles", "class_id"), pairs
        )

    def _components(self, corpus: Corpus) -> DataFrame:
        """Return each row's ``doc_id``, row key and ``n_shingles``, with its component's representative as ``first``."""
        candidate_rows, sets = self._distinct_sets(corpus)
        prefixes = self._prefixes(sets)
        family_members = self._with_crowds_connected(
            sets, self._chunked(_assign_families(prefixes))
        )
        known_edges = family_members.where("family.connected").select(
            col("family.name").alias("a"), col("set").alias("b")
        )
        new_edges = self._compared(
            sets, self._seated(prefixes, family_members), spanning=True
        )
        labels = connected_components(
            new_edges.select("a", "b").union(known_edges)
        ).toDF("set", "label")

        groups = lookup_join(sets.select("digest", "set"), labels, ["set"], "left")
        result = _with_group_representative(
            candidate_rows,
            groups.select("digest", coalesce("label", "set").alias("group")),
        )
        release(candidate_rows, sets, prefixes, family_members)
        return result

    def _distinct_sets(self, corpus: Corpus) -> tuple[DataFrame, DataFrame]:
        """Return all rows (with a null digest if pruned) and the distinct candidate sets, each with a ``set`` id."""
        candidate_rows = build_candidate_sets(
            corpus, self.shingle_words, self._ratio, self.bundling
        )
        sets = candidate_rows.where(col("digest").isNotNull()).select(
            "digest", col("n_shingles").alias("size"), "shingles"
        )
        # The window leaves each partition sorted by digest, so a retried task assigns the same ids.
        distinct_sets = top_per_group(sets, ["digest"], ["size"], 1, "copy").drop(
            "copy"
        )
        return candidate_rows, materialize(
            distinct_sets.withColumn("set", monotonically_increasing_id()), "sets"
        )

    def _prefixes(self, sets: DataFrame) -> DataFrame:
        """Return one row per ``set`` and prefix ``shingle``, excluding shingles that occur in only one set."""
        size = col("size")
        set_shingles = sets.select("set", size, explode("shingles").alias("shingle"))
        shared_shingles = (
            set_shingles.groupBy("shingle").count().where(col("count") > 1)
        )
        # In descending frequency order, the prefix starts at the rank equal to the minimum overlap for a match.
        min_overlap = -floor_div(-size * self._ratio.numerator, self._ratio.denominator)
        rank = row_number().over(
            Window.partitionBy("set").orderBy(desc("count"), "shingle")
        )
        ranked = lookup_join(set_shingles, shared_shingles, ["shingle"]).withColumn(
            "rank", rank
        )
        return materialize(
            ranked.where(col("rank") >= min_overlap).select("set", size, "shingle"),
            "prefixes",
        )

    def _chunked(self, family_members: DataFrame) -> DataFrame:
        """Assign each set to a ``chunk`` of its family, and add the family totals ``sets``, ``load`` and ``chunks``."""
        load = F.sum(greatest("size", lit(self.chunk_shingles // self.chunk_sets)))
        family_stats = family_members.groupBy("family").agg(
            count("*").alias("sets"), load.alias("load")
        )
        family_stats = family_stats.withColumn(
            "chunks", self._chunks(col("sets"), col("load"))
        )
        return materialize(
            lookup_join(family_members, family_stats, ["family"]).withColumn(
                "chunk", _chunk_index("chunks")
            ),
            "families",
        )

    def _chunks(self, sets: Column, load: Column) -> Column:
        return least(sets, ceil(load / self.chunk_shingles))

    def _with_crowds_connected(
        self, sets: DataFrame, family_members: DataFrame
    ) -> DataFrame:
        """Pre-cluster large groups of near-duplicates to avoid an all-pairs comparison.

        A family with many chunks is compared against its first chunk, a random sample, which connects
        most of such a group at linear cost. Each resulting large component becomes a ``connected``
        family that needs no further internal comparisons.
        """
        large_families = family_members.where(col("chunks") > _FEW_CHUNKS)
        if large_families.isEmpty():
            return family_members
        family = col("family")
        last_chunk = when(col("chunk") == 0, col("chunks") - 1).otherwise(0)
        edges = self._compared(
            sets,
            large_families.withColumns({"first": lit(0), "last": last_chunk}),
            spanning=True,
        )
        labels = connected_components(edges.select("a", "b")).toDF("set", "label")
        large_components = (
            labels.groupBy("label")
            .count()
            .where(col("count") > self.chunk_sets // 2)
            .select("label")
        )
        labelled = lookup_join(
            family_members,
            lookup_join(labels, large_components, ["label"]),
            ["set"],
            "left",
        )
        family = when(
            col("label").isNotNull(), _family_struct(col("label"), connected=True)
        ).otherwise(family)
        reassigned = self._chunked(
            labelled.select("set", "size", family.alias("family"))
        )
        release(family_members)
        return reassigned

    def _visits(self, prefixes: DataFrame, family_members: DataFrame) -> DataFrame:
        """Return family pairs (``guest``, larger ``host``) that share a prefix shingle and pass the set-size filter."""
        family = struct("load", "family", "sets", "chunks").alias("party")
        postings = (
            prefixes.join(family_members.drop("size"), "set")
            .groupBy("shingle", family)
            .agg(F.min("size"), F.max("size"))
        )
        guests, hosts = (
            postings.toDF("shingle", role, f"{role}_least", f"{role}_most")
            for role in ("guest", "host")
        )

        def passes_size_filter(role: str, other_role: str) -> Column:
            return (
                col(f"{role}_most") * self._ratio.denominator
                >= col(f"{other_role}_least") * self._ratio.numerator
            )

        is_candidate = (
            (col("guest") < col("host"))
            & passes_size_filter("guest", "host")
            & passes_size_filter("host", "guest")
        )
        return (
            lookup_join(guests, hosts, ["shingle"])
            .where(is_candidate)
            .select("guest", "host")
            .distinct()
        )

    def _seated(self, prefixes: DataFrame, family_members: DataFrame) -> DataFrame:
        """Assign each ``set`` to a ``chunk`` in its own ``family`` and in each host family.

        ``first`` and ``last`` give the range of chunks to compare against. Guest chunks are numbered after
        the host's chunks and are compared only against those.
        """
        num_chunks = col("chunks")
        num_guest_chunks = col("guest_chunks")
        family_pairs = materialize(
            self._visits(prefixes, family_members).select(
                "guest", "host.family", "host.chunks"
            ),
            "visits",
        )
        required_chunks = self._chunks(F.sum("guest.sets"), F.sum("guest.load"))
        guest_chunk_counts = family_pairs.groupBy("family").agg(
            required_chunks.alias("guest_chunks")
        )
        family_pairs = lookup_join(
            family_pairs.withColumn("guest", col("guest.family")),
            guest_chunk_counts,
            ["family"],
        )
        guests = lookup_join(
            family_members.select("set", col("family").alias("guest")),
            family_pairs,
            ["guest"],
        )
        guests = guests.select(
            "set",
            "family",
            num_chunks + _chunk_index("guest_chunks"),
            lit(0),
            num_chunks - 1,
        )
        hosts = lookup_join(family_members, guest_chunk_counts, ["family"], "left")
        first_chunk = when(
            col("family.connected") | (col("sets") == 1), num_chunks
        ).otherwise(0)
        last_chunk = num_chunks + zeroifnull(num_guest_chunks) - 1
        return hosts.select(
            "set",
            "family",
            "chunk",
            first_chunk.alias("first"),
            last_chunk.alias("last"),
        ).union(guests)

    def _compared(
        self, sets: DataFrame, chunk_assignments: DataFrame, spanning: bool
    ) -> DataFrame:
        """Compare the assigned pairs of chunks and return the similarity edges between their sets."""
        chunk = col("chunk")
        other_chunk = col("facing")
        tile = struct(
            "family", least(chunk, other_chunk), greatest(chunk, other_chunk)
        ).cast("string")
        members = (
            lookup_join(
                chunk_assignments.where(col("first") <= col("last")),
                sets.select("set", "shingles"),
                ["set"],
            )
            .withColumn("facing", explode(sequence("first", "last")))
            .withColumns(
                {
                    "tile": tile,
                    "left": chunk <= other_chunk,
                    "right": chunk >= other_chunk,
                }
            )
        )
        return tile_links(members, self._ratio, self.fragments, spanning)


def _chunk_index(num_chunks_col: str) -> Column:
    return pmod(xxhash64("set"), col(num_chunks_col))


def _family_struct(name: Column, connected: bool) -> Column:
    return struct(name.alias("name"), lit(connected).alias("connected"))


def _assign_families(prefixes: DataFrame) -> DataFrame:
    """Assign each set with a shared prefix shingle to a ``family``, keyed by its most common prefix shingle."""
    shared_shingles = prefixes.groupBy("shingle").count().where(col("count") > 1)
    blocking_key = F.max(struct("count", "shingle"))["shingle"]
    grouped_by_set = lookup_join(prefixes, shared_shingles, ["shingle"]).groupBy(
        "set", "size"
    )
    return grouped_by_set.agg(
        _family_struct(blocking_key, connected=False).alias("family")
    )


def _with_group_representative(
    candidate_rows: DataFrame, groups: DataFrame
) -> DataFrame:
    """Add each row's ``group`` by digest, and the row key and ``doc_id`` of the group's representative as ``first``.

    A pruned row has no group and is its own representative.
    """
    rows = candidate_rows.drop("shingles")
    is_pruned = col("digest").isNull()
    rows = lookup_join(rows.where(~is_pruned), groups, ["digest"]).unionByName(
        rows.where(is_pruned), allowMissingColumns=True
    )
    rows = materialize(rows.drop("digest"), "groups")
    row_key = struct(*ROW_KEY_COLUMNS, "doc_id")
    grouped_rows = rows.where(col("group").isNotNull())
    representatives = grouped_rows.groupBy("group").agg(F.min(row_key).alias("first"))
    return lookup_join(grouped_rows, representatives, ["group"]).unionByName(
        rows.where(col("group").isNull()).withColumn("first", row_key)
    )
