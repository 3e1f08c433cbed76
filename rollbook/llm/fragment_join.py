"""Cluster sets with a vertically partitioned Jaccard similarity join (Rong et al., 2017).

Shingles are ordered globally: rare before frequent, then by hash. That order is partitioned into
fragments, which splits every set into segments. The overlap of two sets is counted per fragment and
summed per pair, so no task needs both sets in full.

By prefix filtering, two sets can only be similar if they share one of their first, rarest shingles.
The sets that share such a shingle form a bucket. Instead of generating all pairs in a bucket, its
members probe it in passes, first one, then 64 times as many in each pass, skipping pairs that are
already connected. Members of the bucket's largest component (``home``) defer probing for as long as
it is the largest. After the last pass all other members have probed, so the components are exact,
while a group of near-duplicates costs about one comparison per member.
"""

from fractions import Fraction

from pyspark.sql import DataFrame

from rollbook.llm.rows import save
from rollbook.llm.shingles import SIGNATURE_WORDS
from rollbook.operators.frames import with_columns, project, aggregate_by
from rollbook.operators.graphs import connected_components

# Shingles in the same log2 frequency bin are hash-partitioned into 2 ** 2 fragments.
_HASH_BITS = 2
_PASS_GROWTH_FACTOR = 64


def find_similar_components(sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Return each ``set_id`` with its connected ``component`` in the similarity graph.

    ``sets`` has the columns ``set_id``, ``size``, ``signature`` and sorted ``shingles``.
    """
    segments = save(split_into_segments(sets, threshold))
    components = project(sets, "set_id", component="set_id")
    prefix_index = _build_prefix_index(segments, threshold)
    probe_range = range(0)
    while True:
        buckets = save(
            _find_multi_component_buckets(prefix_index).filter(
                f"members > {probe_range.start}"
            )
        )
        if buckets.isEmpty():
            return components
        prefix_index = save(prefix_index.join(buckets, "shingle"))
        pairs = save(_generate_candidate_pairs(prefix_index, probe_range, threshold))
        is_pending = f"waiting AND NOT ({_is_due_sql(probe_range)})"
        prefix_index = with_columns(
            prefix_index, without=["members", "home"], waiting=is_pending
        )
        if not pairs.isEmpty():
            matches = compute_overlaps(pairs, segments).filter(
                _meets_threshold_sql("overlap", threshold)
            )
            edges = project(matches, left="left_component", right="right_component")
            merges = connected_components(edges)
            prefix_index = _merge_components(prefix_index, merges)
            components = _merge_components(components, merges)
        probe_range = range(
            probe_range.stop, max(probe_range.stop, 1) * _PASS_GROWTH_FACTOR
        )


def split_into_segments(sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Group each set's ``shingles`` by ``fragment``, with the count ``remaining`` from there on.

    Shingles that occur in only one set cannot contribute to an overlap and are dropped, as are sets
    left with too few shingles to reach ``threshold``.
    """
    postings = project(sets, "set_id", shingle="explode(shingles)")
    frequencies = aggregate_by(postings, ["shingle"], sets="count(*)").filter(
        "sets > 1"
    )
    fragment = f"shiftleft(int(log2(sets)), {_HASH_BITS}) + shiftright(shingle, {64 - _HASH_BITS})"
    shingle_fragments = save(
        project(frequencies, "shingle", fragment=f"int({fragment})")
    )
    segments = aggregate_by(
        postings.join(shingle_fragments, "shingle").repartition("set_id"),
        ["set_id", "fragment"],
        shingles="sort_array(collect_list(shingle))",
    )
    with_counts = project(
        segments.join(sets.drop("shingles"), "set_id"),
        "*",
        remaining="sum(size(shingles)) OVER (PARTITION BY set_id ORDER BY fragment DESC)",
        shared="sum(size(shingles)) OVER (PARTITION BY set_id)",
    )
    return with_counts.filter(f"shared >= {_min_overlap_sql(threshold)}").drop("shared")


def compute_overlaps(pairs: DataFrame, segments: DataFrame) -> DataFrame:
    """Add ``overlap``, summed across fragments, to each (``left_set_id``, ``right_set_id``) pair."""
    left = project(segments, "fragment", left_set_id="set_id", left_shingles="shingles")
    right = project(
        segments, "fragment", right_set_id="set_id", right_shingles="shingles"
    )
    joined = pairs.join(right, "right_set_id").join(left, ["left_set_id", "fragment"])
    partial_overlaps = project(
        joined, "*", common="size(array_intersect(left_shingles, right_shingles))"
    )
    return aggregate_by(partial_overlaps, pairs.columns, overlap="sum(common)")


def _min_overlap_sql(threshold: Fraction) -> str:
    """Return SQL for the minimum overlap that a set of ``size`` needs to meet ``threshold``."""
    numerator, denominator = threshold.as_integer_ratio()
    return f"((size * {numerator} + {denominator - 1}) div {denominator})"


def _meets_threshold_sql(
    overlap: str, threshold: Fraction, total_size: str = "left_size + right_size"
) -> str:
    """Return SQL checking ``overlap`` against the Jaccard threshold in exact integer arithmetic."""
    numerator, denominator = threshold.as_integer_ratio()
    return f"({overlap}) * {numerator + denominator} >= ({total_size}) * {numerator}"


def _build_prefix_index(segments: DataFrame, threshold: Fraction) -> DataFrame:
    """Index each set's prefix: the shingles that could be the first it shares with a similar set.

    For the smaller set of a pair, that shingle must be in a shorter prefix, flagged as ``early``.
    An entry is ``waiting`` until its set has probed the shingle's bucket.
    """
    prefix = f"slice(shingles, 1, int(remaining - {_min_overlap_sql(threshold)} + 1))"
    prefix_segments = segments.filter(f"remaining >= {_min_overlap_sql(threshold)}")
    return project(
        project(prefix_segments, "*", f"posexplode({prefix}) AS (place, shingle)"),
        "shingle",
        "set_id",
        "size",
        "signature",
        remaining="remaining - place",
        early=_meets_threshold_sql("remaining - place", threshold, "2 * size"),
        component="set_id",
        waiting="true",
    )


def _find_multi_component_buckets(prefix_index: DataFrame) -> DataFrame:
    """Return multi-component buckets with their size (``members``) and largest component (``home``).

    Ties go to the component of the most typical set, which has the lowest share of rarer shingles.
    """
    component_stats = aggregate_by(
        prefix_index,
        ["shingle", "component"],
        members="count(*)",
        typical="max(remaining / size)",
    )
    buckets = aggregate_by(
        component_stats,
        ["shingle"],
        components="count(*)",
        members="sum(members)",
        home="max_by(component, struct(members, typical, component))",
    )
    return buckets.filter("components > 1").drop("components")


def _is_due_sql(probe_range: range) -> str:
    """Return SQL checking if an entry outside ``home`` is due to probe, including deferred probes."""
    probe_position = (
        "floor(shiftrightunsigned(xxhash64(set_id), 24) / pow(2, 40) * members)"
    )
    return f"waiting AND component <> home AND {probe_position} < {probe_range.stop}"


def _generate_candidate_pairs(
    prefix_index: DataFrame, probe_range: range, threshold: Fraction
) -> DataFrame:
    """Generate the candidate pairs for one pass, pruned by size, position and signature filters.

    The first pass, with an empty ``probe_range``, pairs each bucket's ``home`` component with the
    rest. After that only sets outside ``home`` probe, since every unconnected pair includes one.
    """
    fields = ("set_id", "size", "signature", "remaining", "component")
    left = project(
        prefix_index.filter(
            _is_due_sql(probe_range) if probe_range else "component = home"
        ),
        "shingle",
        early="explode(IF(early, array(true, false), array(true)))",
        **{f"left_{name}": name for name in fields},
    )
    right = project(
        prefix_index, "shingle", "early", **{f"right_{name}": name for name in fields}
    )
    hamming_distance = " + ".join(
        f"bit_count(left_signature[{word}] ^ right_signature[{word}])"
        for word in range(SIGNATURE_WORDS)
    )
    pairs = (
        left.join(right, ["shingle", "early"])
        .filter("left_component <> right_component")
        .filter(
            _meets_threshold_sql("least(left_remaining, right_remaining)", threshold)
        )
        .filter(
            _meets_threshold_sql(
                f"(left_size + right_size - ({hamming_distance})) div 2", threshold
            )
        )
    )
    output_fields = ("set_id", "size", "component")
    columns = [f"{side}_{name}" for side in ("left", "right") for name in output_fields]
    return pairs.select(columns).distinct()


def _merge_components(df: DataFrame, merges: DataFrame) -> DataFrame:
    joined = df.join(project(merges, "smallest", component="node"), "component", "left")
    return with_columns(
        joined, without=["smallest"], component="coalesce(smallest, component)"
    )
