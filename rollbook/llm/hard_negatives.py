"""Hard negative mining: find rows with a different label that score close to an anchor's positives.

Both the corpus and the anchor set can be large, so neither is broadcast. Each is hash-partitioned
into blocks of bounded size, regardless of label skew or duplicate vectors. A task scans one corpus
block against one anchor block and emits only its local top-k rows per anchor, which Spark merges.
The search runs twice: the first pass finds the positives, whose scores define the score windows
for the second.
"""

import math
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from rollbook.llm.batches import flat
from rollbook.llm.rows import tune_shuffle_partitions, save
from rollbook.llm.vertical_scan import FULL_SCORE_RANGE, SCORE_LIMIT, ColumnBlock
from rollbook.operators.frames import with_columns, project, aggregate_by, top_per_key

_HIT_COLUMNS = ("anchor_id", "window_id", "hit_id", "score")


def mine_hard_negatives(
    embeddings: DataFrame,
    anchors: str = "true",
    n_positives: int = 5,
    n_negatives: int = 3,
    band: tuple[float, float] = (0.5, 0.95),
    scale: int = 256,
    block_cells: int = 2**20,
) -> DataFrame:
    """Mine (``anchor_id``, ``positive_id``, ``negative_id``) training triplets by exact search.

    Each component x is quantized to floor(``scale`` * x), and a row's score is its integer inner
    product with the anchor. Rows are ranked by descending score, with ties broken by smallest id.
    An anchor's positives are the top ``n_positives`` other rows with the same label. Each positive
    is paired with the top ``n_negatives`` rows with a different label whose ``negative_score`` is
    within ``band`` times the ``positive_score`` (inclusive), numbered by a 1-based ``rank``. A
    positive that scores below zero therefore has no negatives.

    Rows are excluded if their id, label or vector is null, or if a component is null, non-finite or
    large enough for scores to overflow 64 bits (about 500,000 with 64 dimensions). Shorter and
    empty vectors are zero-padded. Rows are deduplicated by id, keeping the smallest label and
    vector. Other columns are ignored, and empty input returns no rows.

    Args:
        embeddings: Rows with an integer ``vec_id``, an ``embedding`` and a ``label``.
        anchors: SQL predicate on ``embeddings`` that selects the anchors.
        n_positives: Maximum number of positives per anchor.
        n_negatives: Maximum number of negatives per positive.
        band: Lower and upper bounds as fractions of the positive score. Negatives below the band
            are too easy; those above it may be mislabelled.
        scale: Number of quantization steps per unit of a component.
        block_cells: Approximate number of vector components per block. Does not affect results.
    """
    if min(n_positives, n_negatives) < 1 or not 0 <= band[0] <= band[1] <= 1:
        raise ValueError(
            "Counts must be positive, and the band must rise within 0 to 1."
        )
    tune_shuffle_partitions(embeddings)
    corpus = save(_quantize_embeddings(embeddings, anchors, scale))
    search = _TiledSearch(corpus, block_cells)
    anchor_rows = corpus.filter("is_anchor")

    full_range_sql = "array(struct(0L AS id, {}L AS floor, {}L AS ceiling))".format(
        *FULL_SCORE_RANGE
    )
    nearest = search.best(
        with_columns(anchor_rows, windows=full_range_sql), n_positives, same_label=True
    )
    positives = save(
        project(nearest, "anchor_id", window_id="hit_id", positive_score="score")
    )

    lower_sql = _score_fraction_sql(band[0], round_up=True)
    upper_sql = _score_fraction_sql(band[1], round_up=False)
    windows = aggregate_by(
        positives.filter("positive_score >= 0").withColumnRenamed(
            "anchor_id", "vec_id"
        ),
        ["vec_id"],
        windows=f"collect_list(struct(window_id AS id, {lower_sql} AS floor, {upper_sql} AS ceiling))",
    )
    negatives = search.best(
        anchor_rows.join(windows, "vec_id"), n_negatives, same_label=False
    )
    return project(
        negatives.join(positives, ["anchor_id", "window_id"]),
        "anchor_id",
        "window_id AS positive_id",
        "position AS rank",
        "hit_id AS negative_id",
        "positive_score",
        "score AS negative_score",
    )


class _TiledSearch:
    """Exact top-k search with one tile per (corpus block, anchor block) pair."""

    def __init__(self, corpus: DataFrame, block_cells: int) -> None:
        cell_count_sql = "coalesce(sum(size(vector) + 1) FILTER (WHERE {}), 1)"
        sizes = aggregate_by(
            corpus,
            [],
            all=cell_count_sql.format("true"),
            asking=cell_count_sql.format("is_anchor"),
        )
        total_cells, anchor_cells = sizes.first()
        parallelism = corpus.sparkSession.sparkContext.defaultParallelism
        self._corpus = corpus.drop("is_anchor")
        self._blocks = math.ceil(total_cells / block_cells)
        self._anchor_blocks = math.ceil(
            max(anchor_cells / block_cells, 2 * parallelism / self._blocks)
        )

    def best(self, anchors: DataFrame, k: int, same_label: bool) -> DataFrame:
        """Return the top ``k`` hits per anchor and score window, ranked by ``position``."""
        corpus_tiles = with_columns(
            self._corpus,
            block=f"int(pmod(xxhash64(vec_id), {self._blocks}))",
            anchor_block=f"explode(sequence(0, {self._anchor_blocks - 1}))",
        )
        anchor_tiles = project(
            anchors,
            "vec_id AS anchor_id",
            "label AS own_label",
            "vector AS weights",
            "windows",
            block=f"explode(sequence(0, {self._blocks - 1}))",
            anchor_block=f"int(pmod(xxhash64(vec_id), {self._anchor_blocks}))",
        )
        tile_keys = ("block", "anchor_block")
        hits = (
            corpus_tiles.groupBy(*tile_keys)
            .cogroup(anchor_tiles.groupBy(*tile_keys))
            .applyInArrow(
                lambda corpus_block, anchor_block: _scan_tile(
                    corpus_block, anchor_block, k, same_label
                ),
                ", ".join(f"{name} long" for name in _HIT_COLUMNS),
            )
        )
        return top_per_key(hits, ["anchor_id", "window_id"], "score DESC, hit_id", k)


def _quantize_embeddings(embeddings: DataFrame, anchors: str, scale: int) -> DataFrame:
    scaled_sql = f"{scale:d} * double(x)"
    in_range_sql = f"forall(embedding, x -> pow(abs({scaled_sql}) + 1, 2) * size(embedding) < {SCORE_LIMIT}D)"
    quantized = project(
        embeddings.filter(
            f"vec_id IS NOT NULL AND label IS NOT NULL AND {in_range_sql}"
        ),
        vec_id="bigint(vec_id)",
        content=f"struct(label, transform(embedding, x -> floor({scaled_sql})) AS vector)",
        is_anchor=f"({anchors}) IS TRUE",
    )
    deduplicated = aggregate_by(
        quantized, ["vec_id"], first="min(content)", is_anchor="any(is_anchor)"
    )
    return project(deduplicated, "vec_id", "first.*", "is_anchor")


def _score_fraction_sql(fraction: float, round_up: bool) -> str:
    """Build SQL for ``fraction`` of a non-negative ``positive_score``, using exact arithmetic."""
    numerator, denominator = (
        Fraction(fraction).limit_denominator(1_000_000).as_integer_ratio()
    )
    return f"(CAST(positive_score AS decimal(20)) * {numerator} + {(denominator - 1) * round_up}) div {denominator}"


def _scan_tile(rows: pa.Table, anchors: pa.Table, k: int, same_label: bool) -> pa.Table:
    hits = []
    if len(rows):
        rows = rows.sort_by("vec_id")
        block = ColumnBlock(
            flat(rows["vector"]), pc.list_value_length(rows["vector"]).to_numpy()
        )
        encode_labels = partial(pc.index_in, value_set=rows["label"].unique())
        ids = rows["vec_id"].to_numpy()
        labels = encode_labels(rows["label"]).to_numpy()
        anchor_labels = encode_labels(anchors["own_label"]).fill_null(-1).to_numpy()
        for anchor, label in zip(anchors.to_pylist(), anchor_labels):
            anchor_id = anchor["anchor_id"]
            eligible = ((labels == label) == same_label) & (ids != anchor_id)
            windows = [
                (window["floor"], window["ceiling"]) for window in anchor["windows"]
            ]
            result = block.search(
                np.array(anchor["weights"], np.int64), eligible, windows, k
            )
            for window, row_indices, scores in zip(
                anchor["windows"], result.rows, result.scores
            ):
                hits += [
                    (anchor_id, window["id"], *hit)
                    for hit in zip(ids[row_indices], scores)
                ]
    return pa.table(
        dict(
            zip(_HIT_COLUMNS, np.array(hits, np.int64).reshape(-1, len(_HIT_COLUMNS)).T)
        )
    )
