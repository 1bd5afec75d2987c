"""Customer segmentation with k-means.

Centroids are initialised from equal-sized groups by lifetime charges, which Spark's built-in k-means does not support.
This makes the segments reproducible, keeps segment IDs comparable across runs, and guarantees that the result fits at
least as well as the initial groups.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, col, expr, lit, stddev_pop

from churnhouse.operators.numbering import number_rows

SEGMENT_MEASURES = ("tenure_months", "monthly_charges", "total_charges")
_AXES = tuple(f"_{name}" for name in SEGMENT_MEASURES)

Centroids = Mapping[int, Sequence[float]]


def segment_customers(
    customers: DataFrame, num_segments: int = 5, tolerance: float = 0.01
) -> DataFrame:
    """Add a `segment` ID to each customer, clustering on the standardised `SEGMENT_MEASURES`.

    Each iteration computes the centroids in a single aggregation. The loop stops once the fraction of customers closer
    to another segment's centroid than to their own is at most `tolerance`. Convergence is guaranteed because every
    non-final iteration lowers the sum of squared distances.
    """
    features = {
        axis: col(name).cast("double")
        for axis, name in zip(_AXES, SEGMENT_MEASURES, strict=True)
    }
    ranked, count = number_rows(
        customers.withColumns(features),
        ["total_charges", "customer_id"],
        "ahead",
        start=0,
    )
    if count == 0:
        return customers.withColumn("segment", lit(0))
    stddevs = ranked.agg(*map(stddev_pop, _AXES)).first()

    def compute_centroids(
        segment: Column, previous_segment: Column
    ) -> tuple[Centroids, int]:
        """Return the centroids of an assignment and the number of customers reassigned since the previous one."""
        assigned = ranked.withColumns({"segment": segment, "earlier": previous_segment})
        rows = (
            assigned.groupBy("segment")
            .agg(expr("count_if(segment != earlier)"), *map(avg, _AXES))
            .collect()
        )
        return {row[0]: row[2:] for row in rows}, sum(row[1] for row in rows)

    centroids, _ = compute_centroids(_assign_equal_groups(count, num_segments), lit(0))
    segment = _nearest_centroid(centroids, stddevs)
    centroids, _ = compute_centroids(segment, lit(0))
    while True:
        next_segment = _nearest_centroid(centroids, stddevs)
        centroids, num_reassigned = compute_centroids(next_segment, segment)
        if num_reassigned <= tolerance * count:
            break
        segment = next_segment
    return ranked.withColumn("segment", segment).drop("ahead", *_AXES)


def _assign_equal_groups(row_count: int, num_groups: int) -> Column:
    """Assign rows to equal-sized groups by their zero-based rank, `ahead`. The first groups take any remainder."""
    size, remainder = divmod(row_count, num_groups)
    in_larger_group = f"ahead < {remainder * (size + 1)}"
    return expr(
        f"int(IF({in_larger_group}, ahead div {size + 1}, (ahead - {remainder}) div {max(size, 1)}))"
    )


def _nearest_centroid(centroids: Centroids, stddevs: Sequence[float]) -> Column:
    """Return the segment with the nearest centroid by standardised distance, ignoring zero-variance features."""
    candidates = []
    for segment, centroid in centroids.items():
        axes = zip(_AXES, centroid, stddevs, strict=True)
        squared_diffs = (
            f"pow(({axis} - {mean!r}D) / {stddev!r}D, 2)"
            for axis, mean, stddev in axes
            if stddev
        )
        candidates.append(
            f"struct({' + '.join(squared_diffs) or '0D'} AS distance, {segment} AS segment)"
        )
    return expr(f"array_min(array({', '.join(candidates)})).segment")
