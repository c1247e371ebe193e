"""Customer segmentation on recency, frequency and monetary value, and the
proxy default label derived from it.

There is no default flag in the data, so customers are clustered into three
k-means segments on standardized RFM values and the least recently active
segment is labelled high risk. Only the k x 3 centres travel to the Spark
driver; assignments, sizes and labels stay distributed.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskframe.functions.columns import CUSTOMER
from riskframe.operators.features import splittable
from riskframe.operators.rfm import rfm as compute_rfm
from riskframe.session import partitions_for

# Customers per partition of the k-means input.
KMEANS_ROWS_PER_PARTITION = 200_000

RFM_COLUMNS = ["Recency", "Frequency", "Monetary"]
SCALED_COLUMNS = [f"{c}_scaled" for c in RFM_COLUMNS]

# Starting centres of the reproducible k-means variant, in scaled units
# (Recency, Frequency, Monetary) for clusters 0, 1 and 2.
FIXED_START_CENTERS = [(1.0, -1.0, -1.0), (0.0, 0.0, 0.0), (-1.0, 1.0, 1.0)]


def standardize(df: DataFrame, columns: list[str], key: str = CUSTOMER,
                suffix: str = "_scaled") -> DataFrame:
    """Z-scores with the population deviation over all rows; a constant column
    scales to 0. The statistics are one aggregate row, broadcast back."""
    aggs = []
    for c in columns:
        aggs += [F.avg(c).alias(f"_mean_{c}"), F.stddev_pop(c).alias(f"_sd_{c}")]
    stats = df.agg(*aggs)
    scaled = []
    for c in columns:
        sd = F.col(f"_sd_{c}")
        scaled.append(F.when(sd == 0, F.lit(0.0))
                      .otherwise((F.col(c) - F.col(f"_mean_{c}")) / sd).alias(f"{c}{suffix}"))
    return df.crossJoin(F.broadcast(stats)).select(key, *scaled)


def rfm_scaled(rfm_df: DataFrame, key: str = CUSTOMER) -> DataFrame:
    return standardize(rfm_df, RFM_COLUMNS, key)


def _squared_distance(point: list[Column], center) -> Column:
    total = None
    for p, c in zip(point, center):
        term = (p - F.lit(float(c))) * (p - F.lit(float(c)))
        total = term if total is None else total + term
    return total


def nearest_center(point: list[Column], centers) -> tuple[Column, Column]:
    """Index of the nearest centre (lowest index on a tie) and the squared
    distance to it, as column expressions over literal centres."""
    dists = [_squared_distance(point, c) for c in centers]
    best_idx = F.lit(len(centers) - 1)
    best_d = dists[-1]
    # Walk backwards so that an earlier centre wins every tie.
    for i in range(len(centers) - 2, -1, -1):
        closer = dists[i] <= best_d
        best_idx = F.when(closer, F.lit(i)).otherwise(best_idx)
        best_d = F.when(closer, dists[i]).otherwise(best_d)
    return best_idx.cast("int"), best_d


def _cluster_means(points: DataFrame, cols: list[str], centers, k: int,
                   round_to: int | None = None) -> list[tuple]:
    """One Lloyd update: new centre = mean of its points; an empty cluster keeps
    its centre. Collects k rows only."""
    idx, _ = nearest_center([F.col(c) for c in cols], centers)
    means = [F.avg(c) for c in cols]
    if round_to is not None:
        means = [F.round(m, round_to) for m in means]
    rows = (points.select(idx.alias("_c"), *cols).groupBy("_c")
            .agg(*[m.alias(c) for m, c in zip(means, cols)]).collect())
    new = [tuple(center) for center in centers]
    for r in rows:
        new[r["_c"]] = tuple(float(r[c]) for c in cols)
    return new


def kmeans_fixed_start(scaled: DataFrame, centers=None, steps: int = 10,
                       key: str = CUSTOMER, cols: list[str] | None = None) -> DataFrame:
    """Reproducible Lloyd iterations from fixed centres, centres rounded to six
    decimals after each update. Returns key, cluster and squared distance."""
    cols = cols or SCALED_COLUMNS
    centers = [tuple(c) for c in (centers or FIXED_START_CENTERS)]
    points = scaled.select(key, *cols).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        for _ in range(steps):
            centers = _cluster_means(points, cols, centers, len(centers), round_to=6)
    finally:
        points.unpersist()
    # The final centres are literals, so the assignment plan needs no cache.
    idx, dist = nearest_center([F.col(c) for c in cols], centers)
    return scaled.select(key, idx.alias("cluster"), dist.alias("cost"))


@dataclass
class KMeansFit:
    centers: list[tuple]
    cost: float
    seed: int


def _fit_one(vectors: DataFrame, k: int, seed: int, max_iter: int, tol: float,
             init: str = "k-means||") -> KMeansFit:
    model = KMeans(k=k, seed=seed, maxIter=max_iter, tol=tol, initMode=init,
                   featuresCol="_features", predictionCol="_pred").fit(vectors)
    return KMeansFit([tuple(float(v) for v in c) for c in model.clusterCenters()],
                     float(model.summary.trainingCost), seed)


def _moved(old, new, rel: float = 1e-12) -> bool:
    """Whether any centre coordinate moved beyond summation-order noise (the
    order in which a cluster merges partial sums may differ between runs)."""
    return any(abs(a - b) > rel * max(1.0, abs(a), abs(b))
               for c_old, c_new in zip(old, new) for a, b in zip(c_old, c_new))


def _refine_to_fixed_point(points: DataFrame, cols: list[str], centers):
    """Lloyd steps until the centres stop moving, so every point is nearest to
    the mean of its own cluster. Each step lowers the cost, so it ends."""
    while True:
        new = _cluster_means(points, cols, centers, len(centers))
        if not _moved(centers, new):
            return new
        centers = new


def kmeans_best_of(scaled: DataFrame, k: int = 3, seed: int = 42, n_starts: int = 10,
                   max_iter: int = 300, tol: float = 1e-4, key: str = CUSTOMER,
                   cols: list[str] | None = None, parallelism: int = 10) -> list[tuple]:
    """Euclidean k-means, best of ``n_starts`` seeded MLlib runs by within-cluster
    sum of squares, polished to an exact fixed point. Returns the centres,
    ordered by (Recency, Frequency, Monetary) so cluster numbers are stable."""
    cols = cols or SCALED_COLUMNS
    points = scaled.select(key, *cols).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        n = points.count()
        if n < k:
            raise ValueError(f"k-means needs at least {k} customers, got {n}")
        parts = partitions_for(points.sparkSession, n, KMEANS_ROWS_PER_PARTITION)
        vectors = (VectorAssembler(inputCols=cols, outputCol="_features").transform(points)
                   .select("_features").repartition(parts).persist(StorageLevel.MEMORY_AND_DISK))
        try:
            # Starts alternate k-means|| and random-point initialization: the
            # k-means|| candidates are reduced by a k-means++ pass with a fixed
            # seed, so on small inputs its seeded starts can coincide.
            starts = [(seed + i, "k-means||" if i % 2 == 0 else "random") for i in range(n_starts)]
            with ThreadPoolExecutor(max_workers=max(1, min(parallelism, n_starts))) as pool:
                fits = list(pool.map(lambda st: _fit_one(vectors, k, st[0], max_iter, tol, st[1]), starts))
        finally:
            vectors.unpersist()
        best = min(fits, key=lambda f: (f.cost, f.seed))
        centers = _refine_to_fixed_point(points, cols, best.centers)
        return sorted(centers)
    finally:
        points.unpersist()


def assign_clusters(scaled: DataFrame, centers, key: str = CUSTOMER,
                    cols: list[str] | None = None, name: str = "Cluster") -> DataFrame:
    cols = cols or SCALED_COLUMNS
    idx, _ = nearest_center([F.col(c) for c in cols], centers)
    return scaled.select(key, idx.alias(name))


def cluster_centers(segments: DataFrame, scaled: DataFrame, key: str = CUSTOMER) -> DataFrame:
    """Size and mean scaled RFM of each segment."""
    return (segments.join(scaled, key)
            .groupBy("Cluster")
            .agg(F.count(F.lit(1)).alias("customers"),
                 *[F.avg(c).alias(c) for c in SCALED_COLUMNS]))


def high_risk_cluster(centers: DataFrame) -> DataFrame:
    """The segment with the highest mean scaled Recency (lowest number on a tie)."""
    return (centers.orderBy(F.desc("Recency_scaled"), F.asc("Cluster"))
            .limit(1).select("Cluster", "Recency_scaled"))


@dataclass
class Segmentation:
    rfm: DataFrame
    scaled: DataFrame
    centers: list[tuple]
    segments: DataFrame
    high_risk: int

    def labels(self, key: str = CUSTOMER) -> DataFrame:
        """customer_id, is_high_risk (1 for the high-risk segment)."""
        return self.segments.select(
            key, (F.col("Cluster") == F.lit(self.high_risk)).cast("bigint").alias("is_high_risk"))

    def center_table(self, key: str = CUSTOMER) -> DataFrame:
        return cluster_centers(self.segments, self.scaled, key)

    def profile(self, key: str = CUSTOMER) -> DataFrame:
        """Segment sizes and mean unscaled RFM, with the high-risk flag."""
        return (self.rfm.join(self.segments, key)
                .groupBy("Cluster")
                .agg(F.count(F.lit(1)).alias("customers"),
                     F.avg("Recency").alias("mean_recency"),
                     F.avg("Frequency").alias("mean_frequency"),
                     F.avg("Monetary").alias("mean_monetary"))
                .withColumn("is_high_risk",
                            (F.col("Cluster") == F.lit(self.high_risk)).cast("int")))


def segment_customers(tx: DataFrame, seed: int = 42, n_starts: int = 10, k: int = 3,
                      key: str = CUSTOMER) -> Segmentation:
    """RFM, scaling, best-of-n k-means and the high-risk segment in one go."""
    return segment_rfm(compute_rfm(tx, key=key), seed, n_starts, k, key)


def segment_rfm(rfm_df: DataFrame, seed: int = 42, n_starts: int = 10, k: int = 3, key: str = CUSTOMER) -> Segmentation:
    """As ``segment_customers`` for customers whose RFM values are known."""
    scaled = rfm_scaled(rfm_df, key)
    centers = kmeans_best_of(scaled, k=k, seed=seed, n_starts=n_starts, key=key)
    segments = assign_clusters(scaled, centers, key)
    # The high-risk segment is decided on the segment means, which equal the
    # centres at a fixed point; highest scaled Recency, lowest number on a tie.
    high = max(range(len(centers)), key=lambda i: (centers[i][0], -i))
    return Segmentation(rfm_df, scaled, centers, segments, high)


def proxy_label(tx: DataFrame, seed: int = 42, n_starts: int = 10,
                key: str = CUSTOMER) -> DataFrame:
    return segment_customers(tx, seed=seed, n_starts=n_starts, key=key).labels(key)


def attach_label(tx: DataFrame, labels: DataFrame, key: str = CUSTOMER) -> DataFrame:
    """Left join of the per-customer label onto every transaction row."""
    return tx.join(splittable(labels, key), on=key, how="left").select(*tx.columns, "is_high_risk")
