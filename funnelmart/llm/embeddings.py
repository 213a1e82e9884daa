"""Near-duplicate vectors by cosine similarity, compared in tiles.

The vectors of a label are dealt to tiles along its leading principal component, and
only tiles near enough to each other meet. Each pair of tiles is scaled to length one
and turned onto the label's components, so that the leading coordinates hold most of
a product. These are added first; the rest can add no more than the product of
the two remaining lengths, so pairs that cannot reach the threshold drop out early."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from funnelmart.llm.common import read_table, written
from funnelmart.llm.components import connected_components

THRESHOLD = 0.93
TILE = 4096          # vectors
RANGES = 64          # of a label at most, along its leading direction
ROWS = 512           # vectors of a tile that meet the others at once
LEADING = 16         # coordinates added between two looks at the bound
ROUNDING = 1e-9      # slack of the bound, far above rounding errors


def near_duplicate_vectors(table: DataFrame, threshold: float = THRESHOLD, vec_id: str = "vec_id",
                           vector: str = "embedding", label: str = "label") -> DataFrame:
    """vec_id, n_links and component_id (smallest id reachable over links) for every row.

    Vectors link when their labels are equal and not null, they have equally many
    components, and their cosine in double precision reaches ``threshold``. Null
    and zero vectors and those with a null, infinite or NaN component link with
    nothing. Equal vectors are compared once and counted as often as they come."""
    rows = table.select(F.col(vec_id).alias("vec_id"), F.col(label).alias("label"), F.col(vector).alias("vector"))
    sound = (F.col("label").isNotNull() & F.exists("vector", lambda x: x != 0)
             & F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < math.inf)))
    classes = written(
        rows.where(F.coalesce(sound, F.lit(False))).groupBy("label", "vector").agg(F.min("vec_id").alias("first_id"), F.count("*").alias("n"))
        .withColumn("class", F.monotonically_increasing_id()), "vector-classes")
    links = written(_compared(classes, threshold), "vector-links")
    counted = links.where("other IS NULL").groupBy("class").agg(F.sum("links").alias("links"))
    linked = connected_components(links.where("other IS NOT NULL").select(F.col("class").alias("a"), F.col("other").alias("b")))
    rooted = written(
        classes.join(counted, "class", "left").join(linked, F.col("class") == F.col("node"), "left")
        .select("label", "vector", "first_id", (F.coalesce("links", F.lit(0)) + F.col("n") - 1).alias("n_links"), F.coalesce("root", "class").alias("root")), "rooted-vectors")
    names = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    known = rooted.join(names, "root").select("label", "vector", "n_links", "component_id")
    return (rows.join(known, ["label", "vector"], "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id")))


def _compared(classes: DataFrame, threshold: float) -> DataFrame:
    """For each class and pair of tiles the number of rows it links with (``other``
    null), and links (class, other) that join all those linked in this pair."""
    dealt, turns = _dealt(classes, threshold)

    def compare(table: pa.Table, turn: pa.Table) -> pa.Table:
        tile = table["tile"].to_numpy()
        order = np.argsort(tile, kind="stable")
        vectors = table["vector"].combine_chunks().flatten().to_numpy(zero_copy_only=False).astype(float).reshape(len(tile), -1)[order]
        ids, n = table["class"].to_numpy()[order], table["n"].to_numpy()[order]
        first = int((tile == tile.min()).sum()) if table["low"][0] != table["high"][0] else 0
        axes = np.frombuffer(turn["axes"][0].as_py()).reshape(vectors.shape[1], -1) if len(turn) else None
        near = similar(vectors, first, threshold, axes)
        links = near @ n
        some = np.flatnonzero(links)
        a, b = spanning_links(near)
        none = pa.nulls(len(some), pa.int64())
        return pa.table({"class": np.concatenate([ids[some], ids[a]]), "links": pa.chunked_array([pa.array(links[some]), pa.nulls(len(a), pa.int64())]),
                         "other": pa.chunked_array([none, pa.array(ids[b])])})

    key = ["label", "dims", "low", "high"]
    return dealt.groupBy(*key).cogroup(turns.groupBy(*key)).applyInArrow(compare, "class long, links long, other long")


def _dealt(classes: DataFrame, threshold: float) -> tuple[DataFrame, DataFrame]:
    """The classes, once for each pair of tiles (low, high) they are compared in, and
    the principal axes for each pair of a label with several tiles.

    Such a label is cut into ranges along the direction in which its vectors differ
    most, and each range into tiles. Vectors that reach the threshold lie at most
    ``reach`` apart in any direction, so tiles of ranges further apart never meet."""
    key = ["label", "dims"]
    reach = math.sqrt(max(2 - 2 * threshold, 0) + ROUNDING)
    sized = classes.withColumn("dims", F.size("vector"))
    large = written(sized.groupBy(*key).agg(F.count("*").alias("size")).where(F.col("size") > TILE)
                    .withColumn("ranges", F.least(F.ceil(F.col("size") / TILE), F.lit(RANGES))), "large-labels")
    axes = written(
        sized.join(large, key).where(F.pmod(F.xxhash64("class"), F.col("size")) < TILE).select(*key, "ranges", "vector").groupBy(*key)
        .applyInArrow(_fitted, f"label {classes.schema['label'].dataType.simpleString()}, dims int, axes binary, lead array<double>, borders array<double>"),
        "label-axes")
    placed = (sized.join(axes.drop("axes"), key, "left")
              .withColumn("range", F.when(F.col("lead").isNull(), 0).otherwise(_range(F.col("vector"), F.col("lead"), F.col("borders")))))
    counts = written(placed.groupBy(*key, "range").agg(
        F.ceil(F.count("*") / TILE).cast("int").alias("tiles"), F.first(F.get("borders", F.col("range") - 1)).alias("start"),
        F.first(F.get("borders", F.col("range"))).alias("end")), "tile-counts")
    others = counts.select(*key, *[F.col(c).alias(f"other_{c}") for c in ("range", "tiles", "start", "end")])
    gap = F.greatest(F.col("other_start") - F.col("end"), F.col("start") - F.col("other_end"))
    facing = (counts.join(others, key).where(F.coalesce(gap <= reach, F.lit(True)))
              .select(*key, "range", "tiles", "other_range", "other_tiles"))

    def number(part: str, tile: Column) -> Column:
        return F.shiftleft(F.col(part).cast("long"), 32) + tile

    def paired(table: DataFrame, tile: Column) -> DataFrame:
        """Adds the tile of each row and the pairs it is in."""
        return (table.withColumn("tile", number("range", tile))
                .withColumn("facing", F.explode(F.sequence(F.lit(0), F.col("other_tiles") - 1)))
                .withColumn("facing", number("other_range", F.col("facing")))
                .withColumn("low", F.least("tile", "facing")).withColumn("high", F.greatest("tile", "facing")))

    dealt = paired(placed.drop("lead", "borders").join(facing, [*key, "range"]), F.pmod(F.xxhash64("class"), F.col("tiles")))
    pairs = paired(facing.withColumn("own", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1))), F.col("own")).where("tile <= facing")
    return (dealt.select(*key, "low", "high", "tile", "class", "n", "vector"),
            pairs.join(axes, key).select(*key, "low", "high", "axes"))


def _range(vector: Column, lead: Column, borders: Column) -> Column:
    """The number of borders at or below the unit vector's coordinate along ``lead``."""
    def total(values: Column) -> Column:
        return F.aggregate(values, F.lit(0.0), lambda a, b: a + b)

    def coordinate(scaled: Column) -> Column:
        return total(F.zip_with(scaled, lead, lambda a, b: a * b)) / F.sqrt(total(F.transform(scaled, lambda x: x * x)))

    # Arrays of one element hold values that are worked out once and used several times.
    peak = F.array(F.array_max(F.transform(vector, lambda x: F.abs(x.cast("double")))))
    at = F.transform(F.transform(peak, lambda top: F.transform(vector, lambda x: x / top)), coordinate)
    return F.transform(at, lambda x: F.size(F.filter(borders, lambda border: border <= x)))[0]


def _fitted(table: pa.Table) -> pa.Table:
    """Principal axes of a label, from about ``TILE`` of its vectors, the direction in
    which they differ most, and borders that cut them into equal ranges. Any axes
    give right results; these let far pairs drop out early."""
    units = _units(table["vector"].combine_chunks().flatten().to_numpy(zero_copy_only=False).astype(float).reshape(len(table), -1))
    lead = _principal(units - units.mean(0))[:, 0]
    ranges = table["ranges"][0].as_py()
    borders = np.quantile(units @ lead, np.arange(1, ranges) / ranges)
    doubles = pa.list_(pa.float64())
    return pa.table({"label": table["label"].slice(0, 1), "dims": table["dims"].slice(0, 1), "axes": pa.array([_principal(units).tobytes()], pa.binary()),
                     "lead": pa.array([lead.tolist()], doubles), "borders": pa.array([borders.tolist()], doubles)})


def _units(vectors: np.ndarray) -> np.ndarray:
    units = vectors / np.abs(vectors).max(1, keepdims=True)
    return units / np.linalg.norm(units, axis=1, keepdims=True)


def _principal(units: np.ndarray) -> np.ndarray:
    return np.linalg.eigh(units.T @ units)[1][:, ::-1]


def similar(vectors: np.ndarray, first: int, threshold: float, axes: np.ndarray | None = None) -> np.ndarray:
    """Which rows have a cosine of at least ``threshold``. With ``first`` above zero
    only the first so many rows are compared with the others. ``axes`` are orthogonal
    directions, the leading ones first; without them they are fitted to ``vectors``."""
    size, dims = vectors.shape
    near = np.zeros((size, size), bool)
    units = _units(vectors)
    turned = units @ (_principal(units) if axes is None else axes)
    rest = np.sqrt(np.maximum(np.cumsum(turned[:, ::-1] ** 2, axis=1)[:, ::-1], 0))
    for start in range(0, first or size, ROWS):
        stop = min(start + ROWS, first or size)
        others = first or start
        product = np.zeros((stop - start, size - others))
        a = b = None
        for at in range(0, dims, LEADING):
            to = min(at + LEADING, dims)
            after = rest[:, to] if to < dims else np.zeros(size)
            if a is None:
                product += turned[start:stop, at:to] @ turned[others:, at:to].T
                open_ = product + np.outer(after[start:stop], after[others:]) >= threshold - ROUNDING
                if np.count_nonzero(open_) * 2 * LEADING < open_.size:  # few are left: follow them one by one
                    a, b = np.nonzero(open_)
                    partial = product[a, b]
                    a, b = a + start, b + others
            else:
                partial += np.einsum("ij,ij->i", turned[a, at:to], turned[b, at:to])
                keep = partial + after[a] * after[b] >= threshold - ROUNDING
                a, b, partial = a[keep], b[keep], partial[keep]
        if a is None:
            a, b = np.nonzero(product >= threshold - ROUNDING)
            a, b = a + start, b + others
        for part in range(0, len(a), 1 << 16):
            x, y = a[part:part + (1 << 16)], b[part:part + (1 << 16)]
            exact = np.einsum("ij,ij->i", units[x], units[y]) >= threshold
            near[x[exact], y[exact]] = near[y[exact], x[exact]] = True
    np.fill_diagonal(near, False)
    return near


def spanning_links(near: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """As few links as join all rows that ``near`` joins."""
    left = near.any(1)
    a: list[np.ndarray] = []
    b: list[np.ndarray] = []
    for root in np.flatnonzero(left):
        reached = [root] if left[root] else []
        left[root] = False
        while reached:
            one = reached.pop()
            found = np.flatnonzero(near[one] & left)
            left[found] = False
            a.append(np.full(len(found), one))
            b.append(found)
            reached += found.tolist()
    none = np.zeros(0, int)
    return np.concatenate([none, *a]), np.concatenate([none, *b])


def embedding_near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every vector with its number of near copies and their group."""
    return (near_duplicate_vectors(read_table(spark, sf_dir, "embeddings"))
            .withColumn("kept", F.col("vec_id") == F.col("component_id")))
