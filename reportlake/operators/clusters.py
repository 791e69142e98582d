"""Record clusters: the same event entered more than once, and stranding
events made of records close in place and time.

Both are connected components (:mod:`reportlake.operators.graph`) of links
built without listing all pairs of a group:

* records that share a key are linked to the key's smallest record only (a
  star), which connects the group as fully as every pair would;
* for stranding events, records are first reduced to distinct sites (day and
  coordinates) and placed in cells so small that all sites of a cell are near
  each other. Blocks of neighbouring cells are each linked in one task, and
  distances are computed only between cells that nothing connects yet.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reportlake.functions.cells import decimal_text, parse_coordinate
from reportlake.operators import silver as silver_ops
from reportlake.operators.graph import component_sizes, connected_components
from reportlake.session import ensure_checkpoint_dir

EARTH_RADIUS_KM = 6371.0
KM_PER_DEGREE = 2 * math.pi * EARTH_RADIUS_KM / 360.0


def _star_edges(members: DataFrame, key: list[str], node: str) -> DataFrame:
    """Link every member of a key group to the group's smallest node. The
    minimum is a partial aggregation, so a large group costs no more than
    its rows."""
    low = members.groupBy(*key).agg(F.min(node).alias("_low"))
    return members.join(low, key).select(F.col(node).alias("u"), F.col("_low").alias("v"))


# Identity clusters ---------------------------------------------------------------

def _rounded(c: str) -> Column:
    """Coordinate text rounded to 3 decimals, halves away from zero, done in
    decimal arithmetic so no binary rounding creeps in."""
    return F.round(decimal_text(c).try_cast("decimal(38,18)"), 3)


def record_identity_clusters(rows: DataFrame, taxa: DataFrame) -> DataFrame:
    """Clusters of record ids that describe the same event: ids linked when
    rows of both share form, observation day, an identified species and the
    coordinates rounded to 3 decimals; linked transitively. One row per id
    in a cluster of two or more; the cluster id is its smallest record id."""
    clean = silver_ops.clean_rows(rows, taxa)
    key = ["form", "observed_on", "species", "lat3", "lon3"]
    members = clean.select(
        "record_id", "form", "observed_on", "species",
        _rounded("latitude").alias("lat3"), _rounded("longitude").alias("lon3"),
    ).where(
        F.col("record_id").isNotNull() & F.col("observed_on").isNotNull()
        & F.col("species").isNotNull() & (F.col("species") != "Unidentified")
        & F.col("lat3").isNotNull() & F.col("lon3").isNotNull()
    ).distinct()
    labels = component_sizes(connected_components(_star_edges(members, key, "record_id")))
    return labels.select(
        F.col("node").alias("record_id"), F.col("component").alias("cluster_id"),
        F.col("size").alias("cluster_size"),
    )


# Stranding events -----------------------------------------------------------------

def haversine_km(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Great-circle distance in km on a sphere of radius 6371.0 km."""
    p1, p2 = F.radians(lat1), F.radians(lat2)
    dp, dl = p2 - p1, F.radians(lon2) - F.radians(lon1)
    a = F.pow(F.sin(dp / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dl / 2), 2)
    return 2 * EARTH_RADIUS_KM * F.asin(F.sqrt(F.least(F.lit(1.0), a)))


# Cells on a side of a block, and rows of whole blocks that are linked together.
BLOCK_CELLS = 32
LINK_ROWS = 100_000
# Pairs of sites compared at once.
LINK_PAIRS = 1_000_000


def _reach(max_km: float) -> float:
    """The straight line through the globe between places ``max_km`` apart."""
    return 2 * EARTH_RADIUS_KM * math.sin(min(max_km / (2 * EARTH_RADIUS_KM), math.pi / 2))


def _merge(labels: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Join the components of the cells ``a`` and ``b``; every label is the least cell of its
    component."""
    while len(a):
        low, high = np.minimum(labels[a], labels[b]), np.maximum(labels[a], labels[b])
        apart = low != high
        a, b = a[apart], b[apart]
        np.minimum.at(labels, high[apart], low[apart])
        while not np.array_equal(labels[labels], labels):
            labels[:] = labels[labels]


def _pairs(sizes_a: np.ndarray, sizes_b: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Every pair of members of two groups, for many pairs of groups, as (pair of groups,
    place in the first, place in the second), a limited number at a time."""
    ends = np.cumsum(sizes_a * sizes_b)
    for start in range(0, int(ends[-1]) if len(ends) else 0, LINK_PAIRS):
        at = np.arange(start, min(start + LINK_PAIRS, int(ends[-1])))
        pair = np.searchsorted(ends, at, side="right")
        place = at - (ends - sizes_a * sizes_b)[pair]
        yield pair, place // sizes_b[pair], place % sizes_b[pair]


def near_components(cells: np.ndarray, lat: np.ndarray, lon: np.ndarray, max_km: float, max_days: int) -> np.ndarray:
    """The component of every site, as the position of one of its sites.

    ``cells`` holds block, day and three coordinates of each site's cell. Sites of one
    cell are near each other. Cells that others already connect are not compared.
    """
    # Room for the two cells and the days beyond either end of a block.
    spans = np.ptp(cells, axis=0) + [1, 1 + max_days, 5, 5, 5]
    steps = np.append(np.cumprod(spans[:0:-1])[::-1], 1)
    keys, first, cell, sizes = np.unique(
        (cells - cells.min(axis=0)) @ steps, return_index=True, return_inverse=True, return_counts=True
    )
    members, starts = np.argsort(cell, kind="stable"), np.cumsum(sizes) - sizes
    labels = np.arange(len(keys))
    lat, lon = np.radians(lat), np.radians(lon)

    def link(a: np.ndarray, b: np.ndarray, most: int) -> None:
        for pair, i, j in _pairs(np.minimum(sizes[a], most), np.minimum(sizes[b], most)):
            u, v = members[starts[a[pair]] + i], members[starts[b[pair]] + j]
            h = np.sin((lat[v] - lat[u]) / 2) ** 2 + np.cos(lat[u]) * np.cos(lat[v]) * np.sin((lon[v] - lon[u]) / 2) ** 2
            near = np.unique(pair[2 * EARTH_RADIUS_KM * np.arcsin(np.sqrt(np.minimum(1, h))) <= max_km])
            _merge(labels, a[near], b[near])

    # Each pair of cells is looked at from one side; nearer ones first.
    sides = [
        s for s in itertools.product(range(max_days + 1), range(-2, 3), range(-2, 3)) if s >= (0, 0, 0)
    ]
    for side in sorted(sides, key=lambda s: sum(abs(v) for v in s)):
        row = keys + np.dot(side, steps[1:4])
        low = np.searchsorted(keys, row + (1 if side == (0, 0, 0) else -2))
        count = np.searchsorted(keys, row + 2, side="right") - low
        a = np.repeat(np.arange(len(keys)), count)
        b = np.arange(len(a)) + np.repeat(low - np.cumsum(count) + count, count)
        # A few sites of each tell for most pairs of busy cells.
        for most in (8, len(cells)):
            apart = labels[a] != labels[b]
            a, b = a[apart], b[apart]
            link(a, b, most)
    return first[labels][cell]


def event_links(sites: DataFrame, max_km: float, max_days: int) -> DataFrame:
    """Links between sites (``site``, ``day``, ``lat``, ``lon``) at most
    ``max_km`` apart and ``max_days`` apart, as edges (u, v) of site ids;
    together with :func:`connected_components` they give the same
    components as comparing every pair.

    Sites are placed in cubic cells of the space that the globe lies in, so
    the poles and longitude 180 are places like any other. A cell's diagonal is
    the straight line of ``max_km``: sites of one cell are near each other
    without comparison, and near sites are at most two cells apart.

    Cells form blocks of some days. A site goes to its own block and to those just
    below it, so two near sites always meet in one, and few sites travel twice.
    Each block links its sites to one of their component.
    """
    side = _reach(max_km) / math.sqrt(3) * (1 - 1e-9)
    lat, lon = F.radians("lat"), F.radians("lon")
    axes = {"cx": F.cos(lat) * F.cos(lon), "cy": F.cos(lat) * F.sin(lon), "cz": F.sin(lat)}
    placed = sites.select(
        "site", "lat", "lon", F.unix_date("day").alias("cd"),
        *[F.floor(v * F.lit(EARTH_RADIUS_KM / side)).alias(k) for k, v in axes.items()],
    )
    block = []
    for axis, size, reach in [("cd", 4 * max_days + 4, max_days), *[(k, BLOCK_CELLS, 2) for k in axes]]:
        own, below = (F.floor((F.col(axis) - back) / size) for back in (0, reach))
        placed = placed.withColumn(f"b{axis}", F.explode(F.array_distinct(F.array(own, below))))
        block.append(f"b{axis}")

    def components(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _whole_groups(batches, block, LINK_ROWS):
            number = np.cumsum(_starts(table, block))
            cells = np.column_stack([number, *[table[name].to_numpy() for name in ("cd", "cx", "cy", "cz")]])
            # Counted from the corner of the block.
            for i, (name, size) in enumerate(zip(block, [4 * max_days + 4] + [BLOCK_CELLS] * 3), 1):
                cells[:, i] -= table[name].to_numpy() * size
            root = near_components(cells, table["lat"].to_numpy(), table["lon"].to_numpy(), max_km, max_days)
            linked = np.flatnonzero(root != np.arange(len(root)))
            site = table["site"].combine_chunks()
            yield pa.RecordBatch.from_arrays([site.take(pa.array(linked)), site.take(pa.array(root[linked]))], names=["u", "v"])

    kind = sites.schema["site"].dataType.simpleString()
    return placed.repartition(*block).sortWithinPartitions(*block).mapInArrow(components, f"u {kind}, v {kind}")


def _starts(table: pa.Table, keys: list[str]) -> np.ndarray:
    """Where rows begin a new group; the rows of a group stand together."""
    values = np.column_stack([table[k].to_numpy() for k in keys])
    return np.append(True, (values[1:] != values[:-1]).any(axis=1))


def _whole_groups(batches: Iterator[pa.RecordBatch], keys: list[str], rows: int) -> Iterator[pa.Table]:
    """Sorted batches as tables of about ``rows`` rows that split no group."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        held.append(batch)
        if sum(b.num_rows for b in held) >= rows:
            table = pa.Table.from_batches(held)
            cut = int(np.flatnonzero(_starts(table, keys))[-1])
            if cut:
                yield table.slice(0, cut)
            held = table.slice(cut).to_batches()
    if sum(b.num_rows for b in held):
        yield pa.Table.from_batches(held)


def stranding_event_clusters(
    rows: DataFrame, taxa: DataFrame, max_km: float = 2.0, max_days: int = 1
) -> DataFrame:
    """Stranding events: Silver records linked when observed at most
    ``max_days`` apart and at most ``max_km`` apart (great circle), across
    forms and nodes, linked transitively. One row per record in an event of
    two or more; the event id is its smallest record id."""
    records = silver_ops.build_silver(silver_ops.clean_rows(rows, taxa), extra=["latitude", "longitude"]).select(
        "form", "record_id", F.col("observed_on").alias("day"),
        parse_coordinate("latitude").alias("lat"), parse_coordinate("longitude").alias("lon"),
    ).where(F.col("lat").isNotNull() & F.col("lon").isNotNull())

    # A record is a node ordered by (record_id, form): the component minimum
    # then carries the smallest record id.
    # Stored, since several links start from the same records.
    ensure_checkpoint_dir(rows.sparkSession)
    nodes = records.withColumn("node", F.struct("record_id", "form")).checkpoint()
    # Records at the same day and place are one site.
    site_key = ["day", "lat", "lon"]
    site_of = nodes.groupBy(*site_key).agg(F.min("node").alias("site")).checkpoint()
    members = nodes.join(site_of, site_key)
    record_edges = members.where(F.col("node") != F.col("site")).select(
        F.col("node").alias("u"), F.col("site").alias("v")
    )
    edges = record_edges.unionByName(event_links(site_of, max_km, max_days)).checkpoint()
    labels = component_sizes(connected_components(edges))
    return labels.join(nodes.select("node", "form", "record_id"), "node").select(
        "form", "record_id", F.col("component.record_id").alias("event_id"),
        F.col("size").alias("event_size"),
    )
