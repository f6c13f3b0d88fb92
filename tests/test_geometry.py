"""Point-in-polygon join: the hand-made shapes and a brute-force comparison."""

import json
import random

from hypothesis import given, settings
from hypothesis import strategies as st

from tripflow.operators import spatial
from tripflow.sources.geojson import load_neighborhoods


def _ring(pts):
    return [list(p) for p in pts] + [list(pts[0])]


SHAPES = [
    (1, "donut", {"type": "Polygon", "coordinates": [_ring([(0, 0), (4, 0), (4, 4), (0, 4)]), _ring([(1, 1), (2, 1), (2, 2), (1, 2)])]}),
    (2, "ell", {"type": "Polygon", "coordinates": [_ring([(4, 0), (8, 0), (8, 2), (6, 2), (6, 4), (4, 4)])]}),
    (
        3,
        "islands",
        {
            "type": "MultiPolygon",
            "coordinates": [[_ring([(10, 0), (12, 0), (11, 2)])], [_ring([(13, 0), (14, 0), (14, 1), (13, 1)])]],
        },
    ),
    (4, "overlap", {"type": "Polygon", "coordinates": [_ring([(3, 3), (5, 3), (5, 5), (3, 5)])]}),
]

CASES = {
    (0.5, 0.5): {"donut"},
    (1.5, 1.5): set(),
    (1.0, 1.5): set(),
    (4.0, 1.0): set(),
    (0.0, 0.0): set(),
    (10.5, 1.0): set(),
    (5.0, 2.0): {"ell"},
    (7.0, 3.0): set(),
    (11.0, 1.0): {"islands"},
    (13.5, 0.5): {"islands"},
    (3.5, 3.5): {"donut", "overlap"},
    (20.0, 20.0): set(),
}


def zones_df(spark, shapes=SHAPES):
    return spark.createDataFrame(
        [(i, n, json.dumps(g)) for i, n, g in shapes], "cartodb_id bigint, name string, geometry string"
    )


def points_df(spark, pts):
    return spark.createDataFrame(
        [(i, float(x), float(y)) for i, (x, y) in enumerate(pts)],
        "ingest_seq bigint, pickup_longitude double, pickup_latitude double",
    )


def test_hand_made_shapes(spark):
    pts = list(CASES)
    for cell in (0.5, 1.0, 3.0):
        out = spatial.spatial_join(points_df(spark, pts), zones_df(spark), cell_deg=cell).collect()
        got = {}
        for r in out:
            got.setdefault((r.pickup_longitude, r.pickup_latitude), set()).add(r.name)
        for p, want in CASES.items():
            assert got.get(p, set()) == want, (cell, p)


def test_left_join_and_counts_keep_every_point(spark):
    pts = list(CASES) + [(float("nan"), 1.0)]
    pts_df = points_df(spark, pts)
    left = spatial.spatial_join(pts_df, zones_df(spark), cell_deg=1.0, how="left").collect()
    assert {r.ingest_seq for r in left} == set(range(len(pts)))
    counts = {r.ingest_seq: r.n_zones for r in spatial.zone_match_count(pts_df, zones_df(spark), cell_deg=1.0).collect()}
    for i, p in enumerate(pts[:-1]):
        assert counts[i] == len(CASES[p])
    assert counts[len(pts) - 1] == 0


def test_null_and_unreadable_geometry(spark):
    zones = spark.createDataFrame(
        [(1, "a", json.dumps({"type": "Point", "coordinates": [1, 2]})), (2, "b", "not json")],
        "cartodb_id bigint, name string, geometry string",
    )
    parsed = {r.cartodb_id: (r.polygons, r.n_vertices) for r in load_neighborhoods(zones).collect()}
    assert parsed == {1: (None, 0), 2: (None, 0)}
    pts = points_df(spark, [(1.0, 2.0)])
    assert spatial.spatial_join(pts, zones).count() == 0


def _inside(poly_rings, x, y):
    crossings = 0
    for ring in poly_rings:
        for (x1, y1), (x2, y2) in zip(ring[:-1], ring[1:]):
            cross = (x2 - x1) * (y - y1) - (x - x1) * (y2 - y1)
            if cross == 0 and min(x1, x2) <= x <= max(x1, x2) and min(y1, y2) <= y <= max(y1, y2):
                return False
            if (y1 > y) != (y2 > y) and (cross > 0) == (y2 > y1):
                crossings += 1
    return crossings % 2 == 1


@settings(max_examples=8, deadline=None)
@given(st.integers(min_value=0, max_value=10_000), st.sampled_from([0.05, 0.2, 1.0]))
def test_grid_join_equals_brute_force(spark, seed, cell):
    rng = random.Random(seed)
    shapes = []
    for i in range(4):
        cx, cy = rng.uniform(0, 3), rng.uniform(0, 3)
        n = rng.randint(3, 9)
        import math

        ring = [
            (round(cx + rng.uniform(0.3, 1.5) * math.cos(2 * math.pi * k / n), 3), round(cy + rng.uniform(0.3, 1.5) * math.sin(2 * math.pi * k / n), 3))
            for k in range(n)
        ]
        shapes.append((i, f"z{i}", {"type": "Polygon", "coordinates": [_ring(ring)]}))
    pts = [(round(rng.uniform(-1, 5), 2), round(rng.uniform(-1, 5), 2)) for _ in range(300)]
    pts += [shapes[0][2]["coordinates"][0][0]]  # a vertex
    out = spatial.spatial_join(points_df(spark, pts), zones_df(spark, shapes), cell_deg=cell).collect()
    got = {(r.ingest_seq, r.name) for r in out}
    want = {
        (i, name)
        for i, (x, y) in enumerate(pts)
        for _, name, g in shapes
        if _inside([[tuple(v) for v in r] for r in g["coordinates"]], float(x), float(y))
    }
    assert got == want
