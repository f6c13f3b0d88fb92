"""Nearest places against a comparison with every place, and the cells that limit the search."""

import math
import random

from tripflow.operators import geography

PLACES = "place_id long, address string, latitude double, longitude double"
POSITIONS = "pickup_longitude double, pickup_latitude double"


def distance(lon, lat, other_lon, other_lat):
    a, b = math.radians(lat), math.radians(other_lat)
    half = math.sin((b - a) / 2) ** 2 + math.cos(a) * math.cos(b) * math.sin(math.radians(other_lon - lon) / 2) ** 2
    return 2 * 6371.0 * math.asin(math.sqrt(half))


def test_nearest_places_at_all_latitudes(spark):
    rng = random.Random(3)
    centres = [(-87.6, 41.9), (0, 0), (179.95, 10), (-179.95, 10), (30, 89.9), (-150, 89.9), (5, -89.99), (180, 65), (-180, 65)]
    spots = [(x + rng.uniform(-0.2, 0.2), min(90.0, max(-90.0, y + rng.uniform(-0.1, 0.1)))) for x, y in centres * 60]
    spots = list({(min(180.0, max(-180.0, x)), y) for x, y in spots})
    places = [(i, f"p{i}", y, x) for i, (x, y) in enumerate(spots[::2])] + [(9999, "none", None, 3.0)]
    asked = spots[1::2]
    out = geography.nearest_places(spark.createDataFrame(asked, POSITIONS), spark.createDataFrame(places, PLACES), 3.0).collect()
    assert len(out) == len(asked)
    found = 0
    for row in out:
        best = min((distance(*row[:2], x, y), i) for i, _, y, x in places if y is not None)
        assert row.place_id == (best[1] if best[0] <= 3 else None)
        found += best[0] <= 3
    assert 50 < found < len(asked)


def test_a_place_near_a_pole_adds_no_comparisons_in_a_city(spark):
    rng = random.Random(4)
    places = [(i, "p", 41.9 + rng.uniform(-0.2, 0.2), -87.6 + rng.uniform(-0.2, 0.2)) for i in range(500)]
    city = spark.createDataFrame([(-87.6, 41.9), (-87.5, 41.8)], POSITIONS)

    def compared(rows):
        return geography.near_places(city, spark.createDataFrame(rows, PLACES), 0.5, "pickup_longitude", "pickup_latitude").count()

    assert compared(places) == compared([*places, (500, "pole", 89.9999, 0.0)]) < 50
