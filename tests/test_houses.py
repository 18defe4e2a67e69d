"""House facts filled from the same house or the nearest one, on made-up flats."""

import math
import random
from collections import Counter

from rentscope.operators.houses import HOUSE_FACTS, fill_from_houses

SCHEMA = "offer_id long, house_guid string, house_lat double, house_lon double, " + ", ".join(f"{c} double" for c in HOUSE_FACTS)


def most_frequent(values):
    counts = Counter(values)
    return min(counts, key=lambda v: (-counts[v], v)) if counts else None


def haversine(a, b):
    half = lambda x, y: math.sin((math.radians(x) - math.radians(y)) / 2) ** 2
    return half(a[0], b[0]) + math.cos(math.radians(a[0])) * math.cos(math.radians(b[0])) * half(a[1], b[1])


def compare_all_houses(rows):
    houses = {}
    for r in rows:
        if r[1] and r[1].strip(" "):
            houses.setdefault(r[1].strip(" ").lower(), []).append(r)
    place = {h: most_frequent([r[2:4] for r in flats if None not in r[2:4]]) for h, flats in houses.items()}
    own = {h: [most_frequent([r[i] for r in flats if r[i] is not None]) for i in range(4, 10)] for h, flats in houses.items()}
    out = []
    for r in rows:
        facts, counts, house = list(r[4:]), [0, 0], (r[1] or "").strip(" ").lower()
        for i, value in enumerate(facts):
            if value is None and house:
                donors = [(haversine(place[house], place[h]), h, v[i]) for h, v in own.items() if v[i] is not None and place[h]] \
                    if own[house][i] is None and place[house] else []
                facts[i] = own[house][i] if own[house][i] is not None else min(donors)[2] if donors else None
                if facts[i] is not None:
                    counts[own[house][i] is None] += 1
        out.append((r[0], *counts, *facts))
    return sorted(out, key=str)


def test_filling_equals_a_comparison_of_all_houses(spark):
    rng = random.Random(5)
    spots = [(rng.gauss(55.7, 0.2), rng.gauss(37.6, 0.3)) for _ in range(120)] + [(rng.uniform(-80, 80), rng.uniform(-180, 180)) for _ in range(40)]
    spots += [(10.0, 179.99), (10.0, -179.98), (90.0, 0.0), (0.0, 0.0), spots[0], spots[1]]
    rows = []
    for n in range(700):
        h = rng.randrange(len(spots))
        guid = rng.choice([f"House-{h}", f" house-{h} ", f"HOUSE-{h}"])
        lat, lon = spots[h] if rng.random() < 0.8 else rng.choice([(None, None), (spots[h][0], None), spots[0]])
        facts = [None if h % 3 == i % 3 or rng.random() < 0.5 or i == 5 else float(rng.randrange(4)) for i in range(6)]
        rows.append((n, guid, lat, lon, *facts))
    rows += [(900, None, 1.0, 1.0, *[None] * 6), (901, "  ", 1.0, 1.0, 3.0, *[None] * 5), (902, "lonely", None, None, *[None] * 6), rows[0]]
    found = fill_from_houses(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted(map(tuple, found), key=str) == compare_all_houses(rows)
    assert sum(r.from_nearest for r in found) > 100


def test_no_flats(spark):
    assert fill_from_houses(spark.createDataFrame([], SCHEMA)).count() == 0
