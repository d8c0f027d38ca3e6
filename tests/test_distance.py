import math
import random

from featurewright.operators.distance import distribution_distance


def distance(a, b):
    share = lambda of, x: sum(v <= x for v in of) / len(of)
    return max(abs(share(a, x) - share(b, x)) for x in {*a, *b})


def test_distance_matches_brute_force(spark):
    draw = random.Random(2)
    rows = [(g, k, float(draw.choice([1, 2, 2, 3, draw.gauss(g, 2)]))) for g in range(4) for k in "ab" for _ in range(40)]
    rows += [(0, "c", 1.0), (0, "c", 1.0), (1, "c", 5.0), (7, "a", None), (8, "b", float("nan")), (9, "d", 1.0), (5, "a", -0.0), (5, "a", 99.0)]
    base = [(k, float(draw.choice([0, 2, 3, draw.gauss(1, 2)]))) for k in "ab" for _ in range(55)] + [("c", 1.0), ("a", None), ("b", float("nan"))]
    found = distribution_distance(
        spark.createDataFrame(rows, "g int, k string, v double"), spark.createDataFrame(base, "k string, v double"), ["g"], "k", "v"
    )
    got = {(r.g, r.k): r.distance for r in found.collect()}
    held = lambda v: v is not None and not math.isnan(v)
    expected = {}
    for g, k in {(g, k) for g, k, v in rows if held(v)}:
        other = [v for n, v in base if n == k and held(v)]
        expected[g, k] = distance([v for h, n, v in rows if (h, n) == (g, k) and held(v)], other) if other else None
    assert got.keys() == expected.keys() and got[0, "c"] == 0 and got[1, "c"] == 1 and got[9, "d"] is None
    assert all(got[x] is None if d is None else math.isclose(got[x], d, abs_tol=1e-12) for x, d in expected.items())
