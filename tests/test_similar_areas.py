import random

import pytest

from helpers import duck, rows, same_multiset, sql_rows
from tidewell.plans import similar_areas as similar
from tidewell.plans.conviction_rows import CONVICTIONS_DDL


def test_peers_equal_their_reference(spark, tables_dir):
    got = rows(similar.similar_areas(spark, tables_dir))
    assert got and same_multiset(got, sql_rows(duck(tables_dir), similar.SIMILAR_AREAS_SQL))


@pytest.mark.parametrize("areas, block", [(0, 4), (1, 4), (3, 4), (150, 8)])
def test_peers_across_blocks_with_many_equal_areas(spark, tmp_path, areas, block):
    # Made-up counts: a third of the areas are equal, some have none, and totals tie often.
    draw, counts, made = random.Random(areas), {}, []
    offences = [("a", None), (None, "a"), ("b", "c")]
    for i in range(areas):
        code = f"{draw.choice('Kké')}{i}"
        counts[code] = [4.0, 0.0, 1.0] if i % 3 == 0 else [float(draw.choice([0, 0, 1, 2, 40])) for _ in offences]
        made += [("f", 1, code, "x", *o, n, 2015, 1) for o, n in zip(offences, counts[code])]
    table = spark.createDataFrame([*made, ("f", 1, None, "x", "a", None, 3.0, 2015, 1)], CONVICTIONS_DDL)
    want = []
    for a in counts:
        near = sorted((sum(abs(x - y) for x, y in zip(counts[a], counts[b])), b.encode()) for b in counts if b != a)
        want += [(a, place + 1, b.decode(), d) for place, (d, b) in enumerate(near[:5])]
    got = similar.peers(similar.area_profiles(table), f"{tmp_path}/work", 5, block)
    assert same_multiset(rows(got), want)
