from collections import defaultdict

import pytest

from helpers import duck, rows, same_multiset, sql_rows
from tidewell.plans import conviction_analysis as analysis
from tidewell.plans.conviction_rows import CONVICTIONS_DDL, convictions


@pytest.mark.parametrize("job, sql", [
    (convictions, analysis.CONVICTION_TABLE_SQL),
    (analysis.hotspot_areas, analysis.HOTSPOT_AREAS_SQL),
    (analysis.month_total_revisions, analysis.MONTH_TOTAL_REVISIONS_SQL),
    (analysis.monthly_trends, analysis.MONTHLY_TRENDS_SQL),
    (analysis.current_convictions, analysis.CURRENT_CONVICTIONS_SQL),
])
def test_analyses_equal_their_reference(spark, tables_dir, job, sql):
    got = rows(job(spark, tables_dir))
    assert got and same_multiset(got, sql_rows(duck(tables_dir), sql))


def test_forecast_is_closer_than_last_year(spark, tables_dir):
    table = convictions(spark, tables_dir).where("city is not null and month between 1 and 12").collect()
    actual = defaultdict(float)
    for r in table:
        actual[r.city.lower(), r.major_category, r.year, r.month] += r.convictions
    got = {(r.district, r.major_category, r.month): r.forecast for r in analysis.conviction_forecast(spark, tables_dir).collect()}
    pairs = {(d, c) for d, c, y, _ in actual if c is not None and y is not None and y < 2016}
    assert set(got) == {(*p, m) for p in pairs for m in range(1, 13)} and min(got.values()) >= 0

    def error(guess):
        return sum((guess(d, c, m) - actual[d, c, 2016, m]) ** 2 for d, c, m in got)

    mean = {p: sum(actual[*p, y, m] for y in range(2008, 2016) for m in range(1, 13)) / 96 for p in pairs}
    ours = error(lambda d, c, m: got[d, c, m])
    assert ours <= error(lambda d, c, m: actual[d, c, 2015, m]) and ours <= 1.25 * error(lambda d, c, m: mean[d, c])


def test_analyses_of_empty_tables(spark):
    none = spark.createDataFrame([], CONVICTIONS_DDL)
    files = spark.createDataFrame([], "file_name string, modified_at timestamp")
    for table in (analysis.hotspots(none), analysis.total_revisions(none, files), analysis.trends(none), analysis.forecast(none),
                  analysis.restated_counts(none, none, files)):
        assert table.collect() == []


def test_trends_and_forecast_read_their_rows_once(spark):
    schema = "city string, major_category string, convictions double, year int, month int"
    seen = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            seen.add(batch.num_rows)
            yield batch

    table = spark.createDataFrame([("Ashmere", "Arson", 1.0, 2014, m) for m in range(1, 13)], schema)
    for job, count in ((analysis.trends, 12), (analysis.forecast, 12)):
        before = seen.value
        assert len(job(table.mapInArrow(counted, schema)).collect()) == count
        assert seen.value - before == 12
