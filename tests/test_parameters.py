"""Season maps, date formats and time ranges are the caller's to choose."""

from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from wayfarer.functions.columns import parse_by_formats
from wayfarer.operators.feedback import adjusted_popularity, events_between, visit_conversion
from wayfarer.operators.travel_guide import monthly_guide, suitable_months


def test_months_of_best_time_texts(spark):
    texts = {"Winter": [12, 1, 2], " Nov-Feb\t": [11, 12, 1, 2], "Mar–May": [3, 4, 5], "Jun-Jun": [6], "winter": list(range(1, 13)),
             None: list(range(1, 13)), "Monsoon": [6, 7]}
    rows = spark.createDataFrame([(text,) for text in texts], "best string")
    seasons = {"Winter": [12, 1, 2], "Monsoon": [6, 7]}
    assert {r[0]: r[1] for r in rows.select("best", suitable_months(F.col("best"), seasons)).collect()} == texts


def test_guide_breaks_ties_by_id(spark):
    catalog = spark.createDataFrame([(2, 1.0, "Jan-Jan"), (1, 1.0, "Jan-Jan"), (3, 0.5, "Jan-Jan")], "DestinationID long, CompositeScore double, BestTimeToVisit string")
    assert [tuple(r) for r in monthly_guide(catalog, 2).orderBy("rank").collect()] == [(1, 1, 1, 1.0, 3), (1, 2, 2, 1.0, 3)]


@pytest.mark.parametrize("text,expected", [
    ("31.12.2024", date(2024, 12, 31)), (" 01/02/2024 ", date(2024, 1, 2)), ("30/02/2023", None), ("1/2/2024", None), ("", None), (None, None)])
def test_date_formats(spark, text, expected):
    row = spark.createDataFrame([(text,)], "d string").select(parse_by_formats(F.col("d"), ["dd.MM.yyyy", "MM/dd/yyyy"]).alias("f")).first()
    assert (row.f and row.f.date) == expected


EVENTS = "log_offset long, timestamp timestamp_ntz, user_id long, destination_id long, feedback string"


def events(spark, *rows):
    return spark.createDataFrame([(i, *row) for i, row in enumerate(rows)], EVENTS)


def test_adjoining_ranges_split_events(spark):
    log = events(spark, (datetime(2026, 1, 2), 1, 5, "interested"), (datetime(2026, 1, 1), None, 5, "interested"), (datetime(2026, 1, 3), 1, 5, "interested"))
    middle = F.lit(datetime(2026, 1, 2)).cast("timestamp_ntz")
    offsets = lambda df: sorted(r.log_offset for r in df.collect())
    assert offsets(events_between(log, end=middle)) == [1]
    assert offsets(events_between(log, middle)) == [0, 2]
    assert offsets(events_between(log, user_id=1)) == [0, 2]


def test_events_convert_on_the_same_day_and_the_last(spark):
    log = events(spark, (datetime(2026, 1, 1, 23), 1, 5, "interested"), (datetime(2026, 1, 1, 8), 1, 5, "interested"),
                 (datetime(2026, 1, 4), 1, 5, "interested"), (datetime(2026, 1, 1), None, 5, "interested"))
    visits = spark.createDataFrame([(1, 5, datetime(2026, 1, 3)), (1, 5, datetime(2026, 1, 3, 9)), (1, 6, datetime(2026, 1, 4)), (1, 5, None)],
                                   "UserID long, DestinationID long, VisitDate timestamp_ntz")
    assert tuple(visit_conversion(log, visits, 2).first()) == (5, "interested", 3, 2, 2 / 3, 2.0)
    assert tuple(visit_conversion(log, visits, 1).first()) == (5, "interested", 3, 0, 0.0, None)


def test_popularity_without_events_stays(spark):
    catalog = spark.createDataFrame([(5, 2.0)], "DestinationID long, CompositeScore double")
    assert tuple(adjusted_popularity(events(spark), catalog).first()) == (5, 2.0, 0, None, 2.0)
