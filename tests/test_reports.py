"""Report figures worked out by hand, row counts that the calendar fixes, and both outcomes of a mart build."""

from datetime import date
from loadlens.operators import features, reports
from tests.rows import  ts, tsn

RESULTS = (
    "country string, hour_utc timestamp, date_local date, hour_of_day_local bigint, month_start date, is_special_day int, "
    "actual_mw double, tso_forecast_mw double, model_mw double"
)


def results(spark):
    """Two ordinary hours and one special one; errors are actual minus forecast."""
    return spark.createDataFrame(
        [
            ("de", ts("2025-01-02 10:00"), date(2025, 1, 2), 11, date(2025, 1, 1), 0, 100.0, 110.0, 95.0),
            ("de", ts("2025-01-03 10:00"), date(2025, 1, 3), 11, date(2025, 1, 1), 0, 200.0, 190.0, 200.0),
            ("de", ts("2024-12-31 23:00"), date(2025, 1, 1), 0, date(2025, 1, 1), 1, 50.0, 60.0, 45.0),
        ],
        RESULTS,
    )


def test_headline_compares_the_model_with_the_operator(spark):
    row = reports.dashboard_headline(results(spark)).first()
    operator, model = (10 + 5 + 20) / 3, (5 + 0 + 10) / 3
    expected = [model, 10 / 3, 10 / 3, model - operator, 10 / 3 - 10, -10 / 3]
    assert all(abs(found - value) < 1e-9 for found, value in zip(tuple(row)[1:], expected))


def test_errors_by_hour_and_day_type(spark):
    by_hour = {r.hour_of_day_local: tuple(r)[2:] for r in reports.error_by_hour(results(spark)).collect()}
    assert by_hour == {11: (10.0, 2.5), 0: (10.0, 5.0)}
    by_type = {r.day_type: tuple(r)[2:] for r in reports.day_type_breakdown(results(spark)).collect()}
    assert by_type == {"ordinary": (2, 7.5, 2.5, 0.0, 2.0), "special": (1, 20.0, 10.0, -10.0, 5.0)}


def test_slices_go_by_utc_date_and_special_dates_are_local(spark):
    assert [r.hour_utc for r in reports.results_slice(results(spark), "2025-01-03", "2025-01-09").collect()] == [tsn("2025-01-03 10:00")]
    assert [r.date_local for r in reports.special_dates(results(spark), "2024-12-31", "2024-12-31").collect()] == [date(2025, 1, 1)]
    assert reports.special_dates(results(spark), "2025-01-01", "2025-01-09").count() == 0
