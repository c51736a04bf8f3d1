"""The jobs run over any source, and runs don't disturb each other."""

import os

import pytest

from meridian.operators import relational as R
from meridian.plans import deploy, housing, pricing, telemetry
from meridian.sources import read_csv, read_json, read_table

# Invented cities; the header has spaces, as price files often do.
CITIES = """2014 rank,City,State,State Code,2014 Population estimate,2015 median sales price
1,Northmoor,Washington,WA,650000,410.5
2,Eastvale,Oregon,OR,420000,290
3,Westbrook,Ohio,OH,,150
4,Southgate,Texas,TX,210000,180.5
"""
SHORT = {
    "2014_rank": "rank", "City": "city", "State": "state", "State_Code": "state_code",
    "2014_Population_estimate": "population", "2015_median_sales_price": "price",
}


def test_housing_jobs_read_a_csv_with_spaced_headers(spark, scratch):
    path = os.path.join(scratch, "cities.csv")
    with open(path, "w") as f:
        f.write(CITIES)
    cities = R.rename(R.normalize_names(read_csv(spark, path)), SHORT)
    view, charts, counts = housing.run_housing_charts(cities)
    assert counts == {"rows_raw": 4, "rows_clean": 3} and view.count() == 3
    assert charts["washington_city_populations"].first()["city"] == "Northmoor"
    report, _ = pricing.run_housing_regression(cities)
    assert {r.n for r in report.collect()} == {3}


def test_telemetry_report_reads_json_lines(spark, sf001, scratch):
    rows = read_table(spark, sf001, "device_readings")
    path = os.path.join(scratch, "readings")
    rows.write.json(path)
    hot, small = telemetry.run_telemetry_report(read_json(spark, path, rows.schema))
    assert small["reading_count"] == rows.count()
    assert hot.count() == telemetry.hot_rows(rows).count() > 0


@pytest.mark.parametrize("job", [
    deploy.cluster_deploy_job, deploy.job_deploy_job,
    deploy.notebook_deploy_job, deploy.init_script_deploy_job,
])
def test_a_second_run_leaves_the_first_result_readable(spark, sf001, job):
    first = job(spark, sf001)
    again = job(spark, sf001)
    assert sorted(map(str, first.collect())) == sorted(map(str, again.collect()))
