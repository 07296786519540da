"""Test that approximate results stay within their error bounds."""

import random
from collections import Counter

import pytest

from lapledger.reports import estimates
from lapledger.reports.outlook import bootstrap_ranks
from tests.compare import rows, run_sql
from tests.leagues import make_golden_league, make_record, write_league

pytestmark = pytest.mark.usefixtures("as_on_a_cluster")


@pytest.fixture(scope="module")
def crowded(tmp_path_factory):
    """Write a league with enough maps, and enough players on one map, to force every sketch to approximate."""
    rng = random.Random(2)
    records = [
        make_record(
            "m1", f"p{n}", int(rng.lognormvariate(10, 0.3)) if n % 5 else 20_000
        )
        for n in range(30_000)
    ]
    records += [make_record(f"rare{n}", "p1", 1) for n in range(50_000)]
    records += [
        make_record(f"busy{size}", f"p{n}", n + 1)
        for size in range(30, 130)
        for n in range(size)
    ]
    return write_league(
        tmp_path_factory.mktemp("crowded"),
        **make_golden_league() | {"race_records": records},
    )


@pytest.fixture(params=["messy", "crowded"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def get_sorted_times_by_map(data_dir):
    sql = "-- uses: personal_bests\nSELECT map_id, list_sort(list(record_time)) AS times FROM personal_bests GROUP BY 1"
    return {row["map_id"]: row["times"] for row in run_sql(data_dir, sql).to_pylist()}


def test_busiest_maps(spark, data_dir):
    counts = Counter(
        run_sql(data_dir, "SELECT map_id FROM race_records")["map_id"].to_pylist()
    )
    total = counts.total()
    actual = rows(estimates.approx_busiest_maps(spark, data_dir))
    assert {map_id for map_id, count in counts.items() if count >= total / 1000} <= {
        row[0] for row in actual
    }
    for map_id, estimate, total_rows in actual:
        assert (
            total_rows == total
            and abs(estimate - counts[map_id]) <= total / 2000 <= counts[map_id]
        )


def test_bootstrap_ranks_distinguish_contenders_from_trailing_teams(spark):
    results = [(f"m{n}", "red" if n % 2 else "blue", 3) for n in range(800)]
    results += [(f"m{n}", "green", 1) for n in range(400)] + [(None, "grey", 0)]
    scored_df = spark.createDataFrame(
        results, "map_id string, team string, points long"
    )
    odds = {row.team: row for row in bootstrap_ranks(scored_df).collect()}
    assert odds.keys() == {"red", "blue", "green", "grey"}
    assert odds["grey"] == ("grey", 0, 0, 0, 4, 4, 0)
    assert (
        odds["green"].best_rank,
        odds["green"].worst_rank,
        odds["green"].title_chance,
    ) == (3, 3, 0)
    # The total of 400 maps worth 3 points has a standard deviation of 60; 90% of resamples fall within 1.645 sigma.
    for team in (odds["red"], odds["blue"]):
        assert (team.points, team.best_rank, team.worst_rank) == (1200, 1, 2)
        assert (team.low_points, team.high_points) == pytest.approx(
            (1101, 1299), abs=25
        )
        assert team.title_chance == pytest.approx(0.5, abs=0.1)
    assert rows(bootstrap_ranks(scored_df.repartition(3))) == sorted(
        map(tuple, odds.values())
    )
