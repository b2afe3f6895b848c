"""Reports against SQL statements, brute-force versions and the quality that they promise."""

from __future__ import annotations

import datetime as dt
import math
import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from kiln.operators import graph as G
from kiln.plans import cars, friends, ledger, survey, trips
from kiln.plans.trips import TRIPS_SCHEMA
from tests.helpers import assert_same_rows


@pytest.mark.parametrize(
    ("job", "sql"),
    [
        (ledger.fuel_margins, ledger.FUEL_MARGINS_SQL),
        (trips.peak_bikes_in_use, trips.PEAK_BIKES_IN_USE_SQL),
    ],
)
def test_reports_match_sql(spark, root_small, duck_small, job, sql):
    assert_same_rows(job(spark, root_small), duck_small, sql)


def test_components_equal_union_find(spark):
    draw = random.Random(4)
    links = [(k, k + 1) for k in range(1000, 1060)] + [(5, 5)] + [(2000, k) for k in range(2001, 2050)]
    links += [(draw.randrange(300), draw.randrange(300)) for _ in range(170)]
    root = {v: v for pair in links for v in pair}
    for a, b in links:
        low, high = sorted((root[a], root[b]))
        root = {v: low if r == high else r for v, r in root.items()}
    linked = {v for a, b in links if a != b for v in (a, b)}
    found = G.connected_components(spark.createDataFrame(links, "src LONG, dst LONG")).collect()
    assert len(found) == len(linked) and {r["id"]: r["component"] for r in found} == {v: root[v] for v in linked}


def test_friend_groups_hold_every_link(spark, root_small):
    group = {r["user_id"]: (r["group_id"], r["members"]) for r in friends.friend_groups(spark, root_small).collect()}
    sizes = Counter(g for g, _ in group.values())
    assert all(members == sizes[g] and g <= user for user, (g, members) in group.items())
    for row in friends.friend_lists(spark, root_small).collect():
        assert {group[f][0] for f in row["friends"]} <= {group[row["user_id"]][0]}


def test_treatment_factors_match_a_direct_test(spark, root_small, duck_small):
    found = {r["factor"]: r for r in survey.treatment_factors(spark, root_small).collect()}
    assert set(found) == set(survey.FACTORS)
    for factor, row in found.items():
        pairs = duck_small.execute(
            f"SELECT lower(trim({factor})), lower(trim(treatment)) FROM (SELECT DISTINCT ON (response_id) * FROM survey) "
            f"WHERE {factor} IS NOT NULL"
        ).fetchall()
        seen, answers, sides = Counter(pairs), Counter(a for a, _ in pairs), Counter(t for _, t in pairs)
        expected = {(a, t): answers[a] * sides[t] / len(pairs) for a in answers for t in sides}
        chi2 = sum((seen[cell] - e) ** 2 / e for cell, e in expected.items())
        degrees = (len(answers) - 1) * (len(sides) - 1)
        assert (row["n"], row["degrees"]) == (len(pairs), degrees) and row["chi2"] == pytest.approx(chi2, abs=2e-6)
        assert row["p_value"] == pytest.approx(survey.chi_squared_tail(chi2, degrees), abs=1e-6)


@pytest.mark.parametrize(("value", "degrees"), [(3.841459, 1), (5.991465, 2), (1.0, 3), (18.307038, 10), (2100.0, 2000)])
def test_chi_squared_tail_equals_the_integral_of_the_density(value, degrees):
    x = np.linspace(value, value + 60 * np.sqrt(2 * degrees), 400_001)
    density = np.exp((degrees / 2 - 1) * np.log(x / 2) - x / 2 - math.lgamma(degrees / 2)) / 2
    assert survey.chi_squared_tail(value, degrees) == pytest.approx(np.trapezoid(density, x), abs=1e-7)


def test_forecast_repeats_a_weekly_pattern_and_is_no_worse_than_the_mean(spark, tmp_path, root_small):
    rows, first = [], dt.datetime(2026, 2, 2)
    for day in range(80):
        for n in range(day % 7 * 2):
            start = first + dt.timedelta(days=day, hours=9, minutes=n)
            rows.append((len(rows), 60, start, " Plaza ", 1, start + dt.timedelta(minutes=1), "B", 2, 1, None, None, start))
    spark.createDataFrame(rows, TRIPS_SCHEMA).write.parquet(str(tmp_path / "trips.parquet"))
    found = trips.station_departure_forecast(spark, str(tmp_path)).collect()
    last = (first + dt.timedelta(days=76)).date()  # no trips on Mondays
    assert len(found) == 14 and {r["station"] for r in found} == {"Plaza"}
    last = max(r["day"] for r in found) - dt.timedelta(days=6)
    for r in found:
        assert r["forecast"] == pytest.approx((r["day"] - first.date()).days % 7 * 2)
        assert r["departures"] == (None if r["day"] >= last else (r["day"] - first.date()).days % 7 * 2)

    found = trips.station_departure_forecast(spark, root_small).collect()
    daily, start = defaultdict(int), min(r["day"] for r in found)
    for r in trips.valid_trips(spark, root_small, "start_date", "start_station").collect():
        daily[r["start_station"].strip(" "), r["start_date"].date()] += 1
    mean = {s: sum(daily[s, start - dt.timedelta(days=k)] for k in range(1, 29)) / 28 for s in {r["station"] for r in found}}
    past = [r for r in found if r["departures"] is not None]
    assert all(r["departures"] == daily[r["station"], r["day"]] for r in past) and len(past) * 2 == len(found)
    error = sum(abs(r["forecast"] - r["departures"]) for r in past)
    assert error <= 1.1 * sum(abs(mean[r["station"]] - r["departures"]) for r in past)


def test_price_estimates_beat_a_line_through_the_weights(spark, data_dir):
    root = f"{data_dir}/sf0.1"
    found = {r["car_id"]: r for r in cars.car_price_estimates(spark, root).collect()}
    weight = {r["car_id"]: r["curb_weight"] for r in spark.read.parquet(f"{root}/cars.parquet").collect()}
    assert set(found) == set(weight) and all(r["estimate"] is not None for r in found.values())
    known = [(weight[k], r["price"], r["estimate"], r["held_out"]) for k, r in found.items() if r["price"] is not None]
    assert not any(r["held_out"] for r in found.values() if r["price"] is None)
    train, held = (np.array([row[:3] for row in known if row[3] == side], float) for side in (False, True))
    assert 0.1 < len(held) / len(known) < 0.2
    line = np.polyfit(train[:, 0], train[:, 1], 1)
    error = np.mean((held[:, 2] - held[:, 1]) ** 2)
    assert error <= 1.1 * np.mean((np.polyval(line, held[:, 0]) - held[:, 1]) ** 2)
    assert error <= 1.1 * np.mean((train[:, 1].mean() - held[:, 1]) ** 2)
