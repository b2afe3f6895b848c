"""Graph operators against brute-force Python versions and SQL statements."""

from __future__ import annotations

import itertools
import random
from collections import Counter, defaultdict, deque

import numpy as np
import pytest
from pyspark.sql import functions as F

from kiln.operators import graph as G
from kiln.plans import stations as S
from tests.helpers import assert_same_rows


def _random_graph(spark, seed: int, n: int = 12, m: int = 60):
    rnd = random.Random(seed)
    names = [f"v{i:02d}" for i in range(n)]
    edges = []
    for t in range(m):
        a, b = rnd.choice(names), rnd.choice(names)
        edges.append((t, a, b))
    edges += [(1000, "v00", "v00"), (1001, "v01", "v02"), (1002, "v01", "v02")]  # loop and parallels
    vertices = [(nm, i) for i, nm in enumerate(names)] + [("lonely", 99)]
    vdf = spark.createDataFrame(vertices, "name STRING, station_id INT")
    edf = spark.createDataFrame(edges, "trip_id BIGINT, start STRING, stop STRING")
    g = G.build_graph(vdf, edf, "name", "start", "stop", prefer_col="station_id")
    return g, [v for v, _ in vertices], [(a, b) for _, a, b in edges]


def test_build_graph_keeps_greatest_row_and_adds_missing_endpoints(spark):
    stations = spark.createDataFrame(
        [("A", 1, "x"), ("A", 1, "x"), ("B", 2, "y"), ("B", 7, "z"), ("C ", 3, None)],
        "name STRING, station_id INT, lat STRING",
    )
    trips = spark.createDataFrame([(1, "A", "B"), (2, "B", "Gone"), (3, "C", "A")], "trip_id INT, s STRING, d STRING")
    g = G.build_graph(stations, trips, "name", "s", "d", prefer_col="station_id")
    got = {r["id"]: (r["station_id"], r["lat"]) for r in g.vertices.collect()}
    assert got == {"A": (1, "x"), "B": (7, "z"), "C ": (3, None), "Gone": (None, None), "C": (None, None)}
    assert g.edges.count() == 3 and set(g.edges.columns) == {"trip_id", "src", "dst"}


def test_degree_laws(spark):
    g, _, edges = _random_graph(spark, 1)
    e = len(edges)
    assert sum(r["in_degree"] for r in G.in_degrees(g).collect()) == e
    assert sum(r["out_degree"] for r in G.out_degrees(g).collect()) == e
    deg = {r["id"]: r["degree"] for r in G.degrees(g).collect()}
    assert sum(deg.values()) == 2 * e
    want = Counter()
    for a, b in edges:
        want[a] += 1
        want[b] += 1
    assert deg == dict(want)


@pytest.mark.parametrize("seed", [3, 4])
def test_triangle_count_matches_brute_force(spark, seed):
    g, vertices, edges = _random_graph(spark, seed)
    adj = defaultdict(set)
    for a, b in edges:
        if a != b:
            adj[a].add(b)
            adj[b].add(a)
    want = {v: 0 for v in vertices}
    for x, y, z in itertools.combinations(sorted(adj), 3):
        if y in adj[x] and z in adj[x] and z in adj[y]:
            for v in (x, y, z):
                want[v] += 1
    got = {r["id"]: r["count"] for r in G.triangle_count(g).collect()}
    assert got == want
    assert sum(got.values()) % 3 == 0


@pytest.mark.parametrize("seed", [5, 6])
def test_directed_cycles_match_brute_force(spark, seed):
    g, vertices, edges = _random_graph(spark, seed, n=8, m=40)
    m = Counter(edges)
    want = {}
    for a, b, c in itertools.product(vertices, repeat=3):
        k = m[(a, b)] * m[(b, c)] * m[(c, a)]
        if k:
            want[(a, b, c)] = k
    got = {(r["a"], r["b"], r["c"]): r["matches"] for r in G.directed_cycles3(g).collect()}
    assert got == want


def test_triangle_work_is_dealt_by_the_number_of_paths(spark):
    routes = [(a, b, 1) for a in range(30) for b in range(30) if a != b]
    triangles = G._oriented_triangles(spark.createDataFrame(routes, "src BIGINT, dst BIGINT, count BIGINT"), per_task=500)
    assert triangles.count() == triangles.select("u", "v", "w").distinct().count() == 30 * 29 * 28 // 6
    assert triangles.select(F.spark_partition_id()).distinct().count() > 4


def test_paths_through_a_busy_middle_are_split_over_tasks(spark):
    pairs = [(u, 1000, 1, None) for u in range(200)] + [(1000, w, None, 1) for w in range(2000, 2005)]
    paths, _ = G._two_steps(spark.createDataFrame(pairs, "p BIGINT, q BIGINT, pq BIGINT, qp BIGINT"), per_task=50)
    assert paths.count() == paths.select("u", "v", "w").distinct().count() == 1000
    assert paths.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0] < 500


@pytest.mark.parametrize("seed,heavy_routes", [(5, 3), (6, 12), (7, 25), (8, 1000)])
def test_top_cycles_are_the_first_of_all_cycles(spark, seed, heavy_routes):
    g, _, _ = _random_graph(spark, seed, n=8, m=90)
    ranked = sorted(map(tuple, G.directed_cycles3(g).collect()), key=lambda r: (-r[3], *r[:3]))
    assert [tuple(r) for r in G.top_cycles3(g, k=5, heavy_routes=heavy_routes).collect()] == ranked[:5]


def test_top_cycles_list_only_routes_that_can_reach_the_top(spark, monkeypatch):
    routes = [(a, b, 100) for a in range(3) for b in range(3)] + [(a, b, 1) for a in range(3, 20) for b in range(3, 20)]
    g = G.Graph(None, spark.createDataFrame(routes, "src BIGINT, dst BIGINT, count BIGINT"))
    listed, cycles = [], G.directed_cycles3
    monkeypatch.setattr(G, "directed_cycles3", lambda part: listed.append(part.edges.count()) or cycles(part))
    top = [tuple(r) for r in G.top_cycles3(g, k=5, heavy_routes=9).collect()]
    assert top == [(0, 0, 0, 10**6), (0, 0, 1, 10**6), (0, 0, 2, 10**6), (0, 1, 0, 10**6), (0, 1, 1, 10**6)]
    assert listed == [9, 9]


def _pagerank_fixed_point(vertices, weighted_edges):
    idx = {v: i for i, v in enumerate(vertices)}
    outs = Counter()
    for a, _, c in weighted_edges:
        outs[a] += c
    r = np.full(len(vertices), 0.15)
    for _ in range(3000):
        new = np.full(len(vertices), 0.15)
        for a, b, c in weighted_edges:
            new[idx[b]] += 0.85 * r[idx[a]] * c / outs[a]
        r = new
    r = r * len(vertices) / r.sum()
    return {v: r[i] for v, i in idx.items()}


def test_pagerank_converges_to_fixed_point(spark):
    g, vertices, edges = _random_graph(spark, 7)
    want = _pagerank_fixed_point(vertices, [(a, b, c) for (a, b), c in Counter(edges).items()])
    got = {row["id"]: row["pagerank"] for row in G.pagerank(g, 0.15, tol=1e-9, max_iter=500).collect()}
    assert set(got) == set(vertices)
    for v in vertices:
        assert abs(got[v] - want[v]) <= 1e-4 * want[v]
    assert abs(sum(got.values()) - len(vertices)) < 1e-6


def _path(n):
    return [(k, k + 1) for k in range(n - 1)]


def _tree_into_a_path(depth, n):
    """A binary tree whose edges lead to its root, from which a path goes on."""
    return [(k, k // 2) for k in range(2, 2**depth)] + [(1, 10_000), *((10_000 + a, 10_000 + b) for a, b in _path(n))]


@pytest.mark.parametrize(
    "edges",
    [
        _path(61),
        _path(61) + [(60, 0)],
        [(k, 0) for k in range(1, 90)] + [(0, k) for k in range(1, 90)],
        _tree_into_a_path(6, 12),
        [(a, b) for a, b in itertools.product(range(40), repeat=2) if (a * 7 + b * 3) % 11 == 1 and a % 5],
    ],
    ids=["path", "ring", "star", "tree", "sinks"],
)
def test_default_pagerank_is_within_three_percent(spark, edges):
    vertices = sorted({v for e in edges for v in e})
    g = G.Graph(spark.createDataFrame([(v,) for v in vertices], "id INT"), spark.createDataFrame(edges, "src INT, dst INT"))
    want = _pagerank_fixed_point(vertices, [(a, b, 1) for a, b in edges])
    got = {row["id"]: row["pagerank"] for row in G.pagerank(g).collect()}
    assert set(got) == set(want)
    assert max(abs(got[v] - want[v]) / want[v] for v in vertices) <= 0.03


def test_station_pagerank_within_three_percent(spark, root_small, duck_small):
    vertices = [r[0] for r in duck_small.execute(
        "SELECT name FROM stations UNION SELECT start_station FROM trips UNION SELECT end_station FROM trips"
    ).fetchall()]
    edges = duck_small.execute("SELECT start_station, end_station, count(*) FROM trips GROUP BY 1, 2").fetchall()
    want = _pagerank_fixed_point(vertices, edges)
    got = {row["id"]: row["pagerank"] for row in S.pagerank(spark, root_small).collect()}
    assert set(got) == set(vertices)
    for v in vertices:
        assert abs(got[v] - want[v]) <= 0.03 * want[v]


def test_label_propagation_matches_python(spark):
    g, vertices, edges = _random_graph(spark, 8)
    labels = {v: v for v in vertices}
    for _ in range(5):
        votes = defaultdict(Counter)
        for a, b in edges:
            votes[b][labels[a]] += 1
            votes[a][labels[b]] += 1
        new = dict(labels)
        for v, c in votes.items():
            top = max(c.values())
            new[v] = min(lab for lab, k in c.items() if k == top)
        labels = new
    got = {r["id"]: r["label"] for r in G.label_propagation(g, 5).collect()}
    assert got == labels


def test_shortest_paths_match_bfs(spark):
    g, vertices, edges = _random_graph(spark, 9, m=25)
    rev = defaultdict(set)
    for a, b in edges:
        rev[b].add(a)
    want = {}
    for lm in ("v00", "v05", "lonely"):
        dist = {lm: 0}
        q = deque([lm])
        while q:
            x = q.popleft()
            for y in rev[x]:
                if y not in dist:
                    dist[y] = dist[x] + 1
                    q.append(y)
        want.update({(v, lm): d for v, d in dist.items()})
    got = {(r["id"], r["landmark"]): r["distance"] for r in G.shortest_paths(g, ["v00", "v05", "lonely"]).collect()}
    assert got == want


def test_bfs_layers_directed(spark):
    # Adjacency of the fixture graph: 4 -> 5 has no reverse edge.
    adj = {1: [2, 3, 5, 6, 7], 2: [1, 3, 4, 6, 7], 3: [1, 2], 4: [2, 5, 7], 5: [1, 6, 7], 6: [1, 2, 5, 7], 7: [1, 2, 4, 5, 6]}
    rows = [(k, v) for k, vs in adj.items() for v in vs]
    edges = spark.createDataFrame(rows, "src INT, dst INT")
    got = {r["id"]: r["depth"] for r in G.bfs_layers(edges, 1).collect()}
    assert got == {1: 0, 2: 1, 3: 1, 5: 1, 6: 1, 7: 1, 4: 2}


def test_traversal_finds_links_spread_over_parts(spark, monkeypatch):
    g, vertices, edges = _random_graph(spark, 12, n=30, m=90)
    whole = {(r["id"], r["depth"]) for r in G.bfs_layers(g.edges, "v00").collect()}
    monkeypatch.setattr(G._stored_links, "__defaults__", (2,))
    assert {(r["id"], r["depth"]) for r in G.bfs_layers(g.edges, "v00").collect()} == whole
    adj = defaultdict(set)
    for a, b in edges:
        adj[a].add(b)
    layer, depth, want = {"v00"}, 0, {}
    while layer:
        want |= dict.fromkeys(layer, depth)
        layer, depth = {b for a in layer for b in adj[a]} - set(want), depth + 1
    assert whole == set(want.items())


def test_traversal_shuffles_only_the_frontier(spark):
    pairs = spark.range(20_000).selectExpr("id AS near", "(id * 7) % 20000 AS far")
    links = G._stored_links(pairs)
    frontier = G._cut(spark.range(5).selectExpr("id AS near", "1 AS parts"))
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        plan = G._walk(frontier, links)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    side = plan[plan.index("SortMergeJoin") :].split("\n")
    scan = next(k for k, line in enumerate(side) if "Bucketed: true" in line)
    depth = side[scan].index("FileScan")
    above = [line for line in side[:scan] if len(line) - len(line.lstrip(" :+-")) < depth]
    exchanges = [k for k, line in enumerate(above) if "Exchange" in line]
    frontier_scan = next(k for k, line in enumerate(side) if "FileScan" in line and "Bucketed: true" not in line)
    assert all(k < frontier_scan for k in exchanges) and plan.count("Exchange hashpartitioning(near") == 2


def test_bfs_paths_least_length(spark):
    edges = spark.createDataFrame(
        [(1, "h", "m"), (2, "m", "t"), (3, "m", "t"), (4, "h", "x"), (5, "x", "t"), (6, "h", "h")],
        "trip_id BIGINT, src STRING, dst STRING",
    )
    vertices = spark.createDataFrame([("h",), ("m",), ("t",), ("x",)], "id STRING")
    g = G.Graph(vertices, edges)
    two = G.bfs_paths(g, "h", "t", 2, ("trip_id",)).collect()
    assert sorted((r["e0_trip_id"], r["v1"], r["e1_trip_id"]) for r in two) == [(1, "m", 2), (1, "m", 3), (4, "x", 5)]
    g1 = G.Graph(vertices, edges.union(spark.createDataFrame([(9, "h", "t")], edges.schema)))
    one = G.bfs_paths(g1, "h", "t", 2, ("trip_id",)).collect()
    assert [(r["e0_trip_id"], r["v1"], r["e1_trip_id"]) for r in one] == [(9, None, None)]
    assert G.bfs_paths(g, "t", "h", 2, ("trip_id",)).count() == 0


def test_mutual_friends_fixture(spark):
    adj = spark.createDataFrame(
        [(0, [1, 2, 5, 5]), (1, [0, 5, 20]), (2, [7]), (3, [])], "uid BIGINT, ids ARRAY<BIGINT>"
    )
    got = {(r["a"], r["b"]): r["mutual"] for r in G.mutual_friends(adj, "uid", "ids").collect()}
    assert got == {(0, 1): [5], (0, 2): []}


def test_mutual_friends_match_brute_force(spark):
    draw = random.Random(9)
    lists = {u: [draw.choice([0, 1, draw.randrange(50)]) for _ in range(draw.choice([0, 2, 9, 40]))] for u in range(40)}
    want = {
        (a, b): sorted(set(lists[a]) & set(lists[b]))
        for a, b in itertools.combinations(lists, 2)
        if b in lists[a] or a in lists[b]
    }
    adj = spark.createDataFrame(list(lists.items()), "uid BIGINT, ids ARRAY<BIGINT>")
    assert {(r["a"], r["b"]): r["mutual"] for r in G.mutual_friends(adj, "uid", "ids").collect()} == want


@pytest.mark.parametrize(
    "job,sql",
    [
        (S.build_station_graph, S.BUILD_STATION_GRAPH_SQL),
        (S.top_routes, S.TOP_ROUTES_SQL),
        (S.top_routes_at_hub, S.TOP_ROUTES_AT_HUB_SQL),
        (S.in_degrees, S.IN_DEGREES_SQL),
        (S.out_degrees, S.OUT_DEGREES_SQL),
        (S.degrees, S.DEGREES_SQL),
        (S.degree_ratio_top, S.DEGREE_RATIO_TOP_SQL),
        (S.pagerank_edge_weights, S.PAGERANK_EDGE_WEIGHTS_SQL),
        (S.triangle_cycles, S.TRIANGLE_CYCLES_SQL),
        (S.triangle_count, S.TRIANGLE_COUNT_SQL),
        (S.bfs_hub_paths, S.BFS_HUB_PATHS_SQL),
        (S.station_coordinates, S.STATION_COORDINATES_SQL),
        (S.busiest_arrival_stations, S.BUSIEST_ARRIVAL_STATIONS_SQL),
        (S.busiest_departure_stations, S.BUSIEST_DEPARTURE_STATIONS_SQL),
        (S.save_station_graph, S.BUILD_STATION_GRAPH_SQL),
    ],
)
def test_station_jobs_match_sql(spark, root_small, duck_small, job, sql):
    assert_same_rows(job(spark, root_small), duck_small, sql)


def test_station_edges_keep_all_trip_columns_renamed(spark, root_small):
    trips = spark.read.parquet(f"{root_small}/trips.parquet")
    edges = S.station_graph(spark, root_small).edges
    assert len(edges.columns) == len(trips.columns)
    assert {"src", "dst", "tripid", "StartDate", "EndTerminal", "bike", "ZipCode"} <= set(edges.columns)


def test_top_routes_is_ordered(spark, root_small):
    rows = S.top_routes(spark, root_small).collect()
    keys = [(-r["count"], r["src"], r["dst"]) for r in rows]
    assert keys == sorted(keys) and len(rows) == 10


def test_algorithms_on_a_graph_without_edges(spark):
    vertices = spark.createDataFrame([("a",), ("b",)], "id STRING")
    edges = spark.createDataFrame([], "src STRING, dst STRING, trip_id BIGINT")
    g = G.Graph(vertices, edges)
    assert {r["id"]: r["pagerank"] for r in G.pagerank(g).collect()} == pytest.approx({"a": 1.0, "b": 1.0})
    assert {r["id"]: r["label"] for r in G.label_propagation(g).collect()} == {"a": "a", "b": "b"}
    assert {r["id"]: r["count"] for r in G.triangle_count(g).collect()} == {"a": 0, "b": 0}
    assert G.directed_cycles3(g).count() == 0
    assert [tuple(r) for r in G.shortest_paths(g, ["a"]).collect()] == [("a", "a", 0)]
    assert G.bfs_paths(g, "a", "b", 2, ("trip_id",)).count() == 0
    assert [tuple(r) for r in G.bfs_layers(edges, "a").collect()] == [("a", 0)]
    assert G.top_routes(g).count() == 0 and G.degree_ratio(g).count() == 0
