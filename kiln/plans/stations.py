"""Bike-share station graph jobs.

Stations become vertices keyed by name and every delivered trip row becomes a
directed edge from its start station to its end station.  The jobs answer
route, degree, motif, path, ranking and community questions over that graph.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kiln.functions.text import concat_strict
from kiln.operators import graph as G
from kiln.session import materialize, read_table, scratch_path

HUB = "Harbor Gate Transit Center"
DEPOT = "Quarry Lane Depot"
LANDMARKS = ("Quarry Lane Depot", "Civic Plaza Station")

#: Names of the trip columns on the graph's edges; the ends become ``src`` and ``dst``.
EDGE_NAMES = {
    "trip_id": "tripid",
    "start_date": "StartDate",
    "end_date": "EndDate",
    "start_terminal": "StartTerminal",
    "end_terminal": "EndTerminal",
    "bike_id": "bike",
    "subscriber_type": "SubscriberType",
    "zip_code": "ZipCode",
}

VERTEX_COLUMNS = ["id", "station_id", "lat", "long", "dock_count", "landmark", "installation"]


def station_graph(spark: SparkSession, root: str) -> G.Graph:
    """The station graph: vertices keyed by station name, one edge per trip row.

    A relocated station (one name, several rows) keeps its row with the
    greatest ``station_id``; trip endpoints missing from ``stations`` become
    vertices with NULL attributes.  Names compare exactly.  Edges keep all
    trip columns, renamed as in ``EDGE_NAMES``.
    """
    stations = read_table(spark, root, "stations")
    trips = read_table(spark, root, "trips").withColumnsRenamed(EDGE_NAMES)
    return G.build_graph(
        stations, trips, id_col="name", src_col="start_station", dst_col="end_station",
        prefer_col="station_id",
    )


def route_graph(spark: SparkSession, root: str) -> G.Graph:
    """The station graph with one edge per route and its number of trips as ``count``.

    The trips are read once; all further steps work on the stored routes.
    """
    trips = read_table(spark, root, "trips")
    routes = trips.groupBy("start_station", "end_station").agg(F.count(F.lit(1)).alias("count"))
    return G.build_graph(
        read_table(spark, root, "stations"), materialize(routes, scratch_path(spark, "routes")),
        id_col="name", src_col="start_station", dst_col="end_station", prefer_col="station_id",
    )


def build_station_graph(spark: SparkSession, root: str) -> DataFrame:
    """Vertex table of the station graph; both tables stay cached for later queries."""
    g = station_graph(spark, root).persist()
    return g.vertices.select(*VERTEX_COLUMNS)


def save_station_graph(spark: SparkSession, root: str) -> DataFrame:
    """Write vertices and edges as two Parquet datasets; return the saved vertices."""
    g = station_graph(spark, root)
    g = G.Graph(g.vertices.select(*VERTEX_COLUMNS), g.edges)
    vertices, _ = G.save_graph(g, scratch_path(spark, "station-graph"))
    return spark.read.parquet(vertices)


def top_routes(spark: SparkSession, root: str) -> DataFrame:
    """The ten most frequent directed routes, ties by src then dst."""
    return G.top_routes(station_graph(spark, root), k=10)


def top_routes_at_hub(spark: SparkSession, root: str) -> DataFrame:
    """The ten most frequent routes starting or ending at the hub station."""
    at_hub = (F.col("src") == F.lit(HUB)) | (F.col("dst") == F.lit(HUB))
    return G.top_routes(station_graph(spark, root), k=10, where=at_hub)


def in_degrees(spark: SparkSession, root: str) -> DataFrame:
    return G.in_degrees(station_graph(spark, root))


def out_degrees(spark: SparkSession, root: str) -> DataFrame:
    return G.out_degrees(station_graph(spark, root))


def degrees(spark: SparkSession, root: str) -> DataFrame:
    return G.degrees(station_graph(spark, root))


def degree_ratio_top(spark: SparkSession, root: str) -> DataFrame:
    """Ten stations with the highest in/out trip ratio, ties by id."""
    return G.degree_ratio(station_graph(spark, root), k=10)


def triangle_cycles(spark: SparkSession, root: str) -> DataFrame:
    """Directed three-station cycles with the number of edge triples realising each."""
    cycles = G.directed_cycles3(route_graph(spark, root))
    return cycles.withColumn("matches", F.col("matches").cast("bigint"))


def triangle_cycles_top(spark: SparkSession, root: str) -> DataFrame:
    """The five directed three-station cycles that the most combinations of trips realise."""
    return G.top_cycles3(route_graph(spark, root), k=5)


def triangle_count(spark: SparkSession, root: str) -> DataFrame:
    return G.triangle_count(route_graph(spark, root))


def shortest_paths_landmarks(spark: SparkSession, root: str) -> DataFrame:
    """Hops from every station to each landmark station along trip direction."""
    return G.shortest_paths(route_graph(spark, root), list(LANDMARKS))


def pagerank(spark: SparkSession, root: str) -> DataFrame:
    """PageRank, reset 0.15, until no rank moves more than 0.01, scaled to sum to N."""
    return G.pagerank(route_graph(spark, root), reset=0.15, tol=0.01)


def pagerank_edge_weights(spark: SparkSession, root: str) -> DataFrame:
    return G.pagerank_edge_weights(route_graph(spark, root))


def bfs_hub_paths(spark: SparkSession, root: str) -> DataFrame:
    """All least-length trip paths of at most two hops from the hub to the depot."""
    paths = G.bfs_paths(
        station_graph(spark, root), HUB, DEPOT, max_len=2, edge_cols=("tripid", "loaded_at")
    )
    return paths.withColumnsRenamed({"e0_tripid": "e0_trip_id", "e1_tripid": "e1_trip_id"}).select(
        "from_id", "e0_trip_id", "e0_loaded_at", "v1", "e1_trip_id", "e1_loaded_at", "to_id"
    )


def label_propagation(spark: SparkSession, root: str) -> DataFrame:
    """Community labels after five synchronous rounds over trip edges."""
    return G.label_propagation(route_graph(spark, root), rounds=5)


# SQL statements of the same results over the raw ``stations`` and ``trips`` tables.

BUILD_STATION_GRAPH_SQL = """
WITH named AS (
  SELECT name AS id, station_id, lat, long, dock_count, landmark, installation,
         row_number() OVER (PARTITION BY name ORDER BY station_id DESC) AS rn
  FROM stations
), ends AS (
  SELECT start_station AS id FROM trips UNION SELECT end_station FROM trips
)
SELECT id, station_id, lat, long, dock_count, landmark, installation FROM named WHERE rn = 1
UNION ALL
SELECT id, NULL, NULL, NULL, NULL, NULL, NULL FROM ends WHERE id NOT IN (SELECT name FROM stations)
"""

TOP_ROUTES_SQL = """
SELECT start_station AS src, end_station AS dst, count(*) AS count
FROM trips GROUP BY 1, 2 ORDER BY count DESC, src, dst LIMIT 10
"""

TOP_ROUTES_AT_HUB_SQL = """
SELECT start_station AS src, end_station AS dst, count(*) AS count
FROM trips
WHERE start_station = 'Harbor Gate Transit Center' OR end_station = 'Harbor Gate Transit Center'
GROUP BY 1, 2 ORDER BY count DESC, src, dst LIMIT 10
"""

IN_DEGREES_SQL = "SELECT end_station AS id, count(*) AS in_degree FROM trips GROUP BY 1"

OUT_DEGREES_SQL = "SELECT start_station AS id, count(*) AS out_degree FROM trips GROUP BY 1"

DEGREES_SQL = """
SELECT id, count(*) AS degree FROM (
  SELECT start_station AS id FROM trips UNION ALL SELECT end_station FROM trips
) GROUP BY id
"""

DEGREE_RATIO_TOP_SQL = """
WITH i AS (SELECT end_station AS id, count(*) AS n FROM trips GROUP BY 1),
     o AS (SELECT start_station AS id, count(*) AS n FROM trips GROUP BY 1)
SELECT i.id, CAST(i.n AS DOUBLE) / o.n AS degree_ratio
FROM i JOIN o ON i.id = o.id ORDER BY degree_ratio DESC, id LIMIT 10
"""

PAGERANK_EDGE_WEIGHTS_SQL = """
WITH o AS (SELECT start_station AS src, count(*) AS n FROM trips GROUP BY 1)
SELECT DISTINCT t.start_station AS src, t.end_station AS dst, 1.0 / o.n AS weight
FROM trips t JOIN o ON t.start_station = o.src
"""

TRIANGLE_CYCLES_SQL = """
WITH m AS (SELECT start_station AS p, end_station AS q, count(*) AS m FROM trips GROUP BY 1, 2)
SELECT ab.p AS a, bc.p AS b, ca.p AS c, ab.m * bc.m * ca.m AS matches
FROM m ab JOIN m bc ON ab.q = bc.p JOIN m ca ON bc.q = ca.p AND ca.q = ab.p
"""

TRIANGLE_CYCLES_TOP_SQL = """
WITH m AS (SELECT start_station AS p, end_station AS q, count(*)::HUGEINT AS m FROM trips GROUP BY 1, 2)
SELECT ab.p AS a, bc.p AS b, ca.p AS c, ab.m * bc.m * ca.m AS matches
FROM m ab JOIN m bc ON ab.q = bc.p JOIN m ca ON bc.q = ca.p AND ca.q = ab.p
ORDER BY matches DESC, a, b, c LIMIT 5
"""

TRIANGLE_COUNT_SQL = """
WITH e AS (
  SELECT DISTINCT least(start_station, end_station) AS x, greatest(start_station, end_station) AS y
  FROM trips WHERE start_station <> end_station
), t AS (
  SELECT e1.x AS a, e1.y AS b, e2.y AS c
  FROM e e1 JOIN e e2 ON e1.x = e2.x AND e1.y < e2.y JOIN e e3 ON e3.x = e1.y AND e3.y = e2.y
), v AS (
  SELECT name AS id FROM stations UNION SELECT start_station FROM trips UNION SELECT end_station FROM trips
), per AS (
  SELECT id, count(*) AS n FROM (SELECT a AS id FROM t UNION ALL SELECT b FROM t UNION ALL SELECT c FROM t) GROUP BY id
)
SELECT v.id, coalesce(per.n, 0) AS count FROM v LEFT JOIN per ON v.id = per.id
"""

BFS_HUB_PATHS_SQL = """
WITH one AS (
  SELECT start_station AS from_id, trip_id AS e0_trip_id, loaded_at AS e0_loaded_at,
         CAST(NULL AS VARCHAR) AS v1, CAST(NULL AS BIGINT) AS e1_trip_id,
         CAST(NULL AS TIMESTAMP) AS e1_loaded_at, end_station AS to_id
  FROM trips WHERE start_station = 'Harbor Gate Transit Center' AND end_station = 'Quarry Lane Depot'
), two AS (
  SELECT a.start_station, a.trip_id, a.loaded_at, a.end_station, b.trip_id, b.loaded_at, b.end_station
  FROM trips a JOIN trips b ON a.end_station = b.start_station
  WHERE a.start_station = 'Harbor Gate Transit Center' AND b.end_station = 'Quarry Lane Depot'
)
SELECT * FROM one
UNION ALL
SELECT * FROM two WHERE NOT EXISTS (SELECT 1 FROM one)
"""


def station_coordinates(spark: SparkSession, root: str) -> DataFrame:
    """Each station row with ``lat`` and ``long`` joined by one space; NULL if either is NULL."""
    stations = read_table(spark, root, "stations")
    return stations.select("station_id", "name", concat_strict("lat", "long", sep=" ").alias("position"))


STATION_COORDINATES_SQL = """
SELECT station_id, name, CASE WHEN lat IS NULL OR long IS NULL THEN NULL ELSE lat || ' ' || long END AS position
FROM stations
"""


def busiest_arrival_stations(spark: SparkSession, root: str) -> DataFrame:
    """The five stations with the most incoming trips, ties by name."""
    return G.in_degrees(station_graph(spark, root)).orderBy(F.desc("in_degree"), "id").limit(5)


def busiest_departure_stations(spark: SparkSession, root: str) -> DataFrame:
    """The five stations with the most outgoing trips, ties by name."""
    return G.out_degrees(station_graph(spark, root)).orderBy(F.desc("out_degree"), "id").limit(5)


BUSIEST_ARRIVAL_STATIONS_SQL = """
SELECT end_station AS id, count(*) AS in_degree FROM trips GROUP BY 1 ORDER BY in_degree DESC, id LIMIT 5
"""

BUSIEST_DEPARTURE_STATIONS_SQL = """
SELECT start_station AS id, count(*) AS out_degree FROM trips GROUP BY 1 ORDER BY out_degree DESC, id LIMIT 5
"""
