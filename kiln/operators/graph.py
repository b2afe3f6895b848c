"""Property-graph analytics written with DataFrame joins and aggregations.

A graph is a pair of DataFrames: ``vertices`` with an ``id`` column and
``edges`` with ``src`` and ``dst``.  Edges form a directed multigraph: parallel
edges and self-loops are kept as delivered.

Scale notes
-----------
* Every algorithm that only needs edge multiplicities works on
  :func:`route_counts`, one row per distinct ``(src, dst)`` pair.  That
  aggregation is computed with map-side partial aggregation, so a hot station
  holding a third of all trips collapses to a handful of rows per task before
  the shuffle.
* Iterative algorithms (shortest paths, PageRank, label propagation, BFS) run
  a driver loop of DataFrame steps.  Only scalars (a convergence delta, an
  emptiness flag) return to the driver; each round's state is written as a
  Parquet table in the shared checkpoint folder and read back, which cuts
  its lineage.
* Triangle listing orients every undirected edge from the lower to the higher
  ``(degree, id)`` endpoint, which bounds each vertex's wedge list by
  ``sqrt(2E)`` instead of its full degree, so hubs do not explode.
* No join is forced to broadcast; Spark's adaptive execution broadcasts a side
  only after measuring it below ``spark.sql.autoBroadcastJoinThreshold`` and
  otherwise keeps a sort-merge join.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from kiln.session import materialize, scratch_path, unique_name


@dataclass(frozen=True)
class Graph:
    """Vertices (``id`` plus attributes) and directed edges (``src``, ``dst`` plus attributes)."""

    vertices: DataFrame
    edges: DataFrame

    def persist(self, level: StorageLevel = StorageLevel.MEMORY_AND_DISK) -> "Graph":
        """Keep both tables cached for several later queries."""
        return Graph(self.vertices.persist(level), self.edges.persist(level))

    def unpersist(self) -> None:
        self.vertices.unpersist()
        self.edges.unpersist()


def _cut(df: DataFrame) -> DataFrame:
    """Write ``df`` to a new folder in the shared scratch space and read it back.

    This drops the lineage (a lost executor never forces earlier rounds to be
    recomputed), computes the round once, and gives adaptive execution the
    real size of the result for its join choices.
    """
    return materialize(df, scratch_path(df.sparkSession, "round"))


def _cut_counted(df: DataFrame) -> tuple[DataFrame, int]:
    """Like :func:`_cut`, also returning the row count observed during the write."""
    observation = Observation()
    path = scratch_path(df.sparkSession, "round")
    df.observe(observation, F.count(F.lit(1)).alias("n")).write.parquet(path)
    return df.sparkSession.read.parquet(path), int(observation.get["n"])


def build_graph(
    vertex_rows: DataFrame,
    edge_rows: DataFrame,
    id_col: str,
    src_col: str,
    dst_col: str,
    prefer_col: str | None = None,
) -> Graph:
    """Build a graph from a vertex table and an edge table.

    Vertices are keyed by ``id_col`` (renamed ``id``).  When one id has several
    distinct rows, the row with the greatest ``prefer_col`` is kept (the whole
    row decides when ``prefer_col`` is None), so ids are unique.  Edge
    endpoints missing from the vertex table are added as vertices with NULL
    attributes.  Every edge row is kept, with ``src_col``/``dst_col`` renamed
    ``src``/``dst`` and all other columns unchanged.
    """
    attrs = [c for c in vertex_rows.columns if c != id_col]
    row = F.struct(*[F.col(c) for c in attrs])
    if prefer_col is None:
        chosen = F.max(row)
    else:
        chosen = F.max_by(row, F.col(prefer_col))
    vertices = (
        vertex_rows.where(F.col(id_col).isNotNull())
        .groupBy(F.col(id_col).alias("id"))
        .agg(chosen.alias("_v"))
        .select("id", *[F.col("_v")[c].alias(c) for c in attrs])
    )
    edges = edge_rows.withColumnsRenamed({src_col: "src", dst_col: "dst"})
    endpoints = (
        edges.select(F.explode(F.array("src", "dst")).alias("id"))
        .where(F.col("id").isNotNull())
        .distinct()
    )
    missing = endpoints.join(vertices.select("id"), "id", "left_anti")
    null_attrs = [F.lit(None).cast(vertex_rows.schema[c].dataType).alias(c) for c in attrs]
    vertices = vertices.unionByName(missing.select("id", *null_attrs))
    return Graph(vertices, edges)


def save_graph(g: Graph, path: str) -> tuple[str, str]:
    """Write vertices and edges as two Parquet datasets under ``path``; return their paths."""
    vertices, edges = f"{path.rstrip('/')}/vertices", f"{path.rstrip('/')}/edges"
    g.vertices.write.parquet(vertices)
    g.edges.write.parquet(edges)
    return vertices, edges


def route_counts(g: Graph) -> DataFrame:
    """One row per distinct directed pair: ``src, dst, count`` (edge multiplicity).

    Edges that already have a ``count`` column, such as those of a graph built
    from stored route counts, stand for that many parallel edges.
    """
    if "count" in g.edges.columns:
        return g.edges.groupBy("src", "dst").agg(F.sum("count").alias("count"))
    return g.edges.groupBy("src", "dst").agg(F.count(F.lit(1)).alias("count"))


def top_routes(g: Graph, k: int = 10, where: Column | None = None) -> DataFrame:
    """The ``k`` most frequent directed pairs, ties by ``src`` then ``dst``.

    ``where`` filters edges first (and reaches the scan when it is a simple
    comparison).  The final ordering is a bounded top-k, not a global sort.
    """
    edges = g.edges if where is None else g.edges.where(where)
    counts = edges.groupBy("src", "dst").agg(F.count(F.lit(1)).alias("count"))
    return counts.orderBy(F.desc("count"), "src", "dst").limit(k)


def in_degrees(g: Graph) -> DataFrame:
    """Incoming edges per vertex (parallel edges each count); zero-degree vertices absent."""
    return g.edges.groupBy(F.col("dst").alias("id")).agg(F.count(F.lit(1)).alias("in_degree"))


def out_degrees(g: Graph) -> DataFrame:
    """Outgoing edges per vertex; zero-degree vertices absent."""
    return g.edges.groupBy(F.col("src").alias("id")).agg(F.count(F.lit(1)).alias("out_degree"))


def degrees(g: Graph) -> DataFrame:
    """In plus out degree; a self-loop counts twice."""
    ends = g.edges.select(F.explode(F.array("src", "dst")).alias("id"))
    return ends.groupBy("id").agg(F.count(F.lit(1)).alias("degree"))


def degree_ratio(g: Graph, k: int | None = 10) -> DataFrame:
    """``in_degree / out_degree`` for vertices with both non-zero, highest first.

    Both degrees come from one pass over the edges: each edge is seen once as
    an out-end and once as an in-end.
    """
    ends = g.edges.select(
        F.explode(
            F.array(
                F.struct(F.col("src").alias("id"), F.lit(0).alias("incoming")),
                F.struct(F.col("dst").alias("id"), F.lit(1).alias("incoming")),
            )
        ).alias("e")
    ).select("e.id", "e.incoming")
    both = ends.groupBy("id").agg(
        F.sum("incoming").alias("in_degree"), F.sum(1 - F.col("incoming")).alias("out_degree")
    )
    ratio = both.where((F.col("in_degree") > 0) & (F.col("out_degree") > 0)).select(
        "id", (F.col("in_degree").cast("double") / F.col("out_degree")).alias("degree_ratio")
    )
    ordered = ratio.orderBy(F.desc("degree_ratio"), "id")
    return ordered if k is None else ordered.limit(k)


def pagerank_edge_weights(g: Graph) -> DataFrame:
    """Distinct pairs with ``weight = 1 / out_degree(src)`` (parallel edges counted in the degree)."""
    pairs = route_counts(g)
    outs = pairs.groupBy("src").agg(F.sum("count").alias("out_degree"))
    return pairs.join(outs, "src").select(
        "src", "dst", (F.lit(1.0) / F.col("out_degree")).alias("weight")
    )


# ---------------------------------------------------------------- triangles


#: Two-step paths that one task makes or closes when triangles are listed, about.
TASK_PATHS = 2_000_000


def _oriented_triangles(pairs: DataFrame, per_task: int = TASK_PATHS) -> DataFrame:
    """Each undirected triangle of the ``src, dst, count`` rows once, as ``u, v, w`` with its edge counts.

    Pairs are oriented from the endpoint with the smaller ``(degree, id)`` to
    the larger one, so a hub has few outgoing pairs.  ``uv`` and ``vu`` count the
    edges in both directions, NULL if there are none; likewise for the other
    two sides.  The pairs are few beside the two-step paths they make, so work
    is dealt to tasks by the number of paths.
    """
    oriented = _oriented_pairs(pairs)
    two_steps, tasks = _two_steps(oriented, per_task)
    closing = oriented.toDF("u", "w", "uw", "wu").repartition(tasks, "u", "w")
    return two_steps.repartition(tasks, "u", "w").join(closing.hint("shuffle_hash"), ["u", "w"])


def _oriented_pairs(pairs: DataFrame) -> DataFrame:
    """Each pair of different vertices once, as ``p, q`` with its edge counts, the lower ``(degree, id)`` first."""
    ahead = F.col("src") < F.col("dst")
    und = (
        pairs.where(F.col("src") != F.col("dst"))
        .groupBy(F.least("src", "dst").alias("x"), F.greatest("src", "dst").alias("y"))
        .agg(F.sum(F.when(ahead, F.col("count"))).alias("xy"), F.sum(F.when(~ahead, F.col("count"))).alias("yx"))
    )
    und = _cut(und)
    deg = und.select(F.explode(F.array("x", "y")).alias("id")).groupBy("id").agg(F.count(F.lit(1)).alias("d"))
    x_first = F.struct("dx", "x") < F.struct("dy", "y")
    return _cut(
        und.join(deg.withColumnsRenamed({"id": "x", "d": "dx"}), "x")
        .join(deg.withColumnsRenamed({"id": "y", "d": "dy"}), "y")
        .select(
            F.when(x_first, F.col("x")).otherwise(F.col("y")).alias("p"),
            F.when(x_first, F.col("y")).otherwise(F.col("x")).alias("q"),
            F.when(x_first, F.col("xy")).otherwise(F.col("yx")).alias("pq"),
            F.when(x_first, F.col("yx")).otherwise(F.col("xy")).alias("qp"),
        )
    )


def _two_steps(oriented: DataFrame, per_task: int) -> tuple[DataFrame, int]:
    """All paths ``u, v, w`` along oriented pairs, and the number of tasks that make about ``per_task`` each.

    The paths through a busy ``v`` are split over several tasks: each takes a
    part of the pairs into ``v`` and all pairs out of it.
    """
    ends = oriented.groupBy(F.col("q").alias("v")).agg(F.count("*").alias("ends"))
    starts = oriented.groupBy(F.col("p").alias("v")).agg(F.count("*").alias("starts"))
    middles = _cut(ends.join(starts, "v").select("v", (F.col("ends") * F.col("starts")).alias("paths")))
    tasks = max(1, math.ceil((middles.agg(F.sum("paths")).first()[0] or 0) / per_task))
    parts = middles.select("v", F.ceil(F.col("paths") / per_task).alias("parts"))
    into = oriented.toDF("u", "v", "uv", "vu").join(parts, "v")
    into = into.withColumn("part", F.pmod(F.xxhash64("u"), "parts")).drop("parts")
    out = oriented.toDF("v", "w", "vw", "wv").join(parts, "v")
    out = out.withColumn("part", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("parts") - 1))).drop("parts")
    paths = into.repartition(tasks, "v", "part").join(out.repartition(tasks, "v", "part"), ["v", "part"])
    return paths.drop("part"), tasks


def undirected_triangles(g: Graph, pairs: DataFrame | None = None) -> DataFrame:
    """Each undirected triangle once as ``x < y < z``.

    ``pairs`` may give already-aggregated :func:`route_counts` so the edges are
    not scanned again.
    """
    tri = F.array_sort(F.array("u", "v", "w"))
    closed = _oriented_triangles(route_counts(g) if pairs is None else pairs)
    return closed.select(tri[0].alias("x"), tri[1].alias("y"), tri[2].alias("z"))


def triangle_count(g: Graph) -> DataFrame:
    """Triangles through each vertex (undirected, simple); 0 for vertices in none."""
    per_vertex = (
        undirected_triangles(g)
        .select(F.explode(F.array("x", "y", "z")).alias("id"))
        .groupBy("id")
        .agg(F.count(F.lit(1)).alias("count"))
    )
    return (
        g.vertices.select("id")
        .join(per_vertex, "id", "left")
        .select("id", F.coalesce(F.col("count"), F.lit(0)).cast("bigint").alias("count"))
    )


def directed_cycles3(g: Graph) -> DataFrame:
    """All matches of the motif ``a -> b -> c -> a`` with their edge multiplicity.

    One row per ordered triple whose three directed pairs all exist;
    ``matches = m(a,b) * m(b,c) * m(c,a)``, exact as DECIMAL(38,0).  Vertices need not be distinct,
    so every rotation is its own row and self-loops match.  Distinct triples
    come from the oriented triangle listing, triples with a repeated vertex
    from two-cycles and self-loops, which avoids enumerating all two-step
    paths through a hub.
    """
    rc = route_counts(g)
    tri = _oriented_triangles(rc)
    rc = rc.withColumn("count", F.col("count").cast("decimal(20,0)"))
    m = rc.select(F.col("src").alias("p"), F.col("dst").alias("q"), F.col("count").alias("m"))

    # Three distinct vertices: both cyclic directions of each triangle, all rotations.
    sides = {name: F.col(name).cast("decimal(20,0)") for name in ("uv", "vw", "wu", "uw", "wv", "vu")}
    tri = tri.select(
        "u",
        "v",
        "w",
        (sides["uv"] * sides["vw"] * sides["wu"]).alias("uvw"),
        (sides["uw"] * sides["wv"] * sides["vu"]).alias("uwv"),
    )
    turns = [
        F.struct(*[F.col(vertex).alias(name) for vertex, name in zip(turn, "abc")], F.col(way).alias("matches"))
        for way in ("uvw", "uwv")
        for turn in (way, way[1:] + way[:1], way[2:] + way[:2])
    ]
    distinct3 = tri.select(F.explode(F.array(*turns)).alias("t")).select("t.*").where("matches IS NOT NULL")

    loops = rc.where(F.col("src") == F.col("dst")).select(
        F.col("src").alias("x"), F.col("count").alias("mxx")
    )
    # Exactly two equal vertices: x has a self-loop and x <-> y is a two-cycle.
    two = (
        m.where(F.col("p") != F.col("q"))
        .withColumnsRenamed({"p": "x", "q": "y", "m": "mxy"})
        .join(m.withColumnsRenamed({"p": "y", "q": "x", "m": "myx"}), ["x", "y"])
        .join(loops, "x")
    )
    prod = F.col("mxx") * F.col("mxy") * F.col("myx")
    repeated = two.select(
        F.explode(
            F.array(
                F.struct(F.col("x").alias("a"), F.col("x").alias("b"), F.col("y").alias("c")),
                F.struct(F.col("x").alias("a"), F.col("y").alias("b"), F.col("x").alias("c")),
                F.struct(F.col("y").alias("a"), F.col("x").alias("b"), F.col("x").alias("c")),
            )
        ).alias("t"),
        prod.alias("matches"),
    ).select("t.a", "t.b", "t.c", "matches")
    # All three equal: a self-loop taken three times.
    single = loops.select(
        F.col("x").alias("a"),
        F.col("x").alias("b"),
        F.col("x").alias("c"),
        (F.col("mxx") * F.col("mxx") * F.col("mxx")).alias("matches"),
    )
    return distinct3.unionByName(repeated).unionByName(single)


#: Heaviest routes among which the first cycles are sought when only the top cycles are wanted.
HEAVY_ROUTES = 10_000


def top_cycles3(g: Graph, k: int = 5, heavy_routes: int = HEAVY_ROUTES) -> DataFrame:
    """The ``k`` rows of :func:`directed_cycles3` with the most matches, ties by ``a``, ``b``, ``c``.

    The ``k``-th best cycle among the heaviest routes is a floor for the
    result.  A cycle through a route has at most as many matches as that route
    makes with the heaviest ones into its start and out of its end, so only
    cycles of routes that reach the floor this way are listed.  Where counts
    are so even that every route reaches it, all cycles are.
    """
    routes = _cut(route_counts(g))
    heavy = _cut(routes.orderBy(F.desc("count"), "src", "dst").limit(heavy_routes))
    best = directed_cycles3(Graph(g.vertices, heavy)).select("matches").orderBy(F.desc("matches")).limit(k)
    found, floor = best.agg(F.count("*"), F.min("matches")).first()
    if found == k:
        count = F.col("count").cast("decimal(20,0)")
        into = routes.groupBy(F.col("dst").alias("src")).agg(F.max(count).alias("into"))
        out = routes.groupBy(F.col("src").alias("dst")).agg(F.max(count).alias("out"))
        reach = count * F.col("into") * F.col("out")
        routes = _cut(routes.join(into, "src").join(out, "dst").where(reach >= floor).select("src", "dst", "count"))
    return directed_cycles3(Graph(g.vertices, routes)).orderBy(F.desc("matches"), "a", "b", "c").limit(k)


# ------------------------------------------------------------ traversals


#: Links of one vertex that are stored together, about; a vertex with more has its links in several parts.
PART_LINKS = 1_000_000


def _stored_links(links: DataFrame, part_links: int = PART_LINKS) -> DataFrame:
    """Store ``links`` (``near``, ``far``) in buckets by ``near`` and part, ready to be walked from ``near`` to ``far``.

    A traversal joins its frontier with them in every round; in buckets by the
    join key they are neither shuffled nor sorted again.  ``part`` spreads the
    links of a vertex with very many; ``far_parts`` tells in how many parts the
    links of ``far`` lie, so that a frontier knows where to look.
    """
    spark = links.sparkSession
    links = _cut(links.where(F.col("near") != F.col("far")).distinct())
    parts = links.groupBy("near").agg(F.ceil(F.count("*") / part_links).cast("int").alias("parts"))
    rows = (
        links.join(parts, "near")
        .join(parts.withColumnsRenamed({"near": "far", "parts": "far_parts"}), "far", "left")
        .select(
            "near",
            F.pmod(F.xxhash64("far"), F.col("parts")).cast("int").alias("part"),
            "far",
            F.coalesce("far_parts", F.lit(0)).alias("far_parts"),
        )
    )
    name, buckets = unique_name("links"), int(spark.conf.get("spark.sql.shuffle.partitions"))
    writer = rows.repartition(buckets, "near", "part").write.bucketBy(buckets, "near", "part").sortBy("near", "part")
    writer.option("path", scratch_path(spark, "links")).saveAsTable(name)
    return spark.table(name)


def _walk(frontier: DataFrame, links: DataFrame, *carried: str) -> DataFrame:
    """The vertices one link away from ``frontier`` (``near``, ``parts``), each once per value of ``carried``."""
    places = frontier.where("parts > 0").withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    step = places.join(links, ["near", "part"])
    return step.select(F.col("far").alias("near"), F.col("far_parts").alias("parts"), *carried).distinct()


def _layers(start: DataFrame, links: DataFrame, carried: tuple[str, ...] = (), max_depth: int | None = None) -> DataFrame:
    """Walk from ``start`` (``near``, ``carried``) and return each vertex reached with its least ``depth``.

    A frontier loop: each round joins the frontier to the links, removes
    already-visited vertices with an anti-join and stores the new frontier.
    Rounds equal the depth of the deepest layer.
    """
    key = ["near", *carried]
    parts = links.groupBy("near").agg((F.max("part") + 1).alias("parts"))
    frontier = _cut(start.join(parts, "near", "left").fillna(0, ["parts"]).withColumn("depth", F.lit(0)))
    layers, visited, depth = [frontier.drop("parts")], frontier.select(*key), 0
    while max_depth is None or depth < max_depth:
        depth += 1
        reached = _walk(frontier, links, *carried).join(visited, key, "left_anti")
        frontier, found = _cut_counted(reached.withColumn("depth", F.lit(depth)))
        if not found:
            break
        layers.append(frontier.drop("parts"))
        visited = visited.unionByName(frontier.select(*key))
        if depth % 8 == 0:
            visited = _cut(visited)
    out = layers[0]
    for layer in layers[1:]:
        out = out.unionByName(layer)
    return out


def bfs_layers(edges: DataFrame, start, max_depth: int | None = None) -> DataFrame:
    """Vertices reachable from ``start`` along ``src -> dst`` with their least depth: ``id, depth``."""
    links = _stored_links(edges.select(F.col("src").alias("near"), F.col("dst").alias("far")))
    first = edges.sparkSession.range(1).select(F.lit(start).cast(edges.schema["src"].dataType).alias("near"))
    return _layers(first, links, max_depth=max_depth).withColumnRenamed("near", "id")


def shortest_paths(g: Graph, landmarks: list) -> DataFrame:
    """Least hop count from every vertex to each landmark along edge direction.

    Walks edges backwards from all landmarks at once; unreachable pairs are
    absent and a landmark is 0 from itself.
    """
    links = _stored_links(g.edges.select(F.col("dst").alias("near"), F.col("src").alias("far")))
    first = g.vertices.where(F.col("id").isin(list(landmarks))).select(F.col("id").alias("near"), F.col("id").alias("landmark"))
    return _layers(first, links, ("landmark",)).select(
        F.col("near").alias("id"), "landmark", F.col("depth").alias("distance")
    )


def bfs_paths(
    g: Graph,
    from_id,
    to_id,
    max_len: int = 2,
    edge_cols: tuple[str, ...] = (),
) -> DataFrame:
    """All least-length paths from ``from_id`` to ``to_id`` of at most ``max_len`` edges.

    One row per path, each parallel edge giving its own row, with columns
    ``from_id``, then per hop ``e<k>_<col>`` for ``edge_cols`` and the next
    vertex ``v<k>``, ending in ``to_id``.  Hops after the found length are NULL
    so the schema is fixed.  Empty if no path of at most ``max_len`` edges
    exists.  The last hop only joins edges that end at the target, so paths
    that cannot reach it are never enumerated.
    """
    edges = g.edges.select("src", "dst", *edge_cols)

    def hop(k: int) -> DataFrame:
        return edges.select(
            F.col("src").alias(f"_s{k}"),
            F.col("dst").alias(f"_d{k}"),
            *[F.col(c).alias(f"e{k}_{c}") for c in edge_cols],
        )

    vertex_type = edges.schema["dst"].dataType

    def _path_columns(length: int) -> list[Column]:
        cols = [F.lit(from_id).cast(vertex_type).alias("from_id")]
        for k in range(max_len):
            for c in edge_cols:
                value = F.col(f"e{k}_{c}") if k < length else F.lit(None)
                cols.append(value.cast(edges.schema[c].dataType).alias(f"e{k}_{c}"))
            if k < max_len - 1:
                via = F.col(f"_d{k}") if k < length - 1 else F.lit(None)
                cols.append(via.cast(vertex_type).alias(f"v{k + 1}"))
        cols.append(F.lit(to_id).cast(vertex_type).alias("to_id"))
        return cols

    prefix = hop(0).where(F.col("_s0") == F.lit(from_id))
    for length in range(1, max_len + 1):
        last = length - 1
        if length == 1:
            found = prefix.where(F.col("_d0") == F.lit(to_id))
        else:
            final = hop(last).where(F.col(f"_d{last}") == F.lit(to_id))
            found = prefix.join(final, F.col(f"_d{last - 1}") == F.col(f"_s{last}"))
        if length == max_len or not found.isEmpty():
            return found.select(*_path_columns(length))
        if length >= 2:
            prefix = prefix.join(hop(last), F.col(f"_d{last - 1}") == F.col(f"_s{last}"))
    raise AssertionError("unreachable")


def pagerank(
    g: Graph,
    reset: float = 0.15,
    tol: float = 0.01,
    error: float = 0.03,
    max_iter: int | None = None,
    rounds_per_job: int = 4,
) -> DataFrame:
    """PageRank by synchronous rounds until no rank moves more than ``tol`` and every rank is right within ``error``.

    Ranks start at ``reset``; each round ``r(v) = reset + (1 - reset) *
    sum over edges u->v of r(u) / out_degree(u)``, parallel edges each passing
    a share.  Final ranks are scaled to sum to the vertex count.  Fails if
    ``max_iter`` rounds are given and do not suffice.

    Small last moves alone do not mean that ranks are nearly final, for
    instance at the end of a long path.  Ranks only ever grow, and a round
    turns the changes of the last one into the next by a fixed linear map
    without negative parts.  Two bounds on what any rank still lacks follow,
    and the smaller counts:

    * changes summed over all vertices shrink by ``1 - reset`` a round, so no
      rank lacks more than that sum times ``(1 - reset) / reset``;
    * if every vertex's change is at most ``q`` times its change two rounds
      ago, this stays so, and a rank lacks at most ``q / (1 - q)`` times what
      it gained in the last two rounds.

    The per-round join uses distinct pairs weighted by multiplicity.  Every
    vertex also gets a zero-weight self link, which carries its previous rank
    (and earlier results) through the one join and one aggregation of a
    round, so ``rounds_per_job`` rounds run as one linear plan.  Each job
    records every round's ranks; observed maxima and sums decide where the
    iteration stops, exactly as if rounds ran one per job.
    """
    spark = g.edges.sparkSession
    rc = route_counts(g)
    outs = rc.groupBy("src").agg(F.sum("count").alias("out_degree"))
    ids = _cut(g.vertices.select("id"))
    self_links = ids.select(F.col("id").alias("src"), F.col("id").alias("dst"), F.lit(0.0).alias("share"), F.lit(True).alias("self"))
    shares = (F.col("count") / F.col("out_degree")).alias("share")
    links = _cut(rc.join(outs, "src").select("src", "dst", shares, F.lit(False).alias("self")).unionByName(self_links))
    ranks = ids.select("id", F.lit(float(reset)).alias("rank"))
    done, stop = 0, None
    while stop is None:
        if max_iter is not None and done >= max_iter:
            raise RuntimeError(f"PageRank is not settled after {max_iter} rounds")
        steps = rounds_per_job if max_iter is None else min(rounds_per_job, max_iter - done)
        state = ranks.select("id", F.col("rank").alias("r0"))
        for j in range(1, steps + 1):
            carried = [f"r{i}" for i in range(j)]
            rows = state.join(links, state["id"] == links["src"]).select(
                F.col("dst").alias("id"),
                (F.col(f"r{j - 1}") * F.col("share")).alias("_c"),
                *[F.when(F.col("self"), F.col(c)).alias(c) for c in carried],
            )
            summed = rows.groupBy("id").agg(F.sum("_c").alias("_in"), *[F.max(c).alias(c) for c in carried])
            state = summed.select("id", *carried, (F.lit(reset) + F.lit(1.0 - reset) * F.col("_in")).alias(f"r{j}"))
        observation = Observation()
        path = scratch_path(spark, "pagerank-rounds")
        measured = [m for j in range(1, steps + 1) for m in _round_measures(j)]
        state.observe(observation, *measured).write.parquet(path)
        seen = observation.get
        stop = next((j for j in range(1, steps + 1) if _settled(seen, j, reset, tol, error)), None)
        ranks = spark.read.parquet(path).select("id", F.col(f"r{stop or steps}").alias("rank"))
        done += stop or steps
    n, total = ranks.agg(F.count(F.lit(1)), F.sum("rank")).first()
    scale = (n / total) if total else 1.0
    return ranks.select("id", (F.col("rank") * F.lit(scale)).alias("pagerank"))


def _round_measures(j: int) -> list[Column]:
    """Over all vertices: greatest and summed change of round ``j``; from round 3 on, how changes and ranks grew in two rounds."""
    rank = F.col(f"r{j}")
    change = F.abs(rank - F.col(f"r{j - 1}"))
    out = [F.max(change).alias(f"most{j}"), F.sum(change).alias(f"sum{j}")]
    if j >= 3:
        before = F.abs(F.col(f"r{j - 2}") - F.col(f"r{j - 3}"))
        # Differences that may be rounding say nothing about the trend.
        ratio = F.when(change > 1e-13 * rank, F.when(before > 0, change / before).otherwise(F.lit(float("inf"))))
        out += [F.max(ratio).alias(f"ratio{j}"), F.max((rank - F.col(f"r{j - 2}")) / rank).alias(f"gain{j}")]
    return out


def _settled(seen: dict, j: int, reset: float, tol: float, error: float) -> bool:
    """Whether round ``j`` moved no rank by more than ``tol`` and left none short by more than ``error`` of itself."""
    if seen[f"most{j}"] is None:
        return True
    # No rank is below the reset value.
    lacking = seen[f"sum{j}"] * (1 - reset) / reset / reset
    ratio = (seen[f"ratio{j}"] or 0.0) if j >= 3 else 1.0
    if ratio < 1:
        lacking = min(lacking, seen[f"gain{j}"] * ratio / (1 - ratio))
    # Scaling to the vertex count can add the same error once more, in the other direction.
    return seen[f"most{j}"] <= tol and lacking <= error / (1 + error)


def label_propagation(g: Graph, rounds: int = 5) -> DataFrame:
    """Community labels after ``rounds`` synchronous label-propagation rounds.

    Every vertex starts with its own id.  Each round, a vertex takes the label
    most frequent among its neighbours over incoming and outgoing edges; each
    parallel edge votes and a self-loop votes twice with the vertex's own
    label.  Ties go to the smallest label; vertices without edges keep theirs.

    Votes travel along a prepared arc table: every distinct pair gives one arc
    each way weighted by its multiplicity, and every vertex has a zero-weight
    arc to itself, which keeps the label of a vertex without edges and never
    outweighs a real vote.  Labels are read once per round, so all rounds run
    as one linear plan.
    """
    rc = route_counts(g)
    arcs = _cut(
        rc.select(F.col("src").alias("voter"), F.col("dst").alias("receiver"), F.col("count").alias("w"))
        .unionByName(rc.select(F.col("dst").alias("voter"), F.col("src").alias("receiver"), F.col("count").alias("w")))
        .unionByName(g.vertices.select(F.col("id").alias("voter"), F.col("id").alias("receiver"), F.lit(0).cast("bigint").alias("w")))
    )
    labels = g.vertices.select("id", F.col("id").alias("label"))
    for _ in range(rounds):
        votes = (
            labels.join(arcs, labels["id"] == arcs["voter"])
            .groupBy(F.col("receiver").alias("id"), F.col("label").alias("cand"))
            .agg(F.sum("w").alias("w"))
        )
        labels = votes.groupBy("id").agg(
            F.min_by(F.col("cand"), F.struct(-F.col("w"), F.col("cand"))).alias("label")
        )
    return _cut(labels)


def connected_components(edges: DataFrame) -> DataFrame:
    """The smallest vertex that each vertex is joined with by links in any direction: ``id, component``.

    Only vertices with a link to another one have a row.  Each round ties the
    greater neighbours of every vertex to its least one, then all neighbours
    below a vertex and itself to the least of them, until each component is a
    star around its smallest vertex.  Long chains shrink to a fraction in every
    round, and no vertex's links are gathered in memory.
    """
    spark = edges.sparkSession
    pairs = edges.where("src <> dst").select(F.greatest("src", "dst").alias("high"), F.least("src", "dst").alias("low"))
    pairs, before = _cut(pairs.distinct()), None
    while True:
        ends = pairs.union(pairs.select("low", "high")).toDF("at", "next")
        least = ends.groupBy("at").agg(F.min("next").alias("least")).select("at", F.least("at", "least").alias("least"))
        upper = ends.where("next > at").join(least, "at").select(F.col("next").alias("high"), F.col("least").alias("low")).distinct()
        root = upper.groupBy("high").agg(F.min("low").alias("root"))
        below = upper.join(root, "high").where("low <> root").select("low", "root")
        observation, path = Observation(), scratch_path(spark, "components")
        stars = root.union(below).toDF("high", "low").distinct()
        key = F.xxhash64("high", "low").cast("decimal(20,0)")
        stars.observe(observation, F.count("*").alias("n"), F.sum(key).alias("sum")).write.parquet(path)
        pairs, now = spark.read.parquet(path), observation.get
        if now == before:
            break
        before = now
    return pairs.select(F.col("high").alias("id"), F.col("low").alias("component")).union(pairs.select("low", "low").distinct())


# --------------------------------------------------------------- friends


def adjacency_edges(adjacency: DataFrame, id_col: str, list_col: str) -> DataFrame:
    """Directed ``src -> dst`` edges from an id column and an array-of-ids column."""
    return adjacency.select(
        F.col(id_col).alias("src"), F.explode(F.col(list_col)).alias("dst")
    )


def mutual_friends(adjacency: DataFrame, id_col: str, list_col: str) -> DataFrame:
    """Common friends of every befriended pair ``a < b`` where both have a list.

    A pair qualifies when either lists the other.  ``mutual`` is the set of ids
    in both lists, ascending, and empty if there are none.  Only the ids of the
    pair's shorter list travel, and each is looked up among the links of the
    longer one, so an account with a very long list is never copied to all its
    friends.
    """
    links = _cut(adjacency_edges(adjacency, id_col, list_col).distinct())
    sizes = adjacency.select(F.col(id_col).alias("id"), F.size(F.array_distinct(F.col(list_col))).alias("n"))
    pairs = links.where("src <> dst").select(F.least("src", "dst").alias("a"), F.greatest("src", "dst").alias("b")).distinct()
    size_a, size_b = (sizes.withColumnsRenamed({"id": end, "n": f"n_{end}"}) for end in ("a", "b"))
    a_shorter = F.col("n_a") <= F.col("n_b")
    pairs = _cut(
        pairs.join(size_a, "a")
        .join(size_b, "b")
        .select(
            "a",
            "b",
            F.when(a_shorter, F.col("a")).otherwise(F.col("b")).alias("shorter"),
            F.when(a_shorter, F.col("b")).otherwise(F.col("a")).alias("longer"),
        )
    )
    found = (
        pairs.join(links.withColumnsRenamed({"src": "shorter", "dst": "friend"}), "shorter")
        .join(links.withColumnsRenamed({"src": "longer", "dst": "friend"}), ["longer", "friend"], "left_semi")
        .select("a", "b", "friend")
    )
    none = pairs.select("a", "b", F.lit(None).cast(links.schema["dst"].dataType).alias("friend"))
    return found.unionByName(none).groupBy("a", "b").agg(F.array_sort(F.collect_list("friend")).alias("mutual"))
