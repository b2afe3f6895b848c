"""Friend-list jobs: parsed lists, reachability layers and mutual friends."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kiln.functions.parse import parse_id_list
from kiln.operators import graph as G
from kiln.operators.text import sort_lists
from kiln.session import materialize, read_table, scratch_path


def friend_lists(spark: SparkSession, root: str) -> DataFrame:
    """``user_id, friends``: each list parsed to BIGINT ids in input order."""
    friends = read_table(spark, root, "friends")
    return friends.select("user_id", parse_id_list("friend_list").alias("friends"))


def sort_friend_lists(spark: SparkSession, root: str) -> DataFrame:
    """Each user's friend ids sorted ascending, duplicates kept; empty list gives []."""
    return sort_lists(friend_lists(spark, root), "friends")


def friend_bfs_layers(spark: SparkSession, root: str) -> DataFrame:
    """Users reachable from account 0 along friend lists, with their least depth."""
    edges = G.adjacency_edges(friend_lists(spark, root), "user_id", "friends")
    layers = G.bfs_layers(edges, start=0)
    return layers.select(F.col("id").cast("bigint").alias("user_id"), F.col("depth").cast("int"))


def mutual_friends(spark: SparkSession, root: str) -> DataFrame:
    """Shared friends of each befriended pair ``a < b`` who both have a list."""
    return G.mutual_friends(friend_lists(spark, root), "user_id", "friends")


def friend_groups(spark: SparkSession, root: str) -> DataFrame:
    """The group of accounts that friend links hold together, by its smallest id, and its size, for every account.

    An account listed by another is linked with it, listed back or not; an
    account without links is a group of its own.
    """
    lists = friend_lists(spark, root)
    links = G.adjacency_edges(lists, "user_id", "friends")
    accounts = lists.select("user_id").union(links.select("dst")).distinct()
    groups = accounts.join(G.connected_components(links).withColumnRenamed("id", "user_id"), "user_id", "left").select(
        "user_id", F.coalesce("component", "user_id").alias("group_id")
    )
    groups = materialize(groups, scratch_path(spark, "friend-groups"))
    return groups.join(groups.groupBy("group_id").agg(F.count("*").alias("members")), "group_id").select(
        "user_id", "group_id", "members"
    )


#: Introductions (a friend of a user, an account that the friend lists) that one task makes, about.
TASK_INTRODUCTIONS = 1_000_000


def _introductions(links: DataFrame, per_task: int) -> tuple[DataFrame, int]:
    """``src, dst`` for every friend of ``src`` who lists ``dst``, and the number of tasks they are dealt to.

    Lists are short beside what they introduce, so tasks are dealt by the
    number of introductions.  Those of a well-known friend are split by user.
    """
    listed = links.groupBy(F.col("dst").alias("friend")).agg(F.count("*").alias("listed"))
    lists = links.groupBy(F.col("src").alias("friend")).agg(F.count("*").alias("lists"))
    made = F.col("listed") * F.col("lists")
    friends = materialize(
        listed.join(lists, "friend").select("friend", made.alias("made"), F.ceil(made / per_task).alias("parts")),
        scratch_path(links.sparkSession, "introducing-friends"),
    )
    tasks = math.ceil((friends.agg(F.sum("made")).first()[0] or 1) / per_task)
    parts = friends.select("friend", "parts")
    users = links.withColumnRenamed("dst", "friend").join(parts, "friend")
    users = users.select("friend", F.pmod(F.xxhash64("src"), "parts").alias("part"), "src")
    accounts = links.withColumnRenamed("src", "friend").join(parts, "friend")
    accounts = accounts.select("friend", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("parts") - 1)).alias("part"), "dst")
    keys = ["friend", "part"]
    return users.repartition(tasks, *keys).join(accounts.repartition(tasks, *keys), keys).select("src", "dst"), tasks


def friend_suggestions(
    spark: SparkSession, root: str, most: int = 10, per_task: int = TASK_INTRODUCTIONS
) -> DataFrame:
    """Up to ``most`` accounts per user that the user's friends list but the user does not.

    Accounts listed by more of the friends come first, ties by smaller id.  The
    user's own list travels along as marked rows, so one aggregation both counts
    the friends and leaves known accounts out.
    """
    links = G.adjacency_edges(friend_lists(spark, root), "user_id", "friends").distinct()
    links = materialize(links, scratch_path(spark, "friend-links"))
    introduced, tasks = _introductions(links, per_task)
    candidates = (
        introduced.where("src <> dst")
        .select("src", "dst", F.lit(1).alias("common"), F.lit(False).alias("known"))
        .union(links.select("src", "dst", F.lit(0), F.lit(True)))
        .repartition(tasks, "src", "dst")
        .groupBy("src", "dst")
        .agg(F.sum("common").alias("common"), F.bool_or("known").alias("known"))
        .where("NOT known")
    )
    best = Window.partitionBy("src").orderBy(F.desc("common"), "dst")
    return (
        candidates.withColumn("position", F.row_number().over(best))
        .where(F.col("position") <= most)
        .select(F.col("src").alias("user_id"), "position", F.col("dst").alias("suggested_id"), "common")
    )


_LISTS = """
lists AS (
  SELECT user_id,
         list_transform(list_filter(list_transform(string_split(friend_list, ','), lambda x: trim(x)), lambda x: x <> ''),
                        lambda x: CAST(x AS BIGINT)) AS friends
  FROM friends
)"""

SORT_FRIEND_LISTS_SQL = f"WITH {_LISTS} SELECT user_id, list_sort(friends) AS friends FROM lists"

MUTUAL_FRIENDS_SQL = f"""
WITH {_LISTS},
e AS (SELECT user_id AS s, unnest(friends) AS d FROM lists),
pairs AS (
  SELECT DISTINCT least(s, d) AS a, greatest(s, d) AS b FROM e
  WHERE s <> d AND d IN (SELECT user_id FROM lists)
)
SELECT a, b, list_sort(list_distinct(list_intersect(la.friends, lb.friends))) AS mutual
FROM pairs JOIN lists la ON la.user_id = a JOIN lists lb ON lb.user_id = b
"""

FRIEND_BFS_LAYERS_SQL = f"""
WITH RECURSIVE {_LISTS},
e AS (SELECT DISTINCT user_id AS s, unnest(friends) AS d FROM lists),
walk(user_id, depth) AS (
  SELECT CAST(0 AS BIGINT), 0
  UNION
  SELECT e.d, walk.depth + 1 FROM walk JOIN e ON e.s = walk.user_id WHERE walk.depth < 64
)
SELECT user_id, CAST(min(depth) AS INTEGER) AS depth FROM walk GROUP BY user_id
"""

FRIEND_SUGGESTIONS_SQL = f"""
WITH {_LISTS},
e AS (SELECT DISTINCT user_id AS s, unnest(friends) AS d FROM lists),
c AS (
  SELECT a.s, b.d, count(*) AS common FROM e a JOIN e b ON a.d = b.s
  WHERE a.s <> b.d AND NOT EXISTS (SELECT 1 FROM e k WHERE k.s = a.s AND k.d = b.d) GROUP BY ALL
), r AS (SELECT *, CAST(row_number() OVER (PARTITION BY s ORDER BY common DESC, d) AS INTEGER) AS position FROM c)
SELECT s AS user_id, position, d AS suggested_id, common FROM r WHERE position <= 10
"""
