"""Shards of near equal size by longest-processing-time scheduling.

Equal texts form a group and stay together.  Groups are dealt largest first,
each to the shard with the least bytes so far, through a heap.  Groups larger
than a bundle's share are dealt one by one; the others are first put into
bundles by a hash of their text.  Both are bounded by ``BUNDLES``, so the
schedule's size does not depend on the number of documents.
"""

from __future__ import annotations

import heapq

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kiln.llm.ranks import stored_parts, with_rank
from kiln.session import materialize, scratch_path

#: Number of hash bundles for small groups; at most as many groups are larger than a bundle's share.
BUNDLES = 16_384
#: Bytes counted for a row besides its text.
ROW_BYTES = 16


def schedule(loads: dict[int, int], shards: int) -> dict[int, int]:
    """Deal items, largest first, each to the least-loaded shard; ties go to the lower number."""
    heap = [(0, shard) for shard in range(shards)]
    out = {}
    for item, load in sorted(loads.items(), key=lambda x: (-x[1], x[0])):
        total, shard = heapq.heappop(heap)
        out[item] = shard
        heapq.heappush(heap, (total + load, shard))
    return out


def shard_documents(docs: DataFrame, shards: int = 40) -> DataFrame:
    """Put all ``docs`` (``doc_id``, ``text``) into ``shards`` shards of near equal bytes.

    Returns ``doc_id``, ``size`` (UTF-8 bytes of the text plus 16), ``text_crc32``,
    ``law`` (``bytes``), ``shard``, ``slot`` (place in the shard, gapless from 0)
    and ``grown_shard`` (null: this law re-deals everything when shards are
    added).  A null text counts as empty; repeated rows keep a slot each.
    """
    spark = docs.sparkSession
    text = F.coalesce("text", F.lit(""))
    rows = stored_parts(
        docs.select(
            "doc_id",
            (F.octet_length(text) + ROW_BYTES).cast("long").alias("size"),
            F.crc32(text).alias("text_crc32"),
            F.xxhash64(text).alias("text_key"),
        ),
        "shard-rows",
    )
    group = ["text_key", "text_crc32", "size"]
    groups = materialize(
        rows.groupBy(*group).agg(F.sum("size").alias("bytes")), scratch_path(spark, "shard-groups")
    )
    share = (groups.agg(F.sum("bytes")).first()[0] or 0) // BUNDLES
    bundle = F.pmod("text_key", F.lit(BUNDLES))
    # Fewer than BUNDLES groups are larger than the total divided by BUNDLES.
    large = groups.where(F.col("bytes") > share).collect()
    small = groups.where(F.col("bytes") <= share).groupBy(bundle.alias("bundle")).agg(F.sum("bytes").alias("bytes"))
    loads = {row["bundle"]: row["bytes"] for row in small.collect()}
    loads |= {BUNDLES + k: row["bytes"] for k, row in enumerate(large)}
    shard_of = schedule(loads, shards)
    own = spark.createDataFrame(
        [(row["text_key"], row["text_crc32"], row["size"], shard_of[BUNDLES + k]) for k, row in enumerate(large)],
        "text_key long, text_crc32 long, size long, own_shard int",
    )
    shared = spark.createDataFrame(
        [(item, shard) for item, shard in shard_of.items() if item < BUNDLES], "bundle long, bundle_shard int"
    )
    dealt = (
        rows.withColumn("bundle", bundle)
        .join(F.broadcast(own), group, "left")
        .join(F.broadcast(shared), "bundle", "left")
        .withColumn("shard", F.coalesce("own_shard", "bundle_shard"))
    )
    return with_rank(dealt.select("doc_id", "size", "text_crc32", "shard", "part", "row"), "shard", "slot").select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        F.col("slot").cast("long").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"),
    )
