"""Connected components over a bipartite membership graph.

Members (e.g. conversations) are linked when they share a key (a phone number, a
mobile).  Rather than pairing every two members of a key, which is quadratic in a
popular key, labels flow member -> key -> member: each key takes the smallest
label of its members, each member the smallest label of its keys.  After each
round every member's label is shortcut to its label's own label (pointer
jumping), which roughly halves the remaining distance to the component minimum.  The fixed point labels
every member with the smallest member of its component.

Each round is a few joins and hash aggregates.  Every round's labels are written as
a Parquet table under the session's checkpoint folder and read back, so the lineage
stays one round long and a lost executor only recomputes one round; the run removes
its round tables when it is done.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callscope.session import fresh_scratch_path, materialize, remove_own_folder


def connected_components(membership: DataFrame, member: str = "member", key: str = "key") -> DataFrame:
    """(member, component) with component = smallest member of the member's component.

    ``membership`` holds (member, key) rows; NULLs are ignored.  The result is a
    stored table under the checkpoint folder.  Members whose keys nobody shares are
    components of their own and take part in no round.
    """
    spark = membership.sparkSession
    root = fresh_scratch_path(spark, "components")
    pairs = (membership.select(F.col(member).alias("member"), F.col(key).alias("key"))
             .where(F.col("member").isNotNull() & F.col("key").isNotNull()).distinct())
    shared = pairs.groupBy("key").count().where("count > 1").select("key")
    alone = pairs.select("member").distinct()
    pairs = pairs.join(shared, "key", "left_semi")
    # Dense 64-bit ids, stored once so they are stable: labels are then longs, which
    # hash-aggregate, where a minimum over strings would sort every round.
    members = materialize(pairs.select("member").distinct().withColumn("m", F.monotonically_increasing_id()),
                          f"{root}/members")
    keys = materialize(pairs.select("key").distinct().withColumn("k", F.monotonically_increasing_id()),
                       f"{root}/keys")
    m = materialize(pairs.join(members, "member").join(keys, "key").select("m", "k"), f"{root}/membership")
    labels = members.select("m", F.col("m").alias("label"))
    for round_no in count():
        key_label = m.join(labels, "m").groupBy("k").agg(F.min("label").alias("kl"))
        via_keys = m.join(key_label, "k").groupBy("m").agg(F.min("kl").alias("kl"))
        stepped = labels.join(via_keys, "m").select(
            "m", F.col("label").alias("old"), F.least("label", "kl").alias("label"))
        parent = stepped.select(F.col("m").alias("pm"), F.col("label").alias("pl"))
        # Every member has a key, so the inner joins keep every member.
        shortcut = materialize(stepped.join(parent, stepped["label"] == parent["pm"])
                               .select("m", "old", F.least("label", "pl").alias("label")),
                               f"{root}/round-{round_no}")
        labels = shortcut.select("m", "label")
        if shortcut.where(F.col("label") != F.col("old")).isEmpty():
            break
    named = labels.join(members, "m")
    smallest = named.groupBy("label").agg(F.min("member").alias("component"))
    linked = named.join(smallest, "label").select("member", "component")
    result = materialize(alone.join(linked, "member", "left")
                         .select(F.col("member").alias(member), F.coalesce("component", "member").alias("component")),
                         f"{root}/components")
    for step in ["members", "keys", "membership", *[f"round-{i}" for i in range(round_no + 1)]]:
        remove_own_folder(spark, f"{root}/{step}")
    return result
