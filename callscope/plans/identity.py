"""Contact identity: conversations that belong to the same person."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callscope.functions.text import phone_suffix
from callscope.operators.graph import connected_components
from callscope.sources.tables import SupportTables


def contact_memberships(t: SupportTables) -> DataFrame:
    """(conversation, key) rows: the phone keys of its legs and the mobiles of the
    call-back requests it raised.  Keys are tagged by kind so a phone and a mobile
    never collide."""
    legs = (t.disposed_calls.select("customerCRTId", "phone")
            .unionByName(t.abandoned_calls.select("customerCRTId", "phone"))
            .where(F.col("customerCRTId").isNotNull() & F.col("phone").isNotNull())
            .select(F.col("customerCRTId").alias("member"),
                    F.concat(F.lit("phone:"), phone_suffix("phone")).alias("key")))
    requests = (t.outbound_request_logs.where(F.col("source_id").isNotNull() & F.col("mobile").isNotNull())
                .select(F.col("source_id").alias("member"), F.concat(F.lit("mobile:"), F.col("mobile")).alias("key")))
    return legs.unionByName(requests)


def contact_identity_clusters(t: SupportTables) -> DataFrame:
    """Each conversation with a phone key or a requested mobile, with the smallest
    conversation id of its connected component and the component's size."""
    components = connected_components(contact_memberships(t), "member", "key")
    sizes = components.groupBy(F.col("component").alias("__c")).agg(F.count(F.lit(1)).alias("cluster_size"))
    return (components.join(sizes, F.col("component") == F.col("__c"))
            .select(F.col("member").alias("customer_crt_id"), F.col("component").alias("cluster_id"),
                    "cluster_size"))
