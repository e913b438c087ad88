"""Probable-person clusters: roster rows linked by a shared phone number or email.

Rows and their contact keys form a bipartite graph; clusters are its connected
components. Every row is linked to the lowest row of each of its keys, and
the links are followed in about log(n) rounds, however long a chain of shared
contacts is.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from caresift.functions.text import is_blank
from caresift.operators.components import connected_components
from caresift.session import stored
from caresift.sources.tables import read_table


def phone_key(phone: Column) -> Column:
    """The phone's digits; an 11-digit number starting with 1 loses it; only 10 digits count."""
    digits = F.regexp_replace(phone, "[^0-9]", "")
    national = F.when((F.length(digits) == 11) & digits.startswith("1"), F.substring(digits, 2, 10)).otherwise(digits)
    return F.when(F.length(national) == 10, F.concat(F.lit("phone:"), national))


def email_key(email: Column) -> Column:
    """The email with outer U+0020 spaces removed, lower-cased; nothing if empty."""
    cleaned = F.lower(F.btrim(email, F.lit(" ")))
    return F.when(cleaned != "", F.concat(F.lit("email:"), cleaned))


def contact_edges(rows: DataFrame) -> DataFrame:
    """(row_id, clinic_id, key) for every contact key of every row."""
    keys = F.array_compact(F.array(phone_key(F.col("home_phone")), phone_key(F.col("cell_phone")),
                                   email_key(F.col("email"))))
    return rows.select("row_id", "clinic_id", F.explode(F.array_distinct(keys)).alias("key"))


def connected_labels(edges: DataFrame) -> DataFrame:
    """(row_id, label): the lowest row_id of each row's component, for rows linked to another row.

    All rows of a contact key link to its lowest row, so a key shared by very
    many rows gives one link per row and not one per pair.
    """
    edges = stored(edges)
    # Most keys belong to one row only and link nothing.
    lowest = stored(edges.groupBy("clinic_id", "key").agg(F.min("row_id").alias("first_row"), F.max("row_id").alias("last_row"))
                    .filter("first_row <> last_row").drop("last_row"))
    # Both sides come from storage, so the join exchanges both and Spark can split a hot key.
    links = edges.join(lowest, ["clinic_id", "key"]).select("row_id", "first_row")
    return connected_components(links).select(F.col("node").alias("row_id"), F.col("component").alias("label"))


def patient_identity_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Each non-blank-MRN roster row with its cluster: lowest row_id, row count and distinct MRNs."""
    rows = read_table(spark, folder, "roster_rows").filter(~is_blank(F.col("mrn"))).select(
        "row_id", "clinic_id", "mrn", "home_phone", "cell_phone", "email")
    return clusters_of(rows)


def clusters_of(rows: DataFrame) -> DataFrame:
    """Cluster rows (row_id, clinic_id, mrn, home_phone, cell_phone, email) by shared contact keys."""
    labels = connected_labels(contact_edges(rows))
    assigned = (rows.select("row_id", "clinic_id", "mrn").join(labels, "row_id", "left")
                .withColumn("cluster_id", F.coalesce(F.col("label"), F.col("row_id"))))
    stats = stored(assigned.groupBy("cluster_id").agg(F.count(F.lit(1)).alias("cluster_rows"),
                                                      F.count_distinct("mrn").alias("cluster_mrns")))
    return assigned.join(stats, "cluster_id").select("row_id", "clinic_id", "cluster_id", "cluster_rows", "cluster_mrns")
