"""Customer identity clusters: customers linked by shared phones or emails, through chains.

The components come from :mod:`clvforge.functions.components`, whose rows grow with customers
plus links, never with pairs of customers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clvforge.functions.components import component_labels
from clvforge.functions.text import DEFAULT_EMAIL_PLACEHOLDER

MIN_PHONE_DIGITS = 8


def contact_links(dimension: DataFrame, placeholder: str = DEFAULT_EMAIL_PLACEHOLDER) -> DataFrame:
    """(customer_id, contact) rows: phones of at least 8 digits and non-placeholder emails.

    Emails are compared ignoring case. The NULL-id row is left out.
    """
    cust = dimension.where(F.col("customer_id").isNotNull())
    phone = F.col("phone")
    phones = cust.where(F.length(phone) >= MIN_PHONE_DIGITS).select(
        "customer_id", F.concat(F.lit("phone:"), phone).alias("contact")
    )
    email = F.lower(F.col("email"))
    emails = cust.where(email.isNotNull() & (email != F.lit(placeholder.lower()))).select(
        "customer_id", F.concat(F.lit("email:"), email).alias("contact")
    )
    return phones.unionByName(emails).distinct()


def shared_contact_groups(dimension: DataFrame, placeholder: str = DEFAULT_EMAIL_PLACEHOLDER) -> DataFrame:
    """Every phone and email that two or more customers hold, with each holder and their number."""
    links = contact_links(dimension, placeholder)
    sizes = links.groupBy("contact").agg(F.count(F.lit(1)).alias("group_size")).where("group_size > 1")
    return links.join(sizes, "contact").select(
        F.substring_index("contact", ":", 1).alias("contact_type"),
        F.expr("substring(contact, locate(':', contact) + 1)").alias("contact"),
        "customer_id",
        "group_size",
    )


def connected_labels(links: DataFrame) -> DataFrame:
    """(customer_id, label): the smallest customer id reachable through shared contacts.

    Customers without a shared contact are absent; their label is their own id.
    """
    return component_labels(links, "customer_id", "contact")


def customer_identity_clusters(dimension: DataFrame, placeholder: str = DEFAULT_EMAIL_PLACEHOLDER) -> DataFrame:
    """Every non-NULL dimension customer with its cluster id (smallest member) and size."""
    customers = dimension.select("customer_id").where(F.col("customer_id").isNotNull())
    labels = connected_labels(contact_links(dimension, placeholder))
    assigned = customers.join(labels, "customer_id", "left").select(
        "customer_id", F.coalesce(F.col("label"), F.col("customer_id")).alias("cluster_id")
    )
    sizes = assigned.groupBy("cluster_id").agg(F.count(F.lit(1)).alias("cluster_size"))
    return assigned.join(sizes, "cluster_id").select("customer_id", "cluster_id", "cluster_size")
