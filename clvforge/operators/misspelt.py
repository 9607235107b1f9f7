"""Customers whose name and email differ by one typing error at most, grouped through chains.

Every customer is filed under their own name and email, and under both with one letter of either
left out. A name equals another but for a letter that was added if leaving that letter out gives
the other name; it equals another but for a letter that was replaced if both give the same text when the
letter at that place is left out. So exactly the customers who are alike meet, without comparing
pairs, and the rows grow with the length of the texts.

Most of these shorter texts belong to one customer alone. They are told apart by short hashes first,
and only those that meet another one are written out and compared in full.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clvforge.functions.components import component_labels
from clvforge.functions.text import DEFAULT_EMAIL_PLACEHOLDER, strip_whitespace
from clvforge.session import checkpoint_root


def _without_letter(text: str, at: Column) -> Column:
    """``text`` without its letter at place ``at``; all of it if there is no such place."""
    return F.concat(F.substring(text, F.lit(1), at - 1), F.substring(text, at + 1, F.length(text)))


def _shorter(place: Column) -> tuple[Column, Column]:
    """Name and email without the letter at ``place``, the places of the email following those of the name; 0 leaves out none."""
    return _without_letter("name", place), _without_letter("email", F.greatest(place - F.length("name"), F.lit(0)))


def _filed_under(kind: Column, name: Column | str, email: Column | str) -> Column:
    """A short key for long texts; the length of the name keeps the two texts apart."""
    return F.md5(F.concat_ws(" ", kind, F.length(name), name, email))


def _meeting_places(customers: DataFrame) -> DataFrame:
    """(customer_id, place) of the letters without which a customer's texts may equal another's.

    Of customers with equal texts only the first is looked at. Letters of a name matter only if
    the email occurs with another name too.
    """
    parts = int(customers.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    same_email, same_hash = Window.partitionBy("email"), Window.partitionBy("filed")
    texts = customers.groupBy("name", "email").agg(F.min("customer_id").alias("customer_id")).repartition(parts, "email")
    named = texts.withColumn("other_names", F.min("name").over(same_email) != F.max("name").over(same_email))
    letters = F.length("name")
    places = F.filter(F.sequence(F.lit(0), letters + F.length("email")), lambda at: (at == 0) | (at > letters) | F.col("other_names"))
    filed = named.select("customer_id", "name", "email", F.explode(places).alias("place")).select(
        "customer_id", "place", F.xxhash64(F.length(_shorter(F.col("place"))[0]), *_shorter(F.col("place"))).alias("filed")
    )
    met = filed.withColumn("met", F.min("customer_id").over(same_hash) != F.max("customer_id").over(same_hash))
    return met.where("met AND place > 0").select("customer_id", "place")


def misspelt_customer_groups(dimension: DataFrame, placeholder: str = DEFAULT_EMAIL_PLACEHOLDER) -> DataFrame:
    """Each customer with a likely duplicate: the smallest id of their group and its size.

    Two customers are alike if name and email are equal, or one is equal and the other lacks, adds
    or replaces a single letter. Letter case and space around names don't matter, and a missing
    name is an empty one. Customers without an id or with the placeholder email take no part.
    """
    checkpoint_root(dimension.sparkSession)
    name, email = F.lower(strip_whitespace(F.coalesce("full_name", F.lit("")))), F.lower("email")
    customers = (
        dimension.where(F.col("customer_id").isNotNull() & (email != placeholder.lower()))
        .select("customer_id", name.alias("name"), email.alias("email"))
        .checkpoint()
    )
    whole = customers.select("customer_id", _filed_under(F.lit("whole"), "name", "email").alias("text"))
    place = F.col("place")
    kind = F.concat(F.when(place <= F.length("name"), "name").otherwise("email"), place)
    shorter = (
        _meeting_places(customers)
        .join(customers, "customer_id")
        .select("customer_id", _filed_under(kind, *_shorter(place)).alias("replaced"), _filed_under(F.lit("whole"), *_shorter(place)).alias("added"))
        .checkpoint()
    )
    # A shorter text connects only if a customer really has it.
    added = shorter.select("customer_id", F.col("added").alias("text")).join(whole.select("text"), "text", "left_semi")
    same_text = Window.partitionBy("text")
    # The first customer with a text stands for it: texts with the same first customer are connected anyway.
    links = (
        whole.unionByName(shorter.select("customer_id", F.col("replaced").alias("text"))).unionByName(added)
        .select("customer_id", F.min("customer_id").over(same_text).alias("first"), F.max("customer_id").over(same_text).alias("last"))
        .where("first <> last")
        .select("customer_id", "first")
    )
    labels = component_labels(links, "customer_id", "first")
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("group_size"))
    return labels.join(sizes, "label").select("customer_id", F.col("label").alias("representative_id"), "group_size")
