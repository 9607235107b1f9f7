"""Customers whose names are likely spellings of the same name.

Two names are close when both become equal by leaving out at most one letter of each: one letter
wrong, missing or added, or two neighbours swapped. Each name is filed under the hashes of all
texts that leaving out a letter gives, so close names meet in a group, and no two names are
compared that do not share one. The edit distance then confirms each match.

Names are gone through from the most to the least common. Each joins the most common
representative that is close to it, or else becomes a representative itself. So a member is always
close to its representative, and chains of ever less similar names do not form. All names whose
closer, more common neighbours are settled are decided at once, from one maximum per group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clvforge.functions.text import strip_whitespace
from clvforge.session import checkpoint_root

# In shorter names one letter makes another name too often.
FEWEST_LETTERS = 8
MOST_EDITS = 2


def spelled(name: Column | str) -> Column:
    """A name in lower case with single spaces; NULL if blank."""
    return F.nullif(F.lower(F.regexp_replace(strip_whitespace(name), r"(?U)\s+", " ")), F.lit(""))


def filed_names(names: DataFrame) -> DataFrame:
    """(name, place, filed): each name under every text that it may share with a close one."""
    shorter = F.transform(
        F.sequence(F.lit(1), F.length("name")), lambda i: F.xxhash64(F.concat(F.expr("name").substr(F.lit(1), i - 1), F.expr("name").substr(i + 1, F.length("name"))))
    )
    # Each name becomes many rows, so the names are spread over all tasks first.
    spread = names.repartition(int(names.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    return spread.select("place", F.explode(F.array_distinct(F.concat(F.array(F.xxhash64("name")), shorter))).alias("filed"))


def representatives(names: DataFrame) -> DataFrame:
    """(name, representative, edits) of every row of ``names`` (name, customers), names being distinct."""
    checkpoint_root(names.sparkSession)
    # The order in which names are gone through, greatest first.
    places = names.where(F.length("name") >= FEWEST_LETTERS).select(F.struct("customers", "name").alias("place"), "name")
    filed = filed_names(places)
    shared = filed.groupBy("filed").agg(F.min("place").alias("low"), F.max("place").alias("high")).where("low <> high")
    waiting = filed.join(shared.select("filed"), "filed", "left_semi").checkpoint()
    decided = None
    leaders = waiting.select("filed", F.col("place").alias("leader")).limit(0)
    while not waiting.isEmpty():
        # The first name still waiting in each group, and the most common representative there.
        heads = waiting.groupBy("filed").agg(F.max("place").alias("head"))
        best = leaders.groupBy("filed").agg(F.max("leader").alias("leader"))
        close = F.levenshtein(F.col("place.name"), F.col("leader.name")) <= MOST_EDITS
        settled = (
            waiting.join(heads, "filed").join(best, "filed", "left")
            .groupBy("place")
            .agg(F.bool_and(F.col("place") == F.col("head")).alias("first"), F.max(F.when(close, F.col("leader"))).alias("leader"))
            .where("first")
            .select("place", F.coalesce("leader", "place").alias("leader"))
            .checkpoint()
        )
        decided = settled if decided is None else decided.unionByName(settled)
        new = waiting.join(settled.where("place = leader").select("place"), "place", "left_semi")
        leaders = leaders.unionByName(new.select("filed", F.col("place").alias("leader"))).checkpoint()
        waiting = waiting.join(settled.select("place"), "place", "left_anti").checkpoint()
    found = names.select("name")
    if decided is None:
        return found.select("name", F.col("name").alias("representative"), F.lit(0).alias("edits"))
    chosen = decided.select(F.col("place.name").alias("name"), F.col("leader.name").alias("leader"))
    return found.join(chosen, "name", "left").select(
        "name", F.coalesce("leader", "name").alias("representative"), F.coalesce(F.levenshtein("name", "leader"), F.lit(0)).alias("edits")
    )


def similar_name_groups(dimension: DataFrame) -> DataFrame:
    """Customers of every name that has close spellings: (representative, customer_id, full_name, edits).

    ``representative`` is the group's most common spelling, in lower case, and ``edits`` how far
    the customer's is from it. Names that stand alone are left out, however many share them.
    """
    named = dimension.where("customer_id IS NOT NULL").select("customer_id", "full_name", spelled("full_name").alias("name")).where("name IS NOT NULL")
    assigned = representatives(named.groupBy("name").agg(F.count(F.lit(1)).alias("customers")))
    several = assigned.where("edits > 0").select("representative").distinct()
    return named.join(assigned.join(several, "representative", "left_semi"), "name").select("representative", "customer_id", "full_name", "edits")
