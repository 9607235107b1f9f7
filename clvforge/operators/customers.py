"""Customer cleaning: keep the latest version per customer and standardise contacts.

All functions are lazy ``DataFrame -> DataFrame`` transforms.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clvforge.functions.dates import parse_iso_timestamp, signup_cohort
from clvforge.functions.text import DEFAULT_EMAIL_PLACEHOLDER, filled_email, phone_digits

DEFAULT_TIEBREAK = "load_seq"


def standardize_phones(customers: DataFrame, phone_col: str = "phone", out_col: str = "phone_std") -> DataFrame:
    """Add ``out_col``: the phone reduced to its Unicode decimal digits, NULL if none."""
    return customers.withColumn(out_col, phone_digits(phone_col))


def fill_missing_emails(
    customers: DataFrame,
    placeholder: str = DEFAULT_EMAIL_PLACEHOLDER,
    email_col: str = "email",
    out_col: str = "email_filled",
) -> DataFrame:
    """Add ``out_col``: the stripped email, or the placeholder when missing, blank or 'nan'."""
    return customers.withColumn(out_col, filled_email(email_col, placeholder))


def parse_signup_dates(customers: DataFrame, date_col: str = "signup_date", out_col: str = "signup_ts") -> DataFrame:
    """Add ``out_col``: the signup date text read as a UTC timestamp, NULL if it does not parse."""
    return customers.withColumn(out_col, parse_iso_timestamp(date_col))


def _latest_first(
    df: DataFrame, date_col: str, tiebreak: str | None, prefer_valid_dates: bool
) -> list[Column]:
    ts = parse_iso_timestamp(date_col)
    # An unparsed date sorts as the latest one unless valid dates are preferred.
    order = [ts.desc_nulls_last() if prefer_valid_dates else ts.desc_nulls_first()]
    if tiebreak is not None and tiebreak in df.columns:
        order.append(F.col(tiebreak).desc_nulls_last())
    else:
        # Without a landing order, fall back on the values so the choice is still deterministic.
        order.extend(F.col(c).desc_nulls_last() for c in df.columns if c != date_col)
    return order


def deduplicate_customers(
    customers: DataFrame,
    id_col: str = "customer_id",
    date_col: str = "signup_date",
    tiebreak: str | None = DEFAULT_TIEBREAK,
    prefer_valid_dates: bool = False,
) -> DataFrame:
    """Keep one whole row per customer id: the latest signup date, ties to the latest landing.

    A date that does not parse counts as later than any valid one, as the cleaning
    rule defines it; ``prefer_valid_dates=True`` ranks such rows last instead.
    All rows with a NULL id form one group. Fields are never mixed across versions.

    The top-1-per-key window is planned with a group limit on both sides of the shuffle,
    so a customer with very many versions is cut down to one row per map task before it
    is exchanged.
    """
    order = _latest_first(customers, date_col, tiebreak, prefer_valid_dates)
    w = Window.partitionBy(id_col).orderBy(*order)
    return customers.withColumn("_version_rank", F.row_number().over(w)).where(F.col("_version_rank") == 1).drop(
        "_version_rank"
    )


def latest_versions(customers: DataFrame, id_col: str = "customer_id", tiebreak: str = DEFAULT_TIEBREAK) -> DataFrame:
    """The same choice as :func:`deduplicate_customers`, written as an aggregation.

    Each id keeps the maximum of (signup date unparsed, parsed date, tiebreak, row), so
    an unparsed date beats every valid one and ties go to the highest tiebreak. An
    aggregation combines partial results map-side and is also valid on a stream, where
    the running maximum is kept as state.
    """
    ts = parse_iso_timestamp("signup_date")
    cols = customers.columns
    best = F.max(
        F.struct(
            ts.isNull().alias("unparsed"),
            ts.alias("signup_ts"),
            F.col(tiebreak).alias("tiebreak"),
            F.struct(*cols).alias("row"),
        )
    ).alias("_best")
    return customers.groupBy(id_col).agg(best).select(*[F.col(f"_best.row.{c}").alias(c) for c in cols])


def standardize_contacts(
    customers: DataFrame,
    placeholder: str = DEFAULT_EMAIL_PLACEHOLDER,
    phone_col: str = "phone",
    email_col: str = "email",
) -> DataFrame:
    """Replace phone by its digits and email by its filled form, in place."""
    return customers.withColumns(
        {phone_col: phone_digits(phone_col), email_col: filled_email(email_col, placeholder)}
    )


def clean_customers(
    customers: DataFrame,
    placeholder: str = DEFAULT_EMAIL_PLACEHOLDER,
    tiebreak: str | None = DEFAULT_TIEBREAK,
    prefer_valid_dates: bool = False,
) -> DataFrame:
    """The customer dimension: the latest row per id, phone reduced to digits, email filled.

    Deduplication runs first so the contact rules only touch kept rows; an older
    version's email or phone is never used. Applying it again changes nothing.
    """
    kept = deduplicate_customers(customers, tiebreak=tiebreak, prefer_valid_dates=prefer_valid_dates)
    return standardize_contacts(kept, placeholder)


def customer_cohorts(dimension: DataFrame) -> DataFrame:
    """Each dimension customer with the 'yyyy-MM' month of their signup, NULL if unparsed."""
    return dimension.select("customer_id", "signup_date", signup_cohort("signup_date").alias("customer_cohort"))


def invalid_signup_dates(customers: DataFrame) -> DataFrame:
    """Raw rows whose signup date is present but is not a readable ISO date."""
    s = F.col("signup_date")
    present = s.isNotNull() & (F.trim(s) != F.lit(""))
    return customers.where(present & parse_iso_timestamp(s).isNull())


def email_domain_counts(dimension: DataFrame, placeholder: str = DEFAULT_EMAIL_PLACEHOLDER) -> DataFrame:
    """Dimension customers per lower-cased email domain; NULL for the placeholder or no domain."""
    email = F.col("email")
    domain = F.lower(F.substring_index(email, "@", -1))
    has_domain = email.contains("@") & (email != F.lit(placeholder)) & (domain != F.lit(""))
    return (
        dimension.select(F.when(has_domain, domain).alias("email_domain"))
        .groupBy("email_domain")
        .agg(F.count(F.lit(1)).alias("customers"))
    )


def customer_version_history(*sources: DataFrame) -> DataFrame:
    """Type-2 history of every landed customer version, in landing (load_seq) order.

    Exact repeats count once and NULL ids are left out. ``valid_to`` is the next
    version's landing time; the last version is current.
    """
    versions = None
    cols = ["customer_id", "load_seq", "full_name", "email", "phone", "signup_date", "ingested_at"]
    for src in sources:
        part = src.select(*cols)
        versions = part if versions is None else versions.unionByName(part)
    versions = versions.where(F.col("customer_id").isNotNull()).distinct()
    in_order = Window.partitionBy("customer_id").orderBy("load_seq")
    return versions.select(
        "customer_id",
        F.row_number().over(in_order).alias("version_number"),
        "load_seq",
        "full_name",
        "email",
        "phone",
        "signup_date",
        F.col("ingested_at").alias("valid_from"),
        F.lead("ingested_at").over(in_order).alias("valid_to"),
        F.lead("load_seq").over(in_order).isNull().alias("is_current"),
    )


def upsert_dim_customers(
    dimension: DataFrame,
    batch: DataFrame,
    placeholder: str = DEFAULT_EMAIL_PLACEHOLDER,
) -> DataFrame:
    """Merge a batch of customer versions into a cleaned dimension.

    Only ids present in the batch are re-decided: their current dimension row competes
    with the batch's versions under the cleaning rule, and the winner is cleaned.
    Rows of other ids pass through untouched. The contact rules are idempotent and the
    ranking uses only the untouched signup date and load_seq, so the result equals
    cleaning the raw tables together. Applying the same batch twice changes nothing.
    NULL ids match each other as one group.
    """
    batch = batch.select(*dimension.columns)
    batch_ids = batch.select("customer_id").distinct()
    key = dimension["customer_id"].eqNullSafe(batch_ids["customer_id"])
    untouched = dimension.join(batch_ids, key, "left_anti")
    contenders = dimension.join(batch_ids, key, "left_semi").unionByName(batch)
    winners = clean_customers(contenders, placeholder)
    return untouched.unionByName(winners)


def customer_feed_changes(before: DataFrame, after: DataFrame, feed: DataFrame) -> DataFrame:
    """For each distinct customer id of a feed: inserted, updated or unchanged by the merge.

    ``before`` and ``after`` are the dimension without and with the feed merged.
    """
    ids = feed.select("customer_id").distinct()
    cols = before.columns
    b = before.select(*[F.col(c).alias(f"b_{c}") for c in cols])
    a = after.select(*[F.col(c).alias(f"a_{c}") for c in cols])
    joined = ids.join(b, ids["customer_id"].eqNullSafe(b["b_customer_id"]), "left").join(
        a, ids["customer_id"].eqNullSafe(a["a_customer_id"]), "left"
    )
    same = F.lit(True)
    for c in cols:
        same = same & F.col(f"a_{c}").eqNullSafe(F.col(f"b_{c}"))
    inserted = F.col("b_customer_id").isNull() & F.col("b_load_seq").isNull()
    change = F.when(inserted, "inserted").when(same, "unchanged").otherwise("updated")
    return joined.select(
        ids["customer_id"],
        change.alias("change"),
        F.col("b_load_seq").alias("load_seq_before"),
        F.col("a_load_seq").alias("load_seq_after"),
    )
