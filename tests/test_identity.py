"""Identity clusters equal the connected components found by a plain union-find."""

from pyspark.sql import types as T

from clvforge.operators.customers import clean_customers
from clvforge.operators.identity import customer_identity_clusters
from clvforge.operators.reports import merged_customer_value
from clvforge.sources.tables import load_raw_tables

DIM = T.StructType(
    [
        T.StructField("customer_id", T.LongType()),
        T.StructField("email", T.StringType()),
        T.StructField("phone", T.StringType()),
    ]
)


def brute_force(rows, placeholder="unknown@domain.com"):
    parent = {cid: cid for cid, _, _ in rows if cid is not None}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    owners = {}
    for cid, email, phone in rows:
        if cid is None:
            continue
        keys = []
        if phone is not None and len(phone) >= 8:
            keys.append(("phone", phone))
        if email is not None and email.lower() != placeholder:
            keys.append(("email", email.lower()))
        for k in keys:
            if k in owners:
                a, b = find(owners[k]), find(cid)
                parent[max(a, b)] = min(a, b)
            else:
                owners[k] = cid
    groups = {}
    for cid in parent:
        groups.setdefault(find(cid), []).append(cid)
    return {cid: (min(members), len(members)) for members in groups.values() for cid in members}


def as_map(df):
    return {r.customer_id: (r.cluster_id, r.cluster_size) for r in df.collect()}


def test_chains_and_odd_rows(spark):
    # Made-up contacts: a chain 5-3-9 through a phone then an email, case-insensitive emails,
    # short phones and the placeholder that must not link anyone.
    rows = [
        (5, "a@x.com", "11111111"),
        (3, "B@x.com", "11111111"),
        (9, "b@X.com", "22222222"),
        (7, "unknown@domain.com", "1234567"),
        (8, "unknown@domain.com", "1234567"),
        (12, None, None),
        (None, "a@x.com", "11111111"),
        (4, "solo@x.com", "99999999"),
        (20, "c@x.com", "33333333"),
        (21, "d@x.com", "33333333"),
        (22, "d@x.com", "44444444"),
        (23, "e@x.com", "44444444"),
    ]
    got = as_map(customer_identity_clusters(spark.createDataFrame(rows, DIM)))
    assert got == brute_force(rows)
    assert got[9] == (3, 3) and got[7] == (7, 1) and got[23] == (20, 4)


def test_matches_brute_force_on_real_tables(spark, odd_dir):
    dimension = clean_customers(load_raw_tables(spark, odd_dir).customers)
    rows = [(r.customer_id, r.email, r.phone) for r in dimension.select("customer_id", "email", "phone").collect()]
    assert as_map(customer_identity_clusters(dimension)) == brute_force(rows)


def test_long_chain(spark):
    # A made-up chain of 40 customers, each sharing a phone with the next one.
    # Odd members share the email of the one before; even members share the phone of the one before.
    rows = [(100 + i, f"c{i}@x.com" if i % 2 == 0 else f"c{i - 1}@x.com", f"{20000000 + (i + 1) // 2:08d}") for i in range(40)]
    got = as_map(customer_identity_clusters(spark.createDataFrame(rows, DIM)))
    assert got == brute_force(rows)
    assert set(got.values()) == {(100, 40)}


def test_merged_customers_keep_one_record_and_all_orders(spark):
    # People made up for this test: 1, 2 and 4 are linked by a phone and an email.
    dimension = spark.createDataFrame(
        [(1, "Ann", "a@x.org", "11111111", "2022-01-01", 5), (2, "Ann B", "a@x.org", "22222222", "2023-01-01", 1), (4, "A. B.", "b@x.org", "22222222", "2021-01-01", 9),
         (3, "Cy", "c@x.org", None, "soon", 2), (None, "No id", "a@x.org", None, "2024-01-01", 7)],
        "customer_id long, full_name string, email string, phone string, signup_date string, load_seq long",
    )
    fact = spark.createDataFrame([(10, 1, 5.0), (11, 4, 2.5), (11, 4, 2.5), (12, None, 9.0), (13, 77, 9.0)], "order_id long, customer_id long, usd_amount double")
    found = {r.cluster_id: (r.cluster_size, r.customer_id, r.full_name, r.phone, r.total_orders_placed, r.usd_total) for r in merged_customer_value(dimension, fact).collect()}
    assert found == {1: (3, 2, "Ann B", "22222222", 3, 10.0), 3: (1, 3, "Cy", None, 0, 0.0)}
