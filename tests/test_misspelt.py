"""Customers alike but for one typing error, against comparing all pairs."""

import random

from clvforge.operators.misspelt import _meeting_places, misspelt_customer_groups

SCHEMA = "customer_id long, full_name string, email string"


def one_edit(a, b):
    if a == b:
        return True
    short, long = sorted((a, b), key=len)
    if len(long) - len(short) > 1:
        return False
    same = next((i for i, (x, y) in enumerate(zip(short, long)) if x != y), len(short))
    return short[same + (len(short) == len(long)) :] == long[same + 1 :]


def plain_groups(rows):
    people = [(i, (n or "").strip().lower(), e.lower()) for i, n, e in rows if i is not None and e.lower() != "unknown@domain.com"]
    group = {i: {i} for i, _, _ in people}
    for i, name, email in people:
        for j, other_name, other_email in people:
            alike = (name == other_name and one_edit(email, other_email)) or (email == other_email and one_edit(name, other_name))
            if i < j and alike and group[i] is not group[j]:
                group[i] |= group[j]
                for k in group[j]:
                    group[k] = group[i]
    return sorted((i, min(g), len(g)) for i, g in group.items() if len(g) > 1)


def test_groups_equal_a_comparison_of_all_pairs(spark):
    rng = random.Random(3)
    # Names and emails made up for the test, from few letters, so that near misses are common.
    rows = [(i, "".join(rng.choices("abก\U0001f600", k=rng.randrange(5))), "".join(rng.choices("xyz", k=rng.randrange(1, 6)))) for i in range(160)]
    rows += [(900, None, "q"), (901, " A ", "q"), (902, "AB", "Q"), (903, "abcd", "q"), (None, "a", "q"), (904, "a", "Unknown@domain.com"), (905, "a", "unknown@domain.com")]
    found = misspelt_customer_groups(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted(map(tuple, found)) == plain_groups(rows)


def test_nobody_is_like_nobody(spark):
    assert misspelt_customer_groups(spark.createDataFrame([], SCHEMA)).count() == 0


def test_only_letters_where_texts_meet_are_written_out(spark):
    # Names and emails made up for the test.
    people = [(1, "ann", "ab@x"), (2, "ann", "cb@x"), (3, "bob", "far@away"), (4, "eve", "ab@y"), (5, "eva", "ab@y"), (6, "eva", "ab@y")]
    places = _meeting_places(spark.createDataFrame(people, "customer_id long, name string, email string"))
    assert sorted(map(tuple, places.collect())) == [(1, 4), (2, 4), (4, 3), (5, 3)]
