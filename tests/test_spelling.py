"""Misspelt names find their group, and groups equal going through the names one by one."""

import random

from clvforge.operators.spelling import representatives, similar_name_groups


def shortened(name):
    return {name} | {name[:i] + name[i + 1 :] for i in range(len(name))}


def one_by_one(names):
    """Every name joins the most common representative close to it, or becomes one."""
    leaders, found = [], {}
    for count, name in sorted(((n, name) for name, n in names.items()), reverse=True):
        near = [leader for leader in leaders if len(name) >= 8 and shortened(name) & shortened(leader)]
        found[name] = near[0] if near else name
        if not near and len(name) >= 8:
            leaders.append(name)
    return found


def misspelt(rng, name):
    at = rng.randrange(len(name) - 1)
    letter = rng.choice("aeiourstn")
    return name[:at] + rng.choice([letter + name[at + 1 :], letter + name[at:], name[at + 1 :], name[at + 1] + name[at] + name[at + 2 :]])


def made_up(rng):
    return "".join(rng.choices("bcdfglmnprst", k=3) + rng.choices("aeiou", k=2) + [" "] + rng.choices("bcdfglmnprstaeiou", k=8))


def test_equals_going_through_names_one_by_one(spark):
    rng = random.Random(2)
    names = {"aaaaaaaa": 3, "aaaaaaa": 9, "ann lee": 5, "anne lee": 5, "a" * 400: 1, "a" * 401: 1}
    for _ in range(60):
        name = made_up(rng)
        names[name] = rng.randrange(1, 9)
        for _ in range(rng.randrange(5)):
            # Also misspellings of misspellings, which are not all close to the first name.
            name = misspelt(rng, name)
            names.setdefault(name, rng.randrange(1, 9))
    found = representatives(spark.createDataFrame(list(names.items()), "name string, customers long")).collect()
    assert {r.name: r.representative for r in found} == one_by_one(names) and len(found) == len(names)
    assert all((r.edits == 0) == (r.name == r.representative) and r.edits <= 2 for r in found)


def test_misspelt_copies_are_found(spark):
    rng = random.Random(1)
    people = [made_up(rng) for _ in range(300)]
    rows = [(i, name.title()) for i, name in enumerate(people * 2)]
    copies = {1000 + i: name for i, name in enumerate(people)}
    rows += [(i, f"  {misspelt(rng, name).upper()} ") for i, name in copies.items()] + [(None, people[0]), (5000, None), (5001, " ")]
    found = similar_name_groups(spark.createDataFrame(rows, "customer_id long, full_name string")).collect()
    right = sum(copies.get(r.customer_id) == r.representative for r in found)
    assert right >= 0.9 * len(copies)
    assert len({r.customer_id for r in found}) == len(found) and not {None, 5000, 5001} & {r.customer_id for r in found}


def test_without_names(spark):
    nobody = spark.createDataFrame([(1, None)], "customer_id long, full_name string")
    assert similar_name_groups(nobody).count() == 0
