"""Made-up customers who are recorded twice, with slips in their details, among others who are not."""

from __future__ import annotations

import random

from souk.operators.identities import link_duplicate_customers


def test_planted_duplicates_are_found(spark, make_tables):
    rng = random.Random(2)
    name = lambda: "".join(rng.choice("bdfgklmnprstvz") + rng.choice("aeiou") for _ in range(4)).title()
    people = [(i, name(), name(), rng.choice(["Texas", "Ohio"])) for i in range(1, 401)]
    slips = {
        501: (1, lambda f, l, s: (f.upper(), l + " ", s.lower())),
        502: (2, lambda f, l, s: (f[1:], l, s)),
        503: (3, lambda f, l, s: (f, l[:3] + "x" + l[4:], None)),
        504: (4, lambda f, l, s: (f, "-".join(l), s)),
        505: (4, lambda f, l, s: (f, l + "é", s)),
    }
    twice = [(new, *change(*people[old - 1][1:])) for new, (old, change) in slips.items()]
    other_state = [(600, people[9][1], people[9][2], "Iowa")]
    nameless = [(700, None, "Lee", "Ohio"), (701, None, "Lee", "Ohio")]
    # A name that very many records share.
    crowd = [(1000 + i, "Maria", "Smithson", "Texas") for i in range(500)]
    found = link_duplicate_customers(spark, make_tables(customers=people + twice + other_state + nameless + crowd)).collect()
    persons = {r["customer_id"]: (r["person_id"], r["records"]) for r in found}
    wanted = {c: (old, 3 if old == 4 else 2) for new, (old, _) in slips.items() for c in (old, new)}
    assert persons == wanted | {1000 + i: (1000, 500) for i in range(500)}


def test_no_customers(spark, make_tables):
    assert link_duplicate_customers(spark, make_tables()).collect() == []
