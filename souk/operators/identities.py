"""Customers who are recorded more than once under slightly different details.

Names and states are first brought to one spelling: accents, case, blanks and
punctuation go. Customers that agree in all of it are one record from then on,
however many there are. The records are then sorted by name in several ways, and each
is compared with its next neighbours only, so the number of comparisons grows with
the number of records and no common name forms all its pairs. Records whose names
differ by a slip of the pen and whose states agree are linked, and linked records are
one person.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from souk.functions.components import connected_components
from souk.functions.ranking import row_number_global
from souk.session import store
from souk.tables import load

# Letters with accents, and what they are without.
ACCENTED = "àáâãäåçèéêëìíîïñòóôõöøùúûüýÿšž"
PLAIN = "aaaaaaceeeeiiiinoooooouuuuyysz"


def _spelling(text: str) -> Column:
    """A name with only its letters and digits, in lower case and without accents; empty for NULL."""
    return F.regexp_replace(F.translate(F.lower(F.coalesce(text, F.lit(""))), ACCENTED, PLAIN), r"[^\p{L}\p{N}]", "")


def similar_records(records: DataFrame, neighbours: int, most_edits: int) -> DataFrame:
    """(a, b) links between records (id, first, last, state) whose names differ by at most ``most_edits`` letters."""
    orders = {
        "last": F.concat_ws(" ", "last", "first"),
        "first": F.concat_ws(" ", "first", "last"),
        # A slip at the start of a name hides it from the orders above.
        "end": F.concat_ws(" ", F.reverse("last"), F.reverse("first")),
    }
    links = None
    for key in orders.values():
        placed = row_number_global(records.withColumn("key", key), [F.col("key"), F.col("id")], "place").drop("key")
        next_ones = placed.select(*[F.col(c).alias(f"{c}_b") for c in ("id", "first", "last", "state")],
                                  F.explode(F.array(*[F.col("place") - n for n in range(1, neighbours + 1)])).alias("place"))
        pairs = placed.join(next_ones, "place")
        edits = F.levenshtein("first", "first_b") + F.levenshtein("last", "last_b")
        # In a short name a few letters are another name.
        long_enough = F.length("first") + F.length("last") >= 5 * F.greatest(edits, F.lit(1))
        same_state = (F.col("state") == F.col("state_b")) | (F.col("state") == "") | (F.col("state_b") == "")
        found = pairs.where((edits <= most_edits) & long_enough & same_state).select(F.col("id").alias("a"), F.col("id_b").alias("b"))
        links = found if links is None else links.union(found)
    return links.distinct()


def link_duplicate_customers(spark: SparkSession, path: str, neighbours: int = 5, most_edits: int = 2) -> DataFrame:
    """Every customer that seems to be recorded more than once, with the person and how many records there are.

    ``person_id`` is the smallest customer id of the person. Customers without a first or
    last name are left alone: too little speaks for who they are. A missing state agrees
    with any, so such a record can bring namesakes from two states together.
    """
    customers = load(spark, path).customers
    spelled = store(customers.select(
        "customer_id", _spelling("first_name").alias("first"), _spelling("last_name").alias("last"), _spelling("state").alias("state")
    ).where("first <> '' and last <> ''"), "spelled-customers")
    records = store(spelled.groupBy("first", "last", "state").agg(F.min("customer_id").alias("id")), "customer-records")
    people = connected_components(similar_records(records, neighbours, most_edits))
    named = store(records.join(people, F.col("id") == F.col("child"), "left").select(
        "first", "last", "state", F.coalesce("parent", "id").alias("person_id")), "people")
    members = store(spelled.join(named, ["first", "last", "state"]).select("customer_id", "person_id"), "people")
    counts = store(members.groupBy("person_id").agg(F.count("*").alias("records")).where("records > 1"), "people")
    return members.join(counts, "person_id").join(customers, "customer_id").select(
        "customer_id", "person_id", "records", "first_name", "last_name", "state")
