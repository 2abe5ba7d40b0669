"""Contacts that share an email, merged into one person."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from funnelkit.operators.deals import current_deals

_SPACE = r"[\s\p{Z}\x{1C}-\x{1F}\x{85}]+"


def email_key(email: Column) -> Column:
    """The email in lower case without white space at both ends; null if nothing is left."""
    key = F.lower(F.regexp_replace(email, f"^{_SPACE}|{_SPACE}$", ""))
    return F.when(key != "", key)


def people(contacts: DataFrame) -> DataFrame:
    """The person of every contact: the contact with the same email that was created first.

    Ties go to the smaller id; a contact without an email is a person by itself.
    """
    # No email starts with a blank, so contacts without one get keys of their own and spread evenly.
    key = F.coalesce(email_key(F.col("email")), F.concat(F.lit(" "), F.col("contact_id").cast("string")))
    keyed = contacts.select("contact_id", "create_date", key.alias("key"))
    first = keyed.groupBy("key").agg(F.min(F.struct("create_date", "contact_id")).alias("first"))
    return keyed.join(first, "key").select("contact_id", F.col("first.contact_id").alias("person_id"))


def merge_contacts(contacts: DataFrame, persons: DataFrame) -> DataFrame:
    """The contacts that stand for a person, one row each."""
    return contacts.join(persons.where(F.col("contact_id") == F.col("person_id")), "contact_id", "left_semi")


def move_rows(df: DataFrame, persons: DataFrame) -> DataFrame:
    """``df`` with person ids in place of contact ids; ids of unknown contacts stay as they are."""
    moved = df.join(persons, "contact_id", "left").withColumn("contact_id", F.coalesce("person_id", "contact_id"))
    return moved.select(*df.columns)


def person_counts(
    persons: DataFrame, contacts: DataFrame, deals: DataFrame, links: DataFrame, summary: DataFrame
) -> DataFrame:
    """One row per person with its contacts, current deals, engagements and inside-sales rows, from the merged tables."""
    def per_person(df: DataFrame, name: str, key: str = "contact_id") -> DataFrame:
        return df.groupBy(F.col(key).alias("person_id")).agg(F.count(F.lit(1)).alias(name))

    sides = {"contacts": per_person(persons, "contacts", "person_id"),
             "deals": per_person(current_deals(deals.select("deal_id", "modified_at", "contact_id")), "deals"),
             "engagements": per_person(links, "engagements"), "assignments": per_person(summary, "assignments")}
    counted = contacts.select(F.col("contact_id").alias("person_id"), "create_date")
    for side in sides.values():
        counted = counted.join(side, "person_id", "left")
    return counted.select("person_id", "create_date", *[F.coalesce(name, F.lit(0)).alias(name) for name in sides])
