"""Recorded answers of the booking API: which ones are good, and the records in them.

One row is one attempt.  An answer is good if its status is 200 and its body a
complete JSON object with a list, even an empty one, under the entity's name.
Error pages, cut-off bodies and answers without the entity's key are not.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lodgeflow.operators.entities import ENTITY_SPECS, TENANT
from lodgeflow.sources.api import ENTITY_KEYS

# What the jobs over answers read from a record; a field that the record lacks, or holds in another type, is null.
RECORD_FIELDS = {"Id": "string", "UpdatedUtc": "string", "CreatedUtc": "string", "ConsumedUtc": "string", "ClosedUtc": "string",
                 "Name": "string", "IsActive": "boolean", "FirstName": "string", "LastName": "string", "Email": "string",
                 "Phone": "string", "NationalityCode": "string"}
# The time field by which a full load asks for each entity (rates have none), by API name.
FULL_TIME_FIELDS = {ENTITY_KEYS[spec.entity]: spec.full_fields[0] for spec in ENTITY_SPECS}
SHARED_ENTITIES = [ENTITY_KEYS[spec.entity] for spec in ENTITY_SPECS if spec.shared]
ANSWER_ORDER = ["received_utc", "request_id", "attempt"]


def good_answers(responses: DataFrame, entities: list[str], fields: list[str]) -> DataFrame:
    """Good answers for the named entities, with their records as an array of structs of ``fields``."""
    listed = F.coalesce(*[F.when(F.col("entity") == e, F.try_variant_get("_body", f"$.{e}", "array<variant>")) for e in entities])
    answers = (responses.where(F.col("entity").isin(entities) & (F.col("status") == 200))
               .withColumn("_body", F.try_parse_json("body")).withColumn("_list", listed).where("_list is not null"))
    records = F.transform("_list", lambda r: F.struct(*[F.try_variant_get(r, f"$.{f}", RECORD_FIELDS[f]).alias(f) for f in fields]))
    return answers.select("entity", TENANT, "time_field", "window_start", "window_end", *ANSWER_ORDER, records.alias("records"))


def records_of(answers: DataFrame) -> DataFrame:
    """One row per record with an ``Id``, next to its answer's columns."""
    rows = answers.withColumn("_record", F.explode("records")).drop("records")
    return rows.select(*[c for c in rows.columns if c != "_record"], "_record.*").where("Id is not null")


def in_full_load(time_field: Column, entity: Column) -> Column:
    """Whether an answer was asked for by the time field of its entity's full load."""
    fields = {e: f for e, f in FULL_TIME_FIELDS.items() if f}
    return F.coalesce(*[F.when(entity == e, time_field.eqNullSafe(f)) for e, f in fields.items()], F.lit(False))
