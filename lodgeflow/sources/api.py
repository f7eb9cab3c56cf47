"""Fetching entities from the booking API and turning responses into rows.

The request plan (:func:`lodgeflow.operators.entities.extract_plan`) is a
DataFrame, so requests are spread over executors and fetched in parallel,
one Arrow batch at a time.  The transport is injected: any picklable object
with ``fetch(request: dict) -> str`` returning the response document (JSON
text) or raising on failure.  Each request is tried ``attempts`` times with
``backoff_seconds`` between tries; a request that keeps failing is returned
with status ``failed`` so the caller can fail the job before replacing any
data.  A response lacking the entity key yields no rows (it is not an error).
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

REQUEST_ATTEMPTS = 4
BACKOFF_SECONDS = 3.0

# API names of the entities in request and response documents.
ENTITY_KEYS = {
    "guests": "Customers",
    "companies": "Companies",
    "rates": "Rates",
    "reservations": "Reservations",
    "accounting_items": "AccountingItems",
    "bills": "Bills",
}


def _fetcher(transport, attempts: int, backoff: float, columns: list[str]):
    def fetch_batches(batches):
        import pandas as pd

        for batch in batches:
            docs, statuses, errors, tries = [], [], [], []
            for rec in batch[columns].to_dict("records"):
                doc, err, n = None, None, 0
                for n in range(1, attempts + 1):
                    try:
                        doc = transport.fetch(rec)
                        err = None
                        break
                    except Exception as exc:
                        err = f"{type(exc).__name__}: {exc}"
                        if n < attempts and backoff > 0:
                            time.sleep(backoff)
                docs.append(doc)
                statuses.append("ok" if err is None else "failed")
                errors.append(err)
                tries.append(n)
            out = batch.copy()
            out["response"] = docs
            out["status"] = statuses
            out["error"] = errors
            out["attempts"] = pd.Series(tries, dtype="int32")
            yield out

    return fetch_batches


def fetch_responses(requests: DataFrame, transport, attempts: int = REQUEST_ATTEMPTS,
                    backoff_seconds: float = BACKOFF_SECONDS, parallelism: int | None = None) -> DataFrame:
    """One row per request with ``response`` (JSON text), ``status``, ``error`` and ``attempts``.

    ``parallelism`` tasks fetch side by side (the cluster's default parallelism if not given).
    """
    simple = [f.name for f in requests.schema.fields
              if not isinstance(f.dataType, (T.ArrayType, T.StructType, T.MapType))]
    req = requests
    for f in requests.schema.fields:
        if f.name not in simple:
            req = req.withColumn(f.name, F.to_json(F.col(f.name)))
    req = req.repartition(parallelism or requests.sparkSession.sparkContext.defaultParallelism)
    schema = T.StructType(req.schema.fields + [
        T.StructField("response", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("error", T.StringType()),
        T.StructField("attempts", T.IntegerType()),
    ])
    return req.mapInPandas(_fetcher(transport, attempts, backoff_seconds, req.columns), schema)


def parse_documents(docs: DataFrame, entity_key: str, record_schema: T.StructType,
                    doc_col: str = "response", carry: list[str] | None = None) -> DataFrame:
    """Rows of the records in each JSON document ``{"<entity_key>": [records]}``.

    ``carry`` columns of the document row are kept on every record row.
    """
    doc_schema = T.StructType([T.StructField(entity_key, T.ArrayType(record_schema))])
    parsed = docs.withColumn("_doc", F.from_json(F.col(doc_col), doc_schema))
    carry = carry or []
    rows = parsed.select(*carry, F.explode(F.col(f"_doc.`{entity_key}`")).alias("_rec"))
    return rows.select(*carry, *[F.col("_rec")[f.name].alias(f.name) for f in record_schema.fields])


def failed_requests(responses: DataFrame) -> DataFrame:
    return responses.where(F.col("status") != "ok")


class FetchError(RuntimeError):
    """Raised when requests still fail after their retries."""


def fetch_records(requests: DataFrame, transport, entity: str, record_schema: T.StructType, staging_path: str,
                  carry: list[str] | None = None, attempts: int = REQUEST_ATTEMPTS,
                  backoff_seconds: float = BACKOFF_SECONDS) -> DataFrame:
    """Fetch every request of one entity and return the records of all responses as rows.

    The responses are written to ``staging_path`` (a folder under the shared
    checkpoint root) before anything else reads them, so each request is sent
    once even when the result is read several times or a task is retried
    downstream.  If any request still fails after ``attempts`` tries the job
    stops with :class:`FetchError` and returns nothing.
    """
    fetched = fetch_responses(requests, transport, attempts, backoff_seconds)
    fetched.write.mode("overwrite").parquet(staging_path)
    responses = requests.sparkSession.read.schema(fetched.schema).parquet(staging_path)
    bad = failed_requests(responses).limit(5).collect()
    if bad:
        raise FetchError("requests failed: " + "; ".join(str(r["error"]) for r in bad))
    return parse_documents(responses, ENTITY_KEYS[entity], record_schema, carry=carry)
