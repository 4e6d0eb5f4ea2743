"""Building small input tables by hand for the tests."""

from outage_claims.sources import schemas


def table(spark, schema, rows):
    """A DataFrame of ``schema`` from dicts; missing fields are null."""
    names = [f.name for f in schema.fields]
    return spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], schema)


def tickets(spark, rows):
    return table(spark, schemas.TICKETS, rows)


def catalogue(spark, products):
    return table(spark, schemas.CATALOGUE, [{"product": p} for p in products])


def corrections(spark, rows):
    return table(spark, schemas.CORRECTIONS, rows)


def requests(spark, rows):
    return table(spark, schemas.SEARCH_REQUESTS, rows)
