"""Nested document collections: lifting linked-data fields, merging documents about the same thing, and writing
and reading back."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rillet.operators.transforms import nested_project
from rillet.session import scratch_path
from rillet.sources.files import read_documents, write_documents
from rillet.sources.tables import read_table

JSONLD_SCHEMA = T.StructType([
    T.StructField("_id", T.StringType()),
    T.StructField("jsonld", T.StructType([
        T.StructField("@id", T.StringType()),
        T.StructField("@type", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("published", T.TimestampType()),
    ])),
    T.StructField("tags", T.ArrayType(T.StringType())),
])

JSONLD_EXTRACT_SQL = """
SELECT _id, jsonld['@id'] AS id, jsonld['@type'] AS type FROM jsonld_docs WHERE jsonld IS NOT NULL
"""

JSONLD_ROUNDTRIP_SQL = "SELECT _id, jsonld, tags FROM jsonld_docs"


def jsonld_extract(docs: DataFrame) -> DataFrame:
    """_id, id = jsonld['@id'] and type = jsonld['@type'], as stored, for documents with a
    jsonld part."""
    return nested_project(docs.filter(F.col("jsonld").isNotNull()), "jsonld",
                          {"id": "@id", "type": "@type"}, keep=["_id"])


def keyed_documents(extracted: DataFrame) -> DataFrame:
    """(id, {id, type}) documents, keyed by the linked-data id."""
    return extracted.select("id", F.struct("id", "type").alias("doc"))


def jsonld_extract_collection(spark: SparkSession, collection: str, out: str) -> DataFrame:
    """Read a document collection with the declared nested schema, lift the fields, and write
    the (id, {id, type}) documents to the collection ``out``."""
    extracted = jsonld_extract(read_documents(spark, collection, JSONLD_SCHEMA))
    write_documents(keyed_documents(extracted), out)
    return extracted


def jsonld_roundtrip_job(spark: SparkSession, base_dir: str, out: str | None = None) -> DataFrame:
    """Write every document as a nested JSON record and read the folder back with the declared
    schema; null structs, null fields, empty lists and Unicode survive."""
    path = out or scratch_path(spark, "jsonld_roundtrip")
    write_documents(read_table(spark, base_dir, "jsonld_docs").select(*JSONLD_SCHEMA.fieldNames()), path)
    return read_documents(spark, path, JSONLD_SCHEMA)


ENTITY_SCHEMA = ("id string, type string, name string, first_published timestamp, last_published timestamp, "
                 "tags array<string>, documents long")

ENTITY_RECORDS_SQL = """
WITH d AS (SELECT _id, jsonld['@id'] AS id, jsonld['@type'] AS type, jsonld['name'] AS name,
                  jsonld['published'] AS published, tags
           FROM jsonld_docs WHERE jsonld['@id'] IS NOT NULL),
t AS (SELECT id, list(DISTINCT tag ORDER BY tag) AS tags
      FROM (SELECT id, UNNEST(tags) AS tag FROM d) WHERE tag IS NOT NULL GROUP BY id)
SELECT d.id, first(type ORDER BY published DESC NULLS LAST, _id DESC) FILTER (WHERE type IS NOT NULL) AS type,
       first(name ORDER BY published DESC NULLS LAST, _id DESC) FILTER (WHERE name IS NOT NULL) AS name,
       MIN(published) AS first_published, MAX(published) AS last_published,
       COALESCE(any_value(t.tags), []) AS tags, COUNT(*) AS documents
FROM d LEFT JOIN t ON t.id = d.id GROUP BY d.id
"""


def entity_records(docs: DataFrame) -> DataFrame:
    """One record for each linked-data id, merged from all documents that describe it.

    Type and name come from the newest document that states them, each on its own; a document without a
    date counts as the oldest.  Tags are made distinct before they are listed, so the size of a record
    follows its different tags and not its documents.  Documents without an id are left out."""
    about = docs.where(F.col("jsonld.`@id`").isNotNull()).select(
        F.col("jsonld.`@id`").alias("id"), F.col("jsonld.`@type`").alias("type"), "jsonld.name", "jsonld.published", "_id", "tags")

    def newest(field: str) -> Column:
        age = F.when(F.col(field).isNotNull(), F.struct("published", "_id"))  # a null date sorts lowest
        return F.max_by(field, age).alias(field)

    merged = about.groupBy("id").agg(
        newest("type"), newest("name"), F.min("published").alias("first_published"),
        F.max("published").alias("last_published"), F.count(F.lit(1)).alias("documents"))
    tags = (about.select("id", F.explode("tags").alias("tag")).where("tag is not null").distinct()
            .groupBy("id").agg(F.sort_array(F.collect_list("tag")).alias("tags")))
    return merged.join(tags, "id", "left").select(
        "id", "type", "name", "first_published", "last_published",
        F.coalesce("tags", F.array().cast("array<string>")).alias("tags"), "documents")


def entity_records_job(spark: SparkSession, base_dir: str, out: str | None = None) -> DataFrame:
    """Write the merged records to a document collection of their own and return its content."""
    path = out or scratch_path(spark, "entity_records")
    write_documents(entity_records(read_table(spark, base_dir, "jsonld_docs")), path)
    return read_documents(spark, path, T.StructType.fromDDL(ENTITY_SCHEMA))
