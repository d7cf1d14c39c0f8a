"""Which planning models the pages of an app depend on."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from metaloom.functions.joins import own_shuffle
from metaloom.functions.names import qualified_name


def _text_field(document: Column, name: str) -> Column:
    """A field of a JSON object if it is text, else null."""
    value = F.try_variant_get(document, f"$.{name}", "variant")
    return F.when(F.schema_of_variant(value) == "STRING", F.try_variant_get(document, f"$.{name}", "string"))


def model_entries(pages: DataFrame, conn: str) -> DataFrame:
    """One row per item of each page's ``modelInfos``, read as JSON.

    model_id is null where the item is null, not a JSON object, or has no text as its
    id. Pages without a qualified name are not in the catalog and give no row.
    """
    document = F.try_parse_json("entry")
    return (pages.select(qualified_name(conn, "appGuid", "guid").alias("page_qualified_name"),
                         qualified_name(conn, "appGuid").alias("app_qualified_name"),
                         F.explode("modelInfos").alias("entry"))
            .where(F.col("page_qualified_name").isNotNull())
            .withColumn("model_id", F.nullif(_text_field(document, "modelId"), F.lit("")))
            .withColumn("model_name", _text_field(document, "modelName")))


def model_lineage(entries: DataFrame) -> DataFrame:
    """One row per model and page that uses it, with the number of pages that do.

    The pages of a model are counted by an aggregate and joined back, not in a
    window, so a model that most pages use is no task of its own.
    """
    uses = (entries.where(F.col("model_id").isNotNull())
            .groupBy("model_id", "page_qualified_name", "app_qualified_name")
            .agg(F.max("model_name").alias("model_name")))
    pages = uses.groupBy("model_id").agg(F.count("*").alias("model_pages"))
    return (uses.join(own_shuffle(pages, "model_id"), "model_id")
            .select("model_id", "page_qualified_name", "app_qualified_name", "model_name", "model_pages"))
