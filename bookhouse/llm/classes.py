"""Assign ids to near-duplicate clusters. The tables grow with the corpus, so none is broadcast."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bookhouse.operators.skew import salted_join
from bookhouse.storage.scratch import materialize


def with_component_id(members: DataFrame, id_column: str) -> DataFrame:
    """Add ``component_id``, the minimum id per ``group``, using a salted join to handle skew."""
    members = materialize(members)
    component_ids = members.groupBy("group").agg(F.min(id_column).alias("component_id"))
    return salted_join(members, component_ids, ["group"])
