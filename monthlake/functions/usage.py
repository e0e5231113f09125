"""Column expressions for the billed product and resource of a usage row."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, lit, when

# From most to least specific: a job that runs on a cluster is billed to the job.
RESOURCE_TYPES = ("job", "pipeline", "warehouse", "cluster")

ORIGINAL = "ORIGINAL"
RETRACTION = "RETRACTION"


def product() -> Column:
    """Return the product that generated the usage, or ``UNKNOWN`` if it is null."""
    return coalesce("billing_origin_product", lit("UNKNOWN"))


def is_correction() -> Column:
    """Check whether the record corrects an earlier one."""
    return col("record_type") != ORIGINAL


def resource_id() -> Column:
    """Return the ID of the most specific resource the row references, or null."""
    return coalesce(*[_resource_id_column(type_name) for type_name in RESOURCE_TYPES])


def resource_type() -> Column:
    """Return the type of the resource identified by ``resource_id``."""
    return coalesce(
        *[
            when(_resource_id_column(type_name).isNotNull(), type_name)
            for type_name in RESOURCE_TYPES
        ]
    )


def _resource_id_column(type_name: str) -> Column:
    return col(f"usage_metadata.{type_name}_id")
