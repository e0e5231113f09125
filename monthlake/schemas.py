"""Schema and key definitions for the system tables and the storage listing."""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    MapType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

STRING = StringType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
BOOLEAN = BooleanType()
DATE = DateType()
TIMESTAMP = TimestampType()
TAGS = MapType(STRING, STRING)
PRICE = DecimalType(10, 4)
QUANTITY = DecimalType(18, 6)
QUANTITY_TOTAL = DecimalType(28, 6)
COST = DecimalType(38, 10)


def struct(**fields: DataType) -> StructType:
    """Build a StructType of nullable fields in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


def extend_schema(schema: StructType, **fields: DataType) -> StructType:
    """Return a copy of ``schema`` with ``fields`` appended."""
    return StructType([*schema, *struct(**fields)])


BILLING_USAGE = struct(
    record_id=STRING,
    account_id=STRING,
    workspace_id=LONG,
    sku_name=STRING,
    cloud=STRING,
    usage_start_time=TIMESTAMP,
    usage_end_time=TIMESTAMP,
    usage_date=DATE,
    custom_tags=TAGS,
    usage_unit=STRING,
    usage_quantity=QUANTITY,
    usage_metadata=struct(
        cluster_id=STRING,
        job_id=STRING,
        job_run_id=STRING,
        warehouse_id=STRING,
        pipeline_id=STRING,
        node_type=STRING,
        endpoint_name=STRING,
    ),
    identity_metadata=struct(run_as=STRING),
    record_type=STRING,
    ingestion_date=DATE,
    billing_origin_product=STRING,
    product_features=struct(tier=STRING, is_serverless=BOOLEAN),
    usage_type=STRING,
)

EXPORTED_USAGE = extend_schema(BILLING_USAGE, region=STRING)

LIST_PRICES = struct(
    sku_name=STRING,
    price_start_time=TIMESTAMP,
    price_end_time=TIMESTAMP,
    account_id=STRING,
    cloud=STRING,
    currency_code=STRING,
    usage_unit=STRING,
    pricing=struct(
        default=PRICE,
        promotional=struct(default=PRICE),
        effective_list=struct(default=PRICE),
    ),
)

WORKSPACES = struct(
    workspace_id=LONG,
    account_id=STRING,
    workspace_name=STRING,
    workspace_url=STRING,
    create_time=TIMESTAMP,
    status=STRING,
)

CLUSTERS = struct(
    cluster_id=STRING,
    workspace_id=LONG,
    cluster_name=STRING,
    owned_by=STRING,
    cluster_source=STRING,
    driver_node_type=STRING,
    worker_node_type=STRING,
    worker_count=INT,
    min_autoscale_workers=INT,
    max_autoscale_workers=INT,
    auto_termination_minutes=INT,
    tags=TAGS,
    init_scripts=ArrayType(STRING),
    create_time=TIMESTAMP,
    change_time=TIMESTAMP,
    delete_time=TIMESTAMP,
)

WAREHOUSES = struct(
    warehouse_id=STRING,
    workspace_id=LONG,
    warehouse_name=STRING,
    warehouse_type=STRING,
    warehouse_size=STRING,
    min_clusters=INT,
    max_clusters=INT,
    auto_stop_minutes=INT,
    tags=TAGS,
    change_time=TIMESTAMP,
    delete_time=TIMESTAMP,
)

JOBS = struct(
    job_id=STRING,
    workspace_id=LONG,
    name=STRING,
    description=STRING,
    run_as=STRING,
    tags=TAGS,
    change_time=TIMESTAMP,
    delete_time=TIMESTAMP,
)

PIPELINES = struct(
    pipeline_id=STRING,
    workspace_id=LONG,
    name=STRING,
    run_as=STRING,
    settings=struct(continuous=BOOLEAN, development=BOOLEAN),
    tags=TAGS,
    change_time=TIMESTAMP,
    delete_time=TIMESTAMP,
)

NODE_TIMELINE = struct(
    cluster_id=STRING,
    workspace_id=LONG,
    instance_id=STRING,
    start_time=TIMESTAMP,
    end_time=TIMESTAMP,
    driver=BOOLEAN,
    node_type=STRING,
    cpu_user_percent=DOUBLE,
    cpu_system_percent=DOUBLE,
    cpu_wait_percent=DOUBLE,
    mem_used_percent=DOUBLE,
    network_sent_bytes=LONG,
    network_received_bytes=LONG,
    disk_free_bytes_per_mount_point=MapType(STRING, LONG),
)

WAREHOUSE_EVENTS = struct(
    warehouse_id=STRING,
    workspace_id=LONG,
    event_type=STRING,
    cluster_count=INT,
    event_time=TIMESTAMP,
)

JOB_RUN_TIMELINE = struct(
    run_id=STRING,
    job_id=STRING,
    workspace_id=LONG,
    period_start_time=TIMESTAMP,
    period_end_time=TIMESTAMP,
    trigger_type=STRING,
    parent_run_id=STRING,
    compute_ids=ArrayType(STRING),
    result_state=STRING,
    termination_code=STRING,
    job_parameters=TAGS,
)

QUERY_HISTORY = struct(
    statement_id=STRING,
    workspace_id=LONG,
    executed_by=STRING,
    compute=struct(type=STRING, warehouse_id=STRING),
    execution_status=STRING,
    statement_type=STRING,
    statement_text=STRING,
    error_message=STRING,
    client_application=STRING,
    start_time=TIMESTAMP,
    end_time=TIMESTAMP,
    total_duration_ms=LONG,
    waiting_at_capacity_duration_ms=LONG,
    total_task_duration_ms=LONG,
    read_bytes=LONG,
    spilled_local_bytes=LONG,
    from_result_cache=BOOLEAN,
)

LAKE_LISTING = struct(
    path=STRING, size_bytes=LONG, modified_time=TIMESTAMP, content=STRING
)

TABLES = {
    "billing_usage": BILLING_USAGE,
    "list_prices": LIST_PRICES,
    "workspaces": WORKSPACES,
    "clusters": CLUSTERS,
    "warehouses": WAREHOUSES,
    "jobs": JOBS,
    "pipelines": PIPELINES,
    "node_timeline": NODE_TIMELINE,
    "warehouse_events": WAREHOUSE_EVENTS,
    "job_run_timeline": JOB_RUN_TIMELINE,
    "query_history": QUERY_HISTORY,
    "lake_listing": LAKE_LISTING,
}

# Composite keys for each entity. IDs are only unique within a workspace.
CLUSTER_KEY = ["workspace_id", "cluster_id"]
WAREHOUSE_KEY = ["workspace_id", "warehouse_id"]
JOB_KEY = ["workspace_id", "job_id"]
RUN_KEY = [*JOB_KEY, "run_id"]
RESOURCE_KEY = ["workspace_id", "resource_type", "resource_id"]
SAMPLE_KEY = ["cluster_id", "instance_id", "start_time"]


class SchemaError(ValueError):
    """Raised when a table has missing columns or mismatched data types."""


def require_columns(actual: StructType, expected: StructType) -> None:
    """Validate that ``actual`` has all expected fields and types, recursively. Extra fields are allowed."""
    mismatches = _find_schema_mismatches(actual, expected, "")
    if mismatches:
        raise SchemaError("; ".join(mismatches))


def _find_schema_mismatches(
    actual: StructType, expected: StructType, prefix: str
) -> list[str]:
    actual_types = {field.name: field.dataType for field in actual}
    mismatches = []
    for field in expected:
        name = prefix + field.name
        expected_type = field.dataType
        actual_type = actual_types.get(field.name)
        if actual_type is None:
            mismatches.append(f"{name} is missing")
        elif isinstance(actual_type, StructType) and isinstance(
            expected_type, StructType
        ):
            mismatches += _find_schema_mismatches(
                actual_type, expected_type, f"{name}."
            )
        elif actual_type.simpleString() != expected_type.simpleString():
            mismatches.append(
                f"{name} is {actual_type.simpleString()}, not {expected_type.simpleString()}"
            )
    return mismatches
