"""Read Parquet tables and enforce their declared schemas."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from chronatlas.plans.tasks import across_cluster, get_task_slots
from chronatlas.schemas import TABLES


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select and cast the columns in ``schema``. Raises ``ValueError`` if any are missing."""
    missing = sorted(set(schema.names) - set(df.columns))
    if missing:
        raise ValueError(f"the source lacks the columns {', '.join(missing)}")
    return df.selectExpr(
        *(f"CAST({f.name} AS {f.dataType.simpleString()}) AS {f.name}" for f in schema)
    )


def read_parquet(
    spark: SparkSession, path: str, schema: StructType, spread: bool = False
) -> DataFrame:
    """Read the table at ``path``.

    Set ``spread`` before expensive per-row work: a table with fewer partitions than the cluster has
    task slots is then repartitioned by its first column. Larger tables are not shuffled.
    """
    df = conform_to_schema(spark.read.parquet(path), schema)
    if spread and df.rdd.getNumPartitions() < get_task_slots(spark):
        return across_cluster(df, schema.names[0])
    return df


def read_table(
    spark: SparkSession, data_dir: str, name: str, spread: bool = False
) -> DataFrame:
    """Read one of the known tables from ``data_dir/NAME.parquet``."""
    return read_parquet(spark, f"{data_dir}/{name}.parquet", TABLES[name], spread)
