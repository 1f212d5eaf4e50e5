"""Helpers for building small test inputs and collecting results as plain Python values."""

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shelfrank.schemas import INPUT_TABLES


def make_arrow_table(schema: str, rows) -> pa.Table:
    """Build an Arrow table from tuples in schema order, or from dicts whose omitted columns are null."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [
        row if isinstance(row, dict) else dict(zip(arrow_schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, arrow_schema)


def make_df(spark: SparkSession, schema: str, rows) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(schema, rows))


def make_visit(user_id, item_id, **values) -> dict:
    return {"user_id": user_id, "item_id": item_id, **values}


def with_row_numbers(visits, start=1) -> list[dict]:
    return [{"row_no": row_no, **row} for row_no, row in enumerate(visits, start)]


def make_interactions_df(spark: SparkSession, visits) -> DataFrame:
    return make_df(spark, INPUT_TABLES["interactions"], with_row_numbers(visits))


def make_lines_df(spark: SparkSession, lines) -> DataFrame:
    return make_df(spark, "line_no bigint, line string", list(enumerate(lines, 1)))


def make_pairs_df(spark: SparkSession, pairs) -> DataFrame:
    return make_df(spark, "user_id string, item_id string", list(pairs))


def write_input(path, table: str, rows) -> None:
    """Write rows of an input table as one Parquet file."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(make_arrow_table(INPUT_TABLES[table], rows), path)


def write_movie_files(data_dir: str, output_dir) -> None:
    """Export the movie tables as raw files, using nested directories and mixed-case file names."""
    for table, relative_path in {
        "rating": "a/U.DATA",
        "user": "a/b/u.User",
        "movie": "u.item",
    }.items():
        lines = (
            pq.read_table(f"{data_dir}/{table}_lines.parquet")
            .sort_by("line_no")["line"]
            .to_pylist()
        )
        (output_dir / relative_path).parent.mkdir(parents=True, exist_ok=True)
        (output_dir / relative_path).write_bytes(
            "".join(f"{line}\n" for line in lines).encode("latin-1")
        )


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as tuples, sorted with nulls first."""
    rows = [tuple(row) for row in (df.select(*columns) if columns else df).collect()]
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def get_final_plan(df: DataFrame) -> str:
    """Run the query and return the final physical plan chosen by adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def count_shuffled_rows(df: DataFrame) -> int:
    """Run the query and return the number of shuffle records written by its final plan."""

    def count_records_written(node) -> int:
        node_type = node.getClass().getSimpleName()
        if node_type == "AdaptiveSparkPlanExec":
            return count_records_written(node.executedPlan())
        if node_type.endswith("QueryStageExec"):
            return count_records_written(node.plan())
        node_records = (
            node.metrics().apply("shuffleRecordsWritten").value()
            if node_type == "ShuffleExchangeExec"
            else 0
        )
        return node_records + sum(
            count_records_written(node.children().apply(i))
            for i in range(node.children().size())
        )

    df.collect()
    return count_records_written(df._jdf.queryExecution().executedPlan())
