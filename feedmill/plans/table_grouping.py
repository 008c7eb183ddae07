"""Use schema similarity to determine which crawled folders are partitions of the same table."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedmill import storage
from feedmill.functions.delimited import FEED_DIALECT
from feedmill.functions.paths import parent_folder
from feedmill.functions.tokens import infer_token_type
from feedmill.operators.parsing import split_fields
from feedmill.sources.parquet import load_table
from feedmill.sources.text import split_into_lines

SIMILARITY_THRESHOLD = 0.7


def infer_file_shapes(lines: DataFrame) -> DataFrame:
    """Infer each file's ``shape``: 'number', 'text' or 'empty' per field, using its most common field count.

    A field is numeric if at least half of its tokens are, so a header or an occasional string does
    not change its type. Files with no parseable lines are omitted.
    """
    tokens = (
        split_fields(lines.filter(F.col("line") != ""))
        .dropna(subset="n_fields")
        .select(
            "file_path",
            "n_fields",
            F.posexplode("raw_fields").alias("position", "raw_field"),
        )
        .withColumn("token", F.expr(FEED_DIALECT.value_sql("raw_field")))
        .withColumn("kind", infer_token_type(F.col("token")))
    )
    n_strings = F.count_if(F.col("kind") == "string")
    n_tokens = F.count("kind")
    field_type = (
        F.when(n_tokens == 0, "empty")
        .when(2 * n_strings <= n_tokens, "number")
        .otherwise("text")
    )
    field_types = tokens.groupBy("file_path", "n_fields", "position").agg(
        F.count("*").alias("n_lines"), field_type.alias("role")
    )
    shapes_by_width = field_types.groupBy("file_path", "n_fields").agg(
        F.max("n_lines").alias("n_lines"),
        F.sort_array(F.collect_list(F.struct("position", "role")))["role"].alias(
            "shape"
        ),
    )
    most_common_shape = F.max_by("shape", F.struct("n_lines", -F.col("n_fields")))
    return shapes_by_width.groupBy("file_path").agg(most_common_shape.alias("shape"))


def _shapes_match(left: Column, right: Column, threshold: float) -> Column:
    """Check that two shapes have equal width and similarity of at least ``threshold``. 'empty' matches any type."""
    field_matches = F.zip_with(
        left, right, lambda a, b: (a == b) | (a == "empty") | (b == "empty")
    )
    similarity = F.size(F.filter(field_matches, lambda is_match: is_match)) / F.size(
        left
    )
    return (F.size(left) == F.size(right)) & (similarity >= threshold)


def _path_prefixes(path: Column) -> Column:
    """Return all prefixes of ``path``: '' for the root, each ancestor folder, then ``path`` itself."""
    segments = F.split(path, "/")
    return F.transform(
        F.sequence(F.lit(0), F.size(segments)),
        lambda n: F.array_join(F.slice(segments, 1, n), "/"),
    )


def group_into_tables(
    lines: DataFrame, threshold: float = SIMILARITY_THRESHOLD
) -> DataFrame:
    """Group the files in ``lines`` into tables; return each table's ``location``, field types and file statistics.

    A folder is one table if at least ``threshold`` of the files under it, and of its direct
    children, match its most common shape. The second condition prevents small sibling feeds from
    being merged into a large one. Each file belongs to the topmost such folder, or else forms its
    own table.
    """
    shapes = storage.materialize(infer_file_shapes(lines), "file_shapes")
    shapes_by_prefix = shapes.select(
        "*", F.posexplode(_path_prefixes(F.col("file_path"))).alias("depth", "location")
    )
    file_depth = F.size(F.split("file_path", "/")) - 1
    shape_counts = storage.materialize(
        shapes_by_prefix.groupBy("location", "depth", "shape").agg(
            F.count("*").alias("n_files"), F.max(file_depth).alias("deepest")
        ),
        "folder_shapes",
    )
    most_common_shapes = shape_counts.groupBy("location").agg(
        F.max_by("shape", F.struct("n_files", "shape")).alias("usual")
    )

    # Represent each direct child by its most common shape, and aggregate before joining to the parent folder.
    child_counts = (
        most_common_shapes.filter(F.col("location") != "")
        .groupBy(
            parent_folder(F.col("location")).alias("location"),
            F.col("usual").alias("shape"),
        )
        .agg(F.count("*").alias("n_members"))
    )
    is_match = _shapes_match(F.col("shape"), F.col("usual"), threshold)

    def compute_match_ratio(count_column: str) -> Column:
        return F.try_divide(
            F.sum(F.when(is_match, F.col(count_column)).otherwise(0)),
            F.sum(count_column),
        )

    uniform_locations = (
        shape_counts.unionByName(child_counts, allowMissingColumns=True)
        .join(most_common_shapes, "location")
        .groupBy("location", "usual")
        .agg(
            F.greatest(F.max("deepest") - F.max("depth"), F.lit(0)).alias(
                "partition_depth"
            ),
            F.sum("n_files").alias("n_files"),
            compute_match_ratio("n_files").alias("share_alike"),
            F.coalesce(compute_match_ratio("n_members"), F.lit(1.0)).alias(
                "members_alike"
            ),
        )
        .filter(F.least("share_alike", "members_alike") >= threshold)
    )
    return _top_level_locations(
        storage.materialize(uniform_locations, "uniform_folders")
    ).select(
        "location",
        F.size("usual").alias("width"),
        F.array_join("usual", ",").alias("field_kinds"),
        "partition_depth",
        "n_files",
        "share_alike",
    )


def _top_level_locations(locations: DataFrame) -> DataFrame:
    """Return the rows of ``locations`` that are not nested under another row's location."""
    with_parent = locations.withColumn("parent", parent_folder(F.col("location")))
    parents = with_parent.select("parent").distinct()
    covered_parents = (
        parents.withColumn("location", F.explode(_path_prefixes(F.col("parent"))))
        .join(locations, "location", "left_semi")
        .select("parent")
    )
    top_level_df = with_parent.filter(F.col("location") != "").join(
        covered_parents, "parent", "left_anti"
    )
    return top_level_df.drop("parent").unionByName(
        locations.filter(F.col("location") == "")
    )


def group_folders_into_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Discover tables in ``side_files`` and ``landed_lines``, treated as sibling folders under one root."""

    def add_path_prefix(folder: str, lines: DataFrame) -> DataFrame:
        return lines.select(
            F.concat(F.lit(f"{folder}/"), "file_path").alias("file_path"), "line"
        )

    side_lines = add_path_prefix(
        "side_files", split_into_lines(load_table(spark, data_dir, "side_files"))
    )
    landed_lines = add_path_prefix(
        "landed_lines", load_table(spark, data_dir, "landed_lines")
    )
    return group_into_tables(side_lines.unionByName(landed_lines))
