"""Binary search over a constant array, using expressions that support Spark code generation."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_count_below(
    df: DataFrame, output_col: str, value: Column, sorted_array: Column, max_size: int
) -> DataFrame:
    """Add `output_col` with the number of elements in `sorted_array` that are less than `value`.

    The array must be ascending, with at most `max_size` elements. The search advances by
    decreasing powers of two, unrolled into one projection per step. A higher-order function would
    be interpreted, which is many times slower.
    """
    count_below = F.col(output_col)
    result = df.withColumns({"_sorted": sorted_array, output_col: F.lit(0)})
    for power in reversed(range(max_size.bit_length())):
        step = 1 << power
        is_below = F.get("_sorted", count_below + (step - 1)) < value
        result = result.withColumn(
            output_col, count_below + F.when(is_below, step).otherwise(0)
        )
    # Each step references the previous one twice. The explode stops Catalyst from inlining the
    # steps into a downstream filter or join key, where the expression would double with each step.
    return result.drop("_sorted").withColumn(
        output_col, F.explode(F.array(count_below))
    )
