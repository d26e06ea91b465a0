"""Score text with models that broadcast frequent entries and keep the rest in a Spark table."""

from typing import Protocol

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, monotonically_increasing_id, struct

from simrec.llm.scratch import materialize


class SplitModel(Protocol):
    def frequent_part(self) -> Column:
        """Return partial results for `text` from the broadcast entries, plus the pending lookups."""

    def finish(self, partial_df: DataFrame) -> DataFrame:
        """Return each `row` id with its final scores, given its partial results in `part`."""


def with_scores(
    docs_df: DataFrame, *models: SplitModel, keep_text: bool = False
) -> DataFrame:
    """Add each model's scores. The text is read once, and shuffled only if `keep_text` is set."""
    input_struct = struct("*") if keep_text else struct("*").withField("text", lit(0))
    partial_scores = (
        model.frequent_part().alias(f"part_{i}") for i, model in enumerate(models)
    )
    row_id = monotonically_increasing_id().alias("row")
    partial_df = materialize(
        docs_df.select(input_struct.alias("kept"), *partial_scores, row_id)
    )
    joined_df = partial_df.select("row", "kept")
    output_struct = col("kept")
    for i, model in enumerate(models):
        scores_df = model.finish(partial_df.selectExpr("row", f"part_{i} AS part"))
        joined_df = joined_df.join(scores_df, "row")
        for name in scores_df.drop("row").columns:
            output_struct = output_struct.withField(name, col(name))
    result_df = joined_df.select(output_struct.alias("scored")).select("scored.*")
    return result_df if keep_text else result_df.drop("text")
