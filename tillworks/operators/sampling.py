"""Seeded, exact-size sampling that is independent of the input partitioning."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tillworks.functions.draws import RandomSampler
from tillworks.operators.ordered import number_rows

ROWS_PER_TASK = 2_000_000


def id_range(spark: SparkSession, count: int, output_col: str) -> DataFrame:
    """Generate ids 1 to ``count`` in enough partitions to use the cluster and keep tasks small."""
    num_partitions = max(spark.sparkContext.defaultParallelism, count // ROWS_PER_TASK)
    return spark.range(1, count + 1, numPartitions=num_partitions).toDF(output_col)


@dataclass(frozen=True)
class Population:
    """Rows that can be looked up by position, from 1 to ``size``.

    ``attach(df, position)`` adds the columns of the member at that position to each row.
    """

    size: int
    attach: Callable[[DataFrame, Column], DataFrame]

    @classmethod
    def stored(cls, members: DataFrame, key: str) -> Population:
        """Build a population from a table ordered by its unique ``key``.

        Contiguous keys skip the sort.
        """
        size, min_key, max_key = members.agg(
            F.count("*"), F.min(key), F.max(key)
        ).first()
        if size and max_key - min_key + 1 != size:
            numbered = number_rows(members, [key], "_position")
        else:
            numbered = members.withColumn("_position", col(key) - lit(min_key) + 1)

        def join_by_position(df: DataFrame, position: Column) -> DataFrame:
            with_position = df.withColumn("_position", position)
            return with_position.join(numbered, "_position").drop("_position")

        return cls(size, join_by_position)

    @classmethod
    def computed(
        cls, size: int, key: str, derive_columns: Callable[[DataFrame], DataFrame]
    ) -> Population:
        """Build a population whose columns are derived from ``key`` alone, avoiding a join."""
        return cls(
            size, lambda df, position: derive_columns(df.withColumn(key, position))
        )

    def draw(self, df: DataFrame, sampler: RandomSampler, tag: str) -> DataFrame:
        """Attach a uniformly sampled member to each row."""
        return self.attach(df, sampler.integer(tag, 1, self.size))

    def require_members(self, sample_size: int, entity_name: str) -> None:
        if sample_size > 0 and self.size == 0:
            raise ValueError(f"there are no {entity_name} to draw from")


def sample_with_replacement(
    spark: SparkSession, population: Population, sample_size: int, seed: int
) -> DataFrame:
    """Return exactly ``sample_size`` independent, uniform draws, numbered by ``draw_no``."""
    population.require_members(sample_size, "rows")
    return population.draw(
        id_range(spark, sample_size, "draw_no"), RandomSampler(seed, "draw_no"), "row"
    )


def sample_without_replacement(
    df: DataFrame, key: str, sample_size: int, seed: int
) -> DataFrame:
    """Return the keys of the ``sample_size`` distinct rows with the lowest seeded hashes."""
    hashed_keys = df.select(
        key, RandomSampler(seed, key).bits("ticket").alias("_ticket")
    )
    ranked_keys = number_rows(hashed_keys, ["_ticket", key], "_position")
    return ranked_keys.filter(col("_position") <= sample_size).select(key)
