"""Reports on given names."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loadbay.functions.text import lowercase
from loadbay.operators.aggregates import group_collect, group_sum
from loadbay.operators.components import with_component_aggregates
from loadbay.operators.ranking import top_per_group, with_rank
from loadbay.operators.spelling import find_single_edit_edges
from loadbay.plans.names.lines import parse_valid_names
from loadbay.scratch import materialize

BIRTH_YEAR_PATTERN = r"births_([0-9]{4})\.(?:csv|txt)\z"


def counts_by_name(names: DataFrame) -> DataFrame:
    """Collect the counts for each name and gender into a sorted array."""
    grouped = group_collect(names, ["name", "gender"], "count", "counts")
    return grouped.withColumn("value_count", F.array_size("counts").cast("bigint"))


def _get_top_names(names: DataFrame, count: int) -> DataFrame:
    """Return each gender's most popular names, with the ``gender_total`` over all its names."""
    births = names.filter(F.col("count") > 0)
    totals = group_sum(births, ["gender", "name"], "count")
    top_n = top_per_group(
        totals, ["gender"], [F.desc("total_count"), "name"], count, "name_rank"
    )
    gender_totals = group_sum(births, ["gender"], "count").toDF(
        "_gender", "gender_total"
    )
    return top_n.join(gender_totals, F.col("gender").eqNullSafe(F.col("_gender")))


def top_names(names: DataFrame, count: int = 100) -> DataFrame:
    """Return the most popular names per gender, with their share of that gender's births."""
    share = (F.col("total_count") / F.col("gender_total")).alias("share")
    return _get_top_names(names, count).select(
        "gender", "name_rank", "name", "total_count", share
    )


def frequent_names(names: DataFrame, one_in: int = 200) -> DataFrame:
    """Return the names that account for at least ``1 / one_in`` of female or of male births.

    At most ``one_in`` names per gender can qualify, and sums are partially aggregated before the
    shuffle. Exact totals therefore cost no more than a sketch would, so ``approx_count`` is exact.
    """
    candidates = _get_top_names(names.filter(F.col("gender").isin("F", "M")), one_in)
    is_frequent = F.col("total_count").cast("decimal(19,0)") * one_in >= F.col(
        "gender_total"
    )
    approx_count = F.col("total_count").alias("approx_count")
    return candidates.filter(is_frequent).select(
        "gender", "name", approx_count, "gender_total"
    )


def gender_split(names: DataFrame) -> DataFrame:
    """Return female and male birth counts per name, ignoring case and surrounding spaces."""
    is_female = F.col("gender").isin("F", "f")
    is_male = F.col("gender").isin("M", "m")
    female_count = F.sum(F.when(is_female, F.col("count")).otherwise(0))
    male_count = F.sum(F.when(is_male, F.col("count")).otherwise(0))
    return (
        names.filter((F.col("count") > 0) & (is_female | is_male))
        .groupBy(lowercase(F.trim("name")).alias("name"))
        .agg(
            female_count.alias("female_count"),
            male_count.alias("male_count"),
            (female_count / (female_count.cast("double") + male_count)).alias(
                "female_share"
            ),
        )
    )


def yearly_ranks(files: DataFrame) -> DataFrame:
    """Rank the names in the yearly files per year and gender, and add the previous year's rank."""
    year = F.regexp_extract("path", BIRTH_YEAR_PATTERN, 1).try_cast("int")
    names = parse_valid_names(
        files.filter(year.isNotNull()).withColumn("birth_year", year), "birth_year"
    )
    totals = group_sum(names, ["birth_year", "gender", "name"], "count")
    ranked = with_rank(totals, ["birth_year", "gender"], "total_count", "name_rank")
    window = Window.partitionBy("gender", "name").orderBy("birth_year")
    has_prev_year = F.lag("birth_year").over(window) == F.col("birth_year") - 1
    return ranked.withColumn(
        "previous_rank", F.when(has_prev_year, F.lag("name_rank").over(window))
    )


def spelling_families(names: DataFrame) -> DataFrame:
    """Group spellings into families (connected components at edit distance 1) and sum births."""
    spellings = materialize(
        names.groupBy(lowercase(F.trim("name")).alias("spelling"))
        .agg(F.sum(F.greatest("count", F.lit(0))).alias("births"))
        .filter(F.col("spelling") != "")
    )
    return with_component_aggregates(
        spellings,
        "spelling",
        find_single_edit_edges(spellings, "spelling"),
        family=F.min("spelling"),
        family_size=F.count("*"),
        family_count=F.sum("births"),
    ).drop("births")
